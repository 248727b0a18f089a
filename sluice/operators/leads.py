"""Operators that turn search results into the ordered set of leads to fetch.

Search hits carry their arrival order as data, ``(search_day, page_no, pos)``,
so "first seen" and "first N" are reproducible and never depend on
partition order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions import json as J
from sluice.operators.requests import final_attempts
from sluice.sources.archive import ok_elements, with_doc

HIT_ORDER = ("search_day", "page_no", "pos")


def search_hits(search_log: DataFrame) -> DataFrame:
    """Every element of every status-200 search page, in arrival order.

    Columns: the log's key columns, ``pos``, ``id``, ``object_type``,
    ``date_updated`` (text as sent, NULL when absent or null) and
    ``has_type_key``.
    """
    pages = with_doc(search_log.select("response_id", "run_id", "search_day", "page_no", "status", "received_at", "body"))
    return ok_elements(pages).select(
        "response_id", "run_id", "search_day", "page_no", "pos", "received_at",
        J.text("el", "id").alias("id"),
        J.text("el", "__object_type").alias("object_type"),
        J.text("el", "date_updated").alias("date_updated"),
        J.has_key("el", "__object_type").alias("has_type_key"),
        J.kind(J.field("el", "id")).alias("id_kind"),
    )


def lead_hits(hits: DataFrame) -> DataFrame:
    """Hits whose type is exactly ``lead`` and whose id is present; repeats stay."""
    return hits.where((F.col("object_type") == "lead") & F.col("id").isNotNull()).withColumnRenamed("id", "lead_id")


def first_seen(hits: DataFrame, group: Sequence[str], key: str, order: Sequence[str], rank: str = "seq") -> DataFrame:
    """Keep each key once per group, at its first arrival, ranked from 1 by arrival.

    The first arrival is a ``min`` over an order struct in a hash aggregate
    keyed by (group, key), so repeats collapse map-side before any shuffle.
    The rank is then a row number over the distinct keys of each group.
    """
    firsts = (
        hits.groupBy(*group, key)
        .agg(F.min(F.struct(*order)).alias("_first"))
        .select(*group, key, *[F.col(f"_first.{c}").alias(c) for c in order])
    )
    w = Window.partitionBy(*group).orderBy(*order, key)
    return firsts.withColumn(rank, F.row_number().over(w).cast("long"))


def first_n(firsts: DataFrame, limit_col: str, rank: str = "seq") -> DataFrame:
    """Keep ranks up to the limit; a limit of zero or less keeps everything."""
    lim = F.col(limit_col)
    return firsts.where((lim <= 0) | lim.isNull() | (F.col(rank) <= lim))


def ended_runs(search_log: DataFrame) -> DataFrame:
    """``run_id`` of runs that end with their search, repeats included.

    They are those with a page that no attempt got as a JSON object, and
    those that met a lead without an ``id`` key.
    """
    pages = with_doc(search_log.select("response_id", "run_id", "search_day", "page_no", "attempt", "status", "body"))
    last = final_attempts(
        pages.select("response_id", "run_id", "search_day", "page_no", "attempt", J.is_object("doc").alias("readable")),
        ["run_id", "search_day", "page_no"],
    )
    nameless = search_hits(search_log).where((F.col("object_type") == "lead") & F.col("id_kind").isNull())
    return last.where(~F.col("readable")).select("run_id").union(nameless.select("run_id"))


def selected_leads(search_log: DataFrame, runs: DataFrame) -> DataFrame:
    """The leads each run fetches: first-seen lead hits cut to the run's lead limit.

    Columns: ``run_id``, ``lead_id``, ``seq`` and the first hit's order columns.
    """
    firsts = first_seen(lead_hits(search_hits(search_log)), ["run_id"], "lead_id", HIT_ORDER)
    limits = runs.select("run_id", "lead_limit")
    return first_n(firsts.join(limits, "run_id", "left"), "lead_limit").drop("lead_limit")
