"""Operators over paginated activity responses.

An activity walk requests a lead's history newest first, one page at a
time; each page after the first sends the previous page's cursor. These
operators resolve pages to outcomes, flatten them to records, derive
cursors and detect walks that failed or restarted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions import json as J
from sluice.operators.requests import final_attempts
from sluice.sources.archive import distinct_rows, with_doc

PAGE_KEY = ("run_id", "lead_id", "page_no")
WALK_KEY = ("run_id", "lead_id")


def nonempty(c: Column) -> Column:
    return F.when(c != "", c)


def cursor_text(el: Column | str) -> Column:
    """A record's time text: ``activity_at`` when a non-empty string, else ``date_created``."""
    return F.coalesce(nonempty(J.string_value(el, "activity_at")), nonempty(J.string_value(el, "date_created")))


def cursor_source(el: Column | str) -> Column:
    return (
        F.when(nonempty(J.string_value(el, "activity_at")).isNotNull(), "activity_at")
        .when(nonempty(J.string_value(el, "date_created")).isNotNull(), "date_created")
    )


def page_facts(pages: DataFrame) -> DataFrame:
    """Per response: record count, ``has_more`` and the cursor the page yields.

    ``has_more`` is the body's value when a JSON boolean, false when absent
    or of another kind, NULL when the response is not ok. ``next_cursor`` is
    the time text of the page's last record, not the minimum.
    """
    data = J.elements("doc")
    last = F.element_at(data, -1)
    hm = J.field("doc", "has_more")
    has_more = F.when(
        F.col("ok"),
        F.coalesce(F.when(F.schema_of_variant(hm) == "BOOLEAN", F.try_variant_get(hm, "$", "boolean")), F.lit(False)),
    )
    return pages.select(
        *[c for c in pages.columns if c != "doc"],
        F.when(F.col("ok"), F.coalesce(F.size(data), F.lit(0))).otherwise(0).cast("int").alias("n_records"),
        has_more.alias("has_more"),
        F.when(F.col("ok") & (F.size(data) > 0), cursor_text(last)).alias("next_cursor"),
        F.when(F.col("ok") & (F.size(data) > 0), cursor_source(last)).alias("cursor_source"),
        F.when(F.col("ok") & (F.size(data) > 0), J.text(last, "id")).alias("last_record_id"),
    )


def page_outcomes(activity_log: DataFrame) -> DataFrame:
    """One row per (run_id, lead_id, page_no): the final attempt and its page facts.

    Copies of a log row are identical, so taking the greatest attempt needs
    no deduplication first; the facts are narrow before anything shuffles.
    """
    facts = page_facts(with_doc(activity_log.drop("received_at")))
    return final_attempts(facts, PAGE_KEY)


def walk_failures(outcomes: DataFrame) -> DataFrame:
    """The first failing page of each walk that failed.

    A walk fails at a page whose final status is not 200, or at a page after
    the first that was sent without a cursor (the walk restarted from the
    top and would loop). Columns: run_id, lead_id, page_no, status,
    attempts, reason.
    """
    restarted = (F.col("page_no") > 0) & F.col("before_cursor").isNull()
    bad = outcomes.where((F.col("status") != 200) | restarted).select(
        *WALK_KEY,
        F.struct(
            "page_no",
            F.when(F.col("status") != 200, F.col("status")).otherwise(200).alias("status"),
            F.col("attempt").alias("attempts"),
            F.when(F.col("status") != 200, "http_error").otherwise("no_cursor").alias("reason"),
        ).alias("f"),
    )
    return bad.groupBy(*WALK_KEY).agg(F.min("f").alias("f")).select(*WALK_KEY, "f.*")


def landed_pages(pages: DataFrame) -> DataFrame:
    """Status-200 pages a walk lands: those before any restart without a cursor.

    A page after the first sent with no cursor means the walk restarted; it
    and every later page of the walk are left out.
    """
    ok = pages.where("ok")
    restart = (
        ok.where((F.col("page_no") > 0) & F.col("before_cursor").isNull())
        .groupBy(*WALK_KEY)
        .agg(F.min("page_no").alias("_restart"))
    )
    return (
        ok.join(restart, list(WALK_KEY), "left")
        .where(F.col("_restart").isNull() | (F.col("page_no") < F.col("_restart")))
        .drop("_restart")
    )


def records(pages: DataFrame) -> DataFrame:
    """One row per element of each ok page, with ``pos`` and the element ``el``."""
    return pages.where("ok").select(*[c for c in pages.columns if c != "doc"], F.posexplode(J.elements("doc")).alias("pos", "el"))


def backfilled_lead(el: Column | str, requested: Column | str) -> Column:
    """The record's lead id, or the requested lead's when the key is absent.

    An explicit null or a different id is kept: only absence backfills.
    """
    req = F.col(requested) if isinstance(requested, str) else requested
    return F.when(J.has_key(el, "lead_id"), J.text(el, "lead_id")).otherwise(req)


def latest_versions(recs: DataFrame, key: str = "id") -> DataFrame:
    """One row per key: the version from the latest response (received_at, response_id)."""
    return final_attempts(recs, [key], order=("received_at", "response_id"))
