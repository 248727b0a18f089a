"""Queries over the lead-search side of the ingest job.

Each function takes a SparkSession and an archive folder and returns a lazy
DataFrame. The search log is small next to the activity log (one page per
day and cursor), so these plans are dominated by the JSON parse of the
pages, which runs map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions import json as J
from sluice.functions.time import local_midnight_utc, parse_instant
from sluice.operators.arguments import resolve_arguments, valid_runs, window_days
from sluice.operators.leads import HIT_ORDER, ended_runs, first_n, first_seen, lead_hits, search_hits, selected_leads
from sluice.operators.requests import final_attempts
from sluice.sources.archive import Archive, with_doc

SEARCH_PAGE_KEY = ("run_id", "search_day", "page_no")


def validate_run_arguments(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's raw arguments resolved to its effective settings, or the reason it cannot start."""
    r = resolve_arguments(Archive(spark, folder).runs)
    return r.select(
        "run_id", "valid", "reason", "window_start", "window_end", "n_days",
        "search_page_size", "activity_page_size", "details",
        F.col("effective_format").alias("output_format"),
    )


def search_days(runs: DataFrame, orgs: DataFrame) -> DataFrame:
    """Each valid run's days with their bounds in UTC and the limits of its search."""
    zoned = valid_runs(runs).join(orgs.select("org_id", "time_zone"), "org_id", "left")
    start = local_midnight_utc("search_day", "time_zone")
    return window_days(zoned).select(
        "run_id", "search_day",
        start.alias("day_start_utc"),
        F.timestamp_micros(F.unix_micros(start) + 86_400_000_000).alias("day_end_utc"),
        "search_page_size", "max_pages",
    )


def day_slices(spark: SparkSession, folder: str) -> DataFrame:
    """One row per valid run and day of its window, with the day's bounds in UTC for the org's zone."""
    a = Archive(spark, folder)
    return search_days(a.runs, a.orgs).drop("search_page_size", "max_pages")


def search_outcomes(search_log: DataFrame) -> DataFrame:
    """Final attempt of each search page request, with its hit count and next cursor."""
    pages = with_doc(search_log.select("response_id", *SEARCH_PAGE_KEY, "attempt", "status", "body"))
    cur = J.string_value("doc", "cursor")
    facts = pages.select(
        "response_id", *SEARCH_PAGE_KEY, "attempt", "status", "ok",
        F.when(F.col("ok"), F.coalesce(F.size(J.elements("doc")), F.lit(0))).otherwise(0).cast("int").alias("n_hits"),
        F.when(F.col("ok") & (cur != ""), cur).alias("next_cursor"),
    )
    return final_attempts(facts, SEARCH_PAGE_KEY)


def search_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's final search page chain per day: one outcome per page after retries."""
    out = search_outcomes(Archive(spark, folder).search)
    top = F.max("page_no").over(Window.partitionBy("run_id", "search_day"))
    return out.select(
        *SEARCH_PAGE_KEY,
        F.col("attempt").alias("attempts"), "status", "ok", "n_hits", "next_cursor",
        ((F.col("ok") & F.col("next_cursor").isNull()) | (F.col("page_no") == top)).alias("last_page"),
    )


def unnest_search_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Every hit of every successful search page, in arrival order, values as sent."""
    return search_hits(Archive(spark, folder).search).select(
        "run_id", "search_day", "page_no", "pos", "id", "object_type", "date_updated", "has_type_key",
    )


def select_lead_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Search hits that are leads, with their arrival order; repeats stay."""
    hits = search_hits(Archive(spark, folder).search)
    leads = hits.where((F.col("object_type") == "lead") & (F.col("id_kind") == "string"))
    return lead_hits(leads).select("run_id", "search_day", "page_no", "pos", "lead_id")


def distinct_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's lead hits deduplicated at first arrival, ranked by arrival."""
    firsts = first_seen(lead_hits(search_hits(Archive(spark, folder).search)), ["run_id"], "lead_id", HIT_ORDER)
    return firsts.select("run_id", "lead_id", "seq", "search_day", "page_no", "pos")


def first_n_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's first N distinct leads, or all when its limit is zero or less."""
    a = Archive(spark, folder)
    return selected_leads(a.search, a.runs).select("run_id", "lead_id", "seq")


def cap_pages_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Search hits cut to the first max_pages pages of the run's page size per day."""
    a = Archive(spark, folder)
    hits = search_hits(a.search)
    runs = resolve_arguments(a.runs).select("run_id", "search_page_size", "max_pages")
    n = F.row_number().over(Window.partitionBy("run_id", "search_day").orderBy("page_no", "pos")) - 1
    numbered = hits.withColumn("_n", n).join(runs, "run_id")
    cap = F.col("search_page_size").cast("long") * F.col("max_pages")
    return numbered.where((F.col("max_pages") > 0) & (F.col("_n") < cap)).select(
        "run_id", "search_day", "page_no", "pos", "id", "object_type",
    )


def updated_in_window(spark: SparkSession, folder: str) -> DataFrame:
    """Each lead hit's update time checked against the local day it was searched for."""
    a = Archive(spark, folder)
    hits = search_hits(a.search).where(F.col("object_type") == "lead")
    zones = a.runs.select("run_id", "org_id").join(a.orgs.select("org_id", "time_zone"), "org_id", "left")
    start = local_midnight_utc("search_day", "time_zone")
    end = F.timestamp_micros(F.unix_micros(start) + 86_400_000_000)
    at = parse_instant("date_updated")
    return hits.join(zones, "run_id", "left").select(
        "run_id", "search_day", "page_no", "pos", F.col("id").alias("lead_id"),
        at.alias("updated_at"),
        F.when(at < start, "before").when(at >= end, "after").when(at.isNotNull() & start.isNotNull(), "in").alias("position"),
    )


def daily_hit_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Lead hits fetched per run and window day, with the running total; empty days included."""
    a = Archive(spark, folder)
    searched = a.search.select("run_id").distinct()
    runs = resolve_arguments(a.runs.join(searched, "run_id", "left_semi"))
    days = window_days(runs).select("run_id", "search_day")
    per_day = (
        search_hits(a.search).where(F.col("object_type") == "lead")
        .groupBy("run_id", "search_day").agg(F.count(F.lit(1)).alias("fetched"))
    )
    w = Window.partitionBy("run_id").orderBy("search_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        days.join(per_day, ["run_id", "search_day"], "left")
        .select("run_id", "search_day", F.coalesce("fetched", F.lit(0)).alias("fetched"))
        .withColumn("total", F.sum("fetched").over(w))
    )


def truncated_search_days(spark: SparkSession, folder: str) -> DataFrame:
    """Search days a run cut short at its page cap: leads beyond it were never seen."""
    a = Archive(spark, folder)
    out = search_outcomes(a.search)
    hits = out.groupBy("run_id", "search_day").agg(
        F.count(F.lit(1)).cast("int").alias("pages"),
        F.max_by(F.struct("ok", "next_cursor"), "page_no").alias("last"),
    )
    all_hits = search_hits(a.search).groupBy("run_id", "search_day").agg(F.count(F.lit(1)).alias("hits"))
    runs = a.runs.select("run_id", "max_pages")
    return (
        hits.join(runs, "run_id")
        .where(F.col("last.ok") & F.col("last.next_cursor").isNotNull() & (F.col("pages") == F.col("max_pages")))
        .join(all_hits, ["run_id", "search_day"], "left")
        .select("run_id", "search_day", "pages", F.coalesce("hits", F.lit(0)).alias("hits"))
    )


def approx_unique_leads_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct leads found per organisation and search day (HyperLogLog++, 1% rsd)."""
    a = Archive(spark, folder)
    hits = lead_hits(search_hits(a.search)).join(a.runs.select("run_id", "org_id"), "run_id", "left")
    return hits.groupBy("org_id", "search_day").agg(
        F.approx_count_distinct("lead_id", rsd=0.01).cast("double").alias("approx_leads")
    )


def covered_days(a: Archive) -> DataFrame:
    """(org_id, search_day) that some run searched completely, after the day was over.

    A run covers nothing when it has a lead limit, when a page of it failed for
    good, or when it met a lead without an id, which ends the job early.
    """
    pages = with_doc(a.search.select("response_id", *SEARCH_PAGE_KEY, "attempt", "status", "body"))
    cursor = J.text("doc", "cursor")
    last = final_attempts(
        pages.select("response_id", *SEARCH_PAGE_KEY, "attempt", F.coalesce(cursor != "", F.lit(False)).alias("goes_on")),
        SEARCH_PAGE_KEY,
    )
    days = last.groupBy("run_id", "search_day").agg(F.max_by("goes_on", "page_no").alias("cut_short"))
    runs = a.runs.where("lead_limit <= 0").join(a.orgs.select("org_id", "time_zone"), "org_id")
    return (
        days.where(~F.col("cut_short")).join(ended_runs(a.search), "run_id", "left_anti")
        .join(runs.select("run_id", "org_id", "time_zone", "started_at"), "run_id")
        .where(F.col("started_at") >= local_midnight_utc(F.date_add("search_day", 1), "time_zone"))
        .select("org_id", "search_day").distinct()
    )


def plan_backfill_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Date windows per organisation that no run searched completely, to start catch-up runs with."""
    a = Archive(spark, folder)
    orgs = a.runs.join(a.orgs.select("org_id"), "org_id", "left_semi").select("run_id", "org_id")
    span = a.search.select("run_id", "search_day").join(orgs, "run_id").groupBy("org_id").agg(
        F.min("search_day").alias("first_day"), F.max("search_day").alias("last_day"),
    )
    days = span.select("org_id", F.explode(F.sequence("first_day", "last_day")).alias("search_day"))
    gaps = days.join(covered_days(a), ["org_id", "search_day"], "left_anti")
    # Days in a row minus their rank give the same date, so it names their stretch.
    rank = F.row_number().over(Window.partitionBy("org_id").orderBy("search_day"))
    return gaps.withColumn("stretch", F.date_sub("search_day", rank)).groupBy("org_id", "stretch").agg(
        F.min("search_day").alias("start_date"), F.max("search_day").alias("end_date"), F.count(F.lit(1)).cast("int").alias("n_days"),
    ).drop("stretch")


def window_lead_ids(search_log: DataFrame, start_utc: str, end_utc: str) -> DataFrame:
    """Distinct lead ids of hits whose update time lies in ``[start_utc, end_utc)``.

    Bounds are ISO-8601 instants with an offset, e.g. ``2026-03-10T00:00:00Z``.
    """
    at = parse_instant("date_updated")
    lo, hi = parse_instant(F.lit(start_utc)), parse_instant(F.lit(end_utc))
    hits = lead_hits(search_hits(search_log))
    return hits.where((at >= lo) & (at < hi)).select("lead_id").distinct()


__all__ = [
    "validate_run_arguments", "day_slices", "search_scan", "unnest_search_hits", "select_lead_ids",
    "distinct_first_seen", "first_n_leads", "cap_pages_per_day", "updated_in_window",
    "daily_hit_totals", "plan_backfill_windows", "truncated_search_days", "approx_unique_leads_per_day", "first_n",
]
