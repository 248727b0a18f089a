"""Queries over the activity paging of the ingest job.

The activity log is the largest table. Each plan parses bodies once
(map-side), projects the few fields it needs, and only then deduplicates
copies and shuffles, so shuffles carry narrow rows instead of JSON bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import json as J
from sluice.functions.time import parse_instant
from sluice.operators.pages import (
    WALK_KEY,
    backfilled_lead,
    cursor_source,
    cursor_text,
    page_outcomes,
    walk_failures,
)
from sluice.operators.keyset import keyset_pages
from sluice.operators.pages import latest_versions
from sluice.operators.requests import final_attempts
from sluice.plans.reports import activity_records
from sluice.sources.archive import Archive, distinct_rows, with_doc


def activity_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One outcome per activity page request after retries: records, has_more, cursor."""
    out = page_outcomes(Archive(spark, folder).activity)
    return out.select(
        "run_id", "lead_id", "page_no", F.col("attempt").alias("attempts"), "status", "ok",
        "n_records", "has_more", "before_cursor", "next_cursor",
    )


def _records(activity_log: DataFrame) -> DataFrame:
    """Status-200 page elements before deduplication, narrow columns plus ``el`` and its text."""
    pages = with_doc(activity_log.select(
        "response_id", "run_id", "lead_id", "page_no", "status", "before_cursor", "received_at", "body",
    ), texts=True)
    return pages.where("ok").select(
        "response_id", "run_id", F.col("lead_id").alias("requested_lead_id"), "page_no",
        "before_cursor", "received_at", "texts", F.posexplode(J.elements("doc")).alias("pos", "el"),
    ).withColumn("text", F.get("texts", F.col("pos"))).drop("texts")


def unnest_activity_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of each successful activity page, in page order, as JSON text."""
    recs = _records(Archive(spark, folder).activity).select(
        "response_id", "run_id", F.col("requested_lead_id").alias("lead_id"), "page_no", "pos",
        J.text("el", "id").alias("id"), F.col("text").alias("record"),
    )
    return distinct_rows(recs, ["response_id", "pos"])


def backfill_parent_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's lead id, backfilled from the request only when the key is absent."""
    recs = _records(Archive(spark, folder).activity)
    own = J.text("el", "lead_id")
    req = F.col("requested_lead_id")
    source = (
        F.when(~J.has_key("el", "lead_id"), "absent")
        .when(F.is_variant_null(J.field("el", "lead_id")), "null")
        .when(own == req, "same")
        .otherwise("other")
    )
    out = recs.select(
        "response_id", "pos", "requested_lead_id",
        backfilled_lead("el", "requested_lead_id").alias("lead_id"), source.alias("source"),
    )
    return distinct_rows(out, ["response_id", "pos"])


def _page_cursors(activity_log: DataFrame) -> DataFrame:
    """Distinct status-200 responses with their cursor facts.

    The facts, including ``tied`` (records sharing the last record's time
    text, computed only for pages with more to come), are derived from the
    body before copies are dropped, so the dedup shuffle carries no bodies.
    """
    pages = with_doc(activity_log.select(
        "response_id", "run_id", "lead_id", "page_no", "status", "before_cursor", "body",
    )).where("ok")
    data = J.elements("doc")
    last = F.element_at(data, -1)
    hm = J.field("doc", "has_more")
    more = F.coalesce((F.schema_of_variant(hm) == "BOOLEAN") & F.try_variant_get(hm, "$", "boolean"), F.lit(False))
    facts = pages.select(
        "response_id", "run_id", "lead_id", "page_no", "before_cursor",
        F.coalesce(F.size(data), F.lit(0)).alias("n"),
        F.when(F.size(data) > 0, cursor_text(last)).alias("cursor"),
        F.when(F.size(data) > 0, cursor_source(last)).alias("source"),
        F.when(F.size(data) > 0, J.text(last, "id")).alias("last_record_id"),
        more.alias("has_more"),
        data.alias("_data"),
    )
    tied = F.when(
        F.col("has_more") & F.col("cursor").isNotNull(),
        F.size(F.filter("_data", lambda x: cursor_text(x) == F.col("cursor"))),
    )
    return distinct_rows(facts.withColumn("tied", tied.cast("int")).drop("_data"))


def next_cursor(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's next cursor from its last record, checked against what the next request sent."""
    pages = _page_cursors(Archive(spark, folder).activity)
    sent = pages.select(
        "run_id", "lead_id", (F.col("page_no") - 1).alias("page_no"), F.col("before_cursor").alias("sent_next"),
    ).groupBy("run_id", "lead_id", "page_no").agg(F.max("sent_next").alias("sent_next"))
    return (
        pages.where(F.col("n") > 0)
        .join(sent, ["run_id", "lead_id", "page_no"], "left")
        .select(
            "response_id", "run_id", "lead_id", "page_no", "cursor", "source", "sent_next",
            F.when(F.col("cursor").isNotNull() & F.col("sent_next").isNotNull(), F.col("cursor") == F.col("sent_next")).alias("matches"),
        )
    )


def cursor_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Walks that had no usable cursor and restarted from the first page."""
    pages = _page_cursors(Archive(spark, folder).activity)
    prev = pages.select(
        "run_id", "lead_id", (F.col("page_no") + 1).alias("page_no"),
        F.col("before_cursor").alias("prev_cursor"), F.col("last_record_id").alias("prev_last_id"),
    )
    joined = pages.join(prev, ["run_id", "lead_id", "page_no"], "left")
    kind = (
        F.when((F.col("page_no") > 0) & F.col("before_cursor").isNull(), "missing")
        .when((F.col("page_no") > 0) & (F.col("before_cursor") == F.col("prev_cursor")), "repeated")
    )
    errs = joined.select(
        "run_id", "lead_id",
        F.struct("page_no", kind.alias("kind"), F.col("prev_last_id").alias("last_record_id")).alias("e"),
        kind.alias("k"),
    ).where(F.col("k").isNotNull())
    return errs.groupBy(*WALK_KEY).agg(F.min("e").alias("e")).select(*WALK_KEY, "e.*")


def page_boundary_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Pages that end on a time shared by other records, where the strict cursor may skip records."""
    pages = _page_cursors(Archive(spark, folder).activity)
    return pages.where(F.col("tied") >= 2).select("response_id", "run_id", "lead_id", "page_no", "cursor", "tied")


def failed_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Leads whose activity fetch failed in a run, with the failing page, while others went on."""
    out = page_outcomes(Archive(spark, folder).activity)
    fails = walk_failures(out)
    kept = (
        out.join(fails.select(*WALK_KEY, F.col("page_no").alias("fail_page")), list(WALK_KEY))
        .where((F.col("page_no") < F.col("fail_page")) & (F.col("status") == 200))
        .groupBy(*WALK_KEY).agg(F.count(F.lit(1)).cast("int").alias("pages_kept"))
    )
    return (
        fails.join(kept, list(WALK_KEY), "left")
        .select(*WALK_KEY, "page_no", "status", "attempts", "reason", F.coalesce("pages_kept", F.lit(0)).alias("pages_kept"))
    )


def detail_outcomes(detail_log: DataFrame) -> DataFrame:
    """Final attempt of each (run_id, lead_id) detail request."""
    return final_attempts(
        detail_log.select("response_id", "run_id", "lead_id", "attempt", "status"), ["run_id", "lead_id"],
    )


def isolate_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's fetched leads split into ok and failed, with the records kept from failed ones."""
    a = Archive(spark, folder)
    out = page_outcomes(a.activity)
    fails = walk_failures(out).select(*WALK_KEY, F.col("page_no").alias("fail_page"))
    per_walk = (
        out.join(fails, list(WALK_KEY), "left")
        .groupBy(*WALK_KEY)
        .agg(
            F.max(F.col("fail_page").isNotNull()).alias("failed"),
            F.sum(F.when((F.col("status") == 200) & (F.col("fail_page").isNull() | (F.col("page_no") < F.col("fail_page"))), F.col("n_records")).otherwise(0)).alias("records_kept"),
        )
    )
    details = detail_outcomes(a.detail).select(*WALK_KEY, F.col("status").alias("detail_status"))
    return per_walk.join(details, list(WALK_KEY), "left").select(
        *WALK_KEY, F.when(F.col("failed"), "failed").otherwise("ok").alias("outcome"),
        F.col("records_kept").cast("long").alias("records_kept"), "detail_status",
    )


def leads_without_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Leads whose first activity page came back empty, and whether their detail still landed."""
    a = Archive(spark, folder)
    pages = with_doc(a.activity.where("page_no = 0").select("run_id", "lead_id", "page_no", "status", "body"))
    empty = pages.where(F.col("ok") & (F.coalesce(F.size(J.elements("doc")), F.lit(0)) == 0)).select(*WALK_KEY).distinct()
    detail_ok = a.detail.where("status = 200").select(*WALK_KEY).distinct().withColumn("detail_ok", F.lit(True))
    return empty.join(detail_ok, list(WALK_KEY), "left").select(
        *WALK_KEY, F.coalesce("detail_ok", F.lit(False)).alias("detail_ok"),
    )


def lost_activity_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Activities a complete walk missed although other fetches show they existed when it ran."""
    a = Archive(spark, folder)
    out = page_outcomes(a.activity)
    restarted = (F.col("page_no") > 0) & F.col("before_cursor").isNull()
    complete = (
        out.groupBy(*WALK_KEY)
        .agg(
            F.min(F.col("status") == 200).alias("all_ok"),
            F.max(restarted).alias("restarted"),
            F.max_by("has_more", "page_no").alias("last_has_more"),
        )
        .where(F.col("all_ok") & ~F.col("restarted") & ~F.coalesce(F.col("last_has_more"), F.lit(False)))
        .select(*WALK_KEY)
        .join(a.runs.select("run_id", "started_at"), "run_id")
    )
    recs = _records(a.activity).select(
        "run_id", F.col("requested_lead_id").alias("lead_id"),
        J.text("el", "id").alias("id"), parse_instant(J.text("el", "date_created")).alias("created"),
    ).where(F.col("id").isNotNull())
    seen = recs.select("run_id", "lead_id", "id").distinct()
    known = recs.groupBy("lead_id", "id").agg(F.min("created").alias("created"))
    expected = complete.join(known, "lead_id").where(F.col("created") <= F.col("started_at"))
    return expected.join(seen, ["run_id", "lead_id", "id"], "left_anti").select("run_id", "lead_id", "id")


KEYSET_PAGE_SIZE = 20


def keyset_page(spark: SparkSession, folder: str) -> DataFrame:
    """Every lead's known history paged newest first with a strict time cursor, 20 per page.

    Records that tie with a page's last time and did not fit on it get no
    page: they are the records the API's strict cursor skips.
    """
    recs = activity_records(
        Archive(spark, folder).activity, J.text("el", "id").alias("id"), "received_at",
        backfilled_lead("el", "requested_lead_id").alias("lead_id"),
        parse_instant(cursor_text("el")).alias("t"),
    ).where(F.col("id").isNotNull())
    history = latest_versions(recs, "id").where(F.col("lead_id").isNotNull() & F.col("t").isNotNull())
    paged = keyset_pages(history.select("lead_id", "id", "t"), "lead_id", "t", "id", KEYSET_PAGE_SIZE)
    return paged.select("lead_id", "id", "t", "page_no", "rank")
