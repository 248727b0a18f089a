"""Reports over the replayed archive: activity volumes, lead histories, retries, run summaries.

Activities here are the distinct ids of records in status-200 activity
pages; when an id was fetched several times the version from the latest
response wins (``received_at``, then ``response_id``). All per-lead and
per-user figures are hash aggregates with map-side partial aggregation, so
a lead holding a large share of the records does not pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions import json as J
from sluice.functions.time import monday_of, parse_instant, utc_date, utc_hour
from sluice.operators.arguments import resolve_arguments, valid_runs
from sluice.operators.leads import lead_hits, search_hits, selected_leads
from sluice.operators.pages import backfilled_lead, landed_pages, latest_versions, page_outcomes, walk_failures
from sluice.operators.ranking import rank_within
from sluice.operators.requests import final_attempts, is_retryable, nominal_backoff
from sluice.operators.skew import spread_join
from sluice.plans.search import search_outcomes, window_lead_ids
from sluice.session import written
from sluice.sources.archive import Archive, distinct_rows, with_doc


def raw_activity_records(activity_log: DataFrame) -> DataFrame:
    """Status-200 page elements with response context, copies of a response not yet removed.

    Columns: response_id, run_id, requested_lead_id, page_no, before_cursor,
    received_at, pos, el (VARIANT).
    """
    pages = with_doc(activity_log.select(
        "response_id", "run_id", "lead_id", "page_no", "status", "before_cursor", "received_at", "body",
    )).where("ok")
    return pages.select(
        "response_id", "run_id", F.col("lead_id").alias("requested_lead_id"), "page_no",
        "before_cursor", "received_at", F.posexplode(J.elements("doc")).alias("pos", "el"),
    )


def activity_records(activity_log: DataFrame, *cols) -> DataFrame:
    """Status-200 page elements projected to ``cols``; copies of a response counted once.

    ``cols`` are column names of ``raw_activity_records`` or expressions over
    ``el``; ``response_id`` and ``pos`` are always kept. The copies are
    dropped after the projection, so the shuffle carries only these narrow
    columns, never the records themselves.
    """
    out = raw_activity_records(activity_log).select("response_id", "pos", *cols)
    return distinct_rows(out, ["response_id", "pos"])


def current_activities(activity_log: DataFrame, fields: dict, kind: str | None = None) -> DataFrame:
    """Latest version of every activity id, with the given projections of its record.

    ``fields`` maps output names to column expressions over ``el`` and the
    response columns; only those narrow columns reach the shuffle. With ``kind``, only
    activities of this ``_type`` are read. Copies of a response are alike,
    so taking the latest version removes them too.
    """
    recs = raw_activity_records(activity_log)
    if kind is not None:
        recs = recs.where(J.text("el", "_type") == kind)
    recs = recs.select(
        "response_id", J.text("el", "id").alias("id"), "run_id", "received_at",
        *[expr.alias(name) for name, expr in fields.items()],
    ).where(F.col("id").isNotNull())
    return latest_versions(recs, "id")


def activity_type_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct activities per organisation, activity day (UTC) and type."""
    a = Archive(spark, folder)
    at = F.coalesce(parse_instant(J.text("el", "activity_at")), parse_instant(J.text("el", "date_created")))
    acts = current_activities(a.activity, {"_type": J.text("el", "_type"), "at": at})
    return (
        acts.join(a.runs.select("run_id", "org_id"), "run_id", "left")
        .groupBy("org_id", utc_date("at").alias("day"), "_type")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def lead_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per lead: distinct activities, types, first and last time, and the latest type."""
    a = Archive(spark, folder)
    acts = current_activities(a.activity, {
        "lead_id": backfilled_lead("el", "requested_lead_id"),
        "_type": J.text("el", "_type"),
        "at": parse_instant(J.text("el", "activity_at")),
    }).where(F.col("lead_id").isNotNull())
    timed = F.col("at").isNotNull()
    return acts.groupBy("lead_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("_type").alias("n_types"),
        F.min("at").alias("first_at"),
        F.max("at").alias("last_at"),
        F.max_by(F.when(timed, F.col("_type")), F.when(timed, F.struct("at", "id"))).alias("last_type"),
    )


def lead_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each lead's status changes in time order, and which one gives the current status."""
    a = Archive(spark, folder)
    at = F.coalesce(parse_instant(J.text("el", "activity_at")), parse_instant(J.text("el", "date_created")))
    acts = current_activities(a.activity, {
        "lead_id": backfilled_lead("el", "requested_lead_id"),
        "_type": J.text("el", "_type"),
        "at": at,
        "old_status": F.coalesce(J.text("el", "old_status_label"), J.text("el", "old_status")),
        "new_status": F.coalesce(J.text("el", "new_status_label"), J.text("el", "new_status")),
    }, kind="LeadStatusChange").where(F.col("lead_id").isNotNull() & F.col("at").isNotNull())
    ranked = rank_within(acts.select("lead_id", "id", "at", "old_status", "new_status"), ["lead_id"], [F.col("at"), F.col("id")], total="n")
    return ranked.select(
        "lead_id", "id", "at", "old_status", "new_status",
        (F.col("pos") + 1).cast("int").alias("seq"), (F.col("pos") == F.col("n") - 1).alias("is_last"),
    )


def call_minutes_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly call counts and talk time per user; durations as numbers, text or nothing."""
    a = Archive(spark, folder)
    day = F.coalesce(
        utc_date(parse_instant(J.text("el", "activity_at"))), utc_date(parse_instant(J.text("el", "date_created"))),
    )
    calls = current_activities(a.activity, {
        "_type": J.text("el", "_type"),
        "user_id": J.text("el", "user_id"),
        "day": day,
        "seconds": J.whole_number(J.field("el", "duration")),
    }, kind="Call").where(F.col("day").isNotNull())
    return calls.groupBy("user_id", monday_of("day").alias("week")).agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.coalesce(F.sum("seconds"), F.lit(0)).cast("long").alias("total_seconds"),
        F.count(F.when(F.col("seconds").isNull(), 1)).alias("no_duration"),
    )


def late_and_future_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Landed records logged long after they happened, dated after the run, or far older than it."""
    a = Archive(spark, folder)
    recs = activity_records(
        a.activity, "run_id", J.text("el", "id").alias("id"),
        parse_instant(J.text("el", "activity_at")).alias("at"),
        parse_instant(J.text("el", "date_created")).alias("created"),
    ).where(F.col("at").isNotNull())
    runs = a.runs.select("run_id", "started_at")
    day = F.expr("INTERVAL 1 DAY")
    flag = (
        F.when(F.col("at") > F.col("started_at"), "future")
        .when(F.col("created") - F.col("at") > day, "late_logged")
        .when(F.col("at") < F.col("started_at") - F.expr("INTERVAL 30 DAYS"), "old")
    )
    return recs.join(runs, "run_id").select("run_id", "response_id", "pos", "id", flag.alias("flag")).where(
        F.col("flag").isNotNull()
    )


def duplicate_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Activities landed by more than one run: reruns and overlapping windows append them again."""
    recs = activity_records(
        Archive(spark, folder).activity, J.text("el", "id").alias("id"), "run_id", "requested_lead_id",
    ).where(F.col("id").isNotNull())
    return (
        recs.groupBy("id")
        .agg(
            F.min("requested_lead_id").alias("lead_id"),
            F.countDistinct("run_id").alias("runs"),
            F.count(F.lit(1)).alias("copies"),
            F.min("run_id").alias("first_run_id"),
            F.max("run_id").alias("last_run_id"),
        )
        .where(F.col("runs") >= 2)
    )


def largest_lead_histories(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The leads with the most distinct activities: the stragglers of any per-lead work."""
    pages = distinct_rows(with_doc(Archive(spark, folder).activity.select(
        "response_id", "run_id", "lead_id", "page_no", "status", "body",
    )).where("ok").select(
        "response_id", "run_id", "lead_id", "page_no", F.transform(J.elements("doc"), lambda e: J.text(e, "id")).alias("ids"),
    ))
    ids = pages.select("lead_id", F.explode("ids").alias("id"))
    acts = ids.where(F.col("id").isNotNull()).groupBy("lead_id").agg(F.countDistinct("id").alias("n_activities"))
    shape = pages.groupBy("lead_id").agg(
        F.countDistinct("run_id", "page_no").alias("n_pages"), F.countDistinct("run_id").alias("n_runs"),
    )
    ranked = shape.join(acts, "lead_id", "left").select(
        "lead_id", F.coalesce("n_activities", F.lit(0)).alias("n_activities"), "n_pages", "n_runs",
    ).orderBy(F.desc("n_activities"), F.asc("lead_id")).limit(top)
    w = Window.orderBy(F.desc("n_activities"), F.asc("lead_id"))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "lead_id", "n_activities", "n_pages", "n_runs")


def _all_responses(a: Archive) -> DataFrame:
    """The three logs as one narrow table: endpoint, key, page, attempt, status, times."""
    search = a.search.select(
        F.lit("search").alias("endpoint"), "response_id", "run_id",
        F.date_format("search_day", "yyyy-MM-dd").alias("request_key"), "page_no", "attempt", "status", "received_at",
    )
    activity = distinct_rows(a.activity.select(
        F.lit("activity").alias("endpoint"), "response_id", "run_id",
        F.col("lead_id").alias("request_key"), "page_no", "attempt", "status", "received_at",
    ))
    detail = a.detail.select(
        F.lit("detail").alias("endpoint"), "response_id", "run_id",
        F.col("lead_id").alias("request_key"), F.lit(None).cast("int").alias("page_no"), "attempt", "status", "received_at",
    )
    return search.unionByName(activity).unionByName(detail)


def retry_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Response statuses per organisation, endpoint and hour, to spot rate limiting and server errors."""
    a = Archive(spark, folder)
    return (
        _all_responses(a).join(a.runs.select("run_id", "org_id"), "run_id", "left")
        .groupBy("org_id", "endpoint", utc_hour("received_at").alias("hour"), "status")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def fetch_with_retry(spark: SparkSession, folder: str) -> DataFrame:
    """Every logical API request: attempts, final status and the nominal backoff slept."""
    out = final_attempts(
        _all_responses(Archive(spark, folder)).drop("received_at"),
        ["endpoint", "run_id", "request_key", "page_no"],
    )
    return out.select(
        "endpoint", "run_id", "request_key", "page_no", F.col("attempt").alias("attempts"),
        F.col("status").alias("final_status"), (F.col("status") == 200).alias("ok"),
        is_retryable("status").alias("retryable"), nominal_backoff("attempt").alias("backoff_s"),
    )


def api_request_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, requests and attempts made against the minimum the data needed."""
    a = Archive(spark, folder)
    resp = _all_responses(a)
    per_run = resp.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.countDistinct("endpoint", "request_key", F.coalesce("page_no", F.lit(-1))).alias("requests"),
        F.countDistinct(F.when(F.col("endpoint") != "activity", F.struct("endpoint", "request_key", "page_no"))).alias("fixed"),
    )
    pages = distinct_rows(with_doc(a.activity.select("response_id", "run_id", "lead_id", "status", "body")).select(
        "response_id", "run_id", "lead_id",
        F.when(F.col("ok"), F.coalesce(F.size(J.elements("doc")), F.lit(0))).otherwise(0).alias("n"),
    ))
    per_lead = pages.groupBy("run_id", "lead_id").agg(F.sum("n").alias("r"))
    sizes = resolve_arguments(a.runs).select("run_id", "activity_page_size")
    need = (
        per_lead.join(sizes, "run_id", "left")
        .groupBy("run_id")
        .agg(F.sum(F.greatest(F.lit(1), F.ceil(F.col("r") / F.coalesce("activity_page_size", F.lit(100))))).alias("act_min"))
    )
    return per_run.join(need, "run_id", "left").select(
        "run_id", "attempts", "requests",
        (F.col("fixed") + F.coalesce("act_min", F.lit(0))).cast("long").alias("minimum"),
        (F.col("attempts") - F.col("requests")).alias("extra_attempts"),
    )


def run_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: unique leads found and rows written per dataset, as metric rows."""
    a = Archive(spark, folder)
    runs = a.search.select("run_id").distinct()
    leads = selected_leads(a.search, a.runs).groupBy("run_id").agg(F.count(F.lit(1)).alias("unique_leads"))
    pages = landed_pages(distinct_rows(with_doc(a.activity.select(
        "response_id", "run_id", "lead_id", "page_no", "status", "before_cursor", "body",
    )).select(
        "response_id", "run_id", "lead_id", "page_no", "before_cursor", "ok",
        F.coalesce(F.size(J.elements("doc")), F.lit(0)).alias("n"),
    )))
    acts = pages.groupBy("run_id").agg(F.sum("n").alias("activities_written"))
    dets = a.detail.where("status = 200").groupBy("run_id").agg(F.count(F.lit(1)).alias("leads_written"))
    wide = runs.join(leads, "run_id", "left").join(acts, "run_id", "left").join(dets, "run_id", "left")
    metrics = ["unique_leads", "activities_written", "leads_written"]
    stacked = wide.select("run_id", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.coalesce(F.col(m), F.lit(0)).cast("long").alias("n")) for m in metrics
    ])).alias("m"))
    return stacked.select("run_id", "m.metric", "m.n")


def run_report(spark: SparkSession, folder: str) -> DataFrame:
    """The summary a run prints at the end: leads, rows landed, failed leads, truncated days."""
    a = Archive(spark, folder)
    out = search_outcomes(a.search)
    search = out.groupBy("run_id").agg(F.count(F.lit(1)).alias("search_pages"))
    last_pages = out.groupBy("run_id", "search_day").agg(F.max_by(F.struct("ok", "next_cursor"), "page_no").alias("l"))
    truncated = last_pages.groupBy("run_id").agg(
        F.count(F.when(F.col("l.ok") & F.col("l.next_cursor").isNotNull(), 1)).alias("truncated_days")
    )
    leads = lead_hits(search_hits(a.search)).groupBy("run_id").agg(F.countDistinct("lead_id").alias("unique_leads"))
    pages = distinct_rows(with_doc(a.activity.select(
        "response_id", "run_id", "lead_id", "page_no", "status", "before_cursor", "body",
    )).where("ok").select(
        "response_id", "run_id", "page_no", "before_cursor", F.coalesce(F.size(J.elements("doc")), F.lit(0)).alias("n"),
    ))
    kept = pages.where(~((F.col("page_no") > 0) & F.col("before_cursor").isNull()))
    rows = kept.groupBy("run_id").agg(F.sum("n").alias("activity_rows"))
    dets = a.detail.where("status = 200").groupBy("run_id").agg(F.countDistinct("lead_id").alias("detail_rows"))
    fails = walk_failures(page_outcomes(a.activity)).groupBy("run_id").agg(F.countDistinct("lead_id").alias("failed_leads"))
    cols = ["search_pages", "unique_leads", "activity_rows", "detail_rows", "failed_leads", "truncated_days"]
    joined = search
    for part in (leads, rows, dets, fails, truncated):
        joined = joined.join(part, "run_id", "left")
    return joined.select("run_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def landed_partition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, runs and distinct ids per dataset, output format and ingest date."""
    a = Archive(spark, folder)
    runs = valid_runs(a.runs).select("run_id", F.col("effective_format").alias("output_format"), utc_date("started_at").alias("ingest_date"))
    acts = activity_records(a.activity, "run_id", J.text("el", "id").alias("id")).select(
        "run_id", "id", F.lit("activities").alias("dataset"))
    leads = a.detail.where("status = 200").select("run_id", F.col("lead_id").alias("id"), F.lit("leads").alias("dataset"))
    return (
        acts.unionByName(leads).join(runs, "run_id")
        .groupBy("dataset", "output_format", "ingest_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("run_id").alias("runs"), F.countDistinct("id").alias("distinct_ids"))
    )


def known_activities(activity_log: DataFrame) -> DataFrame:
    """Distinct (lead_id, id) pairs from every fetch; lead_id backfilled from the request when absent."""
    recs = raw_activity_records(activity_log).select(
        backfilled_lead("el", "requested_lead_id").alias("lead_id"), J.text("el", "id").alias("id"),
    ).where(F.col("id").isNotNull())
    return recs.select("lead_id", "id").distinct()


def activities_of_leads(spark: SparkSession, folder: str) -> DataFrame:
    """The whole known history of each lead a run selected, from every fetch, without cursor losses."""
    a = Archive(spark, folder)
    leads = selected_leads(a.search, a.runs).select("run_id", "lead_id")
    known = written(known_activities(a.activity), "known_activities")
    return spread_join(leads, known, "lead_id", within="id").select("run_id", "lead_id", "id")


# Fixed inputs of the flagship query: the search window and the landing stamp.
WINDOW_START_UTC = "2026-03-10T00:00:00Z"
WINDOW_END_UTC = "2026-03-12T00:00:00Z"
FIXED_INGEST_TS_UTC = "2026-05-01T00:00:00Z"


def window_lead_activities(spark: SparkSession, folder: str) -> DataFrame:
    """All known activities of the leads updated on 2026-03-10 and 2026-03-11, stamped for landing."""
    a = Archive(spark, folder)
    leads = window_lead_ids(a.search, WINDOW_START_UTC, WINDOW_END_UTC)
    acts = current_activities(a.activity, {
        "lead_id": backfilled_lead("el", "requested_lead_id"),
        "_type": J.text("el", "_type"),
        "activity_at": J.text("el", "activity_at"),
    })
    stamp = parse_instant(F.lit(FIXED_INGEST_TS_UTC))
    return acts.join(leads, "lead_id", "left_semi").select(
        "lead_id", "id", "_type", "activity_at",
        stamp.alias("ingest_ts_utc"), utc_date(stamp).alias("ingest_date"),
    )


def email_reply_times(spark: SparkSession, folder: str) -> DataFrame:
    """Each incoming email with the first one sent to the same lead afterwards, by whom, and how soon.

    A reply on the same UTC day is found within that day's emails of the lead;
    otherwise it is the first one of the next day that has any. So a lead with
    a long history is dealt by day and never sorted whole.
    """
    el = F.col("el")
    is_email = J.text(el, "_type") == "Email"
    at = F.coalesce(parse_instant(J.text(el, "activity_at")), parse_instant(J.text(el, "date_created")))
    email = F.struct(
        backfilled_lead(el, "requested_lead_id").alias("lead_id"), at.alias("at"), J.text(el, "direction").alias("direction"),
        J.text(el, "status").alias("status"), J.text(el, "user_id").alias("user_id"),
    )
    recs = raw_activity_records(Archive(spark, folder).activity).select(
        "response_id", "received_at", "pos", J.text(el, "id").alias("id"), F.when(is_email, email).alias("email"),
    ).where("id IS NOT NULL")
    emails = final_attempts(recs, ["id"], order=("received_at", "response_id", "pos")).select("id", "email.*").where(
        "lead_id IS NOT NULL AND at IS NOT NULL"
    )
    sent = F.when((F.col("direction") == "outgoing") & (F.col("status") == "sent"), F.struct("at", "id", "user_id"))
    dated = emails.select("id", "lead_id", "at", "direction", utc_date("at").alias("day"), sent.alias("sent"))
    later = Window.partitionBy("lead_id", "day").orderBy(F.unix_micros("at").desc()).rangeBetween(Window.unboundedPreceding, -1)
    later_days = Window.partitionBy("lead_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    next_days = dated.groupBy("lead_id", "day").agg(F.min("sent").alias("first")).select(
        "lead_id", "day", F.min("first").over(later_days).alias("next_day"),
    )
    answered = dated.withColumn("same_day", F.min("sent").over(later)).where("direction = 'incoming'")
    return answered.join(next_days, ["lead_id", "day"]).withColumn("reply", F.coalesce("same_day", "next_day")).select(
        "id", "lead_id", "at", F.col("reply.id").alias("reply_id"), F.col("reply.user_id").alias("replied_by"),
        ((F.unix_micros("reply.at") - F.unix_micros("at")) / 1_000_000).alias("reply_s"),
    )
