"""The ingest job replayed from the archive, and the landing queries built on it.

``run_ingest`` is the whole job: validate each run's arguments, take the
activity pages each valid run fetched, backfill and stamp the records, and
append them to date-partitioned datasets in the run's output format; land
the detail documents of runs that ask for them; write the failed leads and
the per-run counts. Everything is a Spark plan over the archive; the driver
only decides which formats are present.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions import json as J
from sluice.operators.arguments import details_requested, valid_runs
from sluice.operators.pages import backfilled_lead, landed_pages, page_outcomes, walk_failures
from sluice.operators.requests import final_attempts
from sluice.operators.stamping import landable_activities, record_text, stamp
from sluice.plans.reports import activity_records
from sluice.sinks import merge as M
from sluice.sinks import resumable as R
from sluice.sinks.landing import (
    JSON_MICROS_FORMAT,
    MAX_ROWS_PER_FILE,
    file_row_counts,
    fresh_folder,
    land,
    read_landed,
)
from sluice.sources.archive import Archive, distinct_rows, with_doc

ACTIVITY_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("lead_id", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("_type", T.StringType()),
    T.StructField("activity_at", T.StringType()),
    T.StructField("date_created", T.StringType()),
    T.StructField("record", T.StringType()),
    T.StructField("ingest_ts_utc", T.TimestampType()),
    T.StructField("ingest_date", T.DateType()),
])

LEAD_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("lead_id", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("status_label", T.StringType()),
    T.StructField("date_updated", T.StringType()),
    T.StructField("record", T.StringType()),
    T.StructField("ingest_ts_utc", T.TimestampType()),
    T.StructField("ingest_date", T.DateType()),
])


def landed_activity_pages(a: Archive) -> DataFrame:
    """Distinct status-200 activity pages, without restarted walks and what followed them."""
    return landed_pages(distinct_rows(with_doc(a.activity.select(
        "response_id", "run_id", "lead_id", "page_no", "status", "before_cursor", "body",
    ), texts=True)))


def activity_rows(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """The records of activity pages as landable rows, stamped with their run's start time.

    ``requested_lead_id``, ``response_id`` and ``pos`` tell where each came from.
    """
    recs = pages.select(
        "response_id", "run_id", F.col("lead_id").alias("requested_lead_id"), "texts", F.posexplode(J.elements("doc")).alias("pos", "el"),
    ).withColumn("text", F.get("texts", F.col("pos"))).drop("texts")
    return stamp(landable_activities(recs.join(runs, "run_id")), "started_at")


def lead_rows(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Lead detail documents as landable rows, stamped with their run's start time."""
    return stamp(docs.join(runs, "run_id").select(
        "response_id", "run_id", "lead_id", "started_at", "effective_format",
        J.text("doc", "display_name").alias("display_name"),
        J.text("doc", "status_label").alias("status_label"),
        J.text("doc", "date_updated").alias("date_updated"),
        record_text("doc").alias("record"),
    ), "started_at")


def run_activities(a: Archive, formats: tuple[str, ...] = ("parquet", "json")) -> DataFrame:
    """The activity rows valid runs land, backfilled and stamped with the run's start time."""
    runs = valid_runs(a.runs).where(F.col("effective_format").isin(*formats)).select(
        "run_id", "started_at", "effective_format",
    )
    return activity_rows(landed_activity_pages(a), runs).select(*ACTIVITY_SCHEMA.names, "effective_format")


def final_documents(a: Archive) -> DataFrame:
    """The last detail document that each run received for each lead."""
    docs = with_doc(a.detail.select("response_id", "run_id", "lead_id", "attempt", "status", "body")).where("ok")
    return final_attempts(docs.drop("ok", "status"), ["run_id", "lead_id"])


def run_leads(a: Archive) -> DataFrame:
    """The detail documents runs asking for details land: one per run and lead, stamped."""
    runs = valid_runs(a.runs).where(details_requested()).select("run_id", "started_at", "effective_format")
    return lead_rows(final_documents(a), runs).select(*LEAD_SCHEMA.names, "effective_format")


@dataclass
class IngestOutput:
    """Where one job run landed its datasets, how many rows it wrote to each, and lazy reads of them."""

    root: str
    rows_written: dict[str, int]
    activities: DataFrame
    leads: DataFrame
    failed_leads: DataFrame
    counts: DataFrame


def land_by_format(df: DataFrame, root: str, dataset: str, formats: list[str]) -> int:
    """Append each run's rows to the dataset of its output format, and return how many there were."""
    return sum(
        land(
            df.where(F.col("effective_format") == fmt).drop("effective_format"),
            f"{root}/{fmt}/{dataset}", fmt, MAX_ROWS_PER_FILE[dataset],
            json_timestamp_format=JSON_MICROS_FORMAT,
        )
        for fmt in formats
    )


def read_by_format(spark: SparkSession, root: str, dataset: str, schema: T.StructType) -> DataFrame:
    """A landed dataset over both output formats."""
    parts = [
        read_landed(spark, f"{root}/{fmt}/{dataset}", fmt, schema, json_timestamp_format=JSON_MICROS_FORMAT)
        for fmt in ("parquet", "json")
    ]
    return parts[0].unionByName(parts[1])


def run_ingest(spark: SparkSession, folder: str, root: str) -> IngestOutput:
    """Run the ingest job for every run of the archive, landing under ``root``.

    Runs with invalid arguments make no request and land nothing. When both
    output formats occur, the stamped rows are checkpointed once so the two
    writes do not parse the bodies twice.
    """
    a = Archive(spark, folder)
    formats = sorted(r[0] for r in valid_runs(a.runs).select("effective_format").distinct().collect())
    acts = run_activities(a)
    leads = run_leads(a)
    if len(formats) > 1:
        acts = acts.checkpoint(eager=True)
    written = {"activities": land_by_format(acts, root, "activities", formats), "leads": land_by_format(leads, root, "leads", formats)}
    valid = valid_runs(a.runs).select("run_id")
    failed = walk_failures(page_outcomes(a.activity)).join(valid, "run_id", "left_semi")
    failed.write.mode("append").parquet(f"{root}/failed_leads")
    landed_acts = read_by_format(spark, root, "activities", ACTIVITY_SCHEMA)
    landed_leads = read_by_format(spark, root, "leads", LEAD_SCHEMA)
    counts = (
        landed_acts.groupBy("run_id").agg(F.count(F.lit(1)).alias("activities_written"))
        .join(landed_leads.groupBy("run_id").agg(F.count(F.lit(1)).alias("leads_written")), "run_id", "full")
        .join(spark.read.parquet(f"{root}/failed_leads").groupBy("run_id").agg(F.count(F.lit(1)).alias("failed_leads")), "run_id", "full")
        .na.fill(0)
    )
    return IngestOutput(root, written, landed_acts, landed_leads, spark.read.parquet(f"{root}/failed_leads"), counts)


def ingest_run_activities(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ingest job replayed: the activity rows every valid run landed, read back."""
    return run_ingest(spark, folder, fresh_folder(spark, "ingest")).activities


def ingest_run_leads(spark: SparkSession, folder: str) -> DataFrame:
    """The lead detail dataset the job lands for runs that ask for details, read back."""
    a = Archive(spark, folder)
    root = fresh_folder(spark, "ingest_leads")
    leads = run_leads(a)
    formats = sorted(r[0] for r in valid_runs(a.runs).select("effective_format").distinct().collect())
    land_by_format(leads, root, "leads", formats)
    return read_by_format(spark, root, "leads", LEAD_SCHEMA)


def stamp_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Each activity record stamped with its run's ingestion time and date."""
    a = Archive(spark, folder)
    recs = activity_records(
        a.activity, "run_id",
        F.when(J.has_key("el", "ingest_date"), J.text("el", "ingest_date")).alias("source_stamp"),
    )
    runs = a.runs.select("run_id", "started_at")
    return stamp(recs.join(runs, "run_id", "left"), "started_at").select(
        "response_id", "pos", "run_id", "ingest_ts_utc", "ingest_date", "source_stamp",
    )


def _land_one_format(spark: SparkSession, folder: str, fmt: str, name: str, ts_format: str | None) -> tuple[str, DataFrame]:
    a = Archive(spark, folder)
    root = fresh_folder(spark, name)
    rows = run_activities(a, formats=(fmt,)).drop("effective_format")
    land(rows, root, fmt, MAX_ROWS_PER_FILE["activities"], json_timestamp_format=ts_format)
    return root, read_landed(spark, root, fmt, ACTIVITY_SCHEMA, json_timestamp_format=ts_format)


def land_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Activity records of Parquet runs appended to a date-partitioned Parquet dataset, read back."""
    _, back = _land_one_format(spark, folder, "parquet", "land_parquet", None)
    return back.select("run_id", "id", "ingest_date", "ingest_ts_utc")


def land_json(spark: SparkSession, folder: str) -> DataFrame:
    """Activity records of JSON runs appended as date-partitioned JSON lines, read back.

    JSON lines keep timestamps to the millisecond, as the writer's default
    format does.
    """
    _, back = _land_one_format(spark, folder, "json", "land_json", None)
    return back.select("run_id", "id", "ingest_date", "ingest_ts_utc")


def land_bounded(spark: SparkSession, folder: str) -> DataFrame:
    """Activities and leads landed in files of at most 10,000 and 1,000 rows: one row per file."""
    a = Archive(spark, folder)
    runs = valid_runs(a.runs).select("run_id", "started_at", "effective_format")
    root = fresh_folder(spark, "land_bounded")
    pages = distinct_rows(with_doc(a.activity.select("response_id", "run_id", "lead_id", "status", "body"), texts=True)).where("ok")
    documents = with_doc(a.detail.select("response_id", "run_id", "lead_id", "status", "body")).where("ok")
    outs = []
    for dataset, rows, schema in (("activities", activity_rows(pages, runs), ACTIVITY_SCHEMA), ("leads", lead_rows(documents, runs), LEAD_SCHEMA)):
        path = f"{root}/{dataset}"
        land(rows.select(*schema.names), path, "parquet", MAX_ROWS_PER_FILE[dataset])
        counts = file_row_counts(spark, path, "parquet", schema)
        outs.append(counts.select(F.lit(dataset).alias("dataset"), "ingest_date", "file_rows"))
    return outs[0].unionByName(outs[1])


def read_landed_activities(spark: SparkSession, folder: str, first_day: str = "2026-03-10",
                           last_day: str = "2026-03-20") -> DataFrame:
    """Declare a table over landed Parquet activities, discover its partitions, count a date range.

    The table declares only the columns it reads; the date predicate is a
    partition filter, so only the folders in the range are listed and read.
    """
    root, _ = _land_one_format(spark, folder, "parquet", "read_landed", None)
    table = f"landed_activities_{root.rsplit('/', 1)[-1]}"
    spark.sql(
        f"CREATE TABLE {table} (lead_id STRING, activity_at STRING, _type STRING, ingest_date DATE) "
        f"USING PARQUET PARTITIONED BY (ingest_date) LOCATION '{root}'"
    )
    spark.sql(f"MSCK REPAIR TABLE {table}")
    return (
        spark.table(table)
        .where(F.col("ingest_date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
        .groupBy("ingest_date", "_type")
        .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("lead_id").alias("n_leads"))
    )


RESUMABLE_SCHEMA = T.StructType([T.StructField("response_id", T.LongType()), *ACTIVITY_SCHEMA.fields])


def fetched_activities(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Every record that ``runs`` fetched, restarted walks included, as landable rows with their response."""
    own = log.select("response_id", "run_id", "lead_id", "status", "body").where("status = 200").join(runs.select("run_id"), "run_id", "left_semi")
    return activity_rows(distinct_rows(with_doc(own, texts=True)), runs).select(*RESUMABLE_SCHEMA.names)


def resume_stopped_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """A landing stopped with its second wave written but not committed, then started again.

    ``complete`` tells whether as many records of the row's run are landed as its responses hold.
    """
    a = Archive(spark, folder)
    root = fresh_folder(spark, "resume")
    runs = valid_runs(a.runs).select("run_id", "started_at")

    def stop(wave: int) -> None:
        if wave == 1:
            raise R.StopRequested("stopped before the second commit")

    try:
        R.land_runs(spark, runs, lambda some: fetched_activities(a.activity, some), root, before_commit=stop)
    except R.StopRequested:
        pass
    R.land_runs(spark, runs, lambda some: fetched_activities(a.activity, some), root)
    landed = R.read_runs(spark, root, RESUMABLE_SCHEMA).select("run_id", "response_id", "id")
    sizes = with_doc(a.activity.select("response_id", "run_id", "status", "body")).where("ok").select(
        "response_id", "run_id", F.coalesce(F.size(J.elements("doc")), F.lit(0)).alias("n"),
    )
    expected = distinct_rows(sizes).groupBy("run_id").agg(F.sum("n").alias("expected"))
    complete = landed.groupBy("run_id").agg(F.count(F.lit(1)).alias("n")).join(expected, "run_id").select(
        "run_id", (F.col("n") == F.col("expected")).alias("complete"),
    )
    return landed.join(complete, "run_id")


UPSERT_ACTIVITY_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("lead_id", T.StringType()),
    T.StructField("_type", T.StringType()),
    T.StructField("activity_at", T.StringType()),
    T.StructField("date_updated", T.StringType()),
    T.StructField("first_run_id", T.LongType()),
    T.StructField("last_run_id", T.LongType()),
    T.StructField("times_seen", T.LongType()),
    T.StructField("w_received_at", T.TimestampType()),
    T.StructField("w_response_id", T.LongType()),
])


def _combine_activities(current: DataFrame, fresh: DataFrame) -> DataFrame:
    per_response = fresh.groupBy("id", "response_id").agg(
        F.first("lead_id").alias("lead_id"), F.first("_type").alias("_type"),
        F.first("activity_at").alias("activity_at"), F.first("date_updated").alias("date_updated"),
        F.first("run_id").alias("run_id"), F.first("received_at").alias("received_at"),
    )
    incoming = per_response.select(
        "id", "lead_id", "_type", "activity_at", "date_updated",
        F.col("run_id").alias("first_run_id"), F.col("run_id").alias("last_run_id"),
        F.lit(1).cast("long").alias("times_seen"),
        F.col("received_at").alias("w_received_at"), F.col("response_id").alias("w_response_id"),
    )
    both = current.unionByName(incoming)
    win = F.max_by(
        F.struct("lead_id", "_type", "activity_at", "date_updated", "w_received_at", "w_response_id"),
        F.struct("date_updated", "w_received_at", "w_response_id"),
    )
    return both.groupBy("id").agg(
        win.alias("w"), F.min("first_run_id").alias("first_run_id"), F.max("last_run_id").alias("last_run_id"),
        F.sum("times_seen").alias("times_seen"),
    ).select(
        "id", "w.lead_id", "w._type", "w.activity_at", "w.date_updated", "first_run_id", "last_run_id",
        "times_seen", "w.w_received_at", "w.w_response_id",
    )


UPSERT_ACTIVITY_FIELDS = ("id", "lead_id", "_type", "activity_at", "date_updated")


def upsert_activity_batch(spark: SparkSession, root: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of activity rows into the current table keyed by id.

    The batch has response_id, run_id, received_at and the text fields
    id, lead_id, _type, activity_at, date_updated; rows without an id are ignored.
    """
    rows = batch.select("response_id", "run_id", "received_at", *UPSERT_ACTIVITY_FIELDS).where(F.col("id").isNotNull())
    return M.merge(spark, root, rows, UPSERT_ACTIVITY_SCHEMA, _combine_activities)


def upsert_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Every run's activities merged into one current table keyed by id, merged twice to show idempotence."""
    a = Archive(spark, folder)
    root = fresh_folder(spark, "upsert_activities")
    batch = activity_records(
        a.activity, "run_id", "received_at",
        J.text("el", "id").alias("id"),
        backfilled_lead("el", "requested_lead_id").alias("lead_id"),
        J.text("el", "_type").alias("_type"),
        J.text("el", "activity_at").alias("activity_at"),
        J.text("el", "date_updated").alias("date_updated"),
    )
    upsert_activity_batch(spark, root, batch)
    table = upsert_activity_batch(spark, root, batch)
    return table.drop("w_received_at", "w_response_id")


UPSERT_LEAD_SCHEMA = T.StructType([
    T.StructField("lead_id", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("status_label", T.StringType()),
    T.StructField("date_updated", T.StringType()),
    T.StructField("n_contacts", T.IntegerType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("w_received_at", T.TimestampType()),
    T.StructField("w_response_id", T.LongType()),
    T.StructField("body_hashes", T.ArrayType(T.StringType())),
])


def _combine_leads(current: DataFrame, fresh: DataFrame) -> DataFrame:
    incoming = fresh.select(
        "lead_id", "display_name", "status_label", "date_updated", "n_contacts", "run_id",
        F.col("received_at").alias("w_received_at"), F.col("response_id").alias("w_response_id"),
        F.array("body_hash").alias("body_hashes"),
    )
    both = current.unionByName(incoming)
    win = F.max_by(
        F.struct("display_name", "status_label", "date_updated", "n_contacts", "run_id", "w_received_at", "w_response_id"),
        F.struct("w_received_at", "w_response_id"),
    )
    return both.groupBy("lead_id").agg(
        win.alias("w"), F.array_distinct(F.flatten(F.collect_list("body_hashes"))).alias("body_hashes"),
    ).select(
        "lead_id", "w.display_name", "w.status_label", "w.date_updated", "w.n_contacts", "w.run_id",
        "w.w_received_at", "w.w_response_id", "body_hashes",
    )


def upsert_lead_details(spark: SparkSession, folder: str) -> DataFrame:
    """One current detail document per lead, merged from every run's details (merged twice)."""
    a = Archive(spark, folder)
    root = fresh_folder(spark, "upsert_leads")
    docs = a.detail.where("status = 200").select(
        "response_id", "run_id", "lead_id", "received_at", F.sha2("body", 256).alias("body_hash"), J.parse("body").alias("doc"),
    )
    batch = docs.select(
        "response_id", "run_id", "lead_id", "received_at", "body_hash",
        J.text("doc", "display_name").alias("display_name"),
        J.text("doc", "status_label").alias("status_label"),
        J.text("doc", "date_updated").alias("date_updated"),
        F.coalesce(F.size(J.elements("doc", "contacts")), F.lit(0)).cast("int").alias("n_contacts"),
    )
    M.merge(spark, root, batch, UPSERT_LEAD_SCHEMA, _combine_leads)
    table = M.merge(spark, root, batch, UPSERT_LEAD_SCHEMA, _combine_leads)
    return table.select(
        "lead_id", "display_name", "status_label", "date_updated", "n_contacts", "run_id",
        F.size("body_hashes").cast("long").alias("versions"),
    )


__all__ = [
    "run_ingest", "ingest_run_activities", "ingest_run_leads", "stamp_ingest", "land_parquet", "land_json",
    "land_bounded", "read_landed_activities", "resume_stopped_ingest", "upsert_activities", "upsert_lead_details",
]
