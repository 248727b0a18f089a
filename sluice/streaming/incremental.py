"""Structured Streaming jobs over the response logs.

Each job reads log tables as file streams, keeps its progress (source
offsets and any state) in a checkpoint folder, and appends to a file sink
whose commit log makes every micro-batch land exactly once. Stopping a job
and starting it again from the same checkpoint neither loses nor repeats
rows. ``trigger(availableNow=True)`` drains what is there and stops, which
is how a scheduled incremental run uses it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import json as J
from sluice.functions.time import utc_date
from sluice.operators.pages import backfilled_lead
from sluice.operators.requests import is_final_failure
from sluice.sinks.landing import fresh_folder
from sluice.sources.archive import ACTIVITY, DETAIL, SEARCH, with_doc


def table_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A log table read as a stream of new files, with the table's own schema.

    The table may be one Parquet file or a folder of them; a file source
    needs a glob in the first case, and a one-character class matches the
    exact name either way. ``files_per_batch`` caps the files of one batch.
    """
    base = folder.rstrip("/")
    schema = spark.read.parquet(f"{base}/{name}.parquet").schema
    pattern = f"{base}/[{name[0]}]{name[1:]}.parquet"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(pattern)


def drain(df: DataFrame, sink: str, checkpoint: str, partition_by: list[str] | None = None) -> None:
    """Run a streaming query until the source has nothing new, appending to a Parquet sink."""
    w = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    q = w.trigger(availableNow=True).start(sink)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def activity_rows_stream(responses: DataFrame) -> DataFrame:
    """Landable activity rows from a stream of activity responses.

    Each response is first reduced to an array of narrow record structs,
    then copies are dropped with streaming deduplication on
    ``response_id``; the state holds one key per response ever seen, so a
    copy arriving in any later batch is still recognised, and the shuffle
    carries the narrow structs instead of the bodies.
    """
    pages = with_doc(responses.where("status = 200"))
    narrow = pages.select(
        "response_id", "run_id", "received_at",
        F.transform(J.elements("doc"), lambda e: F.struct(
            backfilled_lead(e, "lead_id").alias("lead_id"),
            J.text(e, "id").alias("id"), J.text(e, "_type").alias("_type"),
            J.text(e, "activity_at").alias("activity_at"),
        )).alias("recs"),
    ).dropDuplicates(["response_id"])
    return narrow.select(
        "response_id", "run_id", utc_date("received_at").alias("ingest_date"), F.explode("recs").alias("r"),
    ).select("response_id", "run_id", "r.lead_id", "r.id", "r._type", "r.activity_at", "ingest_date")


def ingest_activities_incrementally(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Stream the activity log into ``root``/activities, resuming from ``root``/_checkpoint."""
    stream = activity_rows_stream(table_stream(spark, folder, ACTIVITY))
    drain(stream, f"{root}/activities", f"{root}/_checkpoint", ["ingest_date"])
    return spark.read.parquet(f"{root}/activities")


def incremental_activity_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The activity log streamed into the landed dataset, stopped and restarted from its checkpoint."""
    root = fresh_folder(spark, "incremental")
    ingest_activities_incrementally(spark, folder, root)
    # A second start from the same checkpoint finds nothing new and lands nothing.
    landed = ingest_activities_incrementally(spark, folder, root)
    return landed.select("response_id", "run_id", "lead_id", "id", "_type", "activity_at", "ingest_date")


def lead_hits_stream(search: DataFrame) -> DataFrame:
    """Every lead hit of a stream of search responses, in narrow columns."""
    pages = with_doc(search.where("status = 200"))
    hits = pages.select(
        "response_id", "run_id", "search_day", "received_at",
        F.posexplode(J.elements("doc")).alias("pos", "el"),
    ).where((J.text("el", "__object_type") == "lead") & J.text("el", "id").isNotNull())
    return hits.select(J.text("el", "id").alias("lead_id"), "received_at", "response_id", "pos", "run_id", "search_day")


def land_lead_hits(spark: SparkSession, folder: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Land the hits of all new files of the search log under ``root`` and return each lead's first.

    The checkpoint lands every hit once. Which hit is first is decided when
    the landed hits are read, so a file that comes late still counts.
    """
    hits = lead_hits_stream(table_stream(spark, folder, SEARCH, files_per_batch))
    drain(hits, f"{root}/hits", f"{root}/_checkpoint")
    first = F.min(F.struct("received_at", "response_id", "pos", "run_id", "search_day")).alias("f")
    return spark.read.schema(hits.schema).parquet(f"{root}/hits").groupBy("lead_id").agg(first).select(
        "lead_id", F.col("f.received_at").alias("first_seen_at"), F.col("f.run_id").alias("first_run_id"),
        F.col("f.search_day").alias("first_search_day"))


def stream_new_leads(spark: SparkSession, folder: str) -> DataFrame:
    """First sighting of every lead across all runs, from the search log read as a stream that stops and resumes."""
    root = fresh_folder(spark, "new_leads")
    land_lead_hits(spark, folder, root)
    return land_lead_hits(spark, folder, root)


def failures_stream(search: DataFrame, activity: DataFrame, detail: DataFrame) -> DataFrame:
    """Requests that failed for good, from streams of the three response logs."""
    cols = ["endpoint", "response_id", "run_id", "request_key", "page_no", "status", "attempt", "received_at"]
    s = search.select(F.lit("search").alias("endpoint"), "response_id", "run_id",
                      F.date_format("search_day", "yyyy-MM-dd").alias("request_key"), "page_no", "status", "attempt", "received_at")
    a = activity.select(F.lit("activity").alias("endpoint"), "response_id", "run_id",
                        F.col("lead_id").alias("request_key"), "page_no", "status", "attempt", "received_at")
    d = detail.select(F.lit("detail").alias("endpoint"), "response_id", "run_id",
                      F.col("lead_id").alias("request_key"), F.lit(None).cast("int").alias("page_no"), "status", "attempt", "received_at")
    failures = s.unionByName(a).unionByName(d).where(is_final_failure("status", "attempt"))
    return failures.dropDuplicates(["endpoint", "response_id"]).select(*cols)


def stream_request_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Every request that failed for good, reported once across restarts."""
    root = fresh_folder(spark, "failures")
    for _ in range(2):
        stream = failures_stream(*(table_stream(spark, folder, t) for t in (SEARCH, ACTIVITY, DETAIL)))
        drain(stream, f"{root}/failures", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/failures")
