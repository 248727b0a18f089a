"""A current table of all activities, begun from received responses and followed through the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import json as J
from sluice.functions.time import MICROS_PER_DAY
from sluice.operators.requests import final_attempts
from sluice.operators.stamping import backfilled_text
from sluice.sinks.landing import fresh_folder
from sluice.sinks.replica import CHANGES, ReplicatedTable
from sluice.sources.archive import Archive, with_doc

COLUMNS = [name.split()[0] for name in CHANGES.split(", ")]


def archived_changes(a: Archive) -> DataFrame:
    """The last received version of each activity, as the change that set its whole record.

    It comes after all changes up to the moment it was received.
    """
    pages = with_doc(a.activity.select("response_id", "lead_id", "status", "received_at", "body"), texts=True).where("ok")
    found = pages.select("response_id", "lead_id", "received_at", "texts", F.posexplode(J.elements("doc")).alias("pos", "el"))
    versions = found.select(J.text("el", "id").alias("id"), F.col("received_at").alias("at"), F.col("response_id").alias("number"), "pos",
                            backfilled_text("el", "lead_id", F.get("texts", F.col("pos"))).alias("value")).where("id IS NOT NULL")
    last = final_attempts(versions, ["id"], order=("at", "number", "pos"))
    return last.select("*", F.lit("").alias("part"), F.lit(1).alias("archived"), F.xxhash64("number", "pos").alias("digest")).select(*COLUMNS)


def feed_changes(events: DataFrame) -> DataFrame:
    """What published events change in activities. Created or updated ones without a JSON object change nothing."""
    text = F.btrim("data", F.lit(" \t\r\n"))
    read = events.where("object_type = 'activity'").withColumn("doc", J.parse("data")).where(
        (F.col("action") == "deleted") | (F.col("action").isin("created", "updated") & J.is_object("doc")))
    change = lambda part, value: F.struct(part.alias("part"), value.alias("value"))
    fields = F.transform(F.map_entries(J.entries("doc")), lambda f: change(F.concat(F.lit("="), f["key"]), F.to_json(f["value"])))
    record = F.when(F.col("action") == "created", backfilled_text("doc", "lead_id", text))
    parts = F.when(F.col("action") == "updated", fields).otherwise(F.array(change(F.lit(""), record)))
    return read.select(
        F.col("object_id").alias("id"), F.col("changed_at").alias("at"), F.lit(0).alias("archived"), F.lit(0).alias("pos"),
        F.xxhash64("org_id", "lead_id", "action", "data").alias("digest"), F.col("event_id").alias("number"), F.explode(parts).alias("change"),
    ).select("*", "change.*").select(*COLUMNS)


def follow(table: ReplicatedTable, a: Archive, days: int = 7) -> None:
    """Bring ``table`` up to the end of the feed, in steps of some ``days`` of publishing.

    A new table begins with what was received. A job that stops loses at most the step it was at.
    """
    published = F.unix_micros("published_at")
    first, last = a.events.agg(F.min(published), F.max(published)).first()
    reached = table.reaches()
    if reached is None:
        reached = 0 if first is None else first - 1
        table.apply(archived_changes(a), reached)
    while last is not None and reached < last:
        until = min(last, reached + days * MICROS_PER_DAY)
        new = a.events.where((F.col("published_at") > F.timestamp_micros(F.lit(reached))) & (F.col("published_at") <= F.timestamp_micros(F.lit(until))))
        table.apply(feed_changes(new), until)
        reached = until


def replicate_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Every activity as it is after all published changes, from a table that follows the feed."""
    table = ReplicatedTable(spark, fresh_folder(spark, "replica"))
    follow(table, Archive(spark, folder))
    return table.read().withColumn("doc", J.parse("record")).select(
        "id", *(J.text("doc", name).alias(name) for name in ("lead_id", "_type", "user_id", "status", "date_updated")), "record")
