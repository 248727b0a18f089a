"""The event ingest mode: ingest changes since a saved cursor instead of windows of days.

A run in event mode reads the changes from its organisation's cursor up to its
own start, which becomes the next cursor. The first event-mode run of an
organisation falls back to the start of the default window (the day before it
started). A run's changes and the record that it is done appear together, so
a stopped job goes on where the last landed run ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions import json as J
from sluice.functions.time import parse_instant, utc_date, utc_midnight
from sluice.operators.arguments import resolve_arguments
from sluice.operators.ranking import rank_within
from sluice.operators.requests import final_attempts
from sluice.operators.stamping import landable_activities, stamp
from sluice.plans.landing import ACTIVITY_SCHEMA
from sluice.sinks.landing import fresh_folder
from sluice.sinks.resumable import land_runs, read_runs
from sluice.sources.archive import Archive, with_doc

CHANGE_SCHEMA = T.StructType([T.StructField("changed_at", T.TimestampType()), *ACTIVITY_SCHEMA.fields])


def event_cursors(runs: DataFrame) -> DataFrame:
    """Event-mode runs with the cursor they resume from and the one they save.

    One organisation runs far more often than the others, so the previous
    run is found by position (``rank_within``) and an equi-join on
    (org_id, position - 1) instead of a window over the organisation.
    """
    events = resolve_arguments(runs).where(F.col("valid") & (F.lower(F.trim("mode")) == "event"))
    ranked = rank_within(events.select("run_id", "org_id", "started_at"), ["org_id"], [F.col("started_at"), F.col("run_id")])
    prev = ranked.select("org_id", (F.col("pos") + 1).alias("pos"), F.col("started_at").alias("prev_started_at"))
    fallback = utc_midnight(F.date_sub(utc_date("started_at"), 1))
    return ranked.join(prev, ["org_id", "pos"], "left").select(
        "run_id", "org_id", "started_at",
        F.coalesce("prev_started_at", fallback).alias("cursor_from"),
        F.col("prev_started_at").isNull().alias("first_event_run"),
        F.col("started_at").alias("cursor_to"),
    )


def change_feed(a: Archive) -> DataFrame:
    """Every version of an activity that any run received, with its organisation and when it changed."""
    pages = with_doc(a.activity.select("response_id", "run_id", "lead_id", "status", "received_at", "body"), texts=True).where("ok")
    versions = pages.select(
        "response_id", "run_id", "received_at", "texts", F.col("lead_id").alias("requested_lead_id"),
        F.posexplode(J.elements("doc")).alias("pos", "el"),
    ).withColumn("text", F.get("texts", F.col("pos"))).drop("texts")
    changed_at = F.coalesce(parse_instant(J.text("el", "date_updated")), parse_instant(J.text("el", "date_created")))
    return versions.withColumn("changed_at", changed_at).where("changed_at IS NOT NULL").join(
        a.runs.select("run_id", "org_id"), "run_id",
    ).drop("run_id")


def changes_of(feed: DataFrame, cursors: DataFrame) -> DataFrame:
    """The changes between each run's two cursors, one row per activity and change, as landable rows.

    Cursors take a few bytes for each run and day, so every task gets them all. Records then move only
    if a run lands them, and as text alone.
    """
    windows = cursors.select("*", F.explode(F.sequence(utc_date("cursor_from"), utc_date("cursor_to"))).alias("day"))
    met = feed.withColumn("day", utc_date("changed_at")).join(F.broadcast(windows), ["org_id", "day"]).where(
        "changed_at >= cursor_from AND changed_at < cursor_to"
    )
    keyed = met.select(
        "run_id", J.text("el", "id").alias("id"), "changed_at", "received_at", "response_id", "pos", "started_at", "requested_lead_id", "text",
    ).where("id IS NOT NULL")
    latest = final_attempts(keyed, ["run_id", "id", "changed_at"], order=("received_at", "response_id", "pos"))
    records = latest.drop("id").withColumn("el", J.parse("text"))
    return stamp(landable_activities(records), "started_at").select(*CHANGE_SCHEMA.names)


def event_mode_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The changed activities that each event-mode run landed since its organisation's cursor, read back."""
    a = Archive(spark, folder)
    root = fresh_folder(spark, "event_mode")
    land_runs(spark, event_cursors(a.runs), lambda runs: changes_of(change_feed(a), runs), root, waves=2)
    return read_runs(spark, root, CHANGE_SCHEMA).select("run_id", "lead_id", "id", "_type", "changed_at", "record", "ingest_date")
