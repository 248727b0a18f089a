"""Stopped landings, event mode and typed landing on made-up records."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.plans import modes, typed
from sluice.sinks import resumable as R
from sluice.sinks.landing import fresh_folder
from sluice.sources.archive import Archive
from tests.archive_builder import T0, build, page, run

DAY = dt.timedelta(days=1)


def test_a_stopped_landing_shows_whole_runs_and_goes_on(spark):
    schema = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("n", T.LongType())])
    runs = spark.range(1, 9).withColumnRenamed("id", "run_id")
    asked = []

    def records(some):
        asked.append(sorted(r.run_id for r in some.collect()))
        return some.where("run_id <> 3").select("run_id", F.explode(F.sequence(F.lit(1), F.col("run_id"))).alias("n"))

    def stop(wave):
        if wave == 1:
            raise R.StopRequested

    root = fresh_folder(spark, "restart")
    with pytest.raises(R.StopRequested):
        R.land_runs(spark, runs, records, root, waves=2, before_commit=stop)
    first = asked[0]
    seen = R.read_runs(spark, root, schema).groupBy("run_id").count().collect()
    assert {r["run_id"]: r["count"] for r in seen} == {i: i for i in first if i != 3}
    R.land_runs(spark, runs, records, root, waves=2)
    assert asked[1] == asked[2] and not set(first) & set(asked[2])
    everything = R.read_runs(spark, root, schema).groupBy("run_id").count().collect()
    assert {r["run_id"]: r["count"] for r in everything} == {i: i for i in range(1, 9) if i != 3}
    R.land_runs(spark, runs, records, root, waves=2)
    assert len(asked) == 3


def test_event_runs_land_each_change_once(spark):
    def change(i, day, hour, **more):
        return {"id": i, "_type": "Note", "date_updated": f"2026-03-{day}T{hour:02}:00:00Z", **more}

    body = page([change("e1", "10", 1), change("e2", "11", 4), change("e3", "12", 3), change("e4", "09", 23), {"id": "e5"}])
    folder = build(
        spark,
        ingest_runs=[run(1, mode="event"), run(2, started_at=T0 + DAY, mode="event"), run(3, started_at=T0 + DAY)],
        activity_responses=[(1, 3, "A", 0, 1, 200, None, body, T0 + DAY), (2, 1, "A", 0, 1, 200, None, page([change("e1", "10", 1, note="old")]), T0)],
    )
    got = {(r.run_id, r.id): r for r in modes.event_mode_ingest(spark, folder).collect()}
    # Run 1 started on the 11th at 4:00; a change at that moment belongs to the next run.
    assert set(got) == {(1, "e1"), (2, "e2"), (2, "e3")}
    assert "old" not in got[1, "e1"].record and got[1, "e1"].lead_id == "A"


def test_records_outside_every_window_stay_where_they_are(spark):
    feed = spark.createDataFrame(
        [("org_a", n, T0, '{"id": "e1"}', "A", 0, T0 + n * DAY) for n in range(4)],
        "org_id string, response_id bigint, received_at timestamp, text string, requested_lead_id string, pos int, changed_at timestamp",
    ).withColumn("el", F.parse_json("text"))
    cursors = spark.createDataFrame(
        [(1, "org_a", T0 + 2 * DAY, T0, T0 + 2 * DAY), (2, "org_b", T0 + DAY, T0, T0 + DAY)],
        "run_id bigint, org_id string, started_at timestamp, cursor_from timestamp, cursor_to timestamp",
    )
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # As if the windows were estimated to be large.
    try:
        landed = modes.changes_of(feed, cursors)
        plan = landed._jdf.queryExecution().executedPlan().toString()
        assert [(r.run_id, r.changed_at) for r in landed.orderBy("changed_at").collect()] == [(1, T0), (1, T0 + DAY)]
    finally:
        spark.conf.set(threshold, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_every_field_gets_a_typed_column(spark):
    body = (
        '{"data": [{"id": "t1", "duration": 60, "Custom_Score": 7, "custom_score": "high", "custom.cf_Region": "EU", "attendees": [],'
        ' "envelope": {"from": [{"email": "a@mail.example"}]}, "ingest_date": "1999-01-01", "run_id": "own"},'
        ' {"id": "t2", "duration": "75", "attendees": [{"user_id": "u1"}, {"user_id": null}], "opens": {}, "n": 1.25},'
        ' {"id": "t3", "duration": "soon", "lead_id": null, "n": 2}]}'
    )
    folder = build(
        spark, ingest_runs=[run(1), run(2, output_format="json")],
        activity_responses=[(n, n, "A", 0, 1, 200, None, body, T0) for n in (1, 2)],
    )
    got = {(r.run_id, r.id): tuple(r)[3:9] for r in typed.land_typed_datasets(spark, folder).collect()}
    for n in (1, 2):
        assert got[n, "t1"] == (60.0, "a@mail.example", [], "EU", "7", "high")
        assert got[n, "t2"] == (75.0, None, ["u1", None], None, None, None)
        assert got[n, "t3"] == (None, None, None, None, None, None)
    landed, leads = typed.land_typed_run(spark, Archive(spark, folder), fresh_folder(spark, "typed_test"))
    assert leads.rows.isEmpty()
    kinds = {f: landed.rows.schema[c].dataType for f, c in landed.names.items()}
    assert isinstance(kinds["duration"], T.VariantType) and isinstance(kinds["envelope"], T.StructType)
    assert isinstance(kinds["n"], T.DecimalType) and "ingest_date" not in kinds
    assert landed.names["run_id"] != "run_id" and landed.names["Custom_Score"].lower() != landed.names["custom_score"].lower()
    leads_by_id = {r.id: r.lead_id for r in landed.rows.where("run_id = 2").select("id", "lead_id").collect()}
    assert leads_by_id == {"t1": "A", "t2": "A", "t3": None}
