"""Batches whose schemas differ, their manifest, compaction and purging, on made-up records."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions import json as J
from sluice.plans import batches, purge
from sluice.sinks.landing import fresh_folder
from sluice.sinks.versioned import ConflictError, VersionedDataset
from tests.archive_builder import T0, build, page, run

DAY = dt.timedelta(days=1)
COLUMNS = T.StructType([T.StructField("lead_id", T.StringType()), T.StructField("ingest_date", T.DateType())])


def _rows(spark, *rows, more="x int"):
    return spark.createDataFrame([(lead, T0.date() + day * DAY, x) for lead, day, x in rows], f"lead_id string, ingest_date date, {more}")


def _files(dataset):
    return {os.path.join(folder, f) for folder, _, files in os.walk(dataset.root.removeprefix("file:")) for f in files if f.endswith(".parquet")}


def _all(dataset):
    return sorted(map(str, dataset.read().collect()))


def test_batches_of_different_types_are_one_table(spark):
    dataset = VersionedDataset(spark, fresh_folder(spark, "test"), COLUMNS)
    assert dataset.read().collect() == [] and dataset.read().columns == COLUMNS.names
    dataset.append(_rows(spark, ("a", 0, 1), ("b", 1, None)))
    dataset.append(_rows(spark, ("c", 1, "1"), more="x string"))
    dataset.append(_rows(spark, ("d", 1, True), more="y boolean"))
    got = {r.lead_id: (r.kind, r.y) for r in dataset.read().select("lead_id", J.kind("x").alias("kind"), "y").collect()}
    assert got == {"a": ("integer", None), "b": (None, None), "c": ("string", None), "d": (None, True)}


def test_compaction_is_whole_or_not_at_all(spark, monkeypatch):
    dataset = VersionedDataset(spark, fresh_folder(spark, "test"), COLUMNS)
    for i in range(3):
        dataset.append(_rows(spark, *((f"l{i}", k % 2, k) for k in range(10))).repartition(3))
    before, files = _all(dataset), _files(dataset)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(dataset, "commit", stop)
        with pytest.raises(InterruptedError):
            dataset.compact(10)
    assert _all(dataset) == before and len(dataset.replaced()) == 2
    dataset.compact(10)
    assert _all(dataset) == before and files < _files(dataset)
    n_files = {r[0]: r[1] for r in dataset.read().select("ingest_date", F.input_file_name().alias("f")).groupBy("ingest_date").agg(F.countDistinct("f")).collect()}
    assert len(n_files) == 2 and max(n_files.values()) <= 2
    version = dataset.version()
    dataset.compact(10)
    assert dataset.version() == version
    # Only the date that got rows is written again.
    kept = next(p for p in dataset.parts() if p.date == "2026-03-12")
    dataset.append(_rows(spark, ("new", 0, 1)))
    dataset.compact(10)
    assert kept in dataset.parts() and len(dataset.parts()) == 2 and len(_all(dataset)) == 31


def test_rows_appended_during_a_change_stay(spark):
    dataset = VersionedDataset(spark, fresh_folder(spark, "test"), COLUMNS)
    dataset.append(_rows(spark, ("a", 0, 1)))
    old = dataset.parts()
    fresh = dataset.write(_rows(spark, ("b", 0, 1)))
    dataset.append(_rows(spark, ("late", 0, 1)))
    dataset.commit(fresh, old)
    assert [r.lead_id for r in dataset.read().orderBy("lead_id").collect()] == ["b", "late"]
    with pytest.raises(ConflictError):
        dataset.commit(fresh, old)
    assert [r.lead_id for r in dataset.read(dataset.parts(1)).collect()] == ["a"]


def test_purge_writes_only_dates_that_lose_rows(spark):
    dataset = VersionedDataset(spark, fresh_folder(spark, "test"), COLUMNS)
    dataset.append(_rows(spark, ("gone", 0, 1), ("gone", 0, 1), ("kept", 0, 2), (None, 0, 3), ("kept", 1, 4), ("Gone", 2, 5), ("gone", 3, 6)))
    before = dataset.parts()
    leads = spark.createDataFrame([("gone",), ("gone",), ("never landed",)], "lead_id string")
    assert {(r.lead_id, r.ingest_date.day, r.n_removed) for r in purge.purge(dataset, leads).collect()} == {("gone", 11, 2), ("gone", 14, 1)}
    assert [(r.lead_id, r.x) for r in dataset.read().orderBy("x").collect()] == [("kept", 2), (None, 3), ("kept", 4), ("Gone", 5)]
    assert {p.date for p in set(before) & set(dataset.parts())} == {"2026-03-12", "2026-03-13"}
    version = dataset.version()
    assert purge.purge(dataset, leads).collect() == [] and dataset.version() == version


def test_deleted_leads_by_their_latest_response(spark):
    body = page([{"id": "a1"}, {"id": "a2", "lead_id": None}, {"id": "a3", "lead_id": "B"}])
    folder = build(
        spark, ingest_runs=[run(1), run(2, started_at=T0 + DAY)],
        activity_responses=[(1, 1, "A", 0, 1, 200, None, body, T0), (2, 2, "A", 0, 1, 200, None, body, T0 + DAY), (3, 2, "B", 0, 1, 404, None, "", T0),
                            (4, 2, "C", 0, 1, 404, None, "", T0), (5, 2, "D", 0, 1, 404, None, "", T0)],
        lead_detail_responses=[(1, 1, "A", 1, 200, '{"id": "A"}', T0), (2, 2, "A", 1, 404, "", T0 + DAY), (3, 1, "C", 1, 200, '{"id": "C"}', T0 + DAY)])
    got = {(r.lead_id, r.activities_removed, r.details_removed, r.dates_changed) for r in purge.purge_deleted_leads(spark, folder).collect()}
    # A was found and missed at the same moment; C was there again later.
    assert got == {("A", 2, 1, 2), ("B", 2, 0, 2), ("D", 0, 0, 0)}


def test_every_run_is_typed_alone_and_nothing_is_lost(spark):
    big, exact = 2**70, "0.12345678901234567890"
    first = {"id": "a", "duration": 185, "Score": 1, "score": 2, "custom.cf_Region": "north", "run_id": "own", "empty": {}, "gone": None}
    body = '{"data": [{"id": "c", "duration": 185.0, "big": %d, "exact": %s}, {"id": "d", "duration": "long", "list": [1, {"x": null}]}, 7]}' % (big, exact)
    folder = build(spark, ingest_runs=[run(1), run(2)], activity_responses=[
        (1, 1, "A", 0, 1, 200, None, page([first]), T0), (2, 2, "A", 0, 1, 200, None, body, T0), (2, 2, "A", 0, 1, 200, None, body, T0)])
    rows = [tuple(r) for r in batches.read_with_drift(spark, folder).collect()]
    assert sorted(rows, key=str) == [(1, "a", "185", "north"), (2, "c", "185.0", None), (2, "d", "long", None), (2, None, None, None)]

    dataset = batches.landed_batches(spark, batches.Archive(spark, folder))
    types = [{f: k.simpleString() for f, k in p.fields.items()} for p in dataset.parts()]
    assert sorted(t["duration"] for t in types) == ["bigint", "variant"]
    dataset.compact(10)
    table = dataset.read()
    texts = table.select(*(J.json_text(batches.value(table, f)).alias(f"f{i}") for i, f in enumerate(["id", "Score", "score", "run_id", "empty", "big", "exact", "list", "lead_id"])))
    assert sorted(map(tuple, texts.collect()), key=str) == sorted([
        ("a", "1", "2", "own", "{}", None, None, None, "A"), ("c", None, None, None, None, str(big), exact.rstrip("0"), None, "A"),
        ("d", None, None, None, None, None, None, '[1,{"x":null}]', "A"), (None, None, None, None, None, None, None, None, "A")], key=str)
    [day] = batches.describe_dates(table).collect()
    assert (day.n_rows, day.n_duration, day.n_files) == (4, 3, 1)
    assert day.fields == sorted(["id", "duration", "Score", "score", "custom.cf_Region", "run_id", "big", "exact", "list", "lead_id"])


def test_a_batch_is_written_from_its_own_records_alone(spark, monkeypatch):
    records = spark.createDataFrame(
        [(1, T0, '{"id": "a"}'), (2, T0, '{"id": "b", "n": 1}'), (3, T0, '{"id": "c", "n": "1"}'), (4, T0, '{"id": "d"}')],
        "run_id bigint, started_at timestamp, text string",
    ).select("run_id", "started_at", F.parse_json("text").alias("el"))
    dataset = VersionedDataset(spark, fresh_folder(spark, "test"), batches.OWN)
    write, read = dataset.write, []
    monkeypatch.setattr(dataset, "write", lambda rows: read.append(set(rows.inputFiles())) or write(rows))
    batches.land_batches(dataset, records)
    assert len(read) == 3 and all(read) and len(set.union(*read)) == sum(map(len, read))
    assert sorted((r.run_id, r.id) for r in dataset.read().collect()) == [(1, "a"), (2, "b"), (3, "c"), (4, "d")]


def test_numbers_keep_their_fraction_in_a_mixed_batch(spark):
    texts = [str(n) if n % 3 else f"{n}.0" for n in range(100, 400)]
    body = '{"data": [%s]}' % ", ".join(f'{{"id": "a{i}", "duration": {text}}}' for i, text in enumerate(texts))
    folder = build(spark, ingest_runs=[run(1)], activity_responses=[(1, 1, "A", 0, 1, 200, None, body, T0)])
    got = {r.id: r.duration for r in batches.read_with_drift(spark, folder).collect()}
    assert got == {f"a{i}": text for i, text in enumerate(texts)}
