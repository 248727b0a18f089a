"""Records keep their text, readable bodies are never lost, and unreadable ones are set aside."""

from __future__ import annotations

import datetime as dt
import os
import shutil

from sluice.plans import activity, landing, reports
from sluice.sinks.landing import fresh_folder
from sluice.sources.archive import Archive
from sluice.streaming import incremental
from tests.archive_builder import T0, build, page, run
from tests.test_edge_cases import DAY, act, srch

REPEATED_KEY = '{"data":[{"id":"a1","x":1,"x":2},{"id":"a2","duration":240.0,"note":null}],"has_more":false}'


def test_repeated_key_loses_no_record_and_text_stays(spark):
    folder = build(spark, ingest_runs=[run()], activity_responses=[act(1, "lead_A", 0, REPEATED_KEY)])
    got = {r.id: r.record for r in activity.unnest_activity_pages(spark, folder).collect()}
    assert got == {"a1": '{"id":"a1","x":1,"x":2}', "a2": '{"id":"a2","duration":240.0,"note":null}'}


def test_landed_record_is_backfilled_without_touching_the_rest(spark):
    body = '{"data":[{"id":"a2","duration":240.0},{"lead_id":null,"id":"a3"},{"id":"a4","lead_id":"L","ingest_date":"x"}]}'
    folder = build(spark, ingest_runs=[run()], activity_responses=[act(1, "lead_A", 0, body)])
    got = {r.id: r.record for r in landing.ingest_run_activities(spark, folder).collect()}
    assert got == {"a2": '{"lead_id":"lead_A","id":"a2","duration":240.0}', "a3": '{"lead_id":null,"id":"a3"}',
                   "a4": '{"id":"a4","lead_id":"L"}'}


def test_latest_version_counts_once_and_by_kind(spark):
    later = T0 + dt.timedelta(hours=1)
    old = page([{"id": "c1", "_type": "Call", "user_id": "u", "duration": 60, "activity_at": "2026-03-10T10:00:00Z"}, {"id": "n1", "_type": "Note"}])
    new = page([{"id": "c1", "_type": "Call", "user_id": "u", "duration": 90, "activity_at": "2026-03-10T10:00:00Z"}])
    rows = [act(1, "lead_A", 0, old), act(1, "lead_A", 0, old), act(2, "lead_A", 0, new, run_id=2, at=later)]
    folder = build(spark, ingest_runs=[run(), run(2)], activity_responses=rows)
    got = reports.call_minutes_per_user(spark, folder).collect()
    assert [(r.user_id, r.n_calls, r.total_seconds) for r in got] == [("u", 1, 90)]


def test_activities_of_leads_joins_every_fetch(spark):
    found = page([{"__object_type": "lead", "id": "lead_A"}])
    rows = [act(1, "lead_A", 0, page([{"id": "a1"}])), act(2, "lead_A", 0, page([{"id": "a1"}, {"id": "a2"}, {"id": None}]), run_id=2),
            act(3, "lead_B", 0, page([{"id": "b1"}]), run_id=2)]
    folder = build(spark, ingest_runs=[run()], search_responses=[srch(1, DAY, 0, found)], activity_responses=rows)
    got = sorted((r.run_id, r.lead_id, r.id) for r in reports.activities_of_leads(spark, folder).collect())
    assert got == [(1, "lead_A", "a1"), (1, "lead_A", "a2")]


def test_late_search_file_still_gives_the_first_sighting(spark):
    hit = page([{"__object_type": "lead", "id": "A"}])
    late = build(spark, search_responses=[srch(1, DAY, 0, hit, at=T0)])
    folder = build(spark, search_responses=[srch(2, DAY, 0, hit, run_id=2, at=T0 + dt.timedelta(hours=1))])
    root = fresh_folder(spark, "test")
    first = incremental.land_lead_hits(spark, folder, root).collect()
    assert [(r.lead_id, r.first_run_id) for r in first] == [("A", 2)]
    source = os.path.join(late, "search_responses.parquet")
    for name in os.listdir(source):
        if name.startswith("part-"):
            shutil.copy(os.path.join(source, name), os.path.join(folder, "search_responses.parquet", name))
    again = incremental.land_lead_hits(spark, folder, root).collect()
    assert [(r.lead_id, r.first_run_id) for r in again] == [("A", 1)]
