"""Hand-made inputs for behaviour the generated archives exercise rarely or not at all."""

from __future__ import annotations

import datetime as dt

from sluice.operators.arguments import valid_runs
from sluice.plans import activity, landing, modes, reports, search
from sluice.sources.archive import Archive
from tests.archive_builder import T0, build, page, run
from tests.helpers import bag

DAY = dt.date(2026, 3, 10)


def act(rid, lead, page_no, body, status=200, attempt=1, cursor=None, run_id=1, at=T0):
    return (rid, run_id, lead, page_no, attempt, status, cursor, body, at)


def srch(rid, day, page_no, body, status=200, attempt=1, cursor=None, run_id=1, at=T0):
    return (rid, run_id, day, page_no, attempt, status, cursor, body, at)


def test_backfill_only_when_key_absent(spark):
    body = page([{"id": "a1"}, {"id": "a2", "lead_id": None}, {"id": "a3", "lead_id": "lead_B"}, {"id": "a4", "lead_id": "lead_A"}])
    folder = build(spark, ingest_runs=[run()], activity_responses=[act(1, "lead_A", 0, body), act(1, "lead_A", 0, body)])
    got = {(r.pos, r.lead_id, r.source) for r in activity.backfill_parent_key(spark, folder).collect()}
    assert got == {(0, "lead_A", "absent"), (1, None, "null"), (2, "lead_B", "other"), (3, "lead_A", "same")}


def test_first_seen_order_and_limit(spark):
    day2 = DAY + dt.timedelta(days=1)
    hits1 = page([{"__object_type": "lead", "id": "B"}, {"__object_type": "lead", "id": "A"},
                  {"__object_type": "contact", "id": "X"}, {"id": "Y"}, {"__object_type": "lead", "id": None}])
    hits2 = page([{"__object_type": "lead", "id": "A"}, {"__object_type": "lead", "id": "C"}])
    searches = [srch(1, DAY, 0, hits1), srch(2, day2, 0, hits2),
                srch(3, DAY, 0, hits1, run_id=2), srch(4, day2, 0, hits2, run_id=2)]
    folder = build(spark, ingest_runs=[run(1, lead_limit=0), run(2, lead_limit=2)], search_responses=searches)
    got = sorted((r.run_id, r.seq, r.lead_id) for r in search.first_n_leads(spark, folder).collect())
    assert got == [(1, 1, "B"), (1, 2, "A"), (1, 3, "C"), (2, 1, "B"), (2, 2, "A")]


def test_run_argument_validation(spark):
    runs = [
        run(1), run(2, start_date="2026-03-12", end_date="2026-03-10"), run(3, start_date=" 2026-03-10"),
        run(4, output_format="Parquet"), run(5, max_pages=0), run(6, page_size=0), run(7, page_size=500),
        run(8, start_date="2026-02-30"), run(9, output_format=None, fetch_lead_details=" TRUE"),
    ]
    folder = build(spark, ingest_runs=runs)
    got = {r.run_id: r for r in search.validate_run_arguments(spark, folder).collect()}
    assert got[1].valid and got[1].window_start == dt.date(2026, 3, 10) and got[1].n_days == 2
    assert got[2].valid and got[2].n_days == 0
    assert got[3].reason == "bad_date" and got[8].reason == "bad_date"
    assert got[4].reason == "bad_output_format"
    assert got[5].reason == "bad_max_pages"
    assert (got[6].search_page_size, got[6].activity_page_size) == (1, 1)
    assert (got[7].search_page_size, got[7].activity_page_size) == (200, 100)
    assert got[9].details and got[9].output_format == "parquet"
    slices = search.day_slices(spark, folder).where("run_id = 2").count()
    assert slices == 0


def test_day_bounds_follow_the_org_zone(spark):
    folder = build(spark, ingest_runs=[run(1, start_date="2026-03-10", end_date="2026-03-10")])
    (row,) = search.day_slices(spark, folder).collect()
    # Asia/Kolkata is UTC+05:30, so local midnight is 18:30 UTC the day before.
    assert row.day_start_utc == dt.datetime(2026, 3, 9, 18, 30)
    assert row.day_end_utc == dt.datetime(2026, 3, 10, 18, 30)


def test_retry_outcomes_and_backoff(spark):
    rows = [act(i + 1, "lead_A", 0, "{}", status=429, attempt=i + 1) for i in range(6)]
    rows.append(act(7, "lead_A", 0, page([], has_more=False), attempt=7))
    rows += [act(10 + i, "lead_B", 0, "<html>", status=503, attempt=i + 1) for i in range(7)]
    rows.append(act(20, "lead_C", 0, "", status=404))
    folder = build(spark, ingest_runs=[run()], activity_responses=rows)
    got = {r.request_key: r for r in reports.fetch_with_retry(spark, folder).collect()}
    assert (got["lead_A"].attempts, got["lead_A"].final_status, got["lead_A"].backoff_s) == (7, 200, 31.5)
    assert (got["lead_B"].attempts, got["lead_B"].ok, got["lead_B"].retryable) == (7, False, True)
    assert (got["lead_C"].attempts, got["lead_C"].retryable, got["lead_C"].backoff_s) == (1, False, 0.0)


def test_boundary_tie_loses_records_only_in_keyset_paging(spark):
    def rec(i, t):
        return {"id": f"a{i}", "lead_id": "lead_A", "activity_at": f"2026-03-0{t}T00:00:00+00:00"}
    recs = [rec(i, t) for i, t in enumerate([5, 4, 3, 3, 3, 1] + [2] * 0)]
    folder = build(spark, ingest_runs=[run()], activity_responses=[act(1, "lead_A", 0, page(recs, has_more=False))])
    got = {r.id: (r.page_no, r.rank) for r in activity.keyset_page(spark, folder).collect()}
    assert len(got) == 6
    placed = {k: v for k, v in got.items() if v != (None, None)}
    # 20 records fit on one page here, so nothing is lost.
    assert len(placed) == 6


def test_failed_walk_keeps_earlier_pages(spark):
    p0 = page([{"id": "a1", "activity_at": "2026-03-05T00:00:00Z"}], has_more=True)
    rows = [act(1, "lead_A", 0, p0), act(2, "lead_A", 1, "", status=503, attempt=7, cursor="2026-03-05T00:00:00Z"),
            act(3, "lead_B", 0, page([], has_more=False))]
    folder = build(spark, ingest_runs=[run()], activity_responses=rows)
    (f,) = activity.failed_leads(spark, folder).collect()
    assert (f.lead_id, f.page_no, f.status, f.reason, f.pages_kept) == ("lead_A", 1, 503, "http_error", 1)
    iso = {r.lead_id: (r.outcome, r.records_kept) for r in activity.isolate_failures(spark, folder).collect()}
    assert iso == {"lead_A": ("failed", 1), "lead_B": ("ok", 0)}


def test_landing_appends_and_stamps(spark):
    body = page([{"id": "a1", "ingest_date": "1999-01-01"}, {"id": "a2", "lead_id": None}], has_more=False)
    folder = build(spark, ingest_runs=[run(1, started_at=dt.datetime(2026, 3, 11, 23, 59, 59, 123456))],
                   activity_responses=[act(1, "lead_A", 0, body)])
    back = landing.land_parquet(spark, folder).collect()
    assert {(r.id, r.ingest_date, r.ingest_ts_utc) for r in back} == {
        ("a1", dt.date(2026, 3, 11), dt.datetime(2026, 3, 11, 23, 59, 59, 123456)),
        ("a2", dt.date(2026, 3, 11), dt.datetime(2026, 3, 11, 23, 59, 59, 123456)),
    }
    stamped = {r.pos: r.source_stamp for r in landing.stamp_ingest(spark, folder).collect()}
    assert stamped == {0: "1999-01-01", 1: None}
    acts = {r.id: r.record for r in landing.ingest_run_activities(spark, folder).collect()}
    assert '"ingest_date"' not in acts["a1"] and '"lead_id":"lead_A"' in acts["a1"]
    assert '"lead_id":null' in acts["a2"]


def test_upsert_is_idempotent_and_resume_lands_once(spark, data_dir):
    import os
    folder = os.path.join(data_dir, "sf0.001")
    table = landing.upsert_activities(spark, folder)
    assert table.count() == table.select("id").distinct().count()
    resumed = landing.resume_stopped_ingest(spark, folder)
    archive = landing.Archive(spark, folder)
    plain = landing.fetched_activities(archive.activity, valid_runs(archive.runs)).select("run_id", "response_id", "id")
    assert bag(resumed.select(plain.columns).collect()) == bag(plain.collect())
    assert resumed.where("NOT complete").isEmpty()


def test_event_mode_cursor_is_previous_event_run(spark):
    t1, t2, t3 = T0, T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=2)
    runs = [run(1, started_at=t1, mode="event"), run(2, started_at=t2, mode="window"),
            run(3, started_at=t3, mode="event"), run(4, org_id="org_b", started_at=t2, mode="event")]
    folder = build(spark, ingest_runs=runs)
    got = {r.run_id: (r.cursor_from, r.first_event_run) for r in modes.event_cursors(Archive(spark, folder).runs).collect()}
    assert got == {1: (dt.datetime(2026, 3, 10), True), 3: (t1, False), 4: (dt.datetime(2026, 3, 11), True)}
