"""Request timing, search gaps and email replies on hand-written rows."""

from __future__ import annotations

import datetime as dt

from sluice.plans import pacing, reports, search
from tests.archive_builder import T0, build, page, run
from tests.test_edge_cases import act, srch


def sent(rid, lead="A", page_no=0, attempt=1, status=200, at=0.0, took=1.0, after=None, run_id=1, endpoint="activity"):
    start = T0 + dt.timedelta(seconds=at)
    return (rid, run_id, endpoint, None, lead, page_no, attempt, status, start, start + dt.timedelta(seconds=took), after)


def test_stragglers_rank_by_pages_then_attempts_then_lead(spark):
    log = [sent(1, "b"), sent(2, "a", at=5), sent(3, "c", attempt=1, status=503), sent(4, "c", attempt=2, at=9),
           sent(5, "d"), sent(6, "d", page_no=1, at=2), sent(7, None), sent(8, "a", endpoint="detail"), sent(9, "x", run_id=2, took=0)]
    rows = pacing.lead_fetch_stragglers(spark, build(spark, request_log=log)).collect()
    got = {(r.run_id, r.place): (r.lead_id, r.pages, r.attempts, r.fetch_s, r.share) for r in rows}
    assert got == {(1, 1): ("d", 2, 2, 3.0, 0.2), (1, 2): ("c", 1, 2, 10.0, 10 / 15), (1, 3): ("a", 1, 1, 1.0, 1 / 15),
                   (1, 4): ("b", 1, 1, 1.0, 1 / 15), (2, 1): ("x", 1, 1, 0.0, None)}


def test_retries_before_the_hinted_moment(spark):
    date = (T0 + dt.timedelta(seconds=30)).strftime("%a, %d %b %Y %H:%M:%S GMT")
    log = [sent(1, status=429, after=" 2 "), sent(2, attempt=2, at=1.5, status=429, after="0"), sent(3, attempt=3, at=4, took=4),
           sent(4, "B", status=503, after=date), sent(5, "B", attempt=2, at=20), sent(6, "C", status=429, after="soon"),
           sent(7, "C", status=429, after="-1"), sent(8, "D", run_id=9, status=429, after="5")]
    rows = {r.org_id: r for r in pacing.rate_limit_profile(spark, build(spark, ingest_runs=[run()], request_log=log)).collect()}
    r = rows["org_a"]
    assert (r.n_requests, r.p50_ms, r.p95_ms, r.throttled, r.hinted, r.early_retries, r.early_s) == (7, 1000.0, 4000.0, 4, 3, 2, 11.5)
    assert (rows[None].hinted, rows[None].early_retries, rows[None].early_s) == (1, 0, 0.0)


def test_gaps_between_completely_searched_days(spark):
    d = [dt.date(2026, 3, n) for n in range(1, 9)]
    late = dt.datetime(2026, 3, 20)
    end = page([], cursor="")
    runs = [run(1, started_at=late), run(2, started_at=late, lead_limit=5), run(3, started_at=late), run(4, started_at=late),
            run(5, started_at=dt.datetime(2026, 3, 8, 18, 29)), run(6, org_id="unknown", started_at=late)]
    rows = [srch(1, d[0], 0, end), srch(2, d[1], 0, page([], cursor="more")), srch(3, d[3], 0, end), srch(4, d[2], 0, end, run_id=2),
            srch(5, d[4], 0, end, run_id=3), srch(6, d[5], 0, "oops", run_id=3),
            srch(7, d[5], 0, page([{"__object_type": "lead"}]), run_id=4),
            srch(8, d[6], 0, end, run_id=5), srch(9, d[7], 0, end, run_id=5),  # the last day ends at 18:30 UTC, a minute later
            srch(10, dt.date(2026, 1, 1), 0, end, run_id=6)]
    got = {tuple(r) for r in search.plan_backfill_windows(spark, build(spark, ingest_runs=runs, search_responses=rows)).collect()}
    assert got == {("org_a", d[1], d[2], 2), ("org_a", d[4], d[5], 2), ("org_a", d[7], d[7], 1)}


def test_first_reply_after_each_incoming_email(spark):
    def mail(i, at, direction="outgoing", status="sent", **more):
        return {"id": i, "_type": "Email", "direction": direction, "status": status, "user_id": f"by {i}", "activity_at": at} | more

    day, next_day = "2026-03-01T10:00:{:02}Z", "2026-03-04T00:00:{:02}Z"
    data = [mail("in1", day.format(0), "incoming"), mail("in2", day.format(5), "incoming"), mail("in3", next_day.format(9), "incoming"),
            mail("o0", day.format(5), status="draft"), mail("o2", day.format(5)), mail("o1", day.format(5)), mail("o4", next_day.format(1)),
            mail("o3", next_day.format(0), lead_id="other"), mail("in4", None, "incoming"), mail("was", day.format(1))]
    changed = page([mail("was", day.format(1)) | {"_type": "Note"}])  # the latest version is no email any more
    rows = [act(1, "A", 0, page(data)), act(2, "A", 0, changed, run_id=2)]
    got = {r.id: (r.reply_id, r.replied_by, r.reply_s) for r in reports.email_reply_times(spark, build(spark, activity_responses=rows)).collect()}
    assert got == {"in1": ("o1", "by o1", 5.0), "in2": ("o4", "by o4", 2 * 86400 + 13 * 3600 + 59 * 60 + 56.0), "in3": (None, None, None)}
