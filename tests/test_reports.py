"""Reports over two runs of one organisation, against rows worked out by hand. All records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from sluice.plans import activity, details, reports
from tests.archive_builder import T0, build, page, run

DAY = dt.timedelta(days=1)
MARCH = {d: dt.date(2026, 3, d) for d in range(1, 13)}


def at(day: int, hour: int = 0, minute: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, minute, second)


def rows(df, *columns: str) -> list[tuple]:
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=str)


def expect(*wanted: tuple) -> list[tuple]:
    return sorted(wanted, key=str)


def lead(i: str, updated: str) -> dict:
    return {"__object_type": "lead", "id": i, "date_updated": updated}


@pytest.fixture(scope="module")
def archive(spark) -> str:
    first = page([
        {"id": "a1", "_type": "Call", "user_id": "u1", "duration": 60, "activity_at": "2026-03-09T10:00:00Z"},
        {"id": "a2", "_type": "LeadStatusChange", "lead_id": "A", "activity_at": "2026-03-08T00:00:00+00:00",
         "old_status_label": "new", "new_status_label": "open"},
        {"id": "a3", "_type": "Note", "lead_id": "B", "activity_at": "", "date_created": "2026-03-07T23:00:00-02:00"},
    ])
    second = page([
        {"id": "a1", "_type": "Call", "user_id": "u1", "duration": "90", "activity_at": "2026-03-09T10:00:00Z"},
        {"id": "a4", "_type": "Call", "user_id": "u1", "duration": 1.5, "activity_at": "2026-03-08T23:59:59Z"},
        {"id": "a5", "_type": "LeadStatusChange", "lead_id": None, "activity_at": "2026-03-10T00:00:00Z"},
        {"id": "a6", "_type": "LeadStatusChange", "date_created": "2026-03-08T00:00:00Z", "old_status_label": "open", "new_status_label": "won"},
        {"_type": "Call", "activity_at": "2026-03-10T00:00:00Z"},
    ])
    copied = (10, 1, "A", 0, 1, 200, None, first, T0)
    return build(
        spark,
        ingest_runs=[run(1), run(2, started_at=T0 + DAY, lead_limit=1)],
        search_responses=[
            (1, 1, MARCH[10], 0, 1, 200, None, page([
                lead("A", "2026-03-10T05:00:00Z"), {"__object_type": "contact", "id": "X"}, lead("B", "2026-03-12T00:00:00Z"),
                lead("A", "2026-03-10T05:00:00Z"),
            ]), T0),
            (2, 2, MARCH[11], 0, 1, 200, None, page([lead("B", "2026-03-12T00:00:00Z"), lead("A", "2026-03-09T23:59:59Z")]), T0 + DAY),
        ],
        activity_responses=[copied, copied, (11, 2, "A", 0, 1, 200, None, second, T0 + DAY), (12, 2, "B", 0, 7, 503, None, "", T0 + DAY)],
        lead_detail_responses=[
            (20 + n, 1 + (n > 0), "A", 1, 200, json.dumps({"id": "A", "display_name": "Ada", "status_label": label}), T0 + n * DAY)
            for n, label in enumerate(["open", "open", "won"])
        ],
    )


def test_whole_history_of_selected_leads(spark, archive):
    got = rows(reports.activities_of_leads(spark, archive))
    assert got == expect((1, "A", "a1"), (1, "A", "a2"), (1, "A", "a4"), (1, "A", "a6"), (1, "B", "a3"), (2, "B", "a3"))


def test_lead_summary(spark, archive):
    got = rows(reports.lead_activity_summary(spark, archive), "lead_id", "n", "n_types", "first_at", "last_at", "last_type")
    assert got == expect(("A", 4, 2, at(8), at(9, 10), "Call"), ("B", 1, 1, None, None, None))


def test_status_changes_in_order_with_ties_by_id(spark, archive):
    got = rows(reports.lead_status_history(spark, archive), "lead_id", "id", "at", "old_status", "new_status", "seq", "is_last")
    assert got == expect(("A", "a2", at(8), "new", "open", 1, False), ("A", "a6", at(8), "open", "won", 2, True))


def test_daily_counts_by_type(spark, archive):
    got = rows(reports.activity_type_daily_counts(spark, archive), "org_id", "day", "_type", "n")
    assert got == expect(
        ("org_a", MARCH[9], "Call", 1), ("org_a", MARCH[8], "Call", 1), ("org_a", MARCH[8], "LeadStatusChange", 2),
        ("org_a", MARCH[8], "Note", 1), ("org_a", MARCH[10], "LeadStatusChange", 1),
    )


def test_call_time_takes_the_latest_version_and_whole_seconds(spark, archive):
    got = rows(reports.call_minutes_per_user(spark, archive), "user_id", "week", "n_calls", "total_seconds", "no_duration")
    assert got == expect(("u1", MARCH[9], 1, 90, 0), ("u1", MARCH[2], 1, 0, 1))


def test_activities_of_leads_updated_in_the_window(spark, archive):
    got = rows(reports.window_lead_activities(spark, archive), "lead_id", "id", "ingest_date")
    assert got == expect(*[("A", i, dt.date(2026, 5, 1)) for i in ("a1", "a2", "a4", "a6")])


def test_details_and_their_history(spark, archive):
    got = rows(details.details_of_leads(spark, archive), "run_id", "lead_id", "found", "display_name", "status_label")
    assert got == expect((1, "A", True, "Ada", "won"), (1, "B", False, None, None), (2, "B", False, None, None))
    history = rows(details.lead_detail_history(spark, archive), "lead_id", "valid_from", "status_label", "valid_to", "is_current", "n_obs")
    assert history == expect(("A", T0, "open", T0 + 2 * DAY, False, 2), ("A", T0 + 2 * DAY, "won", None, True, 1))


def test_records_lost_at_a_page_boundary(spark):
    def rec(i: str, hour: int) -> dict:
        return {"id": i, "activity_at": f"2026-03-05T0{hour}:00:00Z", "date_created": "2026-03-05T00:00:00Z"}

    tie = "2026-03-05T03:00:00Z"
    folder = build(spark, ingest_runs=[run(1), run(2), run(3)], activity_responses=[
        (1, 1, "L", 0, 1, 200, None, page([rec("b1", 5), rec("b2", 3), rec("b5", 3)], has_more=True), T0),
        (2, 1, "L", 1, 1, 200, tie, page([rec("b4", 1)], has_more=False), T0),
        (3, 2, "L", 0, 1, 200, None, page([rec("b1", 5), rec("b2", 3), rec("b3", 3), rec("b4", 1), rec("b5", 3)], has_more=False), T0),
        (4, 3, "L", 0, 1, 200, None, page([{"id": "b9"}], has_more=True), T0),
        (5, 3, "L", 1, 1, 200, None, page([{"id": "b9"}], has_more=True), T0),
    ])
    assert rows(activity.lost_activity_reconciliation(spark, folder), "run_id", "lead_id", "id") == [(1, "L", "b3")]
    assert rows(activity.page_boundary_ties(spark, folder), "response_id", "cursor", "tied") == [(1, tie, 2)]
    assert rows(activity.cursor_errors(spark, folder), "run_id", "page_no", "kind", "last_record_id") == [(3, 1, "missing", "b9")]
    cursors = {r.response_id: (r.cursor, r.source, r.sent_next, r.matches) for r in activity.next_cursor(spark, folder).collect()}
    assert cursors[1] == (tie, "activity_at", tie, True)
    assert cursors[4] == (None, None, None, None)
