"""The job against a recorded API: what it may ask for, and what it lands."""

from __future__ import annotations

import datetime as dt

from sluice.plans.landing import land_bounded
from sluice.sources.archive import Archive
from tests.archive_builder import T0, build, page, run
from tests.test_edge_cases import act


def found(*leads):
    return page([{"__object_type": "lead", "id": lead} for lead in leads], cursor=None)


def detail(rid, lead, run_id, status=200):
    return (rid, run_id, lead, 1, status, f'{{"id":"{lead}"}}', T0)


def test_landed_files_are_bounded_and_lose_no_row(spark):
    many = page([{"id": f"a{i}"} for i in range(5001)])
    activities = [act(i, "A", i, many, cursor="t") for i in (1, 2, 2, 3)]
    details = [detail(i, f"L{i}", 1) for i in range(1001)]
    folder = build(spark, ingest_runs=[run(1)], activity_responses=activities, lead_detail_responses=details)
    files = land_bounded(spark, folder).collect()
    for dataset, cap, total in (("activities", 10_000, 15_003), ("leads", 1_000, 1_001)):
        rows = [r.file_rows for r in files if r.dataset == dataset]
        assert sum(rows) == total and 0 < min(rows) and max(rows) <= cap
