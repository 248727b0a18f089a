"""Each query with reference SQL returns the same rows as the SQL, on the regular and the odd archive."""

from __future__ import annotations

import os

import pytest

from sluice.plans import activity, details, reports, search
from sluice.plans.reference_sql import reference_sql
from tests.helpers import bag, diff, duckdb_rows, spark_rows

QUERIES = {
    "search_scan": search.search_scan,
    "select_lead_ids": search.select_lead_ids,
    "distinct_first_seen": search.distinct_first_seen,
    "first_n_leads": search.first_n_leads,
    "validate_run_arguments": search.validate_run_arguments,
    "activity_scan": activity.activity_scan,
    "backfill_parent_key": activity.backfill_parent_key,
    "lead_detail_scan": details.lead_detail_scan,
    "missing_lead_details": details.missing_lead_details,
    "duplicate_landings": reports.duplicate_landings,
    "fetch_with_retry": reports.fetch_with_retry,
    "daily_hit_totals": search.daily_hit_totals,
    "truncated_search_days": search.truncated_search_days,
    "isolate_failures": activity.isolate_failures,
    "leads_without_activities": activity.leads_without_activities,
    "retry_statistics": reports.retry_statistics,
    "lead_contact_points": details.lead_contact_points,
}


@pytest.mark.parametrize("archive", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_matches_reference(spark, data_dir, archive, name):
    folder = os.path.join(data_dir, archive)
    df = QUERIES[name](spark, folder)
    got = bag(spark_rows(df))
    want = bag(duckdb_rows(folder, reference_sql()[name], df.columns))
    assert got == want, diff(got, want)


def test_every_reference_has_a_query():
    assert set(reference_sql()) <= set(QUERIES)
