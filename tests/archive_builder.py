"""Builds small archive folders from hand-written rows for edge-case tests.

Every id, name and body here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import SparkSession

SCHEMAS = {
    "crm_orgs": "org_id string, org_name string, time_zone string, plan string, created_at timestamp",
    "ingest_runs": "run_id bigint, org_id string, started_at timestamp, start_date string, end_date string, "
                   "page_size int, max_pages int, lead_limit int, fetch_lead_details string, output_format string, mode string",
    "search_responses": "response_id bigint, run_id bigint, search_day date, page_no int, attempt int, status int, "
                        "request_cursor string, body string, received_at timestamp",
    "activity_responses": "response_id bigint, run_id bigint, lead_id string, page_no int, attempt int, status int, "
                          "before_cursor string, body string, received_at timestamp",
    "lead_detail_responses": "response_id bigint, run_id bigint, lead_id string, attempt int, status int, body string, received_at timestamp",
    "request_log": "request_id bigint, run_id bigint, endpoint string, search_day date, lead_id string, page_no int, attempt int, "
                   "status int, sent_at timestamp, received_at timestamp, retry_after string",
    "event_feed": "event_id bigint, org_id string, published_at timestamp, changed_at timestamp, object_type string, object_id string, "
                  "lead_id string, action string, data string",
}

T0 = dt.datetime(2026, 3, 11, 4, 0, 0)


def run(run_id=1, org_id="org_a", started_at=T0, start_date="", end_date="", page_size=200, max_pages=500,
        lead_limit=0, fetch_lead_details="true", output_format="parquet", mode="window"):
    return (run_id, org_id, started_at, start_date, end_date, page_size, max_pages, lead_limit,
            fetch_lead_details, output_format, mode)


def page(data, **extra) -> str:
    return json.dumps({"data": data, **extra})


def build(spark: SparkSession, **tables) -> str:
    """Write the given tables (lists of tuples) as Parquet; missing ones are written empty."""
    folder = tempfile.mkdtemp(prefix="sluice-archive-")
    orgs = tables.pop("crm_orgs", [("org_a", "Org A", "Asia/Kolkata", "basic", T0)])
    for name, schema in SCHEMAS.items():
        rows = orgs if name == "crm_orgs" else tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
