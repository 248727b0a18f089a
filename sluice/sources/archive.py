"""Readers for a replay archive of the CRM ingest job.

The archive is a folder of Parquet tables: ``crm_orgs``, ``ingest_runs`` and
one response log per endpoint (``search_responses``, ``activity_responses``,
``lead_detail_responses``). Each log row is one HTTP response, retries and
failures included, with the JSON body as text. ``request_log`` holds the
timing of every request, ``event_feed`` the changes that the CRM published.

The readers here add one parsed VARIANT column per body and nothing else;
bodies are parsed only for status-200 rows, because error bodies (HTML,
empty text) are never read as records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import json as J

ORGS = "crm_orgs"
RUNS = "ingest_runs"
SEARCH = "search_responses"
ACTIVITY = "activity_responses"
DETAIL = "lead_detail_responses"
REQUESTS = "request_log"
EVENTS = "event_feed"

ENDPOINT_OF = {SEARCH: "search", ACTIVITY: "activity", DETAIL: "detail"}


class Archive:
    """Lazy handles on the tables of one archive folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        # An object that repeats a key is readable JSON; its last value counts.
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
        # Written VARIANTs stay as they are; split into typed columns, 185 and 185.0 could turn into each other.
        spark.conf.set("spark.sql.variant.inferShreddingSchema", "false")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @property
    def orgs(self) -> DataFrame:
        return self.table(ORGS)

    @property
    def runs(self) -> DataFrame:
        return self.table(RUNS)

    @property
    def search(self) -> DataFrame:
        return self.table(SEARCH)

    @property
    def activity(self) -> DataFrame:
        return self.table(ACTIVITY)

    @property
    def detail(self) -> DataFrame:
        return self.table(DETAIL)

    @property
    def requests(self) -> DataFrame:
        return self.table(REQUESTS)

    @property
    def events(self) -> DataFrame:
        return self.table(EVENTS)


def with_doc(responses: DataFrame, only_ok: bool = True, texts: bool = False) -> DataFrame:
    """Add ``doc``, the parsed body, and ``ok``; the raw body is dropped.

    With ``texts``, a column of that name holds
    the text of each element of ``data``, where numbers keep their fraction.

    With ``only_ok`` the body is parsed for status-200 rows only and ``doc``
    is NULL elsewhere. Unparsable text gives a NULL ``doc``.
    """
    ok = F.col("status") == 200
    doc = J.parse("body")
    if only_ok:
        doc = F.when(ok, doc)
    out = responses.withColumn("ok", ok).withColumn("doc", doc)
    return (out.withColumn("texts", J.element_texts("body")) if texts else out).drop("body")


def distinct_rows(df: DataFrame, key: str | list[str] = "response_id") -> DataFrame:
    """Drop repeated copies of a log row.

    The activity log is written at least once, so a response can appear more
    than once; copies share ``response_id`` and are identical. Deduplicating
    on the id alone is a hash aggregate with map-side combine, and callers
    apply it after projecting away the bodies so the shuffle stays narrow.
    """
    return df.dropDuplicates([key] if isinstance(key, str) else list(key))


def ok_elements(pages: DataFrame, key: str = "data") -> DataFrame:
    """One row per element of each status-200 page's ``data`` array.

    Adds ``pos`` (index from 0) and ``el`` (the element as VARIANT). Pages
    whose array is absent, null or not an array give no rows.
    """
    return (
        pages.where("ok")
        .select("*", F.posexplode(J.elements("doc", key)).alias("pos", "el"))
    )
