"""Validation and resolution of raw ingest job arguments.

A run's arguments arrive as unchecked text and integers. This resolves them,
per run and entirely with column expressions, into the effective window of
days, page sizes and switches, or a reason why the run may not start. A run
that fails validation makes no request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.time import strict_date, utc_date

# Page size limits of the two paginated endpoints.
SEARCH_PAGE_MAX = 200
ACTIVITY_PAGE_MAX = 100
OUTPUT_FORMATS = ("parquet", "json")
DEFAULT_OUTPUT_FORMAT = "parquet"


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def clamp(c: Column, lo: int, hi: int) -> Column:
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))


def details_requested(flag: Column | str = "fetch_lead_details") -> Column:
    f = F.col(flag) if isinstance(flag, str) else flag
    return F.coalesce(F.lower(F.trim(f)) == "true", F.lit(False))


def resolve_arguments(runs: DataFrame) -> DataFrame:
    """Add the resolved arguments of each run.

    Columns added: ``valid``, ``reason`` (first failed check: bad_date,
    bad_output_format, bad_max_pages), ``window_start``, ``window_end``,
    ``n_days``, ``search_page_size``, ``activity_page_size``, ``details``,
    ``effective_format``.
    """
    start_raw, end_raw = F.col("start_date"), F.col("end_date")
    start_ok = _blank(start_raw) | strict_date(start_raw).isNotNull()
    end_ok = _blank(end_raw) | strict_date(end_raw).isNotNull()
    fmt = F.col("output_format")
    fmt_ok = fmt.isNull() | fmt.isin(*OUTPUT_FORMATS)
    reason = (
        F.when(~(start_ok & end_ok), "bad_date")
        .when(~fmt_ok, "bad_output_format")
        .when(F.col("max_pages") <= 0, "bad_max_pages")
    )
    today = utc_date("started_at")
    default_start = F.date_sub(today, 1)
    window_start = F.when(start_ok & end_ok, F.coalesce(strict_date(start_raw), default_start))
    window_end = F.when(start_ok & end_ok, F.coalesce(strict_date(end_raw), today))
    span = F.datediff(window_end, window_start) + 1
    return (
        runs.withColumn("reason", reason)
        .withColumn("valid", F.col("reason").isNull())
        .withColumn("window_start", window_start)
        .withColumn("window_end", window_end)
        .withColumn("n_days", F.when(F.col("valid"), F.greatest(span, F.lit(0))).cast("int"))
        .withColumn("search_page_size", clamp(F.col("page_size"), 1, SEARCH_PAGE_MAX).cast("int"))
        .withColumn("activity_page_size", clamp(F.col("page_size"), 1, ACTIVITY_PAGE_MAX).cast("int"))
        .withColumn("details", details_requested())
        .withColumn("effective_format", F.coalesce(fmt, F.lit(DEFAULT_OUTPUT_FORMAT)))
    )


def valid_runs(runs: DataFrame) -> DataFrame:
    """Runs whose arguments pass validation, with their resolved arguments."""
    return resolve_arguments(runs).where("valid")


def window_days(runs: DataFrame) -> DataFrame:
    """One row per run and day of its inclusive window; a reversed window is empty.

    Expects resolved arguments. ``sequence`` counts down on a reversed
    window, so it is guarded by the window's direction.
    """
    days = F.when(
        F.col("window_start") <= F.col("window_end"),
        F.sequence(F.col("window_start"), F.col("window_end")),
    )
    return runs.select("*", F.explode(days).alias("search_day"))
