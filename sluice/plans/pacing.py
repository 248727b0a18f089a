"""Reports over the timing of requests: slow leads, latency and throttling.

They size the partitions of a parallel fetch and set its pace.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.ranking import rank_within
from sluice.sources.archive import Archive

MICROS = 1_000_000
REQUEST_KEY = ("run_id", "endpoint", "search_day", "lead_id", "page_no")

# Retry-After as an HTTP date, without its weekday: "10 Mar 2026 03:12:45 GMT".
HTTP_DATE = r"^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), (\d{2} [A-Z][a-z]{2} \d{4} \d{2}:\d{2}:\d{2}) GMT\z"


def lead_fetch_stragglers(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's activity walks by pages, attempts and time taken, with their place in the run."""
    log = Archive(spark, folder).requests.where((F.col("endpoint") == "activity") & F.col("lead_id").isNotNull())
    walks = log.groupBy("run_id", "lead_id").agg(
        F.countDistinct("page_no").alias("pages"), F.count(F.lit(1)).alias("attempts"),
        (F.unix_micros(F.max("received_at")) - F.unix_micros(F.min("sent_at"))).alias("micros"),
    )
    ranked = rank_within(walks, ["run_id"], [F.desc("pages"), F.desc("attempts"), F.asc("lead_id")])
    totals = ranked.groupBy("run_id").agg(F.sum("micros").alias("run_micros"))
    return ranked.join(totals, "run_id").select(
        "run_id", "lead_id", "pages", "attempts", (F.col("micros") / MICROS).alias("fetch_s"),
        F.when(F.col("run_micros") != 0, F.col("micros") / F.col("run_micros")).alias("share"),
        (F.col("pos") + 1).cast("int").alias("place"),
    )


def retry_moment(retry_after: Column | str, received_at: Column | str) -> Column:
    """The moment a Retry-After header names, in microseconds since 1970; NULL when it is not usable."""
    hint = F.trim(retry_after)
    seconds = F.when(hint.rlike(r"^[0-9]+\z"), hint.try_cast("decimal(28,0)"))
    date = F.try_to_timestamp(F.concat(F.regexp_extract(hint, HTTP_DATE, 1), F.lit("Z")), F.lit("dd MMM yyyy HH:mm:ssX"))
    return F.coalesce(F.unix_micros(received_at) + seconds * MICROS, F.unix_micros(date).cast("decimal(38,0)"))


def early_retries(log: DataFrame) -> DataFrame:
    """Requests with a usable Retry-After: ``request_id`` and ``early``, the seconds by which the retry came too soon.

    ``early`` is NULL when no retry followed or it waited long enough.
    """
    hinted = log.withColumn("moment", retry_moment("retry_after", "received_at")).where("moment IS NOT NULL")
    retries = log.where("attempt > 1").groupBy(*REQUEST_KEY, "attempt").agg(F.min("sent_at").alias("retried_at"))
    h, r = hinted.alias("h"), retries.alias("r")
    same = F.col("r.attempt") == F.col("h.attempt") + 1
    for c in REQUEST_KEY:
        same = same & F.col(f"h.{c}").eqNullSafe(F.col(f"r.{c}"))
    early = F.col("h.moment") - F.unix_micros("r.retried_at")
    return h.join(r, same, "left").select("h.request_id", F.when(early > 0, early.cast("double") / MICROS).alias("early"))


def rate_limit_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Latency, throttling and hasty retries per organisation and endpoint.

    The percentiles are exact: requests are ranked by latency across
    partitions, so the busiest organisation is not sorted in one task.
    """
    a = Archive(spark, folder)
    log = a.requests.join(a.runs.select("run_id", "org_id"), "run_id", "left")
    group = ["org_key", "endpoint"]
    timed = log.select(
        "request_id", "endpoint", "org_id", "status",
        # Unknown runs have no organisation but form a group, which a join on a null key would lose.
        F.coalesce(F.concat(F.lit("org "), "org_id"), F.lit("none")).alias("org_key"),
        (F.unix_micros("received_at") - F.unix_micros("sent_at")).alias("micros"),
    ).join(early_retries(a.requests).withColumn("hinted", F.lit(1)), "request_id", "left")
    ranked = rank_within(timed, group, [F.col("micros"), F.col("request_id")])
    sizes = ranked.groupBy(*group).agg(F.count(F.lit(1)).alias("n"))

    def percentile(p: int) -> Column:
        # The first rank with at least p percent of the requests up to it.
        return F.max(F.when(F.col("pos") == F.expr(f"({p} * n + 99) div 100 - 1"), F.col("micros") / 1000))

    return ranked.join(sizes, group).groupBy(*group).agg(
        F.max("org_id").alias("org_id"), F.count(F.lit(1)).alias("n_requests"),
        percentile(50).alias("p50_ms"), percentile(95).alias("p95_ms"),
        F.count_if(F.col("status") == 429).alias("throttled"), F.count("hinted").alias("hinted"),
        F.count("early").alias("early_retries"), F.coalesce(F.sum("early"), F.lit(0.0)).alias("early_s"),
    ).select("org_id", "endpoint", "n_requests", "p50_ms", "p95_ms", "throttled", "hinted", "early_retries", "early_s")
