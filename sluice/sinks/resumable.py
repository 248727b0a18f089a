"""Landing that can stop at any point and be started again, run by run.

Runs are landed in waves over ranges of ``run_id``. A wave's records go to a
folder of their own attempt; then one small file in the ledger names each run
of the wave with its number of records. Readers see only what the ledger names,
so a run is wholly there or not at all, and a restart takes up only runs
that the ledger lacks. Files of a stopped attempt stay invisible.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.sinks.landing import read_landed

ATTEMPT = T.StructField("attempt", T.StringType())
LEDGER_SCHEMA = T.StructType([ATTEMPT, T.StructField("run_id", T.LongType()), T.StructField("n_rows", T.LongType())])


class StopRequested(RuntimeError):
    """Raised by a caller's hook to stop a landing, as an operator or a failure would."""


def landed_runs(spark: SparkSession, root: str) -> DataFrame:
    """The ledger: attempt, run_id and n_rows of every landed run, those without records included."""
    return read_landed(spark, f"{root}/ledger", "parquet", LEDGER_SCHEMA)


def land_runs(spark: SparkSession, runs: DataFrame, records_of: Callable[[DataFrame], DataFrame], root: str,
              waves: int = 8, before_commit: Callable[[int], None] | None = None) -> None:
    """Land the records of all ``runs`` that are not landed below ``root`` yet.

    ``records_of`` takes some of the runs and returns their records, which
    carry ``run_id``. A stop costs at most the work of one of the ``waves``.
    ``before_commit`` is called with a wave's number once its files are written.
    """
    cuts = [n / waves for n in range(1, waves)]
    bounds = runs.agg(F.percentile_approx("run_id", cuts)).first()[0] if cuts else []
    edges = [None, *sorted(set(bounds or [])), None]
    for wave, (low, high) in enumerate(zip(edges, edges[1:])):
        part = runs
        if low is not None:
            part = part.where(F.col("run_id") > low)
        if high is not None:
            part = part.where(F.col("run_id") <= high)
        pending = part.join(landed_runs(spark, root), "run_id", "left_anti")
        if pending.isEmpty():
            continue
        attempt = uuid.uuid4().hex
        path = f"{root}/data/attempt={attempt}"
        records_of(pending).write.parquet(path)
        if before_commit is not None:
            before_commit(wave)
        counts = spark.read.parquet(path).groupBy("run_id").agg(F.count(F.lit(1)).alias("n_rows"))
        done = pending.select("run_id").distinct().join(counts, "run_id", "left").select(
            F.lit(attempt).alias("attempt"), "run_id", F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        )
        # One file, so that the wave's runs appear together.
        done.coalesce(1).write.mode("append").parquet(f"{root}/ledger")


def read_runs(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The records of landed runs."""
    rows = read_landed(spark, f"{root}/data", "parquet", T.StructType([*schema.fields, ATTEMPT]))
    return rows.join(landed_runs(spark, root), ["attempt", "run_id"], "left_semi").select(*schema.names)
