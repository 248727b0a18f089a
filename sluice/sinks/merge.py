"""Keyed, idempotent merges into a versioned current table.

There is no transactional table format on the classpath, so a merge is
expressed with DataFrame operations: each merge reads the current version,
combines it with the not-yet-applied part of a batch in one hash aggregate
per key, and writes a new version folder. Two small ledgers make it
idempotent and atomic: ``_applied/version=N`` holds the response ids that
version N merged (a batch merged twice adds nothing), and ``_versions``
names the current version. A version and its applied ids count only once
``_versions`` lists it, which is the last write of a merge.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSIONS_SCHEMA = T.StructType([T.StructField("version", T.LongType())])
APPLIED_SCHEMA = T.StructType([T.StructField("response_id", T.LongType()), T.StructField("version", T.LongType())])


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def current_version(spark: SparkSession, root: str) -> int | None:
    row = _read_or_empty(spark, f"{root}/_versions", VERSIONS_SCHEMA).agg(F.max("version")).first()
    return row[0] if row else None


def read_current(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    v = current_version(spark, root)
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/v={v}")


def merge(spark: SparkSession, root: str, batch: DataFrame, schema: T.StructType,
          combine: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Merge ``batch`` (rows with ``response_id``) into the table at ``root``.

    ``combine(current, fresh)`` receives the current table (in ``schema``)
    and the batch rows not merged before, and returns one row per key in
    ``schema``. The fresh rows are checkpointed to the shared checkpoint
    folder so the batch is computed once. Returns the new current table.
    """
    committed = current_version(spark, root) or 0
    applied = _read_or_empty(spark, f"{root}/_applied", APPLIED_SCHEMA).where(F.col("version") <= committed)
    fresh = batch.join(applied.select("response_id"), "response_id", "left_anti").checkpoint(eager=True)
    fresh_ids = fresh.select("response_id").distinct()
    if fresh_ids.isEmpty():
        return read_current(spark, root, schema)
    current = read_current(spark, root, schema)
    merged = combine(current, fresh)
    version = committed + 1
    merged.write.mode("overwrite").parquet(f"{root}/v={version}")
    fresh_ids.write.mode("overwrite").parquet(f"{root}/_applied/version={version}")
    spark.createDataFrame([(version,)], VERSIONS_SCHEMA).write.mode("append").parquet(f"{root}/_versions")
    return read_current(spark, root, schema)
