"""Joins on keys that a few values dominate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 1_000_000


def spread_join(keys: DataFrame, rows: DataFrame, on: str, within: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``keys.join(rows, on)``, with the rows of a frequent key dealt over several tasks.

    A key with more than ``rows_per_task`` rows is split by a hash of the column
    ``within``, and its side in ``keys`` gets a copy for each part. Keys that are that frequent
    are few, at most the number of rows divided by ``rows_per_task``, and
    are sent to all tasks. ``rows`` is read twice; pass a table, not a long plan.
    """
    parts = F.ceil(F.col("_rows") / rows_per_task).cast("int")
    frequent = rows.groupBy(on).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > rows_per_task).select(on, parts.alias("_parts"))
    frequent = F.broadcast(frequent)
    n = F.coalesce("_parts", F.lit(1))
    copied = keys.join(frequent, on, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), n - 1))).drop("_parts")
    dealt = rows.join(frequent, on, "left").withColumn("_part", F.pmod(F.xxhash64(within), n).cast("int")).drop("_parts")
    return copied.join(dealt, [on, "_part"]).drop("_part")
