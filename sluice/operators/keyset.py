"""Keyset pagination of per-key histories, as an API with a strict time cursor serves them.

Page 0 holds the first ``size`` records of a key in (time desc, id desc)
order; page k+1 holds the first ``size`` records strictly older than the
last record of page k. Records that tie with a page's last time and did not
fit on it are never served.

The page chain is sequential, but it only ever starts at the first record
of a run of equal times ("group"), and where the next page starts depends
only on where the current one starts. So every group start gets a pointer
to the next page start, and the chain from position 0 is labelled with
pointer doubling: after i rounds all pages below 2^i are known. Each round
is an equi-join on (key, position), so a key with a huge history is spread
over all tasks instead of being walked in one; the number of rounds is
logarithmic in the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.ranking import rank_within


def keyset_pages(history: DataFrame, key: str = "lead_id", time: str = "t", rid: str = "id",
                 size: int = 20) -> DataFrame:
    """Place every history record on its page: adds ``page_no`` and ``rank``; NULL when skipped.

    ``history`` has one row per record id with non-null key and time.
    """
    recs = rank_within(history, [key], [F.col(time).desc(), F.col(rid).desc()], out="q", total="n")
    groups = recs.groupBy(key, time).agg(F.min("q").alias("s"), F.count(F.lit(1)).alias("c"), F.max("n").alias("n"))
    groups = groups.withColumn("e", F.col("s") + F.col("c") - 1)
    # Each record's group end, looked up by position.
    ends = recs.join(groups.select(key, time, "e"), [key, time]).select(key, "q", "e").checkpoint(eager=True)

    # Pointer from each group start to the next page start (NULL: the chain ends there).
    target = groups.select(key, "s", "n").withColumn("target", F.col("s") + (size - 1))
    hop = target.join(
        ends.select(key, F.col("q").alias("target"), F.col("e").alias("last_end")), [key, "target"], "left",
    )
    nxt = F.when((F.col("n") - F.col("s") >= size) & (F.col("last_end") + 1 < F.col("n")), F.col("last_end") + 1)
    jumps = hop.select(key, "s", nxt.alias("to"), "n").checkpoint(eager=True)

    # Pointer doubling from position 0 of every key. ``path`` holds the pages
    # numbered below ``step``; jumping all of them by ``step`` pages yields the
    # pages numbered below 2 * step. An empty jump result means every chain is done.
    path = jumps.where(F.col("s") == 0).select(key, "s", F.lit(0).cast("long").alias("page_no"), "n").checkpoint(eager=True)
    jump = jumps.where(F.col("to").isNotNull()).select(key, "s", "to").checkpoint(eager=True)
    step = 1
    while True:
        moved = (
            path.join(jump, [key, "s"])
            .select(key, F.col("to").alias("s"), (F.col("page_no") + step).alias("page_no"), "n")
            .checkpoint(eager=True)
        )
        if moved.isEmpty():
            break
        path = path.unionByName(moved).checkpoint(eager=True)
        a, b = jump.alias("a"), jump.alias("b")
        jump = (
            a.join(b, (F.col(f"a.{key}") == F.col(f"b.{key}")) & (F.col("a.to") == F.col("b.s")))
            .select(F.col(f"a.{key}").alias(key), F.col("a.s").alias("s"), F.col("b.to").alias("to"))
            .checkpoint(eager=True)
        )
        step *= 2

    placed = path.select(
        key, "page_no", "s",
        F.explode(F.sequence(F.lit(0).cast("long"), F.least(F.lit(size - 1).cast("long"), F.col("n") - F.col("s") - 1))).alias("rank"),
    ).withColumn("q", F.col("s") + F.col("rank"))
    return recs.join(placed.select(key, "q", "page_no", "rank"), [key, "q"], "left").select(
        *history.columns, F.col("page_no").cast("int").alias("page_no"), F.col("rank").cast("int").alias("rank"),
    )
