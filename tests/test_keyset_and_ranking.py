"""Keyset paging and distributed ranking against sequential brute force."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from sluice.operators.keyset import keyset_pages
from sluice.operators.skew import spread_join


def brute_pages(rows, size):
    by = {}
    for k, i, t in rows:
        by.setdefault(k, []).append((t, i))
    out = {}
    for recs in by.values():
        recs.sort(reverse=True)
        page, cur = 0, None
        while True:
            cand = [r for r in recs if cur is None or r[0] < cur][:size]
            for rank, r in enumerate(cand):
                out[r[1]] = (page, rank)
            if len(cand) < size:
                break
            cur, page = cand[-1][0], page + 1
    return out


def made_up_history(seed):
    rng = random.Random(seed)
    base = dt.datetime(2026, 3, 1)
    rows = []
    for k in range(12):
        n = rng.choice([0, 1, 3, 4, 5, 9, 30])
        for j in range(n):
            rows.append((f"L{k}", f"a{k}_{j:03d}", base + dt.timedelta(minutes=rng.randint(0, max(1, n // 3)))))
    for j in range(400):  # one key with far more records than the others, and many ties
        rows.append(("HOT", f"h{j:04d}", base + dt.timedelta(minutes=rng.randint(0, 120))))
    return rows


def test_keyset_pages_match_sequential_walk(spark):
    rows = made_up_history(3)
    df = spark.createDataFrame(rows, "lead_id string, id string, t timestamp")
    got = {r.id: (r.page_no, r.rank) for r in keyset_pages(df, size=4).collect()}
    want = brute_pages(rows, 4)
    assert got == {i: want.get(i, (None, None)) for _, i, _ in rows}


def test_join_spreads_a_frequent_key(spark):
    rows = spark.createDataFrame([("hot", i) for i in range(400)] + [("cold", i) for i in range(5)] + [(None, 1)], "k string, id int")
    keys = spark.createDataFrame([(1, "hot"), (2, "hot"), (2, "cold"), (3, "none"), (4, None)], "run int, k string")
    joined = spread_join(keys, rows, "k", within="id", rows_per_task=50)
    assert sorted(joined.collect()) == sorted(keys.join(rows, "k").select(joined.columns).collect())
    # Each copy of a key meets only its part of the rows.
    parts = joined.where("run = 1").groupBy(F.pmod(F.xxhash64("id"), F.lit(8))).count().collect()
    assert len(parts) == 8 and max(r["count"] for r in parts) < 90
