"""Hard negatives against brute force, and the curve and bounds that choose blocks."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm import hard_negatives


def _brute_force(rows, is_anchor, positives=5, negatives=3):
    own = {}
    for i, vector, label in rows:
        if i is not None and vector is not None and label is not None and all(x is not None and math.isfinite(x) for x in vector):
            row = label, [max(-(1 << 28), min(1 << 28, math.floor(256 * x))) for x in vector]
            own[i] = min(own.get(i, row), row)
    score = lambda a, b: sum(x * y for x, y in zip(own[a][1], own[b][1], strict=False))
    out = set()
    for a in filter(is_anchor, own):
        ranked = sorted((-score(a, b), b) for b in own if b != a)
        for p, i in [(-s, b) for s, b in ranked if own[b][0] == own[a][0]][:positives]:
            fits = [(-s, b) for s, b in ranked if own[b][0] != own[a][0] and 50 * p <= -100 * s <= 95 * p]
            out |= {(a, i, rank, b, p, s) for rank, (s, b) in enumerate(fits[:negatives], 1)}
    return out


@pytest.mark.parametrize("slice_bytes", [1 << 24, 300])
def test_equals_brute_force(spark, monkeypatch, slice_bytes):
    """Clusters, many equal vectors, a label with few rows, and rows that take no part."""
    r = random.Random(4)
    centres = [[r.gauss(0, 0.4) for _ in range(6)] for _ in range(5)]
    rows = [(i, [x + r.gauss(0, 0.1) for x in centres[i % 5]], r.randrange(3)) for i in range(300)]
    rows += [(i, [0.5] * 6, i % 3) for i in range(300, 400)]
    rows += [(400, [0.1, 0.2], 7), (401, [1.0] * 6, 7), (402, [], 1), (403, None, 1), (404, [0.1] * 6, None), (405, [0.1, None], 1), (406, [math.nan] * 6, 1),
             (407, [math.inf] * 6, 1), (None, [0.3] * 6, 1), (10, [0.2] * 6, 0), (20, [0.2] * 6, 2), (408, [-1e30, 1.0], 2)]
    frame = spark.createDataFrame([(*row, "x", 1) for row in rows], "vec_id bigint, embedding array<float>, label int, block string, id int").repartition(3)
    rows = [(i, v and [None if x is None else float(np.float32(x)) for x in v], k) for i, v, k in rows]
    monkeypatch.setattr(hard_negatives, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(hard_negatives, "BLOCK", 4)
    got = hard_negatives.mine(frame, F.col("vec_id") % 10 == 0).collect()
    want = _brute_force(rows, lambda i: i % 10 == 0)
    assert len(got) == len(want) and {tuple(x) for x in got} == want and len({x.anchor_id for x in got}) > 30


def test_empty_table(spark):
    for rows in ([], [(1, None, 1)], [(1, [], 1), (2, [], 2)], [(1, [0.5], 1)]):
        frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
        assert hard_negatives.mine(frame, F.lit(True)).collect() == []


def test_neighbours_on_the_curve_are_neighbours_in_space():
    side = np.arange(16)
    grid = np.array([(x, y, z) for x in side for y in side for z in side])
    keys = hard_negatives.curve_keys((grid - 7.5) / 4, 1.0)
    order = sorted(range(len(grid)), key=keys.__getitem__)
    assert len(set(keys)) == len(grid)
    assert (np.abs(np.diff(grid[order], axis=0)).sum(axis=1) == 1).all()


def test_bounds_hold_and_spare_far_blocks():
    r = np.random.default_rng(1)
    block, anchors = r.normal(5, 1, (50, 8)), r.normal(0, 3, (40, 8))
    low, high = hard_negatives.bounds(anchors, block.min(axis=0), block.max(axis=0))
    scores = anchors @ block.T
    assert (scores >= low[:, None] - 1e-9).all() and (scores <= high[:, None] + 1e-9).all()
    search = hard_negatives.Search(np.arange(2), np.zeros(2, int), np.array([[9] * 8, [-9] * 8]), np.full((2, 1), 100), np.full((2, 1), 10**6), True, 1)
    assert search.within_reach(np.full(8, 4), np.full(8, 6)).tolist() == [0]
