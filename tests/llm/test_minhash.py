"""Groups by b-bit signatures against brute force, and the estimates behind them."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm import minhash
from tests.llm.conftest import WORD, lower, prose


def _sets(texts, words):
    for text in texts:
        w = WORD.findall(lower(text))
        yield {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()


def _groups(rows, words, similarity):
    sets = list(_sets([t for _, t in rows], words))
    group = list(range(len(sets)))
    for i, x in enumerate(sets):
        for j in range(i):
            if x and sets[j] and group[i] != group[j] and 100 * len(x & sets[j]) >= similarity * len(x | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    ids = {}
    for (i, _), g in zip(rows, group, strict=True):
        ids.setdefault(g, []).append(i)
    return sorted(((i, len(x), min((k for k in ids[g] if k is not None), default=None)) for (i, _), x, g in zip(rows, sets, group, strict=True)), key=str)


@pytest.mark.parametrize(("words", "similarity", "block"), [(3, 85, 1_024), (5, 80, 4)])
def test_groups_equal_brute_force(spark, texts, words, similarity, block):
    """Copies with few to many changes cross the limit; some rows repeat an id or have none."""
    r = random.Random(2)
    base = prose(r, 150).split()
    family = [" ".join(w if r.random() > rate else f"new{r.random()}" for w in base) for rate in (0.004, 0.01, 0.02, 0.04) for _ in range(12)]
    rows = [*enumerate(texts), *enumerate(family, 100), (None, base_text := " ".join(base)), (None, base_text), (None, "alone and without id"), (5, "same id"), (5, "same id")]
    frame = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id bigint, text string, n int, key string").repartition(3)
    got = minhash.near_duplicates(frame, words, similarity, block).collect()
    assert sorted(((x.doc_id, x.n_shingles, x.component_id) for x in got), key=str) == _groups(rows, words, similarity)


def test_empty_table(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_estimates_follow_the_true_similarity(spark):
    """Sets with a known overlap; the mean error over many pairs is small."""
    r = np.random.default_rng(3)
    for share in (0.3, 0.85):
        errors = []
        pairs = []
        for _ in range(60):
            pool = r.integers(0, 2**63, 400, dtype=np.uint64)
            both = int(400 * share)
            half = (400 - both) // 2
            x, y = np.sort(pool[: both + half]), np.sort(np.append(pool[:both], pool[both + half :]))
            signs = minhash.pack_low_bits(minhash.minima(np.concatenate([x, y]), np.array([0, len(x)])))
            pairs.append((signs[0].tolist(), signs[1].tolist()))
        frame = spark.createDataFrame(pairs, "x array<bigint>, y array<bigint>")
        errors = [row[0] - share for row in frame.select(minhash.estimate(minhash.differing(F.col("x"), F.col("y")))).collect()]
        assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.09


def test_bands_and_bounds_at_the_limit():
    for similarity in (70, 80, 85, 95):
        rows = minhash.band_rows(similarity)
        assert (1 - (similarity / 100) ** rows) ** (minhash.HASHES // rows) <= minhash.MISSED
    assert minhash.most_differences(95) < minhash.most_differences(80) < minhash.HASHES
