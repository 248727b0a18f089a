"""Cuts, forms and round trips, against a plain Python version."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm.fill_in_middle import RankIndex, fill_in_middle, restored


def _plain_version(doc_id, text, salt="1"):
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"{salt}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    low, high = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(tokens[a:b]) for a, b in ((0, low), (low, high), (high, None)))
    if h[3] % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_plain_version_and_restores(spark, documents, texts):
    odd = ["with <S> inside", "<P", "P>", "a\n<\r\n>$1 \\ $2", None, "é", "ab" * 50_000, "\n" * 70_000 + "end"]
    more = spark.createDataFrame([(None if i == 2 else 1000 + i // 2, t) for i, t in enumerate(odd * 6)], "doc_id bigint, text string")
    rows = documents.select("doc_id", "text", "n").unionByName(more, allowMissingColumns=True)
    got = fill_in_middle(rows).withColumn("back", restored(F.col("form"), F.col("output"))).collect()
    assert len(got) == len(texts) + len(odd) * 6
    assert {"plain", "psm", "spm"} == {r.form for r in got}
    for r in got:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == _plain_version(r.doc_id, r.text)
        assert r.back == (r.text or "")


def test_other_salt_and_marks(documents):
    rows = fill_in_middle(documents, salt="epoch 2", rearranged=100, suffix_first=0, marks=("[a]", "(b)", "|c|"))
    rows = rows.withColumn("back", restored(F.col("form"), F.col("output"), ("[a]", "(b)", "|c|"))).collect()
    assert all(r.back == (r.text or "") and r.form == ("psm" if r.text else "plain") for r in rows)


def test_empty_table(documents):
    assert fill_in_middle(documents.limit(0)).collect() == []


@pytest.mark.parametrize("longest", [1, 9, 5_000])
def test_learned_index_is_exact(longest):
    r = random.Random(longest)
    positions = np.cumsum([r.randint(1, 1 + r.randrange(longest)) for _ in range(40_000)])
    index = RankIndex(positions)
    assert (index.find(np.arange(len(positions))) == positions).all()
    assert longest > 9 or len(index.ranks) < len(positions) / 500
