"""Small made-up documents with odd rows, and helpers to compare with brute force."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str | None) -> str:
    """A-Z in small letters, nothing else changed."""
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def prose(r: random.Random, n: int) -> str:
    return " ".join(r.choice("the of and river Stone kept ünder light two 42 a b sand. mill,".split()) + r.choice(["", "s", "ly"]) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Null, empty, blank, repeated, near and very long texts; ties and odd characters."""
    r = random.Random(5)
    base, long = prose(r, 120), prose(r, 9_000)
    words = base.split()
    near = " ".join([*words[:60], "changed", *words[61:]])
    return [None, "", " \t\n ", "one", "One two", base, base, base.upper(), near, long, "x" * 3_000, "ab " * 400,
            prose(r, 90) + "\n" + base + "\n\n" + base, "\u00e9\u4e2d\u0000\u2028 \U0001f600 a", *[prose(r, n) for n in (10, 50, 200)]]


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts with extra columns whose names clash with those that operators add."""
    schema = "doc_id bigint, text string, lang string, source string, score string, ids int, kept int, key int, n bigint, removed string"
    rows = [(i, t, [None, "en", "xx"][i % 3], "s", "x", 1, 1, 1, 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, schema).repartition(3)
