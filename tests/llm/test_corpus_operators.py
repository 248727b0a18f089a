"""Operators that compare or learn from all documents, against brute force or held-out rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sluice.llm import class_model, near_duplicates, quality_net, repeated_passages
from sluice.llm.links import components
from sluice.session import written
from tests.llm.conftest import WORD, lower, prose


@pytest.mark.parametrize(("window", "gram"), [(400, 128), (40, 8)])
def test_repeats_to_the_byte(documents, texts, window, gram):
    seen = Counter(b[i : i + window] for t in texts for b in [(t or "").encode()] for i in range(len(b) - window + 1))
    rows = {r.doc_id: r for r in repeated_passages.cut_repeats(documents, window, gram).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        data, gone = (text or "").encode(), set()
        for k in range(len(data) - window + 1):
            if seen[data[k : k + window]] > 1:
                gone |= set(range(k, k + window))
        assert {k for s in rows[i].removed for k in range(s.start, s.end)} == gone
        assert bytes(rows[i].kept) == bytes(b for k, b in enumerate(data) if k not in gone)


def _similar(texts, words, similarity):
    sets = []
    for t in texts:
        w = WORD.findall(lower(t))
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(sets)))
    for i, x in enumerate(sets):
        for j in range(i):
            if x and sets[j] and 100 * len(x & sets[j]) >= similarity * len(x | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    return [(len(x), g) for x, g in zip(sets, group, strict=True)]


@pytest.mark.parametrize(("words", "similarity", "block"), [(3, 90, 1 << 18), (5, 80, 1_000)])
def test_near_duplicate_groups(spark, documents, texts, words, similarity, block):
    """A family of copies with few to many changes crosses the limit in chains."""
    r = random.Random(1)
    base = prose(r, 150).split()
    family = [" ".join(w if r.random() > rate else f"new{r.random()}" for w in base) for rate in (0.004, 0.01, 0.02, 0.04) for _ in range(12)]
    rows = documents.select("doc_id", "text").union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(family)], "doc_id bigint, text string"))
    ids = [*range(len(texts)), *range(100, 100 + len(family))]
    want = {ids[i]: (n, ids[g]) for i, (n, g) in enumerate(_similar([*texts, *family], words, similarity))}
    got = near_duplicates.near_duplicates(rows, words, similarity, counters=1 << 12, block=block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want


def test_the_original_joins_its_copies_whatever_its_id(spark, monkeypatch):
    """Copies with a change each are like the original, but not like each other; few pairs may be left to try."""
    r = random.Random(3)
    base = [f"w{r.random()}" for _ in range(300)]
    edited = [[f"{k}new{i}" if i % 37 == k % 37 else w for i, w in enumerate(base)] for k in range(37)]
    counts = {}

    def noted(df, name):
        out = written(df, name)
        counts.setdefault(name, []).append(out.count())
        return out

    monkeypatch.setattr(near_duplicates, "written", noted)
    for original in (0, 99):
        counts.clear()
        rows = [(original, " ".join(base)), *((k + 1, " ".join(words)) for k, words in enumerate(edited))]
        got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), 3, 82, counters=1 << 12).collect()
        assert {x.component_id for x in got} == {min(original, 1)}
        assert counts["links"][0] == len(edited)
        assert counts["pairs"] == [0]


def test_sketches_never_differ_more_than_sets():
    r = np.random.default_rng(4)
    pool = np.unique(r.integers(0, 2**64, 4_000, np.uint64))
    sets = [np.sort(r.choice(pool, n, replace=False)) for n in (0, 1, 5, 0, 300, 3_000, 3_900)]
    rows = near_duplicates.sketches(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
    for x, a in zip(sets, rows, strict=True):
        for y, b in zip(sets, rows, strict=True):
            differing = int(np.bitwise_count((a ^ b).view(np.uint64)).sum())
            assert differing <= len(np.setxor1d(x, y))
            assert differing > 0 or len(x) == len(y)


def test_long_chain_is_one_component(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (91, 91)], "a bigint, b bigint")
    assert {r.id: r.component for r in components(chain).collect()} == {**dict.fromkeys(range(41), 0), 90: 90, 91: 90}


def test_class_model_counts_and_gain(spark, documents, texts):
    r = random.Random(2)
    # Words of two kinds take turns, which only a model of word order can know.
    turns = [" ".join(r.choice("abcdefgh" if k % 2 else "stuvwxyz") * 2 for k in range(300)) for _ in range(30)]
    train = spark.createDataFrame([(t,) for t in turns], "text string")
    model, vocabulary = class_model.train(train, clustered=16, n_classes=2)
    tests = [*texts, " ".join(r.choice("abcdefgh" if k % 2 else "stuvwxyz") * 2 for k in range(300))]
    rows = {r.doc_id: r for r in class_model.score(spark.createDataFrame(enumerate(tests), "doc_id bigint, text string"), model, vocabulary).collect()}
    counts = Counter(w for t in turns for w in [*t.split(), None])
    size = sum(counts.values()) + 0.5 * (len(counts) + 1)
    for i, text in enumerate(tests):
        words = [*WORD.findall(lower(text)), None]
        assert (rows[i].n_tokens, rows[i].n_known) == (len(words), sum(counts[w] > 0 for w in words))
        assert rows[i].base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / size) for w in words))
        assert math.isfinite(rows[i].score)
    last = rows[len(tests) - 1]
    assert last.score > last.base_score + 300 * 0.25


@pytest.mark.parametrize(("carried", "gain"), [(10, 0.05), (1 << 18, 0.2)])
def test_rare_words_know_their_places(spark, carried, gain):
    """Words of two kinds take turns, and most occur only a few times; few of them shape the classes or go to the tasks."""
    r = random.Random(4)
    word = lambda k: f"{'ab'[k % 2]}{int(2 ** (r.random() * 10))}"
    text = lambda: " ".join(map(word, range(300)))
    train = spark.createDataFrame([(text(),) for _ in range(40)], "text string")
    model, vocabulary = class_model.train(train, clustered=12, n_classes=2, carried=carried)
    # Rarer words may have no neighbour that shapes the classes.
    often = vocabulary.where("n >= 10").drop("n")
    assert often.count() > 100
    names = spark.createDataFrame([(f"{k}{i}",) for k in "ab" for i in range(1, 1024)], "text string")
    prints = {w: class_model.word_counts(names.where(F.col("text").startswith(w))).join(often, "word").groupBy("kind").count().collect() for w in "ab"}
    most = {w: max(rows, key=lambda x: x["count"]) for w, rows in prints.items()}
    assert most["a"].kind != most["b"].kind
    assert all(most[w]["count"] >= 0.95 * sum(x["count"] for x in prints[w]) for w in "ab")
    held_out = class_model.score(spark.createDataFrame([(text(),) for _ in range(5)], "text string"), model, vocabulary).collect()
    # Where only ten words go to the tasks, the class before a word is known for a quarter of the places.
    assert all(d.score > d.base_score + 300 * gain for d in held_out)


def test_chances_of_all_next_words_sum_to_one(spark):
    train = spark.createDataFrame([("a b c a b d",), ("b a e f g a",)], "text string")
    model, vocabulary = class_model.train(train, clustered=3, n_classes=2, carried=4)
    # A text of one more word is likelier by what follows it, so compare texts by their first word and end.
    end = {w: model.follows[k, 3] for w, k in zip([*model.words, None], model.classes, strict=False)}
    texts = [*"abcdefg", "unseen"]
    rows = class_model.score(spark.createDataFrame([(t,) for t in texts], "id string").withColumn("text", F.col("id")), model, vocabulary).collect()
    prints = {t: class_model.word_counts(spark.createDataFrame([(t,)], "text string")).first().word for t in texts}
    total = sum(10 ** (x.score - end.get(prints[x.id], end[None])) for x in rows)
    assert total + 10 ** model.follows[3, 3] == pytest.approx(1.0)


def test_nothing_to_learn_from(spark, documents):
    empty = spark.createDataFrame([], "text string")
    rows = class_model.score(documents, *class_model.train(empty)).collect()
    assert all(math.isfinite(r.score) and r.n_known == 0 for r in rows)
    net = quality_net.fit(documents, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert all(0 <= r.score <= 1 for r in quality_net.score(documents, net).collect())


def test_network_tells_noise_in_unseen_texts(spark):
    r = random.Random(3)
    noisy = lambda text: " ".join(w + r.choice(["%%%", "&&&"]) for w in text.split())
    rows = [(i, t if i % 3 else noisy(t), int(i % 3 > 0)) for i in range(600) for t in [prose(r, r.randint(5, 200))]]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    net = quality_net.fit(df.drop("quality"), df.select("doc_id", "quality"), steps=120)
    held = quality_net.score(df, net).where(quality_net.held_out()).collect()
    assert len(held) > 100
    assert sum((r.score >= 0.5) == r.quality for r in held) / len(held) > 0.95


def test_copies_with_missing_or_repeated_ids_go(spark):
    r = random.Random(6)
    a, b, c, d = (prose(r, 80) for _ in range(4))
    rows = [(5, a), (5, a), (3, a), (None, a), (7, b), (7, b), (7, c), (None, d), (None, d), (8, ""), (8, ""), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = Counter((x.doc_id, x.text) for x in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect())
    assert kept == Counter([(3, a), (7, b), (7, c), (None, d), (8, ""), (8, ""), (None, None)])


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    r = random.Random(4)
    clean = [prose(r, 80) for _ in range(60)]
    passage = prose(r, 30)
    rows = [*clean, clean[0], clean[1] + " " + passage, clean[2] + " token = abcdef123456"]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(rows)], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, step in corpus_pipeline.STAGES[:-1]:
        docs = step(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(range(60)) <= set(kept) and not {60, 61} & set(kept)


@pytest.mark.parametrize("size", [399, 400, 401])
def test_passages_shorter_than_the_window_stay(spark, size):
    """A passage of more than 50 words can be shorter than 400 bytes; then it is no repeat."""
    r = random.Random(size)
    passage = " ".join(r.choice("abcdefgh") * r.randint(2, 8) for _ in range(99))[:size]
    assert len(passage.split()) > 50
    texts = [f"{i}{passage}{i}" for i in "123"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    removed = [sum(s.end - s.start for s in x.removed) for x in repeated_passages.cut_repeats(rows, 400, 128).collect()]
    assert removed == [size if size >= 400 else 0] * 3
