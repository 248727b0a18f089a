"""Score texts with a class-based n-gram model trained on the corpus itself.

Words are sorted into classes by exchange: a word moves to the class where the
classes then predict each other best. The most frequent words do so in turn,
until the classes have taken shape. Every other word, however rare, then joins
the class that best explains the classes found beside it. The chance of a word
is that of its class after the class before it, times the word's share of its
class. Each count gives up a little for words never seen. The end of a text is
a class of its own and also stands before the first word.

Counts come from every training text. The exchange works on counts by word and
class, taken anew from all texts after each sweep; their size is set by
``CLUSTERED`` and ``CLASSES``. All other words go through shuffles, as do their
counts and classes when texts are scored. Only the most frequent words are sent
to the tasks; any other one counts as a class of its own for the word after it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.arrays import ASCII_LOWER, Texts, find_words, fingerprints, list_array, text_runs
from sluice.llm.tallies import tally
from sluice.session import ship_package, written

#: So many words shape the classes; all others are sorted into them.
CLUSTERED = 4_096
CLASSES = 48
SWEEPS = 2
#: So many of the most frequent words go to the tasks with their counts; others are joined.
CARRIED = 1 << 18
HELD_OUT = (5, 1)
#: Weight of a class's overall share against what followed the class before it.
PRIOR = 20.0

_IS_WORD = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    texts.data = ASCII_LOWER[texts.data]
    starts, ends, first = find_words(texts, _IS_WORD)
    return fingerprints(texts.data, starts, ends).view(np.int64), first


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (its fingerprint) and ``n`` for each distinct word of a one-column DataFrame."""

    def merged(parts):
        words, n = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
        words, at = np.unique(words, return_inverse=True)
        return words, np.bincount(at, n, len(words)).astype(np.int64)

    def count(batches):
        held = []
        for batch in batches:
            for run in text_runs(batch.column(0)):
                held.append(np.unique(_words(run)[0], return_counts=True))
                if sum(len(w) for w, _ in held) > 2_000_000:
                    held = [merged(held)]
                    if len(held[0][0]) > 1_000_000:
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, held.pop())), ["word", "n"])
        if held:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, merged(held))), ["word", "n"])

    return texts.mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _places(sorted_words: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Where each word is in a sorted list, or its length if it isn't."""
    if not len(sorted_words):
        return np.zeros(len(words), np.int64)
    at = np.minimum(np.searchsorted(sorted_words, words), len(sorted_words) - 1)
    return np.where(sorted_words[at] == words, at, len(sorted_words))


def _with_ends(values: np.ndarray, first: np.ndarray, end: int) -> np.ndarray:
    """Values of all texts in a row with ``end`` before the first text and after each one."""
    return np.insert(values, np.append(0, first[1:]), end)


def exchange(before: np.ndarray, after: np.ndarray, classes: np.ndarray, n_classes: int) -> np.ndarray:
    """One sweep: each word in turn goes to the class that makes the class bigrams likeliest.

    ``before`` and ``after`` hold how often each class comes before and after each
    word. The last two rows are all other words and the text end, which stay.
    """
    classes = classes.copy()
    size = before.shape[1]
    pairs = np.zeros((size, size))
    np.add.at(pairs, classes, after)
    gain = lambda x: x * np.log(np.maximum(x, 1.0))
    movable = np.arange(n_classes)
    for w in range(len(classes) - 2):
        row, column, own = after[w].astype(float), before[w].astype(float), classes[w]
        pairs[own] -= row
        pairs[:, own] -= column
        np.maximum(pairs, 0, out=pairs)
        # What changes if the word joins a class: its row, its column and their sums.
        rows, columns = pairs[:n_classes], pairs[:, :n_classes].T
        value = (gain(rows + row) - gain(rows)).sum(1) + (gain(columns + column) - gain(columns)).sum(1)
        out, into = rows.sum(1), columns.sum(1)
        value -= gain(out + row.sum()) - gain(out) + gain(into + column.sum()) - gain(into)
        best = movable[value.argmax()]
        classes[w] = best
        pairs[best] += row
        pairs[:, best] += column
    return classes


def _in_ended(first: np.ndarray) -> np.ndarray:
    """Where each word is in what ``_with_ends`` returns."""
    return np.arange(first[-1]) + 1 + np.repeat(np.arange(len(first) - 1), np.diff(first))


def _chances(pairs: np.ndarray) -> np.ndarray:
    """Chance of each class after each class, leaning on its overall share where little was seen."""
    share = (pairs.sum(0) + 0.5) / (pairs.sum() + 0.5 * len(pairs))
    return (pairs + PRIOR * share) / (pairs.sum(1, keepdims=True) + PRIOR)


def sort_others(texts: DataFrame, chosen: np.ndarray, classes: np.ndarray, pairs: np.ndarray) -> DataFrame:
    """``word``, ``n`` and ``kind`` (its class) for each distinct word that is not in ``chosen``.

    A class explains a word by how likely it follows what stands before the
    word and precedes what stands after it. The sums over a word's places
    are taken from sorted rows, so no task holds all places of a word.
    """
    size = len(pairs)
    chance, held = _chances(pairs), np.maximum(pairs.sum(0), 1.0)[: size - 2]
    # By what is before and after a word: how well each class fits in between.
    fit = (np.log(chance[:, None, : size - 2] / held) + np.log(chance[: size - 2].T)[None]).reshape(size * size, size - 2)

    def places(batches):
        for batch in batches:
            for run in text_runs(batch.column(0)):
                words, first = _words(run)
                place = _places(chosen, words)
                kinds, at = classes[_with_ends(place, first, len(chosen) + 1)], _in_ended(first)
                between = kinds[at - 1] * size + kinds[at + 1]
                other = place == len(chosen)
                yield pa.RecordBatch.from_arrays([pa.array(words[other]), pa.array(between[other])], ["word", "between"])

    def choose(batches):
        out = lambda words, n, fits: pa.RecordBatch.from_arrays([pa.array(words), pa.array(n), pa.array(fits.argmax(1))], ["word", "n", "kind"])
        last = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, size - 2))
        for batch in batches:
            words, between = (c.to_numpy() for c in batch.columns)
            if len(words):
                starts = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
                found = words[starts], np.diff(np.append(starts, len(words))), np.add.reduceat(fit[between], starts)
                if len(last[0]) and last[0][0] == words[0]:
                    found[1][0] += last[1][0]
                    found[2][0] += last[2][0]
                else:
                    yield out(*last)
                # The last word may go on in the next batch.
                yield out(*(x[:-1] for x in found))
                last = tuple(x[-1:] for x in found)
        yield out(*last)

    return texts.mapInArrow(places, "word bigint, between bigint").repartition("word").sortWithinPartitions("word").mapInArrow(
        choose, "word bigint, n bigint, kind bigint")


def class_pairs(texts: DataFrame, vocabulary: DataFrame, words: np.ndarray, classes: np.ndarray, size: int) -> np.ndarray:
    """How often each class follows each class, where words beyond ``words`` count as class ``size - 2`` for the next word."""

    def count(batches):
        pairs, names = np.zeros(size * size, np.int64), ["word", "before", "kind", "n"]
        for batch in batches:
            for run in text_runs(batch.column(0)):
                own, first = _words(run)
                kinds = classes[_with_ends(_places(words, own), first, len(words) + 1)]
                known = kinds[1:] != size - 2
                pairs += np.bincount((kinds[:-1] * size + kinds[1:])[known], minlength=size * size)
                at = _in_ended(first)
                other = kinds[at] == size - 2
                n = int(other.sum())
                yield pa.RecordBatch.from_arrays([pa.array(own[other]), pa.array(kinds[at - 1][other]), pa.nulls(n, pa.int64()), pa.array(np.ones(n, np.int64))], names)
        seen = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.nulls(len(seen), pa.int64()), pa.array(seen // size), pa.array(seen % size), pa.array(pairs[seen])], names)

    rows = texts.mapInArrow(count, "word bigint, before bigint, kind bigint, n bigint")
    looked_up = rows.join(vocabulary.select("word", F.col("kind").alias("own")), "word", "left")
    pairs = np.zeros((size, size))
    for r in looked_up.groupBy("before", F.coalesce("kind", "own").alias("kind")).agg(F.sum("n").alias("n")).collect():
        pairs[r["before"], r["kind"]] = r["n"]
    return pairs


@dataclass
class ClassModel:
    """Log10 chances of classes, and the counts behind them and the plain word model.

    ``words`` are the sorted fingerprints of the most frequent words, ``classes`` theirs, then
    those of any other word and of a text's end. ``follows`` holds the chance of a class after another,
    divided by the class's tokens; in the column of other words it is the chance of a word never seen.
    """

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    follows: np.ndarray
    discount: float
    tokens: int
    distinct: int
    texts: int

    def base(self, counts):
        return np.log10((counts + 0.5) / (self.tokens + 0.5 * (self.distinct + 1)))


def train(texts: DataFrame, clustered: int = CLUSTERED, n_classes: int = CLASSES, sweeps: int = SWEEPS, carried: int = CARRIED) -> tuple[ClassModel, DataFrame]:
    """The model of all rows of a one-column DataFrame of texts, and the count and class of each of their words."""
    frequent = written(word_counts(texts), "words").orderBy(F.desc("n"), "word").limit(clustered).toArrow()
    chosen, counts = (c.to_numpy() for c in frequent.columns)
    order = np.argsort(chosen)
    chosen, counts = chosen[order], counts[order]
    size, other, end = n_classes + 2, n_classes, n_classes + 1
    # At first, words of neighbouring frequency go to different classes.
    classes = np.concatenate([order % n_classes, [other, end]])
    for sweep in range(sweeps + 1):
        k = len(chosen) + 2

        def beside(run: Texts, classes=classes, k=k) -> np.ndarray:
            own, first = _words(run)
            word = _with_ends(_places(chosen, own), first, k - 1)
            kind = classes[word]
            return np.concatenate([word[1:] * size + kind[:-1], k * size + word[:-1] * size + kind[1:]])

        before, after = tally(texts, 2 * k * size, beside).reshape(2, k, size)
        if sweep < sweeps:
            classes = exchange(before, after, classes, n_classes)
    pairs = np.zeros((size, size))
    np.add.at(pairs, classes, after)

    shaped = texts.sparkSession.createDataFrame(pa.table({"word": chosen, "n": counts, "kind": classes[:-2]}))
    vocabulary = written(sort_others(texts, chosen, classes, pairs).unionByName(shaped), "vocabulary")
    top = vocabulary.orderBy(F.desc("n"), "word").limit(carried).toArrow().sort_by("word")
    words, counts, kinds = (top[c].to_numpy() for c in ("word", "n", "kind"))
    classes = np.concatenate([kinds, [other, end]])
    pairs = class_pairs(texts, vocabulary, words, classes, size)

    total, distinct, once, twice = vocabulary.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("n"), F.count(F.when(F.col("n") == 1, 1)), F.count(F.when(F.col("n") == 2, 1))).first()
    discount = (once + 0.5) / (once + 2 * twice + 1)
    held, types = np.zeros(n_classes), np.zeros(n_classes)
    for r in vocabulary.groupBy("kind").agg(F.sum("n").alias("n"), F.count("n").alias("types")).collect():
        held[r["kind"]], types[r["kind"]] = r["n"], r["types"]
    real = np.delete(np.arange(size), other)
    chance = np.zeros((size, size))
    share = (pairs.sum(0)[real] + 0.5) / (pairs.sum() + 0.5 * len(real))
    chance[:, real] = (pairs[:, real] + PRIOR * share) / (pairs.sum(1, keepdims=True) + PRIOR)
    # What the words of each class give up goes to words never seen; a class without words gives all.
    given = np.where(held > 0, discount * types / np.maximum(held, 1), 1.0)
    chance[:, other] = chance[:, :n_classes] @ given
    chance[:, :n_classes] /= np.maximum(held, 1)
    n_texts = int(pairs[:, end].sum())
    return ClassModel(words, counts, classes, np.log10(chance), discount, int(total) + n_texts, distinct + (n_texts > 0), n_texts), vocabulary


def score(documents: DataFrame, model: ClassModel, vocabulary: DataFrame) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score`` and ``score`` to every document.

    Scores are log10 probabilities of the whole text and its end: ``score`` by
    classes, ``base_score`` by word counts alone. All unseen words count as one
    word in both. A null text counts as empty. Columns of these names are replaced.
    """
    spark = documents.sparkSession
    new = ("n_tokens", "n_known", "base_score", "score")
    keep = [c for c in documents.columns if c.lower() not in (*new, "text", "row", "joined")]
    carried = spark.sparkContext.broadcast(model)
    rows = documents.select(*keep, F.monotonically_increasing_id().alias("row"), "text")
    schema = rows.drop("text").withColumns({"n_tokens": F.lit(0).cast("bigint"), "n_known": F.lit(0).cast("bigint"), "base_score": F.lit(0.0), "score": F.lit(0.0),
                                            "joined": F.array().cast("array<struct<word:bigint,before:bigint>>")}).schema
    other = len(model.follows) - 2

    def apply(batches):
        m = carried.value
        log_base = np.append(m.base(m.counts), 0.0)
        log_own = np.append(np.log10(m.counts - m.discount), 0.0)
        # Other words get their chance by the join.
        follows = m.follows.copy()
        follows[:, other] = 0.0
        for batch in batches:
            for run in text_runs(batch.column(batch.num_columns - 1)):
                words, first = _words(run)
                place = _places(m.words, words)
                known, text = place < len(m.words), np.repeat(np.arange(len(run)), np.diff(first))
                sums = lambda x, text=text, n=len(run): np.bincount(text, x, n)
                kinds = m.classes[_with_ends(place, first, len(m.words) + 1)]
                # A text's moves are those into its words and into its end.
                score = np.add.reduceat(follows[kinds[:-1], kinds[1:]], first[:-1] + np.arange(len(run))) + sums(log_own[place])
                joined = pa.StructArray.from_arrays([pa.array(words[~known]), pa.array(kinds[_in_ended(first) - 1][~known])], ["word", "before"])
                out = batch.slice(run.first, len(run)).columns[:-1]
                yield pa.RecordBatch.from_arrays(
                    [*out, pa.array(np.diff(first) + 1), pa.array(sums(known).astype(np.int64) + (m.texts > 0)), pa.array(sums(log_base[place]) + m.base(m.texts)),
                     pa.array(score), list_array(joined, np.bincount(text[~known], minlength=len(run)))], schema.names)

    partly = written(rows.mapInArrow(apply, schema), "scores")
    before, kind = np.indices(model.follows.shape)
    follows = spark.createDataFrame(pa.table({"before": before.ravel(), "kind": kind.ravel(), "follows": model.follows.ravel()}))
    n = F.coalesce("n", F.lit(0))
    base = F.log10((n + 0.5) / F.lit(model.tokens + 0.5 * (model.distinct + 1)))
    own = F.when(n > 0, F.log10(n - model.discount)).otherwise(0.0)
    looked_up = partly.select("row", F.explode("joined").alias("j")).select("row", "j.*").join(vocabulary, "word", "left").fillna({"kind": other})
    # A row for each pair of classes.
    joined = looked_up.join(F.broadcast(follows), ["before", "kind"]).groupBy("row").agg(
        F.count("n").alias("k"), F.sum(base).alias("b"), F.sum(own + F.col("follows")).alias("s"))
    add = lambda name, other: (F.col(name) + F.coalesce(other, F.lit(0))).alias(name)
    return partly.join(joined, "row", "left").select(*keep, "n_tokens", add("n_known", "k"), add("base_score", "b"), add("score", "s"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a model of those outside the held-out fold, which a checksum of the id picks."""
    ship_package(spark)
    folds, fold = HELD_OUT
    # A row without an id belongs to no fold, so it teaches.
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", held_out.alias("held_out"))
    model, vocabulary = train(documents.where(~F.col("held_out")).select("text"))
    return score(documents, model, vocabulary).withColumn("train_tokens", F.lit(model.tokens).cast("bigint"))
