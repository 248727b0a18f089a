"""Find benchmark passages in documents with a prefix-filtered containment join.

A benchmark item is cut into windows of consecutive words. A window can only
occur in a text that holds all its words, so it is enough to look it up by one
of them; words are ordered by how rare they are in the documents, and the
rarest is the window's join key. At every place where a document has that
word, the word's position in the window fixes where the occurrence would start
and end; what lies within the text is then compared word for word.

Words are compared by 64-bit fingerprints, a window by all of its words.
Distinct windows go to the tasks in blocks of at most ``BLOCK_WINDOWS``, so the
size of what is broadcast has a fixed bound; a larger benchmark takes more
blocks. Which items a window is from is looked up afterwards by a join, so any
number of items may share one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.arrays import ASCII_LOWER, Texts, find_words, fingerprints, list_array, runs_of, text_runs
from sluice.session import ship_package, written

WINDOW_WORDS = 10
BLOCK_WINDOWS = 200_000

#: A word is a run of ASCII letters, digits and characters beyond ASCII.
_IS_WORD = np.array([chr(b).isalnum() or b >= 128 for b in range(128)] + [True] * 128)


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    texts.data = ASCII_LOWER[texts.data]
    starts, ends, first = find_words(texts, _IS_WORD)
    return fingerprints(texts.data, starts, ends), first


def benchmark_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Each distinct window of an item as (item_id text, words: list of fingerprints).

    An item shorter than a window is one window; a null or wordless text has none.
    """

    def cut(batches):
        for batch in batches:
            ids = batch.column(0)
            for texts in text_runs(batch.column(1)):
                words, first = _words(texts)
                for i in range(len(texts)):
                    own = words[first[i] : first[i + 1]].view(np.int64)
                    size = min(window_words, len(own))
                    if size:
                        cuts = np.lib.stride_tricks.sliding_window_view(own, size)
                        values = pa.array(np.ascontiguousarray(cuts).ravel())
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([ids[texts.first + i].as_py()] * len(cuts), pa.string()),
                             list_array(values, np.full(len(cuts), size))], ["item_id", "words"])

    rows = benchmark.select(F.col("item_id").cast("string"), "text")
    return rows.mapInArrow(cut, "item_id string, words array<bigint>").distinct()


def _word_counts(documents: DataFrame, wanted: np.ndarray) -> np.ndarray:
    """How often each of ``wanted`` (sorted fingerprints, at most a block's) occurs in all documents."""

    def count(batches):
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for texts in text_runs(batch.column(0)):
                words, _ = _words(texts)
                at = np.minimum(np.searchsorted(wanted, words), len(wanted) - 1)
                total += np.bincount(at[wanted[at] == words], minlength=len(wanted))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["word", "n"])

    found = documents.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    out = np.zeros(len(wanted), np.int64)
    for row in found.toLocalIterator():
        out[row["word"]] = row["n"]
    return out


class WindowIndex:
    """Windows of one block, to be looked up by their rarest word."""

    def __init__(self, rows: list, documents: DataFrame):
        self.sizes = np.array([len(row["words"]) for row in rows], np.int64)
        self.words = np.zeros((len(rows), max(self.sizes)), np.uint64)
        for i, row in enumerate(rows):
            self.words[i, : self.sizes[i]] = np.array(row["words"], np.int64).view(np.uint64)
        wanted = np.unique(self.words)
        counts = _word_counts(documents, wanted)[np.searchsorted(wanted, self.words)]
        counts[np.arange(self.words.shape[1]) >= self.sizes[:, None]] = np.iinfo(np.int64).max
        self.place = counts.argmin(axis=1)
        keys = self.words[np.arange(len(rows)), self.place]
        self.order = np.argsort(keys, kind="stable")
        self.keys, first = np.unique(keys[self.order], return_index=True)
        self.first = np.append(first, len(keys))

    def occurrences(self, words: np.ndarray, text_first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and window of each occurrence in texts whose words start at ``text_first``."""
        at = np.minimum(np.searchsorted(self.keys, words), len(self.keys) - 1)
        places = np.flatnonzero(self.keys[at] == words)
        at = at[places]
        n = self.first[at + 1] - self.first[at]
        window = self.order[np.repeat(self.first[at], n) + runs_of(n)]
        places = np.repeat(places, n)
        start = places - self.place[window]
        text = np.searchsorted(text_first, places, side="right") - 1
        fits = (start >= text_first[text]) & (start + self.sizes[window] <= text_first[text + 1])
        start, window = start[fits], window[fits]
        for k in range(self.words.shape[1]):
            inside = k < self.sizes[window]
            same = ~inside | (words[np.minimum(start + k, len(words) - 1)] == self.words[window, k])
            start, window = start[same], window[same]
        return start, window


def mark_passages(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                  block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """Add to each document where it overlaps the benchmark.

    New columns: ``n_words``; ``passages``, the maximal runs of words covered
    by occurrences of windows as (start, end) word positions, end exclusive;
    ``found_windows``, the distinct windows that occur, each as its words'
    fingerprints. Columns of these names are replaced. Null, empty and wordless
    texts have zero words and empty lists, an empty benchmark leaves all lists
    empty, and repeated rows are judged alike.
    """
    spark = documents.sparkSession
    ship_package(spark)
    windows = benchmark_windows(benchmark, window_words).select("words").distinct()
    blocks = max(1, -(-windows.count() // (block_windows // 2)))
    keep = [c for c in documents.columns if c.lower() not in ("n_words", "passages", "found_windows")]
    out = documents.select(*keep, F.lit(0).cast("bigint").alias("n_words"),
                           F.array().cast("array<struct<start:int,end:int>>").alias("passages"),
                           F.array().cast("array<array<bigint>>").alias("found_windows"))
    schema, text_at = out.schema, keep.index("text")
    for b in range(blocks):
        rows = windows.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == b).take(block_windows + 1)
        if len(rows) > block_windows:
            raise ValueError("a block holds more windows than its bound; raise block_windows")
        index = spark.sparkContext.broadcast(WindowIndex(rows, documents) if rows else None)
        out = out.mapInArrow(_marker(index, text_at), schema)
    return out


def with_items(marked: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Put ``items``, the ids of the benchmark items whose windows occur, sorted as text, in place of ``found_windows``.

    Items without an id are not listed. ``marked`` is read more than once, so it should have been written. A column
    named ``items`` is replaced.
    """
    keep = [c for c in marked.columns if c.lower() not in ("found_windows", "items")]
    owners = benchmark_windows(benchmark, window_words).groupBy("words").agg(F.collect_list("item_id").alias("ids"))
    # Documents with the same windows have the same items, which are put together once.
    hit = marked.where(F.size("found_windows") > 0)
    each = hit.select("found_windows").distinct().select("found_windows", F.explode("found_windows").alias("words"))
    items = each.join(owners, "words").groupBy("found_windows").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("ids")))).alias("items"))
    clean = marked.where(F.size("found_windows") == 0).select(*keep, F.array().cast("array<string>").alias("items"))
    return clean.unionByName(hit.drop("items").join(items, "found_windows").select(*keep, "items"))


def find_passages(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                  block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """Add ``n_words``, ``passages`` and ``items`` to each document, see ``mark_passages`` and ``with_items``."""
    marked = written(mark_passages(documents, benchmark, window_words, block_windows), "passages")
    return with_items(marked, benchmark, window_words)


def _marker(index, text_at: int):
    def mark(batches):
        block = index.value
        for batch in batches:
            for texts in text_runs(batch.column(text_at)):
                rows = batch.slice(texts.first, len(texts))
                words, first = _words(texts)
                columns = dict(zip(batch.schema.names, rows.columns, strict=True))
                columns["n_words"] = pa.array(np.diff(first))
                if block is not None and len(words):
                    start, window = block.occurrences(words, first)
                    if len(start):
                        _add(columns, block, first, start, window)
                yield pa.RecordBatch.from_arrays(list(columns.values()), schema=batch.schema)

    return mark


def _add(columns: dict, block: WindowIndex, first: np.ndarray, start: np.ndarray, window: np.ndarray) -> None:
    """Merge occurrences into the passages and windows that earlier blocks found."""
    passages, windows = columns["passages"].to_pylist(), columns["found_windows"].to_pylist()
    text = np.searchsorted(first, start, side="right") - 1
    for i in np.unique(text):
        own = text == i
        spans = [(p["start"], p["end"]) for p in passages[i]]
        spans += zip((start[own] - first[i]).tolist(), (start[own] + block.sizes[window[own]] - first[i]).tolist(), strict=True)
        merged: list[list[int]] = []
        for s, e in sorted(spans):
            if merged and s <= merged[-1][1]:
                merged[-1][1] = max(e, merged[-1][1])
            else:
                merged.append([s, e])
        passages[i] = [{"start": s, "end": e} for s, e in merged]
        windows[i] += [block.words[w, : block.sizes[w]].view(np.int64).tolist() for w in np.unique(window[own])]
    columns["passages"] = pa.array(passages, columns["passages"].type)
    columns["found_windows"] = pa.array(windows, columns["found_windows"].type)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words lie in benchmark windows, and which items they are from."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    marked = mark_passages(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), benchmark)
    found = with_items(written(marked.drop("text"), "passages"), benchmark)
    n_hit = F.aggregate("passages", F.lit(0).cast("bigint"), lambda n, p: n + p["end"] - p["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
