"""Cut out every passage that occurs more than once in a corpus, to the byte.

A byte goes if some window of ``WINDOW`` bytes around it also starts anywhere
else. Windows are compared by prefix doubling: the name of the bytes at a
position is made from the names of two halves at a growing offset, 8, 16, 32
bytes and so on up to the window. Positions that prove unique drop out early.

Naming and sorting every position of a corpus would move many times its size,
so the first round is over few positions. Each window is represented by the
least of the ``GRAM``-byte names in it; equal windows have equal ones, and
neighbouring windows mostly share theirs, which makes runs of windows.

1. Runs are grouped by their least name. A run alone in its group is unique.
2. A run that occurs twice as a whole is repeated as a whole.
3. Of the runs that are left, which begin or end a repeat somewhere inside, each
   window's own name is looked up.

Names are 64-bit fingerprints, so two different windows pass for equal once in
about 10^19 pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.arrays import Texts, mix, runs_of, text_runs
from sluice.session import ship_package, written

WINDOW = 400
GRAM = 128
_RUN_BYTES = 1 << 18
_HELD = 1 << 21

_U = np.uint64
_SPANS = "array<struct<start:int,end:int>>"


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * _U(0x9E3779B97F4A7C15) + b
    x = (x ^ (x >> _U(32))) * _U(0xC2B2AE3D27D4EB4F)
    return x ^ (x >> _U(29))


def names(data: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Names of the ``gram`` bytes (a power of two from 8 on) and the ``window`` bytes from each position."""
    eight = np.ndarray(len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    name, size, of_gram = mix(eight[: max(len(data) - 7, 0)]), 8, None
    while True:
        of_gram = name if size == gram else of_gram
        step = min(size, window - size)
        if step <= 0:
            return of_gram, name
        # The last step overlaps its halves to end at the window's size.
        name = _pair(name[:-step], name[step:]) if len(name) > step else name[:0]
        size += step


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values, from running minima within blocks."""
    n = len(values)
    if n < width:
        return values[:0]
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, _U)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(ahead[: n - width + 1], np.minimum.accumulate(blocks, axis=1).ravel()[width - 1 : n])


def window_runs(texts: Texts, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same least gram name: text, first start, size, that name, the run's own name, and
    whether the gram occurs in the run more than once, so that its windows may repeat each other."""
    of_gram, of_window = names(texts.data, window, gram)
    width = window - gram + 1
    least = _least(of_gram, width)[: len(of_window)]
    text = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))[: len(least)]
    start = np.flatnonzero(np.arange(len(least)) + window <= texts.offsets[text + 1])
    if not len(start):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, _U),) * 2 + (np.zeros(0, bool),)
    value, own = least[start], text[start]
    new = np.ones(len(start), bool)
    new[1:] = (value[1:] != value[:-1]) | (own[1:] != own[:-1])
    at = np.flatnonzero(new)
    size = np.diff(np.append(at, len(start)))
    # A longer run than one place of the gram allows is cut up.
    pieces = -(-size // width)
    offset = runs_of(pieces) * width
    at = np.repeat(at, pieces) + offset
    size = np.minimum(np.repeat(size, pieces) - offset, width)
    first = start[at]
    last = first + size - 1
    inner = np.repeat(pieces > 1, pieces)
    column = np.arange(2 * width)
    for i in range(0, len(first), 512):
        part = slice(i, i + 512)
        places = first[part, None] + column
        same = of_gram[np.minimum(places, len(of_gram) - 1)] == value[at][part, None]
        inner[part] |= (same & (places < last[part, None] + width)).sum(axis=1) > 1
    whole = _pair(_pair(of_window[first], of_window[last]), size.astype(_U))
    return own[at], first - texts.offsets[own[at]], size, value[at], whole, inner


def _all_runs(keyed: DataFrame, window: int, gram: int) -> DataFrame:
    def find(batches):
        for batch in batches:
            for texts in text_runs(batch.column(1), _RUN_BYTES):
                text, first, size, least, whole, inner = window_runs(texts, window, gram)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text + texts.first)), pa.array(first.astype(np.int32)), pa.array(size.astype(np.int32)),
                     pa.array(least.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(inner)], ["key", "first", "size", "gram", "whole", "inner"])

    return keyed.mapInArrow(find, "key bigint, first int, size int, gram bigint, whole bigint, inner boolean")


_WINDOW_ROW = np.dtype([("name", "<u8"), ("key", "<i8"), ("at", "<i4"), ("settled", "?")])
_SPAN_ROW = np.dtype([("key", "<i8"), ("at", "<i4"), ("end", "<i4")])


def _joined(rows: np.ndarray) -> np.ndarray:
    """Spans of the same key joined where they overlap or touch."""
    if not len(rows):
        return rows
    rows = rows[np.lexsort((rows["at"], rows["key"]))]
    # Each key gets its own stretch of one long line.
    shift = np.cumsum(np.append(0, rows["key"][1:] != rows["key"][:-1])) << 32
    reach = np.maximum.accumulate(rows["end"] + shift)
    first = np.flatnonzero(np.append(True, (rows["at"] + shift)[1:] > reach[:-1]))
    out = rows[first]
    last = np.append(first[1:], len(rows)) - 1
    out["end"] = reach[last] - shift[last]
    return out


def _spans(windows: np.ndarray, window: int) -> np.ndarray:
    out = np.zeros(len(windows), _SPAN_ROW)
    out["key"], out["at"], out["end"] = windows["key"], windows["at"], windows["at"] + window
    return _joined(out)


def _packed(rows: np.ndarray, by: np.ndarray, kind: int, buckets: int):
    """Rows as one byte string for each of ``buckets`` by a hash; neighbours in a text stay together and compress well."""
    bucket = (mix(by.astype(_U)) % _U(buckets)).astype(np.int64)
    order = np.lexsort((rows["at"], rows["key"], bucket))
    cut, first = np.unique(bucket[order], return_index=True)
    parts = [p.tobytes() for p in np.split(rows[order], first[1:])] if len(rows) else []
    return pa.RecordBatch.from_arrays([pa.array([kind] * len(parts), pa.int32()), pa.array(cut), pa.array(parts, pa.binary())], ["kind", "bucket", "rows"])


def _compare(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row for each name, and the unsettled rows whose name another row has or a settled one stands for."""
    rows = rows[np.lexsort((~rows["settled"], rows["name"]))]
    new = np.ones(len(rows), bool)
    new[1:] = rows["name"][1:] != rows["name"][:-1]
    first = np.flatnonzero(new)
    many = np.diff(np.append(first, len(rows))) > 1
    found = rows[np.repeat(many, np.diff(np.append(first, len(rows)))) & ~rows["settled"]]
    one = rows[first]
    # Once a name is known to repeat, the row that goes on only stands for it.
    one["settled"] |= many
    one["key"][one["settled"]] = one["at"][one["settled"]] = 0
    return one, found


def _split_windows(open_runs: DataFrame, keyed: DataFrame, window: int, gram: int) -> DataFrame:
    """Spans (key, start, end) of repeated windows within runs that are not repeated as a whole.

    Each task first compares its own windows and passes on one row per name,
    so a window that countless texts share stays small.
    """
    schema = "kind int, bucket bigint, rows binary"
    ranges = open_runs.groupBy("key").agg(F.collect_list(F.struct("first", "size", "settled")).alias("runs"))
    # Few rows of a text would share a bucket if there were many more buckets than tasks, and pack badly.
    buckets = 2 * int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text_at, runs_at = keyed.columns.index("text"), len(keyed.columns)

    def expand(batches):
        held: list[np.ndarray] = []

        def flush():
            one, found = _compare(np.concatenate(held))
            held.clear()
            spans = _spans(found, window)
            yield _packed(spans, spans["key"], 0, buckets)
            yield _packed(one, one["name"], 1, buckets)

        for batch in batches:
            runs = batch.column(runs_at)
            for texts in text_runs(batch.column(text_at), _RUN_BYTES):
                _, of_window = names(texts.data, window, gram)
                own = runs.slice(texts.first, len(texts))
                n = np.diff(own.offsets.to_numpy())
                first, size, settled = (own.flatten().field(k).to_numpy(zero_copy_only=False) for k in range(3))
                text = np.repeat(np.arange(len(texts)), n)
                rows = np.zeros(int(size.sum()), _WINDOW_ROW)
                rows["at"] = np.repeat(first, size) + runs_of(size)
                rows["name"] = of_window[rows["at"] + np.repeat(texts.offsets[text], size)]
                rows["key"] = np.repeat(batch.column(0).slice(texts.first, len(texts)).to_numpy()[text], size)
                rows["settled"] = np.repeat(settled, size)
                held.append(rows)
                if sum(map(len, held)) > _HELD:
                    yield from flush()
        if held:
            yield from flush()

    def gathered(rows: list[pa.Array], kind: np.dtype) -> np.ndarray:
        parts = [np.frombuffer(r.as_buffer(), kind) for column in rows for r in column]
        return np.concatenate(parts) if parts else np.zeros(0, kind)

    def compare(batches):
        names_of = []
        for batch in batches:
            is_name = pc.equal(batch.column(0), 1)
            yield batch.filter(pc.invert(is_name))
            names_of.append(batch.filter(is_name).column(2))
        _, found = _compare(gathered(names_of, _WINDOW_ROW))
        spans = _spans(found, window)
        yield _packed(spans, spans["key"], 0, buckets)

    def join(batches):
        rows = _joined(gathered([batch.column(2) for batch in batches], _SPAN_ROW))
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(rows[k])) for k in ("key", "at", "end")], ["key", "start", "end"])

    windows = keyed.join(ranges, "key").mapInArrow(expand, schema)
    found = windows.repartition("bucket").mapInArrow(compare, schema)
    return found.repartition("bucket").mapInArrow(join, "key bigint, start int, end int")


def cut_repeats(documents: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Add ``removed``, the repeated parts as (start, end) bytes of the UTF-8 text, and ``kept``, the other bytes.

    Parts don't touch each other; the end is exclusive. Matches never cross
    documents. Of a passage no copy stays, so rows with the same text of at
    least a window's length lose all of it. Null texts count as empty, texts shorter
    than the window stay whole. Columns of the two names, and one named ``key``, are
    left out.
    """
    ship_package(documents.sparkSession)
    keep = [c for c in documents.columns if c.lower() not in ("removed", "kept", "key")]
    # Rows with equal ids and texts share a key, and then share all their repeats.
    key = F.xxhash64(*[F.col(c) for c in keep if c in ("doc_id", "text")]).alias("key")
    # Texts are joined twice by this key, with the same columns, so that Spark shuffles them once.
    keyed = documents.select(key, *keep)
    runs = written(_all_runs(keyed.select("key", "text"), window, gram), "runs")

    shared = runs.groupBy("gram").agg(F.count(F.lit(1)).alias("n"), F.max("inner").alias("inner")).where("n > 1 OR inner")
    runs = written(runs.drop("inner").join(shared.select("gram", "inner"), "gram"), "runs")
    wholes = runs.groupBy("gram", "whole").agg(
        F.count(F.lit(1)).alias("n"), F.max("inner").alias("inner"), F.min(F.struct("key", "first", "size")).alias("one"))
    grams = wholes.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("rarest"), F.max("inner").alias("inner"))
    unsure = grams.where("rarest = 1 AND (kinds > 1 OR inner)").select("gram")
    open_runs = wholes.join(unsure, "gram").select("one.*", (F.col("n") > 1).alias("settled"))
    entire = runs.join(wholes.where("n > 1").select("gram", "whole"), ["gram", "whole"]).select(
        "key", F.col("first").alias("start"), (F.col("first") + F.col("size") + window - 1).alias("end"))
    spans = entire.union(_split_windows(open_runs, keyed, window, gram)).distinct().groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed"))

    text_at = keep.index("text")
    rows = keyed.join(spans, "key", "left").select(*keep, F.col("removed").cast(_SPANS))

    def cut(batches):
        for batch in batches:
            spans, kept = [], []
            for text, found in zip(batch.column(text_at), batch.column(len(keep)).to_pylist(), strict=True):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                merged: list[list[int]] = []
                for s in found or ():
                    if merged and s["start"] <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], s["end"])
                    else:
                        merged.append([s["start"], s["end"]])
                edges = [0, *(x for m in merged for x in m), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                spans.append([{"start": a, "end": b} for a, b in merged])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(spans, batch.schema.field(len(keep)).type), pa.array(kept, pa.binary())], [*keep, "removed", "kept"])

    return rows.mapInArrow(cut, rows.withColumn("kept", F.lit(b"")).schema)


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document occurs more than once in the corpus, and a digest of what is left."""
    out = cut_repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    n_removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return out.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), n_removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
