"""Hard negatives: rows of another label that score nearly as high as a positive.

Vectors are written once in the order of a Hilbert curve through all dimensions,
so that rows near each other lie in the same block of a Parquet table. A small
second table holds every block's least and greatest value in each dimension. From
these, interval arithmetic bounds the score of any anchor with all rows of
a block, and only blocks whose bounds reach into an anchor's window of scores
are read.

Anchors are taken in slices of bounded size, which are sent to all executors.
Each slice reads the blocks that it needs twice: for its positives, and for the
negatives in the windows that those open. Tasks keep the best few rows of each
window and nothing else. Results are exact for any data; how many blocks are
skipped depends on how well the vectors cluster.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import ship_package, written
from sluice.sinks.landing import fresh_folder

POSITIVES = 5
NEGATIVES = 3
WINDOW = (50, 95)
SCALE = 256
#: log2 of the rows in a block.
BLOCK = 12
#: Bytes of anchor vectors that are sent to executors at once.
SLICE_BYTES = 1 << 24

_LARGEST = 1 << 28
_CURVE_BITS = 4
_SCORES_AT_ONCE = 1 << 20
_NONE = np.iinfo(np.int64).min
_FOUND = "anchor bigint, nth int, id bigint, score bigint"


def curve_keys(vectors: np.ndarray, spread: float) -> list[bytes]:
    """Places of vectors along a Hilbert curve through all their dimensions, as bytes that sort.

    Values are cut to four bits between minus and plus twice ``spread``. The curve is
    turned into bits as in Skilling, "Programming the Hilbert curve".
    """
    top = 1 << _CURVE_BITS
    x = np.clip(vectors * (top / 4 / max(spread, 1e-9)) + top / 2, 0, top - 1).astype(np.uint8).T.copy()
    for bit in range(_CURVE_BITS - 1, 0, -1):
        below = np.uint8((1 << bit) - 1)
        for row in x:
            is_set = (row >> bit & 1).astype(bool)
            swap = np.where(is_set, 0, (x[0] ^ row) & below)
            x[0] ^= np.where(is_set, below, swap)
            row ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros(x.shape[1], np.uint8)
    for bit in range(_CURVE_BITS - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1, np.uint8((1 << bit) - 1), np.uint8(0))
    x ^= turn
    bits = np.concatenate([x >> bit & 1 for bit in range(_CURVE_BITS - 1, -1, -1)])
    return [row.tobytes() for row in np.packbits(bits.T, axis=1)]


def bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest inner product of each anchor with any vector between ``low`` and ``high``."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return up @ low + down @ high, up @ high + down @ low


def _exact_type(largest: int, dims: int) -> type:
    """The fastest number type in which inner products of such vectors have no rounding."""
    most = largest * largest * dims
    return np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64


def _matrix(vectors: pa.Array, dims: int) -> np.ndarray:
    """List rows as a matrix; values that a row lacks are zero."""
    size, values = vectors.value_lengths().to_numpy(), vectors.flatten().to_numpy()
    if (size == dims).all():
        return values.reshape(-1, dims)
    out = np.zeros((len(size), dims), values.dtype)
    out[np.arange(dims) < size[:, None]] = values
    return out


class Search:
    """The best rows for each of some windows of scores of each anchor.

    ``low`` and ``high`` have a row for each anchor and a column for each of its windows.
    """

    def __init__(self, ids, labels, vectors, low, high, same_label: bool, keep: int):
        self.ids, self.labels, self.vectors, self.same_label, self.keep = ids, labels, vectors, same_label, keep
        self.low, self.high = low, high
        self.largest = int(np.abs(vectors).max(initial=0))
        self.scores = np.full((low.size, keep), _NONE)
        self.found = np.zeros((low.size, keep), np.int64)

    def needed(self) -> tuple[np.ndarray, np.ndarray]:
        """Scores that could still enter a window of each anchor: from, to."""
        is_open = self.low <= self.high
        least = np.maximum(self.low, self.scores[:, -1].reshape(self.low.shape))
        return (np.where(is_open, least, np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max),
                np.where(is_open, self.high, _NONE).max(axis=1, initial=_NONE))

    def within_reach(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Anchors for which a block with these bounds may hold a row."""
        kind = _exact_type(max(self.largest, int(np.abs([low, high]).max(initial=0))), 2 * len(low))
        least, most = bounds(self.vectors.astype(kind), low.astype(kind), high.astype(kind))
        start, end = self.needed()
        return np.flatnonzero((most >= start) & (least <= end))

    def read(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        kind = _exact_type(max(self.largest, int(np.abs(vectors).max(initial=0))), vectors.shape[1])
        anchors, across = self.within_reach(vectors.min(axis=0), vectors.max(axis=0)), vectors.T.astype(kind)
        step = max(1, _SCORES_AT_ONCE // len(ids))
        for at in range(0, len(anchors), step):
            own = anchors[at : at + step]
            score = self.vectors[own].astype(kind) @ across
            start, end = (x[own, None] for x in self.needed())
            fits = (score >= start) & (score <= end) & ((self.labels[own, None] == labels) == self.same_label) & (self.ids[own, None] != ids)
            x, y = np.nonzero(fits)
            self._enter(own[x], score[x, y].astype(np.int64), ids[y])

    def _enter(self, anchor: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        windows = self.low.shape[1]
        worst = self.scores[:, -1].reshape(self.low.shape)
        x, nth = np.nonzero((score[:, None] >= np.maximum(self.low, worst)[anchor]) & (score[:, None] <= self.high[anchor]))
        slot = anchor[x] * windows + nth
        touched = np.unique(slot)
        slot = np.concatenate([slot, np.repeat(touched, self.keep)])
        score, ids = np.concatenate([score[x], self.scores[touched].ravel()]), np.concatenate([ids[x], self.found[touched].ravel()])
        order = np.lexsort((ids, ~score, slot))
        slot, score, ids = slot[order], score[order], ids[order]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        best = rank < self.keep
        self.scores[slot[best], rank[best]], self.found[slot[best], rank[best]] = score[best], ids[best]

    def rows(self) -> pa.RecordBatch:
        slot, rank = np.nonzero(self.scores != _NONE)
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids[slot // self.low.shape[1]]), pa.array((slot % self.low.shape[1]).astype(np.int32)),
             pa.array(self.found[slot, rank]), pa.array(self.scores[slot, rank])], ["anchor", "nth", "id", "score"])


def _blocks(vectors: DataFrame, is_anchor: Column) -> tuple[DataFrame, int]:
    """Rows that take part in curve order with their ``block``, and how many dimensions they have, which may be none."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.greatest(F.lit(-_LARGEST), F.least(F.lit(_LARGEST), F.floor(x.cast("double") * SCALE))).cast("int"))
    rows = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(sound).select(
        F.col("vec_id").cast("bigint").alias("id"),
        F.struct(F.col("label").cast("bigint").alias("label"), whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).alias("row"))
    rows = written(rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "vectors")
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    dims, total, values = rows.agg(F.max(F.size("vector")), F.sum(squares), F.sum(F.size("vector"))).first()
    if not dims:
        return rows, 0
    spread = (total / values) ** 0.5

    def place(batches):
        for batch in batches:
            matrix = _matrix(batch.column(2), dims)
            yield batch.append_column("curve", pa.array(curve_keys(matrix, spread), pa.binary()))

    placed = rows.mapInArrow(place, "id bigint, label bigint, vector array<int>, is_anchor boolean, curve binary")
    ordered = placed.repartitionByRange("curve", "id").sortWithinPartitions("curve", "id").drop("curve")
    return written(ordered.withColumn("block", F.shiftright(F.monotonically_increasing_id(), BLOCK)), "blocks"), dims


def _pieces(batch: pa.RecordBatch, dims: int):
    """Rows of one block each: block, ids, labels, vectors."""
    block, ids, labels = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("block", "id", "label"))
    vectors = _matrix(batch.column(batch.schema.get_field_index("vector")), dims)
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), len(block)]
    for a, b in zip(cuts, cuts[1:], strict=False):
        if b > a:
            yield int(block[a]), ids[a:b], labels[a:b], vectors[a:b]


def _zones(blocks: DataFrame, dims: int) -> DataFrame:
    """Least and greatest value of each dimension in each block. Blocks that span two batches have a row for each part."""

    def summarise(batches):
        for batch in batches:
            found = [(k, v.min(axis=0), v.max(axis=0)) for k, _, _, v in _pieces(batch, dims)]
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _, _ in found], pa.int64()),
                                              *(pa.array([f[i].tolist() for f in found], pa.list_(pa.int32())) for i in (1, 2))], ["block", "low", "high"])

    return written(blocks.mapInArrow(summarise, "block bigint, low array<int>, high array<int>"), "zones")


def _anchors(blocks: DataFrame, dims: int, positives: int) -> list[str]:
    """Files of anchors, each of bounded size, with the score that positives must reach.

    An anchor's own block holds some rows of its label. The last wanted one of these is a
    first bound, from which blocks further away can be judged.
    """

    def seed(batches):
        for batch in batches:
            marked = batch.column(batch.schema.get_field_index("is_anchor")).to_numpy(zero_copy_only=False)
            at = 0
            for _, ids, labels, vectors in _pieces(batch, dims):
                own = np.flatnonzero(marked[at : at + len(ids)])
                at += len(ids)
                if own.size:
                    low = np.full((own.size, 1), _NONE + 1)
                    search = Search(ids[own], labels[own], vectors[own], low, np.full_like(low, np.iinfo(np.int64).max), True, positives)
                    search.read(ids, labels, vectors)
                    yield pa.RecordBatch.from_arrays([pa.array(search.ids), pa.array(search.labels), pa.array(search.vectors.tolist(), pa.list_(pa.int32())),
                                                      pa.array(np.maximum(search.scores[:, -1], _NONE + 1))], ["id", "label", "vector", "reach"])

    found = written(blocks.mapInArrow(seed, "id bigint, label bigint, vector array<int>, reach bigint"), "anchors")
    most = max(1, SLICE_BYTES // (4 * dims))
    folder = fresh_folder(blocks.sparkSession, "anchor_slices")
    found.coalesce(max(1, -(-found.count() // most))).write.option("maxRecordsPerFile", most).parquet(folder)
    return sorted(blocks.sparkSession.read.schema(found.schema).parquet(folder).inputFiles())


def _search(blocks: DataFrame, zones: DataFrame, dims: int, search: Search) -> DataFrame:
    """The best rows of all blocks for each window, with ``rank`` from 1."""
    sent = blocks.sparkSession.sparkContext.broadcast(search)

    def choose(batches):
        for batch in batches:
            low, high = (_matrix(batch.column(i), dims) for i in (1, 2))
            yield batch.select([0]).filter(pa.array([sent.value.within_reach(a, b).size > 0 for a, b in zip(low, high, strict=True)], pa.bool_()))

    def read(batches):
        own, step = sent.value, 64
        own = Search(own.ids, own.labels, own.vectors, own.low, own.high, own.same_label, own.keep)
        for batch in batches:
            for _, *columns in _pieces(batch, dims):
                at = 0
                while at < len(columns[0]):
                    # The first few rows narrow the windows, so that fewer of the later ones have to be sorted.
                    own.read(*(c[at : at + step] for c in columns))
                    at, step = at + step, min(2 * step, 1 << BLOCK)
        yield own.rows()

    chosen = blocks.join(zones.mapInArrow(choose, "block bigint").distinct(), "block", "left_semi")
    found = chosen.select("block", "id", "label", "vector").mapInArrow(read, _FOUND)
    best = Window.partitionBy("anchor", "nth").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= search.keep)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW) -> DataFrame:
    """For each anchor and each of its positives, the best rows of another label within a window of scores.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``. Scores are inner products of the
    components times 256, rounded down. Positives are an anchor's best other rows of its
    label. A negative's score lies between the two hundredths in ``window`` of the positive's. Equal
    scores go by the smaller id. Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows without an id, label or vector, or with a component that is null or not
    finite, take no part. Of rows with the same id, the least label and then the
    least vector counts. Components beyond a million count as a million; components that a shorter vector lacks count
    as zero.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    blocks, dims = _blocks(vectors, is_anchor)
    folder = fresh_folder(spark, "hard_negatives")
    spark.createDataFrame([], schema).write.parquet(folder)
    if dims:
        zones = _zones(blocks, dims)
        for file in _anchors(blocks, dims, positives):
            own = spark.read.parquet(file).toArrow().combine_chunks()
            ids, labels, reach = (own[c].to_numpy() for c in ("id", "label", "reach"))
            matrix = _matrix(own["vector"].combine_chunks(), dims)
            search = Search(ids, labels, matrix, reach[:, None], np.full((len(ids), 1), np.iinfo(np.int64).max), True, positives)
            best = written(_search(blocks, zones, dims, search).select("anchor", (F.col("rank") - 1).alias("nth"), F.col("id").alias("positive"), F.col("score").alias("of_positive")), "positives")

            found = best.toArrow()
            order = np.argsort(ids)
            at = order[np.searchsorted(ids, found["anchor"].to_numpy(), sorter=order)], found["nth"].to_numpy()
            score = found["of_positive"].to_numpy()
            low, high = np.zeros((len(ids), positives), np.int64), np.full((len(ids), positives), -1)
            low[at], high[at] = -(-window[0] * score // 100), window[1] * score // 100
            hard = _search(blocks, zones, dims, Search(ids, labels, matrix, low, high, False, negatives))
            hard.join(best, ["anchor", "nth"]).select(
                F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), F.col("rank").cast("int").alias("rank"),
                F.col("id").alias("negative_id"), F.col("of_positive").alias("positive_score"), F.col("score").alias("negative_score"),
            ).write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder)
