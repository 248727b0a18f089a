"""A small convolutional network over bytes that scores document quality, in numpy.

A text is cut into blocks of ``BLOCK`` bytes; two neighbouring blocks form a
chunk, so chunks overlap by half and cover the whole text. Learned filters
slide over the bytes, their rectified outputs are averaged within a chunk, a
hidden layer turns each chunk into a few features, and the largest value of
each feature over all chunks goes into one probability.

Training runs on the caller's side over a bounded sample of labelled texts
(``TRAINING_ROWS`` rows of at most ``TRAINING_TEXT_BYTES`` each); scoring runs
on executors over every whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.arrays import Texts, text_runs
from sluice.session import ship_package

BLOCK = 128
STRIDE = 2
WIDTH = 6
FILTERS = 16
HIDDEN = 12
TRAINING_ROWS = 5_000
TRAINING_TEXT_BYTES = 16_384
STEPS = 300
HELD_OUT = (3, 1)


@dataclass
class Network:
    """Weights: filters by byte offset and value, hidden layer, output layer."""

    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def fresh(cls, seed: int = 7) -> Network:
        r = np.random.default_rng(seed)
        f32 = lambda *shape, scale: (r.standard_normal(shape) * scale).astype(np.float32)
        return cls(f32(WIDTH, 256, FILTERS, scale=0.3), np.zeros(FILTERS, np.float32), f32(FILTERS, HIDDEN, scale=0.5),
                   np.zeros(HIDDEN, np.float32), f32(HIDDEN, scale=0.5), np.zeros(1, np.float32))

    def weights(self) -> list[np.ndarray]:
        return [self.filters, self.filter_bias, self.hidden, self.hidden_bias, self.out, self.out_bias]


def blocks_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Bytes as a matrix of blocks, each with the bytes that its last filter needs, and blocks per text.

    A text's last block is filled up by starting over from its first byte. An
    empty text is one block of zero bytes.
    """
    size = np.diff(texts.offsets)
    n = np.maximum(1, -(-size // BLOCK))
    text = np.repeat(np.arange(len(size)), n)
    begin = (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)) * BLOCK
    at = (begin[:, None] + np.arange(BLOCK + WIDTH)) % np.maximum(size, 1)[text][:, None] + texts.offsets[text][:, None]
    data = texts.data if len(texts.data) else np.zeros(1, np.uint8)
    out = data[np.minimum(at, len(data) - 1)]
    out[size[text] == 0] = 0
    return out, n


def _convolve(net: Network, blocks: np.ndarray) -> np.ndarray:
    total = net.filters[0][blocks[:, 0:BLOCK:STRIDE]]
    for k in range(1, WIDTH):
        total += net.filters[k][blocks[:, k : k + BLOCK : STRIDE]]
    total += net.filter_bias
    return np.maximum(total, 0, out=total)


def _chunks(n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and second block of each chunk, and each text's first chunk; a lone block is its own neighbour."""
    ends = np.cumsum(n)
    is_last = np.zeros(int(ends[-1]), bool)
    is_last[ends - 1] = True
    lone = np.zeros_like(is_last)
    lone[ends[n == 1] - 1] = True
    first = np.flatnonzero(~is_last | lone)
    second = first + ~lone[first]
    per_text = np.maximum(n - 1, 1)
    return first, second, np.cumsum(per_text) - per_text


def score_texts(net: Network, texts: Texts) -> np.ndarray:
    """The probability of good quality for each text."""
    blocks, n = blocks_of(texts)
    pooled = np.concatenate([_convolve(net, blocks[i : i + 1024]).mean(axis=1) for i in range(0, len(blocks), 1024)])
    first, second, begin = _chunks(n)
    feature = np.tanh((pooled[first] + pooled[second]) / 2 @ net.hidden + net.hidden_bias)
    return 1 / (1 + np.exp(-(np.maximum.reduceat(feature, begin) @ net.out + net.out_bias[0]).astype(np.float64)))


def _gradients(net: Network, blocks: np.ndarray, n: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
    pooled = np.concatenate([_convolve(net, blocks[i : i + 1024]).mean(axis=1) for i in range(0, len(blocks), 1024)])
    first, second, begin = _chunks(n)
    chunk = (pooled[first] + pooled[second]) / 2
    feature = np.tanh(chunk @ net.hidden + net.hidden_bias)
    best = np.maximum.reduceat(feature, begin)
    error = (1 / (1 + np.exp(-(best @ net.out + net.out_bias[0]))) - label) / len(label)
    # Only the chunk with the largest value of a feature passes its error on.
    text = np.repeat(np.arange(len(n)), np.maximum(n - 1, 1))
    won = feature == best[text]
    back = won * (error[text][:, None] * net.out) * (1 - feature**2)
    used = np.flatnonzero(won.any(axis=1))
    to_chunk = back[used] @ net.hidden.T / 2
    d_filters = np.zeros_like(net.filters)
    d_bias = np.zeros_like(net.filter_bias)
    for side in (first[used], second[used]):
        own = blocks[side]
        down = (_convolve(net, own) > 0) * (to_chunk / (BLOCK // STRIDE))[:, None, :]
        d_bias += down.sum(axis=(0, 1))
        flat = down.reshape(-1, FILTERS)
        for k in range(WIDTH):
            value = own[:, k : k + BLOCK : STRIDE].ravel()
            for f in range(FILTERS):
                d_filters[k, :, f] += np.bincount(value, flat[:, f], minlength=256)
    return [d_filters, d_bias, chunk[used].T @ back[used], back.sum(axis=0), best.T @ error, np.array([error.sum()])]


def train(column: pa.Array, labels: np.ndarray, steps: int = STEPS, rate: float = 0.02, seed: int = 7) -> Network:
    """Fit the network with Adam on texts and their labels (1 good, 0 bad).

    Without any text, or with a single label, it learns at most the share of good ones.
    """
    net, r = Network.fresh(seed), np.random.default_rng(seed)
    batches = []
    for texts in text_runs(column, 1 << 18):
        batches.append((*blocks_of(texts), labels[texts.first : texts.last].astype(np.float32)))
    mean, square, step = [0.0] * 6, [0.0] * 6, 0
    while batches and step < steps:
        for i in r.permutation(len(batches))[: steps - step]:
            step += 1
            now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, (w, g) in enumerate(zip(net.weights(), _gradients(net, *batches[i]), strict=True)):
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                w -= (now * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return net


def held_out(doc_id: str = "doc_id"):
    """Rows that never teach: every third one by a checksum of the id."""
    folds, fold = HELD_OUT
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def fit(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, steps: int = STEPS) -> Network:
    """Train on at most ``rows`` labelled documents outside the held-out fold, chosen by a hash of the id.

    Rows without a text or a label, and texts beyond ``TRAINING_TEXT_BYTES``, don't teach.
    """
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out()).select("doc_id", "quality").dropDuplicates(["doc_id"])
    # The sample is chosen among ids alone, so only the rows chosen carry their texts.
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = documents.where(F.octet_length("text") <= TRAINING_TEXT_BYTES).select("doc_id", "text")
    sample = texts.join(F.broadcast(chosen), "doc_id").limit(2 * rows).toArrow().combine_chunks()
    order = np.argsort(sample["doc_id"].to_numpy(), kind="stable")
    sample = sample.take(order)
    return train(sample["text"].combine_chunks(), sample["quality"].to_numpy(), steps)


def score(documents: DataFrame, net: Network) -> DataFrame:
    """Add ``score``, the probability of good quality, to every document; a null text counts as empty.

    A column named ``score`` is replaced.
    """
    ship_package(documents.sparkSession)
    keep = [c for c in documents.columns if c.lower() != "score"]
    model, text_at = documents.sparkSession.sparkContext.broadcast(net), keep.index("text")
    rows = documents.select(*keep)

    def apply(batches):
        for batch in batches:
            for texts in text_runs(batch.column(text_at)):
                out = batch.slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays([*out.columns, pa.array(score_texts(model.value, texts))], [*keep, "score"])

    return rows.mapInArrow(apply, rows.withColumn("score", F.lit(0.0)).schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score from a network taught by labelled documents outside the held-out fold."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = score(documents, fit(documents, spark.read.parquet(f"{folder}/labels.parquet")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
