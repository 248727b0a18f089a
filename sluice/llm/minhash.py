"""Near-duplicate groups by b-bit MinHash signatures.

Each document's shingle set is summed up by the least value that it takes under
each of many hash functions; two sets agree in such a minimum as often as they
are similar. Two things are kept of the minima:

- Bands: a hash of every few minima together. Documents with an equal band are
  candidates.
- The lowest bits of each minimum, packed into a few integers. Bits that differ
  are counted to estimate how similar two candidates are, corrected for
  minima that differ and have the same low bits (Li and Koenig, "b-Bit Minwise
  Hashing"). Only pairs that come near the limit have their whole sets compared.

Documents with equal sets form a class and one stands for all. Groups of thousands
of copies would make millions of pairs, so they are joined in steps:

1. In each band, all classes are compared with the one that shares the most bands with
   others, mostly the original of a family of copies.
2. A class's family is the original that it shares a band with. Members that are still in
   different components are compared inside their family, in blocks of bounded size
   that hold the whole sets, so no pairs are written out.
3. Bands that several components still share are compared in blocks of signatures,
   across families only.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.arrays import list_array, mix, runs_of, text_runs
from sluice.llm.blocks import connecting, overlaps
from sluice.llm.links import components
from sluice.llm.near_duplicates import shingle_sets
from sluice.session import ship_package, written

SHINGLE_WORDS = 5
SIMILARITY = 80
HASHES = 128
LOW_BITS = 2
#: At most this share of pairs just at the limit may have no band in common.
MISSED = 1e-6
#: Estimates may fall short of the truth by this many standard deviations.
DEVIATIONS = 5.5
BLOCK = 1_024

_U = np.uint64
_GOLDEN = 0x9E3779B97F4A7C15
_PAIRS_AT_ONCE = 1 << 21


def band_rows(similarity: int) -> int:
    """The most minima that a band can hold so that no more than ``MISSED`` of pairs at the limit are lost."""
    s = similarity / 100
    return max(r for r in range(1, HASHES + 1) if r == 1 or (1 - s**r) ** (HASHES // r) <= MISSED)


def most_differences(similarity: int) -> int:
    """How many minima may differ in their low bits between two sets at the limit."""
    chance = 0.5**LOW_BITS
    agree = similarity / 100 * (1 - chance) + chance
    return min(HASHES, math.ceil(HASHES * (1 - agree) + DEVIATIONS * math.sqrt(HASHES * agree * (1 - agree))))


def estimate(differences: Column) -> Column:
    """Similarity of two sets whose minima differ in their low bits ``differences`` times."""
    chance = 0.5**LOW_BITS
    return (1 - differences / HASHES - chance) / (1 - chance)


def minima(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The least value of each set under each hash function; sets lie one after another and none is empty."""
    factors = mix(np.arange(1, HASHES + 1, dtype=_U) * _U(_GOLDEN)) | _U(1)
    return np.stack([np.minimum.reduceat(mixed, first) for f in factors for mixed in [(shingles ^ (f >> _U(7))) * f]], axis=1)


def pack_low_bits(least: np.ndarray) -> np.ndarray:
    """The low bits of each minimum: all lowest bits in the first integers, the next bits in those after them."""
    planes = [np.packbits((least >> _U(b) & _U(1)).astype(np.uint8), axis=1).view(np.int64) for b in range(LOW_BITS)]
    return np.concatenate(planes, axis=1)


def _signatures(documents: DataFrame, words: int, rows: int) -> DataFrame:
    """Size, digest, packed low bits and bands of each document's set; ``key`` tells rows apart."""
    bands = HASHES // rows

    def sign(batches):
        for batch in batches:
            for texts in text_runs(batch.column(2)):
                shingles, first = shingle_sets(texts, words)
                n = np.diff(first)
                has = np.flatnonzero(n)
                digest, bits, band = np.zeros((2, len(n)), np.int64), np.zeros((len(n), LOW_BITS * HASHES // 64), np.int64), np.zeros((0, bands), _U)
                if has.size:
                    for i in range(2):
                        digest[i, has] = np.add.reduceat(mix(shingles + _U(i + 1)), first[has]).view(np.int64)
                    least = minima(shingles, first[has])
                    bits[has] = pack_low_bits(least)
                    band = np.tile(np.arange(1, bands + 1, dtype=_U), (len(has), 1))
                    for i in range(rows):
                        band = mix(band * _U(_GOLDEN) + least[:, i : bands * rows : rows])
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(texts.first, len(texts)) for i in range(2)), pa.array(n), *map(pa.array, digest),
                     list_array(pa.array(bits.ravel()), np.full(len(n), bits.shape[1])), list_array(pa.array(band.ravel().view(np.int64)), bands * (n > 0))],
                    ["doc_id", "key", "n", "digest_a", "digest_b", "bits", "bands"])

    return documents.mapInArrow(sign, "doc_id bigint, key bigint, n bigint, digest_a bigint, digest_b bigint, bits array<bigint>, bands array<bigint>")


def differing(x: Column, y: Column) -> Column:
    """In how many minima two packed signatures differ."""
    half = HASHES // 64
    counts = [F.bit_count(_any(x[i + half * b].bitwiseXOR(y[i + half * b]) for b in range(LOW_BITS))) for i in range(half)]
    return sum(counts[1:], counts[0])


def _any(planes) -> Column:
    first, *rest = planes
    for plane in rest:
        first = first.bitwiseOR(plane)
    return first


def _sets(keys: DataFrame, documents: DataFrame, words: int) -> DataFrame:
    """The whole set of each row whose ``key`` is among ``keys``."""

    def sets(batches):
        for batch in batches:
            for texts in text_runs(batch.column(1)):
                shingles, first = shingle_sets(texts, words)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, len(texts)), list_array(pa.array(shingles.view(np.int64)), np.diff(first))],
                                                 ["a", "shingles"])

    # As a table of its own, keys have a known size, and few of them are sent to the texts instead of moving the texts.
    keys = written(keys, "keys")
    texts = documents.select("key", "text").join(keys, "key", "left_semi").dropDuplicates(["key"])
    return written(texts.mapInArrow(sets, "a bigint, shingles array<bigint>"), "sets")


def _confirmed(pairs: DataFrame, documents: DataFrame, words: int, similarity: int) -> DataFrame:
    """The pairs (a, b) of row keys whose whole sets are similar enough."""

    def check(batches):
        for batch in batches:
            both = [batch.column(i) for i in (2, 3)]
            keep = [100 * shared >= similarity * (len(x) + len(y) - shared)
                    for x, y in zip(*([s.values.to_numpy() for s in side] for side in both), strict=True)
                    for merged in [np.sort(np.concatenate([x, y]))] for shared in [int((merged[1:] == merged[:-1]).sum())]]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    found = _sets(pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct(), documents, words)
    side = lambda name: found.select(F.col("a").alias(name), F.col("shingles").alias(f"set_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "set_a", "set_b").mapInArrow(check, "a bigint, b bigint")


def _within_families(members: DataFrame, documents: DataFrame, words: int, similarity: int, block: int) -> DataFrame:
    """Links that join components ``c`` of the same ``family``.

    A family is dealt into blocks by the size of its sets, and every two blocks are compared
    by themselves. Signatures choose which members have their whole sets compared.
    """
    most = most_differences(similarity)

    def compare(batches):
        for batch in batches:
            links = [np.zeros((0, 2), np.int64)]
            for row in range(len(batch)):
                sides = []
                for side in batch.columns:
                    a, c, bits, sets = side[row].values.flatten()
                    sides.append((a.to_numpy(), c.to_numpy(), bits.flatten().to_numpy().reshape(len(a), -1), [s.values.to_numpy() for s in sets]))
                (a, c, bits, sets), (b, d, others, more) = sides
                n, m = (np.fromiter(map(len, x), np.int64, len(x)) for x in (sets, more))
                likely = (c[:, None] != d) & (100 * np.minimum(n[:, None], m) >= similarity * np.maximum(n[:, None], m))
                half, count = HASHES // 64, 0
                for i in range(half):
                    differ = np.bitwise_or.reduce([bits[:, None, k] ^ others[:, k] for k in range(i, bits.shape[1], half)])
                    count = count + np.bitwise_count(differ.view(_U)).astype(np.int64)
                likely &= count <= most
                x, y = np.flatnonzero(likely.any(axis=1)), np.flatnonzero(likely.any(axis=0))
                if x.size:
                    shared = overlaps([sets[i] for i in x], [more[i] for i in y])
                    linked = likely[np.ix_(x, y)] & (100 * shared >= similarity * (n[x, None] + m[y] - shared))
                    links.append(connecting(linked, a[x], b[y]))
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in np.concatenate(links).T], ["a", "b"])

    families = members.groupBy("family").agg(F.min("c").alias("low"), F.max("c").alias("high"), F.sum("n").alias("total")).where("low < high").select("family", "total")
    members = written(members.join(families, "family"), "members")
    rows = members.join(_sets(members.select(F.col("a").alias("key")), documents, words), "a")
    packs = written(rows.withColumn("part", F.pmod(F.xxhash64("a"), F.ceil(F.col("total") / (block * 256))))
                    .groupBy("family", "part").agg(F.collect_list(F.struct("a", "c", "bits", "shingles")).alias("own")), "families")
    x, y = packs.alias("x"), packs.alias("y")
    pairs = x.join(y, (F.col("x.family") == F.col("y.family")) & (F.col("x.part") <= F.col("y.part")))
    return pairs.select(F.col("x.own").alias("left"), F.col("y.own").alias("right")).mapInArrow(compare, "a bigint, b bigint")


def _across_components(members: DataFrame, similarity: int, block: int) -> DataFrame:
    """Pairs (a, b) from different components ``c`` and families that share a ``band`` and seem similar enough.

    A band with many members is dealt into blocks, and every two blocks are
    compared by themselves, so no task holds a whole band.
    """
    most = most_differences(similarity)

    def compare(batches):
        for batch in batches:
            left, right = batch.column(0), batch.column(1)
            n_left, n_right = (x.value_lengths().to_numpy() for x in (left, right))
            first = [np.append(0, np.cumsum(n)) for n in (n_left, n_right)]
            columns = [[f.to_numpy(zero_copy_only=False) for f in side.flatten().flatten()] for side in (left, right)]
            row = 0
            while row < len(batch):
                size = np.cumsum(n_left[row:] * n_right[row:])
                last = row + max(1, int(np.searchsorted(size, _PAIRS_AT_ONCE, side="right")))
                each, other = n_left[row:last], n_right[row:last]
                x = np.repeat(np.arange(first[0][row], first[0][last]), np.repeat(other, each))
                y = runs_of(np.repeat(other, each)) + np.repeat(np.repeat(first[1][row:last], each), np.repeat(other, each))
                (a, c, f, n, *bits), (b, d, g, m, *others) = columns
                ok = (c[x] != d[y]) & (f[x] != g[y]) & (100 * np.minimum(n[x], m[y]) >= similarity * np.maximum(n[x], m[y]))
                x, y = x[ok], y[ok]
                half = len(bits) // LOW_BITS
                count = np.zeros(len(x), np.int64)
                for i in range(half):
                    differ = np.bitwise_or.reduce([bits[k][x] ^ others[k][y] for k in range(i, len(bits), half)])
                    count += np.bitwise_count(differ.view(_U))
                x, y = x[count <= most], y[count <= most]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a[x], b[y])), pa.array(np.maximum(a[x], b[y]))], ["a", "b"])
                row = last

    own = F.struct("a", "c", "family", "n", *(F.col("bits")[i].alias(f"bits_{i}") for i in range(LOW_BITS * HASHES // 64)))
    packs = written(members.withColumn("part", F.pmod(F.xxhash64("a"), F.ceil(F.col("size") / block)))
                    .groupBy("band", "part").agg(F.collect_list(own).alias("own")), "blocks")
    x, y = packs.alias("x"), packs.alias("y")
    pairs = x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.part") <= F.col("y.part")))
    return pairs.select(F.col("x.own").alias("left"), F.col("y.own").alias("right")).mapInArrow(compare, "a bigint, b bigint").distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: int = SIMILARITY, block: int = BLOCK) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the least id that links reach, for every row.

    Documents are linked when ``similarity`` hundredths of their distinct word
    shingles are shared. Words are cut at ASCII white space, A-Z in small letters. A text
    with fewer words than a shingle is one shingle. Documents without words, or without a text, have no
    shingles and are linked with nothing. Repeated ids give a row each. A row without
    an id takes part, but names no component; one of only such rows has a null id.
    """
    ship_package(documents.sparkSession)
    documents = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text")
    sets = written(_signatures(documents, shingle_words, band_rows(similarity)), "signatures")
    equal = ["n", "digest_a", "digest_b"]
    classes = written(sets.where("n > 0").groupBy(*equal).agg(F.min("key").alias("a"), F.first("bits").alias("bits"), F.first("bands").alias("bands")), "classes")

    banded = classes.select("a", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    banded = written(banded.join(shared, "band"), "bands")
    weights = banded.groupBy("a").agg(F.sum("size").alias("weight"))
    hubs = written(banded.join(weights, "a").groupBy("band").agg(F.max(F.struct("weight", "a")).alias("hub")), "hubs")

    side = lambda name: classes.select(F.col("a").alias(name), F.col("n").alias(f"n_{name}"), F.col("bits").alias(f"bits_{name}"))
    close = ((100 * F.least("n_a", "n_b") >= similarity * F.greatest("n_a", "n_b"))
             & (differing(F.col("bits_a"), F.col("bits_b")) <= most_differences(similarity)))
    near_hub = banded.join(hubs, "band")
    pairs = near_hub.select(F.least("a", "hub.a").alias("a"), F.greatest("a", "hub.a").alias("b")).where("a < b").distinct()
    stars = pairs.join(side("a"), "a").join(side("b"), "b").where(close).select("a", "b")
    links = written(_confirmed(written(stars, "pairs"), documents, shingle_words, similarity), "links")

    family = written(near_hub.groupBy("a").agg(F.max("hub")["a"].alias("family")).join(classes.select("a", "n", "bits"), "a"), "families")
    placed = lambda links: family.join(components(links).withColumnRenamed("id", "a"), "a", "left").withColumn("c", F.coalesce("component", "a")).drop("component")
    links = written(links.union(_within_families(placed(links), documents, shingle_words, similarity, block)), "links")

    members = banded.join(placed(links), "a")
    mixed = members.groupBy("band").agg(F.min("c").alias("c_low"), F.max("c").alias("c_high"), F.min("family").alias("low"), F.max("family").alias("high"))
    members = members.join(mixed.where("c_low < c_high AND low < high").select("band"), "band", "left_semi")
    more = _confirmed(written(_across_components(members, similarity, block), "pairs"), documents, shingle_words, similarity)
    joined = components(links.union(more)).withColumnRenamed("id", "a")

    grouped = classes.select(*equal, "a").join(joined, "a", "left").select(*equal, F.coalesce("component", "a").alias("group"))
    placed = written(sets.select("doc_id", *equal).join(grouped, equal, "left"), "groups")
    least = placed.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return placed.join(least, "group", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def grouped_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 hundredths of their three-word shingles, and whether a document stands for its group."""
    out = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=3, similarity=85)
    return out.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
