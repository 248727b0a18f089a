"""Group documents that share nearly all their word shingles, exactly.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a limit. The search for links filters by prefixes of the sets under
several global token orders:

1. Documents with equal sets form a class, and one of each goes on.
2. Shingles are ordered by how common they are, rare ones first. Sets that are
   similar enough must share ``SHARED`` tokens among the first few of each, so
   only those few tokens are joined on.
3. Each set has a sketch of a thousand bits. The bits in which two sketches differ
   are a lower bound for the shingles that only one of the sets has, so pairs
   that differ in too many bits drop out without their sets being fetched.
4. The pairs left are tried under further orders, which break ties
   among equally common shingles in other ways. Only pairs that pass all orders
   have their whole sets compared.

A group of thousands of near copies would make millions of pairs. So every
document is first paired only with one other document for each token, the one that shares
the most tokens with others. That is mostly the original of the copies, whatever its id, so the
links found join most of a group at once. Copies that are not quite
similar enough to that document stay in components of their own; such a family is compared in
blocks inside tasks, under the same orders, so that its pairs are never written out. Then
only pairs between different components and families are left to try, and none of those is left out.

How common a shingle is comes from a table of counters of fixed size, filled
from all documents. Any order that all documents share gives the same links; a
good one just gives fewer pairs to try.
"""

from __future__ import annotations

import functools
import operator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.arrays import ASCII_LOWER, Texts, find_words, fingerprints, list_array, mix, text_runs
from sluice.llm.blocks import connecting, overlaps
from sluice.llm.links import components
from sluice.llm.tallies import tally
from sluice.session import ship_package, written

SHINGLE_WORDS = 5
SIMILARITY = 80
COUNTERS = 1 << 22
SHARED = 3
ORDERS = 3
#: Shingles in one of the blocks that a family is dealt into.
BLOCK = 1 << 18
#: 64-bit integers in the sketch of a set; a power of two.
SKETCH = 16
#: A smaller set counts as this many shingles in a block, which bounds the number of sets there.
_LEAST = 128

_U = np.uint64
_IS_WORD = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])


def shingle_sets(texts: Texts, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle fingerprints of each text, sorted, one text after another, and each text's first.

    A text with fewer words than a shingle is one shingle; without words it has none.
    """
    texts.data = ASCII_LOWER[texts.data]
    starts, ends, first = find_words(texts, _IS_WORD)
    each = fingerprints(texts.data, starts, ends)
    n_words = np.diff(first)
    text = np.repeat(np.arange(len(texts)), n_words)
    left = first[1:][text] - np.arange(len(each))
    shingle = np.zeros(len(each), _U)
    for k in range(words):
        has = left > k
        shingle[has] = mix(shingle[has] * _U(0x9E3779B97F4A7C15) + np.roll(each, -k)[has] + _U(k + 1))
    whole = (left >= words) | ((n_words < words)[text] & (left == n_words[text]))
    text, shingle = text[whole], shingle[whole]
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])
    return shingle[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def _how_common(documents: DataFrame, words: int, counters: int) -> np.ndarray:
    """For each counter, the binary logarithm of the number of shingles in all documents that fall on it."""
    counts = tally(documents.select("text"), counters, lambda texts: (shingle_sets(texts, words)[0] % _U(counters)).astype(np.int64))
    return np.log2(np.maximum(counts, 1)).astype(np.uint8)


def _ranks(shingles: np.ndarray, common: np.ndarray, order: int) -> np.ndarray:
    """Sort keys of shingles under one of the global orders: how common first, then a hash of its own."""
    level = common[(shingles % _U(len(common))).astype(np.int64)].astype(_U)
    return (level << _U(56)) | (mix(shingles + _U(order * 0xD1B54A32D192ED03 % 2**64)) >> _U(8))


def _prefix_size(n: np.ndarray, similarity: int) -> np.ndarray:
    return np.minimum(n, n - -(-similarity * n // 100) + SHARED)


def sketches(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row of bits for each sorted set: whether an odd number of its shingles falls on the bit.

    Each shingle that only one of two sets has changes one bit, so the sets differ in at least as many shingles as bits.
    """
    width = _U(SKETCH.bit_length() - 1)
    bits = np.zeros((len(first) - 1, SKETCH), _U)
    if len(shingles):
        at = np.repeat(np.arange(len(bits)), np.diff(first)) * SKETCH + (shingles >> (_U(64) - width)).astype(np.int64)
        new = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        bits.ravel()[at[new]] = np.bitwise_xor.reduceat(_U(1) << ((shingles >> (_U(58) - width)) & _U(63)), new)
    return bits.view(np.int64)


def _may_be_similar(n, m, differing, similarity: int):
    """Whether sets of sizes n and m whose sketches differ in so many bits can be similar enough."""
    return differing * (100 + similarity) <= (n + m) * (100 - similarity)


def _needed(a, b, similarity: int):
    """The least overlap, times (100 + similarity), of sets of sizes a and b that are similar enough."""
    return similarity * (a + b)


def _prefixes(documents: DataFrame, words: int, similarity: int, common) -> DataFrame:
    """Size, digest, sketch and first tokens of each document's set."""

    def cut(batches):
        levels = common.value
        for batch in batches:
            for texts in text_runs(batch.column(1)):
                shingles, first = shingle_sets(texts, words)
                n = np.diff(first)
                text = np.repeat(np.arange(len(n)), n)
                order = np.lexsort((_ranks(shingles, levels, 0), text))
                place = np.arange(len(text)) - first[:-1][text]
                inside = place < _prefix_size(n, similarity)[text]
                sums = [np.add.reduceat(np.append(mix(shingles + _U(s)), _U(0)), first[:-1]) * (n > 0) for s in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)), pa.array(n), *(pa.array(x.view(np.int64)) for x in sums),
                     list_array(pa.array(sketches(shingles, first).ravel()), np.full(len(n), SKETCH)),
                     list_array(pa.array(shingles[order][inside].view(np.int64)), np.bincount(text[inside], minlength=len(n)))],
                    ["id", "n", "digest_a", "digest_b", "sketch", "tokens"])

    return documents.select("doc_id", "text").mapInArrow(
        cut, "id bigint, n bigint, digest_a bigint, digest_b bigint, sketch array<bigint>, tokens array<bigint>")


def _verify(pairs: DataFrame, documents: DataFrame, words: int, similarity: int, common, orders: range) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough.

    Only pairs that share enough first tokens under each of ``orders`` have their sets compared.
    """
    further = [f"first_{order}" for order in orders]

    def sets(batches):
        levels = common.value
        for batch in batches:
            for texts in text_runs(batch.column(1)):
                shingles, first = shingle_sets(texts, words)
                n = np.diff(first)
                text = np.repeat(np.arange(len(n)), n)
                inside = np.arange(len(text)) - first[:-1][text] < _prefix_size(n, similarity)[text]
                prefixes = [shingles[np.lexsort((_ranks(shingles, levels, order), text))][inside] for order in orders]
                kept = np.bincount(text[inside], minlength=len(n))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)), *(list_array(pa.array(p.view(np.int64)), kept) for p in prefixes),
                     list_array(pa.array(shingles.view(np.int64)), n)], ["id", *further, "shingles"])

    def check(batches):
        for batch in batches:
            both = [[s.values.to_numpy() for s in batch.column(i)] for i in (2, 3)]
            keep = [_overlap(x, y) * (100 + similarity) >= _needed(len(x), len(y), similarity) for x, y in zip(*both, strict=True)]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    # As a table of its own, ids have a known size, and few of them are sent to the texts instead of moving the texts.
    ids = written(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "ids")
    schema = f"id bigint, {', '.join(f'{c} array<bigint>' for c in further)}, shingles array<bigint>"
    found = written(documents.select("doc_id", "text").join(ids, "doc_id").mapInArrow(sets, schema), "sets")
    side = lambda name, columns: found.select(F.col("id").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in columns))
    both = lambda pairs, columns: pairs.join(side("a", columns), "a").join(side("b", columns), "b")
    share = [F.size(F.array_intersect(f"{c}_a", f"{c}_b")) >= F.least(F.lit(SHARED), F.size(f"{c}_a"), F.size(f"{c}_b")) for c in further]
    close = both(pairs, further).where(functools.reduce(operator.and_, share)).select("a", "b")
    return both(close, ["shingles"]).select("a", "b", "shingles_a", "shingles_b").mapInArrow(check, "a bigint, b bigint")


def _likely(pairs: DataFrame, sketched: DataFrame, similarity: int) -> DataFrame:
    """The pairs (a, b) whose sketches leave room for sets that are similar enough."""
    side = lambda name: sketched.select(*(F.col(c).alias(f"{c}_{name}") for c in sketched.columns)).withColumnRenamed(f"a_{name}", name)
    differing = functools.reduce(operator.add, [F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(SKETCH)])
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return both.where(_may_be_similar(F.col("n_a"), F.col("n_b"), differing, similarity)).select("a", "b").distinct()


def _with_partners(members: DataFrame, sketched: DataFrame, similarity: int, block: int) -> DataFrame:
    """The members whose sketch leaves room for a link to another component ``c`` of their ``family``.

    A family is dealt into blocks, and every two blocks are compared by themselves.
    """

    def compare(batches):
        for batch in batches:
            found = [np.zeros(0, np.int64)]
            for row in range(len(batch)):
                (a, c, n, x), (b, d, m, y) = ((*(v.to_numpy() for v in (a, c, n)), sketch.flatten().to_numpy().reshape(-1, SKETCH))
                                              for side in batch.columns for a, c, n, sketch in [side[row].values.flatten()])
                differing = np.zeros((len(a), len(b)), np.int64)
                for k in range(SKETCH):
                    differing += np.bitwise_count((x[:, None, k] ^ y[:, k]).view(_U))
                likely = (c[:, None] != d) & _may_be_similar(n[:, None], m, differing, similarity)
                found += [a[likely.any(axis=1)], b[likely.any(axis=0)]]
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate(found)))], ["a"])

    mixed = members.groupBy("family").agg(F.min("c").alias("low"), F.max("c").alias("high"), F.count(F.lit(1)).alias("size")).where("low < high")
    rows = members.select("a", "c", "family").join(mixed.select("family", "size"), "family").join(sketched, "a")
    packs = written(rows.withColumn("part", F.pmod(F.xxhash64("a"), F.ceil(F.col("size") * _LEAST / block)))
                    .groupBy("family", "part").agg(F.collect_list(F.struct("a", "c", "n", "sketch")).alias("own")), "sketches")
    found = _pairs_of_blocks(packs).mapInArrow(compare, "a bigint").distinct()
    return written(members.join(found, "a", "left_semi"), "members")


def _pairs_of_blocks(packs: DataFrame) -> DataFrame:
    x, y = packs.alias("x"), packs.alias("y")
    pairs = x.join(y, (F.col("x.family") == F.col("y.family")) & (F.col("x.part") <= F.col("y.part")))
    return pairs.select(F.col("x.own").alias("left"), F.col("y.own").alias("right"))


def _within_families(members: DataFrame, documents: DataFrame, words: int, similarity: int, common, block: int) -> DataFrame:
    """Links (a, b) that join components ``c`` of the same ``family``.

    Only sets that share enough first tokens under every order are compared whole.
    """

    def sets(batches):
        for batch in batches:
            for texts in text_runs(batch.column(1)):
                shingles, first = shingle_sets(texts, words)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, len(texts)), list_array(pa.array(shingles.view(np.int64)), np.diff(first))],
                                                 ["a", "shingles"])

    def first_tokens(values: list[np.ndarray], n: np.ndarray, order: int) -> list[np.ndarray]:
        together, text = np.concatenate(values).view(_U), np.repeat(np.arange(len(n)), n)
        sizes = _prefix_size(n, similarity)
        inside = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n) < sizes[text]
        return np.split(together[np.lexsort((_ranks(together, common.value, order), text))][inside], np.cumsum(sizes)[:-1])

    def compare(batches):
        for batch in batches:
            links = [np.zeros((0, 2), np.int64)]
            for row in range(len(batch)):
                (a, c, x), (b, d, y) = ((a.to_numpy(), c.to_numpy(), [s.values.to_numpy() for s in shingles])
                                        for side in batch.columns for a, c, shingles in [side[row].values.flatten()])
                n, m = (np.fromiter(map(len, values), np.int64, len(values)) for values in (x, y))
                likely = (c[:, None] != d) & (100 * np.minimum(n[:, None], m) >= similarity * np.maximum(n[:, None], m))
                for order in range(ORDERS):
                    i, j = np.flatnonzero(likely.any(axis=1)), np.flatnonzero(likely.any(axis=0))
                    if not i.size:
                        break
                    shared = overlaps(first_tokens([x[k] for k in i], n[i], order), first_tokens([y[k] for k in j], m[j], order))
                    enough = np.minimum(SHARED, np.minimum(_prefix_size(n[i], similarity)[:, None], _prefix_size(m[j], similarity)))
                    likely[np.ix_(i, j)] &= shared >= enough
                i, j = np.flatnonzero(likely.any(axis=1)), np.flatnonzero(likely.any(axis=0))
                if i.size:
                    shared = overlaps([x[k] for k in i], [y[k] for k in j])
                    linked = likely[np.ix_(i, j)] & (shared * (100 + similarity) >= _needed(n[i][:, None], m[j], similarity))
                    links.append(connecting(linked, a[i], b[j]))
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in np.concatenate(links).T], ["a", "b"])

    mixed = members.groupBy("family").agg(F.min("c").alias("low"), F.max("c").alias("high"), F.sum(F.greatest("n", F.lit(_LEAST))).alias("total")).where("low < high")
    members = written(members.join(mixed.select("family", "total"), "family").select("a", "c", "family", "total"), "members")
    texts = documents.select("doc_id", "text").join(members.select(F.col("a").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    found = written(texts.mapInArrow(sets, "a bigint, shingles array<bigint>"), "sets")
    packs = written(members.join(found, "a").withColumn("part", F.pmod(F.xxhash64("a"), F.ceil(F.col("total") / block)))
                    .groupBy("family", "part").agg(F.collect_list(F.struct("a", "c", "shingles")).alias("own")), "families")
    return _pairs_of_blocks(packs).mapInArrow(compare, "a bigint, b bigint")


def _overlap(x: np.ndarray, y: np.ndarray) -> int:
    both = np.sort(np.concatenate([x, y]))
    return int((both[1:] == both[:-1]).sum())


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: int = SIMILARITY, counters: int = COUNTERS,
                    block: int = BLOCK) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the least id that links reach from a document.

    Words are cut at ASCII white space, A-Z in small letters. ``similarity`` is
    in hundredths. Documents without words, or without a text, have no shingles and are linked with
    nothing. There is one row per distinct id; of rows with the same id, the one with
    the largest set stands for it. Rows without an id are left out.
    """
    spark = documents.sparkSession
    ship_package(spark)
    documents = documents.where("doc_id IS NOT NULL").select("doc_id", "text")
    common = spark.sparkContext.broadcast(_how_common(documents, shingle_words, counters))
    sets = written(_prefixes(documents, shingle_words, similarity, common), "prefixes")
    equal = ["n", "digest_a", "digest_b"]
    classes = sets.where("n > 0").groupBy(*equal).agg(F.min("id").alias("a"), F.first("tokens").alias("tokens"))

    rows = classes.select("a", F.col("n").cast("int").alias("n"), F.posexplode("tokens").alias("at", "token"))
    # Dealt by token once, for the count and for the join with it.
    rows = rows.repartition("token")
    # Asking for whole rows on both sides lets Spark read the same shuffle twice.
    own = F.struct("a", "n", "at")
    shared = rows.groupBy("token").agg(F.count(F.lit(1)).alias("docs"), F.min(own).alias("low"), F.max(own).alias("high")).where("low < high")
    rows = written(rows.join(shared.select("token", "docs"), "token"), "tokens")
    # The original of a family of copies shares more of its tokens, and with more others, than any copy does.
    weights = rows.groupBy("a").agg(F.sum("docs").alias("weight"))
    hubs = rows.join(weights, "a").groupBy("token").agg(F.max(F.struct("weight", "a", "n", "at")).alias("hub"))

    # The first SHARED common tokens of similar sets leave room for the overlap they need.
    room = lambda x, y: (F.least(x["n"] - x["at"], y["n"] - y["at"]) + SHARED - 1) * (100 + similarity) >= _needed(x["n"], y["n"], similarity)
    enough = lambda df: df.groupBy("a", "b").agg(F.count(F.lit(1)).alias("count")).where(F.col("count") >= SHARED)
    hub = F.col("hub")
    near = written(enough(rows.join(hubs, "token").where(room(own, hub)).select("a", hub["a"].alias("b"))), "stars")
    sketched = sets.where("n > 0").select(F.col("id").alias("a"), "n", "sketch")
    likely = lambda pairs: written(_likely(pairs, sketched, similarity), "likely")
    links = written(_verify(likely(near.where("a != b").select("a", "b")), documents, shingle_words, similarity, common, range(1, ORDERS)), "links")

    # A document belongs to the family of the one that it shares the most first tokens with, which may be itself.
    family = near.groupBy("a").agg(F.max_by("b", F.struct("count", F.bitwise_not("b"))).alias("family"))
    family = written(classes.select("a", "n").join(family, "a").select("a", "n", "family"), "families")
    in_component = lambda rows, links: rows.join(components(links).withColumnRenamed("id", "a"), "a", "left").withColumn(
        "c", F.coalesce("component", "a")).drop("component")
    members = _with_partners(in_component(family, links), sketched, similarity, block)
    within = _within_families(members, documents, shingle_words, similarity, common, block)
    links = written(links.union(within), "links")

    placed = in_component(rows.drop("docs").join(family.select("a", "family"), "a", "left").withColumn("family", F.coalesce("family", "a")), links)
    mixed = placed.groupBy("token").agg(
        F.min("c").alias("low"), F.max("c").alias("high"), F.min("family").alias("first"), F.max("family").alias("last"))
    left = written(placed.join(mixed.where("low < high AND first < last").select("token"), "token"), "tokens")
    x, y = left.alias("x"), left.alias("y")
    # Only the first token that two sets share has to meet here, which very common ones seldom are.
    first = F.least(F.col("x.n") - F.col("x.at"), F.col("y.n") - F.col("y.at")) * (100 + similarity) >= _needed(F.col("x.n"), F.col("y.n"), similarity)
    rest = x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.c") < F.col("y.c")) & (F.col("x.family") != F.col("y.family")) & first)
    pairs = written(rest.select(F.col("x.a").alias("a"), F.col("y.a").alias("b")).distinct(), "pairs")
    joined = components(links.union(_verify(likely(pairs), documents, shingle_words, similarity, common, range(ORDERS))))

    members = sets.join(classes.drop("tokens").withColumnRenamed("a", "class"), equal, "left")
    placed = members.join(joined.withColumnRenamed("id", "class"), "class", "left")
    return placed.groupBy(F.col("id").alias("doc_id")).agg(
        F.max(F.struct("n", F.coalesce("component", "class", "id").alias("c"))).alias("own")).select(
        "doc_id", F.col("own.n").alias("n_shingles"), F.col("own.c").alias("component_id"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=3, similarity=90)
