"""Word-level byte-pair encoding through a lexicon of frequent words, and decoding.

Most words of a corpus are a few frequent ones. Their ids are worked out once
and compiled into a minimal acyclic automaton: words share prefixes and
suffixes, and the words passed over on the way to a final state number each
word, which leads to its ids. The automaton is one flat file that every
executor maps into memory. Words that it lacks are merged pair by pair, so the
ids are exact for every text.

The tokenizer's own JSON file says what to do; supported are BPE models with a
word-end suffix over bytes, as ``BpeModel`` checks.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import re
import sys
import unicodedata
import uuid
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.arrays import list_array, runs_of, text_runs
from sluice.session import put_shared, ship_package, written

LEXICON_WORDS = 50_000
LEXICON_WORD_BYTES = 64
RUN_BYTES = 1 << 20
_LONG = 48
_SUFFIX = "</w>"


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class BpeModel:
    """Vocabulary, merges, special tokens and split pattern of a tokenizer file."""

    def __init__(self, text: str):
        spec = json.loads(text)
        model, steps = spec["model"], spec["pre_tokenizer"]["pretokenizers"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != _SUFFIX or steps[-1]["type"] != "ByteLevel":
            raise ValueError("not a byte-level BPE tokenizer with word ends")
        vocab = model["vocab"]
        self.pattern = steps[0]["pattern"]["Regex"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = token
        letters = _byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int64)
        self.final = np.array([vocab[c + _SUFFIX] for c in letters], np.int64)
        pairs = [p if isinstance(p, list) else p.split(" ") for p in model["merges"]]
        keys = np.array([vocab[a] * len(self.tokens) + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.rank = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)

    def splitter(self):
        """A function from a text to its words, special tokens among them.

        Latin texts take a faster pattern that says the same. Letters and numbers are those that Python's
        Unicode tables know; later additions count as symbols.
        """
        latin = _latin_pattern(self.pattern).findall

        def find(text: str) -> list[str]:
            return _full_pattern(self.pattern).findall(text) if _BEYOND_LATIN.search(text) else latin(text)

        special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

        def words(text: str) -> list[str]:
            if special is None or not special.search(text):
                return find(_normal(text))
            return [w for i, part in enumerate(special.split(text)) for w in ([part] if i % 2 else find(_normal(part)))]

        return words

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge that joins each pair of tokens, or one past the last merge if none does."""
        key = left * len(self.tokens) + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.rank[at], len(self.keys))


_LETTER, _NUMBER, _SPACE = "a-zªµºß-öø-ÿ", "0-9²³¹¼½¾", "\t-\r \x85\xa0"
_BEYOND_LATIN = re.compile("[^\0-\xff\u2010-\u2027\u2030-\u205e]")


def _latin_pattern(pattern: str) -> re.Pattern:
    """The pattern for small Latin-1 letters and general punctuation, with letters tried first.

    The order of alternatives only matters between quoted endings and symbols,
    as no other two start with the same character.
    """
    own = {r"[\p{L}]+": f"[{_LETTER}]+", r"[\p{N}]": f"[{_NUMBER}]", r"[^\s\p{L}\p{N}]+": f"[^{_LETTER}{_NUMBER}{_SPACE}]+"}
    parts = pattern.split("|")
    if not set(own) <= set(parts) or any(x[0] != "'" for x in parts if x not in own):
        raise ValueError(f"split pattern with parts that are not supported: {pattern}")
    letters_first = sorted(parts, key=lambda x: (x != r"[\p{L}]+", x == r"[^\s\p{L}\p{N}]+"))
    return re.compile("|".join(own.get(x, x) for x in letters_first))


@functools.cache
def _full_pattern(pattern: str) -> regex.Pattern:
    """The pattern with letters and numbers spelt out from Python's Unicode tables."""
    spans: dict[str, list[list[int]]] = {"L": [], "N": []}
    for code in range(sys.maxunicode + 1):
        own = spans.get(unicodedata.category(chr(code))[0])
        if own is not None:
            if own and own[-1][1] == code - 1:
                own[-1][1] = code
            else:
                own.append([code, code])
    for kind, own in spans.items():
        pattern = pattern.replace(rf"\p{{{kind}}}", "".join(rf"\U{a:08x}-\U{b:08x}" for a, b in own))
    return regex.compile(pattern)


def _normal(text: str) -> str:
    # A capital sigma always gets the same small letter here, wherever it stands in a word.
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def _merge_long(model: BpeModel, symbols: list[int]) -> list[int]:
    """Merge one long word with a queue of pairs, in time close to its length."""
    after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
    none = len(model.keys)
    first = model.ranks(np.array(symbols[:-1]), np.array(symbols[1:]))
    queue = [(int(r), i, symbols[i], symbols[i + 1]) for i, r in enumerate(first) if r < none]
    heapq.heapify(queue)
    while queue:
        rank, i, a, b = heapq.heappop(queue)
        j = after[i]
        if symbols[i] != a or j >= len(symbols) or symbols[j] != b:
            continue
        symbols[i], symbols[j] = int(model.merged[rank]), -1
        after[i] = after[j]
        if after[j] < len(symbols):
            before[after[j]] = i
        for k in (before[i], i):
            if k >= 0 and after[k] < len(symbols):
                pair = symbols[k], symbols[after[k]]
                r = int(model.ranks(np.array([pair[0]]), np.array([pair[1]]))[0])
                if r < none:
                    heapq.heappush(queue, (r, k, *pair))
    return [s for s in symbols if s >= 0]


def merge_words(model: BpeModel, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each word, one after another, and how many each has.

    All words of a similar length are merged side by side: a step joins the
    first of the best pairs in every word that still has one.
    """
    texts = next(text_runs(words, 1 << 62), None)
    if texts is None:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    size = np.diff(texts.offsets)
    parts: list[np.ndarray | None] = [None] * len(words)
    order = np.argsort(size, kind="stable")
    short = order[: np.searchsorted(size[order], _LONG, side="right")]
    for i in order[len(short) :]:
        raw = texts.data[texts.offsets[i] : texts.offsets[i + 1]]
        parts[i] = np.array(_merge_long(model, [*model.inner[raw[:-1]].tolist(), int(model.final[raw[-1]])]))
    for at in range(0, len(short), 4096):
        rows = short[at : at + 4096]
        width = max(1, int(size[rows[-1]]))
        column = np.arange(width)
        place = np.minimum(texts.offsets[rows][:, None] + column, max(len(texts.data) - 1, 0))
        left = size[rows]
        s = np.where(column < left[:, None] - 1, model.inner[texts.data[place]], model.final[texts.data[place]])
        s[column >= left[:, None]] = -1
        none = len(model.keys)
        rank = np.full(s.shape, none)
        if width > 1:
            rank[:, :-1] = model.ranks(s[:, :-1], s[:, 1:])
        live = np.arange(len(rows))
        while True:
            best = rank[live].argmin(axis=1)
            go = rank[live, best] < none
            live, best = live[go], best[go]
            if not live.size:
                break
            joined = model.merged[rank[live, best]]
            # Drop the right symbol of each joined pair by moving what follows it one to the left.
            move = np.minimum(column + (column > best[:, None]), width - 1)
            s2, r2 = np.take_along_axis(s[live], move, 1), np.take_along_axis(rank[live], move, 1)
            s2[:, -1], r2[:, -1] = -1, none
            row = np.arange(len(live))
            s2[row, best] = joined
            r2[row, best] = model.ranks(joined, np.where(best + 1 < width, s2[row, np.minimum(best + 1, width - 1)], -1))
            prior = np.maximum(best - 1, 0)
            r2[row, prior] = np.where(best > 0, model.ranks(s2[row, prior], joined), r2[row, prior])
            s[live], rank[live] = s2, r2
        for i, symbols, n in zip(rows, s, (s >= 0).sum(axis=1), strict=True):
            parts[i] = symbols[:n]
    return np.concatenate(parts), np.fromiter(map(len, parts), np.int64, len(parts))


class Lexicon:
    """A minimal acyclic automaton from words to ids in one array of 32-bit integers."""

    def __init__(self, flat: np.ndarray):
        cut = np.cumsum(flat[:5])
        self.edges, self.target, self.passed, self.is_final, self.first, self.ids = np.split(flat[5:], cut)

    @staticmethod
    def compile(words: list[bytes], ids: list[list[int]]) -> np.ndarray:
        """Build it from distinct words in ascending order and the ids of each."""
        nodes: list[tuple[dict[int, int], bool]] = []
        known: dict[tuple, int] = {}

        def close(edges: dict[int, int], final: bool) -> int:
            key = (final, *edges.items())
            if key not in known:
                known[key] = len(nodes)
                nodes.append((edges, final))
            return known[key]

        # The path of the current word; a state is final once no later word can pass it.
        path: list[list] = [[{}, False]]
        last = b""
        for word in [*words, b""]:
            shared = len(os.path.commonprefix([last, word]))
            while len(path) > shared + 1:
                edges, final = path.pop()
                path[-1][0][last[len(path) - 1]] = close(edges, final)
            path += [[{}, False] for _ in word[shared:]]
            path[-1][1] |= bool(word)
            last = word
        root = close(*path[0])
        below = np.zeros(len(nodes), np.int64)
        rows = []
        for i, (edges, final) in enumerate(nodes):
            before = int(final)
            for byte, to in edges.items():
                rows.append((i * 256 + byte, to, before))
                before += int(below[to])
            below[i] = before
        table = np.array(sorted(rows), np.int64).reshape(-1, 3)
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        parts = [table[:, 0], table[:, 1], table[:, 2], np.array([f for _, f in nodes]), np.append(0, np.cumsum(counts)),
                 np.array([root] + [x for own in ids for x in own])]
        return np.concatenate([np.array([len(p) for p in parts[:5]]), *parts]).astype(np.int32)

    def find(self, words: pa.Array) -> np.ndarray:
        """The number of each word, or -1 if the lexicon lacks it."""
        texts = next(text_runs(words, 1 << 62))
        size = np.diff(texts.offsets)
        state = np.full(len(words), int(self.ids[0]), np.int64)
        number = np.zeros(len(words), np.int64)
        live = np.flatnonzero((size > 0) & (size <= LEXICON_WORD_BYTES))
        state[np.setdiff1d(np.arange(len(words)), live)] = -1
        step = 0
        while live.size and len(self.edges):
            key = state[live] * 256 + texts.data[texts.offsets[live] + step]
            at = np.minimum(np.searchsorted(self.edges, key.astype(np.int32)), len(self.edges) - 1)
            hit = self.edges[at] == key
            state[live[~hit]] = -1
            live, at = live[hit], at[hit]
            number[live] += self.passed[at]
            state[live] = self.target[at]
            step += 1
            live = live[size[live] > step]
        if not len(self.edges):
            state[:] = -1
        return np.where((state >= 0) & (self.is_final[state] == 1), number, -1)

    def ids_of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words with these numbers, one after another, and how many each has."""
        n = (self.first[numbers + 1] - self.first[numbers]).astype(np.int64)
        return self.ids[1 + np.repeat(self.first[numbers], n) + runs_of(n)], n


#: Separates what can't be inside a word of letters, for counting.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def frequent_words(documents: DataFrame, limit: int = LEXICON_WORDS) -> list[str]:
    """The ``limit`` most frequent words of all texts in small letters, ties by the word itself.

    Words are cut at ASCII characters other than letters. Where the tokenizer
    cuts otherwise, a word of the lexicon stays unused and nothing goes wrong.
    """

    def count(batches):
        seen: Counter = Counter()

        def flush():
            words = pa.array(list(seen), pa.binary()).cast(pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(list(seen.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                seen.update(_normal(text.as_py() or "").encode().translate(_LETTERS).split())
                if len(seen) > 300_000:
                    yield flush()
                    seen.clear()
        yield flush()

    counted = documents.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    counted = written(counted.where(F.octet_length("word") <= LEXICON_WORD_BYTES), "word_counts")
    # Counts by their number of binary digits show below which count no word is needed, so tasks send few others.
    digits, found = 1, 0
    for digits, words in counted.groupBy(F.length(F.bin("n")).alias("digits")).count().orderBy(F.desc("digits")).collect():
        found += words
        if found >= limit:
            break
    top = counted.where(F.col("n") >= 1 << (digits - 1)).orderBy(F.desc("n"), "word").limit(limit)
    return [r["word"] for r in top.collect()]


def encode(documents: DataFrame, tokenizer_json: str, lexicon_words: int = LEXICON_WORDS, decoded: bool = False) -> DataFrame:
    """Add ``ids``, the token ids of every whole text, without special tokens around it.

    A null text counts as empty and has no ids; a column named ``ids`` is
    replaced. Special tokens written out in a text get their own ids.
    With ``decoded``, the text is replaced by what its ids decode to, as ``decode`` would
    give it; one Python worker then does both, where two calls would each load the tokenizer.
    """
    spark = documents.sparkSession
    ship_package(spark)
    model = BpeModel(tokenizer_json)
    words = sorted({w.encode(): w for w in frequent_words(documents, lexicon_words) if w not in model.special}.items())
    flat, n = merge_words(model, pa.array([w for _, w in words], pa.string()))
    entries = dict(zip((w for w, _ in words), np.split(flat, np.cumsum(n)[:-1]) if len(n) else [], strict=True))
    entries |= {w.encode(): [i] for w, i in model.special.items()}
    ordered = sorted(entries)
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    spark.sparkContext.addFile(put_shared(spark, name, Lexicon.compile(ordered, [list(map(int, entries[w])) for w in ordered]).tobytes()))
    dropped = {"ids", *(["decoded"] if decoded else [])}
    keep = [c for c in documents.columns if c.lower() not in dropped]
    text_at, rows = keep.index("text"), documents.select(*keep)
    names = [*("decoded" if decoded and c == "text" else c for c in keep), "ids"]

    def apply(batches):
        bpe, lexicon = BpeModel(tokenizer_json), Lexicon(np.memmap(SparkFiles.get(name), np.int32, "r"))
        split, tokens = bpe.splitter(), pa.array(bpe.tokens, pa.string())
        for batch in batches:
            for texts in text_runs(batch.column(text_at), RUN_BYTES):
                out = batch.slice(texts.first, len(texts))
                own = [split(t.as_py() or "") for t in out.column(text_at)]
                ids, counts = _ids(bpe, lexicon, own)
                columns, lists = list(out.columns), list_array(pa.array(ids.astype(np.int32)), counts)
                if decoded:
                    columns[text_at] = _joined(tokens, lists)
                yield pa.RecordBatch.from_arrays([*columns, lists], names)

    schema = rows.withColumn("ids", F.array().cast("array<int>"))
    return rows.mapInArrow(apply, (schema.withColumnRenamed("text", "decoded") if decoded else schema).schema)


def _joined(tokens: pa.Array, ids: pa.ListArray) -> pa.Array:
    """The tokens of each list of ids joined by spaces; null for a null list."""
    begin = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)))
    texts = pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), tokens.take(ids.flatten()))
    return pc.if_else(ids.is_valid(), pc.binary_join(texts, " "), None)


def _ids(bpe: BpeModel, lexicon: Lexicon, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, one after another, and how many each text has."""
    n_words = np.fromiter(map(len, texts), np.int64, len(texts))
    coded = pa.array([w for own in texts for w in own], pa.string()).dictionary_encode()
    if not len(coded):
        return np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    distinct, code = coded.dictionary, coded.indices.to_numpy()
    number = lexicon.find(distinct)
    known = number >= 0
    ids_a, n_a = lexicon.ids_of(number[known])
    ids_b, n_b = merge_words(bpe, distinct.filter(pa.array(~known)))
    n, begin = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64)
    n[known], n[~known] = n_a, n_b
    begin[known], begin[~known] = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b + len(ids_a)
    each = n[code]
    flat = np.concatenate([ids_a, ids_b])[np.repeat(begin[code], each) + runs_of(each)]
    ends = np.append(0, np.cumsum(each))[np.append(0, np.cumsum(n_words))]
    return flat, np.diff(ends)


def decode(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add ``decoded``, the tokens of ``ids`` joined by spaces; no ids give an empty text, null ids a null."""
    ship_package(encoded.sparkSession)
    keep = [c for c in encoded.columns if c.lower() != "decoded"]
    ids_at, rows = keep.index("ids"), encoded.select(*keep)

    def apply(batches):
        tokens = pa.array(BpeModel(tokenizer_json).tokens, pa.string())
        for batch in batches:
            for at in range(0, len(batch), 512):
                out = batch.slice(at, 512)
                yield pa.RecordBatch.from_arrays([*out.columns, _joined(tokens, out.column(ids_at))], [*keep, "decoded"])

    return rows.mapInArrow(apply, rows.withColumn("decoded", F.lit("")).schema)


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's JSON; by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again; ids and decoded text as digests."""
    tokenizer = read_tokenizer()
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    out = encode(documents, tokenizer, decoded=True)
    return out.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
