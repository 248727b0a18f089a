"""Quality rules: how far a text's characters and common words are from its language.

Each document gets two histograms: characters by class, and how often each
common word of a few languages occurs. The references are the same histograms
averaged over all documents of a language. A document whose nearest reference is
too far by Jensen-Shannon distance is rejected. Short texts have unsteady
histograms, so each comparison has a least length.

All of it runs on built-in functions. Only the references, a row for each
language of ``COMMON_WORDS``, pass through the caller.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.columns import SPACE, once, words_of
from sluice.session import written

#: The most frequent words of each language, the most frequent first.
COMMON_WORDS = {
    "en": "the of and to in a is that it for on was be with as".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im".split(),
    "fr": "de la le et les des en un une du que est pour qui dans".split(),
    "es": "de la que el en y a los se del las un por con una".split(),
}
ALL_COMMON = list(dict.fromkeys(w for rank in zip(*COMMON_WORDS.values(), strict=True) for w in rank))

#: Character classes in the order in which they are counted; the last one takes the rest.
CLASSES = {"small": "[a-z]+", "space": SPACE, "beyond_ascii": r"[^\x00-\x7F]+", "capital": "[A-Z]+", "stop": "[.,;:?'()\"-]+",
           "digit": "[0-9]+", "other": r"[\s\S]+"}
SYMBOLS = "[#*$%&|<>]"

LEAST_CHARS = 200
LEAST_WORDS = 100
FARTHEST_CHARS = 0.30
#: Good texts of the known languages lie within 0.25 of the nearest reference, all but one in a thousand; texts
#: without any common word lie at about 0.32, and poor ones with a few of them in between.
FARTHEST_WORDS = 0.25

_REPEAT_WINDOW = 3


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda a, x: a + x)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of three that the text has twice or more.

    A window is a number of 36 bits of its hash and 28 of its place, so equal
    windows are neighbours once these are sorted; neighbours with equal hashes
    are compared word for word.
    """
    place = lambda x: x.bitwiseAND(F.lit((1 << 28) - 1)).cast("int")

    def windows(w: Column) -> Column:
        hashed = lambda x, i: F.shiftleft(F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)), 28)
        return F.sort_array(F.slice(F.transform(w, lambda x, i: hashed(x, i).bitwiseOR(i.cast("bigint"))), 1, F.greatest(F.size(w) - 2, F.lit(0))))

    def equal(w: Column, x: Column, y: Column) -> Column:
        words_too = [F.get(w, place(x) + k) == F.get(w, place(y) + k) for k in range(_REPEAT_WINDOW)]
        return F.coalesce(reduce(Column.__and__, words_too, F.shiftright(x.bitwiseXOR(y), 28) == 0), F.lit(False))

    def covered(at: Column) -> Column:
        step = F.transform(at, lambda x, j: F.least(F.coalesce(F.get(at, j + 1) - x, F.lit(_REPEAT_WINDOW)), F.lit(_REPEAT_WINDOW)))
        return _total(step)

    def twice(w: Column, s: Column) -> Column:
        found = F.filter(s, lambda x, j: equal(w, x, F.get(s, j - 1)) | equal(w, x, F.get(s, j + 1)))
        return F.sort_array(F.transform(found, place))

    return once(words, lambda w: once(windows(w), lambda s: once(twice(w, s), covered)))


def _occurrences(common: Column) -> Column:
    """How often each of ``ALL_COMMON`` occurs in a text of common words, taking each out before the next."""
    spaced = F.array(*[F.lit(f" {w} ") for w in ALL_COMMON])
    start = F.struct(common.alias("rest"), F.array().cast("array<bigint>").alias("n"))

    def take(acc: Column, word: Column) -> Column:
        rest = F.replace(acc["rest"], word, F.lit(""))
        return once(rest, lambda r: F.struct(r.alias("rest"), F.concat(acc["n"], F.array(
            ((F.octet_length(acc["rest"]) - F.octet_length(r)) / F.octet_length(word)).cast("bigint"))).alias("n")))

    return F.aggregate(spaced, start, take, lambda acc: acc["n"])


def measure(documents: DataFrame) -> DataFrame:
    """Counts and histograms of every text, with the document's id and language."""
    text = F.coalesce("text", F.lit(""))
    df = documents.select("doc_id", "lang", text.alias("text")).withColumn("words", words_of(F.col("text")))
    common = F.filter(F.transform("words", F.lower), lambda w: w.isin(ALL_COMMON))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    df = df.select(
        "doc_id", "lang", F.col("text").alias("r0"), F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        once(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        _repeated_words(F.col("words")).alias("n_repeat_words"),
        # Two spaces between words, so that each has both of its own.
        F.concat(F.lit(" "), F.array_join(common, "  "), F.lit(" ")).alias("common"))
    # Each step takes one class out of what the steps before it have left.
    for k, pattern in enumerate(list(CLASSES.values())[:-1]):
        df = df.withColumn(f"r{k + 1}", F.regexp_replace(f"r{k}", pattern, ""))
    left = [F.length(f"r{k}") for k in range(len(CLASSES))] + [F.lit(0)]
    n_symbols = F.length(f"r{len(CLASSES) - 1}") - F.length(F.regexp_replace(f"r{len(CLASSES) - 1}", SYMBOLS, ""))
    return df.select(
        "doc_id", "lang", "n_words", "word_chars", n_symbols.cast("bigint").alias("n_symbols"), "n_dup_lines", "n_repeat_words",
        F.array(*[(a - b).cast("bigint") for a, b in zip(left, left[1:], strict=False)]).alias("chars"),
        once(_occurrences(F.col("common")), lambda n: F.concat(n, F.array(F.col("n_words") - _total(n)))).alias("common"))


def language_references(measured: DataFrame) -> dict[str, tuple[list[float], list[float]]]:
    """Mean shares of character classes and of common words over all documents of each known language.

    Every document counts alike, so a few very long ones don't set the reference.
    """
    sums = lambda name, n: F.array(*[F.coalesce(F.sum(F.col(name)[i] / F.nullif(_total(F.col(name)), F.lit(0))), F.lit(0.0)) for i in range(n)]).alias(name)
    rows = measured.where(F.col("lang").isin(list(COMMON_WORDS))).groupBy("lang").agg(
        sums("chars", len(CLASSES)), sums("common", len(ALL_COMMON) + 1)).collect()
    share = lambda parts: [p / (sum(parts) or 1) for p in parts]
    return {r["lang"]: (share(r["chars"]), share(r["common"])) for r in rows if sum(r["chars"])}


def _divergence(counts: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance, from 0 to 1, between counts and a reference's shares."""
    total = _total(counts)
    half = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(0.0) / 2

    def term(p: Column, q: Column) -> Column:
        return half(p, (p + q) / 2) + half(q, (p + q) / 2)

    terms = F.zip_with(F.transform(counts, lambda c: c / total), F.array(*map(F.lit, reference)), term)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x), F.lit(0.0)))


def judge(documents: DataFrame, farthest_chars: float = FARTHEST_CHARS, farthest_words: float = FARTHEST_WORDS) -> DataFrame:
    """One row per document: counts, distances to the nearest language, and ``kept``.

    ``base_failed`` marks texts under 50 words or with over half their words
    in repeated windows of three; they are not kept. Texts under ``LEAST_CHARS``
    characters or ``LEAST_WORDS`` words are not compared by that histogram and
    have a null distance, as have all when no document has a known language;
    a null distance rejects nothing. Null texts count as empty. A document in a
    language without a list in ``COMMON_WORDS`` is not compared by words. Beyond
    that, its language only helps to build the references, so a null doesn't hurt it.
    """
    measured = written(measure(documents), "quality")
    references = language_references(measured)
    nearest = lambda name, at, enough: F.when(enough, F.array_min(F.array(*[_divergence(F.col(name), r[at]) for r in references.values()]))) \
        if references else F.lit(None).cast("double")
    n_chars = _total(F.col("chars"))
    has_list = F.coalesce(F.col("lang").isin(list(references)), F.lit(True))
    out = measured.withColumns({
        "chars_distance": nearest("chars", 0, n_chars >= LEAST_CHARS), "words_distance": nearest("common", 1, has_list & (F.col("n_words") >= LEAST_WORDS)),
        "base_failed": (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))})
    near = lambda name, farthest: F.coalesce(F.col(name) <= farthest, F.lit(True))
    return out.withColumn("kept", ~F.col("base_failed") & near("chars_distance", farthest_chars) & near("words_distance", farthest_words)).drop("chars", "common", "lang")


def language_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether it looks like text of a known language."""
    return judge(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "chars_distance", "words_distance")
