"""Find secrets in texts: known forms, and strings too random to be words.

Known forms are found by pattern. Beyond those, every long run of letters,
digits and a few signs that mixes letters and digits is a candidate. A window
slides over it, and how often each character occurs in the window is kept by
adding the character that enters and taking off the one that leaves. The
window's Shannon entropy follows from those counts. Hexadecimal keys and those
of letters of one case have fewer characters to choose from than others, so
each character class has its own threshold, which the window's own characters
pick. Harmless parts of a candidate, such as UUIDs, dates and plain words, are
cut out first, and what is left between them is judged piece by piece.

Spans are character positions, end exclusive. All of it runs on built-in
functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.columns import once

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
LEAST_VALUE = 6
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
#: A run of at least a window's length, taken whole.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
MIXED = r"^(?=.*[0-9])(?=.*[A-Za-z])"
#: Least entropy in bits of a window by character class; a window of 20 has 4.3 at most.
#: Of random keys as long as a window, each class misses about one in a hundred, the last one two.
THRESHOLDS = {f"{MIXED}[0-9a-fA-F]+$": 2.9, f"{MIXED}[A-Z0-9]+$": 3.3, f"{MIXED}[a-z0-9]+$": 3.4, "": 3.7}
#: Where no letter touches a digit there are only plain words and numbers, in any case.
TOUCHING = "[A-Za-z][0-9]|[0-9][A-Za-z]"
#: Harmless parts: the alphabet or digits in order, and between signs UUIDs, numbers (also as in 2nd or 10km) and words
#: (also as in web2 or homePage), each with the signs after it. Parts of one character are too common in random keys to be cut out.
HARMLESS = (r"(?:(?i:abcdefghijklmnopqrstuvwxyz|abcdefghij)|0123456789|(?<![A-Za-z0-9])(?:[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
            r"|\d{2,}[a-z]{0,2}|\d[a-z]{1,2}|[A-Z]?[a-z]{2,}+(?:[A-Z][a-z]{2,}+)*+\d{0,4})(?![A-Za-z0-9]))[/_+=-]*")
MASK = "[secret]"

_SPAN = "array<struct<start:int,kind:int,end:int>>"


def _places(text: Column, pattern: str, kind: int, keep: Column | None = None) -> Column:
    """Spans of a pattern's matches, from their lengths and those of the pieces between them."""
    none = F.array().cast(_SPAN)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def spans(found: Column) -> Column:
        sizes = F.arrays_zip(F.transform(F.split(text, pattern), F.length).alias("gap"), F.transform(found, F.length).alias("size"))
        start = F.struct(F.lit(0).alias("at"), none.alias("spans"))

        def add(acc: Column, x: Column) -> Column:
            at = acc["at"] + x["gap"]
            span = F.struct(at.alias("start"), F.lit(kind).alias("kind"), (at + x["size"]).alias("end"))
            return F.struct((at + F.coalesce(x["size"], F.lit(0))).alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

        # The piece after the last match has no match of its own.
        every = F.slice(F.aggregate(sizes, start, add, lambda acc: acc["spans"]), F.lit(1), F.size(found))
        return every if keep is None else F.filter(every, lambda _, i: F.get(keep, i))

    return once(matches, lambda found: F.when(F.size(found) > 0, spans(found)).otherwise(none))


def _random_part(run: Column) -> Column:
    """From the first to the last window of high entropy in a candidate as (start, end), or null."""
    c_log_c = lambda c: F.when(c > 1, c * F.log2(c.cast("double"))).otherwise(0.0)
    threshold = lambda window: reduce(lambda other, item: F.when(window.rlike(item[0]), item[1]).otherwise(other), reversed(THRESHOLDS.items()), F.lit(9.0))
    start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("sum"), F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last"))

    def slide(chars: Column, acc: Column, i: Column) -> Column:
        code = lambda k: F.ascii(F.get(chars, k))
        enters, leaves = code(i), F.when(i >= WINDOW, code(i - WINDOW)).otherwise(F.lit(-1))
        more, less = F.get(acc["counts"], enters), F.coalesce(F.get(acc["counts"], leaves), F.lit(0))
        moved = acc["sum"] + c_log_c(more + 1) - c_log_c(more) + c_log_c(less - 1) - c_log_c(less)
        total = F.when(enters == leaves, acc["sum"]).otherwise(moved)
        counts = F.transform(acc["counts"], lambda c, k: c + (k == enters).cast("int") - (k == leaves).cast("int"))

        def note(s: Column) -> Column:
            entropy = F.log2(F.lit(float(WINDOW))) - s / WINDOW
            high = (i >= WINDOW - 1) & (entropy >= min(THRESHOLDS.values())) & (entropy >= threshold(F.array_join(F.slice(chars, i - WINDOW + 2, F.lit(WINDOW)), "")))
            return F.struct(counts.alias("counts"), s.alias("sum"), F.coalesce(acc["first"], F.when(high, i - WINDOW + 1)).alias("first"),
                            F.when(high, i + 1).otherwise(acc["last"]).alias("last"))

        return once(total, note)

    # Finding a character in an array takes no longer at the end of a long candidate.
    return once(F.split(run, ""), lambda chars: F.aggregate(
        F.sequence(F.lit(0), F.length(run) - 1), start, lambda acc, i: slide(chars, acc, i), lambda acc: F.struct(acc["first"].alias("start"), acc["last"].alias("end"))))


def _blanked(text: Column, spans: Column) -> Column:
    """The text with spaces in place of all characters of the spans, which are sorted by start."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def blank(acc: Column, s: Column) -> Column:
        gap = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        size = s["end"] - F.greatest(acc["at"], s["start"])
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.concat(acc["out"], gap, F.repeat(F.lit(" "), size)).alias("out"))

    return F.aggregate(spans, start, blank, lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))


def _random_spans(text: Column) -> Column:
    """Spans of high entropy."""
    cut = lambda whole, s: F.substring(whole, s["start"] + 1, s["end"] - s["start"])
    moved = lambda s, by: F.struct((s["start"] + by).alias("start"), F.lit(3).alias("kind"), (s["end"] + by).alias("end"))

    def judge(run: Column, piece: Column) -> Column:
        part = once(cut(run, piece), lambda p: F.when(p.rlike(TOUCHING), _random_part(p)))
        return once(part, lambda r: moved(r, piece["start"]))

    def inside(run: Column) -> Column:
        left = _blanked(run, _places(run, HARMLESS, 3))
        return once(left, lambda rest: F.transform(_places(rest, CANDIDATE, 3), lambda piece: judge(rest, piece)))

    def found(s: Column) -> Column:
        parts = once(cut(text, s), lambda run: F.when(run.rlike(TOUCHING), inside(run)).otherwise(F.array().cast(_SPAN)))
        return F.transform(F.filter(parts, lambda r: r["start"].isNotNull()), lambda r: moved(r, s["start"]))

    return F.flatten(F.transform(_places(text, CANDIDATE, 3), found))


def secret_spans(text: Column) -> Column:
    """Spans of all secrets in a text as (start, kind, end), by start and then kind; a null text has none."""
    text = F.coalesce(text, F.lit(""))
    values = F.transform(F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2)), lambda v: F.length(v) >= LEAST_VALUE)
    known = F.concat(_places(text, ASSIGN, 0, values), _places(text, ACCESS, 1), _places(text, HEX, 2))
    # What is joined to a known form, such as a key after its id, is judged without it.
    rest = lambda k: F.when(F.size(k) > 0, _blanked(text, k)).otherwise(text)
    return once(F.sort_array(known), lambda k: once(rest(k), lambda r: F.sort_array(F.concat(k, _random_spans(r)))))


def find_secrets(documents: DataFrame) -> DataFrame:
    """Add ``secrets``, the spans of ``secret_spans``, where kind counts in ``KINDS``.

    Matches of one kind don't overlap, those of different kinds may. Null and
    empty texts have none. A column named ``secrets`` is replaced.
    """
    return documents.withColumn("secrets", secret_spans(F.col("text")))


def mask_secrets(documents: DataFrame) -> DataFrame:
    """Put ``MASK`` in place of every secret in ``text``; other columns and all rows stay as they are."""
    text = F.col("text")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(acc: Column, s: Column) -> Column:
        gap = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        # A span that starts inside the one before it only makes that longer.
        out = F.when(s["start"] >= acc["at"], F.concat(acc["out"], gap, F.lit(MASK))).otherwise(acc["out"])
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), out.alias("out"))

    masked = lambda spans: F.aggregate(spans, start, cut, lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))
    return documents.withColumn("text", once(secret_spans(text), lambda spans: F.when(F.size(spans) > 0, masked(spans)).otherwise(text)))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each known form every document holds, and the places of all secrets."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")).drop("text")
    count = lambda k: F.size(F.filter("secrets", lambda s: s["kind"] == k)).cast("bigint")
    name = lambda s: F.get(F.array(*map(F.lit, KINDS)), s["kind"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
