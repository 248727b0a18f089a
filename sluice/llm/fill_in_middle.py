"""Rearrange texts so that a language model learns to fill in a missing middle.

A text is cut at two token boundaries into prefix, middle and suffix, which are
written in another order with a mark before each. Where a cut falls is drawn
from a hash of the document's id, so every run cuts alike.

A cut is asked for by rank ("after 1,204 tokens") and needed as a position. The
boundaries of all texts in a run are held in a learned index: straight segments
of bounded error predict the position of each rank, and one byte for each boundary
corrects the prediction exactly. It is an eighth of the size of the positions,
and any number of cuts are read from it without splitting the texts again.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.arrays import Texts, text_runs
from sluice.session import ship_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
REARRANGED = 90
SUFFIX_FIRST = 20

_ERROR = 126
_IS_LETTER = np.array([65 <= b <= 90 or 97 <= b <= 122 for b in range(256)])
_ADDED = ("n", "form", "prefix_chars", "middle_chars", "output")


class RankIndex:
    """Positions in ascending order, looked up by their rank.

    Each segment starts exactly on a position and is as long as one slope can
    predict all its positions to within 126. ``residuals`` holds what is left.
    """

    def __init__(self, positions: np.ndarray):
        self.ranks, self.starts, self.slopes = [], [], []
        self.residuals = np.zeros(len(positions), np.int8)
        at = 0
        while at < len(positions):
            size, slope = self._reach(positions[at:])
            own = positions[at : at + size]
            self.residuals[at : at + size] = own - own[0] - np.rint(slope * np.arange(size)).astype(np.int64)
            self.ranks.append(at)
            self.starts.append(int(own[0]))
            self.slopes.append(slope)
            at += size
        self.ranks, self.starts, self.slopes = np.array(self.ranks, np.int64), np.array(self.starts, np.int64), np.array(self.slopes)

    @staticmethod
    def _reach(positions: np.ndarray) -> tuple[int, float]:
        """How many positions from the first one a single slope can predict, and that slope."""
        low, high, done, step = 0.0, np.inf, 1, 1024
        while done < len(positions):
            rise = positions[done : done + step] - positions[0]
            run = np.arange(done, done + len(rise))
            lows = np.maximum(np.maximum.accumulate((rise - _ERROR) / run), low)
            highs = np.minimum(np.minimum.accumulate((rise + _ERROR) / run), high)
            fits = len(rise) if lows[-1] <= highs[-1] else int(np.argmax(lows > highs))
            if fits:
                low, high = lows[fits - 1], highs[fits - 1]
            done += fits
            if fits < len(rise):
                break
            step *= 2
        return done, 0.0 if done == 1 else float(low + high) / 2

    def find(self, ranks: np.ndarray) -> np.ndarray:
        """The exact position of each rank."""
        segment = np.searchsorted(self.ranks, ranks, side="right") - 1
        guess = np.rint(self.slopes[segment] * (ranks - self.ranks[segment])).astype(np.int64)
        return self.starts[segment] + guess + self.residuals[ranks]


def boundaries(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Where each token of the texts starts, then their end; and the rank of each text's first token.

    A token is a run of letters A-Z and a-z, or one other character.
    """
    letter = _IS_LETTER[texts.data]
    starts = (texts.data & 0xC0) != 0x80
    starts[1:] &= ~(letter[1:] & letter[:-1])
    starts[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
    positions = np.append(np.flatnonzero(starts), len(texts.data))
    return positions, np.searchsorted(positions[:-1], texts.offsets)


def _cuts(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """Tokens of each text, and the characters before and between cuts at two numbers modulo (tokens + 1)."""
    first, second = (x.to_numpy(zero_copy_only=False) for x in (first, second))
    parts = []
    for texts in text_runs(text):
        positions, rank = boundaries(texts)
        index, n = RankIndex(positions), np.diff(rank)
        one, two = (x[texts.first : texts.last] % (n + 1) for x in (first, second))
        characters = np.append(0, np.cumsum((texts.data & 0xC0) != 0x80))
        begin = characters[texts.offsets[:-1]]
        low, high = (characters[index.find(rank[:-1] + cut)] for cut in (np.minimum(one, two), np.maximum(one, two)))
        parts.append(np.stack([n, low - begin, high - low]))
    columns = np.concatenate(parts, axis=1) if parts else np.zeros((3, 0), np.int64)
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n", "prefix", "middle"])


def fill_in_middle(documents: DataFrame, salt: str = "1", rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST,
                   marks: tuple[str, str, str] = (PREFIX, SUFFIX, MIDDLE)) -> DataFrame:
    """Add each text's ``output`` with its middle at the end, its ``form``, and where it was cut.

    Of 100 texts, ``rearranged`` are cut and the others stay as they are (form
    ``plain``), as do empty texts and those that already hold a mark. Of 100 cut
    ones, ``suffix_first`` begin with the suffix (form ``spm``), the others with the
    prefix (``psm``). Another ``salt`` draws other cuts. ``n`` counts tokens;
    ``prefix_chars`` and ``middle_chars`` are null for plain texts. A null text counts as
    empty, a null id as an empty id. Columns with the added names are replaced.
    """
    ship_package(documents.sparkSession)
    prefix, suffix, middle = marks
    rows = documents.select(*(c for c in documents.columns if c.lower() not in _ADDED))
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{salt}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]
    cut = F.arrow_udf(_cuts, "n bigint, prefix bigint, middle bigint")(text, drawn[0], drawn[1])
    marked = F.contains(text, F.lit(prefix)) | F.contains(text, F.lit(suffix)) | F.contains(text, F.lit(middle))
    form = F.when((text == "") | marked | (drawn[2] % 100 >= rearranged), "plain").when(drawn[3] % 100 < suffix_first, "spm").otherwise("psm")
    rows = rows.withColumns({"_cut": cut, "form": form})

    begin, size = F.col("_cut.prefix").cast("int"), F.col("_cut.middle").cast("int")
    first, between = F.substring(text, F.lit(1), begin), F.substring(text, begin + 1, size)
    last = F.substring(text, begin + size + 1, F.length(text))
    output = (F.when(F.col("form") == "plain", text)
              .when(F.col("form") == "psm", F.concat(F.lit(prefix), first, F.lit(suffix), last, F.lit(middle), between))
              .otherwise(F.concat(F.lit(suffix), last, F.lit(prefix), first, F.lit(middle), between)))
    is_cut = F.col("form") != "plain"
    return rows.withColumns({"n": F.col("_cut.n"), "prefix_chars": F.when(is_cut, F.col("_cut.prefix")),
                             "middle_chars": F.when(is_cut, F.col("_cut.middle")), "output": output}).drop("_cut")


def restored(form: Column, output: Column, marks: tuple[str, str, str] = (PREFIX, SUFFIX, MIDDLE)) -> Column:
    """The text that was rearranged into ``output``."""
    prefix, suffix, middle = map(re.escape, marks)
    psm, spm = (F.lit(f"(?s)^{a}(.*?){b}(.*?){middle}(.*)$") for a, b in ((prefix, suffix), (suffix, prefix)))
    return (F.when(form == "psm", F.regexp_replace(output, psm, F.lit("$1$3$2")))
            .when(form == "spm", F.regexp_replace(output, spm, F.lit("$2$3$1"))).otherwise(output))


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged and put together again; both texts as digests."""
    out = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return out.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored(F.col("form"), F.col("output")), 256).alias("restored_sha256"))
