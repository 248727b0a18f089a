"""What any context limit would cost, from a histogram of document lengths in tokens.

Documents are counted by their exact length. Running sums from the longest
length down then say, for every limit, how many documents it cuts and how many
tokens remain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.word_bpe import encode, read_tokenizer
from sluice.session import written

#: Lengths are summed within bands of this width first, then over bands, so no task needs them all.
BAND = 1024


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per distinct ``n_tokens``, taken as a context limit.

    ``n_docs`` have this length; ``docs_over`` are longer; ``share_within`` is
    the share of documents that fit, so the least limit with a share of p is
    the p-quantile; ``tokens_kept`` is what truncation at this limit leaves of
    ``total_tokens``. Null lengths count as 0, and no documents give no rows.
    """
    counted = lengths.groupBy(F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens")).agg(F.count(F.lit(1)).alias("n_docs"))
    # Read twice below, and the lengths may come from encoding every text.
    counted = written(counted, "lengths").withColumns({"band": F.floor(F.col("n_tokens") / BAND), "tokens": F.col("n_tokens") * F.col("n_docs")})
    bands = counted.groupBy("band").agg(F.sum("n_docs").alias("band_docs"), F.sum("tokens").alias("band_tokens"))
    above, every = Window.orderBy(F.desc("band")), Window.partitionBy()
    before = above.rowsBetween(Window.unboundedPreceding, -1)
    summed = bands.select(
        "band", F.coalesce(F.sum("band_docs").over(before), F.lit(0)).alias("docs_above"), F.coalesce(F.sum("band_tokens").over(before), F.lit(0)).alias("tokens_above"),
        F.sum("band_docs").over(every).alias("total_docs"), F.sum("band_tokens").over(every).alias("total_tokens"))
    longer = Window.partitionBy("band").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    over = F.col("docs_above") + F.coalesce(F.sum("n_docs").over(longer), F.lit(0))
    tokens_over = F.col("tokens_above") + F.coalesce(F.sum("tokens").over(longer), F.lit(0))
    return counted.join(summed, "band").select(
        "n_tokens", "n_docs", over.alias("docs_over"), (1 - over / F.col("total_docs")).alias("share_within"),
        (F.col("total_tokens") - tokens_over + over * F.col("n_tokens")).alias("tokens_kept"), "total_docs", "total_tokens")


def context_limits(spark: SparkSession, folder: str) -> DataFrame:
    """The length histogram of all documents, encoded whole."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return length_histogram(encode(documents, read_tokenizer()).select(F.size("ids").alias("n_tokens")))
