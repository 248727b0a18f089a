"""From raw documents to token ids: five steps, each over all that the one before it kept.

Every step takes (spark, docs, folder), where the folder holds the tables
``labels`` and ``benchmark`` that some steps need, and returns a DataFrame. All
but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import decontamination, near_duplicates, quality_net, secret_scan, word_bpe
from sluice.session import written


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that a network taught by the labelled ones finds poor."""
    net = quality_net.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality_net.score(docs, net).where("score >= 0.5").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that share four fifths of their five-word shingles, keep the one with the least id.

    Ids may be missing or repeated, so rows go by a key of their id and text. Rows equal in both share one, and a
    single one of them stays. Texts without words are no copies of each other.
    """
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    groups = near_duplicates.near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text"))
    rows = keyed.groupBy("row_key").agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("n"))
    member = F.struct(F.col("id").isNull().alias("no_id"), "id", "row_key", ((F.col("n") > 1) & (F.col("n_shingles") > 0)).alias("repeated"))
    least = groups.withColumnRenamed("doc_id", "row_key").join(rows, "row_key").groupBy("component_id").agg(F.min(member).alias("least"))
    kept = written(least.select("least.row_key", "least.repeated"), "kept")
    single = keyed.join(kept.where("NOT repeated"), "row_key", "left_semi")
    repeated = keyed.join(kept.where("repeated"), "row_key", "left_semi").dropDuplicates(["row_key"])
    return single.unionByName(repeated).select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark item."""
    found = decontamination.mark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.where(F.size("passages") == 0).select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask secrets in the texts; every document stays."""
    masked = secret_scan.mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else masked


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return word_bpe.encode(docs, word_bpe.read_tokenizer(), decoded=True)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scan", hide_secrets),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all steps to the documents of a folder, each written before the next one reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, step in STAGES:
        docs = written(step(spark, docs, folder), name.replace(" ", "_"))
    return docs
