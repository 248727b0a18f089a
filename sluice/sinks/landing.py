"""Landing datasets: append-only, partitioned by ingestion date, in Parquet or JSON lines.

Every write appends, so landing the same input twice doubles its rows; the
upsert helpers in ``sluice.sinks.merge`` give a keyed current view instead.
Output folders are taken from the caller or created under the session's
shared checkpoint folder (``spark.checkpoint.dir``), never on a
machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTITION = "ingest_date"

# Row caps per written file for each landed dataset.
MAX_ROWS_PER_FILE = {"activities": 10_000, "leads": 1_000}

# Timestamp text written into JSON lines when full precision is kept.
JSON_MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for job output and checkpoints, from ``spark.checkpoint.dir``.

    On a cluster the setting must name a folder every executor can reach.
    Only a local-mode session, whose executors share one machine, gets a
    fresh folder of its own when the setting is absent.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; it names the shared folder for landed data")
        folder = tempfile.mkdtemp(prefix="sluice-")
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one run of ``name``."""
    return f"{shared_folder(spark)}/sluice/{name}/{uuid.uuid4().hex}"


def land(df: DataFrame, path: str, fmt: str = "parquet", max_rows_per_file: int | None = None,
         json_timestamp_format: str | None = None) -> int:
    """Append ``df`` to a dataset at ``path`` partitioned by ``ingest_date``, and return how many rows were written.

    Empty input writes no data file. ``max_rows_per_file`` caps the rows of
    every file, so a large day never yields one huge file. Rows are counted by the write itself.
    """
    if fmt not in ("parquet", "json"):
        raise ValueError(f"output format must be parquet or json, not {fmt!r}")
    counted = Observation()
    w = df.observe(counted, F.count(F.lit(1)).alias("rows")).write.mode("append").partitionBy(PARTITION)
    if max_rows_per_file:
        w = w.option("maxRecordsPerFile", int(max_rows_per_file))
    if fmt == "json" and json_timestamp_format:
        w = w.option("timestampFormat", json_timestamp_format)
    w.format(fmt).save(path)
    return counted.get["rows"]


def read_landed(spark: SparkSession, path: str, fmt: str, schema: T.StructType,
                json_timestamp_format: str | None = None) -> DataFrame:
    """Read a landed dataset back with a declared schema; ``ingest_date`` comes from the folders.

    A dataset that received no rows reads as empty instead of failing.
    """
    r = spark.read.schema(schema)
    if fmt == "json" and json_timestamp_format:
        r = r.option("timestampFormat", json_timestamp_format)
    try:
        return r.format(fmt).load(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def file_row_counts(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    """Rows per written data file of a landed dataset, with the file's ingest date."""
    df = read_landed(spark, path, fmt, schema)
    return df.groupBy(F.input_file_name().alias("file"), PARTITION).agg(F.count(F.lit(1)).alias("file_rows"))
