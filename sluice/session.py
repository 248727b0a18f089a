"""Session helpers: the shared folder, and files that every executor can open."""

from __future__ import annotations

import io
import os
import zipfile

from pyspark.sql import DataFrame, SparkSession

from sluice.sinks.landing import fresh_folder

_SHIPPED_KEY = "spark.sluice.pyfiles.shipped"


def put_shared(spark: SparkSession, name: str, data: bytes) -> str:
    """Write ``data`` to a new file ``name`` in the shared folder and return its URI.

    It goes through Hadoop's file system API, so any store that Spark can
    reach will do.
    """
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(f"{fresh_folder(spark, 'files')}/{name}")
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path)
    try:
        out.write(bytearray(data))
    finally:
        out.close()
    return path.toString()


def ship_package(spark: SparkSession) -> None:
    """Make ``sluice`` importable in Python workers, once per session.

    Python tasks unpickle functions by module reference, so a zip of the
    package goes to every executor, installed there or not.
    """
    if spark.conf.get(_SHIPPED_KEY, "false") == "true":
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(put_shared(spark, "sluice.zip", packed.getvalue()))
    spark.conf.set(_SHIPPED_KEY, "true")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new table in the shared folder and read it back.

    Later steps then neither repeat the work before it nor depend on the
    executors that did it.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
