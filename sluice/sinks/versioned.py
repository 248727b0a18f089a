"""Landed datasets whose files may differ in columns and types, with a manifest of those that count.

Every append writes a folder of its own, ``data/batch=.../ingest_date=...``. A
manifest names the folders that make up the dataset, each with the schema of
its files, and readers see nothing else. A change of any size, such as rewriting all files of some
dates, therefore takes effect in one step, when the next manifest appears. A job
that stops before that leaves the dataset as it was.

Files that a change replaced stay where they are until the store's own clean-up
removes them; ``replaced`` lists them.

A manifest has one line for each batch and date, so compacting a dataset keeps it short.
Writers are told apart by renaming a finished manifest to the next number, which on HDFS only one of them can do.
"""

from __future__ import annotations

import functools
import json
import uuid
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.sinks.landing import PARTITION


class ConflictError(RuntimeError):
    """Another writer has replaced folders that a change was based on."""


@dataclass(frozen=True)
class Part:
    """The files of one batch for one date, and their schema as JSON.

    ``rows_per_file`` is set once the date has been compacted.
    """

    folder: str
    schema: str
    rows_per_file: int = 0

    @property
    def date(self) -> str:
        return self.folder.rsplit("=", 1)[-1]

    @property
    def fields(self) -> dict[str, T.DataType]:
        return {f.name: f.dataType for f in T.StructType.fromJson(json.loads(self.schema)).fields}


def reconciled(schemas: list[dict[str, T.DataType]]) -> dict[str, T.DataType]:
    """One type for each column of any schema; VARIANT, which keeps each value's own type, where they differ."""
    out: dict[str, T.DataType] = {}
    for schema in schemas:
        for name, kind in schema.items():
            out[name] = kind if out.get(name, kind) == kind else T.VariantType()
    return out


def _readable_together(parts: list[Part]) -> list[tuple[dict[str, T.DataType], list[Part]]]:
    """Few groups of parts without a column of two types, so that one scan can read each group."""
    by_schema: dict[str, list[Part]] = {}
    for part in parts:
        by_schema.setdefault(part.schema, []).append(part)
    groups: list[tuple[dict[str, T.DataType], list[Part]]] = []
    for same in by_schema.values():
        own = same[0].fields
        for fields, members in groups:
            if all(fields.get(name, kind) == kind for name, kind in own.items()):
                fields.update(own)
                members += same
                break
        else:
            groups.append((dict(own), list(same)))
    return groups


def quoted(name: str) -> str:
    """A column name as it is written in an expression."""
    return f"`{name.replace('`', '``')}`"


def _as(name: str, own: dict[str, T.DataType], wanted: T.DataType) -> Column:
    if name not in own:
        return F.lit(None).cast(wanted).alias(name)
    column = F.col(quoted(name))
    return column if own[name] == wanted else column.cast(wanted).alias(name)


class VersionedDataset:
    """A dataset below ``root``; ``columns`` are those that every batch has, ``ingest_date`` among them."""

    def __init__(self, spark: SparkSession, root: str, columns: T.StructType):
        self.spark, self.root, self.columns = spark, root, columns
        jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
        self._path = lambda name: jvm.org.apache.hadoop.fs.Path(f"{root}/{name}")
        self._files = self._path("manifests").getFileSystem(conf)
        self._text = lambda stream: jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")

    def _names(self, folder: str) -> list[str]:
        path = self._path(folder)
        return sorted(f.getPath().getName() for f in self._files.listStatus(path)) if self._files.exists(path) else []

    def version(self) -> int:
        """The number of changes so far."""
        return max((int(n) for n in self._names("manifests") if n.isdigit()), default=0)

    def parts(self, version: int | None = None) -> list[Part]:
        """What makes up the dataset, now or at an earlier version."""
        version = self.version() if version is None else version
        if version == 0:
            return []
        stream = self._files.open(self._path(f"manifests/{version:012}"))
        try:
            return [Part(**json.loads(line)) for line in self._text(stream).splitlines()]
        finally:
            stream.close()

    def replaced(self) -> list[str]:
        """Folders with files that no longer count or, after a stop, never did."""
        live = {p.folder for p in self.parts()}
        return [f for b in self._names("data") for d in self._names(f"data/{b}") if d.startswith(PARTITION) for f in [f"data/{b}/{d}"] if f not in live]

    def write(self, rows: DataFrame, rows_per_file: int = 0) -> list[Part]:
        """Write rows to a folder of their own, which does not count before ``commit``."""
        batch = f"data/batch={uuid.uuid4().hex}"
        rows.write.partitionBy(PARTITION).parquet(f"{self.root}/{batch}")
        schema = rows.drop(PARTITION).schema.json()
        return [Part(f"{batch}/{name}", schema, rows_per_file) for name in self._names(batch) if name.startswith(PARTITION)]

    def commit(self, add: list[Part], drop: list[Part] = ()) -> None:
        """Let new parts count and others no longer, in one step."""
        while True:
            version = self.version()
            now = self.parts(version)
            if not set(drop) <= set(now):
                raise ConflictError(f"{self.root} was changed by another writer")
            draft, final = self._path(f"manifests/draft-{uuid.uuid4().hex}"), self._path(f"manifests/{version + 1:012}")
            out = self._files.create(draft)
            try:
                out.write(bytearray("\n".join(json.dumps(vars(p)) for p in [*(p for p in now if p not in set(drop)), *add]), "utf-8"))
            finally:
                out.close()
            if not self._files.exists(final) and self._files.rename(draft, final):
                return
            self._files.delete(draft, False)

    def append(self, rows: DataFrame) -> None:
        self.commit(self.write(rows))

    def fields(self, parts: list[Part]) -> dict[str, T.DataType]:
        """Name and type of each column that these parts have together, but for the date."""
        own = {f.name: f.dataType for f in self.columns.fields if f.name != PARTITION}
        return {**own, **reconciled([p.fields for p in {p.schema: p for p in parts}.values()])}

    def read(self, parts: list[Part] | None = None, fields: dict[str, T.DataType] | None = None) -> DataFrame:
        """All parts, or some, as one table. Columns that a batch lacks are null; one of several types is VARIANT."""
        parts = self.parts() if parts is None else parts
        fields = self.fields(parts) if fields is None else fields
        schema = lambda own: T.StructType([*(T.StructField(name, kind) for name, kind in own.items()), self.columns[PARTITION]])
        tables = []
        for own, members in _readable_together(parts):
            rows = self.spark.read.schema(schema(own)).option("basePath", f"{self.root}/data").parquet(*(f"{self.root}/{p.folder}" for p in members))
            tables.append(rows.select(*(_as(name, own, kind) for name, kind in fields.items()), PARTITION))
        return functools.reduce(DataFrame.union, tables) if tables else self.spark.createDataFrame([], schema(fields))

    def compact(self, rows_per_file: int) -> None:
        """Rewrite the files of each date into at most one for every started ``rows_per_file`` rows, all of one schema.

        Dates that were compacted before and got no rows since are left alone, unless a
        column has a new type. Rows that others append meanwhile stay.
        """
        parts = self.parts()
        fields = self.fields(parts)
        dates = Counter(p.date for p in parts)
        done = [p for p in parts if dates[p.date] == 1 and p.rows_per_file == rows_per_file and all(fields[n] == k for n, k in p.fields.items())]
        old = [p for p in parts if p not in set(done)]
        if not old:
            return
        # Places in a scan of fixed files are the same if a task is run again.
        rows = self.read(old, fields).withColumn("_place", F.monotonically_increasing_id())
        files = rows.groupBy(PARTITION).agg(F.ceil(F.count(F.lit(1)) / rows_per_file).alias("_files"))
        # One task writes all rows of a date with the same number, so a date has no more files than numbers.
        dealt = rows.join(files, PARTITION).withColumn("_file", F.pmod(F.xxhash64("_place"), "_files"))
        self.commit(self.write(dealt.repartition(PARTITION, "_file").drop("_place", "_files", "_file"), rows_per_file), old)
