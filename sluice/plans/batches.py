"""Activity batches that are typed one by one, read as one table although their fields drift.

A run's batch is typed from its own records alone, as a job that knows only
these would do it: a field gets the type that holds all its values to the
letter, and VARIANT where no such type exists. Batches of different runs thus
differ in columns and types. ``VersionedDataset`` keeps them and reconciles their
schemas on reading.
"""

from __future__ import annotations

import hashlib
import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions import json as J
from sluice.operators.arguments import valid_runs
from sluice.operators.pages import backfilled_lead
from sluice.operators.stamping import STAMP_FIELDS, stamp
from sluice.plans.landing import landed_activity_pages
from sluice.plans.reports import activity_records
from sluice.session import written
from sluice.sinks.landing import MAX_ROWS_PER_FILE, PARTITION, fresh_folder
from sluice.sinks.versioned import Part, VersionedDataset, quoted
from sluice.sources.archive import Archive

OWN = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("ingest_ts_utc", T.TimestampType()), T.StructField(PARTITION, T.DateType())])
LANDINGS_AT_ONCE = 4
COLUMN_TYPES = ["string", "boolean", "bigint", "double", "variant"]


def column_name(field: str) -> str:
    """A column for a source field, the same in every batch and unique without regard to case.

    Names with capitals, those of own columns and those with two underscores get
    a suffix that tells which letters are capital.
    """
    if field == field.lower() and field not in OWN.names and "__" not in field:
        return field
    return f"{field}__{sum(1 << i for i, c in enumerate(field) if c != c.lower()):x}"


def field_name(column: str) -> str:
    """The source field that a column holds."""
    return column.rsplit("__", 1)[0]


def _value_type(v: Column) -> Column:
    """The narrowest type that gives a value back to the letter; NULL for a JSON null."""
    kind = J.kind(v)
    whole = F.try_variant_get(v, "$", "bigint").cast("string") == J.json_text(v)
    real = F.try_variant_get(v, "$", "double").cast("string") == J.json_text(v)
    return (F.when(kind == "null", None).when(kind.isin("string", "boolean"), kind)
            .when((kind == "integer") & whole, "bigint").when((kind == "fraction") & real, "double").otherwise("variant"))


def batch_types(records: DataFrame) -> DataFrame:
    """Per run its ``types``: (field, type) of every field that holds a value in any of its records, by name.

    ``records`` have ``run_id`` and ``el``, the record as VARIANT.
    """
    values = records.where(J.is_object("el")).select("run_id", F.explode(J.entries("el")).alias("field", "v"))
    kinds = values.where(~F.col("field").isin(*STAMP_FIELDS)).select("run_id", "field", _value_type(F.col("v")).alias("kind")).where("kind IS NOT NULL")
    # As numbers, types are aggregated by hashing; text would have every value of every record sorted.
    names = F.array(*map(F.lit, COLUMN_TYPES))
    numbered = kinds.select("run_id", "field", F.array_position(names, F.col("kind")).alias("n"))
    fields = numbered.groupBy("run_id", "field").agg(F.min("n").alias("low"), F.max("n").alias("high"))
    kind = F.when(F.col("low") == F.col("high"), F.element_at(names, F.col("low").cast("int"))).otherwise("variant")
    return fields.groupBy("run_id").agg(F.array_sort(F.collect_list(F.struct("field", kind.alias("kind")))).alias("types"))


def land_batches(dataset: VersionedDataset, records: DataFrame, lead_id: Column | None = None) -> None:
    """Append every run's records, typed from that run alone, in one step.

    ``records`` have ``run_id``, ``started_at`` and ``el``. Runs whose batches turn out alike are
    written together, each from a folder with their records alone. ``lead_id`` stands in for the field of that name if given.
    """
    records = written(records, "batches")
    shape = F.coalesce(F.to_json("types"), F.lit("[]")).alias("shape")
    runs = written(records.select("run_id").distinct().join(batch_types(records), "run_id", "left").select("run_id", shape), "batch_types")
    alike = records.join(runs.select("run_id", F.md5("shape").alias("alike")), "run_id")
    folder = fresh_folder(records.sparkSession, "batches_alike")
    alike.write.partitionBy("alike").parquet(folder)

    def write(shape: str) -> list[Part]:
        kinds = {t["field"]: t["kind"] for t in json.loads(shape)}
        columns = [F.try_variant_get("el", J.path(f), k).alias(column_name(f)) for f, k in kinds.items() if f != "lead_id" or lead_id is None]
        if lead_id is not None:
            columns.append(lead_id.alias("lead_id"))
        own = records.sparkSession.read.schema(records.schema).parquet(f"{folder}/alike={hashlib.md5(shape.encode()).hexdigest()}")
        return dataset.write(stamp(own.select("run_id", "started_at", *columns), "started_at").drop("started_at"))

    with ThreadPoolExecutor(LANDINGS_AT_ONCE) as pool:
        shapes = [r["shape"] for r in runs.select("shape").distinct().collect()]
        dataset.commit([part for parts in pool.map(write, shapes) for part in parts])


def value(table: DataFrame, field: str) -> Column:
    """A source field of a table of batches as VARIANT, whatever its column's type; NULL where no batch has it."""
    name = column_name(field)
    if name not in table.columns:
        return F.lit(None).cast("variant")
    column = F.col(quoted(name))
    return column if isinstance(table.schema[name].dataType, T.VariantType) else column.cast("variant")


def read_with_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Land every run's activities as a batch typed on its own, and read all batches as one table.

    ``duration`` comes as a number, as text or not at all; it is read as its JSON text.
    """
    records = activity_records(Archive(spark, folder).activity, "run_id", F.col("received_at").alias("started_at"), "el")
    dataset = VersionedDataset(spark, fresh_folder(spark, "drifting_batches"), OWN)
    land_batches(dataset, records)
    table = dataset.read()
    return table.select(
        "run_id", F.try_variant_get(value(table, "id"), "$", "string").alias("id"), J.json_text(value(table, "duration")).alias("duration"),
        F.try_variant_get(value(table, "custom.cf_Region"), "$", "string").alias("custom_region"))


def describe_dates(table: DataFrame) -> DataFrame:
    """Per ingest date: records, source fields that hold anything, records with a duration, and data files."""
    columns = [c for c in table.columns if c not in OWN.names]

    def filled(column: str) -> Column:
        v = F.col(quoted(column))
        if isinstance(table.schema[column].dataType, T.VariantType):
            return F.coalesce(~F.schema_of_variant(v).isin("VOID", "OBJECT<>"), F.lit(False))
        return v.isNotNull()

    duration = value(table, "duration")
    rows = table.select(PARTITION, F.input_file_name().alias("file"), (duration.isNotNull() & ~F.is_variant_null(duration)).alias("has_duration"),
                        *(filled(c).alias(f"c{i}") for i, c in enumerate(columns)))
    per_file = rows.groupBy(PARTITION, "file").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("has_duration").alias("d"), *(F.max(f"c{i}").alias(f"c{i}") for i in range(len(columns))))
    fields = F.array(*(F.when(F.max(f"c{i}"), F.lit(field_name(c))) for i, c in enumerate(columns)))
    return per_file.groupBy(PARTITION).agg(
        F.sum("n").alias("n_rows"), F.array_sort(F.array_compact(fields)).alias("fields"), F.sum("d").alias("n_duration"), F.count(F.lit(1)).cast("int").alias("n_files"))


def landed_batches(spark: SparkSession, a: Archive) -> VersionedDataset:
    """A new dataset with the activities of all valid runs, each run's batch typed on its own."""
    runs = valid_runs(a.runs).select("run_id", "started_at")
    records = landed_activity_pages(a).select("run_id", F.col("lead_id").alias("requested_lead_id"), F.explode(J.elements("doc")).alias("el")).join(runs, "run_id")
    dataset = VersionedDataset(spark, fresh_folder(spark, "activity_batches"), OWN)
    land_batches(dataset, records, backfilled_lead("el", "requested_lead_id"))
    return dataset


def compact_landed_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Land every run's batch, merge the small files of each ingest date, and describe what the new files hold."""
    dataset = landed_batches(spark, Archive(spark, folder))
    dataset.compact(MAX_ROWS_PER_FILE["activities"])
    return describe_dates(dataset.read())
