"""Landing records with a typed column for every source field.

One schema serves all runs: the aggregate ``schema_of_variant_agg`` gives each
field the type that holds all its values. Objects and lists stay nested; a field that holds
several kinds of value, or only nulls, stays VARIANT, so no value is bent to
another's type.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions import json as J
from sluice.operators.arguments import valid_runs
from sluice.operators.pages import backfilled_lead
from sluice.operators.stamping import STAMP_FIELDS, stamp
from sluice.plans.landing import final_documents, land_by_format, landed_activity_pages, read_by_format
from sluice.session import written
from sluice.sinks.landing import fresh_folder
from sluice.sources.archive import Archive

OWN_COLUMNS = ("run_id", *STAMP_FIELDS)


def storable(kind: T.DataType) -> T.DataType:
    """``kind`` as files can hold it: VARIANT for nulls, empty objects and names that differ only by case."""
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(storable(kind.elementType))
    if isinstance(kind, T.StructType):
        if kind.fields and len({f.name.lower() for f in kind.fields}) == len(kind.fields):
            return T.StructType([T.StructField(f.name, storable(f.dataType)) for f in kind.fields])
        return T.VariantType()
    return T.VariantType() if isinstance(kind, T.NullType) else kind


def type_text(kind: T.DataType) -> str:
    """``kind`` in SQL, with every field name quoted."""
    if isinstance(kind, T.ArrayType):
        return f"ARRAY<{type_text(kind.elementType)}>"
    if isinstance(kind, T.StructType):
        return "STRUCT<" + ", ".join(f"`{f.name.replace('`', '``')}`: {type_text(f.dataType)}" for f in kind.fields) + ">"
    return kind.simpleString()


def field_types(records: DataFrame, el: str = "el") -> dict[str, T.DataType]:
    """The type of every top-level field that any record has, by name."""
    found = records.where(J.is_object(el)).agg(F.schema_of_variant_agg(el)).first()[0]
    # A variant's schema is written like a SQL type but for the word OBJECT; quoted names stay.
    sql = re.sub(r"`(?:[^`]|``)*`|\bOBJECT<", lambda m: "STRUCT<" if m[0] == "OBJECT<" else m[0], found or "VOID")
    sql = sql.replace("STRUCT<>", "VOID")
    kind = T.DataType.fromDDL(sql)
    return {f.name: storable(f.dataType) for f in kind.fields} if isinstance(kind, T.StructType) else {}


def column_names(fields: list[str]) -> dict[str, str]:
    """A column name for each field, unique without regard to case: later ones get a number."""
    taken, names = {c.lower() for c in OWN_COLUMNS}, {}
    for field in sorted(fields):
        name, n = field, 1
        while name.lower() in taken:
            n += 1
            name = f"{field}__{n}"
        taken.add(name.lower())
        names[field] = name
    return names


@dataclass
class TypedDataset:
    """Typed rows and the column that holds each source field."""

    rows: DataFrame
    names: dict[str, str]

    def value(self, field: str) -> Column:
        """The field as VARIANT, whatever its column's type; NULL where no record has it."""
        if field not in self.names:
            return F.lit(None).cast("variant")
        name = self.names[field]
        column, kind = F.col(f"`{name}`"), self.rows.schema[name].dataType
        if isinstance(kind, T.VariantType):
            return column
        if isinstance(kind, (T.StructType, T.ArrayType)):
            return F.to_variant_object(column)
        return column.cast("variant")


def typed_columns(records: DataFrame, lead_id: Column | None = None) -> TypedDataset:
    """Replace ``el`` by a column for each of its fields but the stamps; ``lead_id`` stands in for that field if given."""
    kinds = {f: k for f, k in field_types(records).items() if f not in STAMP_FIELDS}
    if lead_id is not None:
        kinds["lead_id"] = T.StringType()
    names = column_names(list(kinds))
    values = [
        (lead_id if f == "lead_id" and lead_id is not None else F.try_variant_get("el", J.path(f), type_text(k))).alias(names[f])
        for f, k in kinds.items()
    ]
    return TypedDataset(records.select("run_id", "started_at", "effective_format", *values), names)


def land_typed(spark: SparkSession, data: TypedDataset, root: str, dataset: str) -> TypedDataset:
    """Append typed rows to the dataset of their run's output format, and read both formats back."""
    rows = stamp(data.rows, "started_at").drop("started_at")
    formats = sorted(r[0] for r in rows.select("effective_format").distinct().collect())
    land_by_format(rows, root, dataset, formats)
    return TypedDataset(read_by_format(spark, root, dataset, rows.drop("effective_format").schema), data.names)


def land_typed_run(spark: SparkSession, a: Archive, root: str) -> tuple[TypedDataset, TypedDataset]:
    """Land the activities and lead details of all valid runs with typed columns."""
    runs = valid_runs(a.runs).select("run_id", "started_at", "effective_format", "details")
    activities = written(landed_activity_pages(a).select(
        "run_id", F.col("lead_id").alias("requested_lead_id"), F.explode(J.elements("doc")).alias("el"),
    ).join(runs, "run_id"), "typed_activities")
    details = written(final_documents(a).select("run_id", F.col("doc").alias("el")).join(runs.where("details"), "run_id"), "typed_details")
    return (
        land_typed(spark, typed_columns(activities, backfilled_lead("el", "requested_lead_id")), root, "activities"),
        land_typed(spark, typed_columns(details), root, "leads"),
    )


def land_typed_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Land both datasets with every source field as its own column, and read some activity fields back."""
    activities, _ = land_typed_run(spark, Archive(spark, folder), fresh_folder(spark, "typed"))

    def text(field: str, path: str = "$") -> Column:
        return F.try_variant_get(activities.value(field), path, "string")

    duration = activities.value("duration")
    is_number = J.kind(duration).isin("integer", "fraction") | text("duration").rlike("^[0-9]+$")
    attendees = F.try_variant_get(activities.value("attendees"), "$", "array<variant>")
    return activities.rows.select(
        "run_id", text("id").alias("id"), text("_type").alias("_type"),
        F.when(is_number, text("duration").try_cast("double")).alias("duration"),
        text("envelope", "$.from[0].email").alias("sender"),
        F.transform(attendees, lambda p: F.try_variant_get(p, "$.user_id", "string")).alias("attendees"),
        text("custom.cf_Region").alias("region"),
        J.json_text(activities.value("Custom_Score")).alias("score_upper"),
        J.json_text(activities.value("custom_score")).alias("score_lower"),
        "ingest_date",
    )
