"""A current table of records that is kept up to date from a feed of changes.

The table is stored as changes, not as records. A change sets a whole record, which
may be to nothing, or one field of it. What counts is the greatest change of
each by ``at``, then ``archived``, ``number`` and ``pos``; a field counts if it is greater than its record.
Merging changes is therefore the same in any order and any number of times:
one that comes late finds its place, and one that comes again changes nothing.

Every step appends a folder of changes, and then one row to the ledger that names
the folder and the place in the feed that it reaches. Both count from that moment,
so a job that stops goes on from the last finished step. Once the changes since the last fold
outweigh it, all are folded into a new folder with little more than one change for each
record and field, so a change is rewritten only a few times however large the table grows.

One job at a time may write to a table. Folders that a fold replaced stay for the store's clean-up.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from sluice.functions import json as J
from sluice.sinks.landing import read_landed

#: ``part`` is empty for the whole record, else ``=`` and the field's name. ``value`` is JSON text, null for a deletion.
#: Changes that differ in ``number`` alone are the same one, published again.
CHANGES = "id string, part string, at timestamp, archived int, pos int, digest bigint, number bigint, value string"
LEDGER = "step int, folder string, reaches bigint, n_rows bigint, folded boolean"

_ORDER = ("at", "archived", "number", "pos")


def _once(changes: DataFrame) -> DataFrame:
    """Each change once, under the smallest number that it was published with."""
    same = ["id", "part", "at", "archived", "pos", "digest"]
    return changes.groupBy(*same).agg(F.min(F.struct("number", "value")).alias("first")).select(*same, "first.*")


def _with_fields(record: Column, fields: Column) -> Column:
    """The JSON text of ``record`` with each of ``fields`` (name, value) set."""
    names = F.transform(fields, lambda f: f["name"])
    others = F.map_filter(J.entries(J.parse(record)), lambda name, _: ~F.array_contains(names, name))
    return F.to_json(F.map_concat(others, F.map_from_entries(F.transform(fields, lambda f: F.struct(f["name"], J.parse(f["value"]))))))


def current_records(changes: DataFrame) -> DataFrame:
    """``id`` and ``record``, the JSON text, of all records that are left after ``changes``."""
    order = F.struct(*_ORDER).alias("order")
    latest = _once(changes).groupBy("id", "part").agg(F.max(F.struct(order, "value")).alias("last"))
    whole = F.max(F.when(F.col("part") == "", F.col("last"))).alias("whole")
    field = F.struct(F.col("last.order").alias("order"), F.substring("part", 2, 1 << 30).alias("name"), F.col("last.value").alias("value"))
    records = latest.groupBy("id").agg(whole, F.collect_list(F.when(F.col("part") != "", field)).alias("fields")).where("whole.value IS NOT NULL")
    newer = records.select("id", F.col("whole.value").alias("record"), F.expr("filter(fields, f -> f.order > whole.order)").alias("fields"))
    return newer.select("id", F.when(F.size("fields") == 0, F.col("record")).otherwise(_with_fields(F.col("record"), F.col("fields"))).alias("record"))


class ReplicatedTable:
    """The table below ``root``, which need not exist yet."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _steps(self) -> list[Row]:
        """The last fold and the steps after it."""
        ledger = read_landed(self.spark, f"{self.root}/ledger", "parquet", LEDGER)
        last = ledger.where("folded").agg(F.coalesce(F.max("step"), F.lit(0))).first()[0]
        return ledger.where(F.col("step") >= last).orderBy("step").collect()

    def reaches(self) -> int | None:
        """The place in the feed up to which changes were applied; None for a new table."""
        return max((s.reaches for s in self._steps()), default=None)

    def _add(self, changes: DataFrame, reaches: int, folded: bool) -> None:
        step = max((s.step for s in self._steps()), default=0) + 1
        folder, counted = f"changes/{uuid.uuid4().hex}", Observation()
        changes.observe(counted, F.count(F.lit(1)).alias("rows")).write.parquet(f"{self.root}/{folder}")
        row = self.spark.createDataFrame([(step, folder, reaches, counted.get["rows"], folded)], LEDGER)
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/ledger")

    def apply(self, changes: DataFrame, reaches: int) -> None:
        """Merge ``changes``, which hold all of the feed from ``reaches()`` up to the new ``reaches``."""
        self._add(changes, reaches, folded=False)
        steps = self._steps()
        if sum(s.n_rows for s in steps if not s.folded) > sum(s.n_rows for s in steps if s.folded):
            self.fold()

    def changes(self) -> DataFrame:
        """All changes that can still count."""
        folders = [f"{self.root}/{s.folder}" for s in self._steps()]
        return self.spark.read.schema(CHANGES).parquet(*folders) if folders else self.spark.createDataFrame([], CHANGES)

    def fold(self) -> None:
        """Rewrite the table without changes that later ones have replaced."""
        # Changes of the same moment all stay: one of them may be published again, which must not change their order.
        changes = _once(self.changes())
        last = changes.groupBy("id", "part").agg(F.max("at").alias("at"))
        columns = [name.split()[0] for name in CHANGES.split(", ")]
        self._add(changes.join(last, ["id", "part", "at"], "left_semi").select(*columns), self.reaches(), folded=True)

    def read(self) -> DataFrame:
        """``id`` and ``record`` of all current records."""
        return current_records(self.changes())
