"""Erasing leads that the CRM no longer has from what was landed of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.plans.landing import ACTIVITY_SCHEMA, LEAD_SCHEMA, run_activities, run_leads
from sluice.session import written
from sluice.sinks.landing import PARTITION, fresh_folder
from sluice.sinks.versioned import VersionedDataset
from sluice.sources.archive import Archive


def deleted_leads(a: Archive) -> DataFrame:
    """``lead_id`` and ``deleted_at`` of leads whose latest response says that they don't exist."""
    seen = [log.select("lead_id", F.struct("received_at", (F.col("status") == 404).alias("gone")).alias("last")) for log in (a.activity, a.detail)]
    last = seen[0].union(seen[1]).groupBy("lead_id").agg(F.max("last").alias("last"))
    return last.where("last.gone").select("lead_id", F.col("last.received_at").alias("deleted_at"))


def purge(dataset: VersionedDataset, leads: DataFrame) -> DataFrame:
    """Remove the rows of ``leads`` (``lead_id``), and return how many each lead lost on each date.

    Only dates with such rows are written anew; the files of all others stay.
    Rows without a lead id stay too.
    """
    parts = dataset.parts()
    leads = leads.select("lead_id").distinct()
    lost = dataset.read(parts).select("lead_id", PARTITION).join(leads, "lead_id").groupBy("lead_id", PARTITION).agg(F.count(F.lit(1)).alias("n_removed"))
    lost = written(lost, "removed")
    dates = {str(r[0]) for r in lost.select(PARTITION).distinct().collect()}
    old = [p for p in parts if p.date in dates]
    if old:
        kept = dataset.read(old).join(leads, "lead_id", "left_anti")
        dataset.commit(dataset.write(kept), old)
    return lost


def purge_deleted_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Land activities and lead details, then erase leads that no longer exist: what each of them lost."""
    a = Archive(spark, folder)
    leads = written(deleted_leads(a), "deleted_leads")
    lost = []
    for name, rows, schema in (("activities", run_activities(a), ACTIVITY_SCHEMA), ("details", run_leads(a), LEAD_SCHEMA)):
        dataset = VersionedDataset(spark, fresh_folder(spark, f"purged_{name}"), schema)
        dataset.append(rows.select(*schema.names))
        lost.append(purge(dataset, leads).withColumn("dataset", F.lit(name)))
    of = lambda name: F.coalesce(F.sum(F.when(F.col("dataset") == name, F.col("n_removed"))), F.lit(0)).alias(f"{name}_removed")
    per_lead = lost[0].union(lost[1]).groupBy("lead_id").agg(of("activities"), of("details"), F.countDistinct(PARTITION).cast("int").alias("dates_changed"))
    return leads.join(per_lead, "lead_id", "left").na.fill(0, ["activities_removed", "details_removed", "dates_changed"])
