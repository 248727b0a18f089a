"""Queries over lead detail documents.

A detail document is the whole body of a status-200 detail response. The
current document of a lead is the one received last (``received_at``, then
``response_id``), chosen with ``max_by`` in a hash aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import json as J
from sluice.operators.arguments import details_requested
from sluice.operators.leads import selected_leads
from sluice.operators.ranking import rank_within
from sluice.operators.requests import final_attempts
from sluice.sources.archive import Archive, with_doc


def detail_docs(detail_log: DataFrame) -> DataFrame:
    """Status-200 detail responses with the parsed body as ``doc``."""
    return with_doc(detail_log).where("ok")


def current_details(detail_log: DataFrame) -> DataFrame:
    """One row per lead: its latest status-200 detail response."""
    docs = detail_docs(detail_log).select("lead_id", "run_id", "response_id", "received_at", "doc")
    return final_attempts(docs, ["lead_id"], order=("received_at", "response_id"))


def lead_detail_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One outcome per run and lead detail request, checking the document is the lead asked for."""
    log = with_doc(Archive(spark, folder).detail.select("response_id", "run_id", "lead_id", "attempt", "status", "body"))
    facts = log.select(
        "response_id", "run_id", "lead_id", "attempt", "status", "ok",
        F.when(F.col("ok"), J.text("doc", "id")).alias("body_id"),
    )
    out = final_attempts(facts, ["run_id", "lead_id"])
    return out.select(
        "run_id", "lead_id", F.col("attempt").alias("attempts"), "status", "ok", "body_id",
        F.when(F.col("body_id").isNotNull(), F.col("body_id") == F.col("lead_id")).alias("same_id"),
    )


def details_of_leads(spark: SparkSession, folder: str) -> DataFrame:
    """For runs that ask for details, each selected lead's current document, or that it has none."""
    a = Archive(spark, folder)
    runs = a.runs.where(details_requested())
    leads = selected_leads(a.search, a.runs).join(runs.select("run_id"), "run_id", "left_semi")
    docs = current_details(a.detail).select(
        "lead_id", F.lit(True).alias("found"),
        J.text("doc", "display_name").alias("display_name"), J.text("doc", "status_label").alias("status_label"),
    )
    return leads.join(docs, "lead_id", "left").select(
        "run_id", "lead_id", F.coalesce("found", F.lit(False)).alias("found"), "display_name", "status_label",
    )


def missing_lead_details(spark: SparkSession, folder: str) -> DataFrame:
    """Leads with activities but no successful detail document, with requests made and last status."""
    a = Archive(spark, folder)
    leads = a.activity.where("status = 200").select("lead_id").distinct()
    has_doc = a.detail.where("status = 200").select("lead_id")
    missing = leads.join(has_doc, "lead_id", "left_anti")
    asked = a.detail.groupBy("lead_id").agg(
        F.countDistinct("run_id").alias("requests"),
        F.max_by("status", F.struct("received_at", "response_id")).alias("last_status"),
    )
    return missing.join(asked, "lead_id", "left").select(
        "lead_id", F.coalesce("requests", F.lit(0)).cast("long").alias("requests"), "last_status",
    )


def lead_contact_points(spark: SparkSession, folder: str) -> DataFrame:
    """Current detail documents flattened to one row per contact email or phone."""
    docs = current_details(Archive(spark, folder).detail)
    contacts = docs.select("lead_id", F.posexplode(J.elements("doc", "contacts")).alias("pos_contact", "c"))
    emails = contacts.select(
        "lead_id", "pos_contact", F.lit("email").alias("kind"),
        J.text("c", "id").alias("contact_id"), J.text("c", "name").alias("contact_name"),
        F.posexplode(J.elements("c", "emails")).alias("pos_point", "p"),
    ).withColumn("value", J.text("p", "email"))
    phones = contacts.select(
        "lead_id", "pos_contact", F.lit("phone").alias("kind"),
        J.text("c", "id").alias("contact_id"), J.text("c", "name").alias("contact_name"),
        F.posexplode(J.elements("c", "phones")).alias("pos_point", "p"),
    ).withColumn("value", J.text("p", "phone"))
    cols = ["lead_id", "pos_contact", "kind", "pos_point", "contact_id", "contact_name", "value"]
    return emails.select(*cols).unionByName(phones.select(*cols))


def lead_detail_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of each lead's status label across successive detail fetches, with validity intervals.

    A version starts where the label differs from that of the fetch before.
    Neighbours are found by their positions, so a lead with very many fetches
    is never sorted in one task.
    """
    docs = detail_docs(Archive(spark, folder).detail).select(
        "lead_id", "received_at", "response_id", J.text("doc", "status_label").alias("status_label"),
    )
    ranked = rank_within(docs, ["lead_id"], [F.col("received_at"), F.col("response_id")], total="n")
    before = ranked.select("lead_id", (F.col("pos") + 1).alias("pos"), F.struct("status_label").alias("before"))
    starts = ranked.join(before, ["lead_id", "pos"], "left").where(
        F.col("before").isNull() | ~F.col("before.status_label").eqNullSafe(F.col("status_label"))
    ).select("lead_id", F.col("received_at").alias("valid_from"), "status_label", "pos", "n")
    versions = rank_within(starts, ["lead_id"], [F.col("pos")], out="version")
    after = versions.select(
        "lead_id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"), F.col("pos").alias("end"),
    )
    return versions.join(after, ["lead_id", "version"], "left").select(
        "lead_id", "valid_from", "status_label", "valid_to", F.col("end").isNull().alias("is_current"),
        (F.coalesce("end", "n") - F.col("pos")).alias("n_obs"),
    )
