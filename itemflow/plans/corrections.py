"""Corrections of what an intake has already written: failed names repaired, files withdrawn."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow import schemas
from itemflow.functions import paths
from itemflow.operators.naming import parse_mapping_replies
from itemflow.operators.resolution import resolve_in_arrival_order
from itemflow.plans.common import Tables, fresh_state_dir
from itemflow.plans.intake import backfill, recorded_names
from itemflow.plans.pipeline import BatchResult, item_rows
from itemflow.session import cut_lineage
from itemflow.sources.store import IntakeStore

REPAIRED_CATALOG = "repaired_catalog"
CORRECTED_CATALOG = "corrected_catalog"
CORRECTED_ITEMS = "corrected_items"


def repaired_names(catalog: DataFrame, model_replies: DataFrame) -> DataFrame:
    """New names (``entry_id``, ``new_name``) of the entries whose name is their raw text, where any reply has one.

    Replies of all files count. The latest call wins, then the last pair in its reply; empty names don't count.
    """
    failed = catalog.where(F.col("processed_item_name") == F.col("raw_item_name")).select("entry_id", "raw_item_name")
    pairs = parse_mapping_replies(model_replies).select("call_id", F.posexplode("mappings").alias("pos", "m")).where(
        F.col("m.processed_item") != "")
    latest = pairs.groupBy(F.col("m.raw_item").alias("raw_item_name")).agg(
        F.max_by("m.processed_item", F.struct("call_id", "pos")).alias("new_name"))
    return failed.join(latest, "raw_item_name").select("entry_id", "new_name")


def _written_rows(result: BatchResult, store: IntakeStore, batch_time: datetime | None) -> DataFrame:
    """The first batch's item rows with the path and position of the line that each comes from."""
    placed = item_rows(result.resolved, store.offsets(0)["next_id"], batch_time, keep=("path", "item_pos"))
    return store.spark.read.parquet(store.path("invoice_items", 0)).join(placed.select("ID", "path", "item_pos"), "ID")


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repair_failed_names(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                        batch_time: datetime | None = None) -> DataFrame:
    """The backfill's rows after entries that were stored under their raw text got a name from a later reply.

    Which entry a row matched does not change, only what the entry is called. Writes the repaired catalog and
    the corrected rows beside the state they come from.
    """
    state_dir = fresh_state_dir(spark, state_dir, "repair")
    result, store = backfill(spark, tables_dir, state_dir, batch_time)
    catalog = store.catalog()
    names = cut_lineage(repaired_names(catalog, Tables(spark, tables_dir).model_replies))
    _write(catalog.join(names, "entry_id", "left").withColumn(
        "processed_item_name", F.coalesce("new_name", "processed_item_name")).select(*schemas.CATALOG.names),
        store.path(REPAIRED_CATALOG))
    # A row named by the model belongs to the entry that it added.
    added = result.additions.select("path", "item_pos", F.col("entry_id").alias("added_id"))
    lines = result.resolved.join(added, ["path", "item_pos"], "left").select(
        "path", "item_pos", F.coalesce("entry_id", "added_id").alias("entry_id"))
    renamed = cut_lineage(lines.join(names, "entry_id").select("path", "item_pos", "new_name"))
    rows = _written_rows(result, store, batch_time).join(renamed, ["path", "item_pos"], "left").withColumn(
        "PROCESSED_ITEM_DESCRIPTION", F.coalesce("new_name", "PROCESSED_ITEM_DESCRIPTION"))
    return _write(rows.select(*schemas.INVOICE_ITEMS.names), store.path(CORRECTED_ITEMS))


def withdraw_files(spark: SparkSession, tables_dir: str, folder: str = "inbox", state_dir: str | None = None,
                   batch_time: datetime | None = None) -> DataFrame:
    """The backfill's rows as if the files of ``folder`` had never arrived.

    Other files keep their rows and IDs, but what they had learned from the withdrawn ones is resolved again: a
    row may change its name, and turn from a catalog hit into a model-named item or back. Texts, items and
    vectors of the first run are used again. Writes the corrected rows and the catalog that the remaining files
    leave.
    """
    t = Tables(spark, tables_dir)
    state_dir = fresh_state_dir(spark, state_dir, "withdraw")
    result, store = backfill(spark, tables_dir, state_dir, batch_time)
    stays = paths.folder_name(F.col("path")) != folder
    resolved, additions = resolve_in_arrival_order(
        result.prepared.occurrences.where(stays), result.prepared.cached, store.catalog(before=0),
        recorded_names(t.model_replies), next_entry_id=store.offsets(0)["next_entry_id"])
    _write(store.catalog(before=0).unionByName(additions.select(*schemas.CATALOG.names)),
           store.path(CORRECTED_CATALOG))
    again = cut_lineage(resolved.select("path", "item_pos", F.col("processed_item").alias("PROCESSED_ITEM_DESCRIPTION"),
                                        F.col("method").alias("EXTRACTION_METHOD")))
    rows = _written_rows(result, store, batch_time).drop("PROCESSED_ITEM_DESCRIPTION", "EXTRACTION_METHOD").join(
        again, ["path", "item_pos"])
    return _write(rows.select(*schemas.INVOICE_ITEMS.names), store.path(CORRECTED_ITEMS))
