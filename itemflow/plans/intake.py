"""Batch intake jobs: backfill, one micro-batch, and the table writes they make."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow import config, schemas
from itemflow.operators.naming import MAPPINGS, final_calls, name_table
from itemflow.plans.common import Tables, fresh_state_dir, newest_file_time
from itemflow.plans.pipeline import BatchResult, run_batch
from itemflow.sources.store import IntakeStore


def recorded_names(model_replies: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Name lookup from recorded naming calls: each file's last successful reply.

    With ``files``, only calls made for them are looked at.
    """
    if files is not None:
        model_replies = model_replies.join(files.select(F.col("path").alias("file_path")), "file_path", "left_semi")
    return name_table(final_calls(model_replies, MAPPINGS))


def run_intake_batch(spark: SparkSession, tables_dir: str, files: DataFrame, batch_id: int, state_dir: str,
                     batch_time: datetime | None = None, threshold: float = config.DEFAULT_THRESHOLD,
                     namer=None, skip_empty: bool = False, item_vectors: DataFrame | None = None,
                     seeded: bool = True) -> tuple[BatchResult, IntakeStore]:
    """Run one batch against the seed tables plus earlier batches of ``state_dir`` and store it.

    ``item_vectors`` replaces the stored vector cache. Without ``seeded``, the catalog and the item table
    hold what earlier batches wrote and nothing else.
    The result's ``written`` has the number of rows written to each table. With ``skip_empty``, a batch
    without item rows writes nothing, and ``written`` stays None.
    """
    t = Tables(spark, tables_dir)
    store = (IntakeStore(spark, state_dir, seed_catalog=t.catalog_entries, seed_items=t.invoice_items) if seeded
             else IntakeStore(spark, state_dir))
    if batch_time is None:
        batch_time = newest_file_time(files)
    offsets = store.offsets(batch_id)
    result = run_batch(files, store.catalog(before=batch_id), None,
                       namer if namer is not None else recorded_names(t.model_replies, files),
                       item_vectors=t.item_vectors if item_vectors is None else item_vectors, batch_time=batch_time, threshold=threshold, offsets=offsets)
    if not (skip_empty and result.resolved.isEmpty()):
        result.written = store.write_batch(batch_id, result.rows, result.additions, result.metrics, offsets)
    return result, store


def backfill(spark: SparkSession, tables_dir: str, state_dir: str | None = None, batch_time: datetime | None = None,
             threshold: float = config.DEFAULT_THRESHOLD) -> tuple[BatchResult, IntakeStore]:
    state_dir = fresh_state_dir(spark, state_dir, "backfill")
    files = Tables(spark, tables_dir).landing_files
    return run_intake_batch(spark, tables_dir, files, 0, state_dir, batch_time, threshold)


def backfill_invoices(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                      batch_time: datetime | None = None) -> DataFrame:
    """Every visible landing file, in arrival order, as item rows; stores rows, catalog and metrics."""
    _, store = backfill(spark, tables_dir, state_dir, batch_time)
    return spark.read.parquet(store.path("invoice_items", 0))


def process_invoice_batch(spark: SparkSession, tables_dir: str, batch_start: datetime | None = None,
                          batch_end: datetime | None = None, batch_time: datetime | None = None,
                          state_dir: str | None = None, batch_id: int | None = None) -> DataFrame:
    """One micro-batch: files with batch_start <= modificationTime < batch_end.

    Without bounds the batch is the whole folder. Returns the batch's item rows. A batch without files,
    or with none that can be used, changes no table. Batches are numbered on from those in ``state_dir``; give a number to replace one.
    """
    state_dir = fresh_state_dir(spark, state_dir, "batch")
    files = Tables(spark, tables_dir).landing_files
    if batch_start is not None:
        files = files.where(F.col("modificationTime") >= F.lit(batch_start))
    if batch_end is not None:
        files = files.where(F.col("modificationTime") < F.lit(batch_end))
    if files.isEmpty():
        return spark.createDataFrame([], schemas.INVOICE_ITEMS)
    if batch_id is None:
        batch_id = max(IntakeStore(spark, state_dir, None, None).completed_batches(), default=-1) + 1
    result, store = run_intake_batch(spark, tables_dir, files, batch_id, state_dir, batch_time, skip_empty=True)
    if result.written is None:
        return spark.createDataFrame([], schemas.INVOICE_ITEMS)
    return spark.read.parquet(store.path("invoice_items", batch_id))


def first_run_invoices(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                       batch_time: datetime | None = None) -> DataFrame:
    """The whole landing folder as the first batch of a fresh installation, whose tables do not exist yet.

    Creates the item table and a catalog in ``state_dir`` that holds what these files taught it.
    """
    state_dir = fresh_state_dir(spark, state_dir, "first-run")
    files = Tables(spark, tables_dir).landing_files
    _, store = run_intake_batch(spark, tables_dir, files, 0, state_dir, batch_time, seeded=False)
    return store.items()


def write_invoice_items(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The item table after appending the backfill's rows (created when absent)."""
    _, store = backfill(spark, tables_dir, state_dir)
    return store.items()


def append_catalog(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The catalog after storing every miss of the backfill, in order, without deduplication."""
    _, store = backfill(spark, tables_dir, state_dir)
    return store.catalog()


def ingest_metrics(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per-file status and counts of the backfill, plus the catalog size after it."""
    _, store = backfill(spark, tables_dir, state_dir)
    return store.metrics()
