"""Files that an earlier run could not use, and invoices that arrive again."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow import schemas
from itemflow.functions import paths
from itemflow.operators.gating import NO_EMBEDDINGS
from itemflow.plans.common import Tables, fresh_state_dir
from itemflow.plans.intake import backfill, run_intake_batch
from itemflow.plans.pipeline import item_rows
from itemflow.session import cut_lineage
from itemflow.sources.store import IntakeStore


def retry_without_vectors(spark: SparkSession, tables_dir: str, state_dir: str,
                          retry_time: datetime | None = None) -> DataFrame:
    """Take the files that all earlier batches of ``state_dir`` skipped for lack of item vectors as a new batch.

    Returns the rows it wrote. Files that still lack a vector keep their status and are tried again next time;
    files that succeeded are never read. A retry that was cut short is repeated under the same batch number.
    """
    store = IntakeStore(spark, state_dir)
    failed = cut_lineage(store.file_status().where(F.col("status") == NO_EMBEDDINGS).select(F.col("file_path").alias("path")))
    files = Tables(spark, tables_dir).landing_files.join(failed, "path", "left_semi")
    batch_id = max(store.completed_batches(), default=-1) + 1
    result, store = run_intake_batch(spark, tables_dir, files, batch_id, state_dir, retry_time, skip_empty=True)
    if result.written is None:
        return spark.createDataFrame([], schemas.INVOICE_ITEMS)
    return spark.read.parquet(store.path("invoice_items", batch_id))


def retry_failed_files(spark: SparkSession, tables_dir: str, cutoff: datetime = datetime(2026, 12, 15),
                       retry_time: datetime | None = None, state_dir: str | None = None) -> DataFrame:
    """Backfill with the vectors known at ``cutoff`` (UTC), then retry the files that had to wait for later ones.

    Returns the rows of the retry only.
    """
    state_dir = fresh_state_dir(spark, state_dir, "retry")
    t = Tables(spark, tables_dir)
    known = t.item_vectors.where(F.col("embedded_at") <= F.to_timestamp(F.lit(f"{cutoff.isoformat()}+00:00")))
    run_intake_batch(spark, tables_dir, t.landing_files, 0, state_dir, item_vectors=known)
    return retry_without_vectors(spark, tables_dir, state_dir, retry_time)


def replace_versions(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """The item table after each invoice of ``fresh`` took the place of the same invoice in ``stored``.

    Invoices are the same if the stems of their file names are. ``fresh`` has the item table's columns and
    ``path`` and ``modificationTime``; of several files of one invoice the newest counts, ties going to the
    greatest path. Rows of other invoices stay as they are, and merging the same rows again changes nothing.
    """
    stem = paths.stem(F.col("FILE_NAME"))
    fresh = fresh.withColumn("stem", stem)
    newest = cut_lineage(fresh.groupBy("stem").agg(F.max(F.struct("modificationTime", "path")).alias("newest")))
    kept = fresh.join(newest.select("newest.path"), "path", "left_semi").select(stored.columns)
    others = stored.withColumn("stem", stem).join(newest, "stem", "left_anti").select(stored.columns)
    return others.unionByName(kept)


def replace_resent_invoices(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                            batch_time: datetime | None = None) -> DataFrame:
    """The whole item table after a backfill in which invoices sent again replace what was stored of them.

    The result is written as a table of its own; the stored item table stays as it was.
    """
    result, store = backfill(spark, tables_dir, state_dir, batch_time)
    files = Tables(spark, tables_dir).landing_files
    # The stored rows name no path, which tells files of one name in two folders apart.
    numbered = item_rows(result.resolved, store.offsets(0)["next_id"], batch_time, keep=("path",)).select("ID", "path")
    fresh = (spark.read.parquet(store.path("invoice_items", 0)).join(numbered, "ID")
             .join(files.select("path", "modificationTime"), "path"))
    merged = replace_versions(Tables(spark, tables_dir).invoice_items, fresh)
    path = store.path("merged_items")
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
