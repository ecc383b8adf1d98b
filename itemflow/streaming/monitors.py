"""Stream monitors over growing tables, exactly once across restarts.

A streaming aggregation keeps running values in its checkpointed state; each micro-batch's
updated rows are written to ``updates/batch_id=<n>`` (overwritten on replay). The current result
is, per key, the row of the latest batch that updated it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from itemflow import config, schemas
from itemflow.plans.common import utc_hour


def _upsert_sink(updates_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(updates_dir, f"batch_id={batch_id}"))
    return write


def latest_per_key(spark: SparkSession, updates_dir: str, keys: list[str]) -> DataFrame:
    """Current value of every key: its row from the highest batch that updated it."""
    df = spark.read.option("basePath", updates_dir).parquet(updates_dir)
    return df.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in df.columns if c not in keys + ["batch_id"]]),
                                          "batch_id").alias("v")).select(*keys, "v.*")


def start_update_stream(agg: DataFrame, state_dir: str) -> StreamingQuery:
    """Run ``agg`` over what has arrived, storing updated rows per batch, then stop."""
    return (agg.writeStream.outputMode("update").foreachBatch(_upsert_sink(os.path.join(state_dir, "updates")))
            .option("checkpointLocation", os.path.join(state_dir, "checkpoint")).trigger(availableNow=True).start())


def model_error_stream(spark: SparkSession, replies_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running hourly call and error counts per kind over a stream of model calls (late rows count)."""
    reader = spark.readStream.schema(schemas.MODEL_REPLIES).options(
        recursiveFileLookup="true", maxFileAge=config.NO_FILE_AGE_LIMIT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    calls = reader.parquet(replies_dir)
    return calls.groupBy("kind", utc_hour(F.col("called_at")).alias("hour")).agg(
        F.count("*").alias("n_calls"), F.count_if(F.col("error").isNotNull()).alias("n_errors"))


def model_error_rate(spark: SparkSession, state_dir: str) -> DataFrame:
    cur = latest_per_key(spark, os.path.join(state_dir, "updates"), ["kind", "hour"])
    return cur.select("kind", "hour", "n_calls", "n_errors", (F.col("n_errors") / F.col("n_calls")).alias("error_rate"))


def item_count_stream(spark: SparkSession, items_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running rows per (standard name, method, file) over a stream of item rows."""
    reader = spark.readStream.schema(schemas.INVOICE_ITEMS).options(
        recursiveFileLookup="true", maxFileAge=config.NO_FILE_AGE_LIMIT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(items_dir)
    return rows.groupBy("PROCESSED_ITEM_DESCRIPTION", "EXTRACTION_METHOD", "FILE_NAME").agg(F.count("*").alias("n"))


def item_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    cur = latest_per_key(spark, os.path.join(state_dir, "updates"),
                         ["PROCESSED_ITEM_DESCRIPTION", "EXTRACTION_METHOD", "FILE_NAME"])
    return cur.groupBy(F.col("PROCESSED_ITEM_DESCRIPTION").alias("processed_name"),
                       F.col("EXTRACTION_METHOD").alias("method")).agg(
        F.sum("n").cast("long").alias("n_rows"), F.count("*").alias("n_files"))
