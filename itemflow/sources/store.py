"""The intake's state: catalog, item table and metrics, one Parquet folder per batch.

Layout under ``state_dir``: ``catalog/``, ``invoice_items/`` and ``metrics/``, each partitioned as
``batch_id=<n>``. A seed catalog and item table (the state before the first batch) are read in
place. Batch ``n`` reads only batches below ``n`` and overwrites its own ``batch_id=n`` folders, so
a replayed batch sees the same catalog and ID offsets and leaves one copy of its output. Metrics
are written last and mark a batch as complete.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from itemflow import schemas
from itemflow.operators.catalog_checks import require_clean
from itemflow.sources.tables import path_exists as _exists

CATALOG = "catalog"
ITEMS = "invoice_items"
METRICS = "metrics"
MARKS = "marks"

_SCHEMAS = {CATALOG: schemas.CATALOG, ITEMS: schemas.INVOICE_ITEMS, METRICS: schemas.METRICS}


def empty(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], _SCHEMAS[table])


def load_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Stored catalog entries, typed; a missing store is an empty catalog.

    A catalog with faults is refused: matching against it would repeat rows or name them wrongly.
    """
    if not _exists(spark, path):
        return empty(spark, CATALOG)
    catalog = spark.read.parquet(path).select(*[F.col(f.name).cast(f.dataType) for f in schemas.CATALOG.fields])
    require_clean(catalog)
    return catalog


class IntakeStore:
    """Read and write the per-batch state of an intake."""

    def __init__(self, spark: SparkSession, state_dir: str, seed_catalog: DataFrame | None = None,
                 seed_items: DataFrame | None = None):
        self.spark = spark
        self.state_dir = state_dir
        self.seed_catalog = seed_catalog
        self.seed_items = seed_items
        self._seed_marks = None

    def path(self, table: str, batch_id: int | None = None) -> str:
        base = os.path.join(self.state_dir, table)
        return base if batch_id is None else os.path.join(base, f"batch_id={batch_id}")

    def _batches(self, table: str, before: int | None) -> DataFrame:
        base = self.path(table)
        schema = _SCHEMAS[table]
        if not _exists(self.spark, base):
            return empty(self.spark, table)
        df = self.spark.read.option("basePath", base).parquet(base)
        if before is not None:
            df = df.where(F.col("batch_id") < before)
        return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])

    def catalog(self, before: int | None = None) -> DataFrame:
        """Catalog entries left by the seed and by batches below ``before``."""
        learned = self._batches(CATALOG, before)
        if self.seed_catalog is None:
            return learned
        seed = self.seed_catalog.select(*[F.col(f.name).cast(f.dataType) for f in schemas.CATALOG.fields])
        return seed.unionByName(learned)

    def items(self, before: int | None = None) -> DataFrame:
        rows = self._batches(ITEMS, before)
        if self.seed_items is None:
            return rows
        seed = self.seed_items.select(*[F.col(f.name).cast(f.dataType) for f in schemas.INVOICE_ITEMS.fields])
        return seed.unionByName(rows)

    def metrics(self, before: int | None = None) -> DataFrame:
        return self._batches(METRICS, before)

    def file_status(self) -> DataFrame:
        """The latest metrics row of every file that a batch has seen, with the ``batch_id`` it comes from."""
        base = self.path(METRICS)
        if not _exists(self.spark, base):
            return empty(self.spark, METRICS).withColumn("batch_id", F.lit(None).cast("int"))
        seen = self.spark.read.option("basePath", base).parquet(base)
        last = seen.groupBy("file_path").agg(F.max_by(F.struct(*seen.columns), "batch_id").alias("last"))
        return last.select("last.*")

    def completed_batches(self) -> list[int]:
        base = self.path(METRICS)
        if not _exists(self.spark, base):
            return []
        rows = self.spark.read.option("basePath", base).parquet(base).select("batch_id").distinct().collect()
        return sorted(r[0] for r in rows)

    def _write(self, table: str, batch_id: int, df: DataFrame) -> int:
        schema = _SCHEMAS[table]
        obs = Observation(f"{table}_{batch_id}")
        typed = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).observe(
            obs, F.count(F.lit(1)).alias("n"))
        typed.write.mode("overwrite").parquet(self.path(table, batch_id))
        return int(obs.get.get("n", 0))

    def _seed_offsets(self) -> tuple[int, int, int]:
        """Largest ID, largest entry id and size of the seed tables, read once per store.

        The stored catalog is validated at the same time: a catalog with faults is refused.
        """
        if self._seed_marks is None:
            if self.seed_catalog is not None:
                require_clean(self.seed_catalog)
            max_id = 0
            if self.seed_items is not None:
                max_id = self.seed_items.agg(F.max("ID")).first()[0] or 0
            max_entry, n_entries = 0, 0
            if self.seed_catalog is not None:
                row = self.seed_catalog.agg(F.max("entry_id"), F.count(F.lit(1))).first()
                max_entry, n_entries = row[0] or 0, row[1]
            self._seed_marks = (int(max_id), int(max_entry), int(n_entries))
        return self._seed_marks

    def offsets(self, before: int) -> dict:
        """Next item ID, next entry id and catalog size for batch ``before``.

        Each finished batch leaves a one-row mark, so a micro-batch reads those marks instead of
        scanning the whole item table and catalog for their maxima.
        """
        max_id, max_entry, n_entries = self._seed_offsets()
        base = self.path(MARKS)
        if _exists(self.spark, base):
            marks = self.spark.read.option("basePath", base).parquet(base).where(F.col("batch_id") < before)
            row = marks.agg(F.max("max_id"), F.max("max_entry_id"), F.sum("n_entries")).first()
            max_id = max(max_id, row[0] or 0)
            max_entry = max(max_entry, row[1] or 0)
            n_entries += int(row[2] or 0)
        return {"next_id": max_id + 1, "next_entry_id": max_entry + 1, "catalog_size": n_entries}

    def write_batch(self, batch_id: int, rows: DataFrame, additions: DataFrame, metrics: DataFrame,
                    offsets: dict | None = None) -> dict:
        """Write one batch: catalog additions, item rows, metrics, then the batch's mark."""
        written = {CATALOG: self._write(CATALOG, batch_id, additions)}
        written[ITEMS] = self._write(ITEMS, batch_id, rows)
        written[METRICS] = self._write(METRICS, batch_id, metrics)
        if offsets is None:
            offsets = self.offsets(batch_id)
        mark = (offsets["next_id"] + written[ITEMS] - 1, offsets["next_entry_id"] + written[CATALOG] - 1,
                written[CATALOG])
        # Made from a range, as rows from Python would start a worker for this one.
        names = ("max_id", "max_entry_id", "n_entries")
        self.spark.range(0, 1, numPartitions=1).select(
            *[F.lit(value).cast("long").alias(name) for name, value in zip(names, mark, strict=True)]).write.mode(
            "overwrite").parquet(self.path(MARKS, batch_id))
        return written
