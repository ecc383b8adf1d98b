"""The continuous intake: a binary-file stream whose micro-batches run the batch pipeline.

Each micro-batch ``n`` reads the catalog and item table left by the seed and by batches below
``n``, and overwrites its own ``batch_id=n`` folders (catalog additions, then rows, then metrics).
The stream's checkpoint replays an unfinished batch with the same id, so a crash between the
writes leaves one copy of the batch's output and the same IDs.

The source hands out files by modification time, and a full micro-batch may end between files of one
time. Those with its newest time are therefore held back, bytes included, in ``held/`` and taken by the
next micro-batch together with the rest of their time, so that the order of files, and with it IDs and
names, does not depend on where micro-batches end. What is held when the stream stops is taken by a
closing batch. Stream batch ``n`` has number ``2n`` in the state folder, its closing batch ``2n + 1``.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from itemflow import config, schemas
from itemflow.plans.pipeline import run_batch
from itemflow.sources.store import CATALOG, IntakeStore, _exists

HELD = "held"
LINES = "lines"

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_LINES_SCHEMA = "path string, item_pos int, raw_item string, method string, processed_item string, batch_id int"


def read_landing_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None,
                        max_file_age: str | None = None, archive_dir: str | None = None) -> DataFrame:
    """Files arriving in ``landing_dir`` (any depth), each path once, with an explicit schema.

    Late scans can be months older than the newest file, so files of any age are read unless
    ``max_file_age`` is given; Spark by itself skips what is a week older than the newest file seen.
    """
    reader = (spark.readStream.format("binaryFile").schema(schemas.LANDING_FILES)
              .option("recursiveFileLookup", "true")
              .option("maxFileAge", max_file_age or config.NO_FILE_AGE_LIMIT))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    return reader.load(landing_dir)


@contextmanager
def listing_by_core(spark: SparkSession) -> Iterator[None]:
    """Look up the files of a micro-batch with one task for each core.

    Spark by itself starts a task for every file, up to 10,000, and the driver keeps account of them all.
    """
    before = spark.conf.get(_LISTING_TASKS)
    spark.conf.set(_LISTING_TASKS, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(_LISTING_TASKS, before)


class InvoiceStream:
    """Wiring of one continuous intake: sources, state folder, backends and trigger.

    Vectors come from the ``item_vectors`` table, or from a model through ``cache_from``; with
    ``plans.live.live_models`` the stream needs no stored answers at all. The seed catalog must then
    hold vectors of the same model (``plans.live.embed_catalog``).
    """

    def __init__(self, spark: SparkSession, landing_dir: str, state_dir: str, seed_catalog: DataFrame,
                 seed_items: DataFrame, item_vectors: DataFrame | None, namer,
                 threshold: float = config.DEFAULT_THRESHOLD,
                 max_files_per_trigger: int | None = None, max_file_age: str | None = None,
                 archive_dir: str | None = None, pdf_reader=None, image_reader=None,
                 items_from=None, cache_from=None):
        self.spark = spark
        self.landing_dir = landing_dir
        self.store = IntakeStore(spark, state_dir, seed_catalog, seed_items)
        self.item_vectors = item_vectors
        self.namer = namer
        self.threshold = threshold
        self.max_files_per_trigger = max_files_per_trigger
        self.max_file_age = max_file_age
        self.archive_dir = archive_dir
        self.pdf_reader = pdf_reader
        self.image_reader = image_reader
        self.items_from = items_from
        self.cache_from = cache_from
        self.checkpoint = os.path.join(state_dir, "checkpoint")

    def process(self, files: DataFrame, batch_id: int) -> None:
        """One micro-batch; an empty one writes nothing."""
        if files.isEmpty():
            return
        number, taken = 2 * batch_id, files.unionByName(self._held(2 * batch_id))
        newest = None
        if self.max_files_per_trigger:
            count, newest = files.agg(F.count("*"), F.max("modificationTime")).first()
            newest = newest if count >= self.max_files_per_trigger else None  # else no file was left behind
        later = F.lit(False) if newest is None else F.col("modificationTime") == F.lit(newest)
        taken.where(later).write.mode("overwrite").parquet(self.store.path(HELD, number))
        self._store_files(taken.where(~later), number)

    def close(self) -> None:
        """Take the files that are still held back; call it when the stream has stopped."""
        last = self._last_held()
        if last is None or last % 2:
            return
        held = self._held(last + 1)
        if not held.isEmpty():
            self._store_files(held, last + 1)
            held.limit(0).write.mode("overwrite").parquet(self.store.path(HELD, last + 1))

    def _last_held(self, before: int | None = None) -> int | None:
        """Number of the latest batch below ``before`` that noted which files it held back."""
        base = self.store.path(HELD)
        if not _exists(self.spark, base):
            return None
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(base)
        found = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
        numbers = [int(f.getPath().getName().removeprefix("batch_id=")) for f in found]
        return max((n for n in numbers if before is None or n < before), default=None)

    def _held(self, before: int) -> DataFrame:
        last = self._last_held(before)
        if last is None:
            return self.spark.createDataFrame([], schemas.LANDING_FILES)
        return self.spark.read.schema(schemas.LANDING_FILES).parquet(self.store.path(HELD, last))

    def _store_files(self, files: DataFrame, batch_id: int) -> None:
        if files.isEmpty():
            return
        started = datetime.now()
        store = self.store
        offsets = store.offsets(batch_id)
        result = run_batch(files, store.catalog(before=batch_id), None, self.namer,
                           item_vectors=self.item_vectors, batch_time=started, threshold=self.threshold,
                           pdf_reader=self.pdf_reader, image_reader=self.image_reader,
                           items_from=self.items_from, cache_from=self.cache_from, offsets=offsets)
        result.resolved.select("path", "item_pos", "raw_item", "method", "processed_item").write.mode(
            "overwrite").parquet(store.path(LINES, batch_id))
        store.write_batch(batch_id, result.rows, result.additions, result.metrics, offsets)

    def lines(self) -> DataFrame:
        """Every invoice line taken so far, with its file, position, name and how it was named."""
        base = self.store.path(LINES)
        if not _exists(self.spark, base):
            return self.spark.createDataFrame([], _LINES_SCHEMA).drop("batch_id")
        return self.spark.read.schema(_LINES_SCHEMA).parquet(base).drop("batch_id")

    def start(self, trigger_seconds: float | None = None) -> StreamingQuery:
        """Start the stream; without ``trigger_seconds`` it drains what is there and stops."""
        if not _exists(self.spark, self.checkpoint) and self.store.completed_batches():
            raise RuntimeError("state folder holds batches of another checkpoint; use a new state folder")
        last = self._last_held()
        if last is not None and last % 2 == 0 and _exists(self.spark, self.store.path(CATALOG, last + 1)):
            self.close()  # It was cut short.
        stream = read_landing_stream(self.spark, self.landing_dir, self.max_files_per_trigger, self.max_file_age,
                                     self.archive_dir)
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", self.checkpoint)
        writer = (writer.trigger(processingTime=f"{trigger_seconds} seconds") if trigger_seconds
                  else writer.trigger(availableNow=True))
        return writer.start()

    def run_available(self) -> None:
        """Process every file present now, then stop."""
        with listing_by_core(self.spark):
            self.start().awaitTermination()
        self.close()
