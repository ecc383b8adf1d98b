"""One bounded batch of landing files, from bytes to item rows, catalog entries and metrics.

Used by the backfill job, by ``process_invoice_batch`` and by every micro-batch of the stream.
Nothing is collected except scalars (counts, maxima); every stage runs on executors.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow import config
from itemflow.functions import paths
from itemflow.operators import documents, gating
from itemflow.operators.documents import ingestion_time
from itemflow.operators.embeddings import lookup_cached_embeddings
from itemflow.operators.numbering import consecutive_ids
from itemflow.operators.resolution import assign_row_ids, resolve_in_arrival_order
from itemflow.session import cut_lineage


@dataclass
class PreparedBatch:
    scanned: DataFrame     # visible files with bytes
    texts: DataFrame       # monitored files: path, modificationTime, length, extension, text, text_method, text_error
    items: DataFrame       # path, item_pos, raw_item
    cached: DataFrame      # item_text, embedding
    status: DataFrame      # path, status, text_method, n_items, error
    occurrences: DataFrame  # items of ok files with file_seq


def prepare_batch(files: DataFrame, item_vectors: DataFrame | None = None, cached: DataFrame | None = None,
                  pdf_reader=None, image_reader=None, items_from=None, cache_from=None) -> PreparedBatch:
    """Scan, decode, list items, gate, and number the files that go on to matching.

    ``items_from`` optionally replaces the item-line rule with a model (texts -> items frame);
    ``cache_from`` computes vectors from the items with a model instead of the stored cache.
    """
    scanned = documents.scan_invoice_files(files)
    monitored = documents.filter_monitored_files(scanned)
    texts = cut_lineage(documents.extract_text(monitored, pdf_reader, image_reader))
    if items_from is not None:
        # A model's answer is materialized once, so every later step sees the same items.
        items = cut_lineage(items_from(texts))
    else:
        items = documents.extract_items(texts)
    if cached is None and cache_from is not None:
        cached = cache_from(items)
    elif cached is None:
        needed = items.select(F.col("raw_item").alias("item_text"))
        cached = cut_lineage(lookup_cached_embeddings(item_vectors, only=needed))
    status = cut_lineage(gating.gate_files(scanned, texts, items, cached))
    ok = status.where(F.col("status") == gating.OK).select("path").join(
        texts.select("path", "modificationTime"), "path")
    numbered = consecutive_ids(ok, ["modificationTime", "path"], 1, "file_seq")
    occurrences = items.join(numbered.select("path", "file_seq"), "path")
    return PreparedBatch(scanned, texts, items, cached, status, occurrences)


def item_rows(resolved: DataFrame, start_id: int, batch_time: datetime | None, keep: tuple = ()) -> DataFrame:
    """Resolved occurrences shaped as the item table, with consecutive IDs from ``start_id``.

    ``keep`` names further columns of the occurrences to return.
    """
    numbered = assign_row_ids(resolved, start_id)
    return numbered.select(
        *keep,
        "ID", paths.base_name(F.col("path")).alias("FILE_NAME"), ingestion_time(batch_time).alias("INGESTION_TIME"),
        F.col("raw_item").alias("RAW_ITEM_DESCRIPTION"), F.col("processed_item").alias("PROCESSED_ITEM_DESCRIPTION"),
        F.col("method").alias("EXTRACTION_METHOD"))


def batch_metrics(prepared: PreparedBatch, resolved: DataFrame, additions: DataFrame, catalog_size: int) -> DataFrame:
    """One row per scanned file: status, text method and item counts, plus the catalog size."""
    counts = resolved.groupBy("path").agg(
        F.count_if(F.col("method") == config.METHOD_CATALOG).alias("n_known"),
        F.count_if(F.col("method") == config.METHOD_MODEL).alias("n_unknown"))
    fallback = additions.groupBy("path").agg(F.count_if("is_fallback").alias("n_fallback"))
    m = prepared.status.join(counts, "path", "left").join(fallback, "path", "left")
    ok = F.col("status") == gating.OK
    zero = F.lit(0).cast("long")

    def when_ok(c):
        return F.when(ok, F.coalesce(F.col(c), zero)).otherwise(zero).cast("long")

    return m.select(
        F.col("path").alias("file_path"), "status", F.when(~ok, F.col("error")).alias("error"), "text_method",
        "n_items", when_ok("n_known").alias("n_known"), when_ok("n_unknown").alias("n_unknown"),
        when_ok("n_fallback").alias("n_fallback"), when_ok("n_unknown").alias("n_added"),
        (when_ok("n_known") + when_ok("n_unknown")).alias("n_written"),
        F.lit(int(catalog_size)).cast("long").alias("catalog_size"))


@dataclass
class BatchResult:
    prepared: PreparedBatch
    resolved: DataFrame
    additions: DataFrame
    rows: DataFrame
    metrics: DataFrame
    written: dict | None = None  # rows written to each table, once the batch is stored


def run_batch(files: DataFrame, catalog: DataFrame, items_before: DataFrame | None, namer,
              item_vectors: DataFrame | None = None, cached: DataFrame | None = None,
              batch_time: datetime | None = None, threshold: float = config.DEFAULT_THRESHOLD,
              pdf_reader=None, image_reader=None, items_from=None, cache_from=None,
              offsets: dict | None = None) -> BatchResult:
    """The whole intake over one bounded set of files against the state left by earlier batches.

    ``offsets`` (next_id, next_entry_id, catalog_size) avoids scanning the item table and catalog
    for their maxima; without it they are computed from ``items_before`` and ``catalog``.
    """
    prepared = prepare_batch(files, item_vectors, cached, pdf_reader, image_reader, items_from, cache_from)
    if offsets is None:
        start_id = items_before.agg(F.coalesce(F.max("ID"), F.lit(0))).first()[0] + 1
        next_entry = catalog.agg(F.coalesce(F.max("entry_id"), F.lit(0))).first()[0] + 1
        size_before = catalog.count()
    else:
        start_id, next_entry, size_before = offsets["next_id"], offsets["next_entry_id"], offsets["catalog_size"]
    resolved, additions = resolve_in_arrival_order(prepared.occurrences, prepared.cached, catalog, namer, threshold,
                                                   next_entry_id=next_entry)
    resolved = cut_lineage(resolved)
    rows = item_rows(resolved, start_id, batch_time)
    catalog_size = size_before + additions.count()
    metrics = batch_metrics(prepared, resolved, additions, catalog_size)
    return BatchResult(prepared, resolved, additions, rows, metrics)
