"""Per-file status: which files go on to matching, and why the others stop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow.session import cut_lineage

NOT_MONITORED = "not_monitored"
NO_TEXT = "no_text"
NO_ITEMS = "no_items"
NO_EMBEDDINGS = "no_embeddings"
OK = "ok"


def gate_files(scanned: DataFrame, texts: DataFrame, items: DataFrame, cached: DataFrame) -> DataFrame:
    """One status per scanned file; a single item without a vector stops the whole file.

    ``texts`` are extract_text rows (monitored files), ``items`` extract_items rows and ``cached``
    the valid vectors. Returns path, status, text_method, n_items and error.
    """
    counts = items.groupBy("path").agg(F.count("*").alias("n_items"))
    # Which strings lack a vector is decided once per distinct string, then spread to files.
    strings = items.select("raw_item").distinct()
    # As a stored table it also lets Spark split the rows of a frequent string in the join below.
    missing = cut_lineage(strings.join(cached.select(F.col("item_text").alias("raw_item")), "raw_item", "left_anti"))
    files_missing = (items.join(missing, "raw_item", "left_semi").groupBy("path")
                     .agg(F.first("raw_item").alias("missing_item")))
    base = (scanned.select("path")
            .join(texts.select("path", (F.col("text") == "").alias("blank"), "text_method", "text_error"), "path", "left")
            .join(counts, "path", "left").join(files_missing, "path", "left"))
    status = (F.when(F.col("text_method").isNull(), F.lit(NOT_MONITORED))
              .when(F.col("blank"), F.lit(NO_TEXT))
              .when(F.coalesce("n_items", F.lit(0)) == 0, F.lit(NO_ITEMS))
              .when(F.col("missing_item").isNotNull(), F.lit(NO_EMBEDDINGS))
              .otherwise(F.lit(OK)))
    error = (F.when(F.col("text_method").isNull(), F.lit("extension not monitored"))
             .when(F.col("blank"), F.coalesce("text_error", F.lit("no text")))
             .when(F.coalesce("n_items", F.lit(0)) == 0, F.lit("no items listed"))
             .when(F.col("missing_item").isNotNull(), F.concat(F.lit("no vector for item: "), F.col("missing_item"))))
    return base.select("path", status.alias("status"), "text_method",
                       F.when(~F.col("blank"), F.coalesce("n_items", F.lit(0))).otherwise(F.lit(0))
                       .cast("long").alias("n_items"),
                       error.alias("error"))
