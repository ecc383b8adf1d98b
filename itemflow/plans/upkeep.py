"""Upkeep between intakes: new vectors kept for later runs, stored rows renamed, catalog entries watched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow import config, schemas
from itemflow.backends import HashingEmbedder
from itemflow.functions import vectors
from itemflow.operators import embeddings, matching, resolution
from itemflow.plans.common import Tables, fresh_state_dir, utc_date
from itemflow.plans.files import extract_items
from itemflow.plans.intake import recorded_names
from itemflow.plans.pipeline import prepare_batch
from itemflow.session import cut_lineage
from itemflow.sources.store import load_catalog
from itemflow.sources.tables import path_exists, table_path


def keep_new_embeddings(spark: SparkSession, tables_dir: str, cache_dir: str | None = None,
                        embedder=HashingEmbedder) -> DataFrame:
    """Ask the embedding model for the item strings that no cache knows, and keep its answers in ``cache_dir``.

    Returns the vector that the next run finds for each string, and whether it is new. Answers are dated after
    all older rows of their string, so they count even where those conflict. A string whose call fails is left out
    and asked for again next time.
    """
    cache_dir = fresh_state_dir(spark, cache_dir, "vectors")
    stored = Tables(spark, tables_dir).item_vectors.select(*schemas.ITEM_VECTORS.names)
    if path_exists(spark, cache_dir):
        stored = stored.unionByName(spark.read.schema(schemas.ITEM_VECTORS).parquet(cache_dir))
    known = cut_lineage(embeddings.lookup_cached_embeddings(stored))
    missing = cut_lineage(embeddings.missing_embeddings(extract_items(spark, tables_dir), known).select("raw_item"))
    # The answers are stored before they are used: no later step can ask for them again.
    answers = cut_lineage(embeddings.embed_items(missing, embedder).where("embedding is not null")
                          .withColumnRenamed("raw_item", "item_text"))
    dated = (stored.join(answers.select("item_text"), "item_text", "left_semi").groupBy("item_text")
             .agg((F.max("embedded_at") + F.expr("interval 1 second")).alias("after")))
    answers.join(dated, "item_text", "left").select(
        "item_text", F.lit(config.EMBEDDING_MODEL).alias("model"), "embedding",
        F.greatest(F.current_timestamp(), "after").alias("embedded_at")).write.mode("append").parquet(cache_dir)
    return known.withColumn("is_new", F.lit(False)).unionByName(answers.withColumn("is_new", F.lit(True)))


def restate_item_names(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                       threshold: float = config.DEFAULT_THRESHOLD) -> DataFrame:
    """The item table with the names that the current catalog gives its raw strings, written as a new table.

    Rows whose string has no vector, no match or a match without a name keep theirs; nothing else changes.
    """
    t = Tables(spark, tables_dir)
    catalog = load_catalog(spark, table_path(tables_dir, "catalog_entries"))
    strings = cut_lineage(t.invoice_items.select(F.col("RAW_ITEM_DESCRIPTION").alias("raw_item")).distinct())
    cached = embeddings.lookup_cached_embeddings(t.item_vectors, only=strings.select(F.col("raw_item").alias("item_text")))
    known = matching.match_strings(strings, cached, catalog, threshold).where("is_known")
    names = known.join(catalog, "entry_id").where("processed_item_name <> ''").select(
        F.col("raw_item").alias("RAW_ITEM_DESCRIPTION"), "processed_item_name")
    # Joined as a stored table, so that Spark can split the rows of a frequent string.
    renamed = t.invoice_items.join(cut_lineage(names), "RAW_ITEM_DESCRIPTION", "left").withColumn(
        "PROCESSED_ITEM_DESCRIPTION", F.coalesce("processed_item_name", "PROCESSED_ITEM_DESCRIPTION"))
    path = f"{fresh_state_dir(spark, state_dir, 'restated')}/invoice_items"
    renamed.select(*schemas.INVOICE_ITEMS.names).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def catalog_drift_by_entry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalog entry and day: rows it named, their distinct strings, and the least similar of them.

    Entries that the invoices themselves taught the catalog are included.
    """
    t = Tables(spark, tables_dir)
    prepared = prepare_batch(t.landing_files, t.item_vectors)
    catalog = load_catalog(spark, table_path(tables_dir, "catalog_entries"))
    resolved, learned = resolution.resolve_in_arrival_order(prepared.occurrences, prepared.cached, catalog,
                                                            recorded_names(t.model_replies))
    days = prepared.texts.select("path", utc_date(spark, F.col("modificationTime")).alias("day"))
    named = cut_lineage(resolved.where(F.col("method") == config.METHOD_CATALOG).join(days, "path").groupBy(
        "entry_id", "day", "processed_item", "raw_item").agg(F.count("*").alias("n")))
    columns = ["entry_id", F.col("embedding").alias("entry_vector")]
    entries = catalog.select(*columns).unionByName(learned.select(*columns))
    strings = prepared.cached.select(F.col("item_text").alias("raw_item"), "embedding")
    scores = named.select("entry_id", "raw_item").distinct().join(entries, "entry_id").join(strings, "raw_item").select(
        "entry_id", "raw_item", vectors.similarity(vectors.squared_distance(F.col("embedding"), F.col("entry_vector")))
        .alias("similarity"))
    return named.join(scores, ["entry_id", "raw_item"]).groupBy("entry_id", "day", "processed_item").agg(
        F.sum("n").alias("n_rows"), F.count("*").alias("n_raw_items"), F.min("similarity").alias("min_similarity"))
