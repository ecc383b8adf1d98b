"""Jobs over item vectors: the cache, exact and approximate matching, and variant groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow import config
from itemflow.backends import HashingEmbedder
from itemflow.functions import vectors
from itemflow.operators import embeddings, matching
from itemflow.operators.approximate import approx_pairs
from itemflow.operators.graph import connected_components
from itemflow.operators.neighbours import pairs_within
from itemflow.plans.common import Tables
from itemflow.plans.files import extract_items
from itemflow.sources.store import load_catalog
from itemflow.sources.tables import table_path


def _cached(spark, tables_dir) -> DataFrame:
    return embeddings.lookup_cached_embeddings(Tables(spark, tables_dir).item_vectors)


def _queries(spark, tables_dir) -> DataFrame:
    return _cached(spark, tables_dir).select(F.col("item_text").alias("raw_item"), "embedding")


def _catalog(spark, tables_dir) -> DataFrame:
    return load_catalog(spark, table_path(tables_dir, "catalog_entries"))


def lookup_cached_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cached(spark, tables_dir)


def embedding_cache_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return embeddings.embedding_cache_audit(Tables(spark, tables_dir).item_vectors)


def embed_items(spark: SparkSession, tables_dir: str, embedder=HashingEmbedder) -> DataFrame:
    """Vectors for every distinct item string of the invoices from an embedding backend.

    The default backend is the local hashing model; pass a factory for a remote model.
    """
    return embeddings.embed_items(extract_items(spark, tables_dir), embedder, config.EMBEDDING_DIMENSION)


def nearest_catalog_entry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching.nearest_catalog_entry(_queries(spark, tables_dir), _catalog(spark, tables_dir))


def score_matches(spark: SparkSession, tables_dir: str, threshold: float = config.DEFAULT_THRESHOLD) -> DataFrame:
    return matching.score_matches(nearest_catalog_entry(spark, tables_dir), threshold)


def threshold_sweep(spark: SparkSession, tables_dir: str, thresholds=(0.80, 0.85, 0.90, 0.95)) -> DataFrame:
    return matching.threshold_sweep(score_matches(spark, tables_dir), thresholds)


def item_variant_groups(spark: SparkSession, tables_dir: str,
                        threshold: float = config.DEFAULT_THRESHOLD) -> DataFrame:
    """Connected groups of cached strings linked at the threshold, however long their chains."""
    q = _queries(spark, tables_dir)
    pairs = pairs_within(q, None, "raw_item", vectors.max_distance(threshold)).where(
        vectors.is_known(F.col("distance"), threshold))
    comp = connected_components(q.select(F.col("raw_item").alias("id")),
                                pairs.select(F.col("key_a").alias("src"), F.col("key_b").alias("dst")))
    sizes = comp.groupBy("component").agg(F.count("*").alias("group_size"))
    return comp.join(sizes, "component").select(F.col("id").alias("raw_item"), F.col("component").alias("group_key"),
                                                "group_size")


def near_duplicate_items(spark: SparkSession, tables_dir: str, threshold: float = config.DEFAULT_THRESHOLD) -> DataFrame:
    """Exact version of approx_near_duplicate_items: every pair of cached strings at the threshold."""
    q = _queries(spark, tables_dir)
    return pairs_within(q, None, "raw_item", vectors.max_distance(threshold)).where(
        vectors.is_known(F.col("distance"), threshold)).select(
        F.col("key_a").alias("item_a"), F.col("key_b").alias("item_b"), "distance")


def approx_near_duplicate_items(spark: SparkSession, tables_dir: str,
                                threshold: float = config.DEFAULT_THRESHOLD) -> DataFrame:
    """Near-spelling pairs found by hashing instead of comparing every pair; distances are exact."""
    q = _queries(spark, tables_dir)
    pairs = approx_pairs(q, None, "raw_item", vectors.max_distance(threshold), config.EMBEDDING_DIMENSION)
    return pairs.where(vectors.is_known(F.col("distance"), threshold)).select(
        F.col("key_a").alias("item_a"), F.col("key_b").alias("item_b"), "distance")


def approx_nearest_catalog_entry(spark: SparkSession, tables_dir: str,
                                 threshold: float = config.DEFAULT_THRESHOLD) -> DataFrame:
    """Nearest catalog entry within the threshold among hashed candidates; null when none is found."""
    q = _queries(spark, tables_dir)
    cat = _catalog(spark, tables_dir).select(F.col("entry_id"), "embedding")
    qa = q.select("raw_item", "embedding")
    ca = cat.select(F.col("entry_id").cast("string").alias("raw_item"), "embedding")
    pairs = approx_pairs(qa, ca, "raw_item", vectors.max_distance(threshold), config.EMBEDDING_DIMENSION, nearest=True)
    known = pairs.where(vectors.is_known(F.col("distance"), threshold))
    best = known.groupBy(F.col("key_a").alias("raw_item")).agg(
        F.min(F.struct("distance", F.col("key_b").cast("long").alias("entry_id"))).alias("b"))
    return q.select("raw_item").join(best, "raw_item", "left").select(
        "raw_item", F.col("b.entry_id").alias("entry_id"), F.col("b.distance").alias("distance"))


def approx_similarity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deciles of best catalog similarity over cached strings, with rank error under 1/10000."""
    scored = score_matches(spark, tables_dir).where(F.col("similarity").isNotNull())
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    values = scored.agg(F.percentile_approx("similarity", qs, 10000).alias("v"))
    return values.select(F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))))


# Reference SQL (DuckDB dialect, tables as views under their names), used to test the jobs above.

LOOKUP_CACHED_EMBEDDINGS_SQL = """
WITH v AS (
  SELECT item_text, embedding, embedded_at FROM item_vectors
  WHERE model = 'embed-v2' AND embedding IS NOT NULL AND len(embedding) = 64
    AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)))),
latest AS (SELECT item_text, max(embedded_at) AS t FROM v GROUP BY 1)
SELECT v.item_text, min(v.embedding) AS embedding
FROM v JOIN latest ON v.item_text = latest.item_text AND v.embedded_at = latest.t
GROUP BY v.item_text HAVING min(v.embedding) = max(v.embedding)
"""

_NEAREST_CTE = "WITH q AS (" + LOOKUP_CACHED_EMBEDDINGS_SQL + """),
d AS (
  SELECT q.item_text AS raw_item, c.entry_id,
         round(list_sum(list_transform(generate_series(1, len(q.embedding)),
               lambda i: (q.embedding[i]::DOUBLE - c.embedding[i]::DOUBLE) ^ 2)), 6) AS distance
  FROM q, catalog_entries c),
nearest AS (
  SELECT q.item_text AS raw_item, d.entry_id, d.distance FROM q LEFT JOIN (
    SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY raw_item ORDER BY distance, entry_id) = 1
  ) d ON d.raw_item = q.item_text)"""

NEAREST_CATALOG_ENTRY_SQL = _NEAREST_CTE + """
SELECT raw_item, entry_id, distance FROM nearest
"""

SCORE_MATCHES_SQL = _NEAREST_CTE + """
SELECT raw_item, entry_id, distance, 1.0 / (1.0 + distance) AS similarity,
       coalesce(1.0 / (1.0 + distance) >= 0.9, false) AS is_known
FROM nearest
"""

THRESHOLD_SWEEP_SQL = _NEAREST_CTE + """
SELECT t.threshold, count(*) AS n_strings,
       count(*) FILTER (WHERE 1.0 / (1.0 + distance) >= t.threshold) AS n_known
FROM nearest, (VALUES (0.80), (0.85), (0.90), (0.95)) t(threshold)
GROUP BY t.threshold
"""
