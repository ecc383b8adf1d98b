"""Jobs over the stored catalog: loading, statistics, faults, conflicts, compaction and rebuilds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itemflow import config
from itemflow.functions import vectors
from itemflow.operators.catalog_checks import catalog_faults
from itemflow.operators.embeddings import lookup_cached_embeddings
from itemflow.operators.neighbours import pairs_within
from itemflow.operators.numbering import consecutive_ids
from itemflow.plans.common import Tables, fresh_state_dir, utc_date
from itemflow.session import cut_lineage
from itemflow.sources.store import load_catalog as load_catalog_table
from itemflow.sources.tables import table_path

CATALOG_COLUMNS = ["entry_id", "raw_item_name", "processed_item_name", "embedding"]


def load_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed catalog entries; empty when the store is absent; fails on mixed or null vectors."""
    return load_catalog_table(spark, table_path(tables_dir, "catalog_entries"))


def catalog_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row: size, distinct names, empty and fallback names, dimension, time span."""
    c = Tables(spark, tables_dir).catalog_entries
    return c.agg(
        F.count("*").alias("n_entries"),
        F.countDistinct("raw_item_name").alias("n_distinct_raw"),
        F.countDistinct("processed_item_name").alias("n_distinct_names"),
        F.count_if(F.col("processed_item_name") == "").alias("n_empty_names"),
        F.count_if(F.col("processed_item_name") == F.col("raw_item_name")).alias("n_name_is_raw"),
        F.when(F.min(F.size("embedding")) == F.max(F.size("embedding")), F.min(F.size("embedding")))
        .cast("int").alias("dimension"),
        F.min("added_at").alias("first_added"), F.max("added_at").alias("last_added"))


def catalog_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries added per UTC day with the running size (one row per day, so the window is small)."""
    c = Tables(spark, tables_dir).catalog_entries
    daily = c.groupBy(utc_date(spark, F.col("added_at")).alias("day")).agg(F.count("*").alias("n_added"))
    return daily.withColumn("n_total", F.sum("n_added").over(
        Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)))


def catalog_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw names stored under more than one standard name, names in order of first appearance."""
    c = Tables(spark, tables_dir).catalog_entries
    firsts = c.groupBy("raw_item_name", "processed_item_name").agg(F.min("entry_id").alias("first_id"),
                                                                   F.count("*").alias("n"))
    per_raw = firsts.groupBy("raw_item_name").agg(
        F.sum("n").alias("n_entries"), F.count("*").alias("n_names"),
        F.array_sort(F.collect_list(F.struct("first_id", "processed_item_name"))).alias("names"))
    return per_raw.where(F.col("n_names") >= 2).select(
        "raw_item_name", F.col("n_entries").cast("long"), F.transform("names", lambda x: x["processed_item_name"]).alias("names"))


def check_catalog_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fault of the stored catalog with its reason; a clean catalog gives no rows."""
    return catalog_faults(Tables(spark, tables_dir).catalog_entries)


def compact_catalog(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drop entries that never win: an earlier entry has the same raw name and the same vector.

    Writes the compacted catalog as a new table and returns it.
    """
    c = load_catalog(spark, tables_dir)
    firsts = c.groupBy("raw_item_name", "embedding").agg(F.min("entry_id").alias("entry_id"))
    kept = c.join(firsts.select("entry_id"), "entry_id", "left_semi").select(*CATALOG_COLUMNS)
    out = fresh_state_dir(spark, out_dir, "compacted-catalog")
    kept.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def near_duplicate_catalog_pairs(spark: SparkSession, tables_dir: str,
                                 threshold: float = config.DEFAULT_THRESHOLD) -> DataFrame:
    """Entry pairs close enough to match each other but stored under different names."""
    c = load_catalog(spark, tables_dir)
    pairs = pairs_within(c.select("entry_id", "embedding"), None, "entry_id", vectors.max_distance(threshold))
    pairs = pairs.where(vectors.is_known(F.col("distance"), threshold))
    na = c.select(F.col("entry_id").alias("key_a"), F.col("processed_item_name").alias("name_a"))
    nb = c.select(F.col("entry_id").alias("key_b"), F.col("processed_item_name").alias("name_b"))
    return pairs.join(na, "key_a").join(nb, "key_b").where(F.col("name_a") != F.col("name_b")).select(
        F.col("key_a").alias("entry_id_a"), F.col("key_b").alias("entry_id_b"), "distance", "name_a", "name_b")


def rebuild_catalog_from_items(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The learned catalog rebuilt from the item table's model-named rows, in ID order.

    Rows without a valid vector are left out and take no number. Writes the rebuilt catalog as a
    new table and returns it.
    """
    t = Tables(spark, tables_dir)
    cached = cut_lineage(lookup_cached_embeddings(t.item_vectors)).select(
        F.col("item_text").alias("raw_item_name"), "embedding")
    llm = t.invoice_items.where(F.col("EXTRACTION_METHOD") == config.METHOD_MODEL).select(
        "ID", F.col("RAW_ITEM_DESCRIPTION").alias("raw_item_name"),
        F.col("PROCESSED_ITEM_DESCRIPTION").alias("processed_item_name"))
    with_vec = llm.join(cached, "raw_item_name")
    numbered = consecutive_ids(with_vec, ["ID"], 1, "entry_id").select(*CATALOG_COLUMNS)
    out = fresh_state_dir(spark, out_dir, "rebuilt-catalog")
    numbered.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# Reference SQL (DuckDB dialect, tables as views under their names), used to test the jobs above.

CATALOG_STATS_SQL = """
SELECT count(*) AS n_entries, count(DISTINCT raw_item_name) AS n_distinct_raw,
       count(DISTINCT processed_item_name) AS n_distinct_names,
       count(*) FILTER (WHERE processed_item_name = '') AS n_empty_names,
       count(*) FILTER (WHERE processed_item_name = raw_item_name) AS n_name_is_raw,
       CAST(CASE WHEN min(len(embedding)) = max(len(embedding)) THEN min(len(embedding)) END AS INTEGER) AS dimension,
       min(added_at) AS first_added, max(added_at) AS last_added
FROM catalog_entries
"""

CATALOG_GROWTH_SQL = """
SELECT day, n_added, sum(n_added) OVER (ORDER BY day)::BIGINT AS n_total
FROM (SELECT CAST(timezone('UTC', added_at) AS DATE) AS day, count(*) AS n_added FROM catalog_entries GROUP BY 1)
"""

CATALOG_NAME_CONFLICTS_SQL = """
WITH f AS (SELECT raw_item_name, processed_item_name, min(entry_id) AS first_id, count(*) AS n
           FROM catalog_entries GROUP BY 1, 2)
SELECT raw_item_name, sum(n)::BIGINT AS n_entries, list(processed_item_name ORDER BY first_id) AS names
FROM f GROUP BY 1 HAVING count(*) >= 2
"""

CHECK_CATALOG_CONSISTENCY_SQL = """
WITH c AS (SELECT *, len(embedding) AS n,
                  list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x))) AS finite
           FROM catalog_entries),
common AS (SELECT n FROM c WHERE embedding IS NOT NULL GROUP BY n ORDER BY count(*) DESC, n DESC LIMIT 1),
ids AS (SELECT entry_id, count(*) AS times FROM c GROUP BY 1)
SELECT DISTINCT entry_id, reason FROM (
  SELECT entry_id, 'null_embedding' AS reason FROM c WHERE embedding IS NULL
  UNION ALL SELECT c.entry_id, 'bad_dimension' FROM c, common WHERE c.embedding IS NOT NULL AND c.n <> common.n
  UNION ALL SELECT entry_id, 'non_finite' FROM c WHERE embedding IS NOT NULL AND NOT finite
  UNION ALL SELECT entry_id, 'not_unit' FROM c WHERE embedding IS NOT NULL AND finite
    AND abs(sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE))) - 1) > 0.001
  UNION ALL SELECT c.entry_id, 'duplicate_id' FROM c JOIN ids ON c.entry_id = ids.entry_id WHERE times >= 2
  UNION ALL SELECT entry_id, 'null_name' FROM c WHERE raw_item_name IS NULL OR processed_item_name IS NULL)
"""

COMPACT_CATALOG_SQL = """
SELECT entry_id, raw_item_name, processed_item_name, embedding FROM catalog_entries c
WHERE NOT EXISTS (SELECT 1 FROM catalog_entries d WHERE d.entry_id < c.entry_id
                  AND d.raw_item_name = c.raw_item_name AND d.embedding = c.embedding)
"""

NEAR_DUPLICATE_CATALOG_PAIRS_SQL = """
SELECT * FROM (
  SELECT a.entry_id AS entry_id_a, b.entry_id AS entry_id_b,
         round(list_sum(list_transform(generate_series(1, len(a.embedding)),
               lambda i: (a.embedding[i]::DOUBLE - b.embedding[i]::DOUBLE) ^ 2)), 6) AS distance,
         a.processed_item_name AS name_a, b.processed_item_name AS name_b
  FROM catalog_entries a JOIN catalog_entries b ON a.entry_id < b.entry_id
  WHERE a.processed_item_name <> b.processed_item_name)
WHERE 1.0 / (1.0 + distance) >= 0.9
"""

REBUILD_CATALOG_FROM_ITEMS_SQL = """
WITH v AS (
  SELECT item_text, embedding, embedded_at FROM item_vectors
  WHERE model = 'embed-v2' AND embedding IS NOT NULL AND len(embedding) = 64
    AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)))),
latest AS (SELECT item_text, max(embedded_at) AS t FROM v GROUP BY 1),
cached AS (
  SELECT v.item_text, min(v.embedding) AS embedding
  FROM v JOIN latest ON v.item_text = latest.item_text AND v.embedded_at = latest.t
  GROUP BY v.item_text HAVING min(v.embedding) = max(v.embedding))
SELECT row_number() OVER (ORDER BY i.ID) AS entry_id, i.RAW_ITEM_DESCRIPTION AS raw_item_name,
       i.PROCESSED_ITEM_DESCRIPTION AS processed_item_name, c.embedding
FROM invoice_items i JOIN cached c ON c.item_text = i.RAW_ITEM_DESCRIPTION
WHERE i.EXTRACTION_METHOD = 'LLM'
"""
