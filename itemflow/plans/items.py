"""Jobs over the item table: passes, replays, name drift, rankings, validation and estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itemflow import config
from itemflow.functions.normalize import spelling_key
from itemflow.plans.common import Tables, fresh_state_dir
from itemflow.session import ship_package

ITEM_COLUMNS = ["ID", "FILE_NAME", "INGESTION_TIME", "RAW_ITEM_DESCRIPTION", "PROCESSED_ITEM_DESCRIPTION",
                "EXTRACTION_METHOD"]
PASS = ["FILE_NAME", "INGESTION_TIME"]


def _items(spark, tables_dir) -> DataFrame:
    return Tables(spark, tables_dir).invoice_items


def passes(items: DataFrame) -> DataFrame:
    """One row per pass (FILE_NAME, INGESTION_TIME): its lowest ID and its multiset of raw strings.

    The multiset is the sorted list of the pass's raw strings, bounded by one invoice's size.
    """
    return items.groupBy(*PASS).agg(
        F.min("ID").alias("first_id"), F.count("*").alias("n_rows"),
        F.to_json(F.array_sort(F.collect_list("RAW_ITEM_DESCRIPTION"))).alias("items_key"))


def replay_passes(items: DataFrame) -> DataFrame:
    """Passes whose multiset of raw strings equals that of an earlier pass of the same file."""
    p = passes(items)
    first_with_key = p.groupBy("FILE_NAME", "items_key").agg(F.min("first_id").alias("key_first_id"))
    return p.join(first_with_key, ["FILE_NAME", "items_key"]).where(F.col("first_id") > F.col("key_first_id"))


def dedupe_replayed_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The item table without rows of replayed passes, written as a new table."""
    items = _items(spark, tables_dir)
    cleaned = items.join(replay_passes(items).select(*PASS), PASS, "left_anti").select(*ITEM_COLUMNS)
    out = fresh_state_dir(spark, out_dir, "deduped-items")
    cleaned.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def detect_replayed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files written in two or more passes, and how many later rows flipped from LLM to VECTORSTORE."""
    items = _items(spark, tables_dir)
    p = passes(items)
    per_file = p.groupBy("FILE_NAME").agg(
        F.count("*").alias("n_passes"), F.sum("n_rows").alias("n_rows"),
        F.min("INGESTION_TIME").alias("first_ingestion"), F.max("INGESTION_TIME").alias("last_ingestion"),
        (F.countDistinct("items_key") == 1).alias("same_items"),
        F.min(F.struct("first_id", "INGESTION_TIME")).alias("first_pass")).where(F.col("n_passes") >= 2)
    first = per_file.select("FILE_NAME", F.col("first_pass.INGESTION_TIME").alias("first_time"))
    tagged = items.join(first, "FILE_NAME")
    llm_first = tagged.where((F.col("INGESTION_TIME") == F.col("first_time"))
                             & (F.col("EXTRACTION_METHOD") == config.METHOD_MODEL)).select(
        "FILE_NAME", "RAW_ITEM_DESCRIPTION").distinct()
    flipped = (tagged.where((F.col("INGESTION_TIME") != F.col("first_time"))
                            & (F.col("EXTRACTION_METHOD") == config.METHOD_CATALOG))
               .join(llm_first, ["FILE_NAME", "RAW_ITEM_DESCRIPTION"], "left_semi")
               .groupBy("FILE_NAME").agg(F.count("*").alias("n_flipped")))
    return per_file.join(flipped, "FILE_NAME", "left").select(
        "FILE_NAME", "n_passes", F.col("n_rows").cast("long"), "first_ingestion", "last_ingestion", "same_items",
        F.coalesce("n_flipped", F.lit(0)).cast("long").alias("n_flipped"))


def item_name_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw strings that received two or more standard names, with the first and last name by ID."""
    return _items(spark, tables_dir).groupBy(F.col("RAW_ITEM_DESCRIPTION").alias("raw_item")).agg(
        F.count("*").alias("n_rows"), F.countDistinct("PROCESSED_ITEM_DESCRIPTION").alias("n_names"),
        F.min_by("PROCESSED_ITEM_DESCRIPTION", "ID").alias("first_name"),
        F.max_by("PROCESSED_ITEM_DESCRIPTION", "ID").alias("last_name")).where(F.col("n_names") >= 2)


def processed_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per standard name: rows, raw spellings, model-named rows and the most common spelling."""
    items = _items(spark, tables_dir)
    pairs = items.groupBy("PROCESSED_ITEM_DESCRIPTION", "RAW_ITEM_DESCRIPTION").agg(
        F.count("*").alias("n"), F.count_if(F.col("EXTRACTION_METHOD") == config.METHOD_MODEL).alias("n_llm"))
    return pairs.groupBy(F.col("PROCESSED_ITEM_DESCRIPTION").alias("processed_name")).agg(
        F.sum("n").cast("long").alias("n_rows"), F.count("*").alias("n_raw_variants"),
        F.sum("n_llm").cast("long").alias("n_llm_rows"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("RAW_ITEM_DESCRIPTION").alias("raw"))).alias("top")
    ).select("processed_name", "n_rows", "n_raw_variants", "n_llm_rows", F.col("top.raw").alias("top_raw"))


def top_processed_items(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent standard names; the top-k is taken per partition before merging."""
    counts = _items(spark, tables_dir).groupBy(F.col("PROCESSED_ITEM_DESCRIPTION").alias("processed_name")).agg(
        F.count("*").alias("n_rows"))
    top = counts.orderBy(F.desc("n_rows"), F.asc("processed_name")).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n_rows"), F.asc("processed_name")))
                          .cast("int")).select("rank", "processed_name", "n_rows")


def llm_share_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rows by method and the share named by the model, on the stored naive clock."""
    items = _items(spark, tables_dir)
    return items.groupBy(F.to_date("INGESTION_TIME").alias("day")).agg(
        F.count("*").alias("n_rows"), F.count_if(F.col("EXTRACTION_METHOD") == config.METHOD_MODEL).alias("n_llm"),
        F.count_if(F.col("EXTRACTION_METHOD") == config.METHOD_CATALOG).alias("n_vectorstore"),
        F.countDistinct("FILE_NAME").alias("n_files")).select(
        "day", "n_rows", "n_llm", "n_vectorstore", (F.col("n_llm") / F.col("n_rows")).alias("llm_share"), "n_files")


def pass_item_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per write of a file: rows, model-named rows, distinct raw strings and ID range."""
    return _items(spark, tables_dir).groupBy(*PASS).agg(
        F.count("*").alias("n_rows"), F.count_if(F.col("EXTRACTION_METHOD") == config.METHOD_MODEL).alias("n_llm"),
        F.countDistinct("RAW_ITEM_DESCRIPTION").alias("n_distinct_raw"),
        F.min("ID").alias("min_id"), F.max("ID").alias("max_id"))


def with_violations(items: DataFrame) -> DataFrame:
    """Item rows with ``reasons``, the rules of the item table that each row breaks itself."""
    ids = items.groupBy("ID").agg(F.count("*").alias("times"))
    last_hit = items.where(F.col("EXTRACTION_METHOD") == config.METHOD_CATALOG).groupBy(*PASS).agg(
        F.max("ID").alias("last_hit_id"))
    x = items.join(ids, "ID", "left").join(last_hit, PASS, "left")
    any_null = F.lit(False)
    for c in ITEM_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    reasons = F.array(
        F.when(any_null, F.lit("null_value")),
        F.when(~F.coalesce(F.col("EXTRACTION_METHOD").isin(config.METHOD_CATALOG, config.METHOD_MODEL), F.lit(False)),
               F.lit("bad_method")),
        F.when(F.col("times") >= 2, F.lit("duplicate_id")),
        F.when((F.col("EXTRACTION_METHOD") == config.METHOD_MODEL) & (F.col("ID") < F.col("last_hit_id")),
               F.lit("order")))
    return x.select(*ITEM_COLUMNS, F.array_compact(reasons).alias("reasons"))


def invoice_item_violations(items: DataFrame) -> DataFrame:
    """(ID, reason) for each broken rule of the item table."""
    return with_violations(items).select("ID", F.explode("reasons").alias("reason")).distinct()


def validate_invoice_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoice_item_violations(_items(spark, tables_dir))


def quarantine_invoice_items(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write violating rows, with their reasons, apart from the table; returns the quarantine."""
    rows = with_violations(_items(spark, tables_dir)).where(F.size("reasons") > 0)
    out = fresh_state_dir(spark, out_dir, "item-quarantine")
    rows.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def spelling_variant_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw strings that differ only in case, white space or Unicode form, grouped by spelling key."""
    ship_package(spark)
    counts = _items(spark, tables_dir).groupBy(F.col("RAW_ITEM_DESCRIPTION").alias("raw")).agg(
        F.count("*").alias("n"))
    keyed = counts.withColumn("norm_key", spelling_key(F.col("raw")))
    return keyed.groupBy("norm_key").agg(F.count("*").alias("n_variants"), F.sum("n").cast("long").alias("n_rows")
                                         ).where(F.col("n_variants") >= 2)


def approx_distinct_items_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, HyperLogLog++ estimates (1% relative error) of distinct raw and standard strings."""
    items = _items(spark, tables_dir)
    agg = items.groupBy(F.to_date("INGESTION_TIME").alias("day")).agg(
        F.count("*").alias("n_rows"),
        F.approx_count_distinct("RAW_ITEM_DESCRIPTION", 0.01).alias("raw_est"),
        F.approx_count_distinct("PROCESSED_ITEM_DESCRIPTION", 0.01).alias("names_est"))
    return agg.select("day", "n_rows", F.least("raw_est", "n_rows").alias("n_raw_est"),
                      F.least("names_est", "n_rows").alias("n_names_est"))


def approx_top_raw_items(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Raw strings holding at least ``share`` of all rows.

    Counted with a combining aggregation (each task sends one partial count per string), which
    gives exact counts at the cost of a sketch.
    """
    items = _items(spark, tables_dir)
    counts = items.groupBy(F.col("RAW_ITEM_DESCRIPTION").alias("raw_item")).agg(F.count("*").alias("n_rows_est"))
    n = items.count()
    return counts.where(F.col("n_rows_est") >= F.lit(share * n))


# Reference SQL (DuckDB dialect, tables as views under their names), used to test the jobs above.

ITEM_NAME_DRIFT_SQL = """
SELECT RAW_ITEM_DESCRIPTION AS raw_item, count(*) AS n_rows,
       count(DISTINCT PROCESSED_ITEM_DESCRIPTION) AS n_names,
       arg_min(PROCESSED_ITEM_DESCRIPTION, ID) AS first_name,
       arg_max(PROCESSED_ITEM_DESCRIPTION, ID) AS last_name
FROM invoice_items GROUP BY RAW_ITEM_DESCRIPTION
HAVING count(DISTINCT PROCESSED_ITEM_DESCRIPTION) >= 2
"""

PROCESSED_NAME_VARIANTS_SQL = """
WITH p AS (
  SELECT PROCESSED_ITEM_DESCRIPTION AS name, RAW_ITEM_DESCRIPTION AS raw, count(*) AS n,
         count(*) FILTER (WHERE EXTRACTION_METHOD = 'LLM') AS n_llm
  FROM invoice_items GROUP BY 1, 2)
SELECT name AS processed_name, sum(n)::BIGINT AS n_rows, count(*) AS n_raw_variants,
       sum(n_llm)::BIGINT AS n_llm_rows, first(raw ORDER BY n DESC, raw ASC) AS top_raw
FROM p GROUP BY name
"""

TOP_PROCESSED_ITEMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, processed_name) AS INTEGER) AS rank, processed_name, n_rows
FROM (SELECT PROCESSED_ITEM_DESCRIPTION AS processed_name, count(*) AS n_rows FROM invoice_items GROUP BY 1)
QUALIFY rank <= 20
"""

LLM_SHARE_BY_DAY_SQL = """
SELECT CAST(INGESTION_TIME AS DATE) AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE EXTRACTION_METHOD = 'LLM') AS n_llm,
       count(*) FILTER (WHERE EXTRACTION_METHOD = 'VECTORSTORE') AS n_vectorstore,
       count(*) FILTER (WHERE EXTRACTION_METHOD = 'LLM') / count(*) AS llm_share,
       count(DISTINCT FILE_NAME) AS n_files
FROM invoice_items GROUP BY 1
"""

PASS_ITEM_SUMMARY_SQL = """
SELECT FILE_NAME, INGESTION_TIME, count(*) AS n_rows, count(*) FILTER (WHERE EXTRACTION_METHOD = 'LLM') AS n_llm,
       count(DISTINCT RAW_ITEM_DESCRIPTION) AS n_distinct_raw, min(ID) AS min_id, max(ID) AS max_id
FROM invoice_items GROUP BY 1, 2
"""

VALIDATE_INVOICE_ITEMS_SQL = """
WITH t AS (
  SELECT *, count(*) OVER (PARTITION BY ID) AS times,
         max(CASE WHEN EXTRACTION_METHOD = 'VECTORSTORE' THEN ID END)
           OVER (PARTITION BY FILE_NAME, INGESTION_TIME) AS last_hit
  FROM invoice_items)
SELECT ID, 'null_value' AS reason FROM t
WHERE ID IS NULL OR FILE_NAME IS NULL OR INGESTION_TIME IS NULL OR RAW_ITEM_DESCRIPTION IS NULL
   OR PROCESSED_ITEM_DESCRIPTION IS NULL OR EXTRACTION_METHOD IS NULL
UNION SELECT ID, 'bad_method' FROM t
WHERE EXTRACTION_METHOD IS NULL OR EXTRACTION_METHOD NOT IN ('VECTORSTORE', 'LLM')
UNION SELECT ID, 'duplicate_id' FROM t WHERE times >= 2
UNION SELECT ID, 'order' FROM t WHERE EXTRACTION_METHOD = 'LLM' AND ID < last_hit
"""

_PASSES_SQL = """
WITH passes AS (
  SELECT FILE_NAME, INGESTION_TIME, min(ID) AS first_id, count(*) AS n_rows,
         list_sort(list(RAW_ITEM_DESCRIPTION)) AS k
  FROM invoice_items GROUP BY 1, 2)"""

DEDUPE_REPLAYED_ROWS_SQL = _PASSES_SQL + """,
replays AS (
  SELECT p.FILE_NAME, p.INGESTION_TIME FROM passes p
  WHERE EXISTS (SELECT 1 FROM passes q WHERE q.FILE_NAME = p.FILE_NAME AND q.k = p.k AND q.first_id < p.first_id))
SELECT i.* FROM invoice_items i
WHERE NOT EXISTS (SELECT 1 FROM replays r WHERE r.FILE_NAME = i.FILE_NAME AND r.INGESTION_TIME = i.INGESTION_TIME)
"""

DETECT_REPLAYED_FILES_SQL = _PASSES_SQL + """,
f AS (
  SELECT FILE_NAME, count(*) AS n_passes, sum(n_rows)::BIGINT AS n_rows, min(INGESTION_TIME) AS first_ingestion,
         max(INGESTION_TIME) AS last_ingestion, count(DISTINCT k) = 1 AS same_items,
         arg_min(INGESTION_TIME, first_id) AS first_time
  FROM passes GROUP BY 1 HAVING count(*) >= 2),
llm_first AS (
  SELECT DISTINCT i.FILE_NAME, i.RAW_ITEM_DESCRIPTION FROM invoice_items i
  JOIN f ON i.FILE_NAME = f.FILE_NAME AND i.INGESTION_TIME = f.first_time
  WHERE i.EXTRACTION_METHOD = 'LLM'),
flipped AS (
  SELECT i.FILE_NAME, count(*) AS n FROM invoice_items i JOIN f ON i.FILE_NAME = f.FILE_NAME
  WHERE i.INGESTION_TIME <> f.first_time AND i.EXTRACTION_METHOD = 'VECTORSTORE'
    AND EXISTS (SELECT 1 FROM llm_first l WHERE l.FILE_NAME = i.FILE_NAME
                AND l.RAW_ITEM_DESCRIPTION = i.RAW_ITEM_DESCRIPTION)
  GROUP BY 1)
SELECT f.FILE_NAME, n_passes, n_rows, first_ingestion, last_ingestion, same_items,
       coalesce(flipped.n, 0)::BIGINT AS n_flipped
FROM f LEFT JOIN flipped ON f.FILE_NAME = flipped.FILE_NAME
"""

APPROX_TOP_RAW_ITEMS_SQL = """
SELECT RAW_ITEM_DESCRIPTION AS raw_item, count(*) AS n_rows_est FROM invoice_items GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM invoice_items)
"""
