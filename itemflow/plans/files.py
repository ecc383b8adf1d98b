"""Jobs over the landing folder: listing, decoding, item lines, gating and folder reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itemflow import config
from itemflow.functions import paths
from itemflow.operators import documents, gating
from itemflow.operators.embeddings import lookup_cached_embeddings
from itemflow.operators.embeddings import missing_embeddings as missing_embeddings_op
from itemflow.plans.common import Tables, newest_file_time


def _scanned(spark, tables_dir):
    return documents.scan_invoice_files(Tables(spark, tables_dir).landing_files)


def _monitored(spark, tables_dir):
    return documents.filter_monitored_files(_scanned(spark, tables_dir))


def _texts(spark, tables_dir):
    return documents.extract_text(_monitored(spark, tables_dir))


def scan_invoice_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The files a folder source lists, bytes kept."""
    return _scanned(spark, tables_dir)


def identify_files(spark: SparkSession, tables_dir: str, batch_time: datetime | None = None) -> DataFrame:
    """Local path, base name and ingestion time of each listed file (the batch's newest file time by default)."""
    scanned = _scanned(spark, tables_dir)
    if batch_time is None:
        batch_time = newest_file_time(scanned)
    return documents.identify_files(scanned, batch_time)


def filter_monitored_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _monitored(spark, tables_dir).select("path", "extension")


def extract_pdf_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.extract_pdf_pages(_monitored(spark, tables_dir))


def ocr_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.ocr_images(_monitored(spark, tables_dir))


def assemble_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.assembled_pdf_text(_monitored(spark, tables_dir))


def extract_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _texts(spark, tables_dir).select("path", "text", "text_method")


def extract_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.extract_items(_texts(spark, tables_dir))


def gate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    scanned = documents.scan_invoice_files(t.landing_files)
    texts = documents.extract_text(documents.filter_monitored_files(scanned))
    items = documents.extract_items(texts)
    status = gating.gate_files(scanned, texts, items, lookup_cached_embeddings(t.item_vectors))
    return status.select("path", "status")


def text_extraction_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monitored files and bytes by extension and text method."""
    return _texts(spark, tables_dir).groupBy("extension", "text_method").agg(
        F.count("*").alias("n_files"), F.sum("length").alias("total_bytes"))


def duplicate_invoice_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files with byte-identical content (length above 0), grouped by a SHA-256 digest of the bytes.

    The aggregation moves a 32-byte digest per file, never the file itself.
    """
    scanned = _scanned(spark, tables_dir).where(F.col("length") > 0)
    digested = scanned.select("path", "length", F.sha2("content", 256).alias("digest"))
    groups = digested.groupBy("digest", "length").agg(
        F.count("*").alias("group_size"), F.min("path").alias("group_key")).where(F.col("group_size") >= 2)
    return digested.join(groups, ["digest", "length"]).select("path", "group_key", "group_size")


def late_files(spark: SparkSession, tables_dir: str, as_of: datetime | None = None,
               max_file_age_days: float = 30.0) -> DataFrame:
    """Listed files older than ``as_of`` minus the age limit (``as_of`` defaults to the newest file)."""
    scanned = _scanned(spark, tables_dir)
    as_of_col = (F.lit(as_of).cast("timestamp") if as_of is not None
                 else F.lit(scanned.agg(F.max("modificationTime")).first()[0]))
    age_s = F.unix_micros(as_of_col) - F.unix_micros(F.col("modificationTime"))
    return scanned.select("path", "modificationTime", (age_s / F.lit(86400.0e6)).alias("age_days")).where(
        F.col("age_days") > F.lit(max_file_age_days))


def file_intake_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing subfolder: files, visible, monitored and empty files, and bytes."""
    lf = Tables(spark, tables_dir).landing_files
    name = paths.base_name(F.col("path"))
    visible = paths.is_visible(F.col("path"), F.col("length"))
    monitored = visible & F.coalesce(paths.extension(name).isin(list(config.MONITORED_EXTENSIONS)), F.lit(False))
    return lf.groupBy(paths.folder_name(F.col("path")).alias("folder")).agg(
        F.count("*").alias("n_files"), F.count_if(visible).alias("n_visible"),
        F.count_if(monitored).alias("n_monitored"), F.count_if(F.col("length") == 0).alias("n_zero_bytes"),
        F.sum("length").alias("total_bytes"))


def vendor_top_items(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per landing subfolder, the k item strings billed most often."""
    items = extract_items(spark, tables_dir)
    counts = items.groupBy(paths.folder_name(F.col("path")).alias("folder"), "raw_item").agg(
        F.count("*").alias("n_occurrences"))
    w = Window.partitionBy("folder").orderBy(F.desc("n_occurrences"), F.asc("raw_item"))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("folder", F.col("rank").cast("int"), "raw_item", "n_occurrences")


def resent_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monitored landing files whose name stem matches a stem already in the item table."""
    t = Tables(spark, tables_dir)
    files = _monitored(spark, tables_dir).select("path", paths.stem(paths.base_name(F.col("path"))).alias("stem"))
    prior = t.invoice_items.groupBy(paths.stem(F.col("FILE_NAME")).alias("stem")).agg(
        F.count("*").alias("prior_rows"), F.max("INGESTION_TIME").alias("last_prior_ingestion"))
    return files.join(prior, "stem").select("path", "stem", "prior_rows", "last_prior_ingestion")


def missing_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item strings of the invoices without a usable cached vector."""
    t = Tables(spark, tables_dir)
    return missing_embeddings_op(extract_items(spark, tables_dir), lookup_cached_embeddings(t.item_vectors))


# Reference SQL (DuckDB dialect, tables as views under their names), used to test the jobs above.

_SCANNED_SQL = """
WITH scanned AS (
  SELECT *, regexp_extract(path, '[^/]*$') AS name FROM landing_files
  WHERE NOT starts_with(regexp_extract(path, '[^/]*$'), '.')
    AND NOT starts_with(regexp_extract(path, '[^/]*$'), '_') AND length > 0),
named AS (
  SELECT *, CASE WHEN regexp_matches(name, '^\\.*[^.].*\\.([^.]*)$')
                 THEN lower(regexp_extract(name, '^\\.*[^.].*\\.([^.]*)$', 1)) END AS extension
  FROM scanned)"""

FILTER_MONITORED_FILES_SQL = _SCANNED_SQL + """
SELECT path, extension FROM named WHERE extension IN ('pdf', 'jpg', 'jpeg', 'png')
"""

IDENTIFY_FILES_SQL = _SCANNED_SQL + """,
local AS (
  SELECT path, CASE WHEN starts_with(path, 'file://') THEN substr(path, 8)
                    WHEN starts_with(path, 'file:') THEN substr(path, 6) ELSE path END AS file_path
  FROM scanned)
SELECT path, file_path, regexp_extract(file_path, '[^/]*$') AS file_name,
       (SELECT timezone('UTC', max(modificationTime)) FROM scanned) AS ingestion_time
FROM local
"""

LATE_FILES_SQL = _SCANNED_SQL + """,
t AS (SELECT max(modificationTime) AS as_of FROM scanned)
SELECT path, modificationTime, (epoch_us(as_of) - epoch_us(modificationTime)) / 86400e6 AS age_days
FROM scanned, t WHERE (epoch_us(as_of) - epoch_us(modificationTime)) / 86400e6 > 30
"""

FILE_INTAKE_REPORT_SQL = """
WITH f AS (
  SELECT *, regexp_extract(path, '[^/]*$') AS name, regexp_extract(path, '([^/]*)/[^/]*$', 1) AS folder
  FROM landing_files),
g AS (
  SELECT *, NOT starts_with(name, '.') AND NOT starts_with(name, '_') AND length > 0 AS visible,
         CASE WHEN regexp_matches(name, '^\\.*[^.].*\\.([^.]*)$')
              THEN lower(regexp_extract(name, '^\\.*[^.].*\\.([^.]*)$', 1)) END AS extension
  FROM f)
SELECT folder, count(*) AS n_files, count(*) FILTER (WHERE visible) AS n_visible,
       count(*) FILTER (WHERE visible AND extension IN ('pdf', 'jpg', 'jpeg', 'png')) AS n_monitored,
       count(*) FILTER (WHERE length = 0) AS n_zero_bytes, sum(length)::BIGINT AS total_bytes
FROM g GROUP BY folder
"""

DUPLICATE_INVOICE_FILES_SQL = _SCANNED_SQL + """
SELECT path, group_key, group_size FROM (
  SELECT path, min(path) OVER (PARTITION BY content) AS group_key, count(*) OVER (PARTITION BY content) AS group_size
  FROM scanned)
WHERE group_size >= 2
"""

RESENT_INVOICES_SQL = _SCANNED_SQL + """,
stems AS (
  SELECT path, CASE WHEN extension IS NULL THEN name
                    ELSE substr(name, 1, length(name) - length(regexp_extract(name, '^\\.*[^.].*\\.([^.]*)$', 1)) - 1)
               END AS stem
  FROM named WHERE extension IN ('pdf', 'jpg', 'jpeg', 'png')),
prior AS (
  SELECT CASE WHEN regexp_matches(FILE_NAME, '^\\.*[^.].*\\.([^.]*)$')
              THEN substr(FILE_NAME, 1, length(FILE_NAME)
                          - length(regexp_extract(FILE_NAME, '^\\.*[^.].*\\.([^.]*)$', 1)) - 1)
              ELSE FILE_NAME END AS stem,
         count(*) AS prior_rows, max(INGESTION_TIME) AS last_prior_ingestion
  FROM invoice_items GROUP BY 1)
SELECT s.path, s.stem, p.prior_rows, p.last_prior_ingestion FROM stems s JOIN prior p ON s.stem = p.stem
"""
