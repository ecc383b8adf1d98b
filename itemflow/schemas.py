"""Spark schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

LANDING_FILES = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])

CATALOG = T.StructType([
    T.StructField("entry_id", T.LongType(), False),
    T.StructField("raw_item_name", T.StringType(), False),
    T.StructField("processed_item_name", T.StringType(), False),
    T.StructField("embedding", T.ArrayType(T.FloatType()), False),
])

INVOICE_ITEMS = T.StructType([
    T.StructField("ID", T.LongType(), False),
    T.StructField("FILE_NAME", T.StringType(), False),
    T.StructField("INGESTION_TIME", T.TimestampNTZType(), False),
    T.StructField("RAW_ITEM_DESCRIPTION", T.StringType(), False),
    T.StructField("PROCESSED_ITEM_DESCRIPTION", T.StringType(), False),
    T.StructField("EXTRACTION_METHOD", T.StringType(), False),
])

METRICS = T.StructType([
    T.StructField("file_path", T.StringType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("error", T.StringType(), True),
    T.StructField("text_method", T.StringType(), True),
    T.StructField("n_items", T.LongType(), False),
    T.StructField("n_known", T.LongType(), False),
    T.StructField("n_unknown", T.LongType(), False),
    T.StructField("n_fallback", T.LongType(), False),
    T.StructField("n_added", T.LongType(), False),
    T.StructField("n_written", T.LongType(), False),
    T.StructField("catalog_size", T.LongType(), False),
])

MODEL_REPLIES = T.StructType([
    T.StructField("call_id", T.LongType(), False),
    T.StructField("file_path", T.StringType(), False),
    T.StructField("kind", T.StringType(), False),
    T.StructField("request", T.StringType(), True),
    T.StructField("reply", T.StringType(), True),
    T.StructField("error", T.StringType(), True),
    T.StructField("called_at", T.TimestampType(), False),
])

ITEM_VECTORS = T.StructType([
    T.StructField("item_text", T.StringType(), False),
    T.StructField("model", T.StringType(), False),
    T.StructField("embedding", T.ArrayType(T.FloatType(), True), True),
    T.StructField("embedded_at", T.TimestampType(), False),
])

MAPPING_PAIRS = T.ArrayType(T.StructType([
    T.StructField("raw_item", T.StringType(), True),
    T.StructField("processed_item", T.StringType(), True),
]))
