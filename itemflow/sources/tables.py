"""Readers for the stored tables of an invoice intake, one Parquet table per name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from itemflow import schemas


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table by name."""
    return spark.read.parquet(table_path(tables_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_or_empty(spark: SparkSession, tables_dir: str, name: str, schema: StructType) -> DataFrame:
    """A stored table, or an empty one before anything was stored."""
    if path_exists(spark, table_path(tables_dir, name)):
        return read_table(spark, tables_dir, name)
    return spark.createDataFrame([], schema)


def landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files as a folder source reports them: path, modificationTime, length, content."""
    return spark.read.schema(schemas.LANDING_FILES).parquet(table_path(tables_dir, "landing_files"))


def item_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "item_vectors")


def catalog_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_or_empty(spark, tables_dir, "catalog_entries", schemas.CATALOG)


def invoice_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_or_empty(spark, tables_dir, "invoice_items", schemas.INVOICE_ITEMS)


def model_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_replies")
