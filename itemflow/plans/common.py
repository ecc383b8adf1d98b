"""Shared pieces of the jobs: table access, default batch time and state folders."""

from __future__ import annotations

import os
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.sources import tables
from itemflow.session import checkpoint_dir


class Tables:
    """The stored tables of one intake, read on first use."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    @property
    def landing_files(self) -> DataFrame:
        return tables.landing_files(self.spark, self.dir)

    @property
    def item_vectors(self) -> DataFrame:
        return tables.item_vectors(self.spark, self.dir)

    @property
    def catalog_entries(self) -> DataFrame:
        return tables.catalog_entries(self.spark, self.dir)

    @property
    def invoice_items(self) -> DataFrame:
        return tables.invoice_items(self.spark, self.dir)

    @property
    def model_replies(self) -> DataFrame:
        return tables.model_replies(self.spark, self.dir)

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.dir, name)


def newest_file_time(files: DataFrame) -> datetime | None:
    """Naive (session time zone) clock of the newest file; the default stamp of a batch.

    Stamping a batch with its own data keeps a rerun byte-for-byte identical.
    """
    row = files.agg(F.max(F.col("modificationTime").cast("timestamp_ntz")).alias("t")).first()
    return row["t"]


def fresh_state_dir(spark: SparkSession, state_dir: str | None, label: str) -> str:
    """``state_dir`` if given, else a new folder inside the shared checkpoint folder."""
    if state_dir:
        return state_dir
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{label}-{uuid.uuid4().hex}")


def utc_date(spark: SparkSession, instant):
    """Calendar date of a timestamp instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def utc_hour(instant):
    """Start of the UTC hour of an instant, as an instant; no clock change moves it."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(instant) / 3600) * 3600)
