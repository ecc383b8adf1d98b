"""What past rows and the catalog itself tell about naming: names without a model, and how far matches are right."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.functions import vectors
from itemflow.operators.history import learn_clues, name_by_clues
from itemflow.operators.neighbours import nearest_entry
from itemflow.plans.common import Tables
from itemflow.session import cut_lineage
from itemflow.sources.store import load_catalog
from itemflow.sources.tables import table_path


def name_from_history(spark: SparkSession, tables_dir: str, cutoff: datetime = datetime(2026, 7, 1)) -> DataFrame:
    """Names for the item strings first written at or after ``cutoff``, learned from the rows before it.

    Strings without a ``predicted_name`` are left to the naming model.
    """
    rows = Tables(spark, tables_dir).invoice_items.select(
        F.col("RAW_ITEM_DESCRIPTION").alias("raw_item"), F.col("PROCESSED_ITEM_DESCRIPTION").alias("processed_item"),
        (F.col("INGESTION_TIME") < F.lit(cutoff).cast("timestamp_ntz")).alias("is_past"))
    past = rows.where("is_past")
    # One aggregation finds the new strings: a string seen before has a past row.
    new = rows.groupBy("raw_item").agg(F.max("is_past").alias("seen")).where("not seen")
    return name_by_clues(new, cut_lineage(learn_clues(past)))


def catalog_match_accuracy(spark: SparkSession, tables_dir: str,
                           thresholds=(0.70, 0.75, 0.80, 0.85, 0.90, 0.95)) -> DataFrame:
    """How often the catalog would name an unseen spelling rightly, at each similarity threshold.

    Every named entry is matched as if its raw name were new, that is against the entries of other raw names.
    ``n_missed`` counts entries that stay unknown though another spelling of their name is stored.
    """
    entries = load_catalog(spark, table_path(tables_dir, "catalog_entries")).where(
        (F.col("processed_item_name") != "") & (F.col("processed_item_name") != F.col("raw_item_name")))
    entries = cut_lineage(entries)
    best = nearest_entry(entries.withColumnRenamed("entry_id", "test_id"), entries, ["test_id"], other_than="raw_item_name")
    spellings = entries.groupBy("processed_item_name").agg(F.count_distinct("raw_item_name").alias("n_spellings"))
    match = entries.select("entry_id", F.col("processed_item_name").alias("match_name"))
    tests = (entries.select(F.col("entry_id").alias("test_id"), "processed_item_name").join(spellings, "processed_item_name")
             .join(best, "test_id", "left").join(match, "entry_id", "left"))
    right = F.coalesce(F.col("match_name") == F.col("processed_item_name"), F.lit(False))
    counts = []
    for i, threshold in enumerate(thresholds):
        known = vectors.is_known(F.col("distance"), threshold)
        counts += [F.count_if(known).alias(f"known{i}"), F.count_if(known & right).alias(f"right{i}"),
                   F.count_if(~known & (F.col("n_spellings") > 1)).alias(f"missed{i}")]
    rows = F.array(*[F.struct(
        F.lit(float(t)).alias("threshold"), F.col("n_tests"), F.col(f"known{i}").alias("n_known"),
        F.col(f"right{i}").alias("n_right"), F.col(f"missed{i}").alias("n_missed"),
        F.try_divide(F.col(f"right{i}"), F.col(f"known{i}")).alias("precision")) for i, t in enumerate(thresholds)])
    return tests.agg(F.count("*").alias("n_tests"), *counts).select(F.inline(rows))


CATALOG_MATCH_ACCURACY_SQL = """
WITH e AS (SELECT entry_id, raw_item_name AS raw, processed_item_name AS name, embedding FROM catalog_entries
           WHERE processed_item_name <> '' AND processed_item_name <> raw_item_name),
d AS (
  SELECT a.entry_id, b.name = a.name AS is_right, b.entry_id AS match_id,
         round(list_sum(list_transform(generate_series(1, len(a.embedding)),
               lambda i: (a.embedding[i]::DOUBLE - b.embedding[i]::DOUBLE) ^ 2)), 6) AS distance
  FROM e a JOIN e b ON a.raw <> b.raw
  QUALIFY row_number() OVER (PARTITION BY a.entry_id ORDER BY distance, match_id) = 1),
m AS (
  SELECT e.entry_id, d.is_right, 1.0 / (1.0 + d.distance) AS similarity,
         EXISTS (SELECT 1 FROM e o WHERE o.name = e.name AND o.raw <> e.raw) AS has_other
  FROM e LEFT JOIN d USING (entry_id)),
c AS (
  SELECT t.threshold::DOUBLE AS threshold, count(*) AS n_tests,
         count(*) FILTER (WHERE similarity >= t.threshold) AS n_known,
         count(*) FILTER (WHERE similarity >= t.threshold AND is_right) AS n_right,
         count(*) FILTER (WHERE coalesce(similarity < t.threshold, true) AND has_other) AS n_missed
  FROM m, (VALUES (0.70), (0.75), (0.80), (0.85), (0.90), (0.95)) t(threshold) GROUP BY ALL)
SELECT *, n_right / nullif(n_known, 0) AS precision FROM c
"""
