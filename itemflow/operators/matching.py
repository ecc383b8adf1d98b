"""Matching item vectors against the catalog: nearest entry, score, and the hit/miss split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow import config
from itemflow.functions import vectors
from itemflow.operators.neighbours import nearest_entry
from itemflow.session import cut_lineage


def nearest_catalog_entry(queries: DataFrame, catalog: DataFrame, key: str = "raw_item", **kw) -> DataFrame:
    """Exact nearest catalog entry of every query vector: key, entry_id, distance."""
    return nearest_entry(queries, catalog, [key], **kw)


def score_matches(nearest: DataFrame, threshold: float = config.DEFAULT_THRESHOLD) -> DataFrame:
    """Add ``similarity`` = 1/(1+distance) and ``is_known`` = similarity >= threshold."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie in (0, 1]")
    return nearest.withColumn("similarity", vectors.similarity(F.col("distance"))).withColumn(
        "is_known", vectors.is_known(F.col("distance"), threshold))


def match_strings(occurrences: DataFrame, cached: DataFrame, catalog: DataFrame,
                  threshold: float = config.DEFAULT_THRESHOLD) -> DataFrame:
    """Score each distinct item string of ``occurrences`` against ``catalog``.

    Matching runs on distinct strings only and is joined back by the caller: a hot string that
    makes up a third of the items is matched once.
    """
    strings = occurrences.select("raw_item").distinct().join(
        cached.select(F.col("item_text").alias("raw_item"), "embedding"), "raw_item")
    return score_matches(nearest_catalog_entry(strings, catalog.select("entry_id", "embedding")), threshold)


def split_known_unknown(occurrences: DataFrame, cached: DataFrame, catalog: DataFrame,
                        threshold: float = config.DEFAULT_THRESHOLD) -> DataFrame:
    """Hits take the nearest entry's id and name; misses keep their vector instead."""
    scored = match_strings(occurrences, cached, catalog, threshold)
    names = catalog.select("entry_id", F.col("processed_item_name").alias("entry_name"))
    strings = (scored.join(names, "entry_id", "left")
               .join(cached.select(F.col("item_text").alias("raw_item"), "embedding"), "raw_item"))
    known = F.col("is_known")
    strings = strings.select(
        "raw_item", "is_known",
        F.when(known, F.col("entry_id")).alias("entry_id"),
        F.when(known, F.col("entry_name")).alias("processed_item"),
        F.when(~known, F.col("embedding")).alias("embedding"))
    # Joined as a stored table, so that Spark can split the occurrences of a frequent string.
    strings = cut_lineage(strings)
    return occurrences.select("path", "item_pos", "raw_item").join(strings, "raw_item").select(
        "path", "item_pos", "raw_item", "is_known", "entry_id", "processed_item", "embedding")


def threshold_sweep(scored: DataFrame, thresholds=(0.80, 0.85, 0.90, 0.95)) -> DataFrame:
    """Strings the catalog would know at each threshold, in one aggregation over the scores."""
    counts = scored.groupBy().agg(
        F.count("*").alias("n_strings"),
        *[F.count_if(F.coalesce(F.col("similarity") >= F.lit(float(t)), F.lit(False))).alias(f"k{i}")
          for i, t in enumerate(thresholds)])
    rows = F.array(*[F.struct(F.lit(float(t)).alias("threshold"), F.col("n_strings"),
                              F.col(f"k{i}").cast("long").alias("n_known"))
                     for i, t in enumerate(thresholds)])
    return counts.select(F.inline(rows))
