"""Item vectors: the embedding cache and the embedding model backend."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from itemflow import config
from itemflow.functions import vectors
from itemflow.session import ship_package, spread

Embedder = Callable[[list], list]


def lookup_cached_embeddings(item_vectors: DataFrame, model: str = config.EMBEDDING_MODEL,
                             dimension: int = config.EMBEDDING_DIMENSION, only: DataFrame | None = None) -> DataFrame:
    """One valid vector per item text, or none when the latest valid rows disagree.

    Valid rows are of ``model`` with ``dimension`` finite elements. Among a text's valid rows the
    latest ``embedded_at`` wins; if the rows at that instant hold different vectors the text gets
    no vector. Both aggregations combine map-side, so a text stored many times stays cheap.
    ``only`` (a frame of ``item_text``) restricts the lookup to the strings a batch needs, so a
    micro-batch does not aggregate the whole cache.
    """
    valid = item_vectors.where((F.col("model") == model) & vectors.is_valid_vector(F.col("embedding"), dimension))
    if only is not None:
        valid = valid.join(only.select("item_text").distinct(), "item_text", "left_semi")
    per_instant = valid.groupBy("item_text", "embedded_at").agg(
        F.min("embedding").alias("lo"), F.max("embedding").alias("hi"))
    latest = per_instant.groupBy("item_text").agg(
        F.max_by(F.struct("lo", "hi"), "embedded_at").alias("v"))
    return latest.where(F.col("v.lo") == F.col("v.hi")).select(
        "item_text", F.col("v.lo").alias("embedding"))


def embedding_cache_audit(item_vectors: DataFrame) -> DataFrame:
    """Per model: rows, texts, failed rows, dimension, wrong lengths, non-unit rows, repeats, conflicts."""
    iv = item_vectors.withColumn("n", F.size("embedding"))
    dims = (iv.where(F.col("embedding").isNotNull()).groupBy("model", "n").count()
            .groupBy("model").agg(F.max(F.struct("count", "n")).alias("m"))
            .select("model", F.col("m.n").cast("int").alias("dimension")))
    distinct_rows = iv.select("item_text", "model", "embedding", "embedded_at").distinct() \
        .groupBy("model").agg(F.count("*").alias("n_distinct_rows"))
    conflicts = (iv.where(F.col("embedding").isNotNull()).select("model", "item_text", "embedding").distinct()
                 .groupBy("model", "item_text").count().where(F.col("count") >= 2)
                 .groupBy("model").agg(F.count("*").alias("n_conflicts")))
    # One row per model, sent to the vectors: sorted by model, nearly all of them would meet in one task.
    base = iv.join(F.broadcast(dims), "model", "left")
    not_unit = F.abs(vectors.norm(F.col("embedding")) - 1.0) > 0.001
    agg = base.groupBy("model").agg(
        F.count("*").alias("n_rows"),
        F.countDistinct("item_text").alias("n_texts"),
        F.count_if(F.col("embedding").isNull()).alias("n_null"),
        F.first("dimension").alias("dimension"),
        F.count_if(F.col("embedding").isNotNull() & (F.col("n") != F.col("dimension"))).alias("n_bad_dimension"),
        F.count_if(F.col("embedding").isNotNull() & F.coalesce(not_unit, F.lit(True))).alias("n_not_unit"))
    return (agg.join(distinct_rows, "model", "left").join(conflicts, "model", "left")
            .select("model", "n_rows", "n_texts", "n_null", "dimension", "n_bad_dimension", "n_not_unit",
                    (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_repeats"),
                    F.coalesce("n_conflicts", F.lit(0)).cast("long").alias("n_conflicts")))


def embed_items(strings: DataFrame, embedder: Callable[[], Embedder], dimension: int = config.EMBEDDING_DIMENSION,
                request_size: int = 256, parallel_requests: int | None = None) -> DataFrame:
    """One vector per distinct ``raw_item`` from an embedding model backend.

    Strings are deduplicated first so the model is asked once per distinct string, in requests of
    ``request_size`` strings. A failed request is split and retried down to single strings, so a
    failure gives null only for the strings that fail on their own. Vectors of another length are
    treated as failures. ``parallel_requests`` tasks ask at a time, one for each core by default.
    """
    ship_package(strings.sparkSession)
    distinct = strings.select("raw_item").where(F.col("raw_item").isNotNull()).distinct()
    schema = T.StructType([T.StructField("raw_item", T.StringType()),
                           T.StructField("embedding", T.ArrayType(T.FloatType()))])

    def ask(model, texts):
        try:
            got = model(list(texts))
            if len(got) != len(texts):
                raise ValueError("embedding count differs from request")
            return [np.asarray(v, dtype=np.float32) if v is not None and len(v) == dimension else None for v in got]
        except Exception:
            if len(texts) == 1:
                return [None]
            mid = len(texts) // 2
            return ask(model, texts[:mid]) + ask(model, texts[mid:])

    def run(batches):
        model = embedder()
        for pdf in batches:
            texts = pdf["raw_item"].tolist()
            out = []
            for s in range(0, len(texts), request_size):
                out.extend(ask(model, texts[s:s + request_size]))
            yield pd.DataFrame({"raw_item": texts, "embedding": out})

    return spread(distinct, parallel_requests).mapInPandas(run, schema)


def missing_embeddings(items: DataFrame, cached: DataFrame) -> DataFrame:
    """Item strings with no usable cached vector: raw_item, n_files, n_occurrences."""
    counts = items.groupBy("raw_item").agg(F.countDistinct("path").alias("n_files"),
                                           F.count("*").alias("n_occurrences"))
    return counts.join(cached.select(F.col("item_text").alias("raw_item")), "raw_item", "left_anti")
