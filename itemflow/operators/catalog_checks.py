"""Faults of a stored catalog that make it unfit for matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow.functions import vectors


def catalog_faults(catalog: DataFrame) -> DataFrame:
    """(entry_id, reason) for every fault; a clean catalog gives no rows.

    Reasons: null_embedding, bad_dimension (length differs from the most frequent one, ties to the
    larger), non_finite, not_unit (norm off 1 by more than 0.001), duplicate_id, null_name.
    """
    c = catalog.withColumn("n", F.when(F.col("embedding").isNotNull(), F.size("embedding")))
    top = (c.where(F.col("embedding").isNotNull()).groupBy("n").count()
           .agg(F.max(F.struct("count", "n")).alias("m")).first()["m"])
    common = top["n"] if top is not None else None
    ids = c.groupBy("entry_id").agg(F.count("*").alias("times"))
    x = c.withColumn("common", F.lit(common).cast("int")).join(ids, "entry_id")
    has_vec = F.col("embedding").isNotNull()
    finite = vectors.finite_elements(F.col("embedding"))
    reasons = F.array(
        F.when(~has_vec, F.lit("null_embedding")),
        F.when(has_vec & (F.col("n") != F.col("common")), F.lit("bad_dimension")),
        F.when(has_vec & ~finite, F.lit("non_finite")),
        F.when(has_vec & finite & (F.abs(vectors.norm(F.col("embedding")) - 1.0) > 0.001), F.lit("not_unit")),
        F.when(F.col("times") >= 2, F.lit("duplicate_id")),
        F.when(F.col("raw_item_name").isNull() | F.col("processed_item_name").isNull(), F.lit("null_name")))
    return x.select("entry_id", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason")).distinct()


class CatalogFaults(ValueError):
    """Raised when a stored catalog has faults and must not be matched against."""


def require_clean(catalog: DataFrame) -> None:
    """Refuse a catalog with faults, naming a few of them."""
    faults = catalog_faults(catalog).limit(5).collect()
    if faults:
        listed = ", ".join(f"{r.entry_id}: {r.reason}" for r in faults)
        raise CatalogFaults(f"the stored catalog has faults ({listed}); run check_catalog_consistency")
