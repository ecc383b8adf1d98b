"""Consecutive numbering in a global order without funnelling rows through one task.

Rows are range-partitioned and sorted by the order key; each row's position inside its partition
comes from ``monotonically_increasing_id``; partition sizes (one small row per partition, a bound
known in advance) give each partition its offset. The sorted frame is written to the checkpoint
folder once, so the counts and the numbers come from the same materialized rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itemflow.session import cut_lineage

_LOW_BITS = (1 << 33) - 1


def consecutive_ids(df: DataFrame, order_cols: list, start, out: str) -> DataFrame:
    """Add ``out`` = start, start + 1, ... following ``order_cols`` (which must be unique).

    ``start`` is a Python int or a one-value Column expression without row references.
    """
    ordered = cut_lineage(df.orderBy(*order_cols).withColumn("_mid", F.monotonically_increasing_id()))
    ordered = ordered.withColumn("_part", F.shiftright("_mid", 33))
    sizes = ordered.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = sizes.select("_part", F.coalesce(
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    start_col: Column = start if isinstance(start, Column) else F.lit(int(start))
    numbered = ordered.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(
        out, (start_col + F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))).cast("long")
    ).drop("_mid", "_part", "_offset")
