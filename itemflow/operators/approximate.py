"""Approximate vector joins: vectors are compared only where they meet.

Each vector visits the cells of the few pivots nearest to it in direction, and the vectors of one cell are
compared exactly. Every returned distance is therefore true and only recall is traded: of unit vectors at
similarity 0.9 (angle about 19 degrees), 99 in 100 share a cell, and more of the closer ones. Candidates
never leave their task, so what is shuffled grows with the vectors and not with the pairs that meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from itemflow.operators.cells import cell_count, nearest_pivots, sorted_groups
from itemflow.operators.neighbours import near_pairs
from itemflow.session import cut_lineage, ship_package

#: Cells that each vector visits.
CELLS_EACH = 6
#: Vectors of one cell that a task holds; larger cells are split into block pairs.
_BLOCK = 16_384

_GROUP = ["cell", "b1", "b2"]


def _matrix(column: pa.Array, dimension: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)


def _in_cells(df: DataFrame, dimension: int, count: int) -> DataFrame:
    """Add the numbers of the cells that each vector visits, in rising order."""
    schema = T.StructType(df.schema.fields + [T.StructField("cells", T.ArrayType(T.IntegerType()))])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = nearest_pivots(_matrix(batch["embedding"], dimension), count, CELLS_EACH)
                cells = pa.array(list(found), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*batch.columns, cells], [*batch.schema.names, "cells"])

    return df.mapInArrow(place, schema)


def _visits(placed: DataFrame) -> DataFrame:
    """One row per vector and cell, dealt so that each task has whole groups of at most two blocks."""
    visits = placed.withColumn("cell", F.explode("cells"))
    blocks = cut_lineage(visits.groupBy("cell").agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias("blocks"))
                         .where("blocks > 1"))
    visits = (visits.join(blocks, "cell", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
              .withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("b1", F.least("block", "other")).withColumn("b2", F.greatest("block", "other"))
              .drop("blocks", "other"))
    return visits.repartition(*_GROUP).sortWithinPartitions(*_GROUP)


def _met_before(cells: np.ndarray, i: np.ndarray, j: np.ndarray, cell: int) -> np.ndarray:
    """Whether two vectors share a cell with a lower number, where their pair is found as well."""
    before = np.zeros(len(i), bool)
    for k in range(cells.shape[1]):
        own = cells[i, k]
        before |= (own < cell) & (cells[j] == own[:, None]).any(axis=1)
    return before


def approx_pairs(left: DataFrame, right: DataFrame | None, key: str, max_distance: float, dimension: int,
                 nearest: bool = False) -> DataFrame:
    """Pairs within ``max_distance`` that meet in a cell: key_a, key_b, distance.

    Without ``right``, each pair of ``left`` comes once, with key_a < key_b. With ``nearest``, each key_a
    comes only with what is nearest to it in each cell, ties included. Rows without a key or vector are left out.
    """
    ship_package(left.sparkSession)
    both = right is not None
    rows = left.select(F.col(key).alias("key"), "embedding", F.lit(0).alias("side"))
    if both:
        rows = rows.unionByName(right.select(F.col(key).alias("key"), "embedding", F.lit(1).alias("side")))
    rows = cut_lineage(rows.where(F.col("key").isNotNull() & F.col("embedding").isNotNull()))
    placed = cut_lineage(_in_cells(rows, dimension, cell_count(rows.count(), CELLS_EACH)))
    schema = T.StructType([T.StructField("key_a", rows.schema["key"].dataType),
                           T.StructField("key_b", rows.schema["key"].dataType), T.StructField("distance", T.DoubleType())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, _GROUP):
            table = pa.Table.from_batches(group).combine_chunks()
            cell, b1, b2 = (table[c][0].as_py() for c in _GROUP)
            keys, block, side = table["key"].combine_chunks(), table["block"].to_numpy(), table["side"].to_numpy()
            vectors = _matrix(table["embedding"].combine_chunks(), dimension)
            cells = np.stack(table["cells"].to_pylist()).astype(np.int32)
            if both:
                sides = [(np.flatnonzero((side == 0) & (block == x)), np.flatnonzero((side == 1) & (block == y)))
                         for x, y in {(b1, b2), (b2, b1)}]
            else:
                rank = np.unique(np.asarray(keys.to_pylist(), dtype=object), return_inverse=True)[1]
                sides = [(np.flatnonzero(block == b1), np.flatnonzero(block == b2))]
            for a, b in sides:
                for i, j, distance in near_pairs(vectors[a], vectors[b], max_distance):
                    i, j = a[i], b[j]
                    if nearest:
                        best = np.full(len(keys), np.inf)
                        np.minimum.at(best, i, distance)
                        keep = distance == best[i]
                    elif both:
                        keep = ~_met_before(cells, i, j, cell)
                    else:
                        keep = (rank[i] < rank[j]) if b1 == b2 else (rank[i] != rank[j])
                        keep[keep] = ~_met_before(cells, i[keep], j[keep], cell)
                    i, j, distance = i[keep], j[keep], distance[keep]
                    if not both:
                        i, j = np.where(rank[i] < rank[j], (i, j), (j, i))
                    yield pa.RecordBatch.from_arrays([keys.take(pa.array(i)), keys.take(pa.array(j)), pa.array(distance)],
                                                     ["key_a", "key_b", "distance"])

    return _visits(placed).mapInArrow(compare, schema)
