"""Near duplicates among embedding vectors, by cosine.

Vectors meet in cells: each goes to the few pivots nearest to it in direction, so that two vectors at a
small angle share a cell. Within a cell, tiles of vectors are multiplied in 8-bit integers. Every vector
carries the length of its own rounding error, which bounds how far a product can be off, so that only
pairs possibly above the threshold are computed again in double precision. Pairs never leave their task:
it returns how many links each vector has and the few links that connect the same vectors.

The cells are the only approximation. Of pairs at a cosine of exactly 0.9, 99 in 100 share a cell with a
thousand pivots, and more of the closer ones; the share falls slowly as pivots are added for larger tables.
No link is ever wrong.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow.operators.cells import cell_count, nearest_pivots, sorted_groups
from itemflow.operators.graph import connected_components
from itemflow.session import cut_lineage, ship_package

#: Cells that each vector visits.
PIVOTS_EACH = 6
#: Vectors of one cell that a task holds; larger cells are split into block pairs.
_BLOCK = 16_384
#: Rows and columns of a tile.
_TILE = 1024
#: Products of 8-bit numbers are summed exactly in single precision over this many dimensions.
_EXACT = 1024


def quantise(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit numbers, the scale of each vector, and the length of what rounding took from it."""
    scales = np.abs(units).max(axis=1) / 127
    small = np.rint(units / scales[:, None]).astype(np.int8)
    return small, scales, np.linalg.norm(units - small * scales[:, None], axis=1)


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact dot products of 8-bit vectors."""
    total = np.zeros((len(left), len(right)))
    for start in range(0, left.shape[1], _EXACT):
        part = slice(start, start + _EXACT)
        total += left[:, part].astype(np.float32) @ right[:, part].astype(np.float32).T
    return total


def _units(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one; scaled first, so that no square overflows or vanishes."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class Cell:
    """Vectors that meet in one cell, or in two blocks of it, and the links among them."""

    def __init__(self, number: int, vectors: np.ndarray, cells: np.ndarray, copies: np.ndarray, threshold: float):
        self.number, self.cells, self.copies, self.threshold = number, cells, copies, threshold
        self.units = _units(vectors)
        self.small, self.scales, self.errors = quantise(self.units)
        self.links = np.zeros(len(vectors), np.int64)
        self.root = np.arange(len(vectors))

    def compare(self, rows: np.ndarray, columns: np.ndarray) -> None:
        """Count the links between two sets of vectors, or within one if they are the same."""
        within = rows is columns
        for r in range(0, len(rows), _TILE):
            for c in range(r if within else 0, len(columns), _TILE):
                self._tile(rows[r:r + _TILE], columns[c:c + _TILE], within and r == c)

    def _tile(self, a: np.ndarray, b: np.ndarray, same: bool) -> None:
        near = _products(self.small[a], self.small[b]) * self.scales[a, None] * self.scales[b]
        # |u.v - u'.v'| <= |u - u'| |v| + |u'| |v - v'|, and |u'| <= 1 + |u - u'|; the rest is for rounding.
        slack = self.errors[a, None] + self.errors[b] * (1 + self.errors[a, None]) + 1e-9
        i, j = np.nonzero(near >= self.threshold - slack)
        if same:
            i, j = i[i < j], j[i < j]
        unsure = np.flatnonzero(near[i, j] < self.threshold + slack[i, j])
        keep = np.ones(len(i), bool)
        for start in range(0, len(unsure), 2 ** 16):
            part = unsure[start:start + 2 ** 16]
            exact = np.einsum("ij,ij->i", self.units[a[i[part]]], self.units[b[j[part]]])
            keep[part] = exact >= self.threshold - 1e-12
        i, j = a[i[keep]], b[j[keep]]
        for start in range(0, len(i), 2 ** 18):
            self._link(i[start:start + 2 ** 18], j[start:start + 2 ** 18])

    def _link(self, i: np.ndarray, j: np.ndarray) -> None:
        # Two vectors may share several cells; their link counts in the first of them.
        before = np.zeros(len(i), bool)
        for k in range(self.cells.shape[1]):
            own = self.cells[i, k]
            before |= (own < self.number) & (self.cells[j] == own[:, None]).any(axis=1)
        i, j = i[~before], j[~before]
        np.add.at(self.links, i, self.copies[j])
        np.add.at(self.links, j, self.copies[i])
        while True:
            a, b = self.root[i], self.root[j]
            apart = a != b
            if not apart.any():
                return
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]


def _describe(vectors: DataFrame) -> DataFrame:
    """vec_id, key (equal for equal vectors, null for those that link with nothing) and the vector as bytes."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, values = [], []
            for row in batch["embedding"]:
                if not row.is_valid or row.values.null_count:
                    keys.append(None), values.append(None)
                    continue
                vector = np.asarray(row.values.to_numpy(zero_copy_only=False), np.float64) + 0.0
                good = len(vector) > 0 and np.isfinite(vector).all() and vector.any()
                values.append(vector.tobytes() if good else None)
                keys.append(xxhash.xxh3_128_digest(values[-1]) if good else None)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array(keys, pa.binary()), pa.array(values, pa.binary())],
                ["vec_id", "key", "vector"])

    return vectors.mapInArrow(describe, "vec_id long, key binary, vector binary")


def _in_cells(distinct: DataFrame, count: int) -> DataFrame:
    """Add the numbers of the cells that each vector visits."""
    each = PIVOTS_EACH

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [np.frombuffer(v, np.float64) for v in batch["vector"].to_pylist()]
            cells: list[list[int]] = [[]] * len(vectors)
            for size in {len(v) for v in vectors}:
                rows = [i for i, v in enumerate(vectors) if len(v) == size]
                found = nearest_pivots(_units(np.stack([vectors[i] for i in rows])), count, each)
                for i, numbers in zip(rows, found.tolist(), strict=True):
                    cells[i] = numbers
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.int32()))],
                                             [*batch.schema.names, "cells"])

    return distinct.mapInArrow(place, "key binary, vector binary, copies long, cells array<int>")


def _compare_cells(placed: DataFrame, threshold: float) -> DataFrame:
    """Rows (key, links, root): what each vector links with in one cell, and a vector it is connected with."""
    visits = placed.withColumn("size", F.length("vector")).withColumn("cell", F.explode("cells"))
    blocks = (visits.groupBy("size", "cell").agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias("blocks"))
              .where("blocks > 1"))
    visits = (visits.join(cut_lineage(blocks), ["size", "cell"], "left")
              .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
              .withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("size", "cell", F.least("block", "other").alias("b1"), F.greatest("block", "other").alias("b2"),
                      "block", "key", "vector", "copies", "cells"))
    group = ["size", "cell", "b1", "b2"]

    def links(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        keys, block = table["key"].to_pylist(), table["block"].to_numpy()
        vectors = np.stack([np.frombuffer(v, np.float64) for v in table["vector"].to_pylist()])
        cell = Cell(table["cell"][0].as_py(), vectors, np.array(table["cells"].to_pylist(), np.int32),
                    table["copies"].to_numpy(), threshold)
        if table["b1"][0] == table["b2"][0]:
            every = np.arange(len(keys))
            cell.compare(every, every)
        else:
            first = block == table["b1"][0].as_py()
            cell.compare(np.flatnonzero(first), np.flatnonzero(~first))
        rows = np.flatnonzero(cell.links)
        return pa.RecordBatch.from_arrays(
            [pa.array([keys[i] for i in rows], pa.binary()), pa.array(cell.links[rows]),
             pa.array([keys[i] for i in cell.root[rows]], pa.binary())], ["key", "links", "root"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in sorted_groups(batches, group):
            yield links(rows)

    return (visits.repartition(*group).sortWithinPartitions(*group)
            .mapInArrow(compare, "key binary, links long, root binary"))


def link_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Link vectors (vec_id, embedding) whose cosine is ``threshold`` or more.

    Returns one row per vector: vec_id, n_links (other vectors linked directly), component_id (smallest
    vec_id reachable by links, itself included) and kept (whether it is that one). Vectors that are null,
    empty or zero, or hold null or non-finite components, link with nothing, and vectors of different
    lengths not with each other. Equal vectors, repeated rows included, are compared once and all count
    as links. A vector without an id takes part like any other. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    ship_package(vectors.sparkSession)
    described = cut_lineage(_describe(vectors.select(F.col("vec_id").cast("long"), "embedding")))
    distinct = cut_lineage(described.where("key is not null").groupBy("key").agg(
        F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("vec_id").alias("first")))
    placed = _in_cells(distinct.select("key", "vector", "copies"), cell_count(distinct.count(), PIVOTS_EACH))
    found = cut_lineage(_compare_cells(placed, threshold))
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    components = connected_components(
        distinct.select(F.col("key").alias("id")),
        found.where("key <> root").select(F.col("key").alias("src"), F.col("root").alias("dst")))
    named = distinct.join(components.withColumnRenamed("id", "key"), "key")
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    result = cut_lineage(named.join(smallest, "component").join(links, "key", "left").select(
        "key", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    joined = described.select("vec_id", "key").join(result, "key", "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
