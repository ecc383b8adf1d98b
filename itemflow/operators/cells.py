"""Cells in which similar vectors meet, and the rows of one group at a time from a sorted task.

Each vector visits the few pivots nearest to it in direction, so that two vectors at a small angle share
one. Cells and their vectors grow alike, with the square root of the table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa


def cell_count(rows: int, each: int) -> int:
    """Cells for ``rows`` vectors that visit ``each`` of them."""
    return max(1, each * math.isqrt(rows))


@lru_cache(maxsize=4)
def pivots(count: int, dimensions: int) -> np.ndarray:
    """Random directions, the same in every task."""
    found = np.random.default_rng(count).standard_normal((count, dimensions), np.float32)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def nearest_pivots(units: np.ndarray, count: int, each: int) -> np.ndarray:
    """Numbers of the ``each`` pivots nearest to each unit vector, in rising order."""
    each, found = min(each, count), []
    step = max(1, 2 ** 24 // count)
    for start in range(0, len(units), step):
        products = units[start:start + step].astype(np.float32) @ pivots(count, units.shape[1]).T
        found.append(np.sort(np.argpartition(-products, each - 1, axis=1)[:, :each], axis=1))
    return np.concatenate(found).astype(np.int32)


def sorted_groups(batches: Iterator[pa.RecordBatch], group: list[str]) -> Iterator[list[pa.RecordBatch]]:
    """The rows of each group, from batches sorted by the integer columns ``group``.

    A group ends where its marks change; the last one of a batch may go on in the next.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        marks = np.stack([batch[c].to_numpy() for c in group])
        borders = (np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(axis=0)) + 1).tolist()
        for start, end in zip([0, *borders], [*borders, batch.num_rows], strict=True):
            if held and any(held[0][c][0].as_py() != marks[k, start] for k, c in enumerate(group)):
                yield held
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield held
