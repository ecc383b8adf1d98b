"""Links among embedding vectors against all pairs in double precision."""

import math

import numpy as np
import pytest

from itemflow.llm import near_vectors

SCHEMA = "vec_id long, embedding array<float>, key string, cell int"


def expected(rows, threshold):
    """Links and components by comparing every pair."""
    def usable(v):
        return v and all(x is not None and math.isfinite(x) for x in v) and any(v)

    vectors = [np.array(v, np.float32).astype(float) if usable(v) else None for _, v in rows]
    component, links = list(range(len(rows))), [0] * len(rows)
    for i, a in enumerate(vectors):
        for j, b in enumerate(vectors[:i]):
            if a is None or b is None or len(a) != len(b):
                continue
            if a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= threshold:
                links[i] += 1
                links[j] += 1
                old, new = component[i], component[j]
                component = [new if c == old else c for c in component]
    smallest = {}
    for (vec_id, _), c in zip(rows, component, strict=True):
        smallest[c] = min(smallest.get(c, vec_id), vec_id)
    return sorted((vec_id, n, smallest[c], vec_id == smallest[c])
                  for (vec_id, _), n, c in zip(rows, links, component, strict=True))


def found(spark, rows, threshold=0.9):
    df = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA)
    return sorted(tuple(r) for r in near_vectors.link_vectors(df, threshold).collect())


def clusters(rng, sizes, dimensions, spread):
    rows = []
    for size in sizes:
        centre = rng.normal(size=dimensions)
        for _ in range(size):
            rows.append((centre + spread * rng.normal(size=dimensions)).tolist())
    rng.shuffle(rows)
    return [(int(i), v) for i, v in zip(rng.permutation(len(rows)), rows, strict=True)]


# Made-up odd vectors: nothing, zeros, missing and non-finite numbers, another length, copies, other lengths of one direction.
ODD = [(100, None), (101, []), (102, [0.0, 0.0]), (103, [1.0, None]), (104, [math.nan, 1.0]), (105, [math.inf, 1.0]),
       (106, [1.0, 0.0, 0.0]), (107, [1.0, -0.0]), (108, [1.0, 0.0]), (108, [1.0, 0.0]), (109, [1e-30, 0.0]), (110, [-1.0, 0.0]),
       (111, [3e38, 3e38])]


def test_odd_vectors(spark):
    assert found(spark, ODD) == expected(ODD, 0.9)


@pytest.mark.parametrize("threshold", [0.9, 0.95])
def test_links_equal_all_pairs(spark, threshold):
    # Within a cluster the cosines lie on both sides of the threshold.
    rows = clusters(np.random.default_rng(5), [60, 5, 4, 3, 2, *[1] * 60], 16, 0.3)
    got, wanted = found(spark, rows, threshold), expected(rows, threshold)
    links = sum(n for _, n, _, _ in wanted)
    assert links > 400
    assert all(a[1] <= b[1] for a, b in zip(got, wanted, strict=True))
    assert sum(n for _, n, _, _ in got) >= 0.97 * links


def test_split_cells_count_every_pair_once(spark, monkeypatch):
    # Tasks see the small block size only through the plan: a cell of 200 vectors becomes block pairs.
    monkeypatch.setattr(near_vectors, "_BLOCK", 30)
    monkeypatch.setattr(near_vectors, "PIVOTS_EACH", 1)
    rows = clusters(np.random.default_rng(6), [200], 8, 0.02)
    assert found(spark, rows) == expected(rows, 0.9)


def test_rounding_bounds_hold():
    rng = np.random.default_rng(7)
    units = near_vectors._units(rng.normal(size=(300, 1500)) * rng.exponential(size=1500) ** 3)
    small, scales, errors = near_vectors.quantise(units)
    off = np.abs(near_vectors._products(small, small) * scales[:, None] * scales - units @ units.T)
    assert (off <= errors[:, None] + errors * (1 + errors[:, None]) + 1e-9).all()


def test_empty_table(spark):
    assert found(spark, []) == []
