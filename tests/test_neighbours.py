"""The exact vector joins against brute force, in both physical forms."""

import numpy as np
import pytest

from itemflow.operators import neighbours
from itemflow.operators.neighbours import DimensionMismatch, _cross_blocks, nearest_entry, near_pairs, pairs_within


def frames(spark, rng, nq=60, nc=40, dim=8, dup=True):
    q = rng.normal(size=(nq, dim)).astype(np.float32)
    c = rng.normal(size=(nc, dim)).astype(np.float32)
    if dup:
        c[5] = c[3]          # an exact duplicate entry: the lower id must win
        q[0] = c[3]          # a query at distance 0
    qdf = spark.createDataFrame([(f"q{i}", [float(x) for x in v]) for i, v in enumerate(q)],
                                "raw_item string, embedding array<float>")
    cdf = spark.createDataFrame([(i + 1, [float(x) for x in v]) for i, v in enumerate(c)],
                                "entry_id long, embedding array<float>")
    return q, c, qdf, cdf


def brute_nearest(q, c):
    out = {}
    for i, v in enumerate(q):
        d = np.round(((c.astype(np.float64) - v.astype(np.float64)) ** 2).sum(1), 6)
        best = min(range(len(c)), key=lambda j: (d[j], j))
        out[f"q{i}"] = (best + 1, d[best])
    return out


@pytest.mark.parametrize("form", ["broadcast", "blocked"])
def test_nearest_equals_brute_force(spark, form):
    rng = np.random.default_rng(1)
    q, c, qdf, cdf = frames(spark, rng)
    kw = {} if form == "broadcast" else {"broadcast_limit_bytes": 0, "query_block_rows": 7,
                                         "candidate_block_rows": 9}
    got = {r.raw_item: (r.entry_id, r.distance) for r in nearest_entry(qdf, cdf, ["raw_item"], **kw).collect()}
    want = brute_nearest(q, c)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-12, k
    assert got["q0"] == (4, 0.0)


def test_empty_catalog_leaves_queries_unmatched(spark):
    rng = np.random.default_rng(2)
    _, _, qdf, cdf = frames(spark, rng)
    out = nearest_entry(qdf, cdf.limit(0), ["raw_item"]).collect()
    assert len(out) == 60 and all(r.entry_id is None and r.distance is None for r in out)


def test_dimension_mismatch_fails(spark):
    rng = np.random.default_rng(3)
    _, _, qdf, _ = frames(spark, rng)
    _, _, _, cdf = frames(spark, rng, dim=9)
    with pytest.raises(DimensionMismatch):
        nearest_entry(qdf, cdf, ["raw_item"])


@pytest.mark.parametrize("form", ["broadcast", "blocked"])
def test_pairs_within_equals_brute_force(spark, form):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(12, 6))
    pts = np.concatenate([base + rng.normal(scale=0.15, size=base.shape) for _ in range(5)]).astype(np.float32)
    df = spark.createDataFrame([(f"s{i:03d}", [float(x) for x in v]) for i, v in enumerate(pts)],
                               "raw_item string, embedding array<float>")
    kw = {} if form == "broadcast" else {"broadcast_limit_bytes": 0, "block_rows": 11}
    limit = 0.25
    got = {(r.key_a, r.key_b): r.distance for r in pairs_within(df, None, "raw_item", limit, **kw).collect()}
    want = {}
    for i in range(len(pts)):
        for j in range(len(pts)):
            if f"s{i:03d}" < f"s{j:03d}":
                d = round(float(((pts[i].astype(np.float64) - pts[j]) ** 2).sum()), 6)
                if d <= limit:
                    want[(f"s{i:03d}", f"s{j:03d}")] = d
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_expression_form_agrees_with_kernel(spark):
    from pyspark.sql import functions as F

    from itemflow.functions.vectors import squared_distance

    rng = np.random.default_rng(6)
    _, _, qdf, cdf = frames(spark, rng, nq=25, nc=15)
    pairs = qdf.crossJoin(cdf.withColumnRenamed("embedding", "c"))
    yard = pairs.groupBy("raw_item").agg(
        F.min(F.struct(squared_distance(F.col("embedding"), F.col("c")).alias("d"), "entry_id")).alias("b"))
    want = {r.raw_item: (r.b.entry_id, r.b.d) for r in yard.collect()}
    got = {r.raw_item: (r.entry_id, r.distance) for r in nearest_entry(qdf, cdf, ["raw_item"]).collect()}
    assert got == want


def test_banded_blocked_self_join_on_cached_vectors(spark):
    from conftest import data_dir
    from itemflow.functions.vectors import max_distance
    from itemflow.plans import vectors as vector_jobs

    q = vector_jobs.lookup_cached_embeddings(spark, data_dir("sf0.01")).withColumnRenamed("item_text", "raw_item")
    limit = max_distance(0.9)
    broadcast = {(r.key_a, r.key_b): r.distance for r in pairs_within(q, None, "raw_item", limit).collect()}
    blocked = {(r.key_a, r.key_b): r.distance for r in
               pairs_within(q, None, "raw_item", limit, broadcast_limit_bytes=0, block_rows=97).collect()}
    assert blocked == broadcast and len(broadcast) > 0


def test_near_pairs_come_a_bounded_number_at_a_time():
    same = np.zeros((1200, 4), np.float32)
    parts = [len(i) for i, _, _ in near_pairs(same, same, 0.1)]
    assert sum(parts) == 1200 * 1200 and max(parts) <= 262_144


def test_a_small_side_does_not_multiply_the_large_one(spark):
    rng = np.random.default_rng(5)
    rows = [(f"s{i:03}", [float(x) for x in v]) for i, v in enumerate(rng.normal(0, 0.1, (300, 4)))]
    large = spark.createDataFrame(rows, "raw_item string, embedding array<float>")
    small = large.where("raw_item < 's020'")
    blocked = pairs_within(large, small, "raw_item", 0.02, broadcast_limit_bytes=0, block_rows=20)
    wanted = pairs_within(large, small, "raw_item", 0.02)
    assert sorted(map(tuple, blocked.collect())) == sorted(map(tuple, wanted.collect()))
    sent, copied = _cross_blocks(large, small, "raw_item", 15, 1)
    assert (sent.count(), copied.count()) == (300, 20 * 15)


def test_many_candidates_are_not_all_compared(monkeypatch):
    rng = np.random.default_rng(8)
    lines = rng.normal(size=(20, 16))
    points = (lines[rng.integers(0, 20, 6000)] + rng.normal(0, 0.1, (6000, 16))).astype(np.float32)
    points[7], points[11] = points[3], np.nan
    some, ids = points[:300].copy(), rng.permutation(6000)
    distances = np.round(((some[:, None].astype(np.float64) - points) ** 2).sum(2), 6)
    compared, factors = [], neighbours._factors
    monkeypatch.setattr(neighbours, "_factors", lambda a, b: compared.append(len(a) * len(b)) or factors(a, b))

    found = {(i, j): d for part in near_pairs(some, points, 0.3) for i, j, d in zip(*part, strict=True)}
    assert found == {(i, j): distances[i, j] for i, j in np.argwhere(distances <= 0.3)}
    assert sum(compared) < distances.size / 4

    compared.clear()
    points[11] = points[12]
    distances[:, 11] = distances[:, 12]
    groups = np.arange(6000) % 3
    for own, others in ((None, None), (groups[:300], groups)):
        wanted = np.where(np.isnan(distances) | (False if own is None else own[:, None] == others), np.inf, distances)
        entry, distance = neighbours.nearest_kernel(some, ids, points, own, others)
        assert (distance == wanted.min(1)).all() and entry[11] == -1
        ties = np.where(wanted == wanted.min(1)[:, None], ids, 6000).min(1)
        assert (np.delete(entry, 11) == np.delete(ties, 11)).all()
    assert sum(compared) < distances.size
