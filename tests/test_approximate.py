"""Approximate jobs stay within their stated error against the exact jobs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from itemflow.operators.approximate import approx_pairs
from itemflow.plans import items, vectors

SFS = ["sf0.01", "odd"]


@pytest.mark.parametrize("sf", SFS)
def test_approx_nearest_catalog_entry(spark, sf):
    d = data_dir(sf)
    exact = {r.raw_item: (r.entry_id, r.distance, r.is_known) for r in vectors.score_matches(spark, d).collect()}
    approx = {r.raw_item: (r.entry_id, r.distance) for r in vectors.approx_nearest_catalog_entry(spark, d).collect()}
    assert approx.keys() == exact.keys()
    found = 0
    for k, (eid, dist) in approx.items():
        if eid is None:
            continue
        assert dist <= 0.111111 and exact[k][2]
        if eid == exact[k][0]:
            assert dist == exact[k][1]
        found += 1
    known = sum(1 for v in exact.values() if v[2])
    assert found >= 0.95 * known


@pytest.mark.parametrize("sf", SFS)
def test_approx_near_duplicates(spark, sf):
    d = data_dir(sf)
    exact = {(r.item_a, r.item_b): r.distance for r in vectors.near_duplicate_items(spark, d).collect()}
    approx = {(r.item_a, r.item_b): r.distance for r in vectors.approx_near_duplicate_items(spark, d).collect()}
    assert set(approx) <= set(exact)
    assert all(abs(approx[k] - exact[k]) < 1e-12 for k in approx)
    assert len(approx) >= 0.9 * len(exact)


def _made_up_vectors(spark, n):
    spread = np.random.default_rng(3).normal(0, 0.02, (n, 8))
    return spark.createDataFrame([(f"s{i:03}", [1.0 + float(x) for x in row]) for i, row in enumerate(spread)],
                                 "raw_item string, embedding array<float>")


def test_candidates_are_compared_where_they_meet(spark):
    rows = _made_up_vectors(spark, 200)
    pairs = approx_pairs(rows, None, "raw_item", 0.1, 8)
    assert "hashpartitioning(key_a" not in pairs._jdf.queryExecution().toString()
    got = [(r.key_a, r.key_b) for r in pairs.collect()]
    assert len(got) == len(set(got)) == 200 * 199 // 2 and all(a < b for a, b in got)


def test_only_the_nearest_leaves_a_cell(spark):
    rows = _made_up_vectors(spark, 200)
    every = approx_pairs(rows, rows, "raw_item", 0.1, 8)
    nearest = approx_pairs(rows, rows, "raw_item", 0.1, 8, nearest=True).collect()
    assert every.count() == 200 * 200 and len(nearest) <= 200 * 6
    assert {r.key_a for r in nearest} == {r.key_b for r in nearest if r.key_a == r.key_b}


@pytest.mark.parametrize("sf", SFS)
def test_approx_quantiles(spark, sf):
    d = data_dir(sf)
    values = sorted(r.similarity for r in vectors.score_matches(spark, d).collect() if r.similarity is not None)
    n = len(values)
    got = sorted((r.q, r.value) for r in vectors.approx_similarity_quantiles(spark, d).collect())
    assert [q for q, _ in got] == [round(0.1 * i, 1) for i in range(1, 10)]
    prev = None
    for q, v in got:
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks and any(abs(rk - q * n) <= 0.01 * n + 1 for rk in ranks)
        assert prev is None or v >= prev
        prev = v


@pytest.mark.parametrize("sf", SFS)
def test_approx_distinct_by_day(spark, sf):
    d = data_dir(sf)
    t = spark.read.parquet(f"{d}/invoice_items.parquet")
    exact = {r.day: (r.n, r.r, r.p) for r in t.groupBy(F.to_date("INGESTION_TIME").alias("day")).agg(
        F.count("*").alias("n"), F.countDistinct("RAW_ITEM_DESCRIPTION").alias("r"),
        F.countDistinct("PROCESSED_ITEM_DESCRIPTION").alias("p")).collect()}
    for r in items.approx_distinct_items_by_day(spark, d).collect():
        n, raw, names = exact[r.day]
        assert r.n_rows == n and r.n_raw_est <= n and r.n_names_est <= n
        assert abs(r.n_raw_est - raw) <= 0.05 * raw and abs(r.n_names_est - names) <= 0.05 * names


def test_top_raw_items_has_the_hot_string(spark):
    got = {r.raw_item for r in items.approx_top_raw_items(spark, data_dir("sf0.01")).collect()}
    assert "Freight charges" in got
