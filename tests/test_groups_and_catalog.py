"""Variant groups, spelling keys and catalog loading."""

import collections
import os
import re
import unicodedata

import pytest

import serial_model as sm
from conftest import data_dir
from itemflow.plans import items, vectors
from itemflow.sources.store import load_catalog
from test_graph import union_find


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_variant_groups_are_components_of_exact_pairs(spark, sf):
    d = data_dir(sf)
    pairs = [(r.item_a, r.item_b) for r in vectors.near_duplicate_items(spark, d).collect()]
    nodes = list(sm.cached_vectors(sm.load(d, "item_vectors")))
    comp = union_find(nodes, pairs)
    sizes = collections.Counter(comp.values())
    got = {r.raw_item: (r.group_key, r.group_size) for r in vectors.item_variant_groups(spark, d).collect()}
    assert got == {n: (comp[n], sizes[comp[n]]) for n in nodes}


def key(s):
    return re.sub(r"\s+", " ", unicodedata.normalize("NFKC", s).casefold()).strip(" ")


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_spelling_variant_groups(spark, sf):
    d = data_dir(sf)
    counts = collections.Counter(sm.load(d, "invoice_items").RAW_ITEM_DESCRIPTION)
    groups = collections.defaultdict(lambda: [0, 0])
    for raw, n in counts.items():
        g = groups[key(raw)]
        g[0] += 1
        g[1] += n
    want = {k: tuple(v) for k, v in groups.items() if v[0] >= 2}
    got = {r.norm_key: (r.n_variants, r.n_rows) for r in items.spelling_variant_groups(spark, d).collect()}
    assert got == want
    assert key("Café  Latte") == key("café latte")


def test_load_catalog_missing_store_is_empty(spark, scratch_dir):
    cat = load_catalog(spark, os.path.join(scratch_dir, "nowhere"))
    assert cat.count() == 0 and cat.columns == ["entry_id", "raw_item_name", "processed_item_name", "embedding"]


def test_load_catalog_refuses_mixed_dimensions(spark, scratch_dir):
    path = os.path.join(scratch_dir, "cat")
    spark.createDataFrame([(1, "a", "A", [1.0, 0.0]), (2, "b", "B", [1.0, 0.0, 0.0])],
                          "entry_id long, raw_item_name string, processed_item_name string, "
                          "embedding array<float>").write.parquet(path)
    with pytest.raises(ValueError):
        load_catalog(spark, path)


def test_intake_refuses_a_faulty_catalog(spark, scratch_dir):
    from itemflow.operators.catalog_checks import CatalogFaults
    from itemflow.sources.store import IntakeStore

    bad = spark.createDataFrame([(1, "a", "A", [1.0, 0.0]), (1, "b", "B", [0.0, 2.0])],
                                "entry_id long, raw_item_name string, processed_item_name string, "
                                "embedding array<float>")
    store = IntakeStore(spark, os.path.join(scratch_dir, "state"), seed_catalog=bad)
    with pytest.raises(CatalogFaults):
        store.offsets(0)
