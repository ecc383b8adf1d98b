"""Kept vectors, renamed rows and catalog drift against plain Python."""

import os
from collections import defaultdict

import numpy as np
import pytest

import serial_model
from conftest import data_dir
from itemflow.backends import HashingEmbedder
from itemflow.plans import upkeep


def noting_embedder(log):
    """An embedder that writes down every string it is asked for."""
    def start():
        model = HashingEmbedder()

        def embed(texts):
            with open(log, "a", encoding="utf-8") as f:
                f.writelines(repr(t) + "\n" for t in texts)
            return model(texts)

        return embed

    return start


def test_new_vectors_are_asked_for_once(spark, scratch_dir):
    d, cache, log = data_dir("sf0.001"), os.path.join(scratch_dir, "cache"), os.path.join(scratch_dir, "asked")
    known = serial_model.cached_vectors(serial_model.load(d, "item_vectors"))
    found = {i for r in serial_model.load(d, "landing_files").itertuples() if r.length > 0
             and not serial_model.base_name(r.path).startswith((".", "_")) and serial_model.extension(
                 serial_model.base_name(r.path)) in serial_model.MONITORED
             for i in serial_model.items_of(serial_model.extract_text(r.path, r.content)[0])}
    missing = found - known.keys()
    assert missing
    first = {r.item_text: r for r in upkeep.keep_new_embeddings(spark, d, cache, noting_embedder(log)).collect()}
    with open(log, encoding="utf-8") as f:
        assert sorted(f.read().splitlines()) == sorted(map(repr, missing))
    assert {k for k, r in first.items() if r.is_new} == missing and first.keys() == known.keys() | missing
    assert all(np.array_equal(np.float32(first[k].embedding), v) for k, v in known.items())
    again = upkeep.keep_new_embeddings(spark, d, cache, noting_embedder(log)).collect()
    assert {r.item_text: (r.embedding, r.is_new) for r in again} == {k: (r.embedding, False) for k, r in first.items()}
    with open(log, encoding="utf-8") as f:
        assert len(f.read().splitlines()) == len(missing)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_restated_names(spark, folder):
    d = data_dir(folder)
    known = serial_model.cached_vectors(serial_model.load(d, "item_vectors"))
    entries = serial_model.load(d, "catalog_entries").sort_values("entry_id")
    matrix = np.stack(entries.embedding).astype(np.float64)

    def name(raw, old):
        if raw not in known:
            return old
        distances = np.round(((matrix - known[raw].astype(np.float64)) ** 2).sum(axis=1), 6)
        best = int(np.argmin(distances))
        return (1 / (1 + distances[best]) >= 0.9 and entries.processed_item_name.iloc[best]) or old

    stored, names = serial_model.load(d, "invoice_items"), {}
    for r in stored.itertuples():
        names.setdefault(r.RAW_ITEM_DESCRIPTION, name(r.RAW_ITEM_DESCRIPTION, None))
    stored["PROCESSED_ITEM_DESCRIPTION"] = [names[raw] or old for raw, old in zip(
        stored.RAW_ITEM_DESCRIPTION, stored.PROCESSED_ITEM_DESCRIPTION, strict=True)]
    got = upkeep.restate_item_names(spark, d).toPandas()[list(stored.columns)]
    assert sorted(map(tuple, got.to_numpy().tolist())) == sorted(map(tuple, stored.to_numpy().tolist()))


def test_drift_counts_every_row_the_catalog_named(spark):
    d = data_dir("sf0.001")
    ref, _, entries = serial_model.run(d)
    entry_vectors = {i: v for i, _, v in entries}
    known = serial_model.cached_vectors(serial_model.load(d, "item_vectors"))
    times = serial_model.load(d, "landing_files").set_index("path").modificationTime
    groups = defaultdict(list)
    for r in ref[ref.method == "VECTORSTORE"].itertuples():
        groups[int(r.entry_id), times[r.path].date(), r.processed].append(r.raw)
    wanted = {k: (len(v), len(set(v)), min(1 / (1 + serial_model.distance(known[raw], entry_vectors[k[0]])) for raw in set(v)))
              for k, v in groups.items()}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in upkeep.catalog_drift_by_entry(spark, d).collect()}
    assert got.keys() == wanted.keys()
    for key, (rows, strings, similarity) in wanted.items():
        assert got[key][:2] == (rows, strings) and got[key][2] == pytest.approx(similarity, abs=1e-6)
