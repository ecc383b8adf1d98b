"""Retried files and invoices sent again, against the serial model and plain Python."""

import datetime as dt
import os

import pandas as pd
import pytest

import serial_model
from conftest import data_dir
from itemflow.plans import retries
from itemflow.sources.store import IntakeStore

COLUMNS = ["ID", "FILE_NAME", "RAW_ITEM_DESCRIPTION", "PROCESSED_ITEM_DESCRIPTION", "EXTRACTION_METHOD"]


def tuples(df):
    return sorted(df[COLUMNS].itertuples(index=False, name=None))


def serial(ref):
    return sorted(zip(ref.ID, ref.path.map(serial_model.base_name), ref.raw, ref.processed, ref.method, strict=True))


@pytest.mark.parametrize("folder,cutoff", [("sf0.001", dt.datetime(2026, 12, 15)), ("sf0.001", dt.datetime(2026, 6, 1))])
def test_retry_equals_a_later_serial_batch(spark, scratch_dir, folder, cutoff):
    d, state = data_dir(folder), os.path.join(scratch_dir, "state")
    known = serial_model.load(d, "item_vectors")
    at = pd.Timestamp(cutoff, tz="UTC") if known.embedded_at.dt.tz is not None else pd.Timestamp(cutoff)
    first, before, entries = serial_model.run(d, vectors=known[known.embedded_at <= at])
    files = serial_model.load(d, "landing_files")
    waiting = files[files.path.map(before.get) == "no_embeddings"]
    catalog = pd.DataFrame([(i, n, v) for i, n, v in entries], columns=["entry_id", "processed_item_name", "embedding"])
    start = int(serial_model.load(d, "invoice_items").ID.max()) + 1 + len(first)
    second, after, _ = serial_model.run(d, files=waiting, catalog=catalog, start_id=start)
    assert "ok" in after.values()

    when = dt.datetime(2027, 2, 1)
    got = retries.retry_failed_files(spark, d, cutoff, when, state).toPandas()
    assert tuples(got) == serial(second)
    assert set(got.INGESTION_TIME) == {pd.Timestamp(when)}
    store = IntakeStore(spark, state)
    assert {r.file_path: r.status for r in store.file_status().collect()} == before | after
    # Nothing is left to retry, so another run changes nothing.
    assert retries.retry_without_vectors(spark, d, state, when).isEmpty()
    assert store.items().count() == len(first) + len(second)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_newest_version_of_each_invoice_stays(spark, scratch_dir, folder):
    d = data_dir(folder)
    ref, _, _ = serial_model.run(d)
    times = serial_model.load(d, "landing_files").set_index("path").modificationTime

    def stem(name):
        inner = name.lstrip(".")
        return name.rsplit(".", 1)[0] if "." in inner else name

    newest = {}
    for path in ref.path.unique():
        key = stem(serial_model.base_name(path))
        newest[key] = max(newest.get(key, (times[path], path)), (times[path], path), key=lambda v: (v[0], v[1].encode()))
    stored = serial_model.load(d, "invoice_items")
    wanted = tuples(stored[~stored.FILE_NAME.map(stem).isin(newest.keys())]) + serial(ref[ref.path.isin([p for _, p in newest.values()])])
    merged = retries.replace_resent_invoices(spark, d, os.path.join(scratch_dir, "state"))
    assert tuples(merged.toPandas()) == sorted(wanted)


def test_merging_twice_changes_nothing(spark):
    # Made-up item rows: one invoice in two folders, one stored under another extension, one left alone.
    schema = "ID long, FILE_NAME string, path string, modificationTime timestamp"
    fresh = spark.createDataFrame([(10, "a.pdf", "x/a.pdf", dt.datetime(2026, 1, 1)), (11, "a.pdf", "y/a.pdf", dt.datetime(2026, 1, 1)),
                                   (12, "b.png", "x/b.png", dt.datetime(2026, 1, 2))], schema)
    stored = spark.createDataFrame([(1, "a.jpg"), (2, "c.pdf"), (3, "c.pdf"), (4, "A.pdf")], "ID long, FILE_NAME string")
    once = retries.replace_versions(stored, fresh)
    assert sorted(r.ID for r in once.collect()) == [2, 3, 4, 11, 12]
    assert sorted(retries.replace_versions(once, fresh).collect()) == sorted(once.collect())
