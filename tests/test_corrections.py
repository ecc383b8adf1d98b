"""Repaired names and withdrawn files against the serial model."""

import os

import pytest

import serial_model
from conftest import data_dir
from itemflow.operators.naming import MAPPINGS
from itemflow.plans import corrections
from itemflow.sources.store import IntakeStore

COLUMNS = ["ID", "FILE_NAME", "RAW_ITEM_DESCRIPTION", "PROCESSED_ITEM_DESCRIPTION", "EXTRACTION_METHOD"]


def rows_of(df):
    return sorted(tuple(r) for r in df.select(*COLUMNS).collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_failed_names_are_repaired_from_any_reply(spark, scratch_dir, folder):
    d = data_dir(folder)
    ref, _, entries = serial_model.run(d)
    stored = serial_model.load(d, "catalog_entries")
    raw_names = dict(zip(stored.entry_id, stored.raw_item_name, strict=True))
    added = iter(sorted(i for i, _, _ in entries if i not in raw_names))
    entry_of = [int(r.entry_id) if r.method == "VECTORSTORE" else next(added) for r in ref.itertuples()]
    raw_names |= {e: r.raw for e, r in zip(entry_of, ref.itertuples(), strict=True) if r.method == "LLM"}
    replies, latest = serial_model.load(d, "model_replies"), {}
    for r in replies[replies.kind == MAPPINGS].sort_values("call_id").itertuples():
        latest |= {raw: name for raw, name in serial_model.parse_mappings(r.reply) if name}
    names = {i: latest.get(raw_names[i], name) if name == raw_names[i] else name for i, name, _ in entries}
    assert names != {i: name for i, name, _ in entries}
    wanted = sorted((r.ID, serial_model.base_name(r.path), r.raw, names[e], r.method)
                    for e, r in zip(entry_of, ref.itertuples(), strict=True))

    state = os.path.join(scratch_dir, "state")
    assert rows_of(corrections.repair_failed_names(spark, d, state)) == wanted
    catalog = spark.read.parquet(IntakeStore(spark, state).path(corrections.REPAIRED_CATALOG))
    assert {r.entry_id: r.processed_item_name for r in catalog.collect()} == names
    again = corrections.repaired_names(catalog, spark.read.parquet(f"{d}/model_replies.parquet")).collect()
    assert all(names[r.entry_id] == r.new_name for r in again)


@pytest.mark.parametrize("tables,folder", [("sf0.001", "inbox"), ("odd", "inbox"), ("sf0.001", "no such folder")])
def test_withdrawn_files_leave_no_trace(spark, scratch_dir, tables, folder):
    d = data_dir(tables)
    files = serial_model.load(d, "landing_files")
    first, _, _ = serial_model.run(d)
    stays = files.path.map(lambda p: p.split("/")[-2] != folder)
    second, _, entries = serial_model.run(d, files=files[stays])
    ids = {(r.path, r.item_pos): r.ID for r in first.itertuples()}
    wanted = sorted((ids[r.path, r.item_pos], serial_model.base_name(r.path), r.raw, r.processed, r.method)
                    for r in second.itertuples())
    assert (len(second) == len(first)) == (folder != "inbox")

    state = os.path.join(scratch_dir, "state")
    assert rows_of(corrections.withdraw_files(spark, d, folder, state)) == wanted
    catalog = spark.read.parquet(IntakeStore(spark, state).path(corrections.CORRECTED_CATALOG))
    assert sorted((r.entry_id, r.processed_item_name) for r in catalog.collect()) == sorted((i, n) for i, n, _ in entries)
