"""The batch intake against the serial model, replays, batch splits and the stream."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

import serial_model
from conftest import data_dir
from itemflow import schemas
from itemflow.plans import intake
from itemflow.plans.common import Tables
from itemflow.sources.store import IntakeStore
from itemflow.streaming.intake import InvoiceStream


def rows_of(df):
    pdf = df.toPandas()
    return sorted(zip(pdf.ID, pdf.FILE_NAME, pdf.RAW_ITEM_DESCRIPTION, pdf.PROCESSED_ITEM_DESCRIPTION,
                      pdf.EXTRACTION_METHOD))


def serial_rows(ref):
    return sorted(zip(ref.ID, ref.path.map(lambda p: p.rsplit("/", 1)[-1]), ref.raw, ref.processed, ref.method))


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_backfill_equals_serial_model(spark, scratch_dir, sf):
    d = data_dir(sf)
    ref, status, entries = serial_model.run(d)
    result, store = intake.backfill(spark, d, os.path.join(scratch_dir, "state"))
    got = spark.read.parquet(store.path("invoice_items", 0))
    assert rows_of(got) == serial_rows(ref)
    metrics = {r.file_path: r.status for r in store.metrics().collect()}
    assert metrics == status
    assert store.catalog().count() == len(entries)


def test_metrics_counts(spark, scratch_dir):
    d = data_dir("sf0.001")
    _, store = intake.backfill(spark, d, os.path.join(scratch_dir, "state"))
    m = store.metrics()
    rows = spark.read.parquet(store.path("invoice_items", 0))
    agg = m.agg(F.sum("n_written"), F.sum("n_added"), F.max("catalog_size"), F.min("catalog_size")).first()
    assert agg[0] == rows.count()
    assert agg[1] == rows.where("EXTRACTION_METHOD = 'LLM'").count()
    assert agg[2] == agg[3] == store.catalog().count()
    bad = m.where("status != 'ok' and (n_known + n_unknown + n_written) > 0 or status = 'ok' and error is not null")
    assert bad.count() == 0


def test_replay_leaves_one_copy(spark, scratch_dir):
    d = data_dir("sf0.001")
    state = os.path.join(scratch_dir, "state")
    when = dt.datetime(2027, 1, 1, 12, 0)
    intake.backfill(spark, d, state, batch_time=when)
    first = rows_of(spark.read.parquet(os.path.join(state, "invoice_items")).drop("batch_id"))
    _, store = intake.backfill(spark, d, state, batch_time=when)
    again = rows_of(store.items().join(Tables(spark, d).invoice_items.select("ID"), "ID", "left_anti"))
    assert first == again
    assert store.catalog().count() == Tables(spark, d).catalog_entries.count() + \
        spark.read.parquet(store.path("catalog", 0)).count()


def test_two_batches_equal_one(spark, scratch_dir):
    d = data_dir("sf0.001")
    files = Tables(spark, d).landing_files
    times = sorted(r[0] for r in files.select("modificationTime").distinct().collect())
    split = times[len(times) // 2]
    state = os.path.join(scratch_dir, "state")
    intake.run_intake_batch(spark, d, files.where(F.col("modificationTime") < split), 0, state)
    _, store = intake.run_intake_batch(spark, d, files.where(F.col("modificationTime") >= split), 1, state)
    split_rows = rows_of(spark.read.parquet(os.path.join(state, "invoice_items")).drop("batch_id"))
    ref, _, _ = serial_model.run(d)
    assert split_rows == serial_rows(ref)


def write_folder(root, rows):
    for rel, content, when in rows:
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(content)
        os.utime(path, (when, when))


def test_stream_with_restart_equals_backfill(spark, scratch_dir, monkeypatch):
    # Made-up invoices, vectors and replies for the test.
    t0 = dt.datetime(2026, 3, 1).timestamp()
    x = {"bolt m8": 0.0, "bolt m8 zn": 0.25, "hex bolt m8": 0.3125, "hex screw": 0.5, "tape": 5.0, "nut": 9.0}
    invoices = [["bolt m8", "bolt m8", "tape"], ["hex screw", "bolt m8 zn", "hex bolt m8"],
                ["bolt m8 zn", "hex bolt m8", "tape"], ["nut"], ["nut", "bolt m8"]]
    landing = os.path.join(scratch_dir, "landing")
    rows = []
    for i, items in enumerate(invoices):
        body = "INVOICE %d\n" % i + "".join(f"ITEM: {it}\n  qty 1\n" for it in items)
        rows.append((f"v{i % 2}/inv{i}.pdf", ("PDF\n" + body).encode(), t0 + 60 * i))
    rows.append(("v0/notes.txt", b"IMG\nITEM: tape", t0 + 5))
    rows.append(("v1/.hidden.pdf", b"PDF\nITEM: tape", t0 + 6))
    write_folder(landing, rows)
    vectors = spark.createDataFrame([(k, "embed-v2", [v] + [0.0] * 63, dt.datetime(2026, 1, 1))
                                     for k, v in x.items()],
                                    "item_text string, model string, embedding array<float>, embedded_at timestamp")
    catalog = spark.createDataFrame([], "entry_id long, raw_item_name string, processed_item_name string, "
                                        "embedding array<float>")
    items = spark.createDataFrame([], "ID long, FILE_NAME string, INGESTION_TIME timestamp_ntz, "
                                      "RAW_ITEM_DESCRIPTION string, PROCESSED_ITEM_DESCRIPTION string, "
                                      "EXTRACTION_METHOD string")
    names = spark.createDataFrame([("any", "bolt m8", "Bolt")], "file_path string, raw_item string, processed_item string")
    names = names.where("false")

    state = os.path.join(scratch_dir, "state")
    stream = InvoiceStream(spark, landing, state, catalog, items, vectors.select(
        "item_text", "model", F.transform("embedding", lambda v: v.cast("float")).alias("embedding"), "embedded_at"),
        names, max_files_per_trigger=2)

    def stop_after_catalog(batch_id, rows, additions, metrics, offsets):
        stream.store._write("catalog", batch_id, additions)
        raise RuntimeError("stopped after the catalog write")

    with monkeypatch.context() as patch, pytest.raises(Exception):
        patch.setattr(stream.store, "write_batch", stop_after_catalog)
        stream.run_available()
    stream.run_available()
    got = stream.store.items().toPandas().sort_values("ID")
    methods = list(zip(got.RAW_ITEM_DESCRIPTION, got.EXTRACTION_METHOD))
    assert list(got.ID) == list(range(1, len(got) + 1))
    assert methods == [("bolt m8", "LLM"), ("bolt m8", "LLM"), ("tape", "LLM"),
                       ("bolt m8 zn", "VECTORSTORE"), ("hex bolt m8", "VECTORSTORE"), ("hex screw", "LLM"),
                       ("bolt m8 zn", "VECTORSTORE"), ("hex bolt m8", "VECTORSTORE"), ("tape", "VECTORSTORE"),
                       ("nut", "LLM"), ("nut", "VECTORSTORE"), ("bolt m8", "VECTORSTORE")]
    assert stream.store.catalog().count() == 5
    statuses = {os.path.basename(r.file_path): r.status for r in stream.store.metrics().collect()}
    assert statuses["notes.txt"] == "not_monitored" and ".hidden.pdf" not in statuses


def test_files_of_equal_time_keep_their_order_over_micro_batches(spark, scratch_dir):
    # Made-up invoices: nine files of three times, each with an item of its own and one that all share.
    landing = os.path.join(scratch_dir, "landing")
    t0 = dt.datetime(2026, 3, 1).timestamp()
    write_folder(landing, [(f"v{i % 2}/inv{i}.pdf", f"PDF\nITEM: shared\nITEM: own {i}".encode(), t0 + i % 3) for i in range(9)])
    names = ["shared", *(f"own {i}" for i in range(9))]
    vectors = spark.createDataFrame(
        [(n, "embed-v2", [float(10 * i)] + [0.0] * 63, dt.datetime(2026, 1, 1)) for i, n in enumerate(names)], schemas.ITEM_VECTORS)
    replies = spark.createDataFrame([], "file_path string, raw_item string, processed_item string")

    def run(label, limit, restarts=0):
        stream = InvoiceStream(spark, landing, os.path.join(scratch_dir, label), spark.createDataFrame([], schemas.CATALOG),
                               spark.createDataFrame([], schemas.INVOICE_ITEMS), vectors, replies, max_files_per_trigger=limit)
        for _ in range(restarts + 1):
            stream.run_available()
        return rows_of(stream.store.items()), sorted(r.entry_id for r in stream.store.catalog().collect())

    whole = run("whole", None)
    assert [r[0] for r in whole[0]] == list(range(1, 19)) and len(whole[1]) == 10
    assert run("single", 1) == whole
    assert run("pairs", 2, restarts=1) == whole


def test_first_run_starts_without_tables(spark, scratch_dir):
    d = data_dir("sf0.001")
    when = dt.datetime(2027, 1, 1, 12, 0)
    ref, _, entries = serial_model.run(d, catalog=serial_model.load(d, "catalog_entries").head(0), start_id=1)
    state = os.path.join(scratch_dir, "state")
    for _ in range(2):
        got = intake.first_run_invoices(spark, d, state, when)
        assert rows_of(got) == serial_rows(ref)
    assert got.select("INGESTION_TIME").distinct().first()[0] == when
    catalog = IntakeStore(spark, state).catalog().orderBy("entry_id").collect()
    assert [(r.entry_id, r.processed_item_name) for r in catalog] == [(i, name) for i, name, _ in entries]
    assert [list(r.embedding) for r in catalog] == [v.tolist() for _, _, v in entries]


def test_result_does_not_depend_on_partitioning(spark, scratch_dir):
    d = data_dir("sf0.001")
    when = dt.datetime(2027, 1, 1, 12, 0)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        _, a = intake.backfill(spark, d, os.path.join(scratch_dir, "a"), batch_time=when)
        rows_a = rows_of(spark.read.parquet(a.path("invoice_items", 0)))
        spark.conf.set("spark.sql.shuffle.partitions", "29")
        _, b = intake.backfill(spark, d, os.path.join(scratch_dir, "b"), batch_time=when)
        rows_b = rows_of(spark.read.parquet(b.path("invoice_items", 0)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert rows_a == rows_b
