"""Stream monitors count every row once across micro-batches and restarts (made-up model calls)."""

import datetime as dt
import os

from itemflow import schemas
from itemflow.streaming import monitors


def write_calls(spark, folder, name, rows):
    spark.createDataFrame(rows, schemas.MODEL_REPLIES).coalesce(1).write.parquet(os.path.join(folder, name))


def test_error_rate_survives_restart(spark, scratch_dir):
    source = os.path.join(scratch_dir, "calls")
    state = os.path.join(scratch_dir, "state")
    t = dt.datetime(2026, 5, 1, 10, 15)
    first = [(1, "f", "items", None, "{}", None, t), (2, "f", "items", None, None, "timeout", t),
             (3, "g", "mappings", "- a", None, "rate_limited", t + dt.timedelta(hours=1))]
    second = [(4, "g", "mappings", "- a", "{}", None, t + dt.timedelta(minutes=5)),   # late row, earlier hour
              (5, "h", "items", None, "{}", None, t + dt.timedelta(hours=2))]
    write_calls(spark, source, "part1", first)
    monitors.start_update_stream(monitors.model_error_stream(spark, source, 1), state).awaitTermination()
    write_calls(spark, source, "part2", second)
    monitors.start_update_stream(monitors.model_error_stream(spark, source, 1), state).awaitTermination()
    got = {(r.kind, r.hour): (r.n_calls, r.n_errors, r.error_rate) for r in
           monitors.model_error_rate(spark, state).collect()}
    assert got == {("items", dt.datetime(2026, 5, 1, 10)): (2, 1, 0.5),
                   ("mappings", dt.datetime(2026, 5, 1, 11)): (1, 1, 1.0),
                   ("mappings", dt.datetime(2026, 5, 1, 10)): (1, 0, 0.0),
                   ("items", dt.datetime(2026, 5, 1, 12)): (1, 0, 0.0)}


def test_item_counts_survive_restart(spark, scratch_dir):
    source = os.path.join(scratch_dir, "items")
    state = os.path.join(scratch_dir, "state")
    t = dt.datetime(2026, 5, 1, 10)
    rows = [(i, f"F{i % 3}", t, "raw", "Name" if i % 2 else "Other", "LLM" if i < 4 else "VECTORSTORE")
            for i in range(1, 9)]
    for k in range(4):
        spark.createDataFrame(rows[2 * k:2 * k + 2], schemas.INVOICE_ITEMS).coalesce(1).write.parquet(
            os.path.join(source, f"part{k}"))
        monitors.start_update_stream(monitors.item_count_stream(spark, source, 1), state).awaitTermination()
    got = {(r.processed_name, r.method): (r.n_rows, r.n_files) for r in monitors.item_counts(spark, state).collect()}
    want = {}
    for _id, f, _t, _raw, name, method in rows:
        n, files = want.get((name, method), (0, set()))
        want[(name, method)] = (n + 1, files | {f})
    assert got == {k: (v[0], len(v[1])) for k, v in want.items()}
