"""Arrival-order resolution: the worked example, and a property test against the serial rule."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from itemflow.operators.resolution import admitted_strings, assign_row_ids, resolve_in_arrival_order

X = {"bolt m8": 0.0, "bolt m8 zn": 0.25, "hex bolt m8": 0.3125, "hex screw": 0.5, "tape": 5.0}
NAMES = {"bolt m8": "Bolt", "hex screw": "Screw"}


def names_namer(mapping):
    def namer(misses):
        lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv]) if mapping else None
        named = F.element_at(lookup, F.col("raw_item")) if lookup is not None else F.lit(None).cast("string")
        return misses.withColumn("processed_item", named).withColumn(
            "is_fallback", F.col("processed_item").isNull()).withColumn(
            "processed_item", F.coalesce("processed_item", "raw_item"))
    return namer


def run(spark, files, vectors, catalog_rows=(), names=None):
    occ = spark.createDataFrame(
        [(f"f{s}", s, p, it) for s, items in enumerate(files, start=1) for p, it in enumerate(items)],
        "path string, file_seq long, item_pos int, raw_item string")
    vec = spark.createDataFrame([(k, [float(x) for x in v]) for k, v in vectors.items()],
                                "item_text string, embedding array<float>")
    cat = spark.createDataFrame(list(catalog_rows), "entry_id long, processed_item_name string, embedding array<float>")
    resolved, additions = resolve_in_arrival_order(occ, vec, cat, names_namer(names or {}), 0.9)
    return resolved, additions


def test_worked_example(spark):
    files = [["bolt m8", "bolt m8", "tape"], ["hex screw", "bolt m8 zn", "hex bolt m8"],
             ["bolt m8 zn", "hex bolt m8", "tape"]]
    resolved, additions = run(spark, files, {k: [x, 0.0] for k, x in X.items()}, names=NAMES)
    ids = assign_row_ids(resolved, 1).orderBy("ID").collect()
    got = [(r.ID, r.path, r.raw_item, r.processed_item, r.method) for r in ids]
    assert got == [
        (1, "f1", "bolt m8", "Bolt", "LLM"), (2, "f1", "bolt m8", "Bolt", "LLM"), (3, "f1", "tape", "tape", "LLM"),
        (4, "f2", "bolt m8 zn", "Bolt", "VECTORSTORE"), (5, "f2", "hex bolt m8", "Bolt", "VECTORSTORE"),
        (6, "f2", "hex screw", "Screw", "LLM"),
        (7, "f3", "bolt m8 zn", "Bolt", "VECTORSTORE"), (8, "f3", "hex bolt m8", "Screw", "VECTORSTORE"),
        (9, "f3", "tape", "tape", "VECTORSTORE")]
    assert additions.count() == 4


def test_matching_is_not_transitive(spark):
    resolved, _ = run(spark, [["a"], ["b"], ["c"]], {"a": [0.0, 0.0], "b": [0.25, 0.0], "c": [0.5, 0.0]})
    got = {r.raw_item: r.method for r in resolved.collect()}
    assert got == {"a": "LLM", "b": "VECTORSTORE", "c": "LLM"}


def serial(files, vectors, threshold=0.9):
    entries, out = [], {}
    for s, items in enumerate(files, start=1):
        added = []
        for p, it in enumerate(items):
            v = np.asarray(vectors[it], dtype=np.float32).astype(np.float64)
            best = None
            for eid, ev in entries:
                d = round(float(((ev - v) ** 2).sum()), 6)
                if best is None or (d, eid) < best:
                    best = (d, eid)
            if best is not None and 1.0 / (1.0 + best[0]) >= threshold:
                out[(s, p)] = ("VECTORSTORE", best[1])
            else:
                out[(s, p)] = ("LLM", None)
                added.append(v)
        for v in added:
            entries.append((len(entries) + 1, v))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.data())
def test_equals_serial_rule(spark, data):
    n_strings = data.draw(st.integers(2, 9))
    coords = data.draw(st.lists(st.integers(0, 12), min_size=n_strings, max_size=n_strings))
    vectors = {f"s{i}": [c / 8.0, 0.0] for i, c in enumerate(coords)}
    names = list(vectors)
    files = data.draw(st.lists(st.lists(st.sampled_from(names), min_size=1, max_size=5), min_size=1, max_size=6))
    resolved, _ = run(spark, files, vectors)
    got = {(r.file_seq, r.item_pos): (r.method, r.entry_id) for r in resolved.collect()}
    want = serial(files, vectors)
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    # Hits point at the same entry as the serial rule (entries are numbered in the same order).
    assert {k: v[1] for k, v in got.items() if v[0] == "VECTORSTORE"} == \
           {k: v[1] for k, v in want.items() if v[0] == "VECTORSTORE"}


def test_chunks_do_not_change_what_is_admitted(spark):
    rng = np.random.default_rng(5)
    rows = [(f"s{i}", int(seq), [float(x) / 8.0, 0.0]) for i, (seq, x) in enumerate(
        zip(rng.integers(1, 25, 60), rng.integers(0, 60, 60), strict=True))]
    want: list[tuple] = []
    for _, seq, v in sorted(rows, key=lambda r: r[1]):
        if all(s == seq or 1 / (1 + (v[0] - w[0]) ** 2) < 0.9 for s, w in want):
            want.append((seq, v))
    strings = spark.createDataFrame(rows, "raw_item string, first_seq long, embedding array<float>")
    for first_chunk in (3, 1000):
        got = admitted_strings(strings, 0.9, first_chunk).collect()
        assert sorted((r.first_seq, r.embedding) for r in got) == sorted(want)


def test_many_spellings_of_one_item(spark):
    strings = spark.range(50_000).select(
        F.concat(F.lit("bolt "), "id").alias("raw_item"), (F.col("id") / 2).cast("long").alias("first_seq"),
        F.array((F.col("id") / 1e6).cast("float"), F.lit(0.0).cast("float")).alias("embedding"))
    assert {r.raw_item for r in admitted_strings(strings, 0.9).collect()} == {"bolt 0", "bolt 1"}
