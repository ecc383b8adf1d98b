"""Model backends are asked once per request and never twice for the same batch."""

from functools import partial


from itemflow.backends import RuleNamer
from itemflow.operators import naming
from itemflow.operators.resolution import resolve_in_arrival_order


def counting_namer(counter):
    def factory():
        namer = RuleNamer()

        def ask(request):
            counter.add(1)
            return namer(request)
        return ask
    return factory


def test_one_naming_request_per_file_with_misses(spark):
    calls = spark.sparkContext.accumulator(0)
    x = {"bolt m8": 0.0, "bolt m8 zn": 0.25, "hex screw": 0.5, "tape": 5.0}
    files = [["bolt m8", "bolt m8", "tape"], ["bolt m8 zn"], ["hex screw", "bolt m8 zn"], ["tape"]]
    occ = spark.createDataFrame(
        [(f"f{s}", s, p, it) for s, items in enumerate(files, start=1) for p, it in enumerate(items)],
        "path string, file_seq long, item_pos int, raw_item string")
    vec = spark.createDataFrame([(k, [v] + [0.0] * 7) for k, v in x.items()], "item_text string, embedding array<float>")
    cat = spark.createDataFrame([], "entry_id long, processed_item_name string, embedding array<float>")

    def namer(misses):
        named, _ = naming.standardize_items(misses, partial(naming.ask_model, backend=counting_namer(calls)))
        return named

    resolved, additions = resolve_in_arrival_order(occ, vec, cat, namer, 0.9)
    rows = resolved.collect()
    added = additions.collect()
    # f1 (bolt m8, tape) and f3 (hex screw) have misses; f2 and f4 are fully known.
    assert calls.value == 2
    assert {r.path for r in added} == {"f1", "f3"}
    names = {(r.path, r.item_pos): r.processed_item for r in rows}
    assert names[("f1", 0)] == "BOLT M8" and names[("f2", 0)] == "BOLT M8" and names[("f3", 0)] == "HEX SCREW"
    resolved.count()
    assert calls.value == 2
