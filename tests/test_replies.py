"""Reply parsing and name lookup on made-up model replies."""

import datetime as dt

from itemflow.operators import naming

T0 = dt.datetime(2026, 1, 1)


def replies_frame(spark, rows):
    return spark.createDataFrame(
        [(i + 1, f, k, req, rep, err, T0) for i, (f, k, req, rep, err) in enumerate(rows)],
        "call_id long, file_path string, kind string, request string, reply string, error string, called_at timestamp")


def test_item_replies(spark):
    rows = [("f", "items", None, '{"items": ["a", "b\\u00e9", "a"]}', None),
            ("f", "items", None, '{"items": ["a", null]}', None),
            ("f", "items", None, '{"items": ["a", 5]}', None),
            ("f", "items", None, "{}", None),
            ("f", "items", None, '{"Items": ["a"]}', None),
            ("f", "items", None, '{"items": ["a"', None),
            ("f", "items", None, "oops", None),
            ("f", "items", None, None, "timeout"),
            ("f", "items", None, '["a"]', None),
            ("f", "items", None, '{"items": [], "other": 1}', None)]
    got = {r.call_id: r.items for r in naming.parse_item_replies(replies_frame(spark, rows)).collect()}
    assert got[1] == ["a", "bé", "a"]
    assert all(got[i] == [] for i in range(2, 11))


def test_mapping_replies_all_or_nothing(spark):
    good = '{"mappings": [{"raw_item": "a", "processed_item": "X"}, {"raw_item": "a", "processed_item": ""}]}'
    bad = '{"mappings": [{"raw_item": "a", "processed_item": "X"}, {"raw_item": "b", "processed_item": 5}]}'
    missing = '{"mappings": [{"raw_item": "a"}]}'
    rows = [("f", "mappings", "- a", good, None), ("f", "mappings", "- a", bad, None),
            ("f", "mappings", "- a", missing, None), ("f", "mappings", "- a", None, "rate_limited")]
    got = {r.call_id: [tuple(m) for m in r.mappings] for r in
           naming.parse_mapping_replies(replies_frame(spark, rows)).collect()}
    assert got == {1: [("a", "X"), ("a", "")], 2: [], 3: [], 4: []}


def test_apply_name_mappings_last_success_last_duplicate(spark):
    rows = [
        ("f", "mappings", "- a\n- b\n- A", '{"mappings": [{"raw_item": "a", "processed_item": "X"}]}', None),
        ("f", "mappings", "- a\n- b\n- A ",
         '{"mappings": [{"raw_item": "a", "processed_item": "X"}, {"raw_item": "a", "processed_item": "Y"},'
         ' {"raw_item": "zzz", "processed_item": "Z"}, {"raw_item": "A ", "processed_item": ""}]}', None),
        ("f", "mappings", "- a", None, "server_error"),
        ("g", "mappings", "- q", "{broken", None),
    ]
    out = naming.apply_name_mappings(replies_frame(spark, rows)).orderBy("call_id", "req_pos").collect()
    got = [(r.call_id, r.req_pos, r.raw_item, r.processed_item, r.is_fallback) for r in out]
    assert got == [(2, 0, "a", "Y", False), (2, 1, "b", "b", True), (2, 2, "A ", "", False),
                   (4, 0, "q", "q", True)]


def test_retry_resolution(spark):
    rows = [("f", "items", None, None, "timeout"), ("f", "items", None, '{"items": []}', None),
            ("f", "items", None, "bad json", None), ("g", "items", None, None, "timeout")]
    got = {(r.file_path, r.kind): (r.n_attempts, r.n_failed, r.final_call_id)
           for r in naming.retry_resolution(replies_frame(spark, rows)).collect()}
    assert got == {("f", "items"): (3, 1, 3), ("g", "items"): (1, 1, None)}


def test_validate_item_lists(spark):
    rows = [("f", "mappings", "- a", '{"mappings": [{"raw_item": "a", "processed_item": ""}]}', None),
            ("f", "mappings", "- a", '{"mappings": []}', None),
            ("f", "mappings", "- a", '{"mappings": [{"raw_item": "a"}]}', None),
            ("f", "mappings", "- a", '{"mappings": [{"raw_item": 1, "processed_item": "x"}]}', None)]
    accepted, rejected = naming.validate_item_lists(replies_frame(spark, rows))
    assert [(r.call_id, r.pos, r.raw_item, r.processed_item) for r in accepted.collect()] == [(1, 0, "a", "")]
    assert sorted(r.call_id for r in rejected.collect()) == [2, 3, 4]


def test_naming_requests_one_per_file_in_item_order(spark):
    misses = spark.createDataFrame([("f", 2, "b"), ("f", 0, "a"), ("f", 5, "a"), ("g", 1, "z")],
                                   "path string, item_pos int, raw_item string")
    got = {r.path: r.request for r in naming.naming_requests(misses).collect()}
    assert got == {"f": "- a\n- b\n- a", "g": "- z"}
