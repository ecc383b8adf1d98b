"""Chat formatting, fingerprints, web archives, mixing and URL filtering."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from itemflow.llm import chat, fingerprints, mixing, url_filter, warc

EVENTS = "conv_id long, message_id long, seq long, kind string, role string, text string"


def transcripts(spark, events):
    turns = chat.final_turns(spark.createDataFrame(events, EVENTS))
    rendered = chat.render(turns)
    return {r.conv_id: r for r in rendered.select(
        "*", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_loss(F.col("segments")).alias("loss")).collect()}


def test_log_is_folded_into_final_messages(spark):
    # An invented chat log, out of order, with an event that was delivered twice.
    log = [(1, 2, 14, "delta", None, " world"), (1, 2, 13, "delta", None, "Hello"), (1, 2, 13, "delta", None, "Hello"),
           (1, 2, 12, "regenerate", None, None), (1, 2, 11, "delta", None, "Go away"), (1, 2, 10, "message", "assistant", None),
           (1, 1, 1, "message", "user", "Hy"), (1, 1, 20, "edit", None, "Hi"), (None, 9, 1, "message", None, None)]
    got = transcripts(spark, log)
    assert [(t.role, t.text) for t in got[1].turns] == [("user", "Hi"), ("assistant", "Hello world")]
    assert got[1].loss == "Hello world"
    assert [(t.role, t.text) for t in got[None].turns] == [("", "")]
    assert transcripts(spark, []) == {}


def test_control_strings_in_texts_survive_the_round_trip(spark):
    # Random texts made of pieces of control strings.
    rng = random.Random(1)
    pieces = ["<", "|", "\\", "[", "INST]", "/INST]", "s>", "/s>", chat.START, chat.TEXT, chat.END, "é", "\n", "$1", "a"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(9))) for _ in range(2000)]
    got = transcripts(spark, [(i // 4, i, i, "message", ("user", "assistant", t)[i % 3], t) for i, t in enumerate(texts)])
    for conv, row in got.items():
        own = texts[conv * 4:conv * 4 + 4]
        assert [t.text for t in row.turns] == own
        assert row.loss == "".join(t for i, t in enumerate(own, conv * 4) if i % 3 == 1)
        assert row.formatted.count(chat.END) == 4
        assert not re.search(r"</?s>|\[/?INST\]", row.formatted)


def test_fingerprints_estimate_likeness(spark):
    rng = random.Random(3)
    long = [f"w{rng.randrange(10 ** 6)}" for _ in range(8000)]
    rows = [(1, " ".join(long)), (2, " ".join(long[:800])), (3, " ".join(long[4000:] + [f"v{i}" for i in range(4000)])),
            (4, None), (5, ""), (6, "two words"), (7, "two  words")]
    docs = spark.createDataFrame(rows, "doc_id long, print string").withColumnRenamed("print", "text")
    found = {r.doc_id: r.text for r in fingerprints.add_fingerprint(docs, "text", "text").collect()}
    pairs = spark.createDataFrame([(found[1], found[2], found[3])], "a array<long>, b array<long>, c array<long>")
    got = pairs.select(fingerprints.containment(F.col("b"), F.col("a")), fingerprints.likeness(F.col("a"), F.col("b")),
                       fingerprints.likeness(F.col("a"), F.col("c")), fingerprints.as_text(F.col("b"))).first()
    assert got[0] > 0.95
    assert got[1] == pytest.approx(0.1, abs=0.02)
    assert got[2] == pytest.approx(1 / 3, abs=0.05)
    assert len(got[3]) == 10 * len(found[2])
    assert found[4] == found[5] == []
    assert found[6] == found[7] != []


def test_likeness_is_exact_with_all_hashes(spark):
    # Of eight shingles each, two texts share four.
    pairs = [(" ".join(f"{i}w{j}" for j in range(12)), " ".join(f"{i}w{j}" for j in range(4, 16))) for i in range(50)]
    docs = spark.createDataFrame(pairs, "a string, b string")
    exact = fingerprints.add_fingerprint(fingerprints.add_fingerprint(docs, "a", "x", fraction=1), "b", "y", fraction=1)
    got = exact.select(fingerprints.likeness(F.col("x"), F.col("y"))).collect()
    assert [r[0] for r in got] == [pytest.approx(4 / 12)] * 50
    # By default half of the hashes stay: right on average, with the stated error for each pair.
    docs = fingerprints.add_fingerprint(fingerprints.add_fingerprint(docs, "a", "x"), "b", "y")
    kept, mean = docs.select(F.avg(F.size("x")), F.avg(fingerprints.likeness(F.col("x"), F.col("y")))).first()
    assert kept == pytest.approx(4, abs=1)
    assert mean == pytest.approx(4 / 12, abs=0.1)


def test_archives_round_trip(spark, scratch_dir):
    same = "<p>copy</p>" * 20
    rows = ([(i, f"http://a.example/{i}", f"<p>page {i}</p>" * 30) for i in range(40)]
            + [(50, None, same), (47, "u", same), (49, "u", same), (60, "u", "short"), (61, "u", "short"), (62, "u", None)])
    folder = os.path.join(scratch_dir, "archive")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    got = {r.record_id: r for r in warc.read_archives(spark, folder).collect()}
    assert len(got) == len(rows)
    for page, _, html in rows:
        record, payload = got[f"urn:page:{page}"], (html or "").encode()
        assert record.problem is None
        assert (record.payload_bytes, record.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        if page in (49, 50):
            assert (record.record_type, record.refers_to, record.payload) == ("revisit", "urn:page:47", None)
        else:
            assert (record.record_type, bytes(record.payload)) == ("response", payload)


def test_archives_are_bounded_by_bytes(spark, scratch_dir):
    rng, folder = random.Random(5), os.path.join(scratch_dir, "archive")
    sizes = [10, 3000, 40_000, *[1500] * 30]
    pages = [(i, "u", "".join(chr(rng.randrange(32, 127)) for _ in range(n))) for i, n in enumerate(sizes)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), folder, file_bytes=8000)
    files = [os.path.getsize(os.path.join(folder, f)) for f in os.listdir(folder) if f.endswith(".txt")]
    assert len(files) > 5 and sum(size > 8000 + 33_000 for size in files) <= 1
    got = {r.record_id: bytes(r.payload).decode() for r in warc.read_archives(spark, folder).collect()}
    assert got == {f"urn:page:{i}": html for i, _, html in pages}


def test_archives_of_nothing(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "archive")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.read_archives(spark, folder).isEmpty()


def test_damaged_records_are_reported():
    good = warc.encode_record("urn:page:1", "http://a.example/", b"<p>", hashlib.sha256(b"<p>").hexdigest(), None, "2020-01-01T00:00:00Z")
    assert warc.decode_record(good).problem is None
    # Deliberately corrupted copies of the record.
    assert warc.decode_record(good[:-1]).problem == "content length differs"
    assert warc.decode_record(good.replace(b"<p>", b"<q>")).problem == "payload digest differs"
    assert warc.decode_record(b"nothing").problem == "no WARC header"
    frame = zstandard.compress(good)
    assert [r.problem for r in warc.read_frames(frame + frame[:20])] == [None, "frame ends early"]
    assert warc.read_frames(b"junk junk").__next__().problem.startswith("broken frame")


def test_mix_meets_its_targets(spark):
    rng = random.Random(6)
    sizes = {"a": 30, "b": 300, "c": 60, None: 5}
    rows = [(i, " ".join(["w"] * rng.randrange(200)), s) for s, n in sizes.items() for i in range(n)]
    rows += [(1, None, "a"), (1, "", "b"), (2, "x y", "b"), (2, "x y", "b"), (3, None, "empty")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, source string, size int")
    got = mixing.mix_report(docs, block_words=64).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    taken, target = Counter(), {}
    for r in got:
        assert r.taken <= 3 * r["size"]
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
    # The sources a, b, c, empty and null weigh 1, 2, 3, 1 and 2; no target exceeds three times a size.
    size = defaultdict(int)
    for _, text, source in rows:
        size[source] += len((text or "").split())
    weight, goal, left, free = {"a": 1, "b": 2, "c": 3, "empty": 1, None: 2}, {}, sum(size.values()), set(size)
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > 3 * size[s]}
        goal |= {s: 3 * size[s] for s in full} or {s: level * weight[s] for s in free}
        left, free = left - sum(3 * size[s] for s in full), free - full if full else set()
    for source, words in size.items():
        assert target[words] == pytest.approx(goal[source])
        assert taken[words] == pytest.approx(goal[source], abs=1)
    assert Counter(map(tuple, got)) == Counter(map(tuple, mixing.mix_report(docs, block_words=64).collect()))
    blocks = mixing.mix(docs, block_words=64).collect()
    assert sum(len(b.text.split()) for b in blocks) == sum(b.n_words for b in blocks) == sum(taken.values())
    assert max(b.n_words for b in blocks) == 64


def test_mix_is_the_same_for_any_number_of_partitions(spark):
    docs = spark.createDataFrame([(i, "w " * (i % 50), "b" if i % 7 else "a") for i in range(400)],
                                 "doc_id long, text string, source string")
    usual, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for partitions in ("3", "5"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            found.append(Counter(map(tuple, mixing.mix_report(docs, block_words=64).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert found[0] == found[1]


def test_mix_of_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix_report(none).count() == mixing.mix(none).count() == 0


def test_shuffled_is_a_permutation(spark):
    for size in (1, 2, 7, 1000):
        at = mixing.shuffled(F.col("id"), F.lit(size), F.lit(5))
        assert sorted(r[0] for r in spark.range(size).select(at).collect()) == list(range(size))


RULES = [url_filter.Rule("allow", "com", "/"), url_filter.Rule("block", "shop.com", "/en/"),
         url_filter.Rule("allow", "www.shop.com", "/en/")]


def test_urls_are_split_and_judged(spark):
    # Invented addresses.
    urls = ["HTTP://WWW.Shop.COM/en/1?q=/#x", "http://a.shop.com/en/", "http://shop.com/de", "http://notshop.com/en/",
            "http://shop.com", "http://shop.com?x=/en/", "no address", None, "", "http://x.org/a://b"]
    junk = [f"http://{a}{b}.org/{i}" for i in range(30) for a, b in (("cheap", "pills"), ("free", "bets"), ("free", "casino"))]
    plain = [f"http://{a}{b}.org/news/{i}" for i in range(90) for a, b in (("garden", "club"), ("river", "walks"))]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls + junk + plain)], "page_id long, url string, rule string")
    known = spark.createDataFrame([("cheap pills free bets casino garden club river walks org http news",)], "text string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, RULES, url_filter.learn_lexicon(known)).collect()}
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(len(urls))] == [
        ("www.shop.com", "/en/1", "www.shop.com/en/"), ("a.shop.com", "/en/", "shop.com/en/"), ("shop.com", "/de", "com/"),
        ("notshop.com", "/en/", "com/"), ("shop.com", "", None), ("shop.com", "", None), ("", "", None), ("", "", None),
        ("", "", None), ("x.org", "/a://b", None)]
    assert [got[i].verdict for i in range(4)] == ["allow", "block", "allow", "allow"]
    verdicts = [got[len(urls) + i].verdict for i in range(len(junk + plain))]
    assert verdicts == ["block"] * len(junk) + ["allow"] * len(plain)


@given(st.lists(st.sampled_from(["free", "bets", "garden", "club"]), min_size=1, max_size=5))
def test_known_words_are_found_in_run_together_names(parts):
    shares = {"free": 0.2, "bets": 0.1, "garden": 0.1, "club": 0.1, "bet": 0.01, "den": 0.01}
    assert url_filter.Segmenter(shares).split("".join(parts)) == tuple(parts)
