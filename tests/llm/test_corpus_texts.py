"""Token counts, repeated passages, similar documents, leaks and toxicity against plain Python."""

import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

import corpus_pipeline
from itemflow.llm import decontamination, jaccard_join, repeats, token_counts, toxicity

TEXTS = "doc_id long, text string, output string"
# Made-up odd rows: null and empty texts, repeated rows, repeated and missing ids, white space only.
ODD = [(1, None, "x"), (2, "", "x"), (3, " \t\n", "x"), (4, "one", "x"), (4, "one", "x"), (4, "two  words", "x"),
       (None, "one", None), (None, None, None), (5, "é\u00a0漢字 " * 3000, "x")]


def words(rng, n):
    return " ".join(rng.choice(["ant", "bee", "cat", "dog", "eel", "fox"]) + str(rng.randrange(40)) for _ in range(n))


# Token counts

def test_token_counts_equal_a_library_unigram_model(spark):
    pieces = token_counts.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    fallback = [("<unk>", 0.0)] + [(f"<0x{i:02X}>", -50.0) for i in range(256)]
    library = Tokenizer(models.Unigram(fallback + list(pieces.items()), 0, True))
    rows = [*ODD, (6, "Tokens, counted:  twice\nover — 12345 naïve 🙂 words", "x")]
    got = token_counts.count_tokens(spark.createDataFrame(rows, TEXTS), pieces, output="output").collect()
    assert len(got) == len(rows)
    for row in got:
        expected = len(library.encode((" " + row.text).replace(" ", "▁")).ids) if row.text else 0
        assert row.output == expected, row.text


@given(st.lists(st.text("abc", max_size=7)))
def test_shared_prefixes_do_not_change_counts(names):
    counter = token_counts.PieceCounter({"a": -3.0, "b": -2.0, "ab": -2.5, "ca": -1.5, "bca": -4.0})
    assert counter.count(names) == {name: counter.count([name])[name] for name in names}


# Repeated passages

def repeated(texts, length):
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    return [[i for i in range(len(t) - length + 1) if seen[t[i:i + length]] > 1] for t in texts]


@settings(max_examples=200)
@given(st.lists(st.lists(st.sampled_from(["ab", "aab", "é", "漢", "b" * 9, "\0"]), max_size=20), min_size=1, max_size=5),
       st.integers(2, 12))
def test_index_finds_all_repeated_strings(parts, length):
    texts = ["".join(p).encode() for p in parts]
    assert [x.tolist() for x in repeats.repeated_starts(texts, length)] == repeated(texts, length)


def test_repeats_are_removed_from_all_texts(spark):
    rng = random.Random(4)
    passage, line = words(rng, 60), "the same line again. "
    texts = [words(rng, 30) + passage + words(rng, 20), passage[:150], passage[7:] + " tail", line * 12, words(rng, 80),
             "é" * 90, *(passage + words(rng, 8) for _ in range(20))]
    rows = ODD + [(10 + i, t, "x") for i, t in enumerate(texts)]
    length = 100
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, kept string"), length).collect()
    data = [(t or "").encode() for _, t, _ in rows]
    expected = Counter()
    for (doc_id, _, _), text, starts in zip(rows, data, repeated(data, length), strict=True):
        gone = np.zeros(len(text) + 1, bool)
        for s in starts:
            gone[s:s + length] = True
        kept = bytes(b for b, g in zip(text, gone, strict=False) if not g)
        expected[doc_id, len(text), int(gone.sum()), int((gone & ~np.append(False, gone[:-1])).sum()), kept] += 1
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == expected


def test_an_anchor_with_much_text_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_BLOCK_BYTES", 2000)
    rng = random.Random(5)
    passage = words(rng, 50)
    texts = [words(rng, 5) + passage + words(rng, 5) for i in range(40)]
    # One long run fills a block of its own; the others hold as much of the run as repeats, or too little.
    texts += ["-" * 5000, *(words(rng, 30) + "-" * n + words(rng, 30) for n in (90, 110, 119, 120, 300))]
    # Each of these shares an anchor with the next, but no string of the length.
    shared = words(rng, 12)[:80]
    texts += [f"{i:020}" + shared + f"{i:020}"[::-1] for i in range(100, 160)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.n_removed for r in repeats.remove_repeats(docs, 120).collect()}
    starts = repeated([t.encode() for t in texts], 120)
    assert got == {i: len({b for a in found for b in range(a, a + 120)}) for i, found in enumerate(starts)}
    assert all(got[i] >= len(passage) for i in range(40))


# Similar documents

def groups(rows, width, percent):
    sets = []
    for _, text in rows:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i:i + width]) for i in range(max(len(w) - width, 0) + 1)} if w else set())
    label = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = [new if x == old else x for x in label]
    return Counter((d, len(s), min((rows[j][0] for j in range(len(rows)) if label[j] == label[i] and rows[j][0] is not None),
                                   default=None)) for i, ((d, _), s) in enumerate(zip(rows, sets, strict=True)))


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_equal_brute_force(spark, width, percent):
    rng = random.Random(percent)
    rows = [(r[0], r[1]) for r in ODD if r[0] != 5]
    for group in range(12):
        base = words(rng, rng.choice([4, 12, 40, 150])).split()
        for _ in range(rng.choice([1, 3, 25])):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(1000)}"
            rows.append((1000 - len(rows), " ".join(copy)))
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, set_id string")
    got = Counter(tuple(r) for r in jaccard_join.link_documents(docs, width, percent).collect())
    assert got == groups(rows, width, percent)


def test_a_copy_does_not_take_another_text_with_its_id_along(spark):
    rng = random.Random(9)
    copied, unique = words(rng, 40), words(rng, 40)
    rows = [(1, copied), (2, copied), (2, unique), (2, unique), (3, unique), (4, None), (4, "")]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert Counter(map(tuple, kept.collect())) == Counter([(1, copied), (2, unique), (4, None), (4, "")])


@given(st.sets(st.integers(0, 2 ** 64 - 1), min_size=10, max_size=300), st.integers(0, 2 ** 32), st.sampled_from([80, 90]))
def test_similar_sets_meet_and_their_sketches_are_near(numbers, seed, percent):
    rng, base = random.Random(seed), sorted(numbers)
    gone = rng.sample(base, len(base) * (100 - percent) // 100)
    a, b = np.array(base, np.uint64), np.array(sorted(numbers - set(gone)), np.uint64)
    assert np.isin(jaccard_join.part_keys(a, percent), jaccard_join.part_keys(b, percent)).any()
    one, two = jaccard_join.sketch(a, percent), jaccard_join.sketch(b, percent)
    length = min(len(one), len(two))
    apart = np.bitwise_count(jaccard_join.fold(one, length) ^ jaccard_join.fold(two, length)).sum()
    assert apart <= len(gone)


def test_repeats_keep_columns_of_any_name(spark):
    docs = spark.createDataFrame([("ab" * 300, 1, 2, 3), (None, 4, 5, 6)], "text string, _key int, _spans int, _cut int")
    got = repeats.remove_repeats(docs).select("_key", "_spans", "_cut", "n_bytes", "n_removed").collect()
    assert sorted(map(tuple, got)) == [(1, 2, 3, 600, 600), (4, 5, 6, 0, 0)]


# Benchmark leaks

def test_leaks_with_edits_are_found_and_clean_texts_left_alone(spark):
    rng = random.Random(8)
    items = [(i, words(rng, rng.randrange(12, 60))) for i in range(15)]
    rows = [(100 + i, words(rng, 200), None) for i in range(20)]
    for i, item in items:
        changed = list(item.upper() if i % 2 else item)
        for _ in range(len(item) // 10):
            at = rng.randrange(len(changed))
            changed[at] = rng.choice(["", "z", changed[at] + "z"])
        rows.append((i, words(rng, 50) + "  \n" + "".join(changed) + words(rng, 50), None))
    benchmark = spark.createDataFrame([*items, (77, "too short"), (78, None), (None, "x" * 99)], "item_id long, text string")
    docs = spark.createDataFrame(rows + ODD, TEXTS)
    got = decontamination.add_leaks(docs, benchmark, output="output").collect()
    assert len(got) == len(rows + ODD)
    assert {(r.doc_id, x.item_id) for r in got for x in r.output} == {(i, i) for i, _ in items}
    nothing = decontamination.add_leaks(docs, benchmark.limit(0)).collect()
    assert all(r.leaks == [] for r in nothing)


def test_short_items_have_to_occur_unchanged(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_BLOCK_BYTES", 20)  # Several passes, one for each block of items.
    items = [(1, "What is 7 + 5?"), (2, "Yes"), (3, "twelve  apples"), (4, "a longer item that is still under forty"), (5, " ")]
    texts = ["so what IS 7 + 5? twelve", "yes", "yes and no", "twelve applesauces", "what is 7 + 4?", None, "",
             "twelve apples", "x a longer item that is still under forty x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.add_leaks(docs, spark.createDataFrame(items, "item_id long, text string"), output="text so far").collect()
    assert {r.doc_id: [tuple(x) for x in r["text so far"]] for r in found if r["text so far"]} == {
        0: [(1, 0)], 1: [(2, 0)], 7: [(3, 0)], 8: [(4, 0)]}


# Toxicity

def test_term_swaps_take_the_blame_off_a_group(spark):
    # Invented sentences: one group is insulted more often than it is mentioned neutrally.
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(1200):
        toxic = i % 3 == 0
        who = "women" if rng.random() < (0.9 if toxic else 0.1) else rng.choice(["men", "people"])
        rows.append((i, f"{words(rng, 8)} {who} {'blorgs' if toxic and rng.random() < 0.8 else ''} {words(rng, 8)}", "x"))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows + ODD, TEXTS)
    known = spark.createDataFrame([*labels, (None, 1), (3, None)], "doc_id long, toxic int")
    neutral = spark.createDataFrame([(1, "we met women today", ""), (2, "we met men today", ""), (3, "you blorgs", "")], TEXTS)

    def scores(groups):
        model = toxicity.train(docs, known, groups=groups)
        return [r.toxicity for r in toxicity.add_toxicity(neutral, model).orderBy("doc_id").collect()]

    fair, unfair = scores(toxicity.IDENTITY_TERMS), scores(())
    assert abs(fair[0] - fair[1]) < 0.1 < unfair[0] - unfair[1]
    assert fair[2] > 0.8 > toxicity.THRESHOLD > fair[0]


def test_only_telling_features_leave_the_training_tasks(spark, monkeypatch):
    # Invented sentences in which one invented word is an insult.
    rng = random.Random(3)
    docs = spark.createDataFrame([(i, words(rng, 30) + " blorgs" * (i % 3 == 0), "x") for i in range(300)], TEXTS)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int")
    fitted, fit = [], toxicity.fit
    monkeypatch.setattr(toxicity, "fit", lambda features, *others: fitted.extend(features) or fit(features, *others))
    model = toxicity.train(docs, labels)
    assert {f for row in fitted for f in row} == set(toxicity.word_features("blorgs")) == set(model.weights)


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame(ODD, TEXTS)
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(0 <= r.output <= 1 for r in toxicity.add_toxicity(docs, model, output="output").collect())


def test_empty_tables(spark):
    none = spark.createDataFrame([], TEXTS)
    assert repeats.remove_repeats(none).count() == 0
    assert jaccard_join.link_documents(none).count() == 0
    assert token_counts.count_tokens(none, {"a": -1.0}).count() == 0
