"""Aligned tokens against an alignment that looks at every pair of byte ranges."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, decoders

from itemflow.llm import token_alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
# Made-up odd texts: marks of other tokenizers, control characters, white space, a piece's own space mark, emoji.
TEXTS = [None, "", " ", "a", "the cat sat on the mat", "the cat  sat\n\ton <|endoftext|> </s> <0x41> <unk>", "▁x", "naïve 漢字 🙂🙂",
         "Ünïcödé ½ ² x y\u0085z \x1c\x00", "the cat sat on the mat", "'s 've don't 12345 a_b", "word " * 3000 + "end",
         "漢字" * 1500, " x" * 900 + "\n\n" + "tokenization alignment " * 400]


@pytest.fixture(scope="module")
def tokenizers():
    a = Tokenizer.from_file(FILES[0])
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=FILES[1])


def ranges(tokens):
    end, found = 0, []
    for t in tokens:
        found.append((end, end + len(t)))
        end += len(t)
    return found


def plain(tokenizers, text):
    """Groups and links of one text, from the tokenizers' own output on the whole text."""
    a, b = tokenizers
    if not text:
        return None
    alphabet = token_alignment.byte_level_alphabet()
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    bytes_a = [bytes(alphabet[c] for c in a.id_to_token(i)) for i in ids_a]
    bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
               for i in ids_b]
    if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return None
    at_a, at_b = ranges(bytes_a), ranges(bytes_b)
    both = sorted({e for _, e in at_a} & {e for _, e in at_b})
    groups, start = [], 0
    for end in both:
        inside = [",".join(str(i) for i, (s, e) in zip(ids, at, strict=True) if start <= s and e <= end)
                  for ids, at in ((ids_a, at_a), (ids_b, at_b))]
        groups.append("|".join(inside))
        start = end
    links = []
    for i, (s, e) in zip(ids_a, at_a, strict=True):
        links += [(i, j) for j, (t, f) in zip(ids_b, at_b, strict=True) if s < f and t < e]
    return len(ids_a), len(ids_b), groups, links


def test_alignment_equals_plain_comparison(spark, tokenizers):
    texts = [t[:3000] if t else t for t in TEXTS]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, pair string, row int")
    got = {r.doc_id: r for r in token_alignment.align_documents(docs, *FILES).collect()}
    wanted = {i: plain(tokenizers, t) for i, t in enumerate(texts)}
    counts = Counter(pair for w in wanted.values() if w for pair in set(w[3]))
    most = {}
    for (a, _), n in counts.items():
        most[a] = max(most.get(a, 0), n)
    assert len(got) == len(texts)
    for i, w in wanted.items():
        if w is None:
            assert tuple(got[i])[1:] == (0, 0, 0, 0, 0, 0, "")
            continue
        n_a, n_b, groups, links = w
        best = sum(counts[pair] == most[pair[0]] for pair in links)
        assert tuple(got[i])[1:] == (n_a, n_b, len(groups), len(links), best, sum(counts[p] for p in links),
                                     hashlib.sha256(";".join(groups).encode()).hexdigest()), texts[i]


def test_shuffled_pairs_give_the_same_counts(spark, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    broadcast = token_alignment.align_documents(docs, *FILES).collect()
    monkeypatch.setattr(token_alignment, "MAX_BROADCAST_PAIRS", 0)
    assert sorted(token_alignment.align_documents(docs, *FILES).collect()) == sorted(broadcast)


def test_pieces_have_the_tokens_of_the_whole_text(tokenizers):
    with open(FILES[0], encoding="utf-8") as a, open(FILES[1], "rb") as b:
        aligner = token_alignment.Aligner(a.read(), b.read())
    assert aligner.cuttable
    for text in filter(None, TEXTS):
        pieces = list(aligner.pieces(text))
        assert "".join(pieces) == " " + text
        assert sum((tokenizers[0].encode(p, add_special_tokens=False).ids for p in pieces), []) == \
            tokenizers[0].encode(" " + text, add_special_tokens=False).ids
        assert sum((tokenizers[1].encode(p[1:]) for p in pieces), []) == tokenizers[1].encode(text)


def test_fast_encoder_equals_the_tokenizer(tokenizers):
    with open(FILES[0], encoding="utf-8") as f:
        encoder = token_alignment.byte_level_encoder(f.read())
    # Every character of the basic planes next to letters, digits, marks and spaces.
    for start in range(0, 0x20000, 0x400):
        text = "".join(f"a{c}b {c}1{c}{c} .{c}  " for c in map(chr, range(start, start + 0x400)) if not "\ud800" <= c <= "\udfff")
        assert encoder.encode_ordinary(text) == tokenizers[0].encode(text, add_special_tokens=False).ids, hex(start)


def test_alphabet_is_that_of_byte_level_tokenizers():
    alphabet = token_alignment.byte_level_alphabet()
    assert len(alphabet) == 256
    assert decoders.ByteLevel().decode([c for c, b in alphabet.items() if b < 128]) == "".join(
        chr(b) for b in alphabet.values() if b < 128)


@settings(max_examples=200)
@given(st.lists(st.tuples(st.lists(st.integers(1, 4), min_size=1, max_size=8), st.integers(0, 2 ** 20)), max_size=6))
def test_merge_in_step_equals_one_text_at_a_time(texts):
    import numpy as np

    ends_a, ends_b, first_a, first_b, last_a, wanted, base = [], [], [], [], [], set(), 0
    for lengths, seed in texts:
        total = sum(lengths)
        inner = [i for i in range(1, total) if seed >> (i % 20) & 1]
        first_a.append(len(ends_a))
        first_b.append(len(ends_b))
        a = [base + sum(lengths[:i + 1]) for i in range(len(lengths))]
        b = [base + i for i in [*inner, total]]
        for i, e in enumerate(a):
            for j, f in enumerate(b):
                if (a[i - 1] if i else base) < f and (b[j - 1] if j else base) < e:
                    wanted.add((first_a[-1] + i, first_b[-1] + j, e == f))
        ends_a += a
        ends_b += b
        last_a.append(len(ends_a))
        base += total
    got = token_alignment.merge(*(np.array(x, np.int64) for x in (ends_a, ends_b, first_a, first_b, last_a)))
    assert len(got[0]) == len(wanted) and set(zip(*(x.tolist() for x in got), strict=True)) == wanted
