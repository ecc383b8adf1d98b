"""Alignment of the tokens that two tokenizers make of the same text.

Both token sequences cover the same bytes, so one pass over them in step finds every overlap. The pass
runs for all texts of a batch at once: vectors hold the current token of either tokenizer in each text,
every step links the current tokens and moves those on that end first, and texts that are through leave
the vectors. Long texts are cut where both tokenizers are known to start a new token, so that no text
keeps a step to itself and memory stays bounded.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow.session import cut_lineage, ship_package

#: Pieces of a text have this many characters or a few more; so many characters are aligned at a time.
_PIECE, _BATCH = 500, 2_000_000
#: A table of so many token pairs is sent to every executor (some 50 MB); a larger one is joined by shuffling.
MAX_BROADCAST_PAIRS = 1_000_000
#: How byte-level vocabularies split a text before they merge bytes.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Neither tokenizer joins a word to the space after it, so a new token starts at such a space.
_SPACE = re.compile(r"(?<=\w) (?=\w)")


def byte_level_alphabet() -> dict[str, int]:
    """The printable characters that stand for bytes in the tokens of a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, all other bytes for the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def byte_level_encoder(definition: str) -> tiktoken.Encoding:
    """Encoder of a byte-level BPE tokenizer, from the JSON text that describes it; special tokens are left out."""
    definition = json.loads(definition)
    alphabet, vocabulary = byte_level_alphabet(), definition["model"]["vocab"]
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in definition["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("token ids must rise in the order of the merges")
    special = {t["content"] for t in definition.get("added_tokens") or ()}
    ranks = {bytes(map(alphabet.__getitem__, t)): i for t, i in vocabulary.items() if t not in special}
    return tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def merge(ends_a: np.ndarray, ends_b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray, last_a: np.ndarray,
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlaps of two token sequences in many texts, all texts in step.

    ``ends_a`` and ``ends_b`` are byte offsets of token ends; the texts follow each other in both. Each text
    has the tokens of A from ``first_a`` to before ``last_a`` and starts at ``first_b`` in B. Returns the
    overlapping tokens as positions in A and in B, and which of these overlaps end where both tokens end.
    """
    a, b, last = first_a, first_b, last_a
    links_a, links_b, cuts = [], [], []
    while len(a):
        end_a, end_b = ends_a[a], ends_b[b]
        links_a.append(a)
        links_b.append(b)
        cuts.append(end_a == end_b)
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        active = a < last
        if not active.all():
            a, b, last = a[active], b[active], last[active]
    none = np.empty(0, np.int64)
    return (np.concatenate([none, *links_a]), np.concatenate([none, *links_b]),
            np.concatenate([none.astype(bool), *cuts]))


class _Alignment:
    """What is known of one text so far."""

    def __init__(self) -> None:
        self.counts = np.zeros(4, np.int64)  # tokens of A, tokens of B, groups, links
        self.digest = hashlib.sha256()
        self.pairs: list[np.ndarray] = []
        self.same_bytes = True

    def row(self) -> tuple:
        if not self.same_bytes or not self.counts[3]:
            return 0, 0, 0, 0, "", [], []
        pairs, times = np.unique(np.concatenate(self.pairs), return_counts=True)
        return *self.counts.tolist(), self.digest.hexdigest(), pairs, times


class Aligner:
    """Aligns a byte-level BPE tokenizer (A) with a piece model (B) that puts a space before the text."""

    def __init__(self, byte_level: str, piece_model: bytes):
        self.a = byte_level_encoder(byte_level)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.cuttable = not any(re.search("[^▁]▁", p) for p in pieces)
        self.lengths_a, self.lengths_b = np.zeros(self.a.n_vocab, np.int64), np.array([len(p) for p in self.bytes_b])
        for token in self.a.token_byte_values():
            self.lengths_a[self.a.encode_single_token(token)] = len(token)
        # Decimal ids with what follows them inside a group and at its end.
        self.text_a, self.text_b = (np.array([[f"{i}{mark}" for i in range(size)] for mark in marks], object)
                                    for size, marks in ((self.a.n_vocab, ",|"), (len(pieces), ",;")))

    def pieces(self, text: str) -> Iterator[str]:
        """The text after a space, in pieces that both tokenizers treat on their own."""
        text, start = " " + text, 0
        while self.cuttable and (space := _SPACE.search(text, start + _PIECE)):
            yield text[start:space.start()]
            start = space.start()
        yield text[start:]

    def align(self, texts: Iterable[str | None]) -> list[tuple]:
        """For each text: tokens of A, tokens of B, groups, links, digest, linked id pairs and their numbers.

        A pair is the id of A times 2**32 plus that of B.
        """
        found, held, size = [], [], 0
        for text in texts:
            found.append(_Alignment())
            for piece in self.pieces(text) if text else ():
                held.append((found[-1], piece))
                size += len(piece)
                if size >= _BATCH:
                    self._add(held)
                    held, size = [], 0
        self._add(held)
        return [f.row() for f in found]

    def _add(self, held: list[tuple[_Alignment, str]]) -> None:
        """Align pieces and add what is found to their texts."""
        if not held:
            return
        tokens_a = [self.a.encode_to_numpy(p, disallowed_special=()) for _, p in held]
        tokens_b = self.b.encode([p[1:] for _, p in held], num_threads=1)
        lanes = []
        for (text, piece), a, b in zip(held, tokens_a, tokens_b, strict=True):
            data = piece.encode()
            # The byte-level tokenizer gives back all bytes or fewer.
            same = self.lengths_a[a].sum() == len(data) and b"".join(map(self.bytes_b.__getitem__, b)) == data
            text.same_bytes &= same
            if same:
                lanes.append((text, a, b))
        if not lanes:
            return
        ids_a, ids_b = (np.concatenate([np.asarray(lane[k], np.int64) for lane in lanes]) for k in (1, 2))
        last_a, last_b = (np.cumsum([len(lane[k]) for lane in lanes]) for k in (1, 2))
        first_a, first_b = np.append(0, last_a[:-1]), np.append(0, last_b[:-1])
        a, b, cut = merge(np.cumsum(self.lengths_a[ids_a]), np.cumsum(self.lengths_b[ids_b]), first_a, first_b, last_a)
        order = np.argsort(a + b, kind="stable")  # Each step moves one of them on or both.
        a, b, cut = a[order], b[order], cut[order]

        ends_a, ends_b = (np.zeros(len(ids), np.int64) for ids in (ids_a, ids_b))
        ends_a[a[cut]] = ends_b[b[cut]] = 1
        # In the written form, a group's tokens of A come first: after all earlier tokens of B.
        group_a, group_b = np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b
        written = np.empty(len(ids_a) + len(ids_b), object)
        written[np.arange(len(ids_a)) + np.append(0, b[cut] + 1)[group_a]] = self.text_a[ends_a, ids_a]
        written[np.arange(len(ids_b)) + (a[cut] + 1)[group_b]] = self.text_b[ends_b, ids_b]
        pairs = ids_a[a] << 32 | ids_b[b]

        # Pieces of one text follow each other.
        borders = [i for i in range(1, len(lanes)) if lanes[i][0] is not lanes[i - 1][0]]
        for start, end in zip([0, *borders], [*borders, len(lanes)], strict=True):
            text, (a0, a1), (b0, b1) = lanes[start][0], (first_a[start], last_a[end - 1]), (first_b[start], last_b[end - 1])
            link = slice(*np.searchsorted(a, [a0, a1]))
            if text.counts[3]:
                text.digest.update(b";")
            text.digest.update("".join(written[a0 + b0:a1 + b1])[:-1].encode())
            text.counts += [a1 - a0, b1 - b0, cut[link].sum(), link.stop - link.start]
            text.pairs.append(pairs[link])


def align_documents(docs: DataFrame, byte_level_file: str, piece_model_file: str) -> DataFrame:
    """Align the tokens of two tokenizers in every document (doc_id, text).

    Returns one row per document: doc_id, n_a and n_b (tokens), n_groups (stretches between places where both
    tokenizers end a token), n_links (overlapping token pairs), n_best (links whose id pair is in as many
    documents as any pair with the same id of A), count_sum (documents that hold the pair, summed over links)
    and groups_sha256, a digest of the groups written as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that a tokenizer does not give back byte for byte, have no tokens: all
    numbers are 0 and the digest is empty. Repeated rows are documents of their own; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    with open(byte_level_file, encoding="utf-8") as a, open(piece_model_file, "rb") as b:
        byte_level, piece_model = a.read(), b.read()
    names = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = None
        for batch in batches:
            aligner = aligner or Aligner(byte_level, piece_model)
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                columns = list(zip(*aligner.align(t.as_py() for t in part["text"]), strict=True))
                types = [*[pa.int64()] * 4, pa.string(), *[pa.list_(pa.int64())] * 2]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], ["doc_id", *names])

    aligned = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        align, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
               "pairs array<long>, times array<long>")
    aligned = cut_lineage(aligned.withColumn("row", F.monotonically_increasing_id()))

    held = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n_docs"))
    held = cut_lineage(held.withColumn("a", F.shiftright("pair", 32)))
    most = held.groupBy("a").agg(F.max("n_docs").alias("most"))  # one row for each token of A
    known = cut_lineage(held.join(most, "a").select("pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("best")))
    if known.count() <= MAX_BROADCAST_PAIRS:
        known = F.broadcast(known)
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    sums = links.join(known, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"))
    return aligned.drop("pairs", "times").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
