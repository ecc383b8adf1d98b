"""Removal of repeated passages from a corpus.

A byte goes if it is covered by a string of a given length that also starts anywhere else. No machine can
sort all suffixes of a corpus, so the strings are first dealt out by content: each string belongs to the
smallest hash among its 32-grams, and equal strings belong together. Only where different contexts share
such an anchor is there anything to compare. These contexts are indexed by a run-length compressed
Burrows-Wheeler transform, whose sampled run ends give the longest match at every position.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itemflow.session import cut_lineage, scratch_tables, ship_package

_GRAM = 32
_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)
#: Text that is indexed at a time, in bytes; an anchor with more of it is split into pairs of blocks.
_INDEXED_BYTES = 2 ** 19
_BLOCK_BYTES = 2 ** 23
#: A text in an index ends with its number, in digits from 0xF8 to 0xFF. UTF-8 has no such bytes, so no
#: string of a text matches across an end, and no two ends are alike.
_END_DIGITS = 6


def gram_hashes(text: bytes) -> np.ndarray:
    """Hash of the 32 bytes at each position."""
    n = len(text) - _GRAM + 1
    hashes = np.zeros(n, np.uint64)
    for j, multiplier in enumerate(_MULTIPLIERS):
        hashes ^= np.ndarray((n,), "<u8", text, offset=8 * j, strides=(1,)) * np.uint64(multiplier)
        hashes ^= hashes >> np.uint64(31)
        hashes *= np.uint64(multiplier)
    return hashes


def contexts(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of ``length``-byte strings that share an anchor: anchor, first start, number of starts, and
    whether the anchor occurs in the run more than once."""
    hashes, width = gram_hashes(text), length - _GRAM + 1
    starts = len(hashes) - width + 1
    # Smallest hash in each window, from running minima to the left and right of fixed borders.
    rows = np.append(hashes, np.full(-len(hashes) % width, 2 ** 64 - 1, np.uint64)).reshape(-1, width)
    ahead = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()[:starts]
    anchors = np.minimum(ahead, np.minimum.accumulate(rows, axis=1).ravel()[width - 1:width - 1 + starts])
    first = np.append(0, np.flatnonzero(anchors[1:] != anchors[:-1]) + 1)
    count = np.diff(np.append(first, starts))
    again = np.array([np.count_nonzero(hashes[a:a + n + width - 1] == anchors[a]) > 1
                      for a, n in zip(first.tolist(), count.tolist(), strict=True)])
    return anchors[first], first, count, again


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in their order.

    Suffixes sorted by their first bytes are sorted by a multiple of these when each takes the ranks of
    the suffixes that follow it at that distance, as many as one number holds.
    """
    n, reach = len(text), 8
    padded = np.append(text, np.zeros(8, np.uint8)).tobytes()
    keys = np.ndarray((n,), ">u8", padded, strides=(1,)).astype(np.uint64)
    order = np.argsort(keys)
    new = np.append(True, keys[order[1:]] != keys[order[:-1]])
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    bits = (n + 1).bit_length()
    joined = 62 // bits
    while True:
        # Only suffixes that are still tied with a neighbour are sorted further, each within its tie.
        tied = ~new | ~np.append(new[1:], True)
        places = np.flatnonzero(tied)
        if not len(places):
            return order
        suffixes = order[places]
        keys = rank[suffixes] + 1
        for step in range(1, joined):
            keys = keys << bits | rank[np.minimum(suffixes + step * reach, n)] + 1
        by_key = np.argsort(keys)
        suffixes, keys = suffixes[by_key], keys[by_key]
        order[places] = suffixes
        fresh = np.append(True, keys[1:] != keys[:-1])
        new[places] = fresh
        rank[suffixes] = np.maximum.accumulate(np.where(fresh, places, 0))
        reach *= joined


def common_prefix(text: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the longest common prefix of pairs of suffixes."""
    n = len(text)
    padded = np.append(text, np.zeros(16, np.uint8)).tobytes()
    words = np.ndarray((n + 8,), "<u8", padded, strides=(1,))
    length, going = np.zeros(len(a), np.int64), np.arange(len(a))
    while len(going):
        x, y = a[going] + length[going], b[going] + length[going]
        differ = words[np.minimum(x, n)] ^ words[np.minimum(y, n)]
        lowest = differ & (~differ + np.uint64(1))
        same = np.where(differ == 0, 8, np.bitwise_count(lowest - np.uint64(1)) // 8).astype(np.int64)
        length[going] += same
        going = going[(same == 8) & (np.maximum(x, y) + 8 < n)]
    return np.minimum(length, n - np.maximum(a, b))


class RunLengthIndex:
    """Burrows-Wheeler transform of some texts, as runs, with a suffix sampled at both ends of each run."""

    def __init__(self, texts: Sequence[bytes]):
        ends = (bytes(0xF8 | i >> 3 * d & 7 for d in range(_END_DIGITS)) for i in range(len(texts)))
        self.text = np.frombuffer(b"".join(t + end for t, end in zip(texts, ends, strict=True)), np.uint8)
        order = suffix_order(self.text)
        # Nothing is before the first suffix, so it continues no match and ends any run.
        before = np.where(order == 0, np.uint8(0), self.text[order - 1] + np.int16(1))
        border = np.flatnonzero(before[1:] != before[:-1]) + 1
        self.letters, self.lengths = before[np.append(0, border)], np.diff(np.concatenate([[0], border, [len(order)]]))
        # Where a run ends, the suffixes on both sides are kept, with what they have in common.
        self.heads, self.tails = order[border], order[border - 1]
        self.shared = common_prefix(self.text, self.heads, self.tails)

    def matching_statistics(self) -> np.ndarray:
        """Length of the longest match of each suffix with another one.

        Inside a run, a suffix and its neighbour are preceded by the same letter, so their match only
        continues the one a position earlier. New matches begin at run ends; one pass over the text
        carries them on, a letter shorter at every step.
        """
        place = np.arange(len(self.text))
        ends = np.zeros(len(self.text), np.int64)
        np.maximum.at(ends, self.heads, self.shared + self.heads)
        np.maximum.at(ends, self.tails, self.shared + self.tails)
        return np.maximum(np.maximum.accumulate(ends) - place, 0)


def repeated_starts(texts: Sequence[bytes], length: int) -> list[np.ndarray]:
    """For each text, the starts of ``length``-byte strings that start elsewhere in these texts too."""
    long = RunLengthIndex(texts).matching_statistics() >= length
    at = np.cumsum([0] + [len(t) + _END_DIGITS for t in texts])
    return [np.flatnonzero(long[a:a + max(len(t) - length + 1, 0)]) for a, t in zip(at, texts, strict=False)]


def _spans(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Maximal runs of bytes covered by strings with these sorted starts."""
    if not len(starts):
        return []
    border = np.flatnonzero(np.diff(starts) > length) + 1
    return list(zip(starts[np.append(0, border)].tolist(),
                    (starts[np.append(border - 1, len(starts) - 1)] + length).tolist(), strict=True))


def _anchored(texts: DataFrame, length: int) -> DataFrame:
    """All contexts of all texts (key, text); a task leaves out texts that it has just had."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        had: set[int] = set()
        for batch in batches:
            columns: list[list[np.ndarray]] = []
            for key, value in zip(batch["key"].to_pylist(), batch["text"].cast(pa.binary()), strict=True):
                if key in had:
                    continue
                had = had if len(had) < 500_000 else set()
                had.add(key)
                text = value.as_py()
                anchor, first, count, again = contexts(text, length)
                view = memoryview(text)
                content = np.fromiter((xxhash.xxh3_64_intdigest(view[a:a + n + length - 1])
                                       for a, n in zip(first.tolist(), count.tolist(), strict=True)), np.uint64, len(first))
                columns.append([anchor.view(np.int64), content.view(np.int64), np.full(len(first), key), first, count, again])
            if columns:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*columns, strict=True)],
                                                 ["anchor", "content", "key", "first", "n", "again"])

    return texts.select("key", "text").mapInArrow(
        cut, "anchor long, content long, key long, first long, n long, again boolean")


def _compared(pieces: DataFrame, length: int) -> DataFrame:
    """Spans (key, start, end) of strings that repeat among the contexts of an anchor.

    ``pieces`` has anchor, key, first, n, single and text. Only spans of ``single`` contexts are returned.
    """
    size = F.sum(F.col("n") + length).over(Window.partitionBy("anchor"))
    blocks = F.ceil(size / _BLOCK_BYTES).cast("int")
    rows = (pieces.withColumn("blocks", blocks)
            .withColumn("block", F.pmod(F.xxhash64("key", "first"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("b1", F.least("block", "other")).withColumn("b2", F.greatest("block", "other"))
            .select("anchor", "b1", "b2", "key", "first", "single", "text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def search(held: list[tuple]) -> pa.RecordBatch:
            found = repeated_starts([row[-1] for row in held], length)
            spans = [(key, first + a, first + b) for (key, first, single, _), starts in zip(held, found, strict=True)
                     if single for a, b in _spans(starts, length)]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in (zip(*spans, strict=True) if spans else ([], [], []))],
                ["key", "start", "end"])

        held, size, group = [], 0, None
        for batch in batches:
            for *now, key, first, single, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                # Rows come sorted; whole groups are indexed together until there is enough text. Groups of one
                # anchor hold the same contexts, which would match their own copies, so these stay apart.
                if now != group and (size > _INDEXED_BYTES or group and now[0] == group[0]):
                    yield search(held)
                    held, size = [], 0
                group = now
                held.append((key, first, single, text))
                size += len(text)
        if held:
            yield search(held)

    group = ["anchor", "b1", "b2"]
    return rows.repartition(*group).sortWithinPartitions(*group).mapInArrow(compare, "key long, start long, end long")


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """Spans of repeated strings of each distinct text: key and spans, an array of (start, end) in bytes.

    ``texts`` has key (equal for equal texts) and text, one row for each document. Spans may overlap.
    """
    ship_package(texts.sparkSession)
    texts = texts.where(F.octet_length("text") >= length)
    found = cut_lineage(_anchored(texts, length))
    copies = texts.groupBy("key").agg(F.count("*").alias("n"), F.first(F.octet_length("text")).alias("end")).where("n > 1")
    groups = found.groupBy("anchor", "content").agg(
        F.count("*").alias("times"), F.max("again").alias("again"), F.min(F.struct("key", "first", "n")).alias("one"))
    groups = cut_lineage(groups)
    # Contexts that occur twice as a whole repeat from end to end.
    whole = (found.join(groups.where("times > 1").select("anchor", "content"), ["anchor", "content"])
             .select("key", F.col("first").alias("start"), (F.col("first") + F.col("n") + length - 1).alias("end")))
    # The others can repeat in part where an anchor has several contexts, or one that holds it twice.
    shared = cut_lineage(groups.groupBy("anchor").agg(F.count("*").alias("contexts"), F.max("again").alias("twice"))
                         .where("contexts > 1 or twice").select("anchor"))
    wanted = (groups.join(shared, "anchor")
              .select("one.key", F.struct("anchor", "one.first", "one.n", (F.col("times") == 1).alias("single")).alias("c"))
              .groupBy("key").agg(F.collect_list("c").alias("cuts")))
    content = F.col("text").cast("binary")
    pieces = (texts.join(cut_lineage(wanted), "key").dropDuplicates(["key"])
              .select("key", content.alias("bytes"), F.explode("cuts").alias("c"))
              .select("key", "c.*", F.substring("bytes", F.col("c.first").cast("int") + 1,
                                                (F.col("c.n") + length - 1).cast("int")).alias("text")))
    spans = (_compared(pieces, length).unionByName(whole)
             .unionByName(copies.select("key", F.lit(0).cast("long").alias("start"), F.col("end").cast("long"))))
    return spans.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte that is covered by a ``length``-byte string which also starts anywhere else.

    ``docs`` has a column text; all other columns stay. Strings are judged on the input, so all copies
    of a passage go; they never cross documents. Adds ``kept`` (the remaining bytes), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (maximal removed runs), and replaces columns of these names. Null texts
    are empty. Repeated rows are copies of each other.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(text.alias("text"), F.xxhash64(text).alias("key"))
    with scratch_tables(docs.sparkSession) as keep:
        spans = keep(repeated_spans(keyed, length)).withColumnsRenamed({"key": "removed key", "spans": "removed spans"})

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for one, found in zip(texts, spans, strict=True):
            data = one.encode("utf-8")
            kept, at, runs = [], 0, 0
            for start, end in sorted((s["start"], s["end"]) for s in (found if found is not None else ())):
                if start > at or not runs:
                    kept.append(data[at:start])
                    runs += 1
                at = max(at, end)
            kept.append(data[at:])
            rest = b"".join(kept)
            rows.append((rest, len(data), len(data) - len(rest), runs))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    return (docs.join(spans, F.xxhash64(text) == F.col("removed key"), "left")
            .withColumn("removed cut", cut(text, "removed spans"))
            .withColumns({c: F.col(f"`removed cut`.{c}") for c in ("kept", "n_bytes", "n_removed", "n_spans")})
            .drop("removed key", "removed spans", "removed cut"))
