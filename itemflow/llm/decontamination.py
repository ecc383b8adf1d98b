"""Benchmark decontamination: find benchmark items in documents, also with small changes.

A passage within an edit budget of an item shares a minimum number of character q-grams with it (the
q-gram lemma), and their positions differ by nearly the same offset. Shared q-grams are therefore
counted per band of offsets; bands overlap, so no alignment falls between two. Where a band has enough
of them, a banded alignment decides.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow.session import cut_lineage, ship_package

#: Bytes of a q-gram; eight fit one machine word.
_Q = 8
#: Edits allowed for each ten bytes of an item.
_EDITS_IN_TEN = 1
#: Items shorter than this, in bytes, are found only unchanged and between spaces.
SHORT_ITEM_BYTES = 40
#: Benchmark text that tasks hold at a time; larger benchmarks are searched for in several passes.
_BLOCK_BYTES = 2 ** 23
_FILTER_BITS = 20
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class Leak(NamedTuple):
    """A benchmark item found in a text, with the edits between item and passage."""

    item_id: int
    edits: int


def normalize(text: str | None) -> bytes:
    """Lower-case text with single spaces, as UTF-8."""
    return " ".join((text or "").lower().split()).encode("utf-8", "replace")


def _grams(text: bytes) -> np.ndarray:
    """The q-gram at every position, as numbers."""
    return np.ndarray((max(len(text) - _Q + 1, 0),), "<u8", text, strides=(1,)) if len(text) >= _Q else np.empty(0, "<u8")


def passage_edits(item: bytes, region: bytes, budget: int) -> int | None:
    """Fewest edits between an item and any passage of a region; None if over the budget."""
    if item in region:
        return 0
    letters, steps = np.frombuffer(region, np.uint8), np.arange(len(region) + 1, dtype=np.int32)
    differs = {letter: letters != letter for letter in set(item)}
    row, below = np.zeros(len(steps), np.int32), np.empty(len(steps), np.int32)
    for n, letter in enumerate(item, 1):
        below[0] = n
        np.add(row[:-1], differs[letter], out=below[1:])
        row += 1
        np.minimum(below[1:], row[1:], out=below[1:])
        # Letters left out of the passage cost one step each, so the least cost so far carries over.
        below -= steps
        np.minimum.accumulate(below, out=below)
        below += steps
        row, below = below, row
        if n % 8 == 0 and row.min() > budget:
            return None
    edits = int(row.min())
    return edits if edits <= budget else None


class LeakFinder:
    """Searches texts for items (item_id, normalized text)."""

    def __init__(self, items: Sequence[tuple[int, bytes]]):
        self.items = [(i, text) for i, text in items if len(text) >= _Q]
        # Items without a q-gram would be found in most texts; they count where they are the whole text.
        self.tiny = [(i, text) for i, text in items if 0 < len(text) < _Q]
        lengths = np.array([len(text) for _, text in self.items], np.int64)
        self.budget = np.where(lengths < SHORT_ITEM_BYTES, 0, lengths * _EDITS_IN_TEN // 10)
        # Each edit destroys at most q of the q-grams.
        self.needed = np.maximum(lengths - _Q + 1 - _Q * self.budget, 1)
        grams = [_grams(text) for _, text in self.items]
        sizes = [len(g) for g in grams]
        codes = np.concatenate(grams) if grams else np.empty(0, np.uint64)
        order = np.argsort(codes, kind="stable")
        self.owner = np.repeat(np.arange(len(grams)), sizes)[order]
        self.offset = np.concatenate([np.arange(n) for n in sizes])[order] if sizes else np.empty(0, np.int64)
        self.codes, self.first = np.unique(codes[order], return_index=True)
        self.last = np.append(self.first[1:], len(codes))
        self.maybe = np.zeros(2 ** _FILTER_BITS, bool)
        self.maybe[self.codes * _SPREAD >> np.uint64(64 - _FILTER_BITS)] = True

    def _regions(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Items and bands of offsets that share enough q-grams with the text."""
        grams = _grams(text)
        at = np.flatnonzero(self.maybe[(grams * _SPREAD >> np.uint64(64 - _FILTER_BITS)).view(np.int64)])
        if len(at) < self.needed.min(initial=1):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        found = np.minimum(np.searchsorted(self.codes, grams[at]), len(self.codes) - 1)
        real = self.codes[found] == grams[at]
        at, found = at[real], found[real]
        uses = self.last[found] - self.first[found]
        posting = np.repeat(self.first[found] - np.cumsum(uses) + uses, uses) + np.arange(uses.sum())
        item = self.owner[posting]
        # Most items share too few q-grams with the whole text, whatever the band.
        enough = (np.bincount(item, minlength=len(self.needed)) >= self.needed)[item]
        item, posting, at = item[enough], posting[enough], np.repeat(at, uses)[enough]
        # Offsets of an alignment lie within budget + 1 of each other, so one of two overlapping bands has all.
        band = (at - self.offset[posting]) // (self.budget[item] + 1)
        code = np.concatenate([item << 40 | band + 2 ** 32, item << 40 | band - 1 + 2 ** 32])
        code, count = np.unique(code, return_counts=True)
        code = code[count >= self.needed[code >> 40]]
        return code >> 40, (code & (2 ** 40 - 1)) - 2 ** 32

    def find(self, text: bytes) -> list[Leak]:
        """Every item in the text, once, with the fewest edits."""
        best = {item_id: 0 for item_id, wanted in self.tiny if wanted == text}
        if self.items:
            for item, band in zip(*(x.tolist() for x in self._regions(text)), strict=True):
                item_id, wanted = self.items[item]
                if len(wanted) < SHORT_ITEM_BYTES:
                    if b" %b " % wanted in b" %b " % text:
                        best[item_id] = 0
                    continue
                width = int(self.budget[item]) + 1
                start, end = band * width - width, (band + 2) * width + len(wanted) + width
                edits = passage_edits(wanted, text[max(start, 0):end], width - 1)
                if edits is not None and edits < best.get(item_id, width):
                    best[item_id] = edits
        return [Leak(*found) for found in sorted(best.items())]


def add_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", output: str = "leaks") -> DataFrame:
    """Add the benchmark items (item_id, text) that each whole text contains, as (item_id, edits) structs.

    Up to a tenth of an item's bytes may differ; case and the amount of white space don't count. Null
    and empty texts contain nothing. Items shorter than ``SHORT_ITEM_BYTES`` have to occur unchanged between
    spaces, and those under eight bytes have to be the whole text. Null and blank items are in no text. A column
    already named ``output`` is replaced.
    """
    ship_package(docs.sparkSession)
    benchmark = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // _BLOCK_BYTES + 1
    found = f"{output} so far"
    docs = docs.withColumn(found, F.array().cast("array<struct<item_id:long,edits:int>>"))
    for block in range(blocks):
        if block:
            docs = cut_lineage(docs)  # The driver holds one block of the benchmark at a time.
        mine = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        items = [(r["item_id"], normalize(r["text"])) for r in mine]
        docs = docs.withColumn(found, F.concat(found, _search(items)(F.col(text))))
    return docs.withColumn(output, F.col(found)).drop(found)


def _search(items: list[tuple[int, bytes]]):
    @F.pandas_udf("array<struct<item_id:long,edits:int>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = LeakFinder(items)
        for texts in batches:
            yield pd.Series([[leak._asdict() for leak in finder.find(normalize(t))] for t in texts], dtype=object)

    return search
