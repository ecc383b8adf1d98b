"""Similarity join of documents on the Jaccard similarity of their word shingles.

Two sets can only be similar if few shingles are in one of them alone. Parity sketches test that without
the sets: every shingle flips one bit, so shared shingles flip the same bits in both sketches, and a
shingle of one set alone changes one bit at most. The Hamming distance of two sketches is therefore never larger than
the symmetric difference. Cut into more parts than the difference can touch, the sketches of two similar
sets agree in a part; documents meet in a join on such parts, per band of set sizes. The distance of a
second sketch drops most chance meetings, and the rest is verified on the shingles themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itemflow.llm.words import mix, shingle_hashes
from itemflow.operators.graph import connected_components
from itemflow.session import cut_lineage, scratch_tables, ship_package

#: Documents of one meeting point that are compared at a time; larger ones are split into block pairs.
_BLOCK = 4096
_ONE = np.uint64(1)


def _signed(value: int) -> int:
    return value - 2 ** 64 if value >= 2 ** 63 else value


@lru_cache(maxsize=64)
def size_bands(percent: int, largest: int = 2 ** 40) -> np.ndarray:
    """First set size of each band. A set finds its partners in its own band and the next ones."""
    firsts = [1]
    while firsts[-1] < largest:
        firsts.append(firsts[-1] * 100 // percent + 1)
    return np.array(firsts)


def largest_difference(size: int, percent: int) -> int:
    """Most shingles that can be in one of two similar sets alone, the smaller having ``size``."""
    return size * (100 - percent) // percent


def part_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Meeting points of a set: its sketch parts in its own size band and the one below.

    There are some parts more than the difference can touch, so similar sets agree in more than one.
    That many parts with the fewest bits set, which would agree by chance, can be left out. Parts with
    equally many bits go together, so what one of two sets leaves out of their common parts is a subset
    of what the other one does, or the reverse, and at least one common part is kept by both.
    """
    firsts = size_bands(percent)
    band = int(np.searchsorted(firsts, len(hashes), "right")) - 1
    keys = []
    for b in range(max(band - 1, 0), band + 1):
        parts = largest_difference(int(firsts[b + 1]) - 1, percent) + 1
        spare = parts // 16
        parts += spare
        part = ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        words = np.zeros(parts, np.uint64)
        filled, starts = np.unique(part, return_index=True)
        words[filled.astype(np.int64)] = np.bitwise_xor.reduceat(_ONE << (hashes & np.uint64(63)), starts)
        bits = np.bitwise_count(words)
        keep = bits >= np.searchsorted(np.cumsum(np.bincount(bits)), spare, "right")
        number = np.arange(parts, dtype=np.uint64) + np.uint64(b << 40)
        keys.append(mix(words ^ mix(number + _ONE))[keep])
    return np.concatenate(keys)


def sketch(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Parity sketch as 64-bit words; its length is a power of two that grows with the set.

    Half of all bits differ between unrelated sets, some four times what similar ones may differ in.
    """
    bits = max(64, 1 << (4 * largest_difference(len(hashes), percent)).bit_length())
    at = hashes >> np.uint64(6) & np.uint64(bits - 1)
    odd = np.bincount(at.astype(np.int64), minlength=bits).astype(np.uint8) & 1
    return np.packbits(odd, bitorder="little").view(np.uint64)


def fold(words: np.ndarray, length: int) -> np.ndarray:
    """The sketch that the same set has at a shorter length."""
    while len(words) > length:
        words = words[:len(words) // 2] ^ words[len(words) // 2:]
    return words


def near_pairs(left: np.ndarray, right: np.ndarray, sizes: tuple[np.ndarray, np.ndarray],
               labels: tuple[np.ndarray, np.ndarray], percent: int, spanning: bool) -> list[tuple[int, int]]:
    """Pairs of rows of two sketch matrices that may be similar and have different labels.

    With ``spanning``, only as many of them as connect the same rows, the closest first.
    """
    found, (ours, theirs) = [], labels
    step = max(1, 2 ** 20 // max(right.size, 1))
    while True:
        new: list[tuple[int, int]] = []
        for start in range(0, len(left), step):
            part = slice(start, start + step)
            distance = np.bitwise_count(left[part, None] ^ right).sum(axis=2, dtype=np.int64)
            near = distance * (100 + percent) <= (sizes[0][part, None] + sizes[1]) * (100 - percent)
            near &= ours[part, None] != theirs
            if not near.any():
                continue
            if spanning:
                rows = np.flatnonzero(near.any(axis=1))
                others = np.where(near[rows], distance[rows], 2 ** 40).argmin(axis=1)
            else:
                rows, others = np.nonzero(near)
            new += zip((rows + start).tolist(), others.tolist(), strict=True)
        if not spanning:
            return new
        if not new:
            return found
        parent: dict[int, int] = {}

        def root(label: int) -> int:
            while parent.get(label, label) != label:
                label = parent[label]
            return label

        for i, j in new:
            a, b = root(int(ours[i])), root(int(theirs[j]))
            if a != b:
                parent[max(a, b)] = min(a, b)
                found.append((i, j))
        ours = np.array([root(x) for x in ours.tolist()])
        theirs = np.array([root(x) for x in theirs.tolist()])


def _shingle_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """doc_id, text_id if there is one, set_id (equal for equal sets, null for empty ones), n_shingles and sketch."""
    names = [c for c in ("doc_id", "text_id") if c in docs.columns]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, sketches = [], [], []
            for text in batch["text"].cast(pa.binary()):
                hashes = shingle_hashes(text.as_py(), width)
                ids.append(_signed(xxhash.xxh3_64_intdigest(hashes.tobytes())) if len(hashes) else None)
                sizes.append(len(hashes))
                sketches.append(sketch(hashes, percent).tobytes() if len(hashes) else None)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in names), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(sketches, pa.binary())], [*names, "set_id", "n_shingles", "sketch"])

    return docs.mapInArrow(describe, ", ".join(f"{c} long" for c in [*names, "set_id", "n_shingles"]) + ", sketch binary")


def _meeting_points(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Rows (key, set_id) for all sketch parts; a task leaves out sets that it has just had."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        had: set[int] = set()
        for batch in batches:
            found, owners, rows = [], [], 0
            for last, text in enumerate(batch["text"].cast(pa.binary()), 1 - batch.num_rows):
                hashes = shingle_hashes(text.as_py(), width)
                own = _signed(xxhash.xxh3_64_intdigest(hashes.tobytes()))
                if len(hashes) and own not in had:
                    had = had if len(had) < 500_000 else set()
                    had.add(own)
                    found.append(part_keys(hashes, percent).view(np.int64))
                    owners.append(np.full(len(found[-1]), own))
                    rows += len(found[-1])
                if found and (rows > 200_000 or not last):
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(np.concatenate(owners))],
                                                     ["key", "set_id"])
                    found, owners, rows = [], [], 0

    return docs.select("text").mapInArrow(keys, "key long, set_id long")


def _meetings(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Where different sets meet, each group of sets once: pairs (src, dst), and larger groups (key, set_id, members)."""
    same = Window.partitionBy("key")
    with scratch_tables(points.sparkSession) as keep:
        members = cut_lineage(
            points.withColumn("low", F.min("set_id").over(same)).withColumn("high", F.max("set_id").over(same))
            .where("low < high").select("key", "set_id").distinct())
        groups = members.groupBy("key").agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("set_id")).alias("all"),
                                            F.min("set_id").alias("src"), F.max("set_id").alias("dst"))
        pairs = keep(groups.where("members = 2").select("src", "dst").distinct())
        first = cut_lineage(groups.where("members > 2").groupBy("members", "all").agg(F.min("key").alias("key")))
        return pairs, keep(members.join(first.select("key", "members"), "key"))


def _near(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (src, dst) of sets that have different labels and may be similar, by their sketches."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ours, theirs = ([np.frombuffer(s, np.uint64) for s in batch[c].to_pylist()] for c in ("sketch", "sketch2"))
            lengths = np.fromiter((min(len(a), len(b)) for a, b in zip(ours, theirs, strict=True)), np.int64, len(ours))
            distance = np.zeros(len(ours), np.int64)
            for length in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == length)
                a, b = (np.stack([fold(words[i], length) for i in rows.tolist()]) for words in (ours, theirs))
                distance[rows] = np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64)
            near = distance * (100 + percent) <= batch["total"].to_numpy() * (100 - percent)
            yield batch.select(["src", "dst"]).filter(pa.array(near))

    ours = sets.select(F.col("set_id").alias("src"), "n_shingles", "label", "sketch")
    theirs = sets.select(F.col("set_id").alias("dst"), F.col("n_shingles").alias("n2"), F.col("label").alias("label2"),
                         F.col("sketch").alias("sketch2"))
    return (pairs.join(ours, "src").join(theirs, "dst").where("label != label2")
            .select("src", "dst", (F.col("n_shingles") + F.col("n2")).alias("total"), "sketch", "sketch2")
            .mapInArrow(compare, "src long, dst long"))


def _candidates(meetings: DataFrame, sets: DataFrame, percent: int, spanning: bool) -> DataFrame:
    """Rows (key, src, dst): pairs of sets that meet under a key, have different labels and may be similar."""
    blocks = F.ceil(F.col("members") / _BLOCK).cast("int")
    rows = (meetings.join(sets, "set_id").withColumn("block", F.pmod(F.xxhash64("set_id"), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .select("key", F.least("block", "other").alias("b1"), F.greatest("block", "other").alias("b2"),
                    "block", "set_id", "n_shingles", "label", "sketch"))

    def pairs(group: list[tuple]) -> np.ndarray:
        """Pairs of one group, whose rows may have come in several batches."""
        marks, block, ids, sizes, labels = (np.concatenate(c, axis=-1) for c in list(zip(*group, strict=True))[:5])
        if labels.min() == labels.max():
            return np.empty((3, 0), np.int64)
        words = [np.frombuffer(s, np.uint64) for *_, sketches in group for s in sketches]
        length = min(map(len, words))
        matrix = np.stack([fold(w, length) for w in words])
        one = block == block.min()
        a, b = np.flatnonzero(one), np.flatnonzero(one if marks[1, 0] == marks[2, 0] else ~one)
        found = near_pairs(matrix[a], matrix[b], (sizes[a], sizes[b]), (labels[a], labels[b]), percent, spanning)
        i, j = np.array(found, np.int64).reshape(-1, 2).T
        return np.vstack([np.full(len(i), marks[0, 0]), np.sort([ids[a[i]], ids[b[j]]], axis=0)])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted, so a group ends where its key changes.
        held: list[tuple] = []
        for batch in batches:
            key, b1, b2, block, ids, sizes, labels = (batch[i].to_numpy() for i in range(7))
            marks, sketches, found = np.stack([key, b1, b2]), batch["sketch"].to_pylist(), []
            borders = np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(axis=0)) + 1
            for start, end in zip([0, *borders.tolist()], [*borders.tolist(), len(key)], strict=True):
                if start == end:
                    continue
                if held and (held[0][0][:, 0] != marks[:, start]).any():
                    found.append(pairs(held))
                    held = []
                part = slice(start, end)
                held.append((marks[:, part], block[part], ids[part], sizes[part], labels[part], sketches[part]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found, axis=1)], names)
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in pairs(held)], names)

    group, names = ["key", "b1", "b2"], ["key", "src", "dst"]
    return (rows.repartition(*group).sortWithinPartitions(*group)
            .mapInArrow(compare, ", ".join(f"{c} long" for c in names)))


def _verified(pairs: DataFrame, docs: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs that are similar, by their shingles."""
    wanted = pairs.select(F.explode(F.array("src", "dst")).alias("set_id")).distinct()

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The sets, without those that belong to another text of the same id."""
        for batch in batches:
            for text, set_id in zip(batch["text"].cast(pa.binary()), batch["set_id"], strict=True):
                found = shingle_hashes(text.as_py(), width).tobytes()
                if _signed(xxhash.xxh3_64_intdigest(found)) == set_id.as_py():
                    yield pa.RecordBatch.from_arrays([pa.array([set_id.as_py()]), pa.array([found])], ["set_id", "shingles"])

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        def test(x: bytes, y: bytes) -> bool:
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            shared = len(np.intersect1d(x, y, assume_unique=True))
            return 100 * shared >= percent * (len(x) + len(y) - shared)

        return a.combine(b, test).astype(bool)

    with scratch_tables(docs.sparkSession) as keep:
        owners = cut_lineage(sets.join(wanted, "set_id").select("set_id", F.col("first").alias("doc_id")))
        known = cut_lineage(docs.join(owners, "doc_id").select("set_id", "text")
                            .mapInArrow(shingles, "set_id long, shingles binary").dropDuplicates(["set_id"]))
        return keep(pairs.join(known.withColumnsRenamed({"set_id": "src", "shingles": "a"}), "src")
                    .join(known.withColumnsRenamed({"set_id": "dst", "shingles": "b"}), "dst")
                    .where(similar("a", "b")).select("src", "dst"))


def link_documents(docs: DataFrame, width: int = 5, percent: int = 80, text_ids: bool = False) -> DataFrame:
    """Group documents (doc_id, text) whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns doc_id, n_shingles (size of the set) and component_id, the smallest doc_id reachable by
    links. Null texts and texts without words have an empty set and are linked with nothing. Repeated
    rows are documents of their own. A document without an id is grouped with equal sets only. With
    ``text_ids``, text_id (Spark's xxhash64 of the text) tells documents apart that share an id.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    with scratch_tables(docs.sparkSession) as keep:
        return keep(_linked(docs, width, percent, text_ids))


def _linked(docs: DataFrame, width: int, percent: int, text_ids: bool) -> DataFrame:
    named_texts = docs.withColumn("text_id", F.xxhash64("text")) if text_ids else docs
    described = cut_lineage(_shingle_sets(named_texts, width, percent))
    sets = cut_lineage(described.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")))
    pairs, groups = _meetings(_meeting_points(docs, width, percent))
    labelled, links = sets.withColumn("label", F.col("set_id")), None

    def link(candidates: DataFrame) -> None:
        """Verify candidates and label the sets by all links so far."""
        nonlocal labelled, links
        found = _verified(cut_lineage(candidates.select("src", "dst").distinct()), docs, sets, width, percent)
        links = found if links is None else links.unionByName(found)
        labels = cut_lineage(connected_components(sets.select(F.col("set_id").alias("id")), links))
        labelled = sets.join(labels.withColumnsRenamed({"id": "set_id", "component": "label"}), "set_id")

    # A few meeting points connect the copies of large groups, so that all others need not report them again.
    link(_candidates(groups.where("key % 16 = 0"), labelled, percent, spanning=True))
    # Then what connects the remaining candidates, closest pairs first.
    met = cut_lineage(_candidates(groups, labelled, percent, spanning=True))
    link(met.select("src", "dst").unionByName(_near(pairs, labelled, percent)))
    # Then every pair still apart. Where no pair came near, there is nothing left to find.
    link(_candidates(groups.join(met.select("key").distinct(), "key", "left_semi"), labelled, percent, spanning=False))
    names = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    named = cut_lineage(labelled.join(names, "label").select("set_id", "component_id"))
    return described.join(named, "set_id", "left").select(
        "doc_id", *(["text_id"] if text_ids else []), "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"))
