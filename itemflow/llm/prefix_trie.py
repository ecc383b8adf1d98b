"""Trie of the openings that conversations share.

A node stands for a distinct sequence of first turns, and its totals say what the openings below it
would save if they were stored or computed once. The trie is built by halving: sequences are cut at half
depth, the halves above the cuts form a trie and those below a forest, each a sequence whose root is named
after the cut it hangs from, and both are built alike. All pieces of one length are worked on at once, from
single turns upwards, so a conversation of any length takes a step for each doubling. Names are carried down
over the cuts first; then the totals of the lower pieces are grafted onto the upper ones in the same steps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itemflow.operators.numbering import consecutive_ids
from itemflow.session import cut_lineage, ship_package

#: Pieces of up to so many turns are put together within one task; longer ones by joins. A power of two.
_BLOCK = 1024
#: Conversation ids that are written into one piece of text before they are hashed.
_IDS = 1000


def _name(*parts: Column) -> Column:
    """16 bytes that stand for texts or names of fixed length."""
    return F.unhex(F.substring(F.sha2(F.concat(*parts), 256), 1, 32))


def _carry(rows: DataFrame, half: int, offset: int, value: Column) -> DataFrame:
    """Add ``carried``: the value at ``offset`` of the piece of two halves that each row belongs to."""
    place = F.col("depth") - 1
    piece, here = F.floor(place / (2 * half)), place % (2 * half) == offset
    if half < _BLOCK:
        whole = Window.partitionBy("conv_id", "block", piece)
        return rows.withColumn("carried", F.max(F.when(here, value)).over(whole))
    rows = cut_lineage(rows.withColumn("piece", piece))
    cuts = rows.where(here).select("conv_id", "piece", value.alias("carried"))
    return rows.join(cuts, ["conv_id", "piece"], "left").drop("piece")


def _halves(longest: int) -> list[int]:
    return [2 ** i for i in range((longest - 1).bit_length())] if longest else []


def _lower(half: int) -> Column:
    """Whether a row lies below the cut of its piece."""
    return (F.col("depth") - 1) % (2 * half) >= half


def _name_openings(rows: DataFrame, longest: int) -> DataFrame:
    """Turn the name of each row's turn into the name of all turns up to it."""
    for half in _halves(longest):
        rows = _carry(rows, half, half - 1, F.col("name"))
        rows = rows.withColumn("name", F.when(_lower(half), _name(F.col("carried"), F.col("name")))
                               .otherwise(F.col("name"))).drop("carried")
    return rows


def _graft_totals(rows: DataFrame, longest: int) -> DataFrame:
    """Turn the totals of each row into those of all rows from it to the end of its conversation."""
    for half in _halves(longest):
        rows = _carry(rows, half, half, F.struct("saved_tokens", "n_leaves"))
        for total in ("saved_tokens", "n_leaves"):
            below = F.when(_lower(half), 0).otherwise(F.coalesce(F.col("carried")[total], F.lit(0)))
            rows = rows.withColumn(total, F.col(total) + below)
        rows = rows.drop("carried")
    return rows


def _end_digests(ends: DataFrame) -> DataFrame:
    """Rows (name, ends_sha256) from rows (name, conv_id): the ids in rising order, joined by commas.

    A digest has to be taken in order. So that one task can do it for any number of ids, tasks that each
    have a range of ids write them out first.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[bytes, int, list[str]]] = []
            for name, conv_id in zip(batch["name"].to_pylist(), batch["conv_id"].to_pylist(), strict=True):
                if not rows or rows[-1][0] != name or len(rows[-1][2]) == _IDS:
                    rows.append((name, conv_id, []))
                rows[-1][2].append(str(conv_id))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.int64()),
                 pa.array([",".join(r[2]) for r in rows], pa.string())], ["name", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, digest = None, None
        for batch in batches:
            found = []
            for own, ids in zip(batch["name"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if own == name:
                    digest.update(f",{ids}".encode())
                    continue
                if digest:
                    found.append((name, digest.hexdigest()))
                name, digest = own, hashlib.sha256(ids.encode())
            yield _digests(found)
        if digest:
            yield _digests([(name, digest.hexdigest())])

    def _digests(found: list[tuple[bytes, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([n for n, _ in found], pa.binary()),
                                           pa.array([d for _, d in found], pa.string())], ["name", "ends_sha256"])

    written = (ends.repartitionByRange("name", "conv_id").sortWithinPartitions("name", "conv_id")
               .mapInArrow(write, "name binary, first long, ids string"))
    return (written.repartition("name").sortWithinPartitions("name", "first")
            .mapInArrow(digest, "name binary, ends_sha256 string"))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Trie of the openings of conversations, from their turns (conv_id, turn, role, text).

    ``conversations`` (conv_id) names those without turns; others are known by their turns. Turns are taken in
    the order of ``turn``, null first, then of role and text. A null role or text is the same as an empty one.
    Turns without a conv_id are left out; other columns are ignored.

    Returns one row per node: conv_id (smallest id of its members, the conversations that start with it),
    depth (turns; 0 for the root, of which all are members), parent_conv_id (conv_id of the node above, null for
    the root), n_convs (members), n_children, n_leaves (nodes without children at or below it), saved_tokens (sum
    over the nodes at or below it: characters of the last text times members but one) and ends_sha256 (digest of
    the rising, comma-joined ids of members with no further turn). No conversations, no nodes.
    """
    ship_package(turns.sparkSession)
    empty = F.lit("")
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    rows = consecutive_ids(rows, [F.asc_nulls_first("conv_id"), F.asc_nulls_first("turn"), "role", "text"], 0, "number")
    rows = cut_lineage(rows.select("conv_id", "number", _name(F.md5("role"), F.md5("text")).alias("name"),
                                   F.length("text").cast("long").alias("chars")))
    spans = cut_lineage(rows.groupBy("conv_id").agg(F.min("number").alias("start"), F.count("*").alias("turns")))
    longest = spans.agg(F.max("turns")).first()[0] or 0
    known = spans.select("conv_id")
    if conversations is not None:
        known = known.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"))).distinct()
    known = cut_lineage(known)

    depth = F.col("number") - F.col("start") + 1
    rows = rows.join(spans, "conv_id").select(
        "conv_id", depth.alias("depth"), F.floor((depth - 1) / _BLOCK).alias("block"), "name", "chars",
        (depth == F.col("turns")).alias("ends"))
    rows = cut_lineage(_name_openings(rows.repartition("conv_id", "block"), longest))

    nodes = cut_lineage(rows.groupBy("name").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.count("*").alias("n_convs"),
        F.count_if("ends").alias("n_ends"), F.first("chars").alias("chars")))
    # Every node belongs to its smallest member, which has it once; so sums over rows count each node once.
    own = nodes.select("conv_id", "depth", (F.col("chars") * (F.col("n_convs") - 1)).alias("saved_tokens"),
                       (F.col("n_ends") == F.col("n_convs")).cast("long").alias("n_leaves"))
    following = nodes.select("conv_id", (F.col("depth") - 1).alias("depth"), F.lit(1).alias("child"))
    weighted = cut_lineage(rows.select("conv_id", "depth", "block", "name").join(own, ["conv_id", "depth"], "left")
                           .join(following, ["conv_id", "depth"], "left").withColumn("own", F.col("n_leaves").isNotNull())
                           .fillna(0, ["saved_tokens", "n_leaves", "child"]))
    totals = _graft_totals(weighted.repartition("conv_id", "block"), longest).groupBy("name").agg(
        *(F.sum(c).cast("long").alias(n) for c, n in (("saved_tokens", "saved_tokens"), ("n_leaves", "n_leaves"),
                                                      ("child", "n_children"))))
    # A node has the same smallest member as the one above it, unless it branches off there.
    branches = weighted.where("child = 1 and not own").select("name", "conv_id", (F.col("depth") + 1).alias("depth"))
    parents = branches.join(nodes.select("name", F.col("conv_id").alias("parent")), "name").drop("name")

    root = cut_lineage(known.agg(F.min("conv_id").alias("root"), F.count("*").alias("n")))
    below = (nodes.join(totals, "name").join(_end_digests(rows.where("ends").select("name", "conv_id")), "name", "left")
             .join(parents, ["conv_id", "depth"], "left").crossJoin(F.broadcast(root)))
    no_ends = F.lit(hashlib.sha256(b"").hexdigest())
    below = cut_lineage(below.select(
        "conv_id", "depth", F.when(F.col("depth") == 1, F.col("root")).otherwise(F.coalesce("parent", "conv_id"))
        .alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", no_ends).alias("ends_sha256")))
    silent = _end_digests(known.join(spans, "conv_id", "left_anti").select(F.lit(b"").alias("name"), "conv_id"))
    first = below.where("depth = 1").agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
                                         F.sum("saved_tokens").alias("saved_tokens"))
    top = root.where("n > 0").crossJoin(first).join(silent, F.lit(True), "left").select(
        F.col("root").alias("conv_id"), F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
        F.col("n").alias("n_convs"), "n_children", F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
        F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"), F.coalesce("ends_sha256", no_ends).alias("ends_sha256"))
    return top.unionByName(below)
