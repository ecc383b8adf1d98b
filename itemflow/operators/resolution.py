"""The learning cache: resolve item occurrences in file order without looping over files.

Serial rule: files are taken in order; each item is matched against the stored catalog plus every
miss of strictly earlier files; a miss is named by the model and joins the catalog after its file.

Whether an item is a miss depends only on vectors and file order, never on the names the model
returns. A string can be a miss only in the first file that holds it, and then every occurrence in
that file is a miss (a file never sees its own additions). So a string that the stored catalog does
not know is *admitted* (missed, named, stored) exactly when no admitted string within the threshold
first appears in a strictly earlier file. This is solved with a threshold self-join of the unknown
strings and rounds of anti/semi joins: admit strings without undecided predecessors, reject strings
with an admitted predecessor, until none is left. Each round cuts lineage in the checkpoint folder.

Every other occurrence is a hit on the nearest of the stored entries and of the admitted entries of
strictly earlier files: an as-of choice made per occurrence from the string's (small) list of
admitted neighbours, so one string may change name over time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow import config
from itemflow.functions import vectors
from itemflow.operators.matching import score_matches
from itemflow.operators.naming import name_misses
from itemflow.operators.neighbours import nearest_entry, pairs_within
from itemflow.operators.numbering import consecutive_ids
from itemflow.session import cut_lineage


#: Strings decided together at first; every later chunk is as large as all before it.
FIRST_CHUNK = 4096


def admitted_strings(undecided: DataFrame, threshold: float, first_chunk: int = FIRST_CHUNK) -> DataFrame:
    """Strings (``raw_item``, ``first_seq``, ``embedding``) that are misses in their first file.

    Strings are decided in order of their first file, in chunks that end where a file ends. What lies
    near a string admitted by an earlier chunk is a hit and drops out at once, so the many spellings
    of one item don't meet each other in pairs.
    """
    undecided = cut_lineage(undecided.select("raw_item", "first_seq", "embedding"))
    total, shares = undecided.count(), []
    while first_chunk < total:
        shares.append(first_chunk / total)
        first_chunk *= 2
    ends = undecided.agg(F.percentile_approx("first_seq", shares, 100_000)).first()[0] if shares else []
    ends = sorted(set(ends))
    admitted = None
    for after, end in zip([None, *ends], [*ends, None], strict=True):
        chunk = undecided
        if after is not None:
            chunk = chunk.where(F.col("first_seq") > after)
        if end is not None:
            chunk = chunk.where(F.col("first_seq") <= end)
        if admitted is not None:
            near = pairs_within(chunk, admitted, "raw_item", vectors.max_distance(threshold))
            near = near.where(vectors.is_known(F.col("distance"), threshold)).select(F.col("key_a").alias("raw_item"))
            chunk = cut_lineage(chunk.join(near.distinct(), "raw_item", "left_anti"))
        fresh = _admitted_together(chunk, threshold)
        admitted = cut_lineage(fresh if admitted is None else admitted.unionByName(fresh))
    return admitted


def _admitted_together(undecided: DataFrame, threshold: float) -> DataFrame:
    """The admitted strings of one chunk, by rounds over its near pairs.

    Every round decides something, as the earliest undecided string has no undecided predecessor.
    """
    pairs = pairs_within(undecided, None, "raw_item", vectors.max_distance(threshold))
    pairs = pairs.where(vectors.is_known(F.col("distance"), threshold))
    seq = undecided.select("raw_item", "first_seq")
    a = seq.select(F.col("raw_item").alias("key_a"), F.col("first_seq").alias("seq_a"))
    b = seq.select(F.col("raw_item").alias("key_b"), F.col("first_seq").alias("seq_b"))
    linked = pairs.join(a, "key_a").join(b, "key_b").where(F.col("seq_a") != F.col("seq_b"))
    edges = cut_lineage(linked.select(
        F.when(F.col("seq_a") < F.col("seq_b"), F.col("key_a")).otherwise(F.col("key_b")).alias("src"),
        F.when(F.col("seq_a") < F.col("seq_b"), F.col("key_b")).otherwise(F.col("key_a")).alias("dst")))
    pending = cut_lineage(seq)
    admitted_rounds = []
    while not pending.isEmpty():
        blocked = edges.join(pending.select(F.col("raw_item").alias("src")), "src", "left_semi").select(
            F.col("dst").alias("raw_item"))
        fresh = pending.join(blocked, "raw_item", "left_anti")
        rejected = edges.join(fresh.select(F.col("raw_item").alias("src")), "src", "left_semi").select(
            F.col("dst").alias("raw_item"))
        # Each round reads only the previous round's materialized pending set, so lineage stays short.
        admitted_rounds.append(fresh)
        pending = cut_lineage(pending.join(fresh.select("raw_item"), "raw_item", "left_anti")
                              .join(rejected, "raw_item", "left_anti"))
    admitted = seq.limit(0)
    for fresh in admitted_rounds:
        admitted = admitted.unionByName(fresh)
    return admitted.join(undecided.select("raw_item", "embedding"), "raw_item")


def resolve_in_arrival_order(occurrences: DataFrame, cached: DataFrame, catalog: DataFrame,
                             namer: Callable[[DataFrame], DataFrame] | DataFrame,
                             threshold: float = config.DEFAULT_THRESHOLD,
                             next_entry_id: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Resolve every occurrence against the catalog plus all misses of strictly earlier files.

    ``occurrences``: path, file_seq, item_pos, raw_item (files that passed the gate).
    ``cached``: item_text, embedding; every occurrence's string needs a vector here (the gate drops
    files that lack one), and occurrences without one are left out. ``catalog``: entry_id, processed_item_name, embedding.
    ``namer``: either a name lookup (file_path, raw_item, processed_item) or a function that adds
    ``processed_item`` and ``is_fallback`` to a frame of misses (path, item_pos, raw_item, ...).
    ``next_entry_id``: first id for new entries (the catalog's largest id plus one by default).

    Returns (resolved rows, new catalog entries). Resolved rows: path, item_pos, file_seq,
    raw_item, method, entry_id (null for misses), processed_item. New entries: entry_id,
    raw_item_name, processed_item_name, embedding, path, item_pos, file_seq, is_fallback.
    """
    occ = occurrences.select("path", "file_seq", "item_pos", "raw_item")
    vec = cached.select(F.col("item_text").alias("raw_item"), "embedding")
    catalog = catalog.select("entry_id", "processed_item_name", "embedding")
    first = occ.groupBy("raw_item").agg(F.min(F.struct("file_seq", "item_pos")).alias("f"))
    strings = cut_lineage(first.select("raw_item", F.col("f.file_seq").alias("first_seq")).join(vec, "raw_item"))

    stored = cut_lineage(score_matches(nearest_entry(strings.select("raw_item", "embedding"), catalog, ["raw_item"]),
                                       threshold))
    undecided = strings.join(stored.where(~F.col("is_known")).select("raw_item"), "raw_item")
    admitted = admitted_strings(undecided, threshold)

    # Misses: occurrences of admitted strings in their first file, numbered as new entries.
    misses = occ.join(admitted.select("raw_item", F.col("first_seq").alias("file_seq")), ["raw_item", "file_seq"])
    start = next_entry_id
    if start is None:
        start = catalog.agg(F.coalesce(F.max("entry_id"), F.lit(0))).first()[0] + 1
    misses = consecutive_ids(misses, ["file_seq", "item_pos"], start, "entry_id")
    if isinstance(namer, DataFrame):
        named = name_misses(misses, namer)
    else:
        named = namer(misses)
    named = cut_lineage(named.join(vec, "raw_item"))

    # As-of candidates: admitted strings within the threshold, visible after their first file.
    first_entry = named.groupBy("raw_item").agg(F.min("entry_id").alias("eid"))
    adm = admitted.join(first_entry, "raw_item")
    near = pairs_within(strings.select("raw_item", "embedding"), adm.select("raw_item", "embedding"),
                        "raw_item", vectors.max_distance(threshold))
    near = near.where(vectors.is_known(F.col("distance"), threshold)).join(
        adm.select(F.col("raw_item").alias("key_b"), F.col("first_seq").alias("t"), "eid"), "key_b")
    cands = near.groupBy(F.col("key_a").alias("raw_item")).agg(
        F.collect_list(F.struct("t", "distance", "eid")).alias("cands"))

    info = (strings.select("raw_item", "first_seq")
            .join(stored.select("raw_item", F.when(F.col("is_known"), F.struct(
                F.col("distance"), F.col("entry_id").alias("eid"))).alias("stored_best")), "raw_item")
            .join(cands, "raw_item", "left")
            .join(admitted.select("raw_item", F.lit(True).alias("admitted")), "raw_item", "left"))
    # Joined as a stored table, so that Spark can split the occurrences of a frequent string.
    placed = occ.join(cut_lineage(info), "raw_item")
    is_miss = F.coalesce(F.col("admitted"), F.lit(False)) & (F.col("file_seq") == F.col("first_seq"))
    visible = F.filter(F.coalesce(F.col("cands"), F.array().cast("array<struct<t:long,distance:double,eid:long>>")),
                       lambda c: c["t"] < F.col("file_seq"))
    learned_best = F.array_min(F.transform(visible, lambda c: F.struct(c["distance"].alias("distance"),
                                                                       c["eid"].alias("eid"))))
    best = F.least(F.col("stored_best"), learned_best)
    hits = placed.where(~is_miss).select("path", "item_pos", "file_seq", "raw_item", best["eid"].alias("entry_id"))

    entry_names = catalog.select("entry_id", F.col("processed_item_name").alias("processed_item")).unionByName(
        named.select("entry_id", "processed_item"))
    hit_rows = hits.join(entry_names, "entry_id", "left").select(
        "path", "item_pos", "file_seq", "raw_item", F.lit(config.METHOD_CATALOG).alias("method"),
        "entry_id", "processed_item")
    miss_rows = named.select("path", "item_pos", "file_seq", "raw_item", F.lit(config.METHOD_MODEL).alias("method"),
                             F.lit(None).cast("long").alias("entry_id"), "processed_item")
    additions = named.select("entry_id", F.col("raw_item").alias("raw_item_name"),
                             F.col("processed_item").alias("processed_item_name"), "embedding",
                             "path", "item_pos", "file_seq", "is_fallback")
    return hit_rows.unionByName(miss_rows), additions


def snapshot_resolve(occurrences: DataFrame, cached: DataFrame, catalog: DataFrame,
                     names: DataFrame, threshold: float = config.DEFAULT_THRESHOLD) -> DataFrame:
    """Resolve against one fixed catalog without learning: hits take the entry's name, misses the model's."""
    from itemflow.operators.matching import split_known_unknown

    split = split_known_unknown(occurrences, cached, catalog, threshold)
    hits = split.where("is_known").select("path", "item_pos", "raw_item", "processed_item",
                                          F.lit(config.METHOD_CATALOG).alias("method"))
    misses = name_misses(split.where(~F.col("is_known")).select("path", "item_pos", "raw_item"), names)
    return hits.unionByName(misses.select("path", "item_pos", "raw_item", "processed_item",
                                          F.lit(config.METHOD_MODEL).alias("method")))


def assign_row_ids(rows: DataFrame, start: int) -> DataFrame:
    """Consecutive IDs from ``start``: by file_seq, hits before misses, then item_pos."""
    rank = F.when(F.col("method") == config.METHOD_CATALOG, F.lit(0)).otherwise(F.lit(1))
    ranked = rows.withColumn("_method_rank", rank)
    return consecutive_ids(ranked, ["file_seq", "_method_rank", "item_pos"], start, "ID").drop("_method_rank")
