"""Mixing sources to target weights.

Each source's documents are packed end to end into blocks of a fixed number of words. A mix is a
sequence of slots, cut into output shards; how many slots of a shard each source gets is a random draw
(multinomial, given the totals). A source's slots walk through its blocks in a pseudorandom order, pass
after pass, and slots and blocks meet in a join by block index. Everything is built from DataFrame
functions, and all choices follow from the data and the seed, so a repeated run gives the same mix.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itemflow.llm.words import WORD_PATTERN
from itemflow.session import cut_lineage

BLOCK_WORDS = 1024
SHARD_SLOTS = 1024
#: No source is repeated more often than this.
MAX_PASSES = 3
#: Slots made by one task row, so that no single row has to make all slots of a large source.
_CHUNK = 4096
_ROUNDS = 24


def source_targets(sizes: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """Share the words of all sources out by weight: adds ``target`` to (source, size, weight) rows.

    A target stops at ``max_passes`` times its source's size, and what is cut off is shared among the
    others by weight, until no target is above. That is the level at which all words are shared out if
    each source takes the smaller of its limit and weight times level. There is one row per source.
    """
    fill = Window.orderBy(F.col("size") / F.col("weight"), "source")
    before, after = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    limit = F.col("size") * max_passes
    level = ((F.sum("size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
             / F.sum("weight").over(after))
    fits = F.when(level * F.col("weight") <= limit, level)
    return (sizes.withColumn("_level", fits).withColumn("_level", F.max("_level").over(everything))
            .withColumn("target", F.least(limit.cast("double"),
                                          F.coalesce(F.col("_level") * F.col("weight"), F.lit(0.0))))
            .drop("_level"))


def shuffled(index: Column, size: Column, key: Column, rounds: int = _ROUNDS) -> Column:
    """Pseudorandom permutation of 0 .. size - 1, chosen by ``key``.

    Each round pairs the indexes up and swaps a pair or not, as a hash of the pair says.
    """
    def swap(at: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, turn), size) - at, size)
        flip = F.pmod(F.xxhash64(key, turn, F.greatest(at, partner)), F.lit(2)) == 1
        return F.when(flip, partner).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), index.cast("long"), swap)


def pack(docs: DataFrame) -> DataFrame:
    """Lay the documents of each source end to end: adds ``row`` and ``start``, in words, to each.

    Needs ``doc_id``, ``source`` and ``size``. A source is summed up in parts, so a source with most of
    the rows spreads over many tasks. The number of parts follows the root of the number of rows, so
    neither the parts nor the rows of one get too many, and the order depends on the data alone.
    """
    parts = 4 * math.isqrt(docs.count()) + 1
    docs = docs.withColumn("part", F.pmod(F.xxhash64("doc_id", "tie"), F.lit(parts)))
    totals = docs.groupBy("source", "part").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(F.col("source").alias("s"), F.col("part").alias("p"),
                          F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("source", "part").orderBy("doc_id", "tie")
    inner = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    return (docs.withColumn("row", F.row_number().over(within)).withColumn("inner", inner)
            .join(bases, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
            .withColumn("start", F.col("base") + F.col("inner")).drop("inner", "base", "s", "p"))


def slots(targets: DataFrame, seed: int = 0, block_words: int = BLOCK_WORDS,
          shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """The mix: rows (shard, slot, source, block, words), from (source, size, target) rows.

    ``words`` is how many words of the block the slot takes: all of it, but for the last slot of a
    source, which stops where the target is met. The full blocks of a pass come in pseudorandom order,
    the remainder at the end of the source last.
    """
    per_pass = F.ceil(F.col("size") / block_words)
    wanted = F.round("target").cast("long")
    passes = F.floor(wanted / F.col("size"))
    rest = wanted - passes * F.col("size")
    plan = (targets.where("size > 0")
            .withColumn("full", F.floor(F.col("size") / block_words)).withColumn("per_pass", per_pass)
            .withColumn("n", passes * per_pass + F.ceil(rest / block_words)).where("n > 0"))
    order = Window.orderBy("source")
    plan = (plan.withColumn("first", F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n"))
            .withColumn("all", F.sum("n").over(Window.partitionBy())))
    numbered = (plan.select("*", F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / _CHUNK))).alias("chunk"))
                .repartition("source", "chunk")
                .select("*", F.explode(F.sequence(F.col("chunk") * _CHUNK, F.least(
                    F.col("n"), (F.col("chunk") + 1) * _CHUNK) - 1)).alias("k")))
    at = F.col("k") % F.col("per_pass")
    turn = F.floor(F.col("k") / F.col("per_pass"))
    block = F.when(at < F.col("full"), shuffled(
        at, F.greatest("full", F.lit(1)), F.xxhash64(F.lit(seed), "source", turn))).otherwise(at)
    place = shuffled(F.col("first") + F.col("k"), F.col("all"), F.xxhash64(F.lit(seed)))
    left = wanted - turn * F.col("size") - at * block_words
    return numbered.select(
        F.floor(place / shard_slots).alias("shard"), (place % shard_slots).alias("slot"), "source",
        block.alias("block"), F.least(left, F.col("size") - at * block_words, F.lit(block_words)).alias("words"))


def _pieces(packed: DataFrame, block_words: int) -> DataFrame:
    """Cut packed documents at the block borders: adds ``block``, ``from_word``, ``n_words``, ``offset``."""
    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)
    begin, end = F.col("block") * block_words, (F.col("block") + 1) * block_words
    low = F.greatest("start", begin)
    return (packed.where("size > 0").select("*", F.explode(F.sequence(first, last)).alias("block"))
            .withColumn("from_word", low - F.col("start"))
            .withColumn("n_words", F.least(F.col("start") + F.col("size"), end) - low)
            .withColumn("offset", low - begin))


def _plan(docs: DataFrame, weights: DataFrame | None, seed: int,
          block_words: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Packed documents, targets by source and the pieces that slots take."""
    packed = cut_lineage(pack(docs.select(
        "doc_id", "source", F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("size"),
        F.xxhash64("text").alias("tie")).fillna(0, "size")))
    sizes = packed.groupBy("source").agg(F.sum("size").alias("size"))
    if weights is None:
        by_name = Window.orderBy(F.col("source").asc_nulls_last())
        sizes = sizes.withColumn("weight", ((F.row_number().over(by_name) - 1) % 3 + 1).cast("double"))
    else:
        w = weights.select(F.col("source").alias("s"), "weight")
        sizes = sizes.join(w, F.col("source").eqNullSafe(F.col("s")), "inner").drop("s")
    targets = cut_lineage(source_targets(sizes))
    taken = slots(targets, seed, block_words).withColumnsRenamed({"source": "s", "block": "b", "words": "taken"})
    used = _pieces(packed, block_words).join(
        taken, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b"))).drop("s", "b")
    used = (used.withColumn("n_words", F.least("n_words", F.col("taken") - F.col("offset")))
            .where("n_words > 0").drop("taken"))
    return packed, targets, used


def mix_report(docs: DataFrame, weights: DataFrame | None = None, seed: int = 0,
               block_words: int = BLOCK_WORDS) -> DataFrame:
    """What the mix takes of each document: doc_id, size, source_size, target and taken, in words.

    ``weights`` has a row (source, weight above 0) for each source to mix; without it, the sources in
    order of their names, null last, weigh 1, 2, 3, 1, 2, 3 and so on. Null and empty texts have size 0
    and are never taken. Repeated rows are documents of their own.
    """
    packed, targets, used = _plan(docs, weights, seed, block_words)
    key = ["source", "part", "row"]
    taken = used.groupBy(key).agg(F.sum("n_words").alias("taken")).withColumnsRenamed({k: f"_{k}" for k in key})
    targets = targets.select(F.col("source").alias("s"), F.col("size").alias("source_size"), "target")
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) if k == "source" else F.col(k) == F.col(f"_{k}") for k in key]
    return (packed.join(taken, same, "left")
            .join(targets, F.col("source").eqNullSafe(F.col("s")))
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def mix(docs: DataFrame, weights: DataFrame | None = None, seed: int = 0,
        block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mixed text: one row per slot with shard, slot, source, doc_ids, n_words and text.

    Weights, nulls and repeated rows are treated as in :func:`mix_report`. A block holds the words of
    its documents with the white space after them; documents are set apart by a blank line.
    """
    _, _, used = _plan(docs, weights, seed, block_words)
    # Equal rows have equal pieces, so their text is fetched once for each distinct document.
    pieces = used.groupBy("doc_id", "tie").agg(F.collect_list(F.struct(
        "shard", "slot", "source", "offset", "from_word", "n_words")).alias("uses"))
    pieces = pieces.withColumnsRenamed({"doc_id": "_id", "tie": "_tie"})
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("tie")).dropDuplicates(["doc_id", "tie"])
    words = F.regexp_extract_all("text", F.lit(WORD_PATTERN + r"[\x20\x09-\x0D]*"), F.lit(0))
    cut = (texts.join(pieces, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("tie") == F.col("_tie")))
           .select("doc_id", words.alias("words"), "uses")
           .select("doc_id", F.explode(F.transform("uses", lambda u: F.struct(
               u.shard.alias("shard"), u.slot.alias("slot"), u.source.alias("source"), u.offset.alias("offset"),
               u.n_words.alias("n_words"), F.array_join(F.slice(
                   "words", (u.from_word + 1).cast("int"), u.n_words.cast("int")), "").alias("text")))).alias("u"))
           .select("doc_id", "u.*"))
    return (cut.groupBy("shard", "slot", "source")
            .agg(F.array_sort(F.collect_list(F.struct("offset", "doc_id", "n_words", "text"))).alias("parts"))
            .select("shard", "slot", "source", F.col("parts.doc_id").alias("doc_ids"),
                    F.aggregate("parts.n_words", F.lit(0).cast("long"), lambda a, b: a + b).alias("n_words"),
                    F.array_join("parts.text", "\n\n").alias("text")))
