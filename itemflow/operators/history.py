"""Standard names learned from past item rows, without a model call.

A *clue* is a word of an item string or two words at most four apart. A clue speaks for a name when more than
``CLUE_PURITY`` of the past strings that hold it bear that name, so common words such as 'pack' speak for none.
The clues of a new string vote; it is named when one name gets at least ``MIN_SHARE`` of the votes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemflow.functions.normalize import spelling_key
from itemflow.session import cut_lineage

CLUE_PURITY = 0.8
MIN_SHARE = 0.5
_REACH = 4


def _clues(key: Column) -> Column:
    words = F.split(key, " ")
    pairs = F.flatten(F.transform(words, lambda word, i: F.transform(
        F.slice(words, i + 2, _REACH), lambda later: F.concat_ws(" ", word, later))))
    return F.array_distinct(F.concat(words, pairs))


def learn_clues(named: DataFrame) -> DataFrame:
    """The clues (``clue``, ``name``, ``weight``) in past rows of ``raw_item`` and ``processed_item``.

    A string counts once, with the name it had most often. Names that are empty or repeat the raw text are failed
    namings and teach nothing. Names are compared without case and come in their most frequent form.
    """
    named = named.where((F.col("processed_item") != "") & (F.col("processed_item") != F.col("raw_item")))
    counts = cut_lineage(named.groupBy("raw_item", "processed_item").agg(F.count("*").alias("n")).withColumn(
        "folded", F.lower("processed_item")))
    forms = counts.groupBy("folded", "processed_item").agg(F.sum("n").alias("n")).groupBy("folded").agg(
        F.max_by("processed_item", F.struct("n", "processed_item")).alias("name"))
    usual = counts.groupBy("raw_item", "folded").agg(F.sum("n").alias("n")).groupBy("raw_item").agg(
        F.max_by("folded", F.struct("n", "folded")).alias("folded"))
    clues = usual.withColumn("key", spelling_key("raw_item")).select("folded", F.explode(_clues(F.col("key"))).alias("clue"))
    best = clues.groupBy("clue", "folded").agg(F.count("*").alias("n")).groupBy("clue").agg(
        F.sum("n").alias("total"), F.max(F.struct("n", "folded")).alias("best"))
    return best.where(F.col("best.n") > CLUE_PURITY * F.col("total")).select(
        "clue", F.col("best.folded").alias("folded"), (F.col("best.n") / (F.col("total") + 1)).alias("weight")).join(
        forms, "folded").select("clue", "name", "weight")


def name_by_clues(strings: DataFrame, clues: DataFrame) -> DataFrame:
    """Each distinct ``raw_item`` of ``strings`` with its ``predicted_name``, null where the clues are unsure."""
    strings = cut_lineage(strings.select("raw_item").distinct())
    asked = strings.withColumn("key", spelling_key("raw_item")).select("raw_item", F.explode(_clues(F.col("key"))).alias("clue"))
    # Rounded, so that the order of summing decides no tie.
    votes = asked.join(clues, "clue").groupBy("raw_item", "name").agg(F.round(F.sum("weight"), 6).alias("votes"))
    best = votes.groupBy("raw_item").agg(F.sum("votes").alias("total"), F.max(F.struct("votes", "name")).alias("best"))
    sure = best.where(F.col("best.votes") >= MIN_SHARE * F.col("total")).select(
        "raw_item", F.col("best.name").alias("predicted_name"))
    return strings.join(sure, "raw_item", "left")
