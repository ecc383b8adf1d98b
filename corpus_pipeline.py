"""From raw documents to a training mix.

Every stage takes all documents that the one before it kept, and its decisions take effect. Stages are
written as Parquet and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.llm import decontamination, jaccard_join, mixing, repeats, toxicity
from itemflow.session import cut_lineage, scratch_tables
from itemflow.sources.tables import read_table

#: Passages of 50 words have this many bytes or more, even if the words are short.
PASSAGE_BYTES = 200


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the labels table takes for toxic."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    scored = toxicity.add_toxicity(docs, model, output="_toxicity")
    return scored.where(F.col("_toxicity") < toxicity.THRESHOLD).drop("_toxicity")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows that share an id are told apart by their texts; equal texts with one id, or none, are kept once.
    """
    links = jaccard_join.link_documents(docs, width=5, percent=80, text_ids=True)
    copies = cut_lineage(links.where("doc_id != component_id").select("doc_id", "text_id").distinct())
    repeated = cut_lineage(links.groupBy("doc_id").count().where("count > 1 or doc_id is null").select("doc_id"))
    kept = (docs.withColumn("text_id", F.xxhash64("text")).join(copies, ["doc_id", "text_id"], "left_anti")
            .select(docs.columns))
    if repeated.isEmpty():
        return kept
    again = F.col("doc_id").eqNullSafe(F.col("_id"))
    repeated = repeated.withColumnRenamed("doc_id", "_id")
    return kept.join(repeated, again, "left_anti").unionByName(
        kept.join(repeated, again, "left_semi").dropDuplicates(["doc_id", "text"]))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts; no document is dropped."""
    cut = repeats.remove_repeats(docs, PASSAGE_BYTES)
    # A cut inside a character leaves bytes that are none.
    whole = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\N{REPLACEMENT CHARACTER}"), F.lit(""))
    text = F.when(F.col("n_removed") > 0, whole).otherwise(F.col("text"))
    return (cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark table, also with small changes."""
    found = decontamination.add_leaks(docs, read_table(spark, sf_dir, "benchmark"), output="_leaks")
    return found.where(F.size("_leaks") == 0).drop("_leaks")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Blocks of text in which the sources have their target weights, with the ids of their documents."""
    return mixing.mix(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeats),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_tables(spark) as keep:
            docs = keep(stage(spark, docs, sf_dir))
    return docs
