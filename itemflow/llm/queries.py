"""Corpus preparation jobs over stored tables: each reads whole tables and returns one row per result."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.llm import (decontamination, jaccard_join, mixing, near_vectors, repeats, token_alignment, token_counts,
                          toxicity, url_filter, warc)
from itemflow.session import checkpoint_dir
from itemflow.sources.tables import read_table

#: Rules by host and path; the classifier decides where none of them fits.
URL_RULES = (
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
)


def count_document_tokens(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Tokens of every document; the piece model defaults to the one in the folder ``TOKENIZER_DIR``."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, token_counts.load_pieces(model_file)).select("doc_id", "n_tokens")


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur more than once."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs, 400).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def link_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.link_documents(read_table(spark, tables_dir, "documents"), width=3, percent=90)


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the number of edits; clean documents have no row."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.add_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.edits")


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, whose labels are kept for measuring."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the labels of the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id"))))
    return toxicity.add_toxicity(docs, model, output="score").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to web archives in the checkpoint folder, and the records read back from them."""
    folder = os.path.join(checkpoint_dir(spark), "itemflow-archives", uuid.uuid4().hex)
    warc.write_archives(read_table(spark, tables_dir, "pages"), folder)

    def page(record: str) -> Column:
        return F.nullif(F.replace(record, F.lit("urn:page:"), F.lit("")), F.lit("")).cast("long")

    return warc.read_archives(spark, folder).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "problem")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix by source weights takes of every document."""
    return mixing.mix_report(read_table(spark, tables_dir, "documents"))


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page's URL; words to split host names by come from page titles and the URLs."""
    pages = read_table(spark, tables_dir, "pages")
    title = F.regexp_extract("html", r"(?is)<title>(.*?)</title>", 1)
    lexicon = url_filter.learn_lexicon(pages.select(F.concat_ws(" ", title, "url").alias("text")))
    return url_filter.judge_urls(pages.select("page_id", "url"), URL_RULES, lexicon).select(
        "page_id", "host", "path", "rule", "verdict", "junk_score")


def link_near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embedding vectors at a cosine of nine tenths or more, whatever their labels."""
    return near_vectors.link_vectors(read_table(spark, tables_dir, "embeddings"), 0.9)


def align_document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document.

    The folder with both vocabularies defaults to ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_alignment.align_documents(
        read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
        os.path.join(folder, "piece_bpe_32k.model"))
