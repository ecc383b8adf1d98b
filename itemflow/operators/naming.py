"""Model replies: parsing, retries, and naming the items the catalog does not know.

A model call is either recorded (the ``model_replies`` table) or live (a backend factory run in
``mapInPandas``). Both produce the same frame of ``(path, request, reply)`` so that everything
downstream (parsing, lookup, fallback to the raw text) is one code path. Every request is asked
exactly once per batch; its answer is materialized before it feeds both the catalog and the rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from itemflow.functions import replies, text
from itemflow.session import ship_package, spread

ItemLister = Callable[[str], str]
Namer = Callable[[str], str]

ITEMS = "items"
MAPPINGS = "mappings"


def parse_item_replies(model_replies: DataFrame) -> DataFrame:
    """Each 'items' reply as ``items array<string>``; empty when absent or invalid."""
    return model_replies.where(F.col("kind") == ITEMS).select(
        "call_id", "file_path", replies.item_list(F.col("reply")).alias("items"))


def parse_mapping_replies(model_replies: DataFrame) -> DataFrame:
    """Each 'mappings' reply as an array of (raw_item, processed_item); empty when invalid."""
    return model_replies.where(F.col("kind") == MAPPINGS).select(
        "call_id", "file_path", replies.mapping_list(F.col("reply")).alias("mappings"))


def _succeeded():
    return F.col("error").isNull() & F.col("reply").isNotNull()


def retry_resolution(model_replies: DataFrame) -> DataFrame:
    """Per (file, kind): attempts, failures and the last successful call, which is the one that counts."""
    return model_replies.groupBy("file_path", "kind").agg(
        F.count("*").alias("n_attempts"),
        F.count_if(~_succeeded()).alias("n_failed"),
        F.max(F.when(_succeeded(), F.col("call_id"))).alias("final_call_id"))


def final_calls(model_replies: DataFrame, kind: str) -> DataFrame:
    """The last successful call of ``kind`` per file, with its request and reply."""
    ok = model_replies.where((F.col("kind") == kind) & _succeeded())
    best = ok.groupBy("file_path").agg(F.max_by(F.struct("call_id", "request", "reply"), "call_id").alias("c"))
    return best.select("file_path", "c.call_id", "c.request", "c.reply")


def name_table(calls: DataFrame) -> DataFrame:
    """Lookup of (file_path, raw_item) to the name of the last pair with that exact key."""
    pairs = calls.select("file_path", F.posexplode(replies.mapping_list(F.col("reply"))).alias("pos", "m"))
    return pairs.groupBy("file_path", F.col("m.raw_item").alias("raw_item")).agg(
        F.max_by(F.col("m.processed_item"), "pos").alias("processed_item"))


def apply_name_mappings(model_replies: DataFrame) -> DataFrame:
    """Every requested item of each file's final naming call, named by exact key or kept raw."""
    calls = final_calls(model_replies, MAPPINGS)
    requested = calls.select("file_path", "call_id",
                             F.posexplode(text.request_items(F.col("request"))).alias("req_pos", "raw_item"))
    names = name_table(calls)
    return requested.join(names, ["file_path", "raw_item"], "left").select(
        "call_id", F.col("req_pos").cast("int"), "raw_item",
        F.coalesce("processed_item", "raw_item").alias("processed_item"),
        F.col("processed_item").isNull().alias("is_fallback"))


def name_misses(misses: DataFrame, names: DataFrame) -> DataFrame:
    """Name each miss from its own file's answer; a missing key keeps the raw text.

    ``misses`` has ``path`` and ``raw_item``; ``names`` has ``file_path``, ``raw_item`` and
    ``processed_item``. Adds ``processed_item`` and ``is_fallback``.
    """
    looked = misses.join(names.withColumnRenamed("file_path", "path"), ["path", "raw_item"], "left")
    return looked.withColumn("is_fallback", F.col("processed_item").isNull()).withColumn(
        "processed_item", F.coalesce("processed_item", "raw_item"))


def naming_requests(misses: DataFrame) -> DataFrame:
    """One request per file with misses: its misses in item order as '- <item>' lines."""
    grouped = misses.groupBy("path").agg(F.array_sort(F.collect_list(F.struct("item_pos", "raw_item"))).alias("m"))
    return grouped.select("path", F.array_join(
        F.transform("m", lambda x: F.concat(F.lit("- "), x["raw_item"])), "\n").alias("request"))


def ask_recorded(requests: DataFrame, model_replies: DataFrame, kind: str) -> DataFrame:
    """Answer requests from recorded calls: the file's last successful reply of ``kind``."""
    calls = final_calls(model_replies, kind).select(F.col("file_path").alias("path"), "call_id", "reply")
    return requests.join(calls, "path", "left")


def ask_model(requests: DataFrame, backend: Callable[[], Callable[[str], str]], prompt_col: str = "request",
              parallel_requests: int | None = None) -> DataFrame:
    """Answer each request once with a live model backend; an error gives a null reply.

    ``parallel_requests`` tasks ask at a time, one for each core by default.
    """
    ship_package(requests.sparkSession)
    schema = T.StructType(requests.schema.fields + [T.StructField("reply", T.StringType()),
                                                    T.StructField("error", T.StringType())])

    def run(batches):
        model = backend()
        for pdf in batches:
            out, errors = [], []
            for prompt in pdf[prompt_col]:
                try:
                    out.append(model(prompt))
                    errors.append(None)
                except Exception as exc:  # a failed call leaves the raw text as the name
                    out.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pdf.assign(reply=out, error=errors)

    return spread(requests, parallel_requests).mapInPandas(run, schema)


def standardize_items(misses: DataFrame, ask: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Name misses with one request per file; returns (named misses, the answered requests).

    ``ask`` turns ``(path, request)`` rows into rows with a ``reply``. The answered requests are
    returned so callers can count and store them.
    """
    answered = ask(naming_requests(misses))
    names = name_table(answered.select(F.col("path").alias("file_path"), "reply"))
    return name_misses(misses, names), answered


def model_extract_items(texts: DataFrame, ask: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """One item-listing request per document with text; one row per item of a valid reply."""
    requests = texts.where(F.col("text") != "").select("path", F.col("text").alias("request"))
    answered = ask(requests)
    return answered.select("path", F.posexplode(replies.item_list(F.col("reply"))).alias("item_pos", "raw_item")).select(
        "path", F.col("item_pos").cast("int"), "raw_item")


def validate_item_lists(model_replies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parallel raw/processed lists of naming replies: (accepted rows, rejected call ids).

    A reply is rejected when its lists are empty, of unequal length, or hold a null or a value
    that is not a JSON string.
    """
    ok = model_replies.where((F.col("kind") == MAPPINGS) & _succeeded())
    raw, processed, typed = replies.mapping_columns(F.col("reply"))
    lists = ok.select("call_id", raw.alias("raw"), processed.alias("processed"), typed.alias("typed")).where(
        F.col("raw").isNotNull())
    good = ((F.size("raw") > 0) & (F.size("raw") == F.size("processed"))
            & F.coalesce(F.col("typed"), F.lit(False))
            & F.forall("raw", lambda x: x.isNotNull()) & F.forall("processed", lambda x: x.isNotNull()))
    accepted = lists.where(good).select(
        "call_id", F.posexplode(F.arrays_zip(F.col("raw").alias("r"), F.col("processed").alias("p"))).alias("pos", "z")
    ).select("call_id", F.col("pos").cast("int"), F.col("z.r").alias("raw_item"), F.col("z.p").alias("processed_item"))
    rejected = lists.where(~good).select("call_id", F.lit("invalid item lists").alias("reason"))
    return accepted, rejected
