"""Typed views of model replies, parsed in the JVM with the VARIANT type.

A reply is JSON text. Anything that is not exactly the expected shape (truncated text, wrong
top-level key, a null or number where a string belongs) yields an empty list, never a partial one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _is_string(value: Column) -> Column:
    return F.coalesce(F.call_function("schema_of_variant", value) == F.lit("STRING"), F.lit(False))


def _object_array(reply: Column, key: str) -> Column:
    """The array under ``key`` of a top-level JSON object, as variants; null if absent."""
    parsed = F.call_function("try_parse_json", reply)
    is_object = F.coalesce(F.call_function("schema_of_variant", parsed).startswith("OBJECT"), F.lit(False))
    values = F.call_function("try_variant_get", parsed, F.lit(f"$.{key}"), F.lit("array<variant>"))
    return F.when(is_object, values)


def item_list(reply: Column) -> Column:
    """``{"items": [str, ...]}`` as ``array<string>``; an empty array when invalid."""
    values = _object_array(reply, "items")
    all_strings = F.forall(values, _is_string)
    as_strings = F.transform(values, lambda v: F.call_function("variant_get", v, F.lit("$"), F.lit("string")))
    return F.when(values.isNotNull() & F.coalesce(all_strings, F.lit(False)), as_strings).otherwise(
        F.array().cast("array<string>"))


def _field(v: Column, name: str) -> Column:
    return F.call_function("variant_get", v, F.lit(f"$.{name}"))


def mapping_values(reply: Column) -> Column:
    """The raw ``mappings`` array of a reply as variants (null when it is not an object's array)."""
    return _object_array(reply, "mappings")


def mapping_list(reply: Column) -> Column:
    """``{"mappings": [{"raw_item": str, "processed_item": str}, ...]}`` as an array of structs.

    One element that is not an object with string values for both keys empties the whole list.
    """
    values = mapping_values(reply)
    all_valid = F.forall(values, lambda v: _is_string(_field(v, "raw_item")) & _is_string(_field(v, "processed_item")))
    pairs = F.transform(values, lambda v: F.struct(
        F.call_function("variant_get", v, F.lit("$.raw_item"), F.lit("string")).alias("raw_item"),
        F.call_function("variant_get", v, F.lit("$.processed_item"), F.lit("string")).alias("processed_item")))
    empty = F.array().cast("array<struct<raw_item:string,processed_item:string>>")
    return F.when(values.isNotNull() & F.coalesce(all_valid, F.lit(False)), pairs).otherwise(empty)


def mapping_columns(reply: Column) -> tuple[Column, Column, Column]:
    """Parallel raw and processed lists of a mappings reply, plus whether each value is a string."""
    values = mapping_values(reply)
    raw = F.transform(values, lambda v: F.call_function("variant_get", v, F.lit("$.raw_item"), F.lit("string")))
    processed = F.transform(values, lambda v: F.call_function("variant_get", v, F.lit("$.processed_item"), F.lit("string")))
    typed = F.forall(values, lambda v: _is_string(_field(v, "raw_item")) & _is_string(_field(v, "processed_item")))
    return raw, processed, typed
