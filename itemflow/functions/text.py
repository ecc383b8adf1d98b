"""Text expressions for decoded documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus the separators 0x1c to 0x1f, which Python's str.strip also removes.
# The last other character is looked for from the end, so that white space inside a long text costs nothing.
_INNER = r"(?Us)^[\s\x1c-\x1f]*+(.*[^\s\x1c-\x1f])"


def strip_outer(text: Column) -> Column:
    """Remove leading and trailing Unicode white space, never inner white space."""
    return F.regexp_extract(text, _INNER, 1)


def blank_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def utf8_text(content: Column) -> Column:
    """Bytes as a string, or null when they are not valid UTF-8."""
    as_text = content.cast("string")
    return F.when(F.call_function("is_valid_utf8", as_text), as_text)


def tagged_body(text: Column, tag: str) -> Column:
    """The payload after a ``<tag>\\n`` header line, or null when the header differs."""
    header = tag + "\n"
    return F.when(text.startswith(header), F.substring(text, len(header) + 1, 1 << 30))


def item_lines(text: Column) -> Column:
    """Items of a text: each line (split on line feed) that starts with 'ITEM: ', minus that prefix."""
    lines = F.split(text, "\n", -1)
    kept = F.filter(lines, lambda line: line.startswith("ITEM: "))
    return F.transform(kept, lambda line: F.substring(line, 7, 1 << 30))


def billed_items(text: Column) -> Column:
    """What each item of a text is billed at: ``quantity`` and unit ``price`` from the line after it, or nulls.

    That line reads ``qty <whole number> x <price> EUR`` after its indent, the price with two decimals.
    """
    lines = F.split(text, "\n", -1)
    detail = r"^ +qty (\d+) x (\d+\.\d\d) EUR$"
    # Zipped, as a look at the next line from within a line would split the whole text again for each.
    paired = F.arrays_zip(lines.alias("line"), F.slice(lines, 2, F.size(lines)).alias("next"))

    def billed(line: Column) -> Column:
        quantity, price = (F.nullif(F.regexp_extract(F.coalesce(line["next"], F.lit("")), detail, k), F.lit("")) for k in (1, 2))
        return F.struct(quantity.try_cast("long").alias("quantity"), price.try_cast("decimal(18,2)").alias("price"))

    return F.transform(F.filter(paired, lambda line: line["line"].startswith("ITEM: ")), billed)


def header_value(text: Column, name: str) -> Column:
    """The rest of the first line that starts with ``<name>: ``, or null."""
    found = F.filter(F.split(text, "\n", -1), lambda line: line.startswith(f"{name}: "))
    return F.substring(F.get(found, F.lit(0)), len(name) + 3, 1 << 30)


def request_items(request: Column) -> Column:
    """Items listed in a naming request: the rest of each line starting with '- '."""
    lines = F.split(request, "\n", -1)
    kept = F.filter(lines, lambda line: line.startswith("- "))
    return F.transform(kept, lambda line: F.substring(line, 3, 1 << 30))
