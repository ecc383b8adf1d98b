"""Path and file-name expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extension of a base name: text after its last dot, when some character other than a dot
# comes before that dot. Leading dots never start an extension.
_EXTENSION_PATTERN = r"(?s)^\.*[^.].*\.([^.]*)$"

_REST = 1 << 30


def local_path(path: Column) -> Column:
    """Drop a leading ``file://``, else a leading ``file:``; other schemes stay as they are."""
    return (F.when(path.startswith("file://"), F.substring(path, 8, _REST))
            .when(path.startswith("file:"), F.substring(path, 6, _REST))
            .otherwise(path))


def base_name(path: Column) -> Column:
    """Text after the last ``/``, exactly as stored (no decoding)."""
    return F.substring_index(path, "/", -1)


def folder_name(path: Column) -> Column:
    """The path segment just before the base name."""
    return F.substring_index(F.substring_index(path, "/", -2), "/", 1)


def has_extension(name: Column) -> Column:
    return name.rlike(_EXTENSION_PATTERN)


def extension(name: Column) -> Column:
    """Lower-cased extension of a base name, or null when it has none."""
    return F.when(has_extension(name), F.lower(F.regexp_extract(name, _EXTENSION_PATTERN, 1)))


def stem(name: Column) -> Column:
    """Base name without its extension; the name itself when it has none."""
    ext_len = F.length(F.regexp_extract(name, _EXTENSION_PATTERN, 1))
    return F.when(has_extension(name), name.substr(F.lit(1), F.length(name) - ext_len - 1)).otherwise(name)


def is_visible(path: Column, length: Column) -> Column:
    """A folder source skips names starting with '.' or '_' and zero-byte files."""
    name = base_name(path)
    return ~name.startswith(".") & ~name.startswith("_") & (length > 0)
