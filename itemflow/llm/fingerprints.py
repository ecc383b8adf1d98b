"""Document fingerprints: threshold-scaled sketches.

A fingerprint keeps every shingle hash below a fixed fraction of the hash range, so its length follows
the text's. Two fingerprints therefore compare like the texts themselves, also when one text is a
small part of the other, and the fingerprint of joined shingle sets is the union of their fingerprints.

The fraction f is the same for all texts, half of all hashes by default. A likeness j of two texts with n
shingles between them has a standard error of about sqrt(j (1 - j) (1 - f) / (f n)): 0.05 for a likeness of a
half and 100 shingles, but 0.16 for ten, so a low likeness of very short texts often comes out as 0.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hashes have so many bits; ten hexadecimal digits write one.
_BITS = 40
_DIGITS = _BITS // 4


def add_fingerprint(docs: DataFrame, text: str, output: str, width: int = 5, fraction: float = 0.5) -> DataFrame:
    """Add column ``output``: the sorted hashes below ``fraction`` of the range, as an array of longs.

    Shingles are ``width`` words; a text with fewer words is one shingle. If no hash is below the
    fraction, the smallest is kept, so only texts without words (or null) have an empty fingerprint.
    A column already named ``output`` is replaced.
    """
    words, shingles = f"{output} words", f"{output} shingles"
    hashes = F.transform(F.array_remove(F.split(F.col(text), r"[\x20\x09-\x0D]+"), ""), lambda w: F.xxhash64(w))
    n = F.size(words)
    each = F.transform(F.sequence(F.lit(1), F.greatest(n - (width - 1), F.lit(1))),
                       lambda i: F.xxhash64(F.slice(words, i, width)).bitwiseAND(F.lit((1 << _BITS) - 1)))
    kept = F.filter(shingles, lambda h: h < int(fraction * (1 << _BITS)))
    empty = F.array().cast("array<long>")
    return (docs.withColumn(words, F.coalesce(hashes, empty))
            .withColumn(shingles, F.when(n > 0, each).otherwise(empty))
            .withColumn(output, kept)
            .withColumn(output, F.when(F.size(output) > 0, F.array_sort(F.array_distinct(output)))
                        .when(F.size(shingles) > 0, F.array(F.array_min(shingles))).otherwise(empty))
            .drop(words, shingles))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as a string of fixed-width hexadecimal numbers."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lower(F.lpad(F.hex(h), _DIGITS, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of all shingles of two texts that both have; 1 for two texts without words."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / union)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second has too; 1 if the first has none."""
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / F.size(a))
