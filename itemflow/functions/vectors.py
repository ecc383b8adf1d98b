"""Vector expressions: validity, norms, and the distance and score used for matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from itemflow.config import DISTANCE_DECIMALS


def finite_elements(vec: Column) -> Column:
    return F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x)
                    & (x != F.lit(float("inf"))) & (x != F.lit(float("-inf"))))


def is_valid_vector(vec: Column, dimension: int) -> Column:
    """Non-null, exactly ``dimension`` elements, all finite."""
    return F.coalesce(vec.isNotNull() & (F.size(vec) == dimension) & finite_elements(vec), F.lit(False))


def norm(vec: Column) -> Column:
    """Euclidean norm in double precision."""
    return F.sqrt(F.aggregate(vec, F.lit(0.0).cast("double"),
                              lambda acc, x: acc + x.cast("double") * x.cast("double")))


def squared_distance(a: Column, b: Column) -> Column:
    """Squared Euclidean distance summed in double and rounded to the configured decimals.

    Expression form: fine for small inputs and as a yardstick; the joins use a NumPy kernel.
    """
    diffs = F.zip_with(a, b, lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double")))
    return F.round(F.aggregate(diffs, F.lit(0.0).cast("double"), lambda acc, x: acc + x), DISTANCE_DECIMALS)


def similarity(distance: Column) -> Column:
    """The match score ``1 / (1 + d)`` of a squared distance; it is not cosine."""
    return F.lit(1.0) / (F.lit(1.0) + distance)


def is_known(distance: Column, threshold: float) -> Column:
    """True when the score reaches the threshold; false for a missing distance."""
    return F.coalesce(similarity(distance) >= F.lit(float(threshold)), F.lit(False))


def max_distance(threshold: float) -> float:
    """Largest rounded distance whose score reaches ``threshold``, padded for the kernel's prune."""
    return (1.0 / threshold - 1.0) + 10 ** (-DISTANCE_DECIMALS)
