"""Spelling key of an item string: NFKC, full case folding, collapsed white space.

Spark has no Unicode normalization function, so this is an Arrow-batched pandas UDF; callers apply
it to distinct strings only and join the key back.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACE_RUN = re.compile(r"\s+")


def spelling_key_of(text: str) -> str:
    folded = unicodedata.normalize("NFKC", text).casefold()
    return _SPACE_RUN.sub(" ", folded).strip(" ")


@F.pandas_udf(T.StringType())
def spelling_key(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: None if t is None else spelling_key_of(t))
