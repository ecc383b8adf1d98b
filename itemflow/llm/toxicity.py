"""Toxicity classifier with counterfactual regularisation.

A model trained on labelled text learns that some groups are often insulted, and then flags neutral
mentions of them. Here every training text that names a group also exists in a version that names
another one, and the loss grows with the difference between the two scores. What is left to score by is
what is said, not whom it is about.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow.session import cut_lineage, ship_package

#: Groups of terms that can stand in for each other; each term is swapped for the next of its group.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslim", "christian", "jewish", "hindu", "atheist"), ("muslims", "christians", "jews", "hindus", "atheists"),
    ("black", "white", "asian", "latino"), ("gay", "straight", "bisexual"), ("immigrants", "locals"),
    ("disabled", "healthy"), ("old", "young"))

#: Labelled rows that the model is fitted on, at most; they are chosen by a hash of their id.
TRAINING_ROWS = 20_000
#: From this score on a text counts as toxic.
THRESHOLD = 0.3

#: Words and their first letters are hashed into so many features.
_FEATURES = 2 ** 18
#: Letters that stand for an inflected word.
_STEMS = (4, 6)
_WORD = re.compile(r"\w+")


class Model(NamedTuple):
    """Weights of the features that matter, by feature number, and the score of a text without any."""

    weights: dict[int, float]
    bias: float


def word_features(word: str) -> list[int]:
    """Feature numbers of a lower-case word: the word itself and its stems."""
    forms = [word] + [word[:n] + "*" for n in _STEMS if len(word) > n]
    return [zlib.crc32(form.encode("utf-8", "replace")) % _FEATURES for form in forms]


def text_features(text: str) -> np.ndarray:
    """Distinct features of a whole text."""
    return np.unique(np.fromiter((f for w in set(_WORD.findall(text.lower())) for f in word_features(w)), np.int32))


def swap_terms(text: str, groups: Sequence[Sequence[str]] = IDENTITY_TERMS) -> str:
    """The text, in lower case, with every identity term replaced by the next of its group."""
    following = {term: group[(i + 1) % len(group)] for group in groups for i, term in enumerate(group)}
    return _WORD.sub(lambda m: following.get(m[0], m[0]), text.lower())


def _matrix(rows: Sequence[np.ndarray], columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of the features, all of which are among ``columns``."""
    features = np.concatenate(rows) if len(rows) else np.empty(0, np.int32)
    return np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.searchsorted(columns, features)


def telling_features(texts: DataFrame) -> np.ndarray:
    """Features that are more common in one class of ``texts`` (toxic, features) than chance explains."""
    n, share = texts.agg(F.count("*"), F.avg("toxic")).first()
    if not n:
        return np.empty(0, np.int32)
    with_it, bad = F.count("*"), F.sum("toxic")
    surprise = (bad - with_it * share) / F.sqrt(F.greatest(with_it * share * (1 - share), F.lit(1e-9)))
    found = (texts.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
             .agg(with_it.alias("with_it"), surprise.alias("surprise"))
             .where((F.col("with_it") >= 3) & (F.abs("surprise") >= 4)))
    return np.sort(found.select("feature").toArrow()["feature"].to_numpy())


def fit(features: Sequence[np.ndarray], toxic: np.ndarray, swapped: Sequence[np.ndarray | None],
        fairness: float = 5.0, ridge: float = 1e-4, steps: int = 600) -> Model:
    """Logistic regression on feature presence, with a penalty on score changes under term swaps.

    Without rows of both classes, the model scores every text by the share of toxic rows.
    """
    toxic = np.asarray(toxic, float)
    rate = (toxic.sum() + 0.5) / (len(toxic) + 1)
    start = float(np.log(rate / (1 - rate)))
    if not 0 < toxic.sum() < len(toxic):
        return Model({}, start)
    columns = np.unique(np.concatenate([*features, *(s for s in swapped if s is not None)]))
    rows, at = _matrix(features, columns)
    pairs = [i for i, s in enumerate(swapped) if s is not None]
    own = _matrix([features[i] for i in pairs], columns)
    other = _matrix([swapped[i] for i in pairs], columns)
    n, weights, bias = len(toxic), np.zeros(len(columns)), start
    moment, spread, size = np.zeros(len(columns) + 1), np.zeros(len(columns) + 1), len(columns)
    for step in range(1, steps + 1):
        margin = bias + np.bincount(rows, weights[at], n)
        error = 1 / (1 + np.exp(-margin)) - toxic
        slope = np.bincount(at, error[rows], size) / n + ridge * weights
        if pairs:
            gap = (np.bincount(own[0], weights[own[1]], len(pairs))
                   - np.bincount(other[0], weights[other[1]], len(pairs)))
            slope += 2 * fairness / len(pairs) * (np.bincount(own[1], gap[own[0]], size)
                                                  - np.bincount(other[1], gap[other[0]], size))
        slope = np.append(slope, error.mean())
        moment, spread = 0.9 * moment + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        move = 0.1 * moment / (1 - 0.9 ** step) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return Model(dict(zip(columns.tolist(), weights.tolist(), strict=True)), float(bias))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS,
          groups: Sequence[Sequence[str]] = IDENTITY_TERMS) -> Model:
    """Fit a model on the texts of labelled documents.

    ``labels`` has doc_id and toxic (0 or 1). At most ``rows`` of them are used, chosen by a hash; rows
    without an id or label are left out, and of several labels for an id the highest counts. Null texts
    are empty. Only features that tell the classes apart leave the tasks.
    """
    ship_package(docs.sparkSession)
    chosen = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms = {term for group in groups for term in group}
        for batch in batches:
            texts = [text or "" for text in batch["text"]]
            swaps = [None if terms.isdisjoint(_WORD.findall(t.lower())) else text_features(swap_terms(t, groups))
                     for t in texts]
            yield pd.DataFrame({"toxic": batch["toxic"], "swapped": swaps,
                                "features": [text_features(t) for t in texts]})

    texts = cut_lineage(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
                        .mapInPandas(extract, "toxic int, swapped array<int>, features array<int>"))
    telling = np.zeros(_FEATURES, bool)
    telling[telling_features(texts)] = True

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for column in ("swapped", "features"):
                batch[column] = [None if f is None else f[telling[f]] for f in batch[column]]
            yield batch

    found = texts.mapInPandas(choose, texts.schema).toArrow().to_pandas()
    return fit(found["features"], found["toxic"].to_numpy(), found["swapped"])


def add_toxicity(docs: DataFrame, model: Model, text: str = "text", output: str = "toxicity") -> DataFrame:
    """Add the probability that each whole text is toxic; null texts are scored as empty ones.

    A column already named ``output`` is replaced.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        seen: set[str] = set()
        telling: dict[str, list[int]] = {}
        for texts in batches:
            scores = []
            for one in texts:
                words = set(_WORD.findall((one or "").lower()))
                if len(seen) > 500_000:
                    seen, telling = set(), {}
                for word in words - seen:
                    if known := [f for f in word_features(word) if f in model.weights]:
                        telling[word] = known
                seen |= words
                features = {f for word in words & telling.keys() for f in telling[word]}
                scores.append(model.bias + sum(model.weights[f] for f in sorted(features)))
            yield pd.Series(1 / (1 + np.exp(-np.array(scores, dtype=float))))

    return docs.withColumn(output, score(F.col(text)))
