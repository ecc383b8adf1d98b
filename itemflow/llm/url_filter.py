"""URL filtering: explicit rules first, then a classifier on the words of host and path.

Host names run words together (``freebetsonline``). A unigram model splits them at the likeliest
borders, and a multinomial naive Bayes model scores the words.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemflow.session import ship_package

#: Words of hosts and paths that advertise, gamble or sell drugs; they label URLs to learn from.
JUNK_WORDS = ("ads", "adult", "bet", "bets", "casino", "cheap", "clickbait", "doorway", "escort", "jackpot",
              "loans", "payday", "pharma", "pills", "poker", "porn", "spam", "track", "tracker", "viagra", "xxx")

#: Words rarer than this are left to the model of unknown words, so a lexicon has 100,000 words at most.
MIN_SHARE = 1e-5
#: Tokens are counted in so many buckets, which bounds the classifier whatever the number of tokens.
BUCKETS = 2 ** 16
#: Tokens of average make-up that each class is credited with.
_SMOOTHING = 100.0

_LETTERS = re.compile(r"[^\W\d_]+")
_LONGEST = 24


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    def part(pattern: str) -> Column:
        return F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))

    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (F.translate(part(r"(?s)^.*?://([^/?#]*)"), upper, upper.lower()),
            part(r"(?s)^.*?://[^/?#]*([^?#]*)"))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); null if none does."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found if rules else F.lit(None).cast("struct<rule:string,verdict:string>")


def learn_lexicon(texts: DataFrame, text: str = "text", min_share: float = MIN_SHARE) -> dict[str, float]:
    """Share of each word among all words of a column, for words with ``min_share`` of them or more."""
    words = texts.select(F.explode(F.split(F.lower(F.col(text)), r"[^\p{L}]+")).alias("word")).where("word != ''")
    counts = words.groupBy("word").count()
    total = counts.agg(F.sum("count")).first()[0] or 0
    return {r["word"]: r["count"] / total for r in counts.where(F.col("count") >= min_share * total).collect()}


class Segmenter:
    """Splits run-together words by the likeliest sequence of words (Viterbi)."""

    def __init__(self, lexicon: Mapping[str, float], rarest: float = MIN_SHARE):
        self.cost = {word: -math.log(share) for word, share in lexicon.items()}
        # An unknown word is less likely than any known one, and each letter makes it ten times rarer.
        self.unknown = [-math.log(rarest) + n * math.log(10) for n in range(_LONGEST + 1)]
        self.split = lru_cache(maxsize=100_000)(self._split)

    def _split(self, name: str) -> tuple[str, ...]:
        best, back = [0.0], [0]
        for end in range(1, len(name) + 1):
            cost, start = min((best[i] + self.cost.get(name[i:end], self.unknown[end - i]), i)
                              for i in range(max(0, end - _LONGEST), end))
            best.append(cost)
            back.append(start)
        words, end = [], len(name)
        while end:
            words.append(name[back[end]:end])
            end = back[end]
        return tuple(reversed(words))

    def tokens(self, host: str, path: str) -> list[str]:
        """Words of the host, and words of the path with a slash before them."""
        return ([w for run in _LETTERS.findall(host) for w in self.split(run)]
                + ["/" + w for run in _LETTERS.findall(path.lower()) for w in self.split(run)])


def _bucket(token: str) -> int:
    return zlib.crc32(token.encode("utf-8", "replace")) % BUCKETS


def learn_weights(urls: DataFrame, segmenter_args: tuple, junk_words: Sequence[str] = JUNK_WORDS) -> np.ndarray:
    """Log odds of block against allow for each token bucket, and for the class itself at the end.

    All URLs count. One is an example of junk if its tokens have one of ``junk_words``.
    """
    junk = set(junk_words)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        segmenter, seen = Segmenter(*segmenter_args), Counter()
        for batch in batches:
            for host, path in zip(batch["host"], batch["path"], strict=True):
                tokens = segmenter.tokens(host, path)
                bad = not junk.isdisjoint(t.lstrip("/") for t in tokens)
                seen[BUCKETS, bad] += 1
                seen.update((_bucket(t), bad) for t in tokens)
        yield pd.DataFrame([(b, bad, n) for (b, bad), n in seen.items()], columns=["bucket", "bad", "n"])

    counts = (urls.select("host", "path").mapInPandas(count, "bucket int, bad boolean, n long")
              .groupBy("bucket", "bad").agg(F.sum("n").alias("n")).toArrow())
    table = np.zeros((2, BUCKETS + 1))
    np.add.at(table, (counts["bad"].to_numpy().astype(int), counts["bucket"].to_numpy()), counts["n"].to_numpy())
    tokens, urls_of = table[:, :BUCKETS], table[:, -1] + 1
    # Both classes are smoothed towards the share of each token among all tokens.
    overall = (tokens.sum(axis=0) + 1e-3) / (tokens.sum() + 1e-3 * BUCKETS)
    share = (tokens + _SMOOTHING * overall) / (tokens.sum(axis=1, keepdims=True) + _SMOOTHING)
    return np.append(np.log(share[1] / share[0]), np.log(urls_of[1] / urls_of[0]))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], lexicon: Mapping[str, float],
               junk_words: Sequence[str] = JUNK_WORDS, url: str = "url") -> DataFrame:
    """Add host, path, rule, verdict (allow or block) and junk_score (log odds) to each row.

    The longest fitting rule decides, otherwise the classifier blocks a positive score. Null and
    malformed URLs have neither host nor path and get the verdict of a URL without words. Columns of
    these names are replaced.
    """
    ship_package(pages.sparkSession)
    host, path = split_url(F.col(url))
    pages = pages.withColumns({"host": host, "path": path})
    arguments = (dict(lexicon),)
    weights = learn_weights(pages, arguments, junk_words)

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        segmenter = Segmenter(*arguments)
        for hosts, paths in batches:
            yield pd.Series([weights[-1] + sum(weights[_bucket(t)] for t in segmenter.tokens(h, p))
                             for h, p in zip(hosts, paths, strict=True)], dtype="float64")

    rule = matching_rule(F.col("host"), F.col("path"), rules)
    return (pages.withColumn("junk_score", score("host", "path")).withColumn("rule", rule)
            .withColumn("verdict", F.coalesce("rule.verdict", F.when(F.col("junk_score") > 0, "block")
                                              .otherwise("allow")))
            .withColumn("rule", F.col("rule.rule")))
