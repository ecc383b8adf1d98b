"""Token counts under a unigram piece model.

The distinct pre-tokens of a batch form a trie. A depth-first walk of it scores every prefix once:
the best segmentation of a prefix does not depend on what follows, so all words that share the prefix
share its forward scores. The walk takes the words in sorted order and holds one path at a time.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from os.path import commonprefix

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow.session import ship_package

#: No piece holds a space after another character or a line break, so no piece crosses these borders.
_PRETOKENS = re.compile(r" *[^ \n]+|\n| +")
#: How far the score of an unknown character lies below that of the least likely piece.
_UNKNOWN_PENALTY = 10.0
#: Words whose counts a task remembers between batches; beyond it the memory starts afresh.
_REMEMBERED = 500_000


def load_pieces(model_file: str) -> dict[str, float]:
    """Pieces of a sentencepiece model with their log probabilities.

    Models made by merging store the merge order instead. Pieces merged earlier are more frequent, so
    the piece at rank r gets the probability that Zipf's law gives it, in proportion to 1 / (r + 1).
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    if all(float(s).is_integer() for s in pieces.values()):
        total = sum(1 / (1 - score) for score in pieces.values())
        pieces = {piece: -math.log((1 - score) * total) for piece, score in pieces.items()}
    return pieces


class PieceCounter:
    """Counts the pieces in the likeliest segmentation of words."""

    def __init__(self, pieces: Mapping[str, float]):
        self.pieces = dict(pieces)
        self.unknown = min(self.pieces.values(), default=0.0) - _UNKNOWN_PENALTY
        lengths: dict[str, set[int]] = {}
        for piece in self.pieces:
            lengths.setdefault(piece[-2:], set()).add(len(piece))
        #: Lengths of the pieces that end in one or two given letters.
        self.lengths = {end: sorted(found) for end, found in lengths.items()}

    def count(self, words: Iterable[str]) -> dict[str, int]:
        """Number of pieces of each word; a character without a piece counts as its UTF-8 bytes."""
        terminal: dict[str, int] = {}
        score, tokens, previous = [0.0], [0], ""
        for word in sorted(set(words)):
            shared = len(commonprefix((previous, word)))
            del score[shared + 1:], tokens[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                own = self.pieces.get(word[end - 1])
                if own is None:
                    best = score[end - 1] + self.unknown
                    n = tokens[end - 1] + len(word[end - 1].encode("utf-8", "replace"))
                else:
                    best, n = score[end - 1] + own, tokens[end - 1] + 1
                for length in self.lengths.get(word[end - 2:end], ()) if end > 1 else ():
                    if length > end:
                        break
                    own = self.pieces.get(word[end - length:end])
                    if own is not None and score[end - length] + own > best:
                        best, n = score[end - length] + own, tokens[end - length] + 1
                score.append(best)
                tokens.append(n)
            terminal[word] = tokens[-1]
            previous = word
        return terminal


def pretokens(text: str) -> list[str]:
    """Words with the spaces before them, written as pieces write them; the text gets a leading space."""
    return _PRETOKENS.findall(" " + text) if text else []


def count_tokens(docs: DataFrame, pieces: Mapping[str, float], text: str = "text",
                 output: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of every whole text; a null or empty text has none.

    A column already named ``output`` is replaced. Nothing is shuffled: each task keeps the counts of
    the words it has seen, so a repeated word costs one lookup.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PieceCounter({piece.replace("▁", " "): s for piece, s in pieces.items()})
        known: dict[str, int] = {}
        for texts in batches:
            counts = []
            for one in texts:
                words = pretokens(one or "")
                new = set(words).difference(known)
                if new:
                    if len(known) > _REMEMBERED:
                        known, new = {}, set(words)
                    known.update(counter.count(new))
                counts.append(sum(map(known.__getitem__, words)))
            yield pd.Series(counts, dtype="int64")

    return docs.withColumn(output, count(F.col(text)))
