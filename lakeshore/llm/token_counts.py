"""How many tokens a unigram tokenizer makes of each text, without making them.

A unigram tokenizer picks the split of a word into pieces with the highest sum
of scores. Only the count is wanted here, so the search carries two numbers per
position, the best score and its number of pieces, over the vocabulary matches
that an Aho-Corasick automaton lists. Of equal scores the split whose last
piece is longest wins, as in the `tokenizers` library.

Odd input: NULL and empty texts have no tokens. Characters outside the
vocabulary count one token per UTF-8 byte.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import read_table
from lakeshore.llm.piece_encoding import LONGEST_REMEMBERED, REMEMBERED, SPACE, model_path, read_model, text_pieces

#: Every space begins a word.
WORD = re.compile(f"{SPACE}[^{SPACE}]*")

#: An unknown character scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0


def ranked_vocabulary(model: bytes) -> dict[str, float]:
    """Piece -> score for a vocabulary file that ranks its pieces: by Zipf's law
    the log of a piece's share falls with the log of its rank."""
    pieces = text_pieces(sentencepiece.SentencePieceProcessor(model_proto=model))
    return {piece: -math.log(rank) for rank, piece in enumerate(pieces, 1)}


class TokenCounter:
    def __init__(self, vocabulary: dict[str, float]):
        self.matches = ahocorasick.Automaton()
        for piece, score in vocabulary.items():
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.characters = {piece for piece in vocabulary if len(piece) == 1}
        self.unknown = min(vocabulary.values()) - UNKNOWN_PENALTY
        self.remembered = lru_cache(REMEMBERED)(self.count_word)

    def count_word(self, word: str) -> int:
        scores, counts = [0.0] + [-math.inf] * len(word), [0] * (len(word) + 1)
        done = 0

        def close(until: int) -> None:
            """Add the unknown characters that end up to a position."""
            for end in range(done + 1, until + 1):
                if word[end - 1] not in self.characters and scores[end - 1] + self.unknown > scores[end]:
                    scores[end] = scores[end - 1] + self.unknown
                    counts[end] = counts[end - 1] + len(word[end - 1].encode())

        for last, (length, score) in self.matches.iter(word):  # the longest match of an end comes first
            if last > done:
                close(last)
                done = last
            start = last + 1 - length
            if scores[start] + score > scores[last + 1]:
                scores[last + 1], counts[last + 1] = scores[start] + score, counts[start] + 1
        close(len(word))
        return counts[-1]

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        words = WORD.findall(SPACE + text.replace(" ", SPACE))
        return sum(self.remembered(word) if len(word) <= LONGEST_REMEMBERED else self.count_word(word)
                   for word in words)


@lru_cache(1)
def counter_of(model: bytes) -> TokenCounter:
    """One counter per Python worker."""
    return TokenCounter(ranked_vocabulary(model))


def token_count(model: bytes, text: str | Column = "text") -> Column:
    """The number of tokens of a text column, for a ranked vocabulary file."""
    @F.pandas_udf("long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = counter_of(model)
        for texts in batches:
            yield pd.Series([counter.count(text) for text in texts], dtype="int64")

    return counts(F.col(text) if isinstance(text, str) else text)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document."""
    return read_table(spark, folder, "documents").select("doc_id", token_count(read_model(model_path())).alias("n_tokens"))
