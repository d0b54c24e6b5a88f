"""Texts to token ids and back, as a SentencePiece merge vocabulary defines them.

Merging starts from single characters and joins, again and again, the pair that
makes the best-ranked piece, leftmost first. Its result has a useful property:
a row of pieces is the encoding of its text exactly when every two neighbours
are (`compatible`). So each prefix of a text has one last piece, which is found
among the vocabulary's matches that end there, and the ids follow by walking
back from the end. The work grows with the length of the text, whatever it is.

No piece of such a vocabulary has a space after another character, so a text is
encoded word by word, and common words are remembered.

Odd input: NULL counts as empty, whose encoding is the end id alone. Characters
outside the vocabulary become their UTF-8 bytes.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import read_table

MODEL_FILE = "piece_bpe_32k.model"

#: How a vocabulary writes a space.
SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")

#: Words and pairs remembered per Python worker, and the longest such word.
REMEMBERED = 500_000
LONGEST_REMEMBERED = 40

#: What an encoder remembers, some 70 MB: the ids of words, kept as bytes, and
#: whether two pieces may be neighbours.
REMEMBERED_WORDS = 300_000
REMEMBERED_PAIRS = 100_000


def model_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def text_pieces(processor: sentencepiece.SentencePieceProcessor) -> dict[str, int]:
    """Piece -> id, without control, unknown and byte pieces."""
    return {processor.id_to_piece(i): i for i in range(processor.get_piece_size())
            if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i))}


class PieceEncoder:
    """`model` is the content of a merge-type SentencePiece model file."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.ids = text_pieces(self.processor)
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids):
            raise ValueError("a piece of the vocabulary spans two words")
        self.ranks = {piece: -self.processor.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [self.processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        self.matches = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) > 1 and self.merge(piece) == [piece]:
                self.matches.add_word(piece, piece)
        self.matches.make_automaton()
        self.compatible = lru_cache(REMEMBERED_PAIRS)(lambda left, right: self.merge(left + right) == [left, right])
        self.known: dict[str, bytes] = {}
        self.end = np.int32(self.processor.eos_id()).tobytes()

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text, by the definition of merging."""
        parts = list(text)
        while True:
            joins = [(self.ranks[pair], at) for at in range(len(parts) - 1)
                     if (pair := parts[at] + parts[at + 1]) in self.ranks]
            if not joins:
                return parts
            at = min(joins)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def last_pieces(self, word: str) -> list[str]:
        """For every prefix of a word the last piece of its encoding."""
        last: list[str] = list(word)
        ends: dict[int, list[str]] = {}
        for end, piece in self.matches.iter(word):
            ends.setdefault(end, []).append(piece)
        for end, pieces in sorted(ends.items()):
            for piece in pieces:
                before = end - len(piece)
                if before < 0 or self.compatible(last[before], piece):
                    last[end] = piece
                    break
        return last

    def encode_word(self, word: str) -> tuple[int, ...]:
        last, end, found = self.last_pieces(word), len(word) - 1, []
        while end >= 0:
            piece = last[end]
            end -= len(piece)
            if piece in self.ids:
                found.append(self.ids[piece])
            else:
                found += [self.bytes[value] for value in reversed(piece.encode())]
        return tuple(reversed(found))

    def word_ids(self, word: str) -> bytes:
        """The ids of a word as 32-bit numbers."""
        ids = self.known.get(word)
        if ids is None:
            ids = array("i", self.encode_word(word)).tobytes()
            if len(word) <= LONGEST_REMEMBERED:
                if len(self.known) >= REMEMBERED_WORDS:
                    self.known.clear()
                self.known[word] = ids
        return ids

    def encode_array(self, text: str | None) -> np.ndarray:
        """All ids of a text and the end id."""
        words = WORD.findall(SPACE + text.replace(" ", SPACE)) if text else []
        return np.frombuffer(b"".join([*map(self.word_ids, words), self.end]), np.int32)

    def encode(self, text: str | None) -> list[int]:
        return self.encode_array(text).tolist()

    def decode(self, ids) -> str:
        return self.processor.decode([int(i) for i in ids])


@lru_cache(1)
def encoder_of(model: bytes) -> PieceEncoder:
    """One encoder per Python worker."""
    return PieceEncoder(model)


def token_ids(model: bytes, text: str | Column = "text") -> Column:
    """An array of the ids of a text column, the end id last."""
    @F.pandas_udf("array<int>")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = encoder_of(model)
        for texts in batches:
            yield pd.Series([encoder.encode_array(text) for text in texts], dtype=object)

    return encoded(F.col(text) if isinstance(text, str) else text)


def text_of_ids(model: bytes, ids: str | Column) -> Column:
    """The text of a column of id arrays; NULL stays NULL."""
    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = encoder_of(model)
        for rows in batches:
            yield pd.Series([None if row is None else encoder.processor.decode(row.tolist()) for row in rows],
                            dtype=object)

    return decoded(F.col(ids) if isinstance(ids, str) else ids)


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """The documents with their ids in `token_ids`."""
    return docs.withColumn("token_ids", token_ids(model))


def round_trip(model: bytes, text: str | Column = "text") -> Column:
    """A struct of the number of a text's ids, the SHA-256 of the ids joined by
    spaces, and that of the text that they decode to."""
    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def tripped(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = encoder_of(model)
        for texts in batches:
            rows = []
            for ids in map(encoder.encode, texts):
                rows.append((len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                             sha256(encoder.processor.decode(ids).encode()).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return tripped(F.col(text) if isinstance(text, str) else text)


def document_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number of ids, and digests of the ids and of the text
    that they decode to."""
    trips = read_table(spark, folder, "documents").select("doc_id", round_trip(read_model(model_path())).alias("trip"))
    return trips.select("doc_id", "trip.*")
