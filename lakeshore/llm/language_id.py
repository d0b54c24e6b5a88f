"""Which language a text is in: first its family, then the language in it.

Families differ clearly, related languages do not, so the two questions get
classifiers of their own. For every two families, and for every two languages
of a family, a linear support vector machine is trained on letter groups of two
to four code points, word edges included. A family or language scores its mean
probability over its duels; the best one wins, and equal ones go to the first
name. A text's score is the product of both steps.

Training takes about `per_language` different texts of each language, chosen by
their hash, however many there are; copies count once.

Odd input: a text that is NULL or has no letter is `und` with score 0. Labelled
texts with a NULL language or without letters are ignored. Without any labelled
text everything is `und`; with one language only, every text with a letter is in
it. Languages that FAMILIES does not list are families of their own. Repeated
rows and other columns stay as they are; a column named like the result is
refused.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import cut, read_table

UNDETERMINED = "und"

#: ISO 639-1 codes by language family.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca co es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu se",
    "turkic": "az kk ky tk tr tt ug uz",
    "iranian": "fa ku ps tg",
    "indic": "as bn gu hi mr ne or pa sa sd si ur",
    "dravidian": "kn ml ta te",
    "semitic": "am ar he mt",
    "austronesian": "id jv mg ms su tl",
}

#: Cells that letter groups are hashed to.
CELLS_LOG2 = 13
WIDTHS = (2, 3, 4)

#: Code points read at once, so that memory does not grow with a text. The end
#: of such a piece counts as a word edge.
PIECE = 1 << 20

#: Texts per matrix product.
BLOCK = 256


def family_of(lang: str) -> str:
    """The family's name, or the language itself where none is listed."""
    code = lang.lower().replace("_", "-").split("-")[0]
    return next((family for family, codes in FAMILIES.items() if code in codes.split()), lang)


@lru_cache(1)
def letters() -> np.ndarray:
    """For every code point whether it is a letter."""
    return np.fromiter((chr(point).isalpha() for point in range(0x110000)), bool, 0x110000)


def profile(text: str | None) -> np.ndarray | None:
    """The letter groups of a text as a vector of length 1; None without letters."""
    counts = np.zeros(1 << CELLS_LOG2)
    for start in range(0, len(text or ""), PIECE):
        piece = " " + text[start:start + PIECE].lower() + " "
        points = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        letter = letters()[points]
        points[~letter] = 0
        used = letter.copy()  # letters, and one edge on either side of a word
        used[:-1] |= letter[1:]
        used[1:] |= letter[:-1]
        points = points[used]
        groups = points
        for width in range(2, max(WIDTHS) + 1):
            groups = groups[:-1] * np.uint64(0x100000001B3) + points[width - 1:]
            if width in WIDTHS:
                cells = (groups * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - CELLS_LOG2)
                counts += np.bincount(cells.astype(np.int64), minlength=len(counts))
    if not counts.any():
        return None
    counts = np.sqrt(counts)
    return (counts / np.linalg.norm(counts)).astype(np.float32)


def train_duel(vectors: np.ndarray, signs: np.ndarray, cost: float = 10.0, passes: int = 30) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, the
    last one for the constant 1, by coordinate descent in the dual."""
    vectors = np.hstack([vectors, np.ones((len(vectors), 1), np.float32)])
    weights = np.zeros(vectors.shape[1], np.float32)
    shares = np.zeros(len(vectors))
    # Each side weighs the same, whatever its number of texts.
    costs = cost * len(signs) / 2 / np.where(signs > 0, (signs > 0).sum(), (signs < 0).sum())
    lengths = np.einsum("ij,ij->i", vectors, vectors) + 0.5 / costs
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(vectors)):
            slope = signs[i] * float(weights @ vectors[i]) - 1 + shares[i] * 0.5 / costs[i]
            share = max(0.0, shares[i] - slope / lengths[i])
            if share != shares[i]:
                weights += np.float32((share - shares[i]) * signs[i]) * vectors[i]
                shares[i] = share
    return weights


@dataclass(frozen=True)
class Contest:
    """Names that compete, and a weight vector for every two of them in order."""

    names: tuple[str, ...]
    weights: np.ndarray | None

    def decide(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per vector the place of the best name, and its score."""
        if len(self.names) == 1:
            return np.zeros(len(vectors), int), np.ones(len(vectors))
        margins = vectors @ self.weights[:, :-1].T + self.weights[:, -1]
        first = 1 / (1 + np.exp(-4.0 * margins))
        totals = np.zeros((len(vectors), len(self.names)))
        for duel, (a, b) in enumerate(combinations(range(len(self.names)), 2)):
            totals[:, a] += first[:, duel]
            totals[:, b] += 1 - first[:, duel]
        best = totals.argmax(axis=1)
        return best, totals[np.arange(len(vectors)), best] / (len(self.names) - 1)


@dataclass(frozen=True)
class LanguageModel:
    """One contest between families, and one within each of them."""

    families: Contest | None
    languages: dict[str, Contest]

    def identify(self, texts) -> list[tuple[str, float]]:
        """(language, score) of every text."""
        found: list[tuple[str, float]] = [(UNDETERMINED, 0.0)] * len(texts)
        if self.families is None:
            return found
        for start in range(0, len(texts), BLOCK):
            profiles = {i: vector for i in range(start, min(start + BLOCK, len(texts)))
                        if (vector := profile(texts[i])) is not None}
            if not profiles:
                continue
            rows, vectors = np.array(list(profiles)), np.array(list(profiles.values()))
            families, sure = self.families.decide(vectors)
            for family in np.unique(families):
                own = np.flatnonzero(families == family)
                contest = self.languages[self.families.names[family]]
                best, score = contest.decide(vectors[own])
                for row, place, value in zip(rows[own], best, score * sure[own]):
                    found[row] = (contest.names[place], float(value))
        return found


def training_texts(labelled: DataFrame, text: str, lang: str, per_language: int) -> DataFrame:
    """(lang, text, part): about `per_language` different texts of each language,
    `part` being a text's place in a random order, from 0 to 1."""
    known = (labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
             .where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
             .withColumn("hash", F.xxhash64("text")))
    sizes = known.groupBy("lang").agg(F.approx_count_distinct("hash").alias("n"))  # one row per language
    part = F.pmod("hash", F.lit(1 << 30)) / (1 << 30) * F.col("n") / per_language
    return (known.join(F.broadcast(sizes), "lang").withColumn("part", part).where("part < 1")
            .dropDuplicates(["lang", "hash"]).select("lang", "text", "part"))


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 1000) -> LanguageModel:
    """Train on a bounded number of texts; every duel is trained in a task of its own."""
    texts = cut(training_texts(labelled, text, lang, per_language))
    members: dict[str, list[str]] = {}
    for row in texts.select("lang").distinct().orderBy("lang").collect():  # one row per language
        members.setdefault(family_of(row.lang), []).append(row.lang)
    if not members:
        return LanguageModel(None, {})
    families = tuple(sorted(members))
    # A duel is named by its contest ('' for that of the families) and its place in it.
    sides = [("", duel, lang, sign, 1.0 / len(members[family]))
             for duel, pair in enumerate(combinations(families, 2))
             for family, sign in zip(pair, (1, -1)) for lang in members[family]]
    sides += [(family, duel, lang, sign, 1.0) for family in families
              for duel, pair in enumerate(combinations(members[family], 2)) for lang, sign in zip(pair, (1, -1))]
    weights: dict[str, list[np.ndarray]] = {}
    if sides:
        spark = labelled.sparkSession
        duels = spark.createDataFrame(sides, "contest string, duel int, lang string, sign int, share double")

        def train(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values(["sign", "text"])
            vectors = np.array([profile(text) for text in rows["text"]])
            trained = train_duel(vectors, rows["sign"].to_numpy())
            return pd.DataFrame({"contest": rows["contest"].iloc[:1].to_list(), "duel": rows["duel"].iloc[:1].to_list(),
                                 "weights": [trained.tobytes()]})

        trained = (texts.join(F.broadcast(duels), "lang").where("part < share").groupBy("contest", "duel")
                   .applyInPandas(train, "contest string, duel int, weights binary"))
        for row in sorted(trained.collect(), key=lambda row: (row.contest, row.duel)):  # one row per duel
            weights.setdefault(row.contest, []).append(np.frombuffer(row.weights, np.float32))
    contests = {name: np.array(rows) for name, rows in weights.items()}
    return LanguageModel(Contest(families, contests.get("")),
                         {family: Contest(tuple(members[family]), contests.get(family)) for family in families})


def language_of(model: LanguageModel, text: str | Column = "text") -> Column:
    """A struct (lang, score) of a text column."""
    @F.pandas_udf("lang string, score double")
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(model.identify(texts.to_list()), columns=["lang", "score"])

    return identified(F.col(text) if isinstance(text, str) else text)


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text", name: str = "language") -> DataFrame:
    """The documents with a struct (lang, score) in the new column `name`."""
    if name.lower() in (column.lower() for column in docs.columns):
        raise ValueError(f"there is a column {name} already")
    return docs.withColumn(name, language_of(model, text))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document. A quarter of them, by the
    checksum of their ids, is held out from training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit(docs.where(~held_out))
    found = with_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score")
