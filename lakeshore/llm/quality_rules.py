"""Quality rules with risk-controlled cutoffs.

Every text gets counts of words, symbols and repetition. A fixed base rule
rejects texts that are very short or mostly repeat themselves. Further rules
reject a text when one of its shares (symbols, capitals, sameness, ...)
reaches a cutoff, and those cutoffs come from labelled texts: per stratum (the
language) and rule, cutoffs are tried from lenient to strict for as long as an
exact binomial test shows that at most `most_lost` of good texts would be
rejected. Trying in a fixed order needs no correction within a rule; the error
level is divided by the number of rules and strata (Bonferroni), so all
guarantees hold together with probability 1 - `error`. Among the certified
cutoffs the one that separates the labelled texts best is used.

Odd input: a NULL text has no words and fails the base rule. A NULL stratum is
a stratum of its own. A stratum without enough labels gets no cutoffs, and its
texts are judged by the base rule alone. Labels with a NULL id or quality are
ignored; repeated labels of one text count once, as bad if any says so.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import code_points, cut, measured, read_table

SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Words of a window that counts as repeated when the text has it twice.
REPEAT_SPAN = 8

#: Each is a share between 0 and 1, and worse when larger.
RULES = ("symbol_share", "capital_share", "sameness", "repeat_share", "line_repeat_share")

#: Cutoffs tried are multiples of 1 / GRID.
GRID = 64

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            + ", ".join(f"{rule} double" for rule in RULES))


def repeated_words(words: list[bytes], span: int = REPEAT_SPAN) -> int:
    """Words inside windows of `span` words that occur more than once.

    Windows get exact numbers by doubling: a window is the pair of two
    shorter, already numbered windows that cover it."""
    numbers = dict(zip(dict.fromkeys(words), range(len(words))))
    if len(words) <= span or len(numbers) == len(words):
        return 0
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    width = 1
    while width < span:
        step = min(width, span - width)
        pairs = ids[:-step] * (int(ids.max()) + 1) + ids[step:]
        ids = np.unique(pairs, return_inverse=True)[1]
        width += step
    starts = np.flatnonzero(np.bincount(ids)[ids] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + span] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def measure(data: bytes | None) -> tuple:
    """The columns of MEASURES for one UTF-8 text; words are separated by
    ASCII white space."""
    words = (data or b"").split()
    if not words:
        return (0,) * 5 + (0.0,) * len(RULES)
    joined = b"".join(words)
    chars = code_points(joined)
    symbols = len(joined) - len(joined.translate(None, SYMBOLS))
    capitals = len(joined) - len(joined.translate(None, CAPITALS))
    lines = [line for line in data.split(b"\n") if line.strip()]
    same_lines = len(lines) - len(set(lines))
    repeats = repeated_words(words)
    n = len(words)
    return (n, chars, symbols, same_lines, repeats,
            symbols / chars, capitals / chars, 1 - len(set(words)) / n, repeats / n, same_lines / len(lines))


def text_measures(text: str | Column = "text") -> Column:
    """A struct of the counts and shares of a text column."""
    @F.pandas_udf(MEASURES)
    def measures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in MEASURES.split(", ")]
        for texts in batches:
            yield pd.DataFrame([measure(data) for data in texts], columns=names)

    return measures((F.col(text) if isinstance(text, str) else text).cast("binary"))


def base_failed(m: Column) -> Column:
    """Fewer than 20 words, or over 30 % of the words in repeated windows."""
    return (m.n_words < 20) | (100 * m.n_repeat_words > 30 * m.n_words)


def at_most(k: int, n: int, p: float) -> float:
    """P(X <= k) for X binomial with n draws of probability p."""
    if k >= n * p:
        return 1.0  # no use to the test: the observed share is no smaller than p
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
                    + k * math.log(p) + (n - k) * math.log1p(-p))
    total = 0.0
    while k >= 0 and term > total * 1e-17:
        total += term
        term *= k * (1 - p) / ((n - k + 1) * p)
        k -= 1
    return total


def choose_cutoff(good: np.ndarray, bad: np.ndarray, most_lost: float, level: float,
                  good_weight: float = 10.0) -> int:
    """The cell from which on a rule rejects; GRID + 1 switches it off.

    `good` and `bad` count labelled texts per cell. A lost good text weighs
    `good_weight` times its share against the share of bad texts caught."""
    n_good, n_bad = int(good.sum()), max(1, int(bad.sum()))
    best, gain, lost, caught = GRID + 1, 0.0, 0, 0
    for cell in range(GRID, 0, -1):
        lost += int(good[cell])
        caught += int(bad[cell])
        if not n_good or at_most(lost, n_good, most_lost) > level:
            break
        if caught / n_bad - good_weight * lost / n_good > gain + 1e-12:
            best, gain = cell, caught / n_bad - good_weight * lost / n_good
    return best


def fit_cutoffs(scored: DataFrame, labels: DataFrame, stratum: str = "lang", key: str = "doc_id",
                most_lost: float = 0.01, error: float = 0.05) -> DataFrame:
    """One row per stratum (`stratum`, and a cell for every rule).

    `scored` has the key, the stratum and a `measures` struct. Only histograms
    leave the executors' scans: GRID + 1 cells per stratum and rule."""
    quality = (labels.where(F.col(key).isNotNull() & F.col("quality").isNotNull())
               .groupBy(key).agg(F.min("quality").alias("quality")))
    cells = F.explode(F.array(*[
        F.struct(F.lit(i).alias("rule"), F.floor(F.col(f"measures.{rule}") * GRID).cast("int").alias("cell"))
        for i, rule in enumerate(RULES)]))
    histogram = cut(scored.where(~base_failed(F.col("measures"))).join(quality, key)
                    .select(F.col(stratum).alias("stratum"), "quality", cells.alias("at"))
                    .groupBy("stratum", "at.rule", "at.cell")
                    .agg(F.count_if(F.col("quality") > 0).alias("good"), F.count_if(F.col("quality") <= 0).alias("bad")))
    level = error / max(1, histogram.select("stratum").distinct().count() * len(RULES))

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        chosen = {"stratum": rows["stratum"].iloc[:1].reset_index(drop=True)}
        for i, rule in enumerate(RULES):
            good, bad = np.zeros(GRID + 1, np.int64), np.zeros(GRID + 1, np.int64)
            own = rows[rows["rule"] == i]
            good[own["cell"]], bad[own["cell"]] = own["good"], own["bad"]
            chosen[rule] = [choose_cutoff(good, bad, most_lost, level)]
        return pd.DataFrame(chosen)

    return histogram.groupBy("stratum").applyInPandas(
        choose, "stratum string, " + ", ".join(f"{rule} int" for rule in RULES))


def judge(scored: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Adds `base_failed` and `kept` to rows with a `measures` struct."""
    limits = measured(cutoffs.select(F.col("stratum").alias("_stratum"), F.struct(*RULES).alias("_limits")))
    failed = base_failed(F.col("measures"))
    rejected = F.lit(False)
    for rule in RULES:
        cell = F.floor(F.col(f"measures.{rule}") * GRID)
        rejected = rejected | F.coalesce(cell >= F.col(f"_limits.{rule}"), F.lit(False))
    return (scored.join(limits, F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
            .withColumns({"base_failed": failed, "kept": ~failed & ~rejected})
            .drop("_stratum", "_limits"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document, with cutoffs from `labels`."""
    scored = cut(read_table(spark, folder, "documents")
                 .select("doc_id", "lang", text_measures().alias("measures")))
    judged = judge(scored, fit_cutoffs(scored, read_table(spark, folder, "labels")))
    return judged.select("doc_id", "measures.n_words", "measures.word_chars", "measures.n_symbols",
                         "measures.n_dup_lines", "measures.n_repeat_words", "base_failed", "kept")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their columns, whatever those are named.
    Texts are read twice, to fit and to judge, and never shuffled."""
    measures = text_measures().alias("measures")
    cutoffs = fit_cutoffs(docs.select("doc_id", "lang", measures), labels)
    scored = docs.select(F.struct("*").alias("document"), "lang", measures)
    return judge(scored, cutoffs).where("kept").select("document.*")
