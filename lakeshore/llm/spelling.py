"""Group spelling variants: which words differ by one code point, and which
frequent word a rare one stands for.

Words are found through an index of grams of variable length. A gram is two
code points long; where a gram is frequent among the words, it is extended by
the next code point, up to four. So the dictionary of grams holds long ones only
where short ones would be of little use. Every position of a word has one gram.

One edit changes only so many grams of a word (`affected`), so a word and a near
word of it have a gram in common among that number and one more of each one's
rarest grams, and only these lists are merged. One edit also leaves everything
before it, or everything behind it, as it was. So a list is kept apart by the
part of the word up to the common gram, or from there on. What the lists bring
together is compared letter by letter.

The work grows with the number of different words, not with the text: words are
counted before anything is shuffled, and no list is cut off.

Odd input: a NULL text has no words. Repeated documents count as often as they
occur. Ties between forms go to the word that is first in code-point order.
Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.common import cut

SHORTEST_GRAM, LONGEST_GRAM = 2, 4

#: With fewer code points, one edit could change every gram of a word.
SHORTEST_WORD = SHORTEST_GRAM + LONGEST_GRAM

#: A gram is frequent above this share of all grams; so at most this many times
#: the number of gram lengths are frequent, whatever the number of words.
FREQUENT = 1 / 20_000

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_counts(docs: DataFrame, text: str = "text", min_count: int = 5) -> DataFrame:
    """(word, n) for maximal runs of Latin letters, A to Z in lower case, with at
    least SHORTEST_WORD code points and `min_count` occurrences."""
    runs = (docs.select(F.explode(F.split(text, "[^A-Za-zÀ-ÿ]+")).alias("run"))
            .where(F.length("run") >= SHORTEST_WORD).groupBy("run").agg(F.count("*").alias("n")))
    return (runs.groupBy(F.translate("run", CAPITALS, CAPITALS.lower()).alias("word")).agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


def gram_at(word: str, start: int, frequent: dict[str, int]) -> str:
    """The gram of a position: as short as it can be without being frequent."""
    end = start + SHORTEST_GRAM
    while end < min(len(word), start + LONGEST_GRAM) and word[start:end] in frequent:
        end += 1
    return word[start:end]


def affected(word: str, grams: list[str], frequent: dict[str, int]) -> int:
    """The most grams that one edit of the word can change.

    An edit at a code point, or right before it, leaves later grams alone. It
    changes those that hold the code point, and those that end right before it
    only for want of a next one, or where another next one may follow."""
    most = 0
    for at in range(len(word) + 1):
        changed = 0
        for start in range(max(0, at - LONGEST_GRAM), min(at + 1, len(grams))):
            end = start + len(grams[start])
            grows = end == at and len(grams[start]) < LONGEST_GRAM and grams[start] in frequent
            changed += end > at or grows
        most = max(most, changed)
    return most


def list_keys(word: str, frequent: dict[str, int]) -> list[str]:
    """The lists that a word is entered in, and looked up in."""
    grams = [gram_at(word, start, frequent) for start in range(len(word) - SHORTEST_GRAM + 1)]
    rarest = sorted(range(len(grams)), key=lambda start: (frequent.get(grams[start], 0), grams[start], start))
    keys = []
    for start in rarest[:affected(word, grams, frequent) + 1]:
        keys += [f"{word[:start + len(grams[start])]}<{len(grams[start])}", f"{len(grams[start])}>{word[start:]}"]
    return keys


def frequent_grams(words: DataFrame, share: float = FREQUENT) -> dict[str, int]:
    """How often each frequent gram occurs in the different words. There are at
    most 3 / `share` of them."""
    def grams_of(width: int):
        starts = F.sequence(F.lit(1), F.length("word") - width + 1)
        return F.transform(starts, lambda start: F.substr("word", start, F.lit(width)))

    grams = F.flatten(F.array(*map(grams_of, range(SHORTEST_GRAM, LONGEST_GRAM + 1))))
    counts = words.select(F.explode(grams).alias("gram")).groupBy("gram").agg(F.count("*").alias("n"))
    total = words.agg(F.sum(F.length("word") - SHORTEST_GRAM + 1)).first()[0] or 0
    return {row.gram: row.n for row in counts.where(F.col("n") > total * share).collect()}


def near_words(words: DataFrame, share: float = FREQUENT) -> DataFrame:
    """(word, near, near_n): every two words of `words` (word, n) that differ by
    exactly one inserted, deleted or replaced code point, in both directions."""
    frequent = frequent_grams(words, share)

    @F.pandas_udf("array<string>")
    def keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([list_keys(word, frequent) for word in batch], dtype=object)

    lists = cut(words.select("word", "n", F.explode(keys("word")).alias("key")))
    other = lists.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    return (lists.join(other, "key")
            .where((F.abs(F.length("word") - F.length("near")) <= 1) & (F.levenshtein("word", "near", 1) == 1))
            .select("word", "near", "near_n").distinct())


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, form) -> (word, root), the end of the chain that starts at the word.
    Every pass doubles the part of the chain that is known."""
    links = cut(forms.select("word", F.col("form").alias("root")))
    while True:
        step = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = cut(links.join(step, "root", "left").select("word", "root", "further"))
        if moved.where("further is not null").isEmpty():
            return links
        links = moved.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(words: DataFrame, times: int = 5, share: float = FREQUENT) -> DataFrame:
    """For every row of `words` (word, n): its form, which is the most frequent
    near word if that is at least `times` as frequent, the root that forms lead
    to, the number of near words and the form's frequency."""
    if words.where(F.length("word") < SHORTEST_WORD).limit(1).count():
        raise ValueError(f"words need {SHORTEST_WORD} code points at least")
    # The greatest n, then the smallest word: a minimum of (-n, word).
    best = (near_words(words, share).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    fits = -F.col("best.less") >= times * F.col("n")
    variants = cut(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(fits, F.col("best.near")).alias("form"),
        F.when(fits, -F.col("best.less")).alias("form_n")))
    roots = last_forms(variants.where("form is not null"))
    return (variants.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
