import random
import re
from math import comb

import numpy as np
import pytest

from lakeshore.llm import quality_rules as rules

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def plain_counts(text):
    """The counts of one text, written out slowly."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines, same = [], 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            same += line in lines
            lines.append(line)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), same, len(covered))


def test_counts_match_a_slow_count():
    rng = random.Random(1)
    texts = [None, "", " \n\t", "é b c", "a|b <x>\n\na|b <x>\n a|b <x>"]
    for _ in range(150):
        texts.append("".join(rng.choice(["a", "b", "ö", "#", " ", " ", "\n", "\x0b", "\x85"])
                             for _ in range(rng.randint(1, 120))))
    for text in texts:
        assert rules.measure(None if text is None else text.encode())[:5] == plain_counts(text), text


def test_binomial_bound_is_exact():
    for n, k, p in ((50, 0, 0.1), (200, 3, 0.05), (1000, 4, 0.01)):
        exact = sum(comb(n, i) * p**i * (1 - p)**(n - i) for i in range(k + 1))
        assert rules.at_most(k, n, p) == pytest.approx(exact, rel=1e-9)
    assert rules.at_most(10, 100, 0.1) == 1.0


def test_cutoffs_keep_their_promise():
    """Over many draws, the true loss exceeds the bound less often than allowed."""
    rng = np.random.default_rng(3)
    broken = 0
    for _ in range(300):
        good = np.bincount(np.minimum(rng.geometric(0.12, 3000), rules.GRID), minlength=rules.GRID + 1)
        bad = np.bincount(rng.integers(20, rules.GRID, 3000), minlength=rules.GRID + 1)
        cell = rules.choose_cutoff(good, bad, most_lost=0.05, level=0.05, good_weight=0.0)
        broken += 0.88 ** (cell - 1) > 0.05  # the chance of a geometric value of at least `cell`
        assert cell <= rules.GRID
    assert broken <= 300 * 0.08


def labelled(spark, n=700):
    """Made-up good texts of distinct words, and bad ones full of symbols."""
    rng = random.Random(5)
    rows, labels = [], []
    for i in range(n):
        bad = i % 7 == 0
        words = [f"w{rng.randint(0, 10**6)}" + ("&&&" if bad else "") for _ in range(40)]
        rows.append((i, " ".join(words), "en", "s", 0))
        labels.append((i, 0 if bad else 1, 0))
    return (spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def test_bad_texts_go_and_good_ones_stay(spark):
    docs, labels = labelled(spark)
    kept = {r.doc_id for r in rules.keep_good(docs, labels).collect()}
    assert kept == {i for i in range(700) if i % 7}


def test_odd_rows(spark):
    docs, labels = labelled(spark)
    odd = spark.createDataFrame([(9001, None, "en", None, None), (9002, "", None, "s", 0), (9003, "a " * 50, None, "s", 0),
                                 (None, " ".join(map(str, range(50))), None, "s", 0),
                                 (9004, " ".join(map(str, range(50))), "xx", "s", 0)] * 2, DOCS)
    result = rules.keep_good(docs.unionByName(odd).withColumn("kept", docs.lang), labels)
    assert result.columns == docs.columns + ["kept"]
    assert {r.kept for r in result.collect()} == {"en", "xx", None}
    kept = [r.doc_id for r in result.collect() if r.doc_id is None or r.doc_id > 9000]
    assert sorted(kept, key=str) == [9004, 9004, None, None]
    assert rules.keep_good(docs.limit(0), labels.limit(0)).count() == 0
