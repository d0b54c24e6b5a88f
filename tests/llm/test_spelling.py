import random

import pytest

from lakeshore.llm import spelling


def one_edit(a, b):
    """Whether two words differ by exactly one edit, by trying all of them."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(counts, times=5):
    """The result for {word: n}, by comparing all words with each other."""
    near = {a: [b for b in counts if one_edit(a, b)] for a in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= times * counts[word] else None
    rows = []
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return sorted(rows)


def made_up_counts(seed, n):
    """Words of few syllables, so that many are near each other and share grams."""
    rng = random.Random(seed)
    counts = {}
    while len(counts) < n:
        if counts and rng.random() < 0.7:
            word = rng.choice(list(counts))
            at = rng.randint(0, len(word))
            word = word[:at] + rng.choice(["", "a", "t", "ß"]) + word[at + rng.randint(0, 1):]
        else:
            word = "".join(rng.choices(["tion", "th", "en", "é", "a", "aa", "er", "t"], k=rng.randint(3, 7)))
        if len(word) >= spelling.SHORTEST_WORD:
            counts[word] = int(10 ** rng.uniform(0.7, 4))
    return counts


@pytest.mark.parametrize("share", [1e-9, 1 / 200, 1.0])
def test_near_words_share_a_list(share):
    """The bound on changed grams holds, whichever grams are frequent."""
    words = list(made_up_counts(3, 500))
    grams = [w[i:i + k] for w in words for k in (2, 3, 4) for i in range(len(w) - k + 1)]
    frequent = {g: n for g in set(grams) if (n := grams.count(g)) > share * len(grams)}
    keys = {w: set(spelling.list_keys(w, frequent)) for w in words}
    pairs = [(a, b) for a in words for b in words if one_edit(a, b)]
    assert len(pairs) > 100 and all(keys[a] & keys[b] for a, b in pairs)


def test_variants_match_a_comparison_of_all_words(spark):
    counts = made_up_counts(4, 400)
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert sorted(map(tuple, spelling.spelling_variants(words, share=1 / 500).collect())) == plain_variants(counts)


def test_odd_documents(spark):
    # Made-up words; "letters" is frequent, its misspelling rare.
    rows = [(None,), ("",), ("short it is",), ("Letters " * 30 + "lettrs! " * 5 + "rarely",), ("létters LÉTTERS-létters",)] * 2
    docs = spark.createDataFrame(rows, "text string").selectExpr("text", "1 AS n", "'x' AS word")
    found = spelling.spelling_variants(spelling.word_counts(docs))
    # É is no letter that is put in lower case, so two different words of three and one pairs remain.
    assert sorted(map(tuple, found.collect())) == [("letters", None, "letters", 60, 1, None),
                                                   ("lettrs", "letters", "letters", 10, 1, 60)]
    assert spelling.spelling_variants(spelling.word_counts(docs.limit(0))).count() == 0
    long = spark.createDataFrame([("x" * 3_000_000 + " word" * 200_000,)] * 5, "text string")
    assert spelling.word_counts(long).count() == 1
    with pytest.raises(ValueError, match="code points"):
        spelling.spelling_variants(spark.createDataFrame([("abc", 9)], "word string, n long"))
