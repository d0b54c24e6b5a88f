import random
from collections import Counter

from lakeshore.llm import decontamination as clean


def plain_leaks(text, items):
    """Items with a window of their length that is similar enough, by trying all."""
    words, found = clean.words_of(text), set()
    for key, item in items:
        own = clean.words_of(item)
        if len(own) < 5 or len(words) < 5:
            continue
        bag = Counter(zip(*(own[i:] for i in range(5))))
        size = min(len(own), len(words))
        for at in range(len(words) - size + 1):
            window = Counter(zip(*(words[at:at + size][i:] for i in range(5))))
            if (bag & window).total() >= 0.8 * (bag | window).total():
                found.add(key)
    return found


def made_up(seed, n=60):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(120)]
    items = [(i, " ".join(rng.choice(words) for _ in range(rng.randint(3, 60)))) for i in range(30)]
    texts = []
    for _ in range(n):
        text = [rng.choice(words) for _ in range(rng.randint(0, 200))]
        for _ in range(rng.randint(0, 2)):
            leak = rng.choice(items)[1].split()
            for _ in range(rng.randint(0, 3)):  # some copies stay similar enough, others do not
                leak[rng.randrange(len(leak))] = rng.choice(words)
            at = rng.randint(0, len(text))
            text[at:at] = leak
        texts.append(" ".join(text))
    return items, texts


def test_leaks_match_trying_every_window():
    for seed in range(4):
        items, texts = made_up(seed)
        index = clean.BenchmarkIndex(items)
        for text in texts:
            assert {leak[0] for leak in index.leaks(text)} == plain_leaks(text, items)


def test_case_and_punctuation_do_not_hide_a_leak():
    item = "Which of these planets is closest to the sun, and why is that so?"
    index = clean.BenchmarkIndex([(1, item)])
    text = "Before. WHICH of these planets: is closest\nto the sun - and why is that so! After all."
    assert index.leaks(text) == [(1, 1.0, 1, 14)]
    assert index.leaks("The planets are close to the sun and that is why it is so.") == []


def test_all_texts_of_a_repeated_item_id_are_compared():
    first, second = "one two three four five six seven", "red green blue white black grey pink"
    index = clean.BenchmarkIndex([(1, first), (1, second)])
    assert [leak[0] for leak in index.leaks(first)] == [leak[0] for leak in index.leaks(second)] == [1]


def test_blocks_and_odd_rows(spark):
    items, texts = made_up(9)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(900, None), (901, ""), (None, texts[0])],
                                 "doc_id long, text string")
    bench = spark.createDataFrame(items + [(77, None), (None, texts[0]), (78, "")] + items[:3],
                                  "item_id long, text string")
    expected = {(i, key) for i, t in enumerate(texts) for key in plain_leaks(t, items)}
    column = clean.benchmark_leaks(bench, block_items=7)
    got = {(r.doc_id, leak.item_id) for r in docs.select("doc_id", column.alias("leaks")).collect() for leak in r.leaks}
    assert {pair for pair in got if pair[0] is not None} == expected
    left = clean.drop_leaks(docs.withColumn("item_id", docs.doc_id), bench)
    assert left.columns == ["doc_id", "text", "item_id"]
    dirty = {i for i, _ in expected}
    assert {r.doc_id for r in left.collect()} - {None} == {900, 901} | set(range(len(texts))) - dirty
    assert clean.drop_leaks(docs, bench.limit(0)).count() == docs.count()
