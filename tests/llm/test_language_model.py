import random
import zlib

import numpy as np

from lakeshore.llm.language_model import KNOWN, RecurrentModel, _put, _sums, document_scores, least_count


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    model = RecurrentModel(rng.integers(1, 50, 1024), hidden=4)
    model.weights = {name: w.astype(float) + rng.normal(0, 0.2, w.shape) for name, w in model.weights.items()}
    before, after = rng.integers(0, 90, (2, 5, 3))
    real, state = np.ones((5, 3)), rng.normal(0, 1, (3, 4))
    grads = model.window(before, after, real, state, True)[2]
    for name, w in model.weights.items():
        at = np.unravel_index(np.abs(grads[name]).argmax(), w.shape)
        w[at] += 1e-5
        more = -model.window(before, after, real, state, False)[0].sum()
        w[at] -= 2e-5
        less = -model.window(before, after, real, state, False)[0].sum()
        w[at] += 1e-5
        assert np.isclose((more - less) / 2e-5, grads[name][at], rtol=1e-4), name


def test_held_out_texts_score_above_word_counts(spark, tmp_path):
    rng = random.Random(2)
    rows = []
    for i in range(6000):
        at, words = rng.randrange(20), []
        for _ in range(60):
            at = (at * 3 + rng.choice((1, 2))) % 20
            words.append(f"W{at}")
        rows.append((i, " ".join(words)))
    rows += [(10_001, None), (10_002, ""), (None, "w1"), (5, "never seen")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = document_scores(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    held = [r for r in found if r.held_out]
    assert {r.doc_id for r in held} == {i for i, _ in rows if i is not None and zlib.crc32(str(i).encode()) % 5 == 1}
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)
    assert {r.n_tokens for r in found if r.doc_id in (10_001, 10_002)} == {1}


def test_known_words_grow_with_the_texts(spark):
    for distinct in (2_000, 20_000):
        counts = spark.range(1, distinct + 1).selectExpr("concat('w', id) as word", "100000 div id as c")
        sizes = [row.c for row in counts.collect()]
        least = least_count(counts, sum(sizes))
        known = [c for c in sizes if c >= least]
        assert sum(known) >= KNOWN * sum(sizes) > sum(c for c in sizes if c > least)
        assert len(known) > distinct / 4 and RecurrentModel(np.array(known)).side ** 3 >= len(known)
    once = spark.range(50).selectExpr("concat('w', id) as word", "1 as c")
    assert least_count(once, 50) == 2


def test_a_text_scores_the_same_beside_others():
    rng = np.random.default_rng(3)
    texts = [np.append(rng.integers(1, 90, n), 0) for n in (0, 700, 3, 50, 24, 1)]
    model = RecurrentModel(np.arange(90, 0, -1))
    model.learn(texts)
    assert np.allclose(model.read(texts), [model.read([text])[0] for text in texts], rtol=1e-4)


def test_a_long_text_does_not_hold_up_learning(monkeypatch):
    steps, real = [], RecurrentModel.window
    monkeypatch.setattr(RecurrentModel, "window", lambda self, before, *rest: steps.append(len(before)) or real(self, before, *rest))
    RecurrentModel(np.arange(90, 0, -1)).learn([np.append(np.ones(5_000, int), 0), *[np.array([5, 0])] * 500])
    assert sum(steps) < 500


def test_sums_of_long_and_short_runs_go_to_their_rows():
    rows = np.arange(24, dtype=np.float32).reshape(12, 2)
    for first in (np.array([0, 5]), np.array([0, 1, 2, 5, 6, 9])):
        sums = _sums(rows, first)
        assert np.array_equal(sums, [part.sum(0) for part in np.split(rows, first[1:])])
        table = np.zeros((20, 2), np.float32)
        _put(table, 2 * first, sums)
        assert np.array_equal(table[2 * first], sums) and table.sum() == rows.sum()
