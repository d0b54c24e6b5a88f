import os
import random

import numpy as np
import pytest

from lakeshore.llm import language_id as ident
from lakeshore.llm.common import read_table

#: Words of made-up languages; the first two are close relatives.
WORDS = {"en": "the thing is that it was here and there with them", "de": "the thang is thot it wus hera und thera with tham",
         "fr": "le chose est que je suis ici avec la maison", "xx": "zu kro mbe ta nko lu pwa ngi zzo"}


def made_up(n, seed=1):
    rng = random.Random(seed)
    return [(f"{lang}{i}", " ".join(rng.choices(words.split(), k=rng.randint(8, 40))), lang)
            for lang, words in WORDS.items() for i in range(n)]


def test_related_languages_are_told_apart(spark):
    rows = "id string, text string, lang string"
    model = ident.fit(spark.createDataFrame(made_up(60), rows), per_language=40)
    assert model.families.names == ("germanic", "romance", "xx")
    found = ident.with_language(spark.createDataFrame(made_up(40, seed=2), rows), model).collect()
    assert all(row.language.lang == row.lang and 0.5 < row.language.score <= 1 for row in found)


def test_held_out_accuracy_and_odd_rows(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    truth = {r.doc_id: r for r in read_table(spark, folder, "documents").collect()}
    rows = ident.document_languages(spark, folder).collect()
    assert len(rows) == read_table(spark, folder, "documents").count()
    judged = [r.lang_pred == truth[r.doc_id].lang for r in rows
              if r.held_out and truth[r.doc_id].lang and truth[r.doc_id].text]
    assert len(judged) > 100 and np.mean(judged) > 0.98
    assert {r.lang_pred for r in rows if truth[r.doc_id].text is None} == {"und"}


def test_duel_finds_the_widest_margin():
    # Two points per side; the best plane is x = 0 with weight 1 / distance.
    points = np.array([[2, 1], [2, -1], [-2, 1], [-2, -1]], np.float32)
    weights = ident.train_duel(points, np.array([1, 1, -1, -1]), cost=1e4, passes=500)
    assert weights == pytest.approx([0.5, 0, 0], abs=1e-2)


def test_defined_results_for_odd_input(spark):
    rows = "text string, lang string"
    texts = spark.createDataFrame([(None, "en"), ("", "en"), ("12 + 3", None), ("hello", "en"), ("hello", "en")], rows)
    empty = ident.fit(texts.limit(0))
    assert {r.language.lang for r in ident.with_language(texts, empty).collect()} == {"und"}
    only = ident.fit(texts)
    assert [tuple(r.language) for r in ident.with_language(texts, only).collect()] == [
        ("und", 0.0), ("und", 0.0), ("und", 0.0), ("en", 1.0), ("en", 1.0)]
    with pytest.raises(ValueError, match="already"):
        ident.with_language(texts, only, name="LANG")
    assert ident.with_language(texts.limit(0), only).count() == 0


def test_long_texts_count_as_a_whole():
    text = "the thing " * 300_000  # made up; longer than one piece
    assert np.allclose(ident.profile(text), ident.profile("the thing " * 1000), atol=2e-3)
    assert ident.profile("") is None and ident.profile(" 1\ud800 ") is None
