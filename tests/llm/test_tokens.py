import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from lakeshore.llm import piece_encoding, token_counts

BITS = ["a", "aa", "the", "The", " ", "  ", "   ", "\n", "\t", "==", "=", "é", "ß", "漢字", "𝔸", "▁", "1", "23", "ing",
        "er", "in", "tion", "́", "<s>", "</s>", "<0x0A>", "\x00", "ﬁ", ".", "...", "_", "zz", "Straße", "\r\n"]


def odd_texts(n, seed=5):
    rng = random.Random(seed)
    return [""] + ["".join(rng.choice(BITS) for _ in range(rng.randint(1, 25))) for _ in range(n)]


@pytest.fixture(scope="module")
def model():
    return piece_encoding.read_model(piece_encoding.model_path())


def test_ids_equal_the_library(model):
    encoder = piece_encoding.PieceEncoder(model)
    for text in [*odd_texts(6000), "a" * 5000, "= " * 3000, "ab" * 3000]:
        assert encoder.encode(text) == encoder.processor.encode(text, add_eos=True), text


def test_counts_equal_the_library(model):
    vocabulary = token_counts.ranked_vocabulary(model)
    counter = token_counts.TokenCounter(vocabulary)
    entries = [("<unk>", 0.0), *vocabulary.items()]
    lowest = min(vocabulary.values())
    entries[0] = ("<unk>", lowest)
    entries += [(f"<0x{value:02X}>", lowest) for value in range(256)]
    plain = Tokenizer(models.Unigram(entries, unk_id=0, byte_fallback=True))
    plain.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="never", split=True)
    plain.decoder = decoders.Metaspace()
    for text in odd_texts(4000):
        if "<" not in text:
            expected = len(plain.encode(" " + text).ids) if text else 0
            assert counter.count(text) == expected, text


def test_equal_scores_prefer_a_long_last_piece():
    counter = token_counts.TokenCounter({"▁": 0.0, "a": -1.0, "b": -1.0, "c": -1.0, "bc": -2.0, "ab": -2.0})
    assert counter.count("abc") == 3  # "a" + "bc" and its equals: the longest last piece wins
    assert counter.count("") == counter.count(None) == 0


def test_documents_with_odd_rows(spark, tmp_path):
    rows = [(1, "Hello  world"), (2, None), (3, ""), (3, ""), (None, "x" * 50_000)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(os.path.join(tmp_path, "documents.parquet"))
    trips = {r.doc_id: r for r in piece_encoding.document_round_trip(spark, str(tmp_path)).collect()}
    assert trips[1].decoded_sha256 == hashlib.sha256(b"Hello  world").hexdigest()
    assert trips[2].n_tokens == trips[3].n_tokens == 1 and trips[2].ids_sha256 == hashlib.sha256(b"2").hexdigest()
    counts = token_counts.document_token_counts(spark, str(tmp_path)).collect()
    assert len(counts) == 5 and {r.n_tokens for r in counts if r.doc_id in (2, 3)} == {0}
