"""SentencePiece encoding and decoding against the library."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postpulse.llm import pieces


@pytest.fixture(scope="module")
def model(tokenizers):
    return (tokenizers / "piece_bpe_32k.model").read_bytes()


@pytest.fixture(scope="module")
def encoder(model):
    return pieces.PieceEncoder(model)


def check(encoder, text):
    expected = encoder.vocabulary.processor.encode(text, add_eos=True)
    assert np.frombuffer(encoder.encode(text), "<i4").tolist() == expected, text


def test_any_text_has_the_library_ids(encoder):
    texts = st.text(st.sampled_from("abethsrin1éñ.,-'\"<|>▁\t\n   　́日本İ🙂") | st.characters(codec="utf-8"), max_size=60)
    settings(max_examples=500, deadline=None)(given(texts)(lambda text: check(encoder, text)))()


def test_pieces_side_by_side_and_runs_of_spaces(encoder):
    pick, known = random.Random(5), list(encoder.vocabulary.ids)
    for _ in range(4000):
        check(encoder, "".join(pick.choices(known, k=pick.randint(1, 6))).replace(pieces.SPACE, pick.choice(["", " "])))
    for k in range(70):
        for end in ("", "a", "the", "\n", "."):
            check(encoder, " " * k + end)


def test_decoding_any_ids(encoder, model):
    pick, decoder, space = random.Random(6), pieces.PieceDecoder(model), encoder.vocabulary.ids[pieces.SPACE]
    for _ in range(3000):
        ids = [pick.choice([pick.randrange(3, 259), pick.randrange(32_000), 1, 2, space]) for _ in range(pick.randint(0, 6))]
        assert decoder.decode(np.array(ids, np.int32)) == encoder.vocabulary.processor.decode(ids), ids


def test_decoding_missing_ids(spark, encoder, model):
    rows = spark.createDataFrame([(1, None), (2, []), (3, [None, -1, 10**6]), (4, [None, encoder.vocabulary.ids["▁the"]])], "k int, piece_ids array<int>")
    assert {r["k"]: r["decoded"] for r in pieces.decode(rows, model).collect()} == {1: "", 2: "", 3: "", 4: "the"}


def test_round_trip(documents, texts, encoder, model):
    library = encoder.vocabulary.processor
    done = pieces.decode(pieces.encode(documents, model), model).select("doc_id", "piece_ids", "decoded").collect()
    expected = [(doc, ids := library.encode(text or "", add_eos=True), library.decode(ids)) for doc, text in texts]
    assert sorted(map(tuple, done)) == sorted(expected)


def test_no_documents(no_documents, model):
    assert pieces.decode(pieces.encode(no_documents, model), model).count() == 0
