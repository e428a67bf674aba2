"""SentencePiece ids against those of the sentencepiece library."""

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ladderlake.llm.sentences import Vocabulary, decode_texts, encode_texts

ALPHABET = " ▁  aabbeetthe\n\t\r\0.,_²³'\"{}()$1234567éñü×÷ɐЖд漢字👍🏽​﻿�́"


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def vocabulary(model):
    return Vocabulary(model)


@settings(max_examples=400, deadline=None)
@given(text=st.one_of(st.text(max_size=60), st.text(ALPHABET, max_size=60)))
def test_any_text_equals_the_library(vocabulary, text):
    ids = vocabulary.encode([text])[0][0].tolist()
    assert ids == vocabulary.library.encode(text)
    assert vocabulary.decode(ids) == vocabulary.library.decode(ids)


def test_encode_and_decode(spark, model, vocabulary):
    rng = random.Random(3)
    texts = ["", None, " ", "x" * 100_000, "the " * 50_000, "漢" * 3000, "-" * 999, "</s> <0x0A>"]
    texts += ["".join(rng.choices(ALPHABET, k=rng.randint(1, 300))) for _ in range(500)]
    docs = spark.createDataFrame([(i // 2, text, [1]) for i, text in enumerate(texts)], "doc_id long, text string, ids array<int>")
    encoded = encode_texts(docs, model)
    got = sorted((r.doc_id, r.ids, r.agrees, r.text) for r in decode_texts(encoded, model).collect())
    ids = [vocabulary.library.encode(text or "") for text in texts]
    assert got == sorted((i // 2, one, True, vocabulary.library.decode(one)) for i, one in enumerate(ids))
    assert encode_texts(docs.limit(0), model).count() == 0


def test_other_models_are_refused(model):
    from sentencepiece import sentencepiece_model_pb2

    spec = sentencepiece_model_pb2.ModelProto.FromString(model)
    spec.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError):
        Vocabulary(spec.SerializeToString())
