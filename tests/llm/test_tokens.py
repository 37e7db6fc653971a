"""Test that encoding with cached chunks gives the same token IDs as encoding the full text."""

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from daybook.llm import tokens
from daybook.llm.queries import BYTE_VOCABULARY, PIECE_VOCABULARY
from tests.llm.corpus import generate_text
from tests.llm.vocabularies import EDGE_CASE_TEXTS, byte_level, piecewise

FRAGMENTS = [*" \n\t.,!?'sa1é\xa0 ▁世", "  ", "the", "ll", "qz", "ñ", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=6
)


@pytest.fixture(scope="module")
def encoders():
    return (
        tokens.hugging_face_tokenizer(BYTE_VOCABULARY)(),
        tokens.sentence_piece_tokenizer(PIECE_VOCABULARY)(),
    )


def encode_to_lists(encoder, texts):
    return encoder.encode(pa.array(texts, pa.string())).lists().to_pylist()


def assert_same_ids(encoders, texts):
    assert encode_to_lists(encoders[0], texts) == [
        byte_level(False).encode(text).ids for text in texts
    ]
    space_prefixed = [text and f" {text}" for text in texts]
    assert encode_to_lists(encoders[1], space_prefixed) == [
        piecewise().encode(text) for text in texts
    ]


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_chunking_preserves_token_ids(encoders, texts):
    assert_same_ids(encoders, texts)


def test_cache_eviction_preserves_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 2000)
    for seed in range(4):
        assert_same_ids(encoders, [generate_text(seed, 400), *EDGE_CASE_TEXTS])


def test_normalizing_tokenizer_encodes_without_chunking():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    expected = Tokenizer.from_file(path).encode_batch(
        EDGE_CASE_TEXTS, add_special_tokens=False
    )
    assert encode_to_lists(tokens.hugging_face_tokenizer(path)(), EDGE_CASE_TEXTS) == [
        enc.ids for enc in expected
    ]
