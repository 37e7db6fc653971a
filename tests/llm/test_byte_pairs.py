import os
from functools import cache
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm.byte_pairs import PRETOKENIZE_PATTERN, BytePairEncoder
from daybook.llm.chat import DEFAULT_VOCABULARY
from tests.llm.corpus import generate_text
from tests.llm.vocabularies import EDGE_CASE_TEXTS


@cache
def vocabulary(**options) -> BytePairEncoder:
    return BytePairEncoder(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY).read_bytes(), **options
    )


@cache
def library() -> tiktoken.Encoding:
    ranks = vocabulary().ranks
    return tiktoken.Encoding(
        "whole", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*sorted(set("".join(EDGE_CASE_TEXTS))), "aaa", "ing", "  ", "'ll"]
        )
    )
)
def test_custom_bpe_merge_matches_tiktoken(parts):
    text = "".join(parts)
    assert vocabulary(long_word=1).encode(text) == library().encode_ordinary(text)


@pytest.mark.parametrize(
    "run",
    ["a" * 50_001, generate_text(1, 9_000).replace(" ", ""), " \n" * 26_000],
    ids=range(3),
)
def test_long_run_is_encoded_without_splitting(run):
    text = f"before\n\n{run}after it"
    assert vocabulary().encode(text) == library().encode_ordinary(text)


def test_run_too_long_for_tiktoken_round_trips():
    text = "a" + " " * 1_200_000 + "b"
    assert library().decode(vocabulary().encode(text)) == text
