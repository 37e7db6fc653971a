import numpy as np
import pyarrow as pa
import regex
from hypothesis import given
from hypothesis import strategies as st

from daybook.llm.texts import SLICE_BYTES, HashLookup, hashed_words, iter_text_slices
from tests.llm.corpus import generate_text


def assert_word_hashes_one_to_one(texts):
    tokenized = [regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower()) for text in texts]
    result = hashed_words(pa.array(texts, pa.string()))
    assert result.owners.tolist() == [
        row for row, words in enumerate(tokenized) for _ in words
    ]
    all_words = [word for words in tokenized for word in words]
    hashes = result.hashes.tolist()
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))


@given(st.lists(st.text("abAB1éÉש ,\n\x00— ", max_size=30), max_size=5))
def test_word_hashes_are_one_to_one(texts):
    assert_word_hashes_one_to_one(texts)


def test_word_hashes_are_position_independent_in_long_texts():
    assert_word_hashes_one_to_one(
        [generate_text(1, 40_000), "", generate_text(2, 40_000)]
    )


def test_very_long_word_hash_is_position_independent():
    result = hashed_words(pa.array(["xy" * 100_000, "a " + "xy" * 100_000]))
    first, second = np.split(result.hashes, result.bounds(2)[1:-1])
    assert first.tolist() == second[1:].tolist() and len(first) == 1
    assert_word_hashes_one_to_one(
        ["x" * size + end for size in (65_535, 65_536) for end in "xy "]
    )


def test_ngrams_respect_text_boundaries_and_word_order():
    words = hashed_words(pa.array(["a b c", "b a", "a x c"]))
    bigrams = words.groups((0, 1))
    skip_grams = words.groups((0, 2))
    assert bigrams.owners.tolist() == [0, 0, 1, 2, 2] and len(set(bigrams.hashes)) == 5
    assert skip_grams.owners.tolist() == [0, 2] and len(set(skip_grams.hashes)) == 1
    assert not len(words.groups(range(20)).hashes)


def test_slices_preserve_all_texts_without_splitting():
    texts = ["x" * size for size in (10, SLICE_BYTES, 0, 3 * SLICE_BYTES, 5)]
    slices = list(iter_text_slices(pa.array(texts)))
    assert len(slices) == 3 and pa.concat_arrays(slices).to_pylist() == texts


@given(st.sets(st.integers(0, 2**64 - 1)), st.lists(st.integers(0, 2**64 - 1)))
def test_lookup_matches_exactly_the_indexed_keys(keys, extra_probes):
    probes = extra_probes + list(keys)
    sorted_keys = sorted(keys)
    hits, positions = HashLookup(np.array(sorted_keys, np.uint64)).find(
        np.array(probes, np.uint64)
    )
    assert hits.tolist() == [i for i, value in enumerate(probes) if value in keys]
    assert [sorted_keys[position] for position in positions] == [
        probes[i] for i in hits
    ]
