import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shopheat.llm import words
from tests.llm import corpus

TEXTS = st.lists(
    st.none() | st.text("aAb Éé\t\n\x0b\x1c\xa0.,_—7中", max_size=30), min_size=1
)


def decode_tokens(tokenized: words.TokenizedTexts) -> list[list[str]]:
    vocabulary = tokenized.vocabulary.to_pylist()
    sequences = map(tokenized.tokens.run, range(len(tokenized.tokens.lengths)))
    return [[vocabulary[token_id] for token_id in sequence] for sequence in sequences]


@given(TEXTS)
@settings(deadline=None, database=None)
def test_tokenizers_match_regex_reference(texts):
    column = pa.array(["skipped", *texts], pa.string())[1:]
    assert decode_tokens(words.tokenize_whitespace(column)) == list(
        map(corpus.plain_words, texts)
    )
    assert decode_tokens(words.tokenize_alphanumeric(column)) == list(
        map(corpus.normalised_words, texts)
    )


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None, database=None)
def test_shingles_map_one_to_one_to_hashes(texts, width):
    token_hashes = words.tokenize_whitespace(pa.array(texts, pa.string())).hashed()
    actual = words.hash_shingles(token_hashes, width, keep_short=True)
    tokenized = list(map(corpus.plain_words, texts))
    expected = [
        corpus.ngrams(tokens, min(width, len(tokens))) if tokens else []
        for tokens in tokenized
    ]
    assert list(actual.lengths) == list(map(len, expected))
    pairs = set(zip(actual.values, sum(expected, []), strict=True))
    assert len(pairs) == len(set(actual.values)) == len(set(sum(expected, [])))
    assert list(words.distinct(actual).lengths) == [
        len(set(shingles)) for shingles in expected
    ]


def test_bounded_slices_cover_all_rows_and_isolate_oversized_rows():
    slices = words.iter_bounded_slices(np.array([0, 4, 4, 50, 0, 3, 9]), 10)
    assert [(batch.start, batch.stop) for batch in slices] == [
        (0, 3),
        (3, 4),
        (4, 6),
        (6, 7),
    ]


def test_hash_index_returns_all_matching_keys():
    index = words.HashIndex(np.array([7, 1 << 63, 7], np.uint64))
    query_indices, key_indices = index.matches(
        np.array([0, 7, 1 << 63, 7 + (1 << 40)], np.uint64)
    )
    assert list(zip(query_indices, key_indices, strict=True)) == [
        (1, 0),
        (1, 2),
        (2, 1),
    ]
