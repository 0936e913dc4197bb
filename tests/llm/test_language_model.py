import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from shopheat.llm import hmm
from shopheat.llm.hmm import HiddenMarkovModel
from shopheat.llm.language_model import (
    LanguageModelConfig,
    score_documents,
    train_language_model,
)
from shopheat.llm.queries import hidden_markov_scores
from shopheat.llm.tables import read_corpus_table
from shopheat.llm.words import Runs, lengths_to_offsets
from tests.llm.corpus import documents, plain_words, random_text

SEQUENCES = [[0, 1, 3], [2], [3, 3, 0, 1, 2], [1, 0, 0]]
RUNS = Runs(
    np.concatenate(SEQUENCES), lengths_to_offsets(np.array(list(map(len, SEQUENCES))))
)


@pytest.fixture(params=[(99, 9, 9), (3, 2, 2), (1, 1, 3), (0, 9, 9)])
def model(request, monkeypatch) -> HiddenMarkovModel:
    """Build a random HMM, parametrized over sequence chunking and batching settings."""
    for name, value in zip(
        ("_LONGEST_WHOLE", "_PIECE_LENGTH", "_PIECES_PER_BATCH"), request.param
    ):
        monkeypatch.setattr(hmm, name, value)
    dirichlet = np.random.default_rng(3).dirichlet
    return HiddenMarkovModel(
        dirichlet([1] * 3), dirichlet([1] * 3, 3), dirichlet([1] * 4, 3).T
    )


def compute_path_probabilities(
    model: HiddenMarkovModel, symbols: list[int]
) -> dict[tuple, float]:
    return {
        path: model.start[path[0]]
        * math.prod(
            model.transition[state_pair] for state_pair in itertools.pairwise(path)
        )
        * math.prod(model.emission[symbols, path])
        for path in itertools.product(range(3), repeat=len(symbols))
    }


def test_forward_algorithm_sums_over_all_paths(model):
    expected = [
        math.log10(sum(compute_path_probabilities(model, symbols).values()))
        for symbols in SEQUENCES
    ]
    assert model.log10_likelihoods(RUNS) == pytest.approx(expected)


def test_expected_counts_match_path_enumeration(model):
    expected = np.zeros((1 + 3 + 4, 3))
    for symbols in SEQUENCES:
        path_probs = compute_path_probabilities(model, symbols)
        for path, prob in path_probs.items():
            row_indices = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in symbols),
            ]
            np.add.at(
                expected, (row_indices, path + path), prob / sum(path_probs.values())
            )
    assert model.expected_counts(RUNS) == pytest.approx(expected)


def assert_unigram_columns(
    scores: list, rows: list[tuple], train_rows: list[tuple]
) -> None:
    counts = Counter(
        token for _, text in train_rows for token in [*plain_words(text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*plain_words(text), None]]
        base_score = pytest.approx(
            sum(math.log10((count + 0.5) / smoothed_total) for count in token_counts),
            rel=1e-10,
        )
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                counts.total(),
                base_score,
            )
        )
    columns = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")
    actual = [tuple(row[name] for name in columns) for row in scores]
    assert sorted(actual, key=lambda r: repr(r[:4])) == sorted(
        expected, key=lambda r: repr(r[:4])
    )


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_data(
    spark, medium_dir
):
    rows = (
        read_corpus_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    scores = hidden_markov_scores(spark, medium_dir).collect()
    assert_unigram_columns(
        scores, rows, [row for row in rows if row.doc_id not in held_out_ids]
    )
    held_out = [row for row in scores if row.held_out]
    assert {row.doc_id for row in held_out} == held_out_ids
    assert sum(row.score - row.base_score for row in held_out) > 0.2 * sum(
        r.n_tokens for r in held_out
    )


@pytest.mark.parametrize("broadcast_words", [0, 20])
def test_scores_edge_cases_exactly_with_vocabulary_join(spark, broadcast_words):
    rng = random.Random(4)
    train_rows = [(i, random_text(rng, 40, 10 + i)) for i in range(60)]
    train_rows += [
        (60, None),
        (61, ""),
        (None, "W1 É\x0bé\xa0x"),
        train_rows[0],
        (62, "x" * 100_000),
    ]
    rows = [
        *train_rows,
        (63, random_text(rng, 50_000, 100)),
        (63, "never seen"),
        (None, None),
    ]
    config = LanguageModelConfig(
        states=3, iterations=1, symbol_words=5, broadcast_words=broadcast_words
    )
    model = train_language_model(documents(spark, train_rows), config)
    scores = score_documents(documents(spark, rows), model).collect()
    assert_unigram_columns(scores, rows, train_rows)
    assert all(-math.inf < row.score < 0 for row in scores)


def test_counts_are_exact_when_only_scoring_data_is_skewed(spark, without_broadcasts):
    rng = random.Random(8)
    train_rows = [(0, "once"), *((i, random_text(rng, 200)) for i in range(1, 30))]
    rows = [(i, "once never " * 500 + random_text(rng, 200)) for i in range(30)]
    config = LanguageModelConfig(states=2, iterations=0, broadcast_words=5)
    model = train_language_model(documents(spark, train_rows), config)
    assert_unigram_columns(
        score_documents(documents(spark, rows), model).collect(), rows, train_rows
    )


def test_short_text_probabilities_sum_to_nearly_one(spark):
    train_rows = list(enumerate(["", "a", "b", "a c", ""] * 3000 + ["rare"]))
    model = train_language_model(
        documents(spark, train_rows), LanguageModelConfig(states=2, iterations=2)
    )
    sequences = (
        itertools.product(["a", "b", "c", "rare"], repeat=length) for length in range(6)
    )
    rows = list(enumerate(map(" ".join, itertools.chain(*sequences))))
    scores = score_documents(documents(spark, rows), model).collect()
    assert 0.93 < sum(10**row.score for row in scores) <= 1


def test_handles_empty_training_and_scoring_inputs(spark):
    model = train_language_model(
        documents(spark, []), LanguageModelConfig(iterations=1)
    )
    (row,) = score_documents(documents(spark, [(1, "some words")]), model).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)
    assert row.base_score == pytest.approx(0) and math.isfinite(row.score)
    assert score_documents(documents(spark, []), model).isEmpty()
