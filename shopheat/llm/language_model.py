"""A hidden Markov language model, trained with Baum-Welch on the full corpus.

Each text is split into words (`tokenize_whitespace`) followed by an end token. Latent states emit
symbols: each frequent word has its own symbol, and all other words share one symbol per suffix
bucket. Within a bucket, a word's probability is proportional to its smoothed corpus count, with
mass reserved for an unseen word. The model is therefore a proper distribution over a vocabulary
that grows with the corpus, while its matrices stay bounded in size. Words are identified by 64-bit
hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopheat.llm.hmm import HiddenMarkovModel
from shopheat.llm.tables import (
    skew_aware_left_join,
    store,
    make_text_udf,
    sanitize_utf8,
)
from shopheat.llm.words import (
    HashIndex,
    Runs,
    iter_bounded_slices,
    lengths_to_offsets,
    tokenize_whitespace,
    iter_text_slices,
    to_list_array,
)
from shopheat.operators.counting import count_by

_SMOOTHING_PSEUDOCOUNT = 0.5
_N_SUFFIX_BUCKETS = 1021
_END_TOKEN = np.uint64(0)
_MIN_SYMBOL_COUNT = 5
_SYMBOLS_PER_BATCH = 400_000
# With sticky initial transitions, states specialise in topics and languages within a few iterations.
_INITIAL_SELF_TRANSITION_PROB = 0.99
_INITIAL_EMISSION_NOISE = 0.5


@dataclass(frozen=True)
class LanguageModelConfig:
    """Settings for a model with `states` latent states, trained for `iterations` full passes.

    Up to `symbol_words` words get their own symbol. Counts for up to `broadcast_words` words are
    broadcast to tasks; the remaining counts are looked up with a join, so none are dropped.
    """

    states: int = 8
    iterations: int = 4
    symbol_words: int = 16_000
    broadcast_words: int = 500_000
    seed: int = 0

    def __post_init__(self) -> None:
        if self.symbol_words + _N_SUFFIX_BUCKETS > 1 << 16:
            raise ValueError("symbols must fit into 16 bits")


class _Tokens(NamedTuple):
    """Dictionary-encoded batch: distinct token hashes, their suffix buckets and texts as indices."""

    words: np.ndarray
    endings: np.ndarray
    texts: Runs

    @classmethod
    def of(cls, texts: pa.Array) -> "_Tokens":
        words = tokenize_whitespace(texts)
        word_bytes = _from_binary(words.vocabulary.cast(pa.binary()), np.uint8)
        last_pos = word_bytes.offsets[1:] - 1
        penultimate = np.where(
            word_bytes.lengths > 1, word_bytes.values[last_pos - 1], 0
        ).astype(np.int32)
        suffixes = (penultimate * 256 + word_bytes.values[last_pos]) % _N_SUFFIX_BUCKETS
        values, offsets = words.tokens
        terminated = Runs(
            np.insert(values, offsets[1:], len(last_pos)),
            offsets + np.arange(len(offsets)),
        )
        return cls(
            np.append(words.hashes(), _END_TOKEN),
            np.append(suffixes, np.int32(0)),
            terminated,
        )


def _to_binary(runs: Runs) -> pa.Array:
    offsets = (runs.offsets * runs.values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(runs.values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _from_binary(packed: pa.Array, dtype: type) -> Runs:
    lengths = pc.binary_length(packed).to_numpy() // np.dtype(dtype).itemsize
    data = pa.concat_arrays([packed]).buffers()[2] or b""
    return Runs(np.frombuffer(data, dtype, lengths.sum()), lengths_to_offsets(lengths))


def _iter_symbol_batches(packed: pa.Array) -> Iterator[Runs]:
    for rows in iter_bounded_slices(
        pc.binary_length(packed).to_numpy() // 2, _SYMBOLS_PER_BATCH
    ):
        yield _from_binary(packed[rows], np.uint16)


class Lexicon:
    """Vocabulary statistics sent to every task: frequent word counts and suffix bucket totals."""

    def __init__(self, frequent: pa.Table, suffix_totals: pa.Table, symbol_words: int):
        frequent = frequent.sort_by([("count", "descending"), ("word", "ascending")])
        self._index = HashIndex(frequent["word"].to_numpy().view(np.uint64))
        self._counts = frequent["count"].to_numpy()
        self._n_own = min(symbol_words, int((self._counts >= _MIN_SYMBOL_COUNT).sum()))
        suffixes, n_tokens, n_words = (
            column.to_numpy() for column in suffix_totals.columns
        )
        self.n_tokens = int(n_tokens.sum())
        self.n_words = int(n_words.sum())

        word_mass = self._counts[: self._n_own] + _SMOOTHING_PSEUDOCOUNT
        suffix_mass = np.bincount(
            suffixes, n_tokens + _SMOOTHING_PSEUDOCOUNT * n_words, _N_SUFFIX_BUCKETS
        )
        excluded_mass = np.bincount(
            frequent["ending"].to_numpy()[: self._n_own], word_mass, _N_SUFFIX_BUCKETS
        )
        self.symbol_mass = np.concatenate(
            (suffix_mass - excluded_mass + _SMOOTHING_PSEUDOCOUNT, word_mass)
        )

    def _look_up(self, tokens: _Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol and count of each distinct token. Infrequent tokens get count 0."""
        matched, ranks = self._index.matches(tokens.words)
        symbols = tokens.endings.astype(np.uint16)
        counts = np.zeros(len(tokens.words))
        symbols[matched[ranks < self._n_own]] = (
            _N_SUFFIX_BUCKETS + ranks[ranks < self._n_own]
        )
        counts[matched] = self._counts[ranks]
        return symbols, counts

    def symbols(self, texts: pa.Array) -> pa.Array:
        tokens = _Tokens.of(texts)
        return _to_binary(tokens.texts.through(self._look_up(tokens)[0]))

    def describe(self, texts: pa.Array) -> pa.StructArray:
        """Compute the symbols and per-text sums for scoring, treating infrequent words as unseen."""
        tokens = _Tokens.of(texts)
        symbols, counts = self._look_up(tokens)
        token_ids = tokens.texts.values
        columns = {
            "n_tokens": tokens.texts.lengths,
            "symbols": _to_binary(tokens.texts.through(symbols)),
            "log_counts": tokens.texts.totals(
                np.log10(counts + _SMOOTHING_PSEUDOCOUNT)[token_ids]
            ),
            "log_masses": tokens.texts.totals(
                np.log10(self.symbol_mass[symbols])[token_ids]
            ),
            "infrequent": to_list_array(
                tokens.texts.keep((counts == 0)[token_ids]).through(tokens.words)
            ),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))


class LanguageModel(NamedTuple):
    """A trained HMM, the lexicon sent to tasks, and a DataFrame of the remaining word counts."""

    hmm: HiddenMarkovModel
    lexicon: Lexicon
    infrequent_words: DataFrame


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_text_slices(batch["text"], 8 << 20):
            words, suffixes, texts = _Tokens.of(batch["text"][rows])
            counts = np.bincount(texts.values)
            columns = [words.view(np.int64), suffixes, counts]
            yield pa.record_batch(columns, ["word", "ending", "count"])


def _learn_vocabulary(
    texts: DataFrame, config: LanguageModelConfig
) -> tuple[Lexicon, DataFrame]:
    partial_counts = texts.mapInArrow(
        _count_tokens, "word bigint, ending int, count bigint"
    )
    vocabulary = store(
        partial_counts.groupBy("word", "ending").agg(F.sum("count").alias("count"))
    ).rows

    freq_bucket = F.floor(4 * F.log2("count"))
    min_broadcast_bucket = math.inf
    cumulative_words = 0
    for bucket, n_words in sorted(
        vocabulary.groupBy(freq_bucket).count().collect(), reverse=True
    ):
        cumulative_words += n_words
        if cumulative_words <= config.broadcast_words:
            min_broadcast_bucket = bucket
    frequent = vocabulary.filter(freq_bucket >= min_broadcast_bucket).toArrow()
    suffix_totals = (
        vocabulary.groupBy("ending").agg(F.sum("count"), F.count("word")).toArrow()
    )
    infrequent = vocabulary.filter(freq_bucket < min_broadcast_bucket).select(
        "word", "count"
    )
    return Lexicon(frequent, suffix_totals, config.symbol_words), infrequent


def _initialize_hmm(
    unigram: np.ndarray, config: LanguageModelConfig
) -> HiddenMarkovModel:
    noise = np.random.default_rng(config.seed).normal(
        size=(len(unigram), config.states)
    )
    emission = unigram[:, None] * np.exp(_INITIAL_EMISSION_NOISE * noise)
    start = np.full(config.states, 1 / config.states)
    transition = (
        _INITIAL_SELF_TRANSITION_PROB * np.eye(config.states)
        + (1 - _INITIAL_SELF_TRANSITION_PROB) * start
    )
    return HiddenMarkovModel(start, transition, emission / emission.sum(axis=0))


def _aggregate_expected_counts(
    sequences: DataFrame, hmm: HiddenMarkovModel
) -> np.ndarray:
    """Run the E-step: sum expected counts per partition, then across partitions with a shuffle."""
    state_cols = [f"state_{state}" for state in range(len(hmm.start))]
    shape = (1 + len(state_cols) + len(hmm.emission), len(state_cols))

    def sum_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for batch in batches:
            for symbols in _iter_symbol_batches(batch["symbols"]):
                counts += hmm.expected_counts(symbols)
        rows = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch([rows, *counts[rows].T], ["row", *state_cols])

    partial = sequences.mapInArrow(
        sum_partition_counts,
        "row bigint, " + ", ".join(f"{s} double" for s in state_cols),
    )
    rows, *sums = partial.groupBy("row").sum(*state_cols).toArrow().columns
    total = np.zeros(shape)
    total[rows.to_numpy()] = np.column_stack(sums)
    return total


def _reestimate(counts: np.ndarray, unigram: np.ndarray) -> HiddenMarkovModel:
    """Run the M-step: smooth and normalise the counts, using a unigram prior for emissions."""
    n_states = counts.shape[1]
    state_probs = counts[: 1 + n_states] + _SMOOTHING_PSEUDOCOUNT
    state_probs /= state_probs.sum(axis=1, keepdims=True)
    emission = (
        counts[1 + n_states :]
        + _SMOOTHING_PSEUDOCOUNT * len(unigram) * unigram[:, None]
    )
    return HiddenMarkovModel(
        state_probs[0], state_probs[1:], emission / emission.sum(axis=0)
    )


def train_language_model(
    documents: DataFrame, config: LanguageModelConfig = LanguageModelConfig()
) -> LanguageModel:
    """Train on the full `text` of every row, including duplicates. Nulls are treated as empty."""
    texts = documents.select(sanitize_utf8(F.col("text")).alias("text"))
    lexicon, infrequent = _learn_vocabulary(texts, config)
    encoded = texts.select(make_text_udf(lexicon.symbols, "binary")().alias("symbols"))
    # Sort by length, since a batch takes as many steps as its longest sequence.
    sequences = store(encoded.sortWithinPartitions(F.length("symbols"))).rows
    unigram = lexicon.symbol_mass / lexicon.symbol_mass.sum()
    hmm = _initialize_hmm(unigram, config)
    for _ in range(config.iterations):
        hmm = _reestimate(_aggregate_expected_counts(sequences, hmm), unigram)
    return LanguageModel(hmm, lexicon, infrequent)


def _compute_infrequent_token_gains(
    features: DataFrame, word_counts: DataFrame
) -> DataFrame:
    """Count the infrequent tokens `seen` in training and sum their log10 `gain` for each `row`.

    A word that was rare or absent in training may be a hot join key in the scored texts, so skew
    weights are computed from those texts.
    """
    tokens = features.select("row", F.explode("infrequent").alias("word"))
    word_stats = store(
        count_by(tokens, ["word"], "weight").join(word_counts, "word", "left")
    )
    known_tokens = skew_aware_left_join(tokens, word_stats, ["word"], ["row"]).filter(
        F.col("count").isNotNull()
    )
    gain_over_unseen = F.log10(1 + F.col("count") / _SMOOTHING_PSEUDOCOUNT)
    return known_tokens.groupBy("row").agg(
        F.count("*").alias("seen"), F.sum(gain_over_unseen).alias("gain")
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each document with the language model and a unigram baseline.

    Returns `doc_id`, `n_tokens`, `n_known`, `train_tokens`, `base_score`, `score` and `perplexity`.
    `score` is the log10 probability of the full text, and `perplexity` is its per-token perplexity.
    `base_score` is the log10 probability under a unigram model with add-0.5 smoothing, and
    `n_known` counts the tokens seen in training. A null or empty text has only the end token.
    Duplicate rows and null ids are preserved and scored independently, and other columns are
    ignored. A model trained on an empty corpus has no known tokens and gives base scores of 0.
    """
    hmm, lexicon, infrequent = model
    extract_features = make_text_udf(
        lexicon.describe,
        "n_tokens bigint, symbols binary, log_counts double, log_masses double,"
        " infrequent array<bigint>",
    )
    features = store(
        documents.select("doc_id", extract_features().alias("text"))
        .select("doc_id", "text.*", F.monotonically_increasing_id().alias("row"))
        .sortWithinPartitions("n_tokens")
    ).rows

    @F.arrow_udf("double")
    def log_likelihood(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for packed in batches:
            for symbols in _iter_symbol_batches(packed):
                yield pa.array(hmm.log10_likelihoods(symbols))

    score_terms = features.select(
        "row",
        "doc_id",
        "n_tokens",
        "log_counts",
        (F.col("n_tokens") - F.size("infrequent")).alias("n_frequent"),
        (log_likelihood("symbols") - F.col("log_masses")).alias("log_symbols"),
    ).join(_compute_infrequent_token_gains(features, infrequent), "row", "left")
    log_counts = F.col("log_counts") + F.coalesce("gain", F.lit(0.0))
    log_total = math.log10(
        lexicon.n_tokens + _SMOOTHING_PSEUDOCOUNT * (lexicon.n_words + 1)
    )
    score = log_counts + F.col("log_symbols")
    return score_terms.select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        F.lit(lexicon.n_tokens).cast("bigint").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / F.col("n_tokens")).alias("perplexity"),
    )
