"""Scaled forward and backward recursions (Rabiner, 1989) over a batch of symbol sequences."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shopheat.llm.words import Runs, lengths_to_offsets, concat_ranges

# Sequences longer than this are split into chunks, which are vectorized in bounded batches.
_LONGEST_WHOLE = 32_768
_PIECE_LENGTH = 512
_PIECES_PER_BATCH = 512


class _Steps(NamedTuple):
    """Sequences packed in time-major order, so each time step is one vectorized operation.

    Step `t` occupies positions `bounds[t]` to `bounds[t + 1]`. Sequences are sorted by descending
    length, so those still active at a step are a prefix of those at the previous step. `owners`
    holds the sequence index of each position, and `ends` the last position of each sequence.
    """

    symbols: np.ndarray
    owners: np.ndarray
    bounds: list[int]
    ends: np.ndarray

    @classmethod
    def of(cls, sequences: Runs) -> "_Steps":
        lengths = sequences.lengths
        n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        order = np.argsort(-lengths, kind="stable")
        bounds = lengths_to_offsets(n_active)
        seq_ids = order[concat_ranges(np.zeros_like(n_active), n_active)]
        positions = sequences.offsets[seq_ids] + np.repeat(
            np.arange(len(n_active)), n_active
        )
        ends = bounds[lengths - 1] + np.argsort(order)
        return cls(
            sequences.values[positions].astype(np.intp), seq_ids, bounds.tolist(), ends
        )


class _SequenceChunks(NamedTuple):
    """Chunks of `sequences`, with boundary conditions that summarise the rest of each sequence.

    `entries` is the distribution of a chunk's first state given the preceding symbols. `exits` is
    proportional to the likelihood of the following symbols given the next state; it has no row for
    the last chunk of a sequence.
    """

    sequences: np.ndarray
    steps: _Steps
    entries: np.ndarray
    exits: np.ndarray


class HiddenMarkovModel(NamedTuple):
    """HMM with parameters `start[state]`, `transition[from, to]` and `emission[symbol, state]`.

    Input sequences must be non-empty.
    """

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def log10_likelihoods(self, sequences: Runs) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalised over all state paths."""
        totals = np.zeros(len(sequences.lengths))
        for seq_ids, steps, initial_probs, _ in self._pieces(sequences):
            _, scales = self._forward(steps, initial_probs)
            np.add.at(
                totals, seq_ids, np.bincount(steps.owners, np.log10(scales[:, 0]))
            )
        return totals

    def expected_counts(self, sequences: Runs) -> np.ndarray:
        """Return Baum-Welch expected counts by state: the start row, transitions, then emissions."""
        n_states = len(self.start)
        start_counts = np.zeros(n_states)
        transition_stats = np.zeros((n_states, n_states))
        emission_counts = np.zeros_like(self.emission)
        prev_seq_id = -1
        for chunks in self._pieces(sequences):
            seq_ids, steps = chunks.sequences, chunks.steps
            posteriors = self._smooth(chunks, transition_stats)
            for state in range(n_states):
                emission_counts[:, state] += np.bincount(
                    steps.symbols, posteriors[:, state], len(emission_counts)
                )
            is_first_chunk = np.diff(seq_ids, prepend=prev_seq_id) != 0
            start_counts += (
                is_first_chunk[steps.owners[: len(seq_ids)]]
                @ posteriors[: len(seq_ids)]
            )
            prev_seq_id = seq_ids[-1]
        return np.vstack(
            (start_counts, transition_stats * self.transition, emission_counts)
        )

    def _forward(
        self, steps: _Steps, initial_probs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol's filtered state distribution and its likelihood given the prefix."""
        beliefs = self.emission.take(steps.symbols, axis=0)
        scales = np.empty((len(beliefs), 1))
        ones = np.ones((len(self.start), 1))
        predicted = initial_probs[steps.owners[: len(initial_probs)]]
        for start, stop in zip(steps.bounds, steps.bounds[1:], strict=False):
            alpha = beliefs[start:stop]
            alpha *= predicted[: stop - start]
            alpha /= alpha.dot(ones, out=scales[start:stop])
            predicted = alpha.dot(self.transition)
        return beliefs, scales

    def _smooth(
        self, pieces: _SequenceChunks, transition_stats: np.ndarray
    ) -> np.ndarray:
        """Return state posteriors given the full sequence, updating `transition_stats` in place."""
        _, steps, initial_probs, suffix_probs = pieces
        beliefs, scales = self._forward(steps, initial_probs)
        evidence = self.emission.take(steps.symbols, axis=0)
        evidence /= scales
        transition_t = self.transition.T.copy()

        def backward_step(
            positions: slice | np.ndarray, next_evidence: np.ndarray
        ) -> None:
            np.add(
                transition_stats,
                beliefs[positions].T.dot(next_evidence),
                out=transition_stats,
            )
            beta = next_evidence.dot(transition_t)
            beliefs[positions] *= beta
            evidence[positions] *= beta

        boundaries = steps.ends[: len(suffix_probs)]
        norms = (beliefs[boundaries].dot(self.transition) * suffix_probs).sum(
            axis=1, keepdims=True
        )
        backward_step(boundaries, suffix_probs / norms)
        for step in range(len(steps.bounds) - 2, 0, -1):
            prev_start, start, stop = steps.bounds[step - 1 : step + 2]
            backward_step(
                slice(prev_start, prev_start + stop - start), evidence[start:stop]
            )
        return beliefs

    def _transfers(self, steps: _Steps) -> np.ndarray:
        """Return each chunk's transfer matrix: scaled P(chunk, next state | first state)."""
        log_likelihoods, next_state_probs = [], []
        for one_hot in np.eye(len(self.start)):
            beliefs, scales = self._forward(
                steps, np.tile(one_hot, (len(steps.ends), 1))
            )
            log_likelihoods.append(np.bincount(steps.owners, np.log(scales[:, 0])))
            next_state_probs.append(beliefs[steps.ends].dot(self.transition))
        likelihoods = np.exp(log_likelihoods - np.max(log_likelihoods, axis=0))
        return (likelihoods[:, :, None] * next_state_probs).transpose(1, 0, 2)

    def _pieces(self, sequences: Runs) -> Iterator[_SequenceChunks]:
        is_long = sequences.lengths > _LONGEST_WHOLE
        if len(short_ids := np.flatnonzero(~is_long)):
            initial_probs = np.tile(self.start, (len(short_ids), 1))
            yield _SequenceChunks(
                short_ids,
                _Steps.of(sequences.take(short_ids)),
                initial_probs,
                initial_probs[:0],
            )
        for seq_id in np.flatnonzero(is_long):
            yield from self._cut(seq_id, sequences.run(seq_id))

    def _cut(self, number: int, symbols: np.ndarray) -> Iterator[_SequenceChunks]:
        """Chunk a sequence, chaining transfer matrices in both directions to keep results exact."""

        def iter_batches() -> Iterator[_Steps]:
            batch_size = _PIECE_LENGTH * _PIECES_PER_BATCH
            for batch in np.split(symbols, range(batch_size, len(symbols), batch_size)):
                offsets = np.append(np.arange(0, len(batch), _PIECE_LENGTH), len(batch))
                yield _Steps.of(Runs(batch, offsets))

        def propagate(initial: np.ndarray, matrices: np.ndarray) -> np.ndarray:
            vectors = [initial]
            for matrix in matrices:
                vector = vectors[-1].dot(matrix)
                vectors.append(vector / vector.sum())
            return np.array(vectors)

        transfers = np.concatenate([self._transfers(steps) for steps in iter_batches()])
        initial_probs = propagate(self.start, transfers[:-1])
        suffix_probs = propagate(
            np.ones(len(self.start)), transfers[:0:-1].transpose(0, 2, 1)
        )[:0:-1]
        for batch_idx, steps in enumerate(iter_batches()):
            rows = slice(
                batch_idx * _PIECES_PER_BATCH, (batch_idx + 1) * _PIECES_PER_BATCH
            )
            yield _SequenceChunks(
                np.full(len(steps.ends), number),
                steps,
                initial_probs[rows],
                suffix_probs[rows],
            )
