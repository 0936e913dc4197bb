"""Words and word shingles of a batch of texts, as flat arrays. This code runs inside tasks."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ASCII_SEPARATORS_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7f\pL\pN\pM]"


class Runs(NamedTuple):
    """One run of values for each text; text `i` has `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def run(self, text: int) -> np.ndarray:
        return self.values[self.offsets[text] : self.offsets[text + 1]]

    def owners(self) -> np.ndarray:
        """For every value, the number of its text."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def take(self, texts: np.ndarray) -> "Runs":
        lengths = self.offsets[texts + 1] - self.offsets[texts]
        return Runs(
            self.values[concat_ranges(self.offsets[texts], lengths)],
            lengths_to_offsets(lengths),
        )

    def through(self, table: np.ndarray) -> "Runs":
        """The runs with every value replaced by its entry in `table`."""
        return Runs(table[self.values], self.offsets)

    def keep(self, mask: np.ndarray) -> "Runs":
        kept = np.flatnonzero(mask)
        return Runs(self.values[kept], np.searchsorted(kept, self.offsets))

    def totals(self, amounts: np.ndarray) -> np.ndarray:
        """Per text, the sum of `amounts`, which has one entry for every value."""
        return np.bincount(self.owners(), amounts, len(self.lengths)).astype(np.float64)


class TokenizedTexts(NamedTuple):
    """The distinct words of a batch, and each text as positions in that vocabulary."""

    vocabulary: pa.Array
    tokens: Runs

    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word of the vocabulary."""
        spellings = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        )

    def hashed(self) -> Runs:
        """Each text as the hashes of its words."""
        return self.tokens.through(self.hashes())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges `[start, start + length)`, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive rows whose sizes add up to `limit` at most; a larger row stands alone."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Groups of whole texts that are small enough for all their words to be held at once."""
    return iter_bounded_slices(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def _split_words(texts: pa.Array) -> TokenizedTexts:
    pieces = pc.ascii_split_whitespace(texts)
    encoded = pieces.flatten().dictionary_encode()
    filled = pc.binary_length(encoded.dictionary).to_numpy() > 0
    tokens = Runs(encoded.indices.to_numpy(), pieces.offsets.to_numpy())
    tokens = tokens.keep(filled[tokens.values])
    renumbered = np.cumsum(filled) - 1
    return TokenizedTexts(
        encoded.dictionary.filter(filled),
        Runs(renumbered[tokens.values], tokens.offsets),
    )


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Whatever stands between ASCII white space, with A to Z in lower case. Null has no words."""
    return _split_words(pc.ascii_lower(texts.fill_null("")))


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Runs of letters and digits of any script, in lower case. Null has no words."""
    lowered = pc.replace_substring_regex(
        pc.utf8_lower(texts.fill_null("")), _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    validity, offsets, data = lowered.buffers()
    blanked = pa.py_buffer(data.to_pybytes().translate(_ASCII_SEPARATORS_TO_SPACE))
    return _split_words(
        pa.Array.from_buffers(lowered.type, len(lowered), [validity, offsets, blanked])
    )


def _combine_hashes(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ words) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(29))


def hash_shingles(words: Runs, width: int, keep_short: bool = False) -> Runs:
    """The 64-bit hashes of all runs of `width` hashed words, in the order of the text.

    A text with fewer words has none, or with `keep_short` one for all the words that it has.
    """
    lengths = words.lengths
    starts = words.offsets[:-1]
    counts = np.maximum(lengths - width + 1, (lengths > 0) & keep_short)
    padded = np.concatenate((words.values, np.zeros(width, np.uint64)))
    hashes = np.zeros(len(words.values), np.uint64)
    for step in range(width):
        ended = starts[(lengths > 0) & (lengths <= step)]
        longer = _combine_hashes(hashes, padded[step : step + len(hashes)])
        longer[ended] = hashes[ended]
        hashes = longer
    return Runs(hashes[concat_ranges(starts, counts)], lengths_to_offsets(counts))


def distinct(runs: Runs) -> Runs:
    """The different values of each text, in rising order."""
    ordered = Runs(runs.values.copy(), runs.offsets)
    for text in range(len(runs.offsets) - 1):
        ordered.run(text).sort()
    is_new = np.ones(len(ordered.values), bool)
    is_new[1:] = ordered.values[1:] != ordered.values[:-1]
    is_new[runs.offsets[:-1][runs.lengths > 0]] = True
    return ordered.keep(is_new)


def to_list_array(runs: Runs) -> pa.ListArray:
    """Runs of hashes as a column of type `array<bigint>`."""
    return pa.ListArray.from_arrays(
        runs.offsets.astype(np.int32), runs.values.view(np.int64)
    )


def from_list_array(lists: pa.ListArray) -> Runs:
    """The reverse of `to_lists`."""
    values = lists.flatten().to_numpy().view(np.uint64)
    return Runs(
        values, lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
    )


class HashIndex:
    """Finds hashes among fixed keys. A table of flags spares most misses the binary search."""

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys, kind="stable")
        self._keys = keys[self._order]
        self._mask = (1 << min(len(keys).bit_length() + 6, 22)) - 1
        self._flags = np.zeros(self._mask + 1, bool)
        self._flags[keys & self._mask] = True

    def matches(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a position in `hashes` and the position of an equal key, in that order."""
        likely = np.flatnonzero(self._flags[(hashes & self._mask).view(np.int64)])
        first = np.searchsorted(self._keys, hashes[likely], "left")
        counts = np.searchsorted(self._keys, hashes[likely], "right") - first
        return np.repeat(likely, counts), self._order[concat_ranges(first, counts)]
