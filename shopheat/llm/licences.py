"""Detect licence texts and notices in documents using the Dice coefficient over word bigrams."""

import tomllib
from collections.abc import Iterator, Sequence
from importlib import resources
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopheat.llm.tables import make_text_udf
from shopheat.llm.words import HashIndex, Runs, tokenize_alphanumeric, hash_shingles

_MATCHES_TYPE = (
    "array<struct<licence: string, dice: double, first_word: bigint, n_words: bigint>>"
)
_ARROW_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "licence": pa.string(),
            "dice": pa.float64(),
            "first_word": pa.int64(),
            "n_words": pa.int64(),
        }
    )
)
# Spellings that licence texts use interchangeably.
_CANONICAL_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "https": "http",
    "v": "version",
}
_FLOAT_TOLERANCE = 1e-9


class LicenceTemplate(NamedTuple):
    """Reference text for a licence: its full text, a notice or a short statement."""

    licence: str
    text: str


class _Match(NamedTuple):
    licence: str
    dice: float
    first_word: int
    n_words: int


def load_standard_templates() -> list[LicenceTemplate]:
    """Load templates for common open licences (by SPDX id) and the all-rights-reserved notice."""
    toml_text = (
        resources.files(__package__)
        .joinpath("licence_templates.toml")
        .read_text("utf-8")
    )
    return [
        LicenceTemplate(licence, text)
        for licence, spec in tomllib.loads(toml_text).items()
        for text in [
            *spec.get("texts", []),
            *(f"under {name}" for name in spec.get("names", [])),
        ]
    ]


def _hash_bigrams(texts: pa.Array) -> Runs:
    words = tokenize_alphanumeric(texts)
    variant_indices = pc.index_in(
        words.vocabulary, pa.array(_CANONICAL_SPELLINGS.keys(), words.vocabulary.type)
    )
    canonical = pa.array(_CANONICAL_SPELLINGS.values(), words.vocabulary.type).take(
        variant_indices
    )
    return hash_shingles(
        words._replace(vocabulary=pc.coalesce(canonical, words.vocabulary)).hashed(), 2
    )


class _LicenceScanner:
    """Inverted index with one entry per distinct (template, bigram) pair."""

    def __init__(self, templates: Sequence[LicenceTemplate], min_dice: float):
        bigrams = _hash_bigrams(
            pa.array([template.text for template in templates], pa.string())
        )
        pairs = np.stack((bigrams.owners().astype(np.uint64), bigrams.values))
        (template_ids, keys), self._times = np.unique(pairs, axis=1, return_counts=True)
        self._template_of = template_ids.astype(np.intp)
        self._index = HashIndex(keys)
        self._licences = [template.licence for template in templates]
        self._sizes = bigrams.lengths
        self._min_dice = min_dice
        ratio = min_dice / (2 - min_dice)
        self._fewest = np.maximum(
            np.ceil(self._sizes * ratio - _FLOAT_TOLERANCE), 1
        ).astype(np.intp)
        self._most = np.floor(self._sizes / ratio + _FLOAT_TOLERANCE).astype(np.intp)

    def scan(self, texts: pa.Array) -> pa.Array:
        bigrams = _hash_bigrams(texts)
        positions, entries = self._index.matches(bigrams.values)
        hits = Runs(entries, np.searchsorted(positions, bigrams.offsets))
        matches: list[list[_Match]] = [[] for _ in range(len(texts))]
        for text_id, template_id in self._candidates(hits):
            hit_indices = hits.offsets[text_id] + np.flatnonzero(
                self._template_of[hits.run(text_id)] == template_id
            )
            text_positions = positions[hit_indices] - bigrams.offsets[text_id]
            matches[text_id] += self._passages(
                template_id, text_positions, entries[hit_indices]
            )
        return pa.array(map(_remove_overlapping_matches, matches), _ARROW_MATCHES_TYPE)

    def _candidates(self, hits: Runs) -> Iterator[tuple[int, int]]:
        """Return the (text, template) pairs that meet the minimum bigram overlap for a match."""
        n_entries = max(len(self._times), 1)
        n_templates = max(len(self._sizes), 1)
        hit_keys, counts = np.unique(
            hits.owners() * n_entries + hits.values, return_counts=True
        )
        text_ids, entries = np.divmod(hit_keys, n_entries)
        pair_keys = text_ids * n_templates + self._template_of[entries]
        pairs, pair_indices = np.unique(pair_keys, return_inverse=True)
        overlap = np.bincount(
            pair_indices, np.minimum(counts, self._times[entries]), len(pairs)
        )
        candidates = pairs[overlap >= self._fewest[pairs % n_templates]]
        return zip(*np.divmod(candidates, n_templates), strict=True)

    def _passages(
        self, template_id: int, positions: np.ndarray, entries: np.ndarray
    ) -> Iterator[_Match]:
        """Yield the best matching passage starting at each shared bigram, within the size bounds."""
        # A hit adds no overlap if the passage starts at or before its `saturation_start`: the passage
        # then already contains that bigram as many times as the template does.
        order = np.argsort(entries, kind="stable")
        lag_indices = np.arange(len(order)) - self._times[entries[order]]
        repeats = np.flatnonzero(
            lag_indices >= np.searchsorted(entries[order], entries[order])
        )
        saturation_start = np.full(len(order), -1)
        saturation_start[order[repeats]] = order[lag_indices[repeats]]

        stops = np.searchsorted(positions, positions + self._most[template_id])
        for start in np.flatnonzero(
            stops - np.arange(len(stops)) >= self._fewest[template_id]
        ):
            overlap = np.cumsum(saturation_start[start : stops[start]] < start)
            sizes = positions[start : stops[start]] - positions[start] + 1
            dice = 2 * overlap / (sizes + self._sizes[template_id])
            best_idx = dice.argmax()
            if dice[best_idx] >= self._min_dice - _FLOAT_TOLERANCE:
                yield _Match(
                    self._licences[template_id],
                    dice[best_idx],
                    positions[start],
                    sizes[best_idx] + 1,
                )


def _remove_overlapping_matches(matches: list[_Match]) -> list[dict]:
    """Select non-overlapping matches by descending Dice, then length, keeping one per licence."""
    covered: set[int] = set()
    best_by_licence: dict[str, dict] = {}
    for match in sorted(
        matches, key=lambda m: (-m.dice, -m.n_words, m.licence, m.first_word)
    ):
        span = range(match.first_word, match.first_word + match.n_words)
        if covered.isdisjoint(span):
            covered.update(span)
            best_by_licence.setdefault(match.licence, match._asdict())
    return list(best_by_licence.values())


def scan_licences(
    documents: DataFrame,
    templates: Sequence[LicenceTemplate] | None = None,
    min_dice: float = 0.9,
) -> DataFrame:
    """Return each row's `doc_id`, closest `licence`, its `dice`, and all `matches`, best first.

    Text is normalised to lower-case words, ignoring punctuation, line breaks and comment markers.
    Any passage, including the full text, matches a template if the Dice coefficient of their bags
    of word bigrams is at least `min_dice`. This bounds the passage size relative to the template
    size, which prunes most templates and passages before they are compared.

    Null, empty and unmatched texts have a null `licence` and `dice` and no `matches`. Ties are
    broken by longest passage, then by licence name. Texts are never truncated, duplicate rows and
    null ids are preserved, and other columns are ignored. No shuffle is required.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    scanner = _LicenceScanner(
        load_standard_templates() if templates is None else templates, min_dice
    )
    with_matches = documents.select(
        "doc_id", make_text_udf(scanner.scan, _MATCHES_TYPE)().alias("matches")
    )
    best_match = F.get("matches", 0)
    best_match_cols = (best_match[name].alias(name) for name in ("licence", "dice"))
    return with_matches.select("doc_id", *best_match_cols, "matches")
