"""Multi-label toxicity classification with a chain of linear classifiers (Read et al., 2011).

Each classifier uses a document's words and the probabilities of all earlier categories as features.
During training, those probabilities are out-of-fold predictions, so that later classifiers learn
how reliable the earlier ones are on unseen documents.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopheat.llm.tables import store, make_text_udf
from shopheat.llm.words import (
    HashIndex,
    Runs,
    distinct,
    from_list_array,
    tokenize_alphanumeric,
    to_list_array,
)

# Keywords used to assign categories to texts that are already labelled toxic.
CATEGORY_KEYWORDS = {
    "insult": "clown cretin dumb fool idiot imbecile jerk loser moron stupid",
    "contempt": "disgusting filth garbage parasite pathetic scum subhuman trash vermin worthless",
    "threat": "hang kill murder shoot stab strangle",
}

_STEM_LENGTH = 5
_MIN_EVIDENCE = 12.0
_L2_PENALTY = 0.02
_CONVERGENCE_TOLERANCE = 0.01


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits and training hyperparameters.

    The sample has at most `max_rows` labelled documents, up to half of them toxic, whose distinct
    word counts sum to at most `max_words`. Sample weights restore the original class distribution.
    Each classifier uses the `max_features` most informative words and up to `sweeps` iterations of
    coordinate descent. Out-of-fold predictions use `folds` folds.
    """

    max_rows: int = 16_000
    max_words: int = 6_000_000
    max_features: int = 400
    sweeps: int = 30
    folds: int = 3


def _extract_word_features(texts: pa.Array) -> Runs:
    """Return each text's distinct word and stem hashes. Stems let rare forms share a feature."""
    words = tokenize_alphanumeric(texts)
    stems = words._replace(
        vocabulary=pc.utf8_slice_codeunits(words.vocabulary, 0, _STEM_LENGTH)
    )
    feature_hashes = np.column_stack((words.hashes(), stems.hashes()))[
        words.tokens.values
    ]
    return distinct(Runs(feature_hashes.ravel(), 2 * words.tokens.offsets))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))


def _build_dense_features(
    word_sets: Runs, previous_probs: Sequence[np.ndarray]
) -> np.ndarray:
    """Stack an intercept, two length features and the earlier categories' probabilities as rows."""
    sizes = word_sets.lengths
    return np.stack(
        [
            np.ones(len(sizes)),
            np.log1p(sizes) - 5,
            np.sqrt(sizes) / 16 - 1,
            *previous_probs,
        ]
    )


class CategoryClassifier(NamedTuple):
    """A logistic regression model over binary word features and dense features."""

    words: np.ndarray
    word_weights: np.ndarray
    dense_weights: np.ndarray

    def predict(
        self, word_sets: Runs, previous_probs: Sequence[np.ndarray]
    ) -> np.ndarray:
        positions, features = HashIndex(self.words).matches(word_sets.values)
        active_features = Runs(features, np.searchsorted(positions, word_sets.offsets))
        word_logits = active_features.totals(self.word_weights[features])
        return _sigmoid(
            word_logits
            + self.dense_weights @ _build_dense_features(word_sets, previous_probs)
        )


class ClassifierChain(NamedTuple):
    """Classifiers keyed by category, in execution order. The last one predicts `toxic`."""

    links: dict[str, CategoryClassifier]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        word_sets = _extract_word_features(texts)
        probabilities = []
        for classifier in self.links.values():
            probabilities.append(classifier.predict(word_sets, probabilities))
        return pa.StructArray.from_arrays(probabilities, list(self.links))


class TrainingSample:
    """Weighted training documents with an inverted index of words found in multiple documents."""

    def __init__(self, word_sets: Runs, weights: np.ndarray, config: TrainingConfig):
        self.word_sets = word_sets
        self._weights = weights
        self._training = config
        row_indices = np.arange(len(weights), dtype=np.int32)
        postings = np.repeat(row_indices, word_sets.lengths)[
            np.argsort(word_sets.values)
        ]
        words, counts = np.unique(word_sets.values, return_counts=True)
        self._rows = postings[np.repeat(counts > 1, counts)]
        self._words = words[counts > 1]
        self._counts = counts[counts > 1]
        self._starts = np.cumsum(self._counts) - self._counts

    def _telling_words(self, target: np.ndarray, train_mask: np.ndarray) -> np.ndarray:
        """Select the words most associated with the category, using a likelihood-ratio test."""
        if (
            not len(self._words)
            or not target[train_mask].any()
            or target[train_mask].all()
        ):
            return np.empty(0, np.intp)
        base_rate = target[train_mask].mean()
        doc_freq = np.add.reduceat(train_mask[self._rows], self._starts, dtype=np.int32)
        positives = np.add.reduceat(
            (train_mask & target)[self._rows], self._starts, dtype=np.int32
        )
        candidates = np.flatnonzero(positives > base_rate * doc_freq)
        doc_freq = doc_freq[candidates]
        positives = positives[candidates]
        negatives = doc_freq - positives
        g_scores = 2 * positives * np.log(positives / (base_rate * doc_freq))
        g_scores += (
            2
            * negatives
            * np.log(np.maximum(negatives, 1) / ((1 - base_rate) * doc_freq))
        )
        top_indices = np.argsort(-g_scores, kind="stable")[
            : self._training.max_features
        ]
        return candidates[top_indices[g_scores[top_indices] >= _MIN_EVIDENCE]]

    def fit(
        self,
        target: np.ndarray,
        previous_probs: Sequence[np.ndarray],
        train_mask: np.ndarray,
    ) -> CategoryClassifier:
        """Fit an L2-regularised logistic regression using only the rows in `train_mask`."""
        features = self._telling_words(target, train_mask)
        dense = _build_dense_features(self.word_sets, previous_probs)
        spans = zip(self._starts[features], self._counts[features], strict=True)
        columns = [(slice(None), values) for values in dense]
        columns += [(self._rows[start : start + count], 1.0) for start, count in spans]
        coefficients = np.zeros(len(columns))
        logits = np.zeros(len(target))
        weights = self._weights * train_mask
        for _ in range(self._training.sweeps):
            previous_coefficients = coefficients.copy()
            for index, (rows, values) in enumerate(columns):
                probs = _sigmoid(logits[rows])
                weighted = weights[rows] * values
                curvature = (weighted * values) @ (probs * (1 - probs)) + _L2_PENALTY
                gradient = (
                    weighted @ (target[rows] - probs)
                    - _L2_PENALTY * coefficients[index]
                )
                step = min(max(gradient / curvature, -1), 1)
                coefficients[index] += step
                logits[rows] += step * values
            if (
                np.abs(coefficients - previous_coefficients).max()
                < _CONVERGENCE_TOLERANCE
            ):
                break
        return CategoryClassifier(
            self._words[features],
            coefficients[len(dense) :],
            coefficients[: len(dense)],
        )

    def out_of_fold(
        self, target: np.ndarray, previous_probs: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return each row's out-of-fold probability. Duplicate documents share a fold."""
        n_folds = self._training.folds
        folds = (
            np.array([self.word_sets.run(row).sum() for row in range(len(target))])
            % n_folds
        )
        predictions = np.zeros(len(target))
        for held_out in (folds == fold for fold in range(n_folds)):
            classifier = self.fit(target, previous_probs, ~held_out)
            predictions[held_out] = classifier.predict(self.word_sets, previous_probs)[
                held_out
            ]
        return predictions


def _sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label_cols: Sequence[str],
    config: TrainingConfig,
) -> tuple[pa.Table, np.ndarray]:
    """Return the sample's labels and word sets, and the clean and toxic counts before sampling."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()
    )
    flags = (
        F.coalesce(F.max(F.col(name).cast("int")) > 0, F.lit(False))
        for name in label_cols
    )
    deduped_labels = valid_labels.groupBy("doc_id").agg(
        *map(Column.alias, flags, label_cols)
    )
    matched_labels = store(
        deduped_labels.join(documents.select("doc_id").distinct(), "doc_id")
    ).rows
    class_counts = matched_labels.agg(
        F.count_if(~F.col("toxic")), F.count_if("toxic")
    ).first()

    sample_key = F.xxhash64("doc_id")
    n_toxic = min(class_counts[1], config.max_rows // 2)
    toxic = matched_labels.filter("toxic").orderBy(sample_key).limit(n_toxic)
    clean = (
        matched_labels.filter("NOT toxic")
        .orderBy(sample_key)
        .limit(config.max_rows - n_toxic)
    )
    words = make_text_udf(
        lambda texts: to_list_array(_extract_word_features(texts)), "array<bigint>"
    )()
    sampled_docs = documents.select("doc_id", "text").join(
        F.broadcast(toxic.union(clean)), "doc_id"
    )
    sample = store(
        sampled_docs.select("doc_id", *label_cols, words.alias("words"))
    ).rows

    # The unpartitioned window is safe: it processes at most `max_rows` rows, one per id.
    sizes = sample.groupBy("doc_id").agg(F.sum(F.size("words") + 1).alias("size"))
    sizes = sizes.filter(F.col("size") <= config.max_words)
    cumulative_sizes = sizes.select(
        "doc_id", F.sum("size").over(Window.orderBy(sample_key)).alias("filled")
    )
    ids_within_limit = F.broadcast(
        cumulative_sizes.filter(F.col("filled") <= config.max_words)
    )
    sample_table = (
        sample.join(ids_within_limit, "doc_id", "semi").toArrow().sort_by("doc_id")
    )
    pa.default_memory_pool().release_unused()
    return sample_table, np.array(class_counts)


def train_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] | Mapping[str, str] = CATEGORY_KEYWORDS,
    config: TrainingConfig = TrainingConfig(),
) -> ClassifierChain:
    """Train a classifier chain for `categories` and then `toxic`, on a sample limited by `config`.

    `labels` has `doc_id` and `toxic` (0 or 1). If `categories` is a sequence, it names additional
    binary label columns. If it is a mapping, it supplies keywords: a toxic document belongs to each
    category for which it contains a keyword. Labels with no id, matching document or `toxic` value
    are dropped, null categories count as 0, and duplicate labels resolve to the maximum. With no
    labels, every probability is 0.5.
    """
    keywords = categories if isinstance(categories, Mapping) else {}
    label_cols = [name for name in [*categories, "toxic"] if name not in keywords]
    sample_table, class_counts = _sample_labelled_documents(
        documents, labels, label_cols, config
    )
    targets = {name: sample_table[name].to_numpy().astype(bool) for name in label_cols}
    word_sets = from_list_array(sample_table["words"].combine_chunks())
    classes = targets["toxic"].astype(int)
    for name, words in keywords.items():
        is_keyword = np.isin(
            word_sets.values, _extract_word_features(pa.array([words])).values
        )
        targets[name] = targets["toxic"] & (word_sets.keep(is_keyword).lengths > 0)

    class_priors = class_counts[classes] / max(class_counts.sum(), 1)
    sample = TrainingSample(
        word_sets, class_priors * len(classes) / np.bincount(classes)[classes], config
    )
    classifiers = {}
    previous_probs = []
    train_mask = np.ones(len(classes), bool)
    for name in categories:
        classifiers[name] = sample.fit(targets[name], previous_probs, train_mask)
        previous_probs.append(sample.out_of_fold(targets[name], previous_probs))
    return ClassifierChain(
        {
            **classifiers,
            "toxic": sample.fit(targets["toxic"], previous_probs, train_mask),
        }
    )


def _predict_probabilities(chain: ClassifierChain) -> Column:
    return make_text_udf(
        chain.predict, ", ".join(f"`{name}` double" for name in chain.links)
    )()


def score_toxicity(
    documents: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Return each row's `doc_id`, `toxic` flag and one `<category>_probability` per classifier.

    A text is toxic if its probability is strictly greater than `threshold`. Null and empty texts
    are scored as having no words, and long texts are not truncated. Duplicate rows and null ids are
    preserved, and other columns are ignored. No shuffle is required.
    """
    scored = documents.select("doc_id", _predict_probabilities(chain).alias("chances"))
    probability_cols = (
        scored.chances[name].alias(f"{name}_probability")
        for name in reversed(chain.links)
    )
    return scored.select(
        "doc_id", (F.col("chances.toxic") > threshold).alias("toxic"), *probability_cols
    )


def remove_toxic(
    documents: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that `score_toxicity` flags as toxic, preserving all columns."""
    return documents.filter(_predict_probabilities(chain)["toxic"] <= threshold)
