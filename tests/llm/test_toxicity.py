import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shopheat.llm import toxicity
from shopheat.llm.tables import read_corpus_table
from shopheat.llm.toxicity import (
    TrainingSample,
    TrainingConfig,
    remove_toxic,
    score_toxicity,
    train_chain,
)
from shopheat.llm.words import distinct, tokenize_alphanumeric
from tests.llm.corpus import documents, random_text, sorted_rows

LABELS_SCHEMA = "doc_id bigint, rude int, menacing int, toxic int"


def labelled_corpus(spark):
    """Build synthetic documents and labels where `grr` marks a rude word and `zap` a threat."""
    rng, texts, labels = random.Random(8), [], []
    for doc_id in range(600):
        is_rude = doc_id % 7 == 0
        is_menacing = doc_id % 11 == 0
        text = random_text(rng, rng.randrange(80), 300)
        texts.append((doc_id, text + " grr" * is_rude + " zap" * is_menacing))
        labels.append(
            (doc_id, int(is_rude), int(is_menacing), int(is_rude or is_menacing))
        )
    texts += [(600, None), (None, "grr"), texts[0]]
    labels += [
        (600, None, 0, 0),
        (None, 1, 1, 1),
        (1, 1, 1, None),
        (999, 1, 1, 1),
        labels[0],
    ]
    return documents(spark, texts), spark.createDataFrame(labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def chain(spark):
    return train_chain(*labelled_corpus(spark), ["rude", "menacing"])


def test_categories_are_distinguished_and_used_by_final_classifier(spark, chain):
    rows = [(1, "w1 GRR! w2"), (2, "w1 zap, w2"), (3, "w1 w2")]
    scores = score_toxicity(documents(spark, rows), chain).orderBy("doc_id").collect()
    actual = [
        (r.rude_probability > 0.5, r.menacing_probability > 0.5, r.toxic)
        for r in scores
    ]
    assert actual == [(True, False, True), (False, True, True), (False, False, False)]
    assert (chain.links["toxic"].dense_weights[-2:] > 0).all()


def test_edge_case_rows_are_classified_independently(spark, chain):
    clean_rows = [
        (1, None),
        (2, ""),
        (None, "w1"),
        (3, "w2"),
        (3, "w2"),
        (4, "w1 w2 " * 100_000),
    ]
    input_df = documents(
        spark, [*clean_rows, (3, "grr"), (None, "zap"), (5, "w1 w2 " * 100_000 + "grr")]
    )
    filtered_df = remove_toxic(input_df, chain)
    assert filtered_df.columns == input_df.columns
    assert sorted_rows(filtered_df.select("doc_id", "text")) == sorted_rows(clean_rows)
    class_counts_df = score_toxicity(input_df, chain).groupBy("toxic").count()
    assert sorted_rows(class_counts_df) == [(False, 6), (True, 3)]
    assert score_toxicity(documents(spark, []), chain).isEmpty()


def test_empty_labels_predict_non_toxic_with_probability_one_half(spark):
    input_df = documents(spark, [(1, "grr")])
    chain = train_chain(input_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert tuple(score_toxicity(input_df, chain).first())[:3] == (1, False, 0.5)


def test_out_of_fold_predictions_do_not_leak_labels():
    texts = pa.array([f"own{i}" for i in range(60) for _ in range(12)])
    target = np.repeat(np.arange(60) % 3 == 0, 12)
    sample = TrainingSample(
        distinct(tokenize_alphanumeric(texts).hashed()), np.ones(720), TrainingConfig()
    )
    in_sample = sample.fit(target, [], np.ones(720, bool)).predict(sample.word_sets, [])
    assert (
        in_sample[target].min() > 0.8
        and sample.out_of_fold(target, [])[target].max() < 0.5
    )


def test_training_sample_respects_document_and_word_limits(spark):
    corpus_df, labels_df = labelled_corpus(spark)
    sample, totals = toxicity._sample_labelled_documents(
        corpus_df, labels_df, ["toxic"], TrainingConfig(40, max_words=900)
    )
    assert (
        10 < len(sample) <= 40
        and len(sample["words"].combine_chunks().flatten()) <= 900
    )
    assert totals.sum() == 601


def test_recall_and_precision_on_held_out_data(spark, large_dir):
    corpus_df, labels_df = (
        read_corpus_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 5 == 0
    scores_df = score_toxicity(
        corpus_df.filter(is_held_out),
        train_chain(corpus_df, labels_df.filter(~is_held_out)),
    )
    predictions = scores_df.join(
        labels_df.selectExpr("doc_id", "toxic = 1 AS truth"), "doc_id"
    ).collect()
    true_positives = sum(row.toxic and row.truth for row in predictions)
    assert true_positives > 0.85 * sum(row.truth for row in predictions)
    assert true_positives > 0.95 * sum(row.toxic for row in predictions)
