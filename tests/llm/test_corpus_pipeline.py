import hashlib
import random

import pytest

import corpus_pipeline
from tests.llm.corpus import documents, apply_random_edits, random_text, sorted_rows


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> tuple[str, list[tuple]]:
    """Write a synthetic dataset with `grr` as its toxic word; return its path and clean rows."""
    rng = random.Random(14)
    data_dir = tmp_path_factory.mktemp("corpus")
    benchmark_text = random_text(rng, 30)
    long_text = random_text(rng, 50_000, 200)
    clean = [(i, random_text(rng, 150, 200)) for i in range(10, 70)]
    clean += [
        (70, None),
        (71, ""),
        (72, ""),
        (None, random_text(rng, 150, 200)),
        (73, long_text),
    ]
    toxic = [(100 + i, random_text(rng, 150, 200) + " grr") for i in range(20)]
    # This has the lower ID, so its clean copy is kept only if toxicity filtering precedes dedup.
    toxic_duplicate = (1, clean[0][1] + " grr")
    duplicates = [
        clean[1],
        (200, clean[2][1].upper()),
        (201, apply_random_edits(rng, clean[3][1], 1)),
    ]
    duplicates.append((202, long_text + " w1"))
    contaminated = (300, f"{random_text(rng, 150, 200)} {benchmark_text}")
    corpus = documents(
        spark, [*clean, *toxic, toxic_duplicate, *duplicates, contaminated]
    )
    labels = [(doc_id, 0) for doc_id, _ in clean] + [(doc_id, 1) for doc_id, _ in toxic]
    tables = {
        "documents": corpus,
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame([(0, benchmark_text)], ["item_id", "text"]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir), clean


def test_encodes_only_clean_documents(spark, planted):
    data_dir, clean = planted
    encoded = corpus_pipeline.run(spark, data_dir)
    expected = [
        (doc_id, hashlib.sha256((text or "").encode()).hexdigest())
        for doc_id, text in clean
    ]
    assert sorted_rows(encoded.select("doc_id", "decoded_sha256")) == sorted_rows(
        expected
    )


def test_stages_accept_empty_input_and_filters_preserve_schema(spark, planted):
    empty_df = documents(spark, [])
    results = [
        stage(spark, empty_df, planted[0]) for _, stage in corpus_pipeline.STAGES
    ]
    assert all(result.isEmpty() for result in results)
    assert all(result.dtypes == empty_df.dtypes for result in results[:-1])
