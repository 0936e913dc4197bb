"""Filter toxic text, near duplicates and benchmark contamination from a corpus, then tokenize it.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory, and processes the
full output of the previous stage. Filter stages preserve the schema of `docs`. Null and empty texts
are never flagged as duplicates or contaminated and produce no tokens. Null IDs are kept, long texts
are not truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from shopheat.llm.bpe import tokenize_documents
from shopheat.llm.decontamination import remove_contaminated
from shopheat.llm.near_duplicates import SimilarityConfig, remove_near_duplicates
from shopheat.llm.queries import load_multilingual_tokenizer
from shopheat.llm.tables import read_corpus_table, configure_arrow_batch_size
from shopheat.llm.toxicity import remove_toxic, train_chain
from shopheat.session import build_session
from shopheat.storage.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the labelled data in `sf_dir`."""
    configure_arrow_batch_size(spark)
    train_docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return remove_toxic(docs, train_chain(train_docs, labels))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping a single row with the lowest ID in each cluster."""
    configure_arrow_batch_size(spark)
    return remove_near_duplicates(
        docs, SimilarityConfig(shingle_words=5, threshold=0.8)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    configure_arrow_batch_size(spark)
    return remove_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `token_ids`, `n_tokens` and a digest of the decoded tokens for each row."""
    configure_arrow_batch_size(spark)
    return tokenize_documents(docs, load_multilingual_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the token ids")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
