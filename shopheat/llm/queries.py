"""Jobs that run the corpus operators with production settings on the tables in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopheat.llm.bpe import BytePairTokenizer, tokenize_documents
from shopheat.llm.chat import expand_prefix_targets
from shopheat.llm.decontamination import find_contamination
from shopheat.llm.hamming_search import hamming_top_k, sign_code
from shopheat.llm.language_model import score_documents, train_language_model
from shopheat.llm.licences import scan_licences
from shopheat.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from shopheat.llm.tables import read_corpus_table
from shopheat.llm.toxicity import score_toxicity, train_chain
from shopheat.llm.url_filter import UrlRule, classify_urls
from shopheat.llm.warc_reader import read_warc
from shopheat.llm.warc_writer import base32_digest, write_warc
from shopheat.storage.scratch import scratch_path

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

# DuckDB reference query that applies the rules to each page; tests compare `url_verdicts` with it.
URL_VERDICTS_SQL = """
WITH rules(verdict, domain, prefix) AS (VALUES
    ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
    ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), places AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule,
       arg_max(verdict, length(domain || prefix)) AS verdict
FROM places LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""


def load_multilingual_tokenizer(tokenizer_dir: str | None = None) -> BytePairTokenizer:
    """Load the multilingual BPE tokenizer from `tokenizer_dir`, defaulting to `$TOKENIZER_DIR`."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return BytePairTokenizer.from_file(
        os.path.join(directory, "byte_bpe_multi_50k.tiktoken")
    )


def hidden_markov_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's likelihood under a model trained without the 20% `held_out` split."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(1)
    scores = score_documents(
        documents, train_language_model(documents.filter(~held_out))
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back and report each full payload's size and digest.

    Response values are computed from the bytes read. Revisit records have no payload, so their
    values come from the headers.
    """
    warc_dir = scratch_path(spark, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), warc_dir)
    headers = F.col("headers")
    is_revisit = headers["warc-type"] == "revisit"
    declared_size = F.col("http_headers")["content-length"].cast("bigint")
    declared_digest = F.substring_index(headers["warc-payload-digest"], ":", -1)
    records = read_warc(spark, warc_dir).withColumn("sha1", F.sha1("payload"))
    return records.select(
        headers["page-id"].cast("bigint").alias("page_id"),
        F.when(is_revisit, declared_size)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(base32_digest("sha1"))
        .alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        headers["refers-to-page-id"].cast("bigint").alias("refers_to"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to the host link graph."""
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier chain on the labels and score every document's toxicity categories."""
    documents = read_corpus_table(spark, data_dir, "documents")
    chain = train_chain(documents, read_corpus_table(spark, data_dir, "labels"))
    return score_toxicity(documents, chain)


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(
        documents, SimilarityConfig(shingle_words=4, threshold=0.85)
    )


def licence_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the standard licences declared in each document."""
    return scan_licences(read_corpus_table(spark, data_dir, "documents"))


def chat_training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one formatted training example per assistant turn, with the loss mask on that reply."""
    return expand_prefix_targets(read_corpus_table(spark, data_dir, "conversations"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items contained in each document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )


def hamming_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest embeddings by sign-code Hamming distance for each id divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    code = sign_code(F.col("embedding").cast("array<double>"))
    codes = embeddings.select(F.col("vec_id").alias("id"), code.alias("code"))
    return hamming_top_k(codes, codes.filter(F.col("id") % 50 == 0), k=10)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded bytes."""
    tokenizer = load_multilingual_tokenizer(tokenizer_dir)
    encoded = tokenize_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer
    )
    ids_sha256 = F.sha2(
        F.array_join(F.col("token_ids").cast("array<string>"), ","), 256
    )
    return encoded.select(
        "doc_id", "n_tokens", ids_sha256.alias("ids_sha256"), "decoded_sha256"
    )


JOBS = (
    hidden_markov_scores,
    warc_round_trip,
    url_verdicts,
    toxicity_scores,
    jaccard_components,
    licence_matches,
    chat_training_examples,
    benchmark_contamination,
    hamming_neighbours,
    bpe_round_trip,
)
