"""Parse formatted chat examples to verify that no turns or replies were lost or modified."""

import hashlib
import itertools
from collections.abc import Iterable, Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopheat.llm.chat import parse_turns, extract_trainable_text
from shopheat.operators.counting import union_by_name

_DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,"
    " formatted_chars bigint, n_examples bigint"
)
_ARROW_DIGEST_SCHEMA = pa.schema(
    (name, pa.string() if dtype == "string" else pa.int64())
    for name, dtype in map(str.split, _DIGEST_SCHEMA.split(","))
)
_ROWS_PER_BATCH = 4096


def _compute_conversation_digest(conv_id: int | None, pieces: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(
        ("n_turns", "loss_chars", "formatted_chars", "n_examples"), 0
    )
    for row in pieces:
        totals["formatted_chars"] += row["chars"] or 0
        for turn in row["turns"] or []:
            turns_hash.update(f"{turn['role']}\n{turn['text']}\n".encode())
            totals["n_turns"] += 1
        if row["reply"] is not None:
            loss_hash.update(row["reply"].encode())
            totals["loss_chars"] += len(row["reply"])
            totals["n_examples"] += 1
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **digests, **totals}


def _compute_digest_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = itertools.chain.from_iterable(batch.to_pylist() for batch in batches)
    digests = itertools.starmap(
        _compute_conversation_digest, itertools.groupby(rows, itemgetter("conv_id"))
    )
    while batch := list(itertools.islice(digests, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch, _ARROW_DIGEST_SCHEMA)


def _compute_digests(pieces: DataFrame) -> DataFrame:
    sorted_rows = pieces.repartition("conv_id").sortWithinPartitions(
        "conv_id", "n_turns", "part"
    )
    return sorted_rows.select("conv_id", "chars", "reply", "turns").mapInArrow(
        _compute_digest_batches, _DIGEST_SCHEMA
    )


def digest_conversations(examples: DataFrame) -> DataFrame:
    """Compute counts and digests per conversation from examples built with `keep_unanswered`.

    `turns_sha256` hashes the newline-terminated role and text of all `n_turns` turns, parsed from
    the full-conversation example. `loss_sha256` hashes the `loss_chars` code points covered by the
    loss masks of all `n_examples` examples, unescaped and in order. `formatted_chars` is the total
    length of all examples. Hashing is sequential, so a conversation's turns and replies stream
    through a single task in batches. Lengths of replicated context rows are aggregated map-side.

    `expand_prefix_targets` returns single-part conversations already partitioned by `conv_id`. They
    are hashed separately from split conversations to avoid shuffling their text again.
    """
    parsed = examples.select(
        F.col("conv_id").cast("bigint"),
        "n_turns",
        "part",
        "is_split",
        F.length("text").alias("chars"),
        extract_trainable_text().alias("reply"),
        F.when(F.col("is_whole"), parse_turns(F.col("text"))).alias("turns"),
        (F.col("is_whole") | F.col("loss_start").isNotNull()).alias("is_read"),
    )
    unsplit_rows = parsed.filter("NOT is_split")
    split_rows = parsed.filter("is_split")
    context_lengths = (
        split_rows.filter("NOT is_read")
        .groupBy("conv_id")
        .agg(F.sum("chars").alias("chars"))
    )
    return _compute_digests(unsplit_rows).union(
        _compute_digests(union_by_name(split_rows.filter("is_read"), context_lengths))
    )
