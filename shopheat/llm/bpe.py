"""Byte-level BPE with the tiktoken library and a local rank file."""

import base64
import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopheat.functions.columns import evaluate_once
from shopheat.llm.tables import sanitize_utf8
from shopheat.llm.words import lengths_to_offsets, iter_text_slices

# Pre-tokenization pattern used to train the rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions that no SPLIT_PATTERN match or lookahead crosses: the start of a whitespace run, and a
# letter or digit followed by punctuation. These characters are stable across Unicode versions, so
# both regex engines classify them identically.
_SAFE_BOUNDARY = re.compile(
    r"(?<=\S)(?=[ \t\r\n])|(?<=[0-9A-Za-z一-龥])(?=[!-/:-@\[-`{-~、。，])"
)
_ROWS_PER_DECODED_BATCH = 512


class _Codec:
    """Per-task wrapper around the tiktoken encoders."""

    def __init__(self, rank_file: bytes, chunk_chars: int):
        self._rank_file = rank_file
        self._chunk_chars = chunk_chars
        self._splitting = self._encoding(SPLIT_PATTERN)

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        lines = map(bytes.split, self._rank_file.splitlines())
        ranks = {base64.b64decode(line[0]): int(line[1]) for line in lines if line}
        name = hashlib.sha256(self._rank_file).hexdigest()
        return tiktoken.Encoding(
            name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def _encoded_parts(self, text: str) -> Iterator[np.ndarray]:
        for chunk in split_at_safe_boundaries(text, self._chunk_chars):
            if len(chunk) <= 2 * self._chunk_chars:
                yield self._splitting.encode_to_numpy(chunk, disallowed_special=())
            else:
                # Pre-tokenize oversized chunks here to avoid a regex stack overflow in tiktoken.
                for match in regex.finditer(SPLIT_PATTERN, chunk):
                    yield self._unsplit.encode_to_numpy(match[0], disallowed_special=())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        encoded = [list(self._encoded_parts(text or "")) for text in texts.to_pylist()]
        offsets = lengths_to_offsets(
            np.array([sum(map(len, parts)) for parts in encoded])
        )
        ids = np.concatenate(
            [np.empty(0, np.uint32), *(part for parts in encoded for part in parts)]
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        non_null_ids = (ids.values.drop_null() for ids in id_lists.fill_null([]))
        token_lists = (ids.to_numpy().tolist() for ids in non_null_ids)
        return pa.array(map(self._splitting.decode_bytes, token_lists), pa.binary())

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode(ids)], ["token_ids", "decoded"]
        )


def split_at_safe_boundaries(text: str, chunk_chars: int) -> Iterator[str]:
    """Split `text` at the first safe boundary after every `chunk_chars` characters."""
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + chunk_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


@dataclass(frozen=True)
class BytePairTokenizer:
    """BPE tokenizer for columns. Ranks are serialized with each task, so executors read no files.

    Token IDs match `encode_ordinary` on the full text, regardless of `chunk_chars`. There are no
    special tokens: a string such as `<|endoftext|>` is encoded as ordinary text.
    """

    rank_file: bytes
    chunk_chars: int = 32_768

    @classmethod
    def from_file(cls, path: str, chunk_chars: int = 32_768) -> "BytePairTokenizer":
        """Load a rank file on the driver. Each line contains a base64 token and its rank."""
        return cls(Path(path).read_bytes(), chunk_chars)

    def _apply(self, method: Callable, return_type: str, text: Column) -> Column:
        @F.arrow_udf(return_type)
        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _Codec(self.rank_file, self.chunk_chars)
            for texts in batches:
                for row_slice in iter_text_slices(texts):
                    yield method(codec, texts[row_slice])

        return encode_texts(sanitize_utf8(text))

    def encode(self, text: Column) -> Column:
        """Encode text of any length as token IDs. Null or empty text produces an empty array."""
        return self._apply(_Codec.encode, "array<int>", text)

    def round_trip(self, text: Column) -> Column:
        """Return `token_ids` and their `decoded` bytes, using one Python worker instead of two."""
        return self._apply(
            _Codec.round_trip, "token_ids array<int>, decoded binary", text
        )

    def decode(self, token_ids: Column) -> Column:
        """Decode token IDs to raw bytes, which may not end on a character boundary.

        Null arrays and null IDs decode to empty bytes. Out-of-vocabulary IDs raise an error.
        """

        @F.arrow_udf("binary")
        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _Codec(self.rank_file, self.chunk_chars)
            for id_lists in batches:
                for start in range(0, len(id_lists), _ROWS_PER_DECODED_BATCH):
                    yield codec.decode(id_lists.slice(start, _ROWS_PER_DECODED_BATCH))

        return decode_ids(token_ids)


def tokenize_documents(documents: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Return `doc_id`, `token_ids`, `n_tokens` and `decoded_sha256` per row, without a shuffle.

    The digest covers the decoded bytes, so it can be used to verify the round trip. Null or empty
    `text` produces no tokens. Duplicate rows and null IDs are kept, and other columns are ignored.
    """
    round_trip = evaluate_once(tokenizer.round_trip(F.col("text"))).alias("both")
    return documents.select("doc_id", round_trip).select(
        "doc_id",
        "both.token_ids",
        F.size("both.token_ids").cast("bigint").alias("n_tokens"),
        F.sha2("both.decoded", 256).alias("decoded_sha256"),
    )
