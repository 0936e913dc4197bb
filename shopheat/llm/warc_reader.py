"""Read WARC archives in parallel byte ranges, with verified record boundaries.

A payload can contain arbitrary bytes, including whole WARC records, so a task that starts mid-file
cannot identify real headers by pattern matching alone. Instead, every match is a candidate whose
Content-Length gives the offset of its successor. The real records are the candidates reachable
from offset 0 through the successor chain. Pointer jumping finds them, first within each range and
then across ranges using joins. Only offsets are shuffled.

In a `.gz` archive, each record is a gzip member. Candidates are the offsets at which a complete
member can be decompressed, and the successor starts where that member ends.
"""

import io
import math
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopheat.llm.tables import explode_indices, store

_MAGIC = re.compile(rb"WARC/1\.[01](?=\r\n)")
_GZIP_MAGIC = b"\x1f\x8b\x08"
_HEADER_TERMINATOR = b"\r\n\r\n"
_CONTENT_LENGTH = re.compile(rb"\r\n(?i:content-length):[ \t]*(\d{1,18})[ \t]*(?=\r\n)")
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_LOOKAHEAD_BYTES = 4096
_BUFFER_BYTES = 1 << 20
_RANGES_PER_TASK = 4

_CANDIDATE_SCHEMA = "path string, offset bigint, jump bigint"
_RECORD_SCHEMA = (
    "path string, offset bigint, headers map<string, string>, http_headers map<string, string>,"
    " payload binary"
)
_ARROW_HEADERS_TYPE = pa.map_(pa.string(), pa.string())
_ARROW_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": _ARROW_HEADERS_TYPE,
        "http_headers": _ARROW_HEADERS_TYPE,
        "payload": pa.binary(),
    }
)


def _open(path: str) -> BinaryIO:
    file_system, fs_path = FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))
    return io.BufferedReader(file_system.open_input_file(fs_path), _BUFFER_BYTES)


def _read_range(archive: BinaryIO, start: int, stop: int) -> bytes:
    """Read a byte range, extending it to complete any header that starts within it."""
    archive.seek(start)
    data = archive.read(stop - start + _LOOKAHEAD_BYTES)
    last_header = data.rfind(b"WARC/", 0, stop - start + len(b"WARC/") - 1)
    while (
        last_header >= 0
        and data.find(_HEADER_TERMINATOR, last_header) < 0
        and (chunk := archive.read(len(data)))
    ):
        data += chunk
    return data


def find_candidate_offsets(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate record offsets in the first `length` bytes, and their successor offsets."""
    starts = np.array(
        [m.start() for m in _MAGIC.finditer(data) if m.start() < length], np.int64
    )
    terminators = np.array(
        [*(m.start() for m in re.finditer(_HEADER_TERMINATOR, data)), len(data)]
    )
    length_fields = [(m.start(), int(m[1])) for m in _CONTENT_LENGTH.finditer(data)]
    field_offsets, content_lengths = np.array([*length_fields, (len(data), 0)]).T
    header_ends = terminators[np.searchsorted(terminators, starts)]
    field_indices = np.searchsorted(field_offsets, starts)
    is_complete = (field_offsets[field_indices] < header_ends) & (
        header_ends < len(data)
    )
    return (
        starts[is_complete],
        (header_ends + content_lengths[field_indices] + 2 * len(_HEADER_TERMINATOR))[
            is_complete
        ],
    )


def _scan_uncompressed_offsets(
    archive: BinaryIO, start: int, stop: int
) -> tuple[np.ndarray, np.ndarray]:
    return find_candidate_offsets(_read_range(archive, start, stop), stop - start)


def _inflate(archive: BinaryIO, offset: int) -> tuple[bytes, int] | None:
    """Return a gzip member's content and end offset, or None if it is invalid or truncated."""
    archive.seek(offset)
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    chunks = []
    try:
        while not decompressor.eof and (compressed := archive.read(_LOOKAHEAD_BYTES)):
            chunks.append(decompressor.decompress(compressed))
    except zlib.error:
        return None
    return (
        (b"".join(chunks), archive.tell() - len(decompressor.unused_data))
        if decompressor.eof
        else None
    )


def _scan_gzip_offsets(
    archive: BinaryIO, start: int, stop: int
) -> tuple[np.ndarray, np.ndarray]:
    archive.seek(start)
    data = archive.read(stop - start + len(_GZIP_MAGIC) - 1)
    magic_offsets = (start + match.start() for match in re.finditer(_GZIP_MAGIC, data))
    member_spans = [
        (offset, member[1])
        for offset in magic_offsets
        if (member := _inflate(archive, offset))
    ]
    offsets, successors = np.array(member_spans, np.int64).reshape(-1, 2).T - start
    return offsets, successors


def find_chain_exits(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """For each candidate, return the first offset in its successor chain not found in `offsets`."""
    next_indices = np.searchsorted(offsets, successors)
    pointers = np.where(
        np.append(offsets, -1)[next_indices] == successors,
        next_indices,
        np.arange(len(offsets)),
    )
    while (pointers != pointers[pointers]).any():
        pointers = pointers[pointers]
    return successors[pointers]


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start, stop in zip(*batch.to_pydict().values(), strict=True):
            with _open(path) as archive:
                scan_offsets = (
                    _scan_gzip_offsets
                    if path.endswith(".gz")
                    else _scan_uncompressed_offsets
                )
                offsets, successors = scan_offsets(archive, start, stop)
            exits = start + find_chain_exits(offsets, successors)
            paths = pa.repeat(path, len(offsets))
            yield pa.record_batch(
                {"path": paths, "offset": start + offsets, "jump": exits}
            )


def _find_reachable_offsets(
    files: DataFrame, candidates: DataFrame, max_chain_length: int
) -> DataFrame:
    """Return each `path` and `offset` where a file's record chain enters a range, breaks or ends.

    After `n` iterations, every pointer spans 2^n ranges and the first 2^n offsets are verified.
    """
    node_keys = ["path", "offset"]
    file_starts = files.select("path", F.lit(0).cast("bigint").alias("offset"))
    entry_points = file_starts.union(candidates.select("path", "jump")).distinct()
    nodes = entry_points.join(candidates, node_keys, "left").withColumn(
        "reached", F.col("offset") == 0
    )
    for _ in range(max_chain_length.bit_length()):
        nodes = store(nodes).rows
        next_hops = nodes.select(
            "path", F.col("offset").alias("jump"), F.col("jump").alias("beyond")
        )
        reached_targets = (
            nodes.filter("reached")
            .select("path", F.col("jump").alias("offset"))
            .distinct()
        )
        nodes = (
            nodes.join(
                reached_targets.withColumn("landed", F.lit(True)), node_keys, "left"
            )
            .join(next_hops, ["path", "jump"], "left")
            .select(
                *node_keys,
                F.col("beyond").alias("jump"),
                F.coalesce("landed", "reached").alias("reached"),
            )
        )
    return nodes.filter("reached").select(*node_keys)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    lines = _FOLDED_LINE.sub(" ", header.decode("utf-8", "replace")).split("\r\n")[1:]
    parts = (line.partition(":") for line in reversed(lines))
    return {name.strip().lower(): value.strip(" \t") for name, _, value in parts}


def _iter_records(
    archive: BinaryIO, start: int, stop: int, size: int
) -> Iterator[dict]:
    """Yield records that begin between the verified `start` and `stop`, until the chain breaks."""
    data = _read_range(archive, start, stop)
    successors = dict(
        zip(
            *(x.tolist() for x in find_candidate_offsets(data, stop - start)),
            strict=True,
        )
    )
    if 0 not in successors:
        yield {"offset": start}
    offset = 0
    while offset in successors:
        end = successors[offset]
        if len(data) < end <= size - start:
            data += archive.read(end - len(data))
        record = {"offset": start + offset}
        if data.startswith(_HEADER_TERMINATOR, end - len(_HEADER_TERMINATOR)):
            header, _, block = data[offset : end - len(_HEADER_TERMINATOR)].partition(
                _HEADER_TERMINATOR
            )
            record |= {
                "headers": _parse_header_fields(header),
                "http_headers": {},
                "payload": block,
            }
            if (
                record["headers"]
                .get("content-type", "")
                .lower()
                .startswith("application/http")
            ):
                http_header, _, payload = block.partition(_HEADER_TERMINATOR)
                record |= {
                    "http_headers": _parse_header_fields(http_header),
                    "payload": payload,
                }
        yield record
        offset = end


def _iter_gzip_records(
    archive: BinaryIO, start: int, stop: int, size: int
) -> Iterator[dict]:
    offset = start
    while offset < min(stop, size) and (member := _inflate(archive, offset)):
        content, end = member
        for record in _iter_records(io.BytesIO(content), 0, len(content), len(content)):
            yield record | {"offset": offset}
        offset = end
    if offset == start:
        yield {"offset": start}


def read_warc(
    spark: SparkSession,
    input_path: str,
    range_bytes: int = 16 << 20,
    strict: bool = True,
) -> DataFrame:
    """Read all WARC records in a directory or glob, with their `path`, `offset` and content.

    `headers` and `http_headers` map lowercase field names to their first value. `payload` is the
    raw HTTP body, or the whole content block for non-HTTP records. Records can be any length, and
    empty files are skipped. A truncated or malformed record raises an error. With `strict=False`,
    it becomes a row with null content, and reading continues as far as the successor chain allows.

    Tasks read about `range_bytes` at a time through Arrow's file systems, which support local
    disks, HDFS, S3, GCS and Azure.
    """
    file_listing = spark.read.format("binaryFile").load(input_path).filter("length > 0")
    files = store(
        file_listing.select(F.col("_metadata.file_path").alias("path"), "length")
    )
    n_ranges = F.ceil(F.col("length") / range_bytes)
    max_ranges, total_ranges = (
        n or 0 for n in files.rows.agg(F.max(n_ranges), F.sum(n_ranges)).first()
    )
    n_tasks = max(
        math.ceil(total_ranges / _RANGES_PER_TASK),
        2 * spark.sparkContext.defaultParallelism,
    )
    start = F.col("offset")
    stop = F.least(start - start % range_bytes + range_bytes, "length").alias("stop")

    indexed_ranges = files.rows.withColumn("number", explode_indices(n_ranges))
    ranges = indexed_ranges.withColumn(
        "offset", F.col("number").cast("bigint") * range_bytes
    )
    partitioned_ranges = ranges.select("path", "offset", stop).repartition(
        n_tasks, "path", "offset"
    )
    candidates = store(
        partitioned_ranges.mapInArrow(_candidates, _CANDIDATE_SCHEMA)
    ).rows

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, *bounds in zip(*batch.to_pydict().values(), strict=True):
                iter_records = (
                    _iter_gzip_records if path.endswith(".gz") else _iter_records
                )
                with _open(path) as archive:
                    rows = [
                        {"path": path, **record}
                        for record in iter_records(archive, *bounds)
                    ]
                corrupt_offsets = [
                    row["offset"] for row in rows if "headers" not in row
                ]
                if strict and corrupt_offsets:
                    raise ValueError(
                        f"damaged WARC record at offset {corrupt_offsets[0]} of {path}"
                    )
                yield pa.RecordBatch.from_pylist(rows, _ARROW_RECORD_SCHEMA)

    entry_points = _find_reachable_offsets(files.rows, candidates, max_ranges).join(
        files.join_side(), "path"
    )
    verified_ranges = entry_points.filter("offset < length").select(
        "path", "offset", stop, "length"
    )
    return verified_ranges.repartition(n_tasks, "path", "offset").mapInArrow(
        read_records, _RECORD_SCHEMA
    )
