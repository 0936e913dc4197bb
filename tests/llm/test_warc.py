import base64
import gzip
import hashlib

import pytest
from pyspark.errors import PythonException

from shopheat.llm.queries import warc_round_trip
from shopheat.llm.warc_reader import find_candidate_offsets, find_chain_exits, read_warc
from shopheat.llm.warc_writer import write_warc
from tests.llm.corpus import sorted_rows, table

PAGES_SCHEMA = "page_id bigint, url string, html string"


def record(block: bytes, kind: str = "resource") -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: {kind}\r\ncontent-length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


# Synthetic payloads that mimic records: valid records, bare magic bytes and an oversized length.
DECOYS = [
    b"\r\n\r\n" + record(b"inner", "decoy") * 40,
    b"WARC/1.1\r\n" * 300,
    b"WARC/1.0\r\nContent-Length: 999999999\r\n\r\n",
]


def test_round_trip_preserves_pages_and_deduplicates_payloads(
    spark, tmp_path, without_broadcasts
):
    rows = [
        *((n, f"http://a.example/{n}", "<p>é中</p>") for n in (9, 3, 3, 7, None)),
        *(
            (n, "http://b.example/", decoy.decode())
            for n, decoy in enumerate(DECOYS, start=20)
        ),
        (1, None, None),
        (0, "http://c.example/\r\nContent-Length: 1\r\n\r\n", ""),
        (2, "http://d.example/" + "u" * 50_000, "long\r\n\r\n" * 300_000),
        (None, "", "nameless"),
    ]
    table(spark, rows, PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        matching_ids = [
            other_id for other_id, _, text in rows if (text or "") == (html or "")
        ]
        canonical_id = min(
            (other_id for other_id in matching_ids if other_id is not None),
            default=None,
        )
        type_and_reference = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, *type_and_reference))
    assert sorted_rows(warc_round_trip(spark, str(tmp_path))) == sorted_rows(expected)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    write_warc(
        table(spark, rows, PAGES_SCHEMA), f"{tmp_path}/my archives", min_revisit_bytes=3
    )
    records = read_warc(spark, f"{tmp_path}/my archives").collect()
    headers = {int(row.headers["page-id"]): row.headers for row in records}
    assert [headers[n]["warc-type"] for n in (1, 2, 3, 4)] == [
        *["response"] * 3,
        "revisit",
    ]
    assert headers[4]["warc-refers-to"] == headers[3]["warc-record-id"]


def test_empty_input_returns_no_records(spark, tmp_path):
    table(spark, [], PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert warc_round_trip(spark, str(tmp_path)).isEmpty()


def test_nested_records_are_candidates_but_excluded_from_record_chain():
    data = record(DECOYS[0]) + record(b"last")
    offsets, successors = find_candidate_offsets(data, len(data))
    assert len(offsets) == 42
    assert list(find_chain_exits(offsets, successors) == len(data)) == [
        True,
        *[False] * 40,
        True,
    ]


def test_byte_ranges_starting_inside_payloads_yield_only_top_level_records(
    spark, tmp_path
):
    blocks = [*DECOYS, *(bytes([size]) * size for size in range(60)), *DECOYS]
    (tmp_path / "one.warc").write_bytes(b"".join(map(record, blocks)))
    (tmp_path / "two.warc").write_bytes(record(DECOYS[0]))
    (tmp_path / "empty.warc").touch()
    records = (
        read_warc(spark, str(tmp_path), range_bytes=331)
        .orderBy("path", "offset")
        .collect()
    )
    assert [row.payload for row in records] == [*blocks, DECOYS[0]]
    assert {row.headers["warc-type"] for row in records} == {"resource"}


def test_gzip_members_inside_uncompressed_payload_are_not_read_as_records(
    spark, tmp_path
):
    nested = gzip.compress(record(b"inner", "decoy")) * 20
    blocks = [b"first", nested, *(bytes(size) for size in range(0, 30_000, 1000))]
    members = [
        gzip.compress(record(block), compresslevel=block != nested) for block in blocks
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(members) + members[0][:-3])
    records_df = read_warc(spark, str(tmp_path), range_bytes=900, strict=False).orderBy(
        "offset"
    )
    assert [row.payload for row in records_df.collect()] == [*blocks, None]


# Deliberately corrupted file endings.
@pytest.mark.parametrize(
    "ending", [record(b"cut off")[:-6], b"junk" + record(b"unreachable")]
)
def test_corrupt_record_is_reported(spark, tmp_path, ending):
    (tmp_path / "broken.warc").write_bytes(record(b"whole") + ending)
    permissive_df = read_warc(spark, str(tmp_path), strict=False).select(
        "offset", "payload"
    )
    assert sorted_rows(permissive_df) == [(0, b"whole"), (len(record(b"whole")), None)]
    with pytest.raises(PythonException, match="damaged WARC record at offset"):
        read_warc(spark, str(tmp_path)).collect()
