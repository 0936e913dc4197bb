"""Builders for small test tables. All data, including the malformed text, is synthetic."""

import json
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shopheat.schemas import (
    BATCH_STAGES,
    BROWSE_TOPIC,
    EVENT_TYPES,
    SEARCH_TOPIC,
    TABLE_SCHEMAS,
    json_name,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us"),
}

INVALID_TIMESTAMPS = [
    None,
    "",
    "2024-01-01T23:10:00",
    "2024-01-01T23:10:00.5",
    "2024-01-01T23:10:00.50Z",
    "2024-01-01T23:10:00.000000",
    "2024-01-01T23:10:00.000Z",
    "2024-01-01T23:10:00.000\n",
    " 2024-01-01T23:10:00.000",
    "2024-01-01 23:10:00.000",
    "2024-01-01t23:10:00.000",
    "2024-02-30T23:10:00.000",
    "2024-01-01T24:00:00.000",
    "2024-01-01T23:59:60.000",
    "1704150600000",
]


def arrow_table(rows: Iterable[Mapping | tuple], ddl: str) -> pa.Table:
    """Build an Arrow table from tuples or mappings. Columns missing from a mapping are null."""
    columns = dict(column.replace("`", "").split() for column in ddl.split(","))
    schema = pa.schema(
        (name, _ARROW_TYPES[data_type]) for name, data_type in columns.items()
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, rows: Iterable[Mapping | tuple], schema: str
) -> DataFrame:
    """Create a DataFrame, where `schema` is a DDL string or the name of a known table."""
    return spark.createDataFrame(arrow_table(rows, TABLE_SCHEMAS.get(schema, schema)))


def write_tables(data_dir: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write every table as Parquet and return the directory. Unspecified tables are empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), ddl), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def format_timestamp(time: datetime) -> str:
    return time.isoformat(timespec="milliseconds")


def event(time: datetime, sent: datetime | None = None, **fields: object) -> dict:
    return {
        **fields,
        "event_timestamp": format_timestamp(time),
        "producer_timestamp": format_timestamp(sent or time),
    }


def message(fields: Mapping, **options: object) -> str:
    return json.dumps(
        {json_name(name): value for name, value in fields.items()}, **options
    )


class _EdgeCaseGenerator:
    """Generate events around midnight with few users and products to force ties and boundary cases."""

    START = datetime(2024, 1, 1, 22, 30)
    MINUTES = [
        0,
        0,
        1,
        5,
        5,
        6,
        10,
        30,
        35,
        36,
        66,
        89,
        89,
        90,
        90,
        91,
        95,
        120,
        121,
        1540,
    ]
    USERS = [
        None,
        "",
        "7",
        "u_1",
        "u_1",
        "u_1",
        "U_1",
        *(f"u_{i}" for i in range(2, 9)),
    ]
    PRODUCTS = [None, "", "p_～", "p_\U0001f33f", "P_1", *["p_1"] * 8, *"abcdefghij"]
    NAMES = [None, "", "Lamp", "Lamp", "Lamp", "lamp ", 'a "b" \\ c\n', "灯\U0001f33f "]
    CATEGORIES = [None, "", "Home", "Home", "Home", "home", "Jardín"]
    KEYWORDS = [
        None,
        "",
        " ",
        "　",
        "tea",
        "tea",
        "Tea  TEA",
        "green\ttea",
        "ＴＥＡ",
        *"klmnopq",
    ]

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def times(self) -> tuple[datetime, dict]:
        choice = self.random.choice
        minute = choice(self.MINUTES)
        second = choice([0, 0, 0, 0.001, 10, 29.999, 30, 30, 30.001, 45, 59.999])
        event_time = self.START + timedelta(minutes=minute, seconds=second)
        delay = choice(
            [0] * 8 + [-20, 0.001, 30, 30.001, 60, 90, 200, 330, 3600, 3600.001]
        )
        producer_time = event_time + timedelta(seconds=delay)
        if self.random.random() < 0.01:
            event_time = event_time.replace(year=2010)
        timestamps = event(event_time, producer_time)
        for field in timestamps:
            if self.random.random() < 0.05:
                timestamps[field] = choice(INVALID_TIMESTAMPS)
        return (
            max(producer_time, event_time)
            + timedelta(microseconds=choice([0, 1, 250_500])),
            timestamps,
        )

    def browse(self) -> tuple[datetime, dict]:
        choice = self.random.choice
        arrival_time, timestamps = self.times()
        return arrival_time, {
            "user_id": choice(self.USERS),
            "product_id": choice(self.PRODUCTS),
            "product_name": choice(self.NAMES),
            "category": choice(self.CATEGORIES),
            "event_type": choice([*EVENT_TYPES, *EVENT_TYPES, None, "VIEW"]),
            **timestamps,
        }

    def search(self) -> tuple[datetime, dict]:
        choice = self.random.choice
        arrival_time, timestamps = self.times()
        return arrival_time, {
            "user_id": choice(self.USERS),
            "keyword": choice(self.KEYWORDS),
            "platform": choice([None, "", "pc", "pc", "PC", "mobile"]),
            **timestamps,
        }

    def repeated(self, rows: list) -> list:
        """Randomly drop or duplicate some rows, keeping most exactly once."""
        return [
            row for row in rows for _ in range(self.random.choice([0, *[1] * 12, 2, 3]))
        ]

    def text(self, fields: Mapping, **options: object) -> str:
        """Serialize fields as a randomly varied JSON object, occasionally corrupting the result."""
        rand = self.random.random
        items = [item for item in fields.items() if item[1] is not None or rand() < 0.5]
        if rand() < 0.2:
            items.append(("context", {"category": "nested", "keyword": ["nested"]}))
        self.random.shuffle(items)
        body = {
            name: 7 if value == "7" and rand() < 0.5 else value for name, value in items
        }
        text = message(body, ensure_ascii=rand() < 0.5, **options)
        malformed = ["", " \t", "ping", '"ping"', "7", "null", "{}", f"[{text}]"]
        malformed += [text[:-1], text[:40]]
        malformed += [
            f"{text} x",
            f"{text}}}",
            text + text,
            text.replace('"', "'"),
            f" {text}\t",
        ]
        return self.random.choice(malformed) if rand() < 0.08 else text

    def records(self, events: list[tuple[datetime, dict]]) -> list[tuple]:
        offsets = {0: 60, 1: 2**22 - 40, 5: 2**40}
        records = []
        for arrival_time, fields in sorted(
            self.repeated(events), key=lambda pair: pair[0]
        ):
            partition = self.random.choice(list(offsets))
            offsets[partition] += self.random.choice([1] * 20 + [2, 3, 64, 200])
            payload = (
                self.text(fields).encode() if self.random.random() < 0.99 else None
            )
            records.append((partition, offsets[partition], arrival_time, payload))
        return records

    def sparse(self, fields: Mapping) -> dict:
        rand = self.random.random
        return {name: value if rand() < 0.8 else None for name, value in fields.items()}

    def metrics_line(self) -> str:
        randrange = self.random.randrange
        latencies = {
            f"{name}_latency_ms": randrange(9999) / 4 for name in ("avg", "p95", "p99")
        }
        counts = {
            "record_count": randrange(900),
            "throughput": randrange(90),
            "batch_num": 1,
        }
        return self.text(
            self.sparse({"batch_id": randrange(12) * 20_000, **counts, **latencies})
        )

    def report(self) -> str:
        choice = self.random.choice
        durations = {
            f"{stage}_time_sec": choice([0, 0.5, 2.25])
            for stage in (*BATCH_STAGES, "total")
        }
        return self.text(
            self.sparse({"throughput_per_sec": choice([0, 70]), **durations}), indent=2
        )


def make_edge_case_rows(seed: int, browse_count: int = 900) -> dict[str, list]:
    """Generate rows for every table with nulls, duplicates, ties, clock skew and malformed messages."""
    generator = _EdgeCaseGenerator(seed)
    choice = generator.random.choice
    browse_events = [generator.browse() for _ in range(browse_count)]
    search_events = [generator.search() for _ in range(browse_count // 2)]
    log_entries = [
        {"topic": choice([topic] * 20 + [None, topic.upper(), other_topic]), **fields}
        for topic, other_topic, events in (
            (BROWSE_TOPIC, SEARCH_TOPIC, browse_events),
            (SEARCH_TOPIC, BROWSE_TOPIC, search_events),
        )
        for _, fields in generator.repeated(events)
    ]
    catalog_product_ids = ["", "p_1", "p_～", "unseen", *"abcdefg"]
    return {
        "browse_events": [fields for _, fields in generator.repeated(browse_events)],
        "search_events": [fields for _, fields in generator.repeated(search_events)],
        "browse_topic": generator.records(
            [pair for pair in browse_events if pair[0].hour != 22]
        ),
        "search_topic": generator.records(search_events),
        "event_log": [
            (3 * i, generator.text(fields)) for i, fields in enumerate(log_entries)
        ],
        "product_catalog": [
            (product_id, choice(generator.NAMES), choice(generator.CATEGORIES), weight)
            for weight, product_id in enumerate(catalog_product_ids, start=-1)
        ],
        "keyword_catalog": [
            ("tea", 9),
            ("", 1),
            ("k", 0),
            ('a "b" \\ 茶', 4),
            ("l", 2),
        ],
        "metrics_log": [
            (i, choice([1, 1, 2, i]), generator.metrics_line()) for i in range(150)
        ],
        "batch_reports": [(run_id, generator.report()) for run_id in range(2, 60)],
    }
