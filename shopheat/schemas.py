"""Names, fields and schemas of the events, catalogs and logs."""

from collections.abc import Iterable

BROWSE_TOPIC = "user_browse"
SEARCH_TOPIC = "user_search"
TOPIC_TABLES = {BROWSE_TOPIC: "browse_topic", SEARCH_TOPIC: "search_topic"}

# Micro-batch trigger interval and watermark delay for the streaming queries.
TRIGGER_SECONDS = 10
WATERMARK_SECONDS = 30

PRODUCT_KEYS = ("product_id", "product_name", "category")
TIME_FIELDS = ("event_timestamp", "producer_timestamp")

# All event fields are nullable strings.
BROWSE_FIELDS = ("user_id", *PRODUCT_KEYS, "event_type", *TIME_FIELDS)
SEARCH_FIELDS = ("user_id", "keyword", "platform", *TIME_FIELDS)
EVENT_FIELDS = (
    "user_id",
    *PRODUCT_KEYS,
    "event_type",
    "keyword",
    "platform",
    *TIME_FIELDS,
)
CONTENT_FIELDS = tuple(field for field in EVENT_FIELDS if field not in TIME_FIELDS)
TOPIC_FIELDS = {BROWSE_TOPIC: BROWSE_FIELDS, SEARCH_TOPIC: SEARCH_FIELDS}

# Browse event types, in purchase funnel order.
EVENT_TYPES = ("view", "click", "add_cart", "purchase")
PLATFORMS = ("mobile", "pc", "tablet")

# Batch analysis stages, in execution order.
BATCH_STAGES = (
    "load",
    "hot_products",
    "windowed_products",
    "hot_keywords",
    "category_stats",
)

# Schema of a line in the stream metrics log.
METRICS_FIELDS = {
    "batch_id": "bigint",
    "batch_num": "bigint",
    "record_count": "bigint",
    "avg_latency_ms": "double",
    "p95_latency_ms": "double",
    "p99_latency_ms": "double",
    "throughput": "bigint",
    "timestamp": "double",
}

# Schema of a batch analysis timing report.
REPORT_FIELDS = {
    "total_records": "bigint",
    "browse_records": "bigint",
    "search_records": "bigint",
    **{f"{stage}_time_sec": "double" for stage in BATCH_STAGES},
    "total_time_sec": "double",
    "throughput_per_sec": "bigint",
}


def json_name(field: str) -> str:
    """Return the JSON message key for a column name."""
    return "timestamp" if field == "event_timestamp" else field


def text_schema(fields: Iterable[str]) -> str:
    """Build a DDL schema in which every field is a string."""
    return ", ".join(f"`{field}` string" for field in fields)


RECORD_SCHEMA = (
    "partition_no bigint, record_offset bigint, broker_time timestamp, payload binary"
)

TABLE_SCHEMAS = {
    "browse_events": text_schema(BROWSE_FIELDS),
    "search_events": text_schema(SEARCH_FIELDS),
    "browse_topic": RECORD_SCHEMA,
    "search_topic": RECORD_SCHEMA,
    "event_log": "line_id bigint, line_text string",
    "product_catalog": f"{text_schema(PRODUCT_KEYS)}, weight int",
    "keyword_catalog": "keyword string, weight int",
    "metrics_log": "line_id bigint, run_id bigint, line_text string",
    "batch_reports": "run_id bigint, report_json string",
}
