import unicodedata
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from shopheat.functions.columns import floor_div
from shopheat.functions.json_text import decode_json, encode_json
from shopheat.functions.text import (
    distinct_terms,
    has_content,
    lower_case,
    normalize_keyword,
)
from shopheat.functions.times import HOUR, floor_time, format_time, parse_time, utc_date
from tests.compare import collect_sorted_rows
from tests.tables import INVALID_TIMESTAMPS, make_df


def apply_column_function(spark, column_fn, values, data_type="string"):
    df = make_df(spark, enumerate(values), f"position int, value {data_type}")
    return [
        result
        for _, result in collect_sorted_rows(df.select("position", column_fn("value")))
    ]


@pytest.fixture(params=["UTC", "America/New_York", "Asia/Kathmandu"])
def zoned(spark, request):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", request.param)
    return session


def test_time_functions_use_utc_regardless_of_session_time_zone(zoned):
    timestamp_strings = [
        "2024-02-29T23:59:59.999",
        "2024-03-10T02:30:00.007",
        "1969-12-31T23:59:59.500",
    ]
    timestamps = [datetime.fromisoformat(text) for text in timestamp_strings]
    assert apply_column_function(zoned, parse_time, timestamp_strings) == timestamps
    assert (
        apply_column_function(
            zoned, lambda col: format_time(parse_time(col)), timestamp_strings
        )
        == timestamp_strings
    )
    assert apply_column_function(
        zoned, lambda col: utc_date(parse_time(col)), timestamp_strings
    ) == [
        date(2024, 2, 29),
        date(2024, 3, 10),
        date(1969, 12, 31),
    ]
    assert apply_column_function(
        zoned, lambda col: floor_time(parse_time(col), HOUR), timestamp_strings
    ) == [
        timestamp.replace(minute=0, second=0, microsecond=0) for timestamp in timestamps
    ]


def test_parse_time_returns_null_for_unsupported_formats_and_invalid_values(zoned):
    assert set(apply_column_function(zoned, parse_time, INVALID_TIMESTAMPS)) == {None}


def test_floor_div_is_exact_for_negative_and_large_integers(spark):
    numbers = [-11, -10, -1, 0, 9, 10, 2**62 + 9]
    assert apply_column_function(
        spark, lambda col: floor_div(col, 10), numbers, "bigint"
    ) == [n // 10 for n in numbers]


def decoded(spark, payloads):
    df = make_df(spark, enumerate(payloads), "position int, text string")
    decoded_df = decode_json(df, "text", ["user_id", "event_timestamp"]).drop("text")
    return [row[1:] for row in collect_sorted_rows(decoded_df)]


def test_decode_json_extracts_top_level_fields_as_unescaped_strings(spark):
    payloads = [
        '{"timestamp": "t", "user_id": "\\u00e9 \\"x\\""}',
        ' {"user_id": 12345678901234567890123} ',
        '{"context": {"user_id": "inner"}, "timestamp": ""}',
        '{"USER_ID": "u", "user_id": null, "closed": false, "damaged": "no"}',
    ]
    assert decoded(spark, payloads) == [
        (True, 'é "x"', "t"),
        (True, "12345678901234567890123", None),
        (True, None, ""),
        (True, None, None),
    ]


def test_decode_json_returns_nulls_unless_payload_is_single_valid_object(spark):
    # The malformed payloads in this test are synthetic.
    valid_json = '{"user_id": "u", "context": {"a": [1]}, "timestamp": "t"}'
    payloads = [valid_json[:length] for length in range(len(valid_json))]
    payloads += [
        None,
        "ping",
        '"ping"',
        "null",
        f"[{valid_json}]",
        valid_json * 2,
        f"{valid_json}}}",
        f"{valid_json} x",
    ]
    payloads += [
        valid_json.replace('"', "'"),
        valid_json.replace("[1]", "NaN"),
        valid_json.replace("[1]", "one"),
    ]
    suffixes = [
        ',"x":1',
        ',"x":{}',
        ',"x":null',
        ',"closed":true} junk',
        '},"entries":{"x":{}',
        ",",
    ]
    payloads += [valid_json + suffix for suffix in suffixes]
    assert set(decoded(spark, payloads)) == {(False, None, None)}


def test_encode_json_keeps_unicode_unescaped_and_renames_event_timestamp(spark):
    df = make_df(
        spark,
        [("茶\U0001f33f\n", None, "")],
        "a string, b string, event_timestamp string",
    )
    assert collect_sorted_rows(df.select(encode_json(df.columns))) == [
        ('{"a":"茶\U0001f33f\\n","timestamp":""}',)
    ]


def test_normalize_keyword_matches_python_reference(spark):
    keywords = [
        "ＴＥＡ　Pot ",
        "Cafe\u0301",
        "CAFÉ",
        "a\t\n b\u00a0c",
        "ﬁne ½",
        "ΟΔΟΣ",
        "İ",
        "   ",
        "",
    ]
    expected = [
        " ".join(unicodedata.normalize("NFKC", text).lower().split())
        for text in keywords
    ]
    assert apply_column_function(spark, normalize_keyword, [*keywords, None]) == [
        *expected,
        None,
    ]


def test_lower_case_ignores_executor_locale(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        assert apply_column_function(spark, lower_case, ["IRIS", "IRIS É"]) == [
            "iris",
            "iris é",
        ]
    finally:
        locale.setDefault(original_locale)


def test_terms_are_split_on_unicode_whitespace_and_deduplicated(spark):
    keywords = [" Tea\u3000tea, TEA\n", "\u2003"]
    assert apply_column_function(
        spark, lambda col: F.array_join(distinct_terms(col), "|"), keywords
    ) == [
        "tea|tea,",
        "",
    ]
    assert apply_column_function(spark, has_content, keywords) == [True, False]
