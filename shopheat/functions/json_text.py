"""Strict parsing and serialization of flat JSON objects."""

import secrets
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopheat.functions.columns import evaluate_once
from shopheat.schemas import json_name, text_schema

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}

# Sentinel keys around the payload in the envelope. They are random so producers cannot spoof them.
_OPENING = secrets.token_hex(6)
_CLOSING = secrets.token_hex(6)


def decode_json(df: DataFrame, source_col: str, fields: Iterable[str]) -> DataFrame:
    """Parse the JSON in `source_col`, adding its top-level `fields` as strings, plus `is_object`.

    Numbers are returned as strings and missing fields as null. All fields are null unless the input
    is exactly one complete object. On its own, `from_json` returns partial results for truncated
    objects and ignores trailing text. The payload is therefore wrapped in a map, which has exactly
    the two sentinel keys only if there is a single complete value between them.
    """
    json_names = {field: json_name(field) for field in fields}
    prefix = f'{{"entries":{{"{_OPENING}":'
    suffix = f',"{_CLOSING}":null}}}}'
    envelope = F.concat(F.lit(prefix), F.col(source_col).cast("string"), F.lit(suffix))
    schema = f"entries map<string, struct<{text_schema(json_names.values())}>>, damaged string"
    parsed = df.withColumn("_json", F.from_json(envelope, schema, _STRICT_JSON_OPTIONS))
    # A separate step keeps this in whole-stage codegen, which `from_json` does not support.
    parsed = parsed.withColumn("_json", evaluate_once(F.col("_json")))
    entries = F.col("_json.entries")
    has_expected_keys = F.map_keys(entries) == F.lit([_OPENING, _CLOSING])
    is_valid = F.col("_json.damaged").isNull() & has_expected_keys
    parsed = parsed.withColumn("_json", F.when(is_valid, entries[_OPENING]))
    values = {field: F.col("_json")[name] for field, name in json_names.items()}
    return parsed.withColumns({"is_object": F.col("_json").isNotNull(), **values}).drop(
        "_json"
    )


def encode_json(fields: Iterable[str]) -> Column:
    """Serialize columns as one JSON line, omitting nulls and leaving non-ASCII text unescaped."""
    return F.to_json(
        F.struct(*(F.col(field).alias(json_name(field)) for field in fields))
    )
