"""Unicode handling for keywords and log lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopheat.functions.columns import ColumnOrName, as_column

_WHITESPACE_PATTERN = r"(?U)\s+"


def has_content(text: ColumnOrName) -> Column:
    """Return whether `text` contains a non-whitespace character."""
    return as_column(text).rlike(r"(?U)\S")


def lower_case(text: ColumnOrName) -> Column:
    """Lowercase with locale-independent Unicode rules; plain `lower` uses the executor's locale."""
    return F.collate(F.lower(F.collate(as_column(text), "UNICODE")), "UTF8_BINARY")


def normalize_nfkc(text: ColumnOrName) -> Column:
    """Apply Unicode NFKC normalization using the ICU library bundled with Spark."""
    text = as_column(text)
    normalizer = F.lit("com.ibm.icu.text.Normalizer")
    return F.when(
        text.isNotNull(), F.java_method(normalizer, F.lit("compose"), text, F.lit(True))
    )


def normalize_keyword(keyword: ColumnOrName) -> Column:
    """Normalize a keyword's case, character width, accent composition and whitespace."""
    return F.trim(
        F.regexp_replace(lower_case(normalize_nfkc(keyword)), _WHITESPACE_PATTERN, " ")
    )


def distinct_terms(text: ColumnOrName) -> Column:
    """Split `text` on whitespace and return the distinct lowercase terms."""
    return F.array_distinct(
        F.array_remove(F.split(lower_case(text), _WHITESPACE_PATTERN), "")
    )
