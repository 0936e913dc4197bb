"""Readers for the product and keyword catalogs, stored as Parquet tables or JSON arrays."""

from pyspark.sql import DataFrame, SparkSession

from shopheat.schemas import PRODUCT_KEYS, TABLE_SCHEMAS
from shopheat.sources.tables import is_table

PRODUCT_DOCUMENT_SCHEMA = "id string, name string, category string, weight int"
KEYWORD_DOCUMENT_SCHEMA = "keyword string, weight int"


def _read_documents(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read JSON documents in parallel, failing on malformed input instead of dropping entries."""
    return spark.read.json(
        location, schema, multiLine=True, encoding="UTF-8", mode="FAILFAST"
    )


def read_products(spark: SparkSession, location: str) -> DataFrame:
    """Read the product catalog as `product_id`, `product_name`, `category` and `weight`."""
    if is_table(location):
        return spark.read.schema(TABLE_SCHEMAS["product_catalog"]).parquet(location)
    return _read_documents(spark, location, PRODUCT_DOCUMENT_SCHEMA).toDF(
        *PRODUCT_KEYS, "weight"
    )


def read_keywords(spark: SparkSession, location: str) -> DataFrame:
    """Read the keyword catalog as `keyword` and `weight`."""
    if is_table(location):
        return spark.read.schema(TABLE_SCHEMAS["keyword_catalog"]).parquet(location)
    return _read_documents(spark, location, KEYWORD_DOCUMENT_SCHEMA)
