"""Layouts and readers for JSON Lines results from the batch analysis and hot-list streams."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopheat.schemas import PRODUCT_KEYS, text_schema
from shopheat.sources.tables import empty_table
from shopheat.storage import files

# All other files in a result directory are markers or checksums.
_DATA_FILES = "{part-*,*.json}"


@dataclass(frozen=True)
class ResultLayout:
    """A result's directory name, key columns and count column, and whether it is windowed."""

    name: str
    keys: tuple[str, ...]
    count: str
    windowed: bool = False

    def per_window(self, name: str | None = None) -> "ResultLayout":
        return replace(self, name=name or self.name, windowed=True)

    @property
    def groups(self) -> list[str]:
        """The grouping columns that uniquely identify a row."""
        return (
            ["window_start", "window_end", *self.keys]
            if self.windowed
            else [*self.keys]
        )

    def order(self) -> list[Column]:
        """Return the sort order: count descending, then latest window, then keys ascending."""
        window_order = [F.desc("window_start")] if self.windowed else []
        return [F.desc(self.count), *window_order, *map(F.asc_nulls_last, self.keys)]

    def json_fields(self) -> list[Column]:
        """Return the JSON output columns, with window bounds nested in a `window` struct."""
        window = F.struct(
            F.col("window_start").alias("start"), F.col("window_end").alias("end")
        )
        window_fields = [window.alias("window")] if self.windowed else []
        return [*map(F.col, self.keys), F.col(self.count), *window_fields]


HOT_PRODUCTS = ResultLayout("hot_products", PRODUCT_KEYS, "view_count")
HOT_KEYWORDS = ResultLayout("hot_keywords", ("keyword",), "search_count")
CATEGORY_STATS = ResultLayout("category_stats", ("category",), "total_views")
WINDOWED_PRODUCTS = ResultLayout(
    "windowed_products", ("product_id", "product_name"), "view_count", windowed=True
)


def read_result(
    spark: SparkSession, results_dir: str, layout: ResultLayout
) -> DataFrame:
    """Read all counts from a result directory, returning no rows if it is missing or empty."""
    folder = f"{results_dir}/{layout.name}"
    schema = StructType.fromDDL(
        f"{text_schema(layout.keys)}, {layout.count} bigint,"
        " window struct<start: timestamp, end: timestamp>"
    )
    if files.exists(spark, folder):
        df = spark.read.json(
            folder, schema, pathGlobFilter=_DATA_FILES, mode="FAILFAST"
        )
    else:
        df = empty_table(spark, schema)
    bounds = {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
    return df.withColumns(bounds).select(*layout.groups, layout.count)
