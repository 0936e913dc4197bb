"""Product and keyword hot lists served to dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopheat.operators.counting import union_by_name
from shopheat.operators.ranking import DEFAULT_TOP_N, top_n
from shopheat.schemas import PRODUCT_KEYS
from shopheat.sources.results import (
    HOT_KEYWORDS,
    HOT_PRODUCTS,
    ResultLayout,
    read_result,
)


def read_published_hot_lists(
    spark: SparkSession, results_dir: str, size: int = DEFAULT_TOP_N
) -> DataFrame:
    """Read and rank the top rows of `hot_products` and `hot_keywords` under `results_dir`.

    These directories may be written by the streaming jobs or the batch analysis. A list that has
    not been published yet yields no rows.
    """

    def read_hot_list(layout: ResultLayout) -> DataFrame:
        top_rows = top_n(read_result(spark, results_dir, layout), layout.order(), size)
        return top_rows.withColumns(
            {"list_name": F.lit(layout.name), "event_count": F.col(layout.count)}
        )

    return union_by_name(
        read_hot_list(HOT_PRODUCTS), read_hot_list(HOT_KEYWORDS)
    ).select("list_name", "rank", *PRODUCT_KEYS, "keyword", "event_count")
