"""Rank-frequency power-law fits for product and keyword popularity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopheat.jobs import job
from shopheat.operators.counting import count_by, union_by_name
from shopheat.operators.ranges import explode_range
from shopheat.sources.tables import read_tables


def fit_power_law(events: DataFrame, kind: str, key: str) -> DataFrame:
    """Fit ln(count) = intercept - exponent * ln(rank) to the counts per `key` by least squares.

    The order of ties does not affect the fit, so rank ranges are assigned per distinct count,
    which avoids sorting the keys. N events have at most sqrt(2 N) distinct counts.
    """
    counts = count_by(events.filter(F.col(key).isNotNull()), [key], "events")
    last_rank = F.sum("entries").over(Window.orderBy(F.desc("events")))
    histogram = count_by(counts, ["events"], "entries").withColumn(
        "last_rank", last_rank
    )
    ranked = explode_range(
        histogram, F.col("last_rank") - F.col("entries") + 1, "last_rank", "rank"
    )

    x, y = F.ln("rank"), F.ln("events")
    can_fit = F.count("*") > 1
    has_variance = F.min("events") < F.max("events")
    return ranked.agg(
        F.lit(kind).alias("kind"),
        F.count("*").alias("entry_count"),
        F.when(has_variance, -F.regr_slope(y, x)).when(can_fit, 0.0).alias("exponent"),
        F.when(can_fit, F.regr_intercept(y, x)).alias("intercept"),
        F.when(has_variance, F.regr_r2(y, x)).alias("r_squared"),
    )


@job
def popularity_power_law_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a rank-frequency power law to product and keyword popularity."""
    browse, search = read_tables(spark, data_dir, "browse_events", "search_events")
    return union_by_name(
        fit_power_law(browse, "product", "product_id"),
        fit_power_law(search, "keyword", "keyword"),
    )
