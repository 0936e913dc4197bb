"""Approximate distinct users per category for any period, from hourly HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopheat.functions.columns import is_non_empty
from shopheat.functions.times import DAY, HOUR, floor_time
from shopheat.jobs import job
from shopheat.operators.sketches import user_sketch
from shopheat.sinks.tables import replace_table
from shopheat.sources.events import filter_valid_event_time
from shopheat.sources.tables import read_table
from shopheat.storage.scratch import scratch_path


def hourly_audiences(browse: DataFrame) -> DataFrame:
    """Compute an exact `event_count` and HLL sketch for identified users per hour and category."""
    return (
        filter_valid_event_time(browse.filter(is_non_empty("user_id")))
        .groupBy(floor_time("event_time", HOUR).alias("hour_start"), "category")
        .agg(F.count("*").alias("event_count"), user_sketch().alias("users"))
    )


def reach(hourly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per category at hourly, daily and all-time grain."""
    period_starts = {
        "hour": F.col("hour_start"),
        "day": floor_time("hour_start", DAY),
        "all": F.lit(None).cast("timestamp"),
    }
    periods = (
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    )
    return (
        hourly_sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start", "category")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )


@job
def approx_category_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write hourly user sketches per category and merge them into daily and overall reach."""
    path = f"{output_dir or scratch_path(spark, 'reach')}/hourly_audiences"
    hourly_sketches = hourly_audiences(read_table(spark, data_dir, "browse_events"))
    return reach(replace_table(hourly_sketches, path))
