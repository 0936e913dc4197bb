"""Day-ahead forecast of hourly browse counts per category, compared with actuals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopheat.functions.columns import coalesce_zero
from shopheat.functions.times import HOUR, slot_index, slot_start
from shopheat.jobs import job
from shopheat.operators.counting import count_by, global_aggregate
from shopheat.sources.events import filter_valid_event_time
from shopheat.sources.tables import read_table
from shopheat.storage.scratch import materialize

_HOURS_PER_DAY = 24

# Smoothing weights of an observation for the previous, same and next hour of day.
_WEIGHT_BY_HOUR_OFFSET = {-1: 1, 0: 2, 1: 1}


def _compute_weighted_median_counts(
    history: DataFrame, cutoff_hour: int, decay_days: float
) -> DataFrame:
    """Return the weighted median count per category and forecast hour, omitting zero medians.

    Hours without events have no row but still contribute to the total weight. Counts are scanned
    in descending order until their cumulative weight reaches half of that total.
    """
    hour = F.col("hour")
    history_with_age = history.withColumn(
        "age", F.floor((cutoff_hour - 1 - hour) / _HOURS_PER_DAY)
    )
    day_weight = F.sum("events") / F.pow(F.col("age") + decay_days, 2)
    daily_weights = history_with_age.groupBy("age").agg(day_weight.alias("day_weight"))
    half_weight = (
        global_aggregate(daily_weights, F.sum("day_weight"))
        * sum(_WEIGHT_BY_HOUR_OFFSET.values())
        / 2
    )

    offset_weights = F.map_from_arrays(
        F.lit([*_WEIGHT_BY_HOUR_OFFSET]), F.lit([*_WEIGHT_BY_HOUR_OFFSET.values()])
    )
    samples = history_with_age.join(daily_weights, "age").select(
        "*", F.explode(offset_weights).alias("shift", "say")
    )
    target_hour = cutoff_hour + F.pmod(
        hour + F.col("shift") - cutoff_hour, F.lit(_HOURS_PER_DAY)
    )
    count_desc_window = Window.partitionBy("category", "hour").orderBy(F.desc("events"))
    return (
        samples.withColumn("hour", target_hour)
        .withColumn(
            "held", F.sum(F.col("day_weight") * F.col("say")).over(count_desc_window)
        )
        .filter(F.col("held") >= half_weight)
        .groupBy("category", "hour")
        .agg(F.max("events").cast("double").alias("forecast"))
    )


def forecast_last_day(browse_df: DataFrame, decay_days: float = 14) -> DataFrame:
    """Forecast each of the last 24 full hours from all events before that period.

    The forecast is a weighted median of counts for the same hour of day and the two adjacent hours,
    which captures each category's daily seasonality and is robust to spikes. Days are weighted by
    traffic, limiting the effect of outlier timestamps, and by age, decaying to a quarter after
    `decay_days`. The benchmark, `baseline_count`, is the previous day's mean hourly count.
    """
    hour, event_count = F.col("hour"), F.col("events")
    valid_events = filter_valid_event_time(
        browse_df.filter(F.col("category").isNotNull())
    )
    hourly_counts = materialize(
        count_by(
            valid_events,
            ["category", slot_index("event_time", HOUR).alias("hour")],
            "events",
        )
    )
    cutoff_hour = (
        hourly_counts.agg(coalesce_zero(F.max(hour))).first()[0] - _HOURS_PER_DAY
    )

    prior_day_total = coalesce_zero(
        F.sum(F.when(hour >= cutoff_hour - _HOURS_PER_DAY, event_count))
    )
    baselines = (
        hourly_counts.filter(hour < cutoff_hour)
        .groupBy("category")
        .agg((prior_day_total / _HOURS_PER_DAY).alias("baseline_count"))
    )

    forecast_hours = F.explode(
        F.sequence(F.lit(cutoff_hour), F.lit(cutoff_hour + _HOURS_PER_DAY - 1))
    )
    grid = baselines.withColumn("hour", forecast_hours)
    actuals = grid.join(hourly_counts, ["category", "hour"], "left").fillna(
        {"events": 0}
    )
    forecasts = _compute_weighted_median_counts(
        hourly_counts.filter(hour < cutoff_hour), cutoff_hour, decay_days
    )
    return actuals.join(forecasts, ["category", "hour"], "left").select(
        "category",
        slot_start(hour, HOUR).alias("hour_start"),
        event_count.alias("actual_count"),
        "baseline_count",
        coalesce_zero("forecast").alias("forecast_count"),
    )


@job
def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 24-hour forecast of browse counts per category, with a flat baseline and actuals."""
    return forecast_last_day(read_table(spark, data_dir, "browse_events"))
