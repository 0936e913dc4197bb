"""Inner joins for skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_hot_keys(
    df: DataFrame, lookup_df: DataFrame, key: str, hot_keys: DataFrame
) -> DataFrame:
    """Use a broadcast join for a few known `hot_keys` and a shuffle join for the rest."""
    hot_keys = F.broadcast(hot_keys.select(key))
    hot_matches = df.join(F.broadcast(lookup_df.join(hot_keys, key, "semi")), key)
    return hot_matches.unionByName(df.join(hot_keys, key, "anti").join(lookup_df, key))


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Join to a lookup table with one row per key, using salting when the hot keys are unknown.

    A hash of `spread_by` distributes each key's rows across all tasks. A lookup row is replicated
    only to the salts present for its key, so never more often than it matches. `df` is read twice.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(num_salts)))
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup_df, key)
    return salted.join(salted_lookup, [key, "_salt"]).drop("_salt")
