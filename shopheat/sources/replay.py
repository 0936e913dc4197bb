"""Replay a recorded topic in batches, for backfills and recovery testing."""

import itertools
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopheat.functions.columns import coalesce_zero
from shopheat.schemas import BROWSE_TOPIC
from shopheat.sources.topics import stream_topic
from shopheat.storage import files
from shopheat.storage.scratch import scratch_path


def split_by_arrival(records: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split records into equal-length `broker_time` intervals with inclusive upper bounds."""
    micros = F.unix_micros("broker_time")
    min_ts, max_ts = records.agg(
        coalesce_zero(F.min(micros)), coalesce_zero(F.max(micros))
    ).first()
    upper_bounds = [
        min_ts + (max_ts - min_ts) * i // n_batches for i in range(1, n_batches + 1)
    ]
    bounds = (F.timestamp_micros(F.lit(bound)) for bound in [min_ts - 1, *upper_bounds])
    return [
        records.filter((F.col("broker_time") > lower) & (F.col("broker_time") <= upper))
        for lower, upper in itertools.pairwise(bounds)
    ]


class ReplayTopic:
    """A temporary topic that publishes each batch atomically, so it lands in one micro-batch."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._numbers = itertools.count()
        self._path = f"{scratch_path(spark, 'replay')}.parquet"

    def records(self) -> DataFrame:
        return stream_topic(
            self._spark, self._path, BROWSE_TOPIC, recursiveFileLookup="true"
        )

    def deliver(self, batch_df: DataFrame, query: StreamingQuery | None = None) -> None:
        """Append a batch and wait for the running `query`, if given, to process it."""
        staging_path = scratch_path(self._spark, "delivery")
        batch_df.write.parquet(staging_path)
        files.rename(self._spark, staging_path, f"{self._path}/{next(self._numbers)}")
        if query:
            # Wait twice: a trigger that listed files just before the rename can end the first wait.
            query.processAllAvailable()
            query.processAllAvailable()


def replay_batches(batches: Sequence[DataFrame]) -> Iterator[DataFrame]:
    """Publish batches to a new topic, yielding a stream of the topic after each batch."""
    topic = ReplayTopic(batches[0].sparkSession)
    for batch_df in batches:
        topic.deliver(batch_df)
        yield topic.records()
