"""Output locations, checkpoints, triggers and graceful shutdown for streaming queries."""

import math
import threading
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shopheat.schemas import TRIGGER_SECONDS
from shopheat.storage import files
from shopheat.storage.scratch import scratch_path

BatchWriter = Callable[[DataFrame, int], object]
ResultReader = Callable[[], DataFrame]

_POLL_SECONDS = 0.05
_NO_DATA_BATCHES_KEY = "spark.sql.streaming.noDataMicroBatches.enabled"
_start_lock = threading.Lock()


@contextmanager
def _override_no_data_batches(spark: SparkSession, wanted: bool) -> Iterator[None]:
    """Temporarily disable no-data micro-batches unless `wanted` is true.

    A query copies the session config at startup, so only the query started here is affected.
    """
    with _start_lock:
        original_value = spark.conf.get(_NO_DATA_BATCHES_KEY)
        spark.conf.set(_NO_DATA_BATCHES_KEY, original_value if wanted else "false")
        try:
            yield
        finally:
            spark.conf.set(_NO_DATA_BATCHES_KEY, original_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse across multiple writes, and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@dataclass(frozen=True)
class RunningJob:
    """A started streaming query and a reader for its current output.

    `finish` calls the `watch` callback on every poll, and once more after the query stops.
    """

    query: StreamingQuery
    read: ResultReader
    watch: Callable[[StreamingQuery], object] = lambda _: None

    def finish(
        self, time_limit: float | None = None, stop_event: threading.Event | None = None
    ) -> DataFrame:
        """Return the output once the input ends, `time_limit` seconds pass or `stop_event` is set.

        An in-flight micro-batch completes before the query stops.
        """
        deadline = time.monotonic() + (math.inf if time_limit is None else time_limit)
        try:
            while not self.query.awaitTermination(_POLL_SECONDS):
                self.watch(self.query)
                if time.monotonic() >= deadline or (stop_event and stop_event.is_set()):
                    self._let_batch_end()
                    break
        finally:
            self.query.stop()
        if error := self.query.exception():
            raise error
        self.watch(self.query)
        return self.read()

    def _let_batch_end(self) -> None:
        def get_last_trigger_time() -> str | None:
            return (self.query.lastProgress or {}).get("timestamp")

        previous_trigger_time = get_last_trigger_time()
        while self.query.isActive and self.query.status["isTriggerActive"]:
            if get_last_trigger_time() != previous_trigger_time:
                return
            time.sleep(_POLL_SECONDS)


@dataclass(frozen=True)
class Deployment:
    """Output, checkpoint and trigger settings for streaming jobs.

    Each job uses output and checkpoint subdirectories named after it, and resumes from its
    checkpoint if one exists. If `trigger_seconds` is None, the job processes all available data
    and then stops. `show` prints every published list to the console.

    An output is tied to the checkpoint that first wrote it, because a different checkpoint would
    count or number the same records again. Only jobs that overwrite their entire output
    (`replaces_output`) may reuse it with a different checkpoint.
    """

    output_dir: str
    checkpoint_dir: str
    trigger_seconds: float | None = TRIGGER_SECONDS
    show: bool = False
    replaces_output: bool = False

    @classmethod
    def one_off(cls, spark: SparkSession) -> "Deployment":
        """Create an `availableNow` deployment with a fresh checkpoint in a scratch directory."""
        scratch_dir = scratch_path(spark, "stream")
        return cls(
            f"{scratch_dir}/output", f"{scratch_dir}/checkpoints", trigger_seconds=None
        )

    def output(self, name: str) -> str:
        return f"{self.output_dir}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.checkpoint_dir}/{name}"

    def on_changed_rows(
        self,
        name: str,
        rows: DataFrame,
        store: BatchWriter,
        read: ResultReader,
        close_when_idle: bool = False,
    ) -> RunningJob:
        """Start an update-mode query that passes each micro-batch's updated aggregates to `store`.

        No-data micro-batches update nothing, so they are disabled by default. Set `close_when_idle`
        to allow them, so that windows drop late events immediately instead of one batch later.
        """
        writer = rows.writeStream.outputMode("update").foreachBatch(store)
        with _override_no_data_batches(rows.sparkSession, close_when_idle):
            return self._start(rows.sparkSession, name, writer, read)

    def on_final_rows(
        self, name: str, rows: DataFrame, store: BatchWriter, read: ResultReader
    ) -> RunningJob:
        """Start an append-mode query that passes finalized rows to `store`.

        Windowed aggregates are emitted when their window closes.
        """
        writer = rows.writeStream.outputMode("append").foreachBatch(store)
        with _override_no_data_batches(rows.sparkSession, wanted=True):
            return self._start(rows.sparkSession, name, writer, read)

    def append_parquet(self, name: str, rows: DataFrame) -> RunningJob:
        """Append rows exactly once through Spark's file sink, which keeps its own commit log.

        Do not use this for rows that are emitted only when the watermark advances: the sink skips
        evaluating a batch replayed after a failure, so that batch would not advance the watermark.
        """
        spark, path = rows.sparkSession, self.output(name)
        writer = rows.writeStream.format("parquet").option("path", path)
        reader = spark.read.schema(rows.schema)
        with _override_no_data_batches(spark, wanted=True):
            return self._start(spark, name, writer, lambda: reader.parquet(path))

    def _claim_output(self, spark: SparkSession, name: str) -> None:
        writer_id = files.read_or_create(
            spark, f"{self.checkpoint(name)}/writer_id", uuid.uuid4().hex
        )
        if (
            files.read_or_create(spark, f"{self.output(name)}/_writer_id", writer_id)
            != writer_id
        ):
            raise ValueError(
                f"{self.output(name)} was written from another checkpoint;"
                " resume from that one, or choose a new output folder"
            )

    def _start(
        self,
        spark: SparkSession,
        name: str,
        writer: DataStreamWriter,
        read: ResultReader,
    ) -> RunningJob:
        if not self.replaces_output:
            self._claim_output(spark, name)
        if self.trigger_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.trigger_seconds} seconds")
        return RunningJob(
            writer.option("checkpointLocation", self.checkpoint(name)).start(), read
        )
