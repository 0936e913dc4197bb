"""A file-backed topic that tests append to, and a runner that restarts the stream at each step."""

from collections.abc import Callable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shopheat.schemas import BROWSE_TOPIC, RECORD_SCHEMA
from shopheat.sources.topics import stream_topic
from shopheat.streaming.deployment import Deployment, RunningJob
from tests.compare import make_timestamp
from tests.tables import arrow_table, message


class Topic:
    def __init__(
        self, spark: SparkSession, base_dir: Path, name: str = "browse"
    ) -> None:
        self.spark = spark
        self.path = base_dir / f"{name}.parquet"
        self.path.mkdir()
        self.next_offset = 0

    def send(
        self,
        *events: Mapping | bytes | None,
        arrival: datetime = make_timestamp("12:00:00"),
    ) -> None:
        """Append one file of records. Mappings are serialized; other values are raw payloads."""
        rows = [
            (
                0,
                offset,
                arrival,
                message(event).encode() if isinstance(event, Mapping) else event,
            )
            for offset, event in enumerate(events, self.next_offset)
        ]
        staging_path = self.path / f".{self.next_offset}"
        pq.write_table(arrow_table(rows, RECORD_SCHEMA), staging_path)
        staging_path.rename(self.path / f"{self.next_offset}.parquet")
        self.next_offset += max(len(rows), 1)

    def records(self) -> DataFrame:
        return stream_topic(self.spark, str(self.path), BROWSE_TOPIC)


class CheckpointedRunner:
    """Runs a streaming job over all available input, always resuming from the same checkpoint."""

    def __init__(
        self, start: Callable[..., RunningJob], base_dir: Path, *inputs: object
    ) -> None:
        self.start = start
        self.inputs = inputs
        self.deployment = Deployment(
            f"{base_dir}/output", f"{base_dir}/checkpoints", None
        )

    def run(self) -> DataFrame:
        inputs = (
            arg.records() if isinstance(arg, Topic) else arg for arg in self.inputs
        )
        job = self.start(*inputs, self.deployment)
        result = job.finish()
        batches = job.query.recentProgress
        self.batch_ids = [batch["batchId"] for batch in batches]
        self.records_read = sum(batch["numInputRows"] for batch in batches)
        return result

    def run_twice_over(self) -> DataFrame:
        """Run, then replay the last batch to simulate a crash between its write and its commit."""
        spark_conf = self.inputs[0].spark.conf
        spark_conf.set("spark.sql.streaming.noDataMicroBatches.enabled", False)
        try:
            self.run()
        finally:
            spark_conf.unset("spark.sql.streaming.noDataMicroBatches.enabled")
        (commits_dir,) = Path(self.deployment.checkpoint_dir).glob("*/commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
        result = self.run()
        assert self.batch_ids[0] == last_batch_id
        return result
