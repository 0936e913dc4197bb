"""Running product totals, deduplicated so that redelivered events count only once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopheat.functions.json_text import encode_json
from shopheat.jobs import job
from shopheat.schemas import BROWSE_FIELDS
from shopheat.sinks.change_table import ChangeTable
from shopheat.sources.events import decode_topic_events
from shopheat.sources.topics import stream_table
from shopheat.streaming.deployment import Deployment, RunningJob, cached
from shopheat.streaming.windows import PERIOD_COLUMN, added_up, with_period


def product_totals_table(spark: SparkSession, output_dir: str) -> ChangeTable:
    schema = "product_id string, view_count bigint, last_event_time timestamp"
    path = f"{output_dir}/product_totals"
    return ChangeTable(spark, path, schema, ["product_id"], combine=added_up())


def start_product_totals(records: DataFrame, deployment: Deployment) -> RunningJob:
    """Maintain each product's distinct event count and latest event time in `product_totals`.

    Events are deduplicated by a SHA-256 fingerprint of their fields. Fingerprints never expire, so
    late or out-of-order delivery does not affect the result. Duplicates share an event time, so
    fingerprints are partitioned into 15-minute periods and each batch is checked only against the
    partitions its events fall in.
    """
    spark = records.sparkSession
    name = "product_totals"
    fingerprint = F.unhex(F.sha2(encode_json(BROWSE_FIELDS), 256)).alias("fingerprint")
    events = decode_topic_events(records, BROWSE_FIELDS).select(
        "product_id", "event_time", fingerprint
    )
    totals = product_totals_table(spark, deployment.output_dir)
    fingerprints = ChangeTable(
        spark,
        f"{deployment.checkpoint(name)}/fingerprints",
        f"fingerprint binary, {PERIOD_COLUMN} bigint",
        partition_by=[PERIOD_COLUMN],
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(with_period(batch.distinct(), "event_time")) as batch_events:
            partitions = [
                row[0]
                for row in batch_events.select(fingerprints.partition())
                .distinct()
                .collect()
            ]
            # The batch is the smaller side, so semi-join first to avoid shuffling the stored table.
            duplicates = fingerprints.read(partitions, before=batch_id).join(
                batch_events, "fingerprint", "semi"
            )
            with cached(
                batch_events.join(duplicates, "fingerprint", "anti")
            ) as new_events:
                fingerprints.write(new_events, batch_id)
                counts = new_events.groupBy("product_id").agg(
                    F.count("*").alias("view_count"),
                    F.max("event_time").alias("last_event_time"),
                )
                totals.write(counts, batch_id)

    return deployment.on_final_rows(name, events, write_batch, totals.read)


@job
def stream_deduplicated_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product totals for the browse topic after deduplicating redelivered events."""
    records = stream_table(spark, data_dir, "browse_topic")
    return start_product_totals(records, Deployment.one_off(spark)).finish()
