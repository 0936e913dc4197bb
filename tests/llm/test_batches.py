from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shopheat.llm.tables import ARROW_BATCH_BYTES_KEY, configure_arrow_batch_size
from shopheat.llm.words import SLICE_BYTES


@pytest.fixture(autouse=True)
def without_a_batch_size(spark) -> Iterator[None]:
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    yield
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)


@pytest.mark.parametrize("text_bytes", [SLICE_BYTES // 4, 2 * SLICE_BYTES])
def test_limits_arrow_batch_size_without_truncating_text(spark, text_bytes):
    def measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"size": [sum(map(len, batch["text"].to_pylist()))]})

    configure_arrow_batch_size(spark)
    texts = spark.range(12, numPartitions=1).select(
        F.repeat(F.lit("x"), text_bytes).alias("text")
    )
    batch_sizes = [
        row.size for row in texts.mapInArrow(measure_batches, "size bigint").collect()
    ]
    assert (
        sum(batch_sizes) == 12 * text_bytes
        and max(batch_sizes) <= SLICE_BYTES + text_bytes
    )


def test_preserves_explicitly_configured_batch_size(spark):
    spark.conf.set(ARROW_BATCH_BYTES_KEY, "32m")
    configure_arrow_batch_size(spark)
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "32m"
