from collections.abc import Iterator

import pytest

from shopheat.llm.tables import BROADCAST_BYTES_KEY


@pytest.fixture
def without_broadcasts(spark) -> Iterator[None]:
    """Disable size-based broadcasting so that joins use the same strategy as they do at scale."""
    conf_keys = (BROADCAST_BYTES_KEY, "spark.sql.autoBroadcastJoinThreshold")
    for key in conf_keys:
        spark.conf.set(key, "-1")
    yield
    for key in conf_keys:
        spark.conf.unset(key)
