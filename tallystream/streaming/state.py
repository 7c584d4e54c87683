"""State-store settings that a stateful query fixes in its checkpoint at its first start."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


def start_settings(spark: SparkSession, provider: str | None, state_partitions: int | None) -> dict[str, str]:
    """Settings for a new stateful query: ``provider`` unless the session chose one, and
    ``state_partitions`` state partitions when given."""
    settings = {}
    current = spark.conf.get(PROVIDER_CONF, None)
    if provider and (current is None or current.endswith("HDFSBackedStateStoreProvider")):
        settings[PROVIDER_CONF] = provider
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    return settings


@contextmanager
def applied_at_start(spark: SparkSession, settings: dict[str, str]):
    """Apply ``settings`` only while queries start inside the block.

    A query copies the session conf when it starts, and its checkpoint then pins the state
    store provider and the number of state partitions, so the session is restored right
    after the start.
    """
    saved = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
