"""SparkSession setup, with the settings that the jobs are tuned for."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96 encoding, this lets scans prune row groups on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Lookup joins rely on adaptive query execution to broadcast small tables and split skewed keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Text and vector processing is CPU-heavy, so even small shuffles benefit from several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Jobs compile more than the default 100 classes, and streams reuse them all in every batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Streams checkpoint in every micro-batch, so have Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the call site of each column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Stack of previous values per (session, setting), with one entry for each active override.
_overridden_settings: dict[tuple[SparkSession, str], list[str | None]] = {}
_override_lock = Lock()


def create_session(
    name: str = "pagekin", extra: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and cluster resources come from ``spark-submit``."""
    settings = {**SETTINGS, **(extra or {})}
    return SparkSession.builder.appName(name).config(map=settings).getOrCreate()


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark setting, restoring it once the last thread overriding it exits its block.

    The override is visible to other jobs in the session, so it must not affect query results.
    """
    with _override_lock:
        _overridden_settings.setdefault((spark, name), []).append(
            spark.conf.get(name, None)
        )
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _override_lock:
            previous_value = _overridden_settings[spark, name].pop()
            if not _overridden_settings[spark, name]:
                del _overridden_settings[spark, name]
            if previous_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, previous_value)
