"""The recommended Spark session, and the library's tuning settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this encoding has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def get_spark(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. They affect only performance, never results."""
    builder = SparkSession.builder.appName("wattshed").config(
        map=RECOMMENDED_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


@contextmanager
def changed_settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@dataclass(frozen=True)
class IntSetting:
    """An integer session setting with a default value."""

    name: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Maximum measured size of a table to broadcast, in bytes.
BROADCAST_BYTES = IntSetting("spark.wattshed.broadcastBytes", 64 * 1024 * 1024)
# Maximum rows a task may process for a single key before the key is split into blocks.
BLOCK_ROWS = IntSetting("spark.wattshed.blockRows", 50_000)
# Target rows per task for rollups of large inputs. Forecasts use a tenth of this because their rows grow much wider.
TASK_ROWS = IntSetting("spark.wattshed.taskRows", 1_000_000)
# Minimum number of micro-batches when replaying a stored table as a stream.
REPLAY_BATCHES = IntSetting("spark.wattshed.replayBatches", 3)
SHUFFLE_PARTITIONS = IntSetting("spark.sql.shuffle.partitions", 200)
