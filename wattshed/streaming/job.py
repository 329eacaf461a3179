"""Building blocks for streaming jobs: a runner for related queries and sinks that write to the table store."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wattshed.session import SHUFFLE_PARTITIONS, changed_settings, is_local
from wattshed.sources.definitions import TableDefinition
from wattshed.sources.folders import materialize, create_scratch_folder
from wattshed.sources.store import Store


@dataclass(frozen=True)
class StreamJob:
    """A group of configured streaming queries that are started together.

    ``close`` flushes any state the job has buffered while waiting for more rows. Call it only after the input
    has permanently ended.
    """

    store: Store
    writers: Sequence[DataStreamWriter]
    close: Callable[[], None] = lambda: None

    def start(self, every: str = "1 minute") -> list[StreamingQuery]:
        """Start all queries with a processing-time trigger interval of ``every``."""
        return [
            self._started(writer.trigger(processingTime=every))
            for writer in self.writers
        ]

    def run_available(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        with ExitStack() as stack:
            queries = []
            for writer in self.writers:
                queries.append(self._started(writer.trigger(availableNow=True)))
                stack.callback(queries[-1].stop)
            for query in queries:
                query.awaitTermination()

    def _started(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query. Local mode caps shuffle partitions at the core count, as each commits a state file per batch."""
        spark = self.store.spark
        if not is_local(spark):
            return writer.start()
        num_partitions = min(
            SHUFFLE_PARTITIONS.get(spark), spark.sparkContext.defaultParallelism
        )
        with changed_settings(spark, {SHUFFLE_PARTITIONS.name: str(num_partitions)}):
            return writer.start()


def foreach_batch_sink(
    store: Store,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    mode: str = "append",
) -> DataStreamWriter:
    """Call ``process_batch`` with each micro-batch and its ID. The last batch may be retried after a restart."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch)
    return writer.option("checkpointLocation", store.checkpoint(name).path)


def upsert_sink(
    store: Store, name: str, aggregates: DataFrame, table: TableDefinition
) -> DataStreamWriter:
    """Upsert the rows of a streaming aggregation that changed in each micro-batch."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        # Materialize the batch so that state is updated only once, even if the upsert reads it multiple times.
        with create_scratch_folder(store.spark, "batch") as scratch:
            store.upsert(table, materialize(batch_df, scratch))

    return foreach_batch_sink(
        store, name, aggregates.select(*table.schema.names), upsert_batch, mode="update"
    )


def append_sink(
    store: Store, name: str, stream: DataFrame, table: TableDefinition
) -> DataStreamWriter:
    """Append to a table using Spark's exactly-once file sink. The table must have no other writers."""
    writer = (
        table.to_stored(stream)
        .writeStream.format("parquet")
        .partitionBy(*table.partition_names)
    )
    return writer.options(
        path=store.folder(table).path, checkpointLocation=store.checkpoint(name).path
    )
