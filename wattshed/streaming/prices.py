"""Streaming job that maintains each node's current price from the price topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.sources.frames import union_all
from wattshed.sources.store import Store, get_partitions
from wattshed.sources.tables import CURRENT_PRICES, PRICE_MESSAGES
from wattshed.sources.topics import PRICE_TOPIC
from wattshed.streaming.ingest import Route, stored_messages
from wattshed.streaming.job import StreamJob, foreach_batch_sink

PRICE_ROUTE = Route(PRICE_TOPIC, PRICE_MESSAGES, absent=("batch",))


def stream_market_prices(store: Store, message_log: DataFrame) -> StreamJob:
    """Store valid prices, quarantine invalid messages, and maintain each node's latest price and message count.

    Each message records the ID of the batch that first ingested it, and each node the ID of the last batch applied
    to it. This prevents double counting of redeliveries and of batches retried after a restart.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with stored_messages(
            store, batch_df.withColumn("batch", F.lit(batch_id)), PRICE_ROUTE
        ) as valid_df:
            affected_days = get_partitions(PRICE_ROUTE.table, valid_df)
        new_messages = (
            store.read(PRICE_ROUTE.table, affected_days)
            .where(F.col("batch") == batch_id)
            .drop("batch")
        )
        store.recover(CURRENT_PRICES)
        node_prices = _merge_latest_prices(
            store.read(CURRENT_PRICES, get_partitions(CURRENT_PRICES, new_messages)),
            new_messages,
        )
        pending_updates = node_prices.where(
            F.col("changed") & ~F.col("batch").eqNullSafe(batch_id)
        )
        store.upsert(
            CURRENT_PRICES, pending_updates.withColumn("batch", F.lit(batch_id))
        )

    return StreamJob(
        store,
        [
            foreach_batch_sink(
                store,
                "market_prices",
                message_log.where(F.col("topic") == PRICE_TOPIC),
                process_batch,
            )
        ],
    )


def _merge_latest_prices(current_prices: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the latest price per node, breaking ties by latest publish time, highest price, then lowest region."""
    sort_key = F.struct(
        -F.unix_micros("time"),
        -F.unix_micros("published_at"),
        -F.col("price"),
        F.col("region").isNull(),
        "region",
    )
    combined_df = union_all(
        [
            current_prices,
            messages.withColumns({"message_count": F.lit(1), "changed": F.lit(True)}),
        ]
    )
    node_prices = combined_df.groupBy("node").agg(
        F.min_by(F.struct("time", "region", "price", "published_at"), sort_key).alias(
            "newest"
        ),
        F.sum("message_count").alias("message_count"),
        F.max("batch").alias("batch"),
        F.bool_or("changed").alias("changed"),
    )
    return node_prices.select("*", "newest.*")
