"""Streaming job that maintains the balance of generation and demand per region."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.numbers import is_finite
from wattshed.functions.times import utc_hour
from wattshed.operators.joins import join_dimension
from wattshed.sources.frames import cached
from wattshed.sources.store import Store, get_partitions
from wattshed.sources.tables import BALANCE_TOTALS, REGIONAL_BALANCE
from wattshed.streaming.job import StreamJob, foreach_batch_sink


def stream_regional_balance(
    store: Store, generation: DataFrame, demand: DataFrame, stations: DataFrame
) -> StreamJob:
    """Incrementally update each region's hourly demand, generation and surplus from the two streams.

    Arbitrarily late rows are accepted, so no hour can ever be evicted. The running totals used for the means are
    therefore stored in a table instead of streaming state, and each batch reads only the day partitions it affects.
    """

    def to_samples(df: DataFrame, side: str, member_column: str) -> DataFrame:
        mw = F.col(f"{side}_mw")
        return df.where(is_finite(mw) & F.col("region").isNotNull()).select(
            utc_hour(),
            "region",
            F.lit(side).alias("side"),
            F.col(member_column).alias("member"),
            mw.alias("mw"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments = batch_df.groupBy(*BALANCE_TOTALS.key).agg(
            F.sum("mw").alias("mw"), F.count("*").alias("samples")
        )
        with cached(increments):
            affected_days = get_partitions(BALANCE_TOTALS, increments)
            store.recover(BALANCE_TOTALS)
            store.upsert(
                BALANCE_TOTALS,
                _update_totals_idempotently(
                    store.read(BALANCE_TOTALS, affected_days), increments, batch_id
                ),
            )
            hourly_balance = _compute_balance(store.read(BALANCE_TOTALS, affected_days))
            changed_keys = increments.select(*REGIONAL_BALANCE.key).distinct()
            store.upsert(
                REGIONAL_BALANCE,
                hourly_balance.join(changed_keys, changed_keys.columns, "left_semi"),
            )

    generation_with_region = join_dimension(
        generation, stations.select("station_id", "region"), "station_id", "inner"
    )
    samples = to_samples(
        generation_with_region, "generation", "station_id"
    ).unionByName(to_samples(demand, "demand", "region"))
    return StreamJob(
        store, [foreach_batch_sink(store, "regional_balance", samples, process_batch)]
    )


def _update_totals_idempotently(
    totals: DataFrame, increments: DataFrame, batch_id: int
) -> DataFrame:
    """Return updated totals for the batch's keys, skipping rows that this ``batch_id`` has already updated."""
    return (
        increments.join(totals, list(BALANCE_TOTALS.key), "left")
        .where(~F.col("batch").eqNullSafe(batch_id))
        .withColumns(
            {
                "total_mw": F.zeroifnull("total_mw") + F.col("mw"),
                "sample_count": F.zeroifnull("sample_count") + F.col("samples"),
                "batch": F.lit(batch_id),
            }
        )
    )


def _compute_balance(totals: DataFrame) -> DataFrame:
    def sum_of_means(side: str) -> Column:
        return F.sum(
            F.when(F.col("side") == side, F.col("total_mw") / F.col("sample_count"))
        ).alias(f"{side}_mw")

    hourly_df = totals.groupBy("region", "hour").agg(
        sum_of_means("demand"), sum_of_means("generation")
    )
    return hourly_df.withColumn(
        "surplus_mw", F.col("generation_mw") - F.col("demand_mw")
    )
