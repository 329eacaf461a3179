"""Demand forecasting with an LSTM trained in parallel across the cluster.

Each region's history is split into day-long sequences, which are hash-partitioned into shards. In each epoch, every
shard trains the shared weights on its own sequences and Spark averages the results (federated averaging, McMahan
et al., 2017). Only the weights leave the executors.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import closing
from datetime import datetime, timedelta
from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.times import WEEK, floor_divide
from wattshed.models.backtest import (
    HORIZONS,
    SLOT,
    SLOTS_PER_DAY,
    actual_demand,
    as_model_input,
    backtest,
    ends_before,
    forecast_examples,
    relative,
    slot_history,
)
from wattshed.models.lstm import Lstm
from wattshed.operators.demand import GRID_TIME_ZONE
from wattshed.session import changed_settings
from wattshed.sources.folders import materialize
from wattshed.sources.frames import cached

# Each sequence starts this many slots before its day, so the hidden state is warmed up when the day begins.
WARM_UP_STEPS = 16
SEQUENCE_LENGTH = WARM_UP_STEPS + SLOTS_PER_DAY
# Relative changes in demand are only a few percent, and the network trains best on values near 1.
SIGNAL_SCALE = 20.0
SEQUENCES_PER_SHARD = 160
SHARDS_PER_TASK = 32
SEQUENCES_PER_UPDATE = 16
MIN_UPDATES_PER_EPOCH = 30
LEARNING_RATE = 0.02
# All regions share the same weather, so a few weeks of data have few independent examples and are easy to overfit.
WEIGHT_DECAY = 1.5
# Minimum relative reduction in validation loss required to continue training or to apply a correction.
MIN_LOSS_IMPROVEMENT = 0.01
SHRINKAGE_FACTORS = (0.25, 0.5, 0.75, 1.0)
MIN_PERIODS, MIN_PERIODS_WON = 4, 2 / 3
SEQUENCE_KEY = ["region", "sequence"]
CACHE_BATCH_SIZE_KEY = "spark.sql.inMemoryColumnarStorage.batchSize"


def backtest_demand(
    demand: DataFrame,
    weather: DataFrame,
    train_until: datetime,
    test_from: datetime,
    horizons: Sequence[timedelta] = HORIZONS,
    time_zone: str = GRID_TIME_ZONE,
    hidden_size: int = 12,
    max_epochs: int = 5,
    validation_period: timedelta = WEEK,
) -> DataFrame:
    """Train on data before ``train_until`` and backtest against the actuals from ``test_from`` onwards.

    A first run holds out the last ``validation_period`` of the training data to select the number of epochs and a
    shrinkage factor for each horizon. The network is then retrained on the full training set.
    """
    actuals = materialize(actual_demand(demand))
    history = materialize(slot_history(actuals, weather, time_zone))
    features = _input_features()
    network = Lstm(len(features), hidden_size, len(horizons))
    sequences = materialize(_build_sequences(history, features))

    # Each example maps to one network output, at the time step of its forecast origin.
    origin = F.col("slot") - F.col("lead")
    horizon_index = (
        F.array_position(
            F.lit([horizon // SLOT for horizon in horizons]), F.col("lead")
        )
        - 1
    )
    output_index = (
        WARM_UP_STEPS + F.pmod(origin, F.lit(SLOTS_PER_DAY))
    ) * network.outputs + horizon_index
    examples = materialize(
        forecast_examples(history, horizons)
        .drop("features")
        .withColumns(
            {"sequence": floor_divide(origin, SLOTS_PER_DAY), "place": output_index}
        )
    )

    def add_predictions(df: DataFrame, weights: np.ndarray) -> DataFrame:
        outputs = _predict(
            network, weights, sequences.join(df, SEQUENCE_KEY, "left_semi")
        )
        return df.join(outputs, SEQUENCE_KEY).withColumn(
            "prediction", F.col("outputs")[F.col("place")] / SIGNAL_SCALE
        )

    labelled_examples = examples.where(
        ends_before(train_until) & F.col("miss").isNotNull()
    )
    labelled_examples = labelled_examples.withColumn(
        "is_held_back", ~ends_before(train_until - validation_period)
    )
    targets = _collect_by_sequence(
        labelled_examples, places="place", misses="miss", held_back="is_held_back"
    )
    labelled_sequences = materialize(sequences.join(targets, SEQUENCE_KEY))
    epochs, best_weights = _train_with_early_stopping(
        network,
        _filter_targets(labelled_sequences, False),
        _filter_targets(labelled_sequences, True),
        max_epochs,
    )
    validation_predictions = add_predictions(
        labelled_examples.where("is_held_back"), best_weights
    )
    shrinkage = F.lit(
        _select_shrinkage_factors(
            validation_predictions, [horizon // SLOT for horizon in horizons]
        )
    )[horizon_index]

    test_predictions = add_predictions(
        examples.where(~ends_before(test_from - SLOT)),
        _train(network, labelled_sequences, epochs),
    )
    return backtest(
        actuals,
        test_predictions.withColumn("prediction", shrinkage * F.col("prediction")),
        test_from,
        horizons,
    )


def _select_shrinkage_factors(
    predictions: DataFrame, leads: Sequence[int]
) -> list[float]:
    """Return, per lead, the shrinkage factor for the network's correction that most reduces validation error.

    Errors are correlated within a day, or within one horizon if that is longer. A factor therefore qualifies only if
    it reduces the error in most such periods and there are enough periods. Leads with no qualifying factor get 0.
    """
    residual = F.col("miss")
    period = floor_divide(F.col("slot"), F.greatest("lead", F.lit(SLOTS_PER_DAY)))
    candidates = predictions.withColumn(
        "share", F.explode(F.lit(list(SHRINKAGE_FACTORS)))
    )
    period_errors = candidates.groupBy("lead", "share", period).agg(
        F.sum(F.abs(residual)).alias("before"),
        F.sum(F.abs(residual - F.col("share") * F.col("prediction"))).alias("after"),
    )
    periods_improved = F.count_if(F.col("after") < F.col("before"))
    is_reliable = (F.count("*") >= MIN_PERIODS) & (
        periods_improved >= MIN_PERIODS_WON * F.count("*")
    )
    gain = (1 - F.try_divide(F.sum("after"), F.sum("before"))).cast("float")
    factor_gains = period_errors.groupBy("lead", "share").agg(
        F.when(is_reliable, gain).alias("gain")
    )
    best_factors = dict(
        factor_gains.where(F.col("gain") >= MIN_LOSS_IMPROVEMENT)
        .groupBy("lead")
        .agg(F.max_by("share", "gain"))
        .collect()
    )
    return [best_factors.get(lead, 0.0) for lead in leads]


def _input_features() -> list[Column]:
    """Return the input features for each slot. Slots without demand are all zeros, so the leading 1 flags presence."""
    angle = 2 * math.pi * F.col("time_of_day") / SLOTS_PER_DAY
    return [
        F.lit(1.0),
        SIGNAL_SCALE / 2 * F.col("excess"),
        SIGNAL_SCALE / 2 * F.col("hour_excess"),
        SIGNAL_SCALE / 2 * relative("day_mw", "week_mw"),
        SIGNAL_SCALE / 4 * relative("clean_mw", "week_mw"),
        F.tanh(F.col("warming_c") / 10),
        F.sin(angle),
        F.cos(angle),
        F.col("weekday").isin(5, 6),
        F.col("weekday").isin(4, 5),
    ]


def _build_sequences(history: DataFrame, features: list[Column]) -> DataFrame:
    slot = F.col("slot")
    first_sequence = floor_divide(slot, SLOTS_PER_DAY)
    last_sequence = floor_divide(slot + WARM_UP_STEPS, SLOTS_PER_DAY)
    steps = (
        history.where(F.col("mw").isNotNull())
        .select("region", slot, as_model_input(features).alias("signal"))
        .withColumn("sequence", F.explode(F.sequence(first_sequence, last_sequence)))
        .withColumn("step", slot + WARM_UP_STEPS - F.col("sequence") * SLOTS_PER_DAY)
    )
    return _collect_by_sequence(steps, steps="step", signals="signal").withColumn(
        "signals", F.flatten("signals")
    )


def _collect_by_sequence(df: DataFrame, **columns_by_alias: str) -> DataFrame:
    """Return one row per sequence, with the given columns collected into aligned arrays of at most a day's data."""
    entries = F.collect_list(F.struct(*columns_by_alias.values()))
    return df.groupBy(*SEQUENCE_KEY).agg(
        *(entries[column].alias(alias) for alias, column in columns_by_alias.items())
    )


def _filter_targets(sequences: DataFrame, is_validation: bool) -> DataFrame:
    """Keep only the validation targets or only the training targets, dropping sequences that have none."""

    def is_in_split(_: Column, index: Column) -> Column:
        return F.col("held_back")[index] == is_validation

    filtered_columns = {
        name: F.filter(name, is_in_split) for name in ("places", "misses")
    }
    return (
        sequences.where(F.array_contains("held_back", is_validation))
        .withColumns(filtered_columns)
        .drop("held_back")
    )


def _input_tensor(network: Lstm, sequences: pd.DataFrame) -> np.ndarray:
    inputs = np.zeros((len(sequences), SEQUENCE_LENGTH, network.inputs))
    for row, steps, features in zip(
        inputs, sequences["steps"], sequences["signals"], strict=True
    ):
        row[steps] = features.reshape(-1, network.inputs)
    return inputs


def _target_tensor(network: Lstm, sequences: pd.DataFrame) -> np.ndarray:
    targets = np.full((len(sequences), SEQUENCE_LENGTH * network.outputs), np.nan)
    for row, output_indices, residuals in zip(
        targets, sequences["places"], sequences["misses"], strict=True
    ):
        row[output_indices] = SIGNAL_SCALE * residuals
    return targets.reshape(len(sequences), SEQUENCE_LENGTH, network.outputs)


def _iter_epoch_weights(network: Lstm, sequences: DataFrame) -> Iterator[np.ndarray]:
    """Yield the initial weights, then the weights after each epoch. No epochs run if ``sequences`` is empty."""
    weights = network.initial_weights(seed=0)
    yield weights
    if num_shards := math.ceil(sequences.count() / SEQUENCES_PER_SHARD):
        sharded = sequences.withColumn(
            "shard", F.pmod(F.xxhash64(*SEQUENCE_KEY), F.lit(num_shards)).cast("int")
        )
        parallelism = sequences.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            min(num_shards, 4 * parallelism), math.ceil(num_shards / SHARDS_PER_TASK)
        )
        with cached(
            sharded.repartitionById(num_partitions, "shard").sortWithinPartitions(
                "shard"
            )
        ) as cached_shards:
            # Materialize the cache so Spark knows its partitioning and ordering, avoiding a shuffle and sort per epoch.
            with changed_settings(
                sequences.sparkSession, {CACHE_BATCH_SIZE_KEY: str(SEQUENCES_PER_SHARD)}
            ):
                cached_shards.count()
            for epoch in count():
                weights = _train_epoch(network, weights, cached_shards, epoch)
                yield weights


def _train(network: Lstm, sequences: DataFrame, epochs: int) -> np.ndarray:
    with closing(_iter_epoch_weights(network, sequences)) as epoch_weights:
        *_, weights = islice(epoch_weights, epochs + 1)
    return weights


def _train_with_early_stopping(
    network: Lstm, training: DataFrame, validation: DataFrame, max_epochs: int
) -> tuple[int, np.ndarray]:
    """Train while validation loss improves by over ``MIN_LOSS_IMPROVEMENT``. Return the best epoch and its weights."""
    best_checkpoint, best_loss = None, math.inf
    with closing(_iter_epoch_weights(network, training)) as epoch_weights:
        for checkpoint in enumerate(islice(epoch_weights, max_epochs + 1)):
            if (loss := _compute_loss(network, checkpoint[1], validation)) >= (
                1 - MIN_LOSS_IMPROVEMENT
            ) * best_loss:
                break
            best_checkpoint, best_loss = checkpoint, loss
    return best_checkpoint


def _compute_loss(network: Lstm, weights: np.ndarray, sequences: DataFrame) -> float:
    """Return the sum of absolute errors."""

    def compute_shard_losses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard in _iter_shards(batches):
            errors = network.predict(
                weights, _input_tensor(network, shard)
            ) - _target_tensor(network, shard)
            yield pd.DataFrame({"error": [np.nansum(np.abs(errors))]})

    return (
        sequences.mapInPandas(compute_shard_losses, "error double")
        .agg(F.zeroifnull(F.sum("error")).cast("float"))
        .first()[0]
    )


def _iter_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), SEQUENCES_PER_SHARD):
            yield batch.iloc[start : start + SEQUENCES_PER_SHARD]


def _train_epoch(
    network: Lstm, global_weights: np.ndarray, sequences: DataFrame, epoch: int
) -> np.ndarray:
    def train_shard(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(SEQUENCE_KEY)
        weights = _optimize_with_adam(
            network,
            global_weights,
            _input_tensor(network, shard),
            _target_tensor(network, shard),
            epoch,
        )
        return pd.DataFrame(
            {"position": np.arange(len(weights)), "weight": weights, "size": len(shard)}
        )

    shard_weights = sequences.groupBy("shard").applyInPandas(
        train_shard, "position int, weight double, size bigint"
    )
    weighted_mean = (F.sum(F.col("weight") * F.col("size")) / F.sum("size")).cast(
        "float"
    )
    return np.array(
        [
            weight
            for _, weight in sorted(
                shard_weights.groupBy("position").agg(weighted_mean).collect()
            )
        ]
    )


def _optimize_with_adam(
    network: Lstm,
    weights: np.ndarray,
    inputs: np.ndarray,
    targets: np.ndarray,
    epoch: int,
) -> np.ndarray:
    """Run Adam (Kingma and Ba, 2015) in full passes over one shard, with a learning rate that decays each epoch."""
    rng = np.random.default_rng(epoch)
    batches_per_pass = math.ceil(len(inputs) / SEQUENCES_PER_UPDATE)
    batches = [
        batch
        for _ in range(math.ceil(MIN_UPDATES_PER_EPOCH / batches_per_pass))
        for batch in np.array_split(rng.permutation(len(inputs)), batches_per_pass)
    ]
    first_moment = second_moment = 0.0
    for step, batch in enumerate(batches, start=1):
        gradient = network.gradient(weights, inputs[batch], targets[batch])
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
        )
        weights = weights - LEARNING_RATE / (1 + epoch) * (
            direction + WEIGHT_DECAY * weights
        )
    return weights


def _predict(network: Lstm, weights: np.ndarray, sequences: DataFrame) -> DataFrame:
    """Return one row per sequence, with the network's ``outputs`` for all time steps flattened in step order."""

    def predict_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard in _iter_shards(batches):
            outputs = network.predict(weights, _input_tensor(network, shard))
            yield shard[SEQUENCE_KEY].assign(
                outputs=list(outputs.reshape(len(shard), -1))
            )

    return sequences.mapInPandas(
        predict_batches, "region string, sequence bigint, outputs array<double>"
    )
