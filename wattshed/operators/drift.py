"""Detection of slow drift from the nominal value, using a two-sided cumulative sum (CUSUM) chart (Page, 1954)."""

import math
import operator
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from wattshed.functions.sensors import is_flagged
from wattshed.operators.bands import with_bands
from wattshed.operators.cleaning import sensor_series
from wattshed.operators.joins import join_dimension
from wattshed.operators.series import BLOCK_COLUMN, Series, running_sum
from wattshed.sources.folders import materialize

BLOCK_KEY = ["sensor_id", BLOCK_COLUMN]
# One row per alarm, plus an end-of-block row with a null direction.
# ``run_length`` counts readings since the previous event in the block.
EVENT_SCHEMA = (
    f"sensor_id string, {BLOCK_COLUMN} bigint, micros bigint, direction string, up double, down double, "
    "run_length bigint"
)
SUMS_TYPE = "array<double>"
TRANSFER_TYPE = f"struct<branches: array<struct<above: {SUMS_TYPE}, ends: {SUMS_TYPE}>>, shifts: {SUMS_TYPE}, floors: {SUMS_TYPE}>"
INITIAL_LOOKAHEAD = 64


@dataclass(frozen=True)
class CusumChart:
    """Two-sided CUSUM chart, in units of band half-widths.

    ``slack`` is subtracted from both sums at each reading, and an alarm is raised when either exceeds ``limit``.
    """

    slack: float = 0.5
    limit: float = 5.000001

    def run(
        self, scores: list[float], up: float = 0.0, down: float = 0.0
    ) -> list[tuple]:
        """Return (index, direction, up, down) for each alarm, followed by the state after the last score."""
        slack, limit, events = self.slack, self.limit, []
        for index, score in enumerate(scores):
            up = up + score - slack
            down = down - score - slack
            up = up if up > 0 else 0.0
            down = down if down > 0 else 0.0
            if up > limit or down > limit:
                events.append((index, "up" if up > limit else "down", up, down))
                up = down = 0.0
        return [*events, (len(scores) - 1, None, up, down)]

    def transfer(self, scores: np.ndarray) -> dict:
        """Compute the transfer function that maps the initial (up, down) sums to the sums after ``scores``.

        The sums reset on an alarm, so the initial state matters only through the reading at which the first alarm
        occurs. ``branches`` lists the candidate readings in order: if either initial sum exceeds its ``above``
        threshold, the alarm occurs there and the final sums are ``ends``. If no alarm occurs, the sums are offset by
        ``shifts`` and bounded below by ``floors``.
        """
        steps = np.column_stack([scores, -scores]) - self.slack
        totals, zero_state_sums = self._until_alarm(steps)
        alarms_from_zero = zero_state_sums.max() > self.limit
        running_max = np.maximum.accumulate(np.vstack([[0, 0], totals]))
        candidate_indexes = np.flatnonzero(
            (totals > running_max[:-1]).any(axis=1)
        ).tolist()
        thresholds = {
            index: (self.limit - totals[index]).tolist() for index in candidate_indexes
        }
        if alarms_from_zero:
            thresholds[len(totals) - 1] = [-math.inf, -math.inf]

        final_sums = {len(scores): [0.0, 0.0]}
        for index in thresholds:
            restarts, restart = [], index + 1
            while restart not in final_sums:
                restarts.append(restart)
                run_totals, sums = self._until_alarm(steps[restart:])
                if sums.max() > self.limit:
                    restart += len(run_totals)
                else:
                    final_sums[restart] = sums.tolist()
            final_sums |= dict.fromkeys(restarts, final_sums[restart])
        branches = [
            {"above": threshold, "ends": final_sums[index + 1]}
            for index, threshold in thresholds.items()
        ]
        return {
            "branches": branches,
            "shifts": totals[-1].tolist(),
            "floors": zero_state_sums.tolist(),
        }

    def _until_alarm(self, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the running totals of ``steps`` up to the first alarm (or the end) and the CUSUM sums at that point.

        Both sums start from zero.
        """
        lookahead = INITIAL_LOOKAHEAD
        while True:
            # Overflow is safe to ignore because it only affects values after an alarm.
            with np.errstate(over="ignore", invalid="ignore"):
                totals = np.cumsum(steps[:lookahead], axis=0)
                sums = totals - np.minimum.accumulate(np.minimum(totals, 0))
            alarm_indexes = np.flatnonzero((sums > self.limit).any(axis=1))
            if len(alarm_indexes) or lookahead >= len(steps):
                last_index = alarm_indexes[0] if len(alarm_indexes) else len(steps) - 1
                return totals[: last_index + 1], np.nan_to_num(sums[last_index])
            lookahead *= 4


DEFAULT_CHART = CusumChart()


def cusum_alarms(
    readings: DataFrame, types: DataFrame, chart: CusumChart = DEFAULT_CHART
) -> DataFrame:
    """Return the CUSUM alarms for each sensor's unflagged readings, with ``direction``, ``level`` and ``run_length``.

    The sums reset after every alarm; ``run_length`` counts the readings since the last reset.
    """
    score = F.try_divide(F.col("value") - F.col("base"), "half_width").alias("score")
    series = sensor_series(readings, "reading_type")
    scores = (
        with_bands(series.rows.where(~is_flagged()), types)
        .select(*BLOCK_KEY, F.unix_micros("time").alias("micros"), score)
        .dropna(subset="score")
    )
    events = _run_cusum_per_block(scores.where(F.col(BLOCK_COLUMN).isNull()), chart)
    if series.is_cut:
        skewed_events = _run_cusum_across_blocks(
            scores.where(F.col(BLOCK_COLUMN).isNotNull()), chart
        )
        events = events.unionByName(
            _merge_run_lengths(replace(series, rows=skewed_events))
        )
    level = (
        F.when(F.col("direction") == "up", F.col("up"))
        .otherwise(F.col("down"))
        .alias("level")
    )
    return events.dropna(subset="direction").select(
        "sensor_id", "time", "direction", level, "run_length"
    )


def _run_cusum_per_block(scores: DataFrame, chart: CusumChart) -> DataFrame:
    """Run CUSUM on each block independently, taking the initial sums from the ``start`` column if present."""

    def process_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("micros")
        start = block["start"][0].as_py() if "start" in block.column_names else ()
        indexes, directions, ups, downs = zip(
            *chart.run(block["score"].to_numpy().tolist(), *start), strict=True
        )
        return pa.table(
            {
                **{
                    name: block[name].take(pa.array(indexes))
                    for name in [*BLOCK_KEY, "micros"]
                },
                "direction": pa.array(directions, pa.string()),
                "up": ups,
                "down": downs,
                "run_length": [
                    index - previous
                    for previous, index in zip((-1, *indexes), indexes, strict=False)
                ],
            }
        )

    events = scores.groupBy(*BLOCK_KEY).applyInArrow(process_block, EVENT_SCHEMA)
    return events.withColumn("time", F.timestamp_micros("micros")).drop("micros")


def _run_cusum_across_blocks(scores: DataFrame, chart: CusumChart) -> DataFrame:
    """Run CUSUM on the blocks of skewed sensors in parallel, even though each block depends on the previous one.

    The first pass reduces every block to one row holding its :meth:`CusumChart.transfer`. A prefix scan over those
    rows gives each block's initial sums, and a second pass runs CUSUM from them.
    """

    def reduce_block(block: pa.Table) -> pa.Table:
        transfer = chart.transfer(block.sort_by("micros")["score"].to_numpy())
        return block.select(BLOCK_KEY)[:1].append_column(
            "transfer", pa.array([transfer], transfer_type)
        )

    def scan_transfers(blocks: pa.Table) -> pa.Table:
        blocks = blocks.sort_by(BLOCK_COLUMN)
        initial_sums = accumulate(
            (transfer.as_py() for transfer in blocks["transfer"]),
            _apply_transfer,
            initial=[0.0, 0.0],
        )
        return blocks.select(BLOCK_KEY).append_column(
            "start", pa.array(list(initial_sums)[:-1])
        )

    scores = materialize(scores)
    key_schema = f"sensor_id string, {BLOCK_COLUMN} bigint"
    transfer_type = to_arrow_type(DataType.fromDDL(TRANSFER_TYPE))
    transfers = scores.groupBy(*BLOCK_KEY).applyInArrow(
        reduce_block, f"{key_schema}, transfer {TRANSFER_TYPE}"
    )
    initial_sums = materialize(
        transfers.groupBy("sensor_id").applyInArrow(
            scan_transfers, f"{key_schema}, start {SUMS_TYPE}"
        )
    )
    return materialize(
        _run_cusum_per_block(
            join_dimension(scores, initial_sums, BLOCK_KEY, "inner"), chart
        )
    )


def _apply_transfer(sums: list[float], transfer: dict) -> list[float]:
    """Return a block's final sums, given its initial sums and transfer function."""
    for branch in transfer["branches"]:
        if any(map(operator.gt, sums, branch["above"])):
            return branch["ends"]
    return np.maximum(np.add(sums, transfer["shifts"]), transfer["floors"]).tolist()


def _merge_run_lengths(events: Series) -> DataFrame:
    """Return the alarms, with run lengths merged across block boundaries."""
    position = F.col("position")
    return (
        events.where("run_length > 0")
        .accumulate(position=running_sum("run_length"))
        .where(F.col("direction").isNotNull())
        .with_neighbours(
            lambda window: {
                "run_length": position - F.lag(position, 1, 0).over(window)
            },
            before=1,
        )
        .rows.drop("position")
    )
