"""Shared test helpers: test data builders, DuckDB reference queries and result assertions."""

import json
import math
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattshed.session import BLOCK_ROWS, BROADCAST_BYTES, REPLAY_BATCHES
from wattshed.sources.definitions import TableDefinition
from wattshed.sources.inputs import INPUT_SCHEMAS
from wattshed.sources.store import Store
from wattshed.sources.topics import SENSOR_TOPIC

# Force small tables through the large-table code paths, with an unusual time zone to expose UTC assumptions.
LARGE_SCALE_CONF = {
    BLOCK_ROWS.name: "40",
    BROADCAST_BYTES.name: "0",
    REPLAY_BATCHES.name: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "Australia/Lord_Howe",
}

# Normal operating range for each reading type.
READING_TYPES = [
    {"reading_type": "voltage", "unit": "kV", "base": 230.0, "half_width": 5.0},
    {"reading_type": "current", "unit": "A", "base": 1000.0, "half_width": 200.0},
    {"reading_type": "frequency", "unit": "Hz", "base": 60.0, "half_width": 0.1},
    {"reading_type": "power_factor", "unit": "ratio", "base": 0.95, "half_width": 0.05},
    {"reading_type": "temperature", "unit": "C", "base": 45.0, "half_width": 15.0},
]


def get_sample_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def march_utc(clock: str, day: int = 14) -> datetime:
    """Return a UTC timestamp for the given time and day in March 2024."""
    return datetime.fromisoformat(f"2024-03-{day:02}T{clock}").replace(tzinfo=UTC)


def reading(time: datetime, value: float | None = 230.0, **overrides) -> dict:
    """Build a ``sensor_readings`` row, by default a valid voltage reading received ten seconds after ``time``."""
    defaults = {
        "sensor_id": "ST-1-VOLTAGE",
        "reading_type": "voltage",
        "quality_flag": 0,
    }
    return {
        "time": time,
        "value": value,
        "received_at": time + timedelta(seconds=10),
        **defaults,
        **overrides,
    }


def make_sensor_message(
    offset: int, time: datetime, logged_at: datetime | None = None
) -> dict:
    """Build a synthetic ``topic_messages`` row with a valid voltage reading. ``logged_at`` defaults to ``time``."""
    payload = {
        "time": time.isoformat(),
        "sensor_id": "ST-1-VOLTAGE",
        "reading_type": "voltage",
        "value": 230,
    }
    metadata = {"topic": SENSOR_TOPIC, "partition_id": 0, "message_offset": offset}
    return {**metadata, "logged_at": logged_at or time, "payload": json.dumps(payload)}


def _to_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema)))
    )


def make_df(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is an input table name or a DDL string; missing fields are null."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def write_input(data_dir: Path, name: str, rows: list[dict]) -> None:
    """Append rows to an input table as a single Parquet file."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file, then rename it, so a running stream never reads a partial file.
    temp_path = table_dir / ".unfinished"
    pq.write_table(_to_arrow_table(name, rows), temp_path)
    temp_path.rename(table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def list_table_files(store: Store, table: TableDefinition) -> set[Path]:
    return set(Path(store.folder(table).path).rglob("*.parquet"))


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    """Run a DuckDB SQL statement against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                # Parquet statistics exclude NaN, so copy the data into a table to avoid incorrect filter pushdown.
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE TABLE {name} AS SELECT * FROM read_parquet(?)",
                    [str(file_pattern)],
                )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    actual_table = actual.toArrow()
    assert [
        (column.name, _normalize_type(column.type)) for column in actual_table.schema
    ] == [(column.name, _normalize_type(column.type)) for column in expected.schema]
    assert_close(_sorted_rows(actual_table), _sorted_rows(expected))


def assert_close(actual: list[tuple], expected: list[tuple]) -> None:
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=False
    ):
        assert all(
            _is_close(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_normalize_type(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=_sort_key,
    )


def _sort_key(row: tuple) -> tuple:
    """Return a sort key that compares non-float fields first, so rounding errors do not change the row order."""
    exact_keys = [
        (0,) if field is None or isinstance(field, float) else (1, field)
        for field in row
    ]
    float_keys = [
        (1, math.isnan(f), 0 if math.isnan(f) else f) if isinstance(f, float) else (0,)
        for f in row
    ]
    return *exact_keys, *float_keys


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def compute_roc_auc(scores: pd.Series, is_positive: pd.Series) -> float:
    """Compute ROC AUC: the fraction of positive/negative pairs in which the positive row scores higher."""
    num_positives = is_positive.sum()
    num_negatives = (~is_positive).sum()
    return (
        scores.rank()[is_positive].sum() - num_positives * (num_positives + 1) / 2
    ) / (num_positives * num_negatives)
