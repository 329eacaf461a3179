"""Tolerance bands for each reading type."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wattshed.functions.columns import ColumnOrName
from wattshed.functions.numbers import decimal_sum, finite_or_null
from wattshed.operators.joins import join_dimension

# Reading types are a small lookup table, so exceeding this limit indicates invalid input.
MAX_READING_TYPES = 10_000


def collect_reading_types(reading_types: DataFrame) -> list[Row]:
    """Collect the reading types to the driver, sorted by name."""
    rows = reading_types.orderBy("reading_type").take(MAX_READING_TYPES + 1)
    if len(rows) > MAX_READING_TYPES:
        raise ValueError(f"expected at most {MAX_READING_TYPES} reading types")
    return rows


def band_edges(reading_types: DataFrame) -> DataFrame:
    """Return each reading type's ``base``, ``half_width`` and band limits, computed with decimal arithmetic."""
    base = F.col("base")
    half_width = F.col("half_width")
    return reading_types.select(
        "reading_type",
        base,
        half_width,
        decimal_sum(base, -half_width).alias("band_low"),
        decimal_sum(base, half_width).alias("band_high"),
    )


def with_bands(
    readings: DataFrame, reading_types: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each reading to the :func:`band_edges` of its type."""
    return join_dimension(readings, band_edges(reading_types), "reading_type", how)


def is_out_of_band(value: ColumnOrName = "value") -> Column:
    """Return whether a value is outside the joined band, or null if undetermined. The limits count as in band."""
    return ~finite_or_null(value).between(F.col("band_low"), F.col("band_high"))


def check_tolerance(readings: DataFrame, reading_types: DataFrame) -> DataFrame:
    """Add ``deviation`` from the nominal value and ``out_of_band``.

    Both are null for an unknown reading type or a non-finite value. The quality flag is ignored: a flagged
    reading can be in band and an unflagged one can be out of band.
    """
    return with_bands(readings, reading_types).select(
        *readings.columns,
        (finite_or_null("value") - F.col("base")).alias("deviation"),
        is_out_of_band().alias("out_of_band"),
    )
