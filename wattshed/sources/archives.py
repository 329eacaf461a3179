"""Parsers for historical source files: weather archives, outage tickets and asset exports.

Each parser takes rows of ``file_id``, ``feed``, ``file_name`` and ``content``. It returns its feed's typed records,
with the raw text in ``line`` and a rejection ``reason`` that is null for valid records.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.columns import all_of, any_of, is_true
from wattshed.functions.numbers import parse_integer, parse_number
from wattshed.functions.times import parse_iso_timestamp, parse_local_time
from wattshed.sources.feeds import BYTE_ORDER_MARK, LINE_END_PATTERN
from wattshed.sources.frames import ensure_parallelism
from wattshed.sources.records import (
    Field,
    split_csv_fields,
    add_column_with_pushdown_barrier,
    cast_variant,
    parse_json,
)

# Sentinel values that weather archives use for a missing measurement, in addition to an empty field.
MISSING_VALUE_MARKERS = ("M", "-9999")
TICKET_FIELDS = (
    "ticket",
    "revision",
    "status",
    "station_id",
    "start_local",
    "end_local",
    "kind",
    "note",
)
EXPORT_FIELDS = (
    Field("station_id", "string", "station_id", required=True),
    Field("exported_at", "timestamp", "exported_at", required=True),
    Field("entries", "array<variant>", "assets", required=True),
)
ASSET_FIELDS = {
    "asset_id": "string",
    "kind": "string",
    "rating_mva": "double",
    "installed_on": "date",
}

# A record ends at the first line break outside quotes. An unterminated quote extends to the end of the file.
LENIENT_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?+)?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
LENIENT_RECORD_PATTERN = rf"\G({LENIENT_FIELD_PATTERN}(?:,{LENIENT_FIELD_PATTERN})*+)(?:{LINE_END_PATTERN}|\z)"


def parse_weather_records(files: DataFrame) -> DataFrame:
    """Parse weather CSV files using each file's own header, converting Fahrenheit temperatures to Celsius."""
    lines = F.filter(
        F.split(
            F.regexp_replace("content", rf"\A{BYTE_ORDER_MARK}", ""), LINE_END_PATTERN
        ),
        _is_non_blank,
    )
    with_headers = add_column_with_pushdown_barrier(
        _split(files, "weather", lines), "header", split_csv_fields(F.get("lines", 0))
    )

    def get_field(name: str) -> Column:
        return F.get("fields", (F.array_position("header", name) - 1).cast("int"))

    def get_measurement(name: str) -> Column:
        return F.when(~get_field(name).isin(*MISSING_VALUE_MARKERS), get_field(name))

    raw_values = [get_measurement(name) for name in ("temp_c", "temp_f", "wind_kph")]
    celsius, fahrenheit, wind = map(parse_number, raw_values)
    time = parse_iso_timestamp(get_field("time"))
    reason = (
        F.when(~is_true(F.array_size("fields") == F.array_size("header")), "malformed")
        .when(time.isNull(), "bad_time")
        .when(get_field("region").isNull(), "missing_field")
        .when(
            any_of(
                value.isNotNull() & parse_number(value).isNull() for value in raw_values
            ),
            "wrong_type",
        )
    )
    temperature = F.coalesce(celsius, (fahrenheit - 32) * 5 / 9)
    return _split_records(with_headers).withColumns(
        {
            "time": time,
            "region": get_field("region"),
            "temp_c": temperature,
            "wind_kph": wind,
            "reason": reason,
        }
    )


def parse_outage_records(files: DataFrame, timezone: str) -> DataFrame:
    """Parse ticket revisions from CSV files with multiline quoted fields and local times in ``timezone``."""
    lines = F.filter(
        F.regexp_extract_all("content", F.lit(LENIENT_RECORD_PATTERN)), _is_non_blank
    )
    fields = {name: F.get("fields", index) for index, name in enumerate(TICKET_FIELDS)}
    revision = parse_integer(fields["revision"], "bigint")
    start, end = (
        parse_local_time(fields[name], timezone)
        for name in ("start_local", "end_local")
    )
    reason = (
        F.when(~is_true(F.array_size("fields") == len(fields)), "malformed")
        .when(fields["ticket"].isNull(), "missing_field")
        .when(
            start.isNull() | (end.isNull() & fields["end_local"].isNotNull()),
            "bad_time",
        )
        .when(revision.isNull(), "wrong_type")
    )
    parsed_columns = {
        "revision": revision,
        "start_time": start,
        "end_time": end,
        "reason": reason,
    }
    return _split_records(_split(files, "outages", lines)).withColumns(
        fields | parsed_columns
    )


def asset_exports(files: DataFrame) -> DataFrame:
    """Parse each file into one row with a full snapshot of a station's ``assets``. Any invalid entry rejects the file."""

    def get_raw_field(entry: Column, name: str) -> Column:
        return F.try_variant_get(entry, f"$.{name}", "variant")

    def parse_asset(entry: Column) -> Column:
        return F.struct(
            *(
                cast_variant(get_raw_field(entry, name), dtype).alias(name)
                for name, dtype in ASSET_FIELDS.items()
            )
        )

    def is_valid_asset(entry: Column) -> Column:
        type_checks = [
            get_raw_field(entry, name).isNull()
            | F.is_variant_null(get_raw_field(entry, name))
            | parse_asset(entry)[name].isNotNull()
            for name in ASSET_FIELDS
        ]
        return is_true(parse_asset(entry)["asset_id"].isNotNull() & all_of(type_checks))

    exports = parse_json(
        _select_feed_files(files, "assets").withColumnRenamed("content", "line"),
        "line",
        EXPORT_FIELDS,
    )
    reason = F.coalesce(
        "reason", F.when(~F.forall("entries", is_valid_asset), "bad_asset")
    )
    return exports.withColumns(
        {"assets": F.transform("entries", parse_asset), "reason": reason}
    ).drop("entries")


def _select_feed_files(files: DataFrame, feed: str) -> DataFrame:
    return ensure_parallelism(
        files.where(F.col("feed") == feed).select("file_id", "file_name", "content")
    )


def _split(files: DataFrame, feed: str, lines: Column) -> DataFrame:
    return add_column_with_pushdown_barrier(
        _select_feed_files(files, feed), "lines", lines
    ).drop("content")


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"\S")


def _split_records(files: DataFrame) -> DataFrame:
    """Explode each file into one row per record with its ``record_number`` and ``fields``, skipping the header."""
    lines = files.select(
        *files.drop("lines").columns,
        F.posexplode("lines").alias("record_number", "line"),
    )
    return add_column_with_pushdown_barrier(
        lines.where("record_number > 0"), "fields", split_csv_fields(F.col("line"))
    )
