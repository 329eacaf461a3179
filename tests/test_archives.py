"""Tests for historical archive loads, using Python's standard library parsers as the reference."""

import csv
import json
import math
import re
from contextlib import suppress
from datetime import UTC, date, datetime
from io import StringIO
from zoneinfo import ZoneInfo

from tests.support import assert_close, run_sql, values
from wattshed.jobs.archives import get_rejects_table
from wattshed.operators.demand import GRID_TIME_ZONE
from wattshed.plans.catalog import get_sql_statements
from wattshed.plans.storage import queries
from wattshed.sources import tables

PARSE_ERRORS = (ValueError, TypeError, KeyError, AttributeError)


def read_file_contents(data_dir, feed):
    files = run_sql(
        data_dir,
        f"SELECT content FROM archive_files WHERE feed = '{feed}' ORDER BY file_id",
    )
    return files["content"].to_pylist()


def read_csv_records(data_dir, feed):
    """Yield the well-formed records from all of a feed's files, in order, as dicts keyed by each file's header."""
    for content in read_file_contents(data_dir, feed):
        rows = []
        with suppress(csv.Error):
            rows.extend(
                csv.reader(
                    StringIO(content.removeprefix("\N{BYTE ORDER MARK}"), newline=""),
                    strict=True,
                )
            )
        yield from (
            dict(zip(rows[0], row, strict=True))
            for row in rows[1:]
            if len(row) == len(rows[0])
        )


def require_valid(value, is_valid):
    if not is_valid:
        raise ValueError(value)
    return value


def parse_zoned_timestamp(text):
    timestamp = datetime.fromisoformat(text)
    return require_valid(timestamp, timestamp.tzinfo).astimezone(UTC)


def local(text):
    local_time = datetime.strptime(
        require_valid(text, len(text) == 16), "%Y-%m-%d %H:%M"
    )
    zone = ZoneInfo(GRID_TIME_ZONE)
    utc_time = local_time.replace(tzinfo=zone).astimezone(UTC)
    return require_valid(
        utc_time, utc_time.astimezone(zone).replace(tzinfo=None) == local_time
    )


def test_weather_archive_load(spark, data_dir, store):
    def parse_measurement(text):
        return (
            None
            if text in (None, "", "M", "-9999")
            else require_valid(float(text), math.isfinite(float(text)))
        )

    expected = {}
    for record in read_csv_records(data_dir, "weather"):
        with suppress(*PARSE_ERRORS):
            celsius, fahrenheit, wind = (
                parse_measurement(record.get(name))
                for name in ("temp_c", "temp_f", "wind_kph")
            )
            key = parse_zoned_timestamp(record["time"]), require_valid(
                record["region"], record["region"]
            )
            expected[key] = (
                *key,
                celsius if fahrenheit is None else (fahrenheit - 32) / 1.8,
                wind,
                "archive",
            )
    for row in run_sql(data_dir, get_sql_statements()["weather_load"]).to_pylist():
        expected[row["time"], row["region"]] = *row.values(), "fetched"
    assert_close(
        values(queries.weather_archive_load(spark, data_dir, store=store.root.path)),
        [*expected.values()],
    )
    assert (
        store.read(get_rejects_table(tables.WEATHER))
        .where("file_name IS NOT NULL")
        .count()
        > 0
    )


def test_outage_records_load(spark, as_if_large, data_dir):
    known_outages = {
        tuple(row.values())
        for row in run_sql(
            data_dir, "SELECT station_id, start_time FROM outages"
        ).to_pylist()
    }
    revisions = []
    for record in read_csv_records(data_dir, "outages"):
        with suppress(*PARSE_ERRORS):
            ticket, revision, status, station, start, end, kind, note = (
                text or None for text in record.values()
            )
            times, is_known = (local(start), end and local(end)), bool(station) and (
                station,
                local(start),
            ) in known_outages
            revisions.append(
                (
                    require_valid(ticket, ticket),
                    int(revision),
                    status,
                    station,
                    *times,
                    kind,
                    note,
                    is_known,
                )
            )
    latest_by_ticket = {
        row[0]: row for row in sorted(revisions, key=lambda row: row[1])
    }
    expected = [row for row in latest_by_ticket.values() if row[2] != "withdrawn"]
    assert_close(values(queries.outage_records_load(spark, data_dir)), expected)


def test_asset_registry_load(spark, as_if_large, data_dir):
    def require_type(value, *types):
        return require_valid(value, value is None or type(value) in types)

    def parse_asset(entry):
        rating = require_type(entry.get("rating_mva"), int, float)
        installed_on = entry.get("installed_on")
        installed_on = (
            None
            if installed_on is None
            else date.fromisoformat(
                require_valid(
                    installed_on, re.fullmatch(r"\d{4}-\d\d-\d\d", installed_on)
                )
            )
        )
        return (
            require_type(entry.get("kind"), str),
            None if rating is None else float(rating),
            installed_on,
        )

    exports = {}
    for content in read_file_contents(data_dir, "assets"):
        with suppress(*PARSE_ERRORS):
            export = json.loads(content)
            assets = {
                entry["asset_id"] + "": parse_asset(entry)
                for entry in export["assets"] + []
            }
            exports[
                export["station_id"] + "", parse_zoned_timestamp(export["exported_at"])
            ] = assets
    expected = []
    for station, asset in {
        (station, asset) for (station, _), assets in exports.items() for asset in assets
    }:
        export_times = sorted(
            time for export_station, time in exports if export_station == station
        )
        seen_times = [time for time in export_times if asset in exports[station, time]]
        retired_at = next(
            (time for time in export_times if time > seen_times[-1]), None
        )
        expected.append(
            (
                station,
                asset,
                *exports[station, seen_times[-1]][asset],
                seen_times[0],
                seen_times[-1],
                retired_at,
            )
        )
    assert_close(values(queries.asset_registry_load(spark, data_dir)), expected)
