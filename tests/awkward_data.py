"""Generators for small edge-case tables: nulls, NaN, ties, duplicates, hot keys and boundary values.

All data is synthetic, including the addresses and the malformed messages and files.
"""

import json
import math
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from tests.support import READING_TYPES, march_utc, write_input
from wattshed.functions.times import HOUR

NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
STATION_IDS = [f"ST-{number}" for number in range(1, 25)]
REGION_VARIANTS = [
    "North",
    "North",
    "North",
    "NORTH",
    "Côte, Basse",
    "South ",
    "unknown",
]
ONE_MICROSECOND = timedelta(microseconds=1)
# Each timestamp is a cutoff or window boundary for at least one query.
BOUNDARY_TIMESTAMPS = [
    march_utc("00:00", 1),
    march_utc("06:30", 5),
    march_utc("10:20", 6),
    march_utc("04:00", 7),
    march_utc("16:00", 7),
    march_utc("00:00", 8),
    march_utc("18:00", 9),
    march_utc("08:00", 10),
    march_utc("16:40", 11),
    march_utc("23:45", 13),
    march_utc("21:00"),
    march_utc("21:45"),
    march_utc("22:45"),
    march_utc("23:45"),
    march_utc("00:00", 15),
]


class EdgeCaseRandom(Random):
    def rarely(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.08 else default

    def number(self, low: float, high: float, decimals: int = 1) -> float | None:
        return self.rarely(
            round(self.uniform(low, high), decimals), 0.0, *NON_FINITE_VALUES
        )

    def moment(self) -> datetime:
        quarter_hours = self.choice([0, self.randint(-12, 12)])
        return (
            self.choice(BOUNDARY_TIMESTAMPS)
            + timedelta(minutes=15 * quarter_hours)
            + self.rarely(0, -1, 1) * ONE_MICROSECOND
        )

    def station(self) -> str:
        return self.rarely(
            self.choice(["ST-1", self.choice(STATION_IDS)]), "ST-99", "st-1", "S" * 51
        )

    def iso_time(self) -> str:
        edge_cases = [
            "2024-02-30T10:00:00Z",
            "2024-03-14T10:00:00",
            "2024-03-14",
            "soon",
            "",
            "2024-03-14T01:02:03.5-06:00",
        ]
        return self.rarely(self.moment().isoformat(), *edge_cases)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows + self.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 5)
        )
        return self.sample(rows, len(rows))


def _make_readings(rng: EdgeCaseRandom) -> list[dict]:
    def make_row(
        sensor_id: str, reading_type: str, time: datetime, value: float
    ) -> dict:
        lag = rng.rarely(
            0 * HOUR, 2 * HOUR, 2 * HOUR - ONE_MICROSECOND, -3 * HOUR, 48 * HOUR
        )
        return {
            "time": time,
            "sensor_id": sensor_id,
            "location": rng.rarely("Weir", None, "é" * 100, "L" * 101),
            "reading_type": reading_type,
            "value": value,
            "unit": rng.rarely("u", None, "u" * 21),
            "quality_flag": rng.rarely(0, None, -1, 1, 2),
            "received_at": time + lag,
        }

    rows = []
    for _ in range(300):
        station_id, time = rng.station(), rng.moment()
        for type_spec in READING_TYPES:
            name = type_spec["reading_type"]
            value = round(
                type_spec["base"]
                + type_spec["half_width"] * rng.choice([-1, 1, rng.uniform(-2, 2)]),
                5,
            )
            sensor_id = rng.rarely(f"{station_id}-{name.upper()}", "LONE", "-", "😀-X")
            rows.append(
                make_row(
                    sensor_id,
                    rng.rarely(name, name.title()),
                    time,
                    rng.rarely(value, *NON_FINITE_VALUES),
                )
            )
        breaker_state = rng.rarely(rng.choice([0.0, 1.0, 1.0]), 0.5, None)
        rows.append(
            make_row(
                f"{station_id}-BREAKER_STATE",
                rng.rarely("breaker_state", "Breaker_state"),
                time,
                breaker_state,
            )
        )

    # One high-volume sensor that switches between flatline, ramp, oscillation and random noise.
    time = march_utc("12:00")
    for _ in range(60):
        baseline = rng.choice([60.0, 60.05, 59.92, 60.2, 59.8])
        waveform = rng.choice(
            [
                lambda n: 0,
                lambda n: n / 100,
                lambda n: n % 2 / 50,
                lambda n: rng.gauss(0, 0.03),
            ]
        )
        for step in range(rng.randint(5, 25)):
            time += timedelta(seconds=rng.choice([0, 20, 20, 20, 61]))
            rows.append(
                make_row(
                    "ST-1-FREQUENCY",
                    "frequency",
                    time,
                    round(baseline + waveform(step), 4),
                )
            )
    rows.append(
        make_row(
            "ST-2-VOLTAGE", "voltage", march_utc("23:59:59.5").replace(year=1969), 231.0
        )
    )
    return rng.with_copies(rows)


def _make_station(rng: EdgeCaseRandom, station_id: str | None) -> dict:
    latitude, longitude = rng.choice(
        [(57.0, -125.0), (57.0, -125.0), (-10.0, 179.9), (89.7, 0.0)]
    )
    longitude = (longitude + rng.choice([0, rng.uniform(-0.4, 0.4)]) + 180) % 360 - 180
    return {
        "station_id": station_id,
        "station_name": rng.rarely('Dam "Ø"', None, "😀" * 200, "N" * 201),
        "station_type": rng.rarely(
            rng.choice(["hydro", "wind", "wind", "gas"]), None, "Hydro", "T" * 51
        ),
        "latitude": rng.rarely(
            latitude + rng.choice([0, rng.uniform(-0.25, 0.25)]), None, 91.0, math.nan
        ),
        "longitude": longitude,
        "capacity_mw": rng.rarely(
            rng.choice([0.1, 33.3, 100.0, 250.5]), 0.0, -5.0, *NON_FINITE_VALUES
        ),
        "region": rng.rarely(rng.choice(REGION_VARIANTS), None, "R" * 101),
        "created_at": rng.rarely(march_utc("00:00", 1), None),
        "updated_at": rng.choice([march_utc("00:00", 2), march_utc("00:00", 3), None]),
        "cost_per_mwh": rng.rarely(
            rng.choice([-2.0, 0.1, 20.1, 20.1, 64.35]), *NON_FINITE_VALUES
        ),
    }


def _make_generation_row(rng: EdgeCaseRandom) -> dict:
    return {
        "time": rng.moment(),
        "station_id": rng.station(),
        "generation_mw": rng.choice([rng.number(-2, 200), 39.96, 300.6]),
        "capacity_factor": rng.choice([rng.number(0, 1, 5), 0.7, 0.45, 0.12345, 0.05]),
        "fuel_type": rng.choice(["hydro", "HYDRO", "Wind ", None]),
        "emissions_tons": rng.number(0, 3),
    }


def _make_demand_row(rng: EdgeCaseRandom) -> dict:
    return {
        "time": rng.moment(),
        "region": rng.rarely(rng.choice(REGION_VARIANTS), "R" * 101),
        "demand_mw": rng.number(-20, 700),
        "temperature_c": rng.number(-20, 10),
        "forecast_demand_mw": rng.number(0, 700),
    }


def _make_weather_doc(rng: EdgeCaseRandom, doc_id: int) -> dict:
    entries = [
        {
            "name": rng.rarely(rng.choice(REGION_VARIANTS), None),
            "temp_c": rng.number(-20, 9),
            "wind_kph": rng.number(-6, 30, 0),
        }
        for _ in range(rng.randint(0, 3))
    ]
    return {
        "doc_id": doc_id,
        "timestamp": rng.moment(),
        "regions": rng.rarely(entries, None, [None, *entries]),
    }


def _make_price_row(rng: EdgeCaseRandom) -> dict:
    time = rng.moment()
    return {
        "time": time,
        "node": rng.choice(["N1", "N1", "N2", "n1"]),
        "region": rng.rarely(rng.choice(REGION_VARIANTS), None),
        "price": rng.choice([rng.number(-20, 90), 25.1, 15.1, 59.35]),
        "published_at": time + timedelta(hours=rng.choice([-1, 0, 0, 1])),
    }


def _make_outage(rng: EdgeCaseRandom, outage_id: int) -> dict:
    start = rng.moment()
    end = start + timedelta(minutes=rng.choice([-15, 0, 15, 30, 120]))
    return {
        "outage_id": outage_id,
        "station_id": rng.rarely(rng.station(), None),
        "start_time": start,
        "end_time": None if rng.random() < 0.02 else end,
        "kind": rng.rarely("forced", "planned", "Forced", None),
    }


def _make_json_record(rng: EdgeCaseRandom, fields: dict) -> str:
    name = rng.choice(list(fields))
    if rng.random() < 0.3:
        fields[name] = rng.choice(
            [None, 7, 1.5, True, "12", "x" * 101, [], ["a", None], {"raw": 7}]
        )
    elif rng.random() < 0.2:
        del fields[name]
    text = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
    return rng.rarely(
        text, "", "null", text[:-9], f"[{text}]", f"{text} x", text * 2, f" {text} "
    )


def _make_messages(rng: EdgeCaseRandom) -> list[dict]:
    def make_fields_by_topic() -> dict:
        station_id = rng.station()
        return {
            "grid.sensor.readings": {
                "sensor_id": rng.rarely(f"{station_id}-FREQUENCY", "LONE"),
                "station_name": "Ø 😀",
                "reading_type": rng.rarely("frequency", "Frequency"),
                "value": rng.choice([60, 59.9, 60.1001]),
                "unit": "Hz",
                "quality_flag": rng.rarely(0, 1, -1),
            },
            "grid.power.generation": {
                "station_id": station_id,
                "station_type": "wind",
                "generation_mw": 12.5,
                "capacity_mw": 99,
                "capacity_factor": 1e-7,
            },
            "grid.power.demand": {
                "region": rng.choice(REGION_VARIANTS),
                "demand_mw": 7,
                "temperature_c": -3.5,
            },
            "grid.alerts": {"severity": "high"},
            "grid/../ünlisted": {"uptime_s": 1},
        }

    rows = []
    for offset in range(-70, 400):
        for topic, message in make_fields_by_topic().items():
            if rng.random() < 0.9:
                logged_at = rng.moment() - timedelta(days=rng.choice([0, 7, 30]))
                payload = rng.rarely(
                    _make_json_record(rng, {"time": rng.iso_time(), **message}), None
                )
                metadata = {
                    "topic": topic,
                    "partition_id": rng.rarely(0, 1),
                    "message_offset": offset,
                }
                rows.append({**metadata, "logged_at": logged_at, "payload": payload})
    return rng.with_copies(rows)


def _make_feed_files(rng: EdgeCaseRandom) -> list[dict]:
    def make_number() -> str:
        return rng.rarely(
            rng.choice(["25.1", "25.10", "0", "-3", "1e2"]),
            "",
            "NaN",
            "Infinity",
            "1d",
            '"12,5"',
        )

    def make_region() -> str:
        return rng.rarely("North", '"Côte, Basse"', "", '""')

    def make_csv_line(*fields: str) -> str:
        return rng.rarely(
            ",".join(fields), "", ",".join(fields[:-1]), ",".join([*fields, ""])
        )

    def make_interchange_line() -> str:
        start = rng.moment()
        end = start + timedelta(minutes=rng.choice([-5, 0, 20, 60, 200]))
        revision = rng.rarely(str(rng.randint(8, 11)), "12.5", "x")
        schedule_id = f"X{rng.randint(1, 40)}"
        return make_csv_line(
            schedule_id,
            revision,
            make_region(),
            make_region(),
            start.isoformat(),
            end.isoformat(),
            make_number(),
        )

    def make_maintenance_line() -> str:
        record = {
            "work_id": "W1",
            "station_id": "ST-1",
            "done_at": rng.iso_time(),
            "action": "oil",
            "cost": 5,
        }
        return _make_json_record(
            rng,
            {
                **record,
                "components": rng.choice([[], ["b", "a", "b"]]),
                "note": 'a "b"\n',
            },
        )

    line_factories = {
        "prices": lambda: make_csv_line(
            rng.iso_time(), "N1", make_region(), make_number(), rng.iso_time()
        ),
        "interchange": make_interchange_line,
        "ancillary": lambda: make_csv_line(
            rng.iso_time(), make_region(), "spinning", make_number(), make_number()
        ),
        "maintenance": make_maintenance_line,
    }
    headers = {
        "prices": ["time,node,region,price,published_at"],
        "interchange": [
            "schedule_id,revision,from_region,to_region,start_time,end_time,mw"
        ],
        "ancillary": ["time,region,product,cleared_mw,price"],
        "maintenance": [],
    }
    files = [
        (
            feed,
            newline.join(headers[feed] + [make_line() for _ in range(num_lines)])
            + rng.choice(["", newline]),
        )
        for feed, make_line in line_factories.items()
        for num_lines, newline in [(120, "\n"), (120, "\r\n"), (0, "\n")]
    ]
    return [
        {
            "file_id": file_id,
            "feed": feed,
            "file_name": f"{feed}_{file_id}",
            "content": content,
        }
        for file_id, (feed, content) in enumerate(files + files[::3])
    ]


def _make_price_messages(rng: EdgeCaseRandom) -> list[dict]:
    def make_message(offset: int) -> dict:
        timestamps = {"time": rng.iso_time(), "published_at": rng.iso_time()}
        payload = _make_json_record(
            rng, _make_price_row(rng) | timestamps | {"price": rng.choice([-3, 2.5])}
        )
        metadata = {
            "partition_id": offset % 2,
            "message_offset": offset // 2,
            "logged_at": rng.moment(),
        }
        return {
            "topic": rng.rarely("market.prices", "other"),
            **metadata,
            "payload": payload,
        }

    return rng.with_copies([make_message(offset) for offset in range(400)])


def _make_archive_files(rng: EdgeCaseRandom) -> list[dict]:
    def make_csv_file(header: list[str], make_field: Callable[[str], str]) -> str:
        records = [
            [
                make_field(name)
                for name in rng.rarely(header, header[1:], header * 2, [])
            ]
            for _ in range(40)
        ]
        text = rng.choice(["\n", "\r\n"]).join(
            ",".join(fields) for fields in [header, *records]
        )
        return rng.choice([text, text + "\n", text[:-5], "\N{BYTE ORDER MARK}" + text])

    def make_weather_field(name: str) -> str:
        text_fields = {
            "time": rng.iso_time(),
            "region": rng.rarely("North", '"Côte, Basse"', ""),
            "site": '"a,b"',
        }
        return text_fields.get(
            name,
            rng.rarely(
                str(rng.randint(-40, 90)), "", "M", "-9999", "NaN", "x", '"1.5"'
            ),
        )

    def make_ticket_field(name: str) -> str:
        edge_case_times = [
            "2024-03-10 02:30",
            "2023-11-05 01:30",
            "2023-02-29 10:00",
            "2024-03-14 24:00",
            "",
        ]
        fields = {
            "ticket": rng.rarely(f"T{rng.randint(1, 90)}", "", " T1"),
            "revision": rng.rarely(str(rng.randint(9, 11)), "1.5", ""),
            "status": rng.choice(["open", "closed", "withdrawn", "Withdrawn", ""]),
            "station_id": rng.rarely(rng.station(), ""),
            "kind": "forced",
            "note": rng.choice(["", '""', '"a, ""b""\r\n\nc\\"', 'says 5" \\']),
        }
        return fields.get(
            name,
            rng.choice(
                [rng.choice(edge_case_times), "2024-03-14 18:45", "2024-03-07 18:00"]
            ),
        )

    def make_asset() -> object:
        entry = {
            "asset_id": rng.choice("ABCD"),
            "kind": rng.choice(["relay", None]),
            "rating_mva": rng.random(),
        }
        bad_fields = [
            {"asset_id": 7},
            {"kind": 7},
            {"rating_mva": "5"},
            {"installed_on": "2023-02-29"},
            {"extra": []},
        ]
        return rng.rarely(
            entry | rng.choice([{}, {"installed_on": "1999-12-31"}]),
            None,
            *(entry | f for f in bad_fields),
        )

    def make_asset_export() -> str:
        assets = [make_asset() for _ in range(rng.randint(0, 3))]
        return _make_json_record(
            rng,
            {
                "station_id": rng.station(),
                "exported_at": rng.iso_time(),
                "assets": assets,
            },
        )

    weather_headers = [
        ["time", "region", "temp_c"],
        ["site", "wind_kph", "temp_f", "region", "time"],
    ]
    ticket_header = [
        "ticket",
        "revision",
        "status",
        "station_id",
        "start_local",
        "end_local",
        "kind",
        "note",
    ]
    files = [
        *(
            ("weather", make_csv_file(header, make_weather_field))
            for header in weather_headers * 3
        ),
        *(
            ("outages", make_csv_file(ticket_header, make_ticket_field))
            for _ in range(8)
        ),
        *(("assets", make_asset_export().replace(", ", ",\n")) for _ in range(150)),
        *((feed, "") for feed in ("weather", "outages", "assets")),
    ]
    return [
        {
            "file_id": file_id,
            "feed": feed,
            "file_name": f"{feed}_{file_id}",
            "content": content,
        }
        for file_id, (feed, content) in enumerate(files + files[::5])
    ]


def _make_subscription(rng: EdgeCaseRandom, subscription_id: int) -> dict:
    return {
        "subscription_id": subscription_id,
        "subscriber": f"desk{rng.randint(1, 3)}@ops.example",
        "station_id": rng.choice([None, rng.station()]),
        "region": rng.choice([None, rng.choice(REGION_VARIANTS)]),
        "reading_type": rng.choice([None, "frequency", "Voltage"]),
        "active_from": rng.moment(),
        "active_to": rng.choice([None, rng.moment()]),
    }


def write_edge_case_tables(output_dir: Path, seed: int) -> None:
    rng = EdgeCaseRandom(seed)
    tables = {
        "reading_types": READING_TYPES,
        "sensor_readings": _make_readings(rng),
        "grid_stations": [_make_station(rng, station_id) for station_id in STATION_IDS],
        "station_updates": [
            {**_make_station(rng, rng.rarely(rng.station(), None)), "update_id": n}
            for n in range(80)
        ],
        "power_generation": rng.with_copies(
            [_make_generation_row(rng) for _ in range(800)]
        ),
        "power_demand": rng.with_copies([_make_demand_row(rng) for _ in range(800)]),
        "weather_docs": [_make_weather_doc(rng, doc_id) for doc_id in range(120)],
        "market_prices": rng.with_copies([_make_price_row(rng) for _ in range(600)]),
        "outages": [
            _make_outage(rng, outage_id)
            for outage_id in rng.sample(range(-100, 900), 300)
        ],
        "topic_messages": _make_messages(rng),
        "feed_files": _make_feed_files(rng),
        "alert_subscriptions": [
            _make_subscription(rng, subscription_id) for subscription_id in range(60)
        ],
        "price_messages": _make_price_messages(rng),
        "archive_files": _make_archive_files(rng),
    }
    for name, rows in tables.items():
        write_input(output_dir, name, rows[::2])
        write_input(output_dir, name, rows[1::2])
