"""Tests for strict parsing of JSON and CSV records. All records, including the malformed ones, are synthetic."""

import json

from tests.support import march_utc, make_df, collect_dicts, values
from wattshed.jobs.feeds import load_ancillary
from wattshed.sources.feeds import ANCILLARY_FEED, read_folder_lines, parse_feed
from wattshed.streaming.ingest import SENSOR_ROUTE, decode_messages

VALID_PAYLOAD = {
    "time": "2024-03-14T10:00:00Z",
    "sensor_id": "ST-1-VOLTAGE",
    "reading_type": "voltage",
}


def make_payload(**overrides) -> str:
    return json.dumps(VALID_PAYLOAD | overrides)


def decode(spark, payloads) -> list[dict]:
    rows = [
        {"message_offset": offset, "payload": payload}
        for offset, payload in enumerate(payloads)
    ]
    return collect_dicts(
        decode_messages(make_df(spark, "topic_messages", rows), SENSOR_ROUTE).orderBy(
            "message_offset"
        )
    )


def test_invalid_messages_get_first_matching_rejection_reason(spark):
    payloads_by_reason = {
        "not_object": [
            *(None, "", "7", "null", "[]", "{'time': 1}", '{"value": NaN}'),
            *(
                make_payload()[:-1],
                f"[{make_payload()}]",
                make_payload() + " x",
                make_payload() + "]",
                f"{make_payload()},{make_payload()}",
            ),
        ],
        "bad_time": [
            "{}",
            *(
                make_payload(time=time, value="x")
                for time in (None, 5, "2024-03-14T10:00:00", "2024-02-30T10:00:00Z")
            ),
        ],
        "missing_field": [make_payload(sensor_id=None, value="x")],
        "wrong_type": [
            *(
                make_payload(value=value, unit="u" * 21)
                for value in ("230", True, {}, [1])
            ),
            *(make_payload(quality_flag=flag) for flag in (1.5, "1", 2**31)),
            make_payload(sensor_id=7),
        ],
        "too_long": [
            make_payload(sensor_id="s" * 51),
            make_payload(station_name="n" * 101),
        ],
        None: [
            make_payload(),
            make_payload(sensor_id="😀" * 50, value=7, extra={"a": [1]}),
            f" {make_payload()}\n",
        ],
    }
    expected = [
        (payload, reason)
        for reason, payloads in payloads_by_reason.items()
        for payload in payloads
    ]
    assert [
        (row["payload"], row["reason"])
        for row in decode(spark, [case[0] for case in expected])
    ] == expected


def test_quality_flag_defaults_when_missing_but_not_when_null(spark):
    assert [
        row["quality_flag"]
        for row in decode(spark, [make_payload(), make_payload(quality_flag=None)])
    ] == [0, None]


def test_timestamp_parsing_is_independent_of_session_time_zone(spark, as_if_large):
    times = ["2024-03-14T04:00:00.000001-06:00", "2024-03-14T15:30+05:30"]
    decoded = decode(spark, [make_payload(time=time) for time in times])
    assert [row["time"] for row in decoded] == [
        march_utc("10:00:00.000001"),
        march_utc("10:00"),
    ]


def test_parse_feed_validates_csv_lines(spark):
    time = "2024-03-14T10:00:00Z"
    reason_by_line = {
        f'{time},"Upper, ""Old""",spin,1e1,-2.5': None,
        f"{time},R,spin,1": "malformed",
        f"{time},R,spin,1,2,": "malformed",
        f'{time},R,spin,1,"2': "malformed",
        f'{time},"",spin,1,2': "missing_field",
        "2024-03-14,R,spin,1,2": "bad_time",
        f"{time},R,spin,1e999,2": "wrong_type",
        f'{time},R,spin,"1,5",2': "wrong_type",
    }
    skipped_lines = ["time,region,product,cleared_mw,price", "", "  "]
    lines_df = make_df(
        spark,
        "file_name string, line string",
        [{"line": line} for line in [*skipped_lines, *reason_by_line]],
    )
    parsed_df = parse_feed(lines_df, ANCILLARY_FEED)
    assert dict(values(parsed_df, "line", "reason")) == reason_by_line
    assert values(
        parsed_df.where("reason IS NULL"), "region", "cleared_mw", "price"
    ) == [('Upper, "Old"', 10.0, -2.5)]


def test_file_load_is_idempotent_and_rejected_lines_keep_file_name(
    spark, store, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    lines = [
        "time,region,product,cleared_mw,price",
        "2024-03-14T10:00:00Z,R,spin,1,2",
        "cut",
    ]
    (input_dir / "awards.csv").write_bytes("\r\n".join(lines).encode())
    for _ in range(2):
        assert values(
            load_ancillary(store, read_folder_lines(spark, str(input_dir)))
        ) == [(march_utc("10:00"), "R", "spin", 1, 2)]
        assert values(store.read(ANCILLARY_FEED.rejects)) == [
            ("awards.csv", "cut", "malformed")
        ]
