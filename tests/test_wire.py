"""Tests for decoding and encoding feed messages. The malformed lines are synthetic."""

import json
import re
from datetime import UTC, datetime

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rucklens import schemas
from rucklens.functions.clock import EPOCH
from rucklens.operators import wire
from tests.support import build
from tests.support.compare import assert_same_rows, collect_records, rows

NOT_ONE_OBJECT_ERROR = "not exactly one JSON object"
EXPECTED_ERRORS = {
    "{}": None,
    '  {"match_id": "007", "x_coord": "1e-5", "Outcome": 3, "more": {"minute": -1}}\r': None,
    '{"match_id": 4294967295, "gain_line": -128, "x_coord": 3.4e38, "half": null}': None,
    '{"event_time": "2024-02-29 23:59:59", "_seal": 1, "unparsed": "x"}': None,
    '{"match_id": 1': NOT_ONE_OBJECT_ERROR,
    '{"match_id":1}],"objects":[{"match_id":7}': NOT_ONE_OBJECT_ERROR,
    '{"match_id":1}],"objects":[{},{"match_id":7}': NOT_ONE_OBJECT_ERROR,
    '{"match_id": 1} and more': NOT_ONE_OBJECT_ERROR,
    '{"match_id": 1}{"match_id": 2}': NOT_ONE_OBJECT_ERROR,
    '{"match_id": 1},{"_seal": 0}]}': NOT_ONE_OBJECT_ERROR,
    '[{"match_id": 1}]': NOT_ONE_OBJECT_ERROR,
    "{'match_id': 1}": NOT_ONE_OBJECT_ERROR,
    '{"match_id": 1,}': NOT_ONE_OBJECT_ERROR,
    '{"note": "\\q"}': NOT_ONE_OBJECT_ERROR,
    '{"x_coord": NaN}': NOT_ONE_OBJECT_ERROR,
    "null": NOT_ONE_OBJECT_ERROR,
    "42": NOT_ONE_OBJECT_ERROR,
    '""': NOT_ONE_OBJECT_ERROR,
    "\f": NOT_ONE_OBJECT_ERROR,
    build.make_event_line().replace(
        '"match_id": 1', '"match_id": 01'
    ): NOT_ONE_OBJECT_ERROR,
    build.make_event_line().replace("pass", "pa\tss"): NOT_ONE_OBJECT_ERROR,
    build.make_event_line(match_id=4_294_967_296): "invalid match_id",
    build.make_event_line(event_id=10**30): "invalid event_id",
    build.make_event_line(team_id=65_536): "invalid team_id",
    build.make_event_line(player_id=-1): "invalid player_id",
    build.make_event_line(player_id=" 7"): "invalid player_id",
    build.make_event_line(player_id="+7"): "invalid player_id",
    build.make_event_line(player_id="7\n"): "invalid player_id",
    build.make_event_line(player_id=True): "invalid player_id",
    build.make_event_line(gain_line=128): "invalid gain_line",
    build.make_event_line(minute=12.0): "invalid minute",
    build.make_event_line(half=""): "invalid half",
    build.make_event_line(x_coord=1e39): "invalid x_coord",
    build.make_event_line(x_coord="NaN"): "invalid x_coord",
    build.make_event_line(y_coord="1f"): "invalid y_coord",
    build.make_event_line(event_time="2026-02-29 00:00:00"): "invalid event_time",
    build.make_event_line(event_time="2026-02-28 24:00:00"): "invalid event_time",
    build.make_event_line(event_time="2026-02-28T10:00:00"): "invalid event_time",
    build.make_event_line(event_time=1_772_323_200): "invalid event_time",
}


def parse_message_values(spark, values):
    return wire.parse_messages(
        build.make_dataframe(spark, schemas.MESSAGE, build.messages(values))
    )


def test_reports_expected_parse_error_for_each_line(spark):
    actual = rows(
        parse_message_values(spark, EXPECTED_ERRORS), "message_offset", "reason"
    )
    assert (
        dict(zip(EXPECTED_ERRORS, (reason for _, reason in actual), strict=True))
        == EXPECTED_ERRORS
    )


def test_missing_and_null_fields_default_to_zero_values(crowded):
    decoded_df = parse_message_values(crowded, ['{"outcome": null}']).select(
        *schemas.EVENT.names
    )
    assert rows(decoded_df) == [(0, 0, 0, 0, 0, "", 0.0, 0.0, 0, "", 0, 0, 0, EPOCH)]


def test_lines_are_numbered_including_blanks_and_validated_independently(spark):
    parsed_df = parse_message_values(
        spark,
        [
            f"\n{build.make_event_line()}\r\n \t\r\n oops \r\n{build.make_event_line()}\n",
            None,
            "",
        ],
    )
    assert rows(wire.filter_valid_lines(parsed_df), "line_no") == [(2,), (5,)]
    assert rows(wire.filter_malformed_lines(parsed_df), "line_no", "raw_line") == [
        (4, " oops \r")
    ]


def test_long_strings_are_not_truncated(spark):
    plain, escaped = "x" * 400_000, 'я"\n' * 100_000
    parsed_df = parse_message_values(
        spark,
        [
            build.make_event_line(outcome=plain),
            build.make_event_line(outcome=escaped, note=plain),
        ],
    )
    assert rows(wire.filter_valid_lines(parsed_df), "outcome") == [(plain,), (escaped,)]


def test_field_zone_uses_stored_coordinate_precision(spark):
    decoded_df = wire.filter_valid_lines(
        parse_message_values(spark, [build.make_event_line(x_coord=32.9999999)])
    )
    assert rows(wire.enrich_events(decoded_df), "x_coord", "field_zone") == [
        (33.0, "midfield")
    ]


def test_encode_decode_round_trip(crowded):
    events = [
        build.make_event(
            event_type='за"нос\\\n\r\u2028😀', x_coord=1e-5, y_coord=0.1, gain_line=-128
        ),
        build.make_event(match_id=4_294_967_295, outcome="", event_time=EPOCH),
    ]
    original_df = build.make_dataframe(crowded, schemas.EVENT, events * 2)
    assert_same_rows(
        wire.decode_events(wire.encode_events(original_df)).drop("line_no"), original_df
    )


def decode_in_python(line: str) -> dict | None:
    """Reference decoder using the standard library JSON parser. Return None for invalid lines."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    def get_validated_field(name: str, pattern: str, default: str = "0") -> str:
        value = default if fields.get(name) is None else fields[name]
        if not isinstance(value, str) or not re.fullmatch(pattern, value, re.ASCII):
            raise ValueError(name)
        return value

    try:
        fields = json.loads(
            line, parse_int=str, parse_float=str, parse_constant=reject_constant
        )
        event = {
            name: int(get_validated_field(name, r"-?\d+"))
            for name in wire.INTEGER_RANGES
        }
        for name in ("x_coord", "y_coord"):
            with np.errstate(over="ignore"):
                event[name] = np.float32(
                    get_validated_field(name, r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?")
                )
        timestamp_str = get_validated_field(
            "event_time", r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", "1970-01-01 00:00:00"
        )
        event["event_time"] = datetime.strptime(
            timestamp_str, "%Y-%m-%d %H:%M:%S"
        ).replace(tzinfo=UTC)
    except (ValueError, AttributeError):
        return None
    in_range = all(
        low <= event[name] <= high for name, (low, high) in wire.INTEGER_RANGES.items()
    )
    return (
        event
        if in_range and np.isfinite([event["x_coord"], event["y_coord"]]).all()
        else None
    )


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.randoms(use_true_random=True))
@pytest.mark.parametrize("separators", [(", ", ": "), (",", ":")])
def test_parser_matches_reference_decoder_on_fuzzed_lines(spark, separators, random):
    def make_fuzzed_line() -> str:
        line = json.dumps(
            json.loads(build.make_event_line(match_id=4_294_967_290)),
            separators=separators,
        )
        for _ in range(random.randint(1, 3)):
            position = random.randrange(len(line) + 1)
            noise = random.choice(
                [*'0159-+.eE"\\,:{}[] \t\rя', "", "", "null", "\\u0031"]
            )
            line = (
                line[:position] + noise + line[position + random.choice([0, 1, 1, 2]) :]
            )
        return line

    lines = [make_fuzzed_line() for _ in range(4_000)]
    decoded = {
        row["message_offset"]: row
        for row in collect_records(
            wire.filter_valid_lines(parse_message_values(spark, lines))
        )
    }
    assert 0 < len(decoded) < len(lines)
    for offset, line in enumerate(lines):
        expected = decode_in_python(line)
        assert (offset in decoded) == (expected is not None), line
        assert expected is None or expected == {
            name: decoded[offset][name] for name in expected
        }
