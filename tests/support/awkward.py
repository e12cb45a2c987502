"""Small edge-case input tables with many ties, boundary values and malformed records.

All data, including the corrupted messages and scrape bodies, is synthetic.
"""

from datetime import date, timedelta
from itertools import product
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from rucklens import schemas
from rucklens.functions import server_metrics as names
from rucklens.functions.clock import EPOCH
from tests.support import build

NAN, INF = float("nan"), float("inf")
SCHEMAS = {
    "match_events": schemas.EVENT,
    "event_messages": schemas.MESSAGE,
    "players": schemas.PLAYER,
    "matches": schemas.MATCH,
    "metric_samples": schemas.SAMPLE,
    "metric_scrapes": schemas.SCRAPE,
}

MATCH_IDS = [7] * 5 + [0, 1, 2, 3, 5, 10, 1023, 1024, 4_294_967_295]
PLAYER_IDS = [0] * 4 + list(range(1, 12)) + [4_294_967_295]
EVENT_TYPES = ["carry", "pass", "offload", "tackle"] * 4 + [
    *("ruck", "kick", "lineout", "scrum", "penalty_won", "penalty_conceded"),
    *("", "Carry", "scrum ", 'за"нос\n\\'),
]
OUTCOMES = ["success"] * 8 + ["fail", "fail", "turnover", "", "Success"]
LENGTHS = [
    0.0,
    9.9,
    10.0,
    20.0,
    32.9,
    33.0,
    45.5,
    50.0,
    60.0,
    66.9,
    67.0,
    67.1,
    100.0,
    -3.5,
    999.0,
]

# (job, instance, scrape offset from the time grid in seconds)
SCRAPE_TARGETS = [
    ("clickhouse", "a", 0),
    ("clickhouse", "A", 7.001),
    ("prometheus", "a", 0),
    ("", "", 3),
]

MALFORMED_EVENT_LINES = [
    '{"match_id": 7, "event_',
    "null",
    "[1, 2]",
    '{"match_id": 7} trailing',
    '{"gain_line": 300}',
    '{"player_id": -1}',
    '{"minute": 12.5}',
    '{"x_coord": "41,5"}',
    '{"event_time": "2026-02-30 10:00:00"}',
]
EDGE_CASE_EVENT_LINES = [
    "",
    " \t\r",
    "{}",
    '{"match_id": "7", "player_id": 3, "outcome": null, "note": [{}]}',
]
SCRAPE_LINES = [
    "# a comment",
    "",
    "plain 1",
    "  padded:name  -2.5e+3\t\r",
    "special NaN",
    "special +Inf",
    "special -Inf",
    "bare{} .5",
    'noted{text="a, \\"b\\" {c} #d",job="relay"} 3',
    'nested{text="x\\",job=\\"inner",cron_job="no",instance="other:1",instance="second"} 4',
    'blank{job=""} 5',
    "stamped 6 1772323200500",
]
MALFORMED_SCRAPE_LINES = [
    "<h1>Busy</h1>",
    "wordy many",
    'cut{text="of',
    "9lives 1",
    "joined{}1",
    "low nan",
]


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all six input tables, keyed by table name."""
    rng = Random(seed)
    return {
        "match_events": _generate_events(rng),
        "event_messages": _generate_messages(rng),
        "players": _generate_players(rng),
        "matches": _generate_matches(rng),
        "metric_samples": _generate_samples(rng),
        "metric_scrapes": _generate_scrapes(rng),
    }


def write_tables(
    data_dir: Path, rows_by_table: dict[str, list[dict]], files: int = 6
) -> str:
    """Write each table round-robin across ``files`` Parquet files; omitted tables are empty."""
    for (name, schema), part in product(SCHEMAS.items(), range(files)):
        path = data_dir / f"{name}.parquet" / f"part-{part}.parquet"
        path.parent.mkdir(exist_ok=True)
        pq.write_table(
            build.table(schema, rows_by_table.get(name, [])[part::files]), path
        )
    return str(data_dir)


def _generate_valid_event(rng: Random) -> dict:
    offset_seconds = rng.randrange(-40, 40) * 120
    return build.make_event(
        match_id=rng.choice(MATCH_IDS),
        event_id=rng.choice(
            [*range(70), 127, 128, 129, 4_194_303, 4_194_304, 4_294_967_295]
        ),
        phase_number=rng.randrange(3),
        team_id=rng.choice([1 + offset_seconds // 1000 % 2] * 12 + [0, 1, 2, 3]),
        player_id=rng.choice(PLAYER_IDS),
        event_type=rng.choice(EVENT_TYPES),
        x_coord=rng.choice(LENGTHS),
        y_coord=rng.choice([0.0, 16.9, 17.0, 34.0, 51.0, 68.0, 70.3]),
        gain_line=rng.choice([1, 1, 1, 0, 0, -1, 2, -128]),
        outcome=rng.choice(OUTCOMES),
        minute=rng.choice([0, 1, 2, 40, 80, 255]),
        half=rng.choice([1, 1, 2, 2, 0]),
        is_set_piece=rng.choice([0, 0, 1, 2]),
        event_time=EPOCH if rng.random() < 0.05 else build.timestamp_at(offset_seconds),
    )


def _generate_events(rng: Random) -> list[dict]:
    events = [_generate_valid_event(rng) for _ in range(900)]
    out_of_range_overrides = [
        {"x_coord": NAN},
        {"x_coord": INF, "y_coord": NAN},
        {"x_coord": -INF},
        {"match_id": -5, "event_id": -2, "minute": -1},
        {"event_time": EPOCH - timedelta(seconds=1)},
    ]
    events += [
        _generate_valid_event(rng) | overrides
        for overrides in out_of_range_overrides * 6
    ]
    events += rng.choices(events, k=60) + [events[0]] * 150
    rng.shuffle(events)
    return events


def _generate_messages(rng: Random) -> list[dict]:
    def generate_line() -> str:
        valid_line = build.make_event_line(**_generate_valid_event(rng)) + rng.choice(
            ["", "", "\r", " "]
        )
        return rng.choice(
            [valid_line] * 8
            + [rng.choice(MALFORMED_EVENT_LINES), rng.choice(EDGE_CASE_EVENT_LINES)]
        )

    offsets = rng.sample([*range(-120, 300), *range(262_100, 262_200), 2**40], 260)
    return [
        {
            "message_offset": offset,
            "received_at": build.timestamp_at(
                rng.randrange(-25, 25) * 300 + rng.choice([0, 0, 0.001])
            ),
            "value": "\n".join(
                generate_line() for _ in range(rng.choice([0, 1, 1, 1, 4]))
            )
            or None,
        }
        for offset in offsets
    ]


def _generate_players(rng: Random) -> list[dict]:
    players = [
        build.make_player(
            player_id=player_id,
            player_name=rng.choice(
                ["Ann", "ann", "Ann ", "Zoë", "Zoë", "Яр", "😀", "ｚ", ""]
            ),
            team_id=rng.choice([1, 2, 3, 0]),
            position=rng.choice(["lock", "wing", ""]),
            position_group=rng.choice(["backs", "forwards", ""]),
        )
        for player_id in [*range(10), 1, 2, 2, 500, 500]
    ]
    return players + players[:3]


def _generate_matches(rng: Random) -> list[dict]:
    matches = [
        build.match(
            match_id=match_id,
            home_team_id=rng.randrange(4),
            away_team_id=rng.randrange(4),
            competition=rng.choice(["Cup", "cup", ""]),
            season=rng.choice([2025, 2026]),
            match_date=date(2026, 3, rng.randint(1, 4)),
            home_score=rng.choice([0, 7, 21]),
            away_score=rng.choice([0, 7, 21]),
        )
        for match_id in [7, 7, 1, 1, 2, 3, 5, 10, 1024, 4_294_967_295, 88, 88]
    ]
    return matches + matches[:2]


def _generate_samples(rng: Random) -> list[dict]:
    counters = names.QUERY_COUNTERS[1:] + names.ERROR_COUNTERS + names.DISK_COUNTERS[:1]
    gauge_values = {
        names.UP: [0.0, 0.0, 1.0, 1.0, 0.5],
        names.MEMORY: [1e9, 1.5e9, 1.5e9 + 1, 2e9],
        names.LOAD_GAUGES[0]: [-1.0, 3.0, 8.0],
    }
    samples = [build.sample(1231, None, "unwatched")]
    for (job, instance, scrape_offset), metric in product(
        SCRAPE_TARGETS, [*counters, *gauge_values]
    ):
        offset_seconds, value = -1200 + scrape_offset, 0.0
        while offset_seconds < 1200 - 400 * (job == ""):
            if metric in counters:
                value = rng.choice([value] * 30 + [value + 1, value + 40, 0.0, -3.0])
            elif rng.random() < 0.1:
                value = rng.choice(gauge_values[metric])
            for sample_value in rng.choice(
                [[value]] * 20 + [[None], [NAN], [INF, value], [value, -9]]
            ):
                samples.append(
                    build.sample(
                        offset_seconds, sample_value, metric, job=job, instance=instance
                    )
                )
            offset_seconds += rng.choice([15] * 80 + [0.25, 16.5, 30, 60, 300, 315])
    rng.shuffle(samples)
    return samples


def _generate_scrapes(rng: Random) -> list[dict]:
    def generate_body() -> str | None:
        lines = rng.choices(SCRAPE_LINES, k=rng.randrange(6))
        lines += rng.choices(MALFORMED_SCRAPE_LINES, k=rng.random() < 0.3)
        return None if rng.random() < 0.1 else "\n".join(lines)

    return [
        {
            "scrape_id": 3 * i,
            "job": rng.choice(["clickhouse", "prometheus"]),
            "instance": rng.choice("ab"),
            "scraped_at": build.timestamp_at(15 * rng.randrange(-9, 9)),
            "body": generate_body(),
        }
        for i in range(80)
    ]
