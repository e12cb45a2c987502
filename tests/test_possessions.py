"""Example-based tests for possessions and event ID gaps."""

from rucklens import schemas
from rucklens.operators import possessions, quality
from tests.support.build import timestamp_at, make_event, make_dataframe
from tests.support.compare import rows


def make_event_log(spark, *event_specs):
    events = [
        make_event(
            event_id=event_id,
            team_id=int(team_id),
            event_type=event_type,
            outcome=outcome,
        )
        for event_id, (team_id, event_type, outcome) in enumerate(
            map(str.split, event_specs), 1
        )
    ]
    return make_dataframe(spark, schemas.EVENT, reversed(events))


def test_turnover_is_assigned_to_the_possession_it_ends(spark):
    events = make_event_log(
        spark, "1 pass success", "1 ruck turnover", "2 kick fail", "1 pass fail"
    )
    assert rows(possessions.possession_phases(events), "seq_no", "phase") == [
        (1, 1),
        (2, 1),
        (3, 2),
        (4, 3),
    ]
    assert rows(
        possessions.possession_summary(events), "phase", "team_id", "events", "ended_by"
    ) == [
        (1, 1, 2, "turnover"),
        (2, 2, 1, "handover"),
        (3, 1, 1, "end_of_log"),
    ]


def test_configured_defensive_event_types_do_not_end_possession(spark):
    events = make_event_log(
        spark, "1 carry fail", "2 tackle success", "1 ruck fail", "2 kick fail"
    )
    phases = possessions.possession_phases(events, defensive_types=["tackle"])
    assert rows(phases, "seq_no", "team_id") == [(1, 1), (2, 2), (3, 1), (4, 2)]
    assert rows(phases, "seq_no", "phase") == [(1, 1), (2, 1), (3, 1), (4, 2)]


def test_finds_id_gaps_across_64_bit_word_boundaries_up_to_max_id(spark):
    event_ids = [-1, 0, 4, 5, 5, 63, 64, 66, 127, 192, 2**63 - 1]
    gaps = quality.find_event_id_gaps(
        make_dataframe(
            spark, schemas.EVENT, [make_event(event_id=n) for n in event_ids]
        )
    )
    assert rows(gaps, "gap_start", "gap_end") == [
        (1, 3),
        (6, 62),
        (65, 65),
        (67, 126),
        (128, 191),
        (193, 2**63 - 2),
    ]
