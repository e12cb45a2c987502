"""Explicit schemas for the inputs and stored tables. Schema inference is never used."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def schema(*field_groups: Iterable[StructField], **columns: DataType) -> StructType:
    """Build a schema from the fields in ``field_groups``, followed by the named ``columns``."""
    base_fields = [field for group in field_groups for field in group]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


_ACTION_FIELDS = schema(
    match_id=LongType(),
    event_id=LongType(),
    phase_number=IntegerType(),
    team_id=IntegerType(),
    player_id=LongType(),
    event_type=StringType(),
    x_coord=FloatType(),
    y_coord=FloatType(),
)
_RESULT_FIELDS = schema(
    gain_line=ByteType(),
    outcome=StringType(),
    minute=ShortType(),
    half=ShortType(),
    is_set_piece=ShortType(),
    event_time=TimestampType(),
)

#: A source event, as logged by the tagger and sent on the feed.
EVENT = schema(_ACTION_FIELDS, _RESULT_FIELDS)

#: A stored event, enriched with its field zone at load time.
STORED_EVENT = schema(_ACTION_FIELDS, schema(field_zone=StringType()), _RESULT_FIELDS)

#: A raw feed message; ``value`` holds one JSON event per line.
MESSAGE = schema(
    message_offset=LongType(), received_at=TimestampType(), value=StringType()
)

#: A line's position in the feed: its message offset and line number.
FEED_POSITION = schema(message_offset=LongType(), line_no=IntegerType())

#: A feed line that could not be decoded.
MALFORMED_LINE = schema(FEED_POSITION, raw_line=StringType(), reason=StringType())

PLAYER = schema(
    player_id=LongType(),
    player_name=StringType(),
    team_id=IntegerType(),
    position=StringType(),
    position_group=StringType(),
)

MATCH = schema(
    match_id=LongType(),
    home_team_id=IntegerType(),
    away_team_id=IntegerType(),
    competition=StringType(),
    season=IntegerType(),
    venue=StringType(),
    match_date=DateType(),
    home_score=ShortType(),
    away_score=ShortType(),
)

_TARGET_FIELDS = schema(job=StringType(), instance=StringType())
_SERIES_FIELDS = schema(schema(metric=StringType()), _TARGET_FIELDS)
_READING_FIELDS = schema(ts=TimestampType(), value=DoubleType())

#: A single metric sample from a monitored server.
SAMPLE = schema(_SERIES_FIELDS, _READING_FIELDS)

#: A raw scrape of a server's metrics; ``body`` is null if the server did not respond.
SCRAPE = schema(
    schema(scrape_id=LongType()),
    _TARGET_FIELDS,
    scraped_at=TimestampType(),
    body=StringType(),
)

#: A sample parsed from a scrape, with its scrape ID, line number and additional labels.
SCRAPED_SAMPLE = schema(
    schema(scrape_id=LongType(), line_no=IntegerType()),
    _SERIES_FIELDS,
    schema(labels=StringType()),
    _READING_FIELDS,
)

#: An evaluation at which an alert rule's condition was met for a server.
ALERT = schema(
    schema(alert=StringType(), severity=StringType()),
    _TARGET_FIELDS,
    _READING_FIELDS,
    active_since=TimestampType(),
    state=StringType(),
)

#: A counter's rate or increase at one evaluation step.
COUNTER_GROWTH = schema(
    _SERIES_FIELDS, ts=TimestampType(), measure=StringType(), value=DoubleType()
)

TARGET_STATUS = schema(_TARGET_FIELDS, _READING_FIELDS, status=StringType())

_APPEARANCE_FIELDS = schema(match_id=LongType(), player_id=LongType())

KPI_COUNTS = schema(
    _APPEARANCE_FIELDS,
    carry_attempts=LongType(),
    gain_line_wins=LongType(),
    offload_attempts=LongType(),
    offload_successes=LongType(),
    tackle_attempts=LongType(),
    tackle_successes=LongType(),
)

PLAYER_METRICS = schema(
    _APPEARANCE_FIELDS,
    player_name=StringType(),
    team_id=IntegerType(),
    team_name=StringType(),
    position=StringType(),
    position_group=StringType(),
    carry_attempts=LongType(),
    gain_line_wins=LongType(),
    gain_line_success_pct=DoubleType(),
    offload_attempts=LongType(),
    offload_successes=LongType(),
    offload_success_pct=DoubleType(),
    tackle_attempts=LongType(),
    tackle_successes=LongType(),
    tackle_completion_pct=DoubleType(),
)

ZONE_COUNTS = schema(
    _APPEARANCE_FIELDS,
    field_zone=StringType(),
    event_type=StringType(),
    events_count=LongType(),
)

MATCH_LEADER = schema(
    match_id=LongType(),
    row_no=IntegerType(),
    player_id=LongType(),
    player_name=StringType(),
    team_name=StringType(),
    carry_attempts=LongType(),
    gain_line_wins=LongType(),
    gain_line_success_pct=DoubleType(),
)

POSSESSION = schema(
    match_id=LongType(),
    phase=LongType(),
    team_id=IntegerType(),
    events=LongType(),
    started_at=TimestampType(),
    ended_at=TimestampType(),
    gain_line_wins=LongType(),
    ended_by=StringType(),
)

FEED_SESSION = schema(
    match_id=LongType(),
    session_start=TimestampType(),
    session_end=TimestampType(),
    events=LongType(),
    min_event_id=LongType(),
    max_event_id=LongType(),
)
