"""Constants and predicates for the event log."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An event's ``team_id`` identifies the home or away side, not a club.
HOME, AWAY = 1, 2

#: Last minute of the match clock, which starts at 1.
LAST_MINUTE = 80

# Event types and outcomes, spelled as the taggers log them.
OPEN_PLAY = ("carry", "pass", "ruck", "offload", "tackle", "kick")
SET_PIECES = ("lineout", "scrum")
PENALTIES = ("penalty_won", "penalty_conceded")
OUTCOMES = ("success", "fail", "turnover")

#: Event types that can result in a turnover.
CONTESTED_EVENT_TYPES = ("carry", "pass", "ruck", "kick")


def is_success() -> Column:
    """Return whether the event's outcome is a success."""
    return F.col("outcome") == "success"


def is_turnover() -> Column:
    """Return whether the event's outcome is a turnover."""
    return F.col("outcome") == "turnover"


def has_known_side() -> Column:
    """Return whether the event is attributed to the home or away side."""
    return F.col("team_id").isin(HOME, AWAY)


def set_piece_flag(event_type: Column) -> Column:
    """Return 1 for a lineout or scrum, and 0 for other event types."""
    return event_type.isin(*SET_PIECES).cast("smallint")
