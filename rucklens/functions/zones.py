"""Pitch zones and coordinates for match events.

``x_coord`` is a percentage of the pitch length, from the home goal to the away goal in both halves.
``y_coord`` is metres across. Despite their names, the three zones are thirds of the length.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from rucklens.functions.events import AWAY, HOME

OWN_22, MIDFIELD, OPP_22 = ZONES = ("own_22", "midfield", "opp_22")
PITCH_LENGTH = 100
PITCH_WIDTH = 68


@dataclass(frozen=True)
class Pitch:
    """The two zone boundaries and each side's direction of attack."""

    low_line: float = 33.0
    high_line: float = 67.0
    attacks_upwards: int = HOME
    attacks_downwards: int = AWAY


PITCH = Pitch()


def absolute_zone(x: Column, pitch: Pitch = PITCH) -> Column:
    """Return the zone relative to the goal at ``x = 0``, regardless of possession."""
    return (
        F.when(x < pitch.low_line, OWN_22)
        .when(x < pitch.high_line, MIDFIELD)
        .otherwise(OPP_22)
    )


def team_relative_zone(side: Column, x: Column, pitch: Pitch = PITCH) -> Column:
    """Return the zone relative to the acting side, or midfield if the side is unknown.

    Boundary handling is asymmetric: for the side that attacks downwards, both boundaries count as
    midfield. Spark sorts NaN above every number, so it must be excluded from that side's upper zone.
    """
    reversed_zone = (
        F.when(x < pitch.low_line, OPP_22)
        .when((x <= pitch.high_line) | F.isnan(x), MIDFIELD)
        .otherwise(OWN_22)
    )
    return (
        F.when(side == pitch.attacks_upwards, absolute_zone(x, pitch))
        .when(side == pitch.attacks_downwards, reversed_zone)
        .otherwise(MIDFIELD)
    )


def field_zone(pitch: Pitch = PITCH) -> Column:
    """Return the team-relative zone of an event row."""
    return team_relative_zone(F.col("team_id"), F.col("x_coord"), pitch)


def team_relative_x(pitch: Pitch = PITCH) -> Column:
    """Return an event's distance from the acting side's own goal, from 0 to 100."""
    return _team_relative_coordinate("x_coord", PITCH_LENGTH, pitch)


def team_relative_y(pitch: Pitch = PITCH) -> Column:
    """Return an event's lateral position, from 0 to 68, facing the direction of attack."""
    return _team_relative_coordinate("y_coord", PITCH_WIDTH, pitch)


def bin_index(position: Column, extent: int, num_bins: int) -> Column:
    """Return the 0-based bin of ``position`` among ``num_bins`` equal-width bins over ``0..extent``."""
    index = F.floor(position / (extent / num_bins))
    return F.greatest(F.lit(0), F.least(index, F.lit(num_bins - 1))).cast("int")


def _team_relative_coordinate(coordinate: str, extent: int, pitch: Pitch) -> Column:
    position = F.col(coordinate).cast("double")
    is_reversed = F.col("team_id") == pitch.attacks_downwards
    return F.when(is_reversed, extent - position).otherwise(position)
