"""Spatial event analysis beyond the marts' three zones: absolute zones and grid heatmaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rucklens.functions import zones
from rucklens.functions.events import has_known_side
from rucklens.functions.zones import PITCH, PITCH_LENGTH, PITCH_WIDTH, Pitch
from rucklens.operators.wire import enrich_events


def with_zone_columns(events: DataFrame, pitch: Pitch = PITCH) -> DataFrame:
    """Add the team-relative ``field_zone`` and the team-independent ``absolute_zone``."""
    absolute_zone = zones.absolute_zone(F.col("x_coord"), pitch)
    return enrich_events(events, pitch).withColumn("absolute_zone", absolute_zone)


def build_grid_heatmap(
    events: DataFrame, length_bins: int = 10, width_bins: int = 4
) -> DataFrame:
    """Compute each player's event count and share per grid cell, oriented by direction of attack.

    Events outside the pitch or with an unknown side are excluded.
    """
    on_pitch = F.col("x_coord").between(0, PITCH_LENGTH) & F.col("y_coord").between(
        0, PITCH_WIDTH
    )
    cells = events.filter(has_known_side() & on_pitch).groupBy(
        "player_id",
        zones.bin_index(zones.team_relative_x(), PITCH_LENGTH, length_bins).alias(
            "x_band"
        ),
        zones.bin_index(zones.team_relative_y(), PITCH_WIDTH, width_bins).alias(
            "y_band"
        ),
    )
    total = F.sum("events").over(Window.partitionBy("player_id"))
    return cells.agg(F.count("*").alias("events")).withColumn(
        "share", F.col("events") / total
    )
