"""The two marts: player measures and zone activity.

Events are counted before they meet the roster. A match or a player that holds much of the log
thus shrinks to a few rows inside the scanning tasks, and only counts are shuffled and joined.
No constraint guards the roster: events of unknown players drop out, and a roster row that was
delivered twice doubles its player's counts.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rucklens.functions.kpis import COUNT_COLUMNS, KPIS, count_kpis, kpi_columns
from rucklens.functions.teams import TEAM_NAMES, team_name
from rucklens.functions.zones import PITCH, Pitch, field_zone

APPEARANCE_KEY = ("match_id", "player_id")
ROSTER_COLUMNS = ("player_name", "team_id", "position", "position_group")
METRICS_KEY = (*APPEARANCE_KEY, *ROSTER_COLUMNS)


def join_players(
    counts: DataFrame,
    players: DataFrame,
    roster_columns: Sequence[str],
    count_columns: Sequence[str],
) -> DataFrame:
    """Join ``roster_columns`` from the roster onto per-player counts.

    Equivalent to joining events to the roster and then aggregating, including join fan-out:
    ``count_columns`` are multiplied by the number of roster rows with the same attributes.
    """
    roster = players.groupBy("player_id", *roster_columns).agg(
        F.count("*").alias("listings")
    )
    scaled_counts = {name: F.col(name) * F.col("listings") for name in count_columns}
    return counts.join(roster, "player_id").withColumns(scaled_counts).drop("listings")


def join_matches(df: DataFrame, matches: DataFrame) -> DataFrame:
    """Add competition, season, venue, date and score. Duplicate match rows cause join fan-out."""
    return df.join(matches, "match_id")


def aggregate_kpi_counts(events: DataFrame) -> DataFrame:
    """Count attempts and successes for all three KPIs per match and player in a single pass."""
    return events.groupBy(*APPEARANCE_KEY).agg(*count_kpis())


def build_player_metrics(
    counts: DataFrame, players: DataFrame, team_names: Mapping[int, str] = TEAM_NAMES
) -> DataFrame:
    """Build the player mart from the output of :func:`aggregate_kpi_counts`."""
    return join_players(counts, players, ROSTER_COLUMNS, COUNT_COLUMNS).select(
        *APPEARANCE_KEY,
        "player_name",
        "team_id",
        team_name(F.col("team_id"), team_names).alias("team_name"),
        "position",
        "position_group",
        *kpi_columns(),
    )


def player_match_metrics(
    events: DataFrame, players: DataFrame, team_names: Mapping[int, str] = TEAM_NAMES
) -> DataFrame:
    """Build the player mart: gain-line, offload and tackle success per match and roster entry."""
    return build_player_metrics(aggregate_kpi_counts(events), players, team_names)


def aggregate_zone_counts(events: DataFrame, pitch: Pitch = PITCH) -> DataFrame:
    """Count events per match, player, zone and type. Zones are derived, never read from storage."""
    zone = field_zone(pitch).alias("field_zone")
    return events.groupBy(*APPEARANCE_KEY, zone, "event_type").agg(
        F.count("*").alias("events_count")
    )


def build_zone_activity(
    counts: DataFrame, players: DataFrame, team_names: Mapping[int, str] = TEAM_NAMES
) -> DataFrame:
    """Build the zone mart from the output of :func:`aggregate_zone_counts`."""
    return _add_player_details(counts, players, team_names).select(
        *APPEARANCE_KEY,
        "player_name",
        "team_id",
        "team_name",
        "field_zone",
        "event_type",
        "events_count",
    )


def player_zone_activity(
    events: DataFrame,
    players: DataFrame,
    team_names: Mapping[int, str] = TEAM_NAMES,
    pitch: Pitch = PITCH,
) -> DataFrame:
    """Build the zone mart from events.

    Zones are relative to the event's side; ``team_id`` is the player's club.
    """
    return build_zone_activity(
        aggregate_zone_counts(events, pitch), players, team_names
    )


def career_zone_activity(
    events: DataFrame,
    players: DataFrame,
    team_names: Mapping[int, str] = TEAM_NAMES,
    pitch: Pitch = PITCH,
) -> DataFrame:
    """Build the zone mart aggregated across matches and event types.

    Heatmaps and zone totals accept either grain. This one shuffles three rows per player, whereas
    the full mart has about one row for every two events.
    """
    counts = events.groupBy("player_id", field_zone(pitch).alias("field_zone")).agg(
        F.count("*").alias("events_count")
    )
    return _add_player_details(counts, players, team_names).select(
        "player_id", "player_name", "team_id", "team_name", "field_zone", "events_count"
    )


def filter_active_players(metrics: DataFrame) -> DataFrame:
    """Filter the player mart to rows with at least one carry, offload or tackle."""
    return metrics.filter(F.greatest(*(kpi.attempts for kpi in KPIS)) > 0)


def filter_teams(mart: DataFrame, teams: Collection[str]) -> DataFrame:
    """Filter either mart by team name. If ``teams`` is empty, return all rows."""
    return mart.filter(F.col("team_name").isin(*teams)) if teams else mart


def get_team_options(
    events: DataFrame, players: DataFrame, team_names: Mapping[int, str] = TEAM_NAMES
) -> DataFrame:
    """Return the distinct team names in the marts, reading only ``player_id`` from the events."""
    memberships = players.select("player_id", "team_id").distinct()
    active = memberships.join(
        events.select("player_id").distinct(), "player_id", "left_semi"
    )
    return active.select(
        team_name(F.col("team_id"), team_names).alias("team_name")
    ).distinct()


def _add_player_details(
    counts: DataFrame, players: DataFrame, team_names: Mapping[int, str]
) -> DataFrame:
    enriched = join_players(
        counts, players, ["player_name", "team_id"], ["events_count"]
    )
    return enriched.withColumn("team_name", team_name(F.col("team_id"), team_names))
