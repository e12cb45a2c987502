"""Queries for the player mart, the zone mart and the reports derived from them."""

from pyspark.sql import DataFrame, SparkSession

from rucklens.operators import marts, pitch, reports
from rucklens.sources.inputs import Inputs


def events_with_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add team-relative and absolute field zones to each event."""
    return pitch.with_zone_columns(Inputs(spark, data_dir).events)


def player_match_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gain-line, offload and tackle success rates per player and match."""
    inputs = Inputs(spark, data_dir)
    return marts.player_match_metrics(inputs.events, inputs.players)


def player_zone_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per match, player, field zone and event type."""
    inputs = Inputs(spark, data_dir)
    return marts.player_zone_activity(inputs.events, inputs.players)


def career_zone_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count career events per player and field zone, keeping players who share a name separate."""
    inputs = Inputs(spark, data_dir)
    return marts.career_zone_activity(inputs.events, inputs.players)


def active_player_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the player mart to rows with at least one carry, offload or tackle."""
    return marts.filter_active_players(player_match_metrics(spark, data_dir))


def player_metrics_with_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the player mart with each match's competition, season, venue, date and score."""
    matches = Inputs(spark, data_dir).matches
    return marts.join_matches(player_match_metrics(spark, data_dir), matches)


def top_gain_line_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten single-match gain-line performances."""
    return reports.top_gain_line_players(player_match_metrics(spark, data_dir))


def team_tackle_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check tackle completion per team and match against the 80% threshold."""
    return reports.check_team_tackle_completion(player_match_metrics(spark, data_dir))


def event_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the event log."""
    return reports.event_row_count(Inputs(spark, data_dir).events)


def zone_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the zone mart's event counts by field zone."""
    return reports.aggregate_zone_totals(career_zone_activity(spark, data_dir)).orderBy(
        "field_zone"
    )


def team_zone_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum event counts by team and field zone to cross-check the heatmap."""
    totals = reports.aggregate_team_zone_totals(career_zone_activity(spark, data_dir))
    return totals.orderBy("team_name", "field_zone")


def load_verification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the three post-load checks: event count, gain-line top ten and zone totals."""
    return reports.build_load_report(
        Inputs(spark, data_dir).events,
        player_match_metrics(spark, data_dir),
        career_zone_activity(spark, data_dir),
    )
