"""Queries for the player dashboard's charts, team filter and refresh."""

from pyspark.sql import DataFrame, SparkSession

from rucklens.functions.kpis import GAIN_LINE, KPIS
from rucklens.functions.teams import TEAM_NAMES
from rucklens.operators import charts, marts, pitch
from rucklens.plans import workflows
from rucklens.plans.marts.queries import career_zone_activity, player_match_metrics
from rucklens.sources.inputs import Inputs
from rucklens.toolkit.combine import union_labelled
from rucklens.toolkit.scratch import materialize, new_scratch_path

#: The team filters exported on each refresh: unfiltered, and the teams with known names.
TEAM_FILTERS = {"all": (), "chosen": tuple(TEAM_NAMES.values())}


def gain_line_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 player names by mean gain-line success per match."""
    return charts.gain_line_chart(player_match_metrics(spark, data_dir))


def offload_tackle_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 player names by mean offload success, with mean tackle completion."""
    return charts.offload_tackle_chart(player_match_metrics(spark, data_dir))


def player_metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 rows of player metrics for the dashboard table."""
    return charts.player_metrics_table(player_match_metrics(spark, data_dir))


def zone_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts by player name and field zone, limited to the top 10,000 cells."""
    return charts.zone_heatmap(career_zone_activity(spark, data_dir))


def zone_heatmap_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heatmap cells as shares and percentiles of the whole chart, for the colour scale."""
    return charts.normalize_heatmap(zone_heatmap(spark, data_dir))


def zone_heatmap_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the full heatmap into a matrix of player names by zone."""
    return charts.pivot_heatmap(career_zone_activity(spark, data_dir))


def zone_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each heatmap cell's share and rank, per player and per zone."""
    return charts.zone_shares(
        charts.count_heatmap_cells(career_zone_activity(spark, data_dir))
    )


def pitch_grid_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each player's events into a ten-by-four grid oriented in the direction of attack."""
    return pitch.build_grid_heatmap(Inputs(spark, data_dir).events)


def team_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team names available in the dashboard filter."""
    inputs = Inputs(spark, data_dir)
    return marts.get_team_options(inputs.events, inputs.players)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all four charts, with and without the team filter, and return their union."""
    output_dir = new_scratch_path(spark, "dashboard")
    metrics = materialize(player_match_metrics(spark, data_dir), "player-metrics")
    activity = materialize(career_zone_activity(spark, data_dir), "zone-activity")
    exports = {
        name: workflows.refresh_charts(metrics, activity, f"{output_dir}/{name}", teams)
        for name, teams in TEAM_FILTERS.items()
    }
    charts_by_filter = {
        name: union_labelled("chart", chart_dfs) for name, chart_dfs in exports.items()
    }
    return union_labelled("selection", charts_by_filter).select(
        "selection",
        "chart",
        "row_no",
        "player_name",
        "team_name",
        "position",
        "field_zone",
        "avg_gain_line_pct",
        "avg_offload_pct",
        "avg_tackle_pct",
        GAIN_LINE.attempts,
        *(kpi.pct for kpi in KPIS),
        "events",
    )
