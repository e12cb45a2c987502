"""Gain-line, offload and tackle KPIs by situation, season, form, position and opponent."""

from pyspark.sql import DataFrame, SparkSession

from rucklens.functions.kpis import GAIN_LINE, OFFLOAD, TACKLE
from rucklens.operators import clubs, matchups, performance, wire
from rucklens.sources.inputs import Inputs


def gain_line_success_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gain-line success per player and field zone."""
    events = wire.enrich_events(Inputs(spark, data_dir).events)
    return performance.aggregate_kpi(events, GAIN_LINE, ["player_id", "field_zone"])


def offload_success_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute offload success per club and playing position."""
    inputs = Inputs(spark, data_dir)
    group_keys = ["team_id", "position"]
    return performance.aggregate_kpi_by_roster(
        inputs.events, inputs.players, OFFLOAD, group_keys
    )


def tackle_completion_by_half(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tackle completion per player and half to identify second-half declines."""
    return performance.aggregate_kpi(
        Inputs(spark, data_dir).events, TACKLE, ["player_id", "half"]
    )


def kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up KPIs by club, position group and position, with subtotals and a grand total."""
    inputs = Inputs(spark, data_dir)
    return performance.roll_up_kpis(inputs.events, inputs.players)


def season_player_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate KPIs per player, competition and season."""
    inputs = Inputs(spark, data_dir)
    return performance.aggregate_season_kpis(inputs.events, inputs.matches)


def season_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten players per KPI, competition and season (minimum ten attempts)."""
    return performance.season_leaderboards(season_player_kpis(spark, data_dir))


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct player counts per competition and per season."""
    inputs = Inputs(spark, data_dir)
    return performance.estimate_season_participation(inputs.events, inputs.matches)


def approx_busiest_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: players who account for at least 0.2% of all events."""
    return performance.find_heavy_hitter_players(Inputs(spark, data_dir).events)


def player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's KPIs over a rolling window of their last five matches."""
    inputs = Inputs(spark, data_dir)
    return performance.player_form(inputs.events, inputs.matches)


def position_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each player's career KPIs against all players in the same position."""
    inputs = Inputs(spark, data_dir)
    return performance.position_benchmarks(inputs.events, inputs.players)


def club_season_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the three KPIs, set-piece success and penalties per club and season."""
    inputs = Inputs(spark, data_dir)
    return clubs.build_season_profiles(inputs.events, inputs.matches)


def league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the standings per competition and season, for comparison with club KPIs."""
    return clubs.league_table(Inputs(spark, data_dir).matches)


def match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare home and away KPIs for each match, alongside the final score."""
    inputs = Inputs(spark, data_dir)
    return matchups.match_report(inputs.events, inputs.matches)


def kpi_result_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each KPI differential with the final score, per season."""
    return matchups.correlate_kpis_with_results(match_report(spark, data_dir))


def match_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a minute-by-minute timeline of each team's KPIs."""
    return matchups.match_timeline(Inputs(spark, data_dir).events)
