"""Leaderboards, totals and post-load checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rucklens.functions.kpis import GAIN_LINE, KPIS, TACKLE, kpi_columns, sum_kpi_counts
from rucklens.functions.zones import ZONES
from rucklens.operators.marts import METRICS_KEY, filter_active_players
from rucklens.schemas import MATCH_LEADER
from rucklens.toolkit.combine import union_labelled
from rucklens.toolkit.ranking import get_top_n, get_top_n_per_group

#: The tackle completion percentage expected of a top-level team.
TACKLE_BENCHMARK_PCT = 80.0


def event_row_count(events: DataFrame) -> DataFrame:
    """Return one row with the event log's row count, including duplicates and unknown players."""
    return events.agg(
        F.lit("match_events rows").alias("check_name"), F.count("*").alias("value")
    )


def top_gain_line_players(metrics: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top single-match gain-line percentages, with no minimum number of carries."""
    top_players = get_top_n(
        filter_active_players(metrics), [F.desc(GAIN_LINE.pct), *METRICS_KEY], limit
    )
    metric_columns = [name for kpi in KPIS for name in (kpi.attempts, kpi.pct)]
    return top_players.select("row_no", "player_name", *metric_columns)


def build_match_leaderboards(metrics: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top gain-line percentages for each match."""
    order = [F.desc(GAIN_LINE.pct), *METRICS_KEY]
    top_players = get_top_n_per_group(
        filter_active_players(metrics), ["match_id"], order, limit
    )
    return top_players.select(*MATCH_LEADER.names)


def aggregate_zone_totals(activity: DataFrame) -> DataFrame:
    """Sum event counts by field zone."""
    return activity.groupBy("field_zone").agg(
        F.sum("events_count").alias("total_events")
    )


def aggregate_team_zone_totals(activity: DataFrame) -> DataFrame:
    """Sum event counts by team and field zone."""
    return activity.groupBy("team_name", "field_zone").agg(
        F.sum("events_count").alias("events")
    )


def check_team_tackle_completion(
    metrics: DataFrame, benchmark_pct: float = TACKLE_BENCHMARK_PCT
) -> DataFrame:
    """Return each team's pooled tackle completion per match and whether it meets the benchmark."""
    group_columns = ["match_id", "team_id", "team_name"]
    return (
        metrics.groupBy(*group_columns)
        .agg(*sum_kpi_counts([TACKLE]))
        .select(*group_columns, *kpi_columns([TACKLE]))
        .withColumn("meets_yardstick", F.col(TACKLE.pct) >= benchmark_pct)
    )


def build_load_report(
    events: DataFrame, metrics: DataFrame, activity: DataFrame
) -> DataFrame:
    """Combine the post-load checks into one report: row count, top ten players and zone totals."""
    row_count = event_row_count(events).toDF("label", "value")
    zone_totals = aggregate_zone_totals(activity).toDF("label", "value")
    sections = {
        "row_count": row_count.select(F.lit(1).alias("row_no"), "*"),
        "top_players": top_gain_line_players(metrics).withColumnRenamed(
            "player_name", "label"
        ),
        "zone_totals": get_top_n(zone_totals, ["label"], len(ZONES)),
    }
    return union_labelled("section", sections)
