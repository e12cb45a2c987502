"""Queries for the player dashboard's four charts and additional heatmap views.

Charts group by player name, so players with the same name are merged. The ``teams`` filter is
applied to the mart before any aggregation or limit.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rucklens.functions.kpis import (
    GAIN_LINE,
    KPIS,
    OFFLOAD,
    TACKLE,
    Kpi,
    exact_ratio,
    to_basis_points,
)
from rucklens.functions.zones import ZONES
from rucklens.operators.marts import METRICS_KEY, filter_teams
from rucklens.toolkit.ranking import get_top_n


def gain_line_chart(
    metrics: DataFrame, teams: Collection[str] = (), limit: int = 20
) -> DataFrame:
    """Return the player names with the highest mean gain-line success per match."""
    return _build_bar_chart(
        filter_teams(metrics, teams), {"avg_gain_line_pct": GAIN_LINE}, limit
    )


def offload_tackle_chart(
    metrics: DataFrame, teams: Collection[str] = (), limit: int = 15
) -> DataFrame:
    """Return mean offload success and tackle completion for the top names by offload success."""
    kpis_by_alias = {"avg_offload_pct": OFFLOAD, "avg_tackle_pct": TACKLE}
    return _build_bar_chart(filter_teams(metrics, teams), kpis_by_alias, limit)


def player_metrics_table(
    metrics: DataFrame, teams: Collection[str] = (), limit: int = 50
) -> DataFrame:
    """Return the first ``limit`` rows of the player mart, ordered by match and player."""
    return get_top_n(filter_teams(metrics, teams), METRICS_KEY, limit).select(
        "row_no",
        "team_name",
        "player_name",
        "position",
        GAIN_LINE.attempts,
        *(kpi.pct for kpi in KPIS),
    )


def count_heatmap_cells(activity: DataFrame, teams: Collection[str] = ()) -> DataFrame:
    """Count events per player name and zone."""
    by_cell = filter_teams(activity, teams).groupBy("player_name", "field_zone")
    return by_cell.agg(F.sum("events_count").alias("events"))


def zone_heatmap(
    activity: DataFrame, teams: Collection[str] = (), limit: int = 10_000
) -> DataFrame:
    """Return the top ``limit`` heatmap cells by event count."""
    sort_order = [F.desc("events"), "player_name", "field_zone"]
    return get_top_n(count_heatmap_cells(activity, teams), sort_order, limit)


def build_dashboard_charts(
    metrics: DataFrame, activity: DataFrame, teams: Collection[str] = ()
) -> dict[str, DataFrame]:
    """Return all four charts keyed by name, with the same team filter applied."""
    return {
        "gain_line_chart": gain_line_chart(metrics, teams),
        "offload_tackle_chart": offload_tackle_chart(metrics, teams),
        "player_metrics_table": player_metrics_table(metrics, teams),
        "zone_heatmap": zone_heatmap(activity, teams),
    }


def pivot_heatmap(activity: DataFrame, teams: Collection[str] = ()) -> DataFrame:
    """Pivot the full heatmap to one row per player name, with a column per zone and a total."""
    events = F.col("events_count")
    zone_totals = [
        F.sum(F.when(F.col("field_zone") == zone, events).otherwise(0)).alias(zone)
        for zone in ZONES
    ]
    by_name = filter_teams(activity, teams).groupBy("player_name")
    return by_name.agg(*zone_totals, F.sum(events).alias("total"))


def normalize_heatmap(chart: DataFrame) -> DataFrame:
    """Add each :func:`zone_heatmap` cell's share and percentile for colour scaling.

    Ties get their average rank. The windows are unpartitioned, but bounded by the chart's limit.
    """
    rank_window = Window.orderBy("events")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    mean_rank = (F.rank().over(rank_window) + F.count("*").over(rank_window)) / 2
    return chart.select(
        "player_name",
        "field_zone",
        "events",
        (F.col("events") / F.sum("events").over(full_window)).alias("share"),
        (mean_rank / F.count("*").over(full_window)).alias("percentile"),
    )


def zone_shares(cells: DataFrame) -> DataFrame:
    """Add each :func:`count_heatmap_cells` row's share and rank within its player and its zone.

    A zone holds a third of all cells, so sorting it is avoided. Zone ranks come from a histogram
    of event counts, which has at most ``sqrt(2 n)`` distinct values for ``n`` events.
    """
    events = F.col("events")
    zone_window = Window.partitionBy("field_zone")
    preceding_window = zone_window.orderBy(events.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    histogram = cells.groupBy("field_zone", "events").agg(F.count("*").alias("cells"))
    zone_stats = histogram.select(
        "field_zone",
        "events",
        (events / F.sum(events * F.col("cells")).over(zone_window)).alias(
            "share_of_zone"
        ),
        (1 + F.zeroifnull(F.sum("cells").over(preceding_window))).alias("rank_in_zone"),
    )
    player_window = Window.partitionBy("player_name")
    player_stats = cells.select(
        "*",
        (events / F.sum(events).over(player_window)).alias("share_of_player"),
        F.rank()
        .over(player_window.orderBy(events.desc()))
        .cast("long")
        .alias("rank_in_player"),
    )
    joined = player_stats.join(zone_stats, ["field_zone", "events"])
    return joined.select(*player_stats.columns, "share_of_zone", "rank_in_zone")


def _build_bar_chart(
    metrics: DataFrame, kpis_by_alias: Mapping[str, Kpi], limit: int
) -> DataFrame:
    """Return unweighted means of per-match percentages by player name, ranked by the first KPI.

    Matches without attempts count as 0%. Sums use integer basis points, so ties are exact.
    """
    sums = metrics.groupBy("player_name").agg(
        F.count("*").alias("appearances"),
        *(
            F.sum(to_basis_points(F.col(kpi.pct))).alias(alias)
            for alias, kpi in kpis_by_alias.items()
        ),
    )
    appearances = F.col("appearances")
    with_sort_key = sums.withColumn(
        "height", exact_ratio(F.col(next(iter(kpis_by_alias))), appearances)
    )
    return get_top_n(with_sort_key, [F.desc("height"), "player_name"], limit).select(
        "row_no",
        "player_name",
        *((F.col(alias) / (100 * appearances)).alias(alias) for alias in kpis_by_alias),
    )
