"""KPIs across matches: situational breakdowns, season totals, rolling form and peer benchmarks.

Unlike the dashboard charts, these sum attempts and successes before dividing. Events are always
pre-aggregated before being joined to a dimension.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from rucklens.functions.kpis import (
    COUNT_COLUMNS,
    KPIS,
    Kpi,
    count_kpis,
    exact_ratio,
    kpi_columns,
    unpivot_kpis,
    percent,
    sum_kpi_counts,
)
from rucklens.operators.marts import aggregate_kpi_counts, join_players
from rucklens.toolkit.joins import join_skewed_to_aggregate
from rucklens.toolkit.ordered import OrderedGroups
from rucklens.toolkit.ranking import get_top_n_per_group
from rucklens.toolkit.scratch import materialize

SEASON_KEY = ("competition", "season")

# Number of range buckets for success ratios; each bucket is sorted independently.
_RATIO_BUCKETS = 256


def aggregate_kpi(events: DataFrame, kpi: Kpi, keys: Sequence[str]) -> DataFrame:
    """Aggregate one KPI by ``keys``, omitting groups with no attempts."""
    counts = events.filter(kpi.is_attempt()).groupBy(*keys).agg(*count_kpis([kpi]))
    return counts.select(*keys, *kpi_columns([kpi]))


def aggregate_kpi_by_roster(
    events: DataFrame, players: DataFrame, kpi: Kpi, keys: Sequence[str]
) -> DataFrame:
    """Aggregate one KPI like :func:`aggregate_kpi`, where ``keys`` are roster columns."""
    career_totals = aggregate_kpi(events, kpi, ["player_id"])
    enriched = join_players(career_totals, players, keys, [kpi.attempts, kpi.successes])
    return (
        enriched.groupBy(*keys)
        .agg(*sum_kpi_counts([kpi]))
        .select(*keys, *kpi_columns([kpi]))
    )


def roll_up_kpis(events: DataFrame, players: DataFrame) -> DataFrame:
    """Roll up the KPIs by club, position group and position, with subtotals.

    ``level`` is the number of columns a row is grouped by; 0 is the grand total.
    """
    rollup_columns = ["team_id", "position_group", "position"]
    career_totals = events.groupBy("player_id").agg(*count_kpis())
    level = (len(rollup_columns) - F.bit_count(F.grouping_id())).alias("level")
    return (
        join_players(career_totals, players, rollup_columns, COUNT_COLUMNS)
        .rollup(*rollup_columns)
        .agg(level, *sum_kpi_counts())
        .select("level", *rollup_columns, *kpi_columns())
    )


def career_records(events: DataFrame) -> DataFrame:
    """Count career ``attempts`` and ``successes`` per player and attempted ``kpi``."""
    career_totals = events.groupBy("player_id").agg(*count_kpis())
    return career_totals.select("player_id", unpivot_kpis()).filter("attempts > 0")


def aggregate_season_kpis(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Aggregate KPIs per competition, season and player. Events of unknown matches are dropped."""
    return (
        _join_seasons(aggregate_kpi_counts(events), matches)
        .groupBy(*SEASON_KEY, "player_id")
        .agg(F.count("*").alias("matches_played"), *sum_kpi_counts())
        .select(*SEASON_KEY, "player_id", "matches_played", *kpi_columns())
    )


def season_leaderboards(
    season_kpis: DataFrame, limit: int = 10, min_attempts: int = 10
) -> DataFrame:
    """Rank the top players per competition, season and KPI from :func:`aggregate_season_kpis`.

    Ties are broken by the higher attempt count.
    """
    attempts = F.col("attempts")
    successes = F.col("successes")
    eligible = (
        season_kpis.select(*SEASON_KEY, "player_id", unpivot_kpis())
        .filter(attempts >= max(min_attempts, 1))
        .withColumn("ratio", exact_ratio(successes, attempts))
    )
    group_keys = [*SEASON_KEY, "kpi"]
    order = [F.desc("ratio"), attempts.desc(), "player_id"]
    return get_top_n_per_group(eligible, group_keys, order, limit).select(
        *group_keys,
        "row_no",
        "player_id",
        "attempts",
        "successes",
        percent(successes, attempts).alias("success_pct"),
    )


def estimate_season_participation(
    events: DataFrame, matches: DataFrame, sketch_bits: int = 14
) -> DataFrame:
    """Count events and estimate distinct players per season and competition, with season totals.

    Players are counted with HyperLogLog sketches; 14 bits give a standard error of 0.8%. Season
    total rows have a null ``competition``.
    """
    appearances = _join_seasons(
        events.groupBy("match_id", "player_id").count(), matches
    )
    grouped = appearances.groupingSets(
        [["season", "competition"], ["season"]], *reversed(SEASON_KEY)
    )
    return grouped.agg(
        F.sum("count").alias("events"),
        F.hll_sketch_estimate(F.hll_sketch_agg("player_id", sketch_bits)).alias(
            "players"
        ),
    )


def player_form(
    events: DataFrame, matches: DataFrame, window_size: int = 5
) -> DataFrame:
    """Compute KPIs over each player's last ``window_size`` matches, including the current one."""
    dates = matches.groupBy("match_id").agg(F.min("match_date").alias("match_date"))
    dated_counts = join_skewed_to_aggregate(
        aggregate_kpi_counts(events), dates, ["match_id"]
    )
    appearances = materialize(dated_counts, "appearances")

    def build_rolling_counts(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - window_size, 0)
        rolling_sums = {name: F.sum(name).over(frame) for name in COUNT_COLUMNS}
        return rolling_sums | {"matches_counted": F.count("*").over(frame).cast("int")}

    # A placeholder id for untagged players can appear in every match, making it a hot key.
    groups = OrderedGroups(["player_id"], ["match_date", "match_id"])
    form = groups.look_back(
        groups.cut_hot_groups(appearances),
        build_rolling_counts,
        max(window_size - 1, 1),
    )
    percentages = [kpi.percentage() for kpi in KPIS]
    return form.select(
        "player_id", "match_id", "match_date", "matches_counted", *percentages
    )


def position_benchmarks(events: DataFrame, players: DataFrame) -> DataFrame:
    """Return each career KPI with its position's exact median and the share of peers below it.

    Each position holds a fixed fraction of all players, so it is never shuffled to a single task:
    rows are counted per distinct ratio first, then the counts are accumulated by range bucket.
    """
    attempts = F.col("attempts")
    successes = F.col("successes")
    positions = players.select("player_id", "position").distinct()
    career_totals = career_records(events).join(positions, "player_id")
    rate_columns = {
        "success_pct": percent(successes, attempts),
        "ratio": exact_ratio(successes, attempts),
    }
    career_totals = materialize(career_totals.withColumns(rate_columns), "careers")

    peers = OrderedGroups(["position", "kpi"], ["ratio"])
    ratio_counts = career_totals.groupBy(*peers.keys, "ratio").agg(
        F.count("*").alias("tied"), F.min("success_pct").alias("pct")
    )
    bucketed = peers.cut(
        ratio_counts, F.floor(F.col("ratio").cast("double") * _RATIO_BUCKETS)
    )
    distribution = peers.running_sums(bucketed, up_to=F.col("tied"))

    running_count = F.col("up_to")
    total_count = F.col("up_to_total")
    count_below = running_count - F.col("tied")
    median_rows = distribution.filter(
        (2 * count_below <= total_count) & (2 * running_count >= total_count)
    )
    medians = median_rows.groupBy(*peers.keys).agg(
        F.avg("pct").alias("position_median_pct")
    )
    shares = distribution.select(
        *peers.keys, "ratio", (count_below / total_count).alias("share_below")
    )
    ranked = join_skewed_to_aggregate(career_totals, shares, [*peers.keys, "ratio"])
    return join_skewed_to_aggregate(ranked, medians, peers.keys).select(
        "player_id",
        *peers.keys,
        "attempts",
        "successes",
        "success_pct",
        "position_median_pct",
        "share_below",
    )


def find_heavy_hitter_players(
    events: DataFrame, share_denominator: int = 500
) -> DataFrame:
    """Find players credited with at least ``1 / share_denominator`` of all events.

    Heavy hitters suggest duplicate loads or tagging errors. Map-side aggregation makes exact
    counts no more expensive than a sketch.
    """
    counts = events.groupBy("player_id").agg(F.count("*").alias("events"))
    with_total = counts.withColumn("total_events", events.agg(F.count("*")).scalar())
    return with_total.filter(
        F.col("events") * share_denominator >= F.col("total_events")
    )


def _join_seasons(appearances: DataFrame, matches: DataFrame) -> DataFrame:
    return appearances.join(
        matches.select("match_id", *SEASON_KEY).distinct(), "match_id"
    )
