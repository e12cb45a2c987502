"""Season-level club statistics. The matches table maps each home and away side to a club."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rucklens.functions.events import AWAY, HOME
from rucklens.functions.kpis import (
    KPIS,
    SET_PIECE_KPIS,
    Kpi,
    count_kpis,
    kpi_columns,
    sum_kpi_counts,
)
from rucklens.operators.performance import SEASON_KEY
from rucklens.toolkit.joins import join_skewed_to_aggregate

# Table points for a win and a draw, and the bonus for losing by no more than a converted try.
WIN_POINTS, DRAW_POINTS = 4, 2
NARROW_LOSS_POINTS, NARROW_LOSS_MARGIN = 1, 7


def unpivot_match_clubs(matches: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpivot to distinct rows of match, side (``team_id``), ``club_id`` and ``extra_cols``."""
    unpivot_expr = (
        f"stack(2, {HOME}, home_team_id, {AWAY}, away_team_id) AS (team_id, club_id)"
    )
    return matches.selectExpr("match_id", unpivot_expr, *extra_cols).distinct()


def build_season_profiles(
    events: DataFrame, matches: DataFrame, kpis: Sequence[Kpi] = KPIS + SET_PIECE_KPIS
) -> DataFrame:
    """Aggregate KPIs and penalties by competition, season and club, regardless of player."""
    side_counts = events.groupBy("match_id", "team_id").agg(
        F.count_if(F.col("event_type") == "penalty_won").alias("penalties_won"),
        F.count_if(F.col("event_type") == "penalty_conceded").alias(
            "penalties_conceded"
        ),
        *count_kpis(kpis),
    )
    penalty_cols = ["penalties_won", "penalties_conceded"]
    return (
        side_counts.join(
            unpivot_match_clubs(matches, *SEASON_KEY), ["match_id", "team_id"]
        )
        .groupBy(*SEASON_KEY, "club_id")
        .agg(
            F.count("*").alias("matches_tagged"),
            *(F.sum(name).alias(name) for name in penalty_cols),
            *sum_kpi_counts(kpis),
        )
        .select(
            *SEASON_KEY, "club_id", "matches_tagged", *kpi_columns(kpis), *penalty_cols
        )
    )


def league_table(matches: DataFrame) -> DataFrame:
    """Rank clubs within each competition and season by table points, then score difference.

    Matches are deduplicated by ``match_id``, keeping the row with the latest date.
    """
    result_cols = (
        "match_date",
        "home_score",
        "away_score",
        "home_team_id",
        "away_team_id",
        *SEASON_KEY,
    )
    latest_results = matches.groupBy("match_id").agg(
        F.max(F.struct(*result_cols)).alias("result")
    )
    club_results = latest_results.select("result.*").selectExpr(
        *SEASON_KEY,
        "stack(2, home_team_id, home_score, away_score, away_team_id, away_score, home_score)"
        " AS (club_id, scored, conceded)",
    )
    margin = F.col("scored").cast("int") - F.col("conceded")
    table_points = (
        F.when(margin > 0, WIN_POINTS)
        .when(margin == 0, DRAW_POINTS)
        .when(margin >= -NARROW_LOSS_MARGIN, NARROW_LOSS_POINTS)
        .otherwise(0)
    )
    standings = club_results.groupBy(*SEASON_KEY, "club_id").agg(
        F.count_if(margin > 0).alias("won"),
        F.count_if(margin == 0).alias("drawn"),
        F.count_if(margin < 0).alias("lost"),
        F.sum(margin).alias("score_difference"),
        F.sum(table_points).alias("table_points"),
    )
    # Each window partition has one row per club, regardless of the number of matches.
    rank_window = Window.partitionBy(*SEASON_KEY).orderBy(
        F.desc("table_points"), F.desc("score_difference")
    )
    return standings.withColumn("place", F.rank().over(rank_window))


def miscredited_players(
    events: DataFrame, players: DataFrame, matches: DataFrame
) -> DataFrame:
    """Find players with ``events`` attributed to a side that is none of their clubs in that match.

    The marts would credit these events to the player's own club, with the field zones reversed.
    Unknown players, matches and sides are handled by the other audits.
    """
    side_key = ["match_id", "team_id"]
    player_key = [*side_key, "player_id"]
    counts = events.groupBy(*player_key).agg(F.count("*").alias("events"))
    match_clubs = unpivot_match_clubs(matches)
    memberships = players.select(
        "player_id", F.col("team_id").alias("club_id")
    ).distinct()
    counts_with_clubs = counts.join(match_clubs, side_key, "left_semi").join(
        memberships, "player_id"
    )
    club_lookup = match_clubs.withColumn("plays", F.lit(True))
    candidates = join_skewed_to_aggregate(
        counts_with_clubs, club_lookup, [*side_key, "club_id"], "left"
    )
    valid_club_counts = candidates.groupBy(*player_key, "events").agg(
        F.count("plays").alias("fitting")
    )
    return valid_club_counts.filter("fitting = 0").drop("fitting")
