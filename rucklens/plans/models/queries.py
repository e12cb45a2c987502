"""Queries for player ratings, expected outcomes and playing-style clusters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rucklens.models import (
    carries,
    field_value,
    influence,
    opponents,
    shrinkage,
    styles,
)
from rucklens.operators import performance
from rucklens.sources.inputs import Inputs


def pass_network_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each player's influence in the network of completed passes and offloads."""
    return influence.player_influence(
        influence.pass_links(Inputs(spark, data_dir).events)
    )


def field_position_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of reaching the attacking third by action and tenth of the pitch."""
    return field_value.field_position_value(Inputs(spark, data_dir).events)


def opponent_adjusted_gain_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's gain-line success, adjusted for opponents' defensive strength."""
    inputs = Inputs(spark, data_dir)
    carries_by_opponent = opponents.carries_by_opponent(inputs.events, inputs.matches)
    return opponents.adjusted_gain_line(carries_by_opponent)


def carry_success_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each carry's probability of crossing the gain line.

    One match in five is held out of training but still scored, for evaluation on unseen data.
    """
    events = Inputs(spark, data_dir).events
    return carries.score_with_holdout(events, F.col("match_id") % 5 == 0).select(
        "match_id",
        "event_id",
        "player_id",
        "event_time",
        "crossed",
        "held_out",
        "probability",
    )


def gain_line_over_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's gain-line wins with the number expected from their carry locations."""
    return carries.gain_line_over_expected(Inputs(spark, data_dir).events)


def player_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into four playing styles by their distribution of actions."""
    return styles.style_clusters(styles.action_profiles(Inputs(spark, data_dir).events))


def kpi_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate players' true success rates, shrinking small-sample rates towards the mean."""
    return shrinkage.shrink_rates(
        performance.career_records(Inputs(spark, data_dir).events)
    )
