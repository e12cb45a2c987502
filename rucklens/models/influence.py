"""Rank playmakers by PageRank on the graph of completed passes and offloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rucklens.functions.events import is_success
from rucklens.models.propagation import propagate
from rucklens.toolkit.ordered import OrderedGroups
from rucklens.toolkit.scratch import materialize


def pass_links(events: DataFrame) -> DataFrame:
    """Count completed passes per ``passer`` and ``receiver`` (a teammate in the next event)."""
    by_match = OrderedGroups(
        ["match_id"],
        ["event_time", "event_id", "team_id", "player_id", "event_type", "outcome"],
    )
    is_completed_pass = F.col("event_type").isin("pass", "offload") & is_success()
    pairs = by_match.look_back(
        by_match.cut_hot_groups(events.select(*by_match.keys, *by_match.order)),
        lambda window: {
            "passer": F.lag(F.when(is_completed_pass, F.col("player_id"))).over(window),
            "passing_side": F.lag("team_id").over(window),
        },
    )
    links = pairs.filter("passing_side = team_id AND passer != player_id")
    return links.groupBy("passer", F.col("player_id").alias("receiver")).agg(
        F.count("*").alias("passes")
    )


def player_influence(
    links: DataFrame, damping: float = 0.85, rtol: float = 9e-4
) -> DataFrame:
    """Return each linked player's pass counts and PageRank, within relative tolerance ``rtol``.

    Dangling nodes (players who never pass) distribute their rank uniformly. That only scales the
    solution, so it is omitted from the iteration and restored by normalising.
    """
    links = materialize(links, "pass-links")
    endpoints = links.selectExpr(
        "stack(2, passer, passes, 0L, receiver, 0L, passes) AS (node, out, in)"
    )
    players = materialize(
        endpoints.groupBy("node").agg(
            F.sum("out").alias("passes_made"), F.sum("in").alias("passes_received")
        ),
        "passers",
    )
    weights = links.join(players, F.col("passer") == F.col("node")).select(
        F.col("receiver").alias("node"),
        F.col("passer").alias("source"),
        (damping * F.col("passes") / F.col("passes_made")).alias("weight"),
    )
    # If no value changes by more than e * (1 - damping), each has a relative error of at most e.
    # Normalising can double that error.
    scores = propagate(
        players.select("node", F.lit(1 - damping).alias("constant")),
        weights,
        tolerance=(1 - damping) * rtol / 2,
        start=1.0,
    )
    influence = F.col("value") / scores.agg(F.sum("value")).scalar()
    return players.join(scores, "node").select(
        F.col("node").alias("player_id"),
        "passes_made",
        "passes_received",
        influence.alias("influence"),
    )
