"""Cluster players into playing styles using k-means on their action distributions.

Initialisation is deterministic, so results are reproducible. Players are first split at the mean
pass share, then the most dispersed cluster is bisected until there are enough clusters.
Each iteration is one aggregation that returns a row per cluster.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rucklens.functions.events import OPEN_PLAY, SET_PIECES
from rucklens.toolkit.scratch import materialize

ACTIONS = OPEN_PLAY + SET_PIECES

# Squared distances within this tolerance are treated as a tie and do not trigger reassignment.
_EPSILON = 1e-15


@dataclass(frozen=True)
class _ClusterStats:
    """Summary statistics for a cluster of players; each sequence has one entry per action."""

    size: int
    centre: Sequence[float]
    variance: Sequence[float]
    lowest: Sequence[float]
    highest: Sequence[float]


def action_profiles(events: DataFrame, min_events: int = 20) -> DataFrame:
    """Return each action's share of events for players with at least ``min_events`` actions."""
    event_type = F.col("event_type")
    shares = [
        (F.count_if(event_type == action) / F.count("*")).alias(action)
        for action in ACTIONS
    ]
    by_player = events.filter(event_type.isin(*ACTIONS)).groupBy("player_id")
    return by_player.agg(F.count("*").alias("events"), *shares).filter(
        F.col("events") >= min_events
    )


def style_clusters(
    profiles: DataFrame, k: int = 4, tolerance: float = 0.02
) -> DataFrame:
    """Return each player's ``cluster`` and ``distance`` from its centroid.

    Stops once the fraction of players closer to another centroid is at most ``tolerance``. Every
    iteration lowers the sum of squared distances, so convergence is guaranteed.
    """
    profiles = materialize(profiles, "profiles")
    mean_pass_share = profiles.agg(F.avg("pass")).collect()[0][0] or 0.0
    cluster = (F.col("pass") > mean_pass_share).cast("int")
    cluster_stats, _ = _compute_cluster_stats(profiles, cluster)
    while cluster_stats:
        if (
            len(cluster_stats) < k
            and (bisected := _bisect_widest_cluster(cluster, cluster_stats)) is not None
        ):
            cluster = bisected
            cluster_stats, _ = _compute_cluster_stats(profiles, cluster)
            continue
        nearest = _nearest_cluster(cluster_stats)
        is_closer = (
            nearest["distance"]
            < _squared_distance_to_assigned(cluster, cluster_stats) - _EPSILON
        )
        next_stats, num_reassigned = _compute_cluster_stats(
            profiles, nearest["cluster"], is_closer
        )
        if num_reassigned <= tolerance * sum(
            stats.size for stats in cluster_stats.values()
        ):
            break
        cluster, cluster_stats = nearest["cluster"], next_stats
    distance = F.sqrt(_squared_distance_to_assigned(cluster, cluster_stats))
    return profiles.select(
        "player_id", "events", cluster.alias("cluster"), distance.alias("distance")
    )


def _compute_cluster_stats(
    profiles: DataFrame, cluster: Column, condition: Column | None = None
) -> tuple[dict[int, _ClusterStats], int]:
    """Return statistics per ``cluster`` and the number of players matching ``condition``."""
    statistics = [
        F.expr(f"array({', '.join(f'{function}({action})' for action in ACTIONS)})")
        for function in ("avg", "var_pop", "min", "max")
    ]
    num_matching = F.lit(0) if condition is None else F.count_if(condition)
    by_cluster = profiles.groupBy(cluster.alias("cluster"))
    rows = by_cluster.agg(num_matching, F.count("*"), *statistics).collect()
    return {row[0]: _ClusterStats(*row[2:]) for row in sorted(rows)}, sum(
        row[1] for row in rows
    )


def _bisect_widest_cluster(
    cluster: Column, cluster_stats: Mapping[int, _ClusterStats]
) -> Column | None:
    """Pick the cluster and action with the largest sum of squared errors and split at the mean.

    Return the new cluster assignment, or None if no cluster can be split.
    """
    candidates = [
        (stats.size * stats.variance[axis], cluster_id, axis)
        for cluster_id, stats in cluster_stats.items()
        for axis in range(len(ACTIONS))
        if stats.lowest[axis] < stats.centre[axis] <= stats.highest[axis]
    ]
    if not candidates:
        return None
    _, cluster_id, axis = max(candidates)
    new_cluster_id = min(set(range(len(cluster_stats) + 1)) - set(cluster_stats))
    in_upper_half = (cluster == cluster_id) & (
        F.col(ACTIONS[axis]) >= cluster_stats[cluster_id].centre[axis]
    )
    return F.when(in_upper_half, new_cluster_id).otherwise(cluster)


def _nearest_cluster(cluster_stats: Mapping[int, _ClusterStats]) -> Column:
    candidates = [
        F.struct(
            _squared_distance_to_centroid(stats).alias("distance"),
            F.lit(cluster_id).alias("cluster"),
        )
        for cluster_id, stats in cluster_stats.items()
    ]
    return F.array_min(F.array(*candidates))


def _squared_distance_to_assigned(
    cluster: Column, cluster_stats: Mapping[int, _ClusterStats]
) -> Column:
    distances = [
        F.when(cluster == cluster_id, _squared_distance_to_centroid(stats))
        for cluster_id, stats in cluster_stats.items()
    ]
    return F.coalesce(*distances, F.lit(None).cast("double"))


def _squared_distance_to_centroid(stats: _ClusterStats) -> Column:
    terms = (
        f"pow({action} - {share!r}D, 2)" for action, share in zip(ACTIONS, stats.centre)
    )
    return F.expr(" + ".join(terms))
