"""Gain-line success adjusted for the strength of the opposing defences.

A carry's outcome is modelled as the overall rate plus a player effect plus an opponent effect,
fitted by ridge regression. Given the opponent effects, the player effects have a closed form, so
only the opponent effects are solved for, by preconditioned conjugate gradients. Alternating least
squares would converge slowly wherever a few players repeatedly face the same club.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rucklens.functions.events import AWAY, HOME, has_known_side
from rucklens.functions.kpis import GAIN_LINE
from rucklens.models.propagation import ConvergenceError
from rucklens.toolkit.joins import join_skewed_to_aggregate
from rucklens.toolkit.scratch import materialize


def carries_by_opponent(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Aggregate ``carries`` and ``wins`` by player and opposing club.

    A match counts once per distinct home/away pairing in ``matches``; missing matches are dropped.
    """
    side_key = ["match_id", "team_id"]
    player_counts = (
        events.filter(GAIN_LINE.is_attempt() & has_known_side())
        .groupBy(*side_key, "player_id")
        .agg(
            F.count("*").alias("carries"),
            F.count_if(GAIN_LINE.is_success()).alias("wins"),
        )
    )
    fixtures = matches.select("match_id", "home_team_id", "away_team_id").distinct()
    unpivot_expr = (
        f"stack(2, {HOME}, away_team_id, {AWAY}, home_team_id) AS (team_id, opponent)"
    )
    opponents = (
        fixtures.selectExpr("match_id", unpivot_expr)
        .groupBy(*side_key, "opponent")
        .count()
    )
    return (
        player_counts.join(opponents, side_key)
        .groupBy("player_id", "opponent")
        .agg(
            *(
                F.sum(F.col(name) * F.col("count")).alias(name)
                for name in ("carries", "wins")
            )
        )
    )


def adjusted_gain_line(
    matchups: DataFrame,
    penalty: float = 20.0,
    tolerance: float = 1e-5,
    max_passes: int = 500,
) -> DataFrame:
    """Compute each player's ``adjusted_pct`` from the output of :func:`carries_by_opponent`.

    The L2 ``penalty`` shrinks effects towards 0, equivalent to adding that many average carries.
    Every effect converges to within ``tolerance`` of its optimal value.
    """
    matchups = materialize(matchups, "meetings")
    mean = matchups.agg(F.sum("wins") / F.sum("carries")).collect()[0][0] or 0.0
    excess_wins = F.col("wins") - mean * F.col("carries")
    defence_effects = _solve_defence_effects(
        matchups, excess_wins, penalty, tolerance, max_passes
    )

    residual = F.sum(excess_wins - F.col("carries") * F.col("effect"))
    return (
        matchups.join(defence_effects, "opponent")
        .groupBy("player_id")
        .agg(
            F.sum("carries").alias(GAIN_LINE.attempts),
            F.sum("wins").alias(GAIN_LINE.successes),
            (100 * (mean + residual / (F.sum("carries") + penalty))).alias(
                "adjusted_pct"
            ),
        )
    )


def _solve_defence_effects(
    matchups: DataFrame,
    excess_wins: Column,
    penalty: float,
    tolerance: float,
    max_passes: int,
) -> DataFrame:
    """Solve for each opponent's ``effect``. Vectors are columns; only scalars are collected.

    ``image`` is the product of the system matrix and the search ``direction``. The solver is
    matrix-free, as building the matrix would need every pair of clubs that a player has faced.
    """
    residual, direction, matvec, diagonal = map(
        F.col, ("residual", "direction", "image", "scale")
    )
    cg_state = _opponent_residuals(matchups, excess_wins, penalty).select(
        "opponent",
        F.lit(0.0).alias("effect"),
        F.col("left").alias("residual"),
        (F.col("left") / diagonal).alias("direction"),
    )
    cg_state = materialize(cg_state, "defences")
    for _ in range(max_passes):
        with_direction = matchups.join(
            cg_state.select("opponent", "direction"), "opponent"
        )
        matvec_terms = _opponent_residuals(
            with_direction, F.col("carries") * direction, penalty
        )
        cg_state = cg_state.join(matvec_terms, "opponent")
        cg_state = cg_state.withColumn("image", F.col("left") + penalty * direction)
        cg_state = materialize(cg_state, "defences")
        res_norm_sq, curvature, cross_term, matvec_norm_sq, max_diagonal = cg_state.agg(
            F.sum(residual * residual / diagonal),
            F.sum(direction * matvec),
            F.sum(residual * matvec / diagonal),
            F.sum(matvec * matvec / diagonal),
            F.max(diagonal),
        ).collect()[0]
        if not res_norm_sq:
            return cg_state.select("opponent", "effect")
        step = res_norm_sq / curvature
        next_res_norm_sq = abs(
            res_norm_sq - 2 * step * cross_term + step**2 * matvec_norm_sq
        )
        next_residual = residual - step * matvec
        cg_state = cg_state.select(
            "opponent",
            (F.col("effect") + step * direction).alias("effect"),
            next_residual.alias("residual"),
            (
                next_residual / diagonal + next_res_norm_sq / res_norm_sq * direction
            ).alias("direction"),
        )
        # No eigenvalue of the system is below the penalty, so the residual bounds the error.
        if (next_res_norm_sq * max_diagonal) ** 0.5 <= tolerance * penalty:
            return cg_state.select("opponent", "effect")
    raise ConvergenceError(
        f"the defences' effects were not settled after {max_passes} passes"
    )


def _opponent_residuals(
    matchups: DataFrame, target: Column, penalty: float
) -> DataFrame:
    """Return each opponent's residual (``left``) of ``target`` after removing player effects.

    ``scale`` is the opponent's diagonal entry in the system matrix.
    """
    carries = F.col("carries")
    weight = F.col("weight")
    player_totals = matchups.groupBy("player_id").agg(
        F.sum(target).alias("total"), (F.sum(carries) + penalty).alias("weight")
    )
    return (
        join_skewed_to_aggregate(matchups, player_totals, ["player_id"])
        .groupBy("opponent")
        .agg(
            F.sum(target - carries * F.col("total") / weight).alias("left"),
            (F.sum(carries * (1 - carries / weight)) + penalty).alias("scale"),
        )
    )
