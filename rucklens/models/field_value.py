"""Estimate field position value as the probability of reaching the attacking third.

Play is modelled as an absorbing Markov chain. A state is an event type in one of ten length
bands; the chain ends when possession is lost or the attacking third is reached.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rucklens.functions.events import has_known_side, is_turnover
from rucklens.functions.zones import (
    OPP_22,
    PITCH_LENGTH,
    team_relative_x,
    bin_index,
    field_zone,
)
from rucklens.models.propagation import propagate
from rucklens.operators.possessions import PLAY_ORDER
from rucklens.toolkit.ordered import OrderedGroups
from rucklens.toolkit.scratch import materialize

LENGTH_BINS = 10


def count_state_transitions(events: DataFrame) -> DataFrame:
    """Count transitions from each ``origin`` to each ``state``; every event is counted once.

    ``state`` is null in the attacking third. ``origin`` is null if the previous event was in the
    attacking third or did not retain possession for this team.
    """
    by_match = OrderedGroups(["match_id"], [*PLAY_ORDER, "event_type", "x_coord"])
    on_pitch = events.filter(
        has_known_side() & F.col("x_coord").between(0, PITCH_LENGTH)
    )
    band = bin_index(team_relative_x(), PITCH_LENGTH, LENGTH_BINS).alias("band")
    state = F.when(field_zone() != OPP_22, F.struct("event_type", band))
    side = F.col("team_id")
    transitions = by_match.look_back(
        by_match.cut_hot_groups(on_pitch.select(*by_match.keys, *by_match.order)),
        lambda window: {
            "origin": F.when(
                F.lag(side).over(window) == side,
                F.lag(F.when(~is_turnover(), state)).over(window),
            )
        },
    )
    return transitions.groupBy("origin", state.alias("state")).agg(
        F.count("*").alias("moves")
    )


def field_position_value(events: DataFrame) -> DataFrame:
    """Return the event count and the possession's ``reach_chance`` per event type and band."""
    transitions = materialize(count_state_transitions(events), "state-moves")
    state_counts = transitions.selectExpr(
        "stack(2, state, moves, 0L, origin, 0L, if(state IS NULL, moves, 0L))"
        " AS (node, events, arrivals)"
    )
    states = materialize(
        state_counts.filter("node IS NOT NULL")
        .groupBy("node")
        .agg(
            F.sum("events").alias("events"),
            (F.sum("arrivals") / F.sum("events")).alias("constant"),
        ),
        "states",
    )
    weights = (
        transitions.filter("state IS NOT NULL")
        .join(states, F.col("origin") == F.col("node"))
        .selectExpr("node", "state AS source", "moves / events AS weight")
    )
    probabilities = states.join(propagate(states, weights, tolerance=1e-10), "node")
    # Clip to [0, 1]: rounding errors can push extrapolated values just outside that range.
    probability = F.greatest(F.lit(0.0), F.least("value", F.lit(1.0)))
    return probabilities.select("node.*", "events", probability.alias("reach_chance"))
