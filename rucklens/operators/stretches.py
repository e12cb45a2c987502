"""Reconstruct the interleaved runs of a match from its events, using windows and joins.

Within a run, ids increase over time, and the phase, match clock and ball position change in small
steps. Unambiguously consecutive events form a *segment* (the ``stretch`` column), usually a minute
of play. Only the links between segments can be ambiguous. Segments are matched one to one by
lowest link cost, and linked segments form a *chain*.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rucklens.functions.events import LAST_MINUTE
from rucklens.toolkit.combine import union_all, union_labelled
from rucklens.toolkit.ordered import OrderedGroups
from rucklens.toolkit.scratch import materialize

#: The required event columns. A segment is identified by these values of its first event.
OBSERVATION_COLUMNS = (
    "minute",
    "second",
    "event_id",
    "fingerprint",
    "phase_number",
    "x_coord",
)

#: How many ids ahead to search for a run's next event; larger gaps are matched by time.
NEAR_ID_THRESHOLD = 3

_SEGMENT_KEY = ["match_id", "stretch"]
_MAX_VALID_VALUES = {"minute": LAST_MINUTE, "phase_number": 65_535}
_WILDCARD_ID = 0
_MAX_NEIGHBOURS = 8
_POINTER_JUMPS_PER_JOB = 3


def assign_segments(observations: DataFrame) -> DataFrame:
    """Add the segment identifier, ``stretch``, to each distinct event of a match.

    An event continues the previous event's segment if it has the same minute, the next id and a
    consistent time and phase, and no other nearby event could replace either of them.
    """
    by_minute = OrderedGroups(["match_id"], OBSERVATION_COLUMNS[:4])
    event = F.struct(*OBSERVATION_COLUMNS)

    def is_candidate(other: Column) -> Column:
        id_delta = F.col("event_id") - other["event_id"]
        return id_delta.between(0, 1) & (_clock_drift_minutes(other, event) == 0)

    def mark_segment_start(window: WindowSpec) -> dict[str, Column]:
        neighbours = F.collect_list(event).over(
            window.rowsBetween(-_MAX_NEIGHBOURS, -1)
        )
        previous = F.lag(event).over(window)
        is_consecutive = (
            (previous["minute"] == F.col("minute"))
            & (previous["event_id"] == F.col("event_id") - 1)
            & is_candidate(previous)
            & ~_has_phase_jump(previous, event)
            & (F.size(F.filter(neighbours, is_candidate)) == 1)
        )
        return {"opener": F.when(~is_consecutive.eqNullSafe(True), event)}

    with_starts = by_minute.look_back(
        by_minute.cut_hot_groups(observations), mark_segment_start, _MAX_NEIGHBOURS
    )
    segmented = by_minute.running_max(with_starts, "stretch", F.col("opener"))
    return segmented.select("match_id", *OBSERVATION_COLUMNS, "stretch")


def build_segment_chains(segmented: DataFrame) -> DataFrame:
    """Link segments into chains and return one row per segment, with its ``size``.

    ``origin`` is the first segment of the chain. ``after_gap`` is true if the chain is missing the
    id immediately before the segment.
    """
    segments = materialize(
        segmented.groupBy(*_SEGMENT_KEY).agg(
            F.count("*").alias("size"),
            F.max(F.struct(*OBSERVATION_COLUMNS)).alias("last"),
        ),
        "stretches",
    )
    linked = segments.drop("last").join(_link_segments(segments), _SEGMENT_KEY, "left")
    return _resolve_chain_origins(
        linked.select(
            *_SEGMENT_KEY,
            "size",
            (F.col("stretch.event_id") - 1 > F.zeroifnull("last.event_id")).alias(
                "after_gap"
            ),
            F.coalesce("earlier", "stretch").alias("origin"),
            F.isnull("earlier").alias("arrived"),
        )
    )


def _link_segments(segments: DataFrame) -> DataFrame:
    """Find each segment's predecessor (``earlier``) and that predecessor's ``last`` event.

    Matching is greedy: each unmatched start picks its lowest-cost end, then each end accepts the
    lowest-cost start that picked it. This repeats until no new links are found.
    """
    starts = segments.filter("stretch.event_id > 1").select(*_SEGMENT_KEY)
    ends = segments.select("match_id", F.col("stretch").alias("earlier"), "last")
    link_batches = []
    while True:
        proposals = _select_best_links("stretch", _find_candidate_links(starts, ends))
        link_batches.append(
            materialize(_select_best_links("earlier", proposals), "stretch-links")
        )
        if link_batches[-1].isEmpty():
            return union_all(link_batches)
        starts = starts.join(link_batches[-1], _SEGMENT_KEY, "left_anti")
        ends = ends.join(link_batches[-1], ["match_id", "earlier"], "left_anti")


def _find_candidate_links(starts: DataFrame, ends: DataFrame) -> DataFrame:
    """Generate and score candidate links between segment starts and ends.

    Both are sorted by time within each blocking key: every id that could link them, plus a
    wildcard. A start is paired with the ends just before it, and with the end it would close under
    bracket matching. The bracket match wins ties, so many runs in lockstep pair up in one pass.
    """
    next_ids = [
        F.try_add("last.event_id", F.lit(offset))
        for offset in range(1, NEAR_ID_THRESHOLD + 1)
    ]

    def explode_keys(
        df: DataFrame, event_column: str, ids: list[Column], depth_delta: int
    ) -> DataFrame:
        blocking_key = F.explode(
            F.array_compact(F.array(F.lit(_WILDCARD_ID), *ids))
        ).alias("under")
        sort_columns = (
            F.col(event_column)[name].alias(name) for name in OBSERVATION_COLUMNS[1:4]
        )
        return df.select(
            "*", blocking_key, *sort_columns, F.lit(depth_delta).alias("step")
        )

    by_key = OrderedGroups(["match_id"], ["under", *OBSERVATION_COLUMNS[1:4], "step"])
    start_ids = [F.col("stretch.event_id")]
    endpoint_dfs = [
        explode_keys(starts, "stretch", start_ids, -1),
        explode_keys(ends, "last", next_ids, 1),
    ]
    end = F.when(F.col("step") > 0, F.struct("earlier", "last"))
    endpoints = by_key.cut_hot_groups(union_all(endpoint_dfs))
    neighbour_matches = by_key.look_back(
        endpoints,
        lambda window: {
            "ends": F.collect_list(end).over(window.rowsBetween(-_MAX_NEIGHBOURS, -1))
        },
        _MAX_NEIGHBOURS,
    )
    depth = F.col("open") - F.least("step", F.lit(0))
    depth_window = Window.partitionBy("match_id", "under", depth).orderBy(*by_key.order)
    with_depth = by_key.running_sums(
        endpoints.filter(F.col("under") != _WILDCARD_ID), open=F.col("step")
    )
    bracket_matches = with_depth.withColumn(
        "ends", F.array(F.lag(end).over(depth_window))
    )
    combined = union_labelled(
        "met_as", {"bracket": bracket_matches, "neighbour": neighbour_matches}
    )
    candidates = combined.filter("step < 0").select(
        *_SEGMENT_KEY, "met_as", F.inline("ends")
    )
    previous, event = F.col("last"), F.col("stretch")
    return candidates.filter(_can_follow(previous, event)).withColumn(
        "surprise", _link_cost(previous, event)
    )


def _select_best_links(group_column: str, links: DataFrame) -> DataFrame:
    best = F.min(F.struct("surprise", "met_as", "stretch", "earlier", "last")).alias(
        "best"
    )
    return (
        links.groupBy("match_id", group_column).agg(best).select("match_id", "best.*")
    )


def _resolve_chain_origins(segments: DataFrame) -> DataFrame:
    """Resolve ``origin`` to the chain's start by pointer jumping, doubling the hop on each join."""
    segments = materialize(segments, "chains")
    while not segments.filter("NOT arrived").isEmpty():
        for _ in range(_POINTER_JUMPS_PER_JOB):
            ancestors = segments.selectExpr(
                "match_id", "stretch AS via", "origin", "arrived"
            )
            current = segments.drop("arrived").withColumnRenamed("origin", "via")
            segments = current.join(ancestors, ["match_id", "via"]).drop("via")
        segments = materialize(segments, "chains")
    return segments.drop("arrived")


def _can_follow(previous: Column, event: Column) -> Column:
    """Return whether ``event`` can follow ``previous`` in the same run.

    A run may have a pause or an id gap of any length, but not both at the same point. A second
    version of an event follows the first if it has the same timestamp.
    """
    id_delta = event["event_id"] - previous["event_id"]
    elapsed = event["second"] - previous["second"]
    is_plausible_gap = (id_delta <= NEAR_ID_THRESHOLD) | (
        _clock_drift_minutes(previous, event) == 0
    )
    is_correction = (
        (id_delta == 0)
        & (elapsed == 0)
        & (event["fingerprint"] > previous["fingerprint"])
    )
    return (id_delta > 0) & (elapsed >= 0) & is_plausible_gap | is_correction


def _link_cost(previous: Column, event: Column) -> Column:
    """Score how unlikely ``event`` is to follow ``previous``; a single lost event costs 1."""
    id_delta = event["event_id"] - previous["event_id"]
    distance_cost = F.least(
        F.abs(event["x_coord"] - previous["x_coord"]) / 100, F.lit(1.0)
    )
    return (
        F.when(id_delta > 0, F.log2(id_delta)).otherwise(2.0)
        + 3 * _has_phase_jump(previous, event).cast("int")
        + 2 * F.log2(1 + _clock_drift_minutes(previous, event))
        + distance_cost
    )


def _has_phase_jump(previous: Column, event: Column) -> Column:
    phase_delta = _null_if_invalid(event, "phase_number") - _null_if_invalid(
        previous, "phase_number"
    )
    return ~F.zeroifnull(phase_delta).between(
        0, event["event_id"] - previous["event_id"]
    )


def _clock_drift_minutes(previous: Column, event: Column) -> Column:
    """Return the drift between the match clock and wall-clock time, in whole minutes."""
    match_seconds = 60 * (
        _null_if_invalid(event, "minute") - _null_if_invalid(previous, "minute")
    )
    return F.floor(
        F.abs(event["second"] - previous["second"] - F.zeroifnull(match_seconds)) / 60
    )


def _null_if_invalid(event: Column, name: str) -> Column:
    """Return the field's value, or null if it is out of range or missing (stored as 0)."""
    return F.when(
        event[name].between(1, _MAX_VALID_VALUES[name]), event[name].cast("long")
    )
