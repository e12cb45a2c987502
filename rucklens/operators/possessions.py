"""Possessions, derived from the order of a match's events.

A possession ends with a turnover, or when the next event belongs to the other side. The phase
number logged by the tagger drifts and is ignored. Each sort order below includes all columns that
affect its result as tie-breakers, so the output is deterministic.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rucklens.functions.events import AWAY, HOME, has_known_side, is_turnover
from rucklens.functions.kpis import GAIN_LINE
from rucklens.toolkit.ordered import BLOCK_COLUMN, OrderedGroups
from rucklens.toolkit.scratch import materialize

PLAY_ORDER = ("event_time", "event_id", "team_id", "outcome")
SUMMARY_ORDER = (*PLAY_ORDER, "event_type", "gain_line")


def possession_phases(
    events: DataFrame, defensive_types: Collection[str] = ()
) -> DataFrame:
    """Assign each event a per-match sequence number (``seq_no``) and possession (``phase``).

    Some logs credit tackles to the defending side. Event types listed in ``defensive_types`` are
    attributed to the side with the ball instead of ending its possession.
    """
    order = [*PLAY_ORDER, "ball_with"] if defensive_types else PLAY_ORDER
    side = F.col("ball_with" if defensive_types else "team_id")
    groups = OrderedGroups(["match_id"], order)
    df = events.withColumn("ball_with", _side_in_possession(defensive_types))
    df = groups.cut_hot_groups(df.select("match_id", *order))
    return _with_phase(df, groups, side, is_turnover()).select(
        "match_id", "seq_no", "event_id", "event_time", "team_id", "outcome", "phase"
    )


def possession_summary(
    events: DataFrame, group_keys: Sequence[str] = ("match_id",)
) -> DataFrame:
    """Return one row per possession with its team, start and end times, and end reason.

    Events are sequenced independently per ``group_keys``. Hot groups are aggregated block by block.
    """
    groups = OrderedGroups(group_keys, SUMMARY_ORDER)
    df = groups.cut_hot_groups(events.select(*groups.keys, *groups.order))
    if BLOCK_COLUMN not in df.columns:
        return _aggregate_possessions(df, group_keys)
    blocks = df.withColumnRenamed(BLOCK_COLUMN, "block")
    complete = _aggregate_possessions(blocks.filter("block IS NULL"), group_keys)
    partials = _aggregate_possessions(
        blocks.filter("block IS NOT NULL"), [*group_keys, "block"]
    )
    return complete.unionByName(
        merge_period_summaries(
            materialize(partials, "possessions"), "block", group_keys
        )
    )


def merge_period_summaries(
    partials: DataFrame, period_column: str, group_keys: Sequence[str] = ("match_id",)
) -> DataFrame:
    """Merge partial possession summaries computed separately per ``period_column`` value.

    A possession that spans a period boundary is merged into one row. This requires sorting only
    the periods, not the possessions within them.
    """
    ended_by_turnover = F.col("ended_by") == "turnover"
    possession_count = F.col("possessions")
    periods = partials.groupBy(*group_keys, period_column).agg(
        F.max("phase").alias("possessions"),
        F.min_by("team_id", "phase").alias("opened_by"),
        F.max_by(F.when(~ended_by_turnover, F.col("team_id")), "phase").alias(
            "kept_by"
        ),
    )
    window = Window.partitionBy(*group_keys)
    is_continuation = (
        F.lag("kept_by")
        .over(window.orderBy(period_column))
        .eqNullSafe(F.col("opened_by"))
    )
    phase_offsets = periods.withColumn(
        "opened", possession_count - is_continuation.cast("int")
    ).select(
        *group_keys,
        period_column,
        (F.sum("opened").over(window.orderBy(period_column)) - possession_count).alias(
            "shift"
        ),
        F.sum("opened").over(window).alias("phase_total"),
    )
    joined = partials.join(phase_offsets, [*group_keys, period_column])
    renumbered = joined.withColumn("phase", F.col("phase") + F.col("shift"))
    return renumbered.groupBy(*group_keys, "phase", "team_id").agg(
        F.sum("events").alias("events"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("gain_line_wins").alias("gain_line_wins"),
        _end_reason(ended_by_turnover),
    )


def _aggregate_possessions(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    groups = OrderedGroups(group_keys, SUMMARY_ORDER)
    with_phases = _with_phase(df, groups, F.col("team_id"), is_turnover())
    return with_phases.groupBy(*group_keys, "phase", "team_id").agg(
        F.count("*").alias("events"),
        F.min("event_time").alias("started_at"),
        F.max("event_time").alias("ended_at"),
        F.count_if(GAIN_LINE.is_success()).alias("gain_line_wins"),
        _end_reason(is_turnover()),
    )


def _side_in_possession(defensive_types: Collection[str]) -> Column:
    side = F.col("team_id")
    is_defensive = F.col("event_type").isin(*defensive_types) & has_known_side()
    return F.when(is_defensive, HOME + AWAY - side).otherwise(side)


def _with_phase(
    df: DataFrame, groups: OrderedGroups, side: Column, turnover_flag: Column
) -> DataFrame:
    def flag_phase_start(window: WindowSpec) -> dict[str, Column]:
        retaining_side = F.lag(F.when(~turnover_flag, side)).over(window)
        return {"opens": (~retaining_side.eqNullSafe(side)).cast("int")}

    return groups.running_sums(
        groups.look_back(df, flag_phase_start), phase=F.col("opens"), seq_no=F.lit(1)
    )


def _end_reason(turnover_flag: Column) -> Column:
    """Classify how a possession ended. A turnover is always the last event of its possession."""
    return (
        F.when(F.bool_or(turnover_flag), "turnover")
        .when(F.col("phase") == F.max("phase_total"), "end_of_log")
        .otherwise("handover")
        .alias("ended_by")
    )
