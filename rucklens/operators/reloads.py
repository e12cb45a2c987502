"""Assign events to runs when a match was sent more than once.

The feed has no run marker, so a new run starts only where event ids reset and keep incrementing.
A pause, the time of day or a single revised event never starts one, and a run may be any length.
:mod:`rucklens.operators.stretches` tracks the runs, even where they overlap in time. Exact
duplicates are indistinguishable and are assigned to the same run.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rucklens import schemas
from rucklens.operators.stretches import (
    NEAR_ID_THRESHOLD,
    OBSERVATION_COLUMNS,
    build_segment_chains,
    assign_segments,
)
from rucklens.toolkit.combine import union_all
from rucklens.toolkit.joins import join_skewed_to_aggregate
from rucklens.toolkit.ordered import OrderedGroups
from rucklens.toolkit.scratch import materialize

_VERSION_KEY = ["match_id", "event_id", "fingerprint"]


def assign_runs(events: DataFrame) -> DataFrame:
    """Add ``run_no`` (1-based, ordered by start time) and ``runs``, the match's run count.

    ``placed_by`` records how each event was assigned to its run:

    * ``only_run``: no event id in the match has multiple versions, so it was sent once;
    * ``sequence``: the event starts or continues the run;
    * ``time``: it continues no run, so it goes to the latest run that started before it;
    * ``vacancy``: it has no timestamp, and the run is missing its id in its phase;
    * ``default``: no rule applies, so it falls back to the first run.
    """
    hashed = events.withColumns(
        {
            "fingerprint": F.xxhash64(*schemas.EVENT.names),
            "second": F.unix_seconds("event_time"),
        }
    )
    observations = hashed.filter("event_id >= 1").select(
        "match_id", *OBSERVATION_COLUMNS
    )
    reloaded = materialize(_find_reloaded_matches(observations), "reloaded-matches")
    versions = materialize(
        observations.join(reloaded, "match_id", "left_semi").distinct(), "versions"
    )
    timed = materialize(
        assign_segments(versions.filter("second != 0")), "stretched-events"
    )
    segments = materialize(_assign_chains_to_runs(build_segment_chains(timed)), "runs")
    assignments = union_all(
        [
            timed.join(segments, ["match_id", "stretch"]).select(
                *_VERSION_KEY, "run_no", "placed_by"
            ),
            _assign_untimed_events(versions.filter("second = 0"), segments),
        ]
    )

    run_counts = segments.groupBy("match_id").agg(F.max("run_no").alias("runs"))
    reloaded_events = (
        join_skewed_to_aggregate(
            hashed, reloaded.join(run_counts, "match_id", "left"), ["match_id"]
        )
        .join(assignments, _VERSION_KEY, "left")
        .fillna({"placed_by": "default"})
    )
    single_run_events = events.join(reloaded, "match_id", "left_anti")
    return (
        union_all([reloaded_events, single_run_events])
        .fillna({"run_no": 1, "runs": 1, "placed_by": "only_run"})
        .select(*events.columns, "run_no", "runs", "placed_by")
    )


def filter_latest_runs(events: DataFrame) -> DataFrame:
    """Return the events of each match's latest run, as if every reload overwrote the match."""
    return assign_runs(events).filter("run_no = runs").select(*events.columns)


def _find_reloaded_matches(observations: DataFrame) -> DataFrame:
    has_multiple_versions = (F.min("fingerprint") != F.max("fingerprint")).alias(
        "differs"
    )
    event_ids = observations.groupBy("match_id", "event_id").agg(has_multiple_versions)
    return event_ids.filter("differs").select("match_id").distinct()


def _assign_chains_to_runs(segments: DataFrame) -> DataFrame:
    """Number the chains that start a run, and assign every other chain to the preceding run.

    A chain starts a run if its first id is at most ``NEAR_ID_THRESHOLD``, which allows for lost
    events, and its event count exceeds that id.
    """
    chain_key = ["match_id", "origin"]
    first_id = F.col("origin.event_id")
    chains = segments.groupBy(*chain_key).agg(F.sum("size").alias("size"))
    is_orphan = (first_id > NEAR_ID_THRESHOLD) | (F.col("size") <= first_id)
    by_start = OrderedGroups(["match_id"], ["second", "stray", "fingerprint"])
    flagged = chains.select(
        *chain_key, "origin.second", "origin.fingerprint", is_orphan.alias("stray")
    )
    with_run_counts = by_start.running_sums(
        by_start.cut_hot_groups(flagged), opened=F.expr("int(NOT stray)")
    )
    chain_runs = with_run_counts.select(
        *chain_key,
        F.greatest("opened", F.lit(1)).alias("run_no"),
        F.when(F.col("stray"), "time").otherwise("sequence").alias("placed_by"),
    )
    return segments.join(chain_runs, chain_key)


def _assign_untimed_events(untimed: DataFrame, segments: DataFrame) -> DataFrame:
    """Assign events with no timestamp to a run missing their id, in their phase or the next."""
    phase = F.col("stretch.phase_number").cast("long") - F.col("phases_back")
    id_gaps = (
        segments.filter("after_gap")
        .withColumn("phases_back", F.explode(F.array(F.lit(0), F.lit(1))))
        .groupBy(
            "match_id",
            (F.col("stretch.event_id") - 1).alias("event_id"),
            phase.alias("phase_number"),
        )
        .agg(F.min(F.struct("phases_back", "run_no")).alias("best"))
    )
    matched = join_skewed_to_aggregate(
        untimed, id_gaps, ["match_id", "event_id", "phase_number"]
    )
    return matched.select(
        *_VERSION_KEY, "best.run_no", F.lit("vacancy").alias("placed_by")
    )
