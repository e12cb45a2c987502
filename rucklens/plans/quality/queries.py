"""Checks for duplicate, missing, unknown and out-of-range data in the event log and dimensions."""

from pyspark.sql import DataFrame, SparkSession

from rucklens.operators import clubs, marts, quality, reloads
from rucklens.sources.inputs import Inputs


def set_piece_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each event's logged set-piece flag with the flag derived from its event type."""
    return quality.flag_set_pieces(Inputs(spark, data_dir).events).select(
        "match_id",
        "event_id",
        "event_time",
        "event_type",
        "logged_flag",
        "is_set_piece",
        "differs",
    )


def duplicate_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate event IDs within a match, which indicate a reload without a reset."""
    return quality.duplicate_event_ids(Inputs(spark, data_dir).events)


def event_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing event IDs in each match."""
    return quality.find_event_id_gaps(Inputs(spark, data_dir).events)


def outcome_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and expected distributions of outcomes and gain-line results."""
    return quality.outcome_profile(Inputs(spark, data_dir).events)


def event_domain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that violate each tagging rule and the matches affected."""
    return quality.audit_value_domains(Inputs(spark, data_dir).events)


def dimension_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the player and match dimensions for unknown, duplicate and unreferenced keys."""
    inputs = Inputs(spark, data_dir)
    return quality.audit_dimensions(inputs.events, inputs.players, inputs.matches)


def miscredited_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players whose events are attributed to a side other than their club's."""
    inputs = Inputs(spark, data_dir)
    return clubs.miscredited_players(inputs.events, inputs.players, inputs.matches)


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile zone mart totals with stored event counts per match, explaining any difference."""
    inputs = Inputs(spark, data_dir)
    return quality.reconcile_mart_counts(inputs.events, inputs.players)


def reloaded_run_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event to its load run so that individual runs can be kept or removed."""
    return reloads.assign_runs(Inputs(spark, data_dir).events)


def latest_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the player mart from each match's latest run to avoid double-counting reloads."""
    inputs = Inputs(spark, data_dir)
    return marts.player_match_metrics(
        reloads.filter_latest_runs(inputs.events), inputs.players
    )
