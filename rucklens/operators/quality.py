"""Data quality checks for the stored tables.

The tables enforce no constraints. These checks only report issues and never delete data.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from rucklens import schemas
from rucklens.functions import events as vocabulary
from rucklens.functions.kpis import percent
from rucklens.functions.zones import PITCH_LENGTH, PITCH_WIDTH
from rucklens.toolkit.combine import create_literal_df, union_all
from rucklens.toolkit.joins import join_skewed_to_aggregate
from rucklens.toolkit.ordered import OrderedGroups
from rucklens.toolkit.scratch import materialize

# Expected distributions in percent, keyed by (measure, event type).
EXPECTED_SHARES = {
    ("gain_line", "carry"): {"1": 55, "0": 25, "-1": 20},
    ("outcome", "offload"): {"success": 72, "fail": 28},
    ("outcome", "tackle"): {"success": 84, "fail": 16},
    ("outcome", "lineout"): {"success": 78, "fail": 22},
    ("outcome", "scrum"): {"success": 78, "fail": 22},
    ("outcome", "carry"): {"success": 70, "fail": 20, "turnover": 10},
    ("outcome", "pass"): {"success": 70, "fail": 20, "turnover": 10},
    ("outcome", "ruck"): {"success": 70, "fail": 20, "turnover": 10},
    ("outcome", "kick"): {"success": 70, "fail": 20, "turnover": 10},
}

_EXPECTED_SHARE_SCHEMA = schemas.schema(
    measure=StringType(),
    event_type=StringType(),
    category=StringType(),
    share=DoubleType(),
)

# Event ids are packed into 64-bit bitmap words; each match's words are sorted in blocks of 65,536.
_WORD_BITS = 6
_BLOCK_BITS = 16


def flag_set_pieces(events: DataFrame) -> DataFrame:
    """Derive ``is_set_piece`` from the event type and flag mismatches with the logged value."""
    derived = vocabulary.set_piece_flag(F.col("event_type"))
    return events.withColumnRenamed("is_set_piece", "logged_flag").withColumns(
        {"is_set_piece": derived, "differs": derived != F.col("logged_flag")}
    )


def duplicate_event_ids(events: DataFrame) -> DataFrame:
    """Find event ids that occur more than once in a match. Exact duplicates count as one version.

    Rows with the same id and time are compared by a 64-bit hash of their remaining columns, so
    only four numbers are shuffled per event instead of the full row.
    """
    key_columns = "match_id", "event_id", "event_time"
    value_columns = [name for name in schemas.EVENT.names if name not in key_columns]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    content_hash = F.xxhash64(*value_columns, *map(F.isnull, value_columns))
    versions = events.groupBy(*key_columns, content_hash).count()
    id_stats = versions.groupBy("match_id", "event_id").agg(
        F.sum("count").alias("copies"),
        F.count("*").alias("versions"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
    return id_stats.filter("copies > 1")


def find_event_id_gaps(events: DataFrame) -> DataFrame:
    """Find ranges of missing event ids between 1 and each match's maximum id.

    Ids are packed into a bitmap map-side, reducing the shuffle by up to 64x: bit ``b`` of the
    ``mask`` for ``word`` index ``w`` is set when id ``64 * w + b`` is present.
    """
    word = F.shiftright("event_id", _WORD_BITS).alias("word")
    mask = F.bit_or(F.expr("shiftleft(1L, int(event_id & 63))")).alias("mask")
    bitmap = events.filter("event_id >= 1").groupBy("match_id", word).agg(mask)
    groups = OrderedGroups(["match_id"], ["word"])
    word_pairs = groups.with_previous(
        groups.cut(bitmap, F.shiftright("word", _BLOCK_BITS)), "word", "mask"
    )

    # A gap can only end at a set bit whose preceding bit is unset or in another word.
    is_contiguous = F.expr(
        "mask = -1 AND previous_mask <=> -1 AND previous_word <=> word - 1"
    )
    run_starts = (
        word_pairs.filter(~is_contiguous)
        .selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .filter("getbit(mask & ~shiftleft(mask, 1), bit) = 1")
    )
    run_start_id = F.shiftleft("word", _WORD_BITS) + F.col("bit")
    lower_bits = F.expr("mask & ~shiftleft(-1L, bit)")
    previous_id = F.coalesce(
        _max_id_in_word(F.col("word"), lower_bits),
        _max_id_in_word(F.col("previous_word"), F.col("previous_mask")),
        F.lit(0),
    )
    gaps = run_starts.select(
        "match_id",
        (previous_id + 1).alias("gap_start"),
        (run_start_id - 1).alias("gap_end"),
    )
    return gaps.selectExpr("*", "gap_end - gap_start + 1 AS missing").filter(
        "missing > 0"
    )


def outcome_profile(
    events: DataFrame,
    expected: Mapping[tuple[str, str], Mapping[str, float]] = EXPECTED_SHARES,
) -> DataFrame:
    """Compare the observed outcome and gain-line distributions with the ``expected`` ones."""
    group_keys = ["measure", "event_type"]
    gain = F.when(F.col("event_type") == "carry", F.col("gain_line")).alias("gain")
    observed_df = (
        events.groupBy("event_type", "outcome", gain)
        .count()
        .withColumn("gain_line", F.col("gain").cast("string"))
        .unpivot(
            ["event_type", "count"], ["outcome", "gain_line"], "measure", "category"
        )
        .filter(F.col("category").isNotNull())
    )
    expected_rows = [
        (*key, *share) for key, shares in expected.items() for share in shares.items()
    ]
    expected_df = create_literal_df(
        events.sparkSession, _EXPECTED_SHARE_SCHEMA, expected_rows
    )
    category_counts = materialize(
        union_all([observed_df, expected_df])
        .groupBy(*group_keys, "category")
        .agg(
            F.zeroifnull(F.sum("count")).alias("events"),
            F.max("share").alias("expected"),
        ),
        "outcome-counts",
    )
    totals = category_counts.groupBy(*group_keys).agg(F.sum("events").alias("total"))
    return join_skewed_to_aggregate(category_counts, totals, group_keys).select(
        *group_keys,
        "category",
        "events",
        F.zeroifnull(percent(F.col("events"), F.col("total"))).alias("observed_pct"),
        F.col("expected").alias("expected_pct"),
    )


def get_validation_rules() -> dict[str, Column]:
    """Return the predicates that a valid event must satisfy, keyed by rule name."""
    event_type = F.col("event_type")
    gain_line = F.col("gain_line")
    known_types = vocabulary.OPEN_PLAY + vocabulary.SET_PIECES + vocabulary.PENALTIES
    return {
        "event_type": event_type.isin(*known_types),
        "outcome": F.col("outcome").isin(*vocabulary.OUTCOMES),
        "turnover": ~vocabulary.is_turnover()
        | event_type.isin(*vocabulary.CONTESTED_EVENT_TYPES),
        "gain_line": F.when(event_type == "carry", gain_line.between(-1, 1)).otherwise(
            gain_line == 0
        ),
        "x_coord": F.col("x_coord").between(0, PITCH_LENGTH),
        "y_coord": F.col("y_coord").between(0, PITCH_WIDTH),
        "minute": F.col("minute").between(1, vocabulary.LAST_MINUTE),
        "half": F.col("half").isin(1, 2),
        "team_id": vocabulary.has_known_side(),
        "phase_number": F.col("phase_number") >= 1,
    }


def audit_value_domains(
    events: DataFrame, rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """Count violations and affected matches per rule, evaluating all rules in a single pass."""
    rules = rules or get_validation_rules()
    per_match = events.groupBy(F.col("match_id").alias("_match")).agg(
        *(F.count_if(~is_valid).alias(name) for name, is_valid in rules.items())
    )
    findings = [
        F.struct(
            F.lit(name).alias("rule"),
            F.zeroifnull(F.sum(name)).alias("violations"),
            F.count_if(F.col(name) > 0).alias("matches_affected"),
        )
        for name in rules
    ]
    return per_match.agg(F.array(*findings).alias("findings")).select(
        F.inline("findings")
    )


def audit_dimensions(
    events: DataFrame, players: DataFrame, matches: DataFrame
) -> DataFrame:
    """Report player and match ids that are missing, duplicated or unused in their dimension."""
    return _audit_ids(events, players, "player").union(
        _audit_ids(events, matches, "match")
    )


def reconcile_mart_counts(events: DataFrame, players: DataFrame) -> DataFrame:
    """Reconcile stored event counts with the mart totals for each match.

    Events of unknown players are dropped, and each extra roster row duplicates a player's events.
    """
    counts = events.groupBy("match_id", "player_id").agg(F.count("*").alias("events"))
    roster = players.groupBy("player_id").agg(F.count("*").alias("listings"))
    stored_count = F.col("events")
    roster_count = F.zeroifnull("listings")
    return (
        join_skewed_to_aggregate(counts, roster, ["player_id"], "left")
        .groupBy("match_id")
        .agg(
            F.sum(stored_count).alias("stored_events"),
            F.sum(F.when(roster_count == 0, stored_count).otherwise(0)).alias(
                "dropped_events"
            ),
            F.sum(stored_count * F.greatest(roster_count - 1, F.lit(0))).alias(
                "surplus_events"
            ),
            F.sum(stored_count * roster_count).alias("mart_events"),
        )
    )


def _audit_ids(events: DataFrame, dimension: DataFrame, entity: str) -> DataFrame:
    key = F.col(f"{entity}_id").alias("id")
    event_count = F.col("used")
    dimension_count = F.col("listed")
    referenced_ids = events.groupBy(key).agg(F.count("*").alias("used"))
    dimension_ids = dimension.groupBy(key).agg(F.count("*").alias("listed"))
    issues = referenced_ids.join(dimension_ids, "id", "full").select(
        "id",
        F.when(dimension_count.isNull(), event_count).alias(f"unknown_{entity}"),
        F.when(dimension_count > 1, dimension_count).alias(f"repeated_{entity}"),
        F.when(event_count.isNull(), dimension_count).alias(f"unused_{entity}"),
    )
    findings = issues.unpivot("id", None, "issue", "row_count").filter(
        "row_count IS NOT NULL"
    )
    return findings.select("issue", "id", "row_count")


def _max_id_in_word(word: Column, mask: Column) -> Column:
    """Return the highest id in a bitmap word's ``mask``, or null if no bits are set."""
    return F.when(
        mask != 0, F.shiftleft(word, _WORD_BITS) + (F.length(F.bin(mask)) - 1)
    )
