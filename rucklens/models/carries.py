"""Model the probability that a carry crosses the gain line.

The model is additive in log-odds: a field zone baseline, plus corrections for the length band,
the width band and the carrier. Each correction is shrunk according to its factor's between-group
variance, so a factor without signal has no effect, and an unseen value is treated as average.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rucklens.functions import zones
from rucklens.functions.kpis import GAIN_LINE, percent
from rucklens.toolkit.scratch import materialize

LOCATION_FACTORS = ("length_band", "width_band")
FACTORS = (*LOCATION_FACTORS, "player_id")

# A single Newton step is only accurate locally, so corrections are clipped to this bound.
_MAX_CORRECTION = 3.0


def carry_attempts(events: DataFrame, pitch: zones.Pitch = zones.PITCH) -> DataFrame:
    """Return gain-line attempts with the model's features and the ``crossed`` label."""
    return events.filter(GAIN_LINE.is_attempt()).withColumns(
        {
            "crossed": GAIN_LINE.is_success(),
            "field_zone": zones.field_zone(pitch),
            "length_band": zones.bin_index(
                zones.team_relative_x(pitch), zones.PITCH_LENGTH, 10
            ),
            "width_band": zones.bin_index(
                zones.team_relative_y(pitch), zones.PITCH_WIDTH, 8
            ),
        }
    )


@dataclass(frozen=True)
class CarryModel:
    """Additive log-odds model with a lookup table of ``effect`` values for each factor."""

    effects: Mapping[str, DataFrame]

    @classmethod
    def fit(cls, carries: DataFrame, factors: Sequence[str] = FACTORS) -> "CarryModel":
        """Fit the model on the output of :func:`carry_attempts`, scanning it once."""
        return cls.fit_counts(_aggregate_carry_counts(carries, factors), factors)

    @classmethod
    def fit_counts(cls, counts: DataFrame, factors: Sequence[str]) -> "CarryModel":
        """Fit the model on ``carries`` and ``wins`` aggregated by field zone and ``factors``."""
        odds = (F.sum("wins") + 1) / (F.sum("carries") - F.sum("wins") + 1)
        zone_effects = counts.groupBy("field_zone").agg(F.log(odds).alias("effect"))
        effects = {"field_zone": materialize(zone_effects, "carry-effects")}
        for factor in factors:
            corrections = _newton_corrections(cls(effects).score(counts), factor)
            effects[factor] = materialize(corrections, "carry-effects")
        return cls(effects)

    def score(self, carries: DataFrame) -> DataFrame:
        """Add the predicted ``probability`` of crossing; 0.5 if the training set was empty."""
        scored = carries.withColumn("log_odds", F.lit(0.0))
        for factor, effects in self.effects.items():
            scored = (
                scored.join(effects, factor, "left")
                .withColumn("log_odds", F.col("log_odds") + F.zeroifnull("effect"))
                .drop("effect")
            )
        probability = 1 / (1 + F.exp(-_clip(F.col("log_odds"), 30.0)))
        return scored.select(*carries.columns, probability.alias("probability"))


def score_with_holdout(events: DataFrame, is_holdout: Column) -> DataFrame:
    """Train on the carries outside the holdout set, then score every carry."""
    carries = carry_attempts(events).withColumn("held_out", is_holdout)
    return CarryModel.fit(carries.filter(~F.col("held_out"))).score(carries)


def gain_line_over_expected(events: DataFrame) -> DataFrame:
    """Compare each player's gain-line wins with an average carrier's from the same locations."""
    counts = _aggregate_carry_counts(carry_attempts(events), FACTORS)
    model = CarryModel.fit_counts(counts, LOCATION_FACTORS)
    carries, wins = F.sum("carries"), F.sum("wins")
    expected = F.sum(F.col("carries") * F.col("probability"))
    return (
        model.score(counts)
        .groupBy("player_id")
        .agg(
            carries.alias(GAIN_LINE.attempts),
            wins.alias(GAIN_LINE.successes),
            expected.alias("expected_wins"),
            percent(wins - expected, carries).alias("points_over_expected"),
        )
    )


def _aggregate_carry_counts(carries: DataFrame, factors: Sequence[str]) -> DataFrame:
    counts = carries.groupBy("field_zone", *factors).agg(
        F.count("*").alias("carries"), F.count_if("crossed").alias("wins")
    )
    return materialize(counts, "carry-counts")


def _newton_corrections(scored_counts: DataFrame, factor: str) -> DataFrame:
    """Compute one regularised Newton step on the residuals for each value of ``factor``."""
    expected = F.col("carries") * F.col("probability")
    groups = scored_counts.groupBy(factor).agg(
        F.sum(F.col("wins") - expected).alias("surplus"),
        F.sum(expected * (1 - F.col("probability"))).alias("variance"),
    )
    residual = F.col("surplus")
    variance = F.col("variance")
    excess_variance = F.sum(residual * residual / variance - 1) / F.sum(variance)
    prior_variance = groups.agg(F.greatest(excess_variance, F.lit(0.0))).scalar()
    step = residual * F.col("spread") / (1 + variance * F.col("spread"))
    return groups.withColumn("spread", prior_variance).select(
        factor, _clip(step, _MAX_CORRECTION).alias("effect")
    )


def _clip(value: Column, bound: float) -> Column:
    return F.greatest(F.lit(-bound), F.least(value, F.lit(bound)))
