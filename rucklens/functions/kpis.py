"""KPI definitions. Each KPI is a ratio of successes to attempts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from rucklens.functions.events import SET_PIECES


@dataclass(frozen=True)
class Kpi:
    """A KPI's attempt and success predicates, and its output column names."""

    name: str
    attempted_when: str
    successful_when: str
    attempts: str
    successes: str
    pct: str

    def is_attempt(self) -> Column:
        """Return whether an event row counts as an attempt."""
        return F.expr(self.attempted_when)

    def is_success(self) -> Column:
        """Return whether an event row counts as a successful attempt."""
        return self.is_attempt() & F.expr(self.successful_when)

    def percentage(self) -> Column:
        """Compute the rounded success percentage from this KPI's count columns."""
        return success_pct(F.col(self.successes), F.col(self.attempts)).alias(self.pct)


GAIN_LINE = Kpi(
    name="gain_line",
    attempted_when="event_type = 'carry' AND gain_line >= -1 AND gain_line <= 1",
    successful_when="gain_line = 1",
    attempts="carry_attempts",
    successes="gain_line_wins",
    pct="gain_line_success_pct",
)
OFFLOAD = Kpi(
    name="offload",
    attempted_when="event_type = 'offload'",
    successful_when="outcome = 'success'",
    attempts="offload_attempts",
    successes="offload_successes",
    pct="offload_success_pct",
)
TACKLE = Kpi(
    name="tackle",
    attempted_when="event_type = 'tackle'",
    successful_when="outcome = 'success'",
    attempts="tackle_attempts",
    successes="tackle_successes",
    pct="tackle_completion_pct",
)
KPIS = (GAIN_LINE, OFFLOAD, TACKLE)
COUNT_COLUMNS = tuple(name for kpi in KPIS for name in (kpi.attempts, kpi.successes))

#: KPIs for the whole forward pack rather than an individual player.
SET_PIECE_KPIS = tuple(
    Kpi(
        name=event_type,
        attempted_when=f"event_type = '{event_type}'",
        successful_when="outcome = 'success'",
        attempts=f"{event_type}_attempts",
        successes=f"{event_type}_successes",
        pct=f"{event_type}_success_pct",
    )
    for event_type in SET_PIECES
)


def success_pct(successes: Column, attempts: Column) -> Column:
    """Return the success percentage rounded half-even to two decimals, or 0 with no attempts."""
    return F.when(
        attempts > 0, F.rint(percent(successes, attempts) * 100) / 100
    ).otherwise(0.0)


def percent(part: Column, total: Column) -> Column:
    """Return the unrounded percentage, or null if ``total`` is 0."""
    return F.try_divide(100.0 * part, total)


def to_basis_points(pct: Column) -> Column:
    """Convert a percentage to integer basis points, so sums do not depend on row order."""
    return F.rint(pct * 100).cast("long")


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """Compute a ratio to 25 decimal places for use as a sort key.

    Distinct fractions with denominators up to 3e12 get distinct keys, which doubles only
    guarantee up to about 1e8. The integer part is computed separately so large numerators fit.
    """
    quotient = F.call_function("div", numerator, denominator).cast("decimal(12, 0)")
    fraction = (numerator % denominator).cast("decimal(13, 0)") / denominator.cast(
        "decimal(24, 0)"
    )
    return quotient + fraction.cast("decimal(26, 25)")


def count_kpis(kpis: Sequence[Kpi] = KPIS) -> list[Column]:
    """Build aggregates that count each KPI's attempts and successes over event rows."""
    return [
        F.count_if(condition).alias(name)
        for kpi in kpis
        for name, condition in (
            (kpi.attempts, kpi.is_attempt()),
            (kpi.successes, kpi.is_success()),
        )
    ]


def sum_kpi_counts(kpis: Sequence[Kpi] = KPIS) -> list[Column]:
    """Build aggregates that sum the counts from :func:`count_kpis`."""
    return [
        F.sum(name).alias(name)
        for kpi in kpis
        for name in (kpi.attempts, kpi.successes)
    ]


def kpi_columns(kpis: Sequence[Kpi] = KPIS) -> list[Column | str]:
    """Return each KPI's attempts, successes and percentage columns, in report order."""
    return [
        column
        for kpi in kpis
        for column in (kpi.attempts, kpi.successes, kpi.percentage())
    ]


def unpivot_kpis() -> Column:
    """Build a generator that unpivots counts into ``kpi``, ``attempts`` and ``successes``."""
    rows = [
        (F.lit(kpi.name), F.col(kpi.attempts), F.col(kpi.successes)) for kpi in KPIS
    ]
    cells = [cell for row in rows for cell in row]
    return F.stack(F.lit(len(KPIS)), *cells).alias("kpi", "attempts", "successes")
