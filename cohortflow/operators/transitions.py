"""Build the model's transitions table: release rates per offence and post-release transitions."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.conventions import (
    CAP_MONTHS,
    PRISON,
    RELEASE,
    RELEASE_FULL,
    RETURN_RATE,
    RETURN_SHARES,
)
from cohortflow.functions.dates import month_index
from cohortflow.operators.life_tables import duration_histogram, release_hazard
from cohortflow.operators.shaping import explode_structs, make_struct


class Edge(NamedTuple):
    """A transition between compartments after ``compartment_duration`` months.

    ``total_population`` is the share of the compartment that makes the transition.
    """

    compartment: str
    outflow_to: str
    total_population: float
    compartment_duration: int


def build_return_schedule(
    return_rate: float = RETURN_RATE,
    shares: Sequence[tuple[int, float]] = RETURN_SHARES,
) -> tuple[Edge, ...]:
    """Build edges where ``return_rate`` of released people return to prison and the rest never do.

    ``shares`` contains (months since release, share of returns) pairs. The shares are not
    normalized, and the defaults sum to 1.01.
    """
    horizon = max(months for months, _ in shares)
    return (
        *(
            Edge(RELEASE, PRISON, round(return_rate * share, 12), months)
            for months, share in shares
        ),
        Edge(RELEASE, RELEASE_FULL, round(1.0 - return_rate, 12), horizon),
        Edge(RELEASE_FULL, RELEASE_FULL, 1.0, horizon),
    )


RETURN_SCHEDULE = build_return_schedule()
NO_RETURN_SCHEDULE = (Edge(RELEASE, RELEASE, 1.0, 1),)


def as_transitions(life_table: DataFrame) -> DataFrame:
    """Convert a life table to prison-to-release edges in the model's transitions schema."""
    return life_table.select(
        F.lit(PRISON).alias("compartment"),
        F.lit(RELEASE).alias("outflow_to"),
        F.col("hazard").alias("total_population"),
        F.col("duration").alias("compartment_duration"),
        "crime_type",
    )


def _explode_schedule(schedule: Sequence[Edge]) -> Column:
    return explode_structs(*(make_struct(**edge._asdict()) for edge in schedule))


def schedule_per_offence(
    offences: DataFrame, schedule: Sequence[Edge] = RETURN_SCHEDULE
) -> DataFrame:
    """Repeat a fixed schedule for each ``crime_type`` row."""
    return offences.select(_explode_schedule(schedule), "crime_type")


def compute_expected_returns(
    stays: DataFrame, schedule: Sequence[Edge] = RETURN_SCHEDULE
) -> DataFrame:
    """Apply the schedule to actual releases to get ``expected_returns`` per month and offence."""
    return_step = (F.col("released_step") + F.col("compartment_duration")).alias(
        "time_step"
    )
    return (
        stays.where(F.col("released_on").isNotNull())
        .groupBy("crime_type", month_index("released_on").alias("released_step"))
        .count()
        .select("*", _explode_schedule(schedule))
        .where(F.col("outflow_to") == PRISON)
        .groupBy(return_step, "crime_type")
        .agg(
            F.sum(F.col("count") * F.col("total_population")).alias("expected_returns")
        )
    )


def absorbing_rows(offences: DataFrame) -> DataFrame:
    """Return one self-loop edge per ``crime_type`` row, making release an absorbing state."""
    return schedule_per_offence(offences, NO_RETURN_SCHEDULE)


def append_transitions(base_edges: DataFrame, extra_edges: DataFrame) -> DataFrame:
    """Union two transitions tables by column name, keeping duplicates."""
    return base_edges.unionByName(extra_edges)


def build_transitions(
    histogram: DataFrame, schedule: Sequence[Edge] = RETURN_SCHEDULE
) -> DataFrame:
    """Build the transitions table from exit counts per offence and duration."""
    life_table = release_hazard(histogram)
    # Each offence has one terminal row. Taking the keys from it reuses the life table's shuffle.
    offences = life_table.where(F.col("exits") == F.col("at_risk"))
    return append_transitions(
        as_transitions(life_table), schedule_per_offence(offences, schedule)
    )


def transitions(
    stays: DataFrame, cap: int = CAP_MONTHS, schedule: Sequence[Edge] = RETURN_SCHEDULE
) -> DataFrame:
    """Build each offence's release hazard by month of stay, plus the return schedule."""
    return build_transitions(duration_histogram(stays, cap=cap), schedule)


def transitions_absorbing(stays: DataFrame, cap: int = CAP_MONTHS) -> DataFrame:
    """Build each offence's release hazard by month of stay, with release as an absorbing state."""
    return transitions(stays, cap, NO_RETURN_SCHEDULE)
