"""Build the population model's three input tables from a single scan of the records."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.conventions import CAP_MONTHS, RETURN_RATE, SNAPSHOT_STEP
from cohortflow.functions.lengths import cap_duration
from cohortflow.operators.cleaning import (
    funnel_aggregates,
    add_derived_columns,
    is_in_custody,
    is_valid_stay,
)
from cohortflow.operators.outflows import (
    SAVED_OUTFLOW_COLUMNS,
    as_outflows,
    fill_missing_steps,
    build_outflows,
)
from cohortflow.operators.population import as_population
from cohortflow.operators.transitions import (
    NO_RETURN_SCHEDULE,
    build_return_schedule,
    build_transitions,
)
from cohortflow.session import materialize

FUNNEL_STEPS = ("raw_rows", "first_admissions", "known_offence", "stays")


class ModelTables(NamedTuple):
    """Input tables for the population model."""

    outflows: DataFrame
    transitions: DataFrame
    total_population: DataFrame


@dataclass(frozen=True)
class BaseCounts:
    """Small aggregates used to derive every model table, plus the cleaning funnel."""

    funnel: DataFrame
    admissions: DataFrame
    histogram: DataFrame
    custody: DataFrame


def compute_base_counts(
    records: DataFrame,
    length_col: str = "los_months",
    cap: int = CAP_MONTHS,
    store: bool = True,
) -> BaseCounts:
    """Count raw records by admission month and by capped ``length_col`` in a single scan.

    Only the aggregates are materialized, since caching the cleaned stays for each table would store
    one row per record. If ``store`` is false, nothing is written and each use rescans the input.
    """
    by_month = ["crime_type", "time_step"]
    by_duration = ["crime_type", "duration"]
    counts = (
        add_derived_columns(records)
        .withColumn("duration", F.when(is_valid_stay(), cap_duration(length_col, cap)))
        .groupingSets([by_month, by_duration], "crime_type", "time_step", "duration")
        .agg(
            (F.grouping("duration") == 1).alias("is_monthly"),
            F.count_if(is_valid_stay() & is_in_custody()).alias("held"),
            *funnel_aggregates(),
        )
    )
    if store:
        counts = materialize(counts)
    monthly_counts = counts.where(F.col("is_monthly"))
    duration_counts = counts.where(~F.col("is_monthly"))
    stay_count = F.col("stays")
    return BaseCounts(
        funnel=monthly_counts.agg(
            *(F.zeroifnull(F.sum(step)).alias(step) for step in FUNNEL_STEPS)
        ),
        admissions=monthly_counts.where(stay_count > 0).select(
            "time_step", "crime_type", stay_count.alias("admissions")
        ),
        histogram=duration_counts.where(stay_count > 0).select(
            *by_duration, stay_count.alias("exits")
        ),
        custody=duration_counts.where(F.col("held") > 0)
        .groupBy("crime_type")
        .agg(F.sum("held").alias("population")),
    )


def build_model_inputs(
    counts: BaseCounts, rate: float = RETURN_RATE, time_step: int = SNAPSHOT_STEP
) -> ModelTables:
    """Build the model tables, assuming a fraction ``rate`` of released people return."""
    return ModelTables(
        build_outflows(counts.admissions, rate),
        build_transitions(counts.histogram, build_return_schedule(rate)),
        as_population(counts.custody, time_step),
    )


def build_undiscounted_inputs(
    counts: BaseCounts, rate: float = RETURN_RATE, time_step: int = SNAPSHOT_STEP
) -> ModelTables:
    """Like :func:`build_model_inputs`, but with undiscounted outflows in the saved schema."""
    undiscounted = as_outflows(fill_missing_steps(counts.admissions)).select(
        *SAVED_OUTFLOW_COLUMNS
    )
    return build_model_inputs(counts, rate, time_step)._replace(outflows=undiscounted)


def build_no_return_inputs(
    counts: BaseCounts, time_step: int = SNAPSHOT_STEP
) -> ModelTables:
    """Build the model tables assuming no returns: outflows are unadjusted and release is final."""
    return ModelTables(
        as_outflows(counts.admissions).select(*SAVED_OUTFLOW_COLUMNS),
        build_transitions(counts.histogram, NO_RETURN_SCHEDULE),
        as_population(counts.custody, time_step),
    )


def union_model_tables(tables: ModelTables) -> DataFrame:
    """Union the three tables in long format, with ``table_name`` identifying the source."""

    def align_schema(table_name: str, df: DataFrame, step_col: str) -> DataFrame:
        return df.select(
            F.lit(table_name).alias("table_name"),
            "compartment",
            "outflow_to",
            F.col(step_col).alias("step"),
            "crime_type",
            F.col("total_population").cast("double"),
        )

    population = tables.total_population.withColumn("outflow_to", F.lit(""))
    return (
        align_schema("outflows", tables.outflows, "time_step")
        .unionByName(
            align_schema("transitions", tables.transitions, "compartment_duration")
        )
        .unionByName(align_schema("total_population", population, "time_step"))
    )
