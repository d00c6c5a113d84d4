"""Validation, cross-table consistency checks and run comparison for the three model tables.

The checks depend only on the model tables, so they also work on published output.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.conventions import PRISON, RECENT_YEARS, RETURN_RATE, get_time_steps
from cohortflow.operators.model_tables import ModelTables, union_model_tables
from cohortflow.operators.outflows import missing_steps

# The model can still run if these rules fail; any other violation invalidates its results.
WARNING_RULES = ("single_length_curve",)


def _offence_validation_rules() -> dict[str, Column]:
    """Map rule names to violation conditions, aggregated over an offence's distinct table keys."""
    value = F.col("value")
    is_transition = F.col("table_name") == "transitions"
    is_release = is_transition & (F.col("compartment") == PRISON)
    upper_bound = F.when(is_transition, 1.0).otherwise(float("inf"))
    target = F.coalesce(F.nullif("outflow_to", F.lit("")), "compartment")
    source = F.when(is_transition, F.col("compartment"))
    return {
        "repeated_key": F.max("copies") > 1,
        "impossible_value": F.bool_or(value.isNull() | ~value.between(0, upper_bound)),
        "dead_end": F.array_size(
            F.array_except(F.collect_set(target), F.collect_set(source))
        )
        > 0,
        "open_curve": F.max_by(value, F.when(is_release, F.col("step"))) < 1,
        "single_length_curve": F.count_if(is_release) == 1,
    }


def check_model_tables(tables: ModelTables) -> DataFrame:
    """Return one row per violated ``rule`` and ``subject`` (offence or month), with ``is_error``.

    - ``repeated_key``: a table has duplicate rows for the same edge and month.
    - ``impossible_value``: a count is negative or null, or a rate is outside [0, 1].
    - ``dead_end``: people are in, or enter, a compartment with no outgoing transition.
    - ``open_curve``: the final release rate is below 1, so some people never leave prison.
    - ``missing_month``: a month is missing from the outflows.
    - ``single_length_curve``: everyone leaves in the same month, as with a misspelt offence.
    """
    violated_rules = F.array(
        *(
            F.when(is_violated, name)
            for name, is_violated in _offence_validation_rules().items()
        )
    )
    offence_violations = (
        union_model_tables(tables)
        .groupBy("crime_type", "table_name", "compartment", "outflow_to", "step")
        .agg(F.count("*").alias("copies"), F.max("total_population").alias("value"))
        .groupBy("crime_type")
        .agg(violated_rules.alias("rules"))
        .select(F.explode(F.array_compact("rules")), "crime_type")
    )
    month_violations = missing_steps(tables.outflows).select(
        F.lit("missing_month"), "month_label"
    )
    violations = offence_violations.union(month_violations).toDF("rule", "subject")
    return violations.withColumn("is_error", ~F.col("rule").isin(*WARNING_RULES))


def steady_state_check(
    tables: ModelTables, years: range = RECENT_YEARS, rate: float = RETURN_RATE
) -> DataFrame:
    """Compare each offence's population with recent admissions times mean stay (Little's law).

    ``rate`` is the return rate that was used to discount the outflows.
    """
    months = F.col("compartment_duration")
    value = F.col("total_population")
    preceding_window = (
        Window.partitionBy("crime_type")
        .orderBy(months)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    mean_stay = (
        tables.transitions.where(F.col("compartment") == PRISON)
        .withColumn(
            "reaching",
            F.coalesce(F.product(1 - value).over(preceding_window), F.lit(1.0)),
        )
        .groupBy("crime_type")
        .agg(F.sum(months * value * F.col("reaching")).alias("mean_months"))
    )
    time_steps = get_time_steps(years)
    mean_admissions = (
        tables.outflows.where(F.col("time_step").between(time_steps[0], time_steps[-1]))
        .groupBy("crime_type")
        .agg(
            (F.sum(value) / (1.0 - rate) / len(time_steps)).alias("monthly_admissions")
        )
    )
    population = tables.total_population.select("crime_type", value.alias("population"))
    implied_population = F.col("monthly_admissions") * F.col("mean_months")
    return (
        mean_stay.join(mean_admissions, "crime_type", "left")
        .join(population, "crime_type", "left")
        .fillna(0, ["monthly_admissions", "population"])
        .select(
            "crime_type",
            "mean_months",
            "monthly_admissions",
            implied_population.alias("implied_population"),
            "population",
            F.try_divide("population", implied_population).alias("ratio"),
        )
    )


def compare_steady_states(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two :func:`steady_state_check` results with a full outer join on offence.

    ``implied_change`` is the long-run population change implied by the new admissions and stays.
    """
    metrics = ("mean_months", "monthly_admissions", "population")
    metric_cols = [
        F.col(f"{side}.{name}").alias(f"{name}_{side}")
        for name in metrics
        for side in ("before", "after")
    ]
    change = F.zeroifnull("after.implied_population") - F.zeroifnull(
        "before.implied_population"
    )
    joined = before.alias("before").join(after.alias("after"), "crime_type", "full")
    return joined.select("crime_type", *metric_cols, change.alias("implied_change"))
