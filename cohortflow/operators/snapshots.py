"""Relabel, compare and build time series from population snapshots saved by earlier runs.

``snapshots`` has one row per ``export_id`` and offence. Export IDs increase over time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.conventions import MODEL_START_STEP
from cohortflow.operators.joins import skew_aware_join
from cohortflow.operators.numbering import number_by_key
from cohortflow.operators.series import fill_step_gaps, forward_fill
from cohortflow.operators.shaping import explode_structs, make_struct
from cohortflow.session import materialize


def restamp_population(
    population: DataFrame, time_step: int = MODEL_START_STEP
) -> DataFrame:
    """Overwrite the snapshots' ``time_step`` without recomputing the counts."""
    return population.withColumn("time_step", F.lit(time_step))


def monthly_population_series(snapshots: DataFrame) -> DataFrame:
    """Resample irregular snapshots to a monthly series per offence from each month's latest export.

    ``observed`` is 0 if the snapshot lacks the offence and null if the month has no snapshot.
    ``filled`` is the forward-filled observation, and ``from_step`` is the month it came from.
    """
    latest_exports = materialize(
        snapshots.groupBy("time_step").agg(F.max("export_id").alias("export_id"))
    )
    # The set stays small: it has at most one element per calendar month.
    snapshot_months = latest_exports.agg(F.collect_set("time_step")).scalar()
    counts = skew_aware_join(
        snapshots, latest_exports, ["time_step", "export_id"], "left_semi"
    ).select("crime_type", "time_step", "total_population")
    has_snapshot = F.array_contains(snapshot_months, F.col("time_step"))
    series = fill_step_gaps(
        counts, ["crime_type"], "time_step", last=F.array_max(snapshot_months)
    ).select(
        "crime_type",
        "time_step",
        F.when(has_snapshot, F.col("total_population")).alias("observed"),
        F.when(has_snapshot, F.col("total_population")).alias("filled"),
        F.when(has_snapshot, F.col("time_step")).alias("from_step"),
    )
    return forward_fill(series, ["filled", "from_step"], ["crime_type"], "time_step")


def _get_adjacent_exports(snapshots: DataFrame) -> DataFrame:
    """Return each ``export_id`` with its ``previous`` and ``next`` ID, or null if there is none."""
    exports = number_by_key(snapshots.select("export_id").distinct(), ["export_id"])

    def shift_exports(offset: int, output_col: str) -> DataFrame:
        return exports.select(F.col("row_no") + offset, "export_id").toDF(
            "row_no", output_col
        )

    return (
        exports.join(shift_exports(1, "previous"), "row_no", "left")
        .join(shift_exports(-1, "next"), "row_no", "left")
        .drop("row_no")
    )


def compare_population_exports(snapshots: DataFrame) -> DataFrame:
    """Return the offences ``added``, ``removed`` or ``changed`` between consecutive exports."""
    export_id = F.col("export_id")
    count = F.col("total_population")
    comparison_rows = explode_structs(
        make_struct(
            export_id=export_id,
            previous_export_id=F.col("previous"),
            before=None,
            after=count,
        ),
        make_struct(
            export_id=F.col("next"),
            previous_export_id=export_id,
            before=count,
            after=None,
        ),
    )
    before = F.col("count_before")
    after = F.col("count_after")
    change_type = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    group_cols = ["export_id", "crime_type", "previous_export_id"]
    return (
        skew_aware_join(
            snapshots, materialize(_get_adjacent_exports(snapshots)), ["export_id"]
        )
        .select("crime_type", comparison_rows)
        .dropna(subset=["export_id", "previous_export_id"])
        .groupBy(*group_cols)
        .agg(F.max("before").alias("count_before"), F.max("after").alias("count_after"))
        .where(~before.eqNullSafe(after))
        .select(*group_cols, change_type.alias("kind"), before, after)
        .withColumn("difference", F.zeroifnull(after) - F.zeroifnull(before))
    )
