"""Backfill month-end populations since the snapshot, both as known at the time and as revised."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.conventions import SNAPSHOT_STEP
from cohortflow.functions.dates import month_index, utc_day
from cohortflow.operators.cleaning import clean_stays, filter_in_custody
from cohortflow.operators.series import fill_step_gaps, cumulative_window
from cohortflow.operators.shaping import explode_structs, make_struct
from cohortflow.operators.updates import with_custody_offence
from cohortflow.session import Scratch
from cohortflow.sources.tables import read_parquet

VIEWS = ("total_population", "known_then")


def _clamped_month_index(timestamp_col: str, first_step: int) -> Column:
    return F.greatest(month_index(utc_day(timestamp_col)), F.lit(first_step))


def _compute_monthly_deltas(
    records: DataFrame, updates: DataFrame, first_step: int
) -> DataFrame:
    """Compute each view's net population change per offence and month.

    The first month includes the opening population. For each record, updates are deduplicated to
    the latest per view and month, and baseline rows are aggregated per offence. A window then
    tracks the record across months, which avoids replaying its history for every month.
    """
    changed_step = _clamped_month_index("changed_at", first_step)
    arrived_step = _clamped_month_index("arrived_at", first_step)
    view_steps = zip(VIEWS, (changed_step, F.greatest(changed_step, arrived_step)))
    latest_updates = (
        with_custody_offence(updates)
        .select(
            "*",
            explode_structs(
                *(make_struct(view=view, time_step=step) for view, step in view_steps)
            ),
        )
        .groupBy("record_id", "view", "time_step")
        .agg(F.max(F.struct("changed_at", "update_id", "crime_type")).alias("update"))
    )
    baseline = (
        filter_in_custody(clean_stays(records))
        .groupBy("record_id", "crime_type")
        .count()
        .withColumn("view", F.explode(F.lit(list(VIEWS))))
    )
    record_window = Window.partitionBy("record_id", "view").orderBy(
        F.asc_nulls_last("time_step")
    )
    preceding_frame, cumulative_frame = (
        record_window.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0)
    )
    is_baseline = F.col("update").isNull()
    transitions = latest_updates.unionByName(baseline, allowMissingColumns=True).select(
        "view",
        F.coalesce("count", F.lit(1)).alias("people"),
        F.coalesce("time_step", F.lit(first_step)).alias("enters"),
        F.coalesce("time_step", F.min("time_step").over(cumulative_frame)).alias(
            "leaves"
        ),
        *(
            F.when(is_baseline, F.col("crime_type"))
            .otherwise(F.max("update").over(frame)["crime_type"])
            .alias(name)
            for name, frame in (
                ("entering", cumulative_frame),
                ("leaving", preceding_frame),
            )
        ),
    )
    deltas = explode_structs(
        make_struct(
            time_step=F.col("enters"),
            crime_type=F.col("entering"),
            change=F.col("people"),
        ),
        make_struct(
            time_step=F.col("leaves"),
            crime_type=F.col("leaving"),
            change=-F.col("people"),
        ),
    )
    totals = (
        F.sum(F.expr(f"if(view = '{view}', change, 0)")).alias(view) for view in VIEWS
    )
    return (
        transitions.select("view", deltas)
        .dropna()
        .groupBy("crime_type", "time_step")
        .agg(*totals)
    )


def backfill_population_snapshots(
    records: DataFrame,
    updates: DataFrame,
    destination: str,
    first_step: int = SNAPSHOT_STEP,
) -> DataFrame:
    """Write and return the monthly custody population per offence, through the feed's last month.

    ``total_population`` applies all changes made by month end, while ``known_then`` applies only
    those that had also arrived by then. The table at ``destination`` is partitioned by
    ``time_step``. A run overwrites every partition in its range, including months that now have
    no rows, and leaves other partitions untouched.
    """
    update_step = F.greatest(
        _clamped_month_index("changed_at", first_step),
        _clamped_month_index("arrived_at", first_step),
    )
    last_step = updates.select(
        F.coalesce(F.max(update_step), F.lit(first_step))
    ).first()[0]
    running_totals = {
        view: F.sum(view).over(cumulative_window(["crime_type"], "time_step"))
        for view in VIEWS
    }
    deltas = _compute_monthly_deltas(records, updates, first_step)
    snapshots = (
        fill_step_gaps(deltas, ["crime_type"], "time_step", last=last_step)
        .withColumns(running_totals)
        .where(F.greatest(*VIEWS) > 0)
    )
    with Scratch() as scratch:
        snapshots, metrics = scratch.keep_measured(
            snapshots, steps=F.collect_set("time_step")
        )
        writer = snapshots.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("time_step").parquet(destination)
        # Dynamic partition overwrite skips months with no rows, so clear their stale data here.
        empty_df = snapshots.limit(0).drop("time_step")
        for step in set(range(first_step, last_step + 1)) - set(metrics["steps"]):
            empty_df.write.mode("overwrite").parquet(f"{destination}/time_step={step}")
    stored_df = read_parquet(records.sparkSession, destination, snapshots.schema)
    backfilled_df = stored_df.where(F.col("time_step").between(first_step, last_step))
    return backfilled_df.select("time_step", "crime_type", *VIEWS)
