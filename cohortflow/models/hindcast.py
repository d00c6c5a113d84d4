"""A back-test of the population model's main assumption: one release curve for all years."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.conventions import CAP_MONTHS, SNAPSHOT_STEP
from cohortflow.functions.dates import month_index
from cohortflow.functions.lengths import cap_duration
from cohortflow.operators.shaping import explode_structs, make_struct

ENTERS, LEAVES, LASTS = range(3)
SERIES_COLUMN_TYPES = {
    "time_step": "int",
    "population": "bigint",
    "modelled_population": "double",
}


def hindcast_population(stays: DataFrame, last_step: int = SNAPSHOT_STEP) -> DataFrame:
    """Return each offence's historical ``population`` and the one its pooled release curve implies.

    The modelled population applies the curve to actual admissions, so the two diverge where stays
    were longer or shorter than in the pooled data. Rounding also contributes: an actual stay ends
    in the month of its end date, whereas the model uses its duration rounded up to whole months and
    capped. The UDF receives only monthly counts per offence, never individual stays.
    """

    # Nested functions are pickled by value, so the package need not be installed on the executors.
    def compute_offence_series(
        event: np.ndarray, month: np.ndarray, count: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        steps = np.arange(month[event == ENTERS].min(), last_step + 1)

        def count_by_month(event_type: int, start: int, length: int) -> np.ndarray:
            return np.bincount(
                month[event == event_type] - start, count[event == event_type], length
            )[:length]

        admissions, exits = (
            count_by_month(event_type, steps[0], len(steps))
            for event_type in (ENTERS, LEAVES)
        )
        duration_counts = count_by_month(LASTS, 1, CAP_MONTHS)
        survival_curve = duration_counts[::-1].cumsum()[::-1] / duration_counts.sum()
        modelled = np.convolve(admissions, survival_curve)[: len(steps)]
        return (
            steps.astype("int32"),
            (admissions - exits).cumsum().astype("int64"),
            modelled,
        )

    @F.pandas_udf(
        ", ".join(
            f"{name} array<{dtype}>" for name, dtype in SERIES_COLUMN_TYPES.items()
        )
    )
    def population_series_udf(
        event: pd.Series, month: pd.Series, count: pd.Series
    ) -> pd.DataFrame:
        return pd.DataFrame(
            map(compute_offence_series, event, month, count),
            columns=list(SERIES_COLUMN_TYPES),
        )

    step = F.col("time_step")
    events = explode_structs(
        make_struct(event=ENTERS, month=step),
        make_struct(event=LEAVES, month=month_index("end_date")),
        make_struct(event=LASTS, month=cap_duration()),
    )
    return (
        stays.select("crime_type", events)
        .groupBy("crime_type", "event", "month")
        .count()
        .groupBy("crime_type")
        .agg(
            F.collect_list(F.struct("event", "month", "count")).alias("counts"),
            F.min(F.when(F.col("event") == ENTERS, F.col("month"))).alias("first_step"),
        )
        .where(F.col("first_step") <= last_step)
        .withColumn(
            "series",
            population_series_udf("counts.event", "counts.month", "counts.count"),
        )
        .select("crime_type", "series.*")
        .select("crime_type", F.inline(F.arrays_zip(*SERIES_COLUMN_TYPES)))
    )
