"""Person-level custody history: returns after release, offence transitions and custody spells.

Rows are aggregated to distinct days per person before any per-person window is applied. This
limits skew: even if a third of all records share a placeholder id, its window partition is bounded
by the number of calendar days rather than the number of records.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.lengths import stay_days, stay_months
from cohortflow.operators.cleaning import add_derived_columns, is_valid_stay
from cohortflow.operators.shaping import explode_structs, make_struct
from cohortflow.operators.survival import kaplan_meier

# Releases on or before this date have three full years of follow-up.
FOLLOW_UP_CUTOFF_DATE = date(2017, 12, 31)
FOLLOW_UP_DAYS = 1095
# The yearly files contain no new commitments after this date.
LAST_FILING_DATE = date(2020, 12, 31)


def _drop_null_person_ids(df: DataFrame) -> DataFrame:
    return df.where(F.col("person_id").isNotNull())


def is_follow_up_release(until: date = FOLLOW_UP_CUTOFF_DATE) -> Column:
    """Check for a valid stay with a person id, released by ``until``. Requires derived columns."""
    return (
        is_valid_stay()
        & F.col("person_id").isNotNull()
        & (F.col("released_on") <= until)
    )


def compute_days_to_return(
    records: DataFrame,
    group_cols: Sequence[str] = (),
    until: date = FOLLOW_UP_CUTOFF_DATE,
) -> DataFrame:
    """Compute ``releases`` and ``days_to_return`` per person, release date and ``group_cols``.

    A return is the person's next admission strictly after the release, on any of their records.
    Admissions and releases form one event timeline, so this as-of match needs no join.
    """

    def make_admission_event(event_date: Column) -> Column:
        return make_struct(
            day=event_date, is_release=False, **dict.fromkeys(group_cols)
        )

    release_event = make_struct(
        day=F.when(is_follow_up_release(until), F.col("released_on")),
        is_release=True,
        **{name: F.col(name) for name in group_cols},
    )
    events = explode_structs(
        make_admission_event(F.col("admitted")),
        make_admission_event(F.nullif("last_received", "admitted")),
        release_event,
    )
    later_events_window = (
        Window.partitionBy("person_id")
        .orderBy(F.desc("day"), F.desc("is_release"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    next_admission = F.min(F.when(~F.col("is_release"), F.col("day"))).over(
        later_events_window
    )
    return (
        add_derived_columns(_drop_null_person_ids(records))
        .select("person_id", events)
        .where(F.col("day").isNotNull())
        .groupBy("person_id", "day", "is_release", *group_cols)
        .agg(F.count("*").alias("releases"))
        .withColumn("days_to_return", F.datediff(next_admission, "day"))
        .where(F.col("is_release"))
        .select(
            "person_id",
            F.col("day").alias("released_on"),
            *group_cols,
            "releases",
            "days_to_return",
        )
    )


def observed_return_schedule(
    records: DataFrame, until: date = FOLLOW_UP_CUTOFF_DATE
) -> DataFrame:
    """Compute per-class shares of releases that return in year 1, 2, 3, or not within 3 years."""
    days_to_return = F.col("days_to_return")

    def release_share(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("releases")).otherwise(0)) / F.sum(
            "releases"
        )

    return (
        compute_days_to_return(records, ["crime_class"], until)
        .groupBy("crime_class")
        .agg(
            F.sum("releases").alias("releases"),
            *(
                release_share(F.ceil(days_to_return / 365) == year).alias(
                    f"share_{12 * year}"
                )
                for year in (1, 2, 3)
            ),
            release_share(
                days_to_return.isNull() | (days_to_return > FOLLOW_UP_DAYS)
            ).alias("share_none"),
        )
    )


def return_curve(records: DataFrame, as_of: date = LAST_FILING_DATE) -> DataFrame:
    """Estimate the return hazard and Kaplan-Meier survival per class and month since release.

    Releases with no return by ``as_of`` are right-censored at that date. Unlike the three-year
    schedule, this includes recent releases and extends beyond the third year.
    """
    follow_up_days = stay_days("released_on", F.lit(as_of))
    days_to_return = F.col("days_to_return")
    returns = F.when(days_to_return <= follow_up_days, F.col("releases")).otherwise(0)
    counts = (
        compute_days_to_return(
            records, ["crime_class"], until=as_of - timedelta(days=1)
        )
        .groupBy(
            "crime_class",
            stay_months(F.least(days_to_return, follow_up_days)).alias("duration"),
        )
        .agg(
            F.sum(returns).alias("returned"),
            F.sum(F.col("releases") - returns).alias("censored"),
        )
    )
    return kaplan_meier(counts, "crime_class", "returned")


def return_offence_matrix(stays: DataFrame) -> DataFrame:
    """Count offence-to-offence transitions between each person's consecutive stays.

    A person's stays with the same admission date are deduplicated to the smallest offence key.
    """
    person_window = Window.partitionBy("person_id").orderBy("admitted")
    return (
        _drop_null_person_ids(stays)
        .groupBy("person_id", "admitted")
        .agg(F.min("crime_type").alias("from_type"))
        .withColumn("to_type", F.lead("from_type").over(person_window))
        .where(F.col("to_type").isNotNull())
        .groupBy("from_type", "to_type")
        .agg(F.count("*").alias("moves"))
        .withColumn(
            "share",
            F.col("moves") / F.sum("moves").over(Window.partitionBy("from_type")),
        )
    )


def custody_spells(stays: DataFrame) -> DataFrame:
    """Merge each person's overlapping or adjacent stays into numbered spells (gaps and islands).

    A record can appear with several admission dates. It is counted only if it has no previous
    admission within the same spell, which gives a distinct count without collecting record ids.
    """
    record_window = Window.partitionBy("person_id", "record_id").orderBy("admitted")
    intervals = (
        _drop_null_person_ids(stays)
        .groupBy("person_id", "record_id", "admitted")
        .agg(F.max("end_date").alias("end_date"))
        .withColumn("also_admitted", F.lag("admitted").over(record_window))
        .groupBy("person_id", "admitted", "also_admitted")
        .agg(F.max("end_date").alias("end_date"), F.count("*").alias("filings"))
    )

    person_window = Window.partitionBy("person_id").orderBy("admitted", "also_admitted")
    running_window = person_window.rowsBetween(Window.unboundedPreceding, 0)
    prev_max_end = F.max("end_date").over(
        person_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_days = F.col("days_free")
    is_new_spell = gap_days.isNull() | (gap_days > 0)
    already_counted = F.col("also_admitted") >= F.col("spell_start")
    return (
        intervals.withColumn("days_free", F.datediff("admitted", prev_max_end))
        .withColumns(
            {
                "spell_no": F.count_if(is_new_spell).over(running_window).cast("int"),
                "spell_start": F.max(F.when(is_new_spell, F.col("admitted"))).over(
                    running_window
                ),
            }
        )
        .groupBy("person_id", "spell_no", "spell_start")
        .agg(
            F.max("end_date").alias("spell_end"),
            F.sum(F.when(already_counted, 0).otherwise(F.col("filings"))).alias(
                "records"
            ),
            F.max(F.when(is_new_spell, gap_days)).alias("days_free_before"),
        )
    )
