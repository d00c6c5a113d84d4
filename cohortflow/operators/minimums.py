"""Compare stays with the mandatory minimum sentence for their offence.

The ``minimums`` lookup table has one row per offence key ``crime``, with ``mm`` in years. Zero is
a valid minimum and 100 means life. Offences missing from the lookup have a null (unknown) minimum.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.conventions import YEARS
from cohortflow.functions.lengths import LIFE_YEARS, TERM_DAYS_PER_YEAR, sentence_days
from cohortflow.functions.text import normalize_text
from cohortflow.operators.cleaning import is_in_custody
from cohortflow.operators.edit_distance import join_within_edits
from cohortflow.operators.joins import skew_aware_join
from cohortflow.operators.life_tables import compute_span_hazard
from cohortflow.operators.offences import offence_frequency
from cohortflow.session import materialize


def _key_by_offence(minimums: DataFrame) -> DataFrame:
    return minimums.select(F.col("crime").alias("crime_type"), "mm")


def attach_minimums(df: DataFrame, minimums: DataFrame) -> DataFrame:
    """Add ``mm`` with a left join on ``crime_type``. No rows are dropped or duplicated."""
    joined = skew_aware_join(df, _key_by_offence(minimums), ["crime_type"], "left")
    return joined.select(*df.columns, "mm")


def minimum_coverage(stays: DataFrame, minimums: DataFrame) -> DataFrame:
    """Classify each offence key in either input as ``listed``, ``unlisted`` or ``unused``."""
    counts = stays.groupBy("crime_type").agg(
        F.count("*").alias("stays"), F.count_if(is_in_custody()).alias("in_custody")
    )
    coverage = (
        F.when(F.col("stays").isNull(), "unused")
        .when(F.col("mm").isNull(), "unlisted")
        .otherwise("listed")
    )
    return (
        counts.join(_key_by_offence(minimums), "crime_type", "full")
        .select("crime_type", coverage.alias("coverage"), "mm", "stays", "in_custody")
        .fillna(0, ["stays", "in_custody"])
    )


def find_nearest_lookup_keys(
    offences: DataFrame, minimums: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Fuzzy match each ``crime_type`` to the closest lookup key within ``max_edits``, if any.

    Matching ignores spaces and ASCII case. Ties are broken by the smallest key.
    """
    candidates = join_within_edits(
        offences.select("crime_type", normalize_text("crime_type").alias("written")),
        minimums.select("crime", "mm", normalize_text("crime").alias("listed")),
        "written",
        "listed",
        max_edits,
    )
    closest_match = F.min(
        F.struct("distance", F.col("crime").alias("suggestion"), "mm")
    )
    best_matches = candidates.groupBy("crime_type").agg(closest_match.alias("best"))
    return best_matches.select(
        "crime_type", "best.suggestion", "best.distance", "best.mm"
    )


def suggest_minimum_keys(
    stays: DataFrame, minimums: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Suggest the closest lookup key for each unlisted offence, or null if none matches."""
    unlisted = materialize(offence_frequency(stays)).join(
        _key_by_offence(minimums), "crime_type", "left_anti"
    )
    return unlisted.join(
        find_nearest_lookup_keys(unlisted, minimums, max_edits), "crime_type", "left"
    )


def sentences_at_minimum(stays: DataFrame, minimums: DataFrame) -> DataFrame:
    """Count minimum sentences below, at and above each offence's positive mandatory minimum."""
    imposed_days = F.col("given")
    required_days = F.col("mm") * TERM_DAYS_PER_YEAR

    def count_stays_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    share = F.try_divide(
        count_stays_if(imposed_days == required_days),
        count_stays_if(imposed_days.isNotNull()),
    )
    return (
        stays.groupBy("crime_type", "min_sentence")
        .count()
        .withColumn("given", sentence_days("min_sentence"))
        .join(_key_by_offence(minimums).where(F.col("mm") > 0), "crime_type")
        .groupBy("crime_type", "mm")
        .agg(
            count_stays_if(imposed_days < required_days).alias("below_minimum"),
            count_stays_if(imposed_days == required_days).alias("at_minimum"),
            count_stays_if(imposed_days > required_days).alias("above_minimum"),
            count_stays_if(imposed_days.isNull()).alias("unreadable"),
            share.alias("share_at_minimum"),
        )
    )


def bed_days_under_minimum(
    stays: DataFrame, minimums: DataFrame, years: range = YEARS
) -> DataFrame:
    """Sum total bed days and those within a mandatory minimum, per calendar year and offence."""
    stay_periods = stays.select("crime_type", "admitted", "end_date", "los_days")
    required_days = F.floor(F.greatest("mm", F.lit(0.0)) * 365)
    first_year = F.greatest(F.year("admitted"), F.lit(years[0]))
    last_year = F.least(F.year(F.date_sub("end_date", 1)), F.lit(years[-1]))
    stay_years = (
        attach_minimums(stay_periods, minimums)
        .where(first_year <= last_year)
        .withColumn(
            "minimum_ends",
            F.date_add("admitted", F.least(required_days, "los_days").cast("int")),
        )
        .withColumn("calendar_year", F.explode(F.sequence(first_year, last_year)))
    )

    def days_in_year_before(end_col: str) -> Column:
        year_start, next_year_start = (
            F.make_date(F.col("calendar_year") + offset, F.lit(1), F.lit(1))
            for offset in (0, 1)
        )
        return F.greatest(
            F.datediff(
                F.least(end_col, next_year_start), F.greatest("admitted", year_start)
            ),
            F.lit(0),
        )

    return (
        stay_years.groupBy("calendar_year", "crime_type")
        .agg(
            F.sum(days_in_year_before("end_date")).alias("bed_days"),
            F.sum(days_in_year_before("minimum_ends")).alias("mandatory_days"),
        )
        .withColumn("mandatory_share", F.col("mandatory_days") / F.col("bed_days"))
    )


def hazard_around_minimum(
    stays: DataFrame,
    minimums: DataFrame,
    months_before: int = 12,
    months_after: int = 24,
) -> DataFrame:
    """Compute the release hazard per offence class and month relative to the end of the minimum.

    Offences with a zero, unknown or life minimum are excluded.
    """
    minimum_months = F.ceil(F.col("mm") * 12).cast("int")
    spans = (
        attach_minimums(
            stays.select("crime_type", "crime_class", "los_months"), minimums
        )
        .where((F.col("mm") > 0) & (F.col("mm") < LIFE_YEARS))
        .withColumn("span_start", F.greatest(1 - minimum_months, F.lit(-months_before)))
        .withColumn("span_end", F.col("los_months") - minimum_months)
    )
    return compute_span_hazard(
        spans, ["crime_class"], "months_past", months_after, exits=F.lit(True)
    )


def early_releases(stays: DataFrame, minimums: DataFrame) -> DataFrame:
    """Return stays that ended in an actual release before the mandatory minimum was served."""
    released = stays.where(F.col("released_on").isNotNull()).select(
        "record_id", "crime_type", "admitted", "end_date", "los_days"
    )
    return attach_minimums(released, minimums).where(
        F.col("los_days") < F.col("mm") * 365
    )
