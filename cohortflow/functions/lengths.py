"""Column expressions for release dates, length of stay and sentence length."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortflow.conventions import CAP_MONTHS, LIFE, LIFE_RELEASE, NONE
from cohortflow.functions.dates import parse_date
from cohortflow.functions.text import ColumnOrName, as_column

# Matches a sentence term such as "3Y 6M 0D". Terms use 30-day months.
TERM_PATTERN = r"\A\d{1,3}Y \d{1,3}M \d{1,3}D\z"
TERM_DAYS_PER_MONTH = 30
TERM_DAYS_PER_YEAR = 360
LIFE_YEARS = 100


def fallback_on_token(
    text: ColumnOrName, fallback: ColumnOrName, token: str = NONE
) -> Column:
    """Return ``fallback`` where ``text`` equals ``token``, otherwise ``text``."""
    text = as_column(text)
    return F.when(text == token, as_column(fallback)).otherwise(text)


def replace_token(
    text: ColumnOrName, token: str = LIFE, value: str = str(LIFE_RELEASE)
) -> Column:
    """Replace an exact ``token`` match with ``value``; by default, ``LIFE`` with a far-future date."""
    return fallback_on_token(text, F.lit(value), token)


def projected_release(
    conditional: ColumnOrName = "conditional_release_date",
    earliest: ColumnOrName = "earliest_release_date",
) -> Column:
    """Return the projected release date, or null if there is none.

    ``NONE`` falls back to the earliest release date before ``LIFE`` is resolved, so a life
    sentence is recognized in either column.
    """
    return parse_date(replace_token(fallback_on_token(conditional, earliest)))


def end_date(actual: ColumnOrName, projected: ColumnOrName) -> Column:
    """Return the actual release date if present, else the projected one, regardless of status."""
    return F.coalesce(actual, projected)


def stay_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of days from ``start`` to ``end``."""
    return F.datediff(end, start)


def stay_months(days: ColumnOrName) -> Column:
    """Convert days to months of 365/12 days, rounding up: 365 days gives 12 and 366 gives 13."""
    return F.ceil(as_column(days) * 12 / 365).cast("int")


def cap_duration(
    duration: ColumnOrName = "los_months", cap: int = CAP_MONTHS
) -> Column:
    """Limit a duration to ``cap``, preserving nulls."""
    duration = as_column(duration)
    return F.when(duration > cap, cap).otherwise(duration)


def term_days(text: ColumnOrName) -> Column:
    """Convert a term like ``3Y 6M 0D`` to days using 30-day months, or return null if invalid."""
    text = as_column(text)
    years, months, days = (
        F.substring_index(F.substring_index(text, unit, 1), " ", -1).try_cast("int")
        for unit in "YMD"
    )
    total_days = years * TERM_DAYS_PER_YEAR + months * TERM_DAYS_PER_MONTH + days
    return F.when(text.rlike(TERM_PATTERN), total_days)


def sentence_days(text: ColumnOrName) -> Column:
    """Convert a sentence to days like :func:`term_days`, treating ``LIFE`` as 100 years."""
    life_days = LIFE_YEARS * TERM_DAYS_PER_YEAR
    return F.when(as_column(text) == LIFE, life_days).otherwise(term_days(text))
