"""Column expressions for parsing dates and computing month indexes."""

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from datetime import date
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortflow.conventions import BASE_YEAR
from cohortflow.functions.text import ColumnOrName, as_column, is_non_empty

DATE_FORMATS = ("M/D/YYYY", "YYYY-MM-DD")
MICROS_PER_DAY = 86_400_000_000

# Regex for each date format token. Time fields are validated but not captured.
FORMAT_FIELDS = {
    "YYYY": r"(?!0000)(\d{4})",
    "YY": r"(\d\d)",
    "MM": r"(\d\d)",
    "M": r"(\d\d?)",
    "DD": r"(\d\d)",
    "D": r"(\d\d?)",
    "hh": r"(?:[01]\d|2[0-3])",
    "mm": r"[0-5]\d",
    "ss": r"[0-5]\d",
}


@cache
def date_rewrites(formats: tuple[str, ...]) -> list[tuple[str, str]]:
    """Build regex (pattern, replacement) pairs that normalize dates to year-month-day order.

    Non-matching text is rewritten to a string that cannot be cast to a date. Formats with
    different separators cannot match the same text, so they share one pattern.
    """
    format_groups = defaultdict(list)
    separator_counts = Counter()
    for date_format in formats or [""]:
        tokens = re.findall(f"{'|'.join(FORMAT_FIELDS)}|.", date_format)
        if sorted(token[0] for token in tokens if token[0] in "YMD") != ["D", "M", "Y"]:
            raise ValueError(
                f"a date format needs one year, month and day: {date_format!r}"
            )
        separators = "".join(token for token in tokens if token not in FORMAT_FIELDS)
        format_groups[
            separator_counts[separators], "20" if "YY" in tokens else ""
        ].append(tokens)
        separator_counts[separators] += 1
    rewrites = []
    for (_, century), token_lists in sorted(format_groups.items()):
        patterns = (
            "".join(FORMAT_FIELDS.get(t) or re.escape(t) for t in fmt)
            for fmt in token_lists
        )
        captures = list(
            enumerate(
                (t[0] for fmt in token_lists for t in fmt if t[0] in "YMD"), start=1
            )
        )
        backrefs = (
            "".join(f"${group}" for group, field in captures if field == part)
            for part in "YMD"
        )
        rewrites.append(
            (rf"(?s)\A(?:{'|'.join(patterns)}|.*)\z", century + "-".join(backrefs))
        )
    return rewrites


def parse_date(
    column: ColumnOrName, strict: bool = False, formats: Sequence[str] = DATE_FORMATS
) -> Column:
    """Parse a date using the first of ``formats`` that fits the entire string, or return null.

    A format consists of :data:`FORMAT_FIELDS` tokens and literal separators. ``M`` and ``D`` allow
    a missing leading zero, and ``YY`` maps to 2000-2099. Nonexistent dates and values with leading
    or trailing spaces are invalid. With ``strict``, invalid values fail the job, but empty strings
    still return null. With the default formats, date columns pass through unchanged.
    """
    text = as_column(column).cast("string")
    candidates = [
        F.regexp_replace(F.when(text != "", text), *rewrite).try_cast("date")
        for rewrite in date_rewrites(tuple(formats))
    ]
    if strict:
        parse_error = F.raise_error(F.concat(F.lit("not a date: "), text))
        candidates.append(F.when(is_non_empty(text), parse_error))
    return F.coalesce(*candidates)


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = F.unix_micros(timestamp)
    days = (micros - F.pmod(micros, MICROS_PER_DAY)) / MICROS_PER_DAY
    return F.date_from_unix_date(days.cast("int"))


def month_index(date_col: ColumnOrName, base_year: int = BASE_YEAR) -> Column:
    """Return a date's month index: 1 for January of ``base_year``, 0 or less for earlier months."""
    return F.month(date_col) + (F.year(date_col) - base_year) * 12


def month_start(step: ColumnOrName, base_year: int = BASE_YEAR) -> Column:
    """Convert a month index to the first day of that month. Inverse of :func:`month_index`."""
    return F.add_months(F.lit(date(base_year, 1, 1)), as_column(step) - 1)


def month_label(date_col: ColumnOrName) -> Column:
    """Format a date as month and year without zero padding, e.g. ``3/2018``."""
    return F.concat_ws("/", F.month(date_col), F.year(date_col))


def age_on(birth_date: ColumnOrName, as_of: date) -> Column:
    """Return the age in completed years on ``as_of``, or null if the birth date is later."""
    is_before_birthday = (
        F.month(birth_date) * 100 + F.day(birth_date) > as_of.month * 100 + as_of.day
    )
    age = as_of.year - F.year(birth_date) - is_before_birthday.cast("int")
    return F.when(as_column(birth_date) <= as_of, age)
