"""Data quality checks for raw records: date formats, inconsistencies and duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.conventions import LIFE, NONE, RELEASED_STATUSES
from cohortflow.functions.dates import parse_date
from cohortflow.functions.lengths import term_days
from cohortflow.functions.offences import CHARGE_SLOTS
from cohortflow.functions.text import is_non_empty, or_blank
from cohortflow.operators.cleaning import (
    add_derived_columns,
    is_in_custody,
    is_valid_stay,
)
from cohortflow.operators.shaping import explode_structs, make_struct
from cohortflow.schemas import DATE_COLUMNS, DATE_OR_TOKEN_COLUMNS


def profile_date_columns(records: DataFrame) -> DataFrame:
    """Profile the value formats and date range of each date column, per yearly file."""
    column_structs = [
        make_struct(column_name=name, text=or_blank(name))
        for name in DATE_COLUMNS + DATE_OR_TOKEN_COLUMNS
    ]
    text = F.col("text")
    is_date = F.col("day").isNotNull()
    return (
        records.select("source_year", explode_structs(*column_structs))
        .withColumn("day", parse_date(text))
        .groupBy("source_year", "column_name")
        .agg(
            F.count_if(text == "").alias("blanks"),
            F.count_if(is_date & text.contains("/")).alias("slash_dates"),
            F.count_if(is_date & ~text.contains("/")).alias("iso_dates"),
            F.count_if(text == NONE).alias("none_tokens"),
            F.count_if(text == LIFE).alias("life_tokens"),
            F.count_if(~is_date & ~text.isin("", NONE, LIFE)).alias("unreadable"),
            F.min("day").alias("min_date"),
            F.max("day").alias("max_date"),
        )
    )


def _consistency_rules() -> dict[str, Column]:
    """Map rule names to violation conditions. A comparison with null is not a violation."""
    admitted = F.col("admitted")
    last_received = F.col("last_received")
    released_on = F.col("released_on")
    max_days = F.col("max_days")
    has_first, has_second, has_third, has_fourth = (
        is_non_empty(class_col) for _, class_col in CHARGE_SLOTS
    )
    min_exceeds_max = (F.col("min_sentence") == LIFE) | (F.col("min_days") > max_days)
    has_released_status = F.col("custody_status").isin(*RELEASED_STATUSES)
    return {
        "released_before_received": released_on < admitted,
        "current_before_original": last_received < admitted,
        "born_after_received": F.col("born") > admitted,
        "held_after_release": is_in_custody() & (released_on > last_received),
        "released_without_date": has_released_status & released_on.isNull(),
        "min_above_max": max_days.isNotNull() & min_exceeds_max,
        "hidden_charge": (~has_second & (has_third | has_fourth))
        | (~has_third & has_fourth),
        "unclassed_lead": ~has_first & (has_second | has_third | has_fourth),
    }


def contradictory_records(records: DataFrame) -> DataFrame:
    """Return one row per record and violated ``rule`` on dates, status, sentences or charges."""
    parsed = add_derived_columns(records).withColumns(
        {
            "born": parse_date("dob"),
            "min_days": term_days("min_sentence"),
            "max_days": term_days("max_sentence"),
        }
    )
    violated_rules = F.array(
        *(
            F.when(is_violated, name)
            for name, is_violated in _consistency_rules().items()
        )
    )
    violations = parsed.select(
        "record_id", "source_year", F.explode(violated_rules).alias("rule")
    )
    return violations.where(F.col("rule").isNotNull())


def repeated_records(records: DataFrame) -> DataFrame:
    """The records filed more than once: copies, different versions, years, and stays among them.

    Versions are told apart by a 128-bit fingerprint of their content, so that sixteen bytes a
    row cross the shuffle in place of the whole record.
    """
    content_cols = [
        or_blank(F.col(name).cast("string"))
        for name in records.columns
        if name not in ("record_id", "source_year")
    ]
    hash_cols = [
        F.xxhash64(F.lit(seed), *content_cols).alias(f"fingerprint{seed}")
        for seed in (0, 1)
    ]
    versions = (
        add_derived_columns(records)
        .groupBy("record_id", *hash_cols)
        .agg(
            F.count("*").alias("copies"),
            F.min("source_year").alias("first_year"),
            F.max("source_year").alias("last_year"),
            F.count_if(is_valid_stay()).alias("stays"),
        )
    )
    return (
        versions.groupBy("record_id")
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
            F.min("first_year").alias("first_year"),
            F.max("last_year").alias("last_year"),
            F.sum("stays").alias("stays"),
        )
        .where(F.col("copies") > 1)
    )


def latest_filings(records: DataFrame) -> DataFrame:
    """Deduplicate by ``record_id``, keeping the latest source year, then the latest release date.

    The remaining columns break ties, so the result is deterministic regardless of row order.
    """
    tiebreak_cols = [
        name for name in records.columns if name not in ("record_id", "source_year")
    ]
    filing = F.struct(
        "source_year",
        parse_date("latest_release_date").alias("_released"),
        *tiebreak_cols,
    )
    grouped = records.select("record_id", filing.alias("filing")).groupBy("record_id")
    latest = grouped.agg(F.max("filing").alias("filing")).select(
        "record_id", "filing.*"
    )
    return latest.select(records.columns)
