"""Tests that compare column expressions with plain Python on exhaustive or generated inputs."""

import itertools
import random
import re
from datetime import date

import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from cohortflow.conventions import CLASSES
from cohortflow.functions import csv_lines, dates, lengths, offences, text
from tests.awkward import INVALID_DATES, EXTREME_DATES
from tests.brute_force import day_of, fields_of
from tests.support import make_df, settings, collect_tuples


def evaluate(spark, expression, values):
    """Evaluate an expression on a ``value`` column and return the results in input order."""
    df = spark.createDataFrame(pa.table({"value": values}))
    return [
        result for (result,) in collect_tuples(df.select(expression.alias("result")))
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_date_accepts_only_valid_dates_in_default_formats(spark, ansi):
    inputs = (
        INVALID_DATES
        + EXTREME_DATES
        + ["1/1/+010", "1/1 /2010", "1//2010", "1/1/1/2010", "1-1-2010"]
    )
    for year, month, day in itertools.product(
        (1, 1900, 2000, 2019), range(14), range(33)
    ):
        inputs += [f"{month}/{day}/{year:04}", f"{month:02}/{day:02}/{year:04}"]
        inputs += [f"{year:04}-{month:02}-{day:02}", f"{year}-{month}-{day}"]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, dates.parse_date("value"), inputs) == list(
            map(day_of, inputs)
        )


def test_parse_date_passes_through_date_values(spark):
    inputs = [date(2018, 3, 4), date(1, 1, 1), None]
    assert evaluate(spark, dates.parse_date("value"), inputs) == inputs


def test_strict_parsing_allows_blanks_and_reports_invalid_values(spark):
    strict_expr = dates.parse_date("value", strict=True)
    assert evaluate(spark, strict_expr, ["3/4/2018", "", None]) == [
        date(2018, 3, 4),
        None,
        None,
    ]
    with pytest.raises(SparkRuntimeException, match="not a date: 2/30/2018"):
        evaluate(spark, strict_expr, ["2/30/2018"])


def test_months_are_numbered_from_january_2000(spark):
    inputs = [date(2000, 1, 31), date(1999, 12, 1), date(2021, 2, 28), date(1998, 3, 9)]
    index_expr = dates.month_index("value")
    assert evaluate(spark, index_expr, inputs) == [1, 0, 254, -21]
    assert evaluate(spark, dates.month_start(index_expr), inputs) == [
        day.replace(day=1) for day in inputs
    ]
    labels = ["1/2000", "12/1999", "2/2021", "3/1998"]
    assert evaluate(spark, dates.month_label("value"), inputs) == labels


def test_age_counts_completed_years(spark):
    birth_dates = [
        date(1981, 2, 28),
        date(1980, 2, 29),
        date(2021, 2, 28),
        date(2021, 3, 1),
        None,
    ]
    ages = evaluate(spark, dates.age_on("value", date(2021, 2, 28)), birth_dates)
    assert ages == [40, 40, 0, None, None]


def test_stay_months_matches_integer_arithmetic_over_full_date_range(spark):
    days_df = spark.range(1, 3_660_000).select(F.col("id").cast("int").alias("days"))
    assert days_df.where(
        lengths.stay_months("days") != F.expr("(days * 12 + 364) div 365")
    ).isEmpty()


def test_cap_duration_preserves_nulls(spark):
    capped = evaluate(spark, lengths.cap_duration("value"), [1, 360, 361, None])
    assert capped == [1, 360, 360, None]


def test_projected_release_resolves_none_before_life(spark):
    cases = {
        ("NONE", "1/2/2030"): date(2030, 1, 2),
        ("NONE", "LIFE"): date(2222, 2, 22),
        ("LIFE", "1/2/2030"): date(2222, 2, 22),
        ("NONE", "NONE"): None,
        ("", "1/2/2030"): None,
        (None, "1/2/2030"): None,
    }
    release_expr = lengths.projected_release(F.col("value")[0], F.col("value")[1])
    assert evaluate(spark, release_expr, list(map(list, cases))) == list(cases.values())


def test_sentence_terms_require_exact_format(spark):
    inputs = [
        "3Y 6M 15D",
        "000Y 0M 999D",
        "LIFE",
        "1000Y 0M 0D",
        "1y 0m 0d",
        "1Y 0M 0D\n",
        None,
    ]
    assert (
        evaluate(spark, lengths.term_days("value"), inputs) == [1275, 999] + [None] * 5
    )
    assert (
        evaluate(spark, lengths.sentence_days("value"), inputs)
        == [1275, 999, 36000] + [None] * 4
    )


def test_most_serious_offence_for_every_combination_of_classes(spark):
    combinations = list(itertools.product([*CLASSES, "", None], repeat=4))
    rows, expected = [], []
    for classes in combinations:
        rows.append(
            {f"class{slot}": crime_class for slot, crime_class in enumerate(classes, 1)}
        )
        rows[-1] |= {f"crime{slot}": f"SLOT {slot}" for slot in (1, 2, 3, 4)}
        candidates = [classes[0] or "", *itertools.takewhile(bool, classes[1:])]
        expected.append(
            (f"SLOT {candidates.index(min(candidates)) + 1}", min(candidates))
        )
    assert (
        collect_tuples(make_df(spark, rows).select(*offences.most_serious_offence()))
        == expected
    )


def test_offence_keys_are_deduplicated_sorted_and_skip_incomplete_slots(spark):
    row = {
        "crime1": "Z",
        "class1": "B",
        "crime2": "NO CLASS",
        "crime3": "A",
        "class3": "E",
    }
    rows = [row | {"crime4": "Z", "class4": "B"}, {"class1": "B"}]
    assert collect_tuples(
        make_df(spark, rows).select(offences.collect_offence_keys())
    ) == [(["A|E", "Z|B"],), ([],)]


def test_normalize_text_changes_only_spaces_and_ascii_case(spark):
    assert evaluate(spark, text.normalize_text("value"), [" a b\téß|z "]) == [
        "AB\téß|Z"
    ]


def test_csv_parsing_matches_reference_for_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in itertools.product('é", ', repeat=length)
    ]
    lines += ['😀"a"', '"a"😀', '😀,"😀",😀']
    fields_expr = F.transform(csv_lines.split_fields("value"), csv_lines.unquote)
    expected = list(map(fields_of, lines))
    assert evaluate(spark, fields_expr, lines) == expected
    field_counts = [fields and len(fields) for fields in expected]
    assert evaluate(spark, csv_lines.field_count("value"), lines) == field_counts


def test_very_long_lines_do_not_overflow_the_stack(spark):
    lines = ['"' + 'a""' * 200_000 + '",b', '"a",' * 200_000, '"' + 'a""' * 200_000]
    field_counts = evaluate(spark, F.array_size(csv_lines.split_fields("value")), lines)
    assert (
        field_counts
        == evaluate(spark, csv_lines.field_count("value"), lines)
        == [2, 200_001, None]
    )


@pytest.mark.parametrize("parts", [3, 10])
def test_blocking_keys_match_single_typos_but_not_unrelated_names(spark, parts):
    name = "VORQUILLE,ÄMBERTHA"
    typos = set()
    for i in range(len(name) + 1):
        prefix, suffix = name[:i], name[i:]
        typos |= {prefix + "#" + suffix, prefix + "#" + suffix[1:], prefix + suffix[1:]}
        typos.add(prefix + re.sub("^(.)(.)", r"\2\1", suffix))
    unrelated_name = "".join(random.Random(0).sample(name, len(name)))
    name_keys, candidate_keys = (
        text.typo_blocking_keys(col, parts) for col in (F.lit(name), "value")
    )
    overlaps = evaluate(
        spark, F.arrays_overlap(name_keys, candidate_keys), [*typos, unrelated_name]
    )
    assert overlaps == [True] * len(typos) + [False]


def test_parse_date_uses_first_format_that_yields_valid_date(spark):
    formats = [
        "M/D/YYYY",
        "YYYY-MM-DD hh:mm:ss",
        "YYYYMMDD",
        "M/D/YY",
        "D/M/YYYY",
        "D.M.YYYY",
    ]
    expected = {
        "2/3/2001": "2001-02-03",
        "13/3/2001": "2001-03-13",
        "2.3.2001": "2001-03-02",
        "2x3x2001": None,
        "2/29/00": "2000-02-29",
        "20010203": "2001-02-03",
        "00000203": None,
        "2001-02-03 23:59:59": "2001-02-03",
        "2001-02-03 24:00:00": None,
        "2001-02-03": None,
        "31/31/2001": None,
    }
    input_df = spark.range(1).select(F.explode(F.lit(list(expected))).alias("text"))
    date_expr = dates.parse_date("text", formats=formats).cast("string")
    assert dict(input_df.select("text", date_expr).collect()) == expected
