"""Test analyses on small synthetic datasets against hand-calculated results."""

import pytest

from cohortflow.models.hindcast import hindcast_population
from cohortflow.operators import (
    admissions,
    life_tables,
    minimums,
    people,
    scenarios,
    stay_lengths,
)
from cohortflow.operators.shaping import create_literal_df
from cohortflow.operators.survival import release_log_rank
from cohortflow.operators.transitions import append_transitions
from cohortflow.plans import flows
from cohortflow.sources.tables import read_stays
from tests.support import assert_rows_equal, make_df, record, make_stays, collect_tuples


@pytest.fixture
def one_year_minimum(spark):
    return create_literal_df(spark, [("THEFT|D", 1.0)], "crime string, mm double")


def select_transitions(transitions_df, compartment):
    compartment_df = transitions_df.where(transitions_df.compartment == compartment)
    return compartment_df.select(
        "crime_type", "outflow_to", "compartment_duration", "total_population"
    )


def test_log_rank(spark):
    # Day 10: 4 at risk (2 in the recent cohort), 1 release. Day 20: 3 at risk (2 recent), 2 releases.
    rows = [record("2005-01-01", days) for days in (10, 20)]
    rows += [record("2015-01-01", days) for days in (20, None)] + [
        record(crime1="ONLY RECENT")
    ]
    expected_releases = 1 / 2 + 2 * 2 / 3
    variance = 1 / 4 + 2 * (2 / 3) * (1 / 3) * (1 / 2)
    result_df = release_log_rank(make_stays(spark, rows))
    assert_rows_equal(
        result_df, [("THEFT|D", 2, 2, 1, expected_releases, variance, False)]
    )


def test_pooled_hazard(spark):
    days_by_offence = {"THEFT": [30, 30, 60], "ARSON": [30, 90], "FRAUD": [90]}
    rows = [
        record(days=days, crime1=offence)
        for offence in days_by_offence
        for days in days_by_offence[offence]
    ]
    result_df = life_tables.pooled_hazard(make_stays(spark, rows), min_stays=3)
    assert_rows_equal(
        result_df.select(
            "offence_group", "duration", "offences", "exits", "at_risk", "hazard"
        ),
        [
            ("THEFT|D", 1, 1, 2, 3, 2 / 3),
            ("THEFT|D", 2, 1, 1, 1, 1.0),
            ("OTHER|D", 1, 2, 1, 3, 1 / 3),
            ("OTHER|D", 3, 2, 2, 2, 1.0),
        ],
    )


def test_parole_wait(spark):
    # Parole eligibility starts after 10 days, so the waits are -5, 0, 1, 4, 9 and 30 days.
    stay_days = (5, 10, 11, 14, 19, 40, None)
    rows = [
        record(days=days, parole_eligibility_date="1/21/2010") for days in stay_days
    ]
    rows += [
        record(parole_eligibility_date=raw_date) for raw_date in ("LIFE", "3/1/2021")
    ]
    assert_rows_equal(
        stay_lengths.parole_wait(make_stays(spark, rows)), [(2010, "D", 7, 2, 4, 1, 4)]
    )


def test_bed_days_under_minimum(spark, one_year_minimum):
    # 31 days fall in 2011, 366 in 2012 (a leap year) and 3 in 2013; the first 365 are mandatory.
    rows = [record("2011-12-01", 400), record("1999-12-30", 5, crime1="UNLISTED")]
    assert_rows_equal(
        minimums.bed_days_under_minimum(make_stays(spark, rows), one_year_minimum),
        [
            (2011, "THEFT|D", 31, 31, 1.0),
            (2012, "THEFT|D", 366, 334, 334 / 366),
            (2013, "THEFT|D", 3, 0, 0.0),
            (2000, "UNLISTED|D", 3, 0, 0.0),
        ],
    )


def test_return_curve(spark):
    # Three people have 3 months of follow-up after release, and two of them return; a fourth has half a month.
    rows = [record("2020-09-21", 10, person_id=pid) for pid in (1, 2, 3)]
    rows.append(record("2020-12-06", 10, person_id=4))
    rows += [
        record(return_date, None, person_id=pid)
        for pid, return_date in ((1, "2020-10-20"), (2, "2020-11-20"))
    ]
    assert_rows_equal(
        people.return_curve(make_df(spark, rows)).drop("crime_class"),
        [(1, 4, 1, 1, 0.25, 0.75), (2, 2, 1, 0, 0.5, 0.375), (3, 1, 0, 1, 0.0, 0.375)],
    )


def test_admission_completeness(spark):
    # At a one-year lag, 6 of 8 admissions were already reported; at two, 4 of 5. The oldest year shows no growth.
    lags_by_year = {
        1998: [20],
        2018: [0, 0, 0, 1, 2],
        2019: [0, 0, 0, 1],
        2020: [0, 0, 0],
    }
    rows = [
        record(f"{year}-06-01", source_year=year + lag)
        for year in lags_by_year
        for lag in lags_by_year[year]
    ]
    result_df = admissions.admission_completeness(
        make_stays(spark, rows), range(2018, 2021)
    )
    expected = [
        (1998, 1, 1.0, 1.0),
        (2018, 5, 1.0, 5.0),
        (2019, 4, 0.8, 5.0),
        (2020, 3, 0.6, 5.0),
    ]
    assert_rows_equal(result_df.drop("crime_type"), expected)


def test_transitions_without_minimums(spark, one_year_minimum):
    rows = [
        record(days=365, min_sentence=term)
        for term in ("1Y 0M 0D", "0Y 12M 0D", "1Y 0M 1D")
    ]
    result_df = scenarios.transitions_without_minimums(
        make_stays(spark, rows), one_year_minimum
    )
    expected = [("THEFT|D", "release", 9, 2 / 3), ("THEFT|D", "release", 12, 1.0)]
    assert_rows_equal(select_transitions(result_df, "prison"), expected)


def test_transitions_censored(spark):
    # One stay is censored in its first month and another after years, so the survival curve is closed at month 360.
    rows = [
        record(days=30),
        record(days=60),
        record(days=None),
        record("2021-02-20", None),
    ]
    result_df = scenarios.transitions_censored(make_stays(spark, rows))
    rates = {1: 1 / 4, 2: 1 / 2, 360: 1.0}
    assert_rows_equal(
        select_transitions(result_df, "prison"),
        [("THEFT|D", "release", *rate) for rate in rates.items()],
    )


def test_transitions_observed_returns(spark):
    rows = [record(person_id=pid) for pid in range(4)]
    rows += [
        record(return_date, None, person_id=pid)
        for pid, return_date in ((0, "2010-12-01"), (1, "2012-12-01"))
    ]
    result_df = scenarios.transitions_observed_returns(
        make_df(spark, rows), min_releases=4
    )
    returns = [("prison", 12, 0.25), ("prison", 24, 0.0), ("prison", 36, 0.25)]
    assert_rows_equal(
        select_transitions(result_df, "release").drop("crime_type"),
        [*returns, ("release_full", 36, 0.5)],
    )


def test_append_transitions_unions_by_column_name(spark):
    schema = (
        "compartment string, outflow_to string, total_population double, duration int"
    )
    expected = [("prison", "release", 0.5, 3), ("release", "prison", 0.2, 12)]
    base_df, extra_df = (
        create_literal_df(spark, [transition], schema) for transition in expected
    )
    assert_rows_equal(
        append_transitions(base_df, extra_df.select(extra_df.columns[::-1])), expected
    )


def test_hindcast_uses_observed_population(spark, small_tables):
    columns = ["crime_type", "time_step", "population"]
    observed_df = flows.monthly_stock_and_flow(spark, small_tables).select(columns)
    assert_rows_equal(
        hindcast_population(read_stays(spark, small_tables)).select(columns),
        collect_tuples(observed_df),
    )
