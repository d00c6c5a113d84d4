"""Test cleaning and the three model tables against hand-computed expected results."""

import pytest

from cohortflow.operators import (
    cleaning,
    model_tables,
    outflows,
    population,
    transitions,
)
from cohortflow.sources.tables import read_records
from cohortflow.sources.yearly_files import read_record_file
from tests.support import assert_rows_equal, record, make_stays, collect_tuples

EDGE_CASES_CSV = """\
,custodyStatus,dateReceivedOriginal,dateReceivedCurrent,latestReleaseDate,earliestReleaseDate,\
conditionalReleaseDate,crime1,class1,crime2,class2,crime3,class3,crime4,class4,minSentence,\
maxSentence
actual beats projected,RELEASED,1/10/2000,1/10/2000,1/9/2001,,6/1/2001,THEFT,D,,,,,,,,
leap year,RELEASED,01/20/2000,2000-01-20,1/20/2001,,,THEFT,D,,,,,,,,
tie to earlier slot,RELEASED,2/1/2000,2/1/2000,1/31/2001,,,FRAUD,E,THEFT,D,ARSON,D,,,,
gap hides slot,IN CUSTODY,2/15/2000,2/15/2000,,2/15/2025,NONE,THEFT,D,,,ARSON,A1,,,,
none then life,IN CUSTODY,5/1/2000,5/1/2000,,LIFE,NONE,THEFT,D,FRAUD,B,FRAUD,A2,ARSON,A1,,
life,IN CUSTODY,5/2/2000,5/2/2000,,5/2/2025,LIFE,ARSON,A1,,,,,,,,
blank class wins,RELEASED,5/3/2000,5/3/2000,5/4/2000,,,FRAUD,,ARSON,A1,,,,,,
blank crime,RELEASED,5/4/2000,5/4/2000,6/3/2000,,,,E,,,,,,,,
reentry,IN CUSTODY,3/1/2000,3/1/2004,,,3/1/2030,THEFT,D,,,,,,,,
no_receipt_date,RELEASED,,,1/1/2002,,,THEFT,D,,,,,,,,
no_offence,RELEASED,3/2/2000,3/2/2000,3/2/2001,,,NO CRIME RECORD AVAIL,,,,,,,,,
zero_stay,RELEASED,4/1/2000,4/1/2000,4/1/2000,,,THEFT,D,,,,,,,,
negative_stay,RELEASED,4/2/2000,4/2/2000,3/2/2000,,4/2/2003,THEFT,D,,,,,,,,
no_end_date,IN CUSTODY,4/3/2000,4/3/2000,,4/3/2030,,THEFT,D,,,,,,,,
"""
RELEASE_RATES = [
    ("prison", "release", 0.5, 12, "THEFT|D"),
    ("prison", "release", 0.5, 13, "THEFT|D"),
    ("prison", "release", 1.0, 301, "THEFT|D"),
    ("prison", "release", 1.0, 360, "ARSON|A1"),
    ("prison", "release", 1.0, 1, "FRAUD|"),
    ("prison", "release", 1.0, 1, "|E"),
]
OFFENCES = ["THEFT|D", "ARSON|A1", "FRAUD|", "|E"]


@pytest.fixture(scope="module")
def records(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("edges") / "inmates2000.csv"
    path.write_text(EDGE_CASES_CSV)
    return read_record_file(spark, str(path))


@pytest.fixture(scope="module")
def stays(records):
    return cleaning.clean_stays(records)


def test_clean_stays_derives_crime_type_length_and_time_step(stays):
    assert_rows_equal(
        stays.select("record_id", "crime_type", "los_days", "los_months", "time_step"),
        [
            ("actual beats projected", "THEFT|D", 365, 12, 1),
            ("leap year", "THEFT|D", 366, 13, 1),
            ("tie to earlier slot", "THEFT|D", 365, 12, 2),
            ("gap hides slot", "THEFT|D", 9132, 301, 2),
            ("none then life", "ARSON|A1", 81015, 2664, 5),
            ("life", "ARSON|A1", 81014, 2664, 5),
            ("blank class wins", "FRAUD|", 1, 1, 5),
            ("blank crime", "|E", 30, 1, 5),
        ],
    )


def test_dropped_records_have_expected_reasons(records):
    dropped = collect_tuples(
        cleaning.get_dropped_records(records).select("record_id", "reason")
    )
    assert len(dropped) == 6
    assert all(record_id == reason for record_id, reason in dropped)
    assert_rows_equal(cleaning.cleaning_funnel(records), [(14, 12, 11, 8)])


def test_outflows_apply_discount_and_fill_gaps_with_max_key_of_final_month(stays):
    assert_rows_equal(
        outflows.outflows(stays).drop("compartment", "outflow_to"),
        [
            (1, "THEFT|D", 1.14),
            (2, "THEFT|D", 1.14),
            (3, "|E", 0.0),
            (4, "|E", 0.0),
            (5, "ARSON|A1", 1.14),
            (5, "FRAUD|", 0.57),
            (5, "|E", 0.57),
        ],
    )


def test_gap_filling_handles_single_month_and_extreme_date_range(spark):
    assert outflows.outflows(make_stays(spark, [record()])).count() == 1
    wide_range_df = make_stays(spark, [record("0001-01-01"), record("9998-12-01")])
    assert outflows.outflows(wide_range_df).count() == 9998 * 12


def test_transitions_add_the_return_schedule_to_every_offence(stays):
    schedule = [
        ("release", "prison", 0.215, 12),
        ("release", "prison", 0.1462, 24),
        ("release", "prison", 0.0731, 36),
        ("release", "release_full", 0.57, 36),
        ("release_full", "release_full", 1.0, 36),
    ]
    return_rows = [
        (*transition, offence) for transition in schedule for offence in OFFENCES
    ]
    assert_rows_equal(transitions.transitions(stays), RELEASE_RATES + return_rows)


def test_release_is_absorbing_state_without_returns(stays):
    absorbing_rows = [("release", "release", 1.0, 1, offence) for offence in OFFENCES]
    assert_rows_equal(
        transitions.transitions_absorbing(stays), RELEASE_RATES + absorbing_rows
    )


def test_population_excludes_dropped_records(stays):
    expected = [("prison", 2, 254, "ARSON|A1"), ("prison", 1, 254, "THEFT|D")]
    assert_rows_equal(population.total_population(stays), expected)


def test_single_pass_build_matches_separately_built_tables(spark, awkward_tables):
    records = read_records(spark, awkward_tables)
    stays = cleaning.clean_stays(records)
    base_counts = model_tables.compute_base_counts(records)
    single_pass_tables = model_tables.build_model_inputs(
        base_counts, rate=0.2, time_step=7
    )
    separate_tables = (
        outflows.outflows(stays, 0.2),
        transitions.transitions(stays, schedule=transitions.build_return_schedule(0.2)),
        population.total_population(stays, 7),
    )
    for actual_df, expected_df in zip(single_pass_tables, separate_tables):
        assert actual_df.dtypes == expected_df.dtypes
        assert_rows_equal(actual_df, collect_tuples(expected_df))
    assert_rows_equal(
        base_counts.funnel, collect_tuples(cleaning.cleaning_funnel(records))
    )


def test_rates_are_invariant_to_duplication_and_repartitioning(spark, awkward_tables):
    records = read_records(spark, awkward_tables)
    baseline_df, duplicated_df = (
        transitions.transitions(cleaning.clean_stays(df))
        for df in (records, records.union(records).repartition(7))
    )
    assert_rows_equal(duplicated_df, collect_tuples(baseline_df))
