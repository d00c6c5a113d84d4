"""Test the physical plan properties that the queries need to scale to a large cluster."""

import re

import pytest

from cohortflow.operators.joins import BROADCAST_LIMIT_SETTING
from cohortflow.plans.catalog import QUERIES
from tests.support import assert_rows_equal, get_executed_plan, settings, collect_tuples

NARROW_QUERIES = [
    "clean_stays",
    "offence_cohort",
    "contradictory_records",
    "attach_minimums",
]
KEYED_JOIN_QUERIES = [
    "attach_minimums",
    "compare_population_exports",
    "link_persons",
    "merge_record_updates",
    "predict_stay_length",
    "refresh_admissions",
    "scan_years",
]


def get_final_plan(df) -> str:
    df.toArrow()
    return get_executed_plan(df)


@pytest.mark.parametrize("name", NARROW_QUERIES)
def test_narrow_queries_do_not_shuffle(spark, small_tables, name):
    assert "ShuffleQueryStage" not in get_final_plan(QUERIES[name](spark, small_tables))


def test_scan_pushes_down_filters_and_prunes_pii_columns(spark, small_tables):
    plan = get_final_plan(QUERIES["total_population"](spark, small_tables))
    assert "EqualNullSafe(custody_status,IN CUSTODY)" in plan
    assert not re.search("ReadSchema.*(full_name|remarks|dob|record_id)", plan)


def test_cleaning_parses_each_date_column_once(spark, small_tables):
    assert (
        get_final_plan(QUERIES["transitions"](spark, small_tables)).count("as date)")
        == 4
    )


@pytest.mark.parametrize("name", ["first_admissions", "reentry_flows"])
def test_admission_queries_prune_release_date_columns(spark, small_tables, name):
    plan = get_final_plan(QUERIES[name](spark, small_tables))
    assert plan.count("as date)") == 2 and "release_date" not in plan


@pytest.mark.parametrize("name", KEYED_JOIN_QUERIES)
def test_results_are_unchanged_with_broadcast_joins_disabled(
    spark, awkward_tables, name
):
    expected = collect_tuples(QUERIES[name](spark, awkward_tables))
    no_broadcast_conf = {
        BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, no_broadcast_conf):
        assert_rows_equal(QUERIES[name](spark, awkward_tables), expected)
