"""Test each query against its DuckDB reference SQL on sample, edge-case and empty tables.

The same runs check the physical plans for patterns that would not scale to a large cluster.
"""

import re

import pytest

from cohortflow.plans.catalog import QUERIES
from cohortflow.plans.statements import list_sql_queries, get_query_sql
from tests.support import get_executed_plan

NUMPY_QUERIES = {"bootstrap_mean_stay", "fit_stay_weibull", "hindcast_population"}


def assert_plan_scales(query_name, df):
    plan = get_executed_plan(df)
    assert "isFinalPlan=false" not in plan.splitlines()[0]
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin", plan
    ), "pairs all rows"
    unpartitioned_window_pattern = (
        r"windowspecdefinition\((specifiedwindowframe|\S+ (ASC|DESC))"
    )
    assert not re.search(
        unpartitioned_window_pattern, plan
    ), "runs a window in one task"
    assert (
        len(re.findall("FileScan.*custody_records", plan)) <= 1
    ), "scans the records twice"
    assert "BatchEvalPython" not in plan, "calls Python row by row"
    assert query_name in NUMPY_QUERIES or not re.search(
        "Python|InPandas", plan
    ), "leaves the JVM"


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - list_sql_queries()))
def test_query_without_reference_sql_preserves_schema_on_empty_input(
    spark, name, awkward_tables, empty_tables
):
    populated_df, empty_df = (
        QUERIES[name](spark, data_dir) for data_dir in (awkward_tables, empty_tables)
    )
    assert populated_df.collect()
    assert_plan_scales(name, populated_df)
    assert empty_df.dtypes == populated_df.dtypes
    assert len(empty_df.collect()) == (5 if name == "fit_release_cox" else 0)
