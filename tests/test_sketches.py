"""Test the approximate queries against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortflow.operators import sketches
from cohortflow.plans import durations, offences, people
from cohortflow.schemas import CHARGE_COLUMNS
from tests.support import assert_rows_equal, select, collect_tuples


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_percentile_rank_error_is_within_one_percent(spark, data_dir):
    sql = "SELECT coalesce(county, ''), crime_class, list(los_days) FROM stays GROUP BY ALL"
    groups = {
        (county, crime_class): sorted(days)
        for county, crime_class, days in select(data_dir, sql)
    }
    actual = collect_tuples(durations.approx_stay_quantiles(spark, data_dir))
    assert len(actual) == len({row[:3] for row in actual}) == 6 * len(groups)
    for county, crime_class, percentile, stay_count, value in actual:
        days = groups[county, crime_class]
        assert stay_count == len(days) and value in days
        assert 100 * bisect_left(days, value) <= (percentile + 1) * stay_count
        assert 100 * bisect_right(days, value) >= (percentile - 1) * stay_count


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    sql = """
        SELECT coalesce(county, ''), end_year, count(*), count(DISTINCT person_id)
        FROM (SELECT *, year(admitted) + unnest([0, 1, 2]) AS end_year FROM interpreted)
        WHERE person_id IS NOT NULL AND end_year BETWEEN 2002 AND 2020 GROUP BY ALL
    """
    actual = sorted(collect_tuples(people.approx_distinct_people(spark, data_dir)))
    for estimate, exact in zip(actual, sorted(select(data_dir, sql)), strict=True):
        assert estimate[:3] == exact[:3]
        assert estimate[3] == pytest.approx(exact[3], rel=0.05, abs=2)


def test_sketches_are_accurate_on_groups_exceeding_sketch_capacity(spark):
    df = spark.range(1_000_000, numPartitions=16).select(
        F.lit("NORTH").alias("county"),
        F.lit("D").alias("crime_class"),
        F.expr("int(id * 7919 % 1000000)").alias("los_days"),
        F.expr("id % 300000").alias("person_id"),
        F.lit("1/1/2020").alias("date_received_original"),
    )
    for row in sketches.approx_stay_quantiles(df).collect():
        assert row.los_days == pytest.approx(row.percentile * 10_000, abs=2000)
    assert sketches.approx_distinct_people(df).first().people == pytest.approx(
        300_000, rel=0.03
    )


def test_frequent_charge_sets_are_exactly_those_meeting_min_support(spark, data_dir):
    charge_set_counts = Counter(
        " + ".join(sorted({f"{c}|{k}" for c, k in zip(row[::2], row[1::2]) if c and k}))
        for row in select(
            data_dir, f"SELECT {', '.join(CHARGE_COLUMNS)} FROM custody_records"
        )
    )
    del charge_set_counts[""]
    total = charge_set_counts.total()
    expected = [
        (name, count, total)
        for name, count in charge_set_counts.items()
        if count * 200 >= total
    ]
    assert_rows_equal(offences.approx_frequent_charge_sets(spark, data_dir), expected)


def test_frequent_values_are_within_error_bound_at_high_cardinality(spark):
    permuted_id = F.col("id") * 7919 % 400_000
    value = (
        F.when(permuted_id < 130_000, -1)
        .when(permuted_id < 132_000, -2)
        .when(permuted_id < 133_800, -3)
    )
    df = spark.range(400_000, numPartitions=4).select(
        value.otherwise(permuted_id).alias("value")
    )
    actual = sorted(collect_tuples(sketches.approx_frequent_values(df, "value", 0.005)))
    assert [(item, total) for item, _, total in actual] == [
        (-2, 400_000),
        (-1, 400_000),
    ]
    for (_, estimate, _), exact in zip(actual, (2000, 130_000)):
        assert exact <= estimate <= exact + 0.06 * 2000
