"""Test the predictive models for holdout accuracy, data leakage and edge cases."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortflow.conventions import CLASSES
from cohortflow.models import (
    forecast,
    offence_class,
    return_rates,
    smooth_hazard,
    stay_length,
)
from cohortflow.models.training import is_held_out
from cohortflow.plans import estimates
from cohortflow.sources.tables import read_records, read_stays
from tests.brute_force import normalize_text
from tests.support import (
    assert_rows_equal,
    make_df,
    record,
    select,
    make_stays,
    collect_tuples,
)

HOLDOUT_PREDICATE = "day(admitted) % 5 = 0"
RELEASES_SQL = """(
    SELECT record_id, admitted, EXISTS (
        SELECT 1 FROM interpreted r WHERE r.person_id = s.person_id AND (
            r.admitted - s.released_on BETWEEN 1 AND 1095
            OR r.last_received - s.released_on BETWEEN 1 AND 1095
        )
    ) AS returned
    FROM stays s WHERE person_id IS NOT NULL AND released_on <= DATE '2017-12-31'
)"""
OFFENCE_SLOTS_SQL = """(
    SELECT crime, coalesce(grade, '') AS grade, count(*) AS slots FROM (
        SELECT unnest([crime1, crime2, crime3, crime4]) AS crime,
            unnest([class1, class2, class3, class4]) AS grade
        FROM custody_records
    ) WHERE crime NOT IN ('', 'NO CRIME RECORD AVAIL') GROUP BY 1, 2
)"""


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def has_signal(data_dir, sample_tables):
    """Return whether the dataset has learnable signal. ``awkward_tables`` is random and has none."""
    return data_dir == sample_tables


def test_stay_length_outperforms_median_baseline(spark, data_dir, has_signal):
    result = estimates.predict_stay_length(spark, data_dir)
    holdout_sql = f"SELECT record_id, admitted, capped_months FROM stays WHERE {HOLDOUT_PREDICATE}"
    assert_rows_equal(result.drop("predicted_months"), select(data_dir, holdout_sql))
    actual, predicted = np.array(
        [row[2:] for row in collect_tuples(result)], dtype=float
    ).T
    assert ((1 <= predicted) & (predicted <= 360)).all()
    [(median,)] = select(
        data_dir,
        f"SELECT median(capped_months) FROM stays WHERE NOT {HOLDOUT_PREDICATE}",
    )
    if has_signal:
        assert np.abs(actual - predicted).mean() < 0.45 * np.abs(actual - median).mean()


def test_stay_length_requires_at_least_one_training_row(spark):
    holdout_record = record(
        "2010-01-05", crime1="UNSEEN", class1="?", min_sentence="SEE ORDER"
    )
    assert stay_length.predict_stay_length(
        make_stays(spark, [holdout_record])
    ).isEmpty()
    [row] = stay_length.predict_stay_length(
        make_stays(spark, [holdout_record, record(days=365)])
    ).collect()
    assert row.predicted_months == 12


def test_smooth_hazard_outperforms_pooled_baseline_on_holdout(
    spark, data_dir, has_signal
):
    curves, sample_sizes = defaultdict(list), {}
    for key, _, sample_size, hazard in sorted(
        collect_tuples(estimates.smooth_release_hazard(spark, data_dir))
    ):
        curves[key].append(hazard)
        sample_sizes[key] = sample_size
    stays = select(
        data_dir, f"SELECT crime_type, capped_months, {HOLDOUT_PREDICATE} FROM stays"
    )
    train_counts = Counter(key for key, _, is_holdout in stays if not is_holdout)
    assert sample_sizes == {key: train_counts[key] for key, *_ in stays}
    for *hazards, final_hazard in curves.values():
        assert (
            len(hazards) == 359
            and final_hazard == 1
            and all(0 < rate < 1 for rate in hazards)
        )

    length_counts = Counter(months for _, months, is_holdout in stays if not is_holdout)
    log_likelihood_ratios = [
        math.log(
            curves[key][months - 1]
            * math.prod(1 - h for h in curves[key][: months - 1])
        )
        - math.log((length_counts[months] + 1) / (train_counts.total() + 360))
        for key, months, is_holdout in stays
        if is_holdout
    ]
    if has_signal:
        assert np.mean(log_likelihood_ratios) > 0.45


@pytest.mark.parametrize(
    "model", [stay_length.predict_stay_length, smooth_hazard.smooth_release_hazard]
)
def test_holdout_labels_do_not_leak_into_training(spark, small_tables, model):
    stays = read_stays(spark, small_tables)
    relabelled_df = stays.withColumn(
        "los_months", F.when(is_held_out(), 7).otherwise(stays.los_months)
    )
    assert_rows_equal(
        model(relabelled_df).drop("actual_months"),
        collect_tuples(model(stays).drop("actual_months")),
    )


def test_return_probabilities_outperform_base_rate(spark, data_dir, has_signal):
    result = estimates.predict_return_rates(spark, data_dir)
    assert_rows_equal(
        result.drop("probability"),
        select(data_dir, f"FROM {RELEASES_SQL} WHERE {HOLDOUT_PREDICATE}"),
    )
    returned, probabilities = np.array(
        [row[2:] for row in collect_tuples(result)], dtype=float
    ).T
    assert ((0 <= probabilities) & (probabilities <= 1)).all()
    [(base_rate,)] = select(
        data_dir,
        f"SELECT avg(returned::INT) FROM {RELEASES_SQL} WHERE NOT {HOLDOUT_PREDICATE}",
    )
    if has_signal:
        assert ((returned - probabilities) ** 2).mean() < 0.97 * (
            (returned - base_rate) ** 2
        ).mean()


def test_return_probabilities_with_empty_or_single_class_training_set(spark):
    holdout_record = record("2010-01-05", person_id=1)
    assert return_rates.predict_return_rates(make_df(spark, [holdout_record])).isEmpty()
    no_returns_df = make_df(spark, [holdout_record, record(person_id=2)])
    [row] = return_rates.predict_return_rates(no_returns_df).collect()
    assert not row.returned and row.probability < 0.5


def test_forecast_outperforms_seasonal_naive_baseline(spark, data_dir, has_signal):
    counts = Counter(select(data_dir, "SELECT crime_type, time_step FROM stays"))
    train_keys = {key for key, step in counts if step <= 228}
    result = estimates.forecast_admissions(spark, data_dir)
    actuals = [
        (key, step, counts[key, step]) for key in train_keys for step in range(229, 241)
    ]
    assert_rows_equal(result.drop("forecast"), actuals)
    rows = collect_tuples(result)
    assert all(0 <= predicted < math.inf for *_, predicted in rows)
    if has_signal:
        baseline_sse = sum(
            (actual - counts[key, step - 12]) ** 2 for key, step, actual in actuals
        )
        assert (
            sum((actual - predicted) ** 2 for *_, actual, predicted in rows)
            < 0.6 * baseline_sse
        )


def test_forecast_ignores_data_after_training_cutoff(spark, small_tables):
    stays = read_stays(spark, small_tables)
    truncated_df, full_df = (
        forecast.forecast_admissions(df).drop("actual")
        for df in (stays.where("time_step <= 228"), stays)
    )
    assert_rows_equal(truncated_df, collect_tuples(full_df))


def test_seasonal_index_is_robust_to_missing_month_and_backlog_spike():
    totals = dict.fromkeys(range(1, 121), 100) | {56: 200}
    del totals[55]
    assert forecast.seasonal_index(totals) == pytest.approx([1] * 12, abs=0.01)


def test_imputed_class_matches_most_frequent_known_class(spark, data_dir):
    class_counts = defaultdict(Counter)
    for crime, crime_class, count in select(data_dir, f"FROM {OFFENCE_SLOTS_SQL}"):
        class_counts[crime][crime_class] = count
    rows = collect_tuples(estimates.impute_offence_class(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(
        (c, n[""]) for c, n in class_counts.items() if n[""]
    )
    for crime, _, crime_class, confidence in rows:
        matching_counts = sum(
            (
                n
                for other, n in class_counts.items()
                if normalize_text(other) == normalize_text(crime)
            ),
            Counter(),
        )
        assert crime_class in CLASSES and 0 <= confidence <= 1
        assert matching_counts[crime_class] == max(
            matching_counts[name] for name in CLASSES
        )


def test_imputation_is_robust_to_typos(spark, sample_tables):
    sql = f"""
        SELECT crime, arg_max(grade, slots) FROM {OFFENCE_SLOTS_SQL} WHERE grade IN {CLASSES}
        GROUP BY crime HAVING max(slots) >= 3 ORDER BY crime
    """
    rng, expected_classes = random.Random(0), {}
    # Generate synthetic typos by replacing one character in each description.
    for crime, crime_class in select(sample_tables, sql):
        index = rng.randrange(len(crime))
        expected_classes[f"{crime[:index]}#{crime[index + 1:]}"] = crime_class
    typos_df = make_df(
        spark, [record(crime1=crime, class1=None) for crime in expected_classes]
    )
    result = offence_class.impute_offence_class(
        read_records(spark, sample_tables).union(typos_df)
    )
    is_correct = [
        expected_classes[crime] == crime_class
        for crime, _, crime_class, _ in collect_tuples(result)
        if crime in expected_classes
    ]
    assert len(is_correct) == len(expected_classes) > 100
    assert np.mean(is_correct) > 0.9
    assert offence_class.impute_offence_class(typos_df).isEmpty()
