"""Tests that compare the statistical fits with reference calculations on the input rows."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from cohortflow.models import bootstrap, clusters, cox, minimum_effect, raking, weibull
from cohortflow.models.inferred_minimums import infer_minimums
from cohortflow.plans import estimates
from cohortflow.schemas import MINIMUMS_SCHEMA
from cohortflow.sources.tables import read_minimums, read_stays
from tests.support import (
    assert_rows_equal,
    make_df,
    record,
    select,
    make_stays,
    collect_tuples,
)


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_weibull_maximizes_likelihood(days, released, shape, scale):
    log_times = np.log(np.array(days) / scale)
    released = np.array(released)
    hazards = np.exp(shape * log_times)
    assert hazards.sum() == pytest.approx(released.sum(), rel=1e-8)
    assert hazards @ log_times == pytest.approx(
        released @ (log_times + 1 / shape), rel=1e-7, abs=1e-9
    )


def test_weibull_fits_solve_the_likelihood_equations(spark, data_dir):
    query = """
        SELECT crime_type, list(observed_days), list(is_released) FROM observed_stays GROUP BY ALL
        HAVING count(*) FILTER (is_released) >= 30
            AND min(observed_days) FILTER (is_released) < max(observed_days)
    """
    fits = sorted(collect_tuples(estimates.fit_stay_weibull(spark, data_dir)))
    for fit, (key, days, released) in zip(
        fits, sorted(select(data_dir, query)), strict=True
    ):
        shape, scale, median = fit[3:]
        assert fit[:3] == (key, len(days), sum(released))
        assert_weibull_maximizes_likelihood(days, released, shape, scale)
        assert math.exp(-((median / scale) ** shape)) == pytest.approx(0.5)


def test_weibull_handles_extreme_shapes_and_skips_offences_without_mle(spark):
    stay_days = {
        "STEEP": [3000] * 40 + [2999],
        "FLAT": [1] * 40 + [4000],
        "SAME": [50] * 40,
    }
    rows = [
        record(days=days, crime1=crime)
        for crime in stay_days
        for days in stay_days[crime]
    ]
    result_df = weibull.fit_stay_weibull(make_stays(spark, rows))
    fits = {fit.crime_type: fit for fit in result_df.collect()}
    assert fits.keys() == {"STEEP|D", "FLAT|D"}
    for key, fit in fits.items():
        assert_weibull_maximizes_likelihood(
            stay_days[key[:-2]], [True] * 41, fit.shape, fit.scale_days
        )


def cox_derivatives(strata, times, events, covariates, coefficients):
    """Sum the gradient and information matrix of the partial log-likelihood over risk sets."""
    risks = np.exp(covariates @ coefficients)
    n_covariates = len(coefficients)
    gradient = np.zeros(n_covariates)
    information = np.zeros((n_covariates, n_covariates))
    for i in np.flatnonzero(events):
        at_risk = (strata == strata[i]) & (times >= times[i])
        gradient += covariates[i] - np.average(
            covariates[at_risk], axis=0, weights=risks[at_risk]
        )
        information += np.cov(covariates[at_risk].T, aweights=risks[at_risk], ddof=0)
    return gradient, information


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables"])
def test_cox_gradient_is_zero_at_fitted_coefficients(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    query = """
        SELECT crime_class, observed_days, is_released, coalesce(sex = 'FEMALE', false),
            (admitted - as_date(dob)) / 3650, k2 <> '', admit_year >= 2010,
            least(greatest(coalesce(mm, 0), 0), 25)
        FROM observed_stays LEFT JOIN offence_minimums ON crime = crime_type
        WHERE as_date(dob) < admitted
    """
    strata, times, events, *covariates = map(np.array, zip(*select(data_dir, query)))
    result_df = estimates.fit_release_cox(spark, data_dir)
    names, hazard_ratios, std_errors, stays, releases = zip(*collect_tuples(result_df))
    assert names == (
        "female",
        "age_decades",
        "second_charge",
        "since_2010",
        "minimum_years",
    )
    assert set(zip(stays, releases)) == {(len(events), events.sum())}
    design_matrix = np.array(covariates, dtype=float).T
    gradient, information = cox_derivatives(
        strata, times, events, design_matrix, np.log(hazard_ratios)
    )
    assert np.linalg.solve(information, gradient) == pytest.approx(0, abs=1e-9)
    assert std_errors == pytest.approx(
        np.sqrt(np.linalg.inv(information).diagonal()), rel=1e-7
    )


def make_cox_df(spark, **covariates):
    n_rows = len(covariates["a"])
    columns = {
        "stratum": [""] * n_rows,
        "time": range(1, n_rows + 1),
        "event": [True] * n_rows,
    }
    columns |= {
        name: np.array(values, dtype=float) for name, values in covariates.items()
    }
    return spark.createDataFrame(pa.table(columns))


@pytest.mark.parametrize(
    "second",
    [
        [3] * 8,
        [0, 2, 2, 0, 2, 0, 0, 2],
        [1, 1, 1, 1, 0, 0, 0, 0],
        [8, 7, 6, 5, 4, 3, 2, 1],
    ],
    ids=["constant", "collinear", "separating", "ordering"],
)
def test_cox_fit_returns_no_estimate_without_unique_finite_maximum(spark, second):
    df = make_cox_df(spark, a=[0, 1, 1, 0, 1, 0, 0, 1], b=second)
    assert cox.fit_cox(df, ["a", "b"]) == (8, 8, None, None)


def test_cox_fit_converges_when_first_step_overshoots(spark):
    rare_covariate = np.array([1, 0, 1] + [0] * 400)
    fit = cox.fit_cox(make_cox_df(spark, a=rare_covariate), ["a"])
    all_true = np.ones(len(rare_covariate), dtype=bool)
    times = np.arange(len(rare_covariate))
    gradient, _ = cox_derivatives(
        all_true, times, all_true, rare_covariate[:, None], fit.coefficients
    )
    assert gradient == pytest.approx(0, abs=1e-9)


def test_raking_matches_twenty_row_level_iterations(spark, awkward_tables):
    query = """
        SELECT (crime_class, coalesce(sex, ''), coalesce(county, '')), admit_year = 2019 FROM stays
    """
    cells, target_flags = zip(*select(awkward_tables, query))
    weights = [1.0] * len(cells)
    for margin in [0, 1, 2] * 20:
        targets, totals = Counter(), Counter()
        for cell, in_target_year, weight in zip(cells, target_flags, weights):
            targets[cell[margin]] += in_target_year
            totals[cell[margin]] += weight
        factors = {
            value: total and targets[value] / total for value, total in totals.items()
        }
        weights = [
            weight * factors[cell[margin]] for cell, weight in zip(cells, weights)
        ]
    assert 0.0 in weights
    cell_counts = Counter(zip(cells, weights))
    expected = [(*cell, count, weight) for (cell, weight), count in cell_counts.items()]
    result_df = raking.reweight_stays(
        read_stays(spark, awkward_tables), years=range(2019, 2020)
    )
    assert_rows_equal(result_df, expected)


def test_bootstrap_matches_clustered_standard_error(spark, data_dir):
    query = """
        SELECT crime_type, list(months), list(visits) FROM (
            SELECT crime_type, sum(capped_months)::INT AS months, count(*) AS visits
            FROM stays WHERE person_id IS NOT NULL GROUP BY crime_type, person_id
        ) GROUP BY ALL HAVING count(*) >= 50
    """
    actual = sorted(collect_tuples(estimates.bootstrap_mean_stay(spark, data_dir)))
    for row, (key, months, visits) in zip(
        actual, sorted(select(data_dir, query)), strict=True
    ):
        mean = sum(months) / sum(visits)
        std_error = np.linalg.norm(np.array(months) - mean * np.array(visits)) / sum(
            visits
        )
        assert row[:4] == (key, len(visits), sum(visits), pytest.approx(mean))
        assert row[5] <= mean <= row[6]
        # The formula only holds when no single person dominates the offence's stay count.
        if max(visits) < sum(visits) / 10:
            assert row[4] == pytest.approx(std_error, rel=0.2)
            bounds = (mean - 1.96 * std_error, mean + 1.96 * std_error)
            assert row[5:] == pytest.approx(bounds, abs=std_error)
    repartitioned_df = read_stays(spark, data_dir).repartition(5)
    assert (
        sorted(collect_tuples(bootstrap.bootstrap_mean_stay(repartitioned_df)))
        == actual
    )


def test_k_means_converges_with_low_within_cluster_variance(spark, sample_tables):
    share_exprs = ", ".join(
        f"avg((los_months > {m})::INT)" for m in (12, 24, 36, 60, 120)
    )
    query = f"SELECT crime_type, count(*), {share_exprs} FROM stays GROUP BY ALL HAVING count(*) >= 20"
    result_df = estimates.cluster_offences(spark, sample_tables)
    assert_rows_equal(result_df.drop("cluster"), select(sample_tables, query))

    rows = sorted(collect_tuples(result_df))
    profiles = np.array([row[2:7] for row in rows])
    labels = np.array([row[7] for row in rows])
    assert list(dict.fromkeys(labels)) == [0, 1, 2, 3, 4]
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(5)])
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert (assigned_distances <= distances.min(axis=1) + 0.001).all()
    assert (assigned_distances**2).sum() <= 0.2 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize(("profiles", "expected"), [(1, 1), (3, 3), (7, 5)])
def test_near_identical_profiles_produce_expected_cluster_count(
    spark, profiles, expected
):
    rows = [
        record(days=400 if stay < offence % profiles else 30, crime1=f"C{offence:02}")
        for offence in range(14)
        for stay in range(300)
    ]
    labels_by_profile = defaultdict(set)
    for row in clusters.cluster_offences(make_stays(spark, rows)).collect():
        labels_by_profile[row.over_12].add(row.cluster)
    assert all(len(labels) == 1 for labels in labels_by_profile.values())
    assert set.union(*labels_by_profile.values()) == set(range(expected))


def test_minimum_effect_is_recovered_despite_a_confounder(spark):
    # Men stay 20 months longer and are overrepresented under the minimum, which adds 10 months.
    # GRAVE stays are 40 months longer due to offence class alone.
    rng, rows = random.Random(0), []
    offences = [("BOUND", "D", 0.9, 10), ("FREE", "D", 0.3, 0), ("GRAVE", "B", 0.5, 40)]
    for crime, crime_class, male_share, extra_months in [
        *offences,
        ("UNLISTED", "D", 0.5, 100),
    ]:
        for _ in range(400):
            is_male = rng.random() < male_share
            days = int((15 + 20 * is_male + extra_months + rng.gauss(0, 3)) * 365 / 12)
            sex = "MALE" if is_male else "FEMALE"
            rows.append(record(days=days, crime1=crime, class1=crime_class, sex=sex))
    rows.append(record("1990-01-01", crime1="ALONE"))
    minimum_years = {"BOUND|D": 2.0, "FREE|D": 0.0, "GRAVE|B": 4.0, "ALONE|D": 1.0}
    lookup_df = make_df(
        spark,
        [{"crime": key, "mm": mm} for key, mm in minimum_years.items()],
        MINIMUMS_SCHEMA,
    )

    result_df = minimum_effect.minimum_effect_estimate(
        make_stays(spark, rows), lookup_df
    )
    unmatched, within_class, cross_class = sorted(result_df.collect())
    assert within_class.effect_months == pytest.approx(
        10, abs=3 * within_class.std_error
    )
    assert within_class.std_error == pytest.approx(0.29, abs=0.06)
    assert (within_class.same_class, within_class.matched_stays) == (True, 400)
    assert (cross_class.same_class, cross_class.control_class) == (False, "D")
    assert (
        cross_class.effect_months,
        cross_class.std_error,
        cross_class.effect_share,
    ) == (None, None, None)
    assert cross_class.class_gap_months == pytest.approx(40, abs=1)
    assert (unmatched.stays, unmatched.matched_stays, unmatched.effect_months) == (
        1,
        0,
        None,
    )


def test_held_out_minimums_are_inferred_without_label_leakage(spark, sample_tables):
    result_df = estimates.infer_minimums(spark, sample_tables)
    query = """
        SELECT crime_type, count(*), mm, mm IS NOT NULL AND length(crime_type) % 2 = 0
        FROM stays LEFT JOIN offence_minimums ON crime = crime_type
        WHERE min_sentence = 'LIFE' OR term_days(min_sentence) IS NOT NULL GROUP BY ALL
    """
    assert_rows_equal(result_df.drop("inferred_mm"), select(sample_tables, query))
    rows = result_df.collect()
    assert all(0 <= row.inferred_mm <= 100 for row in rows)
    errors = [
        abs(row.inferred_mm - row.mm)
        for row in rows
        if row.held_out and row.sentences >= 50
    ]
    assert len(errors) >= 10 and np.mean(np.array(errors) <= 0.25) >= 0.9

    lookup_df = read_minimums(spark, sample_tables)
    perturbed_df = lookup_df.selectExpr(
        "crime", "if(length(crime) % 2 = 0, mm * 2 + 1, mm) AS mm"
    )
    rerun_df = infer_minimums(read_stays(spark, sample_tables), perturbed_df)
    assert_rows_equal(rerun_df.drop("mm"), collect_tuples(result_df.drop("mm")))
