"""Queries for model fits, uncertainty estimates, sample weights and predictions."""

from pyspark.sql import DataFrame, SparkSession

from cohortflow.models import (
    bootstrap,
    clusters,
    cox,
    forecast,
    hindcast,
    inferred_minimums,
    minimum_effect,
    offence_class,
    raking,
    return_rates,
    smooth_hazard,
    stay_length,
    weibull,
)
from cohortflow.sources.tables import read_minimums, read_records, read_stays


def fit_stay_weibull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a two-parameter Weibull release curve per offence, accounting for right-censoring."""
    return weibull.fit_stay_weibull(read_stays(spark, data_dir))


def fit_release_cox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Cox model of release hazard on mandatory minimum, era, age, sex and second charge."""
    stays = read_stays(spark, data_dir)
    minimums = read_minimums(spark, data_dir)
    return cox.fit_release_cox(stays, minimums)


def minimum_effect_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of each offence's mandatory minimum on its length of stay."""
    stays = read_stays(spark, data_dir)
    minimums = read_minimums(spark, data_dir)
    return minimum_effect.minimum_effect_estimate(stays, minimums)


def infer_minimums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each offence's mandatory minimum from its sentences, even if not in the lookup."""
    stays = read_stays(spark, data_dir)
    minimums = read_minimums(spark, data_dir)
    return inferred_minimums.infer_minimums(stays, minimums)


def reweight_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raking weights that match the class, sex and county mix of recent admissions."""
    return raking.reweight_stays(read_stays(spark, data_dir))


def bootstrap_mean_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the uncertainty in each offence's mean length of stay by resampling people."""
    return bootstrap.bootstrap_mean_stay(read_stays(spark, data_dir))


def predict_stay_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the length of each held-out stay from features known at admission."""
    return stay_length.predict_stay_length(read_stays(spark, data_dir))


def smooth_release_hazard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict smoothed release rates for every offence and month of stay."""
    return smooth_hazard.smooth_release_hazard(read_stays(spark, data_dir))


def predict_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a return within three years for each held-out release."""
    return return_rates.predict_return_rates(read_records(spark, data_dir))


def forecast_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each offence's monthly admissions in 2019 from earlier years."""
    return forecast.forecast_admissions(read_stays(spark, data_dir))


def hindcast_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each offence's past population with a hindcast from the model's release rates."""
    return hindcast.hindcast_population(read_stays(spark, data_dir))


def cluster_offences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster offences into five groups with similar release curves."""
    return clusters.cluster_offences(read_stays(spark, data_dir))


def impute_offence_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the felony class of each charge that is missing one."""
    return offence_class.impute_offence_class(read_records(spark, data_dir))
