"""Exploratory statistics for plotting the labelled data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultline.functions.numbers import all_finite
from faultline.jobs.explore import summarise_profile, write_profile
from faultline.operators import correlation, histograms, outliers
from faultline.operators.drift import compute_feature_drift
from faultline.operators.reshape import melt
from faultline.operators.scaling import fit_robust_scaler, robust_scale
from faultline.operators.summaries import check_all_truthy
from faultline.plans.inputs import (
    load_interpolated_features,
    load_training_rows,
    load_valid_requests,
)
from faultline.sources.storage import materialize, scratch_folder
from faultline.sources.tables import SAMPLES
from faultline.vehicles import FEATURES, LABEL


def explore_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from raw readings, write its full profile, and summarise each feature."""
    features = materialize(load_interpolated_features(spark, data_dir))
    return summarise_profile(
        features, write_profile(features, "row_id", scratch_folder(spark, "profile"))
    )


def melt_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the samples to long format, with one row per sample and feature."""
    return melt(SAMPLES.load(spark, data_dir), ["sample_id", LABEL], FEATURES)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for each pair of features."""
    return correlation.correlation_matrix(SAMPLES.load(spark, data_dir), FEATURES)


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 24-bin histogram for each feature."""
    return histograms.histogram(SAMPLES.load(spark, data_dir), FEATURES)


def padded_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 49-bin histogram for each feature, padding its range by 20% on each side."""
    return histograms.padded_histogram(SAMPLES.load(spark, data_dir), FEATURES)


def normal_fit_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each feature's fitted normal density at the padded histogram's bin edges."""
    return histograms.normal_fit(SAMPLES.load(spark, data_dir), FEATURES)


def scaling_distribution_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the training set's histograms and normal fits before and after robust scaling."""
    train_df = load_training_rows(spark, data_dir)
    return histograms.compare_distributions(
        train_df,
        robust_scale(train_df, fit_robust_scaler(train_df, FEATURES)),
        FEATURES,
    )


def box_stats_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts per feature and trouble code."""
    return outliers.box_stats(SAMPLES.load(spark, data_dir), FEATURES, [LABEL])


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor values outside the IQR bounds for their trouble code."""
    return outliers.find_iqr_outliers(
        SAMPLES.load(spark, data_dir), FEATURES, [LABEL], "sample_id"
    )


def outlier_rate_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's outlier rate and the feature with the most outliers, to help identify faulty sensors."""
    return outliers.outlier_rates(
        SAMPLES.load(spark, data_dir), FEATURES, [LABEL], "vehicle_id"
    )


def nonzero_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each feature for zeros and the trouble code for empty strings."""
    return check_all_truthy(SAMPLES.load(spark, data_dir), [*FEATURES, LABEL])


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the labelled samples and live requests, to help decide when to retrain."""
    samples = SAMPLES.load(spark, data_dir).filter(all_finite(FEATURES))
    return compute_feature_drift(
        samples, load_valid_requests(spark, data_dir), FEATURES
    )
