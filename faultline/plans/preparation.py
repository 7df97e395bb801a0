"""Queries that encode, split, scale and vectorize the data for the models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultline.functions.numbers import all_finite
from faultline.jobs.prepare import prepare_model_input
from faultline.jobs.score import distinct_requests
from faultline.operators import labels, scaling, splitting
from faultline.operators.reshape import assemble_features
from faultline.plans.inputs import load_interpolated_features, load_training_rows
from faultline.sources.storage import materialize, scratch_folder
from faultline.sources.tables import REQUESTS, SAMPLES, write_table
from faultline.vehicles import FEATURES, LABEL


def prepare_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model input from raw readings: encode labels, hold out exactly 30% and scale both splits."""
    features = materialize(load_interpolated_features(spark, data_dir))
    return prepare_model_input(features, "row_id", scratch_folder(spark, "model-input"))


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each sample's label as a class index and save the dictionary for decoding predictions later."""
    samples = SAMPLES.load(spark, data_dir).select("sample_id", LABEL)
    dictionary = write_table(
        labels.build_label_dictionary(samples, LABEL), scratch_folder(spark, "labels")
    )
    return labels.encode_labels(samples, LABEL, dictionary)


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a feature vector for each complete sample, in the order the models expect."""
    return assemble_features(SAMPLES.load(spark, data_dir), FEATURES).select(
        "sample_id", "features", LABEL
    )


def unpack_request_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate requests, validate their feature vectors and unpack them into named columns."""
    requests = distinct_requests(
        REQUESTS.load(spark, data_dir).select("request_id", "vehicle_id", "features")
    )
    return requests.select(
        "request_id", "vehicle_id", "n_deliveries", "status", *FEATURES
    )


def split_exact_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 30% of the samples using a reproducible random split."""
    samples = SAMPLES.load(spark, data_dir).select("sample_id", LABEL)
    return splitting.train_val_split(samples, "sample_id", exact=True)


def split_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out all samples from about 30% of the vehicles, so that no vehicle appears in both splits."""
    return splitting.train_val_split(
        SAMPLES.load(spark, data_dir).select("sample_id", "vehicle_id"), "vehicle_id"
    )


def split_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the splits shared by all models: their sizes and the number of classes unique to each."""
    samples = splitting.train_val_split(SAMPLES.load(spark, data_dir), "sample_id")
    return splitting.summarize_splits(samples, FEATURES, LABEL)


def fit_robust_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each feature's exact median and interquartile range on the training rows."""
    stats = scaling.fit_robust_scaler(load_training_rows(spark, data_dir), FEATURES)
    return write_table(stats, scratch_folder(spark, "scaler"))


def approx_robust_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the scaler statistics in a single pass using quantile sketches."""
    return scaling.fit_robust_scaler(
        load_training_rows(spark, data_dir), FEATURES, approximate=True
    )


def robust_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre and scale both splits using statistics fitted on the training rows."""
    samples = splitting.train_val_split(
        SAMPLES.load(spark, data_dir).filter(all_finite(FEATURES)), "sample_id"
    )
    stats = scaling.fit_robust_scaler(load_training_rows(spark, data_dir), FEATURES)
    return scaling.robust_scale(samples, stats).select(
        "sample_id", "split", LABEL, *FEATURES
    )
