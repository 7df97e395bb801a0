"""Input loading and setup shared by multiple queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultline.jobs.score import distinct_requests
from faultline.jobs.train import train_validation_split
from faultline.models.store import save_model
from faultline.models.suite import TRAINERS
from faultline.models.training import TrainingSet
from faultline.operators.cleaning import clean_table, build_feature_table
from faultline.operators.partitioning import repartition_scan
from faultline.operators.reshape import is_complete_vector
from faultline.sources.replay import restore_exports
from faultline.sources.storage import materialize, scratch_folder
from faultline.sources.tables import EXPORT_LINES, READINGS, REQUESTS, SAMPLES
from faultline.vehicles import FEATURES, LABEL, VEHICLE_SPEC


def load_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw readings, partitioned so that parsing uses all cores."""
    return repartition_scan(READINGS.load(spark, data_dir), "row_id")


def load_interpolated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw readings and build the interpolated feature table."""
    return build_feature_table(
        materialize(clean_table(load_raw_readings(spark, data_dir), VEHICLE_SPEC)),
        VEHICLE_SPEC,
    )


def create_export_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived exports as CSV files in a new folder and return its path."""
    folder = scratch_folder(spark, "exports")
    restore_exports(EXPORT_LINES.load(spark, data_dir), folder)
    return folder


def load_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the complete samples in the shared training split."""
    return train_validation_split(SAMPLES.load(spark, data_dir), "sample_id")[0]


def load_validation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the complete samples in the shared validation split, partitioned so that scoring uses all cores."""
    return repartition_scan(
        train_validation_split(SAMPLES.load(spark, data_dir), "sample_id")[1],
        "sample_id",
    )


def build_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    """Build a ``TrainingSet`` containing the training rows, their classes and the fitted scaler."""
    return TrainingSet(
        load_training_rows(spark, data_dir), FEATURES, LABEL, "sample_id"
    )


def fit_and_publish_model(spark: SparkSession, data_dir: str, name: str) -> str:
    """Fit the named model on the training set, save it, and return its URI."""
    return save_model(
        spark,
        TRAINERS[name](build_training_set(spark, data_dir)),
        scratch_folder(spark, "models"),
        name,
    )


def load_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and deduplicate the requests that have nine finite features."""
    requests = REQUESTS.load(spark, data_dir).filter(
        is_complete_vector("features", len(FEATURES))
    )
    return distinct_requests(requests.select("request_id", "vehicle_id", "features"))
