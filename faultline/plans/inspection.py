"""Queries that profile the raw readings before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.operators import summaries
from faultline.operators.cleaning import parse_telemetry
from faultline.operators.columns import fill_constant
from faultline.operators.episodes import find_episodes
from faultline.operators.outliers import sketched_box_stats
from faultline.plans.inputs import load_raw_readings
from faultline.sources.tables import READINGS
from faultline.vehicles import (
    LABEL,
    MEASURES,
    NO_FAULT,
    PERCENT_MEASURES,
    RAW_TEXT_COLUMNS,
    VEHICLE_SPEC,
)


def preview_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 raw readings, unmodified."""
    return summaries.preview(READINGS.load(spark, data_dir), 20, order_by="row_id")


def trouble_code_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings and vehicles per raw trouble code. Nulls are shown as 'NIL' but counted in a separate row."""
    vehicle_count = F.count_distinct("vehicle_id").alias("n_vehicles")
    code_counts = summaries.distinct_values(
        READINGS.load(spark, data_dir), LABEL, vehicle_count
    )
    with_null_flag = code_counts.select(
        LABEL, F.isnull(LABEL).alias("was_null"), "n_rows", "n_vehicles"
    )
    return fill_constant(with_null_flag, {LABEL: NO_FAULT})


def fault_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's fault episodes: when a code appeared, when it cleared and how soon it recurred.

    Readings that lack a vehicle ID or a positive timestamp are ignored; they neither extend nor split an episode.
    """
    time_ms = F.when(
        F.col("epoch_ms").rlike(r"^[0-9]{1,18}\z"), F.col("epoch_ms").try_cast("bigint")
    )
    labelled = fill_constant(READINGS.load(spark, data_dir), {LABEL: NO_FAULT})
    valid_df = labelled.withColumn("time_ms", time_ms).filter(
        "vehicle_id IS NOT NULL AND time_ms > 0"
    )
    renames = {
        "n_rows": "n_readings",
        **{name: f"{name}_ms" for name in ("start", "end", "cleared", "since_last")},
    }
    return find_episodes(
        valid_df, "vehicle_id", "time_ms", "row_id", LABEL, NO_FAULT
    ).withColumnsRenamed(renames)


def describe_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, count, mean, standard deviation, min and max of each raw text column."""
    labelled = fill_constant(load_raw_readings(spark, data_dir), {LABEL: NO_FAULT})
    return summaries.describe_columns(labelled, RAW_TEXT_COLUMNS)


def raw_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and 'NaN' strings in each raw text column, before parsing or imputation."""
    return summaries.missing_counts(
        READINGS.load(spark, data_dir), RAW_TEXT_COLUMNS, nan_text=True
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw column's cardinality, to distinguish IDs and constants from useful sensors."""
    return summaries.approx_cardinality(
        READINGS.load(spark, data_dir), RAW_TEXT_COLUMNS
    )


def unparsable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's ten most frequent unparsable values, to identify logger formats that cause data loss."""
    return summaries.top_unparsable_values(
        READINGS.load(spark, data_dir), MEASURES, PERCENT_MEASURES
    )


def sensor_coverage_by_car_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sensor coverage per car model, to show which sensors are too sparse to use as features."""
    coverage = summaries.sensor_coverage(
        load_raw_readings(spark, data_dir),
        MEASURES,
        PERCENT_MEASURES,
        ["car_mark", "car_model"],
        "vehicle_id",
    )
    return coverage.withColumnsRenamed(
        {"n_units": "n_vehicles", "n_silent_units": "n_silent_vehicles"}
    )


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles per raw sensor and trouble code, to profile the full feed quickly."""
    parsed = parse_telemetry(load_raw_readings(spark, data_dir), VEHICLE_SPEC)
    return sketched_box_stats(parsed, MEASURES, [LABEL]).withColumnRenamed(
        "feature", "measure"
    )
