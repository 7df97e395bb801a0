"""Queries that parse, impute, filter and deduplicate readings, and audit those steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.jobs.clean import REJECTION_REASONS, write_clean_table, write_rejected
from faultline.operators.cleaning import (
    clean_telemetry,
    dedupe,
    impute_telemetry,
    parse_telemetry,
)
from faultline.operators.cleaning_audit import (
    compute_cleaning_yield,
    count_missing_by_stage,
)
from faultline.operators.columns import fill_constant, null_non_finite
from faultline.operators.imputation import (
    compute_fallback_fills,
    compute_group_means,
    summarize_imputation,
)
from faultline.operators.interpolation import interpolate_linear
from faultline.plans.inputs import load_interpolated_features, load_raw_readings
from faultline.sources.storage import scratch_folder
from faultline.sources.tables import READINGS, SAMPLES
from faultline.vehicles import (
    FEATURES,
    KEYS,
    LABEL,
    MEAN_POLICIES,
    MEASURES,
    NO_FAULT,
    FUEL_TRIM,
    VEHICLE_SPEC,
)

FALLBACK_LEVELS = {
    "minute": KEYS,
    "vehicle": ("vehicle_id",),
    "car_model": ("car_mark", "car_model"),
    "fleet": (),
}


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_telemetry(load_raw_readings(spark, data_dir), VEHICLE_SPEC)


def parse_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each reading's sensor values as numbers and count its unparsable values."""
    n_present = F.expr(" + ".join(f"int({name} IS NOT NULL)" for name in MEASURES))
    parsed = parse_telemetry(
        load_raw_readings(spark, data_dir).withColumn("n_texts", n_present),
        VEHICLE_SPEC,
    )
    return parsed.select(
        "row_id",
        "vehicle_id",
        *MEASURES,
        LABEL,
        (F.col("n_texts") - n_present).alias("n_unparsable"),
    )


def vehicle_minute_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's mean per vehicle-minute, at that sensor's precision."""
    return compute_group_means(_parsed(spark, data_dir), KEYS, MEAN_POLICIES)


def impute_minute_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values with vehicle-minute means and merge the fuel trim banks."""
    return impute_telemetry(_parsed(spark, data_dir), VEHICLE_SPEC).select(
        "row_id", "vehicle_id", *MEASURES, FUEL_TRIM
    )


def impute_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fill value per missing model input, falling back from minute to vehicle, car model and fleet means."""
    spec = VEHICLE_SPEC.narrowed()
    parsed = parse_telemetry(load_raw_readings(spark, data_dir), spec)
    return compute_fallback_fills(parsed, FALLBACK_LEVELS, spec.measures, spec.id_col)


def imputation_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how imputation shifts each sensor's distribution and why any values remain missing."""
    return summarize_imputation(_parsed(spark, data_dir), KEYS, MEAN_POLICIES, "row_id")


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the clean table: imputed, complete, deduplicated readings in the loggers' units."""
    return write_clean_table(
        load_raw_readings(spark, data_dir), scratch_folder(spark, "clean")
    )


def rejected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine readings that remain incomplete and return their rejection reasons."""
    rejected = write_rejected(
        READINGS.load(spark, data_dir), scratch_folder(spark, "rejected")
    )
    return fill_constant(rejected, {LABEL: NO_FAULT}).select(
        "row_id", "vehicle_id", LABEL, *REJECTION_REASONS.values()
    )


def cleaning_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and missing values per column at each cleaning stage."""
    return count_missing_by_stage(load_raw_readings(spark, data_dir), VEHICLE_SPEC)


def cleaning_yield_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped, duplicate and retained readings per vehicle."""
    return compute_cleaning_yield(
        load_raw_readings(spark, data_dir), VEHICLE_SPEC, "vehicle_id"
    )


def fault_code_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct clean readings and average their coolant temperature, load and timing per trouble code."""
    return (
        clean_telemetry(load_raw_readings(spark, data_dir), VEHICLE_SPEC)
        .groupBy(LABEL)
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("engine_coolant_temp").alias("mean_coolant_temp"),
            F.avg("engine_load").alias("mean_load"),
            F.avg("timing_advance").alias("mean_timing_advance"),
        )
    )


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table for profiling and training: cleaned, in model units, remaining gaps interpolated."""
    return load_interpolated_features(spark, data_dir)


def dedupe_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate labelled samples, keeping the lowest id and counting copies and distinct vehicles."""
    samples = null_non_finite(SAMPLES.load(spark, data_dir), FEATURES)
    counts = F.count("*").alias("n_copies"), F.count_distinct("vehicle_id").alias(
        "n_vehicles"
    )
    return dedupe(samples, [*FEATURES, LABEL], "sample_id", *counts)


def interpolate_table_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate missing sample values in ``sample_id`` order, across all vehicles."""
    samples = SAMPLES.load(spark, data_dir).select("sample_id", *FEATURES)
    return interpolate_linear(samples, FEATURES, ["sample_id"], count_col="n_filled")


def interpolate_per_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate missing sample values within each vehicle, in time order."""
    samples = SAMPLES.load(spark, data_dir).drop(LABEL)
    return interpolate_linear(
        samples, FEATURES, ["taken_at", "sample_id"], ["vehicle_id"], "n_filled"
    ).drop("taken_at")
