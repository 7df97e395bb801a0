"""Queries over the loggers' CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultline.jobs.clean import export_clean_csv
from faultline.jobs.diagnose import diagnose_faults
from faultline.jobs.ingest import ingest_exports
from faultline.operators.csv_exports import (
    parse_exports,
    select_quarantined_lines,
    validate_files,
)
from faultline.plans.inputs import create_export_folder
from faultline.sources.csv_files import read_lines
from faultline.sources.storage import scratch_folder
from faultline.sources.tables import EXPORT_LINES
from faultline.vehicles import CSV_HEADERS


def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export's header and count its malformed lines before loading."""
    return validate_files(EXPORT_LINES.load(spark, data_dir), CSV_HEADERS)


def ingest_readings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports into one table of raw strings, quarantining invalid files and lines with malformed quoting."""
    readings = ingest_exports(
        spark, create_export_folder(spark, data_dir), scratch_folder(spark, "ingest")
    )
    return readings.select("file_id", *CSV_HEADERS)


def quarantined_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined lines with their rejection reasons, to help identify the faulty logger."""
    parsed = parse_exports(
        read_lines(spark, create_export_folder(spark, data_dir)), CSV_HEADERS
    )
    return select_quarantined_lines(parsed).drop("source_file")


def clean_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, impute and deduplicate the exports, write them to one CSV folder, and return its contents."""
    return export_clean_csv(
        spark, create_export_folder(spark, data_dir), scratch_folder(spark, "clean-csv")
    )


def diagnose_faults_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the exports and return each model's holdout metrics."""
    return diagnose_faults(
        spark, create_export_folder(spark, data_dir), scratch_folder(spark, "diagnosis")
    )
