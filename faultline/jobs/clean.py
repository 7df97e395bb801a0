"""Write the clean table, its CSV export and the rejected readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.jobs.ingest import ingest_exports
from faultline.operators.cleaning import clean_table, get_rejected_rows
from faultline.operators.columns import project_columns
from faultline.operators.csv_exports import assign_reading_ids
from faultline.operators.summaries import row_count
from faultline.sources.csv_files import write_csv
from faultline.sources.tables import write_table
from faultline.vehicles import FUEL_TRIM, VEHICLE_SPEC

REJECTION_REASONS = {
    "engine_rpm": "no_rpm",
    "engine_power": "no_power",
    FUEL_TRIM: "no_trim",
    "obs_year": "no_year",
}


def write_clean_table(raw: DataFrame, output_uri: str) -> DataFrame:
    """Overwrite and return the ``clean`` table, and write the raw and clean row counts to ``row_counts``."""
    clean = write_table(clean_table(raw, VEHICLE_SPEC), f"{output_uri}/clean")
    before, after = (
        row_count(df).withColumn("stage", F.lit(stage))
        for stage, df in (("raw", raw), ("clean", clean))
    )
    write_table(before.union(after), f"{output_uri}/row_counts")
    return clean


def write_rejected(raw: DataFrame, output_uri: str) -> DataFrame:
    """Overwrite the ``rejected`` table with incomplete readings, including their raw text and rejection reasons."""
    return write_table(
        get_rejected_rows(raw, VEHICLE_SPEC, REJECTION_REASONS),
        f"{output_uri}/rejected",
    )


def write_clean_csv(clean: DataFrame, output_uri: str) -> DataFrame:
    """Overwrite the ``clean_csv`` directory with the clean features and codes, and return the exported rows."""
    return write_csv(
        project_columns(clean, keep=VEHICLE_SPEC.signature), f"{output_uri}/clean_csv"
    )


def export_clean_csv(spark: SparkSession, input_uri: str, output_uri: str) -> DataFrame:
    """Ingest a directory of exports, clean the readings as one dataset, and write them as CSV."""
    raw = assign_reading_ids(
        ingest_exports(spark, input_uri, output_uri), VEHICLE_SPEC.id_col
    )
    return write_clean_csv(clean_table(raw, VEHICLE_SPEC), output_uri)
