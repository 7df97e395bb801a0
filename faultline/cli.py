"""The command line: ``python -m faultline <job> ...``. Every location may be any Hadoop URI."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from faultline.jobs.backtest import backtest_models
from faultline.jobs.clean import export_clean_csv, write_clean_table, write_rejected
from faultline.jobs.diagnose import diagnose_faults
from faultline.jobs.explore import summarise_profile, write_profile
from faultline.jobs.ingest import ingest_exports
from faultline.jobs.prepare import prepare_model_input
from faultline.jobs.score import score_requests
from faultline.jobs.train import train_validation_split, train_and_publish
from faultline.models.suite import TRAINERS, compare_models
from faultline.models.training import TrainingSet
from faultline.operators.cleaning import build_feature_table
from faultline.operators.csv_exports import assign_reading_ids, select_readings
from faultline.session import build_session
from faultline.sources.csv_files import stream_lines
from faultline.sources.tables import READINGS, REQUESTS, SAMPLES, write_table
from faultline.streaming.cleaning import CleanTableRefresher, VehicleInterpolator
from faultline.streaming.ingestion import ExportLoader
from faultline.streaming.learning import (
    NaiveBayesUpdater,
    SwappingScorer,
    TreeRetrainer,
)
from faultline.streaming.monitors import MinuteMeans, MissingRates
from faultline.streaming.serving import HourlyFaultCounts, RequestScorer, VehicleStatus
from faultline.vehicles import FEATURES, LABEL, VEHICLE_SPEC


def ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a folder of CSV exports into the raw table."""
    return ingest_exports(spark, args.input, args.output)


def export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean a folder of CSV exports into one CSV folder."""
    return export_clean_csv(spark, args.input, args.output)


def clean(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the clean table, the rejected readings and the feature table of a raw or ingested table."""
    raw = spark.read.parquet(args.input)
    if VEHICLE_SPEC.id_col not in raw.columns:
        raw = assign_reading_ids(select_readings(raw), VEHICLE_SPEC.id_col)
    cleaned = write_clean_table(raw, args.output)
    write_rejected(raw, args.output)
    return write_table(
        build_feature_table(cleaned, VEHICLE_SPEC), f"{args.output}/features"
    )


def explore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the profile of a feature table."""
    features = spark.read.parquet(args.input)
    return summarise_profile(
        features, write_profile(features, args.id_col, args.output)
    )


def prepare(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Encode, split and scale a feature table."""
    prepared = prepare_model_input(
        spark.read.parquet(args.input), args.id_col, args.output
    )
    return write_table(prepared, f"{args.output}/model_input")


def train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train on a feature table, publish the models and write their hold-out reports."""
    rows, validation = train_validation_split(
        spark.read.parquet(args.input), args.id_col
    )
    models = train_and_publish(
        TrainingSet(rows, FEATURES, LABEL, args.id_col), args.output, args.models
    )
    reports = write_table(
        compare_models(validation, models, LABEL),
        f"{args.output}/classification_reports",
    )
    return reports.filter("row_kind != 'class'").drop(LABEL)


def score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Diagnose a table of requests with a published model."""
    return score_requests(
        spark.read.schema(REQUESTS.schema).parquet(args.input), args.model, args.output
    )


def backtest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score the five published models on each upload month of a raw table."""
    return backtest_models(
        spark.read.schema(READINGS.schema).parquet(args.input), args.models, args.output
    )


def diagnose(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run everything, from a folder of CSV exports to five published models and their scores."""
    return diagnose_faults(spark, args.input, args.output)


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job_type, read = STREAMING_JOBS[args.job]
    job = (
        job_type(spark, args.output, args.model)
        if "model" in args
        else job_type(spark, args.output)
    )
    job.start(read(spark, args.input, args.max_files), args.every).awaitTermination()
    return job.result()


BATCH_JOBS = (ingest, export, clean, explore, prepare, train, score, backtest, diagnose)
STREAMING_JOBS = {
    "stream-ingest": (ExportLoader, stream_lines),
    "stream-clean": (CleanTableRefresher, READINGS.stream),
    "stream-means": (MinuteMeans, READINGS.stream),
    "stream-missing": (MissingRates, READINGS.stream),
    "stream-interpolate": (VehicleInterpolator, SAMPLES.stream),
    "stream-bayes": (NaiveBayesUpdater, SAMPLES.stream),
    "stream-retrain": (TreeRetrainer, SAMPLES.stream),
    "serve": (RequestScorer, REQUESTS.stream),
    "serve-latest": (SwappingScorer, REQUESTS.stream),
    "serve-status": (VehicleStatus, REQUESTS.stream),
    "serve-hourly": (HourlyFaultCounts, REQUESTS.stream),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="faultline", description="Vehicle fault diagnosis on Apache Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives it"
    )
    jobs = parser.add_subparsers(dest="job", required=True, metavar="job")

    def add_job(name: str, description: str, run) -> argparse.ArgumentParser:
        job = jobs.add_parser(name, help=description.splitlines()[0].replace("`", ""))
        job.add_argument("input", help="the folder or table to read")
        job.add_argument("output", help="the folder to write under")
        job.set_defaults(run=run)
        return job

    for run in BATCH_JOBS:
        job = add_job(run.__name__, run.__doc__, run)
        if run in (explore, prepare, train):
            job.add_argument(
                "--id-col",
                default=VEHICLE_SPEC.id_col,
                help="the table's unique id column",
            )
        if run is train:
            job.add_argument(
                "--models", nargs="+", choices=TRAINERS, default=list(TRAINERS)
            )
        if run is backtest:
            job.add_argument(
                "--models",
                required=True,
                help="the folder that holds the five published models",
            )
        if run is score:
            job.add_argument(
                "--model", required=True, help="the folder of a published model"
            )
    for name, (job_type, _) in STREAMING_JOBS.items():
        job = add_job(name, job_type.__doc__, _stream)
        job.add_argument(
            "--every",
            help="keep running, with this interval between batches, such as '10 seconds'",
        )
        job.add_argument(
            "--max-files", type=int, help="the most files to take into one batch"
        )
        if name.startswith("serve"):
            job.add_argument(
                "--model",
                required=True,
                help="the folder of a model, or of versions for serve-latest",
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    args.run(spark or build_session(args.master), args).show()
