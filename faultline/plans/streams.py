"""Queries that run the streaming jobs over stored tables.

A table is replayed in arrival order as several batches. The job restarts from its checkpoint for each batch,
so a replay also exercises checkpoint recovery. The result is the job's final table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from faultline.models.base import PREDICTION
from faultline.operators.partitioning import (
    SHUFFLE_PARTITIONS,
    estimate_shuffle_partitions,
)
from faultline.plans.inputs import fit_and_publish_model, load_raw_readings
from faultline.session import clone_session
from faultline.sources.csv_files import stream_lines
from faultline.sources.replay import Replay, restore_exports
from faultline.sources.storage import scratch_folder
from faultline.sources.tables import EXPORT_LINES, READINGS, REQUESTS, SAMPLES, Table
from faultline.streaming.cleaning import CleanTableRefresher, VehicleInterpolator
from faultline.streaming.ingestion import ExportLoader
from faultline.streaming.job import StreamJob
from faultline.streaming.learning import (
    NaiveBayesUpdater,
    SwappingScorer,
    TreeRetrainer,
)
from faultline.streaming.monitors import MinuteMeans, MissingRates
from faultline.streaming.serving import HourlyFaultCounts, RequestScorer, VehicleStatus
from faultline.vehicles import CSV_HEADERS

NUM_REPLAY_BATCHES = 3


def _create_replay(spark: SparkSession, data_dir: str, table: Table) -> Replay:
    df = (
        load_raw_readings(spark, data_dir)
        if table is READINGS
        else table.load(spark, data_dir)
    )
    return Replay(df, table.arrival_col, NUM_REPLAY_BATCHES)


def _create_stream_session(
    spark: SparkSession, data_dir: str, table: Table
) -> SparkSession:
    """Clone the session with a shuffle partition count sized for the table.

    Streaming state keeps its initial partition count permanently, and Spark can't coalesce small state partitions.
    """
    return clone_session(
        spark,
        {SHUFFLE_PARTITIONS: estimate_shuffle_partitions(table.load(spark, data_dir))},
    )


def _run_replay(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    job_factory: Callable[[SparkSession, str], StreamJob],
) -> DataFrame:
    replay = _create_replay(spark, data_dir, table)
    job = job_factory(spark, scratch_folder(spark, "stream"))
    session = _create_stream_session(spark, data_dir, table)
    for _ in replay:
        job.start(table.stream(session, replay.inbox)).awaitTermination()
    return job.result()


def _run_serving_job(
    spark: SparkSession,
    data_dir: str,
    model: str,
    job_type: type[RequestScorer] = RequestScorer,
) -> DataFrame:
    return _run_replay(
        spark,
        data_dir,
        REQUESTS,
        partial(job_type, model_uri=fit_and_publish_model(spark, data_dir, model)),
    )


def stream_ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each CSV export once as it arrives and return the raw table."""
    replay = Replay(
        EXPORT_LINES.load(spark, data_dir),
        EXPORT_LINES.arrival_col,
        NUM_REPLAY_BATCHES,
        restore_exports,
    )
    job = ExportLoader(spark, scratch_folder(spark, "stream"))
    for _ in replay:
        job.start(stream_lines(spark, replay.inbox)).awaitTermination()
    return job.result().select("file_id", *CSV_HEADERS)


def refresh_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the clean table incrementally, updating only the rows that each upload affects."""
    return _run_replay(spark, data_dir, READINGS, CleanTableRefresher)


def stream_minute_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the means per vehicle and minute as readings arrive."""
    return _run_replay(spark, data_dir, READINGS, MinuteMeans)


def stream_missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and unparsable values per upload day and sensor as readings arrive."""
    return _run_replay(spark, data_dir, READINGS, MissingRates)


def stream_interpolate_per_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing values per vehicle, recomputing them when a neighbouring sample arrives."""
    return _run_replay(spark, data_dir, SAMPLES, VehicleInterpolator)


def stream_naive_bayes_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train naive Bayes incrementally on each batch of samples and return its parameters."""
    return _run_replay(spark, data_dir, SAMPLES, NaiveBayesUpdater)


def serve_tree_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming request with the published decision tree, as in the always-on deployment."""
    return _run_serving_job(spark, data_dir, "dt").select(
        "request_id", "vehicle_id", "status", PREDICTION
    )


def stream_score_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published naive Bayes model's prediction and probability for each incoming request."""
    return _run_serving_job(spark, data_dir, "nb").select(
        "request_id", "vehicle_id", "status", PREDICTION, "probability"
    )


def stream_score_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-nearest neighbours prediction and vote count for each incoming request."""
    return _run_serving_job(spark, data_dir, "knn").select(
        "request_id", PREDICTION, "votes"
    )


def stream_vehicle_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each vehicle's latest naive Bayes prediction, handling out-of-order requests."""
    return _run_serving_job(spark, data_dir, "nb", VehicleStatus)


def stream_hourly_fault_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and vehicles per hour and naive Bayes prediction, including late requests."""
    return _run_serving_job(spark, data_dir, "nb", HourlyFaultCounts)


def stream_retrain_and_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests continuously while the tree is retrained, returning each prediction and ``model_version``.

    If no valid training sample ever arrives, the requests stay pending with a null prediction and version.
    """
    sample_replay = _create_replay(spark, data_dir, SAMPLES)
    request_replay = _create_replay(spark, data_dir, REQUESTS)
    trainer = TreeRetrainer(spark, scratch_folder(spark, "trainer"))
    scorer = SwappingScorer(
        spark, scratch_folder(spark, "scorer"), trainer.versions.uri
    )
    session = _create_stream_session(spark, data_dir, REQUESTS)
    request_batches = iter(request_replay)
    scoring_query = scorer.start(
        REQUESTS.stream(session, request_replay.inbox), "100 milliseconds"
    )
    try:
        for _ in sample_replay:
            trainer.start(SAMPLES.stream(spark, sample_replay.inbox)).awaitTermination()
            next(request_batches)
            # Wait twice: a poll that began just before the batch arrived can end the first wait early.
            scoring_query.processAllAvailable()
            scoring_query.processAllAvailable()
    finally:
        scoring_query.stop()
    results = scorer.result().unionByName(scorer.waiting(), allowMissingColumns=True)
    return results.select(
        "request_id", "vehicle_id", "status", PREDICTION, "model_version"
    )
