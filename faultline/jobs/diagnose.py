"""End-to-end pipeline from CSV exports to five published models and their holdout scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.concurrency import run_concurrently
from faultline.jobs.clean import write_clean_csv
from faultline.jobs.explore import write_profile
from faultline.jobs.ingest import ingest_exports
from faultline.jobs.train import train_validation_split, train_and_publish
from faultline.models.suite import compare_models
from faultline.models.training import TrainingSet
from faultline.operators.cleaning import clean_table, build_feature_table
from faultline.operators.cleaning_audit import count_missing_by_stage
from faultline.operators.csv_exports import assign_reading_ids
from faultline.operators.evaluation import headline_scores
from faultline.operators.histograms import compare_distributions
from faultline.operators.ordering import with_running_totals
from faultline.operators.partitioning import repartition_scan
from faultline.sources.storage import materialize
from faultline.sources.tables import write_table
from faultline.vehicles import FEATURES, LABEL, VEHICLE_SPEC

_SCORE_COLUMNS = "model_name n_train n_validation n_classes accuracy macro_f1 weighted_f1 baseline".split()


def diagnose_faults(spark: SparkSession, input_uri: str, output_uri: str) -> DataFrame:
    """Ingest, clean, profile, train, publish and evaluate, then return one row of scores per model.

    All outputs under ``output_uri`` are overwritten, so an interrupted run is safe to retry:
    ``ingested``, ``missing_counts``, ``clean_csv``, ``profile/*``, ``models/*``,
    ``classification_reports`` and ``scores``, which is written last.
    """
    spec = VEHICLE_SPEC
    raw = assign_reading_ids(ingest_exports(spark, input_uri, output_uri), spec.id_col)
    clean = materialize(clean_table(raw, spec))
    features = materialize(build_feature_table(add_sample_ids(clean), spec))
    steps = {
        "audit": lambda: write_table(
            count_missing_by_stage(raw, spec, clean), f"{output_uri}/missing_counts"
        ),
        "export": lambda: write_clean_csv(clean, output_uri),
        "profile": lambda: write_profile(
            features, spec.id_col, f"{output_uri}/profile"
        ),
        "scores": lambda: _train_and_score(features, output_uri),
    }
    results = run_concurrently(spark, steps)
    n_classes = results["profile"]["box_stats"].select(LABEL).distinct().count()
    scores = results["scores"].withColumn("n_classes", F.lit(n_classes))
    return write_table(scores.select(*_SCORE_COLUMNS), f"{output_uri}/scores")


def add_sample_ids(clean: DataFrame) -> DataFrame:
    """Add a sequential ``sample_id`` to a materialized clean table, ordered by source file and line.

    Row ids follow the same order, but their values depend on the input splits.
    """
    indexed = with_running_totals(
        clean.withColumn("one", F.lit(1)), ["one"], [VEHICLE_SPEC.id_col]
    )
    return materialize(
        indexed.select(*clean.columns, F.col("one_before").alias("sample_id"))
    )


def _train_and_score(features: DataFrame, output_uri: str) -> DataFrame:
    train_df, validation_df = train_validation_split(features, "sample_id", exact=True)
    train = TrainingSet(train_df, FEATURES, LABEL, "sample_id")
    distributions = compare_distributions(
        train_df, train.scaler.transform(train_df), FEATURES
    )
    write_table(distributions, f"{output_uri}/profile/scaling")

    models = train_and_publish(train, output_uri)
    reports = compare_models(
        repartition_scan(validation_df, "sample_id"), models, LABEL
    )
    reports = write_table(reports, f"{output_uri}/classification_reports")

    majority_class = max(
        zip(train.classes, train.class_sizes),
        key=lambda entry: entry[1],
        default=(None,),
    )[0]
    return reports.groupBy("model_name").agg(
        F.lit(train.n_rows).cast("bigint").alias("n_train"),
        F.max("support").alias("n_validation"),
        *headline_scores(LABEL, majority_class),
    )
