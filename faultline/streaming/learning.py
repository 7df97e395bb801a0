"""Streaming jobs that update models as labelled samples arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.numbers import all_finite
from faultline.jobs.train import train_validation_split
from faultline.models.base import Classifier
from faultline.models.naive_bayes import (
    NaiveBayesModel,
    class_moments,
    smoothed_parameters,
)
from faultline.models.store import ModelVersions
from faultline.models.training import TrainingSet
from faultline.models.trees import fit_decision_tree
from faultline.operators.reshape import melt
from faultline.operators.scaling import RobustScaler
from faultline.sources.tables import SAMPLES
from faultline.streaming.job import StreamJob
from faultline.streaming.serving import (
    DIAGNOSIS_SCHEMA,
    REQUEST_SCHEMA,
    dedupe_requests,
)
from faultline.streaming.sinks import BatchTable
from faultline.vehicles import FEATURES, LABEL


class NaiveBayesUpdater(StreamJob):
    """Publishes a naive Bayes model after each batch from running per-class moments, without rereading samples."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, output_uri: str) -> None:
        super().__init__(spark, output_uri)
        schema = f"{LABEL} string, feature string, n_rows bigint, prior double, mean double, variance double"
        self._parameters = BatchTable(spark, f"{output_uri}/parameters", schema)
        self.versions = ModelVersions(spark, f"{output_uri}/versions")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return class_moments(
            melt(stream_df.filter(all_finite(FEATURES)), [LABEL], FEATURES), [LABEL]
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        parameters_df = self._parameters.append(
            smoothed_parameters(batch_df, LABEL), batch_id
        )
        identity_scaler = RobustScaler(
            FEATURES, [0.0] * len(FEATURES), [1.0] * len(FEATURES)
        )
        model = NaiveBayesModel.from_rows(
            parameters_df.collect(), identity_scaler, LABEL
        )
        if model.classes:
            self.versions.publish(model, batch_id)

    def result(self) -> DataFrame:
        return self._parameters.read_batches([self._parameters.last_batch()])


class TreeRetrainer(StreamJob):
    """Accumulates the training split of incoming samples and publishes a new tree after each batch that adds rows.

    The latest version therefore covers all training rows received, and no version is empty. Each fit rereads all
    accumulated rows, so the trigger interval determines the cost of the job.
    """

    def __init__(self, spark: SparkSession, output_uri: str) -> None:
        super().__init__(spark, output_uri)
        self._rows = BatchTable(spark, f"{output_uri}/training_rows", SAMPLES.schema)
        self.versions = ModelVersions(spark, f"{output_uri}/versions")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return train_validation_split(
            stream_df.filter(F.col(LABEL).isNotNull()), "sample_id"
        )[0]

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._rows.append(batch_df, batch_id).isEmpty():
            training_set = TrainingSet(
                self._rows.read(before=batch_id + 1), FEATURES, LABEL, "sample_id"
            )
            self.versions.publish(fit_decision_tree(training_set), batch_id)

    def result(self) -> DataFrame:
        return self._rows.read()


class SwappingScorer(StreamJob):
    """Scores each request once with the latest published model, hot-swapping versions between batches.

    Requests that arrive before the first model are buffered in the ``pending`` table. Publishing a model triggers a
    micro-batch, so the first version scores the backlog even if no further requests arrive.
    """

    def __init__(self, spark: SparkSession, output_uri: str, versions_uri: str) -> None:
        super().__init__(spark, output_uri)
        self._versions = ModelVersions(spark, versions_uri)
        self._loaded: tuple[int, Classifier] | None = None
        feature_schema = ", ".join(f"{name} double" for name in FEATURES)
        self._pending = BatchTable(
            spark, f"{output_uri}/pending", f"{REQUEST_SCHEMA}, {feature_schema}"
        )
        self.diagnoses = BatchTable(
            spark,
            f"{output_uri}/diagnoses",
            f"{DIAGNOSIS_SCHEMA}, model_version bigint",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        trigger_df = (
            self._versions.announcements(stream_df.sparkSession)
            .filter(F.lit(False))
            .select()
        )
        return dedupe_requests(
            stream_df.unionByName(trigger_df, allowMissingColumns=True)
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        version = self._versions.latest()
        if version is None:
            self._pending.append(batch_df, batch_id)
            return
        if self._loaded is None or self._loaded[0] != version:
            self._loaded = version, self._versions.load(version)
        if not self.diagnoses.holds(batch_id - 1):
            batch_df = batch_df.unionByName(
                self._pending.read(before=batch_id), allowMissingColumns=True
            )
        scored_df = self._loaded[1].transform(batch_df)
        self.diagnoses.append(
            scored_df.withColumn("model_version", F.lit(version).cast("bigint")),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.diagnoses.read()

    def waiting(self) -> DataFrame:
        """Return the pending requests that have not been scored yet."""
        return self._pending.read(before=None if self.diagnoses.last_batch() < 0 else 0)
