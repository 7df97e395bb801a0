"""Streaming inference with a saved model, and incrementally updated views of its predictions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faultline.models.base import PREDICTION
from faultline.models.store import load_model
from faultline.operators.reshape import unpack_features
from faultline.sources.storage import materialize
from faultline.streaming.job import StreamJob
from faultline.streaming.sinks import BatchTable, BucketSpec, KeyedTable
from faultline.vehicles import FEATURES, NO_FAULT

REQUEST_SCHEMA = (
    "request_id bigint, vehicle_id string, taken_at timestamp_ntz, status string"
)
DIAGNOSIS_SCHEMA = f"{REQUEST_SCHEMA}, {PREDICTION} string"
PRE_DEDUPE_SETTING = "spark.faultline.thinRedeliveries"
_HOUR_AND_CODE = ("hour_start", PREDICTION)


def dedupe_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate a request stream and add ``status`` and feature columns. The state holds one ID per request.

    Streaming deduplication has no map-side step, so a burst of redeliveries of one request skews a single task. If
    that is a risk, enable `PRE_DEDUPE_SETTING` to drop duplicates before the shuffle, at the cost of a Python UDF.
    """

    def dedupe_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["request_id"].to_numpy(), return_index=True)[1]
            )

    unpacked_df = unpack_features(requests_df, FEATURES)
    if requests_df.sparkSession.conf.get(PRE_DEDUPE_SETTING, "false").lower() == "true":
        unpacked_df = unpacked_df.mapInArrow(dedupe_within_batches, unpacked_df.schema)
    return unpacked_df.dropDuplicates(["request_id"])


class RequestScorer(StreamJob):
    """Scores each request exactly once with any saved model. Invalid requests get a status but no prediction."""

    def __init__(self, spark: SparkSession, output_uri: str, model_uri: str) -> None:
        super().__init__(spark, output_uri)
        self.model = load_model(spark, model_uri)
        evidence_fields = "".join(
            f", {name} {sql_type}" for name, sql_type in self.model.evidence.items()
        )
        self.diagnoses = BatchTable(
            spark, f"{output_uri}/diagnoses", DIAGNOSIS_SCHEMA + evidence_fields
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return dedupe_requests(stream_df)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._diagnose(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.diagnoses.read()

    def _diagnose(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return self.diagnoses.append(self.model.transform(batch_df), batch_id)


def score_stream(
    df: DataFrame, model_uri: str, output_uri: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a `RequestScorer` on a stream of requests from any source."""
    return RequestScorer(df.sparkSession, output_uri, model_uri).start(
        df, trigger_interval
    )


class VehicleStatus(RequestScorer):
    """Maintains the latest diagnosis per vehicle. A late-arriving reading never overwrites a newer one."""

    def __init__(self, spark: SparkSession, output_uri: str, model_uri: str) -> None:
        super().__init__(spark, output_uri, model_uri)
        schema = (
            "vehicle_id string, last_request_id bigint, last_taken_at timestamp_ntz, current_code string, "
            "n_scored bigint, last_fault_at timestamp_ntz"
        )
        vehicle_buckets = BucketSpec.by_key(spark, ["vehicle_id"])
        self.status = KeyedTable(
            spark, f"{output_uri}/status", schema, ["vehicle_id"], vehicle_buckets
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        scored_df = self._diagnose(batch_df, batch_id).dropna(
            subset=["vehicle_id", "taken_at", PREDICTION]
        )
        new_df = scored_df.selectExpr(
            "vehicle_id",
            "request_id AS last_request_id",
            "taken_at AS last_taken_at",
            f"{PREDICTION} AS current_code",
            "1L AS n_scored",
            f"if({PREDICTION} = '{NO_FAULT}', NULL, taken_at) AS last_fault_at",
        )
        existing_df = self.status.matching(new_df, ["vehicle_id"], before=batch_id)
        merged_df = (
            new_df.unionByName(existing_df)
            .groupBy("vehicle_id")
            .agg(
                F.max(
                    F.struct("last_taken_at", "last_request_id", "current_code")
                ).alias("latest"),
                F.sum("n_scored").alias("n_scored"),
                F.max("last_fault_at").alias("last_fault_at"),
            )
        )
        self.status.upsert(merged_df.select("*", "latest.*"), batch_id)

    def result(self) -> DataFrame:
        return self.status.read()


class HourlyFaultCounts(RequestScorer):
    """Counts requests and distinct vehicles per hour and code, recomputing the hours affected by each batch.

    Distinct counts are not additive, so a second table stores request counts per hour, code and vehicle.
    """

    def __init__(self, spark: SparkSession, output_uri: str, model_uri: str) -> None:
        super().__init__(spark, output_uri, model_uri)
        base_ddl = f"hour_start timestamp_ntz, {PREDICTION} string, n_requests bigint"
        keys = [*_HOUR_AND_CODE, "vehicle_id"]
        day_buckets = BucketSpec.by_period("date(hour_start)")
        self._per_vehicle = KeyedTable(
            spark,
            f"{output_uri}/hourly_vehicles",
            f"{base_ddl}, vehicle_id string",
            keys,
            day_buckets,
        )
        self.counts = KeyedTable(
            spark,
            f"{output_uri}/hourly_counts",
            f"{base_ddl}, n_vehicles bigint, hour_share double",
            _HOUR_AND_CODE,
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        hour = "make_timestamp_ntz(year(taken_at), month(taken_at), day(taken_at), hour(taken_at), 0, 0)"
        scored_df = self._diagnose(batch_df, batch_id).dropna(
            subset=["taken_at", PREDICTION]
        )
        new_df = scored_df.selectExpr(
            f"{hour} AS hour_start",
            PREDICTION,
            "vehicle_id",
            "1L AS n_requests",
            "true AS is_new",
        )
        existing_df = self._per_vehicle.matching(
            new_df, ["hour_start"], before=batch_id
        )
        per_vehicle_df = materialize(
            new_df.unionByName(existing_df, allowMissingColumns=True)
            .groupBy(*_HOUR_AND_CODE, "vehicle_id")
            .agg(
                F.sum("n_requests").alias("n_requests"),
                F.bool_or("is_new").alias("is_new"),
            )
        )
        self._per_vehicle.upsert(per_vehicle_df.filter("is_new"), batch_id)

        counts_df = per_vehicle_df.groupBy(*_HOUR_AND_CODE).agg(
            F.sum("n_requests").alias("n_requests"),
            F.count("vehicle_id").alias("n_vehicles"),
        )
        hour_share = F.col("n_requests") / F.sum("n_requests").over(
            Window.partitionBy("hour_start")
        )
        self.counts.upsert(counts_df.withColumn("hour_share", hour_share), batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()
