"""Incremental cleaning and interpolation that recompute only the rows affected by new or late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.numbers import finite_double
from faultline.operators.cleaning import dedupe, impute_telemetry, parse_telemetry
from faultline.operators.columns import all_not_null, drop_incomplete
from faultline.operators.interpolation import interpolate_linear
from faultline.operators.joins import attach_group_stats, filter_by_keys
from faultline.sources.storage import materialize
from faultline.streaming.job import StreamJob
from faultline.streaming.sinks import DELETED, BatchTable, BucketSpec, KeyedTable
from faultline.vehicles import FEATURES, KEYS, LABEL, VEHICLE_SPEC

_SPEC = VEHICLE_SPEC.narrowed()
_FEATURE_FIELDS = ", ".join(f"{name} double" for name in FEATURES)


class CleanTableRefresher(StreamJob):
    """Updates ``clean`` incrementally so that it matches a full recompute after each batch of raw readings.

    A batch re-imputes only the vehicle-minutes it affects. The delta between their old and new imputed rows is
    applied to ``members``, the complete readings before deduplication. Only the keys in that delta are
    deduplicated again, keeping the lowest id. Reads are pruned to the batch's months in the history and to
    the buckets of those keys in ``members``.
    """

    def __init__(self, spark: SparkSession, output_uri: str) -> None:
        super().__init__(spark, output_uri)
        fields = [
            *(f"{name} string" for name in (*KEYS, LABEL)),
            *(f"{name} double" for name in _SPEC.measures),
        ]
        clean_schema = f"row_id bigint, {_FEATURE_FIELDS}, {LABEL} string"
        month_buckets = BucketSpec.by_period("obs_year, obs_month")
        key_buckets = BucketSpec.by_key(spark, _SPEC.signature)
        self._parsed = BatchTable(
            spark,
            f"{output_uri}/parsed",
            f"row_id bigint, {', '.join(fields)}",
            month_buckets,
        )
        self._members = KeyedTable(
            spark,
            f"{output_uri}/members",
            clean_schema,
            ["row_id", *_SPEC.signature],
            key_buckets,
        )
        self.clean = KeyedTable(
            spark, f"{output_uri}/clean", clean_schema, _SPEC.signature
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_telemetry(stream.select("row_id", *_SPEC.needed_columns), _SPEC)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        new_rows = self._parsed.append(batch, batch_id)
        keyed_rows = new_rows.filter(all_not_null(KEYS))
        existing_rows = materialize(
            filter_by_keys(
                self._parsed.read(batch_id, near=keyed_rows), keyed_rows, KEYS
            )
        )

        signed_rows = self._filled(existing_rows.union(new_rows), 1).union(
            self._filled(existing_rows, -1)
        )
        delta = (
            signed_rows.groupBy("row_id", *_SPEC.signature)
            .agg(F.sum("sign").alias("sign"))
            .filter("sign != 0")
        )
        changes = self._members.upsert(
            delta.withColumn(DELETED, F.expr("sign < 0")), batch_id
        )

        # A key with no remaining members has only its tombstone (null row_id) left, and is deleted.
        members = self._members.matching(changes, _SPEC.signature, before=batch_id + 1)
        tombstones = changes.filter(DELETED).select(*_SPEC.signature)
        deduplicated = dedupe(
            members.unionByName(tombstones, allowMissingColumns=True),
            _SPEC.signature,
            "row_id",
        )
        self.clean.upsert(
            deduplicated.withColumn(DELETED, F.isnull("row_id")), batch_id
        )

    def result(self) -> DataFrame:
        return self.clean.read()

    @staticmethod
    def _filled(parsed: DataFrame, sign: int) -> DataFrame:
        complete_rows = drop_incomplete(impute_telemetry(parsed, _SPEC), _SPEC.required)
        return complete_rows.select(
            "row_id", *_SPEC.signature, F.lit(sign).alias("sign")
        )


class VehicleInterpolator(StreamJob):
    """Interpolates missing values per vehicle as samples arrive, and recomputes them around late samples.

    A sample with a value for every sensor its vehicle has ever reported is an anchor: new samples can't affect
    values on its other side. Only the range between the nearest anchors around a batch's new samples is
    interpolated again, and only the buckets of the batch's vehicles are read to find it.
    """

    def __init__(self, spark: SparkSession, output_uri: str) -> None:
        super().__init__(spark, output_uri)
        common_fields = f"sample_id bigint, vehicle_id string, {_FEATURE_FIELDS}"
        sample_schema = (
            f"{common_fields}, taken_at timestamp_ntz, sensors int, batch bigint"
        )
        self._samples = BatchTable(
            spark,
            f"{output_uri}/samples",
            sample_schema,
            BucketSpec.by_key(spark, ["vehicle_id"]),
        )
        self.filled = KeyedTable(
            spark,
            f"{output_uri}/filled",
            f"{common_fields}, n_filled int",
            ["sample_id"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        sensor_bitmask = " + ".join(
            f"if({name} IS NULL, 0, {1 << bit})" for bit, name in enumerate(FEATURES)
        )
        numeric_df = stream.withColumns(
            {name: finite_double(name) for name in FEATURES}
        )
        return numeric_df.withColumn("sensors", F.expr(sensor_bitmask))

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        new_rows = self._samples.append(
            batch.withColumn("batch", F.lit(batch_id).cast("bigint")), batch_id
        )
        has_keys = all_not_null(["vehicle_id", "taken_at"])
        history = self._samples.read(
            batch_id + 1, near=new_rows.filter(has_keys)
        ).filter(has_keys)
        rows = materialize(
            self._affected_stretches(history, new_rows.filter(has_keys)).union(
                new_rows.filter(~has_keys)
            )
        )
        interpolated = interpolate_linear(
            rows, FEATURES, ["taken_at", "sample_id"], ["vehicle_id"], "n_filled"
        )
        self.filled.upsert(
            interpolated.filter(f"batch = {batch_id} OR n_filled > 0"), batch_id
        )

    def result(self) -> DataFrame:
        return self.filled.read()

    @staticmethod
    def _affected_stretches(history: DataFrame, new_rows: DataFrame) -> DataFrame:
        time_ranges = new_rows.groupBy("vehicle_id").agg(
            F.expr("min(taken_at) AS first_new"), F.expr("max(taken_at) AS last_new")
        )
        # On each side of the time range, pick the nearest of the samples with the highest sensor bitmask.
        lower_anchor = "max(struct(sensors, taken_at, sample_id)) FILTER (WHERE taken_at < first_new)"
        upper_anchor = "min(struct(-sensors AS lacking, taken_at, sample_id)) FILTER (WHERE taken_at > last_new)"
        bounds = (
            attach_group_stats(
                history, time_ranges, ["vehicle_id"], salt_by=["sample_id"]
            )
            .filter("first_new IS NOT NULL")
            .groupBy("vehicle_id")
            .agg(
                F.bit_or("sensors").alias("reported"),
                F.expr(lower_anchor).alias("opening"),
                F.expr(upper_anchor).alias("closing"),
            )
            .selectExpr(
                "vehicle_id",
                "true AS touched",
                "if(opening.sensors = reported, opening.taken_at, NULL) AS from_time",
                "opening.sample_id AS from_id",
                "if(-closing.lacking = reported, closing.taken_at, NULL) AS to_time",
                "closing.sample_id AS to_id",
            )
        )
        return (
            attach_group_stats(history, bounds, ["vehicle_id"], salt_by=["sample_id"])
            .filter("touched")
            .filter(
                "from_time IS NULL OR taken_at > from_time OR taken_at = from_time AND sample_id >= from_id"
            )
            .filter(
                "to_time IS NULL OR taken_at < to_time OR taken_at = to_time AND sample_id <= to_id"
            )
            .select(history.columns)
        )
