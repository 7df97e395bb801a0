"""Running aggregates over the raw telemetry stream, kept in Spark's state store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.operators.cleaning import parse_telemetry
from faultline.operators.imputation import compute_group_means
from faultline.operators.summaries import missing_rates
from faultline.streaming.job import StreamJob
from faultline.streaming.sinks import KeyedTable
from faultline.vehicles import (
    KEYS,
    MEAN_POLICIES,
    MEASURES,
    PERCENT_MEASURES,
    VEHICLE_SPEC,
)


class _RunningAggregate(StreamJob):
    """Upserts the groups updated by each micro-batch."""

    output_mode = "update"
    table: KeyedTable

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class MinuteMeans(_RunningAggregate):
    """Maintains the vehicle-minute means. The state holds exact sums; rounding is applied only on output."""

    def __init__(self, spark: SparkSession, output_uri: str) -> None:
        super().__init__(spark, output_uri)
        keys = [f"{name} string" for name in KEYS]
        means = [
            f"mean_{name} {policy.sql_type}" for name, policy in MEAN_POLICIES.items()
        ]
        self.table = KeyedTable(
            spark,
            f"{output_uri}/means",
            ", ".join([*keys, "n_rows bigint", *means]),
            KEYS,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return compute_group_means(
            parse_telemetry(stream_df, VEHICLE_SPEC), KEYS, MEAN_POLICIES
        )


class MissingRates(_RunningAggregate):
    """Counts null and unparsable values per load day and sensor."""

    def __init__(self, spark: SparkSession, output_uri: str) -> None:
        super().__init__(spark, output_uri)
        schema = "load_day date, measure string, n_rows bigint, n_null bigint, n_unparsable bigint, missing_rate double"
        self.table = KeyedTable(
            spark, f"{output_uri}/missing_rates", schema, ["load_day", "measure"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        dated_df = stream_df.withColumn("load_day", F.to_date("loaded_at"))
        return missing_rates(dated_df, MEASURES, PERCENT_MEASURES, ["load_day"])
