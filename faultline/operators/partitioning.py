"""Partitioning helpers that maintain parallelism for small but CPU-intensive tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.quoting import quote_identifier

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
IDS_PER_BLOCK = 512


def id_block(id_col: str) -> Column:
    """Bucket consecutive ids into blocks to colocate a trip's rows. Block size is bounded if ids are unique."""
    return F.expr(f"{quote_identifier(id_col)} div {IDS_PER_BLOCK}")


def repartition_scan(scan: DataFrame, id_col: str) -> DataFrame:
    """Repartition a file scan across all cores if it has fewer splits than cores. Larger scans are not shuffled."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan
        if scan.rdd.getNumPartitions() >= cores
        else scan.repartition(cores, id_block(id_col))
    )


def estimate_shuffle_partitions(scan: DataFrame) -> int:
    """Return the session's shuffle partition count, capped at the larger of the core and input split counts."""
    spark = scan.sparkSession
    max_partitions = max(
        spark.sparkContext.defaultParallelism, scan.rdd.getNumPartitions()
    )
    return min(int(spark.conf.get(SHUFFLE_PARTITIONS)), max_partitions)


def get_cpu_bound_partition_count(spark: SparkSession) -> int:
    """Return the partition count for CPU-bound stages, whose small partitions Spark would otherwise coalesce."""
    return max(
        int(spark.conf.get(SHUFFLE_PARTITIONS)),
        2 * spark.sparkContext.defaultParallelism,
    )
