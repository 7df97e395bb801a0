"""Size thresholds at which operators switch strategy. Each is a Spark config that can be set per session."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """An integer Spark config with a default value."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the limit's value for the given session."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum measured size of a lookup table to broadcast. Larger tables use a salted join instead.
BROADCAST_BYTES = Limit("spark.faultline.broadcastBytes", 32 << 20)

# Broadcast limit for fitted trees. Larger forests predict in batches; for a larger tree, rows are shuffled by subtree.
MODEL_BYTES = Limit("spark.faultline.modelBytes", 256 << 20)

# Broadcast limit for the top levels of trees trained together. Beyond it, each subtree gets more rows instead.
TRUNK_BYTES = Limit("spark.faultline.trunkBytes", 256 << 20)

# Tables above this row count are range-partitioned before any window function is applied.
WINDOW_ROWS = Limit("spark.faultline.windowRows", 25_000)

# Maximum rows per NumPy task: the rows of one subtree, or the targets of one neighbour search.
TASK_ROWS = Limit("spark.faultline.taskRows", 200_000)

# Partition count for a streaming job's tables that are looked up by key. Fixed when the job is first started.
KEY_BUCKETS = Limit("spark.faultline.keyBuckets", 16)
