"""Parquet sinks with idempotent micro-batch writes and partition-pruned reads.

Each batch is written to its own directory, which is committed once Spark writes the ``_SUCCESS`` marker. A batch
retried after a failure sees the same earlier batches, and either completes its write or finds it already committed.
Each directory can be partitioned into hash buckets, so that later batches read only the buckets they need.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faultline.functions.quoting import quote_identifiers
from faultline.limits import KEY_BUCKETS
from faultline.operators.joins import filter_by_keys
from faultline.sources.storage import exists, list_folders_with_marker

DELETED = "_deleted"
_SUCCESS_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class BucketSpec:
    """Hash partitioning of a table into ``count`` buckets by the SQL expressions in ``key``."""

    key: str
    count: int

    @classmethod
    def by_period(cls, key: str) -> BucketSpec:
        """Use enough buckets for one per day or month, while capping the partitions that invalid dates can create."""
        return cls(key, 4096)

    @classmethod
    def by_key(cls, spark: SparkSession, key_cols: Sequence[str]) -> BucketSpec:
        """Bucket a high-cardinality key using the session's `KEY_BUCKETS` setting."""
        return cls(", ".join(quote_identifiers(key_cols)), KEY_BUCKETS.of(spark))

    @property
    def name(self) -> str:
        """The partition column name. It includes the bucket count to prevent reads with a mismatched count."""
        return f"bucket_of_{self.count}"

    @property
    def number(self) -> Column:
        """The expression that computes a row's bucket ID."""
        return F.expr(f"pmod(xxhash64({self.key}), {self.count})")


class BatchTable:
    """An append-only table.

    Every ``merge_every`` batches, all rows are compacted into one directory. This bounds the number of directories
    a reader opens, however long the stream has run. Older directories can be left to the storage retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        uri: str,
        schema: str,
        buckets: BucketSpec | None = None,
        merge_every: int | None = 32,
    ) -> None:
        self._spark = spark
        self._uri = uri
        self._schema = StructType.fromDDL(schema)
        self._buckets = buckets
        self._merge_every = merge_every

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch unless it is already committed, and return its stored rows."""
        if self._is_committed(batch_id):
            # Streaming state only advances if the batch is evaluated, even when its output is already committed.
            df.write.format("noop").mode("overwrite").save()
        else:
            self._write(df, self._folder(batch_id))
        if self._merges_after(batch_id) and not self._is_committed(
            batch_id, batch_id + 1
        ):
            self._write(self.read(batch_id + 1), self._folder(batch_id, batch_id + 1))
        return self.read_batches([batch_id])

    def holds(self, batch_id: int) -> bool:
        """Return whether a batch is committed, in its own directory or as the last batch of a compacted one."""
        return self._span_ending_with(batch_id) > 0

    def last_batch(self) -> int:
        """Return the highest committed batch ID, or -1. Lists the whole table, which micro-batches never need to do."""
        dir_names = list_folders_with_marker(self._spark, self._uri, _SUCCESS_MARKER)
        return max((int(name.rpartition("-")[2]) for name in dir_names), default=-1)

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read committed rows, optionally limited to batch IDs below ``before`` and the buckets ``near`` hashes to."""
        return self._scan(
            self._covering(self.last_batch() if before is None else before - 1), near
        )

    def read_batches(
        self, batch_ids: Iterable[int], near: DataFrame | None = None
    ) -> DataFrame:
        """Read the given batches, skipping any that are not committed."""
        return self._scan(
            [
                self._folder(batch_id)
                for batch_id in batch_ids
                if self._is_committed(batch_id)
            ],
            near,
        )

    def _folder(self, last_id: int, span: int = 1) -> str:
        return (
            f"{self._uri}/batch-{last_id}"
            if span == 1
            else f"{self._uri}/batches-{last_id + 1 - span}-{last_id}"
        )

    def _is_committed(self, last_id: int, span: int = 1) -> bool:
        return exists(self._spark, f"{self._folder(last_id, span)}/{_SUCCESS_MARKER}")

    def _merges_after(self, batch_id: int) -> bool:
        return bool(self._merge_every) and (batch_id + 1) % self._merge_every == 0

    def _span_ending_with(self, last_id: int) -> int:
        """Return the largest number of batches in a committed directory ending at ``last_id``, or 0 if none exists."""
        compacted_spans = (
            range(last_id + 1, 0, -self._merge_every)
            if self._merges_after(last_id)
            else ()
        )
        return next(
            (
                span
                for span in (*compacted_spans, 1)
                if self._is_committed(last_id, span)
            ),
            0,
        )

    def _covering(self, last_id: int) -> list[str]:
        """Return the fewest directories that cover all committed batches up to and including ``last_id``."""
        paths = []
        while last_id >= 0:
            span = self._span_ending_with(last_id)
            paths += [self._folder(last_id, span)] if span else []
            last_id -= span or 1
        return paths

    def _write(self, df: DataFrame, path: str) -> None:
        df = df.select(quote_identifiers(self._schema.names))
        partition_col = None
        if self._buckets:
            partition_col = self._buckets.name
            df = df.withColumn(partition_col, self._buckets.number).hint(
                "rebalance", partition_col
            )
        options = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
            "partitionOverwriteMode": "static",
        }
        df.write.options(**options).parquet(
            path, mode="overwrite", partitionBy=partition_col
        )

    def _scan(self, paths: list[str], near: DataFrame | None = None) -> DataFrame:
        if not paths:
            return (
                self._spark.range(0)
                .select(F.lit(None).cast(self._schema).alias("row"))
                .select("row.*")
                .limit(0)
            )
        if near is None:
            return (
                self._spark.read.schema(self._schema)
                .option("recursiveFileLookup", True)
                .parquet(*paths)
            )
        bucket_ids = [
            bucket_id
            for (bucket_id,) in near.select(self._buckets.number).distinct().collect()
        ]
        df = reduce(DataFrame.union, map(self._partitioned, paths))
        return df.filter(F.col(self._buckets.name).isin(bucket_ids)).drop(
            self._buckets.name
        )

    def _partitioned(self, path: str) -> DataFrame:
        """Read a directory with its bucket column, which partition discovery adds unless the directory is empty."""
        df = self._spark.read.schema(self._schema).parquet(path)
        if self._buckets.name in df.columns:
            return df
        if df.inputFiles():
            raise ValueError(
                f"{path} was not written with {self._buckets.count} buckets"
            )
        return df.withColumn(self._buckets.name, F.lit(None).cast("int"))


class KeyedTable:
    """A merge-on-read table with upserts and deletes. Batches write only changes; reads take each key's latest version.

    Every ``snapshot_every`` batches a full snapshot is written, which bounds the number of versions a reader
    has to merge. Older directories are then no longer read and can be left to the storage retention policy.
    ``buckets`` must depend only on the key columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        uri: str,
        schema: str,
        keys: Sequence[str],
        buckets: BucketSpec | None = None,
        snapshot_every: int = 50,
    ) -> None:
        versioned_schema = f"{schema}, _batch bigint, {DELETED} boolean"
        self._changes = BatchTable(
            spark, f"{uri}/changes", versioned_schema, buckets, merge_every=None
        )
        self._snapshots = BatchTable(
            spark, f"{uri}/snapshots", versioned_schema, buckets, merge_every=None
        )
        self._keys = keys
        self._snapshot_every = snapshot_every

    def upsert(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Insert or replace rows, delete those whose optional `DELETED` flag is set, and return the changes."""
        flagged_df = (
            df if DELETED in df.columns else df.withColumn(DELETED, F.lit(False))
        )
        changes_df = self._changes.append(
            flagged_df.withColumn("_batch", F.lit(batch_id).cast("bigint")), batch_id
        )
        if (batch_id + 1) % self._snapshot_every == 0:
            self._snapshots.append(self._newest(self._versions(batch_id + 1)), batch_id)
        return changes_df.drop("_batch")

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current state of the table, or its state prior to batch ``before``."""
        return self._newest(self._versions(before)).drop("_batch", DELETED)

    def matching(self, keys_df: DataFrame, on: Sequence[str], before: int) -> DataFrame:
        """Look up rows prior to batch ``before`` that match ``keys_df`` on the given keys, reading only their buckets."""
        return self._newest(
            filter_by_keys(self._versions(before, keys_df), keys_df, on)
        ).drop("_batch", DELETED)

    def _versions(self, before: int | None, near: DataFrame | None = None) -> DataFrame:
        end_id = self._changes.last_batch() + 1 if before is None else before
        candidate_ids = reversed(
            range(self._snapshot_every - 1, end_id, self._snapshot_every)
        )
        snapshot_id = next(filter(self._snapshots.holds, candidate_ids), -1)
        changes_df = self._changes.read_batches(range(snapshot_id + 1, end_id), near)
        return changes_df.union(self._snapshots.read_batches([snapshot_id], near))

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        keys = quote_identifiers(self._keys)
        latest_first_window = Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(
            F.desc("_batch")
        )
        ranked_df = versions_df.withColumn(
            "_age", F.row_number().over(latest_first_window)
        )
        return ranked_df.filter(f"_age = 1 AND NOT {DELETED}").drop("_age")
