"""Replay archived tables as source files, for backfills and restart testing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.concurrency import run_concurrently
from faultline.operators.joins import attach_group_stats
from faultline.sources.storage import move, scratch_folder

LINES_PER_VOLUME = 100_000


def restore_exports(
    lines: DataFrame, uri: str, lines_per_volume: int = LINES_PER_VOLUME
) -> None:
    """Append archived exports (``file_id``, ``line_no``, ``line_text``) to a folder as CSV files with headers.

    A large export is split into volumes that each repeat its header, so that no single task has to write all
    of it. Files are written under ``file_id=N/volume=M``, and their paths sort in line order.
    """
    file_stats = lines.groupBy("file_id").agg(
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        F.ceil(F.count("*") / lines_per_volume).alias("volumes"),
    )
    relative_position = (
        "(double(line_no) - first_line) / (double(last_line) - first_line)"
    )
    data_line_volume = (
        f"array(least(floor(volumes * {relative_position}), volumes - 1))"
    )
    volumes = F.expr(
        f"explode(if(line_no = first_line, sequence(0L, volumes - 1), {data_line_volume}))"
    )
    # Readers strip one byte order mark and one CR, so write both to make every archived line round-trip exactly.
    text = F.when(
        F.expr("line_no = first_line"), F.concat(F.lit("\ufeff"), "line_text")
    ).otherwise(F.col("line_text"))
    (
        attach_group_stats(lines, file_stats, ["file_id"], salt_by=["line_no"])
        .withColumn("volume", volumes)
        .withColumn("volume", F.lpad(F.col("volume").cast("string"), 9, "0"))
        .repartition("file_id", "volume")
        .sortWithinPartitions("file_id", "volume", "line_no")
        .select("file_id", "volume", text.alias("text"))
        .write.partitionBy("file_id", "volume")
        .mode("append")
        .text(uri, lineSep="\r\n")
    )


def write_parquet(rows: DataFrame, uri: str) -> None:
    """Write a replay batch as Parquet files."""
    rows.write.parquet(uri)


class Replay:
    """Replays a stored table into a new folder, ``inbox``, as consecutive batches of roughly equal size.

    Each iteration moves one staged batch into the inbox, so a running stream never sees a partially written file.
    """

    def __init__(
        self,
        df: DataFrame,
        arrival_col: str,
        num_batches: int,
        write: Callable[[DataFrame, str], None] = write_parquet,
    ) -> None:
        self._spark = df.sparkSession
        self.inbox, self._staging = scratch_folder(
            self._spark, "inbox"
        ), scratch_folder(self._spark, "staging")
        batches = {
            f"delivery-{index}": batch
            for index, batch in enumerate(
                _split_by_arrival(df, arrival_col, num_batches)
            )
        }
        run_concurrently(
            self._spark,
            {
                name: partial(write, batches[name], f"{self._staging}/{name}")
                for name in batches
            },
        )
        self._waiting = list(batches)

    def __iter__(self) -> Iterator[str]:
        while self._waiting:
            name = self._waiting.pop(0)
            move(self._spark, f"{self._staging}/{name}", f"{self.inbox}/{name}")
            yield name


def _split_by_arrival(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    """Split a table into ``num_batches`` parts at the quantiles of a non-null timestamp or numeric column."""
    is_timestamp = dict(df.dtypes)[arrival_col].startswith("timestamp")
    arrival = F.col(arrival_col)
    arrival_value = (arrival.cast("timestamp") if is_timestamp else arrival).cast(
        "double"
    )
    probs = [index / num_batches for index in range(1, num_batches)]
    quantiles = df.select(arrival_value.alias("moment")).approxQuantile(
        "moment", probs, 0.01
    ) or [0.0] * len(probs)
    bounds = [float("-inf"), *quantiles, float("inf")]
    return [
        df.filter((arrival_value > start) & (arrival_value <= end))
        for start, end in pairwise(bounds)
    ]
