"""Order-dependent operations that avoid sorting a whole table or group in a single task.

The table is range-partitioned on its sort key. Window functions run within each range, and values from other
ranges come from a summary table with about one row per range.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from faultline.functions.quoting import column, quote_identifier, quote_identifiers
from faultline.limits import WINDOW_ROWS
from faultline.operators.partitioning import get_cpu_bound_partition_count

MAX_RANGES = 1 << 16
# Ranges are hash-partitioned across tasks, so each task needs several of them to balance the load.
_RANGES_PER_TASK = 4
_SAMPLE_KEYS_PER_BOUNDARY = 8


@dataclass(frozen=True)
class RangePartitions:
    """A range-partitioned table. A segment (``piece`` in property names) is one group's rows within one range.

    Attributes:
        rows: The table with the helper columns ``_range`` and ``_group``, a struct of fields ``_0``, ``_1``, ...
        order_by: The sort columns within a group.
        several: Whether there is more than one range.
    """

    rows: DataFrame
    order_by: Sequence[str]
    several: bool

    @property
    def within_piece(self) -> WindowSpec:
        """Ordered window over the rows of one segment."""
        return Window.partitionBy("_range", "_group").orderBy(
            *quote_identifiers(self.order_by)
        )

    @property
    def earlier_pieces(self) -> WindowSpec:
        """Window over the group's preceding segments, for a summary with one row per segment."""
        return (
            Window.partitionBy("_group")
            .orderBy("_range")
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    @property
    def later_pieces(self) -> WindowSpec:
        """Window over the group's following segments, nearest last. A reversed running frame takes linear time."""
        return (
            Window.partitionBy("_group")
            .orderBy(F.desc("_range"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def with_carry(
        self,
        df: DataFrame,
        summary_aggs: Sequence[Column],
        carry_exprs: Sequence[Column],
    ) -> DataFrame:
        """Aggregate each segment, evaluate ``carry_exprs`` over the other segments, and join the result to ``df``.

        Only groups that span a range boundary get carry values; the others get nulls. Each boundary splits at
        most one group, so the broadcast never exceeds ``2 * MAX_RANGES`` rows.
        """
        segments = df.groupBy("_range", "_group").agg(*summary_aggs)
        n_other_segments = F.count("*").over(self.earlier_pieces) + F.count("*").over(
            self.later_pieces
        )
        carry_df = segments.select(
            "_range", "_group", n_other_segments.alias("_others"), *carry_exprs
        )
        return df.join(
            F.broadcast(carry_df.filter("_others > 0").drop("_others")),
            ["_range", "_group"],
            "left",
        )


def partition_by_range(
    df: DataFrame, order_by: Sequence[str], partition_by: Sequence[str] = ()
) -> RangePartitions:
    """Assign rows to similarly sized ranges of ``partition_by`` and ``order_by``, splitting skewed groups.

    Boundaries are estimated from a bounded sample of keys and embedded in the plan. They affect only load
    balancing, never results. ``df`` is scanned several times, so it should be stored or materialized.
    """
    fields = [
        column(name).alias(f"_{index}")
        for index, name in enumerate([*partition_by, *order_by])
    ]
    key = F.struct(*fields)
    group = F.struct(*fields[: len(partition_by)]) if partition_by else F.lit(0)
    n_rows = df.count()
    n_ranges = _range_count(df.sparkSession, n_rows)
    index = (
        _range_index(
            key, _estimate_range_boundaries(df, key, n_rows, n_ranges), n_ranges
        )
        if n_ranges > 1
        else F.lit(0)
    )
    return RangePartitions(
        df.withColumns({"_range": index, "_group": group}), order_by, n_ranges > 1
    )


def _range_count(spark: SparkSession, n_rows: int) -> int:
    limit = WINDOW_ROWS.of(spark)
    if n_rows <= limit:
        return 1
    return min(
        max(_RANGES_PER_TASK * get_cpu_bound_partition_count(spark), n_rows // limit),
        MAX_RANGES,
        n_rows,
    )


def _estimate_range_boundaries(
    df: DataFrame, key: Column, n_rows: int, n_ranges: int
) -> Column:
    """Return a constant, sorted array of ``n_ranges - 1`` keys, passed as JSON so any length takes one JVM call."""
    keys = df.select(key.alias("key"))
    sampled = keys.sample(
        min(1.0, _SAMPLE_KEYS_PER_BOUNDARY * n_ranges / n_rows), seed=0
    )
    boundaries_sql = f"transform(sequence(1L, {n_ranges - 1}), i -> get(keys, int(i * size(keys) div {n_ranges})))"
    json_df = sampled.selectExpr("sort_array(collect_list(key)) AS keys").selectExpr(
        f"to_json({boundaries_sql})"
    )
    return F.from_json(
        F.lit(json_df.first()[0]), ArrayType(keys.schema["key"].dataType)
    )


def _range_index(key: Column, boundaries: Column, n_ranges: int) -> Column:
    """Count the boundaries at or below the key using binary search."""
    steps = F.lit(
        [1 << power for power in reversed(range((n_ranges - 1).bit_length()))]
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.try_element_at(boundaries, index + step) <= key, index + step
        ).otherwise(index)

    # Make the result non-nullable; otherwise a join on it would infer a filter that repeats the search.
    return F.coalesce(F.aggregate(steps, F.lit(0), advance), F.lit(0))


def with_running_totals(
    df: DataFrame,
    sum_cols: Sequence[str],
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<col>_before``, the sum over the group's preceding rows, and ``<col>_total``, the group total."""
    ranges = partition_by_range(df, order_by, partition_by)
    preceding = ranges.within_piece.rowsBetween(Window.unboundedPreceding, -1)
    full_segment = ranges.within_piece.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    windows = {"earlier": ranges.earlier_pieces, "later": ranges.later_pieces}
    if ranges.several:
        ranged_df = ranges.with_carry(
            ranges.rows,
            [F.sum(quote_identifier(name)).alias(name) for name in sum_cols],
            [
                F.sum(quote_identifier(name))
                .over(windows[side])
                .alias(f"_{side}_{name}")
                for name in sum_cols
                for side in windows
            ],
        )
    else:
        ranged_df = ranges.rows.withColumns(
            {f"_{side}_{name}": F.lit(0) for name in sum_cols for side in windows}
        )

    totals = []
    for name in sum_cols:
        earlier_sum, later_sum = (
            F.zeroifnull(column(f"_{side}_{name}")) for side in windows
        )
        sum_expr = F.sum(quote_identifier(name))
        totals.append(
            (earlier_sum + F.coalesce(sum_expr.over(preceding), F.lit(0))).alias(
                f"{name}_before"
            )
        )
        totals.append(
            (earlier_sum + sum_expr.over(full_segment) + later_sum).alias(
                f"{name}_total"
            )
        )
    return ranged_df.select(*quote_identifiers(df.columns), *totals)


def with_adjacent_rows(
    df: DataFrame,
    cols: Sequence[str],
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group and ``cols`` of the ``previous`` and ``following`` row, or null."""
    ranges = partition_by_range(df, order_by, partition_by)
    value = F.struct(*quote_identifiers(cols))
    key = F.struct(*quote_identifiers(order_by))
    ranged_df = ranges.rows
    position = F.row_number().over(ranges.within_piece).cast("bigint")
    previous = F.lag(value).over(ranges.within_piece)
    following = F.lead(value).over(ranges.within_piece)
    if ranges.several:
        ranged_df = ranges.with_carry(
            ranged_df,
            [
                F.count("*").alias("_n"),
                F.min_by(value, key).alias("_first"),
                F.max_by(value, key).alias("_last"),
            ],
            [
                F.sum("_n").over(ranges.earlier_pieces).alias("_n_earlier"),
                F.last("_last").over(ranges.earlier_pieces).alias("_earlier"),
                F.last("_first").over(ranges.later_pieces).alias("_later"),
            ],
        )
        position += F.zeroifnull("_n_earlier")
        previous = F.coalesce(previous, "_earlier")
        following = F.coalesce(following, "_later")
    new_cols = {"position": position, "previous": previous, "following": following}
    return ranged_df.select(
        *quote_identifiers(df.columns),
        *(value.alias(name) for name, value in new_cols.items()),
    )
