"""Linear interpolation by row position."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.numbers import finite_double
from faultline.functions.quoting import quote_identifier
from faultline.operators.columns import all_not_null
from faultline.operators.ordering import RangePartitions, partition_by_range
from faultline.operators.partitioning import get_cpu_bound_partition_count
from faultline.sources.storage import materialize


def interpolate_linear(
    df: DataFrame,
    cols: Sequence[str],
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    count_col: str | None = None,
) -> DataFrame:
    """Cast ``cols`` to double and fill nulls by linear interpolation between the nearest non-null values.

    Interpolation uses row positions, not distances in ``order_by``, which must order each group uniquely.
    Leading nulls in a group stay null and trailing nulls are forward-filled. Rows with a null in
    ``order_by`` or ``partition_by`` do not count as positions and are not filled. ``count_col`` names an optional
    column with the number of values filled in each row. ``df`` should be stored or materialized.
    """
    numeric = df.withColumns({name: finite_double(name) for name in cols})
    flagged = numeric.withColumn("_placed", all_not_null([*partition_by, *order_by]))
    group_cols = ["_placed", *partition_by]
    segments = partition_by_range(flagged, order_by, group_cols)

    filled = {name: _interpolate_column(name, index) for index, name in enumerate(cols)}
    fill_flags = (
        f"int({quote_identifier(name)} IS NULL AND _left_{index} IS NOT NULL)"
        for index, name in enumerate(cols)
    )
    n_filled = F.expr(f"if(_placed, {' + '.join(fill_flags) or 0}, 0)")

    def select_output(
        rows: DataFrame, values: Mapping[str, Column], count: Column
    ) -> DataFrame:
        rows = rows.withColumns(
            {name: F.col(f"_group._{index}") for index, name in enumerate(group_cols)}
        )
        outputs = [
            values[name].alias(name) if name in values else quote_identifier(name)
            for name in df.columns
        ]
        return rows.select(*outputs, *([count.alias(count_col)] if count_col else []))

    # The grouping columns are already in the _group struct, so drop them before the shuffle.
    rows = _repartition_by_segment(segments.rows.drop(*group_cols), segments)
    rows = rows.withColumn(
        "_position", F.row_number().over(segments.within_piece).cast("bigint")
    )
    if not segments.several:
        return select_output(
            _with_nearest_anchors(rows, segments, cols), filled, n_filled
        )

    # Anchors are only needed next to a null or a segment boundary. Other complete rows skip the expensive windows.
    adjacent_gap_flags = [
        shift("_has_gap", 1, True).over(segments.within_piece)
        for shift in (F.lag, F.lead)
    ]
    rows = rows.withColumn("_has_gap", ~all_not_null(cols))
    rows = materialize(
        rows.withColumn("_near_gap", F.greatest("_has_gap", *adjacent_gap_flags)).drop(
            "_has_gap"
        )
    )
    near_gaps = _with_nearest_anchors(
        _repartition_by_segment(rows.filter("_near_gap"), segments), segments, cols
    )
    near_gaps = _with_cross_segment_anchors(near_gaps, segments, len(cols))
    return select_output(near_gaps, filled, n_filled).union(
        select_output(rows.filter("NOT _near_gap"), {}, F.lit(0))
    )


def _anchor_sql(position: str, value: str) -> str:
    """Build SQL for an anchor: a struct of position and value, or null if the value is null."""
    return (
        f"if({value} IS NULL, NULL, named_struct('at', {position}, 'value', {value}))"
    )


def _repartition_by_segment(rows: DataFrame, segments: RangePartitions) -> DataFrame:
    """Repartition with an explicit count so Spark does not coalesce the small but CPU-heavy window partitions."""
    return (
        rows.repartition(
            get_cpu_bound_partition_count(rows.sparkSession), "_range", "_group"
        )
        if segments.several
        else rows
    )


def _with_nearest_anchors(
    rows: DataFrame, segments: RangePartitions, cols: Sequence[str]
) -> DataFrame:
    """Add each column's nearest anchors ``_left_<i>`` and ``_right_<i>`` within the segment."""
    segment_window = segments.within_piece
    running_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    anchors, nearest = {}, {}
    for index, name in enumerate(cols):
        anchors[f"_anchor_{index}"] = F.expr(
            _anchor_sql("_position", quote_identifier(name))
        )
        nearest[f"_left_{index}"] = F.last(f"_anchor_{index}", ignorenulls=True).over(
            running_window
        )
        nearest[f"_right_{index}"] = F.expr(f"lead(_anchor_{index}) IGNORE NULLS").over(
            segment_window
        )
    return rows.withColumns(anchors).withColumns(nearest)


def _with_cross_segment_anchors(
    rows: DataFrame, segments: RangePartitions, n_cols: int
) -> DataFrame:
    """Fill each missing left or right anchor from the nearest segment on that side that has one.

    Each segment's first and last anchors are converted to group-wide positions, then to the receiving segment's.
    """
    start = F.coalesce(
        F.sum(F.max("_position")).over(segments.earlier_pieces), F.lit(0)
    )
    summary_aggs = [start.alias("_start")]
    carry_cols = [F.col("_start")]
    resolved_anchors = {}
    for side, agg_name, window in (
        ("left", "max", segments.earlier_pieces),
        ("right", "min", segments.later_pieces),
    ):
        for index in range(n_cols):
            name = f"_{side}_{index}"
            anchor = f"_anchor_{index}"
            summary_aggs.append(F.expr(f"{agg_name}({anchor}.at) AS {name}_at"))
            summary_aggs.append(
                F.expr(f"{agg_name}_by({anchor}.value, {anchor}.at) AS {name}_value")
            )
            group_anchor = F.expr(_anchor_sql(f"_start + {name}_at", f"{name}_value"))
            carry_cols.append(
                F.last(group_anchor, ignorenulls=True)
                .over(window)
                .alias(f"{name}_taken")
            )
            local_anchor_sql = _anchor_sql(
                f"{name}_taken.at - _start", f"{name}_taken.value"
            )
            resolved_anchors[name] = F.expr(f"coalesce({name}, {local_anchor_sql})")
    return segments.with_carry(rows, summary_aggs, carry_cols).withColumns(
        resolved_anchors
    )


def _interpolate_column(name: str, index: int) -> Column:
    left, right = f"_left_{index}", f"_right_{index}"
    interpolated = f"{left}.value + ({right}.value - {left}.value) * (_position - {left}.at) / ({right}.at - {left}.at)"
    return F.expr(
        f"coalesce({quote_identifier(name)}, if(_placed, coalesce({interpolated}, {left}.value), NULL))"
    )
