"""Test summaries, histograms, correlations, quantiles and interpolation against literals, NumPy and pandas."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faultline.operators import histograms, summaries
from faultline.operators.correlation import correlation_matrix
from faultline.operators.interpolation import interpolate_linear
from faultline.operators.ordering import with_running_totals
from faultline.operators.outliers import box_stats, find_iqr_outliers
from faultline.operators.quantiles import exact_quartiles, value_counts
from tests.comparison import assert_rows, make_df, session_with_limits

COLUMN_NAME = "x (kPa.)"
few_examples = settings(max_examples=4, deadline=None, database=None, derandomize=True)
nullable_floats = st.one_of(
    st.none(), st.integers(-5, 5).map(float), st.floats(-1e6, 1e6)
)


def create_single_column_df(spark, values):
    return make_df(spark, f"id bigint, `{COLUMN_NAME}` double", list(enumerate(values)))


def get_nonempty_bins(histogram_df):
    return {row.bin: row.n for row in histogram_df.collect() if row.n}


def test_describe_string_column_uses_numeric_stats_and_lexicographic_min_max(spark):
    df = make_df(
        spark,
        "t string, unused string",
        [("9", None), ("10", None), ("x", None), (None, None)],
    )
    expected = [
        ("t", "string", 3, 2, 9.5, math.sqrt(0.5), "10", "x"),
        ("unused", "string", 0, 0, *[None] * 4),
    ]
    assert_rows(summaries.describe_columns(df, df.columns), expected)


def test_nan_counts_as_missing(spark):
    assert_rows(
        summaries.missing_counts(
            create_single_column_df(spark, [1.0, math.nan, None]), [COLUMN_NAME]
        ),
        [(COLUMN_NAME, 3, 2)],
    )


def test_detects_zeros_and_empty_strings(spark):
    df = make_df(
        spark,
        "a double, b int, c int, d string",
        [(1.0, 1, None, " "), (-0.0, None, None, "")],
    )
    expected = [
        ("a", 2, 1, False),
        ("b", 1, 0, True),
        ("c", 0, 0, True),
        ("d", 2, 1, False),
    ]
    assert_rows(summaries.check_all_truthy(df, df.columns), expected)


def test_preview_and_counts(spark):
    df = make_df(spark, "a int", [3, None, 1, 1, 2])
    assert_rows(summaries.preview(df, 3, order_by="a"), [(None,), (1,), (1,)])
    assert summaries.preview(df, 2).count() == 2
    assert_rows(summaries.row_count(df), [(5,)])
    assert_rows(summaries.distinct_values(df, "a"), [(None, 1), (1, 2), (2, 1), (3, 1)])


def test_histograms_include_last_edge_and_widen_constant_range(spark):
    df = create_single_column_df(spark, [0, 1, 2, 3, 10])
    assert get_nonempty_bins(histograms.histogram(df, [COLUMN_NAME])) == dict.fromkeys(
        [0, 2, 4, 7, 23], 1
    )
    assert get_nonempty_bins(
        histograms.padded_histogram(df, [COLUMN_NAME])
    ) == dict.fromkeys([7, 10, 14, 17, 42], 1)
    assert get_nonempty_bins(
        histograms.histogram(create_single_column_df(spark, [5, 5]), [COLUMN_NAME])
    ) == {12: 2}
    assert (
        histograms.histogram(
            create_single_column_df(spark, [None, math.inf]), [COLUMN_NAME]
        ).count()
        == 0
    )


def test_histogram_and_normal_fit_match_numpy_with_custom_bins(spark):
    values = np.random.default_rng(1).normal(3, 2, 500)
    df = create_single_column_df(spark, values.tolist())
    margin = 0.15 * np.ptp(values)
    counts, edges = np.histogram(
        values, np.linspace(values.min() - margin, values.max() + margin, 12)
    )
    expected = zip(
        [COLUMN_NAME] * 11,
        range(11),
        edges.tolist(),
        edges[1:].tolist(),
        counts.tolist(),
    )
    assert_rows(
        histograms.padded_histogram(df, [COLUMN_NAME], pad=0.15, edges=12), expected
    )
    density = (
        np.exp(-(((edges - values.mean()) / values.std()) ** 2) / 2)
        / values.std()
        / math.sqrt(2 * math.pi)
    )
    assert_rows(
        histograms.normal_fit(df, [COLUMN_NAME], 0.15, 12).select("edge", "density"),
        enumerate(density.tolist()),
    )


def test_correlation_matches_pandas_and_is_null_for_constant_column(spark):
    pdf = pd.DataFrame(
        {
            "x": [1.0, 2, 3, 4] * 3,
            "y": [2, None, 6, 8] * 3,
            "z": [4, 3, 1, None] * 3,
            "k": 0.1,
        }
    )
    expected = [
        (x, y, None if "k" in (x, y) else pdf[x].corr(pdf[y])) for x in pdf for y in pdf
    ]
    assert_rows(
        correlation_matrix(spark.createDataFrame(pdf).repartition(4), list(pdf)).drop(
            "n"
        ),
        expected,
    )


def test_box_stats_and_iqr_outliers(any_spark):
    df = create_single_column_df(any_spark, [0, 1, 2, 3, 10])
    assert_rows(
        box_stats(df, [COLUMN_NAME], by=[]), [(COLUMN_NAME, 5, 1, 2, 3, 0, 3, 1)]
    )
    assert_rows(
        find_iqr_outliers(df, [COLUMN_NAME], [], "id"), [(4, COLUMN_NAME, 10, "high")]
    )


@few_examples
@given(
    st.lists(st.floats(-1e9, 1e9), min_size=60, max_size=200, unique=True),
    st.integers(0, 80),
)
def test_quartiles_across_range_partitions_match_numpy(
    cramped_spark, distinct_values, num_duplicates
):
    values = distinct_values + distinct_values[:1] * num_duplicates
    expected = (COLUMN_NAME, len(values), *np.percentile(values, [25, 50, 75]).tolist())
    assert_rows(
        exact_quartiles(
            value_counts(create_single_column_df(cramped_spark, values), [COLUMN_NAME])
        ),
        [expected],
    )


def test_interpolation_treats_rows_as_equally_spaced(any_spark):
    df = make_df(
        any_spark,
        "at bigint, x int",
        list(zip([1, 2, 3, 50, 51, 99], [None, 10, None, None, 40, None])),
    )
    interpolated_df = interpolate_linear(df, ["x"], ["at"], count_col="n")
    assert_rows(
        interpolated_df,
        zip([1, 2, 3, 50, 51, 99], [None, 10, 20, 30, 40, 40], [0, 0, 1, 1, 0, 1]),
    )


@few_examples
@given(
    st.lists(
        st.tuples(st.sampled_from("aaabc"), nullable_floats, st.integers(1, 30)),
        min_size=15,
        max_size=40,
    )
)
def test_interpolation_across_range_partitions_matches_pandas(cramped_spark, runs):
    rows = [
        (group, value if step == 0 else None)
        for group, value, length in runs
        for step in range(length + 2)
    ]
    pdf = pd.DataFrame(rows, columns=["group", "x"]).astype({"x": float})
    expected = pdf.groupby("group").x.transform(pd.Series.interpolate)
    df = make_df(
        cramped_spark,
        "at bigint, group string, x double",
        [(index, *row) for index, row in enumerate(rows)],
    )
    actual = (
        interpolate_linear(df, ["x"], ["at"], ["group"]).toPandas().sort_values("at").x
    )
    assert actual.tolist() == pytest.approx(expected.tolist(), nan_ok=True, abs=1e-6)


def test_interpolation_is_correct_when_window_buffers_spill(spark):
    session = session_with_limits(spark)
    session.conf.set("spark.sql.windowExec.buffer.in.memory.threshold", 10)
    session.conf.set("spark.sql.windowExec.buffer.spill.threshold", 100)
    df = session.range(1001).selectExpr(
        "id", "if(id % 125 IN (0, 1, 5), 2 * id, NULL) AS x"
    )
    assert_rows(
        interpolate_linear(df, ["x"], ["id"]), [(i, 2 * i) for i in range(1001)]
    )


def test_running_totals_span_range_partitions_and_preserve_null_groups(cramped_spark):
    rows = [
        (group, pos, pos % 7)
        for group, size in (("hot", 300), (None, 50), ("tiny", 1))
        for pos in range(size)
    ]
    expected = [
        (
            group,
            pos,
            n,
            sum(m for g, i, m in rows if g == group and i < pos),
            sum(m for g, _, m in rows if g == group),
        )
        for group, pos, n in rows
    ]
    df = make_df(cramped_spark, "group string, at int, n bigint", rows)
    assert_rows(with_running_totals(df, ["n"], ["at"], ["group"]), expected)
