"""Test that approximate queries stay within their documented error bounds."""

import math

import numpy as np
import pytest

from faultline.plans import inspection, preparation
from faultline.plans.inputs_sql import CLEANING, unpivot_sql
from faultline.vehicles import FEATURES, MEASURES, RAW_TEXT_COLUMNS
from tests.brute_force import load_split_rows
from tests.comparison import assert_rows, query_duckdb


@pytest.fixture(params=["fleet_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quartiles_within_rank_error(row, values):
    sorted_values, n = np.sort(values), len(values)
    assert row.n == n
    for probability, quartile in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
        rank = probability * (n - 1)
        tolerance = 0.001 * n + 1
        min_rank = max(math.floor(rank - tolerance), 0)
        max_rank = min(math.ceil(rank + tolerance), n - 1)
        assert sorted_values[min_rank] <= quartile <= sorted_values[max_rank]


def test_approx_robust_scaler_is_within_rank_error(spark, data_dir):
    points = load_split_rows(data_dir, "train").points
    stats = {
        row.feature: row
        for row in preparation.approx_robust_scaler(spark, data_dir).collect()
    }
    for name, values in zip(FEATURES, points.T):
        assert_quartiles_within_rank_error(stats[name], values)
        assert stats[name].scale == (stats[name].q3 - stats[name].q1 or 1)


def test_approx_box_stats_are_within_rank_error(spark, data_dir):
    from_clause = f"FROM ({unpivot_sql('parsed', 'trouble_codes', MEASURES)}) WHERE value IS NOT NULL"
    groups = query_duckdb(
        f"WITH {CLEANING} SELECT trouble_codes, feature, list(value::DOUBLE) {from_clause} GROUP BY ALL",
        data_dir,
    )
    expected = {
        (code, measure): np.array(values) for code, measure, values in groups.fetchall()
    }
    rows = inspection.approx_box_stats(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(expected)
    for row in rows:
        values, fence_offset = expected[row[:2]], 1.5 * (row.q3 - row.q1)
        assert_quartiles_within_rank_error(row, values)
        assert (row.min_value, row.max_value) == (values.min(), values.max())
        assert row.n_outliers == np.sum(
            (values < row.q1 - fence_offset - 1e-9)
            | (values > row.q3 + fence_offset + 1e-9)
        )


def test_approx_cardinality_is_within_relative_error(spark, data_dir):
    estimates = {
        row.column_name: row
        for row in inspection.approx_column_cardinality(spark, data_dir).collect()
    }
    for name in RAW_TEXT_COLUMNS:
        counts = query_duckdb(
            f"SELECT count({name}), count(DISTINCT {name}) FROM obd_readings", data_dir
        )
        ((non_null_count, distinct_count),) = counts.fetchall()
        assert estimates[name].n_present == non_null_count
        assert estimates[name].approx_distinct == pytest.approx(
            distinct_count, rel=0.05
        )


def test_approx_queries_handle_empty_tables(spark, empty_dir):
    assert_rows(
        preparation.approx_robust_scaler(spark, empty_dir),
        [(name, 0, *[None] * 4) for name in FEATURES],
    )
    assert_rows(
        inspection.approx_column_cardinality(spark, empty_dir),
        [(name, 0, 0) for name in RAW_TEXT_COLUMNS],
    )
    assert_rows(inspection.approx_box_stats(spark, empty_dir), [])
