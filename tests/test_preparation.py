"""Tests for label encoding, train/validation splits, scaling and metrics, using inline test data."""

import hashlib
import math

import pytest
from faultline.operators.labels import encode_labels
from faultline.operators.scaling import fit_robust_scaler, robust_scale
from faultline.operators.splitting import train_val_split
from tests.comparison import assert_rows, make_df, session_with_limits


def get_validation_ids(df):
    return {row.id for row in df.filter("split = 'validation'").collect()}


def test_labels_are_encoded_in_code_point_order(spark):
    codes = ["P0217", "NIL", "NIL", "C0300", "Ａ", "\U0001f697"]
    assert_rows(
        encode_labels(make_df(spark, "code string", codes), "code"),
        zip(codes, [2, 1, 1, 0, 3, 4]),
    )


def test_split_assignments_are_stable_when_rows_are_added(spark):
    before, after = (
        get_validation_ids(train_val_split(spark.range(n), "id"))
        for n in (5_000, 10_000)
    )
    assert len(after) == 3_082
    assert before == {row_id for row_id in after if row_id < 5_000}


@pytest.mark.parametrize(
    ("n", "fraction", "size"),
    [(10_000, 0.3, 3_000), (1, 0.3, 1), (50, 0.14, 7), (9, 0, 0), (9, 1, 9)],
)
def test_exact_split_assigns_lowest_hashes_to_validation(spark, n, fraction, size):
    ids = session_with_limits(spark, window_rows=2).range(n).repartition(3)
    expected = sorted(
        range(n), key=lambda row_id: hashlib.md5(f"20:{row_id}".encode()).hexdigest()
    )[:size]
    assert get_validation_ids(train_val_split(ids, "id", fraction, exact=True)) == set(
        expected
    )


def test_robust_scaler_interpolates_quartiles_and_handles_zero_iqr(spark):
    train = make_df(spark, "x int, k int", [(1, 5), (2, 5), (3, 5), (10, 5)])
    stats = fit_robust_scaler(train, ["x", "k"])
    assert_rows(stats, [("x", 4, 1.75, 2.5, 4.75, 3), ("k", 4, 5, 5, 5, 1)])
    assert_rows(
        robust_scale(make_df(spark, "x int, k int", [(10, 7), (1, None)]), stats),
        [(2.5, 2), (-0.5, None)],
    )


@pytest.fixture
def verdicts(spark):
    return make_df(
        spark,
        "truth int, said int",
        [(0, 0), (0, 1), (1, 1), (1, 1), (2, 3), (None, 1), (1, None)],
    )
