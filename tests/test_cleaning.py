"""Tests for parsing, imputation and row-level transformations, using inline test data."""

import math
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faultline.functions.means import MeanPolicy, mean_from_totals
from faultline.operators import columns
from faultline.operators.cleaning import clean_telemetry, dedupe
from faultline.operators.imputation import compute_group_means, impute_group_mean
from faultline.operators.joins import attach_group_stats, filter_by_keys
from faultline.spec import CleaningSpec
from tests.comparison import assert_rows, make_df

# Synthetic sensor strings covering edge cases and deliberately malformed values.
NUMERIC_PARSING_CASES = {
    "33.3%": 33.3,
    "%-5%": -5.0,
    " 42 ": 42.0,
    "+5": 5.0,
    ".5": 0.5,
    "5.": 5.0,
    "1.2E+03": 1200.0,
    "0.0000005": 0.000001,
    "-0.0000005": -0.000001,
    "0.00000049999999999999999999": 0.0,
    "999999999.9999994": 999999999.999999,
    "0e999": 0.0,
    "1e-99999999999": 0.0,
    "0" * 4000 + "7": 7.0,
    "1." + "0" * 4000 + "1": 1.0,
    **dict.fromkeys(
        [
            "999999999.9999995",
            "1e9",
            "1e99999999999",
            "9" * 4000,
            "48,6%",
            "88°C",
            "NaN",
            "Infinity",
        ]
    ),
    **dict.fromkeys(
        [
            "４２",
            "",
            " ",
            "00:03:28",
            "1d",
            "0x1p3",
            "5\n",
            "\t5",
            "1 2",
            ".",
            "e5",
            "--1",
            None,
        ]
    ),
}


def test_parses_numeric_strings(spark):
    df = make_df(spark, "text string", NUMERIC_PARSING_CASES).selectExpr(
        "text", "text AS number"
    )
    parsed = columns.parse_numbers(columns.strip_percent(df, ["number"]), ["number"])
    assert dict(parsed.collect()) == NUMERIC_PARSING_CASES


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.from_regex(r"[+-]?[0-9]{1,10}\.?[0-9]{0,9}([eE]-?[0-9])?", fullmatch=True),
        min_size=40,
    )
)
def test_parsing_matches_decimal_reference(spark, texts):
    def parse_with_decimal(text):
        value = Decimal(text)
        rounded = (
            value.quantize(Decimal("1e-6"), ROUND_HALF_UP)
            if abs(value) < 10**10
            else value
        )
        return float(rounded) if abs(rounded) < 10**9 else None

    parsed = columns.parse_numbers(
        make_df(spark, "text string", texts).selectExpr("text", "text AS x"), ["x"]
    )
    assert dict(parsed.collect()) == {text: parse_with_decimal(text) for text in texts}


def test_redundant_sensors_are_merged(spark):
    df = make_df(
        spark,
        "a double, b double",
        [(2.0, 5.0), (2.0, None), (None, 5.0), (None, None)],
    )
    assert_rows(
        columns.merge_sensors(df, "a", "b", "c").select("c"),
        [(3.5,), (2.0,), (5.0,), (None,)],
    )


def test_equal_merged_values_are_deduplicated(spark):
    df = make_df(spark, "a double, b double", [(0.1, 0.2), (0.3, 0.0), (0.15, None)])
    assert dedupe(columns.merge_sensors(df, "a", "b", "c"), ["c"]).count() == 1


def test_casts_truncate_and_return_null_for_invalid_values(spark):
    df = make_df(
        spark,
        "a string, b double",
        [("12.7", -2.7), ("NaN", 1e300), ("00:03:28", math.nan)],
    )
    assert_rows(
        columns.cast_columns(df, {"a": "int", "b": "int"}),
        [(12, -2), (None, None), (None, None)],
    )


def test_projection_ignores_unknown_columns_in_drop_list(spark):
    df = make_df(spark, "a int, `b (x.y)` int, c int", [])
    assert columns.project_columns(
        df, keep=["b (x.y)", "a"], drop=["a", "unknown"]
    ).columns == ["b (x.y)"]


def test_require_columns_reports_all_missing_columns(spark):
    with pytest.raises(ValueError, match="b, c"):
        columns.require_columns(make_df(spark, "a int", []), ["a", "b", "c"])


@pytest.mark.parametrize(
    ("policy", "values", "expected"),
    [
        (MeanPolicy.TRUNCATED, [1, 2], 1),
        (MeanPolicy.TRUNCATED, [-1, -2], -1),
        (MeanPolicy.TRUNCATED, [0.1] * 9 + [9.1], 1),
        (MeanPolicy.ONE_DECIMAL, [10.1, 10.2], 10.2),
        (MeanPolicy.ONE_DECIMAL, [-10.1, -10.2], -10.2),
        (MeanPolicy.TWO_DECIMALS, [1.005], 1.01),
        (MeanPolicy.TWO_DECIMALS, [1.005, 1.005, 1.004999], 1.0),
        (MeanPolicy.TWO_DECIMALS_THEN_TRUNCATED, [2.996], 3),
        (MeanPolicy.UNROUNDED, [0, 0, 1], 1 / 3),
    ],
)
def test_imputes_exact_mean_with_rounding_policy(spark, policy, values, expected):
    df = make_df(
        spark,
        "id bigint, k string, x double",
        [(i, "a", x) for i, x in enumerate([None, *values])],
    )
    assert_rows(
        impute_group_mean(df, ["k"], {"x": policy}, "id").drop("k"),
        enumerate([expected, *values]),
    )


def test_mean_is_exact_when_fixed_point_sum_exceeds_64_bits(spark):
    units = 2_500 * 10**12 + 10**12 // 2
    count = 10**12
    totals = make_df(
        spark,
        "units_x bigint, millionths_x bigint, count_x bigint",
        [(units, -1, count)],
    )
    assert Fraction(units, count) == Fraction("2500.5")
    means = totals.select(
        mean_from_totals("x", MeanPolicy.TRUNCATED),
        mean_from_totals("x", MeanPolicy.ONE_DECIMAL),
    )
    assert_rows(means, [(2500, 2500.5)])


def test_imputation_skips_all_null_groups_and_null_keys(any_spark):
    rows = [(1, "a", None), (2, None, 5.0), (3, None, None)]
    df = make_df(any_spark, "id bigint, k string, x double", rows)
    assert_rows(impute_group_mean(df, ["k"], {"x": MeanPolicy.UNROUNDED}, "id"), rows)
    assert_rows(
        compute_group_means(df, ["k"], {"x": MeanPolicy.UNROUNDED}),
        [("a", 1, None), (None, 2, 5.0)],
    )


def test_null_keys_match_in_key_filter_but_not_in_stats_join(any_spark):
    df = make_df(
        any_spark, "k string, x int", [("a", 1), ("a", 1), ("b", 2), (None, 3)]
    )
    stats = make_df(any_spark, "k string, m int", [("a", 10), (None, 30), ("z", 0)])
    assert_rows(
        attach_group_stats(df, stats, ["k"]),
        [("a", 1, 10), ("a", 1, 10), ("b", 2, None), (None, 3, None)],
    )
    assert_rows(filter_by_keys(df, stats, ["k"]), [("a", 1), ("a", 1), (None, 3)])


def test_cleaning_supports_custom_spec_with_special_characters_in_column_names(spark):
    spec = CleaningSpec(
        id_col="line no.",
        label="fault `code`",
        default_label="OK",
        keys=("pump (id)",),
        policies={
            "load %": MeanPolicy.ONE_DECIMAL,
            "temp.1": MeanPolicy.UNROUNDED,
            "temp.2": MeanPolicy.UNROUNDED,
        },
        features=("load %", "temp (C)"),
        percent=("load %",),
        merges={"temp (C)": ("temp.1", "temp.2")},
        required=("temp (C)",),
        whole_features=("temp (C)",),
        fraction_features=("load %",),
    )
    rows = [
        (1, "p", "10%", "20", "23", None),
        (2, "p", "10.0%", "20.0", "23", "OK"),
        (3, "p", "junk", None, "31", "HOT"),
        (4, "q", "50%", None, None, None),
    ]
    raw_df = make_df(
        spark, "a bigint, b string, c string, d string, e string, f string", rows
    )
    raw_df = raw_df.toDF(spec.id_col, *spec.needed_columns)
    assert_rows(
        clean_telemetry(raw_df, spec), [(1, 0.1, 21, "OK"), (3, 0.1, 25, "HOT")]
    )
