"""Data quality checks and column summaries. Each scans its input once."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.numbers import (
    finite_or_null,
    is_numeric,
    parse_unrounded_numbers,
)
from faultline.functions.quoting import column, quote_identifier, quote_identifiers
from faultline.operators.columns import strip_percent
from faultline.operators.reshape import aggregate_columns, stack_columns
from faultline.sources.storage import materialize

# 2**15 registers give a standard error near 0.6%.
_SKETCH_BITS = 15
_NAN_SPELLINGS = ["".join(letters) for letters in product("nN", "aA", "nN")]


def row_count(df: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame with column ``n_rows``."""
    return df.agg(F.count("*").alias("n_rows"))


def preview(df: DataFrame, n: int = 20, order_by: str | None = None) -> DataFrame:
    """Return ``n`` arbitrary rows, or the first ``n`` sorted by ``order_by``.

    The cutoff value is computed from the sort column alone and pushed down as a filter, so the other
    columns are read only for candidate rows.
    """
    if order_by is None:
        return df.limit(n)
    key = column(order_by)
    cutoff = df.select(key).orderBy(key).limit(n).agg(F.max(key)).first()[0]
    return df.filter(key.isNull() | (key <= cutoff)).orderBy(key).limit(n)


def distinct_values(df: DataFrame, col: str, *extra_aggs: Column) -> DataFrame:
    """Return each distinct value, including null, with ``n_rows`` and any extra aggregates."""
    return df.groupBy(quote_identifier(col)).agg(
        F.count("*").alias("n_rows"), *extra_aggs
    )


def missing_counts(
    df: DataFrame, cols: Sequence[str], nan_text: bool = False
) -> DataFrame:
    """Count rows and null, NaN or infinite values per column. With ``nan_text``, the string 'NaN' counts too."""
    n_rows, masked = F.count("*"), _mask_non_finite(df, cols)
    if nan_text:
        masked = {
            name: F.when(~F.trim(value).isin(_NAN_SPELLINGS), value)
            for name, value in masked.items()
        }

    def build_aggs(name: str) -> dict[str, Column]:
        return {"n_rows": n_rows, "n_missing": n_rows - F.count(masked[name])}

    return aggregate_columns(df, cols, build_aggs)


def check_all_truthy(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count non-missing values and zeros or empty strings per column, and flag columns with none of the latter."""
    masked = _mask_non_finite(df, cols)
    dtypes = dict(df.dtypes)

    def build_aggs(name: str) -> dict[str, Column]:
        falsy_value = "" if dtypes[name] == "string" else 0
        return {
            "n_present": F.count(masked[name]),
            "n_zero": F.count_if(masked[name] == falsy_value),
        }

    return aggregate_columns(df, cols, build_aggs).withColumn(
        "all_nonzero", F.col("n_zero") == 0
    )


def _mask_non_finite(df: DataFrame, cols: Sequence[str]) -> dict[str, Column]:
    dtypes = dict(df.dtypes)
    return {
        name: (
            finite_or_null(name)
            if dtypes[name] in ("float", "double")
            else column(name)
        )
        for name in cols
    }


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return each column's type, counts, numeric mean and sample standard deviation, and string min and max.

    All statistics are aggregated map-side, so each task shuffles a single row.
    """
    dtypes = dict(df.dtypes)

    def build_aggs(name: str) -> dict[str, Column]:
        text_sql = f"string({quote_identifier(name)})"
        number_sql = f"_numbers[{cols.index(name)}]"
        stats = {
            "n": f"count({text_sql})",
            "n_numeric": f"count({number_sql})",
            "mean": f"avg({number_sql})",
            "stddev": f"stddev_samp({number_sql})",
            "min_text": f"min({text_sql})",
            "max_text": f"max({text_sql})",
        }
        return {
            "data_type": F.lit(dtypes[name]),
            **{field: F.expr(sql) for field, sql in stats.items()},
        }

    return aggregate_columns(
        df.withColumn("_numbers", parse_unrounded_numbers(cols)), cols, build_aggs
    )


def approx_cardinality(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return each column's exact non-null count and a HyperLogLog estimate of its distinct count."""

    def build_aggs(name: str) -> dict[str, Column]:
        # Hash the values because the sketch ignores empty strings.
        hashed = f"if({quote_identifier(name)} IS NULL, NULL, xxhash64({quote_identifier(name)}))"
        estimate = F.expr(
            f"hll_sketch_estimate(hll_sketch_agg({hashed}, {_SKETCH_BITS}))"
        )
        return {
            "n_present": F.count(quote_identifier(name)),
            "approx_distinct": estimate,
        }

    return aggregate_columns(df, cols, build_aggs)


def top_unparsable_values(
    df: DataFrame, cols: Sequence[str], percent_cols: Sequence[str], top_n: int = 10
) -> DataFrame:
    """Return each measure's ``top_n`` most frequent non-numeric strings and its total unparsable count."""
    text = F.col("text")
    stripped = F.when(
        F.col("column_name").isin(list(percent_cols)), F.replace(text, F.lit("%"))
    ).otherwise(text)
    long_df = stack_columns(
        df,
        [],
        cols,
        "column_name",
        lambda name: {"text": F.expr(f"string({quote_identifier(name)})")},
    )
    unparsable = long_df.withColumn("bare", stripped).filter(
        text.isNotNull() & ~is_numeric("bare")
    )
    counts = materialize(
        unparsable.groupBy("column_name", "text").agg(F.count("*").alias("n_rows"))
    )
    # Spark keeps only the top rows of each partition before it shuffles for this window.
    rank = F.row_number().over(
        Window.partitionBy("column_name").orderBy(F.desc("n_rows"), "text")
    )
    totals = counts.groupBy("column_name").agg(F.sum("n_rows").alias("n_unparsable"))
    return (
        counts.withColumn("place", rank)
        .filter(F.col("place") <= top_n)
        .join(F.broadcast(totals), "column_name")
        .selectExpr(
            "column_name AS measure",
            "place",
            "text AS raw_text",
            "n_rows",
            "n_unparsable",
        )
    )


def sensor_coverage(
    df: DataFrame,
    cols: Sequence[str],
    percent_cols: Sequence[str],
    by: Sequence[str],
    unit_col: str,
) -> DataFrame:
    """Compute the fraction of rows with a numeric value and the number of units with none, per group and measure."""
    per_unit = (
        strip_percent(df, percent_cols)
        .groupBy(quote_identifiers([*by, unit_col]))
        .agg(
            F.count("*").alias("_rows"),
            *(F.count_if(is_numeric(name)).alias(name) for name in cols),
        )
    )
    long_df = stack_columns(
        per_unit,
        [*by, unit_col, "_rows"],
        cols,
        "measure",
        lambda name: {"_present": column(name)},
    )
    return long_df.groupBy(*quote_identifiers(by), "measure").agg(
        F.sum("_rows").alias("n_rows"),
        F.sum("_present").alias("n_present"),
        (F.sum("_present") / F.sum("_rows")).alias("coverage"),
        F.count(quote_identifier(unit_col)).alias("n_units"),
        F.count(F.when(F.col("_present") == 0, column(unit_col))).alias(
            "n_silent_units"
        ),
    )


def missing_rates(
    df: DataFrame, cols: Sequence[str], percent_cols: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute null and unparsable counts and the missing rate per group and measure. Supports streaming."""
    n_rows = F.count("*")
    counts = aggregate_columns(
        strip_percent(df, percent_cols),
        cols,
        lambda name: {
            "n_rows": n_rows,
            "texts": F.count(quote_identifier(name)),
            "numbers": F.count_if(is_numeric(name)),
        },
        "measure",
        by,
    )
    return counts.selectExpr(
        *quote_identifiers(by),
        "measure",
        "n_rows",
        "n_rows - texts AS n_null",
        "texts - numbers AS n_unparsable",
        "(n_rows - numbers) / n_rows AS missing_rate",
    )
