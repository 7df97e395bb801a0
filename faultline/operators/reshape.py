"""Reshape tables from wide to long format, and convert between columns and feature vectors."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.matrices import double_array
from faultline.functions.numbers import all_finite, finite_double, all_elements_finite
from faultline.functions.quoting import (
    column,
    quote_identifier,
    quote_identifiers,
    string_array_literal,
)
from faultline.operators.columns import null_non_finite

OK = "ok"
INCOMPLETE = "incomplete"
BAD_LENGTH = "bad_length"


def stack_columns(
    df: DataFrame,
    id_cols: Sequence[str],
    cols: Sequence[str],
    name_col: str,
    build_fields: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Unpivot to one row per input row and column, with the ids, column name and ``build_fields(name)`` values.

    Each field is stored in a flat array, which keeps the generated code small regardless of table width.
    """
    per_column = [build_fields(name) for name in cols]
    first_field, *other_fields = per_column[0]
    arrays = [
        F.array(*(values[field] for values in per_column)).alias(field)
        for field in (first_field, *other_fields)
    ]
    # With a non-outer explode, Spark would infer a filter on the array and evaluate every element twice.
    exploded = df.select(*quote_identifiers(id_cols), *arrays).select(
        "*", F.posexplode_outer(first_field).alias("_index", "_first")
    )
    index = F.col("_index")
    return exploded.select(
        *quote_identifiers(id_cols),
        string_array_literal(cols)[index].alias(name_col),
        F.col("_first").alias(first_field),
        *(F.col(field)[index].alias(field) for field in other_fields),
    )


def aggregate_columns(
    df: DataFrame,
    cols: Sequence[str],
    build_aggs: Callable[[str], Mapping[str, Column]],
    name_col: str = "column_name",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the same aggregates for many columns in one pass, returning one row per group and column."""
    per_column = {name: build_aggs(name) for name in cols}
    wide_df = df.groupBy(quote_identifiers(by)).agg(
        *(
            value.alias(f"{field}:{name}")
            for name in cols
            for field, value in per_column[name].items()
        )
    )
    return stack_columns(
        wide_df,
        by,
        cols,
        name_col,
        lambda name: {
            f: F.expr(quote_identifier(f"{f}:{name}")) for f in per_column[name]
        },
    )


def melt(df: DataFrame, id_cols: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Unpivot to the id columns, ``feature`` and a double ``value``. Missing values are kept as nulls."""
    return stack_columns(
        df, id_cols, cols, "feature", lambda name: {"value": finite_double(name)}
    )


def fill_missing_names(
    stats: DataFrame, name_col: str, names: Sequence[str]
) -> DataFrame:
    """Reindex a table with at most one row per name. Missing names get 0 in bigint columns and null in others."""
    names_df = stats.sparkSession.range(0, 1, 1, 1).select(
        F.explode(string_array_literal(names)).alias(name_col)
    )
    count_cols = [name for name, dtype in stats.dtypes if dtype == "bigint"]
    return names_df.join(F.broadcast(stats), name_col, "left").fillna(0, count_cols)


def assemble_features(
    df: DataFrame, cols: Sequence[str], output_col: str = "features"
) -> DataFrame:
    """Replace the columns by one ``array<double>``, leaving out rows that lack a finite value."""
    return (
        df.filter(all_finite(cols))
        .withColumn(output_col, double_array(cols))
        .drop(*cols)
    )


def is_complete_vector(vector_col: str, n_features: int) -> Column:
    """Return a predicate matching feature vectors of exactly ``n_features`` finite numbers."""
    return (
        F.array_size(quote_identifier(vector_col)) == n_features
    ) & all_elements_finite(column(vector_col))


def unpack_features(
    df: DataFrame, cols: Sequence[str], vector_col: str = "features"
) -> DataFrame:
    """Replace a feature vector with a ``status`` and one column per feature, using null for invalid values."""
    length_check = f"array_size({quote_identifier(vector_col)}) <=> {len(cols)}"
    elements = {
        name: F.expr(
            f"if({length_check}, get({quote_identifier(vector_col)}, {i}), NULL)"
        )
        for i, name in enumerate(cols)
    }
    status = (
        F.when(all_finite(cols), OK)
        .when(F.expr(length_check), INCOMPLETE)
        .otherwise(BAD_LENGTH)
    )
    other_cols = [name for name in df.columns if name != vector_col]
    unpacked = null_non_finite(df.withColumns(elements), cols)
    return unpacked.select(
        *quote_identifiers(other_cols), status.alias("status"), *quote_identifiers(cols)
    )
