"""Narrow (shuffle-free) transformations: null filling, parsing, casting, projection and filtering."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.numbers import finite_or_null, midpoint, parsed_numbers
from faultline.functions.quoting import column, quote_identifier, quote_identifiers


def require_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise a `ValueError` listing all missing columns."""
    existing = set(df.columns)
    missing = [name for name in cols if name not in existing]
    if missing:
        raise ValueError(f"The table lacks the columns: {', '.join(missing)}")
    return df


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill nulls in each column with the given constant."""
    return df.withColumns(
        {name: F.coalesce(column(name), F.lit(value)) for name, value in values.items()}
    )


def fill_from_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Fill nulls in each column from its fallback column. Non-null values are unchanged."""
    return df.withColumns(
        {
            name: F.expr(
                f"coalesce({quote_identifier(name)}, {quote_identifier(source)})"
            )
            for name, source in mapping.items()
        }
    )


def strip_percent(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove all percent signs from string columns."""
    return df.withColumns(
        {name: F.expr(f"replace({quote_identifier(name)}, '%')") for name in cols}
    )


def parse_numbers(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Parse string columns as doubles. Non-numeric values become null instead of failing the job."""
    if not cols:
        return df
    parsed_cols = {
        name: F.expr(f"_numbers[{index}]") for index, name in enumerate(cols)
    }
    return (
        df.withColumn("_numbers", parsed_numbers(cols))
        .withColumns(parsed_cols)
        .drop("_numbers")
    )


def null_non_finite(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Replace NaN and infinities with null, the only missing-value representation that operators emit."""
    return df.withColumns({name: finite_or_null(name) for name in cols})


def merge_sensors(
    df: DataFrame, first_col: str, second_col: str, output_col: str
) -> DataFrame:
    """Add the mean of two redundant sensor columns, falling back to whichever is non-null."""
    return df.withColumn(
        output_col,
        F.coalesce(
            midpoint(first_col, second_col), column(first_col), column(second_col)
        ),
    )


def project_columns(
    df: DataFrame, keep: Sequence[str] | None = None, drop: Iterable[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns (all by default), then remove ``drop``. Unknown names in ``drop`` are ignored."""
    return (df if keep is None else df.select(quote_identifiers(keep))).drop(*drop)


def all_not_null(cols: Iterable[str]) -> Column:
    """Return a predicate that is true when all the columns are non-null."""
    return F.expr(
        " AND ".join(f"{quote_identifier(name)} IS NOT NULL" for name in cols) or "true"
    )


def drop_incomplete(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop the rows in which any required column is null or NaN."""
    return df.dropna(how="any", subset=quote_identifiers(required))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns, returning null for values that cannot be cast. Integer casts truncate toward zero."""
    string_cols = {name for name, dtype in df.dtypes if dtype == "string"}
    parsed = parse_numbers(
        df,
        [
            name
            for name, dtype in types.items()
            if name in string_cols and dtype != "string"
        ],
    )
    return parsed.withColumns(
        {
            name: F.expr(f"try_cast({quote_identifier(name)} AS {dtype})")
            for name, dtype in types.items()
        }
    )


def percent_to_fraction(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Divide numeric percent columns by 100."""
    return df.withColumns(
        {name: F.expr(f"double({quote_identifier(name)}) / 100") for name in cols}
    )
