"""Transform raw string readings into the clean table and the feature table according to a `CleaningSpec`."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.quoting import column, quote_identifier, quote_identifiers
from faultline.operators.columns import (
    cast_columns,
    drop_incomplete,
    fill_constant,
    merge_sensors,
    parse_numbers,
    percent_to_fraction,
    require_columns,
    strip_percent,
)
from faultline.operators.imputation import impute_group_mean
from faultline.operators.interpolation import interpolate_linear
from faultline.spec import CleaningSpec


def dedupe(
    df: DataFrame, cols: Sequence[str], id_col: str | None = None, *extra_aggs: Column
) -> DataFrame:
    """Deduplicate on ``cols``. If ``id_col`` is given, include each group's minimum id and any extra aggregates."""
    if id_col is None:
        return df.select(quote_identifiers(cols)).distinct()
    deduped = df.groupBy(quote_identifiers(cols)).agg(
        F.min(column(id_col)).alias(id_col), *extra_aggs
    )
    return deduped.select(
        quote_identifiers(
            [id_col, *(name for name in deduped.columns if name != id_col)]
        )
    )


def parse_telemetry(raw: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Fill null labels with the default and parse the measures as numbers, keeping all rows."""
    labelled = fill_constant(
        require_columns(raw, spec.needed_columns), {spec.label: spec.default_label}
    )
    return parse_numbers(strip_percent(labelled, spec.percent), spec.measures)


def impute_telemetry(parsed: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Impute missing values with group means and merge redundant sensors, keeping all rows."""
    imputed = impute_group_mean(parsed, spec.keys, spec.policies, spec.id_col)
    for name, (first_col, second_col) in spec.merges.items():
        imputed = merge_sensors(imputed, first_col, second_col, name)
    return imputed


def clean_table(raw: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Return the complete, deduplicated readings, each with its minimum id, in the original logger units."""
    narrowed_spec = spec.narrowed()
    parsed = parse_telemetry(
        require_columns(raw, [spec.id_col, *spec.needed_columns]), narrowed_spec
    )
    return dedupe(
        drop_incomplete(impute_telemetry(parsed, narrowed_spec), spec.required),
        spec.signature,
        spec.id_col,
    )


def to_model_units(df: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Truncate the integer features and convert percentages to fractions."""
    return percent_to_fraction(
        cast_columns(df, dict.fromkeys(spec.whole_features, "int")),
        spec.fraction_features,
    )


def clean_telemetry(raw: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Return the clean table in model units as a single lazy plan."""
    return to_model_units(clean_table(raw, spec), spec)


def build_feature_table(clean: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Convert a stored or materialized clean table to model units and interpolate remaining nulls in id order."""
    return interpolate_linear(
        to_model_units(clean, spec), spec.features, order_by=[spec.id_col]
    )


def get_rejected_rows(
    raw: DataFrame, spec: CleaningSpec, reasons: Mapping[str, str]
) -> DataFrame:
    """Return the raw readings dropped as incomplete, with one flag per required column, named by ``reasons``."""
    narrowed_spec = spec.narrowed(spec.required)
    missing_flags = {
        reasons[name]: F.isnull(F.coalesce(*quote_identifiers(spec.sources_of(name))))
        for name in spec.required
    }
    any_missing = reduce(or_, missing_flags.values())
    raw_cols = {name: f"_raw_{name}" for name in narrowed_spec.measures}
    parsed = parse_telemetry(
        raw.withColumns({raw_col: column(name) for name, raw_col in raw_cols.items()}),
        narrowed_spec,
    )
    # The `_had_gap` predicate is pushed below the join, so only the few incomplete rows are shuffled in full.
    imputed = impute_telemetry(
        parsed.withColumn("_had_gap", any_missing), narrowed_spec
    )
    return imputed.filter(F.col("_had_gap") & any_missing).select(
        *(
            F.expr(
                f"{quote_identifier(raw_cols.get(name, name))} AS {quote_identifier(name)}"
            )
            for name in raw.columns
        ),
        *(flag.alias(reason) for reason, flag in missing_flags.items()),
    )
