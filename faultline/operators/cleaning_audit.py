"""Cleaning audit metrics: values recovered by imputation, rows dropped by filtering and duplicates removed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.numbers import is_numeric
from faultline.functions.quoting import column, quote_identifier, quote_identifiers
from faultline.operators.cleaning import clean_table, impute_telemetry, parse_telemetry
from faultline.operators.columns import all_not_null, strip_percent
from faultline.operators.reshape import aggregate_columns
from faultline.operators.summaries import missing_counts
from faultline.sources.storage import materialize
from faultline.spec import CleaningSpec


def count_missing_by_stage(
    raw: DataFrame, spec: CleaningSpec, clean: DataFrame | None = None
) -> DataFrame:
    """Return ``n_rows`` and ``n_missing`` per column for the parsed, imputed, filtered and distinct stages.

    Whether a null is imputed depends only on whether its group has a non-null value, so the first three stages
    come from one aggregation and need no join. Pass ``clean`` to reuse an already computed clean table.
    """
    group_counts = materialize(_count_non_null_by_group(raw, spec))

    def count_after_imputation(name: str) -> Column:
        non_null_count = quote_identifier(name)
        return F.expr(f"if(_keyed AND {non_null_count} > 0, _rows, {non_null_count})")

    imputed = group_counts.withColumns(
        {name: count_after_imputation(name) for name in (*spec.measures, *spec.merges)}
    )
    filtered = imputed.filter(
        " AND ".join(f"{quote_identifier(name)} = _rows" for name in spec.required)
        or "true"
    )
    distinct = missing_counts(
        clean_table(raw, spec) if clean is None else clean, spec.signature
    )
    return (
        _aggregate_stage_totals("parsed", group_counts, spec.needed_columns)
        .unionByName(
            _aggregate_stage_totals(
                "imputed", imputed, [*spec.needed_columns, *spec.merges]
            )
        )
        .unionByName(_aggregate_stage_totals("filtered", filtered, spec.signature))
        .unionByName(distinct.withColumn("stage", F.lit("distinct")))
    )


def _count_non_null_by_group(raw: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Return ``_rows``, ``_keyed`` and each column's non-null count (under the same name) per imputation group.

    Rows with a null key are never imputed, so they are grouped by whether they are already complete.
    """
    flags = {name: is_numeric(name) for name in spec.measures}
    flags |= {name: F.isnotnull(quote_identifier(name)) for name in spec.keys}
    has_keys = all_not_null(spec.keys)
    flagged = strip_percent(raw, spec.percent).select(
        F.when(has_keys, F.struct(*quote_identifiers(spec.keys))).alias("_group"),
        F.lit(True).alias(spec.label),
        *(flag.alias(name) for name, flag in flags.items()),
    )
    flagged = flagged.withColumns(
        {
            name: F.expr(" OR ".join(quote_identifiers(pair)))
            for name, pair in spec.merges.items()
        }
    )
    complete_without_key = F.expr(
        " AND ".join(["_group IS NULL", *quote_identifiers(spec.required)])
    )
    count_cols = quote_identifiers([*spec.needed_columns, *spec.merges])
    group_counts = flagged.groupBy("_group", complete_without_key).agg(
        F.count("*").alias("_rows"),
        *(F.expr(f"count_if({name}) AS {name}") for name in count_cols),
    )
    return group_counts.select(
        F.isnotnull("_group").alias("_keyed"), "_rows", *count_cols
    )


def _aggregate_stage_totals(
    stage: str, group_counts: DataFrame, cols: Sequence[str]
) -> DataFrame:
    n_rows = F.expr("coalesce(sum(_rows), 0)")
    totals = aggregate_columns(
        group_counts,
        cols,
        lambda name: {
            "n_rows": n_rows,
            "n_missing": F.expr(f"coalesce(sum(_rows - {quote_identifier(name)}), 0)"),
        },
    )
    return totals.select(F.lit(stage).alias("stage"), "*")


def compute_cleaning_yield(
    raw: DataFrame, spec: CleaningSpec, group_col: str
) -> DataFrame:
    """Count the dropped, duplicate and retained readings for each value of ``group_col``.

    A duplicate counts as foreign if the retained row has a different ``group_col`` value. Each retained row
    carries its occurrence count within its own group, which avoids joining it back to its duplicates.
    """
    narrowed_spec = spec.narrowed()
    imputed = impute_telemetry(parse_telemetry(raw, narrowed_spec), narrowed_spec)
    row_counts = materialize(
        imputed.groupBy(
            *quote_identifiers([*spec.signature, group_col]),
            all_not_null(spec.required).alias("_complete"),
        ).agg(F.min(column(spec.id_col)).alias("_first"), F.count("*").alias("_copies"))
    )
    deduped = (
        row_counts.filter("_complete")
        .groupBy(quote_identifiers(spec.signature))
        .agg(
            F.min_by(column(group_col), "_first").alias(group_col),
            F.min_by("_copies", "_first").alias("_own"),
        )
        .select(quote_identifier(group_col), "_own")
    )
    n_complete = "sum(if(_complete, _copies, 0))"
    return (
        row_counts.select(quote_identifier(group_col), "_complete", "_copies")
        .unionByName(deduped, allowMissingColumns=True)
        .groupBy(quote_identifier(group_col))
        .agg(
            F.expr("sum(_copies) AS n_raw"),
            F.expr(f"sum(_copies) - {n_complete} AS n_dropped"),
            F.expr(f"{n_complete} - count(_own) AS n_duplicate"),
            F.expr(f"{n_complete} - coalesce(sum(_own), 0) AS n_foreign_duplicate"),
            F.expr("count(_own) AS n_kept"),
        )
    )
