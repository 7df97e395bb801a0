"""Impute missing values with group means."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.means import (
    MeanPolicy,
    mean_from_totals,
    total_aggregates,
    total_column_names,
)
from faultline.functions.quoting import (
    column,
    quote_identifier,
    quote_identifiers,
    string_array_literal,
)
from faultline.operators.columns import all_not_null, fill_from_columns
from faultline.operators.joins import (
    attach_group_stats,
    compute_salt,
    salted_join,
    salt_bitmask,
)
from faultline.operators.partitioning import id_block
from faultline.operators.reshape import stack_columns, fill_missing_names
from faultline.sources.storage import materialize

NO_LEVEL = "none"


def compute_group_totals(
    df: DataFrame, keys: Sequence[str], cols: Iterable[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``n_rows`` and exact totals of the parsed columns per group. Also supports streaming DataFrames."""
    totals = [aggregate for name in cols for aggregate in total_aggregates(name)]
    return df.groupBy(quote_identifiers(keys)).agg(
        F.count("*").alias("n_rows"), *extra_aggs, *totals
    )


def compute_group_means(
    df: DataFrame,
    keys: Sequence[str],
    policies: Mapping[str, MeanPolicy],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute ``n_rows``, any extra aggregates and each ``mean_<column>`` per group, including null-key groups."""
    totals = compute_group_totals(df, keys, policies, *extra_aggs)
    means = {
        f"mean_{name}": mean_from_totals(name, policy)
        for name, policy in policies.items()
    }
    return totals.withColumns(means).drop(*_all_total_names(policies))


def impute_group_mean(
    df: DataFrame, keys: Sequence[str], policies: Mapping[str, MeanPolicy], id_col: str
) -> DataFrame:
    """Fill nulls in the parsed columns with the group mean. Rows with a null key are left unchanged.

    The means are partially aggregated map-side and joined back with a salt derived from ``id_col``, which spreads
    large groups over many tasks. The means grow with the table, so they get no broadcast hint. Rows with a null
    key are not aggregated but still pass through the join, since handling them separately would need another scan.
    """
    salt = compute_salt(id_block(id_col))
    means = compute_group_means(
        df.filter(all_not_null(keys)), keys, policies, salt_bitmask(salt)
    ).drop("n_rows")
    mean_cols = {name: f"mean_{name}" for name in policies}
    return fill_from_columns(salted_join(df, means, keys, salt), mean_cols).drop(
        *mean_cols.values()
    )


def summarize_imputation(
    df: DataFrame, keys: Sequence[str], policies: Mapping[str, MeanPolicy], id_col: str
) -> DataFrame:
    """Report count, mean and stddev per ``measure`` before and after imputation, plus remaining nulls by cause."""
    originals = df.withColumns({f"before_{name}": column(name) for name in policies})
    imputed = impute_group_mean(originals, keys, policies, id_col).withColumn(
        "keyed", all_not_null(keys)
    )
    values = stack_columns(
        imputed,
        ["keyed"],
        list(policies),
        "measure",
        lambda name: {"before": column(f"before_{name}"), "after": column(name)},
    )
    summary = values.groupBy("measure").agg(
        *(
            agg_func(stage).alias(f"{prefix}_{stage}")
            for stage in ("before", "after")
            for prefix, agg_func in (
                ("n", F.count),
                ("mean", F.avg),
                ("stddev", F.stddev_pop),
            )
        ),
        F.expr("count_if(after IS NULL AND NOT keyed) AS n_open_null_key"),
        F.expr("count_if(after IS NULL AND keyed) AS n_open_no_donor"),
    )
    return fill_missing_names(summary, "measure", list(policies))


def compute_fallback_fills(
    df: DataFrame, levels: Mapping[str, Sequence[str]], cols: Sequence[str], id_col: str
) -> DataFrame:
    """Return one row per missing value with its ``measure``, the first ``fill_level`` that has a mean, and that mean.

    ``levels`` is ordered from finest to coarsest, and later levels must use a subset of the first level's keys.
    Coarser means are rolled up from the finest level's totals and joined to its groups, so the input rows are
    aggregated once and joined once. A level is skipped where any of its keys is null.
    """
    (finest_level, finest_keys), *coarser_levels = levels.items()
    salt = compute_salt(id_block(id_col))
    totals = materialize(
        compute_group_totals(df, finest_keys, cols, salt_bitmask(salt))
    )
    means = F.array(*(mean_from_totals(name, MeanPolicy.UNROUNDED) for name in cols))
    sums = [
        F.expr(f"sum({total}) AS {total}")
        for total in quote_identifiers(_all_total_names(cols))
    ]

    finest_means = F.when(all_not_null(finest_keys), means).alias(
        f"means_{finest_level}"
    )
    groups = totals.select(*quote_identifiers(finest_keys), "_salts", finest_means)
    for level, keys in coarser_levels:
        name = f"means_{level}"
        level_means = (
            totals.groupBy(quote_identifiers(keys))
            .agg(*sums)
            .select(*quote_identifiers(keys), means.alias(name))
        )
        if keys:
            groups = attach_group_stats(groups, level_means, keys, salt_by=finest_keys)
        else:
            groups = groups.withColumn(name, level_means.scalar())

    null_flags = F.array(*(F.isnull(quote_identifier(name)) for name in cols))
    flagged = df.select(
        *quote_identifiers([id_col, *finest_keys]), null_flags.alias("_is_gap")
    )
    missing_values = (
        salted_join(flagged, groups, finest_keys, salt, match_null_keys=True)
        .select("*", F.posexplode_outer("_is_gap").alias("_index", "_open"))
        .filter("_open")
    )
    index = F.col("_index")
    candidates = {level: column(f"means_{level}")[index] for level in levels}
    fill_level = F.coalesce(
        *(F.when(mean.isNotNull(), level) for level, mean in candidates.items()),
        F.lit(NO_LEVEL),
    )
    return missing_values.select(
        quote_identifier(id_col),
        string_array_literal(cols)[index].alias("measure"),
        fill_level.alias("fill_level"),
        F.coalesce(*candidates.values()).alias("filled_value"),
    )


def _all_total_names(cols: Iterable[str]) -> list[str]:
    return [total for name in cols for total in total_column_names(name)]
