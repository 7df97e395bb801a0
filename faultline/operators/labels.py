"""Encode class labels as integer indices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.quoting import quote_identifier
from faultline.operators.joins import attach_group_stats
from faultline.operators.ordering import with_running_totals
from faultline.sources.storage import materialize


def build_label_dictionary(
    df: DataFrame, col: str, output_col: str = "label"
) -> DataFrame:
    """Map each distinct non-null value to its 0-based rank in code-point order."""
    values = materialize(
        df.select(quote_identifier(col)).dropna().distinct()
    ).withColumn("_one", F.lit(1))
    ranked = with_running_totals(values, ["_one"], order_by=[col])
    return ranked.select(
        quote_identifier(col), F.col("_one_before").cast("int").alias(output_col)
    )


def encode_labels(
    df: DataFrame, col: str, dictionary: DataFrame | None = None
) -> DataFrame:
    """Add each row's label index using a stored `build_label_dictionary` result, or one built from ``df``."""
    return attach_group_stats(
        df, build_label_dictionary(df, col) if dictionary is None else dictionary, [col]
    )
