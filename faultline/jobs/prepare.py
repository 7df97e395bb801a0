"""Prepare model input from the feature table.

Imputation and interpolation run before the split, so validation values leak into training rows. For a
leakage-free estimate, split by vehicle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.numbers import all_finite
from faultline.operators.labels import encode_labels, build_label_dictionary
from faultline.operators.scaling import fit_robust_scaler, robust_scale
from faultline.operators.splitting import TRAIN, train_val_split
from faultline.operators.summaries import distinct_values, row_count
from faultline.sources.tables import write_tables
from faultline.vehicles import FEATURES, LABEL


def prepare_model_input(features: DataFrame, id_col: str, output_uri: str) -> DataFrame:
    """Label-encode a materialized feature table, hold out exactly 30% and scale using training set statistics.

    Writes the ``labels``, ``scaler`` and ``split_sizes`` tables under ``output_uri``.
    ``split_sizes`` also counts the rows dropped as incomplete.
    """
    is_complete = all_finite(FEATURES)
    split_df = train_val_split(features.filter(is_complete), id_col, exact=True)
    dropped_count = row_count(features.filter(~is_complete)).withColumn(
        "split", F.lit("dropped")
    )
    tables = write_tables(
        output_uri,
        labels=build_label_dictionary(features, LABEL),
        scaler=fit_robust_scaler(split_df.filter(F.col("split") == TRAIN), FEATURES),
        split_sizes=distinct_values(split_df, "split").unionByName(dropped_count),
    )
    scaled = robust_scale(
        encode_labels(split_df, LABEL, tables["labels"]), tables["scaler"]
    )
    return scaled.select(id_col, "split", LABEL, "label", *FEATURES)
