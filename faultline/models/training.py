"""Training data and derived statistics, computed once and shared by all models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.numbers import all_finite
from faultline.functions.quoting import (
    column,
    quote_identifier,
    quote_identifiers,
    string_array_literal,
)
from faultline.operators.quantiles import exact_quartiles, value_counts
from faultline.operators.scaling import RobustScaler, with_scale
from faultline.sources.storage import materialize


class TrainingSet:
    """Labelled rows whose features are all finite, stored in a reliable checkpoint.

    ``id_col`` must contain unique integers, which break ties between equidistant neighbours.

    Attributes:
        features: The feature columns, in model order.
        classes: The distinct labels in code-point order. Class indices refer to this list.
        class_sizes: The row count of each class.
        value_counts: The frequency of each distinct value, per feature.
        scaler: The robust scaler fitted to these rows.
    """

    def __init__(
        self, df: DataFrame, features: Sequence[str], label: str, id_col: str
    ) -> None:
        self.spark = df.sparkSession
        self.features = list(features)
        valid_df = df.filter(
            all_finite(features) & F.isnotnull(quote_identifier(label))
        )
        ids = column(id_col).cast("bigint")
        labels = column(label).cast("string")
        self._rows = materialize(
            valid_df.select(
                ids.alias("_id"), labels.alias("_class"), *quote_identifiers(features)
            )
        )
        class_counts = sorted(self._rows.groupBy("_class").count().collect())
        self.classes = [name for name, _ in class_counts]
        self.class_sizes = [count for _, count in class_counts]
        self.value_counts = value_counts(self._rows, features)
        self.scaler = RobustScaler.from_rows(
            with_scale(exact_quartiles(self.value_counts)).collect(), features
        )

    @property
    def n_rows(self) -> int:
        """The number of training rows."""
        return sum(self.class_sizes)

    def points(self, scaled: bool = True) -> DataFrame:
        """Return the training rows as ``id``, ``label`` (class index) and ``point`` (feature vector)."""
        feature_cols = (
            self.scaler.columns()
            if scaled
            else [column(name).cast("double") for name in self.features]
        )
        class_index = (
            F.array_position(string_array_literal(self.classes), F.col("_class")) - 1
        )
        return self._rows.select(
            F.col("_id").alias("id"),
            class_index.cast("int").alias("label"),
            F.array(*feature_cols).alias("point"),
        )
