"""Base classes for fitted classifiers."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.numbers import all_finite
from faultline.functions.quoting import quote_identifiers, string_array_literal
from faultline.operators.columns import require_columns
from faultline.operators.scaling import RobustScaler

PREDICTION = "predicted_code"


class Classifier(Model):
    """A fitted model with its scaler and class labels, usable as a Spark ML transformer.

    `transform` takes unscaled feature columns and adds ``predicted_code`` and the columns in `evidence`. These are
    null for rows with a missing feature, and for all rows if the training set was empty.

    Attributes:
        kind: The model type identifier used for persistence.
        evidence: Additional output columns, mapped to their data types.
        stored: Names of the additional constructor arguments, which are also the persisted attributes.
    """

    kind: ClassVar[str]
    evidence: ClassVar[dict[str, str]] = {}
    stored: ClassVar[tuple[str, ...]]

    def __init__(self, scaler: RobustScaler, classes: Sequence[str]) -> None:
        super().__init__()
        self.scaler = scaler
        self.features = list(scaler.features)
        self.classes = list(classes)

    @abstractmethod
    def _with_verdict(self, df: DataFrame) -> DataFrame:
        """Add a ``_verdict`` struct with the class index ``label`` and `evidence` fields, null for incomplete rows."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.features)
        if not self.classes:
            output_types = {PREDICTION: "string", **self.evidence}
            return dataset.withColumns(
                {name: F.lit(None).cast(dtype) for name, dtype in output_types.items()}
            )
        return self._with_verdict(dataset).select(
            *quote_identifiers(dataset.columns),
            string_array_literal(self.classes)[F.col("_verdict.label")].alias(
                PREDICTION
            ),
            *(f"_verdict.{name}" for name in self.evidence),
        )

    def _scaled_point(self) -> Column:
        return F.when(all_finite(self.features), F.array(*self.scaler.columns()))


class ProbabilisticClassifier(Classifier):
    """A classifier that outputs the most likely class and its ``probability``. Ties go to the lowest class index."""

    evidence = {"probability": "double"}

    @abstractmethod
    def _with_odds(self, df: DataFrame) -> DataFrame:
        """Add ``_odds``: an array of unnormalised class probabilities, null for incomplete rows."""

    def with_risk(self, df: DataFrame, negative_class: str) -> DataFrame:
        """Add ``risk``: the probability of any class but ``negative_class``, null where the prediction would be."""
        if not self.classes:
            return df.withColumn("risk", F.lit(None).cast("double"))
        negative_index = (
            self.classes.index(negative_class) if negative_class in self.classes else -1
        )
        risk = F.try_divide(
            _sum_odds(f"filter(_odds, (odds, class) -> class != {negative_index})"),
            _sum_odds("_odds"),
        )
        return self._with_odds(require_columns(df, self.features)).select(
            *quote_identifiers(df.columns), risk.alias("risk")
        )

    def _with_verdict(self, df: DataFrame) -> DataFrame:
        label = F.expr("int(array_position(_odds, array_max(_odds))) - 1 AS label")
        probability = F.try_divide(F.array_max("_odds"), _sum_odds("_odds")).alias(
            "probability"
        )
        return self._with_odds(df).withColumn("_verdict", F.struct(label, probability))


def _sum_odds(array_sql: str) -> Column:
    return F.expr(f"aggregate({array_sql}, 0D, (total, odds) -> total + odds)")
