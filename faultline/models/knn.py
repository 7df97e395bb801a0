"""The k-nearest-neighbour classifier. The model stores its training data as a distributed DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.quoting import quote_identifier, string_array_literal
from faultline.models.base import Classifier
from faultline.models.training import TrainingSet
from faultline.operators.neighbours import NeighbourSearch, drop_excess_duplicates
from faultline.operators.scaling import RobustScaler
from faultline.sources.storage import materialize

# Scaling the search radius by this factor prunes most cells while keeping recall above 95%.
APPROXIMATE_RADIUS_FACTOR = 0.6


def knn(train: TrainingSet, k: int = 5) -> KnnModel:
    """Fit a k-nearest-neighbour classifier by materialising the scaled training rows."""
    return KnnModel(
        train.scaler,
        train.classes,
        k,
        materialize(drop_excess_duplicates(train.points(), k)),
    )


class KnnModel(Classifier):
    """Outputs the plurality class of the exact ``k`` neighbours and its ``votes``. Ties go to the lowest index."""

    kind = "knn"
    evidence = {"votes": "int"}
    stored = ("k", "points")

    def __init__(
        self, scaler: RobustScaler, classes: Sequence[str], k: int, points: DataFrame
    ) -> None:
        super().__init__(scaler, classes)
        self.k, self.points = k, points
        self._search = NeighbourSearch(points, k)

    def nearest(
        self, df: DataFrame, id_col: str, radius_factor: float = 1.0
    ) -> DataFrame:
        """Find the nearest neighbours of each row with complete features.

        Returns one row per neighbour, with its rank (``place``), ``neighbour_id``, ``code`` and scaled ``distance``.
        """
        neighbours_df = self._search.attach(df, self._scaled_point(), radius_factor)
        # A plain explode would make Spark infer a filter that runs the search a second time.
        exploded_df = neighbours_df.select(
            quote_identifier(id_col),
            F.posexplode_outer("neighbours").alias("index", "neighbour"),
        )
        return exploded_df.filter("index IS NOT NULL").select(
            quote_identifier(id_col),
            F.expr("index + 1 AS place"),
            F.col("neighbour.id").alias("neighbour_id"),
            string_array_literal(self.classes)[F.col("neighbour.label")].alias("code"),
            "neighbour.distance",
        )

    def _with_verdict(self, df: DataFrame) -> DataFrame:
        votes_sql = """transform(neighbours.label, mine -> named_struct(
            'against', size(array_remove(neighbours.label, mine)), 'label', mine))"""
        prediction_sql = "named_struct('label', _winner.label, 'votes', array_size(neighbours) - _winner.against)"
        neighbours_df = self._search.attach(df, self._scaled_point())
        return neighbours_df.withColumn(
            "_winner", F.array_min(F.expr(votes_sql))
        ).withColumn("_verdict", F.expr(prediction_sql))
