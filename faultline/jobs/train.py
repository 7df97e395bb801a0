"""Train and publish the fault classifiers."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.concurrency import run_concurrently
from faultline.functions.numbers import all_finite
from faultline.models.base import Classifier
from faultline.models.store import load_model, save_model
from faultline.models.suite import TRAINERS
from faultline.models.training import TrainingSet
from faultline.operators.splitting import TRAIN, VALIDATION, train_val_split
from faultline.vehicles import FEATURES


def train_validation_split(
    samples: DataFrame, id_col: str, exact: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Drop samples with null or non-finite features and split the rest into training and validation sets."""
    split_df = train_val_split(
        samples.filter(all_finite(FEATURES)), id_col, exact=exact
    )
    train_df, validation_df = (
        split_df.filter(F.col("split") == split).drop("split")
        for split in (TRAIN, VALIDATION)
    )
    return train_df, validation_df


def train_and_publish(
    train: TrainingSet, output_uri: str, names: Iterable[str] = TRAINERS
) -> dict[str, Classifier]:
    """Fit each model, overwrite ``models/<name>`` with it, and return the models reloaded from storage."""

    def publish(name: str) -> Classifier:
        uri = save_model(
            train.spark, TRAINERS[name](train), f"{output_uri}/models", name
        )
        return load_model(train.spark, uri)

    return run_concurrently(
        train.spark, {name: partial(publish, name) for name in names}
    )
