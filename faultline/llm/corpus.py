"""Load the tables in a corpus directory and the tokenizer vocabulary used by its named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultline.llm.tokens import Vocabulary, load_vocabulary
from faultline.operators.partitioning import repartition_scan


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load documents for expensive per-row work, repartitioning across all cores if there are few input splits."""
    return repartition_scan(load_table(spark, data_dir, "documents"), "doc_id")


def training_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the lowercase BPE vocabulary with end-of-word markers, using id 1 as the end-of-document token."""
    return load_vocabulary("word_bpe_49k.json", end_id=1, wordwise=True, folder=folder)
