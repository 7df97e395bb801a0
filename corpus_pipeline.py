"""Five-stage pipeline of `faultline.llm` operators that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last only filter rows and preserve the input columns,
including any extra ones. Every stage returns an empty table for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultline.llm.corpus import load_documents, load_table, training_vocabulary
from faultline.llm.decontamination import decontaminate
from faultline.llm.exact_dedup import drop_exact_duplicates
from faultline.llm.jaccard_join import drop_near_duplicates
from faultline.llm.language_id import filter_languages, fit_language_model
from faultline.llm.packing import pack_documents
from faultline.llm.stages import stored


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop texts that match no known language.

    Texts that are null, empty or contain no letters are dropped. A row's own label is not used to filter it and may
    be null. If no row is labelled, every text with a letter is kept. Duplicate rows are kept or dropped together.
    """
    return filter_languages(docs, fit_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace and keeping the smallest id (nulls last). Null text counts as empty."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id (nulls last) in each cluster of near duplicates.

    Texts with no words are always kept. Rows with the same id and text are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in passages that match the benchmark table in ``sf_dir``.

    Each row is evaluated independently on its full text. Rows with no words are kept.
    """
    return decontaminate(docs, load_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences and return the segments with their 16-bit token ids.

    A null or empty text yields only the end-of-text token. Duplicate rows are each packed.
    """
    return pack_documents(docs, training_vocabulary()).pieces


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output in the shared directory."""
    docs = load_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
