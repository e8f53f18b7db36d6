"""The corpus pipeline: from collected documents to a training mix.

Each stage takes the documents that the stage before kept, written and read again, and returns them with the columns
of ``documents``; the last one returns the mix, with an epoch for each reading of a document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowmetry.llm import decontamination, pii, quality_rules, simhash_dedup, source_mixing
from flowmetry.llm.texts import written
from flowmetry.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts that fail the quality rules or are outliers of their language and source."""
    return quality_rules.remove_poor_texts(spark, docs)


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash_dedup.remove_near_duplicates(spark, docs)


def benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark items."""
    return decontamination.remove_contaminated(spark, docs, read_table(spark, tables_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask personal data."""
    return pii.mask_personal_data(docs)


def mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Choose documents and epochs so that domains, languages and sources have their target weights."""
    return source_mixing.default_mix(spark, docs)


STAGES = [
    ("quality rules", quality),
    ("near copies", near_copies),
    ("benchmark texts", benchmark_texts),
    ("personal data", personal_data),
    ("mixing", mixing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
