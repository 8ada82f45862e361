"""Corpus preparation: five stages from raw documents to a training mix.

Each stage takes the documents the one before kept, written as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendflow.llm.common import read, staged
from spendflow.llm.decontamination import find_items
from spendflow.llm.mixing import mix
from spendflow.llm.quality_rules import judge
from spendflow.llm.similarity_join import near_duplicates
from spendflow.llm.surrogates import replace_personal_data, session_key


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return docs.join(judge(docs).where("NOT kept").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near copies."""
    others = near_duplicates(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    found = find_items(docs, read(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets by surrogates."""
    return replace_personal_data(docs, session_key(spark))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the sources at tempered weights; a document appears once per pass."""
    return mix(docs)


STAGES = [
    ("quality rules", quality),
    ("near copies", near_copies),
    ("benchmark decontamination", decontaminate),
    ("personal data", personal_data),
    ("source mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
