"""Prepare a text corpus for training: clean, deduplicate, decontaminate, redact, tokenise.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, source_dir)`` and returns a
table; all but the last return documents with the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelkit.llm import decontaminate, neardup, pii, quality, subwords
from parcelkit.llm.work import keep, read_table


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop poor documents, and boilerplate lines from the others."""
    return quality.clean_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, which share four fifths of their shingles or more."""
    return neardup.drop_duplicates(docs, percent=80)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.remove_leaks(docs, read_table(spark, source_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return pii.redact(docs)


def subword_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Sampled subword tokens of each document."""
    return subwords.encode_documents(docs, subwords.default_model())


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("benchmark_leaks", benchmark_leaks),
    ("personal_data", personal_data),
    ("subword_tokens", subword_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply every stage to the ``documents`` table; each stage reads what the last one wrote."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, source_dir), name)
    return docs
