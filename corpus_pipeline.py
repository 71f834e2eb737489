"""Prepare `documents` as training data: filter, deduplicate, decontaminate and tokenize.

Each stage takes (spark, docs, sf_dir) and returns the documents that it keeps. Between
stages the documents are written as Parquet and read again, so a stage that fails or loses
executors restarts from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapwise.llm import byte_pairs, contamination, exact_copies, language, similar_texts
from lapwise.llm.tables import read_table, stored


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tag documents with the language of their text; drop those in which none can be identified."""
    return language.keep_identified(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with the same text."""
    return exact_copies.drop_copies(docs)


def drop_similar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return similar_texts.keep_one_of_similar(docs)


def drop_benchmark_quotes(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote benchmark items."""
    return contamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's byte-pair tokens."""
    return byte_pairs.with_tokens(docs, byte_pairs.read_vocabulary())


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_exact_copies),
    ("similar texts", drop_similar_texts),
    ("benchmark quotes", drop_benchmark_quotes),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after another, over the documents under `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
