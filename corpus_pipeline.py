"""From raw documents to a training mix: five stages, each written as Parquet and read back.

Documents without a language go; of equal and of similar texts one stays; documents that
hold benchmark passages go; what is left is mixed to the sources' target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.llm import benchmark_overlap, exact_duplicates, language_id, similar_texts, source_mixing
from shelfwork.llm.tables import read, stored


def identify_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents in which no language can be told."""
    return language_id.drop_undetermined(docs)


def drop_equal_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group that differs in white space only."""
    return exact_duplicates.drop_duplicates(docs)


def drop_similar_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its 5-word shingles."""
    return similar_texts.drop_similar(docs, words=5, percent=80)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents of which a twentieth or more consists of benchmark passages."""
    return benchmark_overlap.drop_contaminated(docs, read(spark, tables, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The training mix: pieces of documents by shard and position."""
    return source_mixing.mixed_texts(docs).withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("language identification", identify_languages),
    ("exact duplicates", drop_equal_texts),
    ("similar texts", drop_similar_texts),
    ("benchmark decontamination", drop_benchmark_texts),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
