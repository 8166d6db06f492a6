"""Every training-data operator as a query of ``(spark, tables)`` over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwork.llm import benchmark_overlap, exact_duplicates, fill_in_middle, language_id, language_model, personal_data, repeated_passages, similar_texts, source_mixing, toxicity, word_pieces
from shelfwork.llm.tables import read


def exact_duplicate_report(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents have equal texts, and which of them stays."""
    return exact_duplicates.duplicate_report(read(spark, tables, "documents"))


def source_mixing_report(spark: SparkSession, tables: str) -> DataFrame:
    """How many words the mix of sources takes of each document."""
    return source_mixing.mixing_report(read(spark, tables, "documents"))


def benchmark_overlap_report(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document consists of benchmark passages."""
    return benchmark_overlap.contamination_report(read(spark, tables, "documents"), read(spark, tables, "benchmark"))


def language_report(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each document."""
    return language_id.language_report(read(spark, tables, "documents"))


def toxicity_report(spark: SparkSession, tables: str) -> DataFrame:
    """How toxic each document is."""
    return toxicity.toxicity_report(read(spark, tables, "documents"), read(spark, tables, "labels"))


def personal_data_report(spark: SparkSession, tables: str) -> DataFrame:
    """Where documents hold e-mail and IP addresses, card and phone numbers."""
    return personal_data.personal_data_report(read(spark, tables, "documents"))


def similarity_report(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents with nearly the same text."""
    return similar_texts.similarity_report(read(spark, tables, "documents"))


def repeated_passage_report(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document repeat passages that occur earlier."""
    return repeated_passages.repeated_passage_report(read(spark, tables, "documents"))


def language_model_report(spark: SparkSession, tables: str) -> DataFrame:
    """How probable each document is under a model of the collection's language."""
    return language_model.language_model_report(read(spark, tables, "documents"))


def fill_in_middle_report(spark: SparkSession, tables: str) -> DataFrame:
    """How each document is rearranged for training on filling in a missing middle."""
    return fill_in_middle.fill_in_middle_report(read(spark, tables, "documents"))


def token_report(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's tokens under a byte-pair vocabulary, and the text decoded from them, as digests."""
    return word_pieces.token_report(read(spark, tables, "documents"))
