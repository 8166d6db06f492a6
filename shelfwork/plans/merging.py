"""Merging authors that were entered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.functions.text import comparable
from shelfwork.operators.relational import child_counts, materialize
from shelfwork.sources.tables import Library


def merge_authors(lib: Library) -> tuple[Library, DataFrame]:
    """Keep one row per person, give it all their books, remove the other rows.

    Rows are one person when name, birth year and country are known and equal,
    names and countries compared by ``comparable``; an empty name equals nothing.
    The lowest id stays. Returns the new tables and one row per removed author:
    ``author_id``, ``kept_author_id``, ``books_moved``.
    """
    known = lib.authors.select("author_id", comparable("name").alias("name"), "birth_year", comparable("country").alias("country"))
    known = materialize(known.where(F.col("name") != "").dropna())
    person = ["name", "birth_year", "country"]
    repeated = known.groupBy(person).agg(F.min("author_id").alias("kept_author_id"), F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    removed = materialize(
        known.join(repeated, person).where(F.col("author_id") != F.col("kept_author_id")).select("author_id", "kept_author_id")
    )
    moved = lib.books.join(removed, "author_id", "left").withColumn("author_id", F.coalesce("kept_author_id", "author_id"))
    new = lib.with_tables(
        authors=lib.authors.join(removed, "author_id", "left_anti").select(lib.authors.columns),
        books=moved.select(lib.books.columns),
    )
    counts = child_counts(lib.books, "author_id", "books_moved")
    report = removed.join(counts, "author_id", "left").withColumn("books_moved", F.coalesce("books_moved", F.lit(0)))
    return new, report.select("author_id", "kept_author_id", "books_moved")


MERGE_AUTHORS_SQL = """
WITH a AS (SELECT author_id, birth_year, trim(regexp_replace(nfc_normalize(lower(name)), ' +', ' ', 'g')) AS name,
                  trim(regexp_replace(nfc_normalize(lower(country)), ' +', ' ', 'g')) AS country
           FROM authors),
     k AS (SELECT author_id, min(author_id) OVER (PARTITION BY name, birth_year, country) AS kept_author_id
           FROM a WHERE name <> '' AND birth_year IS NOT NULL AND country IS NOT NULL)
SELECT author_id, kept_author_id, (SELECT count(*) FROM books b WHERE b.author_id = k.author_id) AS books_moved
FROM k WHERE author_id <> kept_author_id
"""
