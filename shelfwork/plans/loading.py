"""Loading rows into the library tables: defaults, ids, validation, quarantine.

A load is a pure transformation from raw rows to (kept rows, rejected rows);
callers persist both with :mod:`shelfwork.sources`. Rows are validated with the
same checks as the audit in :mod:`shelfwork.operators.integrity`, parents before
children, so a child referring to a rejected parent is rejected too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork.functions.text import cut
from shelfwork.operators.integrity import differing_values, foreign_key_violations, row_violations
from shelfwork.operators.relational import dense_ids, materialize, max_key, union_all
from shelfwork.schema import BORROWINGS, LIBRARY_TABLES, TODAY, TableSpec
from shelfwork.sources.tables import Library, conform


def fill_defaults(df: DataFrame, spec: TableSpec, today: Column, skip: tuple[str, ...] = ()) -> DataFrame:
    """Add the columns of ``spec`` that ``df`` omits, with their defaults.

    Only omitted columns are filled: a column that is present keeps its values,
    explicit nulls included. A column without a default is added as null.
    ``today`` is the date a row is entered (a column, so it can differ per row).
    """
    present = set(df.columns)
    added = {}
    for field in spec.schema.fields:
        if field.name in present or field.name in skip:
            continue
        default = spec.defaults.get(field.name)
        if default is None:
            value = F.lit(None)
        elif default == TODAY:
            value = today
        else:
            value = F.lit(default)
        added[field.name] = value.cast(field.dataType)
    return df.withColumns(added) if added else df


def apply_defaults(requests: DataFrame, today: Column) -> DataFrame:
    """Turn checkout requests into loan rows without validating or dropping any.

    Given columns (seq, book_id, reader_id) keep their values; omitted ones take
    their defaults: borrow_date is the entry day, returned is false, and
    return_date, which has no default, is null.
    """
    rows = fill_defaults(requests.select("seq", "book_id", "reader_id", today.alias("_today")), BORROWINGS, F.col("_today"), skip=("borrowing_id",))
    return rows.select("seq", "book_id", "reader_id", "borrow_date", "return_date", "returned")


def assign_ids(rows: DataFrame, existing: DataFrame, key: str, order_col: str = "seq") -> DataFrame:
    """Give ``rows`` dense ids in ``order_col`` order after the largest ``existing[key]``."""
    return dense_ids(rows, order_col, max_key(existing, key), key)


def _rejections(df: DataFrame, spec: TableSpec, lib: Library, kept: dict[str, DataFrame]) -> DataFrame:
    key = spec.key
    parts = [row_violations(df, spec)]
    parts.append(
        differing_values(df, key).select(
            F.lit(spec.name).alias("table"), F.lit("unique").alias("rule"), F.lit(key).alias("column"), F.col(key).cast("bigint").alias("row_id")
        )
    )
    for col in spec.unique:
        first = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.min(key).alias("_first"))
        parts.append(
            df.join(first, col)
            .where(F.col(key) > F.col("_first"))
            .select(F.lit(spec.name).alias("table"), F.lit("unique").alias("rule"), F.lit(col).alias("column"), F.col(key).cast("bigint").alias("row_id"))
        )
    if spec.foreign_keys:
        parts.append(foreign_key_violations(lib.with_tables(**{spec.name: df}), spec, parents=kept))
    return union_all(parts)


def _checkpointed(name: str, df: DataFrame) -> DataFrame:
    return materialize(df)


def bulk_load(raw: Library, persist: Callable[[str, DataFrame], DataFrame] = _checkpointed) -> tuple[Library, DataFrame]:
    """Validate five raw tables; return the kept tables and the quarantine.

    Rows repeated in full are kept once. A row is rejected for each rule it
    breaks: a null required column; text over its limit (excess made only of
    trailing blanks is cut instead); a key held by two differing rows (all of
    them); a unique value also held by a row of lower id; a reference naming no
    kept parent row. The quarantine has one row per rejected row and rule:
    ``(table, row_id, rule, column)``.

    Tables are handled parents first, and each table's rejections and kept rows
    go through ``persist(name, df)`` (by default a checkpoint; a job passes its
    own writer) before children refer to them, so no plan recomputes a parent.
    """
    kept: dict[str, DataFrame] = {}
    rejected = []
    for spec in LIBRARY_TABLES:
        rows = conform(raw.table(spec.name), spec)
        bad = persist(f"rejected/{spec.name}", _rejections(rows, spec, raw, kept).distinct())
        rejected.append(bad)
        bad_keys = bad.where(F.col("row_id").isNotNull()).select(F.col("row_id").alias(spec.key)).distinct()
        clean = rows.where(F.col(spec.key).isNotNull()).join(bad_keys, spec.key, "left_anti").dropDuplicates([spec.key])
        stored = clean.select(*[(cut(F.col(c), spec.limits[c]) if c in spec.limits else F.col(c)).alias(c) for c in spec.columns])
        kept[spec.name] = persist(f"tables/{spec.name}", stored)
    quarantine = union_all(rejected).select("table", "row_id", "rule", "column")
    return Library(**kept), quarantine


def _append_unique_violations(existing: DataFrame, staged: DataFrame, spec: TableSpec, columns: list[str]) -> list[DataFrame]:
    """Appended rows whose value in one of ``columns`` is already stored or comes earlier in the batch."""
    key = spec.key
    out = []
    for col in columns:
        held = existing.select(col).where(F.col(col).isNotNull()).distinct()
        first = staged.where(F.col(col).isNotNull()).groupBy(col).agg(F.min(key).alias("_first"))
        again = staged.join(first, col).where(F.col(key) > F.col("_first")).drop("_first")
        clash = staged.join(held, col, "left_semi").unionByName(again)
        out.append(
            clash.select(F.lit(spec.name).alias("table"), F.lit("unique").alias("rule"), F.lit(col).alias("column"), F.col(key).cast("bigint").alias("row_id"))
        )
    return out


def incremental_append(lib: Library, spec: TableSpec, batch: DataFrame, today: Column, order_col: str) -> tuple[DataFrame, DataFrame]:
    """Append a later batch to one table, continuing its id sequence.

    The batch may carry fewer columns than the table: its key is assigned after
    the table's largest key in ``order_col`` order, omitted columns get their
    defaults, and references are checked against the parent tables of ``lib``,
    which may hold rows loaded earlier. Returns ``(accepted rows, rejected rows as
    (table, row_id, rule, column))``; the caller adds the accepted ones to the table.
    """
    existing = lib.table(spec.name)
    staged = fill_defaults(batch.withColumn("_today", today), spec, F.col("_today"), skip=(spec.key,))
    unique = list(spec.unique_columns)
    if spec.key not in batch.columns:
        unique.remove(spec.key)  # ids given here continue the sequence, so none is taken
        staged = assign_ids(staged, existing, spec.key, order_col)
    staged = conform(staged, spec)
    broken = [row_violations(staged, spec), *_append_unique_violations(existing, staged, spec, unique)]
    if spec.foreign_keys:
        broken.append(foreign_key_violations(lib.with_tables(**{spec.name: staged}), spec))
    bad = materialize(union_all(broken).distinct())
    accepted = staged.join(bad.select(F.col("row_id").alias(spec.key)).distinct(), spec.key, "left_anti")
    return accepted, bad.select("table", "row_id", "rule", "column")


APPLY_DEFAULTS_SQL = """
SELECT seq, book_id, reader_id, CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS borrow_date,
       CAST(NULL AS DATE) AS return_date, false AS returned
FROM (SELECT DISTINCT * FROM checkout_requests)
"""

ASSIGN_IDS_SQL = """
SELECT seq, (SELECT max(reader_id) FROM readers) + row_number() OVER (ORDER BY seq) AS reader_id
FROM (SELECT DISTINCT seq FROM reader_requests)
"""


BULK_LOAD_SQL = """
WITH g AS (SELECT DISTINCT * FROM genres),
rg AS (
  SELECT 'genres' AS "table", genre_id AS row_id, 'not_null' AS rule, 'genre_id' AS "column" FROM g WHERE genre_id IS NULL
  UNION ALL SELECT 'genres', genre_id, 'not_null', 'name' FROM g WHERE name IS NULL
  UNION ALL SELECT 'genres', genre_id, 'length', 'name' FROM g WHERE length(rtrim(name, ' ')) > 50
  UNION ALL SELECT 'genres', genre_id, 'unique', 'genre_id' FROM g
    WHERE genre_id IN (SELECT genre_id FROM g WHERE genre_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'genres', genre_id, 'unique', 'name' FROM g x
    WHERE name IS NOT NULL AND EXISTS (SELECT 1 FROM g y WHERE y.name = x.name AND y.genre_id < x.genre_id)
),
kg AS (SELECT * FROM g WHERE genre_id IS NOT NULL AND genre_id NOT IN (SELECT row_id FROM rg WHERE row_id IS NOT NULL)),
a AS (SELECT DISTINCT * FROM authors),
ra AS (
  SELECT 'authors' AS "table", author_id AS row_id, 'not_null' AS rule, 'author_id' AS "column" FROM a WHERE author_id IS NULL
  UNION ALL SELECT 'authors', author_id, 'not_null', 'name' FROM a WHERE name IS NULL
  UNION ALL SELECT 'authors', author_id, 'length', 'name' FROM a WHERE length(rtrim(name, ' ')) > 100
  UNION ALL SELECT 'authors', author_id, 'length', 'country' FROM a WHERE length(rtrim(country, ' ')) > 50
  UNION ALL SELECT 'authors', author_id, 'unique', 'author_id' FROM a
    WHERE author_id IN (SELECT author_id FROM a WHERE author_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
),
ka AS (SELECT * FROM a WHERE author_id IS NOT NULL AND author_id NOT IN (SELECT row_id FROM ra WHERE row_id IS NOT NULL)),
b AS (SELECT DISTINCT * FROM books),
rb AS (
  SELECT 'books' AS "table", book_id AS row_id, 'not_null' AS rule, 'book_id' AS "column" FROM b WHERE book_id IS NULL
  UNION ALL SELECT 'books', book_id, 'not_null', 'title' FROM b WHERE title IS NULL
  UNION ALL SELECT 'books', book_id, 'length', 'title' FROM b WHERE length(rtrim(title, ' ')) > 200
  UNION ALL SELECT 'books', book_id, 'length', 'isbn' FROM b WHERE length(rtrim(isbn, ' ')) > 20
  UNION ALL SELECT 'books', book_id, 'unique', 'book_id' FROM b
    WHERE book_id IN (SELECT book_id FROM b WHERE book_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'books', book_id, 'unique', 'isbn' FROM b x
    WHERE isbn IS NOT NULL AND EXISTS (SELECT 1 FROM b y WHERE y.isbn = x.isbn AND y.book_id < x.book_id)
  UNION ALL SELECT 'books', book_id, 'foreign_key', 'author_id' FROM b
    WHERE author_id IS NOT NULL AND author_id NOT IN (SELECT author_id FROM ka)
  UNION ALL SELECT 'books', book_id, 'foreign_key', 'genre_id' FROM b
    WHERE genre_id IS NOT NULL AND genre_id NOT IN (SELECT genre_id FROM kg)
),
kb AS (SELECT * FROM b WHERE book_id IS NOT NULL AND book_id NOT IN (SELECT row_id FROM rb WHERE row_id IS NOT NULL)),
r AS (SELECT DISTINCT * FROM readers),
rr AS (
  SELECT 'readers' AS "table", reader_id AS row_id, 'not_null' AS rule, 'reader_id' AS "column" FROM r WHERE reader_id IS NULL
  UNION ALL SELECT 'readers', reader_id, 'not_null', 'full_name' FROM r WHERE full_name IS NULL
  UNION ALL SELECT 'readers', reader_id, 'length', 'full_name' FROM r WHERE length(rtrim(full_name, ' ')) > 100
  UNION ALL SELECT 'readers', reader_id, 'length', 'email' FROM r WHERE length(rtrim(email, ' ')) > 100
  UNION ALL SELECT 'readers', reader_id, 'length', 'phone' FROM r WHERE length(rtrim(phone, ' ')) > 20
  UNION ALL SELECT 'readers', reader_id, 'unique', 'reader_id' FROM r
    WHERE reader_id IN (SELECT reader_id FROM r WHERE reader_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'readers', reader_id, 'unique', 'email' FROM r x
    WHERE email IS NOT NULL AND EXISTS (SELECT 1 FROM r y WHERE y.email = x.email AND y.reader_id < x.reader_id)
),
kr AS (SELECT * FROM r WHERE reader_id IS NOT NULL AND reader_id NOT IN (SELECT row_id FROM rr WHERE row_id IS NOT NULL)),
l AS (SELECT DISTINCT * FROM borrowings),
rl AS (
  SELECT 'borrowings' AS "table", borrowing_id AS row_id, 'not_null' AS rule, 'borrowing_id' AS "column" FROM l WHERE borrowing_id IS NULL
  UNION ALL SELECT 'borrowings', borrowing_id, 'unique', 'borrowing_id' FROM l
    WHERE borrowing_id IN (SELECT borrowing_id FROM l WHERE borrowing_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'borrowings', borrowing_id, 'foreign_key', 'book_id' FROM l
    WHERE book_id IS NOT NULL AND book_id NOT IN (SELECT book_id FROM kb)
  UNION ALL SELECT 'borrowings', borrowing_id, 'foreign_key', 'reader_id' FROM l
    WHERE reader_id IS NOT NULL AND reader_id NOT IN (SELECT reader_id FROM kr)
)
SELECT DISTINCT * FROM (SELECT * FROM rg UNION ALL SELECT * FROM ra UNION ALL SELECT * FROM rb
                        UNION ALL SELECT * FROM rr UNION ALL SELECT * FROM rl)
"""
