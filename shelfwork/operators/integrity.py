"""Schema rules as table checks.

Parquet enforces no key, uniqueness, length or reference rule, so the rules of
the library's schema are checked here, as distributed queries that return
violations as rows ``(table, rule, column, row_id)``. The same checks gate rows
at load time and audit stored tables.

Rules about single rows are checked in one scan of a table: the rules and columns
that a row fails are collected into an array and exploded.
Uniqueness and references are aggregates and anti joins, never windows, so a
value shared by many rows (an empty e-mail, a hot key) is combined map-side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork.functions.text import fits
from shelfwork.operators.relational import one_copy, union_all
from shelfwork.schema import BORROWINGS, LIBRARY_TABLES, TableSpec
from shelfwork.sources.tables import Library


def _broken(df: DataFrame, spec: TableSpec, rules: list[tuple[str, str, Column]]) -> DataFrame:
    """One row per row of ``df`` and (rule, column, condition) of ``rules`` that it fails, from one scan."""
    if not rules:
        return _no_violations(df)
    any_fails = reduce(lambda a, b: a | b, [fails for _, _, fails in rules])
    found = [F.when(fails, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column"))) for rule, col, fails in rules]
    return (
        df.where(any_fails)
        .select(F.explode(F.array_compact(F.array(*found))).alias("_found"), F.col(spec.key).cast("bigint").alias("row_id"))
        .select(F.lit(spec.name).alias("table"), "_found.rule", "_found.column", "row_id")
    )


def _no_violations(df: DataFrame) -> DataFrame:
    return df.limit(0).select(
        F.lit("").alias("table"), F.lit("").alias("rule"), F.lit("").alias("column"), F.lit(0).cast("bigint").alias("row_id")
    )


def _null_rules(spec: TableSpec) -> list[tuple[str, str, Column]]:
    return [("not_null", c, F.col(c).isNull()) for c in spec.not_null]


def _length_rules(spec: TableSpec) -> list[tuple[str, str, Column]]:
    return [("length", c, ~fits(F.col(c), n)) for c, n in spec.limits.items()]


def not_null_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows of one table with a null required column (the key included)."""
    return _broken(df, spec, _null_rules(spec))


def length_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows of one table with text longer than its limit, trailing blanks aside."""
    return _broken(df, spec, _length_rules(spec))


def row_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Both of the above, from one scan."""
    return _broken(df, spec, _null_rules(spec) + _length_rules(spec))


def differing_values(df: DataFrame, by: str) -> DataFrame:
    """Values of ``by`` held by at least two rows that differ somewhere.

    Values are counted first, on their column alone. Only rows whose value repeats
    are compared in full: two distinct ones share it exactly when the least and
    greatest row differ, so rows repeated in full count once.
    """
    repeated = df.where(F.col(by).isNotNull()).groupBy(by).count().where("count > 1").select(by)
    row = F.struct(*[F.col(c) for c in df.columns])
    return (
        df.join(repeated, by, "left_semi")
        .groupBy(by)
        .agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
        .where(~F.col("_lo").eqNullSafe(F.col("_hi")))
        .select(by)
    )


def unique_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows of one table sharing a value of a unique column with another row.

    Rows repeated in full count as one row. Nulls never collide; an empty
    string is a value like any other.
    """
    key = spec.key

    def rows(col: str, found: DataFrame) -> DataFrame:
        return found.select(
            F.lit(spec.name).alias("table"), F.lit("unique").alias("rule"), F.lit(col).alias("column"), F.col(key).cast("bigint").alias("row_id")
        )

    out = [rows(key, differing_values(df, key))]
    for col in spec.unique:
        out.append(rows(col, df.join(differing_values(df, col), col, "left_semi")))
    return union_all(out)


def foreign_key_violations(lib: Library, spec: TableSpec, parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Rows of one table whose non-null reference names no parent row.

    ``parents`` may replace the parent tables of ``lib`` (for instance with the
    rows kept by a load).
    """
    child = lib.table(spec.name)
    out = []
    for fk in spec.foreign_keys:
        parent = (parents or {}).get(fk.parent, lib.table(fk.parent))
        keys = parent.select(F.col(fk.parent_column).alias(fk.column)).where(F.col(fk.column).isNotNull())
        out.append(
            child.where(F.col(fk.column).isNotNull())
            .join(keys, fk.column, "left_anti")
            .select(
                F.lit(spec.name).alias("table"),
                F.lit("foreign_key").alias("rule"),
                F.lit(fk.column).alias("column"),
                F.col(spec.key).cast("bigint").alias("row_id"),
            )
        )
    return union_all(out) if out else _no_violations(child)


def _over_tables(lib: Library, check) -> DataFrame:
    return union_all([check(lib.table(s.name), s) for s in LIBRARY_TABLES]).distinct()


def check_not_null(lib: Library) -> DataFrame:
    return _over_tables(lib, not_null_violations)


def check_length(lib: Library) -> DataFrame:
    return _over_tables(lib, length_violations)


def check_unique(lib: Library) -> DataFrame:
    return _over_tables(lib, unique_violations)


def check_foreign_keys(lib: Library) -> DataFrame:
    return union_all([foreign_key_violations(lib, s) for s in LIBRARY_TABLES if s.foreign_keys]).distinct()


def single_open_loan_violations(lib: Library) -> DataFrame:
    """Every open loan of a book that has more than one open loan."""
    open_rows = one_copy(lib.borrowings.where(F.col("returned") == F.lit(False)), BORROWINGS)
    crowded = (
        open_rows.where(F.col("book_id").isNotNull())
        .groupBy("book_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("book_id")
    )
    return open_rows.join(crowded, "book_id", "left_semi").select(
        F.lit("borrowings").alias("table"),
        F.lit("single_open_loan").alias("rule"),
        F.lit("book_id").alias("column"),
        F.col("borrowing_id").cast("bigint").alias("row_id"),
    )


def integrity_audit(lib: Library) -> DataFrame:
    """Every violation of every schema rule and of the one-open-loan rule."""
    parts = []
    for spec in LIBRARY_TABLES:
        df = lib.table(spec.name)
        parts += [row_violations(df, spec), unique_violations(df, spec)]
        if spec.foreign_keys:
            parts.append(foreign_key_violations(lib, spec))
    parts.append(single_open_loan_violations(lib))
    return union_all(parts).distinct()


CHECK_NOT_NULL_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'genres' AS "table", 'not_null' AS rule, 'genre_id' AS "column", genre_id AS row_id FROM genres WHERE genre_id IS NULL
  UNION ALL SELECT 'genres', 'not_null', 'name', genre_id FROM genres WHERE name IS NULL
  UNION ALL SELECT 'authors', 'not_null', 'author_id', author_id FROM authors WHERE author_id IS NULL
  UNION ALL SELECT 'authors', 'not_null', 'name', author_id FROM authors WHERE name IS NULL
  UNION ALL SELECT 'books', 'not_null', 'book_id', book_id FROM books WHERE book_id IS NULL
  UNION ALL SELECT 'books', 'not_null', 'title', book_id FROM books WHERE title IS NULL
  UNION ALL SELECT 'readers', 'not_null', 'reader_id', reader_id FROM readers WHERE reader_id IS NULL
  UNION ALL SELECT 'readers', 'not_null', 'full_name', reader_id FROM readers WHERE full_name IS NULL
  UNION ALL SELECT 'borrowings', 'not_null', 'borrowing_id', borrowing_id FROM borrowings WHERE borrowing_id IS NULL
)
"""

CHECK_LENGTH_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'genres' AS "table", 'length' AS rule, 'name' AS "column", genre_id AS row_id FROM genres WHERE length(rtrim(name, ' ')) > 50
  UNION ALL SELECT 'authors', 'length', 'name', author_id FROM authors WHERE length(rtrim(name, ' ')) > 100
  UNION ALL SELECT 'authors', 'length', 'country', author_id FROM authors WHERE length(rtrim(country, ' ')) > 50
  UNION ALL SELECT 'books', 'length', 'title', book_id FROM books WHERE length(rtrim(title, ' ')) > 200
  UNION ALL SELECT 'books', 'length', 'isbn', book_id FROM books WHERE length(rtrim(isbn, ' ')) > 20
  UNION ALL SELECT 'readers', 'length', 'full_name', reader_id FROM readers WHERE length(rtrim(full_name, ' ')) > 100
  UNION ALL SELECT 'readers', 'length', 'email', reader_id FROM readers WHERE length(rtrim(email, ' ')) > 100
  UNION ALL SELECT 'readers', 'length', 'phone', reader_id FROM readers WHERE length(rtrim(phone, ' ')) > 20
)
"""

CHECK_UNIQUE_SQL = """
WITH g AS (SELECT DISTINCT * FROM genres), a AS (SELECT DISTINCT * FROM authors), b AS (SELECT DISTINCT * FROM books),
     r AS (SELECT DISTINCT * FROM readers), l AS (SELECT DISTINCT * FROM borrowings)
SELECT DISTINCT * FROM (
  SELECT 'genres' AS "table", 'unique' AS rule, 'genre_id' AS "column", genre_id AS row_id FROM g
    WHERE genre_id IN (SELECT genre_id FROM g WHERE genre_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'genres', 'unique', 'name', genre_id FROM g
    WHERE name IN (SELECT name FROM g WHERE name IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'authors', 'unique', 'author_id', author_id FROM a
    WHERE author_id IN (SELECT author_id FROM a WHERE author_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'books', 'unique', 'book_id', book_id FROM b
    WHERE book_id IN (SELECT book_id FROM b WHERE book_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'books', 'unique', 'isbn', book_id FROM b
    WHERE isbn IN (SELECT isbn FROM b WHERE isbn IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'readers', 'unique', 'reader_id', reader_id FROM r
    WHERE reader_id IN (SELECT reader_id FROM r WHERE reader_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'readers', 'unique', 'email', reader_id FROM r
    WHERE email IN (SELECT email FROM r WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'borrowings', 'unique', 'borrowing_id', borrowing_id FROM l
    WHERE borrowing_id IN (SELECT borrowing_id FROM l WHERE borrowing_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
)
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'books' AS "table", 'foreign_key' AS rule, 'author_id' AS "column", book_id AS row_id FROM books b
    WHERE author_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM authors a WHERE a.author_id = b.author_id)
  UNION ALL SELECT 'books', 'foreign_key', 'genre_id', book_id FROM books b
    WHERE genre_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM genres g WHERE g.genre_id = b.genre_id)
  UNION ALL SELECT 'borrowings', 'foreign_key', 'book_id', borrowing_id FROM borrowings l
    WHERE book_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM books b WHERE b.book_id = l.book_id)
  UNION ALL SELECT 'borrowings', 'foreign_key', 'reader_id', borrowing_id FROM borrowings l
    WHERE reader_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM readers r WHERE r.reader_id = l.reader_id)
)
"""

SINGLE_OPEN_LOAN_VIOLATIONS_SQL = """
WITH o AS (SELECT DISTINCT * FROM borrowings WHERE returned = false)
SELECT 'borrowings' AS "table", 'single_open_loan' AS rule, 'book_id' AS "column", borrowing_id AS row_id FROM o
WHERE book_id IN (SELECT book_id FROM o WHERE book_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
"""

INTEGRITY_AUDIT_SQL = f"""
SELECT DISTINCT * FROM (
  {CHECK_NOT_NULL_SQL} UNION ALL {CHECK_LENGTH_SQL} UNION ALL ({CHECK_UNIQUE_SQL})
  UNION ALL {CHECK_FOREIGN_KEYS_SQL} UNION ALL ({SINGLE_OPEN_LOAN_VIOLATIONS_SQL})
)
"""
