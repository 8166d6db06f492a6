"""Runnable jobs: read stored tables, run a plan, persist every output.

Each job takes ``(spark, tables)``, where ``tables`` is the folder holding the
library tables and request logs, and optionally ``out``, the folder for its
outputs. Without ``out`` a fresh run folder is made under the shared folder the
cluster names in ``spark.checkpoint.dir``. Outputs are committed write-once
through :class:`~shelfwork.sources.store.OutputStore`, so a job rerun on the same
``out`` after a stop reuses every committed step and repeats no effect. Each job
returns its outcome rows, read back from what it wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.functions.text import utc_date
from shelfwork.operators import deletes as D
from shelfwork.operators import integrity as I
from shelfwork.operators.relational import distinct_rows
from shelfwork.plans import loading as L
from shelfwork.plans import reports as R
from shelfwork.plans import workflows as W
from shelfwork.plans.archive import archive_returns, start_history
from shelfwork.plans.circulation import unmet_demand
from shelfwork.plans.housekeeping import close_stale_loans
from shelfwork.plans.interleaved import interleaved_desk_log
from shelfwork.plans.merging import merge_authors
from shelfwork.schema import BORROWINGS, LIBRARY_TABLES, SPECS
from shelfwork.session import ensure_checkpoint_dir
from shelfwork.sources.store import OutputStore
from shelfwork.sources.tables import Library, read_library, read_table, write_table


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the session's checkpoint folder."""
    root = ensure_checkpoint_dir(spark)
    return f"{root.rstrip('/')}/shelfwork-runs/{job}-{uuid.uuid4().hex[:12]}"


def _store(spark: SparkSession, job: str, out: str | None) -> OutputStore:
    return OutputStore(spark, out or run_folder(spark, job))


def _library_from(store: OutputStore, base: Library, prefix: str) -> Library:
    """``base`` with every table committed under ``prefix/<table>`` replacing its own."""
    changed = {s.name: store.read(f"{prefix}/{s.name}", s.schema) for s in LIBRARY_TABLES if store.has(f"{prefix}/{s.name}")}
    return base.with_tables(**changed)


# ---------------------------------------------------------------- desk batches


def checkout_books_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Apply the checkout log; write the loan table with new loans and the outcomes."""
    store = _store(spark, "checkout_books", out)
    lib = read_library(spark, tables)
    if not store.has("outcomes"):
        res = W.checkout_books(lib, read_table(spark, tables, "checkout_requests"))
        new_loans = store.write("new_loans", res.new_loans)
        store.write("tables/borrowings", lib.borrowings.unionByName(new_loans))
        store.write("outcomes", res.outcomes)
    return store.read("outcomes")


def return_books_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Apply the return log; write the loan table with closed loans and the outcomes."""
    store = _store(spark, "return_books", out)
    lib = read_library(spark, tables)
    if not store.has("outcomes"):
        res = W.return_books(lib, read_table(spark, tables, "return_requests"))
        store.write("tables/borrowings", res.borrowings)
        store.write("outcomes", res.outcomes)
    return store.read("outcomes")


def add_readers_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Register readers from the sign-up log; write readers and the outcomes."""
    store = _store(spark, "add_readers", out)
    lib = read_library(spark, tables)
    if not store.has("outcomes"):
        res = W.add_readers(lib, read_table(spark, tables, "reader_requests"))
        new = store.write("new_readers", res.new_readers)
        store.write("tables/readers", lib.readers.unionByName(new))
        store.write("outcomes", res.outcomes)
    return store.read("outcomes")


def add_books_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Catalogue new copies; write authors, genres, books and the outcomes."""
    store = _store(spark, "add_books", out)
    lib = read_library(spark, tables)
    if not store.has("outcomes"):
        res = W.add_books(lib, read_table(spark, tables, "book_requests"))
        for name, rows in (("authors", res.new_authors), ("genres", res.new_genres), ("books", res.new_books)):
            new = store.write(f"new_{name}", rows)
            store.write(f"tables/{name}", lib.table(name).unionByName(new))
        store.write("outcomes", res.outcomes)
    return store.read("outcomes")


def resolve_authors_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Map offered author names to ids; write authors with the created rows."""
    store = _store(spark, "resolve_authors", out)
    lib = read_library(spark, tables)
    if not store.has("mapping"):
        res = W.resolve_authors(lib, read_table(spark, tables, "book_requests"))
        new = store.write("new_authors", res.created)
        store.write("tables/authors", lib.authors.unionByName(new))
        store.write("mapping", res.mapping)
    return store.read("mapping")


def resolve_genres_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Map offered genre names to ids; write genres with the created rows."""
    store = _store(spark, "resolve_genres", out)
    lib = read_library(spark, tables)
    if not store.has("mapping"):
        res = W.resolve_genres(lib, read_table(spark, tables, "book_requests"))
        new = store.write("new_genres", res.created)
        store.write("tables/genres", lib.genres.unionByName(new))
        store.write("mapping", res.mapping)
    return store.read("mapping")


def desk_day_run(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Returns, then checkouts, then sign-ups, then new books, each on the last's tables.

    Every batch commits its changed tables and its outcomes before the next
    starts; a rerun on the same ``out`` resumes after the last committed batch.
    """
    store = _store(spark, "desk_day_run", out)
    base = read_library(spark, tables)

    def current(step: int) -> Library:
        lib = base
        for k in range(step):
            lib = _library_from(store, lib, f"batch{k}/tables")
        return lib

    batches = [
        ("return", "return_requests"),
        ("checkout", "checkout_requests"),
        ("reader", "reader_requests"),
        ("book", "book_requests"),
    ]
    outcomes = []
    for step, (kind, log) in enumerate(batches):
        prefix = f"batch{step}"
        if not store.has(f"{prefix}/outcomes"):
            lib = current(step)
            reqs = read_table(spark, tables, log)
            if kind == "return":
                res = W.return_books(lib, reqs)
                store.write(f"{prefix}/tables/borrowings", res.borrowings)
                done = res.outcomes.withColumn("new_id", F.lit(None).cast("bigint"))
            elif kind == "checkout":
                res = W.checkout_books(lib, reqs)
                new = store.write(f"{prefix}/new_loans", res.new_loans)
                store.write(f"{prefix}/tables/borrowings", lib.borrowings.unionByName(new))
                done = res.outcomes.withColumnRenamed("borrowing_id", "new_id")
            elif kind == "reader":
                res = W.add_readers(lib, reqs)
                new = store.write(f"{prefix}/new_readers", res.new_readers)
                store.write(f"{prefix}/tables/readers", lib.readers.unionByName(new))
                done = res.outcomes.withColumnRenamed("reader_id", "new_id")
            else:
                res = W.add_books(lib, reqs)
                for name, rows in (("authors", res.new_authors), ("genres", res.new_genres), ("books", res.new_books)):
                    new = store.write(f"{prefix}/new_{name}", rows)
                    store.write(f"{prefix}/tables/{name}", lib.table(name).unionByName(new))
                done = res.outcomes.withColumnRenamed("book_id", "new_id")
            store.write(f"{prefix}/outcomes", done.select(F.lit(kind).alias("kind"), "seq", "status", "new_id"))
        outcomes.append(store.read(f"{prefix}/outcomes"))
    result = outcomes[0]
    for o in outcomes[1:]:
        result = result.unionByName(o)
    return result


def interleaved_desk_log_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Apply checkouts and returns in one seq order; write the loan table and outcomes."""
    store = _store(spark, "interleaved_desk_log", out)
    lib = read_library(spark, tables)
    if not store.has("outcomes"):
        res = interleaved_desk_log(lib, read_table(spark, tables, "checkout_requests"), read_table(spark, tables, "return_requests"))
        store.write("tables/borrowings", res.borrowings)
        store.write("outcomes", res.outcomes)
    return store.read("outcomes")


def unmet_demand_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Settle the merged desk log, then report the works readers were refused."""
    store = _store(spark, "unmet_demand", out)
    lib = read_library(spark, tables)
    asked = read_table(spark, tables, "checkout_requests")
    log = store.step("outcomes", lambda: interleaved_desk_log(lib, asked, read_table(spark, tables, "return_requests")).outcomes)
    return store.step("demand", lambda: unmet_demand(lib, asked, log))


def merge_authors_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Merge authors entered more than once; write authors and books; return the removed ids."""
    store = _store(spark, "merge_authors", out)
    if not store.has("merged"):
        new, merged = merge_authors(read_library(spark, tables))
        store.write("tables/authors", new.authors)
        store.write("tables/books", new.books)
        store.write("merged", merged)
    return store.read("merged")


def close_stale_loans_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Close loans whose copy was lent again; write the loan table; return the closed loans."""
    store = _store(spark, "close_stale_loans", out)
    if not store.has("closed"):
        loans, stale = close_stale_loans(read_library(spark, tables).borrowings)
        store.write("tables/borrowings", loans)
        store.write("closed", stale)
    return store.read("closed")


def archive_loans_job(spark: SparkSession, tables: str, out: str | None = None, batch: int = 1) -> DataFrame:
    """Move the loans that the return log closes to the history; return loans by month.

    The first batch divides the loan table into history and current loans. Later return logs
    are applied to the same ``out`` with the next ``batch`` number, and close loans that are
    still current there; loans begun since the first batch are not taken in.
    """
    store = _store(spark, "archive_loans", out)
    if not store.has(f"report/{batch}"):
        lib = read_library(spark, tables)
        if batch == 1:
            start_history(store, lib.borrowings)
        store.write(f"report/{batch}", archive_returns(store, lib, read_table(spark, tables, "return_requests"), batch))
    return store.read(f"report/{batch}")


# ---------------------------------------------------------------- loading and audit


def bulk_load_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Load the five raw tables; write the kept tables and the quarantine."""
    store = _store(spark, "bulk_load", out)
    if not store.has("quarantine"):
        _, quarantine = L.bulk_load(read_library(spark, tables), persist=store.write)
        store.write("quarantine", quarantine)
    return store.read("quarantine")


def incremental_append_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Append the checkout log as a later loan batch with fewer columns.

    The batch carries only book and reader ids: loan ids continue the table's
    sequence in seq order, the loan date defaults to the UTC day the request was
    entered, ``returned`` to false, and references to copies and readers loaded
    earlier are checked. Returns the appended loans as stored.
    """
    store = _store(spark, "incremental_append", out)
    lib = read_library(spark, tables)
    if not store.has("tables/borrowings"):
        batch = read_table(spark, tables, "checkout_requests").dropDuplicates(["seq"])
        accepted, rejected = L.incremental_append(
            lib, BORROWINGS, batch.select("seq", "book_id", "reader_id", "requested_at"), utc_date(F.col("requested_at")), "seq"
        )
        store.write("rejected", rejected)
        appended = store.write("appended", accepted)
        store.write("tables/borrowings", lib.borrowings.unionByName(appended))
    return store.read("appended")


def integrity_audit_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Audit all five tables; write and return the violations table."""
    store = _store(spark, "integrity_audit", out)
    return store.step("violations", lambda: I.integrity_audit(read_library(spark, tables)))


def _delete_job(spark: SparkSession, tables: str, out: str | None, job: str, run) -> DataFrame:
    store = _store(spark, job, out)
    if not store.has("changes"):
        lib = read_library(spark, tables)
        new, changes = run(lib)
        for name, df in new.items():
            if df is not lib.table(name):
                store.write(f"tables/{name}", df)
        store.write("changes", changes)
    return store.read("changes")


def delete_loans_job(spark: SparkSession, tables: str, out: str | None = None, book_ids=(1, 2, 3)) -> DataFrame:
    return _delete_job(spark, tables, out, "delete_loans", lambda lib: D.delete_loans(lib, book_ids))


def delete_authors_job(spark: SparkSession, tables: str, out: str | None = None, author_ids=(1, 2)) -> DataFrame:
    return _delete_job(spark, tables, out, "delete_authors", lambda lib: D.delete_authors(lib, author_ids))


def delete_genres_job(spark: SparkSession, tables: str, out: str | None = None, genre_ids=(1,)) -> DataFrame:
    return _delete_job(spark, tables, out, "delete_genres", lambda lib: D.delete_genres(lib, genre_ids))


def delete_books_job(spark: SparkSession, tables: str, out: str | None = None, book_ids=(1, 2)) -> DataFrame:
    return _delete_job(spark, tables, out, "delete_books", lambda lib: D.delete_books(lib, book_ids))


def delete_readers_job(spark: SparkSession, tables: str, out: str | None = None, reader_ids=(1, 2)) -> DataFrame:
    return _delete_job(spark, tables, out, "delete_readers", lambda lib: D.delete_readers(lib, reader_ids))


def cascade_delete_job(
    spark: SparkSession, tables: str, out: str | None = None, author_ids=(3,), genre_ids=(2,), book_ids=(10,), reader_ids=(2,)
) -> DataFrame:
    return _delete_job(
        spark, tables, out, "cascade_delete", lambda lib: D.purge(lib, author_ids, genre_ids, book_ids, reader_ids)
    )


# ---------------------------------------------------------------- scans and sinks


def table_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Rows and distinct rows of every library table and request log."""
    parts = []
    for name, spec in SPECS.items():
        df = read_table(spark, tables, name)
        counts = df.agg(F.count(F.lit(1)).alias("rows"))
        distinct = distinct_rows(df).agg(F.count(F.lit(1)).alias("distinct_rows"))
        parts.append(
            counts.unionByName(distinct, allowMissingColumns=True)
            .agg(F.max("rows").alias("rows"), F.max("distinct_rows").alias("distinct_rows"))
            .select(F.lit(name).alias("table"), "rows", "distinct_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_sink(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Save the book catalog to a new folder (never overwriting) and read it back."""
    path = out or f"{run_folder(spark, 'table_sink')}/book_catalog"
    write_table(R.book_catalog(read_library(spark, tables)), path)
    return spark.read.parquet(path)


TABLE_SCAN_SQL = """
SELECT 'genres' AS "table", (SELECT count(*) FROM genres) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM genres)) AS distinct_rows
UNION ALL SELECT 'authors' AS "table", (SELECT count(*) FROM authors) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM authors)) AS distinct_rows
UNION ALL SELECT 'books' AS "table", (SELECT count(*) FROM books) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM books)) AS distinct_rows
UNION ALL SELECT 'readers' AS "table", (SELECT count(*) FROM readers) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM readers)) AS distinct_rows
UNION ALL SELECT 'borrowings' AS "table", (SELECT count(*) FROM borrowings) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM borrowings)) AS distinct_rows
UNION ALL SELECT 'checkout_requests' AS "table", (SELECT count(*) FROM checkout_requests) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM checkout_requests)) AS distinct_rows
UNION ALL SELECT 'return_requests' AS "table", (SELECT count(*) FROM return_requests) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM return_requests)) AS distinct_rows
UNION ALL SELECT 'book_requests' AS "table", (SELECT count(*) FROM book_requests) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM book_requests)) AS distinct_rows
UNION ALL SELECT 'reader_requests' AS "table", (SELECT count(*) FROM reader_requests) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM reader_requests)) AS distinct_rows
"""

DESK_DAY_RUN_SQL = """
WITH rr AS (SELECT DISTINCT * FROM return_requests),
     open0 AS (SELECT DISTINCT borrowing_id, book_id FROM borrowings WHERE returned = false),
     closed AS (SELECT rr.borrowing_id, min(rr.seq) AS seq FROM rr JOIN open0 ON open0.borrowing_id = rr.borrowing_id
                GROUP BY rr.borrowing_id),
     ret AS (SELECT 'return' AS kind, rr.seq, CASE WHEN closed.seq IS NOT NULL THEN 'ok' ELSE 'no_op' END AS status,
                    CAST(NULL AS BIGINT) AS new_id
             FROM rr LEFT JOIN closed ON closed.seq = rr.seq),
     cr AS (SELECT DISTINCT * FROM checkout_requests),
     out1 AS (SELECT DISTINCT book_id FROM open0 WHERE book_id IS NOT NULL
              AND borrowing_id NOT IN (SELECT borrowing_id FROM closed)),
     f AS (SELECT cr.seq, cr.book_id,
                  EXISTS (SELECT 1 FROM books b WHERE b.book_id = cr.book_id) AS known_book,
                  EXISTS (SELECT 1 FROM readers d WHERE d.reader_id = cr.reader_id) AS known_reader,
                  EXISTS (SELECT 1 FROM out1 WHERE out1.book_id = cr.book_id) AS is_out
           FROM cr),
     w AS (SELECT min(seq) AS seq FROM f WHERE known_book AND known_reader AND NOT is_out GROUP BY book_id),
     s AS (SELECT f.seq, CASE WHEN NOT known_book THEN 'book_not_found' WHEN NOT known_reader THEN 'reader_not_found'
                              WHEN w.seq IS NULL THEN 'already_on_loan' ELSE 'ok' END AS status
           FROM f LEFT JOIN w ON w.seq = f.seq),
     co AS (SELECT 'checkout' AS kind, seq, status,
                   CASE WHEN status = 'ok' THEN (SELECT max(borrowing_id) FROM borrowings)
                        + row_number() OVER (PARTITION BY status ORDER BY seq) END AS new_id
            FROM s)
SELECT * FROM ret
UNION ALL SELECT * FROM co
UNION ALL SELECT 'reader', seq, status, reader_id FROM (""" + W.ADD_READERS_SQL + """)
UNION ALL SELECT 'book', seq, status, book_id FROM (""" + W.ADD_BOOKS_SQL + """)
"""
