"""The lending desk's write workflows as set-based batch plans.

A request log is handled as one batch whose result equals handling its
requests one at a time in ascending ``seq``. Each workflow validates every
request against the tables with joins, lets only valid requests compete for a
contested resource (a copy, a loan, an e-mail), picks the winner of each
contest with a ``min(seq)`` aggregation, and numbers the new rows with
:func:`~shelfwork.operators.relational.dense_ids`. The number of Spark jobs does
not depend on the number of requests.

Contests are aggregations combined map-side and the winners are joined back on
``seq``, which is unique, so a copy or an e-mail that thousands of requests ask
for never lands whole in one task. Validated requests are checkpointed, so the joins
behind them run once for the ids and the outcomes together.

Workflows are pure: they return the outcome rows and the rows to add or
replace; :mod:`shelfwork.plans.jobs` persists them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork.functions.text import cut, fits, utc_date
from shelfwork.operators.relational import dense_ids, flag_in, materialize, max_key, one_copy
from shelfwork.schema import (
    AUTHORS,
    BOOK_REQUESTS,
    BOOKS,
    BORROWINGS,
    CHECKOUT_REQUESTS,
    GENRES,
    READER_REQUESTS,
    READERS,
    RETURN_REQUESTS,
    UNKNOWN_COUNTRY,
)
from shelfwork.sources.tables import Library, conform


def open_loans_of(borrowings: DataFrame) -> DataFrame:
    """Distinct loans with ``returned = false`` (null is not open)."""
    return one_copy(borrowings.where(F.col("returned") == F.lit(False)), BORROWINGS)


def _mark(requests: DataFrame, seqs: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether the request's seq is in ``seqs`` (unique seqs)."""
    return requests.join(seqs.select("seq", F.lit(True).alias(flag)), "seq", "left").withColumn(
        flag, F.coalesce(F.col(flag), F.lit(False))
    )


# ---------------------------------------------------------------- checkouts


@dataclass(frozen=True)
class CheckoutResult:
    outcomes: DataFrame  # seq, status, borrowing_id
    new_loans: DataFrame  # borrowings rows


def checked_checkouts(lib: Library, requests: DataFrame) -> DataFrame:
    """Every request with whether its copy exists (``_book``) and is out (``_out``), and its reader exists (``_reader``)."""
    reqs = one_copy(requests, CHECKOUT_REQUESTS).select("seq", "requested_at", "book_id", "reader_id")
    out_copies = open_loans_of(lib.borrowings).select("book_id")
    copies = lib.books.select("book_id").where(F.col("book_id").isNotNull()).distinct()
    state = flag_in(copies, out_copies, "book_id", "_out").withColumn("_book", F.lit(True))
    r = reqs.join(state, "book_id", "left").withColumn("_book", F.coalesce("_book", F.lit(False)))
    return flag_in(r, lib.readers.select("reader_id"), "reader_id", "_reader")


def checkout_books(lib: Library, requests: DataFrame, start_after: int | None = None) -> CheckoutResult:
    """Open loans for checkout requests; reject unknown books, readers, copies out.

    Status, first that applies: ``book_not_found``, ``reader_not_found``,
    ``already_on_loan`` (an open loan exists, or an earlier request in the batch
    took the copy), else ``ok``. Among valid requests for a copy with no open
    loan, the lowest seq wins. Each ok opens a loan dated the UTC day of its
    request, numbered after ``start_after`` (default: the largest loan id) in
    seq order.
    """
    checked = materialize(checked_checkouts(lib, requests))
    first = (
        checked.where(F.col("_book") & F.col("_reader") & ~F.col("_out"))
        .groupBy("book_id")
        .agg(
            F.min("seq").alias("seq"),
            F.min_by("requested_at", "seq").alias("requested_at"),
            F.min_by("reader_id", "seq").alias("reader_id"),
        )
    )
    start = max_key(lib.borrowings, "borrowing_id") if start_after is None else start_after
    return lend(checked, first, start)


def lend(checked: DataFrame, first: DataFrame, start: int) -> CheckoutResult:
    """Open a loan for each of the ``first`` requests, and tell what became of all ``checked`` ones."""
    ok = dense_ids(first.select("seq", "requested_at", "book_id", "reader_id"), "seq", start, "borrowing_id")
    new_loans = conform(
        ok.select(
            "borrowing_id",
            "book_id",
            "reader_id",
            utc_date(F.col("requested_at")).alias("borrow_date"),
            F.lit(None).cast("date").alias("return_date"),
            F.lit(False).alias("returned"),
        ),
        BORROWINGS,
    )
    status = (
        F.when(~F.col("_book"), F.lit("book_not_found"))
        .when(~F.col("_reader"), F.lit("reader_not_found"))
        .when(F.col("borrowing_id").isNull(), F.lit("already_on_loan"))
        .otherwise(F.lit("ok"))
    )
    outcomes = checked.join(ok.select("seq", "borrowing_id"), "seq", "left")
    return CheckoutResult(outcomes.select("seq", status.alias("status"), "borrowing_id"), new_loans)


# ---------------------------------------------------------------- returns


@dataclass(frozen=True)
class ReturnResult:
    outcomes: DataFrame  # seq, status
    closures: DataFrame  # borrowing_id, seq, return_date
    borrowings: DataFrame  # the loan table after the returns


def close_loans(borrowings: DataFrame, closures: DataFrame) -> DataFrame:
    """The loan table with ``closures`` (borrowing_id, return_date) applied.

    Rows repeated in full are kept once; every other column is left as it was.
    """
    marks = closures.select("borrowing_id", F.col("return_date").alias("_closed_on"), F.lit(True).alias("_closed"))
    return one_copy(borrowings, BORROWINGS).join(marks, "borrowing_id", "left").select(
        "borrowing_id",
        "book_id",
        "reader_id",
        "borrow_date",
        F.when(F.col("_closed"), F.col("_closed_on")).otherwise(F.col("return_date")).alias("return_date"),
        F.when(F.col("_closed"), F.lit(True)).otherwise(F.col("returned")).alias("returned"),
    )


def return_status(closes: Column) -> Column:
    return F.when(closes, F.lit("ok")).otherwise(F.lit("no_op"))


def return_books(lib: Library, requests: DataFrame, closed: DataFrame | None = None) -> ReturnResult:
    """Close the open loans named by return requests.

    A request is ok when it names a loan whose ``returned`` is false and no
    earlier request closed it; it sets ``returned`` and the UTC day of the
    request as ``return_date``. Every other request is ``no_op``. ``closed`` may name
    loans closed since ``lib`` was stored (a column ``borrowing_id``).
    """
    reqs = one_copy(requests, RETURN_REQUESTS).select("seq", "requested_at", "borrowing_id")
    open_ids = open_loans_of(lib.borrowings).select("borrowing_id")
    if closed is not None:
        open_ids = open_ids.join(closed.select("borrowing_id"), "borrowing_id", "left_anti")
    eligible = reqs.join(open_ids, "borrowing_id", "left_semi")
    closures = materialize(
        eligible.groupBy("borrowing_id")
        .agg(F.min("seq").alias("seq"), F.min_by("requested_at", "seq").alias("requested_at"))
        .select("borrowing_id", "seq", utc_date(F.col("requested_at")).alias("return_date"))
    )
    outcomes = _mark(reqs.select("seq"), closures, "_ok").select("seq", return_status(F.col("_ok")).alias("status"))
    return ReturnResult(outcomes, closures, close_loans(lib.borrowings, closures))


# ---------------------------------------------------------------- sign-ups


@dataclass(frozen=True)
class SignupResult:
    outcomes: DataFrame  # seq, status, reader_id
    new_readers: DataFrame  # readers rows


def stored_reader_fields(reqs: DataFrame) -> DataFrame:
    valid = F.col("full_name").isNotNull() & fits(F.col("full_name"), 100) & fits(F.col("email"), 100) & fits(F.col("phone"), 20)
    return reqs.select(
        "seq",
        "requested_at",
        cut(F.col("full_name"), 100).alias("full_name"),
        cut(F.col("email"), 100).alias("email"),
        cut(F.col("phone"), 20).alias("phone"),
        valid.alias("_valid"),
    )


def add_readers(lib: Library, requests: DataFrame, taken: DataFrame | None = None, start_after: int | None = None) -> SignupResult:
    """Register readers; reject invalid rows and e-mails already taken.

    Status, first that applies: ``invalid`` (null or too long name, too long
    e-mail or phone); ``duplicate_email`` (equal, case-sensitively, to the
    e-mail of a reader or of an earlier ok request; null never collides, an
    empty string does); else ``ok``. ``taken`` may add e-mails claimed elsewhere
    (a column ``email``).
    """
    reqs = stored_reader_fields(one_copy(requests, READER_REQUESTS))
    claimed = lib.readers.select("email")
    if taken is not None:
        claimed = claimed.unionByName(taken.select("email"))
    checked = materialize(flag_in(reqs, claimed, "email", "_taken"))
    contenders = checked.where(F.col("_valid") & ~F.col("_taken"))
    first = contenders.where(F.col("email").isNotNull()).groupBy("email").agg(F.min("seq").alias("seq"))
    accepted = contenders.join(first.select("seq"), "seq", "left_semi").unionByName(contenders.where(F.col("email").isNull()))
    start = max_key(lib.readers, "reader_id") if start_after is None else start_after
    return register(checked, accepted, start)


def register(checked: DataFrame, accepted: DataFrame, start: int) -> SignupResult:
    """Add a reader for each ``accepted`` request, and tell what became of all ``checked`` ones."""
    ok = dense_ids(accepted.select("seq", "requested_at", "full_name", "email", "phone"), "seq", start, "reader_id")
    new_readers = conform(ok.withColumn("registration_date", utc_date(F.col("requested_at"))), READERS)
    status = (
        F.when(~F.col("_valid"), F.lit("invalid")).when(F.col("reader_id").isNull(), F.lit("duplicate_email")).otherwise(F.lit("ok"))
    )
    outcomes = checked.join(ok.select("seq", "reader_id"), "seq", "left")
    return SignupResult(outcomes.select("seq", status.alias("status"), "reader_id"), new_readers)


# ---------------------------------------------------------------- get or create


@dataclass(frozen=True)
class Resolution:
    mapping: DataFrame  # name, <id>, created
    created: DataFrame  # new rows of the table


def get_or_create(table: DataFrame, key: str, offered: DataFrame, fill: dict[str, Column], start_after: int | None = None) -> Resolution:
    """Map names offered as ``(name, seq)`` rows to ids of ``table``, creating missing ones.

    Matching is exact (case, blanks, code points). A name held by the table maps
    to the lowest id holding it; every other name becomes a new row with an id
    after the largest, in order of the first seq that offers it. ``fill`` gives
    the other columns of created rows.
    """
    held = table.where(F.col("name").isNotNull()).groupBy("name").agg(F.min(key).alias(key))
    names = offered.where(F.col("name").isNotNull()).groupBy("name").agg(F.min("seq").alias("seq"))
    known = materialize(names.join(held, "name", "left"))
    start = max_key(table, key) if start_after is None else start_after
    fresh = dense_ids(known.where(F.col(key).isNull()).select("name", "seq"), "seq", start, key)
    created = fresh.select(key, "name", *[v.alias(c) for c, v in fill.items()])
    mapping = known.where(F.col(key).isNotNull()).select("name", key, F.lit(False).alias("created")).unionByName(
        fresh.select("name", key, F.lit(True).alias("created"))
    )
    return Resolution(mapping, created)


def _offered_names(requests: DataFrame, column: str, limit: int) -> DataFrame:
    return requests.where(F.char_length(column) <= limit).select(F.col(column).alias("name"), "seq")


def resolve_authors(lib: Library, requests: DataFrame) -> Resolution:
    """Map every author name offered by book requests to an author id.

    New authors get country ``'Неизвестно'`` and no birth year.
    """
    reqs = one_copy(requests, BOOK_REQUESTS)
    res = get_or_create(
        lib.authors,
        "author_id",
        _offered_names(reqs, "author_name", 100),
        {"birth_year": F.lit(None).cast("int"), "country": F.lit(UNKNOWN_COUNTRY)},
    )
    return Resolution(res.mapping, conform(res.created, AUTHORS))


def resolve_genres(lib: Library, requests: DataFrame) -> Resolution:
    """Map every genre name offered by book requests to a genre id."""
    reqs = one_copy(requests, BOOK_REQUESTS)
    res = get_or_create(lib.genres, "genre_id", _offered_names(reqs, "genre_name", 50), {})
    return Resolution(res.mapping, conform(res.created, GENRES))


# ---------------------------------------------------------------- new books


@dataclass(frozen=True)
class IntakeResult:
    outcomes: DataFrame  # seq, status, book_id
    new_authors: DataFrame
    new_genres: DataFrame
    new_books: DataFrame


def add_books(lib: Library, requests: DataFrame, start_after: dict[str, int] | None = None) -> IntakeResult:
    """Catalogue new copies, finding or creating their author and genre by name.

    Invalid: null or too long title, author name or genre name (excess made only
    of trailing blanks is cut). Invalid requests create nothing. Authors and
    genres are created in order of first use by an ok request; books are
    numbered in seq order with no ISBN.
    """
    starts = start_after or {}
    reqs = one_copy(requests, BOOK_REQUESTS)
    valid = (
        F.col("title").isNotNull()
        & fits(F.col("title"), 200)
        & F.col("author_name").isNotNull()
        & fits(F.col("author_name"), 100)
        & F.col("genre_name").isNotNull()
        & fits(F.col("genre_name"), 50)
    )
    checked = reqs.select(
        "seq",
        cut(F.col("title"), 200).alias("title"),
        cut(F.col("author_name"), 100).alias("author_name"),
        cut(F.col("genre_name"), 50).alias("genre_name"),
        "year_published",
        "pages",
        F.when(valid, F.lit("ok")).otherwise(F.lit("invalid")).alias("status"),
    )
    r = materialize(checked)
    ok = r.where(F.col("status") == "ok")
    authors = get_or_create(
        lib.authors,
        "author_id",
        ok.select(F.col("author_name").alias("name"), "seq"),
        {"birth_year": F.lit(None).cast("int"), "country": F.lit(UNKNOWN_COUNTRY)},
        starts.get("authors"),
    )
    genres = get_or_create(lib.genres, "genre_id", ok.select(F.col("genre_name").alias("name"), "seq"), {}, starts.get("genres"))
    placed = (
        ok.join(authors.mapping.select(F.col("name").alias("author_name"), "author_id"), "author_name")
        .join(genres.mapping.select(F.col("name").alias("genre_name"), "genre_id"), "genre_name")
        .select("seq", "title", "author_id", "genre_id", "year_published", "pages")
    )
    start = starts["books"] if "books" in starts else max_key(lib.books, "book_id")
    numbered = dense_ids(placed, "seq", start, "book_id")
    new_books = conform(numbered.withColumn("isbn", F.lit(None).cast("string")), BOOKS)
    outcomes = r.select("seq", "status").join(numbered.select("seq", "book_id"), "seq", "left")
    return IntakeResult(
        outcomes.select("seq", "status", "book_id"),
        conform(authors.created, AUTHORS),
        conform(genres.created, GENRES),
        new_books,
    )



CHECKOUT_BOOKS_SQL = """
WITH r AS (SELECT DISTINCT * FROM checkout_requests),
     o AS (SELECT DISTINCT book_id FROM borrowings WHERE returned = false AND book_id IS NOT NULL),
     f AS (SELECT r.seq, r.book_id,
                  EXISTS (SELECT 1 FROM books b WHERE b.book_id = r.book_id) AS known_book,
                  EXISTS (SELECT 1 FROM readers d WHERE d.reader_id = r.reader_id) AS known_reader,
                  EXISTS (SELECT 1 FROM o WHERE o.book_id = r.book_id) AS out
           FROM r),
     w AS (SELECT min(seq) AS seq FROM f WHERE known_book AND known_reader AND NOT out GROUP BY book_id),
     s AS (SELECT f.seq, CASE WHEN NOT known_book THEN 'book_not_found' WHEN NOT known_reader THEN 'reader_not_found'
                              WHEN w.seq IS NULL THEN 'already_on_loan' ELSE 'ok' END AS status
           FROM f LEFT JOIN w ON w.seq = f.seq)
SELECT seq, status,
       CASE WHEN status = 'ok' THEN (SELECT max(borrowing_id) FROM borrowings)
            + row_number() OVER (PARTITION BY status ORDER BY seq) END AS borrowing_id
FROM s
"""

RETURN_BOOKS_SQL = """
WITH r AS (SELECT DISTINCT * FROM return_requests),
     o AS (SELECT DISTINCT borrowing_id FROM borrowings WHERE returned = false),
     w AS (SELECT min(r.seq) AS seq FROM r JOIN o ON o.borrowing_id = r.borrowing_id GROUP BY r.borrowing_id)
SELECT r.seq, CASE WHEN w.seq IS NOT NULL THEN 'ok' ELSE 'no_op' END AS status
FROM r LEFT JOIN w ON w.seq = r.seq
"""

ADD_READERS_SQL = """
WITH q AS (SELECT DISTINCT * FROM reader_requests),
     f AS (SELECT seq,
                  full_name IS NOT NULL AND length(rtrim(full_name, ' ')) <= 100
                  AND coalesce(length(rtrim(email, ' ')) <= 100, true)
                  AND coalesce(length(rtrim(phone, ' ')) <= 20, true) AS valid,
                  CASE WHEN length(email) > 100 THEN substr(email, 1, 100) ELSE email END AS email
           FROM q),
     c AS (SELECT f.*, EXISTS (SELECT 1 FROM readers d WHERE d.email = f.email) AS taken FROM f),
     w AS (SELECT min(seq) AS seq FROM c WHERE valid AND NOT taken AND email IS NOT NULL GROUP BY email
           UNION ALL SELECT seq FROM c WHERE valid AND email IS NULL),
     s AS (SELECT c.seq, CASE WHEN NOT valid THEN 'invalid' WHEN w.seq IS NULL THEN 'duplicate_email' ELSE 'ok' END AS status
           FROM c LEFT JOIN w ON w.seq = c.seq)
SELECT seq, status,
       CASE WHEN status = 'ok' THEN (SELECT max(reader_id) FROM readers)
            + row_number() OVER (PARTITION BY status ORDER BY seq) END AS reader_id
FROM s
"""

RESOLVE_AUTHORS_SQL = """
WITH n AS (SELECT author_name AS name,
                  min(seq) AS seq
           FROM (SELECT DISTINCT * FROM book_requests)
           WHERE length(author_name) <= 100 GROUP BY 1),
     h AS (SELECT name, min(author_id) AS author_id FROM authors GROUP BY name)
SELECT n.name, h.author_id, false AS created FROM n JOIN h ON h.name = n.name
UNION ALL
SELECT n.name, (SELECT max(author_id) FROM authors) + row_number() OVER (ORDER BY n.seq), true
FROM n WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.name = n.name)
"""

RESOLVE_GENRES_SQL = """
WITH n AS (SELECT genre_name AS name,
                  min(seq) AS seq
           FROM (SELECT DISTINCT * FROM book_requests)
           WHERE length(genre_name) <= 50 GROUP BY 1),
     h AS (SELECT name, min(genre_id) AS genre_id FROM genres GROUP BY name)
SELECT n.name, h.genre_id, false AS created FROM n JOIN h ON h.name = n.name
UNION ALL
SELECT n.name, (SELECT max(genre_id) FROM genres) + row_number() OVER (ORDER BY n.seq), true
FROM n WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.name = n.name)
"""

ADD_BOOKS_SQL = """
WITH s AS (SELECT seq,
                  CASE WHEN title IS NOT NULL AND length(rtrim(title, ' ')) <= 200
                        AND author_name IS NOT NULL AND length(rtrim(author_name, ' ')) <= 100
                        AND genre_name IS NOT NULL AND length(rtrim(genre_name, ' ')) <= 50
                       THEN 'ok' ELSE 'invalid' END AS status
           FROM (SELECT DISTINCT * FROM book_requests))
SELECT seq, status,
       CASE WHEN status = 'ok' THEN (SELECT max(book_id) FROM books)
            + row_number() OVER (PARTITION BY status ORDER BY seq) END AS book_id
FROM s
"""
