"""Declared schemas and rules of the library tables and the desk's request logs.

Every table is described once by a :class:`TableSpec`. Readers, integrity checks,
loaders, deletes and workflows are all driven by these specs, so a rule is stated
in exactly one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


#: Marks a column whose default is the date the row is entered.
TODAY = "today"


@dataclass(frozen=True)
class ForeignKey:
    """A reference from ``column`` to ``parent.parent_column``.

    ``on_delete`` is ``"cascade"`` (the child row goes with its parent) or
    ``"set_null"`` (the child row stays and loses the reference).
    """

    column: str
    parent: str
    parent_column: str
    on_delete: str


@dataclass(frozen=True)
class TableSpec:
    """Columns and rules of one table.

    ``key`` is the first column: the generated primary key of a library table, or
    the desk sequence number of a request log. ``copies_key`` is true when two rows
    equal in ``key`` are, as the table promises, full copies of each other, so
    keeping one row per key is the same as keeping one copy of repeated rows.
    """

    name: str
    schema: StructType
    key: str
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    limits: dict[str, int] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()
    copies_key: bool = False

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def not_null(self) -> tuple[str, ...]:
        """Columns that may not be null: the key, then the declared ones."""
        return (self.key, *self.required)

    @property
    def unique_columns(self) -> tuple[str, ...]:
        """Columns whose non-null values may not repeat: the key, then the declared ones."""
        return (self.key, *self.unique)


def _struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


_SIMPLE_TYPES = {
    "BIGINT": LongType,
    "INT": IntegerType,
    "STRING": StringType,
    "DATE": DateType,
    "TIMESTAMP": TimestampType,
    "BOOLEAN": BooleanType,
}


def columns(text: str) -> StructType:
    """A nullable schema from ``"name TYPE, ..."`` without needing a session."""
    pairs = [part.split() for part in text.split(",")]
    return _struct(*[(name, _SIMPLE_TYPES[kind.upper()]()) for name, kind in pairs])


GENRES = TableSpec(
    name="genres",
    schema=_struct(("genre_id", LongType()), ("name", StringType())),
    key="genre_id",
    required=("name",),
    unique=("name",),
    limits={"name": 50},
)

AUTHORS = TableSpec(
    name="authors",
    schema=_struct(
        ("author_id", LongType()),
        ("name", StringType()),
        ("birth_year", IntegerType()),
        ("country", StringType()),
    ),
    key="author_id",
    required=("name",),
    limits={"name": 100, "country": 50},
)

BOOKS = TableSpec(
    name="books",
    schema=_struct(
        ("book_id", LongType()),
        ("title", StringType()),
        ("author_id", LongType()),
        ("genre_id", LongType()),
        ("year_published", IntegerType()),
        ("pages", IntegerType()),
        ("isbn", StringType()),
    ),
    key="book_id",
    required=("title",),
    unique=("isbn",),
    limits={"title": 200, "isbn": 20},
    foreign_keys=(
        ForeignKey("author_id", "authors", "author_id", "cascade"),
        ForeignKey("genre_id", "genres", "genre_id", "set_null"),
    ),
)

READERS = TableSpec(
    name="readers",
    schema=_struct(
        ("reader_id", LongType()),
        ("full_name", StringType()),
        ("email", StringType()),
        ("phone", StringType()),
        ("registration_date", DateType()),
    ),
    key="reader_id",
    required=("full_name",),
    unique=("email",),
    limits={"full_name": 100, "email": 100, "phone": 20},
    defaults={"registration_date": TODAY},
)

BORROWINGS = TableSpec(
    name="borrowings",
    schema=_struct(
        ("borrowing_id", LongType()),
        ("book_id", LongType()),
        ("reader_id", LongType()),
        ("borrow_date", DateType()),
        ("return_date", DateType()),
        ("returned", BooleanType()),
    ),
    key="borrowing_id",
    defaults={"borrow_date": TODAY, "returned": False},
    foreign_keys=(
        ForeignKey("book_id", "books", "book_id", "cascade"),
        ForeignKey("reader_id", "readers", "reader_id", "cascade"),
    ),
    copies_key=True,
)

#: Library tables, parents before children.
LIBRARY_TABLES: tuple[TableSpec, ...] = (GENRES, AUTHORS, BOOKS, READERS, BORROWINGS)

CHECKOUT_REQUESTS = TableSpec(
    name="checkout_requests",
    schema=_struct(
        ("seq", LongType()),
        ("requested_at", TimestampType()),
        ("book_id", LongType()),
        ("reader_id", LongType()),
    ),
    key="seq",
    copies_key=True,
)

RETURN_REQUESTS = TableSpec(
    name="return_requests",
    schema=_struct(
        ("seq", LongType()),
        ("requested_at", TimestampType()),
        ("borrowing_id", LongType()),
    ),
    key="seq",
    copies_key=True,
)

BOOK_REQUESTS = TableSpec(
    name="book_requests",
    schema=_struct(
        ("seq", LongType()),
        ("requested_at", TimestampType()),
        ("title", StringType()),
        ("author_name", StringType()),
        ("genre_name", StringType()),
        ("year_published", IntegerType()),
        ("pages", IntegerType()),
    ),
    key="seq",
    copies_key=True,
)

READER_REQUESTS = TableSpec(
    name="reader_requests",
    schema=_struct(
        ("seq", LongType()),
        ("requested_at", TimestampType()),
        ("full_name", StringType()),
        ("email", StringType()),
        ("phone", StringType()),
    ),
    key="seq",
    copies_key=True,
)

#: The desk's request logs, all keyed by the shared desk sequence number.
REQUEST_LOGS: tuple[TableSpec, ...] = (
    CHECKOUT_REQUESTS,
    RETURN_REQUESTS,
    BOOK_REQUESTS,
    READER_REQUESTS,
)

SPECS: dict[str, TableSpec] = {s.name: s for s in (*LIBRARY_TABLES, *REQUEST_LOGS)}

#: Country given to authors created at the desk from a book request ("unknown").
UNKNOWN_COUNTRY = "Неизвестно"

#: Result columns shared by all integrity checks.
VIOLATION_SCHEMA = _struct(
    ("table", StringType()),
    ("rule", StringType()),
    ("column", StringType()),
    ("row_id", LongType()),
)

#: Result columns shared by all deletes.
CHANGE_SCHEMA = _struct(("table", StringType()), ("row_id", LongType()), ("action", StringType()))
