"""A small library made for the tests, and helpers to build frames.

It holds the cases that reports and jobs must tell apart: two authors with the same name
and country, one without books, copies that tie for an author's earliest year, books without
author, genre, year or page count, genres without books, and loans that are open, closed,
or neither (``returned`` is null). Ids have gaps. All names, titles, e-mail addresses and
phone numbers are made up.
"""

import datetime as dt

from shelfwork.schema import SPECS
from shelfwork.sources.tables import Library

D = dt.date

AUTHORS = [
    (3, "Вера Лунина", 1961, "Россия"),
    (4, "Вера Лунина", 1983, "Россия"),
    (8, "Tom Ashby", None, None),
    (9, "Ильдар Сафин", 1975, "Казахстан"),
    (15, "Нина Орлик", 1940, "Беларусь"),
]
GENRES = [(2, "Сказка"), (5, "Детектив"), (6, "Очерк"), (11, "Фэнтези"), (12, "Сказка ")]
BOOKS = [
    (21, "Лестница вниз", 3, 5, 1999, 210, None),
    (22, "Лестница вниз", 3, 5, 1999, 210, "made-up-a"),
    (30, "Чай с мятой", 4, 2, None, 95, None),
    (31, "Quiet Harbour", 8, 6, 2011, None, None),
    (32, "Сто ступеней", 9, 5, 2004, 333, "made-up-b"),
    (40, "Без подписи", None, 2, 1987, 150, None),
    (41, "Ключ", 9, None, 2004, 48, None),
    (42, "Ничей двор", 4, 6, 2015, 72, "made-up-c"),
]
READERS = [
    (2, "Лев Громов", "lev@example.org", "+70000000011", D(2019, 3, 4)),
    (5, "Ида Шмель", None, None, D(2020, 10, 30)),
    (6, "Марк Седых", "mark@example.org", None, None),
    (9, "Уна Рой", "una@example.org", "+70000000012", D(2022, 7, 19)),
]
BORROWINGS = [
    (101, 21, 2, D(2025, 2, 3), D(2025, 2, 20), True),
    (102, 22, 5, D(2025, 3, 10), None, False),
    (105, 31, 5, D(2025, 4, 1), None, None),
    (106, 32, 9, D(2025, 5, 5), D(2025, 5, 30), True),
    (110, 32, 6, D(2025, 6, 15), None, False),
    (111, 40, 2, None, None, False),
]


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SPECS[name].schema)


def library(spark, **override):
    tables = {"authors": AUTHORS, "genres": GENRES, "books": BOOKS, "readers": READERS, "borrowings": BORROWINGS}
    tables.update(override)
    return Library(**{name: frame(spark, name, rows) for name, rows in tables.items()})


def base_library(spark):
    """The rows that were there before the last authors and their books."""
    return library(
        spark,
        authors=AUTHORS[:3],
        books=BOOKS[:4],
        readers=READERS[:2],
        borrowings=BORROWINGS[:3],
    )


def ts(day, hour=10, minute=0):
    return dt.datetime(2027, 1, day, hour, minute, tzinfo=dt.timezone.utc)
