"""Misspelled author names, compared with every catalogued name one by one."""

import re
import unicodedata

from conftest import scale_dir
from library_fixture import library, ts

from shelfwork.plans.spelling import misspelled_authors
from shelfwork.schema import BOOK_REQUESTS
from shelfwork.sources.tables import read_library, read_table


def plain(name):
    return re.sub(" +", " ", unicodedata.normalize("NFC", name.lower())).strip(" ")


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def brute_force(known, offered, most):
    found = set()
    for name in {n for n in offered if n is not None and len(n) <= 100} - set(known):
        near = [(edits(plain(name), plain(k)), k) for k in set(known) if k is not None and plain(k) and plain(name)]
        fewest = min((e for e, _ in near), default=most + 1)
        found |= {(name, k, e) for e, k in near if e == fewest <= most}
    return found


def found(lib, requests, most):
    rows = [tuple(r) for r in misspelled_authors(lib, requests, most).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_stored_names(spark):
    lib, requests = read_library(spark, scale_dir("sf0.001")), read_table(spark, scale_dir("sf0.01"), "book_requests")
    known, offered = ([r[0] for r in df.collect()] for df in (lib.authors.select("name"), requests.select("author_name").limit(400)))
    got = found(lib, requests.where(requests.author_name.isin([n for n in offered if n])), 2)
    assert got and got == brute_force(known, offered, 2)


def test_short_long_and_odd_names(spark):
    """All names are made up for the test."""
    known = ["Ян", "Яна", "Йозеф Ланг", "йозеф  ланг", "Пётр", "", " ", None, "a" * 99, "😀b", "Ab", "Ян"]
    offered = ["Я", "ян", "Ян", " йозеф ланг", "Петр", "  ", "", None, "a" * 100, "a" * 101, "b😀", "ba", "x", "Йозеф Лонг", "Йозеф Лонги"]
    lib = library(spark, authors=[(k, n, None, None) for k, n in enumerate(known)])
    rows = [(k, ts(1), n) for k, n in enumerate(offered)]
    requests = spark.createDataFrame(rows, "seq long, requested_at timestamp, author_name string")
    assert set(requests.columns) <= set(BOOK_REQUESTS.columns)
    for most in (0, 1, 2, 3):
        assert found(lib, requests, most) == brute_force(known, offered, most)
