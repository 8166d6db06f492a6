"""Brute-force models of the desk workflows: one request at a time, in seq order.

Plain Python over collected rows, written for clarity rather than speed; the
tests compare the distributed batch plans with these on small inputs.
"""

from __future__ import annotations

import datetime as dt

UNKNOWN_COUNTRY = "Неизвестно"


def _utc_day(ts) -> dt.date:
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc)
    return ts.date()


def _fits(value, n):
    return value is None or len(value.rstrip(" ")) <= n


def _cut(value, n):
    return value[:n] if value is not None and len(value) > n else value


def _distinct_by(rows, key):
    seen = {}
    for r in rows:
        seen.setdefault(r[key], r)
    return sorted(seen.values(), key=lambda r: r[key])


def checkouts(books, readers, loans, requests):
    book_ids = {b["book_id"] for b in books if b["book_id"] is not None}
    reader_ids = {r["reader_id"] for r in readers if r["reader_id"] is not None}
    loans = _distinct_by(loans, "borrowing_id")
    out = {l["book_id"] for l in loans if l["returned"] is False}
    next_id = max([l["borrowing_id"] for l in loans], default=0)
    result, new = {}, []
    for q in _distinct_by(requests, "seq"):
        if q["book_id"] is None or q["book_id"] not in book_ids:
            result[q["seq"]] = ("book_not_found", None)
        elif q["reader_id"] is None or q["reader_id"] not in reader_ids:
            result[q["seq"]] = ("reader_not_found", None)
        elif q["book_id"] in out:
            result[q["seq"]] = ("already_on_loan", None)
        else:
            next_id += 1
            out.add(q["book_id"])
            result[q["seq"]] = ("ok", next_id)
            new.append((next_id, q["book_id"], q["reader_id"], _utc_day(q["requested_at"]), None, False))
    return result, new


def returns(loans, requests):
    table = {l["borrowing_id"]: dict(l) for l in loans}
    result = {}
    for q in _distinct_by(requests, "seq"):
        loan = table.get(q["borrowing_id"]) if q["borrowing_id"] is not None else None
        if loan is not None and loan["returned"] is False:
            loan["returned"] = True
            loan["return_date"] = _utc_day(q["requested_at"])
            result[q["seq"]] = "ok"
        else:
            result[q["seq"]] = "no_op"
    return result, table


def signups(readers, requests):
    emails = {r["email"] for r in readers if r["email"] is not None}
    next_id = max([r["reader_id"] for r in readers], default=0)
    result, new = {}, []
    for q in _distinct_by(requests, "seq"):
        if q["full_name"] is None or not (_fits(q["full_name"], 100) and _fits(q["email"], 100) and _fits(q["phone"], 20)):
            result[q["seq"]] = ("invalid", None)
            continue
        email = _cut(q["email"], 100)
        if email is not None and email in emails:
            result[q["seq"]] = ("duplicate_email", None)
            continue
        next_id += 1
        if email is not None:
            emails.add(email)
        result[q["seq"]] = ("ok", next_id)
        new.append((next_id, _cut(q["full_name"], 100), email, _cut(q["phone"], 20), _utc_day(q["requested_at"])))
    return result, new


def intake(authors, genres, books, requests):
    author_ids, genre_ids = {}, {}
    for a in sorted(authors, key=lambda a: a["author_id"]):
        author_ids.setdefault(a["name"], a["author_id"])
    for g in sorted(genres, key=lambda g: g["genre_id"]):
        genre_ids.setdefault(g["name"], g["genre_id"])
    next_author = max([a["author_id"] for a in authors], default=0)
    next_genre = max([g["genre_id"] for g in genres], default=0)
    next_book = max([b["book_id"] for b in books], default=0)
    result, new_authors, new_genres, new_books = {}, [], [], []
    for q in _distinct_by(requests, "seq"):
        t, a, g = q["title"], q["author_name"], q["genre_name"]
        if t is None or a is None or g is None or not (_fits(t, 200) and _fits(a, 100) and _fits(g, 50)):
            result[q["seq"]] = ("invalid", None)
            continue
        t, a, g = _cut(t, 200), _cut(a, 100), _cut(g, 50)
        if a not in author_ids:
            next_author += 1
            author_ids[a] = next_author
            new_authors.append((next_author, a, None, UNKNOWN_COUNTRY))
        if g not in genre_ids:
            next_genre += 1
            genre_ids[g] = next_genre
            new_genres.append((next_genre, g))
        next_book += 1
        new_books.append((next_book, t, author_ids[a], genre_ids[g], q["year_published"], q["pages"], None))
        result[q["seq"]] = ("ok", next_book)
    return result, new_authors, new_genres, new_books


def interleaved(books, readers, loans, checkout_requests, return_requests):
    """Checkouts and returns merged into one seq order against one loan table."""
    book_ids = {b["book_id"] for b in books if b["book_id"] is not None}
    reader_ids = {r["reader_id"] for r in readers if r["reader_id"] is not None}
    table = {l["borrowing_id"]: dict(l) for l in loans}
    next_id = max(table, default=0)
    open_count = {}
    for l in table.values():
        if l["returned"] is False and l["book_id"] is not None:
            open_count[l["book_id"]] = open_count.get(l["book_id"], 0) + 1
    events = [("checkout", q) for q in _distinct_by(checkout_requests, "seq")]
    events += [("return", q) for q in _distinct_by(return_requests, "seq")]
    events.sort(key=lambda e: e[1]["seq"])
    result = {}
    for kind, q in events:
        if kind == "checkout":
            if q["book_id"] is None or q["book_id"] not in book_ids:
                result[q["seq"]] = (kind, "book_not_found", None)
            elif q["reader_id"] is None or q["reader_id"] not in reader_ids:
                result[q["seq"]] = (kind, "reader_not_found", None)
            elif open_count.get(q["book_id"], 0) > 0:
                result[q["seq"]] = (kind, "already_on_loan", None)
            else:
                next_id += 1
                table[next_id] = {
                    "borrowing_id": next_id, "book_id": q["book_id"], "reader_id": q["reader_id"],
                    "borrow_date": _utc_day(q["requested_at"]), "return_date": None, "returned": False,
                }
                open_count[q["book_id"]] = 1
                result[q["seq"]] = (kind, "ok", next_id)
        else:
            loan = table.get(q["borrowing_id"]) if q["borrowing_id"] is not None else None
            if loan is not None and loan["returned"] is False:
                loan["returned"] = True
                loan["return_date"] = _utc_day(q["requested_at"])
                if loan["book_id"] is not None:
                    open_count[loan["book_id"]] -= 1
                result[q["seq"]] = (kind, "ok", loan["borrowing_id"])
            else:
                result[q["seq"]] = (kind, "no_op", None)
    return result, table
