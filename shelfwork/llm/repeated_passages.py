"""Removal of passages that occur earlier in the collection.

A window is ``window`` consecutive words of one document (divided by white space, otherwise
unchanged). Every word covered by a window whose words also start earlier (in a document
with a smaller ``doc_id``, or earlier in the same one) is removed; the first occurrence
stays. Windows are judged on the input, not on what is left.

Equal windows contain the same pairs of words, and so the same minimiser: the pair with the
smallest hash, where pairs that are common in the collection come after all others. A pair
that occurs everywhere so isn't the minimiser of all windows around it. Consecutive windows that share a minimiser (a super-k-mer) travel as one
packed string to the minimiser's bucket; there the windows are sorted, which brings equal
ones together, and all but the first are marked. Equal strings of one batch are settled
before the shuffle: only their first occurrence travels, so a passage that a third of all
documents share sends a few strings a task. Texts without repeats are not shuffled at all.

Null and empty texts have no words. Texts shorter than a window lose nothing. Rows that
repeat both id and text are one document: they are judged alike and don't remove each other.
Different texts under one id are documents of their own, in the order of their digests. So is
every row with a null ``doc_id``; these sort first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.llm import bloom
from shelfwork.llm.tables import stored
from shelfwork.llm.words import hash_words, mix64, runs, slices

WINDOW = 20
#: Bytes of text for each bucket.
BUCKET_BYTES = 4 << 20
#: Pairs of words are counted in so many cells by hash; a cell is common if it holds this many times the average.
CELLS, COMMON = 1 << 16, 16
_FIRST_ID = -(1 << 63)
_LISTS = ("ids", "rows", "starts", "done_ids", "done_rows", "done_from", "done_to")
_TRAVEL = "bucket long, size long, packed binary, " + ", ".join(f"{name} array<long>" for name in _LISTS)
_ARROW = pa.schema([("bucket", pa.int64()), ("size", pa.int64()), ("packed", pa.binary()), *((name, pa.list_(pa.int64())) for name in _LISTS)])


def smallest_in_reach(x: np.ndarray, reach: int) -> np.ndarray:
    """The minimum of every ``reach`` neighbours."""
    have = 1
    while have < reach:
        step = min(have, reach - have)
        x = np.minimum(x[: len(x) - step], x[step:])
        have += step
    return x


def _cell(pairs: np.ndarray) -> np.ndarray:
    return (pairs >> np.uint64(48)).astype(np.int64)


def common_cells(docs: DataFrame) -> np.ndarray:
    """For each cell of word pairs, whether it is common in ``docs``. Any answer gives right results, this one even buckets."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(CELLS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                found += np.bincount(_cell(runs(hash_words(part["text"])[0], 2)), minlength=CELLS)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["cell", "n"])

    counts = stored(docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")), "word-pair-counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common = np.zeros(CELLS, bool)
    common[[r.cell for r in counts.where(F.col("n") * CELLS > COMMON * total).collect()]] = True  # under CELLS / COMMON rows
    return common


def super_kmers(hashes: np.ndarray, first: np.ndarray, window: int, common: np.ndarray):
    """Document, first window, number of windows and minimiser of every super-k-mer."""
    if len(hashes) < window:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    pairs = runs(hashes, 2)
    least = smallest_in_reach(pairs >> np.uint64(1) | common[_cell(pairs)].astype(np.uint64) << np.uint64(63), window - 1)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    whole = owner[: len(least)] == owner[window - 1 :]
    fresh = np.r_[True, (least[1:] != least[:-1]) | (owner[1 : len(least)] != owner[: len(least) - 1])]
    at = np.flatnonzero(fresh)
    many = np.add.reduceat(whole.astype(np.int64), at)  # a document's last places have no whole window
    kept = many > 0
    at, many = at[kept], many[kept]
    return owner[at], at, many, least[at]


def _packed(ids: np.ndarray, rows: np.ndarray, texts: list[bytes], window: int, buckets: int, common: np.ndarray) -> Iterator[dict]:
    """Rows of ``_TRAVEL`` for some texts (words between single blanks); ``ids`` and ``rows`` together name a document."""
    array = pa.array(texts, pa.binary()).cast(pa.large_string())
    hashes, first, begins = hash_words(array)
    owner, at, many, least = super_kmers(hashes, first, window, common)
    if not len(at):
        return
    raw = b"".join(texts)
    text_ends = np.cumsum([len(t) for t in texts])
    last = at + many + window - 1  # the word after the last one
    inner = last < first[owner + 1]
    ends = np.where(inner, begins[np.minimum(last, len(begins) - 1)] - 1, text_ends[owner])
    starts, bucket = at - first[owner], (mix64(least) % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((starts, rows[owner], ids[owner]))
    place = np.cumsum(np.r_[False, np.any([np.diff(x[order]) != 0 for x in (starts, rows[owner], ids[owner])], axis=0)])
    seen: dict[bytes, int] = {}
    travels, settled = [], []
    strings = []
    for k, here, a, b in zip(order.tolist(), place.tolist(), begins[at[order]].tolist(), ends[order].tolist()):
        string = raw[a:b]
        earliest = seen.get(string)
        if earliest is None:
            seen[string] = here
            travels.append(k)
            strings.append(string)
        elif earliest != here:  # else it is the first occurrence again, in a repeated row
            settled.append(k)
    del seen
    none = dict.fromkeys(_LISTS, [])
    travels = np.array(travels)
    by_bucket = np.argsort(bucket[travels], kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[travels[by_bucket]])) + 1
    for part in np.split(by_bucket, cuts):
        own = travels[part]
        joined = b"\n".join([strings[k] for k in part])
        yield none | {
            "bucket": int(bucket[own[0]]), "size": len(joined), "packed": pa.compress(joined, "zstd", asbytes=True),
            "ids": ids[owner[own]], "rows": rows[owner[own]], "starts": starts[own],
        }
    if settled:
        own = np.array(settled)
        own_ids, own_starts = ids[owner[own]], starts[own]
        yield none | {
            "bucket": int(own_ids[0] % buckets), "size": 0, "packed": b"",
            "done_ids": own_ids, "done_rows": rows[owner[own]], "done_from": own_starts, "done_to": own_starts + many[own] + window - 1,
        }


def _words(texts: pa.Array) -> list[bytes]:
    return [b" ".join((t or b"").split()) for t in texts.cast(pa.large_binary()).to_pylist()]


def repeated_ranges(table: pa.Table, window: int) -> pa.Table:
    """Word ranges ``[from, to)`` of documents that are covered by a bucket's repeated windows."""
    ids, rows, starts, *done = (table[c].combine_chunks().flatten().to_numpy(zero_copy_only=False) for c in _LISTS)
    out = [[c] for c in done]
    if len(ids):
        strings = []
        for size, packed in zip(table["size"].to_pylist(), table["packed"].to_pylist()):
            if size:
                strings += pa.decompress(packed, size, "zstd", asbytes=True).split(b"\n")
        order = np.lexsort((starts, rows, ids))
        ids, rows, starts = ids[order], rows[order], starts[order]
        hashes, first, _ = hash_words(pa.array([strings[k] for k in order.tolist()], pa.binary()).cast(pa.large_string()))
        del strings
        owner = np.repeat(np.arange(len(ids)), np.diff(first))
        places = np.flatnonzero(owner[: len(owner) - window + 1] == owner[window - 1 :])
        keys = runs(hashes, window)[places]
        by_key = np.argsort(keys, kind="stable")  # windows are in order of document and place
        fresh = np.r_[True, np.diff(keys[by_key]) != 0]
        earliest = np.empty(len(places), np.int64)
        earliest[by_key] = places[by_key[np.flatnonzero(fresh)[np.cumsum(fresh) - 1]]]
        again = np.flatnonzero(earliest != places)
        here, there = places[again], earliest[again]
        word = lambda p: starts[owner[p]] + p - first[owner[p]]
        real = (ids[owner[here]] != ids[owner[there]]) | (rows[owner[here]] != rows[owner[there]]) | (word(here) != word(there))
        for k in range(window):
            real &= hashes[here + k] == hashes[there + k]
        here = here[real]
        if len(here):
            cut = np.r_[True, (np.diff(here) != 1) | (np.diff(owner[here]) != 0)]
            begin, end = here[cut], here[np.r_[cut[1:], True]]
            for column, value in zip(out, (ids[owner[begin]], rows[owner[begin]], word(begin), word(end) + window)):
                column.append(value)
    return pa.table({name: np.concatenate(c).astype(np.int64) for name, c in zip(("id", "row", "from", "to"), out)})


def _named(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_id`` and ``_row``, which name each row's document.

    Rows with a null id are stored with their numbers, so that every later scan sees the same ones.
    """
    known = docs.where("doc_id is not null").withColumns({"_id": F.col("doc_id").cast("long"), "_row": F.xxhash64("text")})
    unnamed = docs.where("doc_id is null").withColumns({"_id": F.lit(_FIRST_ID), "_row": F.monotonically_increasing_id()})
    return known.unionByName(stored(unnamed, "rows-without-id"))


def _sent(named: DataFrame, window: int) -> DataFrame:
    """The packed strings that all texts send to their buckets."""
    total = named.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = 1 + total // BUCKET_BYTES
    common = named.sparkSession.sparkContext.broadcast(common_cells(named))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 12 << 20):
                for row in _packed(part["_id"].to_numpy(), part["_row"].to_numpy(), _words(part["text"]), window, buckets, common.value):
                    yield pa.RecordBatch.from_pylist([row], _ARROW)

    return named.select("_id", "_row", "text").mapInArrow(pack, _TRAVEL)


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` (all columns) with ``kept_text`` (remaining words, single blanks), ``n_words`` and ``n_removed``."""
    named = _named(docs)
    ranges = _sent(named, window).groupBy("bucket").applyInArrow(lambda table: repeated_ranges(table, window), "id long, row long, from long, to long")
    ranges = stored(ranges, "repeated-ranges").select(F.col("id").alias("_id"), F.col("row").alias("_row"), F.struct("from", "to").alias("_range"))
    removed = ranges.groupBy("_id", "_row").agg(F.collect_set("_range").alias("_removed"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts, sizes, gone = _words(part["text"]), [], []
                for k, ranges in enumerate(part["_removed"].to_pylist()):
                    sizes.append(texts[k].count(b" ") + 1 if texts[k] else 0)
                    gone.append(0)
                    if ranges:
                        keep = np.ones(sizes[-1], bool)
                        for r in ranges:
                            keep[r["from"] : r["to"]] = False
                        words = texts[k].split(b" ")
                        texts[k] = b" ".join([words[i] for i in np.flatnonzero(keep).tolist()])
                        gone[-1] = int((~keep).sum())
                new = [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int64()), pa.array(gone, pa.int64())]
                yield pa.RecordBatch.from_arrays([*(part[n] for n in names), *new], [*names, "kept_text", "n_words", "n_removed"])

    names = docs.columns
    schema = docs.withColumns({"kept_text": F.lit(""), "n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    bitmaps = bloom.bitmaps_for(ranges.count())
    name = F.xxhash64("_id", "_row")
    likely = bloom.flag(named, name, bloom.build(ranges, name, bitmaps), bitmaps, "_likely")
    whole = likely.where("not _likely").drop("_likely").withColumn("_removed", F.lit(None).cast(removed.schema["_removed"].dataType))
    cuts = likely.where("_likely").drop("_likely").join(removed, ["_id", "_row"], "left")
    return whole.unionByName(cuts).drop("_id", "_row").mapInArrow(cut, schema)


def repeated_passage_report(docs: DataFrame) -> DataFrame:
    """Per document: words, removed words and the digest of what is kept."""
    found = remove_repeats(docs.select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
