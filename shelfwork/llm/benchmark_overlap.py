"""Benchmark passages inside documents, by Wu-Manber multi-pattern search.

A-Z are folded; words are runs of letters, digits and non-ASCII characters. Every
run of ``window`` words of a benchmark item is a pattern; an item with fewer words
(but not none) is one pattern. A document word inside any occurrence of a pattern is
hit, and a document is contaminated when at least ``share`` of its words are hit.

The search reads the document as one string of words between single blanks. For the
last few bytes of the current position a shift table tells how far the next possible
occurrence is, so most positions are skipped. Where the shift is 0, the bytes select
a bucket of patterns, and direct comparison confirms each of them.

Patterns reach the tasks by broadcast in blocks of at most ``block_chars`` characters of
benchmark text, one pass for each block. What a pass found is stored before the next one
begins, so a larger benchmark means more passes and not more memory. An item longer than a
block is a block of its own.

Null and empty texts have no words and are not contaminated. Items without words, or
without an id, match nothing. Repeated items count once per ``item_id``. Empty tables
give an empty result or documents without hits.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.llm.tables import set_aside, stored
from shelfwork.llm.words import slices

WINDOW = 13
BLOCK_CHARS = 16_000_000
_WORD_BYTES = frozenset([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
_FOLD = bytes((b + 32 if 0x41 <= b <= 0x5A else b) if b in _WORD_BYTES else 0x20 for b in range(256))


def words_between_blanks(text: bytes | None) -> bytes:
    """The words of a UTF-8 text, folded, each with a blank before and after it."""
    return b" " + b"".join(w + b" " for w in (text or b"").translate(_FOLD).split())


def patterns_of(item: bytes | None, window: int) -> set[bytes]:
    words = words_between_blanks(item).split()
    return {b" " + b" ".join(words[k : k + window]) + b" " for k in range(max(1, len(words) - window + 1))} if words else set()


class PatternTable:
    """Shift table and suffix buckets for patterns of at least ``least`` bytes."""

    def __init__(self, patterns: dict[bytes, list[str]]) -> None:
        self.least = least = min(map(len, patterns))
        self.block = block = min(12, max(1, least // 3))
        self.items, self.buckets, self.shifts = patterns, {}, {}
        for p in patterns:
            for end in range(block, least + 1):
                part = p[end - block : end]
                self.shifts[part] = min(least - end, self.shifts.get(part, least))
            self.buckets.setdefault(p[least - block : least], []).append(p)

    def search(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """Every occurrence: its first byte and the pattern."""
        least, block, skip = self.least, self.block, self.least - self.block + 1
        shift_of, at, last = self.shifts.get, self.least, len(text)
        while at <= last:
            part = text[at - block : at]
            shift = shift_of(part, skip)
            if shift:
                at += shift
                continue
            for p in self.buckets[part]:
                if text.startswith(p, at - least):
                    yield at - least, p
            at += 1


def pattern_tables(items: list[tuple[str, bytes]], window: int) -> list[PatternTable]:
    """Tables by length class, so that a few short patterns don't shorten everybody's shifts."""
    owners: dict[bytes, set[str]] = {}
    for item, text in items:
        for p in patterns_of(text, window):
            owners.setdefault(p, set()).add(item)
    classes: dict[int, dict[bytes, list[str]]] = {}
    for p, ids in owners.items():
        classes.setdefault(min(len(p).bit_length(), 6), {})[p] = sorted(ids)
    return [PatternTable(classes[k]) for k in sorted(classes)]


def find_items(text: bytes, tables: list[PatternTable]) -> tuple[list[int], set[str]]:
    """Hit words as a flat list of first and end positions, and the items found."""
    spans, found = [], set()
    for table in tables:
        word = seen = 0
        for at, p in table.search(text):
            word += text.count(b" ", seen, at)
            seen = at
            spans.append((word, word + p.count(b" ") - 1))
            found.update(table.items[p])
    return [x for span in merged(spans) for x in span], found


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[str, bytes]]]:
    """Benchmark items in blocks whose texts have about ``block_chars`` characters at most."""
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("string").alias("item"), "text")
    total = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    parts = 1 + 2 * total // block_chars if total > block_chars else 1
    for k in range(parts):
        part = items if parts == 1 else items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == k)
        yield [(r.item, r.text.encode()) for r in part.toLocalIterator()]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` (all columns) with ``n_words``, ``hit_words`` (flat first and end positions) and ``hit_items``."""
    context = docs.sparkSession.sparkContext
    out = docs.withColumns({
        "n_words": F.lit(0).cast("long"), "hit_words": F.array().cast("array<long>"), "hit_items": F.array().cast("array<string>"),
    })
    for k, items in enumerate(_blocks(benchmark, block_chars)):
        known = context.broadcast(items)
        if k:
            out = stored(out, "benchmark-hits")

        def scan(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            tables = pattern_tables(known.value, window)
            for batch in batches:
                for part in slices(batch, "text"):
                    yield _scanned(part, tables)

        out = out.mapInArrow(scan, out.schema)
    return out


def _scanned(part: pa.RecordBatch, tables: list[PatternTable]) -> pa.RecordBatch:
    names = part.schema.names
    counts, spans, items = [], [], []
    for text, old_spans, old_items in zip(part["text"].cast(pa.large_binary()), part["hit_words"].to_pylist(), part["hit_items"].to_pylist()):
        folded = words_between_blanks(text.as_py())
        hit, found = find_items(folded, tables)
        if old_spans and hit:
            both = old_spans + hit
            hit = [x for span in merged(list(zip(both[::2], both[1::2]))) for x in span]
        counts.append(folded.count(b" ") - 1)
        spans.append(hit or old_spans)
        items.append(sorted(found.union(old_items)))
    new = {"n_words": counts, "hit_words": spans, "hit_items": items}
    columns = [pa.array(new[n], part.schema.field(n).type) if n in new else part[n] for n in names]
    return pa.RecordBatch.from_arrays(columns, schema=part.schema)


def contamination(docs: DataFrame, benchmark: DataFrame, share: float = 0.05, **options) -> DataFrame:
    """``benchmark_hits`` with the number of hit words and whether they make up ``share`` of the text."""
    hits = benchmark_hits(docs, benchmark, **options)
    n_hit = F.expr("aggregate(hit_words, 0L, (n, x) -> x - n)")  # ends minus firsts: the signs alternate
    return hits.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.ceil(F.round(F.col("n_words") * share, 6)))
    )


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, hit words, and the benchmark items found."""
    found = contamination(docs.select("doc_id", "text"), benchmark)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "hit_items"), 256).alias("items_sha256"), "contaminated",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated ones."""
    rows, restored = set_aside(docs, "text")
    return restored(contamination(rows, benchmark).where(~F.col("contaminated")))
