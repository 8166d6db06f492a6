"""Language of documents and of the spans of mixed-language texts.

A word is a run of letters. Its script (by code-point ranges) narrows the languages to
those seen in that script; each candidate then scores the word by its letter trigrams.
A Viterbi pass over the words of a text, with a penalty for every switch, labels spans.
The document's language is the one that covers most letters.

The trigram statistics are fitted on about ``sample_rows`` labelled rows, spread evenly
over the languages (fewer where a language has fewer).

Texts that are null or have no letter get ``und`` with score 0. Words in a script that no
language was seen in say nothing. Ties go to the language that sorts first. Without any
labelled row every text is ``und``. Repeated rows are labelled alike.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.llm.tables import set_aside
from shelfwork.llm.words import slices

CELLS = 1 << 16
SAMPLE_ROWS = 12_000
SWITCH_PENALTY = 12.0
UNDETERMINED = "und"

#: First code points of ranges that use one script (or a few that no language mixes).
SCRIPT_STARTS = np.array([
    0x0000,  # Latin
    0x0370,  # Greek
    0x0400,  # Cyrillic
    0x0530,  # Armenian
    0x0590,  # Hebrew
    0x0600,  # Arabic
    0x0900,  # Devanagari
    0x0980,  # other Indic scripts
    0x0E00,  # Thai and Lao
    0x0F00,  # Tibetan, Burmese
    0x10A0,  # Georgian
    0x1100,  # Hangul letters
    0x1200,  # Ethiopic and others
    0x1E00,  # Latin, more letters
    0x1F00,  # Greek, more letters
    0x2000,  # symbols, kana and others
    0x3400,  # Han
    0xAC00,  # Hangul syllables
    0xD7B0,  # others
])


@cache
def _letters() -> np.ndarray:
    """For every code point 2 for a letter, 1 for a mark that may stand on one, and 0 for all others."""
    kinds = {"L": 2, "M": 1}
    return np.fromiter((kinds.get(unicodedata.category(chr(c))[0], 0) for c in range(0x110000)), np.uint8, 0x110000)


def _in_words(points: np.ndarray) -> np.ndarray:
    """Which characters belong to words: runs of letters and marks with one letter at least."""
    kind = _letters()[points]
    begins = (kind > 0) & (np.r_[np.uint8(0), kind[:-1]] == 0)
    spelled = np.r_[np.maximum.reduceat(kind, np.flatnonzero(begins)) == 2 if begins.any() else np.empty(0, bool), False]
    return (kind > 0) & spelled[np.cumsum(begins) - 1]


def _words(texts: pa.Array):
    """Per word: trigram cells (flat), the first cell's index, letters, script; and each text's first word."""
    texts = pc.utf8_lower(pc.fill_null(texts, ""))
    lengths = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    points = np.frombuffer("\n".join(texts.to_pylist()).encode("utf-32-le"), np.uint32)
    letter = np.r_[_in_words(points), False]
    text_starts = np.r_[0, np.cumsum(lengths + 1)]
    kept = np.where(letter, np.r_[points, np.uint32(0)], 0).astype(np.uint32)
    before = np.r_[np.uint32(0), kept[:-1]]
    earlier = np.where(before > 0, np.r_[np.uint32(0), before[:-1]], 0).astype(np.uint32)
    cells = (kept * np.uint32(0x9E3779B1)) ^ (before * np.uint32(0x85EBCA77)) ^ (earlier * np.uint32(0xC2B2AE3D))
    cells = (cells ^ (cells >> np.uint32(15))) * np.uint32(0x27D4EB2F) >> np.uint32(16)
    inside = letter | (before > 0)  # the place after a word says how it ends
    first = np.flatnonzero(letter & (before == 0))
    place = np.cumsum(inside) - 1
    starts = place[first]
    cells = cells[inside]
    ends = np.r_[starts[1:], len(cells)]
    script = np.zeros(len(first), np.int64)
    foreign = np.flatnonzero(kept >= SCRIPT_STARTS[1])
    np.maximum.at(script, np.searchsorted(first, foreign, "right") - 1, np.searchsorted(SCRIPT_STARTS, kept[foreign], "right") - 1)
    return cells, starts, ends - starts - 1, script, np.searchsorted(first, text_starts)


def fit(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> dict:
    """Trigram log-likelihoods per language from labelled ``docs`` (text, lang)."""
    labelled = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return {"languages": []}
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, sample_rows / len(languages) / sizes[k]))])
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                own = batch.filter(pc.equal(batch["lang"], lang))
                for part in slices(own, "text"):
                    cells, starts, _, script, _ = _words(part["text"])
                    seen = np.bincount(cells, minlength=CELLS)
                    scripts = np.bincount(script, minlength=len(SCRIPT_STARTS))
                    counts = np.r_[seen, scripts]
                    used = np.flatnonzero(counts)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used)), pa.array(used), pa.array(counts[used])], ["lang", "cell", "n"])

    found = chosen.select("lang", "text").mapInArrow(count, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((CELLS + len(SCRIPT_STARTS), len(languages)))
    counts[found["cell"], found["lang"].map({k: i for i, k in enumerate(languages)})] = found["n"]
    cells, scripts = counts[:CELLS] + 0.1, counts[CELLS:]
    usable = scripts > 0.001 * scripts.sum(0)
    usable[~usable.any(1)] = True
    return {"languages": languages, "scores": np.log(cells / cells.sum(0)).astype(np.float32), "usable": usable}


def viterbi(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The best label of every word; text k has the words ``first[k]`` to ``first[k + 1]``.

    All texts advance together, the longest first, so step t handles every text
    that has a word t.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = first[:-1][order], lengths[order]
    longest = int(lengths[0]) if len(lengths) else 0
    alive = np.searchsorted(-lengths, -np.arange(longest), "left")  # texts with more than t words
    best = np.zeros(len(scores), np.int32)  # best label up to the word before
    switched = np.zeros(scores.shape, bool)
    state = np.zeros((len(order), scores.shape[1]), np.float32)
    labels = np.zeros(len(scores), np.int32)
    for t in range(longest):
        at, now = begins[: alive[t]] + t, state[: alive[t]]
        if t:
            top = now.argmax(1)
            floor = now[np.arange(len(now)), top][:, None] - penalty
            best[at] = top
            switched[at] = now < floor
            np.maximum(now, floor, out=now)
        now += scores[at]
        now -= now.max(1, keepdims=True)
    label = state.argmax(1)
    for t in range(longest - 1, -1, -1):
        at, now = begins[: alive[t]] + t, label[: alive[t]]
        labels[at] = now
        label[: alive[t]] = np.where(switched[at, now], best[at], now)
    return labels


def identify(docs: DataFrame, model: dict, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``docs`` (all columns) with ``lang_pred``, its ``lang_score`` (share of letters) and ``lang_spans``.

    Spans read ``lang:first:end`` in words, comma-joined.
    """
    names = docs.columns
    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("lang_score"), F.lit("").alias("lang_spans")).schema
    known = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", (32 << 20) // max(4, len(known.value["languages"]))):
                found = _label(part["text"], known.value, penalty)
                yield pa.RecordBatch.from_arrays([*(part[n] for n in names), *map(pa.array, found)], [*names, "lang_pred", "lang_score", "lang_spans"])

    return docs.mapInArrow(label, schema)


def _label(texts: pa.Array, model: dict, penalty: float) -> tuple[list[str], list[float], list[str]]:
    languages = model["languages"]
    if not languages:
        return [UNDETERMINED] * len(texts), [0.0] * len(texts), [""] * len(texts)
    scores, letters, first = [], [], [0]
    for at in range(0, len(texts), 256):  # the per-letter arrays are many times the text
        cells, starts, sizes, script, begins = _words(texts[at : at + 256])
        if len(starts):
            own = np.add.reduceat(model["scores"][cells], starts, axis=0)
            own -= own.max(1, keepdims=True)
            scores.append(np.where(model["usable"][script], own, np.float32(-50)))
            letters.append(sizes)
        first.extend(first[-1] + begins[1:])
    first = np.array(first)
    if not scores:
        return [UNDETERMINED] * len(texts), [0.0] * len(texts), [""] * len(texts)
    letters = np.concatenate(letters)
    labels = viterbi(np.concatenate(scores), first, penalty)
    changes = np.union1d(np.flatnonzero(np.diff(labels)) + 1, first)
    out = [], [], []
    for a, b in zip(first[:-1], first[1:]):
        if a == b:
            row = UNDETERMINED, 0.0, ""
        else:
            cover = np.bincount(labels[a:b], letters[a:b], len(languages))
            cuts = changes[np.searchsorted(changes, a) : np.searchsorted(changes, b) + 1]
            spans = ",".join(f"{languages[labels[x]]}:{x - a}:{y - a}" for x, y in zip(cuts[:-1], cuts[1:]))
            row = languages[int(cover.argmax())], float(cover.max() / cover.sum()), spans
        for column, value in zip(out, row):
            column.append(value)
    return out


def held_out(doc_id, parts: int, part: int):
    """Whether a document is kept out of fitting: ``crc32`` of its id as text leaves ``part``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def language_report(docs: DataFrame, **options) -> DataFrame:
    """Per document its language, by a model fitted on the documents that are not held out."""
    aside = held_out(F.col("doc_id"), 4, 2)
    model = fit(docs.where(~aside & F.col("doc_id").isNotNull()), **options)
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", aside.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.col("lang_spans").alias("spans"))


def drop_undetermined(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without those that have no language."""
    model = fit(docs.where(~held_out(F.col("doc_id"), 4, 2)), **options)
    rows, restored = set_aside(docs, "text")
    return restored(identify(rows, model).where(F.col("lang_pred") != UNDETERMINED))
