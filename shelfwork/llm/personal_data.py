"""E-mail addresses, IP addresses, card and phone numbers in whole texts.

Fixed patterns find the usual forms. A character-level BiLSTM-CRF adds forms that the
patterns miss, such as phone numbers without a country code or addresses written with
blanks. It is trained on labelled spans: values in many notations, made up at random and
put into lines from a bounded sample of the texts, among look-alikes (dates, versions,
keys, prices).

Every kind holds a digit or an ``@``, so the tagger reads the text around those characters,
in overlapping windows. Where windows overlap, each character takes its label from the
window that sees it farthest from an edge; spans are then formed over the whole text, so
none is cut or doubled at a border. A span that the tagger adds must have the digits of its
kind (cards also a right check digit) and may not overlap one that the patterns found.

Positions are in code points, ends exclusive. Null and empty texts have no spans. Repeated
rows get equal results. Without any text to sample, made-up lines serve for training.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.llm import sequence_tagger as tagger
from shelfwork.llm.words import slices

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE, CONTEXT = 96, 48, 24
SAMPLE_LINES = 400
EXAMPLES = 2400

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CLUE = re.compile(r"[0-9@]")

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[Span]:
    end = 0
    for m in _AT_DOMAIN.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            end = m.end()
            yield "email", start, end


def fixed_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by kind and then place."""
    if not _CLUE.search(text):
        return []
    found = list(_emails(text)) if "@" in text else []
    found += (("ip", *m.span()) for m in _IP.finditer(text) if all(int(p[-4:]) <= 255 and len(p.lstrip("0")) <= 3 for p in m[0].split(".")))
    found += (("card", *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d))
    found += (("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15)
    return found


_KNOWN = {c: 7 + k for k, c in enumerate("@.-+()_/:=\"'")}


def symbols(text: str) -> np.ndarray:
    """Character classes: digits, upper and lower case, blanks, single marks, others."""

    def kind(c: str) -> int:
        if "0" <= c <= "9":
            return 1
        if c.isalpha():
            return 2 if c.islower() else 3
        return _KNOWN.get(c, 4 if c == " " else 5 if c.isspace() else 6)

    return np.fromiter(map(kind, text), np.int64, len(text))


def _made_up(rng: random.Random) -> tuple[str, str | None]:
    """A made-up value and its kind; look-alikes have none."""
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    word = lambda a, b: "".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randint(a, b)))
    pick = rng.randrange(12)
    if pick < 2:
        at = rng.choice(["@", "@", " @ ", "(@)", " (@) "])
        dot = rng.choice([".", ".", " . ", "."])
        return f"{word(2, 8)}{rng.choice(['', '.', '_'])}{rng.choice(['', number(2), word(3, 6)])}{at}{word(3, 8)}{dot}{rng.choice(['com', 'org', 'net', 'de'])}", "email"
    if pick < 4:
        return rng.choice([".", ".", " . ", "-"]).join(str(rng.randint(1, 255)) for _ in range(4)), "ip"
    if pick < 6:
        digits = number(15)
        digits += next(d for d in "0123456789" if passes_luhn(digits + d))
        return rng.choice(["", " ", "-", ".", "/"]).join(digits[k : k + 4] for k in (0, 4, 8, 12)), "card"
    if pick < 8:
        a, b, c = number(3), number(3), number(4)
        return rng.choice(["+1 ({}) {}-{}", "({}) {}-{}", "{}-{}-{}", "{} {} {}", "{}.{}.{}", "001 {} {} {}", "+49 {} {}{}"]).format(a, b, c), "phone"
    return rng.choice([
        f"{rng.randint(1900, 2030)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}", f"{rng.randint(0, 9)}.{rng.randint(0, 20)}",
        f"{rng.randint(0, 9)}.{rng.randint(0, 20)}.{rng.randint(0, 20)}", f"{rng.getrandbits(72):018x}", f"{number(3)},{number(2)}", number(rng.randint(1, 6)),
        f"{rng.randint(0, 23)}:{rng.randint(0, 59):02}", f"{word(3, 8)}={rng.getrandbits(64):016x}", "AK" + word(8, 16).upper() + number(2), "@" + word(3, 9),
    ]), None


def training_windows(lines: list[str], count: int, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Windows of lines with made-up values at random places, and the labels of their characters."""
    rng = random.Random(seed)
    x, y = np.zeros((count, WINDOW), np.int64), np.zeros((count, WINDOW), np.int64)
    for k in range(count):
        text, labels = "", []
        while len(text) < 2 * WINDOW:
            words = rng.choice(lines).split() or ["a"]
            at = rng.randrange(len(words))
            carrier = " ".join(words[at : at + rng.randint(1, 9)])[:WINDOW] + " "
            value, kind = _made_up(rng)
            text += carrier + value + rng.choice([" ", " ", ". ", ", ", "\n"])
            labels += [0] * len(carrier) + [KINDS.index(kind) + 1 if kind else 0] * len(value)
            labels += [0] * (len(text) - len(labels))
        cut = rng.randrange(len(text) - WINDOW)
        x[k], y[k] = symbols(text[cut : cut + WINDOW]), labels[cut : cut + WINDOW]
    return x, y


def fit(docs: DataFrame, sample_lines: int = SAMPLE_LINES, examples: int = EXAMPLES, epochs: int = 3) -> dict:
    """Train the tagger with lines from about ``sample_lines`` texts as carriers."""
    texts = docs.where("length(text) > 40").select("doc_id", F.element_at(F.split("text", "\n", 2), 1).alias("line"))
    share = min(1.0, sample_lines / max(1, docs.count()))
    chosen = texts.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_003)) < share * 1_000_003)
    lines = sorted(r.line[:2000] for r in chosen.select("line").limit(4 * sample_lines).toLocalIterator())
    x, y = training_windows([s for s in lines if not _CLUE.search(s)] or ["made up words of a line"], examples)
    return tagger.train(tagger.new_weights(20, len(KINDS) + 1), x, y, epochs)


def _windows(text: str) -> list[int]:
    """Starts of the windows that cover the surroundings of every digit and ``@``."""
    starts, covered = [], 0
    for m in _CLUE.finditer(text):
        if m.end() + CONTEXT <= covered:
            continue
        start = max(0, m.start() - CONTEXT) if not starts or m.start() - CONTEXT > covered else starts[-1] + STRIDE
        while True:
            starts.append(start)
            covered = start + WINDOW
            if m.end() + CONTEXT <= covered:
                break
            start += STRIDE
    return starts


def _joined(length: int, starts: list[int], labels: np.ndarray) -> Iterator[Span]:
    """Spans over the whole text from the labels of its overlapping windows."""
    place = np.concatenate([np.arange(s, s + WINDOW) for s in starts])
    depth = np.tile(np.minimum(np.arange(WINDOW), WINDOW - 1 - np.arange(WINDOW)), len(starts))
    order = np.lexsort((-depth, place))
    place, label = place[order], labels.ravel()[order]
    keep = np.r_[True, place[1:] != place[:-1]] & (place < length)
    place, label = place[keep], label[keep]
    cuts = np.flatnonzero((np.diff(place) != 1) | (np.diff(label) != 0)) + 1
    for a, b in zip(np.r_[0, cuts], np.r_[cuts, len(place)]):
        if a < b and label[a]:
            yield KINDS[label[a] - 1], int(place[a]), int(place[b - 1]) + 1


def plausible(kind: str, value: str) -> bool:
    digits = _digits(value)
    if kind == "email":
        return re.search(r"\w\W{0,3}@\W{0,3}\w.*\.\W?\w", value) is not None
    if kind == "ip":
        parts = re.split(r"[^0-9]+", value)
        return len(parts) == 4 and all(p and len(p) <= 3 and int(p) <= 255 for p in parts)
    if kind == "card":
        return 13 <= len(digits) <= 19 and passes_luhn(digits) and len(value) <= 2 * len(digits)
    return 9 <= len(digits) <= 15 and len(value) <= 2 * len(digits) and not re.search(r"[^\W\d]", value)


def _learned_spans(texts: list[str], weights: dict) -> list[list[Span]]:
    starts = [_windows(t) for t in texts]
    out: list[list[Span]] = [[] for _ in texts]
    if not any(starts):
        return out
    x = np.zeros((sum(map(len, starts)), WINDOW), np.int64)
    rows = ((t, s) for t, own in zip(texts, starts) for s in own)
    for row, (t, s) in zip(x, rows):
        found = symbols(t[s : s + WINDOW])
        row[: len(found)] = found
    labels = np.concatenate([tagger.decode(weights, x[k : k + 512]) for k in range(0, len(x), 512)])
    at = 0
    for k, (text, own) in enumerate(zip(texts, starts)):
        if own:
            for kind, a, b in _joined(len(text), own, labels[at : at + len(own)]):
                value = text[a:b]
                a, b = a + len(value) - len(value.lstrip()), b - len(value) + len(value.rstrip())
                if a < b and plausible(kind, text[a:b]):
                    out[k].append((kind, a, b))
            at += len(own)
    return out


def find(docs: DataFrame, weights: dict) -> DataFrame:
    """``docs`` (all columns) with ``fixed_spans`` and ``all_spans`` (``kind:start:end``, by kind and place)."""
    names = docs.columns
    known = docs.sparkSession.sparkContext.broadcast(weights)
    written = lambda spans: ",".join(f"{k}:{a}:{b}" for k, a, b in spans)

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 8 << 20):
                texts = [t or "" for t in part["text"].to_pylist()]
                fixed = [fixed_spans(t) for t in texts]
                every = []
                for own, more in zip(fixed, _learned_spans(texts, known.value)):
                    new = [s for s in more if all(s[2] <= a or b <= s[1] for _, a, b in own)]
                    every.append(sorted(own + new, key=lambda s: (KINDS.index(s[0]), s[1])))
                yield pa.RecordBatch.from_arrays(
                    [*(part[n] for n in names), pa.array(map(written, fixed), pa.string()), pa.array(map(written, every), pa.string())],
                    [*names, "fixed_spans", "all_spans"],
                )

    return docs.mapInArrow(tag, docs.withColumns({"fixed_spans": F.lit(""), "all_spans": F.lit("")}).schema)


def personal_data_report(docs: DataFrame, **options) -> DataFrame:
    """Per document the number of spans that the patterns find, their digest, and all spans."""
    found = find(docs.select("doc_id", "text"), fit(docs, **options))
    counts = [F.regexp_count("fixed_spans", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2("fixed_spans", 256).alias("base_sha256"), F.col("all_spans").alias("spans"))
