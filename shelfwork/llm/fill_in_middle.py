"""Documents rearranged for training on filling in a missing middle, and their texts restored.

A text is a row of units: each run of the letters A-Z and a-z, and each other character. Two
cuts at unit borders split it into prefix, middle and suffix, which are then written out as
``<P>prefix<S>suffix<M>middle`` or ``<S>suffix<P>prefix<M>middle``. Some texts stay as they
are: a share of all, empty ones, and those that hold one of the three marks, since their
output could not be taken apart again. All choices follow from a hash of ``doc_id`` and a seed.

To find the place of the k-th border, all borders of a slice of rows are described by straight
lines from rank to place, each with an error that fits one byte. The line predicts a cut, and
the stored error corrects it exactly, so a slice needs one byte and not eight for each border.

Null texts count as empty, a null ``doc_id`` as an empty id; repeated rows get equal results.
Other columns are ignored, and an empty table gives an empty result. Memory follows a slice of
rows or a longer single text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork.llm.words import slices, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
LARGEST_ERROR = 127
SLICE_BYTES = 4 << 20

_CUT = "doc_id long, n long, form string, prefix string, middle string, suffix string"


class RankIndex:
    """Places of sorted borders by rank: straight lines with one byte of error for each border."""

    def __init__(self, places: np.ndarray, largest_error: int = LARGEST_ERROR) -> None:
        first, last = np.zeros(1, np.int64), np.array([len(places) - 1])
        self.errors = np.zeros(len(places), np.int8)
        starts, slopes = [], []
        # Lines run through the first and last border of their stretch; a stretch with too large an error is halved.
        while len(first):
            sizes = last - first + 1
            slope = (places[last] - places[first]) / np.maximum(last - first, 1)
            offsets = np.cumsum(sizes) - sizes
            ranks = np.arange(sizes.sum()) - np.repeat(offsets - first, sizes)
            guess = self._line(ranks, np.repeat(first, sizes), np.repeat(places[first], sizes), np.repeat(slope, sizes))
            error = places[ranks] - guess
            fits = np.maximum.reduceat(np.abs(error), offsets) <= largest_error
            kept = np.repeat(fits, sizes)
            self.errors[ranks[kept]] = error[kept]
            starts.append(first[fits])
            slopes.append(slope[fits])
            first, last = first[~fits], last[~fits]
            half = (first + last) // 2
            first, last = np.r_[first, half + 1], np.r_[half, last]
        self.starts, self.slopes = np.concatenate(starts), np.concatenate(slopes)
        order = np.argsort(self.starts)
        self.starts, self.slopes = self.starts[order], self.slopes[order]
        self.origins = places[self.starts]

    @staticmethod
    def _line(ranks, first, origin, slope) -> np.ndarray:
        return origin + np.floor((ranks - first) * slope).astype(np.int64)

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        line = np.searchsorted(self.starts, ranks, "right") - 1
        return self._line(ranks, self.starts[line], self.origins[line], self.slopes[line]) + self.errors[ranks]


def unit_borders(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each unit of all texts begins, in bytes, and the rank of each text's first (one more than texts)."""
    raw, offsets = text_bytes(texts)
    letter = ((raw | 0x20) >= 0x61) & ((raw | 0x20) <= 0x7A)
    begins = (raw & 0xC0) != 0x80  # the first byte of a character
    begins[1:] &= ~(letter[1:] & letter[:-1])
    begins[offsets[:-1][offsets[:-1] < len(raw)]] = True
    borders = np.flatnonzero(begins)
    return borders, np.searchsorted(borders, offsets)


def _hash_part(key: Column, k: int) -> Column:
    return F.conv(F.substring(key, 8 * k + 1, 8), 16, 10).cast("long")


def cut_texts(docs: DataFrame, plain_percent: int = 10, suffix_first_percent: int = 20, seed: int = 1) -> DataFrame:
    """Each document's number of units, form (``plain``, ``psm`` or ``spm``) and three parts.

    A plain text is its own prefix; its other parts are null.
    """
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    text = F.coalesce("text", F.lit(""))
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (
        F.when((text == "") | marked | (_hash_part(key, 2) % 100 >= 100 - plain_percent), "plain")
        .when(_hash_part(key, 3) % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), form.alias("form"), _hash_part(key, 0).alias("a"), _hash_part(key, 1).alias("b"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                yield _cut(part)

    return rows.mapInArrow(cut, _CUT)


def _cut(rows: pa.RecordBatch) -> pa.RecordBatch:
    borders, ranks = unit_borders(rows["text"])
    raw, offsets = text_bytes(rows["text"])
    places = RankIndex(np.r_[borders, len(raw)])
    n = np.diff(ranks)
    picks = np.stack([rows[c].to_numpy() % (n + 1) for c in ("a", "b")])
    # The border after a text's last unit is the start of the next text that isn't empty.
    first, second = places[ranks[:-1] + picks.min(0)], places[ranks[:-1] + picks.max(0)]
    whole = pc.equal(rows["form"], "plain")
    plain = whole.to_numpy(zero_copy_only=False)
    first = np.where(plain, offsets[1:], first)
    second = np.where(plain, offsets[1:], second)
    data = memoryview(raw)
    parts = [
        pa.array([str(data[a:b], "utf-8") for a, b in zip(begin.tolist(), end.tolist())], pa.string())
        for begin, end in ((offsets[:-1], first), (first, second), (second, offsets[1:]))
    ]
    gone = pa.scalar(None, pa.string())
    columns = [rows["doc_id"], pa.array(n, pa.int64()), rows["form"], parts[0], *(pc.if_else(whole, gone, p) for p in parts[1:])]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "form", "prefix", "middle", "suffix"])


def arrange(parts: DataFrame) -> DataFrame:
    """The result of :func:`cut_texts` with ``output``, the text to train on."""
    prefix, suffix = F.concat(F.lit(PREFIX), "prefix"), F.concat(F.lit(SUFFIX), "suffix")
    middle = F.concat(F.lit(MIDDLE), "middle")
    output = (
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
        .otherwise(F.col("prefix"))
    )
    return parts.withColumn("output", output)


def restored(output: Column, form: Column) -> Column:
    """The original text, from an output and its form alone."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")  # the first is empty: an output starts with a mark
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def fill_in_middle_report(docs: DataFrame) -> DataFrame:
    """How each document was cut, with digests of its output and of the text restored from it."""
    plain = F.col("form") == "plain"

    def chars(part: str) -> Column:
        return F.when(~plain, F.length(part).cast("long")).alias(f"{part}_chars")

    def digest(text: Column) -> Column:
        return F.sha2(text.cast("binary"), 256)

    return arrange(cut_texts(docs)).select(
        "doc_id", "n", "form", chars("prefix"), chars("middle"),
        digest(F.col("output")).alias("output_sha256"),
        digest(restored(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )
