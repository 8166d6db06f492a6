"""Exact duplicates by content, with a two-pass Bloom filter in front of the shuffle.

Texts are equal when they are identical after all white space (space, tab to
carriage return) is deleted. The first pass hashes every text into the cells of
a Bloom filter and keeps the cells that were hit more than once. The second pass
tests every row: a row with a cell of its own has no duplicate and passes
straight through; only the others are shuffled and grouped by their SHA-256.

The filter is a set of 4 KiB bitmaps, 16 bits a row and at most ``max_bits``, so
what is broadcast has a fixed bound. A fuller filter only lets more unique rows
into the shuffle; the result stays exact.

Null texts count as empty, and empty texts equal each other. Rows repeated in full
are members of one group. Of rows that tie in length and ``doc_id`` any may stay.
An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork.llm import bloom
from shelfwork.llm.tables import set_aside, stored

_KEY, _CHARS, _REPEATED = "_content_key", "_content_chars", "_content_repeated"


def without_white_space(text: Column) -> Column:
    out = F.coalesce(text, F.lit(""))
    for blank in " \t\n\x0b\x0c\r":
        out = F.replace(out, F.lit(blank), F.lit(""))
    return out


def _with_keys(docs: DataFrame) -> DataFrame:
    return docs.withColumns({
        _KEY: F.sha2(without_white_space(F.col("text")), 256),
        _CHARS: F.coalesce(F.length("text"), F.lit(0)),
    })


def _flag_repeats(keyed: DataFrame, keys: DataFrame, max_bits: int) -> DataFrame:
    """``keyed`` with a column that is false only for rows whose content occurs once in ``keys``."""
    bitmaps = bloom.bitmaps_for(keys.count(), max_bits)
    return bloom.flag(keyed, F.col(_KEY), bloom.build(keys, F.col(_KEY), bitmaps, repeated_only=True), bitmaps, _REPEATED)


def _best_rows(repeated: DataFrame) -> DataFrame:
    """One row per content: the row that stays (most characters, then smallest id) and the group's size."""
    best = F.min(F.struct((-F.col(_CHARS)).alias("chars"), F.col("doc_id").alias("doc_id")))
    return (
        repeated.groupBy(_KEY).agg(best.alias("best"), F.count(F.lit(1)).alias("group_size"))
        .select(_KEY, F.col("best.doc_id").alias("keep_id"), "group_size")
    )


def duplicate_report(docs: DataFrame, max_bits: int = bloom.MAX_BITS) -> DataFrame:
    """For every row: the row of its group that stays, the group's size and the content's SHA-256."""
    keyed = stored(_with_keys(docs.select("doc_id", "text")).drop("text"), "content-keys")
    flagged = _flag_repeats(keyed, keyed, max_bits)
    repeated = flagged.where(_REPEATED)
    groups = stored(_best_rows(repeated).where("group_size > 1"), "content-groups")
    columns = ["doc_id", "keep_id", "group_size", _KEY]
    alone = flagged.where(~F.col(_REPEATED)).select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), _KEY)
    grouped = repeated.join(groups, _KEY, "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        _KEY,
    )
    return alone.select(columns).unionByName(grouped.select(columns)).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col(_KEY).alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame, max_bits: int = bloom.MAX_BITS) -> DataFrame:
    """``docs`` with one row of every group of equal texts, all columns kept."""
    rows, restored = set_aside(docs, "doc_id", "text")
    keyed = _with_keys(rows)
    keys = stored(keyed.select("doc_id", _KEY, _CHARS), "content-keys")
    flagged = _flag_repeats(keyed, keys, max_bits)
    stay = _best_rows(_flag_repeats(keys, keys, max_bits).where(_REPEATED)).select(F.col(_KEY).alias("_stay_key"), "keep_id")
    repeated = (
        flagged.where(_REPEATED)
        .join(stay, (F.col(_KEY) == F.col("_stay_key")) & F.col("doc_id").eqNullSafe(F.col("keep_id")), "left_semi")
        .dropDuplicates([_KEY])
    )
    return restored(flagged.where(~F.col(_REPEATED)).unionByName(repeated))
