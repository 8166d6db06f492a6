"""Bloom filters as tables of 4 KiB bitmaps, built and tested with built-in functions.

A filter holds at most ``MAX_BITS`` bits, so it can be broadcast whatever the number of
rows. A fuller filter lets more rows through that it should stop, never fewer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BITS = 1 << 29
_BITMAP_BITS = 32768


def bitmaps_for(rows: int, max_bits: int = MAX_BITS) -> int:
    """The number of bitmaps that give each row 16 bits, within the bound."""
    return max(1, -(-min(max_bits, 16 * rows) // _BITMAP_BITS))


def _cells(value: Column, bitmaps: int) -> tuple[Column, list[Column]]:
    h = F.xxhash64(value)
    return F.pmod(h, F.lit(bitmaps)), [F.shiftrightunsigned(h, by).bitwiseAND(F.lit(_BITMAP_BITS - 1)) for by in (20, 40)]


def build(values: DataFrame, value: Column, bitmaps: int, repeated_only: bool = False) -> DataFrame:
    """The filter of ``value``; with ``repeated_only``, of the cells that more than one row hits."""
    which, positions = _cells(value, bitmaps)
    cells = values.select(which.alias("_bitmap"), F.explode(F.array_distinct(F.array(*positions))).alias("_position"))
    if repeated_only:
        cells = cells.groupBy("_bitmap", "_position").count().where("count > 1")
    return cells.groupBy("_bitmap").agg(F.bitmap_construct_agg("_position").alias("_bits"))


def flag(rows: DataFrame, value: Column, bloom: DataFrame, bitmaps: int, name: str) -> DataFrame:
    """``rows`` with a column ``name`` that is false only if the filter can't hold ``value``."""
    which, positions = _cells(value, bitmaps)

    def is_set(position: Column) -> Column:
        byte = F.conv(F.hex(F.substring("_bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        return F.getbit(byte, (position % 8).cast("int")) == 1

    tested = rows.withColumn("_bitmap", which).join(F.broadcast(bloom), "_bitmap", "left")
    return tested.withColumn(name, F.coalesce(is_set(positions[0]) & is_set(positions[1]), F.lit(False))).drop("_bitmap", "_bits")
