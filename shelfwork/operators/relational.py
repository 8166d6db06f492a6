"""Generic relational building blocks shared by reports, checks and workflows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwork.schema import TableSpec
from shelfwork.session import ensure_checkpoint_dir, shuffle_partitions

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the session's reliable checkpoint folder.

    Cuts the lineage (loops stay small plans) and fixes the rows of
    expressions that depend on partitioning, so every later use sees the same
    rows even if executors are lost and tasks rerun.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def distinct_rows(df: DataFrame) -> DataFrame:
    """``df`` without repeated rows, dealt out by all columns before they are compared (see :func:`one_copy`)."""
    return df.repartition(*df.columns).dropDuplicates()


def one_copy(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Keep one copy of rows repeated in full.

    When the table promises that rows equal in their key are copies, dropping
    duplicates on the key alone is the same and leaves the result hash-partitioned
    on the key, which later joins and aggregations on it reuse without a shuffle.
    The rows are sorted there, and the first of each key is kept.

    Copies are rare, so rows are dealt out before they are compared: comparing them where they are
    read would drop hardly any, and take memory for as many as a file's largest row group holds.
    """
    if not spec.copies_key:
        return distinct_rows(df)
    df = df.repartition(spec.key)
    place = F.row_number().over(Window.partitionBy(spec.key).orderBy(spec.key))
    return df.withColumn("_place", place).where(F.col("_place") == 1).drop("_place")


def child_counts(child: DataFrame, fk: str, alias: str = "n") -> DataFrame:
    """Rows of ``child`` per non-null ``fk`` value, aggregated before any join.

    Counting below the join turns a fact-to-dimension join into a join of one row
    per key; the partial aggregation also absorbs hot keys map-side.
    """
    return child.where(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias(alias))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def single_row(parts: list[DataFrame]) -> DataFrame:
    """Combine one-row aggregates into one row without a cross join.

    Each part is a one-row DataFrame with its own columns; they are stacked with
    missing columns as null and collapsed by ``max``, which ignores the nulls.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    cols = []
    for p in parts:
        cols += p.columns
    return stacked.agg(*[F.max(c).alias(c) for c in cols])


def dense_ids(df: DataFrame, order_col: str, start: int, id_col: str, partitions: int | None = None) -> DataFrame:
    """Number the rows of ``df`` start+1, start+2, ... in ascending ``order_col``.

    ``order_col`` must be unique and non-null. A global ``row_number()`` would pull
    every row into one task; instead the rows are range-partitioned on
    ``order_col`` and sorted within each partition, each row's position in its
    partition is taken from ``monotonically_increasing_id``, and a running sum of
    the partition sizes (one row per partition, so bounded by ``partitions``) gives
    each partition its offset. The staged rows are checkpointed so that the sizes
    and the positions come from the same materialised partitioning.
    """
    n = partitions or shuffle_partitions(df.sparkSession)
    staged = (
        df.repartitionByRange(n, order_col)
        .sortWithinPartitions(order_col)
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    staged = materialize(staged)
    part = F.shiftright(F.col("_pos"), _LOCAL_BITS)
    local = F.col("_pos").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    sizes = staged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    out = staged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return out.withColumn(id_col, F.lit(start) + F.col("_before") + local + F.lit(1)).drop("_pos", "_part", "_before")


def max_key(df: DataFrame, col: str) -> int:
    """Largest value of ``col`` (0 for an empty table); one small aggregate job."""
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0


def flag_in(df: DataFrame, keys: DataFrame, on: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``df[on]`` is among the distinct ``keys[on]``.

    A null ``on`` is never among them. ``keys`` is deduplicated first so the left
    join keeps exactly one output row per input row.
    """
    marks = keys.select(on).where(F.col(on).isNotNull()).distinct().withColumn(flag, F.lit(True))
    return df.join(marks, on, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))

