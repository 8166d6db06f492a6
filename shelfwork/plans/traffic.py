"""Desk traffic per hour of client time, with late requests counted apart.

A request is late when its ``requested_at`` is more than 24 hours before the
largest ``requested_at`` of any request with a smaller seq. That running
maximum is a prefix scan over the merged log in seq order, computed in two
levels so no task holds more than one range of the log: the log is
range-partitioned on seq, each partition's maximum is taken, a running maximum
over those (one row per partition) gives each partition the maximum before
it, and a window inside each partition supplies the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwork.operators.relational import materialize, one_copy
from shelfwork.schema import REQUEST_LOGS
from shelfwork.session import shuffle_partitions

_MICROS_PER_HOUR = 3_600_000_000
LATE_AFTER_MICROS = 24 * _MICROS_PER_HOUR

#: Kind of request held by each desk log.
LOG_KINDS = {
    "checkout_requests": "checkout",
    "return_requests": "return",
    "book_requests": "book",
    "reader_requests": "reader",
}


def merged_log(logs: dict[str, DataFrame]) -> DataFrame:
    """(kind, seq, requested_at) of every distinct request of the given logs."""
    specs = {s.name: s for s in REQUEST_LOGS}
    parts = [
        one_copy(df, specs[name]).select(F.lit(LOG_KINDS[name]).alias("kind"), "seq", "requested_at")
        for name, df in logs.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def hour_of(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``, independent of the session time zone."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def late_flags(log: DataFrame, prior_max: Column | None = None, partitions: int | None = None) -> DataFrame:
    """Add ``late`` to (kind, seq, requested_at) rows; seq must be unique.

    ``prior_max`` is the largest ``requested_at`` seen before this log (for a
    stream: before this micro-batch); null when nothing came before.
    """
    n = partitions or shuffle_partitions(log.sparkSession)
    staged = materialize(log.repartitionByRange(n, "seq").withColumn("_part", F.spark_partition_id()))
    tops = staged.groupBy("_part").agg(F.max("requested_at").alias("_top"))
    before = tops.select(
        "_part", F.max("_top").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_before")
    )
    inside = F.max("requested_at").over(Window.partitionBy("_part").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1))
    prev = F.greatest(inside, F.col("_before"), prior_max if prior_max is not None else F.lit(None).cast("timestamp"))
    late = F.coalesce(F.unix_micros(prev) - F.unix_micros(F.col("requested_at")) > F.lit(LATE_AFTER_MICROS), F.lit(False))
    return staged.join(F.broadcast(before), "_part").select("kind", "seq", "requested_at", late.alias("late"))


def hourly_counts(flagged: DataFrame) -> DataFrame:
    """(kind, window_start, requests, late) from rows carrying ``late``."""
    return flagged.groupBy("kind", hour_of(F.col("requested_at")).alias("window_start")).agg(
        F.sum((~F.col("late")).cast("bigint")).alias("requests"), F.sum(F.col("late").cast("bigint")).alias("late")
    )


def desk_traffic_windows(logs: dict[str, DataFrame]) -> DataFrame:
    """Hourly requests of each kind in client time, late ones counted apart."""
    return hourly_counts(late_flags(merged_log(logs)))


DESK_TRAFFIC_WINDOWS_SQL = """
WITH m AS (
  SELECT DISTINCT 'checkout' AS kind, seq, requested_at FROM checkout_requests
  UNION ALL SELECT DISTINCT 'return', seq, requested_at FROM return_requests
  UNION ALL SELECT DISTINCT 'book', seq, requested_at FROM book_requests
  UNION ALL SELECT DISTINCT 'reader', seq, requested_at FROM reader_requests
), p AS (
  SELECT kind, seq, requested_at,
         max(requested_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM m
)
SELECT kind, date_trunc('hour', requested_at) AS window_start,
       count(*) FILTER (WHERE NOT coalesce(requested_at < prev - INTERVAL 24 HOURS, false)) AS requests,
       count(*) FILTER (WHERE coalesce(requested_at < prev - INTERVAL 24 HOURS, false)) AS late
FROM p GROUP BY 1, 2
"""
