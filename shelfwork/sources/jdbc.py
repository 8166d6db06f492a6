"""Copying library tables to and from a relational database over JDBC.

Reads are split by ranges of the table's first column, so each executor reads
one range in parallel instead of one connection reading the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.operators.relational import one_copy
from shelfwork.schema import SPECS
from shelfwork.sources.tables import conform


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Write ``df`` (one copy of repeated rows) to a new database table."""
    spec = SPECS[table]
    one_copy(conform(df, spec), spec).write.jdbc(url, table, mode="errorifexists", properties=properties or {})


def read_jdbc(spark: SparkSession, url: str, table: str, partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table back, split into ``partitions`` ranges of its first column."""
    spec = SPECS[table]
    props = properties or {}
    bounds = (
        spark.read.jdbc(url, f"(SELECT min({spec.key}) AS lo, max({spec.key}) AS hi FROM {table}) b", properties=props).first()
    )
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props).select(*spec.columns)
    df = spark.read.jdbc(
        url,
        table,
        column=spec.key,
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=partitions,
        properties=props,
    )
    return conform(df, spec)


def round_trip_report(written: DataFrame, read_back: DataFrame, table: str) -> DataFrame:
    """One row: rows written, rows read, and whether they are equal as multisets."""
    spec = SPECS[table]
    a = conform(written, spec).dropDuplicates()
    b = conform(read_back, spec)
    missing = a.exceptAll(b).agg(F.count(F.lit(1)).alias("_m"))
    extra = b.exceptAll(a).agg(F.count(F.lit(1)).alias("_e"))
    counts = a.agg(F.count(F.lit(1)).alias("rows_written")).unionByName(
        b.agg(F.count(F.lit(1)).alias("rows_read")), allowMissingColumns=True
    ).unionByName(missing, allowMissingColumns=True).unionByName(extra, allowMissingColumns=True)
    return counts.agg(
        F.lit(table).alias("table"),
        F.max("rows_written").alias("rows_written"),
        F.max("rows_read").alias("rows_read"),
        ((F.max("_m") == 0) & (F.max("_e") == 0)).alias("same"),
    )
