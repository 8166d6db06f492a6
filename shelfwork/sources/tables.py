"""Reading and writing the library's Parquet tables.

Tables are read with their declared schema, never inferred, so a file whose
columns drift fails loudly instead of silently changing types. Writes always go
to a new folder: Parquet has no in-place update, and a plan may not overwrite a
path it is still reading.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession

from shelfwork.schema import LIBRARY_TABLES, SPECS, TableSpec
from shelfwork.session import fit_partitions


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives under a folder of tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Project ``df`` onto the declared columns, order and types of ``spec``."""
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table or request log with its declared schema."""
    path = table_path(root, name)
    fit_partitions(spark, path)
    return spark.read.schema(SPECS[name].schema).parquet(path)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty DataFrame with the declared schema of ``name``."""
    return spark.createDataFrame([], SPECS[name].schema)


@dataclass(frozen=True)
class Library:
    """The five library tables as one immutable bundle of DataFrames."""

    genres: DataFrame
    authors: DataFrame
    books: DataFrame
    readers: DataFrame
    borrowings: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_tables(self, **changed: DataFrame) -> Library:
        return replace(self, **changed)

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]


def read_library(spark: SparkSession, root: str) -> Library:
    """Read the five library tables stored under ``root``."""
    return Library(**{s.name: read_table(spark, root, s.name) for s in LIBRARY_TABLES})


def empty_library(spark: SparkSession) -> Library:
    return Library(**{s.name: empty_table(spark, s.name) for s in LIBRARY_TABLES})


def write_library(lib: Library, root: str) -> None:
    """Save every table of ``lib`` under ``root``, refusing to overwrite."""
    for name, df in lib.items():
        write_table(df, table_path(root, name))


def write_table(df: DataFrame, path: str) -> None:
    """Save ``df`` as Parquet at a new ``path``; fails if the path already exists."""
    df.write.mode("errorifexists").parquet(path)
