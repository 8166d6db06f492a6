"""Reading document tables, and writing intermediate results to the shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.session import ensure_checkpoint_dir


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder under the shared checkpoint folder and read back.

    Later steps read the stored rows, so a lost executor costs a read and not the
    work before it.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def set_aside(docs: DataFrame, *needed: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``docs`` with all but the ``needed`` columns renamed, and a function that restores names and order.

    An operator that adds columns of its own so can't clash with columns it only passes on.
    """
    names = {c: f"_aside_{k}" for k, c in enumerate(docs.columns) if c not in needed}
    return docs.withColumnsRenamed(names), lambda out: out.select([F.col(names.get(c, c)).alias(c) for c in docs.columns])
