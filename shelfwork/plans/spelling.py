"""Offered author names that look like misspellings of catalogued ones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwork.functions.text import comparable
from shelfwork.operators.relational import materialize
from shelfwork.schema import AUTHORS
from shelfwork.sources.tables import Library


def _without_one(text: Column) -> Column:
    """All texts made by leaving out one character."""
    return F.transform(
        F.sequence(F.lit(1), F.char_length(text)),
        lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text))),
    )


def _remainders(text: Column, most: int) -> Column:
    """Hashes of ``text`` and of all that is left of it without up to ``most`` characters."""
    step = lambda texts, _: F.array_distinct(F.concat(texts, F.flatten(F.transform(F.filter(texts, lambda t: t != ""), _without_one))))
    return F.transform(reduce(step, range(most), F.array(text)), lambda t: F.xxhash64(t))


def misspelled_authors(lib: Library, requests: DataFrame, max_edits: int = 2) -> DataFrame:
    """For each offered name that the catalog lacks, the catalogued names with the fewest edits.

    Names are compared by ``comparable``; a name that is empty then matches nothing. An edit
    inserts, deletes or replaces one character. Names at most ``max_edits`` apart always have a
    text in common that is left of each after leaving out that many characters. They are joined on
    these remainders, so names are only compared if they are nearly alike; the exact number of
    edits decides. Returns ``offered_name``, ``known_name`` (both as stored) and ``edits``.
    """
    known = lib.authors.select(F.col("name").alias("known_name")).dropna().distinct()
    offered = requests.where(F.char_length("author_name") <= AUTHORS.limits["name"]).select(F.col("author_name").alias("offered_name")).distinct()
    offered = offered.join(known, F.col("offered_name") == F.col("known_name"), "left_anti")
    offered = materialize(offered.withColumn("offered", comparable("offered_name")).where(F.col("offered") != ""))
    known = materialize(known.withColumn("known", comparable("known_name")).where(F.col("known") != ""))

    left = offered.select("offered").distinct().withColumn("rest", F.explode(_remainders(F.col("offered"), max_edits)))
    right = known.select("known").distinct().withColumn("rest", F.explode(_remainders(F.col("known"), max_edits)))
    # A name has hundreds of remainders. Spark's estimate leaves that out and would broadcast them.
    pairs = left.join(right.hint("merge"), "rest").select("offered", "known").distinct()
    pairs = pairs.withColumn("edits", F.levenshtein("offered", "known", max_edits)).where(F.col("edits") >= 0)
    nearest = pairs.withColumn("_fewest", F.min("edits").over(Window.partitionBy("offered"))).where(F.col("edits") == F.col("_fewest"))
    return nearest.join(offered, "offered").join(known, "known").select("offered_name", "known_name", "edits")
