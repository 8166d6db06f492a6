"""Groups of similar documents: an exact Jaccard join on word n-grams.

A document's set holds its distinct runs of ``words`` words (A-Z folded, divided by white
space); a shorter text is one run. Two documents are linked when their sets' intersection
is at least ``percent`` percent of their union. The result names each document's group of
directly or indirectly linked documents.

1. Equal sets become one node.
2. Linked sets have most of their smallest-hash tokens in common. So each node indexes an
   extended prefix of these, and one that shares too few of them with others is done.
3. Among what is left, the prefix is sorted by frequency. Rare tokens are indexed one by
   one, frequent ones in combinations of two, which linked sets must share as well; a
   passage that thousands of documents quote therefore brings none of them together.
4. Nodes that share an entry, directly or through others, form a candidate cluster. Within
   each cluster the full sets are compared. Large clusters are compared in pairs of parts.

Every step but the last keeps all linked pairs, and the last computes exact similarities.
Links are stored as a spanning forest, never as all pairs of a group.

Null and empty texts have an empty set, are linked with nothing and form groups of their
own. Repeated rows have equal sets and so share a group. Sets are held as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwork.llm import bloom
from shelfwork.llm.graph import components
from shelfwork.llm.tables import stored
from shelfwork.llm.words import hash_words, mix64, runs, slices

#: Tokens of more documents than this are indexed in combinations.
FREQUENT = 1000
#: Tokens of a cluster that are compared in one task; larger clusters are split.
PART_TOKENS = 1_000_000


def token_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    hashes, first, _ = hash_words(texts, lower=True)
    grams = runs(hashes, words)
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= words:
            yield np.unique(grams[a : b - words + 1])
        else:
            yield runs(hashes[a:b], b - a, 0xD6E8FEB86659FD93 + 2 * int(b - a)) if b > a else hashes[:0]


def _set_key(tokens: np.ndarray) -> int:
    return int(mix64(np.array([mix64(tokens).sum() + np.uint64(len(tokens))]))[0].astype(np.int64))


def _prefix(size, percent: int):
    """Tokens of which linked sets share at least one."""
    return size * (100 - percent) // 100 + 1


def _sets_of(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, the set's size and its key (null for an empty set)."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = list(token_sets(part["text"], words))
                sizes, keys = [len(s) for s in sets], [_set_key(s) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())], ["doc_id", "size", "key"])

    return docs.select("doc_id", "text").mapInArrow(summarise, docs.select("doc_id", F.lit(0).cast("long").alias("size"), F.expr("cast(null as long)").alias("key")).schema)


def _prefix_entries(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """One row per token of each set's extended prefix (smallest hashes first)."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = set()
            for part in slices(batch, "text"):
                tokens, keys, sizes = [], [], []
                for s in token_sets(part["text"], words):
                    if len(s) and (key := _set_key(s)) not in done:
                        done.add(key)
                        tokens.append(s[: 2 * _prefix(len(s), percent) - 1])
                        keys.append(key)
                        sizes.append(len(s))
                if tokens:
                    many = [len(t) for t in tokens]
                    columns = [np.concatenate(tokens).view(np.int64), np.repeat(keys, many), np.repeat(sizes, many)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["token", "key", "size"])

    return docs.select("text").mapInArrow(entries, "token long, key long, size long")


def _index(entries: DataFrame, percent: int) -> DataFrame:
    """Index entries (``entry``, ``key``) of which linked sets share at least one."""
    shared = (
        entries.repartition("token").dropDuplicates(["token", "key"])
        .withColumn("uses", F.count(F.lit(1)).over(Window.partitionBy("token"))).where("uses > 1")
        .groupBy("key", "size").agg(F.sort_array(F.collect_list(F.struct("uses", "token"))).alias("shared"))
    )
    floor = lambda x: F.floor(x / 100)
    smallest_partner = F.ceil(F.col("size") * percent / 100)
    needed = floor(smallest_partner * (100 - percent)) + 1  # shared prefix tokens of any linked pair
    first = shared.withColumn("needed", needed.cast("int")).where(F.size("shared") >= F.col("needed"))
    first = first.withColumn("shared", F.slice("shared", F.lit(1), F.least(F.size("shared"), F.size("shared") - F.col("needed") + 2)))
    tokens = lambda keep: F.transform(F.filter("shared", keep), lambda x: x["token"])
    parts = first.select("key", "needed", tokens(lambda x: x["uses"] <= FREQUENT).alias("rare"), tokens(lambda x: x["uses"] > FREQUENT).alias("frequent"))

    def pairs(of: Column) -> Column:
        others = lambda i: F.slice(of, i + 2, F.size(of))
        return F.flatten(F.transform(of, lambda x, i: F.transform(others(i), lambda y: F.xxhash64(x, y))))

    alone = F.when(F.col("needed") == 1, F.concat("rare", "frequent")).otherwise(F.col("rare"))
    return parts.select("key", F.explode(F.concat(alone, pairs(F.col("frequent")))).alias("entry"))


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the smallest index of its group, by exact similarity.

    Linked sets share one of their rarest tokens, so only sets that do are compared, and a token
    that all of them hold brings no two together. Sets known to be in one group aren't compared.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, tokens, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    tokens = tokens[np.lexsort((tokens, uses[tokens], owner))]  # set by set, the rarest first
    ends = np.r_[0, np.cumsum(sizes)]
    leading = np.flatnonzero(np.arange(len(tokens)) - ends[owner] < _prefix(sizes, percent)[owner])
    leading = leading[np.argsort(tokens[leading], kind="stable")]
    posted, token = owner[leading], tokens[leading]  # of each token, the sets that it leads, in order
    root, own = np.arange(len(sets)), np.zeros(len(uses), bool)
    follows = np.flatnonzero(np.r_[False, token[1:] == token[:-1]])
    first = np.searchsorted(token, token[follows])
    order = np.argsort(posted[follows], kind="stable")
    follows, first = follows[order], first[order]
    for at in np.split(np.arange(len(follows)), np.flatnonzero(np.diff(posted[follows])) + 1) if len(follows) else ():
        k = posted[follows[at[0]]]
        near = np.unique(np.concatenate([posted[a:b] for a, b in zip(first[at], follows[at])]))
        near = near[100 * np.minimum(sizes[near], sizes[k]) >= percent * np.maximum(sizes[near], sizes[k])]
        mine = tokens[ends[k] : ends[k + 1]]
        own[mine] = True
        while len(near):
            both = np.count_nonzero(own[tokens[ends[near[0]] : ends[near[0] + 1]]])
            if 100 * both < percent * (sizes[near[0]] + sizes[k] - both):
                near = near[1:]
                continue
            low, high = sorted((root[near[0]], root[k]))
            if high == k:
                root[k] = low
            else:
                root[root == high] = low
            near = near[root[near] != root[k]]
        own[mine] = False
    return root


def _links(docs: DataFrame, sets: DataFrame, clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges between linked nodes: a spanning forest of each compared part."""
    members = sets.where("key is not null").groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.first("size").alias("size"))
    members = stored(members.join(clusters, F.col("key") == F.col("node")).select("key", "doc_id", "size", "component"), "cluster-members")
    parts = members.groupBy("component").agg(F.ceil(F.sum("size") / PART_TOKENS).cast("int").alias("parts"))
    members = members.join(parts, "component").select(F.col("doc_id").alias("_doc_id"), "key", "component", "parts")
    # Most texts are in no cluster; a Bloom filter keeps them out of the shuffle.
    bitmaps = bloom.bitmaps_for(members.count())
    likely = bloom.flag(docs.select("doc_id", "text"), F.col("doc_id"), bloom.build(members, F.col("_doc_id"), bitmaps), bitmaps, "_likely")
    texts = likely.where("_likely").drop("_likely").join(members, F.col("doc_id").eqNullSafe(F.col("_doc_id"))).drop("_doc_id", "doc_id")
    part = F.pmod(F.xxhash64("key"), F.col("parts")).cast("int")
    texts = texts.withColumn("_part", part).withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    texts = texts.withColumns({"part_a": F.least("_part", "_other"), "part_b": F.greatest("_part", "_other")})

    def compare(table: pa.Table) -> pa.Table:
        found = {}
        for batch in table.select(["text", "key"]).to_batches():
            for piece in slices(batch, "text"):
                for key, tokens in zip(piece["key"].to_pylist(), token_sets(piece["text"], words)):
                    if len(tokens) and _set_key(tokens) == key:  # rows that share an id may differ in text
                        found[key] = tokens
        keys = np.array(sorted(found), np.int64)
        root = keys[linked([found[k] for k in keys.tolist()], percent)] if len(keys) > 1 else keys
        return pa.table({"a": keys[keys != root], "b": root[keys != root]})

    return texts.select("text", "key", "component", "part_a", "part_b").groupBy("component", "part_a", "part_b").applyInArrow(compare, "a long, b long")


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``size`` and ``key`` of each document's set, and ``component_id``: its group's smallest doc_id."""
    sets = stored(_sets_of(docs, words), "token-sets")
    index = stored(_index(_prefix_entries(docs, words, percent), percent), "prefix-index")
    stars = index.groupBy("entry").agg(F.min("key").alias("b")).withColumnRenamed("entry", "_entry")
    candidates = components(index.join(stars, F.col("entry") == F.col("_entry")).select(F.col("key").alias("a"), "b"))
    clusters = candidates.unionByName(candidates.select(F.col("component").alias("node"), "component").distinct())
    groups = components(_links(docs, sets, clusters, words, percent))
    named = sets.join(groups, F.col("key") == F.col("node"), "left").select("doc_id", "size", "key", F.coalesce("component", "key").alias("_group"))
    least = stored(named.where("_group is not null").groupBy("_group").agg(F.min("doc_id").alias("_least")), "group-ids").withColumnRenamed("_group", "_of")
    return named.join(least, F.col("_group") == F.col("_of"), "left").select("doc_id", "size", "key", F.coalesce("_least", "doc_id").alias("component_id"))


def similarity_report(docs: DataFrame) -> DataFrame:
    """Per document its number of 4-word shingles and its group at 85 percent similarity."""
    found = similar_groups(docs, words=4, percent=85)
    return found.select("doc_id", F.col("size").alias("n_shingles"), "component_id")


def drop_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of every group (the smallest ``doc_id``), all columns kept."""
    groups = similar_groups(docs, words, percent)
    gone = groups.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_gone"))
    return docs.join(gone, F.col("doc_id") == F.col("_gone"), "left_anti")
