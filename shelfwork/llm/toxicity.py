"""Toxicity scores by FTRL-proximal logistic regression over hashed word features.

Features are the presence of words, of word stems (the first ``STEM_BYTES`` bytes), of pairs
of neighbouring words and of pairs with one word between them, hashed into ``CELLS`` cells. Training visits labelled texts one by one;
every weight has its own learning rate, and an L1 penalty keeps most weights at zero, so
the model that is broadcast is a short list of cells.

The model is fitted on about ``sample_rows`` labelled rows, chosen by a hash of their id.

Null and empty texts have no features and get the score of the intercept alone. Rows with
a null label are not learned from. Without labels every score is 0. Repeated rows score
alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.llm.language_id import held_out
from shelfwork.llm.words import hash_words, mix64, runs, slices, text_bytes

CELLS = 1 << 20
SAMPLE_ROWS = 12_000
THRESHOLD = 0.3
STEM_BYTES = 5
#: All ASCII characters but letters divide words.
_BREAKS = frozenset(b for b in range(128) if not chr(b).isalpha())
_GAP = np.uint64(0xA24BAED4963EE407)


def _stems(texts: pa.Array, starts: np.ndarray) -> np.ndarray:
    """A hash of the first bytes of every word."""
    raw, _ = text_bytes(texts)
    letter = np.array([b not in _BREAKS for b in range(256)])
    fold = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint64)
    ends = np.append(starts[1:], len(raw))
    inside, out = np.ones(len(starts), bool), np.zeros(len(starts), np.uint64)
    for k in range(STEM_BYTES):
        at = np.minimum(starts + k, len(raw) - 1)
        inside &= (starts + k < ends) & letter[raw[at]]
        out = out * np.uint64(257) + np.where(inside, fold[raw[at]], 0)
    return mix64(out)


def _cells(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature cells of all texts and the text that each belongs to."""
    words, first, starts = hash_words(texts, _BREAKS, lower=True)
    text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
    near, far = runs(words, 2), runs(words[:-2] * _GAP + words[2:], 1) if len(words) > 2 else words[:0]
    same_1, same_2 = text_of[1:] == text_of[:-1], text_of[2:] == text_of[:-2]
    cells = np.concatenate([words, _stems(texts, starts), near[same_1] if len(words) > 1 else words[:0], far[same_2] if len(words) > 2 else words[:0]])
    owners = np.concatenate([text_of, text_of, text_of[1:][same_1], text_of[2:][same_2]])
    return (cells >> np.uint64(44)).astype(np.int64), owners


def train(examples: list[tuple[np.ndarray, int]], epochs: int = 3, alpha: float = 1.0, beta: float = 1.0, l1: float = 8.0, l2: float = 1.0) -> dict:
    """Non-zero weights after ``epochs`` passes over (cells, label); the last cell is the intercept."""
    z, n = np.zeros(CELLS + 1), np.zeros(CELLS + 1)

    def weights(at):
        own = z[at]
        return np.where(np.abs(own) <= l1, 0.0, -(own - np.sign(own) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2))

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for k in order.permutation(len(examples)):
            at, label = examples[k]
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha * w
            n[at] += gradient**2
    w = weights(np.arange(CELLS + 1))
    used = np.flatnonzero(w)
    return {"cells": used.astype(np.int32), "weights": w[used].astype(np.float32)}


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> dict:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic)."""
    marks = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, sample_rows / max(1, marks.count()))
    chosen = marks.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_003)) < share * 1_000_003)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                cells, owners = _cells(part["text"])
                pairs = np.unique(owners * CELLS + cells)
                ends = np.searchsorted(pairs, np.arange(part.num_rows + 1) * CELLS)
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(pairs % CELLS, pa.int32()))
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["toxic"], lists], ["doc_id", "toxic", "cells"])

    rows = docs.select("doc_id", "text").join(chosen, "doc_id").mapInArrow(features, "doc_id long, toxic int, cells array<int>").toArrow()
    order = rows["doc_id"].to_numpy().argsort(kind="stable")
    cells, toxic = rows["cells"].combine_chunks(), rows["toxic"].to_numpy()
    if not len(order):
        return {"cells": np.array([CELLS], np.int32), "weights": np.array([-np.inf], np.float32)}
    return train([(np.append(cells[int(k)].values.to_numpy(), CELLS), int(toxic[k] > 0)) for k in order])


def score(docs: DataFrame, model: dict) -> DataFrame:
    """``docs`` (all columns) with ``toxicity`` between 0 and 1."""
    names = docs.columns
    known = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(CELLS + 1, np.float32)
        weights[known.value["cells"]] = known.value["weights"]
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                cells, owners = _cells(part["text"])
                hit = np.flatnonzero(weights[cells])
                pairs = np.unique(owners[hit] * CELLS + cells[hit])
                total = np.bincount(pairs // CELLS, weights[pairs % CELLS], part.num_rows) + weights[CELLS]
                yield pa.RecordBatch.from_arrays([*(part[n] for n in names), pa.array(np.exp(-np.logaddexp(0, -total)))], [*names, "toxicity"])

    return docs.mapInArrow(rate, docs.withColumn("toxicity", F.lit(0.0)).schema)


def toxicity_report(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Per document its toxicity, by a model fitted on labels of documents that are not held out."""
    aside = held_out(F.col("doc_id"), 4, 2)
    model = fit(docs, labels.where(~aside), **options)
    rated = score(docs.select("doc_id", "text"), model)
    return rated.select("doc_id", aside.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
