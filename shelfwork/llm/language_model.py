"""Log-probabilities of texts under a word-bigram model with Katz backoff.

Tokens are the words of a text (A-Z folded, divided by white space) and one end. The model
is P(w|h) for a word after its predecessor (or the start): seen pairs have Good-Turing
discounted relative frequencies, the mass taken from them goes to the other words in
proportion to their own probability, and the backoff weight makes each history's
probabilities sum to exactly 1.

Words are counted in partitions by word, which return to every slice of texts the counts of
the words it has. The pair counts live in partitions by history. A slice sends each partition
the pairs it has, packed, with their words' own counts and the places they come from. The
partition counts all slices' pairs, then scores every occurrence: the pair if it is known,
else the backoff weight times the word's own probability. What follows a history with more than
``SPLIT`` occurrences is divided among partitions by the next word, so no task holds all that
follows a very common word. Between counting and scoring, the partitions' sums are added up: the
numbers of pairs with each count, from which the discounts come, and the sums of each divided
history. So a pair's probability doesn't depend on how the pairs are divided.

A word's own probability is its exact share of the training tokens, with room for as many
unknown words as there are words seen once; an unknown word counts like one of these.

``base_score`` is the add-one unigram score from exact counts of every word. Null and empty
texts consist of their end alone. Repeated rows are counted and scored each. Without
training texts every word is unknown and both scores are 0.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.llm.language_id import held_out
from shelfwork.llm.tables import stored
from shelfwork.llm.words import hash_words, mix64, slices

SLICE_BYTES = 8 << 20
BUCKET_BYTES = 16 << 20
SPLIT = 2_000_000
#: The most parts into which a history's followers are divided.
PARTS = 1 << 16
#: Katz's discounts apply to pairs with counts up to this one.
DISCOUNTED = 5
_START, _END = np.uint64(0x5151515151515151), np.uint64(0xE0E0E0E0E0E0E0E0)
_ROW = "bucket long, slice long, kind string, size long, packed binary"
_NAMES = ["bucket", "slice", "kind", "size", "packed"]


def _planes(value):
    """An array of numbers by byte: upper bytes are much alike and so pack well. Other values stay as they are."""
    if not isinstance(value, np.ndarray) or value.ndim != 1 or value.itemsize == 1:
        return value
    return value.dtype.str, np.ascontiguousarray(np.ascontiguousarray(value).view(np.uint8).reshape(-1, value.itemsize).T)


def _from_planes(value):
    return np.ascontiguousarray(value[1].T).ravel().view(value[0]) if isinstance(value, tuple) else value


def _row(bucket: int, part: int, kind: str, **arrays) -> dict:
    raw = pickle.dumps({name: _planes(value) for name, value in arrays.items()}, protocol=5)
    return dict(zip(_NAMES, (int(bucket), int(part), kind, len(raw), pa.compress(raw, "zstd", asbytes=True))))


def _rows(rows: list[dict]) -> pa.Table:
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.binary())
    return pa.Table.from_pylist(rows, pa.schema(list(zip(_NAMES, kinds))))


def _loaded(table: pa.Table) -> list[tuple[int, str, dict]]:
    columns = (table[n].to_pylist() for n in ("slice", "kind", "size", "packed"))
    unpacked = lambda p, n: {name: _from_planes(value) for name, value in pickle.loads(pa.decompress(p, n, "zstd", asbytes=True)).items()}
    return [(s, k, unpacked(p, n)) for s, k, n, p in zip(*columns)]


def _token_slices(batches: Iterator[pa.RecordBatch]):
    """Number, rows, tokens (with ends) and each token's text for every slice of a task, the same on every run."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            words, first, _ = hash_words(part["text"], lower=True)
            tokens = np.insert(words, first[1:], _END)
            yield number, part, tokens, np.repeat(np.arange(part.num_rows), np.diff(first) + 1)
            number += 1


def _by_bucket(bucket: np.ndarray) -> Iterator[np.ndarray]:
    order = np.argsort(bucket, kind="stable")
    return iter(np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)) if len(order) else iter(())


def _cell(words: np.ndarray, cells: int) -> np.ndarray:
    return ((words >> np.uint64(32)) * np.uint64(cells) >> np.uint64(32)).astype(np.int64)


def _send_words(batches, buckets: int) -> Iterator[pa.RecordBatch]:
    for number, part, tokens, text in _token_slices(batches):
        held = part["held_out"].to_numpy(zero_copy_only=False)
        rows = [_row(number % buckets, number, "texts", ids=part["doc_id"].to_pylist(), held=held, tokens=np.bincount(text, minlength=part.num_rows))]
        order = np.argsort(tokens, kind="stable")  # buckets are ranges of hashes
        tokens, text = tokens[order], text[order].astype(np.uint32)
        bucket = _cell(tokens, buckets)
        for own in _by_bucket(bucket):
            words, uses = np.unique(tokens[own], return_counts=True)
            rows.append(_row(bucket[own[0]], number, "words", words=words, uses=uses.astype(np.uint32), text=text[own], train=~held))
        yield from _rows(rows).to_batches()


def _count_words(table: pa.Table) -> pa.Table:
    """Exact counts of a bucket's words: for each slice those of its words and its share of the base score; and totals."""
    bucket, loaded = table["bucket"][0].as_py(), _loaded(table)
    out = [_row(0, s, k, **a) for s, k, a in loaded if k == "texts"]
    loaded = [(s, a) for s, k, a in loaded if k == "words"]
    if not loaded:
        return _rows(out)
    words, place = np.unique(np.concatenate([a["words"] for _, a in loaded]), return_inverse=True)
    counts, at, own_places = np.zeros(len(words), np.int64), 0, []
    for _, a in loaded:
        own_places.append(place[at : at + len(a["words"])])
        at += len(a["words"])
        counts += np.bincount(np.repeat(own_places[-1], a["uses"])[a["train"][a["text"]]], minlength=len(words))
    logs = np.log10(counts + 1.0)
    for (number, a), own_place in zip(loaded, own_places):
        out.append(_row(0, number, "tally", piece=bucket, counts=counts[own_place]))
        own, many = np.repeat(own_place, a["uses"]), len(a["train"])
        out.append(_row(0, number, "base", logs=np.bincount(a["text"], logs[own], many), known=np.bincount(a["text"][counts[own] > 0], minlength=many).astype(np.uint32)))
    out.append(_row(0, -1, "counts", total=int(counts.sum()), types=int((counts > 0).sum()), once=int((counts == 1).sum())))
    return _rows(out)


class WordTotals:
    """What a word's own probability needs besides the word's count."""

    def __init__(self, found: list[dict]) -> None:
        self.total, self.types, once = (sum(a[k] for a in found) for k in ("total", "types", "once"))
        self.unknown = max(once, 1)
        self.scale = self.total + self.unknown

    def own_probability(self, counts: np.ndarray) -> np.ndarray:
        return np.maximum(counts, 1) / self.scale


def _send_slices(batches) -> Iterator[pa.RecordBatch]:
    """Each slice's distinct words in order (as steps), and its tokens as places among them."""
    for number, part, tokens, _ in _token_slices(batches):
        words, place = np.unique(tokens, return_inverse=True)
        train = ~part["held_out"].to_numpy(zero_copy_only=False)
        yield from _rows([_row(0, number, "tokens", steps=np.diff(words, prepend=np.uint64(0)), place=place.astype(np.uint32), train=train)]).to_batches()


def _send_pairs(sliced: pa.Table, tallies: pa.Table, buckets: int, split: int) -> pa.Table:
    """A slice's pairs for each bucket of histories, with the exact counts of their words."""
    (number, _, a), = _loaded(sliced)
    found = sorted((t for _, _, t in _loaded(tallies)), key=lambda t: t["piece"])  # together in the order of the slice's words
    word_counts = np.concatenate([t["counts"] for t in found])
    tokens, own_count, train = np.cumsum(a["steps"], dtype=np.uint64)[a["place"]], word_counts[a["place"]], a["train"]
    ends = tokens == _END
    text = np.cumsum(ends) - ends
    first = np.r_[True, ends[:-1]]
    before = np.where(first, _START, np.r_[_START, tokens[:-1]])
    uses = np.where(first, own_count[-1], np.r_[0, own_count[:-1]])  # there are as many starts as ends
    parts = np.minimum(1 + uses // split, PARTS)
    own_part = _cell(tokens, PARTS) % parts
    history = mix64(before + own_part.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    whole = np.where(parts > 1, mix64(before), np.uint64(0))
    order = np.lexsort((tokens, history))
    history, tokens, text, whole, own_count = (x[order] for x in (history, tokens, text, whole, own_count))
    bucket = (history % np.uint64(buckets)).astype(np.int64)
    rows = []
    for own in _by_bucket(bucket):
        h, w = history[own], tokens[own] >> np.uint64(16)  # pairs know their word by its upper 48 bits
        new_history = np.r_[True, h[1:] != h[:-1]]
        new_pair = new_history | np.r_[True, w[1:] != w[:-1]]
        pair_at, history_at = np.flatnonzero(new_pair), np.flatnonzero(new_history)
        rows.append(_row(
            bucket[own[0]], number, "pairs", histories=h[history_at], whole=whole[own][history_at], pairs=np.diff(np.searchsorted(pair_at, np.r_[history_at, len(h)])).astype(np.uint32),
            words=np.ascontiguousarray(w[pair_at].view(np.uint8).reshape(-1, 8)[:, :6]), word_counts=own_count[own][pair_at],
            uses=np.diff(np.r_[pair_at, len(h)]).astype(np.uint32), text=text[own].astype(np.uint32), train=train,
        ))
    return _rows(rows)


def discounts(counts: np.ndarray, many: np.ndarray | None = None, most: int = DISCOUNTED) -> np.ndarray:
    """Katz's factors for counts 0 to ``most`` (1 above), from the pairs' ``counts`` or from how ``many`` pairs have each of them."""
    n = np.bincount(np.minimum(counts, most + 2), many, most + 3).astype(float)
    factors = np.ones(most + 2)
    spare = (most + 1) * n[most + 1] / n[1] if n[1] else 1.0
    flat = n[1] / (n[1] + 2 * n[2]) if n[1] else 0.5
    for r in range(1, most + 1):
        good = ((r + 1) * n[r + 1] / (r * n[r]) - spare) / (1 - spare) if n[r] and spare < 1 else 0.0
        factors[r] = good if 0 < good < 1 else 1 - flat / r if flat < r else 0.5
    return factors


def history_sums(counts, group, many: int, lower, factors) -> np.ndarray:
    """For each history: its pairs' training uses, these after discounts, and the own probabilities of the words seen after it."""
    kept = counts * factors[np.minimum(counts, len(factors) - 1)]
    return np.stack([np.bincount(group, x, many) for x in (counts, kept, np.where(counts > 0, lower, 0))])


def pair_probabilities(counts, group, lower, sums, factors) -> np.ndarray:
    """P(w|h) of distinct pairs: training ``counts``, history ``group``, the word's own probability, and the histories' sums."""
    total, kept, seen_lower = sums
    taken = kept / np.maximum(total, 1)
    left = np.where(total > 0, np.maximum(1 - taken, 1 / (total + 1)), 1.0)
    backoff = left / np.maximum(1 - seen_lower, 1e-12)
    share = (1 - left) / np.maximum(kept, 1e-300)
    return np.where(counts > 0, counts * factors[np.minimum(counts, len(factors) - 1)] * share[group], backoff[group] * lower)


def _distinct_pairs(loaded: list[dict]):
    """A partition's histories (the wholes that they are parts of, else 0) and distinct pairs: history, count and word's own count; and each use's pair."""
    each = lambda name: np.concatenate([a[name] for a in loaded])
    histories, first, group_of = np.unique(each("histories"), return_index=True, return_inverse=True)
    group = np.repeat(group_of, each("pairs"))
    word = np.zeros((len(group), 8), np.uint8)
    word[:, :6] = each("words")
    word = word.view(np.uint64).ravel()
    _, chosen, pair = np.unique(mix64(histories[group] ^ mix64(word + np.uint64(1))), return_index=True, return_inverse=True)
    counts, at, places = np.zeros(len(chosen), np.int64), 0, []
    for a in loaded:
        own = np.repeat(pair[at : at + len(a["uses"])], a["uses"])
        at += len(a["uses"])
        places.append(own)
        counts += np.bincount(own[a["train"][a["text"]]], minlength=len(chosen))
    return each("whole")[first], group[chosen], counts, each("word_counts")[chosen], places


def _count_pairs(table: pa.Table, words: WordTotals) -> pa.Table:
    """What other partitions need to know of one's pairs: how many have each count, and the sums of divided histories, by count."""
    whole, group, counts, word_counts, _ = _distinct_pairs([a for _, _, a in _loaded(table)])
    many = np.bincount(np.minimum(counts[counts > 0], DISCOUNTED + 2), minlength=DISCOUNTED + 3)
    divided = np.flatnonzero(whole)
    own = whole[group] > 0
    group, counts, lower = np.searchsorted(divided, group[own]), counts[own], words.own_probability(word_counts[own])
    kinds = DISCOUNTED + 2
    uses = np.bincount(group * kinds + np.minimum(counts, kinds - 1), counts, len(divided) * kinds).reshape(-1, kinds)
    seen_lower = np.bincount(group, np.where(counts > 0, lower, 0), len(divided))
    return _rows([_row(0, table["bucket"][0].as_py(), "sums", many=many, whole=whole[divided], uses=uses, lower=seen_lower)])


def _add_sums(table: pa.Table) -> pa.Table:
    """The discounts for every partition, with the sums of those whole histories of which it has parts."""
    loaded = sorted(((bucket, a) for bucket, _, a in _loaded(table)), key=lambda x: x[0])
    factors = discounts(np.arange(DISCOUNTED + 3), sum(a["many"] for _, a in loaded))
    _, place = np.unique(np.concatenate([a["whole"] for _, a in loaded]), return_inverse=True)
    uses, lower = (np.concatenate([a[name] for _, a in loaded]) for name in ("uses", "lower"))
    sums = np.stack([np.bincount(place, x) for x in (uses.sum(1), uses @ factors, lower)])
    own = np.split(place, np.cumsum([len(a["whole"]) for _, a in loaded])[:-1])
    return _rows([_row(bucket, 0, "sums", factors=factors, sums=sums[:, p]) for (bucket, _), p in zip(loaded, own)])


def _score_pairs(table: pa.Table, added: pa.Table, words: WordTotals) -> pa.Table:
    loaded, ((_, _, known),) = [(s, a) for s, _, a in _loaded(table)], _loaded(added)
    whole, group, counts, word_counts, places = _distinct_pairs([a for _, a in loaded])
    lower = words.own_probability(word_counts)
    sums = history_sums(counts, group, len(whole), lower, known["factors"])
    sums[:, whole > 0] = known["sums"]
    logs = np.log10(pair_probabilities(counts, group, lower, sums, known["factors"]))
    return _rows([_row(0, s, "model", logs=np.bincount(a["text"], logs[own], len(a["train"])).astype(np.float32)) for (s, a), own in zip(loaded, places)])


def _finish(table: pa.Table, total: int, types: int) -> pa.Table:
    """One row per text of a slice from all partitions' shares."""
    loaded = [(k, a) for _, k, a in _loaded(table)]
    texts = next(a for k, a in loaded if k == "texts")
    added = lambda kind, name: sum((a[name].astype(float) for k, a in loaded if k == kind), np.zeros(len(texts["held"])))
    many = texts["tokens"]
    return pa.table({
        "doc_id": pa.array(texts["ids"], pa.int64()), "held_out": texts["held"], "n_tokens": many, "n_known": added("base", "known").astype(np.int64),
        "train_tokens": np.full(len(many), total), "base_score": added("base", "logs") - many * np.log10(total + types + 1.0), "score": added("model", "logs"),
    })


def score_texts(docs: DataFrame, split: int = SPLIT) -> DataFrame:
    """Scores of ``docs`` (doc_id, text, held_out); the model learns from rows that are not held out."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "held_out")
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = 1 + size // BUCKET_BYTES
    sent = docs.mapInArrow(lambda batches: _send_words(batches, buckets), _ROW)
    counted = stored(sent.groupBy("bucket").applyInArrow(_count_words, _ROW), "word-counts")
    words = WordTotals([a for _, _, a in _loaded(counted.where("kind = 'counts'").toArrow())])
    known = docs.sparkSession.sparkContext.broadcast(words)
    sliced, tallies = docs.mapInArrow(_send_slices, _ROW), counted.where("kind = 'tally'")
    pairs = sliced.groupBy("slice").cogroup(tallies.groupBy("slice")).applyInArrow(lambda a, b: _send_pairs(a, b, buckets, split), _ROW)
    sums = pairs.groupBy("bucket").applyInArrow(lambda t: _count_pairs(t, known.value), _ROW).groupBy("bucket").applyInArrow(_add_sums, _ROW)
    scored = pairs.groupBy("bucket").cogroup(sums.groupBy("bucket")).applyInArrow(lambda a, b: _score_pairs(a, b, known.value), _ROW)
    total, types = words.total, words.types
    return counted.where("kind in ('texts', 'base')").unionByName(scored).groupBy("slice").applyInArrow(
        lambda t: _finish(t, total, types),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def language_model_report(docs: DataFrame) -> DataFrame:
    """Scores of all documents by a model that leaves out a seventh of them."""
    return score_texts(docs.withColumn("held_out", held_out(F.col("doc_id"), 7, 2)))
