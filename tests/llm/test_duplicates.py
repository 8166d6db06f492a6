"""Exact, similar and repeated texts against brute-force versions."""

import hashlib
import re
from collections import Counter, defaultdict
from time import process_time

import numpy as np
import pyarrow as pa
from odd_documents import docs, empty, prose, unique_docs

from shelfwork.llm import exact_duplicates, repeated_passages, similar_texts
from shelfwork.llm.graph import components
from shelfwork.llm.words import hash_words, runs

SPACE = "[\x20\x09-\x0D]"


def words(text, lower=False):
    found = re.findall(SPACE.replace("[", "[^") + "+", text or "")
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in found] if lower else found


def test_exact_groups(docs):
    groups = defaultdict(list)
    for r in docs.collect():
        key = hashlib.sha256(re.sub(SPACE, "", r.text or "").encode()).hexdigest()
        groups[key].append((-len(r.text or ""), r.doc_id is not None, r.doc_id))
    want = Counter((i, min(g)[2], len(g), i == min(g)[2], k) for k, g in groups.items() for _, _, i in g)
    assert Counter(map(tuple, exact_duplicates.duplicate_report(docs).collect())) == want
    # A filter that is far too small lets everything through and changes nothing.
    assert Counter(map(tuple, exact_duplicates.duplicate_report(docs, max_bits=8).collect())) == want
    kept = exact_duplicates.drop_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def brute_groups(rows, size, percent):
    sets = {}
    for r in rows:
        w = words(r.text, lower=True)
        sets[r.doc_id] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(s), root[i]) for i, s in sets.items()}


def test_similar_groups(unique_docs, monkeypatch):
    want = brute_groups(unique_docs.collect(), 4, 85)
    found = lambda: {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts.similarity_report(unique_docs).collect()}
    assert found() == want
    monkeypatch.setattr(similar_texts, "FREQUENT", 1)  # all tokens in combinations
    monkeypatch.setattr(similar_texts, "PART_TOKENS", 100)  # clusters in many parts
    assert found() == want


def test_similar_rows_that_share_an_id(docs):
    found = similar_texts.similar_groups(docs)
    assert found.count() == docs.count()
    assert similar_texts.drop_similar(docs).columns == docs.columns


def test_components(spark):
    chain = [(k, k + 1) for k in range(40)] + [(100, 50), (7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(1, 41)}, 100: 50}


def test_linked_joins_groups_through_a_later_set():
    sets = [np.arange(k, k + 20, dtype=np.uint64) for k in (0, 2, 1, 50)]
    assert similar_texts.linked(sets, 85).tolist() == [0, 0, 0, 3]


def test_linked_equals_comparison_of_all_pairs():
    rng = np.random.default_rng(2)
    for percent in (50, 80, 85):
        bases = [rng.choice(400, rng.integers(1, 40), replace=False) for _ in range(12)]
        sets = [np.unique(np.where(rng.random(len(b)) < 0.1, rng.integers(0, 400, len(b)), b)).astype(np.uint64) for b in bases for _ in range(15)]
        root = list(range(len(sets)))
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                both = len(np.intersect1d(x, y))
                if 100 * both >= percent * (len(x) + len(y) - both):
                    low, high = sorted((root[a], root[b]))
                    root = [low if r == high else r for r in root]
        assert similar_texts.linked(sets, percent).tolist() == root


def test_a_phrase_in_every_text_does_not_pair_them():
    sets = [np.array([k, k + 1, 7_000_000, 8_000_000], np.uint64) for k in range(0, 200_000, 2)]
    began = process_time()
    assert (similar_texts.linked(sets, 80) == np.arange(len(sets))).all()
    assert process_time() - began < 30  # all pairs would take hours


def brute_passages(rows):
    """Words, removed words and digest of every row; equal rows with an id are one document."""
    seen, found = set(), {}
    for r in sorted(set((r.doc_id is not None, r.doc_id or 0, r.text or "") for r in rows)):
        own, gone = words(r[2]), set()
        for k in range(len(own) - 19):
            window = tuple(own[k : k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        kept = " ".join(w for k, w in enumerate(own) if k not in gone)
        found[r] = (len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return Counter((r.doc_id, *found[r.doc_id is not None, r.doc_id or 0, r.text or ""]) for r in rows)


def test_repeated_passages(unique_docs, docs):
    for table in (unique_docs, docs, docs.coalesce(1)):  # a repeated row in another batch, and in the same one
        assert Counter(map(tuple, repeated_passages.repeated_passage_report(table).collect())) == brute_passages(table.collect())


def test_passages_of_rows_that_share_an_id(spark):
    a, b, c, d = (prose(k, 60) for k in range(10, 14))
    rows = [(None, a), (None, a), (None, b), (1, a), (2, c), (2, c), (3, c), (3, d)]
    for parts in (1, 8):
        table = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
        found = Counter((r.doc_id, r.text, r.kept_text) for r in repeated_passages.remove_repeats(table).collect())
        assert found == Counter([(None, a, a), (None, a, ""), (None, b, b), (1, a, ""), (2, c, c), (2, c, c), (3, c, ""), (3, d, d)])


def test_a_common_pair_of_words_makes_no_large_bucket(spark, monkeypatch):
    # Of many made-up pairs, the one with the smallest hash stands in every window of every text.
    pairs = [f"pa{k} pb{k}" for k in range(3000)]
    common = pairs[int(np.argmin([runs(hash_words(pa.array([p]))[0], 2)[0] for p in pairs]))]
    rng = np.random.default_rng(1)
    texts = [" ".join(f"{common} " + " ".join(f"w{k}" for k in rng.integers(0, 10**6, 12)) for _ in range(30)) for _ in range(200)]
    table = spark.createDataFrame(list(enumerate([*texts, texts[7]])), "doc_id long, text string")
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", 1 << 15)
    sent = repeated_passages._sent(repeated_passages._named(table), 20).groupBy("bucket").sum("size").toPandas()["sum(size)"]
    assert len(sent) > 10 and sent.max() < 3 * sent.mean()
    assert Counter(map(tuple, repeated_passages.repeated_passage_report(table).collect())) == brute_passages(table.collect())


def test_empty_tables(empty):
    assert exact_duplicates.duplicate_report(empty).count() == 0
    assert similar_texts.similarity_report(empty).count() == 0
    assert repeated_passages.repeated_passage_report(empty).count() == 0
