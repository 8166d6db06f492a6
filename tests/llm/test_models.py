"""Language, toxicity and probability models: held-out accuracy, exact counts, normalisation."""

import re
import zlib
from collections import Counter
from math import exp, log10

import numpy as np
from odd_documents import DATA, docs, empty
from pyspark.sql import functions as F

from shelfwork.llm import language_id, language_model, sequence_tagger, toxicity


def test_language_of_held_out_documents(spark, docs, empty):
    table = spark.read.parquet(f"{DATA}/sf0.01/documents.parquet")
    found = language_id.language_report(table).where("held_out").join(table.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in found]) > 0.98
    odd = {r.doc_id: r for r in language_id.language_report(docs).collect()}
    assert all(odd[k].lang_pred == "und" and odd[k].score == 0 for k in (18, 21, 24, 33))
    assert language_id.drop_undetermined(docs).columns == docs.columns
    assert language_id.language_report(empty).count() == 0


def test_texts_without_letters_have_no_language(spark):
    lines = ["ba ko ri", "❤️ ✨ ️", "12 ́ 3", "́", "😀" * 50, "ñe tu"]  # hearts carry an invisible mark
    table = spark.createDataFrame([(k, t, "aa" if k % 5 == 0 else None) for k, t in enumerate(lines)], "doc_id long, text string, lang string")
    # Only documents 0 and 5 hold words; the model learns its one language from document 0.
    found = {r.doc_id: r.lang_pred for r in language_id.language_report(table).collect()}
    assert found == {0: "aa", 1: "und", 2: "und", 3: "und", 4: "und", 5: "aa"}


def test_viterbi_equals_search_over_all_paths():
    rng = np.random.default_rng(1)
    scores, first = rng.normal(0, 2, (12, 3)).astype(np.float32), np.array([0, 5, 5, 12])
    labels = language_id.viterbi(scores, first, 1.5)
    value = lambda s, path: sum(s[range(len(path)), list(path)]) - 1.5 * sum(a != b for a, b in zip(path, path[1:]))
    for a, b in ((0, 5), (5, 12)):
        best = max(value(scores[a:b], p) for p in np.ndindex(*[3] * (b - a)))
        assert abs(value(scores[a:b], tuple(labels[a:b])) - best) < 1e-4


def test_toxicity_of_held_out_documents(spark, docs, empty):
    folder = f"{DATA}/sf0.1"
    table, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    found = toxicity.toxicity_report(table, labels).where("held_out").join(labels, "doc_id").collect()
    right = sum(r.predicted and r.toxic for r in found)
    assert right > 0.85 * sum(r.toxic for r in found) and right > 0.9 * sum(r.predicted for r in found)
    rated = toxicity.toxicity_report(docs, labels.limit(0)).collect()
    assert len(rated) == docs.count() and {r.score for r in rated} == {0.0}
    assert toxicity.toxicity_report(empty, labels).count() == 0


def test_scores_count_every_word(docs, empty):
    tokens = lambda t: re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + ["\n"]
    aside = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    rows = docs.collect()
    counts = Counter(w for r in rows if not aside(r.doc_id) for w in tokens(r.text))
    total = sum(counts.values())
    want = {}
    for r in rows:
        own = tokens(r.text)
        want[r.doc_id] = (aside(r.doc_id), len(own), sum(counts[w] > 0 for w in own), total, sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
    found = language_model.language_model_report(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        assert tuple(r)[1:5] == want[r.doc_id][:4] and abs(r.base_score - want[r.doc_id][4]) < 1e-6 * abs(want[r.doc_id][4]) and r.score < 0
    assert language_model.language_model_report(empty).count() == 0


def test_scores_back_off_to_exact_word_counts(spark):
    # 60 made-up words with 1 to 7 uses each, and held-out texts that pair them anew.
    rng = np.random.default_rng(3)
    bag = [f"w{k}" for k in range(60) for _ in range(1 + k % 7)]
    learned = [" ".join(rng.permutation(bag))]
    fresh = [f"w{a} w{b} new{a}" for a, b in rng.integers(0, 60, (40, 2))]
    table = spark.createDataFrame([(k, t, k >= len(learned)) for k, t in enumerate(learned + fresh)], "doc_id long, text string, held_out boolean")
    pairs = lambda t: list(zip(["<start>", *t.split()], [*t.split(), "<end>"]))
    words, seen = Counter(w for t in learned for _, w in pairs(t)), Counter(p for t in learned for p in pairs(t))
    once = sum(n == 1 for n in words.values())
    own = lambda w: max(words[w], 1) / (sum(words.values()) + once)
    factors = language_model.discounts(np.array(list(seen.values())))

    def probability(h, w):
        after = {b: n for (a, b), n in seen.items() if a == h}
        total = sum(after.values())
        if not total:
            return own(w)
        held = {b: n * factors[min(n, len(factors) - 1)] / total for b, n in after.items()}
        left = max(1 - sum(held.values()), 1 / (total + 1))
        return held[w] * (1 - left) / sum(held.values()) if w in after else left * own(w) / (1 - sum(map(own, after)))

    for split in (language_model.SPLIT, 3):  # dividing what follows common words changes no probability
        found = language_model.score_texts(table, split=split).collect()
        assert len(found) == table.count()
        for r in found:
            assert r.score < 0 and abs(r.score - sum(log10(probability(*p)) for p in pairs((learned + fresh)[r.doc_id]))) < 1e-3


def test_scores_are_the_same_in_any_number_of_partitions(docs, monkeypatch):
    table = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).withColumn("held_out", F.col("doc_id") % 5 == 0)
    once = {r.doc_id: r.score for r in language_model.score_texts(table).collect()}
    monkeypatch.setattr(language_model, "BUCKET_BYTES", 1000)
    found = {r.doc_id: r.score for r in language_model.score_texts(table, split=20).collect()}
    assert found.keys() == once.keys() and all(abs(found[k] - once[k]) <= 1e-5 * abs(once[k]) for k in once)


def test_probabilities_after_a_word_sum_to_one():
    rng = np.random.default_rng(2)
    words = np.unique(rng.integers(0, 1 << 63, 300).astype(np.uint64))
    counts = rng.integers(1, 40, len(words))
    table = language_model.WordTotals([{"total": counts.sum(), "types": len(words), "once": (counts == 1).sum()}])
    own, unknown = table.own_probability(counts), table.unknown / table.scale
    assert abs(own.sum() + unknown - 1) < 1e-9
    pairs = np.where(rng.random(len(words)) < 0.2, rng.integers(1, 9, len(words)), 0)
    factors = language_model.discounts(pairs[pairs > 0])
    for many in (1, 3):  # undivided, and divided into parts that share their sums
        group = language_model._cell(words, language_model.PARTS) % many
        parts = language_model.history_sums(pairs, group, many, own, factors)
        found = language_model.pair_probabilities(pairs, group, own, np.repeat(parts.sum(1, keepdims=True), many, 1), factors)
        backoff = (found / own)[pairs == 0]
        assert found.min() > 0 and np.ptp(backoff) < 1e-9 and abs(found.sum() + backoff[0] * unknown - 1) < 1e-9


def test_toxicity_training_equals_a_plain_loop():
    rng = np.random.default_rng(4)
    examples = [(np.append(np.unique(rng.integers(0, 12, 4)), toxicity.CELLS), int(rng.random() < 0.4)) for _ in range(80)]
    alpha, beta, l1, l2 = 0.5, 1.0, 0.3, 0.2
    z, n, order = Counter(), Counter(), np.random.default_rng(7)

    def weight(i):
        if abs(z[i]) <= l1:
            return 0.0
        return -(z[i] - (l1 if z[i] > 0 else -l1)) / ((beta + n[i] ** 0.5) / alpha + l2)

    for _ in range(2):
        for k in order.permutation(len(examples)):
            cells, label = examples[k]
            own = {int(i): weight(int(i)) for i in cells}
            gradient = 1 / (1 + exp(-sum(own.values()))) - label
            for i, w in own.items():
                step = ((n[i] + gradient**2) ** 0.5 - n[i] ** 0.5) / alpha
                z[i] += gradient - step * w
                n[i] += gradient**2
    model = toxicity.train(examples, epochs=2, alpha=alpha, beta=beta, l1=l1, l2=l2)
    found = dict(zip(model["cells"].tolist(), model["weights"].tolist()))
    want = {i: weight(i) for i in z if weight(i)}
    assert found.keys() == want.keys() and len(found) > 3
    assert all(abs(found[i] - want[i]) < 1e-5 for i in want)


def test_tagger_gradients_equal_differences_of_the_loss():
    rng = np.random.default_rng(6)
    weights = {k: v.astype(np.float64) for k, v in sequence_tagger.new_weights(5, 3, hidden=4).items()}
    x, y = rng.integers(0, 5, (6, 2)), rng.integers(0, 3, (6, 2))
    _, found = sequence_tagger.gradients(weights, x, y)
    for name, value in weights.items():
        for at in rng.integers(0, value.size, 6):
            place, losses = np.unravel_index(at, value.shape), []
            for change in (1e-3, -1e-3):
                moved = {k: v.copy() for k, v in weights.items()}
                moved[name][place] += change
                losses.append(sequence_tagger.gradients(moved, x, y)[0])
            assert abs((losses[0] - losses[1]) / 2e-3 - found[name][place]) < 1e-3, name


def test_tagger_finds_the_likeliest_of_all_label_paths():
    rng = np.random.default_rng(8)
    weights = {k: v * 4 for k, v in sequence_tagger.new_weights(5, 3, hidden=4).items()}
    x = rng.integers(0, 5, (8, 5))
    loss = lambda window, path: sequence_tagger.gradients(weights, window[:, None], np.array(path)[:, None])[0]
    for window, labels in zip(x, sequence_tagger.decode(weights, x)):
        assert loss(window, labels) <= min(loss(window, p) for p in np.ndindex(*[3] * 5)) + 1e-4
