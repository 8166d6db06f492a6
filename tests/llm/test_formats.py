"""Fill-in-the-middle forms, byte-pair tokens and mended conversations, against plain versions."""

import hashlib
import heapq
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from odd_documents import docs, empty
from tokenizers import Tokenizer

from shelfwork.llm import conversation_repair, fill_in_middle, word_pieces


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_form(doc_id, text):
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text or "", re.DOTALL)
    key = sha(f"1:{'' if doc_id is None else doc_id}")
    a, b, c, d = (int(key[k : k + 8], 16) for k in (0, 8, 16, 24))
    first, second = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    p, m, s = "".join(units[:first]), "".join(units[first:second]), "".join(units[second:])
    text = p + m + s
    if not text or re.search("<[PSM]>", text) or c % 100 >= 90:
        return doc_id, len(units), "plain", None, None, sha(text), sha(text)
    form, output = ("spm", f"<S>{s}<P>{p}<M>{m}") if d % 100 < 20 else ("psm", f"<P>{p}<S>{s}<M>{m}")
    return doc_id, len(units), form, len(p), len(m), sha(output), sha(text)


def test_texts_with_the_middle_moved(spark, docs, empty):
    rng = random.Random(1)
    pieces = ["a", "Zb", "é", " ", "\n", "漢", "😀", "<", "<S", "M>", "word" * 90, "\0"]
    mixed = [(k, "".join(rng.choices(pieces, k=rng.randint(0, 40))) + "<P>" * (k % 50 == 0)) for k in range(1000, 2000)]
    table = docs.select("doc_id", "text").unionByName(spark.createDataFrame(mixed, "doc_id long, text string"))
    want = Counter(plain_form(r.doc_id, r.text) for r in table.collect())
    assert {form for _, _, form, *_ in want} == {"plain", "psm", "spm"}
    assert Counter(map(tuple, fill_in_middle.fill_in_middle_report(table).collect())) == want
    assert fill_in_middle.fill_in_middle_report(docs).count() == docs.count()  # columns with clashing names
    assert fill_in_middle.fill_in_middle_report(empty).count() == 0


def test_rank_index_is_exact():
    rng = np.random.default_rng(1)
    for steps in (np.ones(1), np.ones(5000), rng.integers(1, 9, 5000), rng.pareto(0.7, 5000) + 1):
        places = np.cumsum(steps.astype(np.int64))
        index = fill_in_middle.RankIndex(places)
        assert (index[np.arange(len(places))] == places).all() and index.errors.dtype == np.int8
    assert len(fill_in_middle.RankIndex(np.arange(100_000) * 7).starts) == 1


def test_tokens_equal_the_vocabulary_s_own_library(spark, docs, empty):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], word_pieces.VOCABULARY), encoding="utf-8") as file:
        vocabulary = file.read()
    library, own = Tokenizer.from_str(vocabulary), word_pieces.WordPieces(vocabulary)
    rng = random.Random(2)
    pieces = ["a", "aa", "b", "é", "é", "Σ", "'s", "<|endoftext|>", " ", "\n", "\xa0", "\x1c", "漢字", "١", "😀", "İ", "ß", "the", "ing", "!!", "ǅ", "Ᲊ", "0", "xxxx", "in"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 30))) for _ in range(5000)]
    texts += ["", "a" * 30_001, "ab" * 20_000, "".join(map(chr, [*range(1, 0x250), *range(0x400, 0x460)])), *(chr(c) for c in range(1, 0x2FFF))]
    tokens = own.encode(pa.array([*texts, None]))
    for text, ids, decoded in zip([*texts, ""], tokens.to_pylist(), own.decode(tokens).to_pylist()):
        want = library.encode(text, add_special_tokens=False).ids
        assert ids == want and decoded == library.decode(want, skip_special_tokens=False)
    report = Counter(map(tuple, word_pieces.token_report(docs).collect()))
    want = Counter()
    for r in docs.collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        want[r.doc_id, len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False))] += 1
    assert report == want and word_pieces.token_report(empty).count() == 0
    odd = spark.createDataFrame([(1, None), (2, []), (3, [-1, 10**6, 49407])], "doc_id long, tokens array<int>")
    assert {r.doc_id: r.text for r in word_pieces.decode_texts(odd).collect()} == {1: "", 2: "", 3: "<|endoftext|>"}


ALLOWED = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
GAPS = "\x20\t\n\x0b\x0c\r"


def faults(turns):
    seen = set()
    for role, text in turns:
        text = text.strip(GAPS)
        yield "b" if not text else "d" if (role, text) in seen else "-" if text[-1] in ".!?" else "t"
        seen.add((role, text))


def search_edits(turns):
    """The cheapest edits, ties in ASCII order, by searching all series of edits in the order of their cost."""
    found, queue, done = list(faults(turns)), [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, out = heapq.heappop(queue)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, audit, out
        new = [r for r in ("user", "assistant") if (last, r[0]) in ALLOWED]
        moves = [(3, "I", at, r[0], ((r, ""),)) for r in new]
        if at < len(turns):
            (role, text), extra = turns[at], 3 * (found[at] == "t")
            moves.append((4, "D", at + 1, last, ()))
            if found[at] not in "bd":
                moves += [(3 + extra, "R", at + 1, r[0], ((r, text),)) for r in new]
                moves += [(extra, "K", at + 1, role[:1], ((role, text),))] * ((last, role[:1]) in ALLOWED)
        for more, edit, then, state, made in moves:
            heapq.heappush(queue, (cost + more, audit + edit, then, state, out + made))


def test_mended_conversations(spark):
    # Made-up turns, many of them with faults, and one long conversation over several blocks and tasks.
    rng = random.Random(3)
    roles, texts = ["user", "assistant", "user", "assistant", "system", None, "", "tool"], ["a.", "b!", "c", "d ?", " ", "", "e.\n", None, "é"]
    rows = [(rng.choice([None, *range(300)]), rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts), 1) for _ in range(2500)]
    rows += [(1000, k // 3, rng.choice(roles[:4]), f"t{k % 2500}{'.' * (k % 7 > 0)}", 1) for k in range(3000)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int")
    by_id = defaultdict(list)
    for conversation, turn, role, text, _ in rows:
        by_id[conversation].append((turn is not None, turn or 0, role or "", text or ""))
    want = {5000: (0, 0, 0, 0, 0, 0, "", sha(""))}
    for conversation, turns in by_id.items():
        numbers = {t for known, t, *_ in turns if known}
        said = [t[2:] for t in sorted(turns)]
        found = Counter(faults(said))
        illegal = sum((a[:1], b[:1]) not in ALLOWED or not a for (a, _), (b, _) in zip(said, said[1:]))
        cost, audit, out = search_edits(said)
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        want[conversation] = (gaps, found["b"], found["d"], found["t"], illegal, cost, audit, sha("\n".join(f"{r}:{t}" for r, t in out)))
    ids = spark.createDataFrame([(5000,), (1000,), (1000,)], "conv_id long")
    got = conversation_repair.repair_report(table, ids).collect()
    assert len(got) == len(want) and {r.conv_id: tuple(r)[1:] for r in got} == want
    assert conversation_repair.repair_report(table.limit(0)).count() == 0
