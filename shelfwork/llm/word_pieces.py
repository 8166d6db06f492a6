"""Texts as token ids of a byte-pair vocabulary with word ends, and back.

Speculate and verify: each word is first cut greedily into the longest tokens that fit. That
is the merges' own result exactly if no merge would have joined two neighbours before they
were complete, which is checked for every neighbouring pair at once. Only words in which a
pair fails are merged rule by rule.

Texts are cut at white space in Arrow and only the distinct pieces of a slice of rows are
tokenised, so memory follows the slice and not the table; a longer single text is a slice of
its own. Null texts count as empty and get no tokens; repeated rows and null ids are rows like
any other. Columns other than ``doc_id`` and ``text`` are ignored, and an empty table gives an
empty result.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.llm.words import slices

VOCABULARY = "word_bpe_49k.json"
SLICE_BYTES = 8 << 20

#: How the vocabulary's own pre-tokenizer cuts a text in lower case.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Characters that every Unicode version treats alike and that never combine with neighbours.
_SETTLED = regex.compile(r"[\x21-\x7e\xa1-ɏЀ-џ]+")

_LAST = 256  # added to a word's last byte, since tokens that end a word are tokens of their own


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Positions of ``wanted`` in the sorted ``keys``, -1 where absent."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def gather(values: np.ndarray, ends: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``picks`` of ``values`` one after another, and where each of them ends.

    Run k lies between ``ends[k]`` and ``ends[k + 1]``; the second result starts with 0, too.
    """
    sizes = np.diff(ends)[picks]
    out = np.r_[0, np.cumsum(sizes)]
    return values[np.arange(out[-1]) + np.repeat(ends[picks] - out[:-1], sizes)], out


class WordPieces:
    """A tokenizer built from the JSON text of its file."""

    def __init__(self, vocabulary: str) -> None:
        from tokenizers import Tokenizer

        spec = json.loads(vocabulary)
        model = spec["model"]
        suffix, ids = model["end_of_word_suffix"], model["vocab"]
        self.library = Tokenizer.from_str(vocabulary)
        self.alphabet = byte_alphabet()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.marks = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.names = np.full(max(chain(ids.values(), self.special.values())) + 1, None, object)
        for name, i in chain(ids.items(), self.special.items()):
            self.names[i] = name
        self.named = np.array([name is not None for name in self.names])
        self.strings = pa.array(self.names, pa.string())
        self._learn_merges([m if isinstance(m, list) else m.split(" ") for m in model["merges"]], ids)
        self._learn_spellings({i: self._spell(name, suffix) for name, i in ids.items()})

    def _spell(self, name: str, suffix: str) -> list[int]:
        ended = name.endswith(suffix) and name != suffix
        symbols = [self.alphabet[c] for c in (name[: -len(suffix)] if ended else name)]
        if ended:
            symbols[-1] += _LAST
        return symbols

    def _learn_merges(self, merges: list, ids: dict[str, int]) -> None:
        pairs = np.array([(ids[a], ids[b], ids[a + b]) for a, b in merges], np.int64)
        self.left, self.right = np.zeros((2, len(self.names)), np.int64)
        self.rank = np.full(len(self.names), -1, np.int64)  # when a token is made; -1: a single byte
        self.left[pairs[:, 2]], self.right[pairs[:, 2]] = pairs[:, 0], pairs[:, 1]
        self.rank[pairs[:, 2]] = np.arange(len(pairs))
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks, self.made = keys[order], order, pairs[:, 2]
        # A token is sound if its parts are and nothing joins them in another way before.
        self.sound = np.ones(len(self.names), bool)
        fits = self.compatible(pairs[:, 0], pairs[:, 1], np.arange(len(pairs)))
        for (a, b, whole), fit in zip(pairs.tolist(), fits.tolist()):
            self.sound[whole] = fit and self.sound[a] and self.sound[b]

    def _learn_spellings(self, spelled: dict[int, list[int]]) -> None:
        """A tree of all tokens' symbols: sorted (node, symbol) edges, of which edge k leads to node k + 1."""
        tokens = np.fromiter(spelled, np.int64)
        sizes = np.array([len(s) for s in spelled.values()])
        symbols = np.full((len(tokens), sizes.max() + 1), -1, np.int64)
        for row, s in zip(symbols, spelled.values()):
            row[: len(s)] = s
        self.token_at = np.full(sizes.sum() + 1, -1, np.int64)
        self.single = np.zeros(2 * _LAST, np.int64)
        self.single[symbols[sizes == 1, 0]] = tokens[sizes == 1]
        node, edges, made = np.zeros(len(tokens), np.int64), [], 0
        for depth in range(sizes.max()):
            on = np.flatnonzero(sizes > depth)
            keys, place = np.unique(node[on] << 10 | symbols[on, depth], return_inverse=True)
            node[on] = made + 1 + place
            edges.append(keys)
            made += len(keys)
            full = on[sizes[on] == depth + 1]
            self.token_at[node[full]] = tokens[full]
        self.edges = np.concatenate(edges)

    def compatible(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """Whether tokens ``a`` and ``b`` can stand side by side (or do until merge ``before``).

        Going back in time, the later made of the two pieces at the border is taken apart
        until both are single bytes. If a rule joins the two pieces of some moment before
        either became part of something larger, the tokens don't come about. Where equal
        rules compete, the leftmost place comes first.
        """
        fits = np.ones(len(a), bool)
        at, end_a = np.arange(len(a)), np.full(len(a), len(self.made)) if before is None else before
        end_b = end_a if before is None else before - 1
        while len(at):
            found = _find(self.pair_keys, a << 32 | b)
            joined = np.where(found >= 0, self.pair_ranks[found], len(self.made))
            clash = (joined < end_a) & (joined <= end_b)
            fits[at[clash]] = False
            left = self.rank[a] > self.rank[b]
            go = ~clash & ((self.rank[a] >= 0) | (self.rank[b] >= 0))
            a, b, end_a, end_b, at, left = a[go], b[go], end_a[go], end_b[go], at[go], left[go]
            end_a, end_b = np.where(left, self.rank[a], end_a), np.where(left, end_b, self.rank[b])
            a, b = np.where(left, self.right[a], a), np.where(left, b, self.left[b])
        return fits

    def _rules(self, tokens: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The rule that joins each token ``at`` with the next of its word, or the number of rules."""
        after = np.minimum(at + 1, len(tokens) - 1)
        found = _find(self.pair_keys, tokens[at] << 32 | tokens[after])
        return np.where((found >= 0) & (after > at) & (word[after] == word[at]), self.pair_ranks[found], len(self.made))

    def merged(self, tokens: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merge rules to words given as tokens of single bytes; ``word`` numbers each token's word.

        Every step applies the earliest rule that fits a word at all its places, from the left.
        """
        rule, out = self._rules(tokens, word, np.arange(len(tokens))), []
        while len(tokens):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            least = np.repeat(np.minimum.reduceat(rule, first), np.diff(np.r_[first, len(word)]))
            more = least < len(self.made)
            out.append((tokens[~more], word[~more]))
            tokens, word, rule, least = tokens[more], word[more], rule[more], least[more]
            at = np.flatnonzero(rule == least)
            run = np.flatnonzero(np.r_[True, at[1:] != at[:-1] + 1][: len(at)])
            at = at[(at - np.repeat(at[run], np.diff(np.r_[run, len(at)]))) % 2 == 0]  # places may overlap, as in aaa
            tokens[at] = self.made[rule[at]]
            stays = np.ones(len(tokens), bool)
            stays[at + 1] = False
            tokens, word, rule = tokens[stays], word[stays], rule[stays]
            at = at - np.arange(len(at))
            at = np.r_[at, at[at > 0] - 1]
            rule[at] = self._rules(tokens, word, at)
        tokens, word = (np.concatenate(part) for part in zip(*out))
        order = np.argsort(word, kind="stable")
        return tokens[order], word[order]

    def greedy(self, symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The longest tokens that fit one after another from each start on, and where they begin."""
        best, size = self.single[symbols], np.ones(len(symbols), np.int64)
        at, node, depth = np.arange(len(symbols)), np.zeros(len(symbols), np.int64), 0
        while len(at):
            found = _find(self.edges, node << 10 | symbols[at + depth])
            at, node, depth = at[found >= 0], found[found >= 0] + 1, depth + 1
            full = self.token_at[node] >= 0
            best[at[full]], size[at[full]] = self.token_at[node[full]], depth
            more = at + depth < len(symbols)
            at, node = at[more], node[more]
        # Follow the jumps from all starts at once: after k steps, 2 ** k tokens of each word are known.
        jump = np.r_[np.arange(len(symbols)) + size, len(symbols)]
        reached = np.zeros(len(symbols) + 1, bool)
        reached[starts], known = True, 0
        while (now := np.count_nonzero(reached)) != known:
            known = now
            reached[jump[reached]] = True
            jump = jump[jump]
        begins = np.flatnonzero(reached[:-1])
        return best[begins], begins

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words together, and where each word's begin (one more than words)."""
        if not words:
            return np.empty(0, np.int64), np.zeros(1, np.int64)
        starts = np.r_[0, np.cumsum([len(w) for w in words])]
        symbols = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        symbols[starts[1:] - 1] += _LAST
        tokens, begins = self.greedy(symbols, starts[:-1])
        ends = np.searchsorted(begins, starts)
        word = np.repeat(np.arange(len(words)), np.diff(ends))
        inner = word[1:] == word[:-1]
        wrong = np.zeros(len(words), bool)
        wrong[word[~self.sound[tokens]]] = True
        wrong[word[1:][inner][~self.compatible(tokens[:-1][inner], tokens[1:][inner])]] = True
        if not wrong.any():
            return tokens, ends
        redo = np.repeat(wrong, np.diff(starts))
        exact, owner = self.merged(self.single[symbols[redo]], np.repeat(np.arange(len(words)), np.diff(starts))[redo])
        fits = ~wrong[word]
        tokens, word = np.r_[tokens[fits], exact], np.r_[word[fits], owner]
        order = np.argsort(word, kind="stable")
        return tokens[order], np.searchsorted(word[order], np.arange(len(words) + 1))

    def words(self, piece: str) -> list[bytes | str]:
        """The words of a piece of text without white space as bytes; special tokens stay strings."""
        if _SETTLED.fullmatch(piece) and not self.marks.search(piece):
            return [w.encode() for w in _WORDS.findall(piece.lower())]
        found, at = [], 0
        for mark in chain(self.marks.finditer(piece), [None]):
            plain = self.library.normalizer.normalize_str(piece[at : mark.start() if mark else None])
            for word, _ in self.library.pre_tokenizer.pre_tokenize_str(plain):
                found.append(bytes(map(self.alphabet.__getitem__, word)))
            if mark:
                found.append(mark[0])
                at = mark.end()
        return found

    def encode(self, texts: pa.Array) -> pa.Array:
        """The token ids of every text."""
        pieces = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = pieces.flatten().dictionary_encode()
        split = [self.words(p) for p in coded.dictionary.to_pylist()]
        known = dict.fromkeys(chain.from_iterable(split))
        words = [w for w in known if isinstance(w, bytes)]
        marks = [w for w in known if isinstance(w, str)]
        for k, w in enumerate(chain(words, marks)):
            known[w] = k
        tokens, ends = self.encode_words(words)
        tokens = np.r_[tokens, np.array([self.special[m] for m in marks], np.int64)]
        ends = np.r_[ends, ends[-1] + 1 + np.arange(len(marks))]
        picks = np.fromiter(map(known.__getitem__, chain.from_iterable(split)), np.int64)
        tokens, ends = gather(tokens, ends, picks)
        ends = ends[np.r_[0, np.cumsum([len(s) for s in split], dtype=np.int64)]]
        tokens, ends = gather(tokens, ends, coded.indices.to_numpy())
        rows = np.r_[0, np.cumsum(pc.list_value_length(pieces).to_numpy(), dtype=np.int64)]
        return pa.ListArray.from_arrays(pa.array(ends[rows], pa.int32()), pa.array(tokens, pa.int32()))

    def decode(self, tokens: pa.Array) -> pa.Array:
        """The tokens' strings joined by spaces. Ids that the vocabulary lacks are left out."""
        rows = np.r_[0, np.cumsum(pc.fill_null(pc.list_value_length(tokens), 0).to_numpy(), dtype=np.int64)]
        ids = tokens.flatten().to_numpy(zero_copy_only=False)
        known = (ids >= 0) & (ids < len(self.names))
        known[known] = self.named[ids[known].astype(np.int64)]
        names = self.strings.take(pa.array(ids[known], pa.int64()))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(known)][rows], pa.int32()), names), " ")


@lru_cache(maxsize=2)
def _tokenizer(vocabulary: str) -> WordPieces:
    """Built once in each Python worker."""
    return WordPieces(vocabulary)


def _vocabulary(spark: SparkSession, path: str | None):
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def encode_texts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id`` and ``tokens`` of every document.

    ``vocabulary`` is the tokenizer's JSON file (default: ``word_bpe_49k.json`` in ``TOKENIZER_DIR``).
    """
    known = _vocabulary(docs.sparkSession, vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(known.value)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                yield pa.RecordBatch.from_arrays([part["doc_id"], tokenizer.encode(part["text"])], ["doc_id", "tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, tokens array<int>")


def decode_texts(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id``, ``tokens`` and the decoded ``text`` of every row; null tokens give an empty text."""
    known = _vocabulary(encoded.sparkSession, vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(known.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, tokenizer.decode(batch["tokens"])], ["doc_id", "tokens", "text"])

    return encoded.select("doc_id", "tokens").mapInArrow(decode, "doc_id long, tokens array<int>, text string")


def token_report(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Each document's number of tokens, and digests of its token ids and of the text decoded from them."""
    return decode_texts(encode_texts(docs, vocabulary), vocabulary).select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
