"""Conversations as token sequences with a loss mask on the assistant's words.

Template: ``<|im_start|>role<|im_sep|>text<|im_end|>`` for every turn. A text or role that
holds ``<|`` gets one more ``|`` there, so no text can forge a control string, and taking
that ``|`` away again restores the text.

Turns are rendered together and encoded once, with character offsets. The sorted spans of
the assistant's texts then meet the sorted token spans by binary search, which gives the
mask. Control strings are tokens of their own, so no token crosses a turn's border. For
that reason a long conversation can be handled in parts of whole turns, with the same
tokens: a part closes once it has ``part_chars`` characters, and memory never follows the
length of a conversation.

Turns are ordered by their number (null first), then role and text; repeated rows are
turns of their own. Null texts and roles count as empty. Other columns are ignored. An
empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
ASSISTANT = "assistant"
PART_CHARS = 1 << 20
VOCABULARY = "byte_bpe_50k.json"

FORMATTED = T.StructType([
    T.StructField("conv_id", T.LongType()), T.StructField("part", T.LongType()), T.StructField("text", T.StringType()),
    T.StructField("tokens", T.ArrayType(T.IntegerType())),
    T.StructField("loss_tokens", T.ArrayType(T.IntegerType())),  # flat first and end positions in tokens
])


def escape(text: str) -> str:
    return text.replace("<|", "<||")


def unescape(text: str) -> str:
    return text.replace("<||", "<|")


def chat_tokenizer(vocabulary: str):
    """A tokenizer from the JSON text of its file, with the template's control strings as tokens."""
    from tokenizers import AddedToken, Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.add_special_tokens([AddedToken(mark, normalized=False) for mark in (START, MIDDLE, END)])
    return tokenizer


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The text of some turns, and the spans of the assistant's (escaped) texts in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{MIDDLE}", escape(text)
        if role == ASSISTANT and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += head, body, END
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def tokens_in_spans(offsets: list[tuple[int, int]], spans: list[tuple[int, int]]) -> list[int]:
    """First and end positions of the tokens that share characters with each span."""
    if not spans:
        return []
    tokens, wanted = np.array(offsets).reshape(-1, 2), np.array(spans)
    first = np.searchsorted(tokens[:, 1], wanted[:, 0], "right")
    end = np.searchsorted(tokens[:, 0], wanted[:, 1], "left")
    return np.stack([first, end], 1).ravel().tolist()


def _parts(batches: Iterator[pa.RecordBatch], part_chars: int):
    """Runs of whole turns of one conversation, from rows sorted by conversation and turn."""
    turns, size, now, part = [], 0, None, 0
    for batch in batches:
        for conversation, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
            if turns and (conversation != now or size >= part_chars):
                yield now, part, turns
                part = part + 1 if conversation == now else 0
                turns, size = [], 0
            now = conversation
            turns.append((role or "", text or ""))
            size += len(turns[-1][1])
    if turns:
        yield now, part, turns


def format_conversations(conversations: DataFrame, vocabulary: str | None = None, part_chars: int = PART_CHARS) -> DataFrame:
    """One row per conversation part: text, token ids and the token ranges under the loss mask.

    ``vocabulary`` is the tokenizer's JSON file (default: ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``).
    A conversation's parts are neighbours, in order.
    """
    known = _vocabulary(conversations.sparkSession, vocabulary)

    def encode(group: list, tokenizer) -> pa.RecordBatch:
        rendered = [render(turns) for _, _, turns in group]
        encoded = tokenizer.encode_batch([text for text, _ in rendered], add_special_tokens=False)
        columns = [
            [c for c, _, _ in group], [p for _, p, _ in group], [text for text, _ in rendered],
            [e.ids for e in encoded], [tokens_in_spans(e.offsets, spans) for e, (_, spans) in zip(encoded, rendered)],
        ]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32())]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], FORMATTED.names)

    def encode_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, group, size = chat_tokenizer(known.value), [], 0
        for part in _parts(batches, part_chars):
            group.append(part)
            size += sum(len(text) for _, text in part[2])
            if size >= part_chars:
                yield encode(group, tokenizer)
                group, size = [], 0
        if group:
            yield encode(group, tokenizer)

    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(encode_all, FORMATTED)


def _vocabulary(spark: SparkSession, path: str | None):
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def read_back(formatted: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """What the formatted conversations hold, one row per conversation.

    The turns are parsed from the text; the loss text is decoded from the tokens under the
    mask. ``formatted`` is read in the order in which ``format_conversations`` gives it.
    """
    known = _vocabulary(formatted.sparkSession, vocabulary)
    turn = re.compile(f"{re.escape(START)}(.*?){re.escape(MIDDLE)}(.*?){re.escape(END)}", re.DOTALL)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chat_tokenizer(known.value)
        now, rows = None, []
        for batch in batches:
            for conversation, part, text, tokens, loss in zip(*(c.to_pylist() for c in batch.columns)):
                if part == 0:
                    if now:
                        rows.append(now.row())
                    now = _Digest(conversation)
                for role, body in turn.findall(text):
                    now.add_turn(unescape(role), unescape(body))
                for a, b in zip(loss[::2], loss[1::2]):
                    now.add_loss(unescape(tokenizer.decode(tokens[a:b], skip_special_tokens=False)))
                now.chars += len(text)
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _Digest.SCHEMA)
                rows = []
        if now:
            yield pa.RecordBatch.from_pylist([now.row()], _Digest.SCHEMA)

    return formatted.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


class _Digest:
    """Running counts and hashes of one conversation."""

    SCHEMA = pa.schema([
        ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
    ])

    def __init__(self, conversation: int | None) -> None:
        self.conversation, self.turns, self.loss_chars, self.chars = conversation, 0, 0, 0
        self.turn_hash, self.loss_hash = hashlib.sha256(), hashlib.sha256()

    def add_turn(self, role: str, text: str) -> None:
        self.turns += 1
        self.turn_hash.update(f"{role}\n{text}\n".encode())

    def add_loss(self, text: str) -> None:
        self.loss_chars += len(text)
        self.loss_hash.update(text.encode())

    def row(self) -> dict:
        values = (self.conversation, self.turns, self.turn_hash.hexdigest(), self.loss_chars, self.loss_hash.hexdigest(), self.chars)
        return dict(zip(self.SCHEMA.names, values))


def chat_report(conversations: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Format all conversations and digest what can be read back from the result."""
    return read_back(format_conversations(conversations, vocabulary), vocabulary)
