"""Conversations mended with the cheapest edits, so that user and assistant take turns.

A sound conversation is empty, or has an optional system turn and then user and assistant turns
by pairs. A turn is at fault if it is blank (white space only), a duplicate (its role and text
occur earlier in the conversation) or truncated (its last character that isn't white space is
none of ``.!?``); the first of these counts. Edits are

====== ================================================ ====
Keep   leave a turn as it is                               0
Rerole give a turn the role user or assistant              3
Insert add a user or assistant turn without text           3
Delete drop a turn; blank and duplicate ones must go       4
====== ================================================ ====

and a truncated turn that stays costs 3 more. Of equally cheap series of edits, the one whose
initials come first in ASCII order is taken.

Each turn is reduced to two characters, of which a conversation's string is made. A backward
pass over it computes what each state costs to finish, but keeps these costs only at checkpoints
a square root of the length apart. The forward pass computes them again block by block and
follows the cheapest edits. So memory is two bytes for each turn of the longest conversation,
while texts are sorted, marked and mended in blocks that may lie in different tasks.

Turns are ordered by number (null first), role and text. Null roles and texts count as empty, a
null ``conv_id`` is a conversation like any other, and repeated rows are duplicates. Other
columns are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import groupby, islice
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork.llm.tables import stored

BLOCK_BITS = 10  # turns are packed and mended in blocks of 1,024 places
TURNS_PER_BATCH = 1 << 16
DIGESTS_PER_BATCH = 1 << 12

# States are named for the last turn that stands: none yet, a system, a user or an assistant turn.
NONE, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn with some initial stays, where that is allowed.
KEPT = {(NONE, "s"): SYSTEM, (NONE, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The state after a turn with the role that must follow.
DUE = (USER, USER, ASSISTANT, USER)
#: What each state costs to finish behind the last turn, and the roles still to insert.
END, MISSING = (0, 6, 3, 0), ("", "ua", "a", "")

_PLAN = "conv_id long, first_place long, cost long, edits string, made array<string>"


def _choices(mark: str, ahead: tuple[int, ...], state: int) -> dict[str, tuple[int, int]]:
    """Cost to finish and next state of each edit that uses up the turn ``mark``."""
    initial, fault = mark
    found = {"D": (4 + ahead[state], state)}
    if fault not in "bd":
        extra = 3 * (fault == "t")
        if (state, initial) in KEPT:
            found["K"] = extra + ahead[KEPT[state, initial]], KEPT[state, initial]
        found["R"] = 3 + extra + ahead[DUE[state]], DUE[state]
    return found


def _costs(mark: str, ahead: tuple[int, ...]) -> list[int]:
    costs = [min(cost for cost, _ in _choices(mark, ahead, state).values()) for state in range(4)]
    for _ in range(3):  # as many inserts in a row can pay at most
        costs = [min(cost, 3 + costs[DUE[state]]) for state, cost in enumerate(costs)]
    return costs


@lru_cache(maxsize=None)
def before(mark: str, ahead: tuple[int, ...]) -> tuple[int, ...]:
    """What each state costs to finish before a turn, less what the cheapest state costs.

    Differences between states are small, so there are few such results to remember.
    """
    costs = _costs(mark, ahead)
    return tuple(cost - min(costs) for cost in costs)


@lru_cache(maxsize=None)
def step(mark: str, ahead: tuple[int, ...], state: int) -> tuple[int, str, str, int]:
    """Cost and initials of the edits up to and with a turn, the turns they make, and the next state.

    Made turns are ``u`` and ``a`` (inserted), ``U`` and ``A`` (with another role) and ``=`` (kept).
    """
    costs, edits, made = _costs(mark, ahead), "", ""
    before_all = costs[state]
    while True:
        tight = {edit: after for edit, (cost, after) in _choices(mark, ahead, state).items() if cost == costs[state]}
        if 3 + costs[DUE[state]] == costs[state]:
            tight["I"] = DUE[state]
        edit = min(tight)
        state = tight[edit]
        role = "a" if state == ASSISTANT else "u"
        edits += edit
        made += {"D": "", "I": role, "K": "=", "R": role.upper()}[edit]
        if edit != "I":
            return before_all - ahead[state], edits, made, state


def cheapest_edits(marks: str) -> Iterator[tuple[int, str, str]]:
    """For each turn of a conversation, cost and initials of its edits and the turns made of it.

    ``marks`` has two characters for each turn: the role's initial (``s``, ``u``, ``a``, or ``x``
    for any other) and the fault (``b``, ``d``, ``t``, or ``-`` for none).
    """
    n = len(marks) // 2
    size = isqrt(n) + 1

    def turns(start: int) -> list[str]:
        return [marks[2 * i : 2 * i + 2] for i in range(start, min(start + size, n))]

    checkpoints, ahead = [], END
    for start in reversed(range(0, n, size)):
        checkpoints.append(ahead)
        for mark in reversed(turns(start)):
            ahead = before(mark, ahead)
    state = NONE
    for start in range(0, n, size):
        block, costs = turns(start), [checkpoints.pop()]
        for mark in reversed(block[1:]):
            costs.append(before(mark, costs[-1]))
        for i, (mark, ahead) in enumerate(zip(block, reversed(costs)), start + 1):
            cost, edits, made, state = step(mark, ahead, state)
            missing = MISSING[state] if i == n else ""
            yield cost + 3 * len(missing), edits + "I" * len(missing), made + missing


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """All turns in order, with a ``place`` that grows along each conversation without gaps in a block."""
    rows = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    dealt = rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 64))
    return stored(dealt.sortWithinPartitions("conv_id", "turn", "role", "text").withColumn("place", F.monotonically_increasing_id()), "ordered-turns")


def marked_blocks(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``first_place`` and ``marks`` of each conversation's part in a block."""
    said = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"))
    first = turns.groupBy("conv_id", said.alias("said")).agg(F.min("place").alias("place")).select("place", F.lit("-").alias("new"))
    ending = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    initial = F.substring("role", 1, 1)
    marks = turns.select("conv_id", "place", F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"), ending.alias("ending")).join(first, "place", "left")
    fault = (
        F.when(F.col("ending") == "", "b").when(F.col("new").isNull(), "d").when(~F.col("ending").isin(".", "!", "?"), "t").otherwise("-")
    )
    packed = F.sort_array(F.collect_list(F.struct("place", F.concat("initial", fault).alias("mark"))))
    return marks.groupBy("conv_id", F.shiftright("place", BLOCK_BITS).alias("block")).agg(packed.alias("packed")).select(
        "conv_id", F.col("packed")[0]["place"].alias("first_place"), F.array_join(F.col("packed.mark"), "").alias("marks")
    )


def plan_repairs(blocks: DataFrame) -> DataFrame:
    """The edits of every turn, and the turns they make, in the blocks of :func:`marked_blocks`."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    def table(out: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.string())]
        arrays = [pa.array(column, kind) for column, kind in zip(zip(*out), kinds)]
        return pa.RecordBatch.from_arrays(arrays, ["conv_id", "first_place", "cost", "edits", "made"])

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size = [], 0
        for conversation, parts in groupby(rows(batches), key=lambda row: row[0]):
            places, marks = zip(*((place, marks) for _, place, marks in parts))
            changes = cheapest_edits("".join(marks))
            for place, part in zip(places, marks):
                cost, edits, made = zip(*islice(changes, len(part) // 2))
                out.append((conversation, place, sum(cost), "".join(edits), made))
                size += len(made)
                if size >= TURNS_PER_BATCH:
                    yield table(out)
                    out, size = [], 0
        if out:
            yield table(out)

    return blocks.repartition("conv_id").sortWithinPartitions("conv_id", "first_place").mapInArrow(plan, _PLAN)


def repaired_turns(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """``conv_id``, ``place``, ``part`` (turns made at one place, in order), ``role`` and ``text`` of the mended conversations."""
    made = plan.select("first_place", F.posexplode("made").alias("k", "made")).select((F.col("first_place") + F.col("k")).alias("place"), "made")
    kept = turns.join(made.where(F.col("made") != ""), "place").select("conv_id", "place", "role", "text", F.posexplode(F.split("made", "")).alias("part", "made"))
    return kept.select(
        "conv_id", "place", "part",
        F.when(F.lower("made") == "u", "user").when(F.lower("made") == "a", "assistant").otherwise(F.col("role")).alias("role"),
        F.when(F.col("made").isin("u", "a"), "").otherwise(F.col("text")).alias("text"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation written as ``role:text`` lines, without holding a conversation."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))))

        def conversations() -> Iterator[tuple]:
            for conversation, said in groupby(lines, key=lambda row: row[0]):
                sha, gap = hashlib.sha256(), ""
                for _, role, text in said:
                    sha.update(f"{gap}{role}:{text}".encode())
                    gap = "\n"
                yield conversation, sha.hexdigest()

        found = conversations()
        while some := list(islice(found, DIGESTS_PER_BATCH)):
            ids, digests = zip(*some)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests)], ["conv_id", "repaired_sha256"])

    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part").mapInArrow(digest, "conv_id long, repaired_sha256 string")


def repair_report(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest edits and a digest of the result for every conversation.

    ``gaps`` counts turn numbers missing between the smallest and the largest, ``illegal`` the
    neighbours whose roles can't follow each other. ``ids`` may name conversations (``conv_id``)
    that are to be listed even if they have no turns.
    """
    turns = ordered_turns(conversations)
    blocks = stored(marked_blocks(turns), "marked-turns")
    plan = stored(plan_repairs(blocks), "repair-plan")

    def joined(column: str) -> Column:
        """A conversation's strings in order, as one."""
        return F.array_join(F.sort_array(F.collect_list(F.struct("first_place", column))).getField(column), "")

    def count(name: str, letter: str) -> Column:
        return (F.length("marks") - F.length(F.translate("marks", letter, ""))).cast("long").alias(name)

    roles = F.translate("marks", "bdt-", "")
    legal = F.regexp_count(roles, F.lit("(?=su|ua|au)"))
    parts = [
        turns.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn")).alias("gaps")),
        blocks.groupBy("conv_id").agg(joined("marks").alias("marks")).select(
            "conv_id", count("blank", "b"), count("duplicate", "d"), count("truncated", "t"), (F.length(roles) - 1 - legal).cast("long").alias("illegal")
        ),
        plan.groupBy("conv_id").agg(F.sum("cost").alias("cost"), joined("edits").alias("audit")),
        conversation_digests(repaired_turns(turns, plan)),
    ]
    if ids is not None:
        parts.append(ids.select(F.col("conv_id").cast("long").alias("conv_id")))
    listed = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return listed.groupBy("conv_id").agg(
        *(F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in numbers),
        F.coalesce(F.max("audit"), F.lit("")).alias("audit"),
        F.coalesce(F.max("repaired_sha256"), F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
    )
