"""Repairing the order of roles in conversations, with the fewest and mildest edits.

A good conversation alternates between user and assistant, after an optional system
message, and ends with the assistant. Messages can be kept, given the other role, deleted, or put in
between with empty text. Each edit has a cost, and a dynamic programme finds the cheapest list of edits.

Rows are dealt out by conversation and sorted by turn, and then stream through: only the programme's
state (four cases of what may follow) is carried from row to row and from one Arrow batch to
the next. How each case came about takes four bytes a message, which go to a temporary file
of the task when a conversation is very long. So a conversation may have any number of messages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from tempfile import SpooledTemporaryFile

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
CHANGE, DELETE, INSERT, CUT_SHORT = 3, 4, 3, 3
#: What the messages so far end with: nothing kept, a system message, a user's, an assistant's.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
KINDS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NAMES = {USER: "user", ASSISTANT: "assistant"}
LETTERS = "DKR"
#: Which two roles may follow each other.
IN_ORDER = frozenset(("su", "ua", "au"))
BYTES_IN_MEMORY = 1 << 22
KEYS_IN_SET = 1 << 16
REPAIR = (
    "id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


def follower(state: int) -> int:
    """Whose turn it is after ``state``."""
    return ASSISTANT if state == USER else USER


@lru_cache(maxsize=100_000)
def advance(costs: tuple, ranks: tuple, kind: int, must_go: bool, cut_short: bool) -> tuple[int, tuple, tuple, tuple]:
    """One message further: the cost all cases share, what each costs beyond it, their ranks, and how each came about.

    ``ranks`` order the lists of edits so far by their letters. Each of them has one letter for every
    message and ends with one, so none is the beginning of another and the order stays whatever follows.
    """
    best: dict[int, tuple] = {}

    def offer(state: int, cost: int, source: int, inserted: int, letter: str) -> None:
        found = (cost, ranks[source], "I" * inserted + letter, source, inserted, letter)
        if state not in best or found < best[state]:
            best[state] = found

    for source, cost in enumerate(costs):
        if cost is None:
            continue
        offer(source, cost + DELETE, source, 0, "D")
        if must_go:
            continue
        cost += CUT_SHORT * cut_short
        for inserted in (0, 1):
            state = follower(source) if inserted else source
            if kind == follower(state) or (kind == SYSTEM and state == EMPTY):
                offer(kind, cost + INSERT * inserted, source, inserted, "K")
            offer(follower(state), cost + CHANGE + INSERT * inserted, source, inserted, "R")
    least = min(b[0] for b in best.values())
    order = sorted(best, key=lambda s: best[s][1:3])
    new_costs = tuple(best[s][0] - least if s in best else None for s in range(4))
    new_ranks = tuple(order.index(s) if s in best else 0 for s in range(4))
    return least, new_costs, new_ranks, tuple(best[s][3:] if s in best else None for s in range(4))


class Seen:
    """Contents met before, as hashes: some in a set, the others in sorted arrays of eight bytes each."""

    def __init__(self) -> None:
        self.recent: set[int] = set()
        self.older: list[np.ndarray] = []

    def add(self, role: str, text: str) -> bool:
        """Remember a message; whether it is new."""
        key = xxhash.xxh64_intdigest(f"{len(role)}:{role}{text}".encode())
        if key in self.recent:
            return False
        for keys in self.older:
            at = np.searchsorted(keys, np.uint64(key))
            if at < len(keys) and keys[at] == key:
                return False
        self.recent.add(key)
        if len(self.recent) >= KEYS_IN_SET:
            keys = np.sort(np.fromiter(self.recent, np.uint64, len(self.recent)))
            while self.older and len(self.older[-1]) <= len(keys):
                keys = np.sort(np.concatenate([keys, self.older.pop()]))
            self.older.append(keys)
            self.recent.clear()
        return True


class Repair:
    """The cheapest edits of one conversation, whose messages come in turn."""

    def __init__(self, key: str | None):
        self.key = key
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.cost, self.costs, self.ranks = 0, (0, None, None, None), (0, 0, 0, 0)
        self.digests = [hashlib.sha256(), None, None, None]
        self.steps = SpooledTemporaryFile(BYTES_IN_MEMORY)
        self.seen = Seen()
        self.first = self.last = self.before = None
        self.turns = 0

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None:
            self.first = turn if self.first is None else self.first
            self.turns += turn != self.last
            self.last = turn
        if self.before is not None:
            self.counts["illegal"] += self.before + role[:1] not in IN_ORDER
        self.before = role[:1]
        words = text.rstrip(SPACE)
        new = self.seen.add(role, text)
        fault = "blank" if not words else "duplicate" if not new else "truncated" if words[-1] not in ".!?" else None
        if fault:
            self.counts[fault] += 1
        least, self.costs, self.ranks, steps = advance(
            self.costs, self.ranks, KINDS.get(role[:1], -1), fault in ("blank", "duplicate"), fault == "truncated"
        )
        self.cost += least
        self.steps.write(bytes(0 if s is None else s[0] << 3 | s[1] << 2 | LETTERS.index(s[2]) for s in steps))
        self.digests = [s and self._extended(state, *s, role, text) for state, s in enumerate(steps)]

    def _extended(self, state: int, source: int, inserted: int, letter: str, role: str, text: str) -> object:
        digest = self.digests[source].copy()
        if letter == "D":
            return digest
        if inserted:
            source = self._insert(digest, source)
        name = NAMES[state] if letter == "R" else role
        digest.update(f"{'' if source == EMPTY else chr(10)}{name}:{text}".encode())
        return digest

    @staticmethod
    def _insert(digest: object, source: int) -> int:
        digest.update(f"{'' if source == EMPTY else chr(10)}{NAMES[follower(source)]}:".encode())
        return follower(source)

    def result(self) -> tuple:
        missing = {EMPTY: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
        ends = [(c + INSERT * missing[s], self.ranks[s], s) for s, c in enumerate(self.costs) if c is not None]
        cost, _, state = min(ends)
        digest, at = self.digests[state], state
        for _ in range(missing[state]):
            at = self._insert(digest, at)
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        audit = self._edits(state) + "I" * missing[state]
        return (self.key, gaps, *self.counts.values(), self.cost + cost, audit, digest.hexdigest())

    def _edits(self, state: int) -> str:
        """The letters of the edits that lead to ``state``, read from the last message back."""
        out, end = bytearray(), self.steps.tell()
        while end:
            begin = max(0, end - BYTES_IN_MEMORY)
            self.steps.seek(begin)
            block = self.steps.read(end - begin)
            for i in range(len(block) - 4, -1, -4):
                step = block[i + state]
                out += LETTERS[step & 3].encode() + b"I" * (step >> 2 & 1)
                state = step >> 3
            end = begin
        self.steps.close()
        out.reverse()
        return out.decode()


def _in_turn(rows: DataFrame, first: list[Column | str]) -> DataFrame:
    """Each conversation in one partition, its rows in order."""
    return rows.repartition("id").sortWithinPartitions("id", *first, F.col("turn").asc_nulls_first(), "role", "text")


def _messages(rows: DataFrame, conversation: str, turn: str, role: str, text: str, deleted: Column | None) -> DataFrame:
    return rows.select(
        F.col(conversation).cast("string").alias("id"),
        F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role).cast("string"), F.lit(" ")).alias("role"),
        F.coalesce(F.col(text).cast("string"), F.lit(" ")).alias("text"),
        (F.lit(False) if deleted is None else F.coalesce(deleted, F.lit(False))).alias("deleted"),
    )


def find_repairs(
    rows: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    deleted: Column | None = None,
) -> DataFrame:
    """One row for each conversation: its faults, and the cheapest edits that put its roles in order.

    Messages stand by ``turn`` (nulls first; equal ones by role and text). Each counts for its first
    fault: ``blank``, ``duplicate`` (role and text came before) or ``truncated`` (no closing mark at the end). ``gaps``
    are missing turn numbers, ``illegal`` neighbours whose roles don't follow each other. ``audit`` has one letter
    for each edit: K keep, R other role, D delete, I insert an empty message. Blank and duplicate messages are
    deleted; truncated ones may stay at a cost. Of equally cheap lists the first by alphabet counts.
    ``repaired_sha256`` is the digest of the repaired ``role:text`` lines. Null roles and texts are one space. Rows
    where ``deleted`` is true only show that their conversation existed. Other columns play no part.
    """
    messages = _messages(rows, conversation, turn, role, text, deleted)
    # Whole numbers with nulls among them would reach pandas as fractions.
    messages = _in_turn(messages, []).select("id", F.coalesce("turn", F.lit(0)).alias("turn"), F.isnull("turn").alias("no_turn"), "role", "text", "deleted")

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, done = None, []
        for batch in batches:
            for key, at, no_turn, who, what, gone in batch.itertuples(index=False, name=None):
                if current is None or key != current.key:
                    if current is not None:
                        done.append(current.result())
                    current = Repair(key)
                if not gone:
                    current.add(None if no_turn else at, who, what)
            yield pd.DataFrame(done, columns=[c.split()[0] for c in REPAIR.split(", ")])
            done = []
        if current is not None:
            yield pd.DataFrame([current.result()], columns=[c.split()[0] for c in REPAIR.split(", ")])

    found = messages.mapInPandas(repair, REPAIR)
    return found.withColumn("id", F.col("id").cast(rows.schema[conversation].dataType)).withColumnRenamed("id", conversation)


def repaired_messages(
    rows: DataFrame,
    repairs: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    deleted: Column | None = None,
) -> DataFrame:
    """The repaired conversations: ``conversation``, ``position`` (from 0), ``role`` and ``text``.

    ``repairs`` is what ``find_repairs`` says about the same rows. Each conversation's edits go ahead of its
    messages in the same stream, so they are never copied to every message.
    """
    edits = repairs.select(
        F.col(conversation).cast("string").alias("id"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(True).alias("edits")
    )
    messages = _messages(rows, conversation, turn, role, text, deleted).filter("not deleted").drop("deleted")
    stream = _in_turn(messages.withColumn("edits", F.lit(False)).unionByName(edits), [F.desc("edits")]).drop("turn")

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters, at, state, position = "", 0, EMPTY, 0
        for batch in batches:
            out = []
            for key, who, what, is_edits in batch.itertuples(index=False, name=None):
                if is_edits:
                    letters, at, state, position = what, 0, EMPTY, 0
                else:
                    letter, at = letters[at], at + 1
                    if letter != "D":
                        state = KINDS[who[:1]] if letter == "K" else follower(state)
                        out.append((key, position, who if letter == "K" else NAMES[state], what))
                        position += 1
                while letters[at : at + 1] == "I":
                    state, at = follower(state), at + 1
                    out.append((key, position, NAMES[state], ""))
                    position += 1
            yield pd.DataFrame(out, columns=["id", "position", "role", "text"])

    found = stream.mapInPandas(apply, "id string, position long, role string, text string")
    return found.withColumn("id", F.col("id").cast(rows.schema[conversation].dataType)).toDF(conversation, "position", role, text)
