"""Repair of the turn structure of conversations.

A sound conversation is empty, or an optional system turn followed by pairs of
a user's and an assistant's turn.  The cheapest edits that make it so are found
with tables over blocks of rows: the costs to finish from each state of that
pattern, less their least, take few distinct values, so the effect of every
possible block on every such cost vector is computed once per process.  A
conversation is then read block by block from its end, and its edits are traced
from its start by expanding each block again.

Rows are taken by turn, rows without one first, then by role and by the SHA-256
of the text.  A missing role or text counts as one space, and a missing
``conv_id`` is a conversation of its own.  Other columns don't matter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import ship_package

WHITE = " \t\n\x0b\x0c\r"
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
#: States: nothing yet, after the system's, a user's, an assistant's turn.  From
#: each one, the ordinary turn that can follow and the state it leads to.
TURN, LEADS = "uuau", (2, 2, 3, 2)
#: Edits that finish a conversation from each state when no row is left.
FINISH = ("", "II", "I", "")
#: A row's code: 0 none (padding), 1 must go, else 2 + 2 * (place of its role's initial here) + (1 if truncated).
INITIALS = "sua "
CODES = 2 + 2 * len(INITIALS)
BLOCK = 4
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def row_edits(after: tuple[int, ...], code: int) -> tuple[tuple[int, ...], list[tuple[str, int]]]:
    """What one row does, given the costs to finish from each state after it:
    the costs before it, and from each state the edits up to and including the
    row's own with the state they lead to.  Of equally cheap edits the ones
    that come first in the alphabet are taken.
    """
    if code == 0:
        return after, [("", state) for state in range(4)]
    options = []
    for state in range(4):
        found = [("D", DELETE + after[state], state)]
        if code > 1:
            initial, cut = INITIALS[(code - 2) // 2], TRUNCATED * (code % 2)
            if initial == TURN[state]:
                found.append(("K", cut + after[LEADS[state]], LEADS[state]))
            elif initial == "s" and state == 0:
                found.append(("K", cut + after[1], 1))
            found.append(("R", REROLE + cut + after[LEADS[state]], LEADS[state]))
        options.append(found)
    costs = [min(cost for _, cost, _ in found) for found in options]
    for _ in range(3):  # an inserted turn can be followed by another one
        costs = [min(cost, INSERT + costs[LEADS[state]]) for state, cost in enumerate(costs)]
    edits = []
    for state in range(4):
        letters = ""
        while not letters or letters[-1] == "I":
            ways = [*options[state], ("I", INSERT + costs[LEADS[state]], LEADS[state])]
            letter, _, state_after = min(way for way in ways if way[1] == costs[state])
            letters, state = letters + letter, state_after
        edits.append((letters, state))
    return tuple(costs), edits


class Blocks:
    """The effect of every block of ``BLOCK`` rows on every cost vector that can occur."""

    def __init__(self):
        self.vectors = [(0, 2 * INSERT, INSERT, 0)]
        known, steps, self.edits = {self.vectors[0]: 0}, [], []
        for vector in self.vectors:  # grows while it is read
            steps.append([])
            self.edits.append([])
            for code in range(CODES):
                costs, edits = row_edits(vector, code)
                least = min(costs)
                rest = tuple(cost - least for cost in costs)
                if rest not in known:
                    known[rest] = len(self.vectors)
                    self.vectors.append(rest)
                steps[-1].append((known[rest], least))
                self.edits[-1].append(edits)
        self.step, rise = np.moveaxis(np.array(steps), 2, 0)
        to, cost = self.step, rise
        for _ in range(BLOCK - 1):  # one more row in front of the block
            cost = (cost[:, None, :] + rise.T[:, to].transpose(1, 0, 2)).reshape(len(steps), -1)
            to = self.step.T[:, to].transpose(1, 0, 2).reshape(len(steps), -1)
        self.step, self.to, self.cost = self.step.tolist(), to.tolist(), cost.tolist()
        self.expand = lru_cache(1 << 16)(self.expand)

    def expand(self, vector: int, block: int, state: int) -> tuple[str, int]:
        """The edits of a block's rows from ``state``, and the state they lead to."""
        codes = [block // CODES**i % CODES for i in range(BLOCK)]  # last row first
        inner = []
        for code in codes:
            inner.append(self.edits[vector][code])
            vector = self.step[vector][code]
        letters = ""
        for edits in reversed(inner):
            more, state = edits[state]
            letters += more
        return letters, state

    def cheapest(self, codes: np.ndarray) -> tuple[int, str]:
        """The least cost of repairing a conversation, and the initials of its edits."""
        padded = np.zeros(-(-len(codes) // BLOCK) * BLOCK, np.int64)
        padded[len(padded) - len(codes):] = codes
        blocks = (padded.reshape(-1, BLOCK) @ CODES ** np.arange(BLOCK - 1, -1, -1)).tolist()
        vector, cost, after = 0, 0, []
        for block in reversed(blocks):
            after.append(vector)
            cost += self.cost[vector][block]
            vector = self.to[vector][block]
        cost += self.vectors[vector][0]
        state, parts = 0, []
        for block, vector in zip(blocks, reversed(after), strict=True):
            letters, state = self.expand(vector, block, state)
            parts.append(letters)
        return cost, "".join(parts) + FINISH[state]


@lru_cache(1)
def tables() -> Blocks:
    return Blocks()


def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, bool, pa.RecordBatch]]:
    """Cut sorted batches where ``conv_id`` changes: (conv_id, whether it is a new one, its rows)."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        coded = pc.run_end_encode(batch.column("conv_id"))
        start = 0
        for value, end in zip(coded.values.to_pylist(), coded.run_ends.to_pylist(), strict=True):
            yield value, last != (value,), batch.slice(start, end - start)
            last, start = (value,), end


def prepared(rows: DataFrame) -> DataFrame:
    """The rows with their place in the order and a digest of their text."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    return rows.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                       F.sha2(text, 256).alias("digest"))


def audit(rows: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation in ``rows`` (conv_id, turn, role, text).

    Returns per conversation: gaps (turns missing between its first and last);
    the rows whose first fault is to be blank, a duplicate of an earlier role
    and text, or truncated (the text doesn't end with ``.``, ``!`` or ``?``);
    illegal, the neighbours whose roles can't follow each other; the cost of
    the cheapest edits, and ``audit``, their initials in order: Keep (free),
    Rerole (3), Delete (4; blank rows and duplicates must go) and Insert (3); a
    truncated row that stays adds 3.  Memory follows the longest conversation
    by a few bytes a row, as its audit does.
    """
    end = F.rtrim(F.col("text"), F.lit(WHITE))
    initial = F.greatest(F.instr(F.lit(INITIALS[:3]), F.substring("role", 1, 1)), F.lit(0))
    earlier = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    known = F.when((F.col("role") == "") | (initial == 0), len(INITIALS)).otherwise(initial) - 1
    marked = prepared(rows).select(
        "conv_id", "turn", "role", "digest", (end == "").alias("blank"), known.cast("int").alias("initial"),
        (~F.right(end, F.lit(1)).isin(".", "!", "?")).alias("cut"))
    marked = marked.withColumn("again", F.row_number().over(earlier) > 1)
    ordered = (marked.repartition("conv_id")
               .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "digest", "again")
               .select("conv_id", "turn", "initial", "blank", "again", "cut"))
    conv_type = rows.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {conv_type}, {', '.join(f'{c} long' for c in COUNTS)}, audit string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = None
        found, pieces = [], []

        def finish() -> None:
            if pieces:
                found.append((conv, *summary(pieces)))
                pieces.clear()
        for value, new, part in runs(batches):
            arrow = part.schema.field("conv_id").type
            if new:
                finish()
                conv = value
            pieces.append(compact(part))
            if len(found) >= 2000:
                yield report(found, arrow)
                found.clear()
        finish()
        if found:
            yield report(found, arrow)
    ship_package(rows.sparkSession)
    return ordered.mapInArrow(run, schema)


def compact(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, tuple]:
    """A stretch of one conversation: its rows' initials, their faults (0 none, 1 blank, 2 duplicate, 3 truncated), and (first, last, distinct) of its turns."""
    blank, again, cut = (part.column(c).to_numpy(zero_copy_only=False) for c in ("blank", "again", "cut"))
    turns = part.column("turn").drop_null().to_numpy()
    ends = (int(turns[0]), int(turns[-1]), 1 + int(np.count_nonzero(np.diff(turns)))) if len(turns) else None
    return (part.column("initial").to_numpy().astype(np.uint8),
            np.where(blank, 1, np.where(again, 2, np.where(cut, 3, 0))).astype(np.uint8), ends)


def summary(pieces: list[tuple]) -> tuple:
    initials, faults = (np.concatenate([p[i] for p in pieces]) for i in (0, 1))
    turns = [p[2] for p in pieces if p[2]]
    gaps = 0
    if turns:
        distinct = sum(t[2] for t in turns) - sum(a[1] == b[0] for a, b in zip(turns, turns[1:], strict=False))
        gaps = turns[-1][1] - turns[0][0] + 1 - distinct
    pairs = initials[:-1] * len(INITIALS) + initials[1:]
    legal = [INITIALS.index(a) * len(INITIALS) + INITIALS.index(b) for a, b in ("su", "ua", "au")]
    codes = np.where((faults == 1) | (faults == 2), 1, 2 + 2 * initials + (faults == 3))
    return (gaps, *(int(np.count_nonzero(faults == kind)) for kind in (1, 2, 3)),
            int(np.count_nonzero(~np.isin(pairs, legal))), *tables().cheapest(codes))


def report(found: list[tuple], conv: pa.DataType) -> pa.RecordBatch:
    types = [conv, *[pa.int64()] * len(COUNTS), pa.string()]
    columns = [pa.array(values, kind) for values, kind in zip(zip(*found, strict=True), types, strict=True)]
    return pa.RecordBatch.from_arrays(columns, ["conv_id", *COUNTS, "audit"])


def repaired(rows: DataFrame, audits: DataFrame) -> DataFrame:
    """The conversations after the edits that ``audit`` found for them.

    Returns conv_id, place (from 0), role and text.  The rows of a conversation
    stand together, in order, in one partition.  Inserted rows have an empty
    text.  Texts stream through the task, so its memory doesn't follow their
    number.
    """
    head = audits.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"),
                         F.lit("").alias("digest"), "audit")
    body = prepared(rows).withColumn("audit", F.lit(None).cast("string"))
    ordered = (head.unionByName(body).repartition("conv_id")
               .sortWithinPartitions("conv_id", F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "role", "digest")
               .select("conv_id", "role", "text", "audit"))
    conv_type = rows.schema["conv_id"].dataType.simpleString()
    names = {"u": "user", "a": "assistant"}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, at, last, place, state = "", 0, 0, 0, 0
        for conv, new, part in runs(batches):
            roles, texts = part.column("role").to_pylist(), part.column("text").to_pylist()
            if new:
                edits, at, place, state = part.column("audit")[0].as_py(), 0, 0, 0
                last = len(edits.rstrip("I"))
            out = []
            for role, text in zip(roles[new:], texts[new:], strict=True):
                while edits[at] == "I":
                    out.append((names[TURN[state]], ""))
                    state, at = LEADS[state], at + 1
                if edits[at] == "R":
                    role = names[TURN[state]]
                if edits[at] != "D":
                    out.append((role, text))
                    state = 1 if role[0] == "s" else LEADS[state]
                at += 1
            while last <= at < len(edits):
                out.append((names[TURN[state]], ""))
                state, at = LEADS[state], at + 1
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([conv] * len(out), part.schema.field("conv_id").type), pa.array(range(place, place + len(out)), pa.int64()),
                     pa.array([r for r, _ in out]), pa.array([t for _, t in out])], ["conv_id", "place", "role", "text"])
                place += len(out)
    ship_package(rows.sparkSession)
    return ordered.mapInArrow(run, f"conv_id {conv_type}, place long, role string, text string")


def digests(conversations: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's ``role:text`` lines, as ``repaired`` returns them."""
    def pairs(found: list[tuple], conv: pa.DataType) -> pa.RecordBatch:
        ids, shas = zip(*found, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(ids, conv), pa.array(shas)], ["conv_id", "repaired_sha256"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, sha = [], None
        for conv, new, part in runs(batches):
            if new:
                if sha:
                    found.append((last, sha.hexdigest()))
                sha, last, kind = hashlib.sha256(), conv, part.schema.field("conv_id").type
                if len(found) >= 2000:
                    yield pairs(found, kind)
                    found = []
            lines = "\n".join(map(":".join, zip(part.column("role").to_pylist(), part.column("text").to_pylist(), strict=True)))
            sha.update(((not new) * "\n" + lines).encode())
        if sha:
            found.append((last, sha.hexdigest()))
            yield pairs(found, kind)
    conv_type = conversations.schema["conv_id"].dataType.simpleString()
    return conversations.mapInArrow(run, f"conv_id {conv_type}, repaired_sha256 string")


def repair_report(rows: DataFrame, audits: DataFrame) -> DataFrame:
    """``audits`` with the digest of each repaired conversation; that of an empty one is the digest of nothing."""
    found = digests(repaired(rows, audits)).withColumnRenamed("conv_id", "repaired_id")
    return (audits.join(found, F.col("conv_id").eqNullSafe(F.col("repaired_id")), "left").drop("repaired_id")
            .withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256))))
