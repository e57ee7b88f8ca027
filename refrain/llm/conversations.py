"""Repair of conversations whose turns are missing, empty, repeated, cut off or out of order.

A good conversation is an optional system turn, then user and assistant by turns. Each turn
is kept (K), given another role (R) or deleted (D), and empty turns are inserted (I). What
the rest of a conversation costs depends on the role put out last, so costs run backwards
over the turns, one for each such role.

Often several repairs are cheapest; the one whose letters come first in ASCII order counts.
The edits on cheapest paths are ranked by their own letter, then by the ranks of an edit and
the next one, then of two and the two after them, and so on. Each doubling of the compared
length also doubles the reach of the pointers along the path. In the end equal ranks mean
equal letters to the end, and the pointers spell each different audit once.

Each turn travels to its conversation's task twice: first without its text, then with it.
So all repairs are known before the first text arrives, and texts only stream through. A
task holds some 30 bytes a turn, also of a very long conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from refrain.llm.words import mix

REROLE, DELETE, INSERT, KEEP_TRUNCATED = 3, 4, 3, 3
LETTERS = "DIKR"  # in ASCII order
# What has been put out last. A conversation may end after nothing and after an assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = ("", "s", "u", "a")
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)
# A turn is a number: its initial's place in INITIALS (0: another) and four times its fault.
END = 16
# Turns whose edits are ranked at once; a longer conversation is ranked in stretches.
STRETCH = 50_000
WHITE = " \t\n\x0b\x0c\r"
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
# Rows of a batch of repaired turns, and characters of text after which a batch ends.
BATCH_ROWS, BATCH_CHARS = 10_000, 4 << 20


@dataclass
class Costs:
    """Costs of the rest by last role, less their minimum. Few different ones occur, so each is worked out once."""

    known: list[tuple[int, ...]] = field(default_factory=list)
    steps: dict[tuple[int, int], tuple[int, int, int]] = field(default_factory=dict)
    edits: list[np.ndarray] = field(default_factory=list)

    def before(self, turn: int, after: int) -> tuple[int, int, int]:
        """Number of the costs before ``turn``, their minimum, and number of the cheapest edits there."""
        if (turn, after) not in self.steps:
            self.steps[turn, after] = self._work_out(turn, after)
        return self.steps[turn, after]

    def _work_out(self, turn: int, after: int) -> tuple[int, int, int]:
        edits = [(last, "I", INSERT, NEXT[last], 0) for last in range(4)]  # the last number: turns used up
        if turn != END:
            initial, fault = turn % 4, turn // 4
            edits += [(last, "D", DELETE, last, 1) for last in range(4)]
            if fault not in (BLANK, DUPLICATE):
                extra = KEEP_TRUNCATED if fault == TRUNCATED else 0
                edits += [(last, "R", REROLE + extra, NEXT[last], 1) for last in range(4)]
                edits += [(last, "K", extra, initial, 1) for last in range(4)
                          if initial == NEXT[last] or initial == SYSTEM and last == NOTHING]
        cost = [0 if turn == END and last in (NOTHING, ASSISTANT) else 1 << 40 for last in range(4)]
        rest = lambda to, used: self.known[after][to] if used else cost[to]
        for _ in range(4):  # insertions may follow each other
            for last, _, price, to, used in edits:
                cost[last] = min(cost[last], price + rest(to, used))
        cheapest = np.full((4, len(LETTERS), 2), -1)
        for last, letter, price, to, used in edits:
            if cost[last] == price + rest(to, used):
                cheapest[last, LETTERS.index(letter)] = to, used
        self.edits.append(cheapest)
        relative = tuple(c - min(cost) for c in cost)
        if relative not in self.known:
            self.known.append(relative)
        return self.known.index(relative), min(cost), len(self.edits) - 1


def spell(edits: np.ndarray, starts: np.ndarray, last: int = NOTHING) -> tuple[list[str], int]:
    """Letters of the least path from each start, and what the last path has put out last.

    ``edits``: for each turn, by last role and letter, the role after it and the turns it
    uses up, or -1. Ranks and pointers double their reach until every path has ended.
    """
    turn, role, letter = np.nonzero(edits[..., 0] >= 0)  # in the order of their letters at each node
    to, used = edits[turn, role, letter].T
    node, head = 4 * turn + role, 4 * (turn + used) + to
    stop = len(node)

    def least(at: np.ndarray) -> np.ndarray:
        first = np.searchsorted(node, at)
        return np.where(np.append(node, -1)[first] == at, first, stop)

    begin = least(4 * starts + last)
    rank, length = np.append(letter + 1, 0), np.append(np.ones(stop, np.int64), 0)
    pointers = [np.append(least(head), stop)]
    while (pointers[-1] != stop).any():
        far = pointers[-1]
        rank = np.unique(rank * (rank.max() + 1) + rank[far], return_inverse=True)[1]
        length = length + length[far]
        pointers.append(far[far])
    _, shown, same = np.unique(rank[begin], return_index=True, return_inverse=True)
    sizes = length[begin[shown]]
    ends = np.cumsum(sizes)
    at, place = np.repeat(begin[shown], sizes), np.arange(sizes.sum()) - np.repeat(ends - sizes, sizes)
    for bit, pointer in enumerate(pointers):
        at = np.where(place >> bit & 1, pointer[at], at)
    text = np.frombuffer(LETTERS.encode(), np.uint8)[letter[at]].tobytes().decode()
    audits = [text[end - size:end] for end, size in zip(ends, sizes)]
    return [audits[i] for i in same], int(to[at[-1]]) if len(at) else last


def cheapest_audits(turns: np.ndarray, sizes: np.ndarray) -> tuple[list[int], list[str]]:
    """Cost and letters of the best repair of each conversation; ``turns`` holds all, one after another."""
    costs, total, audits = Costs(), [], []
    ends = np.cumsum(sizes)
    steps = np.empty(len(turns) + len(sizes), np.int32)  # every conversation has an end of its own
    for i in range(len(sizes) - 1, -1, -1):
        rest, cost, steps[ends[i] + i] = costs.before(END, -1)
        for at in range(ends[i] - 1, ends[i] - sizes[i] - 1, -1):
            rest, more, steps[at + i] = costs.before(int(turns[at]), rest)
            cost += more
        total.append(cost + costs.known[rest][NOTHING])
    table, begins = np.array(costs.edits), ends - sizes + np.arange(len(sizes))
    first = 0
    while first < len(sizes):
        after = max(first + 1, int(np.searchsorted(begins, begins[first] + STRETCH)))
        begin, end = begins[first], begins[after] if after < len(sizes) else len(steps)
        if after > first + 1:
            audits += spell(table[steps[begin:end]], begins[first:after] - begin)[0]
        else:
            parts, last = [], NOTHING
            for stretch in range(begin, end, STRETCH):
                part, last = spell(table[steps[stretch:min(end, stretch + STRETCH)]], np.zeros(1, np.int64), last)
                parts += part
            audits.append("".join(parts))
        first = after
    return total[::-1], audits


def _reports(facts: pa.Table) -> tuple[pa.Array, dict[str, list], list[str]]:
    """Keys, counts and audits of the conversations whose turns are in ``facts``."""
    runs = pc.run_end_encode(facts["key"].combine_chunks())
    ends = runs.run_ends.to_numpy().astype(np.int64)
    sizes = np.diff(ends, prepend=0)
    begins, owner = ends - sizes, np.repeat(np.arange(len(ends)), sizes)
    initial, fault = facts["initial"].to_numpy(), facts["fault"].to_numpy().copy()
    seen = mix(facts["digest"].to_numpy().view(np.uint64) + mix(owner.astype(np.uint64)))
    again = np.ones(len(seen), bool)
    again[np.unique(seen, return_index=True)[1]] = False
    fault[again & (fault != BLANK)] = DUPLICATE
    pair = 4 * initial[:-1] + initial[1:]
    legal = np.isin(pair, [4 * SYSTEM + USER, 4 * USER + ASSISTANT, 4 * ASSISTANT + USER])
    illegal = np.append(~legal & (owner[:-1] == owner[1:]), False)
    turn = facts["turn"]
    numbered, number = turn.is_valid().to_numpy(), turn.fill_null(0).to_numpy()
    new = numbered & np.append(True, (number[1:] != number[:-1]) | (owner[1:] != owner[:-1]) | ~numbered[:-1])
    count = lambda flags: np.add.reduceat(flags, begins, dtype=np.int64)
    some = count(numbered) > 0
    least = number[np.minimum(begins + count(~numbered), ends - 1)]
    cost, audits = cheapest_audits(initial + 4 * fault, sizes)
    found = [np.where(some, number[ends - 1] - least + 1 - count(new), 0), count(fault == BLANK),
             count(fault == DUPLICATE), count(fault == TRUNCATED), count(illegal), np.array(cost)]
    return runs.values, dict(zip(COUNTS, (column.tolist() for column in found))), audits


def _repaired(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Carry out the edits of one conversation on its turns."""
    last = NOTHING
    for letter in audit:
        role, text = (None, "") if letter == "I" else next(turns)
        if letter == "D":
            continue
        last = INITIALS.index(role[0]) if letter == "K" else NEXT[last]
        yield (role if letter == "K" else NAMES[last]), text


def _opened(batches: Iterator[pa.RecordBatch]) -> tuple[pa.Array, dict[str, list], list[str], Iterator[tuple[str, str]]]:
    """Keys, counts and audits of a partition's conversations, and their turns as a stream that is yet to be read."""
    facts, first = [], None
    for first in batches:
        without_text = pc.sum(pc.equal(first["stage"], 0)).as_py() or 0
        facts.append(first.slice(0, without_text))
        first = first.slice(without_text)
        if len(first):
            break

    def turns() -> Iterator[tuple[str, str]]:
        batch = first
        while batch is not None:
            yield from zip(batch["role"].to_pylist(), batch["text"].to_pylist())
            batch = next(batches, None)

    if not facts:
        return pa.nulls(0), {}, [], turns()
    return *_reports(pa.Table.from_batches(facts)), turns()


def _turn_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys, _, audits, turns = _opened(batches)

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        owner, place, role, text = zip(*rows)
        return pa.RecordBatch.from_arrays([keys.take(pa.array(owner)), pa.array(place, pa.int32()), pa.array(role), pa.array(text)],
                                          ["key", "place", "role", "text"])

    rows, chars = [], 0
    for i, audit in enumerate(audits):
        for place, (role, text) in enumerate(_repaired(audit, turns), 1):
            rows.append((i, place, role, text))
            chars += len(text)
            if len(rows) >= BATCH_ROWS or chars >= BATCH_CHARS:
                yield batch(rows)
                rows, chars = [], 0
    if rows:
        yield batch(rows)


def _report_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys, counts, audits, turns = _opened(batches)
    digests = []
    for audit in audits:
        digest, between = hashlib.sha256(), ""
        for role, text in _repaired(audit, turns):
            digest.update(f"{between}{role}:{text}".encode())
            between = "\n"
        digests.append(digest.hexdigest())
    if audits:
        yield pa.RecordBatch.from_arrays([keys, *(pa.array(counts[name]) for name in COUNTS), pa.array(audits), pa.array(digests)],
                                         ["key", *COUNTS, "audit", "repaired_sha256"])


def _by_conversation(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """Each turn twice, without and with its text, in its conversation's partition and in order."""
    rows = turns.select(F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"),
                        F.coalesce(F.col(role).cast("string"), F.lit(" ")).alias("role"),
                        F.coalesce(F.col(text).cast("string"), F.lit(" ")).alias("text"))
    end = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    initial = F.array_position(F.array(*map(F.lit, INITIALS[1:])), F.left("role", F.lit(1)))
    fault = F.when(end == "", BLANK).when(~end.isin(".", "!", "?"), TRUNCATED).otherwise(FINE)
    stage = F.explode(F.array(F.lit(0), F.lit(1))).alias("stage")
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (rows.select("*", F.left("text", F.lit(32)).alias("start"), F.xxhash64("role", "text").alias("digest"),
                        initial.cast("int").alias("initial"), fault.alias("fault"), stage)
            .withColumn("text", F.when(F.col("stage") == 1, F.col("text")))
            .repartition(parts, "key").sortWithinPartitions("stage", "key", "turn", "role", "start", "digest"))


def repair(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The turns of every conversation after its cheapest repair: ``key, place, role, text``, placed from 1.

    Turns without a number come first. Turns with the same number follow by role, then text
    (its first 32 characters, then its hash). A NULL role or text counts as a space, and rows
    with a NULL key form a conversation. A conversation may lose all its turns. An empty
    table gives no rows.
    """
    rows = _by_conversation(turns, key, turn, role, text)
    schema = StructType([rows.schema["key"], StructField("place", IntegerType()), StructField("role", StringType()),
                         StructField("text", StringType())])
    return rows.mapInArrow(_turn_rows, schema).withColumnRenamed("key", key)


def report(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation on what was wrong and what :func:`repair` does about it.

    Each turn counts once, by its first fault: ``blank``; ``duplicate`` of an earlier turn's
    role and text; ``truncated``, with no full stop, question or exclamation mark at its end.
    ``gaps`` are missing turn numbers, ``illegal`` neighbours whose roles may not follow each
    other. ``cost`` and ``audit`` tell the edits, and ``repaired_sha256`` is the hash of the
    repaired ``role:text`` lines. Odd rows are treated as in :func:`repair`.
    """
    rows = _by_conversation(turns, key, turn, role, text)
    schema = StructType([rows.schema["key"], *(StructField(name, LongType()) for name in COUNTS),
                         StructField("audit", StringType()), StructField("repaired_sha256", StringType())])
    return rows.mapInArrow(_report_rows, schema).withColumnRenamed("key", key)
