"""The repair of conversations against a search over all edits, on turns made up for the test."""

import hashlib
import heapq
import random
import re

import numpy as np
import pytest

from refrain.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, key string, stage int, digest string"


def searched(rows):
    """Counts, cost, audit and turns of the cheapest repair of ``(role, text)`` rows, by trying paths in order."""
    seen, faults = set(), []
    for role, text in rows:
        end = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    illegal = sum(a[0][:1] + "," + b[0][:1] not in ("s,u", "u,a", "a,u") for a, b in zip(rows, rows[1:]))
    paths, done = [(0, "", 0, "", ())], set()
    while paths:
        cost, audit, i, last, out = heapq.heappop(paths)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(rows) and last in ("", "a"):
            counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
            return (*counts, illegal, cost, audit), list(out)
        name = "assistant" if last == "u" else "user"
        ways = [(3, "I", i, name[0], ((name, ""),))]
        if i < len(rows):
            role, text = rows[i]
            ways.append((4, "D", i + 1, last, ()))
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 if faults[i] else 0
                ways.append((3 + extra, "R", i + 1, name[0], ((name, text),)))
                if role[:1] == name[0] or role[:1] == "s" and not last:
                    ways.append((extra, "K", i + 1, role[0], ((role, text),)))
        for more, letter, at, now, turns in ways:
            heapq.heappush(paths, (cost + more, audit + letter, at, now, out + turns))


def made_up(seed=5, n=150):
    rng = random.Random(seed)
    texts = ["Yes.", "No!", "Why?\n", "so it", " \t", "", None, "x. y", "é。", "word " * 3000 + "."]
    rows = []
    for conv in range(n):
        for turn in range(rng.choice([1, 2, 5, 9, 30])):
            number = None if rng.random() < 0.05 else turn + rng.randint(0, 2)
            role = rng.choice(["user", "assistant"] * 5 + ["system", "tool", "", None])
            rows.append((conv or None, number, role, rng.choice(texts) if rng.random() < 0.5 else f"Turn {turn}.", "k", 7, "d"))
    return rows


def in_order(rows):
    found = {}
    for conv, turn, role, text, *_ in rows:
        fill = lambda x: " " if x is None else x
        found.setdefault(conv, []).append((turn is not None, turn or 0, fill(role), fill(text)))
    return {conv: sorted(turns) for conv, turns in found.items()}


def test_repairs_are_the_cheapest(spark):
    rows = made_up()
    turns = spark.createDataFrame(rows, SCHEMA)
    reports = {r.conv_id: tuple(r)[1:] for r in conversations.report(turns).collect()}
    repaired = {}
    for r in conversations.repair(turns).collect():
        repaired.setdefault(r.conv_id, {})[r.place] = (r.role, r.text)
    wanted = in_order(rows)
    assert reports.keys() == wanted.keys()
    for conv, own in wanted.items():
        numbers = {turn for numbered, turn, *_ in own if numbered}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        found, left = searched([row[2:] for row in own])
        digest = hashlib.sha256("\n".join(map(":".join, left)).encode()).hexdigest()
        assert reports[conv] == (gaps, *found, digest)
        assert repaired.get(conv, {}) == dict(enumerate(left, 1))


@pytest.mark.parametrize("stretch", [1, 4, 50])
def test_long_conversations_are_ranked_in_stretches(monkeypatch, stretch):
    monkeypatch.setattr(conversations, "STRETCH", stretch)
    rng = random.Random(stretch)
    rows = [[(rng.choice(["user", "assistant", "system", "tool"]), rng.choice(["", f"{i}.", f"{i}"])) for i in range(n)]
            for n in (1, 60, 3, 2, 90)]
    code = {"": conversations.BLANK, ".": conversations.FINE}
    turns = np.array([("", "s", "u", "a").index(role[0] if role != "tool" else "") + 4 * code.get(text[-1:], conversations.TRUNCATED)
                      for own in rows for role, text in own])
    cost, audits = conversations.cheapest_audits(turns, np.array(list(map(len, rows))))
    assert list(zip(cost, audits)) == [searched(own)[0][-2:] for own in rows]


def test_no_turns(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert conversations.repair(turns).count() == conversations.report(turns).count() == 0
