"""Conversation repair against a shortest-path search over all edits.  The turns are made up for the tests."""

import hashlib
import heapq
import random
import re

from eventide.llm import conversation_repair as repair

WHITE = " \t\n\x0b\x0c\r"
GOES = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
NAMES = {"u": "user", "a": "assistant"}


def search(rows):
    """(cost, edits, repaired lines) by Dijkstra's algorithm; rows are (role, text, fault)."""
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, at, state, lines = heapq.heappop(heap)
        if at == len(rows) and state in ("", "a"):
            return cost, edits, "\n".join(lines)
        if (at, state) in done:
            continue
        done.add((at, state))
        for new in "ua":
            if (state, new) in GOES:
                heapq.heappush(heap, (cost + 3, edits + "I", at, new, (*lines, f"{NAMES[new]}:")))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, state, lines))
            if fault in ("blank", "duplicate"):
                continue
            more = 3 * (fault == "truncated")
            if (state, role[:1]) in GOES:
                heapq.heappush(heap, (cost + more, edits + "K", at + 1, role[:1], (*lines, f"{role}:{text}")))
            for new in "ua":
                if (state, new) in GOES:
                    heapq.heappush(heap, (cost + more + 3, edits + "R", at + 1, new, (*lines, f"{NAMES[new]}:{text}")))


def expected(turns):
    """The report on one conversation's (turn, role, text) rows."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in turns]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha256(r[2].encode()).hexdigest()))
    seen, marked = set(), []
    for _, role, text in rows:
        end = text.rstrip(WHITE)
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else ""
        seen.add((role, text))
        marked.append((role, text, fault))
    given = {t for t, _, _ in rows if t is not None}
    gaps = max(given) - min(given) + 1 - len(given) if given else 0
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(marked, marked[1:], strict=False)]
    cost, edits, lines = search(marked)
    counts = [sum(f == kind for _, _, f in marked) for kind in ("blank", "duplicate", "truncated")]
    return gaps, *counts, sum(p not in ("su", "ua", "au") for p in pairs), cost, edits, hashlib.sha256(lines.encode()).hexdigest()


def report(spark, rows):
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int, audit string").repartition(5)
    found = repair.repair_report(df, repair.audit(df)).collect()
    assert len(found) == len({r["conv_id"] for r in found})
    return {r["conv_id"]: tuple(r)[1:] for r in found}


def test_repairs_equal_a_search_over_all_edits(spark):
    rng, rows = random.Random(5), []
    for conv in [None, *range(300)]:
        for turn in range(rng.randrange(1, 12)):
            role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None, ""])
            text = rng.choice(["Yes.", "No!\n", "Why?", "cut off", "", " \t", None, f"Word {rng.random()}.", f"é {rng.random()}"])
            row = (conv, rng.choice([turn, turn, turn, None, turn + 5]), role, text, 1, "x")
            rows += [row] * rng.choice([1, 1, 1, 2])
    wanted = {}
    for conv, turn, role, text, *_ in rows:
        wanted.setdefault(conv, []).append((turn, role, text))
    assert report(spark, rows) == {conv: expected(turns) for conv, turns in wanted.items()}


def test_a_long_conversation_and_an_empty_table(spark):
    rows = [(7, t, ("user", "assistant")[t % 2], f"Turn {t}.", 1, "x") for t in range(30_000) if t % 1000]
    gaps, _, _, _, illegal, cost, audit, _ = report(spark, rows)[7]
    assert (gaps, illegal) == (29, 29)
    assert re.fullmatch("[DKIR]+", audit) and cost == 3 * audit.count("I") + 4 * audit.count("D") + 3 * audit.count("R")
    assert report(spark, []) == {}
