"""Conversation repairs against a search over all edits. All turns are made up for the tests."""

import heapq
import random
import re

import pytest

from flightrisk.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn int, role string, text string, place int, part string"
STARTED, WHOLE = re.compile(r"(s?(ua)*u?)\Z"), re.compile(r"(s?(ua)+)?\Z")


def cheapest(turns):
    """Cost, edits and lines of the best repair of (role, text, fault), by uniform-cost search."""
    heap, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, lines = heapq.heappop(heap)
        if at == len(turns) and WHOLE.match(roles):
            return cost, audit, list(lines)
        if (at, roles[-1:]) in seen:
            continue
        seen.add((at, roles[-1:]))
        steps = [(3, "I", at, role, "") for role in ("user", "assistant")]
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, roles, lines))
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault == "truncated" else 0
                steps += [(extra, "K", at + 1, role, text)]
                steps += [(extra + 3, "R", at + 1, other, text) for other in ("user", "assistant")]
        for more, edit, then, role, text in steps:
            if STARTED.match(roles + role[:1]):
                heapq.heappush(heap, (cost + more, audit + edit, then, roles + role[:1], (*lines, (role, text))))


def faults(rows):
    """(role, text, fault) of one conversation's rows in order."""
    out, said = [], set()
    for _, role, text in rows:
        bare = text.strip(" \t\n\v\f\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in said else "" if bare[-1] in ".!?" else "truncated"
        said.add((role, text))
        out.append((role, text, fault))
    return out


@pytest.mark.parametrize("block", [1024, 2])
def test_repairs_are_the_cheapest(spark, block, monkeypatch):
    monkeypatch.setattr(repair, "BLOCK", block)
    rng = random.Random(1)
    rows = []
    for conv_id in range(120):
        for turn in range(rng.randrange(1, 10)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            text = rng.choice(["Yes.", "No!", f"{turn}?", f"cut {turn}", "", " \n", None, "Wait. \t"])
            rows.append((conv_id, rng.choice([turn, turn, turn + 3, None]), role, text, 1, "x"))
    rows += [(None, 0, "user", "Hi.", 1, "x")]
    report, turns = repair.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3))
    lines = {}
    for r in sorted(turns.collect(), key=lambda r: (r.conv_id, r.place, r.part)):
        lines.setdefault(r.conv_id, []).append((r.role, r.text))
    found = {r.conv_id: r for r in report.collect()}
    assert set(found) == set(range(120))
    for conv_id, r in found.items():
        own = [(t, a if a is not None else " ", b if b is not None else " ") for i, t, a, b, *_ in rows if i == conv_id]
        judged = faults(sorted(own, key=lambda x: (x[0] is not None, x[0] or 0, x[1], x[2])))
        assert (r.cost, r.audit, lines.get(conv_id, [])) == cheapest(judged)
        assert [r.blank, r.duplicate, r.truncated] == [sum(f == k for *_, f in judged) for k in ("blank", "duplicate", "truncated")]
        assert r.illegal == sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
        numbers = {t for t, *_ in own if t is not None}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_long_and_empty_conversations(spark):
    rows = [(7, k, "ua"[k % 2], f"{k}.", 0, "") for k in range(5001)]
    report, turns = repair.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert tuple(report.first())[1:7] == (0, 0, 0, 0, 0, 3) and turns.count() == 5002
    report, turns = repair.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.count() == turns.count() == 0
