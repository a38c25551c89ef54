"""Conversation repair against a plain search; all turns are made up for the tests."""

import heapq
import random
import re
import time

import pytest

from forkyard.llm import conversation_repair as cr


def _cheapest(rows):
    """Least cost and alphabetically first edits by trying edits in order of cost, then of letters."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, audit, at, roles = heapq.heappop(queue)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if (at, roles) in done or len(roles) > len(rows) + 3:
            continue
        done.add((at, roles))
        for role in "ua":
            heapq.heappush(queue, (cost + 5, audit + "I", at, roles + role))
        if at < len(rows):
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, roles))
            if rows[at] != "-":
                extra = 5 * rows[at].isupper()
                heapq.heappush(queue, (cost + extra, audit + "K", at + 1, roles + rows[at].lower()))
                for role in "ua":
                    heapq.heappush(queue, (cost + 1 + extra, audit + "R", at + 1, roles + role))


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(3)
    cases = ["", "u", "ua", "sua", "aU", "s", "-", "uu", "x", "S", "ss"]
    cases += ["".join(rng.choice("suauauxSUA-") for _ in range(rng.randint(1, 6))) for _ in range(250)]
    for rows in cases:
        assert cr.cheapest_edits(rows) == _cheapest(rows), rows


def test_long_conversations_take_time_in_proportion():
    rng = random.Random(1)
    started = time.monotonic()
    cost, audit = cr.cheapest_edits("".join(rng.choice("uauaxSUA-") for _ in range(30_000)))
    assert time.monotonic() - started < 30 and len(audit) >= 30_000 and cost > 0


ROWS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Good day."),
    (2, 3, "user", "One."), (2, 3, "user", "One."), (2, 6, "assistant", "Two"), (2, None, "user", " \t"),
    (3, None, None, None),
    (None, 0, "user", "A."), (None, 1, "bot", "B!"),
]


@pytest.fixture(scope="module")
def repaired(spark):
    table = spark.createDataFrame([(*r, "x") for r in ROWS], "conv_id long, turn int, role string, text string, cost string")
    return {r.conv_id: r for r in cr.repair_conversations(table.repartition(3)).collect()}


def test_counts_and_repaired_turns(repaired):
    assert [tuple(t) for t in repaired[1].repaired] == [r[2:] for r in ROWS[:3]]
    assert tuple(repaired[1])[1:8] == (0, 0, 0, 0, 0, 0, "KKK")
    # Blank first, as its turn is null; "Two" is incomplete, and deleting both rows is cheaper than keeping it.
    assert tuple(repaired[2])[1:8] == (2, 1, 1, 1, 2, 8, "DDDD")
    assert repaired[2].repaired == []
    assert tuple(repaired[3])[1:8] == (0, 1, 0, 0, 0, 2, "D")
    assert [tuple(t) for t in repaired[None].repaired] == [("user", "A."), ("assistant", "B!")]
    assert repaired[None].audit == "KR"


def test_one_long_conversation_and_an_empty_table(spark):
    rows = [(7, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(25_000)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    [found] = cr.repair_conversations(table).collect()
    assert found.audit == "K" * 25_000 and found.cost == 0 and found.repaired[-1].text == "Turn 24999."
    assert cr.repair_conversations(table.limit(0)).count() == 0
