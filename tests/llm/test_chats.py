"""Conversation repair against a search over all edits. All turns are made up for the tests."""

import itertools
import re
from hashlib import sha256
from heapq import heappop, heappush

import pytest

from ladderlake.llm.chats import cheapest_edits, conversation_reports, repair_conversations

TURN = "conv_id long, turn long, role string, text string"
PROPER = re.compile("(s?(ua)+)?")


def search(labels):
    """The cheapest edits by trying them in order of cost and letters."""
    todo, seen = [(0, "", 0, "")], set()
    while todo:
        cost, edits, at, roles = heappop(todo)
        if at == len(labels) and PROPER.fullmatch(roles):
            return cost, edits
        if (at, roles) in seen or len(roles) > 2 * len(labels) + 2:
            continue
        seen.add((at, roles))
        for role in "ua":
            heappush(todo, (cost + 2, edits + "I", at, roles + role))
        if at < len(labels):
            label = labels[at]
            cut = label in "SUA?"
            heappush(todo, (cost + 3, edits + "D", at + 1, roles))
            if label != "-":
                if label.lower() in "sua":
                    heappush(todo, (cost + cut, edits + "K", at + 1, roles + label.lower()))
                for role in "ua":
                    heappush(todo, (cost + 2 + cut, edits + "R", at + 1, roles + role))


@pytest.mark.parametrize("length", range(5))
def test_cheapest_edits_equal_a_search(length):
    for labels in itertools.product("suaSUA.?-" if length < 4 else "suA?-", repeat=length):
        assert cheapest_edits("".join(labels)) == search(labels), labels


def test_long_conversations_need_no_long_search():
    assert cheapest_edits("s" + "ua" * 50_000) == (0, "K" * 100_001)
    assert cheapest_edits("u" * 3000) == (3000, "KR" * 1500)


def digest(*lines):
    return sha256("\n".join(lines).encode()).hexdigest()


ROWS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi! "),
    (2, 1, "user", "First."), (2, 1, "user", "First."), (2, 4, "user", "cut off"), (2, 5, "assistant", " \n"), (2, None, "tool", "x."),
    (None, 3, None, None),
]


def test_reports(spark):
    turns = spark.createDataFrame(ROWS, TURN)
    ids = spark.createDataFrame([(1,), (2,), (7,), (7,), (None,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in conversation_reports(turns, ids).collect()}
    assert got[1] == (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hello?", "assistant:Hi! "))
    # In order: tool, user, its copy, the cut user turn, a blank one.
    assert got[2][:5] == (2, 1, 1, 1, 3)
    assert got[2][5:7] == search(".u-U-")
    assert got[7] == (0, 0, 0, 0, 0, 0, "", digest())
    assert got[None] == (0, 1, 0, 0, 0, 3, "D", digest())
    assert len(got) == 4
    assert conversation_reports(turns.limit(0)).count() == 0


def test_repaired_turns(spark):
    rows = [(r[0], r[1], r[2], r[3], 1) for r in ROWS] + [(3, i, "user" if i % 2 else "assistant", f"{i}.", 1) for i in range(1, 900)]
    got = repair_conversations(spark.createDataFrame(rows, TURN + ", edit int")).collect()
    kept = {}
    for r in sorted(got, key=lambda r: (r.conv_id or 0, r.place)):
        assert (r.turn is None and r.text == "") or r.edit != "I"
        if r.edit != "D":
            kept.setdefault(r.conv_id, []).append(r.role[0])
    assert all(PROPER.fullmatch("".join(roles)) for roles in kept.values())
    assert sum(r.edit != "I" for r in got) == len(rows)
    assert [r.text for r in sorted(got, key=lambda r: r.place) if r.conv_id == 3 and r.edit == "K"] == [f"{i}." for i in range(1, 900)]
