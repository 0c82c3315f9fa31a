"""Conversations, all made up for these tests, against plain-Python versions of the operators."""

import hashlib
import itertools
import random
from collections import defaultdict

import pytest

from tickwise.llm import conversation_repair
from tickwise.llm.conversation_repair import repair_report, repaired_turns
from tickwise.llm.prefix_trie import prefix_trie, subtree_totals

TURNS = "conv_id long, turn long, role string, text string, n_convs string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def conversations():
    """Few distinct turns, so that many conversations begin alike; some turns have no number, role or text."""
    pick = random.Random(7)
    rows = []
    for conv_id in range(60):
        for turn in range(pick.randrange(0, 7)):
            role = pick.choice(["user", "user", "assistant", "assistant", "system", None])
            rows.append((conv_id, turn if turn or conv_id % 4 else None, role, pick.choice(["Yes.", "No", " ", "Why?", None]), "clash"))
    return rows + [(99, 0, "user", "long " * 5000 + ".", "clash"), (None, 0, "user", "lost.", "clash")]


def in_order(rows):
    found = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            found[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv_id: [turn[2:] for turn in sorted(turns)] for conv_id, turns in found.items()}


def test_subtree_totals_of_random_forests():
    pick = random.Random(1)
    for n in [0, 1, 2, *range(3, 60)]:
        parent = [pick.randrange(-1, i) if i else -1 for i in range(n)]
        values = [(pick.randrange(9), 1) for _ in range(n)]
        want = [list(value) for value in values]
        for i in reversed(range(n)):
            if parent[i] >= 0:
                want[parent[i]] = [a + b for a, b in zip(want[parent[i]], want[i], strict=True)]
        assert subtree_totals(parent, values) == want


@pytest.mark.parametrize("band_bits", [12, 1])
def test_prefix_trie_matches_brute_force(spark, conversations, monkeypatch, band_bits):
    monkeypatch.setattr("tickwise.llm.prefix_trie.BAND_BITS", band_bits)
    known = spark.range(62).withColumnRenamed("id", "conv_id")
    rows = [row for row in conversations if row[0] is not None and row[0] < 62]
    ordered = {conv_id: in_order(rows).get(conv_id, []) for conv_id in range(62)}
    members = defaultdict(list)
    for conv_id, turns in ordered.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    want = {}
    for node, inside in members.items():
        below = [other for other in members if other[: len(node)] == node]
        want[min(inside), len(node)] = (
            min(members[node[:-1]]) if node else None,
            len(inside),
            sum(len(other) == len(node) + 1 for other in below),
            sum(not any(o[:-1] == other for o in members if o) for other in below),
            sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other),
            sha(",".join(str(c) for c in sorted(inside) if len(ordered[c]) == len(node))),
        )
    nodes = prefix_trie(spark.createDataFrame(rows, TURNS), known).collect()
    assert len(nodes) == len(want) and {(n.conv_id, n.depth): tuple(n)[2:] for n in nodes} == want


def test_no_conversations(spark):
    empty = spark.createDataFrame([], TURNS)
    assert prefix_trie(empty).isEmpty() and repair_report(empty).isEmpty() and repaired_turns(empty).isEmpty()


def cheapest_repair(turns):
    """All edits of a short conversation, tried one by one."""
    faults, seen = [], set()
    for role, text in turns:
        last = text.rstrip()[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None)
        seen.add((role, text))
    best = None
    for edits in itertools.product("DKR", repeat=len(turns)):
        if any(edit != "D" and fault in ("blank", "duplicate") for edit, fault in zip(edits, faults, strict=True)):
            continue
        for gaps in itertools.product(range(3), repeat=len(turns) + 1):
            cost, audit, out = 2 * sum(gaps), "", []

            def follow(out=out):
                return "assistant" if out and out[-1][0][:1] == "u" else "user"

            for gap, edit, fault, (role, text) in zip(gaps, [*edits, ""], [*faults, None], [*turns, ("", "")], strict=True):
                audit += "I" * gap + edit
                out.extend((follow(), "") for _ in range(gap))
                if edit in ("K", "R"):
                    cost += 2 * (edit == "R") + (fault == "truncated")
                    out.append((role if edit == "K" else follow(), text))
                cost += 3 * (edit == "D")
            initials = "".join((role or "?")[0] for role, _ in out)
            pairs = initials.removeprefix("s")
            if pairs == "ua" * (len(pairs) // 2) and (pairs or not initials) and (best is None or (cost, audit) < best[:2]):
                best = (cost, audit, out)
    return best, faults


@pytest.mark.parametrize("kept_bytes", [conversation_repair.KEPT_BYTES, 0])
def test_repairs_are_the_cheapest(spark, conversations, monkeypatch, kept_bytes):
    monkeypatch.setattr(conversation_repair, "KEPT_BYTES", kept_bytes)  # 0: every row waits in the shared folder
    rows = [row for row in conversations if row[0] is None or row[0] < 40 or row[0] == 99]
    rows = [row for row in rows if row[1] is None or row[1] < 4]
    frame = spark.createDataFrame(rows, TURNS)
    report = {row.conv_id: row for row in repair_report(frame, spark.range(120).withColumnRenamed("id", "conv_id")).collect()}
    turns = defaultdict(list)
    for row in repaired_turns(frame).orderBy("conv_id", "position").collect():
        turns[row.conv_id].append((row.role, row.text))
    assert set(report) == set(range(120))
    ordered = in_order(rows)
    for conv_id, row in report.items():
        (cost, audit, repaired), faults = cheapest_repair(ordered.get(conv_id, []))
        assert (row.cost, row.audit, turns[conv_id]) == (cost, audit, repaired)
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert row.repaired_sha256 == sha("\n".join(f"{role}:{text}" for role, text in repaired))


def test_gaps_and_illegal_neighbours(spark):
    rows = [(1, 2, "user", "a.", ""), (1, 2, "user", "b.", ""), (1, 7, "tool", "c.", ""), (1, None, "system", "d.", "")]
    row = repair_report(spark.createDataFrame(rows, TURNS)).first()
    assert (row.gaps, row.illegal) == (4, 2)
