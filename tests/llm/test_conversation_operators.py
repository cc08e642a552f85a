"""Conversation trie and repair against brute force.  All turns are made up for these tests."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from cardlake.llm.conversation_repair import apply_edits, cheapest_edits, faults, repair_conversations
from cardlake.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth string, parent string"


def frame(spark, rows):
    """Turns with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(*row, "x", "y", "z") for row in rows], SCHEMA)


def by_conversation(rows):
    found = defaultdict(list)
    for conv, turn, role, text in rows:
        found[conv].append((turn is not None, turn or 0, role, text))
    return {c: [(t if known else None, r, x) for known, t, r, x in sorted(turns)] for c, turns in found.items()}


@pytest.fixture(scope="module")
def turns():
    """Openings of all lengths, equal conversations, one long one, odd roles, white space and missing numbers."""
    rng = random.Random(3)
    rows = []
    for conv in range(120):
        base = rng.randrange(4)
        shared = rng.randrange(12)
        for turn in range(rng.choice([0, 1, 2, 3, 5, 8, 9, 13])):
            said = f"line {base} {turn}" if turn < shared else f"own {rng.randrange(3)}\n{turn}  é."
            rows.append((conv, turn, ("user", "assistant")[turn % 2], said))
    rows += [(200 + k, turn, "user", "all the same") for k in range(70) for turn in range(6)]
    rows += [(300, turn, "user", f"long {turn}") for turn in range(700)]
    rows += [(301, None, "", ""), (301, 4, "system", "\x0b"), (301, 4, "system", "\x0b"), (302, 0, "a", "b:c"), (303, 0, "a:b", "c")]
    rng.shuffle(rows)
    return rows


def trie_by_hand(conversations):
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    below = {path: [0, 0] for path in members}
    children = defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, convs in members.items():
        saved = (len(convs) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        for depth in range(len(path) + 1):
            below[path[:depth]][0] += path not in children
            below[path[:depth]][1] += saved
    rows = set()
    for path, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(path))
        rows.add((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), children[path] if path in children else 0,
                  *below[path], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("block_turns", [1, 4])
def test_trie_equals_brute_force(spark, turns, block_turns):
    conversations = {c: [(r, x) for _, r, x in rows] for c, rows in by_conversation(turns).items()}
    conversations |= {c: [] for c in (-5, 119, 1000) if c not in conversations}
    every = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = conversation_trie(frame(spark, turns), every, block_turns).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == trie_by_hand(conversations)


def test_trie_counts_nulls_as_empty_and_takes_empty_tables(spark):
    rows = [(1, 0, None, None), (2, 0, "", ""), (None, 0, "user", "lost")]
    found = {(r.conv_id, r.depth): r.n_convs for r in conversation_trie(frame(spark, rows)).collect()}
    assert found == {(1, 0): 2, (1, 1): 2}
    assert conversation_trie(frame(spark, [])).count() == 0


def edits_by_search(roles, found):
    """Cost and letters of the best edits, by trying partial edit lists in order of cost and alphabet."""
    heap = [(0, "", 0, "")]
    while True:
        cost, audit, at, written = heapq.heappop(heap)
        if at == len(roles) and re.fullmatch("(s?(ua)+)?", written):
            return cost, audit
        if not re.fullmatch("s?(ua)*u?", written):
            continue
        for role in "ua":
            heapq.heappush(heap, (cost + 3, audit + "I", at, written + role))
        if at < len(roles):
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, written))
            if found[at] not in ("blank", "duplicate"):
                extra = 3 if found[at] else 0
                heapq.heappush(heap, (cost + extra, audit + "K", at + 1, written + (roles[at][:1] or "?")))
                for role in "ua":
                    heapq.heappush(heap, (cost + extra + 3, audit + "R", at + 1, written + role))


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    rng = random.Random(8)
    for _ in range(400):
        roles = [rng.choice(["user", "assistant", "system", "tool", ""]) for _ in range(rng.randrange(6))]
        found = [rng.choice([None, None, None, "blank", "duplicate", "truncated"]) for _ in roles]
        cost, audit = cheapest_edits(roles, found)
        assert (cost, audit) == edits_by_search(roles, found)
        repaired = "".join(role[:1] for role, _ in apply_edits([(r, "") for r in roles], audit))
        assert re.fullmatch("(s?(ua)+)?", repaired)


def test_faults_count_once():
    turns = [("user", "Hi."), ("user", " \n"), ("user", "Hi."), ("assistant", "Hi. \x0b"), ("assistant", "cut"), ("assistant", "cut")]
    assert faults(turns) == [None, "blank", "duplicate", None, "truncated", "duplicate"]


def test_repair_covers_every_conversation(spark, turns):
    every = spark.createDataFrame([(c,) for c in [*range(310), 999]], "conv_id long")
    found = {r.conv_id: r for r in repair_conversations(frame(spark, turns), every).collect()}
    assert set(found) == {*range(310), 999}
    grouped = by_conversation(turns)
    for conv, row in found.items():
        said = [(r, x) for _, r, x in grouped.get(conv, [])]
        numbers = {t for t, _, _ in grouped.get(conv, []) if t is not None}
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert [row.blank, row.duplicate, row.truncated] == [faults(said).count(f) for f in ("blank", "duplicate", "truncated")]
        assert (row.cost, row.audit) == cheapest_edits([r for r, _ in said], faults(said))
        assert re.fullmatch("(s?(ua)+)?", "".join(t.role[:1] for t in row.repaired))
    assert (found[999].cost, found[999].audit, found[999].repaired) == (0, "", [])


def test_repair_takes_nulls_and_empty_tables(spark):
    row = repair_conversations(frame(spark, [(1, None, None, None), (1, None, "user", None), (None, 1, "user", "x")])).collect()
    assert [(r.conv_id, r.gaps, r.blank, r.audit) for r in row] == [(1, 0, 2, "DD")]
    assert repair_conversations(frame(spark, [])).count() == 0
