"""Repair and shared beginnings of conversations against plain versions.  All turns are made up for the tests."""

from __future__ import annotations

import itertools
import random

import pytest

from riskframe.llm import conversation_repair, prefix_trie
from riskframe.llm.conversation_repair import ASSISTANT, EMPTY, cheapest, repair

TURNS = "conv_id long, turn long, role string, text string, place string, cost int"


def all_edits(signs, edits="", cost=0, phase="", new=0):
    """(cost, edits) of every way to repair the signs with at most two new turns in a row."""
    user = phase != "u"
    if new < 2:
        yield from all_edits(signs, edits + "I", cost + 2, "u" if user else "a", new + 1)
    if not signs:
        if phase in ("", "a"):
            yield cost, edits
        return
    sign, rest = signs[0], signs[1:]
    yield from all_edits(rest, edits + "D", cost + 3, phase)
    if sign != "-":
        broken = sign.isupper()
        if sign.lower() == ("u" if user else "a") or sign.lower() == "s" and phase == "":
            yield from all_edits(rest, edits + "K", cost + broken, sign.lower())
        yield from all_edits(rest, edits + "R", cost + 2 + broken, "u" if user else "a")


def test_search_finds_the_first_cheapest_edits():
    for signs in itertools.chain.from_iterable(itertools.product("uaosUS-", repeat=n) for n in range(4)):
        ways = [found for end, closing in ((EMPTY, ""), (ASSISTANT, ""), (2, "I"), (1, "II"))
                if (way := cheapest(signs := "".join(signs), EMPTY, end)) for found in [(way[0] + 2 * len(closing), way[1] + closing)]]
        assert min(ways) == min(all_edits(signs)), signs


def test_repairs_are_proper_and_keep_the_rest(spark):
    rows = [(1, 0, "user", "Hi.", "x", 1), (1, 1, "user", "Are you there?", "x", 1), (1, 2, "assistant", "Yes", "x", 1),
            (1, 3, "assistant", " \n", "x", 1), (2, None, "system", "Be brief.", "x", 1), (2, 0, "user", "Why?", "x", 1),
            (2, 0, "user", "Why?", "x", 1), (2, 1, "tool", "So.", "x", 1), (3, 5, None, None, "x", 1), (None, 1, "user", "Lost.", "x", 1)]
    found = repair(spark.createDataFrame(rows, TURNS))
    turns = {}
    for r in found.turns.orderBy("conv_id", "place", "step").collect():
        turns.setdefault(r["conv_id"], []).append((r["edit"], r["role"], r["text"]))
    assert turns == {
        1: [("K", "user", "Hi."), ("I", "assistant", ""), ("K", "user", "Are you there?"), ("K", "assistant", "Yes")],
        2: [("K", "system", "Be brief."), ("K", "user", "Why?"), ("R", "assistant", "So.")]}
    assert {r["conv_id"]: tuple(r)[1:] for r in found.conversations.collect()} == {
        1: (1, 0, 1, 2, 6, "KIKKD"), 2: (0, 1, 0, 2, 5, "KKDR"), 3: (1, 0, 0, 0, 3, "D")}


@pytest.mark.parametrize("block", [3, 64])
def test_long_conversations_are_joined_from_blocks(spark, monkeypatch, block):
    random.seed(2)
    rows = [(c, t, random.choice(["user", "assistant", "assistant", "system"]), random.choice([f"{t}.", f"{t}.", f"{t}", "", "again."]), "", 0)
            for c in range(20) for t in range(random.choice([1, 5, 30]))]
    monkeypatch.setattr(conversation_repair, "BLOCK", block)
    found = {r["conv_id"]: (r["cost"], r["audit"]) for r in repair(spark.createDataFrame(rows, TURNS)).conversations.collect()}
    for c, turns in itertools.groupby(rows, key=lambda row: row[0]):
        seen, signs = set(), ""
        for _, _, role, text, *_ in turns:
            letter = role[0]
            signs += "-" if not text or (role, text) in seen else letter if text[-1] == "." else letter.upper()
            seen.add((role, text))
        ends = ((EMPTY, ""), (ASSISTANT, ""), (2, "I"), (1, "II"))
        assert found[c] == min((way[0] + 2 * len(new), way[1] + new) for end, new in ends if (way := cheapest(signs, EMPTY, end)))


def test_no_conversations(spark):
    empty = spark.createDataFrame([], TURNS)
    found = repair(empty)
    assert found.turns.count() == found.conversations.count() == 0
    assert prefix_trie.prefix_trie(empty).nodes.count() == 0


@pytest.mark.parametrize("shard", [5, 20_000])
def test_nodes_hold_every_shared_beginning(spark, monkeypatch, shard):
    random.seed(3)
    said = [("user", "a"), ("user", "é"), ("u", "sera"), (None, None), ("", "")]
    rows = [(c * 7, t if t else None, *random.choice(said[: t + 2]), "", 0) for c in range(40) for t in range(random.randint(0, 5))]
    rows += [(3, t, "user", "long", "", 0) for t in range(300)]
    rows.append((None, 1, "user", "a", "", 0))
    ids = [c * 7 for c in range(40)] + [3]
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard)
    trie = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(i,) for i in ids], "conv_id long"))

    spoken = {i: tuple((role or "", text or "") for c, _, role, text, *_ in rows if c == i) for i in ids}
    members = {}
    for i, turns in spoken.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(i)
    expected = set()
    for path, own in members.items():
        below = [p for p in members if p[:len(path)] == path]
        expected.add((len(path), min(own), min(members[path[:-1]]) if path else None, len(own),
                      sum(len(p) == len(path) + 1 for p in below), sum(all(q[:-1] != p for q in members if q) for p in below),
                      sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)))
    assert {tuple(r)[1:] for r in trie.nodes.collect()} == expected
    depths = {r["node"]: r["depth"] for r in trie.nodes.collect()}
    assert {r["conv_id"]: depths[r["node"]] for r in trie.ends.collect()} == {i: len(turns) for i, turns in spoken.items()}
