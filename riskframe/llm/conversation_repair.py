"""The cheapest edits that give a conversation a proper order of roles.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn.  A turn may be kept (K), given the role of a
user or assistant (R, cost 2), deleted (D, cost 3), or preceded by an empty new
turn (I, cost 2).  Blank turns and repeats of an earlier turn must be deleted;
a turn that breaks off costs 1 more unless it is deleted.  Of equally cheap
edits, those first in the order of the alphabet are taken.

``cheapest`` searches depth first with an explicit stack.  A branch ends when
its cost and the least cost of the remaining turns exceed the best found so
far, or when a better prefix has reached the same turn and phase.  A first
search, cheapest step first, proves the least cost; a second one, in
alphabetical order, finds the first edits of that cost.

Conversations may be of any length.  Turns are sorted over all tasks and cut
into blocks of ``BLOCK`` rows, each block is searched between every pair of
phases, and a chain over the blocks' costs picks the phases to join them by.

Turns are ordered by their number (nulls first), then role and text.  Null
roles and texts count as empty, equal rows as repeats.  Rows with a null
conversation take no part.  An empty table gives empty results.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from riskframe.llm.storage import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
BLOCK = 64
# What the repaired turns so far end with: nothing, a system, a user or an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
CLOSING = {EMPTY: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}  # new turns that make the end a proper one
KEEP, REROLE, DELETE, INSERT = 0, 2, 3, 2

# One sign for each turn: the first letter of its role (o for others), a capital if it breaks off, - if it must go.
MUST_GO = "-"


def least_costs(signs: str) -> list[int]:
    """For each turn, a bound on the cost of it and all that follow.

    Every turn costs its cheapest edit.  In a run of user and assistant turns,
    two neighbours of one role need an edit more; one edit mends two such pairs.
    """
    bounds, total, pairs, later = [0], 0, 0, ""
    for sign in reversed(signs):
        role = sign.lower()
        if sign == MUST_GO:
            total += DELETE
        elif role in "ua":
            pairs += role == later
            total += sign != role
            later = role
        else:
            total += (role == "o") * REROLE + (sign != role) + (pairs + 1) // 2 * REROLE
            pairs, later = 0, ""
        bounds.append(total + (pairs + 1) // 2 * REROLE)
    return bounds[::-1]


def cheapest(signs: str, start: int, end: int) -> tuple[int, str] | None:
    """Least cost of the edits from phase ``start`` to ``end``, and the first such edits; None if there are none."""
    bounds = least_costs(signs)
    best: tuple[int, str] | None = None
    for alphabetical in (False, True):
        if alphabetical:
            if best is None:
                return None
            best = best[0], "~"  # after all edits of this cost
        reached: dict[tuple[int, int], tuple[int, str]] = {}
        stack = [(0, "", 0, start)]
        while stack:
            cost, edits, turn, phase = stack.pop()
            if end < phase and end in (EMPTY, SYSTEM):
                continue  # turns of users and assistants stay
            label = cost, edits if alphabetical else ""
            if best and (cost + bounds[turn], label[1]) >= best or reached.get((turn, phase), (cost + 1,)) <= label:
                continue
            reached[turn, phase] = label
            if turn == len(signs):
                if phase == end:
                    best = label
                continue
            sign = signs[turn]
            following = ASSISTANT if phase == USER else USER
            steps = [(cost + DELETE, edits + "D", turn + 1, phase), (cost + INSERT, edits + "I", turn, following)]
            if sign != MUST_GO:
                role = sign.lower()
                broken = sign != role
                if role == "ua"[following - USER]:
                    steps.append((cost + KEEP + broken, edits + "K", turn + 1, following))
                elif role == "s" and phase == EMPTY:
                    steps.append((cost + KEEP + broken, edits + "K", turn + 1, SYSTEM))
                steps.append((cost + REROLE + broken, edits + "R", turn + 1, following))
            # The last step is taken first.
            stack.extend(reversed(steps) if alphabetical else sorted(steps, key=lambda step: -step[0] - bounds[step[2]]))
    return best


@lru_cache(1 << 16)
def routes(signs: str) -> list[dict]:
    """The cheapest edits of a block between any two phases, in the order of the alphabet for each first phase."""
    found = [(start, edits[1], end, edits[0]) for start in range(4) for end in range(4)
             if (edits := cheapest(signs, start, end))]
    return [{"start": start, "end": end, "cost": cost, "edits": edits} for start, edits, end, cost in sorted(found)]


def chain(blocks: list[dict]) -> dict:
    """Least cost of a whole conversation and the route taken in each of its blocks.

    ``blocks`` hold the costs of their routes, still in alphabetical order.  Two
    routes of a block differ before its last turn ends, so the earliest
    difference between two ways through the conversation decides their order.
    """
    after = {phase: len(new) * INSERT for phase, new in CLOSING.items()}
    picks = []
    for block in reversed(blocks):
        before, pick = {}, {}
        for nth, route in enumerate(block["routes"]):
            cost = route["cost"] + after.get(route["end"], 1 << 60)
            if cost < before.get(route["start"], 1 << 60):
                before[route["start"]], pick[route["start"]] = cost, nth
        after = before
        picks.append(pick)
    phase, taken = EMPTY, []
    for block, pick in zip(blocks, reversed(picks)):
        taken.append({"block": block["block"], "nth": pick[phase]})
        phase = block["routes"][pick[phase]]["end"]
    pairs = zip(blocks, blocks[1:])
    return {"cost": after[EMPTY], "closing": CLOSING[phase], "taken": taken,
            "illegal": sum(block["illegal"] for block in blocks) + sum(illegal_pairs(one["last"] + two["first"]) for one, two in pairs)}


def illegal_pairs(roles: str) -> int:
    """Neighbouring first letters of roles that no proper conversation has."""
    return sum(one + two not in ("su", "ua", "au") for one, two in zip(roles, roles[1:]))


def steps(edits: str, end: int) -> list[dict]:
    """For each edit: the place in its block of the turn it is made at (or before), and the turn's new role, if any.

    Users and assistants alternate, so the phase at the end gives the roles of all before.
    """
    phase, nth, out = end, len(edits) - edits.count("I"), []
    for edit in reversed(edits):
        nth -= edit != "I"
        out.append({"nth": nth, "edit": edit, "role": ROLES[phase] if edit in "IR" else None})
        if edit != "D":
            phase = ASSISTANT if phase == USER else USER
    return out[::-1]


ROUTE = "start: int, end: int, cost: bigint"
SEARCHED = f"struct<routes: array<struct<{ROUTE}, edits: string>>, illegal: bigint>"
CHAINED = "struct<cost: bigint, closing: string, taken: array<struct<block: bigint, nth: int>>, illegal: bigint>"
STEPS = "array<struct<nth: int, edit: string, role: string>>"


def search_blocks(roles: pa.Array, signs: pa.Array) -> pa.Array:
    return pa.array([{"routes": routes(s), "illegal": illegal_pairs(r)} for r, s in zip(roles.to_pylist(), signs.to_pylist())])


def chain_blocks(conversations: pa.Array) -> pa.Array:
    return pa.array([chain(blocks) for blocks in conversations.to_pylist()])


def edit_steps(edits: pa.Array, ends: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("nth", pa.int32()), ("edit", pa.string()), ("role", pa.string())]))
    return pa.array([steps(each, end) for each, end in zip(edits.to_pylist(), ends.to_pylist())], kind)


class Repair(NamedTuple):
    """``turns``: conv_id, place, step, edit, role and text of every turn that stays or is new, ordered by place and step.
    ``conversations``: conv_id, turns found blank, duplicate and truncated, illegal pairs of roles, cost and audit (edits)."""

    turns: DataFrame
    conversations: DataFrame


def marked(turns: DataFrame) -> DataFrame:
    """Each placed turn's role letter, fault (the first that holds) and sign."""
    said = F.rtrim("text", F.lit(WHITE_SPACE))
    letter = F.left("role", F.lit(1))
    words = F.sha2(F.concat_ws(":", F.length("role").cast("string"), "role", "text").cast("binary"), 256)
    read = turns.select(
        "conv_id", "place", words.alias("words"), F.when(letter.isin("s", "u", "a"), letter).otherwise("o").alias("letter"),
        F.when(said == "", "blank").when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated").alias("fault"))
    firsts = read.groupBy("conv_id", "words").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    known = F.col("new").isNull() & ~F.col("fault").eqNullSafe("blank")
    faulty = read.join(firsts, "place", "left").withColumn("fault", F.when(known, "duplicate").otherwise(F.col("fault")))
    sign = (F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(F.col("fault") == "truncated", F.upper("letter"))
            .otherwise(F.col("letter")))
    return faulty.select("conv_id", "place", "letter", "fault", sign.alias("sign"))


def repair(conversations: DataFrame) -> Repair:
    """Repair the turns (conv_id, turn, role, text) of every conversation."""
    search, join_blocks, walk = arrow_udf(search_blocks, SEARCHED), arrow_udf(chain_blocks, CHAINED), arrow_udf(edit_steps, STEPS)
    order = ["conv_id", "turn", "role", "text"]
    named = conversations.where("conv_id is not null").select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    # Ids grow from one range of the order to the next, so they place all turns.
    turns = stored(named.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("place", F.monotonically_increasing_id()), "ordered-turns")

    rows = F.sort_array(F.collect_list(F.struct("place", "letter", "sign")))
    faults = ("blank", "duplicate", "truncated")
    blocks = (marked(turns).groupBy("conv_id", F.floor(F.col("place") / BLOCK).alias("block"))
              .agg(rows.alias("rows"), *[F.count_if(F.col("fault") == fault).alias(fault) for fault in faults])
              .withColumn("letters", F.array_join("rows.letter", "")))
    searched = search("letters", F.array_join("rows.sign", ""))
    blocks = stored(blocks.select(
        "conv_id", "block", F.col("rows.place").alias("places"), *faults, F.left("letters", F.lit(1)).alias("first"),
        F.right("letters", F.lit(1)).alias("last"), searched.alias("searched")).select("*", "searched.*").drop("searched"), "searched-blocks")

    costs = F.transform("routes", lambda r: F.struct(r["start"].alias("start"), r["end"].alias("end"), r["cost"].alias("cost")))
    chained = stored(
        blocks.groupBy("conv_id").agg(
            F.sort_array(F.collect_list(F.struct("block", "first", "last", "illegal", costs.alias("routes")))).alias("blocks"),
            *[F.sum(fault).alias(fault) for fault in faults])
        .select("conv_id", *faults, join_blocks("blocks").alias("chain")), "chained-blocks")
    picked = (chained.select("conv_id", F.inline("chain.taken")).join(blocks, ["conv_id", "block"])
              .select("conv_id", "block", "places", F.element_at("routes", F.col("nth") + 1).alias("route")))
    edits = picked.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("block", "route.edits"))).alias("parts"))
    summary = chained.join(edits, "conv_id").select(
        "conv_id", *faults, "chain.illegal", "chain.cost",
        F.concat(F.array_join("parts.edits", ""), "chain.closing").alias("audit"))

    made = picked.select("conv_id", "places", F.posexplode(walk("route.edits", "route.end")).alias("step", "made")).select(
        "conv_id", F.element_at("places", F.col("made.nth") + 1).alias("place"), "step", "made.edit", F.col("made.role").alias("given"))
    closing = chained.select("conv_id", F.posexplode(walk("chain.closing", F.lit(ASSISTANT))).alias("step", "made")).select(
        "conv_id", F.lit(2**63 - 1).alias("place"), "step", "made.edit", F.col("made.role").alias("given"))
    new = made.where("edit = 'I'").unionByName(closing).select(
        "conv_id", "place", "step", "edit", F.col("given").alias("role"), F.lit("").alias("text"))
    stay = made.where("edit in ('K', 'R')").drop("conv_id").join(turns, "place").select(
        "conv_id", "place", "step", "edit", F.coalesce("given", "role").alias("role"), "text")
    return Repair(stay.unionByName(new), summary)
