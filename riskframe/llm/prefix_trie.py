"""The tree of shared beginnings of conversations.

Each distinct sequence of first turns is a node.  Conversations are dealt into
shards of bounded size.  A shard keeps vertical bitmaps: for each (position,
turn) the set of its conversations with that turn there, and for each length
the set of conversations that end there.  Starting from all conversations,
depth first, a node's set meets the posting of the next turn of its smallest
member: that is a child, and its bits are done.  Set sizes are member counts.

Nodes of different shards are the same if their turns are, so a digest of the
turns merges them.  Sums over subtrees count each node where its smallest
member lies, since that shard holds the whole path above it; running sums over
the shard's nodes in depth-first order then give its part of every subtree.

A beginning that very many conversations share is one row for each shard.  Only
digests of turns travel, never texts; one conversation's digests lie in one
task.  Null roles and texts count as empty, rows with a null conversation take
no part, turns of equal order are taken by their digests, and a repeated row is
a further turn.  Without conversations there is no node.
"""

from __future__ import annotations

from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.storage import stored

SHARD_TURNS = 20_000
ROOT = b"\0" * 16

LOCAL = ("shard long, nth int, node binary, depth int, size long, first_conv long, members long, childless boolean, "
         "ends array<long>")
SUMS = "node binary, depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved long"


class Trie(NamedTuple):
    """``nodes``: node (digest), depth, conv_id (smallest member), parent_conv_id, n_convs, n_children, n_leaves and
    saved (bytes of turns that members share, over the subtree).  ``ends``: node, conv_id of each conversation's last turn."""

    nodes: DataFrame
    ends: DataFrame


def shard_nodes(table: pa.Table) -> pa.Table:
    """The tree of one shard's turns (shard, conv_id, turn, digest, size), depth first."""
    table = table.sort_by([("conv_id", "ascending")])
    conversations, first, count = np.unique(table["conv_id"].to_numpy(), return_index=True, return_counts=True)
    names = conversations.tolist()
    turns, lengths, postings, sizes = [], {}, {}, {}
    for bit, (start, n) in enumerate(zip(first.tolist(), count.tolist())):
        own = [row for row in table.slice(start, n).select(["turn", "digest", "size"]).to_pylist() if row["digest"] is not None]
        own.sort(key=lambda row: (row["turn"] is not None, row["turn"], row["digest"]))
        turns.append([row["digest"] for row in own])
        lengths[len(own)] = lengths.get(len(own), 0) | 1 << bit
        for position, row in enumerate(own):
            place = position, row["digest"]
            postings[place] = postings.get(place, 0) | 1 << bit
            sizes[row["digest"]] = row["size"]

    found = []
    stack = [(ROOT, 0, 0, (1 << len(names)) - 1)]
    while stack:
        node, depth, size, members = stack.pop()
        ended = members & lengths.get(depth, 0)
        rest, children = members ^ ended, []
        while rest:
            turn = turns[(rest & -rest).bit_length() - 1][depth]
            child = rest & postings[depth, turn]
            rest ^= child
            children.append((blake2b(node + turn, digest_size=16).digest(), depth + 1, sizes[turn], child))
        ends = []
        while ended:
            ends.append(names[(ended & -ended).bit_length() - 1])
            ended &= ended - 1
        found.append((node, depth, size, names[(members & -members).bit_length() - 1], members.bit_count(), not children, ends))
        stack.extend(children)
    shard = table["shard"][0].as_py()
    columns = [[shard] * len(found), range(len(found)), *zip(*found)]
    types = [pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.int64())]
    return pa.table([pa.array(values, kind) for values, kind in zip(columns, types)],
                    ["shard", "nth", "node", "depth", "size", "first_conv", "members", "childless", "ends"])


def shard_sums(table: pa.Table) -> pa.Table:
    """The shard's part of each of its nodes' children, and of the leaves and shared bytes below."""
    table = table.sort_by("nth")
    depth, first = table["depth"].to_numpy(), table["conv_id"].to_numpy()
    own = table["first_conv"].to_numpy() == first  # the smallest member of all lies here
    shared = np.where(own, (table["n_convs"].to_numpy() - 1) * table["size"].to_numpy(), 0)
    leaves = np.where(own & table["leaf"].to_numpy(zero_copy_only=False), 1, 0)
    # Depth first, a subtree ends before the next node that is no deeper than its top.
    parent, end = np.full(len(depth), -1), np.full(len(depth), len(depth))
    path: list[int] = []
    for i, level in enumerate(depth.tolist()):
        while len(path) > level:
            end[path.pop()] = i
        if path:
            parent[i] = path[-1]
        path.append(i)
    children = np.bincount(parent[own & (parent >= 0)], minlength=len(depth))

    def below(values: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(values))
        return total[end] - total[:-1]

    return pa.table({
        "node": table["node"], "depth": table["depth"], "conv_id": table["conv_id"],
        "parent_conv_id": pa.array(first[parent], mask=parent < 0), "n_convs": table["n_convs"],
        "n_children": children.astype(np.int64), "n_leaves": below(leaves).astype(np.int64), "saved": below(shared).astype(np.int64)})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The tree over ``turns`` (conv_id, turn, role, text), ordered by turn with nulls first.

    ``conversations`` (conv_id) adds those that may have no turn at all; they end at the root.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    whole = F.concat_ws(":", F.length(role).cast("string"), role, text)
    digest = F.substring(F.unhex(F.sha2(whole.cast("binary"), 256)), 1, 16)
    narrow = turns.select("conv_id", "turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    if conversations is not None:
        narrow = narrow.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    narrow = narrow.where("conv_id is not null")
    shards = 1 + narrow.count() // SHARD_TURNS
    dealt = narrow.select(F.pmod(F.xxhash64("conv_id"), F.lit(shards)).alias("shard"), "*")
    local = stored(dealt.groupBy("shard").applyInArrow(shard_nodes, LOCAL), "shard-nodes")

    merged = local.groupBy("node").agg(
        F.min("first_conv").alias("conv_id"), F.sum("members").alias("n_convs"), F.every("childless").alias("leaf"))
    parts = local.drop("ends", "childless", "members").join(merged, "node").groupBy("shard").applyInArrow(shard_sums, SUMS)
    nodes = parts.groupBy("node").agg(
        *[F.first(c).alias(c) for c in ("depth", "conv_id", "parent_conv_id", "n_convs")],
        *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved")])
    return Trie(nodes, local.select("node", F.explode("ends").alias("conv_id")))
