"""Near duplicates: an exact Jaccard join on word shingles.

1. Shingles are counted over the whole corpus in packed parts.  A shingle that
   only one document has can be in no overlap, so a document whose shared
   shingles cannot reach the threshold links with nothing and leaves the join.
2. Equal sets are merged and keep one representative.
3. Two linked sets must share one of their rarest shingles (the prefix).  Each
   prefix shingle and size band is a tile; only sets in one tile can link.
4. A candidate pair is first bounded from above by the differing bits of two
   hashed bitmaps, then its sorted shingles are intersected.

Large groups of copies never give all their pairs.  First each set is compared
with one fellow that shares its smallest hash, then, in rounds, with one set of
each component it meets in a tile.  Tiles that still hold several components
compare all bitmaps between them, so no link between components is lost;
crowded tiles are cut into blocks that meet in separate tasks.

Words are runs of characters other than white space, A-Z lower-cased.  A text
with fewer words than a shingle is one shingle; null and empty texts have none
and link with nothing.  Rows without an id take no part.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from riskframe.llm.components import connected
from riskframe.llm.packed import part_bits, part_edges, squeeze, unsqueeze
from riskframe.llm.storage import stored
from riskframe.llm.words import mix, slices, word_hashes

PERCENT = 75
WIDTH = 5  # bytes of a shingle's hash beyond the part's bits
BITMAP_BITS = 1024
BLOCK = 2000  # sets of a tile compared with another such block at once
_SEEDS = np.array([0x5851F42D4C957F2D, 0x14057B7EF767814F], dtype=np.uint64)


def shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, shingle hash) pairs, ordered by hash."""
    hashes, owner = word_hashes(texts)
    size = np.bincount(owner, minlength=len(texts))
    short = np.flatnonzero((size > 0) & (size < words))
    first = np.searchsorted(owner, short)
    n = max(0, len(hashes) - words + 1)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(words):
        total = mix(total + hashes[i:n + i])
    whole = owner[:n] == owner[words - 1:] if n else np.zeros(0, dtype=bool)
    few = np.zeros(len(short), dtype=np.uint64)
    for i in range(words - 1):
        inside = size[short] > i
        few[inside] = mix(few[inside] + hashes[first[inside] + i])
    total, owner = np.append(total[whole], mix(few + np.uint64(1))), np.append(owner[:n][whole], short)
    order = np.lexsort((owner, total))
    total, owner = total[order], owner[order]
    new = np.ones(len(total), dtype=bool)
    new[1:] = (total[1:] != total[:-1]) | (owner[1:] != owner[:-1])
    return total[new], owner[new]


_PARTS = "part int, slice long, ids binary, sizes binary, shingles binary, owners binary"
_SHARED = "slice long, part int, ids binary, sizes binary, shingles binary, owners binary, spread binary"


def _pack(words: int, bits: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=4 << 20):
            hashes, owner = shingles(batch.column("text"), words)
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64).tobytes()
            # Made from the rows themselves, so a repeated task names its slices alike.
            name = int.from_bytes(hashlib.blake2b(ids, digest_size=8).digest(), "little", signed=True)
            part, edge = part_edges(hashes, bits)
            owner = owner.astype(np.uint16)
            cuts = list(zip(edge[:-1].tolist(), edge[1:].tolist()))
            nothing = [None] * len(cuts)
            sizes = np.bincount(owner, minlength=batch.num_rows).astype(np.int32).tobytes()
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([name % (1 << bits), *part.tolist()], pa.int32()),
                "slice": pa.array([name] * (len(cuts) + 1), pa.int64()),
                "ids": pa.array([ids, *nothing], pa.binary()), "sizes": pa.array([sizes, *nothing], pa.binary()),
                "shingles": pa.array([None, *(squeeze(hashes[a:b], bits, WIDTH) for a, b in cuts)], pa.binary()),
                "owners": pa.array([None, *(owner[a:b].tobytes() for a, b in cuts)], pa.binary())})

    return pack


def _keep_shared(table: pa.Table) -> pa.Table:
    """Of one part, the shingles that several documents have, and in how many (as a rank)."""
    heads = table.filter(pa.compute.is_valid(table["ids"]))
    rows = table.filter(pa.compute.is_valid(table["shingles"]))
    packed = [unsqueeze(x.as_py(), WIDTH) for x in rows["shingles"]]
    hashes = np.concatenate(packed) if packed else np.zeros(0, dtype=np.uint64)
    _, number, count = np.unique(hashes, return_inverse=True, return_counts=True)
    count = count[number]
    spread = (8 * np.log2(np.maximum(count, 1))).astype(np.uint8)
    out = {name: [] for name in ("slice", "shingles", "owners", "spread")}
    at = 0
    for name, values, owners in zip(rows["slice"].to_pylist(), packed, rows["owners"]):
        here = slice(at, at := at + len(values))
        keep = count[here] > 1
        if keep.any():
            out["slice"].append(name)
            out["shingles"].append(squeeze(values[keep], 64 - 8 * WIDTH, WIDTH))
            out["owners"].append(np.frombuffer(owners.as_py(), dtype=np.uint16)[keep].tobytes())
            out["spread"].append(spread[here][keep].tobytes())
    n, h = len(out["slice"]), len(heads)
    part = table["part"][0].as_py()
    return pa.table({
        "slice": pa.array(heads["slice"].to_pylist() + out["slice"], pa.int64()), "part": pa.array([part] * (h + n), pa.int32()),
        "ids": pa.array(heads["ids"].to_pylist() + [None] * n, pa.binary()),
        "sizes": pa.array(heads["sizes"].to_pylist() + [None] * n, pa.binary()),
        "shingles": pa.array([None] * h + out["shingles"], pa.binary()), "owners": pa.array([None] * h + out["owners"], pa.binary()),
        "spread": pa.array([None] * h + out["spread"], pa.binary())})


def _needed(size: np.ndarray) -> np.ndarray:
    """The least overlap with which a set of this size can link."""
    return -(-PERCENT * size // 100)


def _bitmaps(token: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """One bitmap for each set ``token[edges[i]:edges[i + 1]]``: a bit is the parity of the shingles hashed to it."""
    bit = (mix(token) % np.uint64(BITMAP_BITS)).astype(np.int64)
    out = [np.zeros(0, dtype=np.int64)]
    for at in range(0, len(edges) - 1, 1000):
        here = edges[at:at + 1001]
        row = np.repeat(np.arange(len(here) - 1), np.diff(here))
        odd = np.bincount(row * BITMAP_BITS + bit[here[0]:here[-1]], minlength=(len(here) - 1) * BITMAP_BITS) % 2 == 1
        out.append(np.packbits(odd, bitorder="little").view(np.int64))
    return np.concatenate(out)


def _sets(table: pa.Table) -> pa.Table:
    """Every document of one slice, with its shared shingles (rarest first) if it can link at all."""
    head = table.filter(pa.compute.is_valid(table["ids"]))
    ids = np.frombuffer(head["ids"][0].as_py(), dtype=np.int64)
    size = np.frombuffer(head["sizes"][0].as_py(), dtype=np.int32).astype(np.int64)
    rows = table.filter(pa.compute.is_valid(table["shingles"]))
    token, owner, spread = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.uint16)], [np.zeros(0, dtype=np.uint8)]
    for part, a, b, c in zip(rows["part"].to_pylist(), rows["shingles"], rows["owners"], rows["spread"]):
        token.append(unsqueeze(a.as_py(), WIDTH) | np.uint64(part << 8 * WIDTH))
        owner.append(np.frombuffer(b.as_py(), dtype=np.uint16))
        spread.append(np.frombuffer(c.as_py(), dtype=np.uint8))
    token, owner, spread = np.concatenate(token), np.concatenate(owner), np.concatenate(spread)
    shared = np.bincount(owner, minlength=len(ids))
    able = (shared >= _needed(size)) & (size > 0)
    keep = able[owner]
    token, owner, spread = token[keep], owner[keep], spread[keep]
    order = np.lexsort((token, spread, owner))
    token, owner = token[order], owner[order]
    offsets = np.append(0, np.cumsum(np.where(able, shared, 0)))
    begin = offsets[:-1][able]
    bitmap = _bitmaps(token, np.append(begin, len(token)))
    keys = np.stack([np.minimum.reduceat(mix(token ^ seed), begin) if len(begin) else np.zeros(0, dtype=np.uint64) for seed in _SEEDS], axis=1)

    def lists(values: np.ndarray, per_row: int | None) -> pa.Array:
        ends = offsets if per_row is None else np.append(0, np.cumsum(able * per_row))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.view(np.int64)))

    return pa.table({"doc_id": ids, "size": size, "shared": np.where(able, shared, 0), "tokens": lists(token, None),
                     "bitmap": lists(bitmap, BITMAP_BITS // 64), "keys": lists(np.ascontiguousarray(keys).ravel(), len(_SEEDS))})


def _compare_tiles(table: pa.Table) -> pa.Table:
    """Pairs (a, b) of different components whose bitmaps allow a link, over a bin of whole tile blocks."""
    table = table.sort_by([(c, "ascending") for c in ("token", "band", "low", "high")])
    column = {name: table[name].to_numpy() for name in table.column_names if name != "bitmap"}
    bitmap = table["bitmap"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(table), -1)
    new = np.zeros(len(table), dtype=bool)
    for name in ("token", "band", "low", "high"):
        new[1:] |= column[name][1:] != column[name][:-1]
    edges = np.concatenate([[0], np.flatnonzero(new), [len(table)]])
    found = [np.zeros((0, 2), dtype=np.int64)]
    for begin, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
        ids, component, size, shared, guest = (column[c][begin:end] for c in ("doc_id", "component", "size", "shared", "guest"))
        bits = bitmap[begin:end]
        for at in range(0, end - begin, 64):
            here = slice(at, at + 64)
            differing = np.bitwise_count(bits[here, None] ^ bits[None]).sum(axis=2, dtype=np.int64)
            bound = (shared[here, None] + shared[None] - differing) // 2
            able = 100 * bound >= PERCENT * (size[here, None] + size[None] - bound)
            x, y = np.nonzero(able & (component[here, None] < component[None]) & ~(guest[here, None] & guest[None]))
            found.append(np.column_stack([ids[x + at], ids[y]]))
    pairs = np.unique(np.concatenate(found), axis=0)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


@F.arrow_udf(LongType())
def _overlap(a: pa.Array, b: pa.Array) -> pa.Array:
    """Sizes of the intersections of two columns of shingle arrays."""
    return pa.array([len(np.intersect1d(x.values.to_numpy(), y.values.to_numpy(), assume_unique=True)) for x, y in zip(a, b)], pa.int64())


def _links(overlap: Column) -> Column:
    return 100 * overlap >= PERCENT * (F.col("a_size") + F.col("b_size") - overlap)


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Of candidate pairs (a, b), those that link."""
    def side(name: str, *columns: str) -> DataFrame:
        return sets.select(F.col("doc_id").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in columns])

    pairs = (pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct()
             .join(side("a", "size", "shared", "bitmap"), "a").join(side("b", "size", "shared", "bitmap"), "b"))
    differing = F.aggregate(F.zip_with("a_bitmap", "b_bitmap", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    bound = F.floor((F.col("a_shared") + F.col("b_shared") - differing) / 2)
    likely = stored(pairs.where(_links(bound)).select("a", "b", "a_size", "b_size"), "likely-pairs")
    whole = likely.join(side("a", "tokens"), "a").join(side("b", "tokens"), "b")
    return stored(whole.where(_links(_overlap("a_tokens", "b_tokens"))).select("a", "b"), "links")


def near_duplicates(docs: DataFrame, words: int = 5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document with an id.

    ``component_id`` is the smallest id reachable over links, the document's own included.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    bits = part_bits(texts)
    parts = texts.mapInArrow(_pack(words, bits), _PARTS).groupBy("part").applyInArrow(_keep_shared, _SHARED)
    sets = stored(parts.groupBy("slice").applyInArrow(
        _sets, "doc_id long, size long, shared long, tokens array<long>, bitmap array<long>, keys array<long>"), "shingle-sets")
    able = sets.where("shared > 0")

    # Sets with nothing but shared shingles may be equal.
    equal = able.where("shared = size").select("doc_id", "size", F.xxhash64("tokens").alias("digest"))
    first = stored(equal.groupBy("size", "digest").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).where("n > 1"), "equal-sets")
    copies = stored(equal.join(first, ["size", "digest"]).where("doc_id <> a").select("a", F.col("doc_id").alias("b")), "copies")
    single = stored(able.join(copies.select(F.col("b").alias("doc_id")), "doc_id", "left_anti"), "distinct-sets")

    # One fellow with the same smallest hash.
    keyed = single.select("doc_id", F.posexplode("keys").alias("nth", "key"))
    hubs = keyed.groupBy("nth", "key").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).where("n > 1")
    links = _verified(keyed.join(hubs, ["nth", "key"]).select("a", F.col("doc_id").alias("b")), single)

    # Sets that link fall into the same or neighbouring size bands.
    band = F.floor(F.log(F.col("size").cast("double")) / np.log(100 / PERCENT))
    prefix = F.slice("tokens", F.lit(1), (F.col("shared") - F.ceil(F.col("size") * PERCENT / 100) + 1).cast("int"))
    tiles = single.select("doc_id", F.posexplode(F.array(band, band + 1)).alias("guest", "band"), prefix.alias("p"))
    tiles = tiles.select("doc_id", "band", (F.col("guest") == 1).alias("guest"), F.explode("p").alias("token"))
    crowded = tiles.groupBy("token", "band").agg(F.count("*").alias("n")).where("n > 1")
    tiles = stored(tiles.join(crowded, ["token", "band"]), "tiles")

    # Sets that do not link with one set of their tile may link with another of the same group.  So every round
    # takes another one, until few pairs are left to compare or a round merges little.
    distinct, before = single.count(), float("inf")
    for turn in itertools.count():
        labels = connected(links)
        here = tiles.join(labels, tiles["doc_id"] == labels["node"], "left").select(
            "doc_id", "band", "token", "guest", "n", F.coalesce("label", "doc_id").alias("component"))
        mixed = here.groupBy("token", "band").agg(
            F.min_by(F.struct("component", "doc_id"), F.xxhash64("doc_id", F.lit(turn))).alias("hub"),
            F.count("*").cast("double").alias("held"), F.min("component").alias("first"), F.max("component").alias("last"))
        left = stored(here.join(mixed.where("first <> last").select("token", "band", "hub", "held"), ["token", "band"]), "mixed-tiles")
        pairs = left.agg(F.sum((F.col("held") - 1) / 2)).first()[0] or 0
        if pairs <= distinct or pairs > 0.75 * before:
            break
        before = pairs
        one_each = (left.where("component <> hub.component")
                    .groupBy("doc_id", F.col("hub.component").alias("other")).agg(F.min("hub.doc_id").alias("a")))
        links = links.unionAll(_verified(one_each.select("a", F.col("doc_id").alias("b")), single))

    blocks = F.ceil(F.col("n") / BLOCK)
    own, other = F.pmod(F.xxhash64("doc_id"), blocks), F.col("other")
    met = left.select("*", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other")).select(
        "token", "band", "guest", "component", "doc_id", F.least(own, other).alias("low"), F.greatest(own, other).alias("high"))
    # A set is copied once for each block of its tile.
    bins = 1 + (left.agg(F.sum(blocks)).first()[0] or 0) // 50_000
    met = (met.join(single.select("doc_id", "size", "shared", "bitmap"), "doc_id")
           .groupBy(F.pmod(F.xxhash64("token", "band", "low", "high"), F.lit(bins)).alias("bin"))
           .applyInArrow(_compare_tiles, "a long, b long"))
    links = links.unionAll(_verified(met, single))

    labels = connected(links.unionAll(copies))
    return (sets.join(labels, sets["doc_id"] == labels["node"], "left")
            .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("label", "doc_id").alias("component_id")))
