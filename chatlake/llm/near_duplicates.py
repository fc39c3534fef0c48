"""Group near-duplicate documents: circulant MinHash finds candidates, exact Jaccard similarity confirms them.

A document is the set of its five-word shingles.  One fixed permutation spreads
the shingles over the 64-bit integers; a second one, applied after a circular
shift by k steps, gives signature coordinate k.  Two permutations thus make the
whole signature.

Documents with equal sets are one node.  In each bucket of a band, every node
is compared with the bucket's hub, the node that shares most buckets; groups of
copies are settled that way with one comparison per member.  Where a bucket
still holds several components, an exact search by rare shingles looks for
links between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.llm.components import components
from chatlake.llm.hashing import WHITE_SPACE, mix, sequence_hashes, text_blocks, word_hashes
from chatlake.llm.storage import stored

WORDS = 5
# A pair with similarity 0.85 shares no band with probability (1 - 0.85 ** 5) ** 30 = 2e-8, one with 0.8 with 7e-6.
BANDS, ROWS = 30, 5
SHIFT = np.uint64(0xD1B54A32D192ED03)  # one step of the circular shift


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text of a block, sorted within the text, and their number by text.

    A text of fewer than five words has its whole word sequence as its one
    shingle; a text without words has none.
    """
    words, counts = word_hashes(data, offsets, WHITE_SPACE)
    ends = np.cumsum(counts)
    owner = np.repeat(np.arange(len(counts)), counts)
    runs = sequence_hashes(words, WORDS)
    whole = owner[: len(runs)] == owner[WORDS - 1 :] if len(runs) else np.zeros(0, bool)
    found, owners = [runs[whole]], [owner[: len(runs)][whole]]
    for length in range(1, WORDS):
        short = np.flatnonzero(counts == length)
        if len(short):
            found.append(sequence_hashes(words, length)[ends[short] - length])
            owners.append(short)
    found, owners = np.concatenate(found), np.concatenate(owners)
    order = np.lexsort((found, owners))
    found, owners = found[order], owners[order]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (owners[1:] != owners[:-1])
    return found[new], np.bincount(owners[new], minlength=len(counts))


def band_keys(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """(sets, BANDS) hashes of the signature's bands; ``starts`` is where each set begins."""
    spread = mix(shingles)
    keys = np.zeros((len(starts), BANDS), dtype=np.uint64)
    place = np.empty_like(spread)
    high = np.empty_like(spread)
    for k in range(BANDS * ROWS):
        with np.errstate(over="ignore"):
            np.add(spread, np.uint64(k) * SHIFT, out=place)
        # The second permutation: odd factors and a folded upper half can all be undone.
        np.multiply(place, np.uint64(0xFF51AFD7ED558CCD), out=place)
        np.right_shift(place, np.uint64(32), out=high)
        np.bitwise_xor(place, high, out=place)
        np.multiply(place, np.uint64(0xC4CEB9FE1A85EC53), out=place)
        keys[:, k // ROWS] = mix(keys[:, k // ROWS] + np.minimum.reduceat(place, starts))
    return keys


def set_keys(shingles: np.ndarray, starts: np.ndarray) -> pa.Array:
    """A 128-bit key of each set, from two independent sums over its members."""
    sums = [np.add.reduceat(mix(shingles ^ np.uint64(salt)), starts) for salt in (0x5851F42D4C957F2D, 0x14057B7EF767814F)]
    flat = np.ascontiguousarray(np.stack(sums, axis=1))
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(starts), [None, pa.py_buffer(flat)]).cast(pa.binary())


def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) rows to (id, n_shingles, node, bands); node and bands are null for an empty set."""
    for batch in batches:
        for start, data, offsets in text_blocks(batch.column(1), 1 << 18):
            shingles, sizes = shingle_sets(data, offsets)
            full = np.flatnonzero(sizes)
            starts = (np.cumsum(sizes) - sizes)[full]
            back = np.full(len(sizes), -1)
            back[full] = np.arange(len(full))
            take = pa.array(back, pa.int64(), mask=back < 0)
            if len(full):
                keys = band_keys(shingles, starts).view(np.int64).ravel()
                bands = pa.ListArray.from_arrays(pa.array(np.arange(0, len(keys) + 1, BANDS), pa.int32()), pa.array(keys))
                nodes = set_keys(shingles, starts)
            else:
                bands, nodes = pa.array([], pa.list_(pa.int64())), pa.array([], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(start, len(sizes)), pa.array(sizes, pa.int64()), nodes.take(take), bands.take(take)],
                names=["id", "n_shingles", "node", "bands"],
            )


def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, text) rows to (node, shingles), where the text still has the node's set."""
    for batch in batches:
        for start, data, offsets in text_blocks(batch.column(1), 1 << 20):
            shingles, sizes = shingle_sets(data, offsets)
            bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            sets = pa.ListArray.from_arrays(pa.array(bounds), pa.array(shingles.view(np.int64)))
            asked = batch.column(0).slice(start, len(sizes))
            full = np.flatnonzero(sizes)
            keys = set_keys(shingles, bounds[:-1][full]).to_pylist() if len(full) else []
            same = [int(i) for i, key in zip(full, keys) if asked[int(i)].as_py() == key]
            take = pa.array(same, pa.int64())
            yield pa.RecordBatch.from_arrays([asked.take(take), sets.take(take)], names=["node", "shingles"])


def overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(a, b, left, right) rows to (a, b, common, total): sizes of intersection and union of two sets."""
    for batch in batches:
        common, total = [], []
        for left, right in zip(batch.column(2), batch.column(3)):
            left, right = left.values.to_numpy(), right.values.to_numpy()
            both = np.sort(np.concatenate([left, right]), kind="stable")
            same = int((both[1:] == both[:-1]).sum())
            common.append(same)
            total.append(len(both) - same)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(common, pa.int64()), pa.array(total, pa.int64())],
            names=["a", "b", "common", "total"],
        )


def compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Exact overlap of each (a, b) pair of nodes."""
    left = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
    both = left.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
    return both.select("a", "b", "left", "right").mapInArrow(overlaps, "a binary, b binary, common long, total long")


def rare_matches(sets: DataFrame, percent: int) -> DataFrame:
    """All (a, b) pairs of different groups that can still reach the similarity, from (node, group, shingles).

    Two sets as similar as that miss few of each other's members, so they share
    one of the first few in any common order.  Rarest first, the members that
    set a text apart from its near copies come to the front, and groups of many
    half-similar texts give few pairs.
    """
    members = sets.select("node", "group", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    spread = members.groupBy("shingle").agg(F.count("*").alias("texts"))
    rarest = F.array_sort(F.collect_list(F.struct("texts", "shingle")))
    front = F.col("n") - F.ceil(F.col("n") * percent / 100).cast("int") + 1
    ordered = members.join(spread, "shingle").groupBy("node", "group", "n").agg(rarest.alias("rarest"))
    fronts = ordered.select("node", "group", "n", F.posexplode(F.slice("rarest", 1, front)).alias("place", "one")).where("one.texts > 1")
    left, right = (
        fronts.select(F.col("one.shingle").alias("shingle"), *(F.col(c).alias(f"{c}_{k}") for c in ("node", "group", "n", "place"))) for k in "ab"
    )
    needed = F.ceil((F.col("n_a") + F.col("n_b")) * percent / (100 + percent))
    within = (F.col("place_a") <= F.col("n_a") - needed) & (F.col("place_b") <= F.col("n_b") - needed)
    pairs = left.join(right, "shingle").where((F.col("node_a") > F.col("node_b")) & (F.col("group_a") != F.col("group_b")) & within)
    return pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def near_duplicates(
    documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", percent: int = 85
) -> DataFrame:
    """(id, n_shingles, component_id, kept), one row per row of ``documents``.

    Two documents are linked if their sets' similarity is at least ``percent``
    hundredths; ``component_id`` is the smallest id that links reach, and the
    document with that id is kept.  A null text or one without words has an
    empty set and no links.  Repeated rows get equal results.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    described = stored(texts.mapInArrow(describe, f"id {kind}, n_shingles long, node binary, bands array<long>"), "signatures")
    nodes = described.where("node is not null").groupBy("node").agg(
        F.min("id").alias("least"), F.any_value("bands").alias("bands")
    )
    slots = nodes.select("node", F.posexplode("bands").alias("band", "key"))
    shared = slots.groupBy("band", "key").agg(F.count("*").alias("members")).where("members > 1")
    members = stored(slots.join(shared, ["band", "key"]), "buckets")
    weight = members.groupBy("node").agg(F.sum("members").alias("weight"))
    hubs = members.join(weight, "node").groupBy("band", "key").agg(F.max(F.struct("weight", "node")).alias("hub"))
    met = stored(members.join(hubs.select("band", "key", F.col("hub.node").alias("hub")), ["band", "key"]), "hubs")

    involved = nodes.select("node", "least").join(weight.select("node"), "node", "left_semi")
    rows = involved.join(texts, involved.least == texts.id).select("node", "text")
    sets = stored(rows.mapInArrow(full_sets, "node binary, shingles array<long>").dropDuplicates(["node"]), "sets")
    to_hub = stored(compare(met.where("node != hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct(), sets), "to-hub")
    links = to_hub.where(F.col("common") * 100 >= F.col("total") * percent).select("a", "b")
    groups = components(links)

    group_of = lambda node, name: groups.select(F.col("node").alias(node), F.col("component").alias(name))
    placed = stored(
        met.join(group_of("node", "group"), "node", "left")
        .join(group_of("hub", "hub_group"), "hub", "left")
        .select("band", "key", "node", F.coalesce("group", "node").alias("group"), F.coalesce("hub_group", "hub").alias("hub_group")),
        "placed",
    )
    apart = placed.where("group != hub_group").select("band", "key").distinct()
    loose = placed.join(apart, ["band", "key"], "left_semi").select("node", "group").distinct()
    rest = rare_matches(loose.join(sets, "node"), percent)
    more = stored(compare(rest, sets).where(F.col("common") * 100 >= F.col("total") * percent).select("a", "b"), "rest")
    if not more.isEmpty():
        groups = components(links.union(more))

    reached = (
        nodes.select("node", "least")
        .join(groups, "node")
        .groupBy("component")
        .agg(F.min("least").alias("component_id"))
        .join(groups, "component")
        .select("node", "component_id")
    )
    own = nodes.select("node", "least")
    answer = own.join(reached, "node", "left").select("node", F.coalesce("component_id", "least").alias("component_id"))
    linked = described.select("id", "n_shingles", "node").where("node is not null").join(answer, "node")
    alone = described.where("node is null").select("id", "n_shingles", F.col("id").alias("component_id"))
    result = linked.select("id", "n_shingles", "component_id").union(alone)
    return result.select(
        F.col("id").alias(id_column), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )
