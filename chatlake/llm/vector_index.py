"""Approximate nearest neighbours by inner product with an inverted multi-index.

Each vector is cut into two halves and each half is assigned to its nearest
centroid; a pair of centroids is a cell.  A query walks the cells from the
highest sum of its two half scores downwards until the visited cells hold
enough entries, and those entries are ranked by the exact inner product.

Entries lie in groups of neighbouring cells.  A task takes one group and many
queries, and compares each cell with all the queries that visit it at once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from chatlake.llm.storage import stored

CENTROIDS = 128  # of each half
TRAINING_ROWS = 20_000
GROUP_ENTRIES = 16_384  # entries that one task holds
PART_QUERIES = 8192  # queries that one task holds; each part of them meets its own copy of the entries
POOL = 1 << 19  # found entries that wait to be cut to the best of each query


@dataclass(frozen=True)
class MultiIndex:
    """Centroids of both halves (k, d / 2), and the numbers of entries and of different vectors of each of the k * k cells."""

    left: np.ndarray
    right: np.ndarray
    sizes: np.ndarray
    kinds: np.ndarray

    def walk(self, query: np.ndarray, wanted: int) -> list[int]:
        """Cells by falling sum of half scores, until they hold ``wanted`` different vectors or none is left.

        Only the pairs next to visited ones wait in the heap, so a walk costs
        what it visits.
        """
        half = self.left.shape[1]
        a, b = self.left @ query[:half], self.right @ query[half:]
        i_order, j_order = np.argsort(-a, kind="stable"), np.argsort(-b, kind="stable")
        a, b = a[i_order], b[j_order]
        k, found, cells = len(a), 0, []
        heap = [(-(a[0] + b[0]), 0, 0)]
        while heap and found < wanted:
            _, i, j = heapq.heappop(heap)
            cell = int(i_order[i]) * k + int(j_order[j])
            if self.kinds[cell]:
                cells.append(cell)
                found += int(self.kinds[cell])
            if j + 1 < k:
                heapq.heappush(heap, (-(a[i] + b[j + 1]), i, j + 1))
            if j == 0 and i + 1 < k:
                heapq.heappush(heap, (-(a[i + 1] + b[0]), i + 1, 0))
        return cells

    def group_of(self, cells: np.ndarray, spread: np.ndarray) -> np.ndarray:
        """Groups of entries, given their cells and a hash that deals a large cell over several groups."""
        before = np.cumsum(self.sizes) - self.sizes
        return (before[cells] + spread % np.maximum(self.sizes[cells], 1)) // GROUP_ENTRIES

    def ranges(self) -> list[tuple[int, int]]:
        """First cell of each group, and the one after its last."""
        ends = np.cumsum(self.sizes)
        starts = np.arange(0, ends[-1], GROUP_ENTRIES)
        stops = np.minimum(starts + GROUP_ENTRIES, ends[-1])
        return list(zip(np.searchsorted(ends, starts, side="right").tolist(), (np.searchsorted(ends, stops) + 1).tolist()))


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null or empty, all components finite, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def k_means(rows: np.ndarray, k: int, rounds: int = 10, seed: int = 5) -> np.ndarray:
    """Centroids of the rows; a centroid that loses all its rows stays where it is."""
    rng = np.random.default_rng(seed)
    centres = rows[rng.choice(len(rows), k, replace=len(rows) < k)].astype(np.float64)
    for _ in range(rounds):
        near = nearest(rows, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, rows)
        counts = np.bincount(near, minlength=k)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres * centres).sum(axis=1) - 2 * (rows @ centres.T), axis=1)


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    flat = [c.flatten().to_numpy(zero_copy_only=False).astype(np.float64) for c in chunks]
    return np.concatenate([np.zeros(0), *flat]).reshape(-1, width)


def first_copies(vectors: np.ndarray, most: int) -> np.ndarray:
    """Rows that are among the first ``most`` with their vector."""
    keys = np.ascontiguousarray(vectors).view(f"V{vectors.shape[1] * 8}").ravel()
    _, kind = np.unique(keys, return_inverse=True)
    order = np.argsort(kind, kind="stable")
    place = np.arange(len(kind)) - np.searchsorted(kind[order], kind[order])
    return np.sort(order[place < most])


def best_of(asking: np.ndarray, entry: np.ndarray, score: np.ndarray, most: int) -> np.ndarray:
    """Positions of the ``most`` best rows of each query, best first; equal scores keep the order of entries."""
    order = np.lexsort((entry, -score, asking))
    asking = asking[order]
    return order[np.arange(len(order)) - np.searchsorted(asking, asking) < most]


def search_cells(
    queries: np.ndarray, visited: np.ndarray, entries: np.ndarray, cells: np.ndarray, most: int, own: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, entry, score) of the best entries of each query among the cells that it visits.

    ``visited`` holds a bit for each cell, eight cells a row; ``cells`` gives the
    cell of each entry; ``own`` is the entry that is the query itself, or -1.
    Of equal scores, the earlier entry is the better one.
    """
    least = np.full(len(queries), -np.inf)
    # Products of whole matrices can differ in the last bits; what comes close is computed again, row by row.
    slack = 1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(entries, axis=1).max()
    pool = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    waiting = 0

    def cut() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        who, entry, score = map(np.concatenate, zip(*pool))
        best = best_of(who, entry, score, most)
        who, entry, score = who[best], entry[best], score[best]
        last = np.flatnonzero(np.bincount(who, minlength=len(queries)) == most)
        least[last] = score[np.searchsorted(who, last, side="right") - 1]
        return who, entry, score

    order = np.argsort(cells, kind="stable")
    starts = np.flatnonzero(np.diff(cells[order], prepend=-1))
    for start, stop in zip(starts.tolist(), [*starts[1:].tolist(), len(cells)]):
        cell = int(cells[order[start]])
        here = np.flatnonzero(visited[cell >> 3] & (128 >> (cell & 7)))
        some = queries[here]
        for first in range(start, stop if len(here) else start, 64):
            members = order[first : min(first + 64, stop)]
            few = entries[members]
            who, entry = np.nonzero(some @ few.T >= (least - slack)[here, None])
            score = (some[who] * few[entry]).sum(axis=1)
            who, entry = here[who], members[entry]
            other = own[who] != entry
            pool.append((who[other], entry[other], score[other]))
            waiting += len(who)
            if waiting >= POOL:
                pool = [cut()]
                waiting = 0
    return cut()


def nearest_neighbours(
    vectors: DataFrame,
    queries: Column,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    neighbours: int = 20,
    visited_share: float = 0.4,
    least_visited: int = 2000,
) -> DataFrame:
    """(query_id, rank, id, score): the nearest entries found for every row that ``queries`` selects.

    ``score`` is the exact inner product of the stored vectors in double
    precision; ties go to the smaller id; a row is no neighbour of its own id.
    A walk ends after ``visited_share`` of the different vectors,
    ``least_visited`` at least; 0.4 finds nine in ten neighbours even where
    vectors point evenly in all of 64 dimensions.  Centroids are fitted on at
    most ``TRAINING_ROWS`` vectors; every vector is indexed.  Unusable vectors,
    those whose length differs from the first usable one's (by id) and null ids
    take no part; of several rows with one id the smallest vector counts.
    Without usable vectors the result is empty.
    """
    kind = vectors.schema[id_column].dataType.simpleString()
    number = "float" if isinstance(vectors.schema[vector_column].dataType.elementType, FloatType) else "double"
    rows = (
        vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast(f"array<{number}>").alias("vector"), queries.alias("asks"))
        .where(F.col("id").isNotNull() & usable(F.col("vector")))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"), F.coalesce(F.max("asks"), F.lit(False)).alias("asks"))
    )
    rows = stored(rows, "vectors")
    result = f"query_id {kind}, rank int, {id_column} {kind}, score double"
    spark = vectors.sparkSession
    shape = rows.agg(F.min_by(F.size("vector"), "id").alias("width"), F.count("*").alias("n"), F.count_if("asks").alias("asking")).first()
    if not shape.n:
        return spark.createDataFrame([], result)
    width = shape.width
    rows = rows.where(F.size("vector") == width)

    k = min(CENTROIDS, shape.n)
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(TRAINING_ROWS).select("vector").toArrow()
    sample = matrix(sample["vector"], width)
    half = width // 2
    left, right = k_means(sample[:, :half], k), k_means(sample[:, half:], k)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1), width)
            cells = nearest(x[:, :half], left) * k + nearest(x[:, half:], right)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.int32())], names=["id", "vector", "spread", "cell"])

    vector = f"id {kind}, vector array<{number}>"
    entries = rows.select("id", "vector", F.xxhash64("id").alias("spread")).mapInArrow(assign, f"{vector}, spread long, cell int")
    sizes, kinds = np.zeros(k * k, dtype=np.int64), np.zeros(k * k, dtype=np.int64)
    copies = entries.groupBy("cell", F.xxhash64("vector")).agg(F.count("*").alias("n"))
    for cell, n, different in copies.groupBy("cell").agg(F.sum("n"), F.count("*")).toLocalIterator():
        sizes[cell], kinds[cell] = n, different
    index = spark.sparkContext.broadcast(MultiIndex(left, right, sizes, kinds))
    wanted = max(least_visited, int(visited_share * kinds.sum()))

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each query and group, with a bit for each cell of the group: whether the query visits it."""
        ranges = index.value.ranges()
        for batch in batches:
            x = matrix(batch.column(1), width)
            for first in range(0, len(x), 64):
                who, group, bits = [], [], []
                for q in range(first, min(first + 64, len(x))):
                    seen = np.zeros(k * k, dtype=bool)
                    seen[index.value.walk(x[q], wanted)] = True
                    for g, (start, stop) in enumerate(ranges):
                        if seen[start:stop].any():
                            who.append(q)
                            group.append(g)
                            bits.append(np.packbits(seen[start:stop]).tobytes())
                who = pa.array(who, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(who), batch.column(1).take(who), pa.array(group, pa.int32()), pa.array(bits, pa.binary())],
                    names=["id", "vector", "group", "visited"],
                )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = index.value.group_of(batch.column(3).to_numpy(), batch.column(2).to_numpy())
            columns = [batch.column(0), batch.column(1), batch.column(3), pa.array(group, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "vector", "cell", "group"])

    parts = 1 + shape.asking // PART_QUERIES
    asked = rows.where("asks").select("id", "vector").repartition(1 + shape.asking // 256, "id").mapInArrow(visits, f"{vector}, group int, visited binary")
    asked = asked.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
    held = entries.mapInArrow(place, f"{vector}, cell int, group int")
    held = held.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(int(parts) - 1))))

    def compare(asking: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if asking.num_rows and held.num_rows:
            held = held.sort_by("id")
            # Copies of a vector score alike, so only the smallest ids can count; one more, as a query passes over itself.
            held = held.take(pa.array(first_copies(matrix(held["vector"], width), neighbours + 1)))
            start = index.value.ranges()[held["group"][0].as_py()][0]
            entry, cells = matrix(held["vector"], width), held["cell"].to_numpy() - start
            position = {one: i for i, one in enumerate(held["id"].to_pylist())}
            for first in range(0, asking.num_rows, 2048):
                some = asking.slice(first, 2048)
                visited = np.frombuffer(b"".join(some["visited"].to_pylist()), np.uint8).reshape(some.num_rows, -1)
                own = np.array([position.get(one, -1) for one in some["id"].to_pylist()])
                who, near, score = search_cells(matrix(some["vector"], width), np.ascontiguousarray(visited.T), entry, cells, neighbours, own)
                found.append(pa.table({"query_id": some["id"].take(pa.array(who)), id_column: held["id"].take(pa.array(near)), "score": score}))
        if found:
            return pa.concat_tables(found)
        ids = asking["id"].slice(0, 0)
        return pa.table({"query_id": ids, id_column: ids, "score": pa.array([], pa.float64())})

    found = (
        asked.groupBy("group", "part")
        .cogroup(held.groupBy("group", "part"))
        .applyInArrow(compare, f"query_id {kind}, {id_column} {kind}, score double")
    )
    place_of = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), id_column))
    return found.withColumn("rank", place_of).where(F.col("rank") <= neighbours).select("query_id", "rank", id_column, "score")
