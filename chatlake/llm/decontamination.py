"""Find passages of benchmark items in documents with a Wu-Manber search over words.

The search looks at a block of two words at a time.  A table says for each
block how far the search may jump before any test passage could end; only where
the jump is zero is a bucket of passages with that ending looked up, and the
words are then compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chatlake.llm.hashing import NOT_ALPHANUMERIC, sequence_hashes, text_blocks, word_hashes

WINDOW = 13
TABLE_BITS = 20
LANES = 2048
ITEM_BYTES = 8 << 20  # benchmark text that one search holds; more text is searched for in further passes


@dataclass(frozen=True)
class Passages:
    """All passages of one length: their words' hashes, the items they come from, and the search tables."""

    words: np.ndarray  # (passages, length), sorted by the hash of the last block
    owners: tuple[tuple[int, ...], ...]  # numbers of the items that hold the passage
    endings: np.ndarray  # hash of each passage's last block, sorted
    shifts: np.ndarray

    @classmethod
    def build(cls, found: dict[bytes, set[int]], length: int) -> Passages:
        words = np.frombuffer(b"".join(found), dtype=np.uint64).reshape(-1, length)
        size = min(2, length)
        blocks = np.stack([sequence_hashes(np.ascontiguousarray(row), size) for row in words])
        shifts = np.full(1 << TABLE_BITS, length - size + 1, dtype=np.int16)
        for at in range(blocks.shape[1]):  # later blocks allow shorter jumps
            np.minimum.at(shifts, blocks[:, at] >> np.uint64(64 - TABLE_BITS), length - size - at)
        order = np.argsort(blocks[:, -1], kind="stable")
        owners = [tuple(sorted(o)) for o in found.values()]
        return cls(words[order], tuple(owners[i] for i in order), blocks[order, -1], shifts)

    def search(self, text: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(first word, passage) of every occurrence that lies within one text.

        ``text`` holds the word hashes of a block of texts, ``borders`` where
        each text starts and ends.  Many stretches of the block are searched in
        step, each with its own jumps.
        """
        length = self.words.shape[1]
        size = min(2, length)
        blocks = sequence_hashes(text, size)  # blocks[i] ends with word i + size - 1
        first, last = length - size, len(blocks)
        if last <= first:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        edges = np.linspace(first, last, min(LANES, last - first) + 1).astype(np.int64)
        at, stop = edges[:-1].copy(), edges[1:]
        hits = []
        while len(at):
            jump = self.shifts[blocks[at] >> np.uint64(64 - TABLE_BITS)]
            hits.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        ends = np.sort(np.concatenate(hits))
        starts, passages = ends - first, np.searchsorted(self.endings, blocks[ends])
        found_at, found = [], []
        while len(starts):  # next passage of the same bucket, until the ending differs
            here = (passages < len(self.endings)) & (self.endings[np.minimum(passages, len(self.endings) - 1)] == blocks[starts + first])
            starts, passages = starts[here], passages[here]
            same = np.ones(len(starts), dtype=bool)
            for k in range(length):
                same[same] = text[starts[same] + k] == self.words[passages[same], k]
            found_at.append(starts[same])
            found.append(passages[same])
            passages = passages + 1
        starts, passages = np.concatenate(found_at or [ends[:0]]), np.concatenate(found or [ends[:0]])
        inside = np.searchsorted(borders, starts, side="right") == np.searchsorted(borders, starts + length - 1, side="right")
        return starts[inside], passages[inside]


def passages_of(texts: pa.ChunkedArray) -> list[Passages]:
    """Search tables for the items' passages: every ``WINDOW`` words in a row, or all words of a shorter item."""
    by_length: dict[int, dict[bytes, set[int]]] = {}
    texts = pa.concat_arrays([chunk.cast(pa.large_string()) for chunk in texts.chunks])
    for start, data, offsets in text_blocks(texts):
        hashes, counts = word_hashes(data, offsets, NOT_ALPHANUMERIC)
        for item, words in enumerate(np.split(hashes, np.cumsum(counts)[:-1]), start=start):
            length = min(WINDOW, len(words))
            for at in range(len(words) - length + 1 if length else 0):
                by_length.setdefault(length, {}).setdefault(words[at : at + length].tobytes(), set()).add(item)
    return [Passages.build(found, length) for length, found in sorted(by_length.items())]


SPAN = "array<struct<first:long,words:long>>"
FOUND = ("n_words", "spans", "items")


def find_passages(
    documents: DataFrame, benchmark: DataFrame, *, text_column: str = "text",
    item_column: str = "item_id", item_text_column: str = "text", item_bytes: int = ITEM_BYTES,
) -> DataFrame:
    """All columns plus n_words, spans, items, n_hit and contaminated, one row per document.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower
    case.  ``spans`` holds (first word, number of words) of the stretches that
    benchmark passages cover, ``items`` the ids of the items found, sorted as
    text.  A document is contaminated if at least a twentieth of its words are
    covered.  Null texts have no words; items without words or id are left out.
    Existing columns of these names are replaced.

    Each search holds at most about ``item_bytes`` of benchmark text; a larger
    benchmark is searched for part by part, each part adding to the columns.
    """
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).cast("string").alias("text"))
    items = items.where(F.col("item").isNotNull() & F.col("text").isNotNull()).distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = 1 + size // item_bytes
    rows = documents.drop(*FOUND, "n_hit", "contaminated")
    at = rows.columns.index(text_column)
    schema = StructType([*rows.schema, *StructType.fromDDL(f"n_words long, spans {SPAN}, items array<string>")])
    found = rows.select("*", F.lit(0).cast("long").alias("n_words"), F.array().cast(SPAN).alias("spans"), F.array().cast("array<string>").alias("items"))
    for part in range(parts):
        table = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).toArrow()
        names = np.array(table["item"].to_pylist(), dtype=object)
        held = documents.sparkSession.sparkContext.broadcast((names, passages_of(table["text"]) if len(names) else []))
        found = found.mapInArrow(searching(held, at), schema)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["words"])
    found = found.withColumn("n_hit", hit)
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def searching(held, at: int):
    """A function for ``mapInArrow`` that adds what the broadcast passages cover to the last three columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, tables = held.value
        for batch in batches:
            for start, data, offsets in text_blocks(batch.column(at)):
                block = batch.slice(start, len(offsets) - 1)
                found = found_in(data, offsets, names, tables, block.column(batch.num_columns - 2), block.column(batch.num_columns - 1))
                yield pa.RecordBatch.from_arrays([*block.columns[:-3], *found], names=batch.schema.names)

    return run


def found_in(
    data: np.ndarray, offsets: np.ndarray, names: np.ndarray, tables: list[Passages], spans: pa.Array, items: pa.Array
) -> list[pa.Array]:
    """Number of words, covered spans and items of one block of texts, joined with those found before."""
    text, counts = word_hashes(data, offsets, NOT_ALPHANUMERIC)
    borders = np.concatenate([[0], np.cumsum(counts)])
    edge = np.zeros(len(text) + 1, dtype=np.int64)
    known = spans.flatten()
    if len(known):
        first = known.field("first").to_numpy() + np.repeat(borders[:-1], pc.list_value_length(spans).to_numpy())
        np.add.at(edge, first, 1)
        np.add.at(edge, first + known.field("words").to_numpy(), -1)
    owners = [set(i) for i in items.to_pylist()]
    for table in tables:
        starts, passages = table.search(text, borders[1:])
        np.add.at(edge, starts, 1)
        np.add.at(edge, starts + table.words.shape[1], -1)
        for row, passage in zip(np.searchsorted(borders, starts, side="right") - 1, passages):
            owners[row].update(names[i] for i in table.owners[passage])
    covered = np.cumsum(edge[:-1]) > 0
    begins, ends = covered.copy(), covered.copy()
    inner = borders[1:-1][(borders[1:-1] > 0) & (borders[1:-1] < len(text))]
    begins[1:] &= ~covered[:-1]
    ends[:-1] &= ~covered[1:]
    begins[inner] = covered[inner]
    ends[inner - 1] = covered[inner - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    row = np.searchsorted(borders, first, side="right") - 1
    found = pa.StructArray.from_arrays([pa.array(first - borders[row], pa.int64()), pa.array(last - first + 1, pa.int64())], names=["first", "words"])
    bounds = np.searchsorted(first, borders).astype(np.int32)
    return [
        pa.array(counts, pa.int64()),
        pa.ListArray.from_arrays(pa.array(bounds), found),
        pa.array([sorted(o) for o in owners], pa.list_(pa.string())),
    ]
