"""Group spelling variants: words that differ from a much more frequent word by one letter.

Comparing all words with each other is out of reach, and so is shuffling every
string that is one edit away from a word.  Instead each worker makes the edits
of its words as hashes and looks them up in Bloom filters of the vocabulary.
Only the few edits that a filter knows become strings, and a join with the
vocabulary keeps those that are words.

The filters are one array of 64-bit blocks.  Every word length has a range of
blocks to itself and every word sets a few bits of one block.  The array is
broadcast in slices of bounded size, one after the other, each to the words whose
lengths it serves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.llm.hashing import mix, powers
from chatlake.llm.storage import stored

WORD = r"[A-Za-zÀ-ÿ]"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORDS_A_BLOCK = 2  # on average; a block of 64 bits then lets about one wrong edit in a thousand through
SLICE_BLOCKS = 1 << 23  # 64 MB
PROBES = 1 << 20  # edits looked up at once
TASK_WORDS = 20_000

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def lower(word: Column) -> Column:
    """A-Z in lower case; letters beyond them stay."""
    return F.when(F.lower(word) == word, word).otherwise(F.translate(word, CAPITALS, SMALL))


def count_words(documents: DataFrame, *, text_column: str = "text", letter: str = WORD, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """``word`` and ``n`` of the longest runs of letters in all texts, A-Z in lower case.

    Words of fewer than ``least_length`` code points or ``least_count``
    occurrences are left out; null texts have no words.
    """
    words = F.explode(F.regexp_extract_all(F.col(text_column).cast("string"), F.lit(f"{letter}{{{least_length},}}"), F.lit(0)))
    as_written = documents.select(words.alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return as_written.groupBy(lower(F.col("word")).alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class Letters:
    """The code points of a batch of words side by side, and hashes of the words and of their edits."""

    def __init__(self, words: pa.Array):
        text = "".join(words.to_pylist())
        self.points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
        self.lengths = np.array([len(w.as_py()) for w in words], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.word = np.repeat(np.arange(len(words)), self.lengths)
        self.at = np.arange(len(self.points)) - self.starts[self.word]
        self.power = powers(BASE, int(self.lengths.max(initial=0)) + 1)[self.at]
        sums = np.zeros(len(self.points) + 1, dtype=np.uint64)
        np.cumsum(mix(self.points) * self.power, out=sums[1:])
        self.sums = sums

    def hashes(self) -> np.ndarray:
        return self.sums[self.starts + self.lengths] - self.sums[self.starts]

    def without(self, a: int, b: int) -> np.ndarray:
        """Hash of the word of each letter from a to b without that letter."""
        start, end = self.starts[self.word[a:b]], (self.starts + self.lengths)[self.word[a:b]]
        return self.sums[a:b] - self.sums[start] + (self.sums[end] - self.sums[a + 1 : b + 1]) * BASE_INVERSE

    def replaced(self, a: int, b: int, alphabet: np.ndarray) -> np.ndarray:
        """(letters, alphabet): hashes of the words with each letter from a to b replaced."""
        whole = self.hashes()[self.word[a:b]] - mix(self.points[a:b]) * self.power[a:b]
        return whole[:, None] + self.power[a:b, None] * mix(alphabet)[None]


def place(hashes: np.ndarray, first: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Block of each hash among the ``blocks`` from ``first`` on, and the bits it has there."""
    spread = mix(hashes)
    block = first + ((spread >> np.uint64(32)) * blocks >> np.uint64(32))
    bits = np.zeros_like(spread)
    for shift in (0, 6, 12, 18):
        bits |= np.uint64(1) << (spread >> np.uint64(shift) & np.uint64(63))
    return block, bits


class Layout:
    """Which blocks serve which length."""

    def __init__(self, words_by_length: dict[int, int]):
        longest = max(words_by_length)
        self.blocks = np.zeros(longest + 1, dtype=np.uint64)
        for length, n in words_by_length.items():
            self.blocks[length] = -(-n // WORDS_A_BLOCK)
        self.first = np.array([0, *accumulate(int(b) for b in self.blocks)], dtype=np.uint64)
        self.size = int(self.first[-1])

    def of(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.first[lengths], self.blocks[lengths]

    def lengths_in(self, low: int, high: int) -> list[int]:
        """The lengths that have blocks from ``low`` to ``high``."""
        return [n for n in range(len(self.blocks)) if self.blocks[n] and self.first[n] < high and self.first[n + 1] > low]


def set_bits(layout: Layout):
    """A function for ``mapInArrow`` from (word) to the bits that its words set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = Letters(batch.column(0))
            block, bits = place(letters.hashes(), *layout.of(letters.lengths))
            yield pa.RecordBatch.from_arrays([pa.array(block.astype(np.int64)), pa.array(bits.view(np.int64))], names=["block", "bits"])

    return run


def known_edits(layout: Layout, alphabet: np.ndarray, low: int, filters):
    """A function for ``mapInArrow`` from (word, n) to (word, n, other): edits that the slice of filters from ``low`` on knows.

    An insertion is a deletion in the other word, and a replacement works both
    ways; so only deletions and replacements by greater letters are tried.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: np.ndarray = filters.value

        def known(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            first, blocks = layout.of(lengths)
            shape = (-1,) + (1,) * (hashes.ndim - 1)
            block, bits = place(hashes, first.reshape(shape), blocks.reshape(shape))
            # Blocks before the slice become huge numbers, as unsigned ones do.
            block -= np.uint64(low)
            inside = (block < len(held)) & (blocks.reshape(shape) > 0)
            return inside & (held[np.where(inside, block, 0)] & bits == bits)

        step = max(1, PROBES // len(alphabet))
        for batch in batches:
            words = batch.column(0).to_pylist()
            letters = Letters(batch.column(0))
            source, other = [], []
            for a in range(0, len(letters.points), step):
                b = min(a + step, len(letters.points))
                word, at, points = letters.word[a:b], letters.at[a:b], letters.points[a:b]
                # Of equal letters in a row any may go; try the first.
                same = (at > 0) & (points == letters.points[np.maximum(np.arange(a, b) - 1, 0)])
                for i in np.flatnonzero(known(letters.without(a, b), letters.lengths[word] - 1) & ~same):
                    w = words[word[i]]
                    source.append(word[i])
                    other.append(w[: at[i]] + w[at[i] + 1 :])
                found = known(letters.replaced(a, b, alphabet), letters.lengths[word]) & (alphabet > points[:, None])
                for i, k in zip(*np.nonzero(found)):
                    w = words[word[i]]
                    source.append(word[i])
                    other.append(w[: at[i]] + chr(alphabet[k]) + w[at[i] + 1 :])
            taken = batch.take(pa.array(source, pa.int64()))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(other, pa.string())], names=["word", "n", "other"])

    return run


def near_words(vocabulary: DataFrame, *, slice_blocks: int = SLICE_BLOCKS) -> DataFrame:
    """All pairs of words that differ by one letter inserted, deleted or replaced: ``word, n, other, other_n``, each pair once.

    ``vocabulary`` has each ``word`` once, with its count ``n``.
    """
    spark = vocabulary.sparkSession
    by_length = {r.length: r.n for r in vocabulary.groupBy(F.length("word").alias("length")).agg(F.count(F.lit(1)).alias("n")).collect() if r.length}
    others = vocabulary.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    if not by_length:
        return vocabulary.join(others, F.lit(False))
    layout = Layout(by_length)
    letters = vocabulary.select(F.explode(F.array_distinct(F.regexp_extract_all("word", F.lit("(?s)."), F.lit(0)))).alias("letter")).distinct()
    alphabet = np.sort(np.array([ord(r.letter) for r in letters.collect()], dtype=np.uint64))
    bits = vocabulary.select("word").mapInArrow(set_bits(layout), "block long, bits long")
    filters = bits.groupBy("block").agg(F.bit_or("bits").alias("bits"))
    if layout.size > slice_blocks:
        filters = stored(filters, "word-filters")
    edits = None
    for low in range(0, layout.size, slice_blocks):
        high = min(low + slice_blocks, layout.size)
        held = np.zeros(high - low, dtype=np.uint64)
        found = filters.where(F.col("block").between(low, high - 1)).toArrow()
        held[found["block"].to_numpy() - low] = found["bits"].to_numpy().view(np.uint64)
        served = layout.lengths_in(low, high)
        served = {*served, *(n + 1 for n in served)}
        tasks = 1 + sum(by_length.get(n, 0) for n in served) // TASK_WORDS
        asked = vocabulary.where(F.length("word").isin(served)).select("word", "n").repartition(tasks)
        part = asked.mapInArrow(known_edits(layout, alphabet, low, spark.sparkContext.broadcast(held)), "word string, n long, other string")
        edits = part if edits is None else edits.union(part)
    return edits.join(others, "other").select("word", "n", "other", "other_n")


def spelling_forms(vocabulary: DataFrame, *, times: int = 10, slice_blocks: int = SLICE_BLOCKS) -> DataFrame:
    """The more frequent word that each word is a variant of.

    Columns: ``word, form, root, n, n_near, form_n``.  ``form`` is the most
    frequent word one letter away (of equal ones the first in code-point order) if
    it is at least ``times`` as frequent, else null; ``root`` is where the chain of
    forms ends, the word itself if it has none; ``n_near`` counts the words one letter away.
    """
    if times < 2:
        raise ValueError(f"a form must be at least twice as frequent as its variants: {times}")
    vocabulary = stored(vocabulary.select("word", F.col("n").cast("long").alias("n")), "vocabulary")
    pair = lambda word, other, n: F.struct(F.col(word).alias("word"), F.struct((-F.col(n)).alias("n"), F.col(other).alias("word")).alias("near"))
    pairs = near_words(vocabulary, slice_blocks=slice_blocks)
    both = pairs.select(F.explode(F.array(pair("word", "other", "other_n"), pair("other", "word", "n"))).alias("p")).select("p.*")
    near = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min("near").alias("near"))
    is_form = -F.col("near.n") >= times * F.col("n")
    words = stored(
        vocabulary.join(near, "word", "left").select(
            "word",
            F.when(is_form, F.col("near.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, -F.col("near.n")).alias("form_n"),
        ),
        "spelling-forms",
    )
    # A chain grows by ``times`` with every link, so it is short; each round doubles how far the words have come.
    roots = words.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    most = vocabulary.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(max(1, math.log(most, times))))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "spelling-roots")
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
