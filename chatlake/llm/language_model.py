"""Score texts with an interpolated modified Kneser-Ney model of the corpus, of any order from two words up.

Spark counts the runs of ``order`` words of the training texts, and from these
the shorter runs, one length after the other.  The model is a folder of files:
for each length sorted arrays of hashes of the runs, with their counts beside
them.  Scoring needs no shuffle: every worker maps the files into its memory and
looks up the hashes of a block of texts in them, so it holds only the pages it
reads.

Most runs occur once and most words are frequent ones.  So a run takes five
bytes in the files: four of its hash, and one that stands for all its counts.
The longest runs, of which there are most, have a single count and take half a
byte for it.
Between the steps, words travel as short numbers, frequent ones as the smallest.
"""

from __future__ import annotations

import os
from collections import OrderedDict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.llm.hashing import WHITE_SPACE, mix, text_blocks, word_hashes
from chatlake.session import run_dir

START, END = np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344)  # marks around a text
SHARD_CHARACTERS = 1 << 23  # training text whose runs one task merges
BLOCK_WORDS = 3 << 20  # words whose runs a task counts before it passes them on
# Of each run shorter than the longest: different words before it, times followed, the different
# words that follow it once, twice, and more often, and times seen.  "Times" are counts in the
# longest runs, and different words before a run in shorter ones.
COLUMNS = ("before", "followed", "once", "twice", "more", "seen")
ROWS = "shard int, size long, words binary, columns binary, totals array<long>"
ZSTD = pa.Codec("zstd", compression_level=1)
BUCKET_BITS = 14  # the part of a hash that its place in a file tells
NUMBER_BITS = 20
RARE = (1 << NUMBER_BITS) - 1  # the number of all words that have none of their own
PLACE_SHIFT = np.uint64(42)
SORTED = 3  # the words of a run by which runs are sorted between the steps
CODED_TEXTS, CODED_CHARACTERS = 20_000, 4_000
SCORED_BYTES = 6 << 20  # texts scored at once
MAPPED_FILES = 10_000  # Linux lets a process map some 65,000


@dataclass(frozen=True)
class WordCodes:
    """Numbers of frequent words, the most frequent first; how tightly words pack depends on them, and nothing else."""

    hashes: np.ndarray  # sorted
    numbers: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> WordCodes:
        hashes = [word_hashes(data, offsets, WHITE_SPACE)[0] for _, data, offsets in text_blocks(texts)]
        words, counts = np.unique(np.concatenate([*hashes, [START, END] * len(texts)]).astype(np.uint64), return_counts=True)
        frequent = np.argsort(-counts, kind="stable")[:RARE]
        sorting = np.argsort(words[frequent])
        return WordCodes(words[frequent][sorting], sorting.astype(np.uint32))

    @cached_property
    def by_number(self) -> np.ndarray:
        words = np.zeros(RARE + 1, np.uint64)
        words[self.numbers] = self.hashes
        return words

    @cached_property
    def places(self) -> np.ndarray:
        """For the first bits of a hash, where the most frequent word that begins with them is in ``hashes``."""
        places = np.zeros(1 << 64 - int(PLACE_SHIFT), np.uint32)
        rising = np.argsort(self.numbers)[::-1]  # the most frequent word is written last and stays
        places[self.hashes[rising] >> PLACE_SHIFT] = rising
        return places

    def number(self, words: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.full(words.shape, RARE, np.uint32)
        at = self.places[words >> PLACE_SHIFT]
        missed = np.flatnonzero(self.hashes[at] != words)
        at[missed] = np.minimum(np.searchsorted(self.hashes, words[missed]), len(self.hashes) - 1)
        return np.where(self.hashes[at] == words, self.numbers[at], np.uint32(RARE))

    def pack(self, numbers: np.ndarray, words: np.ndarray, place: np.ndarray) -> bytes:
        """Runs sorted by their words' numbers: the steps between these byte by byte, and after them the hashes of the rare words.

        ``place`` tells in which column of ``words`` each run stands.
        """
        steps = numbers.copy()
        same = np.zeros(numbers.shape[1], dtype=bool)
        same[1:] = True
        for row, following in zip(numbers[:SORTED], steps):
            following[1:] -= np.where(same[1:], row[:-1], 0)
            same[1:] &= row[1:] == row[:-1]
        row, column = np.nonzero(numbers == RARE)
        coded = pack(np.stack([steps >> shift & 255 for shift in (0, 8, 16)]).astype(np.uint8))
        return len(coded).to_bytes(8, "little") + coded + pack(words[row, place[column]])

    def unpack(self, packed: bytes, length: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The (length, size) hashes and numbers again."""
        end = 8 + int.from_bytes(packed[:8], "little")
        low, middle, high = unpack(packed[8:end], np.uint8, 3 * length * size).reshape(3, length, size).astype(np.uint32)
        numbers = low | middle << 8 | high << 16
        new = np.zeros(size, dtype=bool)
        new[:1] = True
        for row in numbers[:SORTED]:
            # Within rows that are alike so far, the steps add up from the first one on.
            sums = np.cumsum(row, dtype=np.int64)
            starts = np.flatnonzero(new)
            row[:] = sums - np.repeat(sums[starts] - row[starts], np.diff(np.append(starts, size)))
            new[1:] |= row[1:] != row[:-1]
        words, rare = self.by_number[numbers], numbers == RARE
        words[rare] = unpack(packed[end:], np.uint64, int(rare.sum()))
        return words, numbers


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How the keys sort, where each different one begins then, and the number of each key among the different ones."""
    sorting = np.argsort(keys)
    at = firsts(keys[sorting])
    number = np.empty(len(keys), np.int64)
    number[sorting] = np.repeat(np.arange(len(at)), np.diff(np.append(at, len(keys))))
    return sorting, at, number


def kinds_of(columns: np.ndarray, most: int = 255) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` most frequent rows of counts, and the number of each row among them, ``most`` for all others."""
    bits = 63 // columns.shape[1]
    small = (columns < 1 << bits).all(axis=1)
    joined = columns[small] @ (1 << bits * np.arange(columns.shape[1]))
    sorting, at, which = distinct(joined)
    first, times = sorting[at], np.diff(np.append(at, len(joined)))
    frequent = np.argsort(-times, kind="stable")[:most]
    number = np.full(len(times), most, np.uint8)
    number[frequent] = np.arange(len(frequent))
    kind = np.full(len(columns), most, np.uint8)
    kind[small] = number[which]
    kinds = np.zeros((most + 1, columns.shape[1]), np.int64)
    kinds[: len(frequent)] = columns[small][first[frequent]]
    return kinds, kind


def pack_counts(columns: np.ndarray) -> bytes:
    """Rows of counts: the number of each one's kind, then the kinds and the rows without one."""
    kinds, kind = kinds_of(columns)
    coded = pack(kind)
    return len(coded).to_bytes(8, "little") + coded + pack(np.concatenate([kinds, columns[kind == 255]]))


def unpack_counts(packed: bytes, size: int, width: int) -> np.ndarray:
    end = 8 + int.from_bytes(packed[:8], "little")
    kind = unpack(packed[8:end], np.uint8, size)
    other = kind == 255
    counts = unpack(packed[end:], np.int64, (256 + int(other.sum())) * width).reshape(-1, width)
    rows = counts[kind]
    rows[other] = counts[256:]
    return rows


def run_keys(words: np.ndarray) -> np.ndarray:
    """One hash for each column of (length, n) word hashes; a single word is its own."""
    keys = words[0]
    for following in words[1:]:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + following)
    return keys


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard number of each hash; shards are ranges, so sorted hashes are sorted by shard."""
    return ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int32)


def pack(values: np.ndarray) -> bytes:
    return ZSTD.compress(np.ascontiguousarray(values).tobytes(), asbytes=True)


def unpack(packed: bytes, dtype, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, size * np.dtype(dtype).itemsize, codec="zstd", asbytes=True), dtype=dtype)


def with_marks(words: np.ndarray, counts: np.ndarray, order: int, marks: tuple = (START, END)) -> np.ndarray:
    """(order, tokens): in the last row each text's words and then its end, above each the words before it."""
    text = np.repeat(np.arange(len(counts)), counts + 1)
    place = np.arange(len(text)) + (text + 1) * (order - 1)
    is_end = np.zeros(len(text), dtype=bool)
    is_end[np.cumsum(counts + 1) - 1] = True
    flat = np.full(len(text) + len(counts) * (order - 1), marks[0])
    flat[place[is_end]], flat[place[~is_end]] = marks[1], words
    return np.stack([flat[place - back] for back in range(order - 1, -1, -1)])


def firsts(values: np.ndarray) -> np.ndarray:
    """Where each new value of a sorted array begins."""
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    return np.flatnonzero(new)


def join_numbers(numbers: np.ndarray) -> np.ndarray:
    """The numbers of the first words of each run as one."""
    joined = np.zeros(numbers.shape[1], np.uint64)
    for row in numbers[:SORTED]:
        joined = joined << np.uint64(NUMBER_BITS) | row
    return joined


def count_numbered(joined: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The different runs among joined numbers, as (order, n) numbers, and how often each occurs."""
    joined.sort()
    at = firsts(joined)
    counts = np.diff(np.append(at, len(joined)))
    joined = joined[at]
    shifts = range(NUMBER_BITS * (order - 1), -1, -NUMBER_BITS)
    return np.stack([(joined >> np.uint64(shift)).astype(np.uint32) & RARE for shift in shifts]), counts


def by_shard(
    keys: np.ndarray, words: np.ndarray, numbers: np.ndarray, columns: np.ndarray, shards: int, codes: WordCodes, totals: np.ndarray,
    ordered: bool = False,
) -> dict[str, pa.Array]:
    """Packed rows of runs; the totals are in the first row only, for rows are summed.

    ``ordered`` says that most runs are sorted by their numbers already.
    """
    shard = shard_of(keys, shards)
    # Sorted by their words within a shard, equal neighbours pack well.
    joined = join_numbers(numbers)
    sorting = np.argsort(joined, kind="stable" if ordered else None)
    del joined
    small = shard.astype(np.uint16) if shards < 1 << 16 else shard
    sorting = sorting[np.argsort(small[sorting], kind="stable")]
    numbers, columns = numbers[:, sorting], columns[:, sorting]
    shard = shard[sorting]
    starts = firsts(shard)
    found = shard[starts]
    cuts = list(zip(starts, np.append(starts[1:], len(keys))))
    return {
        "shard": pa.array(found, pa.int32()),
        "size": pa.array([b - a for a, b in cuts], pa.int64()),
        "words": pa.array([codes.pack(numbers[:, a:b], words, sorting[a:b]) for a, b in cuts], pa.binary()),
        "columns": pa.array([pack_counts(columns[:, a:b].T) for a, b in cuts], pa.binary()),
        "totals": pa.array([totals.tolist()] + [[0] * len(totals)] * (len(cuts) - 1), pa.list_(pa.int64())),
    }


def no_totals(order: int) -> np.ndarray:
    """Room for the number of runs of each length with counts of 1 to 4, and for tokens, words and pairs."""
    return np.zeros(4 * order + 3, dtype=np.int64)


def count_runs(order: int, shards: int, codes: WordCodes):
    """A function for ``mapInArrow`` from (text) to packed counts of runs by shard.

    Runs whose words all have numbers are sorted and counted as one number each,
    the others by their hashes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joined, rare, size = [], [], 0
        marks = tuple(codes.number(np.array([START, END])))

        def counted() -> pa.RecordBatch:
            numbers, counts = count_numbered(np.concatenate(joined), order)
            words, others = (np.concatenate(parts, axis=1) for parts in zip(*rare))
            joined.clear(), rare.clear()
            sorting = np.argsort(run_keys(words))
            at = firsts(run_keys(words[:, sorting]))
            one = sorting[at]
            counts = np.concatenate([counts, np.diff(np.append(at, len(sorting)))])
            words = np.concatenate([codes.by_number[numbers], words[:, one]], axis=1)
            numbers = np.concatenate([numbers, others[:, one]], axis=1)
            return pa.RecordBatch.from_pydict(
                by_shard(run_keys(words), words, numbers, counts[None], shards, codes, no_totals(order), ordered=True)
            )

        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(0)):
                hashes, counts = word_hashes(data, offsets, WHITE_SPACE)
                words, numbers = with_marks(hashes, counts, order), with_marks(codes.number(hashes), counts, order, marks)
                numbered = (numbers != RARE).all(axis=0) if order <= SORTED else np.zeros(numbers.shape[1], dtype=bool)
                joined.append(join_numbers(numbers[:, numbered]))
                rare.append((words[:, ~numbered], numbers[:, ~numbered]))
                size += len(numbered)
                if size >= BLOCK_WORDS:
                    yield counted()
                    size = 0
        if size:
            yield counted()

    return run


def write(path: str, arrays: list[np.ndarray]) -> None:
    """Put arrays into a file of the model folder in one step, so that a repeated task does no harm."""
    part = f"{path}.{os.getpid()}-{os.urandom(4).hex()}"
    with open(part, "wb") as file:
        for values in arrays:
            file.write(np.ascontiguousarray(values).data)
    os.replace(part, path)


def spread(keys: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each hash in its file, and the part of it that is stored: all the rest for words, 32 bits for longer runs."""
    bucket = (keys & np.uint64((1 << BUCKET_BITS) - 1)).astype(np.int64)
    return bucket, (keys >> np.uint64(BUCKET_BITS)).astype(np.uint64 if length == 1 else np.uint32)


def count_type(length: int) -> type:
    return np.int64 if length == 1 else np.uint32


def most_kinds(width: int) -> int:
    """How many different rows of ``width`` counts have a number in a file."""
    return 15 if width == 1 else 255


@dataclass(frozen=True)
class RunFile:
    """The runs of one shard and length as they lie in a file.

    Most runs share their counts with many others: ``kinds`` lists the most
    frequent ones, 255 or for single counts 15, and ``kind`` the number of each
    run's, those of single counts two to a byte.  Runs of the number after these
    are in ``others``, with their counts in ``other_counts``.
    """

    starts: np.ndarray  # of the buckets
    kinds: np.ndarray
    others: np.ndarray
    other_counts: np.ndarray
    rest: np.ndarray
    kind: np.ndarray

    @staticmethod
    def of(keys: np.ndarray, columns: np.ndarray, length: int) -> RunFile:
        """From runs in any order and their counts, (runs, columns)."""
        bucket, rest = spread(keys, length)
        sorting = np.argsort(bucket.astype(np.uint64) << np.uint64(64 - BUCKET_BITS) | rest)
        columns = columns[sorting]
        most = most_kinds(columns.shape[1])
        kinds, kind = kinds_of(columns, most)
        others = np.flatnonzero(kind == most)
        if most < 16:
            kind = np.append(kind, np.zeros(len(kind) % 2, np.uint8))
            kind = kind[::2] | kind[1::2] << 4
        starts = np.searchsorted(bucket[sorting], np.arange((1 << BUCKET_BITS) + 1)).astype(np.uint32)
        return RunFile(starts, kinds, others.astype(np.uint32), columns[others].astype(count_type(length)), rest[sorting], kind)

    def save(self, path: str) -> None:
        sizes = np.array([len(self.rest), len(self.others), self.kinds.shape[1]], np.int64)
        write(path, [sizes, self.kinds, self.other_counts, self.rest, self.starts, self.others, self.kind])

    @staticmethod
    def open(path: str, length: int) -> RunFile:
        data = np.memmap(path, dtype=np.uint8, mode="r").view(np.ndarray)
        at = 24
        runs, others, width = (int(n) for n in data[:at].view(np.int64))

        def next_array(dtype, *shape: int) -> np.ndarray:
            nonlocal at
            start, at = at, at + int(np.prod(shape)) * np.dtype(dtype).itemsize
            return data[start:at].view(dtype).reshape(shape)

        kinds = next_array(np.int64, most_kinds(width) + 1, width)
        other_counts = next_array(count_type(length), others, width)
        rest = next_array(np.uint64 if length == 1 else np.uint32, runs)
        starts, others = next_array(np.uint32, (1 << BUCKET_BITS) + 1), next_array(np.uint32, others)
        return RunFile(starts, kinds, others, other_counts, rest, next_array(np.uint8, runs if most_kinds(width) > 15 else runs + 1 >> 1))

    def look_up(self, keys: np.ndarray, length: int) -> np.ndarray:
        """The counts of each run, 0 for unknown ones."""
        bucket, rest = spread(keys, length)
        low, high = self.starts[bucket].astype(np.int64), self.starts[bucket + 1].astype(np.int64)
        end = high
        for _ in range(int((high - low).max(initial=0)).bit_length()):
            middle = low + high >> 1
            below = (self.rest.take(middle, mode="clip") < rest) & (low < high)
            low, high = np.where(below, middle + 1, low), np.where(below, high, middle)
        found = np.flatnonzero(low < end)
        found = found[self.rest[low[found]] == rest[found]]
        counts = np.zeros((len(keys), self.kinds.shape[1]), np.int64)
        most = len(self.kinds) - 1
        kind = self.kind[low[found]] if most > 15 else self.kind[low[found] >> 1] >> (low[found] & 1) * 4 & 15
        counts[found] = self.kinds[kind]
        other = found[kind == most]
        counts[other] = self.other_counts[np.searchsorted(self.others, low[other])]
        return counts


def stored_columns(length: int, order: int) -> int:
    """How many values a run has in the files: a count for the longest, else ``COLUMNS``, the last for words only."""
    return 1 if length == order else len(COLUMNS) - (length > 1)


def merge_runs(folder: str, length: int, order: int, shards: int, codes: WordCodes):
    """A function for ``applyInArrow``: writes a shard's runs of one length, returns what they add to the next shorter ones."""

    def run(table: pa.Table) -> pa.Table:
        sizes = table["size"].to_pylist()
        words, numbers = (np.concatenate(parts, axis=1) for parts in zip(*(codes.unpack(w.as_py(), length, n) for w, n in zip(table["words"], sizes))))
        width = 1 if length == order else len(COLUMNS)
        packed = np.concatenate([unpack_counts(c.as_py(), n, width) for c, n in zip(table["columns"], sizes)]).T
        keys = run_keys(words)
        sorting = np.argsort(keys)
        keys = keys[sorting]
        at = firsts(keys)
        columns = np.stack([np.add.reduceat(c[sorting], at, dtype=np.int64) for c in packed])
        keys, words, numbers = keys[at], words[:, sorting[at]], numbers[:, sorting[at]]
        del packed, sorting

        shard = int(table["shard"][0].as_py())
        RunFile.of(keys, columns[: stored_columns(length, order)].T, length).save(os.path.join(folder, f"runs-{length}-{shard}"))
        counts, seen = columns[0], columns[-1]
        totals = np.sum(table["totals"].to_pylist(), axis=0)
        totals[4 * length - 4 : 4 * length] = [(counts == k).sum() for k in (1, 2, 3, 4)]
        if length == 1:
            totals[-3:] = seen.sum(), (seen > 0).sum(), counts.sum()
            return pa.table(
                {
                    "shard": pa.array([shard], pa.int32()),
                    "size": pa.array([0], pa.int64()),
                    "words": pa.nulls(1, pa.binary()),
                    "columns": pa.nulls(1, pa.binary()),
                    "totals": pa.array([totals.tolist()], pa.list_(pa.int64())),
                }
            )

        # Each run is one more for what comes before its last word, and for what comes after its first.
        shorter, numbers = (np.concatenate([w[:-1], w[1:]], axis=1) for w in (words, numbers))
        keys = run_keys(shorter)
        sorting, at, which = distinct(keys)
        begins, ends = which[: len(counts)], which[len(counts) :]
        total = lambda runs, values=None: np.bincount(runs, values, len(at)).astype(np.int64)
        sums = {
            "before": total(ends[counts > 0]),
            "followed": total(begins, counts),
            "once": total(begins[counts == 1]),
            "twice": total(begins[counts == 2]),
            "more": total(begins[counts > 2]),
            "seen": total(ends, seen),
        }
        one = sorting[at]
        return pa.table(by_shard(keys[one], shorter[:, one], numbers[:, one], np.stack([sums[c] for c in COLUMNS]), shards, codes, totals))

    return run


def discounts(one: int, two: int, three: int, four: int) -> np.ndarray:
    """What modified Kneser-Ney smoothing takes off counts of 0, 1, 2 and more, from the numbers of counts 1 to 4."""
    if not (one and two and three and four):
        return np.array([0.0, 0.5, 1.0, 1.5])
    y = one / (one + 2 * two)
    found = np.array([0.0, 1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three])
    return np.clip(found, [0, 0.05, 0.05, 0.05], [0, 1, 2, 3])


@dataclass(frozen=True)
class LanguageModel:
    """A model folder, its number of shards, its longest run of words and the totals of its counts."""

    folder: str
    shards: int
    order: int
    tokens: int
    words: int
    pairs: int
    counts: tuple[tuple[int, int, int, int], ...]  # for each length: how many runs have counts of 1 to 4

    def __reduce__(self):
        return LanguageModel, (self.folder, self.shards, self.order, self.tokens, self.words, self.pairs, self.counts)

    @cached_property
    def files(self) -> OrderedDict[str, RunFile | None]:
        """The files mapped now, the one used last at the end."""
        return OrderedDict()

    def mapped(self, name: str, length: int) -> RunFile | None:
        if name not in self.files:
            path = os.path.join(self.folder, name)
            self.files[name] = RunFile.open(path, length) if os.path.exists(path) else None
            if len(self.files) > MAPPED_FILES:
                self.files.popitem(last=False)
        self.files.move_to_end(name)
        return self.files[name]

    def look_up(self, runs: np.ndarray) -> np.ndarray:
        """The values stored for (length, n) runs of words, 0 for unknown ones."""
        length = len(runs)
        keys = run_keys(runs)
        sorting, at, back = distinct(keys)
        asked = keys[sorting[at]]
        found = np.zeros((len(asked), stored_columns(length, self.order)), dtype=np.int64)
        shard = shard_of(asked, self.shards)
        starts = firsts(shard)
        for s, a, b in zip(shard[starts], starts, np.append(starts[1:], len(asked))):
            if held := self.mapped(f"runs-{length}-{s}", length):
                found[a:b] = held.look_up(asked[a:b], length)
        return found[back]

    def score(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 probability of the last word of each run after the others, and how often training saw that word."""
        found = self.look_up(runs[-1:])
        before, seen = found[:, 0], found[:, -1]
        one, two = self.counts[0][:2]
        less = discounts(*self.counts[0])
        spare = (less[1:] @ (one, two, self.words - one - two)) / self.pairs if self.pairs else 1.0
        chance = (before - less[np.minimum(before, 3)]) / max(self.pairs, 1) + spare / (self.words + 1)
        begins = runs[-2] == START
        for length in range(2, self.order + 1):
            # What comes before a word is the run that ended one word earlier.
            context = np.roll(found[:, 1:5], 1, axis=0)
            context[begins] = self.look_up(np.full((length - 1, 1), START))[:, 1:5]
            found = self.look_up(runs[-length:])
            count, followed = found[:, 0], context[:, 0]
            less = discounts(*self.counts[length - 1])
            share = np.where(followed > 0, (context[:, 1:] @ less[1:]) / np.maximum(followed, 1), 1.0)
            chance = (count - less[np.minimum(count, 3)]) / np.maximum(followed, 1) + share * chance
        return np.log10(chance), seen


def mounted(path: str) -> str:
    """The local path of a folder that every machine mounts."""
    parts = urlparse(path)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"the model folder must be mounted as a file system on every machine: {path}")
    return parts.path


def learn(texts: DataFrame, *, order: int = 3, text_column: str = "text", folder: str | None = None) -> LanguageModel:
    """Count a model over all rows of ``texts``; null texts are empty ones.

    The model judges a word by the ``order - 1`` words before it.

    The files go to a new folder below ``folder``, by default the cluster's
    shared checkpoint folder.  The machines must mount it as a file system.
    """
    if order < 2:
        raise ValueError(f"the order of a language model is 2 or more: {order}")
    spark = texts.sparkSession
    place = os.path.join(folder, f"model-{os.urandom(6).hex()}") if folder else run_dir(spark, "language-model")
    place = mounted(place)
    os.makedirs(place)
    words = texts.select(F.col(text_column).cast("string").alias("text"))
    size = words.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    shards = int(1 + size // SHARD_CHARACTERS)
    first = words.select(F.left("text", F.lit(CODED_CHARACTERS)).alias("text")).take(CODED_TEXTS)
    codes = WordCodes.of(pa.array([r.text for r in first], pa.string()))
    rows = words.mapInArrow(count_runs(order, shards, codes), ROWS)
    for length in range(order, 0, -1):
        rows = rows.groupBy("shard").applyInArrow(merge_runs(place, length, order, shards, codes), ROWS)
    totals = no_totals(order).tolist()
    for at, total in rows.select(F.posexplode("totals").alias("at", "total")).groupBy("at").agg(F.sum("total")).collect():
        totals[at] = total
    counts = tuple(tuple(totals[k : k + 4]) for k in range(0, 4 * order, 4))
    return LanguageModel(place, shards, order, *totals[-3:], counts)


def score_texts(documents: DataFrame, model: LanguageModel, *, text_column: str = "text") -> DataFrame:
    """All columns plus n_tokens, n_known, train_tokens, base_score, score and perplexity, for each whole text.

    Tokens are words split at ASCII white space, with A-Z in lower case, and
    one end; a null text has only the end.  ``score`` is the model's log10
    probability of the text, ``base_score`` that of single words with one added
    to each count.  Existing columns of these names are replaced.
    """
    added = "n_tokens long, n_known long, train_tokens long, base_score double, score double"
    rows = documents.drop("n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity")
    at = rows.columns.index(text_column)
    schema = rows.select("*", *(F.lit(None).cast(kind).alias(name) for name, kind in (a.split() for a in added.split(", ")))).schema
    total, words = model.tokens, model.words

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, offsets in text_blocks(batch.column(at), SCORED_BYTES):
                hashes, counts = word_hashes(data, offsets, WHITE_SPACE)
                chance, seen = model.score(with_marks(hashes, counts, model.order))
                tokens = counts + 1
                starts = np.cumsum(tokens) - tokens
                base = np.add.reduceat(np.log10(seen + 1), starts) - tokens * np.log10(total + words + 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        *batch.slice(start, len(counts)).columns,
                        pa.array(tokens, pa.int64()),
                        pa.array(np.add.reduceat((seen > 0).astype(np.int64), starts)),
                        pa.array(np.full(len(counts), total), pa.int64()),
                        pa.array(base),
                        pa.array(np.add.reduceat(chance, starts)),
                    ],
                    names=schema.names,
                )

    return rows.mapInArrow(run, schema).withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
