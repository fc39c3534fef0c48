"""Find passages that repeat anywhere in a corpus, and cut all but their first occurrence.

Repeats are the intervals of an enhanced suffix array whose suffixes share at
least ``LENGTH`` bytes and differ in the byte before them (else a longer repeat
holds them all).  A corpus has too many suffixes to sort in one place, so texts
are cut first:

* Every string of ``LENGTH`` bytes is filed under its least 32-byte substring by
  hash.  Equal strings have the same one, wherever they stand.
* Substrings that occur once in the corpus file no repeats and are left out.
* All surroundings of one substring meet in one task, which sorts their suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chatlake.llm.hashing import prefix_hash, span_hash, text_blocks
from chatlake.llm.storage import stored

LENGTH = 100
GRAM = 32
SPREAD = LENGTH - GRAM + 1  # number of substrings of GRAM bytes in a string of LENGTH bytes
SUFFIXES = 1 << 18  # sorted at a time


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings of ``LENGTH`` bytes whose least substring is the same one.

    Returns (hash of the substring, text, first start, last start) of each run;
    starts count from the beginning of the text.
    """
    n = len(data) - LENGTH + 1
    if n <= 0:
        return (np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 3)
    grams = len(data) - GRAM + 1
    at = np.arange(grams)
    hashes = span_hash(prefix_hash(data), at, at + GRAM)
    # The position in the lower half settles ties, so a substring that recurs within a string starts a run of its own.
    keys = (hashes & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    # Sliding minimum: running minima from both ends of blocks of SPREAD values.
    padded = np.full(-(-grams // SPREAD) * SPREAD, np.uint64(2**64 - 1))
    padded[:grams] = keys
    padded = padded.reshape(-1, SPREAD)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:n], ahead[SPREAD - 1 : SPREAD - 1 + n])
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = owner[:n] == owner[LENGTH - 1 :]
    new = np.ones(n, dtype=bool)
    new[1:] = (least[1:] != least[:-1]) | (owner[1:n] != owner[: n - 1])
    first = np.flatnonzero(new & inside)
    last = np.append(np.flatnonzero(new), n)
    last = last[np.searchsorted(last, first, side="right")] - 1
    text = owner[first]
    last = np.minimum(last, offsets[text + 1] - LENGTH)
    gram = hashes[(least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)]
    return gram, text, first - offsets[text], last - offsets[text]


def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(mark, text) rows to (gram, mark, place); ``place`` numbers the runs of a text."""
    for batch in batches:
        for start, data, offsets in text_blocks(batch.column(1)):
            gram, text, _, _ = anchors(data, offsets)
            place = np.arange(len(text)) - np.searchsorted(text, text)
            yield pa.RecordBatch.from_arrays(
                [pa.array(gram.view(np.int64)), batch.column(0).take(pa.array(start + text)), pa.array(place, pa.int32())],
                names=["gram", "mark", "place"],
            )


def cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(mark, own, text, places) rows to (gram, piece, own, mark, start): the bytes of the runs in ``places``."""
    for batch in batches:
        for start, data, offsets in text_blocks(batch.column(2), 1 << 20):
            rows = len(offsets) - 1
            gram, text, first, last = anchors(data, offsets)
            begins = np.searchsorted(text, np.arange(rows))
            places = batch.column(3).slice(start, rows)
            wanted = np.sort(places.flatten().to_numpy() + np.repeat(begins, pc.list_value_length(places).to_numpy()))
            text, first = text[wanted], first[wanted]
            sizes = last[wanted] - first + LENGTH
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            spot = np.arange(bounds[-1]) + np.repeat(offsets[text] + first - bounds[:-1], sizes)
            pieces = pa.Array.from_buffers(
                pa.binary(), len(text), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data[spot])]
            )
            row = pa.array(start + text)
            yield pa.RecordBatch.from_arrays(
                [pa.array(gram[wanted].view(np.int64)), pieces, batch.column(1).take(row), batch.column(0).take(row), pa.array(first, pa.int32())],
                names=["gram", "piece", "own", "mark", "start"],
            )


def suffix_intervals(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Maximal repeats among pieces of text: (length, suffixes), each suffix given by its first byte.

    Sorts all suffixes of at least ``LENGTH`` bytes, drops those whose equals
    all have the same byte before them, and scans the lengths of common
    prefixes with a stack of open intervals.
    """
    counts = stops - starts - LENGTH + 1
    ends = np.cumsum(counts)
    suffix = np.arange(ends[-1]) + np.repeat(starts - ends + counts, counts)
    stop = np.repeat(stops, counts)
    before = np.where(suffix == np.repeat(starts, counts), -1 - np.arange(len(suffix)), data[suffix - 1].astype(np.int64))
    keys = np.ascontiguousarray(sliding_window_view(data, LENGTH)[suffix]).view(f"S{LENGTH}").ravel()
    order = np.argsort(keys, kind="stable")
    suffix, stop, before, keys = suffix[order], stop[order], before[order], keys[order]
    same = np.zeros(len(keys) + 1, dtype=bool)
    same[1:-1] = keys[1:] == keys[:-1]
    del keys
    heads = np.flatnonzero(~same[:-1])
    runs = np.diff(np.append(heads, len(suffix)))
    varied = np.minimum.reduceat(before, heads) != np.maximum.reduceat(before, heads)
    keep = np.repeat(varied & (runs > 1), runs)
    suffix, stop, before, runs = suffix[keep], stop[keep], before[keep], runs[varied & (runs > 1)]
    if not len(suffix):
        return
    # Within a run of equal beginnings, sort by what follows and measure the common prefixes.
    run = np.repeat(np.arange(len(runs)), runs)
    most = int((stop - suffix).max())
    tail = np.zeros((len(suffix), most - LENGTH + 1), dtype=np.uint8)
    for k in range(LENGTH, most):
        here = suffix + k < stop
        tail[here, k - LENGTH] = data[suffix[here] + k]
    order = np.lexsort((stop - suffix, tail.view(f"S{tail.shape[1]}").ravel(), run))
    suffix, stop, before, tail = suffix[order], stop[order], before[order], tail[order]
    size = stop - suffix
    differ = tail[1:] != tail[:-1]
    common = LENGTH + np.where(differ.any(axis=1), differ.argmax(axis=1), tail.shape[1])
    common = np.minimum(common, np.minimum(size[1:], size[:-1]))
    common[run[1:] != run[:-1]] = 0
    open_at: list[tuple[int, int]] = []  # (common length, first suffix)
    for i, length in enumerate([*common.tolist(), 0], start=1):
        left = i - 1
        while open_at and open_at[-1][0] > length:
            shared, left = open_at.pop()
            if (before[left:i] != before[left]).any():
                yield shared, suffix[left:i]
        if length and (not open_at or open_at[-1][0] < length):
            open_at.append((length, left))


def repeats_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces sorted by (gram, piece, own, start) to (mark, start, length, first): occurrences of repeats.

    Equal pieces are one repeat; of each, the first occurrence then stands for
    the piece in the suffix array of its gram.
    """
    held: list[pa.RecordBatch] = []
    last_piece = last_spot = None  # (gram, piece) and (mark, start) at the end of the batch before

    def search() -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held).combine_chunks()
        held.clear()
        if table.num_rows < 2:
            return
        piece = table["piece"].combine_chunks().cast(pa.large_binary())
        piece = piece.chunk(0) if isinstance(piece, pa.ChunkedArray) else piece
        _, bounds, data = piece.buffers()
        bounds = np.frombuffer(bounds, np.int64)[piece.offset : piece.offset + len(piece) + 1]
        data = np.frombuffer(data, np.uint8)
        order = pc.sort_indices(table.select(["own", "start"]), [("own", "ascending"), ("start", "ascending")], null_placement="at_start")
        rank = np.empty(len(piece), np.int64)
        rank[order.to_numpy()] = np.arange(len(piece))
        row, start, length, first = [], [], [], []
        for shared, suffixes in suffix_intervals(data, bounds[:-1], bounds[1:]):
            rows = np.searchsorted(bounds, suffixes, side="right") - 1
            row.append(rows)
            start.append(suffixes - bounds[rows])
            length.append(np.full(len(rows), shared))
            place = rank[rows] * (LENGTH + SPREAD) + start[-1]
            first.append(place == place.min())
        if row:
            rows = np.concatenate(row)
            at = table["start"].to_numpy()[rows] + np.concatenate(start)
            yield result(table["mark"].take(pa.array(rows)), at, np.concatenate(length), np.concatenate(first))

    def result(mark, start: np.ndarray, length: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
        mark = mark.combine_chunks() if isinstance(mark, pa.ChunkedArray) else mark
        return pa.RecordBatch.from_arrays(
            [mark, pa.array(start, pa.int32()), pa.array(length, pa.int32()), pa.array(first, pa.bool_())],
            names=["mark", "start", "length", "first"],
        )

    waiting = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        # A row that is there twice is one occurrence.
        _, piece, _, mark, start = batch.columns
        twice = np.zeros(batch.num_rows, dtype=bool)
        twice[0] = last_spot == (mark[0].as_py(), start[0].as_py())
        twice[1:] = pc.and_(pc.equal(mark[1:], mark[:-1]), pc.equal(start[1:], start[:-1])).to_numpy(zero_copy_only=False)
        last_spot = (mark[-1].as_py(), start[-1].as_py())
        batch = batch.filter(pa.array(~twice))
        n = batch.num_rows
        if not n:
            continue
        gram, piece = batch.column(0), batch.column(1)
        equal = np.zeros(n, dtype=bool)
        equal[0] = last_piece == (gram[0].as_py(), piece[0].as_py())
        equal[1:] = pc.and_(pc.equal(gram[1:], gram[:-1]), pc.equal(piece[1:], piece[:-1])).to_numpy(zero_copy_only=False)
        last_piece = (gram[n - 1].as_py(), piece[n - 1].as_py())
        again = batch.filter(pa.array(equal))
        sizes = pc.binary_length(again.column(1)).to_numpy()
        yield result(again.column(3), again.column(4).to_numpy(), sizes, np.zeros(len(sizes), bool))
        fresh = batch.filter(pa.array(~equal))
        # A gram's pieces are sorted together: search what is held where a new gram begins.
        gram = fresh.column(0).to_numpy()
        turns = np.flatnonzero(gram[1:] != gram[:-1]) + 1
        if held and len(gram) and held[-1].column(0)[-1].as_py() != gram[0]:
            turns = np.append(0, turns)
        suffixes = np.concatenate([[0], np.cumsum(pc.binary_length(fresh.column(1)).to_numpy() - LENGTH + 1)])
        done = 0
        for turn in turns:
            if waiting + suffixes[turn] - suffixes[done] >= SUFFIXES:
                held.append(fresh.slice(done, turn - done))
                yield from search()
                done, waiting = turn, 0
        if done < len(gram):
            held.append(fresh.slice(done))
            waiting += int(suffixes[-1] - suffixes[done])
    if held:
        yield from search()


def cut_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(rest, n_bytes, text, spans) rows to (rest, n_bytes, removed, kept): merged spans and the bytes outside them."""
    for batch in batches:
        removed, kept = [], []
        for text, spans in zip(batch.column(2), batch.column(3)):
            text, merged, parts, done = text.as_py() or b"", [], [], 0
            for start, length in sorted((s["start"], s["length"]) for s in spans.as_py() or ()):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], start + length)
                else:
                    merged.append([start, start + length])
            for start, stop in merged:
                parts.append(text[done:start])
                done = stop
            removed.append([{"start": a, "length": b - a} for a, b in merged])
            kept.append(b"".join([*parts, text[done:]]))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:2], pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))), pa.array(kept, pa.binary())],
            names=["rest", "n_bytes", "removed", "kept"],
        )


def cut_repeats(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All columns but the text, plus n_bytes, removed and kept, one row per row of ``documents``.

    ``removed`` lists the (start, length) byte spans that lie in a string of at
    least ``LENGTH`` bytes which also starts earlier: in a document with a
    smaller id, or further ahead in the same one.  ``kept`` is the rest of the
    text as bytes.  Repeats are judged on the whole input, never across
    documents.  A null text is empty; a null id comes before all others; rows
    with equal id and text get equal results.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    text = F.coalesce(F.col(text_column).cast("string"), F.lit("")).cast("binary")
    rest = [c for c in documents.columns if c not in (text_column, "n_bytes", "removed", "kept")]
    rows = documents.select(F.col(id_column).alias("id"), F.struct(*rest).alias("rest"), text.alias("text")).withColumn("mark", F.unhex(F.md5("text")))
    # Equal texts are one text, owned by the smallest id; its copies are repeats from end to end.
    owners = rows.groupBy("mark").agg(F.min(F.struct("id")).alias("own"))

    found = rows.select("mark", "text").mapInArrow(list_anchors, "gram long, mark binary, place int")
    spot = F.xxhash64("mark", "place")  # the same one in copies of a text
    shared = found.groupBy("gram").agg(F.min(spot).alias("least"), F.max(spot).alias("most")).where("least != most").select("gram")
    places = stored(found.join(shared, "gram").groupBy("mark").agg(F.collect_set("place").alias("places")), "places")
    owned = rows.select("mark", "id", "text").join(places.join(owners, "mark"), "mark").where(F.struct("id").eqNullSafe(F.col("own")))
    pieces = owned.select("mark", F.col("id").alias("own"), "text", "places").mapInArrow(
        cut_pieces, f"gram long, piece binary, own {kind}, mark binary, start int"
    )
    ordered = pieces.repartition("gram").sortWithinPartitions("gram", "piece", "own", "start")
    repeats = ordered.mapInArrow(repeats_of, "mark binary, start int, length int, first boolean")
    spans = stored(repeats.where("not first").groupBy("mark").agg(F.collect_set(F.struct("start", "length")).alias("spans")), "spans")

    size = F.octet_length("text")
    copy = ~F.struct("id").eqNullSafe(F.col("own")) & (size >= LENGTH)
    whole = F.array(F.struct(F.lit(0).alias("start"), size.alias("length")))
    marked = rows.join(owners.join(spans, "mark", "left"), "mark")
    marked = marked.select("rest", size.cast("long").alias("n_bytes"), "text", F.when(copy, whole).otherwise(F.col("spans")).alias("spans"))
    span = "array<struct<start:long,length:long>>"
    held = marked.schema["rest"].dataType
    schema = StructType().add("rest", held).add("n_bytes", "long").add("removed", StructType.fromDDL(f"x {span}")["x"].dataType).add("kept", "binary")
    return marked.mapInArrow(cut_text, schema).select("rest.*", "n_bytes", "removed", "kept")
