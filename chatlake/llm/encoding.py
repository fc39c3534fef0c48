"""Encode whole documents into the token ids a model trains on, and back."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, IntegerType, StringType, StructField, StructType

from chatlake.llm.pieces import MARK, Pieces


ROWS = 500  # texts that a worker holds in both forms at a time


def encode_texts(texts: list[str], pieces: Pieces) -> pa.ListArray:
    """Piece ids of the best segmentation of each text."""
    encoded = [b"".join(map(pieces.codes.__getitem__, pieces.words(text))) for text in texts]
    offsets = np.cumsum([0, *(len(e) // 4 for e in encoded)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(encoded), dtype=np.int32)))


def decode_ids(ids: pa.ListArray, pieces: Pieces) -> list[str]:
    """The texts that lists of piece ids spell; null lists spell nothing."""
    return [
        b"".join(pieces.spelled[v.values.to_numpy()].tolist()).decode("utf-8", "replace").replace(MARK, " ")[1:] if v.is_valid else ""
        for v in ids
    ]


def with_column(documents: DataFrame, source: str, name: str, kind: DataType, function) -> DataFrame:
    """``documents`` with the column ``name`` that ``function`` makes from ``source``, replacing one of that name."""
    kept = documents.drop(name)
    at = kept.columns.index(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                yield pa.RecordBatch.from_arrays([*part.columns, function(part.column(at))], names=[*part.schema.names, name])

    return kept.mapInArrow(run, StructType([*kept.schema, StructField(name, kind)]))


def encode(documents: DataFrame, pieces: Pieces, *, text_column: str = "text", ids_column: str = "token_ids") -> DataFrame:
    """All columns plus ``ids_column`` (array<int>): the best segmentation of each whole text.

    A null or empty text gives an empty array.
    """
    run = lambda column: encode_texts([v or "" for v in column.to_pylist()], pieces)
    return with_column(documents, text_column, ids_column, ArrayType(IntegerType()), run)


def decode(documents: DataFrame, pieces: Pieces, *, ids_column: str = "token_ids", text_column: str = "decoded") -> DataFrame:
    """All columns plus ``text_column``: the text that the ids stand for.

    Decoding returns the encoded text exactly, except that the tokenizer's own
    word mark (U+2581) comes back as a space.
    """
    return with_column(documents, ids_column, text_column, StringType(), lambda column: pa.array(decode_ids(column, pieces), pa.string()))


def encode_and_check(documents: DataFrame, pieces: Pieces, *, text_column: str = "text") -> DataFrame:
    """All columns plus ``token_ids``, ``n_tokens`` and ``round_trip``: whether decoding gives the text back."""
    added = ("token_ids", "n_tokens", "round_trip")
    fields = [("ids", ArrayType(IntegerType())), ("same", BooleanType())]

    def run(column: pa.Array) -> pa.StructArray:
        texts = [v or "" for v in column.to_pylist()]
        ids = encode_texts(texts, pieces)
        same = [text.replace(MARK, " ") == back for text, back in zip(texts, decode_ids(ids, pieces))]
        return pa.StructArray.from_arrays([ids, pa.array(same, pa.bool_())], names=["ids", "same"])

    kept = documents.drop(*added)
    coded = with_column(kept, text_column, "_coded", StructType([StructField(*f) for f in fields]), run)
    return coded.select(
        *kept.columns,
        F.col("_coded.ids").alias("token_ids"),
        F.size("_coded.ids").cast("long").alias("n_tokens"),
        F.col("_coded.same").alias("round_trip"),
    )
