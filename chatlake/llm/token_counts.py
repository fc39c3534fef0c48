"""Count the tokens of whole documents without building the tokens."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.llm.pieces import Pieces


def count_tokens(documents: DataFrame, pieces: Pieces, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_chars, n_tokens) of every row: characters and tokenizer pieces of its whole text.

    The count is that of the best segmentation; the search carries only the
    best score and piece count of each position.  A null or empty text has no
    tokens; repeated rows stay repeated; other columns are ignored.
    """
    kind = documents.schema[id_column].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pieces.counts
        for batch in batches:
            tokens, chars = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                chars.append(len(text))
                tokens.append(sum(map(known.__getitem__, pieces.words(text))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(chars, pa.int64()), pa.array(tokens, pa.int64())],
                names=["id", "n_chars", "n_tokens"],
            )

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(count, f"id {kind}, n_chars long, n_tokens long").withColumnRenamed("id", id_column)
