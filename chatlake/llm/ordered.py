"""One result for each group of rows, read in order as a stream."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class Fold(Protocol):
    """What is known of a group so far."""

    def add(self, *values: Any) -> None: ...

    def result(self) -> tuple: ...


def fold_in_order(rows: DataFrame, group: str, order: list[str], values: list[str], start: Callable[[], Fold], schema: str) -> DataFrame:
    """Show each group's ``values`` in ``order`` to what ``start`` makes for the group; its results, after the ``group`` column.

    A group passes one task as a sorted stream: the task holds one batch of rows
    and what the fold keeps, however large the group is.  Rows whose group is
    null form a group; without rows there are no results.
    """
    dealt = rows.select(group, *order, *values).repartition(group).sortWithinPartitions(group, *order).select(group, *values)
    full = StructType([*rows.select(group).schema, *StructType.fromDDL(schema)])
    arrow = to_arrow_schema(full)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        current, fold = None, None

        def packed() -> pa.RecordBatch:
            columns = [pa.array(c, f.type) for c, f in zip(zip(*done), arrow)]
            done.clear()
            return pa.RecordBatch.from_arrays(columns, schema=arrow)

        for batch in batches:
            for key, *seen in zip(*(c.to_pylist() for c in batch.columns)):
                if fold is None or key != current:
                    if fold is not None:
                        done.append((current, *fold.result()))
                    current, fold = key, start()
                fold.add(*seen)
            if len(done) >= 1000:
                yield packed()
        if fold is not None:
            done.append((current, *fold.result()))
            yield packed()

    return dealt.mapInArrow(run, full)
