"""Finishing an export that was stopped midway, in the chat files that it left."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from chatlake.operators import messages
from chatlake.operators.dump_archive import chat_file
from chatlake.operators.ordering import RICH_KEY, running_totals
from chatlake.plans import publish
from chatlake.plans.folder_jobs import publish_manifests, stored
from chatlake.sources.archive_folder import account_folder


def _runs(batch):
    """Rows of a batch that follow each other in one file: ``path, start, first row, lines as bytes``."""
    path, start, lines, end = None, 0, [], None
    for row, (p, s, line) in enumerate(zip(*[batch.column(c).to_pylist() for c in ("path", "start", "line")])):
        if (p, s) != (path, end):
            if lines:
                yield path, start, lines
            path, start, lines, end = p, s, [], s
        lines.append(line.encode() + b"\n")
        end += len(lines[-1])
    if lines:
        yield path, start, lines


def _compare(root: str):
    """For tasks: whether the files below ``root`` hold each line at its place already."""

    def compare(batches):
        import pyarrow as pa
        from pyarrow import fs

        storage, base = fs.FileSystem.from_uri(root)
        for batch in batches:
            kept = []
            for path, start, lines in _runs(batch):
                name, size = f"{base}/{path}", sum(map(len, lines))
                held = b""
                if (storage.get_file_info(name).size or 0) > start:
                    with storage.open_input_file(name) as file:
                        held = file.read_at(size, start)
                at = 0
                for line in lines:
                    kept.append(held[at : at + len(line)] == line)
                    at += len(line)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(kept, pa.bool_())], [*batch.schema.names, "kept"])

    return compare


def _write(base: str):
    """For tasks: write each line to its place in the files below the mounted folder ``base``."""

    def write(batches):
        import os

        import pyarrow as pa

        for batch in batches:
            for path, start, lines in _runs(batch):
                name = f"{base}/{path}"
                os.makedirs(os.path.dirname(name), exist_ok=True)
                with open(os.open(name, os.O_WRONLY | os.O_CREAT, 0o644), "wb") as file:
                    file.seek(start)
                    file.writelines(lines)
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows], pa.int64())], ["written"])

    return write


def mounted_path(root: str) -> str | None:
    """The path of a folder that tasks can open as a local or mounted one; None for other storage."""
    from pyarrow import fs

    storage, base = fs.FileSystem.from_uri(root)
    return base if isinstance(storage, fs.LocalFileSystem) else None


def write_missing(spark: SparkSession, lines: DataFrame, root: str) -> None:
    """Write the lines that are not ``kept`` into the files below ``root``.

    On a mounted folder each line goes to its own place, so many tasks share a large
    file and a repeated task writes the same bytes again.  Storage that cannot write
    inside a file gets the unfinished files anew, each replaced in one step.
    """
    missing = lines.filter(~F.col("kept"))
    base = mounted_path(root)
    if base is None:
        publish.write_files(spark, lines.join(missing.select("path").distinct(), "path", "left_semi"), root, ["line_no"])
    else:
        missing.select("path", "start", "line").mapInArrow(_write(base), "written long").agg(F.sum("written")).collect()


def resume_export(spark: SparkSession, rich: DataFrame, root: str) -> DataFrame:
    """Finish the export of ``rich`` below ``root``; all lines of its chat files, ``kept`` if they were there before.

    Every line has a fixed place in its file, the sum of the lines before it.  A line
    that the stopped run wrote whole is found there and left alone; a line that is
    cut off, inside a character or elsewhere, and all lines not yet there are
    written.  Each account's manifest follows once its files are complete.  Rows
    that break the message contract are left out and listed, without their text,
    in ``_tables/resumed-<run>/left_out``.  Resuming a finished export writes no line.
    """
    tables = f"{root}/_tables/resumed-{uuid.uuid4().hex[:12]}"
    size = (F.octet_length("line") + 1).alias("size")
    built = messages.built_with_lines(rich.dropDuplicates(RICH_KEY)).select("account_id", *RICH_KEY, "id", "date", "bad", "rules", "line", size)
    built = stored(built, f"{tables}/built")
    stored(built.filter("bad").drop("bad", "date", "line", "size"), f"{tables}/left_out")
    chat, order = ["account_id", "chat_id"], ["source_file", "msg_pos"]
    placed = running_totals(built.filter("not bad"), chat, order, {"start": "size", "line_no": None})
    file = chat_file(F.col("chat_id"))
    numbered = placed.select(
        *chat, "id", "date", F.concat(account_folder(F.col("account_id")), F.lit("/"), file).alias("path"), file.alias("file"), "line_no", "start", "line"
    )
    compared = numbered.mapInArrow(_compare(root), StructType([*numbered.schema.fields, StructField("kept", BooleanType())]))
    lines = stored(compared, f"{tables}/lines")
    write_missing(spark, lines, root)
    publish_manifests(spark, lines, root)
    return lines.select(*chat, "file", "line_no", "line", "kept")
