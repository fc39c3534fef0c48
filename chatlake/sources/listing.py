"""Files of a folder with their sizes, listed by Spark's tasks without reading any content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake import session

LISTED = "path string, length long, modified timestamp"
ROWS_AT_ONCE = 10_000


def _entries(root: str):
    """For tasks: the entries of each folder ``path`` below ``root``; folders have no length."""

    def list_folders(batches):
        import pyarrow as pa
        from pyarrow import fs

        storage, base = fs.FileSystem.from_uri(root)
        types = [pa.string(), pa.int64(), pa.timestamp("us", "UTC")]
        for batch in batches:
            for folder in batch.column("path").to_pylist():
                inside = storage.get_file_info(fs.FileSelector(f"{base}/{folder}"))
                for first in range(0, len(inside), ROWS_AT_ONCE):
                    found = inside[first : first + ROWS_AT_ONCE]
                    columns = [
                        [f"{folder}/{f.base_name}".lstrip("/") for f in found],
                        [f.size if f.is_file else None for f in found],
                        [f.mtime for f in found],
                    ]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["path", "length", "modified"])

    return list_folders


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """``path, length, modified`` of every file below ``root``, at any depth.

    Unlike Spark's own readers, this also lists empty files and those whose names
    begin with a dot or an underscore.  The folders of one depth are dealt over all
    tasks, and what they hold is stored before the next depth.
    """
    tables = session.run_dir(spark, "listing")
    level, folders = 0, spark.createDataFrame([("",)], "path string")
    while not folders.isEmpty():
        deal = F.xxhash64("path")
        folders.repartition(deal).mapInArrow(_entries(root), LISTED).write.mode("errorifexists").parquet(f"{tables}/depth={level}")
        folders = spark.read.schema(LISTED).parquet(f"{tables}/depth={level}").filter(F.col("length").isNull()).select("path")
        level += 1
    return spark.read.schema(LISTED).parquet(*[f"{tables}/depth={n}" for n in range(level)]).filter(F.col("length").isNotNull())
