"""Access to the input tables of a run, stored as Parquet in one folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "export_files",
    "peer_entries",
    "chat_entries",
    "dump_messages",
    "rich_messages",
    "media_files",
    "archive_lines",
    "archive_manifests",
)


class Tables:
    """Lazily opened input tables ``<folder>/<name>.parquet``.

    Opening a table only reads its footer; column pruning and filter push-down
    reach the scan through every operator built on top.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def load(self, name: str) -> DataFrame:
        path = f"{self.folder}/{name}.parquet"
        return self.spark.read.parquet(path)

    @cached_property
    def export_files(self) -> DataFrame:
        return self.load("export_files")

    @cached_property
    def peer_entries(self) -> DataFrame:
        return self.load("peer_entries")

    @cached_property
    def chat_entries(self) -> DataFrame:
        return self.load("chat_entries")

    @cached_property
    def dump_messages(self) -> DataFrame:
        return self.load("dump_messages")

    @cached_property
    def rich_messages(self) -> DataFrame:
        return self.load("rich_messages")

    @cached_property
    def media_files(self) -> DataFrame:
        return self.load("media_files")

    @cached_property
    def archive_lines(self) -> DataFrame:
        return self.load("archive_lines")

    @cached_property
    def archive_manifests(self) -> DataFrame:
        return self.load("archive_manifests")
