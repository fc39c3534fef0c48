"""One current version of every message, out of a published archive and later deliveries; and names for unnamed senders."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.operators import archive, dumps, refresh

MESSAGE = ["account_id", "chat_id", "id"]


def compact_archive(rich: DataFrame, archive_lines: DataFrame, archive_manifests: DataFrame) -> DataFrame:
    """The ``current_versions`` without their dates."""
    return current_versions(rich, archive_lines, archive_manifests).drop("date")


def current_versions(rich: DataFrame, archive_lines: DataFrame, archive_manifests: DataFrame) -> DataFrame:
    """The current version of each message: the one edited last, a delivered one before an archived one, then the latest.

    ``versions`` counts a message's different lines.  Equal lines are collapsed
    first, so a message delivered over and over costs each task one row.
    """
    rejected = archive.rejected_accounts(archive_manifests).select("account_id")
    archived = archive.read_archive_with_lines(archive_lines, archive_manifests).select(
        *MESSAGE, "line", F.struct("edit_date", F.lit(False).alias("delivered"), F.col("file").alias("path"), F.col("line_no").alias("pos"), "date").alias("rank")
    )
    delivered = refresh.good_lines(rich).join(rejected, "account_id", "left_anti").select(
        *MESSAGE, "line", F.struct("edit_date", F.lit(True).alias("delivered"), F.col("source_file").alias("path"), F.col("msg_pos").alias("pos"), "date").alias("rank")
    )
    # Spark sorts by the first key before all others, and ids differ most.
    message = MESSAGE[::-1]
    versions = archived.union(delivered).groupBy(*message, "line").agg(F.max("rank").alias("rank"))
    current = versions.groupBy(*message).agg(
        F.max("rank").alias("rank"), F.max_by("line", "rank").alias("line"), F.count(F.lit(1)).alias("versions")
    )
    origin = F.when(F.col("rank.delivered"), F.lit("delivery")).otherwise(F.lit("archive"))
    return current.select(*MESSAGE, origin.alias("origin"), "versions", "line", "rank.date")


def sender_names(export_files: DataFrame, peer_entries: DataFrame) -> DataFrame:
    """Per account, the latest name and username of every peer that one of its readable dumps names."""
    owned = dumps.readable_files(export_files).filter(F.col("account_id").isNotNull())
    names = dumps.display_names(dumps.extract_peers(peer_entries)).filter(F.col("name") != "Unknown")
    return (
        names.join(owned.select("source_file", "account_id", "exported_at"), "source_file")
        .groupBy("account_id", F.col("peer_id").alias("sender_id"))
        .agg(F.max_by(F.struct("name", "username"), F.struct("exported_at", "source_file")).alias("p"))
        .select("account_id", "sender_id", "p.name", "p.username")
    )


def reconcile_senders(archive_lines: DataFrame, archive_manifests: DataFrame, export_files: DataFrame, peer_entries: DataFrame) -> DataFrame:
    """Archived lines of senders known only by id, with the name and username that the account's dumps give them.

    Everything else in a line stays; its JSON is written canonically, keys sorted
    at every depth.
    """

    def renamed(rows: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        def one(line: str, name: str, username: str | None) -> str:
            message = json.loads(line)
            message["from"]["name"] = name
            if username:
                message["from"]["username"] = username
            return json.dumps(message, sort_keys=True, separators=(",", ":"), ensure_ascii=False)

        for lines, names, usernames in rows:
            yield pd.Series([one(*row) for row in zip(lines, names, usernames)], dtype=object)

    nameless = archive.read_archive_with_lines(archive_lines, archive_manifests).filter(
        F.col("from_id").isNotNull() & (F.col("from_name") == "Unknown")
    )
    # Lines are few bytes but much work: without a new deal those of a frequent sender, or all, would meet in one task.
    return (
        nameless.select("account_id", "file", "line_no", F.col("from_id").alias("sender_id"), "line")
        .join(sender_names(export_files, peer_entries), ["account_id", "sender_id"])
        .repartition("account_id", "file", "line_no")
        .select("account_id", "file", "line_no", "sender_id", "name", F.pandas_udf(renamed, "string")("line", "name", "username").alias("line"))
    )
