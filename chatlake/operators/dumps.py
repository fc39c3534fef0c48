"""Dump ingest: files, accounts, peers, chats and the raw messages they hold.

A dump is one exported JSON document.  Its parts arrive as four tables keyed by
``source_file``: ``export_files`` (one row per file, with the account block),
``peer_entries`` (the peer map, in file order), ``chat_entries`` (the chats, in
file order) and ``dump_messages`` (one raw JSON message per row).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.functions.phones import phone_last4
from chatlake.functions.text import nonempty, parse_int_text, py_strip

DUMP_MESSAGE_KEY = ["source_file", "chat_pos", "msg_pos"]


def readable_files(export_files: DataFrame) -> DataFrame:
    """Dumps whose JSON parsed (no corrupt record)."""
    return export_files.filter(F.col("corrupt_record").isNull())


def read_dumps(export_files: DataFrame, chat_entries: DataFrame, dump_messages: DataFrame) -> DataFrame:
    """Every dump with its owner, readability and how many chats and messages it holds."""
    chats = chat_entries.groupBy("source_file").agg(F.count(F.lit(1)).alias("chat_count"))
    messages = dump_messages.groupBy("source_file").agg(F.count(F.lit(1)).alias("message_count"))
    return (
        export_files.select("source_file", "account_id", F.col("corrupt_record").isNull().alias("readable"))
        .join(chats, "source_file", "left")
        .join(messages, "source_file", "left")
        .select(
            "source_file",
            "account_id",
            "readable",
            F.coalesce("chat_count", F.lit(0)).cast("bigint").alias("chat_count"),
            F.coalesce("message_count", F.lit(0)).cast("bigint").alias("message_count"),
        )
    )


def mask_phones(export_files: DataFrame) -> DataFrame:
    """Each dump's phone reduced to at most its last four digits."""
    return export_files.select("source_file", phone_last4(F.col("phone")).alias("phone_last4"))


def extract_accounts(export_files: DataFrame) -> DataFrame:
    """The account block of each readable dump: id, username and a phone hint only."""
    return readable_files(export_files).filter(F.col("account_id").isNotNull()).select(
        "source_file",
        "account_id",
        "username",
        phone_last4(F.col("phone")).alias("phone_last4"),
    )


def account_directory(export_files: DataFrame) -> DataFrame:
    """One row per account over its readable dumps: latest username and phone hint, dump count, export span."""
    latest = F.struct("exported_at", "source_file")
    return (
        readable_files(export_files)
        .filter(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.max_by(F.struct("username", "phone"), latest).alias("latest"),
            F.count(F.lit(1)).alias("dumps"),
            F.min("exported_at").cast("timestamp").alias("first_export"),
            F.max("exported_at").cast("timestamp").alias("last_export"),
        )
        .select(
            "account_id",
            F.col("latest.username").alias("username"),
            phone_last4(F.col("latest.phone")).alias("phone_last4"),
            "dumps",
            "first_export",
            "last_export",
        )
    )


def extract_peers(peer_entries: DataFrame) -> DataFrame:
    """The peer lookup of each dump keyed by integer id; the later of colliding keys wins.

    Keys that do not read as integers are left out here; ``audit_dumps`` reports them.
    """
    return (
        peer_entries.select(
            "source_file",
            parse_int_text(F.col("peer_key")).alias("peer_id"),
            "peer_pos",
            "name",
            "username",
        )
        .filter(F.col("peer_id").isNotNull())
        .groupBy("source_file", "peer_id")
        .agg(F.max_by(F.struct("name", "username"), F.col("peer_pos")).alias("peer"))
        .select("source_file", "peer_id", "peer.name", "peer.username")
    )


def display_names(peers: DataFrame) -> DataFrame:
    """The name a peer's messages are attributed with: stripped name, else username, else 'Unknown'."""
    return peers.select(
        "source_file",
        "peer_id",
        F.coalesce(nonempty(py_strip(F.col("name"))), nonempty(F.col("username")), F.lit("Unknown")).alias("name"),
        F.coalesce(F.col("username") != "", F.lit(False)).alias("has_username"),
        nonempty(F.col("username")).alias("username"),
    )


def chat_title(chat_id, title):
    """A missing or empty title becomes the chat id as text."""
    return F.when(title.isNotNull() & (title != ""), title).otherwise(chat_id.cast("string"))


def extract_chats(chat_entries: DataFrame, export_files: DataFrame) -> DataFrame:
    """One row per chat of each readable dump, with a usable title."""
    readable = readable_files(export_files).select("source_file")
    return chat_entries.join(readable, "source_file", "left_semi").select(
        "source_file",
        "chat_pos",
        "chat_id",
        F.col("chat_type").alias("type"),
        chat_title(F.col("chat_id"), F.col("title")).alias("title"),
        "username",
    )


def scope_chats(chats: DataFrame, chat_ids: list[int] | None = None) -> DataFrame:
    """Chats a run exports: all but channels, or exactly the listed ids whatever their type."""
    if chat_ids is None:
        kept = chats.filter(~F.col("type").eqNullSafe(F.lit("channel")))
    else:
        kept = chats.filter(F.col("chat_id").isin([int(c) for c in chat_ids]))
    return kept


def scoped_messages(messages: DataFrame, kept_chats: DataFrame) -> DataFrame:
    """Messages of the chats ``scope_chats`` kept."""
    return messages.join(kept_chats.select("source_file", "chat_pos"), ["source_file", "chat_pos"], "left_semi")


def unnest_messages(export_files: DataFrame, chat_entries: DataFrame, dump_messages: DataFrame) -> DataFrame:
    """One raw message row per message of a readable dump, with account and chat ids."""
    owners = readable_files(export_files).select("source_file", "account_id")
    chats = chat_entries.select("source_file", "chat_pos", "chat_id")
    return (
        dump_messages.join(owners, "source_file", "inner")
        .join(chats, ["source_file", "chat_pos"], "left")
        .select("source_file", "account_id", "chat_id", "chat_pos", "msg_pos", "raw")
    )


def attach_context(export_files: DataFrame, chat_entries: DataFrame, dump_messages: DataFrame) -> DataFrame:
    """Each distinct dump message with its chat id and the owning account id."""
    owners = export_files.select("source_file", "account_id")
    chats = chat_entries.select("source_file", "chat_pos", "chat_id")
    return (
        dump_messages.select(*DUMP_MESSAGE_KEY)
        .dropDuplicates(DUMP_MESSAGE_KEY)
        .join(owners, "source_file", "left")
        .join(chats, ["source_file", "chat_pos"], "left")
        .select(*DUMP_MESSAGE_KEY, "account_id", "chat_id")
    )
