"""Data-quality audits.

Audits return one row per offending record with the rules it breaks, named by
short identifiers.  They report keys and rule names only, never message text or
other values, so their output can be logged and shared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.functions.text import parse_int_text

ALLOWED_CHAT_TYPES = ["private", "group", "supergroup", "channel", "self"]


def rule_list(checks: list[tuple[str, Column]]) -> Column:
    """The names of the checks whose condition holds, in the order given."""
    return F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]),
        lambda x: x.isNotNull(),
    )


def audit_chat_types(chat_entries: DataFrame) -> DataFrame:
    """Chats whose type is missing or not exactly one of the five allowed (case and spaces count)."""
    return chat_entries.filter(
        F.col("chat_type").isNull() | ~F.col("chat_type").isin(ALLOWED_CHAT_TYPES)
    ).select("source_file", "chat_pos", "chat_id", "chat_type")


def audit_dumps(export_files: DataFrame, peer_entries: DataFrame, chat_entries: DataFrame) -> DataFrame:
    """Dumps that must be rejected whole, with the problems found.

    Per-file facts are aggregated on the map side before the shuffle, so a dump
    with millions of chats or peers costs one small row per task.
    """
    chat_flags = (
        chat_entries.groupBy("source_file", "chat_id")
        .agg(
            F.count(F.lit(1)).alias("listed"),
            F.max(F.col("chat_type").isNull().cast("int")).alias("no_type"),
        )
        .groupBy("source_file")
        .agg(
            F.max(F.col("chat_id").isNull().cast("int")).alias("chat_without_id"),
            F.max("no_type").alias("chat_without_type"),
            F.max(((F.col("listed") > 1) & F.col("chat_id").isNotNull()).cast("int")).alias("repeated_chat_id"),
        )
    )
    peer_flags = peer_entries.groupBy("source_file").agg(
        F.max(parse_int_text(F.col("peer_key")).isNull().cast("int")).alias("bad_peer_key")
    )
    joined = export_files.join(chat_flags, "source_file", "left").join(peer_flags, "source_file", "left")
    rules = rule_list(
        [
            ("unreadable", F.col("corrupt_record").isNotNull()),
            ("account_id_missing", F.col("account_id").isNull()),
            ("chat_id_missing", F.col("chat_without_id") == 1),
            ("chat_type_missing", F.col("chat_without_type") == 1),
            ("chat_id_repeated", F.col("repeated_chat_id") == 1),
            ("peer_key_not_integer", F.col("bad_peer_key") == 1),
        ]
    )
    return (
        joined.select("source_file", "account_id", rules.alias("rules"))
        .filter(F.size("rules") > 0)
    )


def reject_gate(staged: DataFrame, chat_entries: DataFrame) -> DataFrame:
    """For each dump with a bad message, the first one in input order: it stops that dump's run.

    ``min_by`` over ``(chat_pos, msg_pos)`` is a distributed aggregate, so finding
    the first bad row never funnels a dump's messages through one task.
    """
    first_bad = (
        staged.filter(~F.col("valid"))
        .groupBy("source_file")
        .agg(F.min_by(F.struct("chat_pos", "msg_pos", "id"), F.struct("chat_pos", "msg_pos")).alias("b"))
        .select("source_file", "b.chat_pos", "b.msg_pos", "b.id")
    )
    chats = chat_entries.select("source_file", "chat_pos", "chat_id").dropDuplicates(["source_file", "chat_pos"])
    return first_bad.join(chats, ["source_file", "chat_pos"], "left").select(
        "source_file", "chat_pos", "msg_pos", "chat_id", "id"
    )


def gate_message(rejects: DataFrame) -> DataFrame:
    """Readable reasons for stopped dumps, naming chat and message id ('?' when unknown), never text."""
    return rejects.select(
        "source_file",
        F.format_string(
            "invalid message in chat %s, id %s",
            F.coalesce(F.col("chat_id").cast("string"), F.lit("?")),
            F.coalesce(F.col("id").cast("string"), F.lit("?")),
        ).alias("message"),
    )
