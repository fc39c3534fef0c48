"""Contract messages, chat index and manifests built from dumps.

Each dump is its own run: its messages become contract messages, its chats an
index, and the whole a manifest.  A dump is published only when it is valid
throughout: readable, with an account id, chats with id and allowed type, no
repeated chat id, integer peer keys, and every message typed without a
violation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake import SCHEMA_VERSION, TOOL_NAME, TOOL_VERSION
from chatlake.functions.canonical import canonical_json, explicit_null
from chatlake.functions.text import nonempty
from chatlake.operators.dumps import DUMP_MESSAGE_KEY, chat_title, extract_accounts, readable_files
from chatlake.operators.ordering import number_in_order
from chatlake.operators.quality import audit_chat_types, audit_dumps
from chatlake.operators.senders import resolve_senders
from chatlake.operators.staging import stage


def chat_file(chat_id) -> F.Column:
    """Relative path of a chat's file in the archive; null without a chat id."""
    return F.when(chat_id.isNotNull(), F.format_string("chats/%d.ndjson", chat_id))


def staged_with_context(export_files, peer_entries, chat_entries, dump_messages) -> DataFrame:
    """Typed messages of readable dumps with account, chat and resolved sender; one row per distinct message."""
    owners = readable_files(export_files).select("source_file", "account_id")
    chats = chat_entries.select("source_file", "chat_pos", "chat_id").dropDuplicates(["source_file", "chat_pos"])
    staged = stage(dump_messages).join(owners, "source_file", "inner")
    resolved = resolve_senders(staged, peer_entries)
    return resolved.join(chats, ["source_file", "chat_pos"], "left")


def _dump_from_block():
    is_self = F.coalesce(F.col("out"), F.lit(False)) | F.coalesce(
        F.col("sender_id") == F.col("account_id"), F.lit(False)
    )
    return F.struct(
        F.col("sender_id").alias("id"),
        is_self.alias("is_self"),
        F.col("name").alias("name"),
        nonempty(F.col("username")).alias("username"),
    )


BUILT_DUMP_COLUMNS = [
    *DUMP_MESSAGE_KEY,
    "account_id",
    "chat_id",
    "id",
    "date",
    "kind",
    "text",
    "from",
    "edit_date",
    "reply_to_message_id",
]


def built_dump_messages(export_files, peer_entries, chat_entries, dump_messages) -> DataFrame:
    """Contract messages of valid staged rows, keeping the ``copies`` count of whole-row repeats."""
    rows = staged_with_context(export_files, peer_entries, chat_entries, dump_messages).filter("valid")
    return rows.select(
        *DUMP_MESSAGE_KEY,
        "account_id",
        "chat_id",
        "id",
        "date",
        F.lit("message").alias("kind"),
        "text",
        _dump_from_block().alias("from"),
        "edit_date",
        "reply_to_message_id",
        "copies",
    )


def build_dump_messages(export_files, peer_entries, chat_entries, dump_messages) -> DataFrame:
    """One contract message per valid staged dump message."""
    return built_dump_messages(export_files, peer_entries, chat_entries, dump_messages).select(*BUILT_DUMP_COLUMNS)


def dump_message_line(built: DataFrame) -> F.Column:
    """The canonical JSON line of a dump message (keys in sorted order)."""
    f = F.col("from")
    doc = F.struct(
        F.col("chat_id").alias("chat_id"),
        F.col("date").alias("date"),
        F.col("edit_date").alias("edit_date"),
        F.struct(
            explicit_null(f.getField("id")).alias("id"),
            f.getField("is_self").alias("is_self"),
            f.getField("name").alias("name"),
            nonempty(f.getField("username")).alias("username"),
        ).alias("from"),
        F.col("id").alias("id"),
        F.col("kind").alias("kind"),
        F.col("reply_to_message_id").alias("reply_to_message_id"),
        F.col("text").alias("text"),
    )
    return canonical_json(doc)


def chat_index(export_files, peer_entries, chat_entries, dump_messages) -> DataFrame:
    """Every chat of each readable dump with its statistics; empty chats get zero counts."""
    built = built_dump_messages(export_files, peer_entries, chat_entries, dump_messages)
    stats = built.groupBy("source_file", "chat_pos").agg(
        F.sum("copies").alias("message_count"),
        F.max("id").alias("max_message_id"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
    )
    readable = readable_files(export_files).select("source_file")
    return (
        chat_entries.join(readable, "source_file", "left_semi")
        .join(stats, ["source_file", "chat_pos"], "left")
        .select(
            "source_file",
            "chat_pos",
            "chat_id",
            F.col("chat_type").alias("type"),
            chat_title(F.col("chat_id"), F.col("title")).alias("title"),
            "username",
            F.coalesce("message_count", F.lit(0)).cast("bigint").alias("message_count"),
            F.coalesce("max_message_id", F.lit(0)).cast("bigint").alias("max_message_id"),
            "min_date",
            "max_date",
            chat_file(F.col("chat_id")).alias("file"),
        )
    )


def chat_sender_mix(export_files, peer_entries, chat_entries, dump_messages) -> DataFrame:
    """Chat overview: size, id and date range, and where each chat's messages come from.

    One row per chat of a readable dump, over its typed messages (whole-row
    repeats counted).  Senders fall into four counts: a peer of the dump's
    lookup, an id the lookup does not know, no sender at all, and the account
    itself (sent out, or sent by the account's own id); the last overlaps the
    first three.  Empty chats appear with zero counts and null dates.
    """
    rows = staged_with_context(export_files, peer_entries, chat_entries, dump_messages).filter("valid")
    is_self = F.coalesce(F.col("out"), F.lit(False)) | F.coalesce(
        F.col("sender_id") == F.col("account_id"), F.lit(False)
    )

    def count_where(cond):
        return F.sum(F.when(cond, F.col("copies")).otherwise(F.lit(0)))

    stats = rows.groupBy("source_file", "chat_pos").agg(
        F.sum("copies").alias("message_count"),
        F.max("id").alias("max_message_id"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        count_where(F.col("found")).alias("from_named"),
        count_where(F.col("sender_id").isNotNull() & ~F.col("found")).alias("from_unresolved"),
        count_where(F.col("sender_id").isNull()).alias("without_sender"),
        count_where(is_self).alias("from_self"),
    )
    readable = readable_files(export_files).select("source_file", "account_id")
    counts = ["message_count", "max_message_id", "from_named", "from_unresolved", "without_sender", "from_self"]
    return (
        chat_entries.join(readable, "source_file", "inner")
        .join(stats, ["source_file", "chat_pos"], "left")
        .select(
            "source_file",
            "account_id",
            "chat_pos",
            "chat_id",
            F.col("chat_type").alias("type"),
            chat_title(F.col("chat_id"), F.col("title")).alias("title"),
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts[:2]],
            "min_date",
            "max_date",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts[2:]],
        )
    )


def valid_dumps(export_files, peer_entries, chat_entries, dump_messages) -> DataFrame:
    """Dumps that pass every check and are published: ``source_file, account_id``."""
    rejected = audit_dumps(export_files, peer_entries, chat_entries).select("source_file")
    bad_types = audit_chat_types(chat_entries).select("source_file")
    staged = stage(dump_messages)
    bad_messages = staged.filter(~F.col("valid")).select("source_file")
    chats = chat_entries.select("source_file", "chat_pos")
    orphans = staged.select("source_file", "chat_pos").join(chats, ["source_file", "chat_pos"], "left_anti")
    bad = rejected.unionByName(bad_types).unionByName(bad_messages).unionByName(orphans.select("source_file"))
    return (
        readable_files(export_files)
        .filter(F.col("account_id").isNotNull())
        .select("source_file", "account_id")
        .join(bad, "source_file", "left_anti")
    )


ENTRY_FIELDS = ["file", "chat_id", "max_date", "max_message_id", "message_count", "min_date", "title", "type", "username"]


def manifest_entry(x):
    """One chat entry of a manifest, keys in sorted order."""
    return F.struct(
        x.getField("file").alias("file"),
        x.getField("chat_id").alias("id"),
        explicit_null(x.getField("max_date")).alias("max_date"),
        x.getField("max_message_id").alias("max_message_id"),
        x.getField("message_count").alias("message_count"),
        explicit_null(x.getField("min_date")).alias("min_date"),
        x.getField("title").alias("title"),
        x.getField("type").alias("type"),
        explicit_null(x.getField("username")).alias("username"),
    )


def manifest_bodies(
    accounts: DataFrame,
    index: DataFrame,
    key: str,
    tool: str = TOOL_NAME,
    tool_version: str = TOOL_VERSION,
) -> DataFrame:
    """Canonical manifest JSON per ``key`` from account blocks and index entries.

    ``accounts`` has ``key, account_id, username, phone_last4, generated_at``; ``index`` has
    ``key, chat_pos`` and the entry fields.  Entries are gathered per run in
    ``chat_pos`` order; a run's chat list is metadata, one small struct per chat.
    """
    entries = index.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(F.col("chat_pos").alias("pos"), *ENTRY_FIELDS))).alias("entries")
    )
    doc = F.struct(
        F.struct(
            F.col("account_id").alias("id"),
            explicit_null(F.col("phone_last4")).alias("phone_last4"),
            explicit_null(F.col("username")).alias("username"),
        ).alias("account"),
        F.transform(F.coalesce(F.col("entries"), F.array()), manifest_entry).alias("chats"),
        F.col("generated_at").cast("bigint").alias("generated_at"),
        F.lit(SCHEMA_VERSION).alias("schema_version"),
        F.lit(tool).alias("tool"),
        F.lit(tool_version).alias("tool_version"),
    )
    return accounts.join(entries, key, "left").select(key, "account_id", canonical_json(doc).alias("body"))


def build_manifests(
    export_files,
    peer_entries,
    chat_entries,
    dump_messages,
    generated_at: int | None = None,
    tool: str = TOOL_NAME,
    tool_version: str = TOOL_VERSION,
) -> DataFrame:
    """The manifest of each valid dump: account block and chat entries in input order.

    ``generated_at`` pins the manifest time stamp; by default each dump's own
    export time is used, so reruns give the same bytes.
    """
    valid = valid_dumps(export_files, peer_entries, chat_entries, dump_messages).select("source_file")
    stamp = F.lit(int(generated_at)) if generated_at is not None else F.unix_seconds(F.col("exported_at").cast("timestamp"))
    stamps = export_files.select("source_file", stamp.cast("bigint").alias("generated_at"))
    accounts = extract_accounts(export_files).join(valid, "source_file", "left_semi").join(stamps, "source_file")
    index = chat_index(export_files, peer_entries, chat_entries, dump_messages).join(valid, "source_file", "left_semi")
    return manifest_bodies(accounts, index, "source_file", tool, tool_version)


def run_totals(export_files, peer_entries, chat_entries, dump_messages) -> DataFrame:
    """Chats and messages written per valid dump, plus one total row with null keys."""
    valid = valid_dumps(export_files, peer_entries, chat_entries, dump_messages)
    return total_up(valid, chat_index(export_files, peer_entries, chat_entries, dump_messages))


def total_up(valid: DataFrame, index: DataFrame) -> DataFrame:
    """Chats and messages of each dump in ``valid`` by its index entries, plus one total row with null keys."""
    per_dump = (
        valid.join(
            index.groupBy("source_file").agg(
                F.count(F.lit(1)).alias("chats"), F.sum("message_count").alias("messages")
            ),
            "source_file",
            "left",
        )
        .select(
            "source_file",
            "account_id",
            F.coalesce("chats", F.lit(0)).cast("bigint").alias("chats"),
            F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
        )
    )
    total = per_dump.agg(
        F.coalesce(F.sum("chats"), F.lit(0)).cast("bigint").alias("chats"),
        F.coalesce(F.sum("messages"), F.lit(0)).cast("bigint").alias("messages"),
    ).select(
        F.lit(None).cast("string").alias("source_file"),
        F.lit(None).cast("bigint").alias("account_id"),
        "chats",
        "messages",
    )
    return per_dump.unionByName(total)


def archive_lines_of_dumps(export_files, peer_entries, chat_entries, dump_messages) -> DataFrame:
    """The published lines of every valid dump, numbered per chat in input order, repeats included."""
    valid = valid_dumps(export_files, peer_entries, chat_entries, dump_messages).select("source_file")
    built = built_dump_messages(export_files, peer_entries, chat_entries, dump_messages).join(
        valid, "source_file", "left_semi"
    )
    lined = built.select(
        "source_file", "account_id", "chat_id", "msg_pos", "id", "copies", dump_message_line(built).alias("line")
    )
    numbered = number_in_order(lined, ["source_file", "chat_id"], ["msg_pos"], out="line_no")
    return numbered.select(
        "source_file",
        "account_id",
        "chat_id",
        chat_file(F.col("chat_id")).alias("file"),
        "line_no",
        "line",
        "msg_pos",
        "id",
    )
