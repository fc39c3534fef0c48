"""Entry points: each job reads the input tables of one folder and returns a DataFrame.

Every function takes ``(spark, folder)``, where ``folder`` holds the Parquet
tables named in :mod:`chatlake.sources.tables`.  They are thin: the work lives
in the operators, and each result is a lazy DataFrame the caller can collect,
write or explain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlake import TOOL_NAME, TOOL_VERSION, session
from chatlake.operators import (
    analytics,
    archive,
    content,
    conversations,
    dump_archive,
    dumps,
    histories,
    media,
    messages,
    ordering,
    quality,
    refresh,
    senders,
    service_events,
    staging,
    threads,
)
from chatlake.plans import archive_jobs, folder_jobs
from chatlake.sources.tables import Tables
from chatlake.streaming import deliveries


def _tables(spark: SparkSession, folder: str) -> Tables:
    session.prepare(spark)
    return Tables(spark, folder)


def _dump_inputs(t: Tables):
    return t.export_files, t.peer_entries, t.chat_entries, t.dump_messages


# ---- dump ingest -----------------------------------------------------------


def read_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """Every dump file with owner, readability, chat and message counts."""
    t = _tables(spark, folder)
    return dumps.read_dumps(t.export_files, t.chat_entries, t.dump_messages)


def extract_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Account block of each readable dump: id, username, last four phone digits."""
    return dumps.extract_accounts(_tables(spark, folder).export_files)


def mask_phones(spark: SparkSession, folder: str) -> DataFrame:
    """Phone of each dump reduced to at most its last four digits."""
    return dumps.mask_phones(_tables(spark, folder).export_files)


def account_directory(spark: SparkSession, folder: str) -> DataFrame:
    """One row per account over its readable dumps."""
    return dumps.account_directory(_tables(spark, folder).export_files)


def extract_peers(spark: SparkSession, folder: str) -> DataFrame:
    """Peer lookup per dump keyed by integer id, later colliding keys winning."""
    return dumps.extract_peers(_tables(spark, folder).peer_entries)


def display_names(spark: SparkSession, folder: str) -> DataFrame:
    """Display name of every peer of every dump."""
    peers = dumps.extract_peers(_tables(spark, folder).peer_entries)
    return dumps.display_names(peers).select("source_file", "peer_id", "name", "has_username")


def extract_chats(spark: SparkSession, folder: str) -> DataFrame:
    """One row per chat of each readable dump."""
    t = _tables(spark, folder)
    return dumps.extract_chats(t.chat_entries, t.export_files)


def scope_chats(spark: SparkSession, folder: str, chat_ids: list[int] | None = None) -> DataFrame:
    """Chats a run exports: all but channels by default, or exactly the listed ids."""
    t = _tables(spark, folder)
    chats = dumps.extract_chats(t.chat_entries, t.export_files)
    return dumps.scope_chats(chats, chat_ids).select("source_file", "chat_pos", "chat_id", "type")


def unnest_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One raw message row per message of a readable dump."""
    t = _tables(spark, folder)
    return dumps.unnest_messages(t.export_files, t.chat_entries, t.dump_messages)


def attach_context(spark: SparkSession, folder: str) -> DataFrame:
    """Each dump message with its chat id and owning account id."""
    t = _tables(spark, folder)
    return dumps.attach_context(t.export_files, t.chat_entries, t.dump_messages)


def contact_history(spark: SparkSession, folder: str) -> DataFrame:
    """The periods in which each account knew a peer under one name and username."""
    t = _tables(spark, folder)
    return histories.contact_history(t.export_files, t.peer_entries)


# ---- staging and senders ---------------------------------------------------


def stage_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed dump messages with a validity flag."""
    return staging.stage_messages(_tables(spark, folder).dump_messages)


def unwrap_peer_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Sender id of each parsable dump message."""
    return staging.unwrap_peer_ids(_tables(spark, folder).dump_messages)


def flatten_text(spark: SparkSession, folder: str) -> DataFrame:
    """The single text of each parsable dump message."""
    return staging.flatten_text(_tables(spark, folder).dump_messages)


def resolve_senders(spark: SparkSession, folder: str) -> DataFrame:
    """Each parsable dump message's sender looked up in its dump's peers."""
    t = _tables(spark, folder)
    staged = staging.stage(t.dump_messages).filter("is_object")
    return senders.resolve_senders(staged, t.peer_entries).select(*senders.resolved_sender_columns())


def build_dump_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Contract messages of valid dump messages."""
    return dump_archive.build_dump_messages(*_dump_inputs(_tables(spark, folder)))


# ---- dump audits, index and manifests ---------------------------------------


def audit_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """Dumps that must be rejected whole, with their problems."""
    t = _tables(spark, folder)
    return quality.audit_dumps(t.export_files, t.peer_entries, t.chat_entries)


def audit_chat_types(spark: SparkSession, folder: str) -> DataFrame:
    """Chats whose type is not one of the five allowed."""
    return quality.audit_chat_types(_tables(spark, folder).chat_entries)


def reject_gate(spark: SparkSession, folder: str) -> DataFrame:
    """The first bad message of each dump, which stops its run."""
    t = _tables(spark, folder)
    return quality.reject_gate(staging.stage(t.dump_messages), t.chat_entries)


def index_all_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Every chat of each readable dump with its statistics."""
    return dump_archive.chat_index(*_dump_inputs(_tables(spark, folder)))


def chat_sender_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every chat of each readable dump: size, id and date range, and counts by kind of sender."""
    return dump_archive.chat_sender_mix(*_dump_inputs(_tables(spark, folder)))


def build_manifests(
    spark: SparkSession,
    folder: str,
    generated_at: int | None = None,
    tool: str = TOOL_NAME,
    tool_version: str = TOOL_VERSION,
) -> DataFrame:
    """Manifest body of each valid dump, stamped with its export time unless ``generated_at`` is given."""
    return dump_archive.build_manifests(*_dump_inputs(_tables(spark, folder)), generated_at, tool, tool_version)


def run_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Chats and messages per valid dump plus a grand total."""
    return dump_archive.run_totals(*_dump_inputs(_tables(spark, folder)))


# ---- rich feed: content -----------------------------------------------------


def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Message, edit and forward times as Unix seconds and UTC timestamps."""
    return content.normalize_dates(_tables(spark, folder).rich_messages)


def attribute_senders(spark: SparkSession, folder: str) -> DataFrame:
    """The from block of each rich message."""
    return senders.attribute_senders(_tables(spark, folder).rich_messages)


def resolve_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links of each rich message, visible URLs by UTF-16 span and hidden ones by target."""
    return content.resolve_links(_tables(spark, folder).rich_messages)


def normalize_reactions(spark: SparkSession, folder: str) -> DataFrame:
    """Reactions of each rich message as emoji and count."""
    return content.normalize_reactions(_tables(spark, folder).rich_messages)


def forward_origins(spark: SparkSession, folder: str) -> DataFrame:
    """Original author name, id and date of forwarded rich messages."""
    return content.forward_origins(_tables(spark, folder).rich_messages)


def reply_and_edit_refs(spark: SparkSession, folder: str) -> DataFrame:
    """Reply target and last edit time of rich messages."""
    return content.reply_and_edit_refs(_tables(spark, folder).rich_messages)


def photo_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Widest rendition of each photo."""
    return media.photo_metadata(_tables(spark, folder).rich_messages)


def classify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Kind and metadata of each document."""
    return media.classify_documents(_tables(spark, folder).rich_messages)


def media_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Media block of every rich message with a stored file."""
    return media.media_metadata(_tables(spark, folder).rich_messages)


def classify_service_events(spark: SparkSession, folder: str) -> DataFrame:
    """Service events and their names."""
    return service_events.classify_service_events(_tables(spark, folder).rich_messages)


def service_event_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Allow-listed payload fields of service events."""
    return service_events.service_event_payloads(_tables(spark, folder).rich_messages)


def build_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One contract message per rich row."""
    return messages.build_messages(_tables(spark, folder).rich_messages)


def canonical_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical JSON line of each built message."""
    return messages.canonical_lines(_tables(spark, folder).rich_messages)


def audit_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Rich rows that would break the message contract, with rule names."""
    return messages.audit_messages(_tables(spark, folder).rich_messages)


def source_order(spark: SparkSession, folder: str) -> DataFrame:
    """Input-order numbering of each chat's rich rows."""
    return ordering.source_order(_tables(spark, folder).rich_messages)


def late_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Messages delivered after newer ones of the same chat, with their lag."""
    return ordering.late_deliveries(_tables(spark, folder).rich_messages)


# ---- rich feed: reports -----------------------------------------------------


def chat_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-chat index of the rich feed."""
    return analytics.chat_stats(_tables(spark, folder).rich_messages)


def sender_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per chat and sender: counts and date span."""
    return analytics.sender_activity(_tables(spark, folder).rich_messages)


def chat_activity_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, senders and service events per chat and UTC day."""
    return analytics.chat_activity_daily(_tables(spark, folder).rich_messages)


def top_links(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most linked URLs per account."""
    return analytics.top_links(_tables(spark, folder).rich_messages)


def reaction_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Per chat, the ten messages with the most reactions."""
    return analytics.reaction_leaders(_tables(spark, folder).rich_messages)


def hot_chat_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per account, its largest chat and that chat's share of the messages."""
    return analytics.hot_chat_report(_tables(spark, folder).rich_messages)


def archive_growth_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per account and UTC day, the lines, bytes and chats a refresh would append."""
    t = _tables(spark, folder)
    return analytics.archive_growth_daily(t.rich_messages, t.archive_lines, t.archive_manifests)


def reaction_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per chat and emoji: total count and messages reacted to."""
    return analytics.reaction_totals(_tables(spark, folder).rich_messages)


def media_storage_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per account and media kind: files, bytes and largest file."""
    return analytics.media_storage_totals(_tables(spark, folder).rich_messages)


def service_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per chat and event type: count, first and last date."""
    return analytics.service_event_counts(_tables(spark, folder).rich_messages)


def forward_source_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: original authors of forwards, how often and in how many chats."""
    return analytics.forward_source_counts(_tables(spark, folder).rich_messages)


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Message ids delivered more than once per chat and their distinct versions."""
    return analytics.duplicate_deliveries(_tables(spark, folder).rich_messages)


def approx_distinct_senders(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct senders per chat."""
    return analytics.approx_distinct_senders(_tables(spark, folder).rich_messages)


def approx_text_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and 90th percentile of text length per account."""
    return analytics.approx_text_length_quantiles(_tables(spark, folder).rich_messages)


def chat_conversations(spark: SparkSession, folder: str, gap_seconds: int = 6 * 3600) -> DataFrame:
    """Conversations of each chat between its long silences."""
    return conversations.chat_conversations(_tables(spark, folder).rich_messages, gap_seconds)


def reply_network(spark: SparkSession, folder: str) -> DataFrame:
    """Per chat, who answers whom, how often and how fast."""
    return conversations.reply_network(_tables(spark, folder).rich_messages)


# ---- media planning ---------------------------------------------------------


def plan_media_paths(spark: SparkSession, folder: str, metadata_only: bool = False) -> DataFrame:
    """Archive path of every stored attachment."""
    plans = media.plan_media_paths(_tables(spark, folder).rich_messages, metadata_only)
    return plans.select("account_id", "source_file", "chat_id", "msg_pos", "id", "path")


def stub_oversize_media(spark: SparkSession, folder: str, max_bytes: int = 10 * 1024 * 1024) -> DataFrame:
    """Attachments over the size limit keep metadata but get no file."""
    plans = media.plan_media_paths(_tables(spark, folder).rich_messages)
    return media.stub_oversize_media(plans, max_bytes).select(
        "source_file", "chat_id", "msg_pos", "size", "skipped", "path"
    )


def missing_media(spark: SparkSession, folder: str) -> DataFrame:
    """Attachments not yet stored at their planned path and size."""
    t = _tables(spark, folder)
    return media.missing_media(media.plan_media_paths(t.rich_messages), t.media_files)


def media_sync_plan(
    spark: SparkSession, folder: str, max_media_bytes: int | None = None, metadata_only: bool = False
) -> DataFrame:
    """Path, stub flag and download need of every attachment."""
    t = _tables(spark, folder)
    plans = media.plan_media_paths(t.rich_messages, metadata_only)
    return media.media_sync_plan(plans, t.media_files, max_media_bytes)


# ---- quality gate ------------------------------------------------------------


def quarantine_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Tolerant run: good rows with their line, bad rows with their rules.

    Bad rows are written to a quarantine table under the run folder; good rows
    continue to the returned result.
    """
    t = _tables(spark, folder)
    split = messages.quarantine_messages(t.rich_messages)
    root = session.run_dir(spark, "quarantine")
    split.write.mode("errorifexists").parquet(f"{root}/messages")
    stored = spark.read.parquet(f"{root}/messages")
    stored.filter("bad").drop("line").write.mode("errorifexists").parquet(f"{root}/quarantine")
    return stored.select("account_id", "chat_id", "source_file", "msg_pos", "id", "bad", "rules", "line")


# ---- published archives ----------------------------------------------------------


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Good lines of readable published archives as typed rows.

    The lines set aside (by account, file and line number, without text) and
    the rejected accounts (with their schema version) are written as reports
    under the run folder.
    """
    t = _tables(spark, folder)
    root = session.run_dir(spark, "read-archive")
    archive.skipped_lines(t.archive_lines, t.archive_manifests).write.parquet(f"{root}/skipped_lines")
    archive.rejected_accounts(t.archive_manifests).write.parquet(f"{root}/rejected_accounts")
    return archive.read_archive(t.archive_lines, t.archive_manifests)


def audit_archive_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Archive lines that break the closed message contract."""
    return archive.audit_archive_lines(_tables(spark, folder).archive_lines)


def audit_manifests(spark: SparkSession, folder: str, tool: str = TOOL_NAME) -> DataFrame:
    """Published manifests that break the manifest contract."""
    return archive.audit_manifests(_tables(spark, folder).archive_manifests, tool)


def archive_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each manifest entry agrees with its chat file's lines."""
    t = _tables(spark, folder)
    return archive.archive_consistency(t.archive_lines, t.archive_manifests)


def select_new_messages(spark: SparkSession, folder: str, full: bool = False) -> DataFrame:
    """Rich rows newer than their chat's published high-water mark."""
    t = _tables(spark, folder)
    return archive.select_new_messages(t.rich_messages, t.archive_manifests, full)


def dedupe_messages(spark: SparkSession, folder: str) -> DataFrame:
    """New distinct lines per account not imported before."""
    t = _tables(spark, folder)
    return refresh.dedupe_messages(t.rich_messages, t.archive_lines)


def edited_after_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Published messages whose newer delivery differs from the archived line."""
    t = _tables(spark, folder)
    return refresh.edited_after_publish(t.rich_messages, t.archive_lines, t.archive_manifests)


def refresh_archive(spark: SparkSession, folder: str, root: str | None = None, **stamps) -> DataFrame:
    """Lines a refresh appends to the published archive, with their line numbers.

    ``root`` is the archive's folder, whose chat files and manifests it brings up
    to date; without it the touched files go to a new folder.
    """
    t = _tables(spark, folder)
    root = root or session.run_dir(spark, "refresh")
    result = archive_jobs.refresh_archive(spark, t.rich_messages, t.archive_lines, t.archive_manifests, root, **stamps)
    return result.appended.select("account_id", "chat_id", "file", "line_no", "line")


def compact_archive(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """One current version of every message, from archive and deliveries, published below ``root``."""
    t = _tables(spark, folder)
    root = root or session.run_dir(spark, "compact-archive")
    return folder_jobs.compact_archive(spark, t.rich_messages, t.archive_lines, t.archive_manifests, root)


def reconcile_senders(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Archived lines whose unnamed sender the account's dumps name; the touched files are written below ``root``."""
    t = _tables(spark, folder)
    root = root or session.run_dir(spark, "reconcile-senders")
    return folder_jobs.reconcile_senders(spark, t.archive_lines, t.archive_manifests, t.export_files, t.peer_entries, root)


def export_media_archive(spark: SparkSession, folder: str, root: str | None = None, **options) -> DataFrame:
    """Archive lines that name their media files, published below ``root``.

    ``options`` are ``chats``, ``max_media_bytes`` and ``metadata_only``.
    """
    t = _tables(spark, folder)
    root = root or session.run_dir(spark, "media-archive")
    return folder_jobs.export_media_archive(spark, t.rich_messages, t.chat_entries, t.export_files, root, **options)


def group_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Every stay of a person in a chat, from joining to removal."""
    return histories.group_membership(_tables(spark, folder).rich_messages)


# ---- whole archive jobs --------------------------------------------------------------


def _dump_archive(spark: SparkSession, folder: str, root: str | None, **stamps):
    t = _tables(spark, folder)
    return archive_jobs.transform_archive(
        spark, *_dump_inputs(t), root=root or session.run_dir(spark, "archive"), **stamps
    )


def transform_archive(spark: SparkSession, folder: str, root: str | None = None, **stamps) -> DataFrame:
    """Publish every valid dump; the published lines.

    ``root`` is the archive's folder, where a rerun replaces its files; without
    one, each run gets a folder of its own.  ``stamps`` are the manifest's
    ``generated_at``, ``tool`` and ``tool_version``.
    """
    return _dump_archive(spark, folder, root, **stamps).lines


def write_chats(spark: SparkSession, folder: str, root: str | None = None, **stamps) -> DataFrame:
    """Publish every valid dump as ``transform_archive`` does; one report row per chat file written."""
    return archive_jobs.chat_file_report(_dump_archive(spark, folder, root, **stamps))


def write_manifests(spark: SparkSession, folder: str, root: str | None = None, **stamps) -> DataFrame:
    """Publish every valid dump as ``transform_archive`` does; one report row per manifest written."""
    return archive_jobs.manifest_report(_dump_archive(spark, folder, root, **stamps))


def transform_rich_archive(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish the rich feed per account, under ``root`` if given; the published lines."""
    t = _tables(spark, folder)
    root = root or session.run_dir(spark, "rich-archive")
    return archive_jobs.transform_rich_archive(spark, t.rich_messages, root).lines


def refresh_from_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """Replay each account's dumps as successive refreshes, publishing each step's manifest; the published lines."""
    t = _tables(spark, folder)
    lines, _ = archive_jobs.publish_refresh_from_dumps(
        spark, *_dump_inputs(t), root=session.run_dir(spark, "refresh-from-dumps")
    )
    return lines


# ---- streaming -----------------------------------------------------------------------


def _deliveries(folder: str) -> str:
    return f"{folder.rstrip('/')}/rich_messages.parquet"


def stream_chat_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-chat index kept current by a stream over the rich deliveries."""
    session.prepare(spark)
    return deliveries.stream_chat_stats(spark, _deliveries(folder), session.run_dir(spark, "stream-chat-stats"))


def stream_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-account row and bad-row counts over a stream of deliveries."""
    session.prepare(spark)
    return deliveries.stream_audit(spark, _deliveries(folder), session.run_dir(spark, "stream-audit"))


def stream_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Lines appended to the published archive by a stream over the rich deliveries."""
    t = _tables(spark, folder)
    return deliveries.stream_refresh(
        spark, _deliveries(folder), t.archive_lines, t.archive_manifests, session.run_dir(spark, "stream-refresh")
    )


# ---- reply threads ----------------------------------------------------------------


def reply_thread_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Thread root and depth of every message of the rich feed."""
    t = _tables(spark, folder)
    session.shared_dir(spark)
    return threads.reply_thread_roots(t.rich_messages)
