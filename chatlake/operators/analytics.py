"""Reports over the rich feed: chat index, activity, links, reactions, media and forwards.

All of them are grouped aggregates, so Spark combines partial results on the map
side before shuffling: a chat or account holding a large share of the rows costs
one partial row per task, not one task for all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlake.operators import content, media, messages, refresh, service_events
from chatlake.operators.content import distinct_rich
from chatlake.operators.dump_archive import chat_file
from chatlake.operators.ordering import RICH_KEY
from chatlake.operators.senders import from_block

TOP_K_SALT = 64


def chat_stats(rich: DataFrame) -> DataFrame:
    """Per chat: message count (repeats and service rows included), highest id, date span, file."""
    return rich.groupBy("account_id", "chat_id").agg(
        F.count(F.lit(1)).alias("message_count"),
        F.max("id").alias("max_message_id"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
    ).withColumn("file", chat_file(F.col("chat_id")))


def sender_activity(rich: DataFrame) -> DataFrame:
    """Per chat and sender: message and service counts, date span, whether the account sent any."""
    rows = distinct_rich(rich, ["account_id", "sender", "out", "date", "action"])
    block = from_block(F.col("sender"), F.col("out"), F.col("account_id"))
    return (
        rows.select(
            "account_id",
            "chat_id",
            block.getField("id").alias("sender_id"),
            block.getField("name").alias("name"),
            block.getField("is_self").alias("is_self"),
            F.col("action").isNotNull().alias("is_service"),
            "date",
        )
        .groupBy("account_id", "chat_id", "sender_id", "name")
        .agg(
            F.sum((~F.col("is_service")).cast("long")).alias("messages"),
            F.sum(F.col("is_service").cast("long")).alias("service"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.bool_or("is_self").alias("is_self"),
        )
    )


def utc_day(seconds):
    """The UTC calendar day of Unix seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def chat_activity_daily(rich: DataFrame) -> DataFrame:
    """Messages, distinct senders and service events per chat and UTC day."""
    rows = distinct_rich(rich, ["account_id", "date", "sender", "action"]).filter(F.col("date").isNotNull())
    return (
        rows.select(
            "account_id",
            "chat_id",
            utc_day(F.col("date")).alias("day"),
            F.col("sender.id").alias("sender_id"),
            F.col("action").isNotNull().cast("long").alias("is_service"),
        )
        .groupBy("account_id", "chat_id", "day")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.countDistinct("sender_id").alias("senders"),
            F.sum("is_service").alias("service"),
        )
    )


def top_per_group(counts: DataFrame, group: str, score: str, tie: str, k: int, rank: str = "rank") -> DataFrame:
    """The ``k`` rows with the highest ``score`` per ``group`` (ties by ``tie`` ascending), ranked from 1.

    Two rounds: the top ``k`` within each of ``TOP_K_SALT`` hash buckets of a
    group, then the top ``k`` of those candidates.  No task sorts all of a
    group's rows, however many distinct values it has.
    """
    order = [F.col(score).desc(), F.col(tie).asc()]
    bucket = F.pmod(F.hash(F.col(tie)), F.lit(TOP_K_SALT))
    first = (
        counts.withColumn("__bucket", bucket)
        .withColumn("__r", F.row_number().over(Window.partitionBy(group, "__bucket").orderBy(*order)))
        .filter(F.col("__r") <= k)
        .drop("__bucket", "__r")
    )
    return first.withColumn(rank, F.row_number().over(Window.partitionBy(group).orderBy(*order))).filter(
        F.col(rank) <= k
    )


def _passing_audit(rich: DataFrame) -> DataFrame:
    """Rich rows that pass the message audit (repeats kept); evaluated before any shuffle."""
    return rich.filter(F.size(messages.message_rules()) == 0)


def top_links(rich: DataFrame, k: int = 10) -> DataFrame:
    """Per account, the ``k`` URLs linked most often (visible and hidden links alike).

    Links are resolved before whole-row repeats are collapsed, so that shuffle
    carries each message's key and links instead of the whole message.
    """
    rows = (
        _passing_audit(rich)
        .select(*RICH_KEY, "account_id", content.links().alias("links"))
        .dropDuplicates(RICH_KEY)
    )
    link_rows = rows.select("account_id", F.explode("links").alias("link")).select(
        "account_id", F.col("link.url").alias("url")
    )
    counts = link_rows.filter(F.col("url") != "").groupBy("account_id", "url").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    return top_per_group(counts, "account_id", "occurrences", "url", k).select(
        "account_id", F.col("rank").cast("int").alias("rank"), "url", "occurrences"
    )


def reaction_totals(rich: DataFrame) -> DataFrame:
    """Per chat and emoji: total count and number of distinct messages reacted to."""
    rows = distinct_rich(content.with_reactions(rich), ["account_id", "reactions"])
    entries = rows.select(
        "account_id", "chat_id", "source_file", "msg_pos", F.explode(content.reactions()).alias("r")
    )
    return entries.groupBy("account_id", "chat_id", F.col("r.emoji").alias("emoji")).agg(
        F.sum("r.count").alias("total"),
        F.countDistinct("source_file", "msg_pos").alias("messages"),
    )


def media_storage_totals(rich: DataFrame) -> DataFrame:
    """Per account and media kind: attachments, bytes and the largest file."""
    return media.media_metadata(rich, "account_id").groupBy("account_id", "kind").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size").alias("bytes"),
        F.max("size").alias("largest"),
    )


def service_event_counts(rich: DataFrame) -> DataFrame:
    """Per chat and event type: how many, first and last date."""
    rows = distinct_rich(service_events.with_action(rich), ["account_id", "action", "date"])
    return (
        rows.select("account_id", "chat_id", service_events.event_type(F.col("action.tag")).alias("type"), "date")
        .groupBy("account_id", "chat_id", "type")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def forward_source_counts(rich: DataFrame) -> DataFrame:
    """Per account: original authors of forwarded messages, how often and in how many chats."""
    rows = distinct_rich(content.forwarded(rich), ["account_id", "fwd_from"])
    return (
        rows.select("account_id", "chat_id", content.forward().alias("f"))
        .groupBy("account_id", F.col("f.from_id").alias("from_id"), F.col("f.from_name").alias("from_name"))
        .agg(F.count(F.lit(1)).alias("forwards"), F.countDistinct("chat_id").alias("chats"))
    )


def duplicate_deliveries(rich: DataFrame) -> DataFrame:
    """Message ids delivered more than once in a chat, and how many distinct versions they have.

    Repeated ids are found first from the keys alone; only their rows are
    rendered as canonical lines, and versions are told apart by the lines'
    SHA-256 digests, so the shuffle carries digests instead of whole lines.
    """
    keys = ["account_id", "chat_id", "id"]
    repeated = rich.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
    candidates = rich.join(repeated.select(*keys), keys, "left_semi")
    variants = (
        messages.build(candidates)
        .select(*keys, F.sha2(messages.message_line(messages.message_json()), 256).alias("digest"))
        .groupBy(*keys)
        .agg(F.countDistinct("digest").alias("variants"))
    )
    return repeated.join(variants, keys, "inner").select(*keys, "copies", "variants")


def approx_distinct_senders(rich: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct sender ids per chat (exact for small counts)."""
    return rich.groupBy("account_id", "chat_id").agg(
        F.approx_count_distinct("sender.id", rsd=relative_error).cast("double").alias("senders")
    )


def approx_text_length_quantiles(rich: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of text length (code points) per account.

    ``percentile_approx`` keeps a mergeable sketch per account whose rank error
    is at most ``1 / accuracy`` of the row count.
    """
    lengths = (
        rich.select(*RICH_KEY, "account_id", F.coalesce(F.char_length("message"), F.lit(0)).alias("n"))
        .dropDuplicates(RICH_KEY)
    )
    return lengths.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("n", [0.5, 0.9], accuracy).alias("q"),
    ).select(
        "account_id",
        "rows",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
    )


def reaction_leaders(rich: DataFrame, k: int = 10) -> DataFrame:
    """Per chat, the ``k`` messages with the most reactions in total (ties by smaller id), ranked from 1.

    Counted over distinct deliveries of rows that pass the message audit; a
    message delivered in several rows counts each distinct delivery's total
    once, keeping the largest.  The top ``k`` per chat is taken in two salted
    rounds, so a chat with very many reacted messages is never sorted in one task.
    """
    rows = (
        _passing_audit(rich)
        .select(
            "account_id",
            "chat_id",
            "id",
            F.aggregate(content.reactions(), F.lit(0).cast("bigint"), lambda acc, r: acc + r.getField("count")).alias(
                "total"
            ),
        )
        .filter(F.col("total") > 0)
    )
    # Repeats of a row cannot change a maximum, so no de-duplication is needed.
    totals = (
        rows.groupBy("account_id", "chat_id", "id")
        .agg(F.max("total").alias("reactions"))
        .withColumn("chat", F.struct("account_id", "chat_id"))
    )
    ranked = top_per_group(totals, "chat", "reactions", "id", k)
    return ranked.select("account_id", "chat_id", F.col("rank").cast("int").alias("rank"), "id", "reactions")


def hot_chat_report(rich: DataFrame) -> DataFrame:
    """Per account: its message rows, chat count, and the largest chat with its share of the rows.

    A chat holding a large share of an account is what bounds the one-task
    steps of a run (one NDJSON file per chat); this report finds them ahead.
    Ties for the largest chat go to the smaller chat id.
    """
    per_chat = rich.groupBy("account_id", "chat_id").agg(F.count(F.lit(1)).alias("n"))
    return per_chat.groupBy("account_id").agg(
        F.sum("n").alias("messages"),
        F.count(F.lit(1)).alias("chats"),
        F.max(F.struct(F.col("n"), (-F.col("chat_id")).alias("neg_chat"))).alias("top"),
    ).select(
        "account_id",
        "messages",
        "chats",
        (-F.col("top.neg_chat")).alias("largest_chat_id"),
        F.col("top.n").alias("largest_chat_messages"),
        (F.col("top.n") / F.col("messages")).alias("largest_share"),
    )


def archive_growth_daily(rich: DataFrame, archive_lines: DataFrame, archive_manifests: DataFrame) -> DataFrame:
    """Per account and UTC day of the message date: lines a refresh would append, their bytes and chats.

    Counts the refresh's fresh lines (above each chat's anchor, not yet in the
    chat file, each distinct line once); bytes include one newline per line.
    Shows where an archive grows before the refresh is run.
    """
    fresh = refresh.fresh_lines(rich, archive_lines, archive_manifests)
    day = utc_day(F.get_json_object(F.col("line"), "$.date").cast("bigint"))
    return fresh.groupBy("account_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("bytes"),
        F.countDistinct("chat_id").alias("chats"),
    )
