"""Message content of the rich feed: links, reactions, forwards, references and dates.

Each function returns a column expression evaluated per row with Spark's
higher-order array functions, so nothing is exploded unless a query asks for
one row per element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.functions.text import nonempty, utf16_slice, utf16_span_problem
from chatlake.operators.ordering import RICH_KEY

URL_TAG = "MessageEntityUrl"
TEXT_URL_TAG = "MessageEntityTextUrl"


def _text() -> Column:
    return F.coalesce(F.col("message"), F.lit(""))


def link_entities() -> Column:
    """The entities that are links (visible or hidden), in array order."""
    return F.filter(
        F.coalesce(F.col("entities"), F.array()),
        lambda e: e.getField("tag").isin(URL_TAG, TEXT_URL_TAG),
    )


def link_problems() -> Column:
    """Span problems of the links, ``{problem, hidden}``: 'negative', 'surrogate' or, for visible links, 'missing'.

    A hidden link names its target itself, so it has a usable link whatever its span holds.
    """
    text = _text()
    found = F.transform(
        link_entities(),
        lambda e: F.struct(
            utf16_span_problem(text, e.getField("offset"), e.getField("length")).alias("problem"),
            (e.getField("tag") == TEXT_URL_TAG).alias("hidden"),
        ),
    )
    return F.filter(found, lambda p: p.getField("problem").isNotNull() & ~(p.getField("hidden") & (p.getField("problem") == "missing")))


def links(problems: Column | None = None) -> Column:
    """Resolved links ``{type, url}``; null when the span of any visible one is unusable.

    A visible URL is the text its UTF-16 span covers, clipped at the end; a
    hidden link carries its target, '' when missing.
    """
    text = _text()
    resolved = F.transform(
        link_entities(),
        lambda e: F.struct(
            F.when(e.getField("tag") == URL_TAG, F.lit("url")).otherwise(F.lit("text_link")).alias("type"),
            F.when(
                e.getField("tag") == URL_TAG,
                utf16_slice(text, e.getField("offset"), e.getField("length")),
            )
            .otherwise(F.coalesce(e.getField("url"), F.lit("")))
            .alias("url"),
        ),
    )
    problems = link_problems() if problems is None else problems
    return F.when(F.forall(problems, lambda p: p.getField("hidden")), resolved)


def reactions() -> Column:
    """Reactions as ``{count, emoji}`` in array order; a custom emoji shows its document id."""
    return F.transform(
        F.coalesce(F.col("reactions.results"), F.array()),
        lambda r: F.struct(
            F.coalesce(r.getField("count"), F.lit(0)).cast("bigint").alias("count"),
            F.coalesce(
                r.getField("reaction").getField("emoticon"),
                r.getField("reaction").getField("document_id").cast("string"),
                F.lit(""),
            ).alias("emoji"),
        ),
    )


def negative_reaction(entries: Column | None = None) -> Column:
    entries = reactions() if entries is None else entries
    return F.exists(entries, lambda r: r.getField("count") < 0)


def forward() -> Column:
    """Original author name, id and date of a forwarded message; null when not forwarded."""
    fwd = F.col("fwd_from")
    origin = fwd.getField("from_id")
    return F.when(
        fwd.isNotNull(),
        F.struct(
            fwd.getField("date").alias("date"),
            F.coalesce(
                origin.getField("user_id"), origin.getField("channel_id"), origin.getField("chat_id")
            ).alias("from_id"),
            F.coalesce(nonempty(fwd.getField("from_name")), F.lit("Unknown")).alias("from_name"),
        ),
    )


def with_reactions(rich: DataFrame) -> DataFrame:
    """Messages that have a reaction; filtered at the scan, before repeats are collapsed."""
    return rich.filter(F.size("reactions.results") > 0)


def forwarded(rich: DataFrame) -> DataFrame:
    """Forwarded messages; filtered at the scan, before repeats are collapsed."""
    return rich.filter(F.col("fwd_from").isNotNull())


def distinct_rich(rich: DataFrame, columns: list[str]) -> DataFrame:
    """One row per ``(source_file, chat_id, msg_pos)`` with the given columns; repeats are whole-row copies."""
    wanted = list(dict.fromkeys(RICH_KEY + columns))
    return rich.select(*wanted).dropDuplicates(RICH_KEY)


def resolve_links(rich: DataFrame) -> DataFrame:
    """One row per link entity of each distinct message, in array order.

    Links are resolved before whole-row repeats are collapsed, so the shuffle
    carries each message's links, not its text.
    """
    rows = rich.select(*RICH_KEY, links().alias("links")).dropDuplicates(RICH_KEY)
    return rows.select(*RICH_KEY, F.posexplode("links").alias("link_pos", "link")).select(
        *RICH_KEY, "link_pos", "link.type", "link.url"
    )


def normalize_reactions(rich: DataFrame) -> DataFrame:
    """One row per reaction entry of each distinct message, in array order."""
    rows = distinct_rich(with_reactions(rich), ["reactions"])
    return rows.select(*RICH_KEY, F.posexplode(reactions()).alias("reaction_pos", "r")).select(
        *RICH_KEY, "reaction_pos", "r.emoji", "r.count"
    )


def forward_origins(rich: DataFrame) -> DataFrame:
    """Forwarded messages with their original author's name, id and date."""
    rows = distinct_rich(forwarded(rich), ["fwd_from"])
    return rows.select(*RICH_KEY, forward().alias("f")).select(*RICH_KEY, "f.from_name", "f.from_id", "f.date")


def reply_and_edit_refs(rich: DataFrame) -> DataFrame:
    """Reply target and last edit time; whether the target exists in the same chat.

    Only replies are joined with the messages of their chat: edited messages
    without a target would all meet in one partition.
    """
    columns = ["account_id", "reply_to_msg_id", "edit_date"]
    replies = distinct_rich(rich.filter(F.col("reply_to_msg_id").isNotNull()), columns)
    edits = distinct_rich(rich.filter(F.col("reply_to_msg_id").isNull() & F.col("edit_date").isNotNull()), columns)
    targets = (
        rich.select("account_id", "chat_id", F.col("id").alias("reply_to_msg_id"))
        .distinct()
        .withColumn("target_present", F.lit(True))
    )
    checked = replies.join(targets, ["account_id", "chat_id", "reply_to_msg_id"], "left").withColumn(
        "target_present", F.coalesce("target_present", F.lit(False))
    )
    return checked.unionByName(edits.withColumn("target_present", F.lit(None).cast("boolean"))).select(
        *RICH_KEY, F.col("reply_to_msg_id").alias("reply_to_message_id"), "edit_date", "target_present"
    )


def normalize_dates(rich: DataFrame) -> DataFrame:
    """Message, edit and forward times as Unix seconds and as UTC timestamps."""
    rows = distinct_rich(rich, ["date", "edit_date", "fwd_from"])
    return rows.select(
        *RICH_KEY,
        "date",
        F.timestamp_seconds("date").alias("date_utc"),
        "edit_date",
        F.timestamp_seconds("edit_date").alias("edit_utc"),
        F.col("fwd_from.date").alias("fwd_date"),
    )
