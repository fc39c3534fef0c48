"""Contract messages of the rich feed, their audit and their canonical lines.

``build_messages`` is a pure projection: every rich row becomes one contract
message without a shuffle.  The audit names the rules a row would break in the
message contract; failing fields are null in the built message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.functions.canonical import canonical_text, explicit_null, plain_json
from chatlake.functions.text import nonempty
from chatlake.operators import content, media, service_events
from chatlake.operators.ordering import RICH_KEY
from chatlake.operators.quality import rule_list
from chatlake.operators.senders import from_block


def _empty_to_null(arr):
    return F.when(F.size(arr) > 0, arr)


def message_rules(problems=None, block=None, entries=None):
    """Rules a rich row breaks, by name; empty when the row is fine."""
    problems = content.link_problems() if problems is None else problems
    block = media.media_block() if block is None else block
    spans = lambda name: F.exists(problems, lambda p: p.getField("problem") == name)
    return rule_list(
        [
            ("date_missing", F.col("date").isNull()),
            ("link_span_negative", spans("negative")),
            ("link_span_missing", spans("missing")),
            ("link_splits_surrogate", spans("surrogate")),
            ("reaction_count_negative", content.negative_reaction(entries)),
            ("media_size_negative", block.getField("size") < 0),
            ("media_dimension_negative", (block.getField("width") < 0) | (block.getField("height") < 0)),
            ("action_users_null", service_events.users_problem()),
        ]
    )


BUILT_COLUMNS = [
    "account_id",
    "source_file",
    "msg_pos",
    "chat_id",
    "id",
    "date",
    "kind",
    "text",
    "from",
    "edit_date",
    "reply_to_message_id",
    "entities",
    "reactions",
    "forward",
    "media",
    "action",
]


def build(rich: DataFrame, path=None, skipped=None) -> DataFrame:
    """Contract message of every rich row, plus its ``rules``.

    The media block, link spans and reactions are computed once in a first
    projection and reused, which keeps the generated code small.  ``path``
    optionally gives the media path column (null by default), and ``skipped``
    whether the file is left out for its size (false by default).
    """
    pre = rich.select(
        "*",
        media.media_block().alias("__block"),
        content.link_problems().alias("__problems"),
        content.reactions().alias("__reactions"),
    )
    block, problems, entries = F.col("__block"), F.col("__problems"), F.col("__reactions")
    pre = pre.withColumn("__rules", message_rules(problems, block, entries))
    media_struct = F.when(
        block.isNotNull() & ~F.coalesce(media.media_problem(block), F.lit(False)),
        F.struct(
            block.getField("duration").alias("duration"),
            block.getField("filename").alias("filename"),
            block.getField("height").alias("height"),
            block.getField("kind").alias("kind"),
            block.getField("mime").alias("mime"),
            (path if path is not None else F.lit(None).cast("string")).alias("path"),
            block.getField("size").alias("size"),
            (skipped if skipped is not None else F.lit(False)).alias("skipped"),
            block.getField("width").alias("width"),
        ),
    )
    return pre.select(
        "account_id",
        "source_file",
        "chat_pos",
        "msg_pos",
        "chat_id",
        "id",
        "date",
        F.when(F.col("action").isNotNull(), F.lit("service")).otherwise(F.lit("message")).alias("kind"),
        F.coalesce(F.col("message"), F.lit("")).alias("text"),
        from_block(F.col("sender"), F.col("out"), F.col("account_id")).alias("from"),
        "edit_date",
        F.col("reply_to_msg_id").alias("reply_to_message_id"),
        _empty_to_null(content.links(problems)).alias("entities"),
        F.when(~content.negative_reaction(entries), _empty_to_null(entries)).alias("reactions"),
        content.forward().alias("forward"),
        media_struct.alias("media"),
        service_events.action_block().alias("action"),
        F.col("__rules").alias("rules"),
    )


def build_messages(rich: DataFrame) -> DataFrame:
    """One contract message per rich row, repeats included."""
    return build(rich).select(*BUILT_COLUMNS)


def message_json():
    """JSON of a built message (columns of ``BUILT_COLUMNS``), for ``message_line`` to make canonical."""
    f, fw, m, a = F.col("from"), F.col("forward"), F.col("media"), F.col("action")
    doc = F.struct(
        F.when(
            a.isNotNull(),
            F.struct(
                a.getField("call_id").alias("call_id"),
                a.getField("duration").alias("duration"),
                a.getField("inviter_id").alias("inviter_id"),
                a.getField("message_id").alias("message_id"),
                a.getField("title").alias("title"),
                a.getField("type").alias("type"),
                a.getField("user_id").alias("user_id"),
                a.getField("users").alias("users"),
            ),
        ).alias("action"),
        F.col("chat_id").alias("chat_id"),
        F.col("date").alias("date"),
        F.col("edit_date").alias("edit_date"),
        _empty_to_null(F.col("entities")).alias("entities"),
        F.when(
            fw.isNotNull(),
            F.struct(
                explicit_null(fw.getField("date")).alias("date"),
                explicit_null(fw.getField("from_id")).alias("from_id"),
                fw.getField("from_name").alias("from_name"),
            ),
        ).alias("forward"),
        F.struct(
            explicit_null(f.getField("id")).alias("id"),
            f.getField("is_self").alias("is_self"),
            f.getField("name").alias("name"),
            nonempty(f.getField("username")).alias("username"),
        ).alias("from"),
        F.col("id").alias("id"),
        F.col("kind").alias("kind"),
        F.when(
            m.isNotNull(),
            F.struct(
                m.getField("duration").alias("duration"),
                m.getField("filename").alias("filename"),
                m.getField("height").alias("height"),
                m.getField("kind").alias("kind"),
                m.getField("mime").alias("mime"),
                explicit_null(m.getField("path")).alias("path"),
                m.getField("size").alias("size"),
                F.when(m.getField("skipped"), F.lit(True)).alias("skipped"),
                m.getField("width").alias("width"),
            ),
        ).alias("media"),
        _empty_to_null(F.col("reactions")).alias("reactions"),
        F.col("reply_to_message_id").alias("reply_to_message_id"),
        F.col("text").alias("text"),
    )
    return plain_json(doc)


def message_line(json):
    """Canonical JSON line of a built message from its ``message_json``."""
    return canonical_text(json, '"media":{"duration":', F.col("media").getField("duration"))


def built_with_lines(rich: DataFrame, path=None, skipped=None) -> DataFrame:
    """Built messages with ``rules``, ``bad`` and the canonical ``line`` (null for bad rows)."""
    built = build(rich, path, skipped)
    bad = F.size("rules") > 0
    return built.withColumn("bad", bad).withColumn("line", F.when(~F.col("bad"), message_json())).withColumn("line", message_line(F.col("line")))


def canonical_lines(rich: DataFrame) -> DataFrame:
    """The canonical JSON line of every built message."""
    built = build(rich).withColumn("json", message_json())
    return built.select("source_file", "chat_id", "msg_pos", message_line(F.col("json")).alias("line"))


def audit_messages(rich: DataFrame) -> DataFrame:
    """Distinct rich rows whose contract message would break the message contract, by rule."""
    return (
        rich.select(*RICH_KEY, "account_id", "id", message_rules().alias("rules"))
        .filter(F.size("rules") > 0)
        .dropDuplicates(RICH_KEY)
        .select("source_file", "account_id", "chat_id", "msg_pos", "id", "rules")
    )


def quarantine_messages(rich: DataFrame) -> DataFrame:
    """Every rich row split into good (with its line) and bad (with its rules)."""
    return built_with_lines(rich).select(
        "account_id",
        "chat_id",
        "source_file",
        "msg_pos",
        "id",
        "bad",
        F.when(F.col("bad"), F.col("rules")).otherwise(F.array().cast("array<string>")).alias("rules"),
        "line",
    )
