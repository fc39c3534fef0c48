"""Service events: messages that carry an action instead of content."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.functions.text import snake_case
from chatlake.operators.content import distinct_rich
from chatlake.operators.ordering import RICH_KEY

ACTION_PREFIX = "MessageAction"

# Event names that differ from the snake-case form of their tag (prefix removed).
NAMED_EVENTS = {"ChatJoinedByLink": "chat_joined"}

PAYLOAD_FIELDS = ["user_id", "message_id", "inviter_id", "duration", "title", "call_id"]


def event_type(tag: Column) -> Column:
    """Event name: the tag without its prefix in snake case; 'unknown' for the bare prefix or no tag."""
    bare = F.regexp_replace(tag, "^" + ACTION_PREFIX, "")
    named = F.element_at(F.create_map(*[F.lit(x) for kv in NAMED_EVENTS.items() for x in kv]), bare)
    return (
        F.when(tag.isNull() | (bare == ""), F.lit("unknown"))
        .otherwise(F.coalesce(named, snake_case(bare)))
    )


def users_list() -> Column:
    """The action's user ids when every item is present (an empty list is kept), else null."""
    users = F.col("action.users")
    return F.when(F.forall(users, lambda u: u.isNotNull()), users)


def users_problem() -> Column:
    return F.coalesce(F.exists(F.col("action.users"), lambda u: u.isNull()), F.lit(False))


def action_block() -> Column:
    """The contract ``action`` struct, keys in sorted order; null when there is no action."""
    a = F.col("action")
    return F.when(
        a.isNotNull(),
        F.struct(
            a.getField("call_id").alias("call_id"),
            a.getField("duration").alias("duration"),
            a.getField("inviter_id").alias("inviter_id"),
            a.getField("message_id").alias("message_id"),
            a.getField("title").alias("title"),
            event_type(a.getField("tag")).alias("type"),
            a.getField("user_id").alias("user_id"),
            users_list().alias("users"),
        ),
    )


def with_action(rich: DataFrame) -> DataFrame:
    """Messages that carry an action; filtered at the scan, before repeats are collapsed."""
    return rich.filter(F.col("action").isNotNull())


def classify_service_events(rich: DataFrame) -> DataFrame:
    """Distinct messages carrying an action, with the event's name."""
    rows = distinct_rich(with_action(rich), ["action"])
    return rows.select(*RICH_KEY, event_type(F.col("action.tag")).alias("type"))


def service_event_payloads(rich: DataFrame) -> DataFrame:
    """The allow-listed payload fields of each service event."""
    rows = distinct_rich(with_action(rich), ["action"])
    return rows.select(
        *RICH_KEY,
        event_type(F.col("action.tag")).alias("type"),
        *[F.col(f"action.{f}").alias(f) for f in PAYLOAD_FIELDS],
        users_list().alias("users"),
    )
