"""Who talks when and to whom: conversations between long silences, and the network of replies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.operators.ordering import RICH_KEY, number_in_order, running_max_before
from chatlake.operators.senders import from_block

CHAT = ["account_id", "chat_id"]


def sender_id() -> Column:
    """The id a rich message's sender is shown with."""
    return from_block(F.col("sender"), F.col("out"), F.col("account_id")).getField("id")


def chat_conversations(rich: DataFrame, gap_seconds: int = 6 * 3600) -> DataFrame:
    """Conversations of each chat: runs of messages without a silence of more than ``gap_seconds``.

    Messages count by date, whenever they were delivered.  A chat is cut into
    spans of time; each span learns the last date before it, so that no task sees
    a whole chat.
    """
    rows = (
        rich.filter(F.col("date").isNotNull())
        .select(*RICH_KEY, "account_id", "date", sender_id().alias("sender_id"))
        .dropDuplicates(RICH_KEY)
    )
    counts = rows.groupBy(*CHAT, "date", "sender_id").agg(F.count(F.lit(1)).alias("messages"))
    dates = running_max_before(counts.select(*CHAT, "date").distinct(), CHAT, ["date"], "date", "before")
    begins = F.col("before").isNull() | (F.col("date") - F.col("before") > gap_seconds)
    dates = running_max_before(dates.withColumn("begin", F.when(begins, F.col("date"))), CHAT, ["date"], "begin", "earlier")
    dates = dates.select(*CHAT, "date", F.coalesce("begin", "earlier").alias("started_at"))
    return (
        counts.join(dates, [*CHAT, "date"])
        .groupBy(*CHAT, "started_at")
        .agg(F.max("date").alias("ended_at"), F.sum("messages").alias("messages"), F.countDistinct("sender_id").alias("senders"))
        .select(*CHAT, "started_at", "ended_at", "messages", "senders")
    )


def reply_network(rich: DataFrame) -> DataFrame:
    """Per chat, how often and how fast each person answers each other one, with the exact median of seconds.

    An id delivered several times stands for its first delivery.  The median is
    found by numbering a pair's different response times in blocks: no task holds
    all of a busy pair's.
    """
    message = F.struct("date", "reply_to_msg_id", sender_id().alias("sender_id"))
    first = (
        rich.groupBy(*CHAT, "id")
        .agg(F.min_by(message, F.struct("source_file", "msg_pos")).alias("m"))
        .select(*CHAT, "id", "m.*")
        .filter(F.col("sender_id").isNotNull())
    )
    targets = first.select(
        *CHAT, F.col("id").alias("reply_to_msg_id"), F.col("date").alias("target_date"), F.col("sender_id").alias("to_id")
    )
    pair = [*CHAT, "from_id", "to_id"]
    times = (
        first.filter(F.col("reply_to_msg_id") != F.col("id"))
        .withColumnRenamed("sender_id", "from_id")
        .join(targets, [*CHAT, "reply_to_msg_id"])
        .groupBy(*pair, (F.col("date") - F.col("target_date")).alias("seconds"))
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    totals = times.groupBy(*pair).agg(
        F.sum("copies").alias("replies"), F.sum(F.when(F.col("seconds").isNotNull(), F.col("copies"))).alias("timed")
    )
    numbered = number_in_order(times.filter(F.col("seconds").isNotNull()), pair, ["seconds"], out="from_place", expand=False)
    holds = lambda place: (F.col("from_place") <= place) & (F.col("from_place") + F.col("copies") > place)
    lower, upper = F.floor((F.col("timed") - 1) / 2), F.floor(F.col("timed") / 2)
    middle = (
        numbered.join(totals, pair)
        .filter(holds(lower) | holds(upper))
        .groupBy(*pair)
        .agg((F.sum(F.col("seconds") * (holds(lower).cast("int") + holds(upper).cast("int"))) / 2).alias("median_seconds"))
    )
    return totals.join(middle, pair, "left").select(*pair, "replies", "median_seconds")
