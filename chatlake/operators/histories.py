"""Histories: under which names a contact was known, and who was in a chat from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlake.operators.conversations import sender_id
from chatlake.operators.dumps import readable_files
from chatlake.operators.ordering import RICH_KEY
from chatlake.operators.senders import peer_directory
from chatlake.operators.service_events import event_type, users_list, with_action


def contact_history(export_files: DataFrame, peer_entries: DataFrame) -> DataFrame:
    """One row per period in which an account knew a peer under the same name and username.

    The dumps of an account count in the order of their export times, then of their
    paths; a dump without the peer changes nothing.  ``valid_to`` is null for the
    current period.  A task holds the dumps that list one peer of one account,
    and Spark spills them if they are many.
    """
    owners = readable_files(export_files).filter(F.col("account_id").isNotNull()).select("source_file", "account_id", "exported_at").distinct()
    known = peer_directory(peer_entries).join(owners, "source_file")
    peer = ["account_id", "peer_id"]
    along = Window.partitionBy(*peer).orderBy("exported_at", "source_file")
    called = F.struct("name", "username")
    starts = F.row_number().over(along).eqNullSafe(1) | ~F.lag(called).over(along).eqNullSafe(called)
    versions = (
        known.withColumn("starts", starts.cast("int"))
        .withColumn("version", F.sum("starts").over(along).cast("int"))
        .groupBy(*peer, "version", "name", "username")
        .agg(F.min("exported_at").cast("timestamp").alias("valid_from"), F.count(F.lit(1)).alias("dumps"))
    )
    ends = F.lead("valid_from").over(Window.partitionBy(*peer).orderBy("version"))
    return versions.select(*peer, "version", "name", "username", "valid_from", ends.alias("valid_to"), "dumps")


def group_membership(rich: DataFrame) -> DataFrame:
    """One row per stay of a person in a chat, by the joins and removals among its dated service events.

    Events count by date, then in input order.  ``joined_at`` is null for someone
    who was in before the first event about them, ``left_at`` while no removal
    follows.  Further joins while inside and removals while outside change nothing.
    A task holds the events about one person in one chat, and Spark spills them
    if they are many.
    """
    action, kind = F.col("action"), event_type(F.col("action.tag"))
    joined = F.when(kind.isin("chat_create", "chat_add_user"), users_list()).when(
        kind == "chat_joined", F.array(F.coalesce(action.getField("user_id"), sender_id()))
    )
    removed = F.when(kind == "chat_delete_user", F.array(action.getField("user_id")))
    events = (
        with_action(rich)
        .filter(F.col("date").isNotNull())
        .select(*RICH_KEY, "account_id", "date", removed.isNull().alias("inside"), F.array_distinct(F.coalesce(removed, joined)).alias("users"))
        .filter(F.size("users") > 0)
        .dropDuplicates(RICH_KEY)
        .withColumn("user_id", F.explode("users"))
        .filter(F.col("user_id").isNotNull())
    )
    person = ["account_id", "chat_id", "user_id"]
    along = Window.partitionBy(*person).orderBy("date", "source_file", "msg_pos")
    changes = events.withColumn("before", F.lag("inside").over(along)).filter(~F.col("before").eqNullSafe(F.col("inside")))
    # Joins and removals now take turns, so a join's stay ends at the next change.
    stays = changes.withColumn("next", F.lead("date").over(along)).filter(F.col("inside") | F.col("before").isNull())
    return stays.select(
        *person,
        F.row_number().over(along).alias("stay"),
        F.when(F.col("inside"), F.col("date")).alias("joined_at"),
        F.when(F.col("inside"), F.col("next")).otherwise(F.col("date")).alias("left_at"),
    )
