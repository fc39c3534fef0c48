"""Sender attribution for dump and rich messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.functions.text import nonempty, py_strip
from chatlake.operators.dumps import DUMP_MESSAGE_KEY, display_names, extract_peers


def peer_directory(peer_entries: DataFrame) -> DataFrame:
    """Per dump and integer peer id: display name and username, as messages are attributed."""
    return display_names(extract_peers(peer_entries))


def resolve_senders(staged: DataFrame, peer_entries: DataFrame) -> DataFrame:
    """Attach each staged message's sender to its dump's peer lookup.

    A many-to-one left join on ``(source_file, peer_id)``: no message is lost or
    multiplied, and a sender missing from the lookup keeps its id.  Adaptive
    execution broadcasts the lookup when it is small and splits a hot sender's
    partition otherwise.
    """
    peers = peer_directory(peer_entries).select(
        "source_file",
        F.col("peer_id").alias("from_id"),
        F.lit(True).alias("found"),
        F.col("name").alias("peer_name"),
        F.col("username").alias("peer_username"),
    )
    joined = staged.join(peers, ["source_file", "from_id"], "left")
    found = F.coalesce(F.col("found"), F.lit(False))
    return joined.select(
        *[c for c in staged.columns],
        F.col("from_id").alias("sender_id"),
        found.alias("found"),
        F.when(found, F.col("peer_name")).otherwise(F.lit("Unknown")).alias("name"),
        F.when(found, F.col("peer_username")).alias("username"),
    )


def person_name(first: Column, last: Column, username: Column) -> Column:
    """First and last name joined by one space and stripped, else the username, else 'Unknown'."""
    joined = py_strip(F.concat_ws(" ", nonempty(first), nonempty(last)))
    return F.coalesce(nonempty(joined), nonempty(username), F.lit("Unknown"))


def from_block(sender: Column, out: Column, account_id: Column) -> Column:
    """The contract ``from`` struct of a rich message: id, is_self, name, username.

    Only a ``User`` sender shows its id and username; a chat or channel sender is
    named by its title; a missing sender is 'Unknown'.
    """
    is_user = sender.getField("tag") == "User"
    sent_out = F.coalesce(out, F.lit(False))
    name = (
        F.when(sender.isNull(), F.lit("Unknown"))
        .when(
            is_user,
            person_name(sender.getField("first_name"), sender.getField("last_name"), sender.getField("username")),
        )
        .otherwise(F.coalesce(nonempty(sender.getField("title")), F.lit("Unknown")))
    )
    sender_id = F.when(is_user, sender.getField("id"))
    is_self = sent_out | F.coalesce(is_user & (sender.getField("id") == account_id), F.lit(False))
    return F.struct(
        sender_id.alias("id"),
        is_self.alias("is_self"),
        name.alias("name"),
        F.when(is_user, nonempty(sender.getField("username"))).alias("username"),
    )


def attribute_senders(rich: DataFrame) -> DataFrame:
    """The ``from`` block of each distinct rich message."""
    block = from_block(F.col("sender"), F.col("out"), F.col("account_id"))
    return (
        rich.select("source_file", "chat_id", "msg_pos", "account_id", "sender", "out")
        .dropDuplicates(["source_file", "chat_id", "msg_pos"])
        .select("source_file", "chat_id", "msg_pos", block.alias("f"))
        .select("source_file", "chat_id", "msg_pos", "f.id", "f.name", "f.username", "f.is_self")
    )


def resolved_sender_columns() -> list[str]:
    return [*DUMP_MESSAGE_KEY, "sender_id", "found", "name", "username"]
