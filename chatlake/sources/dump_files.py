"""Folders of JSON dumps as the tables that the dump jobs read.

A dump is one JSON object: ``{"account": {"id", "username", "phone"}, "entities":
{<peer id>: {"name", "username"}}, "chats": [{"id", "type", "title", "username",
"messages": [...]}]}``.  Each file is parsed by one task; a file that is not one
whole JSON object becomes a row of ``export_files`` that names it as unreadable
and stops nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.sources.files import relative_path, whole_texts

CHAT = "struct<id:variant,type:variant,title:variant,username:variant,messages:array<variant>>"
DUMP = f"struct<account:struct<id:variant,username:variant,phone:variant>,entities:map<string,variant>,chats:array<{CHAT}>>"
UNREADABLE = "not one JSON object"


def is_one_object(text: Column) -> Column:
    """Whether the whole text is one JSON object: inside an array and inside an object it must be the only member."""
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    member = F.size(F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}")))) == 1
    return F.coalesce(alone & member & F.json_object_keys(text).isNotNull(), F.lit(False))


def _integer(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "bigint"))


def _text(value: Column, path: str = "$") -> Column:
    return F.try_variant_get(value, path, "string")


def import_dumps(spark: SparkSession, folder: str, tables: str) -> None:
    """Write the dumps below ``folder`` as ``export_files``, ``peer_entries``, ``chat_entries`` and ``dump_messages`` below ``tables``.

    ``source_file`` is the file's path below ``folder``; a file's time stands for
    that of the export.  Unreadable files have a ``corrupt_record`` that says so
    without their text, and no rows in the other tables.  Messages keep their
    order and their JSON; keys of the peer map may repeat.  Spark does not read
    empty files, so these are in no table.
    """
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select(
        relative_path(spark, folder).alias("source_file"),
        F.col("modificationTime").alias("exported_at"),
        F.col("length").alias("file_bytes"),
    )
    texts = whole_texts(spark, folder, "*").withColumnRenamed("path", "source_file").filter(is_one_object(F.col("text")))
    dumps = texts.select("source_file", F.from_json("text", DUMP, {"allowDuplicateKeys": "true"}).alias("d"))

    owners = dumps.select(
        "source_file",
        _integer(F.col("d.account.id")).alias("account_id"),
        _text(F.col("d.account.username")).alias("username"),
        _text(F.col("d.account.phone")).alias("phone"),
        F.lit(True).alias("readable"),
    )
    files = listed.join(owners, "source_file", "left").select(
        "source_file", "account_id", "username", "phone", "exported_at", "file_bytes",
        F.when(F.col("readable").isNull(), F.lit(UNREADABLE)).alias("corrupt_record"),
    )
    peers = dumps.select("source_file", F.posexplode(F.map_entries("d.entities")).alias("peer_pos", "e")).select(
        "source_file", "peer_pos", F.col("e.key").alias("peer_key"),
        _text(F.col("e.value"), "$.name").alias("name"), _text(F.col("e.value"), "$.username").alias("username"),
    )
    chats = dumps.select("source_file", F.posexplode("d.chats").alias("chat_pos", "c"))
    entries = chats.select(
        "source_file", "chat_pos", _integer(F.col("c.id")).alias("chat_id"), _text(F.col("c.type")).alias("chat_type"),
        _text(F.col("c.title")).alias("title"), _text(F.col("c.username")).alias("username"),
    )
    messages = chats.select("source_file", "chat_pos", F.posexplode("c.messages").alias("msg_pos", "m")).select(
        "source_file", "chat_pos", F.col("msg_pos").cast("long").alias("msg_pos"), F.coalesce(F.to_json("m"), F.lit("null")).alias("raw")
    )
    for name, table in (("export_files", files), ("peer_entries", peers), ("chat_entries", entries), ("dump_messages", messages)):
        table.write.mode("errorifexists").parquet(f"{tables}/{name}.parquet")
