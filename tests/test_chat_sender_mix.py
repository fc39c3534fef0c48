"""The chat overview counts each chat's messages by kind of sender, checked against a hand count."""

from datetime import datetime

import pytest

from chatlake.operators.dump_archive import chat_sender_mix

# Made-up dumps: one readable dump of account 500 with three chats (one empty),
# and an unreadable dump that must not appear.
EXPORTS = [
    ("a.json", 500, "me", "+1 555 0100", datetime(2024, 1, 1), 10, None),
    ("broken.json", 600, None, None, datetime(2024, 1, 2), 5, "{cut"),
]
PEERS = [
    ("a.json", 0, "7", "Ann", None),
    ("a.json", 1, "8", "  ", "bobby"),
    ("broken.json", 0, "9", "Zed", None),
]
CHATS = [
    ("a.json", 0, 7, "private", "Ann", None),
    ("a.json", 1, -100, "group", "", None),
    ("a.json", 2, 8, "private", None, None),
    ("broken.json", 0, 9, "private", "Zed", None),
]
MESSAGES = [
    # chat 0: named peer, repeated whole; sent by the account; unknown sender id
    ("a.json", 0, 0, '{"id": 1, "date": 100, "text": "hi", "from_id": 7}'),
    ("a.json", 0, 0, '{"id": 1, "date": 100, "text": "hi", "from_id": 7}'),
    ("a.json", 0, 1, '{"id": 2, "date": 90, "text": "yo", "from_id": 500}'),
    ("a.json", 0, 2, '{"id": 5, "date": 120, "from_id": {"user_id": 4242}}'),
    # chat 1: no sender but sent out; a message that cannot be typed (no date)
    ("a.json", 1, 0, '{"id": 3, "date": 50, "out": true}'),
    ("a.json", 1, 1, '{"id": 4}'),
    ("broken.json", 0, 0, '{"id": 1, "date": 1, "from_id": 9}'),
]


@pytest.fixture(scope="module")
def mix(spark):
    from chatlake import session

    session.prepare(spark)
    exports = spark.createDataFrame(
        EXPORTS,
        "source_file string, account_id bigint, username string, phone string, exported_at timestamp, "
        "file_bytes bigint, corrupt_record string",
    )
    peers = spark.createDataFrame(
        PEERS, "source_file string, peer_pos int, peer_key string, name string, username string"
    )
    chats = spark.createDataFrame(
        CHATS, "source_file string, chat_pos int, chat_id bigint, chat_type string, title string, username string"
    )
    msgs = spark.createDataFrame(MESSAGES, "source_file string, chat_pos int, msg_pos bigint, raw string")
    return {r["chat_pos"]: r.asDict() for r in chat_sender_mix(exports, peers, chats, msgs).collect()}


def test_only_readable_dumps(mix):
    assert sorted(mix) == [0, 1, 2]


def test_counts_by_sender(mix):
    assert mix[0] == dict(
        source_file="a.json", account_id=500, chat_pos=0, chat_id=7, type="private", title="Ann",
        message_count=4, max_message_id=5, min_date=90, max_date=120,
        from_named=2, from_unresolved=2, without_sender=0, from_self=1,
    )


def test_untyped_message_left_out(mix):
    row = mix[1]
    assert row["title"] == "-100"
    assert (row["message_count"], row["max_message_id"], row["min_date"], row["max_date"]) == (1, 3, 50, 50)
    assert (row["from_named"], row["from_unresolved"], row["without_sender"], row["from_self"]) == (0, 0, 1, 1)


def test_empty_chat_has_zero_counts(mix):
    row = mix[2]
    assert row["title"] == "8"
    assert row["message_count"] == 0 and row["max_message_id"] == 0
    assert row["min_date"] is None and row["max_date"] is None
    assert row["from_named"] == row["from_unresolved"] == row["without_sender"] == row["from_self"] == 0


def test_agrees_with_chat_index(spark, sf001):
    from chatlake.plans import jobs

    mix = jobs.chat_sender_mix(spark, sf001)
    index = jobs.index_all_chats(spark, sf001)
    keys = ["source_file", "chat_pos"]
    cols = ["message_count", "max_message_id", "min_date", "max_date"]
    assert mix.select(*keys, *cols).exceptAll(index.select(*keys, *cols)).count() == 0
    assert index.select(*keys, *cols).exceptAll(mix.select(*keys, *cols)).count() == 0
    parts = mix.filter("from_named + from_unresolved + without_sender != message_count").count()
    assert parts == 0
