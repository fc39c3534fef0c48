"""Contact books, chat members, word search, media folders and stopped exports, on small made-up rows."""

import math
import re
from datetime import datetime

import pytest

from chatlake.operators import histories, search
from chatlake.plans import resumption


@pytest.fixture(scope="module")
def feed(spark, sf001):
    """A function that makes feed rows of account 9 from dicts; columns they lack are null."""
    schema = spark.read.parquet(f"{sf001}/rich_messages.parquet").schema
    blank = dict.fromkeys(schema.names) | {"account_id": 9, "source_file": "d1", "chat_id": 6, "chat_pos": 0}

    def make(rows):
        return spark.createDataFrame([tuple((blank | {"msg_pos": i, "id": i} | row)[n] for n in schema.names) for i, row in enumerate(rows)], schema)

    return make


def test_a_name_that_comes_back_starts_a_new_period(spark):
    # Made-up dumps out of order; the third one lacks the peer, the last one is broken.
    day = lambda n: datetime(2024, 1, n)
    files = [("e4", 9, day(4), None), ("e1", 9, day(1), None), ("e3", 9, day(3), None), ("e2", 9, day(2), None), ("e5", 9, day(5), None), ("e6", 9, day(6), "{"), ("n", None, day(1), None)]
    peers = [("e1", "Ann", ""), ("e2", "Ann", None), ("e4", "Ann", "a"), ("e5", "Ann", None), ("e6", "Eve", None), ("n", "Eve", None)]
    got = histories.contact_history(
        spark.createDataFrame(files, "source_file string, account_id long, exported_at timestamp, corrupt_record string"),
        spark.createDataFrame([(f, 0, "5", name, user) for f, name, user in peers], "source_file string, peer_pos int, peer_key string, name string, username string"),
    )
    assert sorted(tuple(r) for r in got.collect()) == [
        (9, 5, 1, "Ann", None, day(1), day(4), 2),
        (9, 5, 2, "Ann", "a", day(4), day(5), 1),
        (9, 5, 3, "Ann", None, day(5), None, 1),
    ]


def test_stays_run_from_joining_to_removal(feed):
    def event(tag, date, **fields):
        names = ("user_id", "message_id", "inviter_id", "duration", "title", "call_id", "users")
        return {"date": date, "action": {"tag": f"MessageAction{tag}"} | dict.fromkeys(names) | fields}

    rows = [
        event("ChatDeleteUser", 50, user_id=1),  # delivered first, but the last thing that happened to 1
        event("ChatCreate", 10, users=[1, 2, 2]),
        event("ChatAddUser", 20, users=[1]),
        event("ChatDeleteUser", 30, user_id=1),
        event("ChatDeleteUser", 35, user_id=1),
        event("ChatJoinedByLink", 40) | {"sender": {"tag": "User", "id": 1, "first_name": "A", "last_name": None, "username": None, "title": None}},
        event("ChatDeleteUser", 15, user_id=3),
        event("ChatJoinedByLink", 16, user_id=3),
        event("ChatDeleteUser", None, user_id=2),
        event("ChatDeleteUser", 60),
    ]
    made = feed(rows)
    got = histories.group_membership(made.union(made))
    assert sorted(tuple(r)[2:] for r in got.collect()) == [(1, 1, 10, 30), (1, 2, 40, 50), (2, 1, 10, None), (3, 1, None, 15), (3, 2, 16, None)]


def test_a_stopped_export_is_finished_in_place(spark, feed, tmp_path):
    made = feed([{"chat_id": 6 + i % 2, "message": "é€😀" * i, "date": 9 - i % 3} for i in range(40)] + [{"message": "bad", "date": None}])
    whole, root = tmp_path / "whole", tmp_path / "stopped"
    assert {r.kept for r in resumption.resume_export(spark, made, str(whole)).collect()} == {False}
    files = {p.relative_to(whole): p.read_bytes() for p in whole.glob("accounts/*/chats/*")}
    assert len(files) == 2 and sum(data.count(b"\n") for data in files.values()) == 40
    for cut in (0.5, 0.37):
        for name, data in files.items():
            (root / str(cut) / name).parent.mkdir(parents=True, exist_ok=True)
            (root / str(cut) / name).write_bytes(data[: int(len(data) * cut)])
        rows = resumption.resume_export(spark, made, str(root / str(cut))).collect()
        assert {n: (root / str(cut) / n).read_bytes() for n in files} == files
        for name, data in files.items():
            lines = {r.line_no: r for r in rows if r.file == f"chats/{name.name}"}
            assert "".join(f"{lines[n].line}\n" for n in range(len(lines))).encode() == data
            assert sum(r.kept for r in lines.values()) == data[: int(len(data) * cut)].count(b"\n")
    assert {r.kept for r in resumption.resume_export(spark, made, str(root / "0.5")).collect()} == {True}
    assert (root / "0.5/accounts/9/manifest.json").exists()


def test_index_ranges_follow_the_number_of_messages(feed, monkeypatch):
    monkeypatch.setattr(search, "MESSAGES_AT_ONCE", 2)
    made = feed([{"message": text} for text in ("b a b", "", None, "a", "c C")])  # made up for the test
    index = search.word_index(made)
    assert index.rdd.getNumPartitions() == 3
    assert sorted((r.msg_pos, r.n_words, r.word or "", r.n_here) for r in index.collect()) == [
        (0, 3, "", 1), (0, 3, "a", 1), (0, 3, "b", 2), (1, 0, "", 1), (2, 0, "", 1), (3, 1, "", 1), (3, 1, "a", 1), (4, 2, "", 1), (4, 2, "c", 2),
    ]
