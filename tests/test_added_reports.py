"""Reaction leaders and the hot-chat report agree with plain Python over the same rows."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from chatlake.operators import analytics, messages
from chatlake.operators.ordering import RICH_KEY
from chatlake.sources.tables import Tables


@pytest.fixture(scope="module")
def rich(spark, sf001):
    from chatlake import session

    session.prepare(spark)
    base = Tables(spark, sf001).rich_messages
    reacted = base.filter(F.size("reactions.results") > 0).orderBy(*RICH_KEY).limit(30)
    # Made-up extra rows: copies of reacted messages under new ids (ties on the total),
    # a second delivery of each with its reactions removed, and whole-row repeats.
    tied = reacted.withColumn("id", F.col("id") + F.lit(10_000_000)).withColumn("msg_pos", F.col("msg_pos") + 10_000_000)
    emptied = tied.withColumn("msg_pos", F.col("msg_pos") + 1).withColumn(
        "reactions", F.lit(None).cast(base.schema["reactions"].dataType)
    )
    return base.unionByName(tied).unionByName(emptied).unionByName(reacted)


def _good_rows(rich):
    bad = messages.audit_messages(rich).select(*RICH_KEY)
    return rich.join(bad, RICH_KEY, "left_anti").dropDuplicates(RICH_KEY).collect()


def test_reaction_leaders(rich):
    best = defaultdict(int)
    for r in _good_rows(rich):
        results = r["reactions"]["results"] if r["reactions"] else None
        total = sum((x["count"] or 0) for x in (results or []))
        if total > 0:
            key = (r["account_id"], r["chat_id"], r["id"])
            best[key] = max(best[key], total)
    per_chat = defaultdict(list)
    for (acc, chat, mid), total in best.items():
        per_chat[(acc, chat)].append((-total, mid))
    want = set()
    for (acc, chat), items in per_chat.items():
        for rank, (neg, mid) in enumerate(sorted(items)[:10], start=1):
            want.add((acc, chat, rank, mid, -neg))
    got = {tuple(r) for r in analytics.reaction_leaders(rich).collect()}
    assert got == want
    assert any(rank == 10 for _, _, rank, _, _ in got)


def test_hot_chat_report(rich):
    counts = defaultdict(int)
    for r in rich.select("account_id", "chat_id").collect():
        counts[(r["account_id"], r["chat_id"])] += 1
    accounts = defaultdict(list)
    for (acc, chat), n in counts.items():
        accounts[acc].append((-n, chat))
    got = {r["account_id"]: r for r in analytics.hot_chat_report(rich).collect()}
    assert set(got) == set(accounts)
    for acc, items in accounts.items():
        neg, chat = min(items)
        total = -sum(n for n, _ in items)
        row = got[acc]
        assert (row["messages"], row["chats"], row["largest_chat_id"], row["largest_chat_messages"]) == (
            total, len(items), chat, -neg
        )
        assert row["largest_share"] == pytest.approx(-neg / total)
