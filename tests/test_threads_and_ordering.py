"""Reply threads and in-order numbering agree with plain Python walks over small made-up chats."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from chatlake.operators import ordering
from chatlake.operators.threads import reply_thread_roots

SCHEMA = "account_id bigint, chat_id bigint, source_file string, msg_pos bigint, id bigint, reply_to_msg_id bigint"


def _made_up_rows(seed: int, chats: int = 6, size: int = 40):
    """Random reply links: chains, cycles, self replies, absent targets, and ids delivered twice."""
    rng = random.Random(seed)
    rows = []
    for chat in range(chats):
        ids = list(range(1, size + 1))
        for pos, mid in enumerate(ids):
            kind = rng.random()
            if kind < 0.2:
                target = None
            elif kind < 0.3:
                target = 1000 + mid  # absent from the chat
            elif kind < 0.35:
                target = mid  # replies to itself
            else:
                target = rng.choice(ids)
            rows.append((1, chat, "a.json", pos, mid, target))
        for mid in rng.sample(ids, 5):  # a later delivery of the same id with another target
            rows.append((1, chat, "b.json", mid, mid, rng.choice(ids)))
    # one long chain, deeper than a few doubling rounds
    rows += [(2, 99, "a.json", i, i, i - 1 if i > 1 else None) for i in range(1, 301)]
    return rows


def _walk(rows):
    first = {}
    for acc, chat, src, pos, mid, target in sorted(rows, key=lambda r: (r[0], r[1], r[2], r[3])):
        first.setdefault((acc, chat, mid), target)
    out = {}
    for (acc, chat, mid) in first:
        seen, node, depth = {mid}, mid, 0
        while True:
            target = first[(acc, chat, node)]
            if target is None or (acc, chat, target) not in first or target in seen:
                break
            seen.add(target)
            node, depth = target, depth + 1
        out[(acc, chat, mid)] = (node, depth)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_reply_thread_roots_match_walk(spark, seed):
    rows = _made_up_rows(seed)
    got = {
        (r["account_id"], r["chat_id"], r["id"]): (r["root_id"], r["depth"])
        for r in reply_thread_roots(spark.createDataFrame(rows, SCHEMA)).collect()
    }
    assert got == _walk(rows)


def test_number_in_order_small_blocks(spark):
    rng = random.Random(7)
    rows = []
    for chat in range(3):
        for src in ("a", "b"):
            for pos in rng.sample(range(200), 60):
                rows.append((chat, src, pos, rng.choice([1, 1, 1, 2, 5])))
    df = spark.createDataFrame(rows, "chat_id bigint, source_file string, msg_pos bigint, copies bigint")
    numbered = ordering.number_in_order(df, ["chat_id"], ["source_file", "msg_pos"], out="seq", block_size=8)
    got = sorted((r["chat_id"], r["source_file"], r["msg_pos"], r["seq"]) for r in numbered.collect())
    want = []
    for chat in range(3):
        seq = 0
        for c, src, pos, copies in sorted(r for r in rows if r[0] == chat):
            for _ in range(copies):
                want.append((c, src, pos, seq))
                seq += 1
    assert got == sorted(want)


def test_running_max_small_blocks(spark):
    rng = random.Random(11)
    rows = [(chat, "f", pos, rng.choice([None, rng.randint(0, 1000)])) for chat in range(3) for pos in range(100)]
    df = spark.createDataFrame(rows, "chat_id bigint, source_file string, msg_pos bigint, date bigint")
    got = ordering.running_max_before(df, ["chat_id"], ["source_file", "msg_pos"], "date", "before", block_size=8)
    window = Window.partitionBy("chat_id").orderBy("source_file", "msg_pos").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("before", F.max("date").over(window))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))


def test_running_totals_sum_several_columns_in_one_pass(spark):
    from chatlake.operators.ordering import running_totals

    rows = [(g, f, pos, pos % 3 + 1) for g in (1, 2) for f in ("a", "b") for pos in range(0, 40, 3)]
    df = spark.createDataFrame(rows, "g int, f string, pos long, size int").repartition(5)
    got = running_totals(df, ["g"], ["f", "pos"], {"start": "size", "n": None}, block_size=8)
    want = []
    for g in (1, 2):
        mine = [r for r in rows if r[0] == g]
        want += [(*r, sum(x[3] for x in mine[:n]), n) for n, r in enumerate(mine)]
    assert sorted(map(tuple, got.collect())) == want
