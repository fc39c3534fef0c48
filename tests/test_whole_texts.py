"""Texts must be one JSON value from end to end, and no span may end a job."""

import json

from pyspark.sql import functions as F
from chatlake.functions.text import utf16_slice, utf16_span_problem, whole_json
from chatlake.operators.dump_archive import chat_file
from chatlake.operators.ordering import number_in_order

# Made-up texts: one value, or something after it.
TEXTS = {
    '{"a":1}': '{"a":1}',
    " [1, 2] ": "[1,2]",
    "7": "7",
    '{"a":1} x': None,
    '{"a":1}{"b":2}': None,
    '{"a":1},{"b":2}': None,
    '{"a":1},"w":2': None,
    "1],[2": None,
    "": None,
    None: None,
}


def test_only_whole_values_are_read(spark):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "n int, t string")
    got = rows.orderBy("n").select(F.to_json(whole_json(F.col("t"))).alias("v")).collect()
    assert [r.v for r in got] == list(TEXTS.values())


def test_very_long_spans_are_clipped(spark):
    most = 2**31 - 1
    rows = spark.createDataFrame([("héllo", 1, most), ("héllo", most, most), ("héllo", 0, 2)], "t string, o int, l int")
    args = F.col("t"), F.col("o"), F.col("l")
    got = rows.select(utf16_span_problem(*args).alias("p"), utf16_slice(*args).alias("s")).collect()
    assert [tuple(r) for r in got] == [(None, "éllo"), (None, ""), (None, "hé")]


def test_no_chat_has_no_file(spark):
    rows = spark.createDataFrame([(5,), (None,)], "c long").select(chat_file(F.col("c")).alias("f"))
    assert [r.f for r in rows.collect()] == ["chats/5.ndjson", None]


def test_many_copies_of_a_row_are_numbered_in_turn(spark):
    rows = spark.createDataFrame([("a", 0, 1_100_000), ("a", 1, 2)], "g string, p long, copies long")
    got = number_in_order(rows, ["g"], ["p"]).groupBy("p").agg(F.min("seq"), F.max("seq"), F.count("*")).orderBy("p").collect()
    assert [tuple(r) for r in got] == [(0, 0, 1_099_999, 1_100_000), (1, 1_100_000, 1_100_001, 2)]
