"""Text helpers and canonical JSON agree with Python's own string and JSON rules."""

import json

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from chatlake.functions.canonical import canonical_json, explicit_null, python_float_text
from chatlake.functions.text import last_digits, parse_int_text, py_strip, snake_case, utf16_slice, utf16_span_problem


def _one(spark, col, values, dtype=StringType()):
    df = spark.createDataFrame([(v,) for v in values], StructType([StructField("x", dtype)]))
    return [r[0] for r in df.select(col(F.col("x"))).collect()]


def test_strip_matches_python(spark):
    values = ["  a b ", "　name ", "\x1cx\x1f", "\t\n", "", None, "inner  space"]
    got = _one(spark, py_strip, values)
    assert got == [None if v is None else v.strip() for v in values]


def test_integer_text(spark):
    values = [" +12 ", "-7", "١٢", "９９", "abc", "", "1.5", "99999999999999999999", None]
    assert _one(spark, parse_int_text, values) == [12, -7, 12, 99, None, None, None, None, None]


def test_last_four_digits(spark):
    values = ["+1 (555) 010-9876", "12", "abc", "９９９5966", "", None, "n/a"]
    assert _one(spark, last_digits, values) == ["9876", "12", None, "5966", None, None, None]


def test_snake_case(spark):
    values = ["PinMessage", "SetMessagesTTL", "HistoryClear"]
    assert _one(spark, snake_case, values) == ["pin_message", "set_messages_t_t_l", "history_clear"]


def test_utf16_spans(spark):
    text = "\U0001F600 see https://a.example/x?q=1 now"
    rows = [(text, 7, 26), (text, 7, 500), (text, 1, 3), (text, 0, 1), (text, -1, 2), ("abc", 10, 2)]
    df = spark.createDataFrame(rows, "t string, o int, n int")
    got = df.select(
        utf16_slice(F.col("t"), F.col("o"), F.col("n")).alias("s"),
        utf16_span_problem(F.col("t"), F.col("o"), F.col("n")).alias("p"),
    ).collect()
    enc = text.encode("utf-16-le")
    assert got[0]["s"] == enc[14:66].decode("utf-16-le") == "https://a.example/x?q=1 no"
    assert got[1]["s"] == enc[14:].decode("utf-16-le")
    assert (got[2]["s"], got[2]["p"]) == (None, "surrogate")
    assert (got[3]["s"], got[3]["p"]) == (None, "surrogate")
    assert got[4]["p"] == "negative"
    assert (got[5]["s"], got[5]["p"]) == ("", None)


def test_float_text_matches_repr(spark):
    values = [3.0, 42.5, 1e7, 12345678.5, 1e16, 1.5e17, 0.0001, 0.00012, 1e-5, 2.5e-7, -1e7, 0.001]
    got = _one(spark, python_float_text, values, DoubleType())
    assert got == [repr(v) for v in values]


def test_canonical_json_bytes(spark):
    # Made-up strings with control characters, escapes and emoji.
    texts = ["plain", 'q"uote\\back', "ctl\x1b\x01\x7f\x1f", "nl\n\r\t\b\f", "emoji \U0001F600 é", "\\u001B literal"]
    rows = [(t, float(i) * 1.5, None if i % 2 else i) for i, t in enumerate(texts)]
    rows.append(("big", 1e7, 1))
    df = spark.createDataFrame(rows, "text string, duration double, maybe bigint")
    doc = F.struct(
        F.struct(F.col("duration").alias("duration"), F.lit("k").alias("kind")).alias("media"),
        explicit_null(F.col("maybe")).alias("n"),
        F.col("maybe").alias("omitted"),
        F.col("text").alias("text"),
    )
    got = [r[0] for r in df.select(canonical_json(doc, '"media":{"duration":', F.col("duration"))).collect()]
    want = []
    for text, duration, maybe in rows:
        obj = {"media": {"duration": duration, "kind": "k"}, "n": maybe, "text": text}
        if maybe is not None:
            obj["omitted"] = maybe
        want.append(json.dumps(obj, sort_keys=True, separators=(",", ":"), ensure_ascii=False))
    assert got == want
