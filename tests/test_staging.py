"""Typing raw dump messages: integer coercions, text flattening, sender unwrapping, violations."""

import pytest

from chatlake.operators.staging import stage, stage_messages

# Made-up raw messages, one per edge case.
CASES = [
    ('{"id": 10, "date": 1719792000, "text": "hi", "from_id": 900001}', dict(id=10, date=1719792000, text="hi", from_id=900001, out=False, valid=True)),
    ('{"id": "12", "date": 5, "text": ""}', dict(id=12, text="", valid=True)),
    ('{"id": 12.9, "date": 0, "message": "m"}', dict(id=12, date=0, text="m", valid=True)),
    ('{"id": " -3 ", "date": 1}', dict(id=-3, valid=True)),
    ('{"id": 1, "date": 2, "text": "", "message": "fallback"}', dict(text="fallback", valid=True)),
    ('{"id": 1, "date": 2, "text": 0, "message": "m"}', dict(text="m", valid=True)),
    ('{"id": 1, "date": 2, "text": false}', dict(text="", valid=True)),
    ('{"id": 1, "date": 2, "text": 12345}', dict(text=None, valid=False)),
    ('{"id": 1, "date": 2, "from_id": {"user_id": 0, "channel_id": 9}}', dict(from_id=9, valid=True)),
    ('{"id": 1, "date": 2, "from_id": {"user_id": 0, "channel_id": 0, "chat_id": 0}}', dict(from_id=0, valid=True)),
    ('{"id": 1, "date": 2, "from_id": {"chat_id": 5}}', dict(from_id=5, valid=True)),
    ('{"id": 1, "date": 2, "out": true}', dict(out=True, valid=True)),
    ('{"id": 1, "date": 2, "out": "yes"}', dict(out=None, valid=False)),
    ('{"id": 1, "date": 2, "edit_date": "3"}', dict(edit_date=None, valid=False)),
    ('{"id": 1, "date": 2, "edit_date": 3, "reply_to_message_id": "4", "views": 7}', dict(edit_date=3, reply_to_message_id=4, valid=True)),
    ('{"id": 1}', dict(date=None, valid=False)),
    ('{"date": 1}', dict(id=None, valid=False)),
    ('{"id": true, "date": 1}', dict(id=None, valid=False)),
    ('{"id": 99999999999999999999, "date": 1}', dict(id=None, valid=False)),
    ('{"id": 1, "date": 2, "from_id": 99999999999999999999}', dict(valid=False)),
    ('{"id": 1, "date": 2, "text": "a', dict(id=None, valid=False)),
    ('[1, 2]', dict(id=None, valid=False)),
    ('{"id": 1, "date": 2} junk', dict(id=None, valid=False)),
    ('{"id": 1, "date": 2}{"id": 2, "date": 3}', dict(id=None, valid=False)),
    ('{"id": 1, "date": 2}, {"id": 2, "date": 3}', dict(id=None, valid=False)),
    ('{"id": 1, "date": 2}, "w": 3', dict(id=None, valid=False)),
    ('{"id": 1, "date": 2, "from_id": ' + "9" * 44 + "}", dict(valid=False)),
    ('{"id": 1, "id": 2, "date": 3}', dict(id=2, valid=True)),
]


@pytest.fixture(scope="module")
def staged(spark):
    from chatlake import session

    session.prepare(spark)
    rows = [("f", 0, i, raw) for i, (raw, _) in enumerate(CASES)]
    rows.append(("f", 0, 0, CASES[0][0]))  # a whole-row repeat
    df = spark.createDataFrame(rows, "source_file string, chat_pos int, msg_pos bigint, raw string")
    return {r["msg_pos"]: r for r in stage(df).collect()}


@pytest.mark.parametrize("pos", range(len(CASES)))
def test_case(staged, pos):
    row = staged[pos]
    for key, value in CASES[pos][1].items():
        assert row[key] == value, (CASES[pos][0], key, row[key])


def test_repeats_collapse(staged):
    assert staged[0]["copies"] == 2
    assert staged[1]["copies"] == 1


def test_sender_ids_beyond_64_bits_are_flagged(spark):
    # Made-up sender ids: too large as text, with an exponent and inside an object; then the largest one that fits, and no number at all.
    ids = ['"9223372036854775808"', "1e30", '{"user_id": "-99999999999999999999"}', '"9223372036854775807"', '"abc"']
    rows = [("f", 0, i, f'{{"id": 1, "date": 2, "from_id": {v}}}') for i, v in enumerate(ids)]
    staged = stage_messages(spark.createDataFrame(rows, "source_file string, chat_pos int, msg_pos long, raw string"))
    assert [(r.from_id, r.valid) for r in staged.orderBy("msg_pos").collect()] == [(None, False)] * 3 + [((1 << 63) - 1, True), (None, True)]
