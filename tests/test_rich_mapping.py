"""Rich messages to contract messages: senders, links, reactions, forwards, media and service events."""

import json

import pytest
from pyspark.sql import Row

from chatlake.operators import analytics, content, media, messages, service_events


def _rich(spark, schema, **fields):
    base = dict(
        source_file="batch-1", account_id=424242, chat_id=1001, chat_pos=0, msg_pos=0, id=10, date=1719792000,
        edit_date=None, message="hello", out=False, reply_to_msg_id=None, sender=None, entities=None,
        reactions=None, fwd_from=None, media=None, action=None,
    )
    base.update(fields)
    return base


@pytest.fixture(scope="module")
def schema(spark, sf001):
    return spark.read.parquet(f"{sf001}/rich_messages.parquet").schema


def user(id, first=None, last=None, username=None):
    return dict(tag="User", id=id, first_name=first, last_name=last, username=username, title=None)


def attr(tag, **kw):
    base = dict(tag=tag, file_name=None, w=None, h=None, duration=None, round_message=None, voice=None)
    base.update(kw)
    return base


def doc(*attrs, mime="application/pdf", size=100):
    return dict(tag="MessageMediaDocument", photo=None, document=dict(mime_type=mime, size=size, attributes=list(attrs)))


def photo(*sizes):
    return dict(tag="MessageMediaPhoto", photo=dict(sizes=[dict(w=w, h=h, size=s, sizes=p) for w, h, s, p in sizes]), document=None)


def action(tag, **kw):
    base = dict(tag=tag, user_id=None, message_id=None, inviter_id=None, duration=None, title=None, call_id=None, users=None)
    base.update(kw)
    return base


# Made-up messages covering the mapping rules.
ROWS = [
    dict(msg_pos=0, sender=user(900001, "Ada", "Lovelace", "ada")),
    dict(msg_pos=1, sender=user(900002, "  ", None, "nick")),
    dict(msg_pos=2, sender=dict(tag="Channel", id=5, first_name=None, last_name=None, username="chan", title="News")),
    dict(msg_pos=3, sender=None, out=True),
    dict(msg_pos=4, sender=user(424242)),
    dict(msg_pos=5, message="\U0001F600 see https://x.example/a", entities=[
        dict(tag="MessageEntityBold", offset=0, length=2, url=None),
        dict(tag="MessageEntityUrl", offset=7, length=50, url=None),
        dict(tag="MessageEntityTextUrl", offset=3, length=3, url="https://hidden.example"),
        dict(tag="MessageEntityTextUrl", offset=3, length=3, url=None),
    ]),
    dict(msg_pos=6, message="\U0001F600x", entities=[dict(tag="MessageEntityUrl", offset=1, length=2, url=None)]),
    dict(msg_pos=7, reactions=dict(results=[
        dict(reaction=dict(emoticon="❤", document_id=None), count=3),
        dict(reaction=dict(emoticon=None, document_id=5555001), count=4),
        dict(reaction=dict(emoticon=None, document_id=None), count=None),
        dict(reaction=dict(emoticon="", document_id=7), count=1),
    ])),
    dict(msg_pos=8, fwd_from=dict(from_name="", date=1719788000, from_id=dict(user_id=None, channel_id=0, chat_id=3))),
    dict(msg_pos=9, media=photo((800, 600, 10, None), (1280, 960, None, [1, 3072]), (1280, 10, 99, None), (None, 5, 5, None))),
    dict(msg_pos=10, media=photo()),
    dict(msg_pos=11, media=doc(attr("DocumentAttributeVideo", w=640, h=480, duration=42.5), attr("DocumentAttributeFilename", file_name="v.mp4"), mime="video/mp4")),
    dict(msg_pos=12, media=doc(attr("DocumentAttributeVideo", duration=3.0, w=1, h=1), attr("DocumentAttributeAudio"), attr("DocumentAttributeSticker"))),
    dict(msg_pos=13, media=doc(attr("DocumentAttributeVideo", round_message=True, duration=3.0), mime="", size=None)),
    dict(msg_pos=14, media=doc(attr("DocumentAttributeAudio", voice=True, duration=2.0))),
    dict(msg_pos=15, media=dict(tag="MessageMediaPoll", photo=None, document=None)),
    dict(msg_pos=16, action=action("MessageActionChatJoinedByLink", user_id=900002)),
    dict(msg_pos=17, action=action("MessageActionHistoryClear", users=[])),
    dict(msg_pos=18, action=action("MessageAction")),
    dict(msg_pos=19, action=action("MessageActionChatAddUser", users=[1, None])),
    dict(msg_pos=20, date=None),
    dict(msg_pos=21, media=doc(size=-5)),
    dict(msg_pos=22, media=doc(attr("DocumentAttributeAnimated"), attr("DocumentAttributeVideo", duration=1.0))),
    dict(msg_pos=23, media=doc(attr("DocumentAttributeVideo", duration=9.5), attr("DocumentAttributeAudio"))),
]


@pytest.fixture(scope="module")
def built(spark, schema):
    rows = [Row(**_rich(spark, schema, **r)) for r in ROWS]
    df = spark.createDataFrame(rows, schema)
    out = messages.built_with_lines(df).collect()
    return {r["msg_pos"]: r for r in out}


def test_senders(built):
    assert built[0]["from"].asDict() == dict(id=900001, is_self=False, name="Ada Lovelace", username="ada")
    assert built[1]["from"]["name"] == "nick"
    assert built[2]["from"].asDict() == dict(id=None, is_self=False, name="News", username=None)
    assert built[3]["from"].asDict() == dict(id=None, is_self=True, name="Unknown", username=None)
    assert built[4]["from"]["is_self"] is True


def test_links(built):
    links = [e.asDict() for e in built[5]["entities"]]
    assert links == [
        dict(type="url", url="https://x.example/a"),
        dict(type="text_link", url="https://hidden.example"),
        dict(type="text_link", url=""),
    ]
    assert built[6]["entities"] is None and built[6]["rules"] == ["link_splits_surrogate"]


def test_reactions_and_forward(built):
    assert [r.asDict() for r in built[7]["reactions"]] == [
        dict(count=3, emoji="❤"), dict(count=4, emoji="5555001"), dict(count=0, emoji=""), dict(count=1, emoji=""),
    ]
    assert built[8]["forward"].asDict() == dict(date=1719788000, from_id=0, from_name="Unknown")


def test_media(built):
    m = built[9]["media"]
    assert (m["kind"], m["width"], m["height"], m["size"], m["mime"]) == ("photo", 1280, 960, 3072, "image/jpeg")
    m = built[10]["media"]
    assert (m["kind"], m["width"], m["size"]) == ("photo", None, 0)
    m = built[11]["media"]
    assert (m["kind"], m["duration"], m["filename"], m["width"]) == ("video", 42.5, "v.mp4", 640)
    assert built[12]["media"]["kind"] == "sticker"
    m = built[13]["media"]
    assert (m["kind"], m["mime"], m["size"]) == ("video_note", "application/octet-stream", 0)
    assert built[14]["media"]["kind"] == "voice"
    assert built[15]["media"] is None
    assert built[21]["media"] is None and built[21]["rules"] == ["media_size_negative"]
    assert built[22]["media"]["kind"] == "animation"
    m = built[23]["media"]
    assert (m["kind"], m["duration"]) == ("video", None)


def test_service_events(built):
    assert built[16]["kind"] == "service"
    assert (built[16]["action"]["type"], built[16]["action"]["user_id"]) == ("chat_joined", 900002)
    assert built[17]["action"]["type"] == "history_clear" and built[17]["action"]["users"] == []
    assert built[18]["action"]["type"] == "unknown"
    assert built[19]["action"]["users"] is None and built[19]["rules"] == ["action_users_null"]
    assert built[0]["kind"] == "message" and built[0]["action"] is None


def test_lines_follow_the_contract(built):
    line = json.loads(built[11]["line"])
    assert line["media"] == {"duration": 42.5, "filename": "v.mp4", "height": 480, "kind": "video",
                             "mime": "video/mp4", "path": None, "size": 100, "width": 640}
    assert "action" not in line and "entities" not in line and "edit_date" not in line
    assert json.loads(built[13]["line"])["media"]["duration"] == 3.0 and '"duration":3.0' in built[13]["line"]
    assert json.loads(built[3]["line"])["from"] == {"id": None, "is_self": True, "name": "Unknown"}
    assert json.loads(built[8]["line"])["forward"] == {"date": 1719788000, "from_id": 0, "from_name": "Unknown"}
    assert json.loads(built[17]["line"])["action"] == {"type": "history_clear", "users": []}
    assert built[20]["line"] is None and built[20]["rules"] == ["date_missing"]
    for row in built.values():
        if row["line"] is not None:
            obj = json.loads(row["line"])
            assert row["line"] == json.dumps(obj, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def test_reports_on_rows(spark, schema):
    rows = [Row(**_rich(spark, schema, **r)) for r in ROWS]
    df = spark.createDataFrame(rows, schema)
    kinds = {r["kind"]: r["files"] for r in analytics.media_storage_totals(df).collect()}
    assert kinds["photo"] == 2 and kinds["sticker"] == 1
    links = analytics.top_links(df).collect()
    assert [(r["rank"], r["url"]) for r in links] == [(1, "https://hidden.example"), (2, "https://x.example/a")]
    assert service_events.classify_service_events(df).count() == 4
    assert content.normalize_reactions(df).count() == 4
    assert media.photo_metadata(df).count() == 2


def test_hidden_links_need_no_span(spark, schema):
    # Made-up links without, with a negative and with a splitting span.
    hidden = [dict(tag="MessageEntityTextUrl", offset=o, length=n, url=u) for o, n, u in [(None, None, "a"), (-1, 5, "b"), (1, 1, "c"), (0, -2, None)]]
    visible = [dict(tag="MessageEntityUrl", offset=o, length=n, url=None) for o, n in [(2, 1), (-1, 5)]]
    rows = [hidden, [*hidden, visible[0]], [hidden[0], visible[1]], hidden[:1]]
    df = spark.createDataFrame([Row(**_rich(spark, schema, msg_pos=i, message="\U0001F600x", entities=e)) for i, e in enumerate(rows)], schema)
    links = sorted((r.msg_pos, r.link_pos, r.type, r.url) for r in content.resolve_links(df).collect())
    four = [("text_link", "a"), ("text_link", "b"), ("text_link", "c"), ("text_link", "")]
    assert links == [(0, i, *x) for i, x in enumerate(four)] + [(1, i, *x) for i, x in enumerate([*four, ("url", "x")])] + [(3, 0, "text_link", "a")]
    assert {r.msg_pos for r in messages.audit_messages(df).collect()} == {0, 1, 2}


def test_senders_of_each_kind(spark, schema):
    # Made-up senders.
    cases = [
        (user(7, "Ada", None, ""), None, (7, "Ada", None, False)),
        (user(7, None, " Lee ", "l"), False, (7, "Lee", "l", False)),
        (user(424242, None, None, None), None, (424242, "Unknown", None, True)),
        (dict(tag="Chat", id=424242, first_name="x", last_name=None, username="c", title=""), True, (None, "Unknown", None, True)),
        (None, None, (None, "Unknown", None, False)),
    ]
    df = spark.createDataFrame([Row(**_rich(spark, schema, msg_pos=i, sender=s, out=o)) for i, (s, o, _) in enumerate(cases)], schema)
    from chatlake.operators.senders import attribute_senders

    got = {r.msg_pos: (r.id, r.name, r.username, r.is_self) for r in attribute_senders(df).collect()}
    assert got == {i: want for i, (_, _, want) in enumerate(cases)}
