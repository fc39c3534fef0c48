"""Per-message mapping jobs recomputed in plain Python from the rich feed's rows."""

from collections import defaultdict
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from chatlake.plans import jobs

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(params=FOLDERS)
def folder(data_dir, request):
    return f"{data_dir}/{request.param}"


def _distinct(folder, columns):
    rows = {}
    cols = sorted({"source_file", "chat_id", "msg_pos", *columns})
    for r in pq.read_table(f"{folder}/rich_messages.parquet", columns=cols).to_pylist():
        rows.setdefault((r["source_file"], r["chat_id"], r["msg_pos"]), r)
    return rows


def _utc(seconds):
    return None if seconds is None else datetime.fromtimestamp(seconds, tz=timezone.utc).replace(tzinfo=None)


def test_normalize_dates(spark, folder):
    want = {}
    for key, r in _distinct(folder, ["date", "edit_date", "fwd_from"]).items():
        fwd = r["fwd_from"]["date"] if r["fwd_from"] else None
        want[key] = (r["date"], _utc(r["date"]), r["edit_date"], _utc(r["edit_date"]), fwd)
    got = {}
    for r in jobs.normalize_dates(spark, folder).collect():
        got[(r["source_file"], r["chat_id"], r["msg_pos"])] = (
            r["date"], r["date_utc"] and r["date_utc"].replace(tzinfo=None),
            r["edit_date"], r["edit_utc"] and r["edit_utc"].replace(tzinfo=None), r["fwd_date"],
        )
    assert got == want


def test_reply_and_edit_refs(spark, folder):
    rows = _distinct(folder, ["account_id", "id", "reply_to_msg_id", "edit_date"])
    ids = defaultdict(set)
    for r in pq.read_table(f"{folder}/rich_messages.parquet", columns=["account_id", "chat_id", "id"]).to_pylist():
        ids[(r["account_id"], r["chat_id"])].add(r["id"])
    want = {}
    for key, r in rows.items():
        reply = r["reply_to_msg_id"]
        if reply is None and r["edit_date"] is None:
            continue
        present = None if reply is None else reply in ids[(r["account_id"], r["chat_id"])]
        want[key] = (reply, r["edit_date"], present)
    got = {
        (r["source_file"], r["chat_id"], r["msg_pos"]): (r["reply_to_message_id"], r["edit_date"], r["target_present"])
        for r in jobs.reply_and_edit_refs(spark, folder).collect()
    }
    assert got == want


def test_normalize_reactions(spark, folder):
    want = set()
    for key, r in _distinct(folder, ["reactions"]).items():
        results = (r["reactions"] or {}).get("results") or []
        for pos, entry in enumerate(results):
            reaction = entry["reaction"] or {}
            emoticon, doc = reaction.get("emoticon"), reaction.get("document_id")
            emoji = emoticon if emoticon is not None else (str(doc) if doc is not None else "")
            want.add(key + (pos, emoji, entry["count"] or 0))
    got = {tuple(r) for r in jobs.normalize_reactions(spark, folder).collect()}
    assert got == want


def test_service_event_payloads(spark, folder):
    fields = ["user_id", "message_id", "inviter_id", "duration", "title", "call_id"]
    want = {}
    for key, r in _distinct(folder, ["action"]).items():
        a = r["action"]
        if a is None:
            continue
        users = a["users"] if a["users"] is not None and all(u is not None for u in a["users"]) else None
        want[key] = tuple(a[f] for f in fields) + (users,)
    got = {
        (r["source_file"], r["chat_id"], r["msg_pos"]): tuple(r[f] for f in fields) + (r["users"],)
        for r in jobs.service_event_payloads(spark, folder).collect()
    }
    assert got == want


def _utf16_slice(text, offset, length):
    """The text's UTF-16 units [offset, offset + length), clipped; None when the span splits a pair."""
    units = text.encode("utf-16-le")
    n = len(units) // 2
    if offset < 0 or length < 0:
        return None
    end = min(offset + length, n)
    if offset < end:
        first = int.from_bytes(units[2 * offset: 2 * offset + 2], "little")
        last = int.from_bytes(units[2 * end - 2: 2 * end], "little")
        if 0xDC00 <= first <= 0xDFFF or 0xD800 <= last <= 0xDBFF:
            return None
    return units[2 * offset: 2 * end].decode("utf-16-le") if offset < end else ""


def test_audit_messages_rows(spark, folder):
    media = {
        (m["source_file"], m["chat_id"], m["msg_pos"]): m
        for m in jobs.media_metadata(spark, folder).collect()
    }
    want = {}
    for key, r in _distinct(folder, ["account_id", "id", "date", "message", "entities", "reactions", "action"]).items():
        text = r["message"] or ""
        problems = r["date"] is None
        for e in r["entities"] or []:
            if e["tag"] in ("MessageEntityUrl", "MessageEntityTextUrl"):
                missing = e["offset"] is None or e["length"] is None
                hidden = e["tag"] == "MessageEntityTextUrl"
                problems |= not hidden if missing else _utf16_slice(text, e["offset"], e["length"]) is None
        for entry in ((r["reactions"] or {}).get("results") or []):
            if entry["count"] is not None and entry["count"] < 0:
                problems = True
        m = media.get(key)
        if m is not None and any(v is not None and v < 0 for v in (m["size"], m["width"], m["height"])):
            problems = True
        if r["action"] is not None and r["action"]["users"] is not None and None in r["action"]["users"]:
            problems = True
        if problems:
            want[key] = (r["account_id"], r["id"])
    got = {
        (r["source_file"], r["chat_id"], r["msg_pos"]): (r["account_id"], r["id"])
        for r in jobs.audit_messages(spark, folder).collect()
    }
    assert got == want and want


def test_canonical_lines_round_trip(spark, folder):
    import json

    lines = [r["line"] for r in jobs.canonical_lines(spark, folder).collect()]
    assert lines
    for line in lines:
        doc = json.loads(line)
        assert json.dumps(doc, sort_keys=True, separators=(",", ":"), ensure_ascii=False) == line
        assert "id" in doc["from"] and doc["from"].get("username") != ""
        assert doc.get("entities") != [] and doc.get("reactions") != []
        if "forward" in doc:
            assert {"date", "from_id"} <= set(doc["forward"])
        if "media" in doc:
            assert "path" in doc["media"] and "skipped" not in doc["media"]
        for key in ("edit_date", "reply_to_message_id", "forward", "action", "media"):
            assert doc.get(key, 0) is not None


def test_transform_rich_archive_lines(spark, folder):
    rich = _distinct(folder, ["account_id"])
    bad_accounts = {r["account_id"] for r in jobs.audit_messages(spark, folder).collect()}
    per_chat = defaultdict(list)
    for r in jobs.canonical_lines(spark, folder).collect():
        key = (r["source_file"], r["chat_id"], r["msg_pos"])
        account = rich[key]["account_id"]
        if account not in bad_accounts:
            per_chat[(account, r["chat_id"])].append((r["source_file"].encode("utf-8"), r["msg_pos"], r["line"]))
    want = set()
    for (account, chat), items in per_chat.items():
        for n, (_, _, line) in enumerate(sorted(items)):
            want.add((account, chat, f"chats/{chat}.ndjson", n, line))
    got = {tuple(r) for r in jobs.transform_rich_archive(spark, folder).collect()}
    assert got == want


def test_quarantine_messages(spark, folder):
    audited = {(r["source_file"], r["chat_id"], r["msg_pos"]): len(r["rules"]) for r in jobs.audit_messages(spark, folder).collect()}
    lines = {(r["source_file"], r["chat_id"], r["msg_pos"]): r["line"] for r in jobs.canonical_lines(spark, folder).collect()}
    total = pq.read_metadata(f"{folder}/rich_messages.parquet").num_rows
    got = jobs.quarantine_messages(spark, folder).collect()
    assert len(got) == total
    for r in got:
        key = (r["source_file"], r["chat_id"], r["msg_pos"])
        assert r["bad"] == (key in audited)
        if r["bad"]:
            assert r["line"] is None and len(r["rules"]) == audited[key]
        else:
            assert r["rules"] == [] and r["line"] == lines[key]
