"""Jobs without a SQL statement, checked against plain Python over the same Parquet tables."""

import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from chatlake.plans import jobs

FOLDERS = ["sf0.01", "odd"]
MAX_LONG = 2**63 - 1


@pytest.fixture(params=FOLDERS)
def folder(data_dir, request):
    return f"{data_dir}/{request.param}"


def _rows(folder, table, columns=None):
    return pq.read_table(f"{folder}/{table}.parquet", columns=columns).to_pylist()


def _py_int(text):
    """Base-10 integer text as Python reads it (no digit-group underscores), within 64 bits."""
    if text is None or "_" in text:
        return None
    try:
        value = int(text)
    except ValueError:
        return None
    return value if -MAX_LONG - 1 <= value <= MAX_LONG else None


def _peers(folder):
    entries = sorted(_rows(folder, "peer_entries"), key=lambda r: (r["source_file"], r["peer_pos"]))
    peers = {}
    for r in entries:
        pid = _py_int(r["peer_key"])
        if pid is not None:
            peers[(r["source_file"], pid)] = (r["name"], r["username"])
    return peers


def test_extract_peers(spark, folder):
    got = {(r["source_file"], r["peer_id"]): (r["name"], r["username"]) for r in jobs.extract_peers(spark, folder).collect()}
    assert got == _peers(folder)


def test_display_names(spark, folder):
    want = {}
    for key, (name, username) in _peers(folder).items():
        stripped = name.strip() if name else ""
        want[key] = (stripped or username or "Unknown", bool(username))
    got = {(r["source_file"], r["peer_id"]): (r["name"], r["has_username"]) for r in jobs.display_names(spark, folder).collect()}
    assert got == want


def test_mask_phones(spark, folder):
    want = {}
    for r in _rows(folder, "export_files", ["source_file", "phone"]):
        digits = [c for c in (r["phone"] or "") if c.isdigit()]
        want[r["source_file"]] = "".join(digits[-4:]) or None
    got = {r["source_file"]: r["phone_last4"] for r in jobs.mask_phones(spark, folder).collect()}
    assert got == want


def _anchors(folder):
    anchors = {}
    for m in _rows(folder, "archive_manifests"):
        try:
            doc = json.loads(m["body"])
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        version = doc.get("schema_version")
        if type(version) is not int or version != 1:
            continue
        for entry in doc.get("chats") or []:
            cid, top = entry.get("id"), entry.get("max_message_id")
            if type(cid) is int and type(top) is int:
                key = (m["account_id"], cid)
                anchors[key] = max(anchors.get(key, top), top)
    return anchors


def test_select_new_messages(spark, folder):
    anchors = _anchors(folder)
    want = Counter()
    for r in _rows(folder, "rich_messages", ["account_id", "chat_id", "source_file", "msg_pos", "id"]):
        anchor = anchors.get((r["account_id"], r["chat_id"]))
        if anchor is None or r["id"] > anchor:
            want[(r["account_id"], r["chat_id"], r["source_file"], r["msg_pos"], r["id"])] += 1
    got = Counter(tuple(r) for r in jobs.select_new_messages(spark, folder).collect())
    assert got == want
    assert sum(want.values()) > 0


def test_approx_distinct_senders(spark, folder):
    exact = defaultdict(set)
    for r in _rows(folder, "rich_messages", ["account_id", "chat_id", "sender"]):
        exact[(r["account_id"], r["chat_id"])]
        if r["sender"] and r["sender"]["id"] is not None:
            exact[(r["account_id"], r["chat_id"])].add(r["sender"]["id"])
    got = {(r["account_id"], r["chat_id"]): r["senders"] for r in jobs.approx_distinct_senders(spark, folder).collect()}
    assert set(got) == set(exact)
    for key, ids in exact.items():
        if not ids:
            assert got[key] == 0
        else:
            assert abs(got[key] - len(ids)) <= 0.05 * len(ids)


def test_approx_text_length_quantiles(spark, folder):
    lengths = defaultdict(list)
    seen = set()
    for r in _rows(folder, "rich_messages", ["account_id", "source_file", "chat_id", "msg_pos", "message"]):
        key = (r["source_file"], r["chat_id"], r["msg_pos"])
        if key in seen:
            continue
        seen.add(key)
        lengths[r["account_id"]].append(len(r["message"] or ""))
    for row in jobs.approx_text_length_quantiles(spark, folder).collect():
        values = sorted(lengths[row["account_id"]])
        n = len(values)
        assert row["rows"] == n
        for q, got in ((0.5, row["p50"]), (0.9, row["p90"])):
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_top_links(spark, folder):
    from chatlake.sources.tables import Tables

    audited = {(r["source_file"], r["chat_id"], r["msg_pos"]) for r in jobs.audit_messages(spark, folder).collect()}
    owner = {}
    for r in Tables(spark, folder).rich_messages.select("source_file", "chat_id", "msg_pos", "account_id").collect():
        owner[(r["source_file"], r["chat_id"], r["msg_pos"])] = r["account_id"]
    counts = defaultdict(Counter)
    for r in jobs.resolve_links(spark, folder).collect():
        key = (r["source_file"], r["chat_id"], r["msg_pos"])
        if key not in audited and r["url"]:
            counts[owner[key]][r["url"]] += 1
    want = set()
    for acc, c in counts.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
        want |= {(acc, i + 1, url, n) for i, (url, n) in enumerate(ranked)}
    got = {tuple(r) for r in jobs.top_links(spark, folder).collect()}
    assert got == want and want


def test_audit_dumps(spark, folder):
    chats = defaultdict(list)
    for r in _rows(folder, "chat_entries"):
        chats[r["source_file"]].append(r)
    bad_keys = {r["source_file"] for r in _rows(folder, "peer_entries") if _py_int(r["peer_key"]) is None}
    want = {}
    for f in _rows(folder, "export_files"):
        src, listed = f["source_file"], chats.get(f["source_file"], [])
        ids = Counter(c["chat_id"] for c in listed if c["chat_id"] is not None)
        problems = [
            f["corrupt_record"] is not None,
            f["account_id"] is None,
            any(c["chat_id"] is None for c in listed),
            any(c["chat_type"] is None for c in listed),
            any(n > 1 for n in ids.values()),
            src in bad_keys,
        ]
        if any(problems):
            want[src] = (f["account_id"], sum(problems))
    got = {r["source_file"]: (r["account_id"], len(r["rules"])) for r in jobs.audit_dumps(spark, folder).collect()}
    assert got == want


def test_scope_chats_default(spark, folder):
    readable = {f["source_file"] for f in _rows(folder, "export_files") if f["corrupt_record"] is None}
    want = {
        (c["source_file"], c["chat_pos"], c["chat_id"], c["chat_type"])
        for c in _rows(folder, "chat_entries")
        if c["source_file"] in readable and c["chat_type"] != "channel"
    }
    got = {tuple(r) for r in jobs.scope_chats(spark, folder).collect()}
    assert got == want


def _mask(phone):
    return "".join([c for c in (phone or "") if c.isdigit()][-4:]) or None


def test_extract_accounts_and_directory(spark, folder):
    files = [f for f in _rows(folder, "export_files") if f["account_id"] is not None and f["corrupt_record"] is None]
    want = {f["source_file"]: (f["account_id"], f["username"], _mask(f["phone"])) for f in files}
    got = {r["source_file"]: (r["account_id"], r["username"], r["phone_last4"]) for r in jobs.extract_accounts(spark, folder).collect()}
    assert got == want

    by_account = defaultdict(list)
    for f in files:
        by_account[f["account_id"]].append(f)
    want_dir = {}
    for acc, rows in by_account.items():
        latest = max(rows, key=lambda f: (f["exported_at"], f["source_file"]))
        times = [f["exported_at"] for f in rows]
        want_dir[acc] = (latest["username"], _mask(latest["phone"]), len(rows), min(times), max(times))
    got_dir = {
        r["account_id"]: (r["username"], r["phone_last4"], r["dumps"], r["first_export"].replace(tzinfo=None), r["last_export"].replace(tzinfo=None))
        for r in jobs.account_directory(spark, folder).collect()
    }
    assert got_dir == want_dir


def test_plan_media_paths_numbering(spark, folder):
    from chatlake.operators.media import MIME_EXTENSIONS
    from chatlake.sources.tables import Tables

    ids = {}
    for r in Tables(spark, folder).rich_messages.select("source_file", "chat_id", "msg_pos", "account_id", "id").collect():
        ids[(r["source_file"], r["chat_id"], r["msg_pos"])] = (r["account_id"], r["id"])
    groups = defaultdict(list)
    for m in jobs.media_metadata(spark, folder).collect():
        key = (m["source_file"], m["chat_id"], m["msg_pos"])
        acc, mid = ids[key]
        ext = "jpg" if m["kind"] == "photo" else MIME_EXTENSIONS.get(m["mime"], "bin")
        groups[(acc, m["chat_id"], mid)].append((m["source_file"], m["msg_pos"], ext))
    want = set()
    for (acc, chat, mid), items in groups.items():
        for n, (src, pos, ext) in enumerate(sorted(items, key=lambda x: (x[0].encode("utf-8"), x[1]))):
            suffix = f"_{n}" if n else ""
            want.add((acc, src, chat, pos, mid, f"media/{chat}/{mid}{suffix}.{ext}"))
    got = {tuple(r) for r in jobs.plan_media_paths(spark, folder).collect()}
    assert got == want and want


def test_reject_gate(spark, folder):
    chat_ids = {(c["source_file"], c["chat_pos"]): c["chat_id"] for c in _rows(folder, "chat_entries")}
    first = {}
    for s in jobs.stage_messages(spark, folder).filter("NOT valid").collect():
        key = (s["chat_pos"], s["msg_pos"])
        if s["source_file"] not in first or key < first[s["source_file"]][0]:
            first[s["source_file"]] = (key, s["id"])
    want = {
        (src, pos[0], pos[1], chat_ids.get((src, pos[0])), mid) for src, (pos, mid) in first.items()
    }
    got = {tuple(r) for r in jobs.reject_gate(spark, folder).collect()}
    assert got == want


def _index(spark, folder):
    built = {(b["source_file"], b["chat_pos"], b["msg_pos"]): b for b in jobs.build_dump_messages(spark, folder).collect()}
    copies = Counter((m["source_file"], m["chat_pos"], m["msg_pos"]) for m in _rows(folder, "dump_messages", ["source_file", "chat_pos", "msg_pos"]))
    stats = defaultdict(list)
    for key, b in built.items():
        stats[key[:2]].append((b["id"], b["date"], copies[key]))
    readable = {f["source_file"] for f in _rows(folder, "export_files") if f["corrupt_record"] is None}
    index = {}
    for c in _rows(folder, "chat_entries"):
        if c["source_file"] not in readable:
            continue
        items = stats.get((c["source_file"], c["chat_pos"]), [])
        dates = [d for _, d, _ in items if d is not None]
        index[(c["source_file"], c["chat_pos"])] = (
            sum(n for _, _, n in items), max((i for i, _, _ in items), default=0),
            min(dates) if dates else None, max(dates) if dates else None,
        )
    return index


def test_index_all_chats(spark, folder):
    got = {
        (r["source_file"], r["chat_pos"]): (r["message_count"], r["max_message_id"], r["min_date"], r["max_date"])
        for r in jobs.index_all_chats(spark, folder).collect()
    }
    assert got == _index(spark, folder)


def test_run_totals(spark, folder):
    from chatlake.operators import dump_archive
    from chatlake.sources.tables import Tables

    t = Tables(spark, folder)
    valid = {r["source_file"]: r["account_id"] for r in dump_archive.valid_dumps(t.export_files, t.peer_entries, t.chat_entries, t.dump_messages).collect()}
    index = _index(spark, folder)
    want = set()
    for src, account in valid.items():
        rows = [v for (s, _), v in index.items() if s == src]
        want.add((src, account, len(rows), sum(v[0] for v in rows)))
    want.add((None, None, sum(w[2] for w in want), sum(w[3] for w in want)))
    got = {tuple(r) for r in jobs.run_totals(spark, folder).collect()}
    assert got == want


def test_build_manifests(spark, folder):
    from chatlake import SCHEMA_VERSION, TOOL_NAME, TOOL_VERSION
    from chatlake.operators import dump_archive
    from chatlake.sources.tables import Tables

    t = Tables(spark, folder)
    valid = {r["source_file"] for r in dump_archive.valid_dumps(t.export_files, t.peer_entries, t.chat_entries, t.dump_messages).collect()}
    accounts = {r["source_file"]: r for r in jobs.extract_accounts(spark, folder).collect()}
    chats = defaultdict(list)
    for r in jobs.index_all_chats(spark, folder).collect():
        entry = {k: r[k] for k in ("file", "max_date", "max_message_id", "message_count", "min_date", "title", "type", "username")}
        entry["id"] = r["chat_id"]
        chats[r["source_file"]].append((r["chat_pos"], entry))
    got = {r["source_file"]: (r["account_id"], json.loads(r["body"])) for r in jobs.build_manifests(spark, folder).collect()}
    assert set(got) == valid
    for src, (account_id, doc) in got.items():
        a = accounts[src]
        assert account_id == a["account_id"]
        assert doc["account"] == {"id": a["account_id"], "username": a["username"], "phone_last4": a["phone_last4"]}
        assert doc["chats"] == [e for _, e in sorted(chats[src], key=lambda pe: pe[0])]
        assert (doc["schema_version"], doc["tool"], doc["tool_version"]) == (SCHEMA_VERSION, TOOL_NAME, TOOL_VERSION)
        assert type(doc["generated_at"]) is int
