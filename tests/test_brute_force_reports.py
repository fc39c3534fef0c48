"""Reports and refresh jobs recomputed in plain Python from the upstream jobs their results are defined on."""

import hashlib
import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from chatlake.plans import jobs

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(params=FOLDERS)
def folder(data_dir, request):
    return f"{data_dir}/{request.param}"


def _rows(folder, table, columns=None):
    return pq.read_table(f"{folder}/{table}.parquet", columns=columns).to_pylist()


def _distinct_rich(folder):
    seen = {}
    for r in _rows(folder, "rich_messages", ["source_file", "chat_id", "msg_pos", "account_id", "id", "date", "action"]):
        seen.setdefault((r["source_file"], r["chat_id"], r["msg_pos"]), r)
    return seen


def test_sender_activity(spark, folder):
    rich = _distinct_rich(folder)
    groups = defaultdict(lambda: [0, 0, None, None, False])
    for s in jobs.attribute_senders(spark, folder).collect():
        r = rich[(s["source_file"], s["chat_id"], s["msg_pos"])]
        g = groups[(r["account_id"], s["chat_id"], s["id"], s["name"])]
        g[1 if r["action"] is not None else 0] += 1
        if r["date"] is not None:
            g[2] = r["date"] if g[2] is None else min(g[2], r["date"])
            g[3] = r["date"] if g[3] is None else max(g[3], r["date"])
        g[4] = g[4] or bool(s["is_self"])
    want = Counter(k + tuple(v) for k, v in groups.items())
    got = Counter(tuple(r) for r in jobs.sender_activity(spark, folder).collect())
    assert got == want


def test_forward_source_counts(spark, folder):
    rich = _distinct_rich(folder)
    groups = defaultdict(lambda: [0, set()])
    for f in jobs.forward_origins(spark, folder).collect():
        acc = rich[(f["source_file"], f["chat_id"], f["msg_pos"])]["account_id"]
        g = groups[(acc, f["from_id"], f["from_name"])]
        g[0] += 1
        g[1].add(f["chat_id"])
    want = Counter((a, i, n, c, len(chats)) for (a, i, n), (c, chats) in groups.items())
    got = Counter(tuple(r) for r in jobs.forward_source_counts(spark, folder).collect())
    assert got == want


def test_media_storage_totals(spark, folder):
    rich = _distinct_rich(folder)
    groups = defaultdict(list)
    for m in jobs.media_metadata(spark, folder).collect():
        acc = rich[(m["source_file"], m["chat_id"], m["msg_pos"])]["account_id"]
        groups[(acc, m["kind"])].append(m["size"])
    want = {}
    for key, sizes in groups.items():
        known = [s for s in sizes if s is not None]
        want[key] = (len(sizes), sum(known) if known else None, max(known) if known else None)
    got = {(r["account_id"], r["kind"]): (r["files"], r["bytes"], r["largest"]) for r in jobs.media_storage_totals(spark, folder).collect()}
    assert got == want


def _storage(folder):
    stored = defaultdict(list)
    for f in _rows(folder, "media_files"):
        stored[(f["account_id"], f["path"])].append((f["modified"], f["length"]))
    return stored


def test_missing_media_and_sync_plan(spark, folder):
    sizes = {(m["source_file"], m["chat_id"], m["msg_pos"]): (m["kind"], m["size"]) for m in jobs.media_metadata(spark, folder).collect()}
    stored = _storage(folder)
    want_missing, want_plan = Counter(), Counter()
    for p in jobs.plan_media_paths(spark, folder).collect():
        kind, size = sizes[(p["source_file"], p["chat_id"], p["msg_pos"])]
        listed = stored.get((p["account_id"], p["path"]), [])
        present = any(length == size for _, length in listed)
        latest = max(listed)[1] if listed else None
        if not present:
            want_missing[(p["account_id"], p["chat_id"], p["id"], p["path"], size, latest)] += 1
        want_plan[(p["account_id"], p["chat_id"], p["id"], kind, size, p["path"], False, not present)] += 1
    assert Counter(tuple(r) for r in jobs.missing_media(spark, folder).collect()) == want_missing
    assert Counter(tuple(r) for r in jobs.media_sync_plan(spark, folder).collect()) == want_plan


def test_dedupe_messages(spark, folder):
    bad = {(r["source_file"], r["chat_id"], r["msg_pos"]) for r in jobs.audit_messages(spark, folder).collect()}
    rich = _distinct_rich(folder)
    imported = defaultdict(set)
    for a in _rows(folder, "archive_lines", ["account_id", "line"]):
        imported[a["account_id"]].add(a["line"])
    want = set()
    for c in jobs.canonical_lines(spark, folder).collect():
        key = (c["source_file"], c["chat_id"], c["msg_pos"])
        if key in bad:
            continue
        r = rich[key]
        if c["line"] not in imported[r["account_id"]]:
            digest = hashlib.sha256(c["line"].encode("utf-8")).hexdigest()
            want.add((r["account_id"], c["chat_id"], r["id"], digest, c["line"]))
    got = {tuple(r) for r in jobs.dedupe_messages(spark, folder).collect()}
    assert got == want and want


def test_archive_consistency(spark, folder):
    lines = defaultdict(list)
    for r in jobs.read_archive(spark, folder).collect():
        lines[(r["account_id"], r["file"])].append(r)
    want = {}
    for m in _rows(folder, "archive_manifests"):
        try:
            doc = json.loads(m["body"])
        except ValueError:
            continue
        if not isinstance(doc, dict) or type(doc.get("schema_version")) is not int or doc["schema_version"] != 1:
            continue
        for e in doc.get("chats") or []:
            rows = lines.get((m["account_id"], e["file"]), [])
            dates = [r["date"] for r in rows]
            max_id = max((r["id"] for r in rows), default=0)
            lo, hi = (min(dates), max(dates)) if dates else (None, None)
            consistent = (
                len(rows) == e["message_count"] and max_id == e["max_message_id"]
                and lo == e["min_date"] and hi == e["max_date"]
            )
            want[(m["account_id"], e["file"])] = (
                e["message_count"], len(rows), max_id if rows else None, lo, hi, consistent
            )
    got = {
        (r["account_id"], r["file"]): (r["message_count"], r["lines"], r["max_id"], r["min_date"], r["max_date"], r["consistent"])
        for r in jobs.archive_consistency(spark, folder).collect()
    }
    assert got == want and want


def test_edited_after_publish(spark, folder):
    line_of = {(a["account_id"], a["file"], a["line_no"]): a["line"] for a in _rows(folder, "archive_lines")}
    published = defaultdict(lambda: [set(), None])
    for r in jobs.read_archive(spark, folder).collect():
        p = published[(r["account_id"], r["chat_id"], r["id"])]
        p[0].add(line_of[(r["account_id"], r["file"], r["line_no"])])
        if r["edit_date"] is not None:
            p[1] = r["edit_date"] if p[1] is None else max(p[1], r["edit_date"])
    bad = {(r["source_file"], r["chat_id"], r["msg_pos"]) for r in jobs.audit_messages(spark, folder).collect()}
    rich = {}
    for r in _rows(folder, "rich_messages", ["source_file", "chat_id", "msg_pos", "account_id", "id", "edit_date"]):
        rich[(r["source_file"], r["chat_id"], r["msg_pos"])] = r
    fresh = defaultdict(lambda: [False, None])
    for c in jobs.canonical_lines(spark, folder).collect():
        key = (c["source_file"], c["chat_id"], c["msg_pos"])
        if key in bad:
            continue
        r = rich[key]
        ident = (r["account_id"], r["chat_id"], r["id"])
        if ident not in published:
            continue
        f = fresh[ident]
        f[0] = f[0] or c["line"] not in published[ident][0]
        if r["edit_date"] is not None:
            f[1] = r["edit_date"] if f[1] is None else max(f[1], r["edit_date"])
    want = {ident + (published[ident][1], new_edit) for ident, (differs, new_edit) in fresh.items() if differs}
    got = {tuple(r) for r in jobs.edited_after_publish(spark, folder).collect()}
    assert got == want


def test_read_archive_reports(spark, folder):
    from chatlake import session

    from pathlib import Path

    root = session.shared_dir(spark).removeprefix("file:")
    before = {p.name for p in Path(root).glob("read-archive-*")}
    jobs.read_archive(spark, folder)
    (run,) = [p for p in Path(root).glob("read-archive-*") if p.name not in before]
    rejected = {r["account_id"] for r in spark.read.parquet(str(run / "rejected_accounts")).collect()}
    want = set()
    for m in _rows(folder, "archive_manifests"):
        try:
            doc = json.loads(m["body"])
        except ValueError:
            doc = None
        if not isinstance(doc, dict) or type(doc.get("schema_version")) is not int or doc["schema_version"] != 1:
            want.add(m["account_id"])
    assert rejected == want
    skipped = spark.read.parquet(str(run / "skipped_lines"))
    assert "line" not in skipped.columns
