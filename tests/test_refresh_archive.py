"""A refresh brings the chat files and manifests of a published archive up to date."""

import json
import time
from collections import defaultdict

import pytest

from chatlake.plans import jobs


def test_new_lines_follow_the_old_ones_in_the_published_files(spark, sf001, tmp_path):
    folders = {
        r.account_id: r.path.removesuffix("/manifest.json") for r in spark.read.parquet(f"{sf001}/archive_manifests.parquet").collect()
    }
    want = defaultdict(bytes)
    for r in spark.read.parquet(f"{sf001}/archive_lines.parquet").orderBy("line_no").collect():
        want[f"{folders[r.account_id]}/{r.file}"] += (r.line or "").encode() + b"\n"
    for name, data in want.items():
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(data)
    began = int(time.time())

    rows = jobs.refresh_archive(spark, sf001, root=str(tmp_path)).orderBy("line_no").collect()
    old = set(want)
    for r in rows:
        want[f"{folders.get(r.account_id, f'accounts/{r.account_id}')}/{r.file}"] += r.line.encode() + b"\n"
    published = lambda: {str(p.relative_to(tmp_path)): p.read_bytes() for p in tmp_path.rglob("chats/*.ndjson")}
    assert rows and published() == want and old < set(want)
    for account in {r.account_id for r in rows}:
        manifest = json.loads((tmp_path / folders.get(account, f"accounts/{account}") / "manifest.json").read_text())
        assert manifest["account"]["id"] == account and began <= manifest["generated_at"] <= time.time()

    jobs.refresh_archive(spark, sf001, root=str(tmp_path))
    assert published() == want

    # A made-up line that the tables do not know.
    unknown = tmp_path / f"{folders.get(rows[0].account_id, f'accounts/{rows[0].account_id}')}/{rows[0].file}"
    unknown.write_bytes(unknown.read_bytes() + b"{}\n")
    want = published()
    with pytest.raises(ValueError, match="not the"):
        jobs.refresh_archive(spark, sf001, root=str(tmp_path))
    assert published() == want
