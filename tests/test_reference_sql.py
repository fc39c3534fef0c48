"""Jobs that have a plain SQL statement agree with DuckDB running it on the same tables."""

from collections import Counter
from datetime import date, datetime

import duckdb
import pytest

from chatlake.operators import reference_sql
from chatlake.plans import jobs

TABLES = [
    "export_files", "peer_entries", "chat_entries", "dump_messages",
    "rich_messages", "media_files", "archive_lines", "archive_manifests",
]


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf001}/{name}.parquet')")
    return con


@pytest.mark.parametrize("name", reference_sql.names())
def test_job_matches_sql(spark, sf001, duck, name):
    df = getattr(jobs, name)(spark, sf001)
    cols = df.columns
    got = Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())
    cur = duck.execute(reference_sql.statement(name))
    sql_cols = [d[0] for d in cur.description]
    assert sql_cols == cols
    want = Counter(tuple(_norm(v) for v in row) for row in cur.fetchall())
    assert got == want
    assert sum(got.values()) > 0 or name == "audit_chat_types"
