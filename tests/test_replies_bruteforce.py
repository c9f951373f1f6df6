"""Tagging from recorded replies, checked against a plain-Python version over the same tables."""

from __future__ import annotations

import json

import duckdb
import pytest

from tests.compare import TABLES, _norm
from tests.conftest import table_sets, tables_dir
from voxtally.functions.labels import ROOT_CAUSES, SENTIMENTS, URGENCIES
from voxtally.plans import jobs
from voxtally.resultsql import result_sql

DEFAULT = ("neutral", "other", "low", "(validation failed, defaulted)")
WS = " \t\r\n"


def _no_constants(name):
    raise ValueError(name)


def _reply_text(content):
    if content is None:
        return None
    text = "".join((b["text"] or "") for b in content if b["type"] == "text").strip(WS)
    if text.startswith("```json"):
        text = text[len("```json"):]
    elif text.startswith("```"):
        text = text[3:]
    if text.endswith("```"):
        text = text[:-3]
    return text.strip(WS)


def _item_tags(elements, n):
    out = []
    for pos in range(n):
        if elements is None:
            out.append((*DEFAULT, "unparseable"))
            continue
        if pos >= len(elements):
            out.append((*DEFAULT, "missing"))
            continue
        e = elements[pos]
        if not isinstance(e, dict):
            out.append((*DEFAULT, "invalid"))
            continue
        s, c, u = e.get("sentiment"), e.get("root_cause"), e.get("urgency")
        ok = s in SENTIMENTS and c in ROOT_CAUSES and u in URGENCIES
        ok = ok and all(isinstance(x, str) for x in (s, c, u))
        summary = e.get("summary") if isinstance(e.get("summary"), str) else None
        out.append((s, c, u, summary, "ok") if ok else (*DEFAULT, "invalid"))
    return out


def _parse(text):
    if text is None:
        return None
    try:
        value = json.loads(text, parse_constant=_no_constants)
    except ValueError:
        return None
    return value if isinstance(value, list) else None


def expected_tags(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    replies = con.execute("SELECT batch_id, attempt, item_ids, content, error FROM model_replies").fetchall()
    latest = {r[0]: r for r in con.execute(
        f"SELECT review_id, created_at, source, product, raw_text FROM ({result_sql('latest_feed_rows')})"
    ).fetchall()}
    by_batch = {}
    for batch_id, attempt, item_ids, content, error in replies:
        by_batch.setdefault(batch_id, []).append((attempt, item_ids, content, error))
    best = {}
    for batch_id, rows in by_batch.items():
        ok = [r for r in rows if r[3] is None]
        if ok:
            attempt, item_ids, content, _ = max(ok, key=lambda r: r[0])
            tags = _item_tags(_parse(_reply_text(content)), len(item_ids))
        else:
            attempt, item_ids, _, _ = max(rows, key=lambda r: r[0])
            tags = [(*DEFAULT, "error")] * len(item_ids)
        for pos, (rid, tag) in enumerate(zip(item_ids, tags)):
            key = (-batch_id, pos)
            if rid not in best or key < best[rid][0]:
                best[rid] = (key, tag)
    return sorted(
        (*latest[rid], *tag) for rid, (_, tag) in best.items() if rid in latest
    )


def _tables(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _element_status(elements, pos):
    if elements is None:
        return "unparseable", (None,) * 4
    if pos >= len(elements):
        return "missing", (None,) * 4
    e = elements[pos]
    if not isinstance(e, dict):
        return "not_object", (None,) * 4
    return "object", tuple(e.get(k) if isinstance(e.get(k), str) else None for k in
                           ("sentiment", "root_cause", "urgency", "summary"))


@pytest.mark.parametrize("tables", table_sets())
def test_parse_tags_matches_plain_python(spark, tables):
    folder = tables_dir(tables)
    want = []
    for request_id, item_ids, content in _tables(folder).execute(
        "SELECT request_id, item_ids, content FROM model_replies WHERE content IS NOT NULL"
    ).fetchall():
        elements = _parse(_reply_text(content))
        for pos, rid in enumerate(item_ids):
            status, members = _element_status(elements, pos)
            want.append((request_id, pos, rid, status, *members))
    got = sorted(_norm(tuple(r)) for r in jobs.parse_tags(spark, folder).collect())
    assert got == sorted(_norm(r) for r in want)


def test_mutated_replies_parse_like_python(spark):
    """Randomly corrupted replies (made up for the test) get the same element statuses."""
    import random

    from voxtally.operators import tagging

    rng = random.Random(11)
    seed = json.dumps([{"sentiment": "negative", "root_cause": "billing", "urgency": "high", "summary": "x"},
                       3, "s", None, [1, {"a": 2.5e10}]])
    pieces = list('[]{},:"\\ 0123456789.eE-+tfnul\n\t') + ["NaN", "\\u00e9", "1e400", "01", ",]", '"a":1,"a":2']
    texts = {seed, '[{"a":1,"a":2}]', "[1e400]", "[-0]", "[ ]", "[123456789012345678901234567890]"}
    for _ in range(3000):
        text = seed
        for _ in range(rng.randint(1, 3)):
            i = rng.randint(0, len(text))
            op = rng.random()
            if op < 0.4:
                text = text[:i] + rng.choice(pieces) + text[i:]
            elif op < 0.8:
                text = text[:i] + text[i + 1:]
            else:
                text = text[:i] + text[i:i + 1] * 2 + text[i + 1:]
        texts.add(text)
    texts = sorted(texts)
    rows = [(i, [f"FB-{p:05d}" for p in range(6)], t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "request_id long, item_ids array<string>, reply_text string")
    got = {(r["request_id"], r["pos"]): r["element_status"] for r in tagging.parse_tags(df).collect()}
    for i, text in enumerate(texts):
        elements = _parse(text)
        for pos in range(6):
            assert got[(i, pos)] == _element_status(elements, pos)[0], (text, pos)
