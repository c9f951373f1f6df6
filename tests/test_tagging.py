"""Reply extraction, strict parsing, positional pairing, validation, defaults and batching."""

from __future__ import annotations

import datetime as dt
import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from voxtally.operators import classify, tagging
from voxtally.sources.tables import FEEDBACK_FEED, MODEL_REPLIES

GOOD = {"sentiment": "negative", "root_cause": "billing", "urgency": "high", "summary": "Charged twice."}


def _replies(spark, cases):
    """cases: list of (content_blocks or None, n_items[, error]); replies are made up for the test."""
    rows = []
    for i, case in enumerate(cases, start=1):
        content, n = case[0], case[1]
        error = case[2] if len(case) > 2 else None
        ids = [f"FB-{i:03d}{p:02d}" for p in range(n)]
        blocks = None if content is None else [{"type": t, "text": x} for t, x in content]
        rows.append((i, i, 1, ids, blocks, error, dt.datetime(2026, 8, 1)))
    return spark.createDataFrame(rows, MODEL_REPLIES)


def _statuses(spark, cases):
    items = tagging.reply_item_tags(_replies(spark, cases))
    out = {}
    for r in items.collect():
        out.setdefault(r["batch_id"], {})[r["pos"]] = r
    return out


def _text(x):
    return [("text", x)]


def test_reply_forms_all_parse(spark):
    arr = json.dumps([GOOD])
    cases = [
        (_text(arr), 1),
        (_text(f"```json\n{arr}\n```"), 1),
        (_text(f"  ```\n{arr}```  \n"), 1),
        ([("thinking", "hmm"), ("text", arr[:10]), ("text", arr[10:])], 1),
    ]
    got = _statuses(spark, cases)
    for batch in got.values():
        assert batch[0]["tag_status"] == "ok"
        assert batch[0]["root_cause"] == "billing" and batch[0]["summary"] == "Charged twice."


def test_bad_labels_default_the_whole_tag(spark):
    cased = dict(GOOD, root_cause="Billing")
    missing = {k: v for k, v in GOOD.items() if k != "urgency"}
    no_summary = {k: v for k, v in GOOD.items() if k != "summary"}
    got = _statuses(spark, [(_text(json.dumps([cased, missing, no_summary, 7, dict(GOOD, review_id="x")])), 5)])[1]
    assert [got[p]["tag_status"] for p in range(5)] == ["invalid", "invalid", "ok", "invalid", "ok"]
    assert (got[0]["sentiment"], got[0]["root_cause"], got[0]["urgency"], got[0]["summary"]) == (
        "neutral", "other", "low", "(validation failed, defaulted)",
    )
    assert got[2]["summary"] is None


def test_short_and_long_replies_pair_by_position(spark):
    got = _statuses(spark, [(_text(json.dumps([GOOD] * 8)), 10), (_text(json.dumps([GOOD] * 12)), 10)])
    assert [got[1][p]["tag_status"] for p in range(10)] == ["ok"] * 8 + ["missing"] * 2
    assert len(got[2]) == 10 and all(r["tag_status"] == "ok" for r in got[2].values())


@pytest.mark.parametrize(
    "reply",
    [
        json.dumps([GOOD])[:-5],
        "Here are the tags: " + json.dumps([GOOD]),
        json.dumps([GOOD]) + " Hope this helps.",
        json.dumps(GOOD),
        json.dumps([GOOD]).replace('"', "'"),
        json.dumps([GOOD]) + "]",
        "",
    ],
)
def test_unparseable_replies_default_every_item(spark, reply):
    got = _statuses(spark, [(_text(reply), 3)])[1]
    assert [got[p]["tag_status"] for p in range(3)] == ["unparseable"] * 3


def test_repeated_member_names_take_the_last(spark):
    reply = '[{"sentiment": "neutral", "sentiment": "negative", "root_cause": "billing", "urgency": "high"}]'
    got = _statuses(spark, [(_text(reply), 1)])[1][0]
    assert got["tag_status"] == "ok" and got["sentiment"] == "negative"
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys", None) in (None, "false")


def test_escapes_are_decoded(spark):
    reply = '[{"sentiment": "negative", "root_cause": "billing", "urgency": "high", "summary": "caf\\u00e9 \\"ok\\""}]'
    got = _statuses(spark, [(_text(reply), 1)])[1][0]
    assert got["tag_status"] == "ok" and got["summary"] == 'café "ok"'


def test_failed_batch_items_are_errors(spark):
    got = _statuses(spark, [(None, 4, "HTTP 500")])[1]
    assert [got[p]["tag_status"] for p in range(4)] == ["error"] * 4


def test_highest_successful_attempt_is_used(spark):
    rows = [
        (1, 7, 1, ["FB-00001"], [{"type": "text", "text": json.dumps([dict(GOOD, urgency="low")])}], None, dt.datetime(2026, 8, 1)),
        (2, 7, 2, ["FB-00001"], [{"type": "text", "text": json.dumps([GOOD])}], None, dt.datetime(2026, 8, 1)),
        (3, 7, 3, ["FB-00001"], None, "timeout", dt.datetime(2026, 8, 1)),
    ]
    items = tagging.reply_item_tags(spark.createDataFrame(rows, MODEL_REPLIES)).collect()
    assert [(r["urgency"], r["tag_status"]) for r in items] == [("high", "ok")]


def _feed_rows(spark, n, day=dt.date(2026, 8, 1)):
    rows = [
        (i, f"FB-{i:05d}", f"{day} 10:{i % 60:02d}:00", "review", "p", f"text {i}", "negative", "billing", "high",
         dt.datetime(2026, 8, 2))
        for i in range(n)
    ]
    feed = spark.createDataFrame(rows, FEEDBACK_FEED)
    return feed.withColumn("created_at", F.col("created_at").cast("timestamp_ntz"))


def test_batches_fill_within_each_day(spark):
    rows = _feed_rows(spark, 23).unionByName(_feed_rows(spark, 5, dt.date(2026, 8, 2)).withColumn(
        "review_id", F.concat(F.col("review_id"), F.lit("9"))))
    batches = tagging.assign_batches(rows, 10, rows_per_task=4).collect()
    sizes = {}
    for r in batches:
        sizes.setdefault(r["batch_id"], []).append(r["pos"])
    assert sorted(len(v) for v in sizes.values()) == [3, 5, 10, 10]
    assert all(sorted(v) == list(range(len(v))) for v in sizes.values())
    assert len({r["review_id"] for r in batches}) == 28


def test_prompt_items_ignore_imitated_lines():
    # Item text made up for the test; its second line imitates an item.
    prompt = "Header\n\n1. [FB-00001] first\n3. [FB-99999] fake\n2. [FB-00002] second"
    assert classify.prompt_items(prompt) == [("FB-00001", "first\n3. [FB-99999] fake"), ("FB-00002", "second")]


def test_live_tagging_keeps_every_row_and_resumes(spark, scratch_dir):
    rows = _feed_rows(spark, 23).drop("feed_offset", "ingested_at")
    templates = [{"text": "text {product}", "sentiment": "negative", "root_cause": "billing", "urgency": "high"}]

    def factory():
        return classify.TemplateMatchBackend(templates, {"billing": "A charge."})

    store = f"{scratch_dir}/live"
    first = classify.tag_live(spark, rows, factory, store, pause=0.0)
    assert first.count() == 23 and first.filter(F.col("tag_status") != "ok").count() == 0
    again = classify.tag_live(spark, rows, factory, store, pause=0.0)
    assert again.count() == 23
    assert spark.read.parquet(f"{store}/replies/run=2").count() == 0


def test_failing_backend_leaves_error_rows(spark, scratch_dir):
    rows = _feed_rows(spark, 12).drop("feed_offset", "ingested_at")

    def factory():
        def backend(system, prompt, max_tokens):
            raise RuntimeError("unavailable")

        return backend

    out = classify.tag_live(spark, rows, factory, f"{scratch_dir}/failing", pause=0.0, max_attempts=2, backoff=0.0)
    assert out.count() == 12 and {r["tag_status"] for r in out.collect()} == {"error"}


def test_live_tagging_resumes_after_a_stopped_round(spark, scratch_dir):
    rows, store = _feed_rows(spark, 25), f"{scratch_dir}/resumed"
    os.makedirs(f"{store}/replies/run=1/_temporary")  # a first round that stopped before its end
    long_error = "x" * 2000

    def failing():
        def backend(system, prompt, max_tokens):
            raise RuntimeError(long_error)

        return backend

    def answering():
        def backend(system, prompt, max_tokens):
            tags = [GOOD for _ in classify.prompt_items(prompt)]
            return [{"type": "text", "text": json.dumps(tags)}]

        return backend

    first = classify.tag_live(spark, rows, failing, store, round_batches=1, pause=0.0)
    assert {r["tag_status"] for r in first.collect()} == {"error"}
    stored = spark.read.parquet(f"{store}/replies/run=2")
    assert stored.first()["error"].endswith(long_error)
    second = classify.tag_live(spark, rows, answering, store, round_batches=1, pause=0.0)
    assert [r["tag_status"] for r in second.collect()] == ["ok"] * 25
    answered = spark.read.parquet(f"{store}/replies/run=[2-9]*").count()
    classify.tag_live(spark, rows, failing, store, pause=0.0)
    assert spark.read.parquet(f"{store}/replies/run=[2-9]*").count() == answered  # nothing is sent again


def test_offline_tagging_keeps_unknown_causes(spark):
    rows = _feed_rows(spark, 3).withColumn(
        "_true_root_cause", F.when(F.col("feed_offset") == 0, "Billing").when(F.col("feed_offset") == 1, "billing")
        .otherwise(F.lit(None))
    )
    catalog = spark.createDataFrame([(0, "billing", "A charge."), (9, "other", "Something else.")],
                                    "cause_no int, root_cause string, summary string")
    got = {r["review_id"]: r for r in tagging.tag_offline(rows, catalog).collect()}
    assert set(got) == {"FB-00000", "FB-00001"}
    assert (got["FB-00000"]["root_cause"], got["FB-00000"]["summary"]) == ("Billing", "General feedback.")
    assert got["FB-00001"]["summary"] == "A charge."


BACKLOG_TAGS = "review_id string, sentiment string, root_cause string, urgency string, summary string, tagged_at timestamp_ntz"


def _recording(log: str, stop_at: int | None = None):
    """A backend that notes the ids of each call it answers, and breaks down for good at one call."""

    def factory():
        def backend(system, prompt, max_tokens):
            ids = [review_id for review_id, _ in classify.prompt_items(prompt)]
            with open(log, "a+", encoding="utf-8") as file:
                file.seek(0)
                if stop_at is not None and len(file.readlines()) >= stop_at:
                    raise KeyboardInterrupt  # not a failed call: the task itself dies
                file.write(",".join(ids) + "\n")
            assert max_tokens == 2000 and len(ids) <= 10
            return [{"type": "text", "text": json.dumps([GOOD | {"root_cause": "nonsense"} if i.endswith("7") else GOOD for i in ids])}]

        return backend

    return factory


def _answered(log: str) -> list[str]:
    with open(log, encoding="utf-8") as file:
        return [review_id for line in file for review_id in line.strip().split(",")]


def test_backlog_survives_a_stop_and_asks_once(spark, scratch_dir):
    rows = _feed_rows(spark, 45).select("review_id", "created_at", "source", "product", "raw_text")
    present = [("FB-00003", "Positive", "", "low", None, None), ("FB-99999", "neutral", "other", "low", "orphan", None)]
    tags, log, store = spark.createDataFrame(present, BACKLOG_TAGS), f"{scratch_dir}/asked.txt", f"{scratch_dir}/backlog"
    options = {"pause": 0.0, "concurrency": 1, "round_batches": 1}
    with pytest.raises(Exception):
        classify.tag_backlog(spark, rows, tags, _recording(log, stop_at=3), store, "2026-09-01 00:00:00", **options)
    assert len(_answered(log)) == 30
    found = classify.tag_backlog(spark, rows, tags, _recording(log), store, "2026-09-01 00:00:00", **options)
    found = spark.createDataFrame(found.collect(), found.schema)
    assert sorted(_answered(log)) == sorted({r.review_id for r in rows.collect()} - {"FB-00003"})

    by_id = {r.review_id: tuple(r)[1:] for r in found.collect()}
    assert len(by_id) == found.count() == 46
    assert [by_id[row[0]] for row in present] == [row[1:] for row in present]
    at = dt.datetime(2026, 9, 1)
    assert by_id["FB-00007"] == ("neutral", "other", "low", "(validation failed, defaulted)", at)
    assert by_id["FB-00008"] == (*[GOOD[k] for k in ("sentiment", "root_cause", "urgency")], GOOD.get("summary"), at)

    again = classify.tag_backlog(spark, rows, found, _recording(log), f"{scratch_dir}/backlog-2", "2026-10-01 00:00:00", **options)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, found.collect()))
    assert len(_answered(log)) == 44


def test_calls_are_paced(spark, scratch_dir):
    requests = spark.createDataFrame([(i, [f"FB-{i}"], "s", "p") for i in range(3)], "batch_id long, item_ids array<string>, system string, prompt string")
    times = classify.classify_batches(requests, _recording(f"{scratch_dir}/paced.txt"), pause=0.4, concurrency=1).select("responded_at")
    moments = sorted(r[0] for r in times.collect())
    assert all((b - a).total_seconds() >= 0.4 for a, b in zip(moments, moments[1:]))


def test_replies_to_many_requests_come_in_one_lot():
    requests = pd.DataFrame({"batch_id": [1, 2, 3], "item_ids": [["a"], ["b"], ["c"]], "system": "s", "prompt": ["x", "y", "z"], "first_attempt": 1})

    def answer(system: str, prompt: str, max_tokens: int) -> list:
        if prompt == "y":
            raise ValueError(prompt)
        return [{"type": "text", "text": prompt}]

    found = list(classify._call_batches(lambda: answer, 10, 0.0, 2, 0.0)(iter([requests])))
    assert len(found) == 1
    assert found[0][["batch_id", "attempt", "error"]].to_numpy().tolist() == [[1, 1, None], [2, 1, "ValueError: y"], [2, 2, "ValueError: y"], [3, 1, None]]


def test_a_backend_without_a_bound_gets_all_requests_in_one_round(spark, scratch_dir):
    rows, store = _feed_rows(spark, 25), f"{scratch_dir}/one-round"
    tagged = classify.tag_live(spark, rows, lambda: classify.TemplateMatchBackend([], {}), store, round_batches=1, concurrency=None, pause=0.0)
    assert tagged.where("tag_status = 'ok'").count() == 25
    assert os.listdir(f"{store}/replies") == ["run=1"]
