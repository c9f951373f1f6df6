"""Calling a zero-shot classifier for batches of feedback, as a distributed Spark job.

The model call is the only per-row Python in the library. Requests are spread
over ``concurrency`` partitions and sent from ``mapInPandas``: each task builds
its backend once, sends its requests one after another with a pause between
calls, retries a failed call with exponential back-off up to ``max_attempts``,
and emits one response row per attempt (content or error). The overall request
rate is therefore bounded by ``concurrency / (latency + pause)``.

Responses are written to storage before anything parses them, so later
actions never repeat a paid call, and a restarted run skips every id that is
already tagged or answered (see :func:`voxtally.operators.tagging.resume_tagging`).

A backend is any callable ``backend(system, prompt, max_tokens) -> content``
returning a list of ``{"type", "text"}`` blocks and raising on failure; it is
built inside each task by a picklable ``backend_factory()``, so connections and
credentials never travel through the plan.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxtally.functions.labels import DEFAULT_ROOT_CAUSE, DEFAULT_SENTIMENT, DEFAULT_URGENCY
from voxtally.functions.timeutil import ts_lit
from voxtally.operators.enrich import untagged_feedback
from voxtally.operators.feed import number_rows
from voxtally.operators.tagging import assign_batches, render_batches, resume_tagging, tag_from_replies
from voxtally.session import ship_package
from voxtally.sources import storage
from voxtally.sources.tables import CONTENT_BLOCKS, FEEDBACK_TAGS

Backend = Callable[[str, str, int], list]

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("item_ids", T.ArrayType(T.StringType())),
        T.StructField("content", CONTENT_BLOCKS),
        T.StructField("error", T.StringType()),
        T.StructField("responded_at", T.TimestampNTZType()),
    ]
)


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.UTC).replace(tzinfo=None)


def _call_batches(
    backend_factory: Callable[[], Backend],
    max_tokens: int,
    pause: float,
    max_attempts: int,
    backoff: float,
):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        backend = backend_factory()
        for frame in frames:
            out = []
            for row in frame.itertuples(index=False):
                for k in range(max_attempts):
                    if k:
                        time.sleep(pause + backoff * 2 ** (k - 1))
                    head = (row.batch_id, int(row.first_attempt) + k, list(row.item_ids))
                    try:
                        content = backend(row.system, row.prompt, max_tokens)
                        blocks = [{"type": str(b.get("type")), "text": b.get("text")} for b in content]
                        out.append((*head, blocks, None, _utc_now()))
                        break
                    except Exception as exc:
                        out.append((*head, None, f"{type(exc).__name__}: {exc}", _utc_now()))
                time.sleep(pause)
            yield pd.DataFrame(out, columns=[f.name for f in RESPONSE_SCHEMA.fields])

    return run


def classify_batches(
    requests: DataFrame,
    backend_factory: Callable[[], Backend],
    max_tokens: int = 2000,
    pause: float = 0.2,
    concurrency: int | None = 8,
    max_attempts: int = 1,
    backoff: float = 1.0,
    namespace: str = "",
) -> DataFrame:
    """Send each request (batch_id, item_ids, system, prompt[, first_attempt]) to the backend.

    Returns one row per attempt: request_id, batch_id, attempt, item_ids,
    content, error and responded_at, the shape of recorded replies. Only the
    columns the call needs are shipped to Python. Without ``concurrency``, the requests
    stay in the partitions they are in.
    """
    ship_package(requests.sparkSession)
    if "first_attempt" not in requests.columns:
        requests = requests.withColumn("first_attempt", F.lit(1))
    shipped = requests.select("batch_id", "item_ids", "system", "prompt", F.col("first_attempt").cast("int"))
    if concurrency:
        shipped = shipped.repartition(concurrency)
    responses = shipped.mapInPandas(
        _call_batches(backend_factory, max_tokens, pause, max_attempts, backoff), RESPONSE_SCHEMA
    )
    return responses.select(
        F.xxhash64(F.lit(namespace), "batch_id", "attempt").alias("request_id"), *RESPONSE_SCHEMA.fieldNames()
    )


def batch_requests(rows: DataFrame, batch_size: int = 10, namespace: int = 0) -> DataFrame:
    """Requests for rows (review_id, created_at, raw_text): batches within a day, rendered prompts."""
    batches = assign_batches(rows, batch_size, namespace=namespace)
    items = batches.join(rows.select("review_id", "raw_text"), "review_id").withColumn("p", F.col("pos") + 1)
    return render_batches(items, with_ids=True)


REPLY_SCHEMA = T.StructType([T.StructField("request_id", T.LongType()), *RESPONSE_SCHEMA.fields])


def stored_replies(spark: SparkSession, store: str) -> DataFrame:
    """All replies stored by :func:`answer_rows`; a folder without a file, left by a stopped run, has none."""
    folder = f"{store}/replies"
    if not storage.list_names(spark, folder):
        return spark.createDataFrame([], REPLY_SCHEMA)
    return spark.read.schema(REPLY_SCHEMA).option("basePath", folder).parquet(f"{folder}/run=*")


def answer_rows(
    spark: SparkSession,
    rows: DataFrame,
    stored_tags: DataFrame,
    backend_factory: Callable[[], Backend],
    store: str,
    batch_size: int = 10,
    round_batches: int = 8,
    concurrency: int | None = 8,
    **call_options,
) -> None:
    """Send the rows (review_id, created_at, raw_text) that have neither a tag nor a stored reply.

    Requests go out in rounds of ``round_batches``, dealt evenly to ``concurrency`` tasks.
    Each task's replies are stored as soon as the task ends, also if the run is stopped
    before the round is over (this needs a shared folder that can rename files). With
    ``round_batches`` up to ``concurrency``, a task makes a single call, so a stopped run
    loses only the calls it was waiting for; larger rounds start fewer jobs. Without
    ``concurrency``, for a backend that takes any number of calls at once, all requests go
    out in a single round on every core there is.
    """
    folder = f"{store}/replies"
    runs = [int(n.removeprefix("run=")) for n in storage.list_names(spark, folder) if n.startswith("run=")]
    run_no = max(runs, default=0) + 1
    pending = resume_tagging(rows, stored_tags, stored_replies(spark, store))
    requests = batch_requests(pending, batch_size, namespace=run_no)

    def send(part: DataFrame, run: int) -> None:
        responses = classify_batches(part, backend_factory, concurrency=None, namespace=f"run-{run_no}", **call_options)
        committed = responses.write.mode("errorifexists").option("mapreduce.fileoutputcommitter.algorithm.version", "2")
        committed.parquet(f"{folder}/run={run}")

    if concurrency is None:
        send(requests, run_no)
        return
    requests = storage.materialize(number_rows(requests, "batch_id"), "requests")
    tasks = min(concurrency, round_batches)
    for number, first in enumerate(range(1, max(requests.count(), 1) + 1, round_batches)):
        part = requests.where(F.col("seq").between(first, first + round_batches - 1))
        send(part.repartitionById(tasks, F.pmod("seq", F.lit(tasks)).cast("int")), run_no + number)


def tag_live(
    spark: SparkSession,
    rows: DataFrame,
    backend_factory: Callable[[], Backend],
    store: str,
    stored_tags: DataFrame | None = None,
    round_batches: int = 10_000,
    **call_options,
) -> DataFrame:
    """Tag current feed rows by calling the classifier in batches; resumable.

    Rows already tagged (``stored_tags``) or answered by a stored reply are not sent again
    (see :func:`answer_rows`, which takes ``call_options``). The result tags every row
    answered by any stored round, with its ``tag_status``.
    """
    tags = stored_tags if stored_tags is not None else spark.createDataFrame([], "review_id string")
    answer_rows(spark, rows, tags, backend_factory, store, round_batches=round_batches, **call_options)
    return tag_from_replies(rows, stored_replies(spark, store))


def tag_backlog(
    spark: SparkSession,
    feedback: DataFrame,
    tags: DataFrame,
    backend_factory: Callable[[], Backend],
    store: str,
    tagged_at: str | dt.datetime,
    **call_options,
) -> DataFrame:
    """The tag table with a new tag for every feedback row that had none.

    Untagged rows are sent to the classifier through :func:`answer_rows`, which takes
    ``call_options`` and stores every reply or error under ``store`` before it is parsed: a
    run that was stopped goes on where it was when it is called again. Replies that cannot
    be used, and calls that finally failed, give the safe default tag. Present tags stay as
    they are.
    """
    untagged = untagged_feedback(feedback, tags)
    answer_rows(spark, untagged, tags, backend_factory, store, **call_options)
    new = tag_from_replies(untagged, stored_replies(spark, store)).withColumn("tagged_at", ts_lit(tagged_at))
    return tags.select(*FEEDBACK_TAGS.fieldNames()).unionByName(new.select(*FEEDBACK_TAGS.fieldNames()))


def retry_requests(failed: DataFrame, rows: DataFrame) -> DataFrame:
    """Requests re-rendered for failed batches (batch_id, attempts, item_ids), continuing attempts."""
    items = failed.select("batch_id", F.posexplode("item_ids").alias("_pos", "review_id"))
    items = items.join(rows.select("review_id", "raw_text"), "review_id", "left").withColumn("p", F.col("_pos") + 1)
    rendered = render_batches(items)
    return rendered.join(
        failed.select("batch_id", "item_ids", (F.col("attempts") + 1).cast("int").alias("first_attempt")), "batch_id"
    )


# ------------------------------------------------------------------ backends


_ITEM_START = re.compile(r"^(\d+)\. \[([^\]\n]*)\] ", re.MULTILINE)


def prompt_items(prompt: str) -> list[tuple[str, str]]:
    """(review_id, text) of the numbered items, taking item p only after item p - 1.

    Item text is untrusted and may contain lines that look like items; only the
    next expected number starts a new item.
    """
    starts, expected = [], 1
    for m in _ITEM_START.finditer(prompt):
        if int(m.group(1)) == expected:
            starts.append(m)
            expected += 1
    items = []
    for i, m in enumerate(starts):
        end = starts[i + 1].start() - 1 if i + 1 < len(starts) else len(prompt)
        items.append((m.group(2), prompt[m.end():end]))
    return items


class TemplateMatchBackend:
    """Offline stand-in for a model: labels an item like the template its text contains.

    Built from template rows (text with ``{product}`` placeholders and labels) and
    cause summaries. The longest matching template wins; no match gives the
    neutral, other, low tag.
    """

    def __init__(self, templates: list[dict], summaries: dict[str, str]):
        self.templates = sorted(
            (
                ([f for f in t["text"].split("{product}") if f], t)
                for t in templates
            ),
            key=lambda ft: -sum(len(f) for f in ft[0]),
        )
        self.summaries = summaries

    def label(self, text: str) -> dict:
        for fragments, t in self.templates:
            if fragments and all(f in text for f in fragments):
                return {
                    "sentiment": t["sentiment"],
                    "root_cause": t["root_cause"],
                    "urgency": t["urgency"],
                    "summary": self.summaries.get(t["root_cause"]),
                }
        return {"sentiment": DEFAULT_SENTIMENT, "root_cause": DEFAULT_ROOT_CAUSE, "urgency": DEFAULT_URGENCY,
                "summary": self.summaries.get(DEFAULT_ROOT_CAUSE)}

    def __call__(self, system: str, prompt: str, max_tokens: int) -> list:
        tags = [self.label(text) for _, text in prompt_items(prompt)]
        return [{"type": "text", "text": json.dumps(tags, ensure_ascii=False)}]


def template_backend_factory(templates: DataFrame, catalog: DataFrame):
    """A factory for :class:`TemplateMatchBackend` from the template and cause tables.

    Both are written by hand and hold one row per template or cause, not per review,
    so they travel with the (picklable) factory.
    """
    rows = [r.asDict() for r in templates.select("text", "sentiment", "root_cause", "urgency").collect()]
    summaries = {r["root_cause"]: r["summary"] for r in catalog.orderBy(F.desc("cause_no")).collect()}

    def factory() -> TemplateMatchBackend:
        return TemplateMatchBackend(rows, summaries)

    return factory
