"""Streaming jobs: several micro-batches and a restart give the batch pipeline's results."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F
from tests.conftest import tables_dir
from voxtally.plans import jobs
from voxtally.sources import tables
from voxtally.sources.storage import new_run_dir
from voxtally.streaming import feed_stream as fs


def _land_feed_in_parts(spark, folder: str, parts: int) -> list[str]:
    """Split the feed into ``parts`` files by feed offset, each in its own staging folder."""
    feed = tables.read_feed(spark, folder)
    bounds = feed.agg(F.min("feed_offset"), F.max("feed_offset")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    staged = []
    base = new_run_dir(spark, "landing-parts")
    for i in range(parts):
        part = feed.filter((F.col("feed_offset") >= lo + i * step) & (F.col("feed_offset") < lo + (i + 1) * step))
        path = f"{base}/part{i}"
        part.coalesce(1).write.parquet(path)
        staged.append(next(os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet")))
    return staged


@pytest.fixture(scope="module")
def landed(spark):
    folder = tables_dir("sf0.01")
    return folder, _land_feed_in_parts(spark, folder, 4)


def _copy_into(landing: str, files: list[str]) -> None:
    os.makedirs(landing, exist_ok=True)
    for i, f in enumerate(files):
        target = os.path.join(landing, f"feed-{i:03d}-{os.path.basename(f)}")
        if not os.path.exists(target):
            with open(f, "rb") as src, open(target, "wb") as dst:
                dst.write(src.read())


def _empty_feed_file(spark) -> str:
    path = f"{new_run_dir(spark, 'empty-feed')}/part"
    spark.createDataFrame([], tables.FEEDBACK_FEED).coalesce(1).write.parquet(path)
    return next(os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet"))


def test_tag_upsert_matches_batch_upsert(spark, landed):
    folder, files = landed
    run = new_run_dir(spark, "stream-test")
    landing, state = f"{run}/landing", f"{run}/state"
    given = tables.read_tags(spark, folder), tables.read_catalog(spark, folder)
    _copy_into(landing, files[:3])
    fs.stream_tag_upsert(spark, fs.feed_stream(spark, landing, files_per_trigger=1), *given, state)
    _copy_into(landing, files)
    fs.stream_tag_upsert(spark, fs.feed_stream(spark, landing, files_per_trigger=1), *given, state)
    streamed = fs.upserted_tags(spark, state, given[0])
    fed = jobs.tag_offline(spark, folder).select("review_id")
    base = tables.read_tags(spark, folder)
    untouched = streamed.join(fed, "review_id", "left_anti")
    assert untouched.exceptAll(base.join(fed, "review_id", "left_anti")).count() == 0
    assert streamed.join(fed, "review_id", "left_semi").filter(F.col("tagged_at").isNull()).count() == 0
    cols = ["review_id", "sentiment", "root_cause", "urgency", "summary"]
    batch = jobs.upsert_tags(spark, folder).select(*cols)
    assert streamed.select(*cols).exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed.select(*cols)).count() == 0


def test_an_output_left_unfinished_by_a_crash_is_ignored(spark, scratch_dir):
    state, deliveries = f"{scratch_dir}/crashed-output", tables.read_feed(spark, tables_dir("sf0.001"))
    os.makedirs(f"{state}/alerts/batch_id=0/_temporary")  # as a stopped write leaves it
    assert fs.published_alerts(spark, state, deliveries).count() == deliveries.count()
    counts = spark.createDataFrame([(None, "billing", 3)], fs.DAILY_SCHEMA)
    counts.write.parquet(f"{state}/daily/batch_id=4")
    os.makedirs(f"{state}/daily/batch_id=5/_temporary")
    assert fs.published_daily_volume(spark, state).collect() == counts.collect()


def test_a_correction_without_labels_takes_the_review_back(spark, scratch_dir):
    """A review counts under its labels, then without any, then late news of an old version comes."""
    at = dt.datetime(2026, 8, 29, 9)

    def delivery(offset: int, cause: str | None, name: str = "FB-00001") -> tuple:
        return (offset, name, "2026-08-29 09:00:00", "review", "p", "t", "neutral", cause, "low", at + dt.timedelta(minutes=offset))

    tags = spark.createDataFrame([("FB-00001", "neutral", "given", "low", None, None)], tables.FEEDBACK_TAGS)
    catalog = spark.createDataFrame([(0, "billing", "A charge.")], "cause_no int, root_cause string, summary string")
    landing, state = f"{scratch_dir}/corrected/landing", f"{scratch_dir}/corrected/state"
    seen = []
    for number, rows in enumerate([[delivery(5, "billing")], [delivery(7, None), delivery(6, "other"), delivery(7, None)], [delivery(2, "late"), delivery(8, "ui_ux", "FB-00002")]]):
        spark.createDataFrame(rows, tables.FEEDBACK_FEED).coalesce(1).write.mode("append").parquet(landing)
        fs.stream_tag_upsert(spark, fs.feed_stream(spark, landing), tags, catalog, f"{state}-tags")
        fs.stream_daily_volume(spark, fs.feed_stream(spark, landing), f"{state}-daily")
        causes = sorted(r.root_cause for r in fs.upserted_tags(spark, f"{state}-tags", tags).collect())
        seen.append((causes, sorted((r.root_cause, r.n) for r in fs.published_daily_volume(spark, f"{state}-daily").collect())))
    assert seen == [(["billing"], [("billing", 1)]), (["given"], []), (["given", "ui_ux"], [("ui_ux", 1)])]


def test_reviews_share_an_entry_of_the_state():
    """One call brings many reviews up to date: new, corrected, late and unlabelled ones."""

    class State:
        exists, get = False, None

        def update(self, value: tuple) -> None:
            self.exists, self.get = True, value

    def changed(*deliveries: tuple) -> list[tuple]:
        columns = ["feed_offset", "review_id", "created_at", *fs.LABELS, "bucket"]
        frames = [pd.DataFrame([(*row, "neutral", cause, "low", 3)], columns=columns) for *row, cause in deliveries]
        found = [frame.astype(object).where(frame.notna(), None) for frame in fs._newer_versions((3,), iter(frames), state)]
        return [tuple(row) for frame in found for row in frame[["review_id", "feed_offset", "old_created_at", "old_root_cause"]].to_numpy()]

    state = State()
    assert changed((5, "a", 100, "billing"), (9, "b", 200, "other"), (7, "b", 201, "late")) == [("a", 5, None, None), ("b", 9, None, None)]
    assert changed((8, "b", 202, "late"), (6, "a", 101, None), (1, "c", 300, "ui_ux")) == [("a", 6, 100, "billing"), ("c", 1, None, None)]
    assert changed((7, "a", 102, "other"), (7, "a", 102, "other")) == [("a", 7, None, None)]
    assert changed((7, "a", 102, "other")) == []


def test_tags_pass_no_text_through_python(spark, scratch_dir, monkeypatch):
    """The tag stream takes along what its result needs, which leaves out the reviews' texts."""
    passed, changes = [], fs.version_changes

    def watched(*given):
        passed.append(changes(*given))
        return passed[-1]

    monkeypatch.setattr(fs, "version_changes", watched)
    folder, landing = tables_dir("sf0.001"), f"{scratch_dir}/narrow/landing"
    tables.read_feed(spark, folder).limit(20).write.parquet(landing)
    tags, catalog = tables.read_tags(spark, folder), tables.read_catalog(spark, folder)
    fs.stream_tag_upsert(spark, fs.feed_stream(spark, landing), tags, catalog, f"{scratch_dir}/narrow/state")
    assert not {"raw_text", "source", "product"} & set(passed[0].columns)


def test_earlier_versions_are_typed_columns():
    """Columns of Python objects, all None for new reviews, take a look at every value to put together."""

    class State:
        exists = False

        def update(self, value: tuple) -> None:
            self.exists = True

    rows = pd.DataFrame([(1, "a", 100, "neutral", "billing", "low", 3)], columns=["feed_offset", "review_id", "created_at", *fs.LABELS, "bucket"])
    (changes,) = fs._newer_versions((3,), iter([rows]), State())
    assert object not in changes[["old_created_at", "old_root_cause"]].dtypes.tolist()
