"""Loads, upserts, constraint checks, CSV round trips, partitioned layout and report pieces."""

from __future__ import annotations

import csv as pycsv
import datetime as dt
import glob
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from voxtally.operators import enrich, quality, report, trends
from voxtally.operators.changes import enriched_changes
from voxtally.plans import jobs
from voxtally.plans.pipeline import run_feedback_pipeline
from voxtally.sources import csv, tables, warehouse
from voxtally.sources.storage import materialize, new_run_dir
from voxtally.sources.tables import FEEDBACK, FEEDBACK_TAGS

T0 = dt.datetime(2026, 8, 1, 9, 30)


def _feedback(spark, ids):
    return spark.createDataFrame([(i, T0, "review", "p", f"text {i}") for i in ids], FEEDBACK)


def _tags(spark, ids, tagged_at=None):
    return spark.createDataFrame([(i, "neutral", "other", "low", None, tagged_at) for i in ids], FEEDBACK_TAGS)


def _tagged(spark, rows):
    cols = "review_id string, created_at timestamp_ntz, source string, product string, raw_text string, " \
           "sentiment string, root_cause string, urgency string, summary string"
    return spark.createDataFrame(rows, cols)


def test_load_replaces_rows_and_stamps_load_time(spark):
    wh = new_run_dir(spark, "wh-test")
    incoming = _tagged(spark, [("FB-00002", T0, "ticket", "p", "new text", "negative", "billing", "high", "s")])
    counts = warehouse.load_warehouse(
        spark, _feedback(spark, ["FB-00001", "FB-00002"]), _tags(spark, ["FB-00001", "FB-00002", "FB-09999"]),
        incoming, wh, "2026-09-01 00:00:00",
    )
    assert {r["table_name"]: r["row_count"] for r in counts.collect()} == {"feedback": 2, "feedback_tags": 3}
    fb, tags = warehouse.read_published(spark, wh)
    assert fb.filter("review_id = 'FB-00002'").first()["raw_text"] == "new text"
    row = tags.filter("review_id = 'FB-00002'").first()
    assert row["root_cause"] == "billing" and row["tagged_at"] == dt.datetime(2026, 9, 1)
    assert tags.filter("review_id = 'FB-09999'").count() == 1


def test_load_with_null_required_value_publishes_nothing(spark):
    wh = new_run_dir(spark, "wh-test")
    incoming = _tagged(spark, [("FB-00002", T0, "ticket", "p", "t", "negative", None, "high", "s")])
    counts = warehouse.load_warehouse(
        spark, _feedback(spark, ["FB-00001"]), _tags(spark, ["FB-00001"]), incoming, wh, "2026-09-01 00:00:00"
    )
    assert {r["table_name"]: r["row_count"] for r in counts.collect()} == {"feedback": 1, "feedback_tags": 1}
    assert warehouse.published_version(spark, wh) is None


def test_load_with_duplicate_keys_publishes_nothing(spark):
    wh = new_run_dir(spark, "wh-test")
    incoming = _tagged(spark, [("FB-00003", T0, "ticket", "p", "t", "negative", "billing", "high", "s")])
    warehouse.load_warehouse(
        spark, _feedback(spark, ["FB-00001", "FB-00001"]), _tags(spark, ["FB-00001"]), incoming, wh, "2026-09-01 00:00:00"
    )
    assert warehouse.published_version(spark, wh) is None


def test_repeated_load_changes_only_tagged_at(spark):
    incoming = _tagged(spark, [("FB-00002", T0, "ticket", "p", "t", "negative", "billing", "high", "s")])
    base_f, base_t = _feedback(spark, ["FB-00001"]), _tags(spark, ["FB-00001"])
    wh1, wh2 = new_run_dir(spark, "wh-test"), new_run_dir(spark, "wh-test")
    warehouse.load_warehouse(spark, base_f, base_t, incoming, wh1, "2026-09-01 00:00:00")
    f1, t1 = warehouse.read_published(spark, wh1)
    warehouse.load_warehouse(spark, f1, t1, incoming, wh2, "2026-09-02 00:00:00")
    f2, t2 = warehouse.read_published(spark, wh2)
    assert f1.exceptAll(f2).count() == 0 and f2.exceptAll(f1).count() == 0
    assert t1.drop("tagged_at").exceptAll(t2.drop("tagged_at")).count() == 0


def test_constraint_report_lists_every_rule(spark):
    fb = _feedback(spark, ["FB-00001", "FB-00001", None])
    tags = _tags(spark, ["FB-00001", "FB-00404"])
    got = {(r["table_name"], r["rule"]): r["violations"] for r in quality.check_constraints(fb, tags).collect()}
    assert len(got) == 12
    assert got[("feedback", "primary_key")] == 2 and got[("feedback", "not_null:review_id")] == 1
    assert got[("feedback_tags", "foreign_key")] == 1 and got[("feedback_tags", "primary_key")] == 0


def test_untagged_and_orphans_drop_out_of_the_view(spark):
    fb, tags = _feedback(spark, ["FB-00001", "FB-00002"]), _tags(spark, ["FB-00002", "FB-00404"])
    assert [r["review_id"] for r in enrich.enriched_feedback(fb, tags).collect()] == ["FB-00002"]
    assert [r["review_id"] for r in enrich.untagged_feedback(fb, tags).collect()] == ["FB-00001"]
    assert [r["review_id"] for r in enrich.orphan_tags(fb, tags).collect()] == ["FB-00404"]


# Texts made up for the test, each carrying a character CSV must protect.
ODD_TEXTS = ["a,b", 'say "hi"', "l1\nl2", "l1\r\nl2", "cr\ronly", "back\\slash", "  padded  ", "", "éß 中文 🙂"]


def test_csv_round_trip_keeps_text_byte_for_byte(spark):
    path = f"{new_run_dir(spark, 'csv-test')}/out"
    rows = [(f"FB-{i:05d}", T0, "review", "p", t, "negative", "billing", "high") for i, t in enumerate(ODD_TEXTS)]
    rows.append(("FB-99999", T0, "review", "p", None, None, "billing", "high"))
    df = spark.createDataFrame(
        rows, "review_id string, created_at timestamp_ntz, source string, product string, raw_text string, "
              "_true_sentiment string, _true_root_cause string, _true_urgency string")
    csv.write_csv(df, path)
    back = {r["review_id"]: r for r in csv.read_feedback_csv(spark, path).collect()}
    for i, t in enumerate(ODD_TEXTS):
        assert back[f"FB-{i:05d}"]["raw_text"] == t
        assert back[f"FB-{i:05d}"]["created_at"] == T0
    assert back["FB-99999"]["raw_text"] is None and back["FB-99999"]["_true_sentiment"] is None
    parsed = []
    for f in glob.glob(os.path.join(path, "part-*.csv")):
        with open(f, newline="", encoding="utf-8") as fh:
            parsed += list(pycsv.reader(fh))[1:]
    assert sorted(r[4] for r in parsed) == sorted(ODD_TEXTS + [""])


def test_partitioned_layout_prunes_days(spark):
    out = new_run_dir(spark, "layout-test")
    fb = spark.createDataFrame(
        [(f"FB-{i:05d}", T0 + dt.timedelta(days=i % 3), "review", "p", "t") for i in range(30)], FEEDBACK)
    warehouse.write_partitioned(fb, _tags(spark, [f"FB-{i:05d}" for i in range(30)]), out, rows_per_file=4)
    back = warehouse.read_partitioned_feedback(spark, out)
    assert back.count() == 30
    one_day = back.filter(F.col("day") == F.lit("2026-08-02").cast("date"))
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and one_day.count() == 10


def test_trend_series_and_top_pain_ties(spark):
    e = spark.createDataFrame(
        [("FB-1", T0, "r", "p", "t", "n", "billing", "high", None),
         ("FB-2", T0 + dt.timedelta(days=1), "r", "p", "t", "n", "ui_ux", "bogus", None)],
        "review_id string, created_at timestamp_ntz, source string, product string, raw_text string, "
        "sentiment string, root_cause string, urgency string, summary string")
    series = {r["day"]: (r["total"], r["cause_n"]) for r in trends.trend_series(e).collect()}
    assert series == {T0.date(): (1, 1), (T0 + dt.timedelta(days=1)).date(): (1, 0)}
    pain = spark.createDataFrame([(c, 1, 2) for c in "abcdefgh"], "root_cause string, n long, pain_score long")
    ranked = [(r["rank"], r["root_cause"]) for r in report.top_pain(pain).collect()]
    assert ranked == [(1, "h"), (2, "g"), (3, "f"), (4, "e"), (5, "d"), (6, "c")]
    weights = {r["root_cause"]: r["pain_score"] for r in trends.pain_score(e, "2026-07-01 00:00:00").collect()}
    assert weights == {"billing": 3, "ui_ux": 1}


def test_report_payload_is_one_json_document(spark):
    fb = _feedback(spark, ["FB-00001"])
    tags = _tags(spark, ["FB-00001"])
    e = enrich.enriched_feedback(fb, tags)
    payload = report.report_payload(
        trends.daily_total(e), trends.daily_for_cause(e), trends.root_cause_mix(e),
        trends.pain_score(e, "2026-07-30 00:00:00"),
        spark.createDataFrame([], "root_cause string, n_last_48h long, baseline_daily_mean double, "
                                  "baseline_daily_stddev double, z_score double, flag string"),
        report.flagged_tickets(e, "2026-08-01 00:00:00", cause="other"),
        fb.groupBy().count().withColumnRenamed("count", "total_rows"),
    )
    path = f"{new_run_dir(spark, 'payload-test')}/payload"
    report.write_report_json(payload, path)
    docs = [line for f in glob.glob(os.path.join(path, "part-*")) for line in open(f, encoding="utf-8")]
    assert len(docs) == 1
    doc = json.loads(docs[0])
    assert doc["total_rows"] == 1 and doc["anomaly"] == [] and doc["sample_tickets"][0]["review_id"] == "FB-00001"


def test_trusted_chain_of_loads_checks_only_incoming(spark):
    base_f, base_t = _feedback(spark, ["FB-00001"]), _tags(spark, ["FB-00001"])
    wh = new_run_dir(spark, "wh-test")
    first = _tagged(spark, [("FB-00002", T0, "ticket", "p", "t", "negative", "billing", "high", "s")])
    warehouse.load_warehouse(spark, base_f, base_t, first, wh, "2026-09-01 00:00:00")
    f1, t1 = warehouse.read_published(spark, wh)
    v1 = warehouse.published_version(spark, wh)
    doubled = _tagged(spark, [("FB-00003", T0, "ticket", "p", "t", "negative", "billing", "high", "s")] * 2)
    warehouse.load_warehouse(spark, f1, t1, doubled, wh, "2026-09-02 00:00:00", trust_current=True)
    assert warehouse.published_version(spark, wh) == v1
    single = _tagged(spark, [("FB-00003", T0, "ticket", "p", "t", "negative", "billing", "high", "s")])
    counts = warehouse.load_warehouse(spark, f1, t1, single, wh, "2026-09-02 00:00:00", trust_current=True)
    assert {r["table_name"]: r["row_count"] for r in counts.collect()} == {"feedback": 3, "feedback_tags": 3}
    assert warehouse.published_version(spark, wh) != v1


def test_tag_files_are_sorted_by_cause_then_urgency(spark):
    import pyarrow.parquet as pq

    out = new_run_dir(spark, "layout-test")
    causes = ["billing", "ui_ux", "other", "reliability"]
    tags = spark.createDataFrame(
        [(f"FB-{i:05d}", "neutral", causes[i % 4], ["low", "high", "medium"][i % 3], None, None) for i in range(400)],
        FEEDBACK_TAGS,
    ).repartition(4)
    warehouse.write_partitioned(_feedback(spark, ["FB-00001"]), tags, out)
    files = glob.glob(os.path.join(out, "feedback_tags", "part-*.parquet"))
    assert files
    total = 0
    for f in files:
        t = pq.read_table(f, columns=["root_cause", "urgency"]).to_pylist()
        keys = [(r["root_cause"], r["urgency"]) for r in t]
        assert keys == sorted(keys)
        total += len(keys)
    assert total == 400


def test_chained_loads_and_a_refused_one(spark):
    wh = new_run_dir(spark, "wh-test")
    first = _tagged(spark, [("FB-00002", T0, "ticket", "p", "v1", "negative", "billing", "high", "s"),
                            ("FB-00003", T0, "ticket", "p", "v1", "negative", "billing", "high", "s")])
    second = _tagged(spark, [("FB-00003", T0, "review", "p", "v2", "positive", "ui_ux", "low", None)])
    warehouse.load_warehouse(
        spark, _feedback(spark, ["FB-00001", "FB-00002"]), _tags(spark, ["FB-00001", "FB-00002"]), first, wh, "2026-09-01 00:00:00")
    counts = warehouse.load_warehouse(spark, *warehouse.read_published(spark, wh), second, wh, "2026-09-02 00:00:00")
    assert {r["table_name"]: r["row_count"] for r in counts.collect()} == {"feedback": 3, "feedback_tags": 3}
    feedback, tags = warehouse.read_published(spark, wh)
    texts = {r["review_id"]: r["raw_text"] for r in feedback.collect()}
    assert texts["FB-00002"] == "v1" and texts["FB-00003"] == "v2" and len(texts) == 3
    causes = {r["review_id"]: r["root_cause"] for r in tags.collect()}
    assert causes["FB-00002"] == "billing" and causes["FB-00003"] == "ui_ux"

    refused = _tagged(spark, [("FB-00004", T0, "ticket", None, "t", "negative", "billing", "high", "s")])
    before = warehouse.published_version(spark, wh)
    warehouse.load_warehouse(spark, feedback, tags, refused, wh, "2026-09-03 00:00:00")
    assert warehouse.published_version(spark, wh) == before


def test_day_layout_keeps_rows_without_a_time(spark):
    rows = [("FB-00001", T0, "review", "p", "t"), ("FB-00002", None, "review", "p", "t"), ("FB-00003", None, "review", "p", "t")]
    out = warehouse.write_partitioned(spark.createDataFrame(rows, FEEDBACK), _tags(spark, ["FB-00001"]), new_run_dir(spark, "layout-test"))
    days = {r["review_id"]: r["day"] for r in warehouse.read_partitioned_feedback(spark, out).collect()}
    assert days == {"FB-00001": T0.date(), "FB-00002": None, "FB-00003": None}


def test_strict_load_says_which_rules_it_breaks(spark):
    refused = _tagged(spark, [("FB-00004", T0, "ticket", None, "t", "negative", "billing", "high", "s")] * 2)
    wh = new_run_dir(spark, "wh-test")
    with pytest.raises(warehouse.LoadRefused) as error:
        warehouse.load_warehouse(
            spark, _feedback(spark, ["FB-00001"]), _tags(spark, ["FB-00001"]), refused, wh, "2026-09-03 00:00:00", strict=True)
    assert sorted(error.value.broken) == [("incoming", "not_null:product", 2), ("incoming", "primary_key", 2)]
    assert warehouse.published_version(spark, wh) is None


def test_pipeline_stops_when_its_load_is_refused(spark):
    """A tagger that leaves a label out must not end in a report without the new rows."""
    folder, work = tables_dir("sf0.001"), new_run_dir(spark, "pipeline-test")
    with pytest.raises(warehouse.LoadRefused, match="not_null:root_cause"):
        run_feedback_pipeline(
            spark, *[tables.read_table(spark, folder, name) for name in ("feedback_feed", "feedback", "feedback_tags", "cause_catalog")],
            work, "2026-08-30 17:00:00", "2026-09-01 00:00:00",
            tagger=lambda rows: rows.selectExpr("*", "'neutral' AS sentiment", "CAST(NULL AS STRING) AS root_cause", "'low' AS urgency", "'' AS summary"))


def test_changes_bring_daily_counts_up_to_date(spark):
    """Old counts minus the old days and causes plus the new ones are the counts of the new tables."""
    folder, wh = tables_dir("sf0.01"), new_run_dir(spark, "changes-test")
    changes = jobs.warehouse_changes(spark, folder, out=wh).collect()
    counts = Counter({(r["day"], r["root_cause"]): r["n"] for r in jobs.daily_volume(spark, folder).collect()})
    for r in changes:
        if r["change"] == "update":
            counts[r["old_created_at"].date(), r["old_root_cause"]] -= 1
        counts[r["created_at"].date(), r["root_cause"]] += 1
    new = trends.daily_volume(enrich.enriched_feedback(*warehouse.read_published(spark, wh))).collect()
    assert {key: n for key, n in counts.items() if n} == {(r["day"], r["root_cause"]): r["n"] for r in new}
    assert {r["change"] for r in changes} == {"insert", "update"}


def test_changes_compare_nulls_and_leave_equal_rows_out(spark):
    row = ("FB-00001", T0, "ticket", "p", "t", "negative", "billing", "high", "s")
    null = ("FB-00002", *row[1:8], None)
    before = _tagged(spark, [row, null, ("FB-00003", *row[1:8], None)])
    after = _tagged(spark, [row, null, ("FB-00003", *row[1:]), ("FB-00004", *row[1:])])
    found = {r["review_id"]: (r["change"], r["old_root_cause"], r["summary"]) for r in enriched_changes(before, after).collect()}
    assert found == {"FB-00003": ("update", "billing", "s"), "FB-00004": ("insert", None, "s")}


@pytest.mark.parametrize("job", ["upsert_feedback", "upsert_tags"])
def test_upserts_read_the_feed_once(spark, monkeypatch, job):
    reads = []
    read = jobs.tables.read_feed
    monkeypatch.setattr(jobs.tables, "read_feed", lambda *args: reads.append(1) or read(*args))
    staged = []
    monkeypatch.setattr(jobs, "materialize", lambda df, name: staged.append(df._jdf.queryExecution().optimizedPlan().toString()) or materialize(df, name))
    getattr(jobs, job)(spark, tables_dir("sf0.001"))
    assert len(reads) == 1 and len(staged) == 1
    assert staged[0].count("feed_offset#") and staged[0].count("Relation [feed_offset#") == 1


def test_csv_keeps_private_characters_and_limits_files(spark):
    out, texts = f"{new_run_dir(spark, 'csv-test')}/csv", ["\ue000", "", None, "empty", "a\r\nb", *map(str, range(20))]
    rows = spark.createDataFrame([(str(i), text) for i, text in enumerate(texts)], "review_id string, raw_text string").coalesce(1)
    csv.write_csv(rows, out, rows_per_file=10)
    assert len(glob.glob(f"{out}/part-*")) == 3
    found = csv.read_feedback_csv(spark, out, columns=("review_id", "raw_text"))
    assert {r["review_id"]: r["raw_text"] for r in found.collect()} == {str(i): text for i, text in enumerate(texts)}
