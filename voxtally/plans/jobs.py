"""Runnable jobs: ``job(spark, root) -> DataFrame`` over the tables stored under ``root``.

``root`` holds one Parquet dataset per table (``feedback.parquet``,
``feedback_tags.parquet``, ``feedback_feed.parquet``, ``model_replies.parquet``,
``cause_catalog.parquet``, ``feedback_templates.parquet``). Each job wires the
readers to the operators with the report's parameters; every parameter can be
overridden by keyword.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtally.functions.replies import reply_text
from voxtally.operators import anomalies as an
from voxtally.operators import enrich, feed, incidents, quality, report, series, synth, tagging, text_tagger, trends
from voxtally.operators.changes import enriched_changes
from voxtally.operators.classify import classify_batches as classify
from voxtally.operators.classify import retry_requests, template_backend_factory
from voxtally.operators.classify import tag_backlog as backlog
from voxtally.operators.classify import tag_live as live
from voxtally.operators.clusters import complaint_clusters as clusters
from voxtally.operators.contrast import explain_spikes as explain
from voxtally.operators.history import feedback_history as history
from voxtally.plans.pipeline import run_feedback_pipeline
from voxtally.sources import csv, warehouse
from voxtally.sources import feed as feed_source
from voxtally.sources import tables
from voxtally.sources.storage import is_dir, materialize, new_run_dir
from voxtally.streaming import feed_stream as fs
from voxtally.streaming.feed_stream import feed_stream

# Instant the report is computed at; the data runs to the end of this day.
REPORT_AS_OF = "2026-08-30 17:00:00"
# Past instant for replaying the detector.
REPLAY_AS_OF = "2026-08-29 12:00:00"
# Load time stamped on tags written by a warehouse load.
LOADED_AT = "2026-09-01 00:00:00"
# Cause that the trend chart, ticket sample and headline follow.
FOCUS_CAUSE = "billing"


# ------------------------------------------------------------------ shared inputs


def enriched(spark: SparkSession, root: str) -> DataFrame:
    return enrich.enriched_feedback(tables.read_feedback(spark, root), tables.read_tags(spark, root))


def valid_feed(spark: SparkSession, root: str) -> DataFrame:
    return feed_source.ingest_feed(tables.read_feed(spark, root))


def latest(spark: SparkSession, root: str) -> DataFrame:
    return feed.latest_feed_rows(valid_feed(spark, root))


# ------------------------------------------------------------------ analytics


def enriched_feedback(spark: SparkSession, root: str) -> DataFrame:
    return enriched(spark, root)


def recent_feedback(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF, hours: int = 48) -> DataFrame:
    return enrich.recent_feedback(enriched(spark, root), as_of, hours)


def daily_volume(spark: SparkSession, root: str) -> DataFrame:
    return trends.daily_volume(enriched(spark, root))


def daily_total(spark: SparkSession, root: str) -> DataFrame:
    return trends.daily_total(enriched(spark, root))


def daily_for_cause(spark: SparkSession, root: str, cause: str = FOCUS_CAUSE) -> DataFrame:
    return trends.daily_for_cause(enriched(spark, root), cause)


def trend_series(spark: SparkSession, root: str, cause: str = FOCUS_CAUSE) -> DataFrame:
    return trends.trend_series(enriched(spark, root), cause)


def display_labels(spark: SparkSession, root: str) -> DataFrame:
    return trends.display_labels(trends.daily_volume(enriched(spark, root)))


def root_cause_mix(spark: SparkSession, root: str) -> DataFrame:
    return trends.root_cause_mix(enriched(spark, root))


def pain_score(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF, days: int = 7) -> DataFrame:
    return trends.pain_score(enriched(spark, root), as_of, days)


def pain_score_by_product(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF, days: int = 7) -> DataFrame:
    return trends.pain_score(enriched(spark, root), as_of, days, keys=("product", "root_cause"))


def top_pain(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF, k: int = 6) -> DataFrame:
    return report.top_pain(trends.pain_score(enriched(spark, root), as_of), k)


def total_count(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_feedback(spark, root).agg(F.count(F.lit(1)).cast("long").alias("total_rows"))


def baseline_stats(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return an.baseline_stats(enriched(spark, root), as_of)


def recent_counts(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return an.recent_counts(enriched(spark, root), as_of)


def detect_anomalies(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return an.detect_anomalies(enriched(spark, root), as_of)


def zero_filled_anomalies(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return an.zero_filled_anomalies(enriched(spark, root), as_of)


def new_cause_alerts(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return an.new_cause_alerts(enriched(spark, root), as_of)


def replay_anomalies(spark: SparkSession, root: str, as_of: str = REPLAY_AS_OF) -> DataFrame:
    return an.replay_anomalies(enriched(spark, root), as_of)


def anomaly_history(spark: SparkSession, root: str) -> DataFrame:
    return an.anomaly_history(enriched(spark, root))


def anomalies_by_product(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return an.detect_anomalies(enriched(spark, root), as_of, keys=("product", "root_cause"))


def headline_alert(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF, prefer: str = FOCUS_CAUSE) -> DataFrame:
    return an.headline_alert(an.scored_anomalies(enriched(spark, root), as_of), prefer)


def flagged_tickets(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF, cause: str = FOCUS_CAUSE) -> DataFrame:
    return report.flagged_tickets(enriched(spark, root), as_of, cause)


def explain_spikes(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Words that the recent feedback of each flagged cause uses more than its baseline does."""
    return explain(enriched(spark, root), as_of)


def complaint_clusters(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Complaints grouped by nearly equal wording, with each group's recent volume."""
    return clusters(enriched(spark, root), as_of)


def incident_report(spark: SparkSession, root: str) -> DataFrame:
    """Each unbroken run of alerts with its size, products and newest feedback."""
    return incidents.incident_report(enriched(spark, root))


def change_points(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a product's daily volume for a root cause moved to a new level."""
    return series.change_points(enriched(spark, root))


def cause_lead_lag(spark: SparkSession, root: str) -> DataFrame:
    """How closely each root cause's daily volume follows another's up to a week later."""
    return series.cause_lead_lag(enriched(spark, root))


def report_datasets(feedback: DataFrame, tags: DataFrame, as_of: str = REPORT_AS_OF, cause: str = FOCUS_CAUSE) -> DataFrame:
    """The report's one-row payload computed from a feedback and a tag table.

    One pass over the joined view builds the (cause, day) cube that the series,
    mix, pain ranking and alerts come from (written once, so that pass runs once);
    only the ticket sample reads rows.
    """
    e = enrich.enriched_feedback(feedback, tags)
    cube = materialize(report.report_cube(e, as_of), "report-cube")
    return report.report_payload(
        report.cube_daily_total(cube),
        report.cube_daily_for_cause(cube, cause),
        report.cube_root_cause_mix(cube),
        report.cube_pain_score(cube),
        an.score_day_counts(cube.select("root_cause", "day", "n", "n_recent"), as_of).drop("_z"),
        report.flagged_tickets(e, as_of, cause),
        feedback.agg(F.count(F.lit(1)).alias("total_rows")),
    )


def report_payload(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF, out: str | None = None) -> DataFrame:
    """The payload; also written as one JSON document to ``out`` (a new run folder by default)."""
    payload = report_datasets(tables.read_feedback(spark, root), tables.read_tags(spark, root), as_of)
    report.write_report_json(payload, out or f"{new_run_dir(spark, 'report')}/payload")
    return payload


# ------------------------------------------------------------------ data quality


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_constraints(tables.read_feedback(spark, root), tables.read_tags(spark, root))


def orphan_tags(spark: SparkSession, root: str) -> DataFrame:
    return enrich.orphan_tags(tables.read_feedback(spark, root), tables.read_tags(spark, root))


def untagged_feedback(spark: SparkSession, root: str) -> DataFrame:
    return enrich.untagged_feedback(tables.read_feedback(spark, root), tables.read_tags(spark, root))


def tag_domain_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.tag_domain_audit(tables.read_tags(spark, root))


# ------------------------------------------------------------------ feed


def _ingested(spark: SparkSession, root: str, out: str | None) -> tuple[DataFrame, DataFrame]:
    path = out or f"{new_run_dir(spark, 'ingest')}/feed"
    feed_source.write_ingested(tables.read_feed(spark, root), path)
    return feed_source.read_ingested(spark, path)


def ingest_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the feed's valid rows as a typed table and the rest to quarantine; the typed table."""
    return _ingested(spark, root, out)[0]


def feed_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write both sides like :func:`ingest_feed`; the quarantined rows with their reasons."""
    return _ingested(spark, root, out)[1]


def latest_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    return latest(spark, root)


def chronological_feed(spark: SparkSession, root: str) -> DataFrame:
    return feed.chronological_feed(latest(spark, root))


def feedback_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every version of each review with the offsets between which it held; the table as written."""
    path = out or f"{new_run_dir(spark, 'history')}/feedback_history"
    versions = history(valid_feed(spark, root))
    versions.write.parquet(path)
    return spark.read.schema(versions.schema).parquet(path)


# ------------------------------------------------------------------ tagging


def tag_offline(spark: SparkSession, root: str) -> DataFrame:
    return tagging.tag_offline(latest(spark, root), tables.read_catalog(spark, root))


def summarize_by_cause(spark: SparkSession, root: str) -> DataFrame:
    return tagging.summarize_by_cause(tables.read_tags(spark, root), tables.read_catalog(spark, root))


def assign_batches(spark: SparkSession, root: str, batch_size: int = 10) -> DataFrame:
    return tagging.assign_batches(latest(spark, root), batch_size)


def tag_from_text(spark: SparkSession, root: str) -> DataFrame:
    """Tag current feed rows by what other rows with the same words were labelled."""
    return text_tagger.tag_from_text(latest(spark, root))


def suspect_tags(spark: SparkSession, root: str) -> DataFrame:
    """Root causes from recorded replies, and which cause fits better where the text speaks against them."""
    tagged = tagging.tag_from_replies(latest(spark, root), tables.read_replies(spark, root))
    return text_tagger.suspect_tags(materialize(tagged.where("tag_status = 'ok'").select("review_id", "raw_text", "root_cause"), "reply-tags"))


def build_prompts(spark: SparkSession, root: str) -> DataFrame:
    return tagging.build_prompts(tables.read_replies(spark, root), latest(spark, root))


def extract_reply(spark: SparkSession, root: str) -> DataFrame:
    return tagging.extract_reply(tables.read_replies(spark, root))


def _extracted(spark: SparkSession, root: str) -> DataFrame:
    replies = tables.read_replies(spark, root)
    return replies.select("request_id", "item_ids", reply_text(F.col("content")).alias("reply_text")).where("reply_text IS NOT NULL")


def parse_tags(spark: SparkSession, root: str) -> DataFrame:
    return tagging.parse_tags(_extracted(spark, root))


def validate_tags(spark: SparkSession, root: str) -> DataFrame:
    parsed = tagging.validate_tags(tagging.parse_tags(_extracted(spark, root)))
    return parsed.select("request_id", "pos", "review_id", "is_valid")


def default_invalid_tags(spark: SparkSession, root: str) -> DataFrame:
    return tagging.default_invalid_tags(tagging.validate_tags(tagging.parse_tags(_extracted(spark, root))))


def tag_from_replies(spark: SparkSession, root: str) -> DataFrame:
    return tagging.tag_from_replies(latest(spark, root), tables.read_replies(spark, root))


def tag_status_summary(spark: SparkSession, root: str) -> DataFrame:
    return tagging.tag_status_summary(tag_from_replies(spark, root))


def failed_batches(spark: SparkSession, root: str) -> DataFrame:
    return tagging.failed_batches(tables.read_replies(spark, root))


def resume_tagging(spark: SparkSession, root: str) -> DataFrame:
    return tagging.resume_tagging(latest(spark, root), tables.read_tags(spark, root), tables.read_replies(spark, root))


def tagger_confusion(spark: SparkSession, root: str) -> DataFrame:
    tagged = tagging.tag_from_replies(latest(spark, root), tables.read_replies(spark, root), keep_labels=True)
    return quality.tagger_confusion(tagged)


def tagger_accuracy(spark: SparkSession, root: str) -> DataFrame:
    tagged = tagging.tag_from_replies(latest(spark, root), tables.read_replies(spark, root), keep_labels=True)
    return quality.tagger_accuracy(tagged)


# ------------------------------------------------------------------ stand-in data


def synthesize_feedback(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF, n: int = 170) -> DataFrame:
    return synth.synthesize_feedback(tables.read_templates(spark, root), as_of, n=n)


def inject_spike(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF, n: int = 170) -> DataFrame:
    templates = tables.read_templates(spark, root)
    return synth.inject_spike(synth.synthesize_feedback(templates, as_of, n=n), templates, as_of, base_n=n)


def planted_spike_check(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Synthesize, plant a billing burst, tag from labels, detect: billing must be flagged."""
    rows = inject_spike(spark, root, as_of)
    tagged = tagging.tag_offline(rows, tables.read_catalog(spark, root))
    e = enrich.enriched_feedback(tagged.select(*tables.FEEDBACK.fieldNames()), tagged)
    return an.detect_anomalies(e, as_of)


# ------------------------------------------------------------------ warehouse and files


def upsert_feedback(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Upsert the validated feed into feedback; writes the new table and returns it as written."""
    path = out or f"{new_run_dir(spark, 'upsert-feedback')}/feedback"
    incoming = materialize(latest(spark, root), "incoming")  # read for the ids to replace and for the rows
    warehouse.replace_feedback(tables.read_feedback(spark, root), incoming).write.parquet(path)
    return spark.read.schema(tables.FEEDBACK).parquet(path)


def upsert_tags(spark: SparkSession, root: str, loaded_at: str = LOADED_AT, out: str | None = None) -> DataFrame:
    """Upsert offline-tagged feed rows into feedback_tags; writes the new table and returns it."""
    path = out or f"{new_run_dir(spark, 'upsert-tags')}/feedback_tags"
    incoming = materialize(tag_offline(spark, root), "incoming")  # read for the ids to replace and for the rows
    new_tags = warehouse.upsert_tags(tables.read_tags(spark, root), incoming, loaded_at)
    new_tags.write.parquet(path)
    return spark.read.schema(tables.FEEDBACK_TAGS).parquet(path)


def load_warehouse(spark: SparkSession, root: str, loaded_at: str = LOADED_AT, out: str | None = None) -> DataFrame:
    """Upsert offline-tagged feed rows into both tables, publish together, report row counts."""
    return warehouse.load_warehouse(
        spark,
        tables.read_feedback(spark, root),
        tables.read_tags(spark, root),
        tag_offline(spark, root),
        out or new_run_dir(spark, "warehouse"),
        loaded_at,
    )


def warehouse_changes(spark: SparkSession, root: str, loaded_at: str = LOADED_AT, out: str | None = None) -> DataFrame:
    """Load the tagged feed into the warehouse; the tagged reviews this added or changed."""
    path = out or new_run_dir(spark, "warehouse")
    before = enriched(spark, root)
    load_warehouse(spark, root, loaded_at, path)
    if warehouse.published_version(spark, path) is None:  # refused, so nothing changed
        return enriched_changes(before, before.limit(0))
    return enriched_changes(before, warehouse.read_incoming(spark, path))


def feedback_end_to_end(
    spark: SparkSession, root: str, as_of: str = REPORT_AS_OF, loaded_at: str = LOADED_AT, out: str | None = None
) -> DataFrame:
    """Ingest, quarantine, tag offline, load, then the spike alerts on the new tables."""
    result = run_feedback_pipeline(
        spark,
        tables.read_feed(spark, root),
        tables.read_feedback(spark, root),
        tables.read_tags(spark, root),
        tables.read_catalog(spark, root),
        out or new_run_dir(spark, "pipeline"),
        as_of,
        loaded_at,
    )
    return result.alerts


def write_partitioned(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write feedback by day and tags clustered by cause and urgency; feedback read back."""
    path = out or new_run_dir(spark, "layout")
    warehouse.write_partitioned(tables.read_feedback(spark, root), tables.read_tags(spark, root), path)
    return warehouse.read_partitioned_feedback(spark, path)


def write_feedback_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write offline-tagged rows as CSV (overwriting ``out``) and return the records parsed back."""
    path = out or f"{new_run_dir(spark, 'csv')}/tagged"
    csv.write_feedback_csv(tag_offline(spark, root), path)
    return csv.read_csv_strings(spark, path, empty_as_null=False)


# ------------------------------------------------------------------ streaming


def _feed_as_stream(spark: SparkSession, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """The feed table as a file stream: its own folder, or its single file picked from ``root``."""
    path = tables.table_path(root, "feedback_feed")
    if is_dir(spark, path):
        return feed_stream(spark, path, files_per_trigger=files_per_trigger)
    return feed_stream(spark, root, "feedback_feed.parquet", files_per_trigger)


def stream_ingest_alerts(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF, state: str | None = None) -> DataFrame:
    """Stream the feed through ingest, offline tagging and upserts; the alerts after the last batch."""
    state = state or new_run_dir(spark, "stream-alerts")
    base_feedback, base_tags = tables.read_feedback(spark, root), tables.read_tags(spark, root)
    fs.stream_ingest_alerts(
        spark, _feed_as_stream(spark, root), base_feedback, base_tags, tables.read_catalog(spark, root), state, as_of
    )
    before_any = an.detect_anomalies(enrich.enriched_feedback(base_feedback, base_tags), as_of)
    return fs.published_alerts(spark, state, before_any)


def stream_tag_upsert(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Stream the feed into the tag table; the table after the last batch."""
    state = state or new_run_dir(spark, "stream-tags")
    base_tags = tables.read_tags(spark, root)
    fs.stream_tag_upsert(spark, _feed_as_stream(spark, root), base_tags, tables.read_catalog(spark, root), state)
    return fs.upserted_tags(spark, state, base_tags)


def stream_daily_volume(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Daily counts per cause kept over the streamed feed; the counts after the last batch."""
    state = state or new_run_dir(spark, "stream-daily")
    fs.stream_daily_volume(spark, _feed_as_stream(spark, root), state)
    return fs.published_daily_volume(spark, state)


# ------------------------------------------------------------------ live classification


CALLER_PAUSE = 0.2
"""Seconds between the calls of one task to a caller's backend; the offline one needs none."""


def _template_backend(spark: SparkSession, root: str):
    return template_backend_factory(tables.read_templates(spark, root), tables.read_catalog(spark, root))


def _pace(backend_factory, call_options: dict) -> dict:
    """Bound the rate of calls to a caller's backend; the offline one may run on every core."""
    return ({"pause": CALLER_PAUSE} if backend_factory else {"pause": 0.0, "concurrency": None}) | call_options


def classify_batches(spark: SparkSession, root: str, backend_factory=None, out: str | None = None, **call_options) -> DataFrame:
    """Re-send every recorded batch's request to a classifier; responses stored, then returned.

    The default backend is the offline template matcher built from the tables.
    ``call_options`` set the pause, concurrency, attempts, back-off and token cap.
    """
    replies = tables.read_replies(spark, root)
    first = replies.groupBy("batch_id").agg(F.min_by("item_ids", "attempt").alias("item_ids"))
    requests = tagging.build_prompts(replies, latest(spark, root)).join(first, "batch_id")
    path = out or f"{new_run_dir(spark, 'classify')}/replies"
    classify(requests, backend_factory or _template_backend(spark, root), **_pace(backend_factory, call_options)).write.parquet(path)
    return spark.read.parquet(path)


def tag_live(spark: SparkSession, root: str, backend_factory=None, store: str | None = None, **call_options) -> DataFrame:
    """Tag every current feed row through the classifier in batches of ten (resumable via ``store``)."""
    return live(
        spark,
        latest(spark, root),
        backend_factory or _template_backend(spark, root),
        store or new_run_dir(spark, "tag-live"),
        **_pace(backend_factory, call_options),
    )


def tag_backlog(
    spark: SparkSession, root: str, backend_factory=None, store: str | None = None, tagged_at: str = LOADED_AT, out: str | None = None, **call_options
) -> DataFrame:
    """Tag the warehouse's untagged feedback through the classifier; writes the new tag table and returns it.

    Call it again with the same ``store`` to go on after a stop.
    """
    new_tags = backlog(
        spark, tables.read_feedback(spark, root), tables.read_tags(spark, root), backend_factory or _template_backend(spark, root),
        store or new_run_dir(spark, "tag-backlog"), tagged_at, **_pace(backend_factory, call_options),
    )
    path = out or f"{new_run_dir(spark, 'tag-backlog')}/feedback_tags"
    new_tags.write.parquet(path)
    return spark.read.schema(tables.FEEDBACK_TAGS).parquet(path)


def retry_failed_batches(
    spark: SparkSession, root: str, backend_factory=None, max_attempts: int = 3, out: str | None = None, **call_options
) -> DataFrame:
    """Re-send batches that never got a response, with bounded retries and back-off; re-tag their rows."""
    replies = tables.read_replies(spark, root)
    rows = latest(spark, root)
    failed = tagging.failed_batches(replies)
    requests = retry_requests(failed, rows)
    path = out or f"{new_run_dir(spark, 'retry')}/replies"
    classify(
        requests, backend_factory or _template_backend(spark, root), max_attempts=max_attempts, namespace="retry",
        **_pace(backend_factory, {"backoff": 1.0 if backend_factory else 0.0} | call_options),
    ).write.parquet(path)
    retried = spark.read.parquet(path)
    every = replies.unionByName(retried.select(*replies.columns))
    items = failed.select(F.explode("item_ids").alias("review_id"))
    return tagging.tag_from_replies(rows.join(items, "review_id", "left_semi"), every)


# ------------------------------------------------------------------ monitoring


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected feed rows per arrival day and reason: a health signal for the delivery pipeline."""
    rejected = feed_source.validate_feed(tables.read_feed(spark, root)).where("_reason IS NOT NULL")
    return rejected.groupBy(F.to_date("ingested_at").alias("day"), F.col("_reason").alias("reason")).agg(F.count(F.lit(1)).alias("n"))


def stored_tag_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """How often the stored tags equal the feed's ground-truth labels, per label field."""
    labels = latest(spark, root).select("review_id", "_true_sentiment", "_true_root_cause", "_true_urgency")
    return quality.tagger_accuracy(tables.read_tags(spark, root).join(labels, "review_id"))


def alert_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a cause's spike alert switches on or off, from the daily alert history."""
    return an.alert_transitions(an.anomaly_history(enriched(spark, root)))


def cause_mix_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Per cause and channel (review, ticket, ...): volume, high urgency and percent negative."""
    return trends.cause_mix_by_source(enriched(spark, root))


def weekly_cause_volume(spark: SparkSession, root: str) -> DataFrame:
    """Tagged feedback per ISO week and root cause."""
    return trends.weekly_cause_volume(enriched(spark, root))


def daily_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Tagged feedback per calendar day by sentiment, with the percent negative."""
    return trends.daily_sentiment(enriched(spark, root))
