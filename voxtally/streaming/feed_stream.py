"""Structured Streaming over the raw feed: ingest, tag, upsert and alert per micro-batch.

The feed lands in a folder that is read as a Parquet file stream. What counts for each
review, its valid delivery with the highest offset, is held in Spark's streaming state:
:func:`version_changes` passes a review on only when a micro-batch brings a newer version,
together with the day and cause under which it counted until then. Each job applies these
changes to its own result, so a micro-batch costs what it changes, not what came before::

    <state>/checkpoint/            progress and current versions, kept by Spark
    <state>/<output>/batch_id=N/   what the job published after batch N

A batch that runs again after a crash gets the same changes from the state and rewrites
its own folder from the one before, so a restart neither skips nor repeats feed rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from voxtally.operators import anomalies, enrich
from voxtally.operators.tagging import tag_offline
from voxtally.session import ship_package
from voxtally.sources import storage
from voxtally.sources.feed import FEED_COLUMNS, feed_quarantine, ingest_feed
from voxtally.sources.tables import FEEDBACK_FEED, FEEDBACK_TAGS

TAG_COLUMNS = tuple(FEEDBACK_TAGS.fieldNames())
LABELS = ("_true_sentiment", "_true_root_cause", "_true_urgency")

STATE_GROUPS = 1 << 13
"""Groups of reviews, by a hash of the id, that each share one entry of Spark's state.

Calling Python costs far more than comparing two versions, so a micro-batch makes this many
calls at most, however many reviews it brings. A checkpoint can't go on with another number.
"""
VERSION_SCHEMA = T.StructType([T.StructField(c, T.LongType() if c == "created_at" else FEEDBACK_FEED[c].dataType) for c in FEED_COLUMNS])
OLD_SCHEMA = T.StructType([T.StructField("old_created_at", T.LongType()), T.StructField("old_root_cause", T.StringType())])
CHANGE_SCHEMA = T.StructType(
    [T.StructField(f.name, T.TimestampNTZType()) if f.name.endswith("created_at") else f for f in (*VERSION_SCHEMA, *OLD_SCHEMA)]
)
STATE_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.ArrayType(T.StringType())),
        T.StructField("feed_offset", T.ArrayType(T.LongType())),
        T.StructField("created_at", T.ArrayType(T.LongType())),
        T.StructField("root_cause", T.ArrayType(T.StringType())),
    ]
)


def feed_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """The feed landing in ``folder`` as a stream (optionally only files matching ``file_glob``)."""
    reader = spark.readStream.schema(FEEDBACK_FEED)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def _newer_versions(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Pass on each review's newest delivery if it is newer than the version in the group's state."""
    newest = pd.DataFrame()
    for frame in frames:
        newest = pd.concat([newest, frame]) if len(newest) else frame
        if not newest["review_id"].is_unique:
            latest_first = np.argsort(-newest["feed_offset"].to_numpy(), kind="stable")
            newest = newest.take(np.sort(latest_first[~newest["review_id"].take(latest_first).duplicated()]))
    known = [np.array(column, object) for column in state.get] if state.exists else [np.empty(0, object)] * len(STATE_SCHEMA)
    at = pd.Index(known[0]).get_indexer(newest["review_id"])
    newer = at < 0
    newer[~newer] = newest["feed_offset"].to_numpy()[~newer] > known[1][at[~newer]]
    if not newer.any():
        return
    changes, at = newest[newer].drop(columns="bucket"), at[newer]
    old = [np.append(column, None)[at] for column in known]
    labelled = changes[list(LABELS)].notna().all(axis=1)
    counted = [changes[name].astype(object).where(labelled, None) for name in ("created_at", "_true_root_cause")]
    for i, column in enumerate((changes["review_id"], changes["feed_offset"], *counted)):
        values = column.to_numpy(object)
        known[i][at[at >= 0]] = values[at >= 0]
        known[i] = np.append(known[i], values[at < 0])
    state.update(tuple(column.tolist() for column in known))
    # columns of Python objects that are all None take long to put together
    yield changes.assign(old_created_at=pd.array(old[2], "Int64"), old_root_cause=pd.array(old[3], "string"))


def version_changes(feed: DataFrame, columns: tuple[str, ...] = FEED_COLUMNS) -> DataFrame:
    """The new current version of every review that a micro-batch changes, as a stream.

    ``old_created_at`` and ``old_root_cause`` are those of the version before; null if there
    was none or if it lacked a label and so didn't count. Late deliveries that are older than
    the current version change nothing. ``columns`` are those of the new version to pass on,
    which must include the id, the offset, the time and the labels.
    """
    ship_package(feed.sparkSession)
    # whole seconds since 1970, since pandas has no room for every date
    seconds = F.expr("timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', created_at)")
    rows = ingest_feed(feed).select(*columns).withColumns({"created_at": seconds, "bucket": F.pmod(F.xxhash64("review_id"), F.lit(STATE_GROUPS))})
    schema = T.StructType([*[VERSION_SCHEMA[c] for c in columns], *OLD_SCHEMA])
    changes = rows.groupBy("bucket").applyInPandasWithState(_newer_versions, schema, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)
    return changes.withColumns({c: F.expr(f"timestampadd(SECOND, {c}, TIMESTAMP_NTZ '1970-01-01 00:00:00')") for c in ("created_at", "old_created_at")})


def _run(changes: DataFrame, handler: Callable[[DataFrame, int], None], state_dir: str, available_now: bool):
    writer = changes.writeStream.outputMode("update").foreachBatch(handler).option("checkpointLocation", f"{state_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _last_batch(spark: SparkSession, folder: str, before: int | None = None) -> int | None:
    """The latest batch whose folder was written to its end; a crash leaves others behind."""
    ids = [int(n.split("=", 1)[1]) for n in storage.list_names(spark, folder) if n.startswith("batch_id=")]
    newest_first = sorted((i for i in ids if before is None or i < before), reverse=True)
    return next((i for i in newest_first if storage.path_exists(spark, f"{folder}/batch_id={i}/_SUCCESS")), None)


def _published(spark: SparkSession, folder: str, otherwise: DataFrame, before: int | None = None) -> DataFrame:
    """What ``folder`` holds after its latest completed batch, ``otherwise`` while there is none."""
    last = _last_batch(spark, folder, before)
    return otherwise if last is None else spark.read.schema(otherwise.schema).parquet(f"{folder}/batch_id={last}")


def _labelled() -> Column:
    return reduce(lambda a, b: a & b, [F.col(label).isNotNull() for label in LABELS])


# ------------------------------------------------------------------ ingest, tag, upsert, alert


def quarantine_stream(feed: DataFrame, state_dir: str, available_now: bool = True):
    """Append the feed's invalid rows, with their reasons, to ``<state>/quarantine``."""
    writer = feed_quarantine(feed).writeStream.format("parquet").option("path", f"{state_dir}/quarantine")
    writer = writer.option("checkpointLocation", f"{state_dir}/quarantine-checkpoint")
    query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
    if available_now:
        query.awaitTermination()
    return query


def stream_ingest_alerts(
    spark: SparkSession,
    feed: DataFrame,
    base_feedback: DataFrame,
    base_tags: DataFrame,
    catalog: DataFrame,
    state_dir: str,
    as_of: str | dt.datetime,
    available_now: bool = True,
):
    """Per micro-batch: quarantine, tag offline, upsert, republish spike alerts.

    The alerts come from counts per cause and day. They are taken from the base tables once;
    after that each micro-batch moves only the reviews it changes, from their old day and
    cause to their new ones. A review without labels counts as it does in the base tables.
    The upserted rows are stored per batch; :func:`current_warehouse` shows them in the tables.

    Returns the streaming query (already finished when ``available_now``).
    """
    quarantine_stream(feed, state_dir, available_now)
    base = enrich.enriched_feedback(base_feedback, base_tags)
    counted = storage.materialize(anomalies.recent_rows(base, as_of).select("review_id", "created_at", "root_cause"), "base-counted")
    counts = storage.materialize(anomalies.group_day_counts(counted, as_of), "base-counts")

    def handle(changes: DataFrame, batch_id: int) -> None:
        upserts = f"{state_dir}/upserts/batch_id={batch_id}"
        changes.write.mode("overwrite").parquet(upserts)
        changes = spark.read.schema(CHANGE_SCHEMA).parquet(upserts)
        given = counted.select("review_id", F.struct("created_at", "root_cause").alias("given"))
        both = changes.join(given, "review_id", "left")
        old = F.when(F.col("old_created_at").isNotNull(), F.struct(F.col("old_created_at").alias("created_at"), F.col("old_root_cause").alias("root_cause")))
        new = F.when(_labelled(), F.struct("created_at", F.col("_true_root_cause").alias("root_cause")))
        moves = F.array(*[F.struct(F.coalesce(at, "given").alias("at"), F.lit(n).alias("sign")) for at, n in ((old, -1), (new, 1))])
        moved = both.select(F.explode(moves).alias("move")).where("move.at IS NOT NULL").select("move.at.*", "move.sign")
        deltas = [anomalies.group_day_counts(moved.where(F.col("sign") == n), as_of).selectExpr("root_cause", "day", f"{n} * n AS n", f"{n} * n_recent AS n_recent") for n in (-1, 1)]
        before = _published(spark, f"{state_dir}/counts", counts, before=batch_id)
        after = reduce(DataFrame.unionByName, [before, *deltas]).groupBy("root_cause", "day").agg(F.sum("n").alias("n"), F.sum("n_recent").alias("n_recent"))
        after.where("n <> 0").write.mode("overwrite").parquet(f"{state_dir}/counts/batch_id={batch_id}")
        scored = anomalies.score_day_counts(spark.read.schema(counts.schema).parquet(f"{state_dir}/counts/batch_id={batch_id}"), as_of)
        scored.drop("_z").write.mode("overwrite").parquet(f"{state_dir}/alerts/batch_id={batch_id}")

    return _run(version_changes(feed), handle, state_dir, available_now)


def published_alerts(spark: SparkSession, state_dir: str, before_any: DataFrame | None = None) -> DataFrame:
    """The alerts published after the latest completed micro-batch.

    ``before_any`` is returned while no micro-batch has completed (for example the
    detector over the base tables); without it that case is an error.
    """
    last = _last_batch(spark, f"{state_dir}/alerts")
    if last is None:
        if before_any is not None:
            return before_any
        raise FileNotFoundError(f"no alerts published under {state_dir}")
    return spark.read.parquet(f"{state_dir}/alerts/batch_id={last}")


def current_warehouse(
    spark: SparkSession, state_dir: str, base_feedback: DataFrame, base_tags: DataFrame, catalog: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """(feedback, feedback_tags) with the versions that :func:`stream_ingest_alerts` has upserted so far."""
    feedback, tags = base_feedback, base_tags
    if _last_batch(spark, f"{state_dir}/upserts") is None:
        return feedback, tags
    stored = spark.read.schema(CHANGE_SCHEMA).option("basePath", f"{state_dir}/upserts").parquet(f"{state_dir}/upserts/batch_id=*")
    newest = stored.groupBy("review_id").agg(F.max_by(F.struct(*FEED_COLUMNS), "feed_offset").alias("version")).select("version.*")
    tagged = tag_offline(newest, catalog, keep=("ingested_at",))
    columns = ("review_id", "created_at", "source", "product", "raw_text")
    feedback = feedback.select(*columns).join(tagged.select("review_id"), "review_id", "left_anti").unionByName(tagged.select(*columns))
    tags = tags.select(*TAG_COLUMNS).join(tagged.select("review_id"), "review_id", "left_anti")
    return feedback, tags.unionByName(tagged.withColumnRenamed("ingested_at", "tagged_at").select(*TAG_COLUMNS))


# ------------------------------------------------------------------ tag upsert


def stream_tag_upsert(
    spark: SparkSession, feed: DataFrame, base_tags: DataFrame, catalog: DataFrame, state_dir: str, available_now: bool = True
):
    """Per micro-batch: tag the changed reviews offline and write the next version of the tag table.

    New tags are stamped with the batch's latest arrival time. A review whose current version
    lacks a label has the tag of ``base_tags`` again, if there is one. Plain Parquet has no
    ``MERGE``, so each version is written whole; versions that this run has replaced are removed.
    """
    folder, written = f"{state_dir}/feedback_tags", []
    base_tags = base_tags.select(*TAG_COLUMNS)

    def handle(changes: DataFrame, batch_id: int) -> None:
        changes = storage.materialize(changes, "tag-changes")
        at = F.lit(changes.agg(F.max("ingested_at")).first()[0]).cast("timestamp_ntz")
        tagged = tag_offline(changes, catalog, columns=TAG_COLUMNS[:-1]).withColumn("tagged_at", at)
        untagged = changes.where(~_labelled()).select("review_id")
        kept = _published(spark, folder, base_tags, before=batch_id).join(changes.select("review_id"), "review_id", "left_anti")
        given = base_tags.join(untagged, "review_id", "left_semi")
        kept.unionByName(given).unionByName(tagged).write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
        written.append(batch_id)
        # the one before is what this batch would start from if it had to run again
        while len(written) > 2:
            storage.remove_own_dir(spark, f"{folder}/batch_id={written.pop(0)}")

    return _run(version_changes(feed, ("feed_offset", "review_id", "created_at", *LABELS, "ingested_at")), handle, state_dir, available_now)


def upserted_tags(spark: SparkSession, state_dir: str, base_tags: DataFrame) -> DataFrame:
    """feedback_tags after the latest completed micro-batch."""
    return _published(spark, f"{state_dir}/feedback_tags", base_tags.select(*TAG_COLUMNS))


# ------------------------------------------------------------------ daily counts

DAILY_SCHEMA = "day date, root_cause string, n long"


def stream_daily_volume(spark: SparkSession, feed: DataFrame, state_dir: str, available_now: bool = True):
    """Keep counts per (day, root cause) of current labelled versions.

    Each changed review is taken from its old day and cause (-1) and added to its new ones
    (+1); these changes update the previous batch's counts, a table of days x causes rows. A
    late row lands in its own day; no row is dropped for lateness.
    """

    def handle(changes: DataFrame, batch_id: int) -> None:
        old = F.when(F.col("old_created_at").isNotNull(), F.struct(F.to_date("old_created_at").alias("day"), F.col("old_root_cause").alias("root_cause"), F.lit(-1).alias("n")))
        new = F.when(_labelled(), F.struct(F.to_date("created_at").alias("day"), F.col("_true_root_cause").alias("root_cause"), F.lit(1).alias("n")))
        moves = changes.select(F.explode(F.array(old, new)).alias("move")).where("move IS NOT NULL").select("move.*")
        before = _published(spark, f"{state_dir}/daily", spark.createDataFrame([], DAILY_SCHEMA), before=batch_id)
        counts = before.unionByName(moves).groupBy("day", "root_cause").agg(F.sum("n").cast("long").alias("n"))
        counts.where("n <> 0").write.mode("overwrite").parquet(f"{state_dir}/daily/batch_id={batch_id}")

    return _run(version_changes(feed, ("feed_offset", "review_id", "created_at", *LABELS)), handle, state_dir, available_now)


def published_daily_volume(spark: SparkSession, state_dir: str) -> DataFrame:
    """The counts after the latest completed micro-batch."""
    return _published(spark, f"{state_dir}/daily", spark.createDataFrame([], DAILY_SCHEMA))
