"""Current versions of fed reviews and their chronological order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxtally.sources.storage import materialize


def latest_feed_rows(valid: DataFrame) -> DataFrame:
    """One row per ``review_id``: the whole valid delivery with the largest ``feed_offset``.

    Rows sharing an offset are byte-identical repeats, so any of them will do.
    ``row_number() = 1`` over the id is planned as a partial top-1 per id before
    the shuffle and a final one after it, so an id re-sent millions of times
    still ships at most one row per map task.
    """
    w = Window.partitionBy("review_id").orderBy(F.desc("feed_offset"))
    return valid.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def chronological_feed(latest: DataFrame) -> DataFrame:
    """Number rows from 1 by ``created_at``, ties by ``review_id`` in binary order."""
    numbered = number_rows(latest.select("review_id", "created_at"), "created_at", "review_id")
    return numbered.select("seq", "review_id", "created_at")


def number_rows(rows: DataFrame, *keys: str) -> DataFrame:
    """Add ``seq``: 1, 2, 3, ... in the order of ``keys``.

    A distributed global numbering (the DataFrame form of ``zipWithIndex``): rows
    are range-partitioned on the keys and sorted within each partition, where
    ``monotonically_increasing_id`` yields the partition and the local position;
    each partition's start is the sum of the earlier partitions' counts. The
    counts table has one row per partition, so it is small and safe to broadcast;
    no task ever sees more than its own range. The rows are written once to the
    shared checkpoint folder, so the sort runs once and the counts and the
    numbering see the same positions even if an executor is lost.
    """
    mid = F.monotonically_increasing_id()
    local = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        "*",
        F.shiftright(mid, 33).alias("_part"),
        mid.bitwiseAND(F.lit((1 << 33) - 1)).alias("_local"),
    )
    local = materialize(local, "numbered")
    counts = sorted(
        (r["_part"], r["_cnt"]) for r in local.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt")).collect()
    )
    starts, running = [], 0
    for part, cnt in counts:
        starts.append((part, running))
        running += cnt
    offsets = rows.sparkSession.createDataFrame(starts, "_part long, _offset long")
    seq = (F.col("_offset") + F.col("_local") + 1).cast("long").alias("seq")
    return local.join(F.broadcast(offsets), "_part").select(*rows.columns, seq)
