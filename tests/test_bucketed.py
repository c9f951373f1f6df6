"""Bucketed warehouse tables: same enriched rows, and a join plan without shuffles."""

from __future__ import annotations

import uuid
from tests.conftest import tables_dir
from voxtally.plans import jobs
from voxtally.sources import bucketed, tables
from voxtally.sources.storage import new_run_dir

FOLDER = tables_dir("sf0.01")


def _large_table_plan(spark, df) -> str:
    """The plan Spark picks when neither side is small enough to broadcast."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_bucketed_tables_can_be_declared_again(spark):
    out = new_run_dir(spark, "bucketed-test")
    first = f"t{uuid.uuid4().hex[:8]}"
    bucketed.write_bucketed(tables.read_feedback(spark, FOLDER), tables.read_tags(spark, FOLDER), out, first, 8)
    again = bucketed.register_bucketed(spark, out, f"t{uuid.uuid4().hex[:8]}", 8)
    e = bucketed.enriched_bucketed(spark, again)
    assert "Exchange" not in _large_table_plan(spark, e)
    assert e.count() == jobs.enriched_feedback(spark, FOLDER).count()
