"""Intermediate tables are removed when the step that needed them is over."""

from __future__ import annotations

import os

from voxtally.sources.storage import intermediates_removed, materialize


def folder_of(table) -> str:
    return table.inputFiles()[0].removeprefix("file://").split("/data/")[0]


def test_only_kept_tables_outlive_a_step(spark):
    before = materialize(spark.range(3), "before")
    with intermediates_removed(spark):
        needed = materialize(spark.range(5), "needed")
        gone = folder_of(needed)
        result = materialize(needed.selectExpr("id + 1 AS id"), "result", keep=True)
        assert os.path.isdir(gone)
    assert not os.path.exists(gone)
    assert result.count() == 5 and before.count() == 3
