"""The command line runs a job over a folder of tables."""

from __future__ import annotations

from tests.conftest import tables_dir
from voxtally.__main__ import job_names, main


def test_every_job_is_offered():
    names = job_names()
    assert {"detect_anomalies", "feedback_end_to_end", "stream_ingest_alerts", "tag_live"} <= set(names)
    assert not any(n.startswith("_") for n in names)


def test_cli_prints_a_result(spark, capsys):
    main(["top_pain", tables_dir("sf0.001"), "--show", "3"])
    out = capsys.readouterr().out
    assert "pain_score" in out and "rank" in out
    assert spark.range(1).count() == 1


def test_cli_prints_whole_values_on_request(spark, capsys):
    main(["build_prompts", tables_dir("sf0.001"), "--show", "1"])
    assert "Allowed values of urgency" not in capsys.readouterr().out
    main(["build_prompts", tables_dir("sf0.001"), "--show", "1", "--full-width"])
    assert "Allowed values of urgency" in capsys.readouterr().out
