"""The command line runs a job end to end against a table folder."""

from __future__ import annotations

from parishflow.__main__ import main, parser


def test_parser_knows_every_job():
    calls = {
        "daily-etl": ["--target", "t"],
        "backfill": ["--output", "o"],
        "restate": ["--target", "t", "--start", "2024-01-01", "--end", "2024-01-31"],
        "gap-fill": ["--target", "t", "--start", "2024-01-01", "--end", "2024-01-31"],
        "export": ["--output", "o"],
        "train": ["--model-store", "m", "--registry", "r"],
        "retrain": ["--model-store", "m", "--registry", "r"],
        "recommend": ["--model-store", "m", "--registry", "r", "--audit", "a", "--quarantine", "q", "--output", "o"],
        "drift": ["--baseline-start", "2023-01-01"],
        "stream": ["--source", "s", "--model-store", "m", "--registry", "r", "--output", "o", "--quarantine", "q",
                   "--audit", "a", "--checkpoint", "c"],
    }
    for job, extra in calls.items():
        assert parser().parse_args(["--tables", "x", job, *extra]).job == job


def test_export_job(spark, sf0001, tmp_out):
    assert main(["--tables", sf0001, "export", "--output", f"{tmp_out}/export"]) == 0
    written = spark.read.option("header", True).csv(f"{tmp_out}/export")
    assert "etiqueta" in written.columns
