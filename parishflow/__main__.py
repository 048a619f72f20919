"""Command line for the scheduled jobs: ``spark-submit -m parishflow <job> …`` or ``python -m parishflow <job> …``.

Every job reads the tables under ``--tables`` and writes only where it is told
to.  Spark settings come from spark-submit / the cluster; ``--master`` is for
running locally.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from .session import build_session


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _time(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="parishflow", description=__doc__.splitlines()[0])
    p.add_argument("--tables", required=True, help="folder holding one Parquet table per name")
    p.add_argument("--master", default=None, help="Spark master when not run by spark-submit, e.g. local[8]")
    jobs = p.add_subparsers(dest="job", required=True)

    j = jobs.add_parser("daily-etl", help="compute the day's parish features and upsert them")
    j.add_argument("--target", required=True, help="stored feature table folder (partitioned by fecha)")
    j.add_argument("--date", type=_date, default=None)
    j.add_argument("--run-time", type=_time, default=None)

    j = jobs.add_parser("backfill", help="features for every day of a range, written by date")
    j.add_argument("--output", required=True)
    j.add_argument("--start", type=_date, default=None)
    j.add_argument("--end", type=_date, default=None)

    j = jobs.add_parser("restate", help="recompute a range point-in-time and upsert it")
    j.add_argument("--target", required=True)
    j.add_argument("--start", type=_date, required=True)
    j.add_argument("--end", type=_date, required=True)

    j = jobs.add_parser("gap-fill", help="insert the parish-days missing from the stored table")
    j.add_argument("--target", required=True)
    j.add_argument("--start", type=_date, required=True)
    j.add_argument("--end", type=_date, required=True)

    j = jobs.add_parser("export", help="write the complete labelled rows as CSV")
    j.add_argument("--output", required=True)

    j = jobs.add_parser("train", help="train, evaluate, save and register the tree")
    j.add_argument("--model-store", required=True)
    j.add_argument("--registry", required=True)

    j = jobs.add_parser("retrain", help="retrain on a random holdout and publish a new version")
    j.add_argument("--model-store", required=True)
    j.add_argument("--registry", required=True)

    j = jobs.add_parser("recommend", help="validate, score and audit every scoring request")
    j.add_argument("--model-store", required=True)
    j.add_argument("--registry", required=True)
    j.add_argument("--audit", required=True)
    j.add_argument("--quarantine", required=True)
    j.add_argument("--output", required=True)

    j = jobs.add_parser("stream", help="run the scoring service as a stream until stopped")
    j.add_argument("--source", required=True, help="folder where request files arrive")
    j.add_argument("--model-store", required=True)
    j.add_argument("--registry", required=True)
    j.add_argument("--output", required=True)
    j.add_argument("--quarantine", required=True)
    j.add_argument("--audit", required=True)
    j.add_argument("--checkpoint", required=True)
    j.add_argument("--every", default="30 seconds", help="trigger interval")
    j.add_argument("--files-per-trigger", type=int, default=None)

    j = jobs.add_parser("drift", help="KS drift check between two periods")
    for name in ["--baseline-start", "--baseline-end", "--current-start", "--current-end"]:
        j.add_argument(name, type=_date, default=None)
    j.add_argument("--baseline", default=None, help="baseline CSV export (else the stored table)")
    j.add_argument("--stats-output", default=None)
    return p


def main(argv: list[str] | None = None) -> int:
    from .plans import drift, etl, models, scoring, training_data

    args = parser().parse_args(argv)
    spark = build_session(args.master)
    t = args.tables
    if args.job == "daily-etl":
        result = etl.daily_features_etl(spark, t, args.date, args.run_time, args.target)
    elif args.job == "backfill":
        result = training_data.features_backfill(spark, t, args.start, args.end, args.output)
    elif args.job == "restate":
        result = etl.features_restatement(spark, t, args.start, args.end, target=args.target)
    elif args.job == "gap-fill":
        result = etl.features_gap_fill(spark, t, args.start, args.end, target=args.target)
    elif args.job == "export":
        result = training_data.training_dataset_export(spark, t, args.output)
    elif args.job == "train":
        result = models.train_cart_model(spark, t, args.model_store, registry=args.registry)
    elif args.job == "retrain":
        result = models.retrain_and_register(spark, t, args.model_store, args.registry)
    elif args.job == "stream":
        from .streaming.recommend import start_recommend_stream

        query = start_recommend_stream(
            spark, args.source, scoring.registry_model(spark, t, args.model_store, args.registry), None,
            args.output, args.quarantine, args.audit, args.checkpoint,
            files_per_trigger=args.files_per_trigger, available_now=False, processing_time=args.every,
        )
        query.awaitTermination()
        return 0
    elif args.job == "recommend":
        result = scoring.recommend_batch(
            spark, t, args.model_store, registry=args.registry, audit=args.audit, quarantine=args.quarantine
        )
        result.write.mode("overwrite").parquet(args.output)
        result = spark.read.parquet(args.output)
    else:
        result = drift.drift_monitor(
            spark, t, args.baseline_start, args.baseline_end, args.current_start, args.current_end,
            baseline=args.baseline, stats_output=args.stats_output,
        )
    result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
