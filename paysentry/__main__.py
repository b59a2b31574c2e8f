"""Command line: run one job over a folder of tables, or the scoring service until it is stopped.

    python -m paysentry list
    python -m paysentry run JOB TABLES_DIR [--param NAME=VALUE ...] [--out PATH] [--master URL]
                        [--checkpoint-dir DIR]
    python -m paysentry serve TABLES_DIR STATE_DIR [--kafka-servers HOST:PORT] [--topic NAME]
                        [--dead-letter-topic NAME] [--master URL]

The result is written as Parquet to ``--out`` when given, otherwise its first
rows are printed.  Parameter values are read as numbers when they look like
numbers, else as text (``--param as_of="2026-03-02 00:10:00"``).
"""

from __future__ import annotations

import argparse
import sys


def _job_table() -> dict:
    from paysentry.plans import jobs
    from paysentry.streaming import awaiting
    from paysentry.streaming import jobs as stream_jobs
    from paysentry.streaming import monitoring as stream_panels
    from paysentry.streaming import service

    found = {}
    for module in (jobs, stream_jobs, awaiting, stream_panels, service):
        for attr in dir(module):
            if attr.endswith("_job") and not attr.startswith("_") and callable(getattr(module, attr)):
                found[attr[: -len("_job")]] = getattr(module, attr)
    return found


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="paysentry")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--param", action="append", default=[], help="NAME=VALUE, repeatable")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--master", help="Spark master URL (default: from the environment)")
    run.add_argument("--checkpoint-dir", help="shared folder for checkpoints when the session has none")
    server = sub.add_parser("serve", help="score incoming payments until interrupted; the next run goes on from there")
    server.add_argument("tables_dir", help="holds labelled_payments and, without Kafka, payment_messages")
    server.add_argument("state_dir", help="shared folder for the model, decisions, dead letters and the stream's place")
    server.add_argument("--kafka-servers", help="read payments from Kafka instead of a folder")
    server.add_argument("--topic", default="payments")
    server.add_argument("--dead-letter-topic", default="payments_dlq")
    server.add_argument("--master", help="Spark master URL (default: from the environment)")
    args = parser.parse_args(argv)
    if args.command == "serve":
        from paysentry.session import build_session
        from paysentry.streaming.service import serve

        spark = build_session(args.master)
        if not spark.sparkContext.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir", None):
            spark.sparkContext.setCheckpointDir(f"{args.state_dir}/work")
        serve(spark, args.tables_dir, args.state_dir, args.kafka_servers, args.topic, args.dead_letter_topic)
        return 0

    table = _job_table()
    if args.command == "list":
        print("\n".join(sorted(table)))
        return 0
    if args.job not in table:
        parser.error(f"unknown job {args.job}; see 'python -m paysentry list'")
    params = {}
    for item in args.param:
        name, _, value = item.partition("=")
        params[name] = _value(value)

    from paysentry.session import build_session

    spark = build_session(args.master)
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = table[args.job](spark, args.tables_dir, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
