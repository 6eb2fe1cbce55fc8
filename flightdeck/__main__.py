"""Command line: run the batch flow or the live ingest.

    python -m flightdeck batch --landing <folder> --out <folder> [--jdbc-url URL --jdbc-prop key=value ...]
    python -m flightdeck stage <name> --landing <folder> --out <folder>
    python -m flightdeck stream --kafka <servers> --out <table folder> --checkpoint <folder>
    python -m flightdeck stream --files <folder> [--glob <pattern>] --out <table folder> --checkpoint <folder> --once
"""

from __future__ import annotations

import argparse

from flightdeck.plans.batch import STAGE_INPUTS, run_batch, run_stage
from flightdeck.session import build_session
from flightdeck.sources.messages import FileSource, KafkaSource
from flightdeck.sources.warehouse import JdbcSettings
from flightdeck.streaming.ingest import JdbcSink, ParquetSink, run_stream


def _jdbc(args) -> JdbcSettings | None:
    if not args.jdbc_url:
        return None
    props = dict(p.split("=", 1) for p in args.jdbc_prop or [])
    return JdbcSettings(url=args.jdbc_url, properties=props)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="flightdeck")
    sub = parser.add_subparsers(dest="command", required=True)

    b = sub.add_parser("batch", help="inventory, probe, clean, enrich, build and publish marts")
    one = sub.add_parser("stage", help="run one stage of the batch again, from what earlier stages stored")
    one.add_argument("stage", choices=list(STAGE_INPUTS))
    for p in (b, one):
        p.add_argument("--landing", required=True, help="landing folder; each sub-folder is one header layout")
        p.add_argument("--out", required=True, help="output root for all tables")
        p.add_argument("--layout", action="append", help="layout folder (repeatable); default: sub-folders of --landing")
        p.add_argument("--reason-mode", default="argmax", choices=["argmax", "as_written"])

    s = sub.add_parser("stream", help="decode flight event messages into the live status table")
    src = s.add_mutually_exclusive_group(required=True)
    src.add_argument("--kafka", help="Kafka bootstrap servers (topic flight-events)")
    src.add_argument("--files", help="folder of message-record Parquet files")
    s.add_argument("--glob", help="file-name pattern of message files inside --files")
    s.add_argument("--out", help="Parquet table folder for the live table (when no JDBC URL is given)")
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--once", action="store_true", help="process what is available, then stop")
    s.add_argument("--preview", action="store_true", help="print each micro-batch (JDBC sink only)")

    for p in (b, one, s):
        p.add_argument("--jdbc-url")
        p.add_argument("--jdbc-prop", action="append", help="JDBC property key=value (repeatable)")

    args = parser.parse_args(argv)
    spark = build_session()
    if args.command == "batch":
        run_batch(spark, args.landing, args.layout, args.out, jdbc=_jdbc(args), reason_mode=args.reason_mode).show(truncate=False)
        return
    if args.command == "stage":
        rows = run_stage(spark, args.stage, args.landing, args.layout, args.out, jdbc=_jdbc(args), reason_mode=args.reason_mode)
        print(f"{args.stage}: {rows}")
        return
    source = KafkaSource(bootstrap_servers=args.kafka) if args.kafka else FileSource(path=args.files, glob=args.glob)
    jdbc = _jdbc(args)
    if jdbc is None and not args.out:
        parser.error("stream needs --out or --jdbc-url")
    sink = JdbcSink(jdbc) if jdbc else ParquetSink(args.out)
    query = run_stream(spark, source, sink, args.checkpoint, preview=args.preview, available_now=args.once)
    query.awaitTermination()


if __name__ == "__main__":
    main()
