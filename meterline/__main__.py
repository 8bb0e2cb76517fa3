"""Command line for running the jobs with ``spark-submit`` (or ``python -m meterline``).

    spark-submit --py-files meterline.zip meterline/__main__.py hourly \\
        --archive /data/archive --users /data/users --tables /out/hourly \\
        --history /out/history --hour 2026-02-25T15:30:00+01:00

Subcommands: ``hourly`` (one or more hours, or all with ``--all``),
``load-users``, ``antenna-hour``, ``live`` (the streaming job, from Kafka or a
folder of record files) and ``report`` (any report of a table folder, written
to Parquet). JDBC settings come from ``--jdbc-url`` and the environment
variables ``METERLINE_JDBC_USER`` and ``METERLINE_JDBC_PASSWORD``, so that no
password appears in a process listing.
"""

from __future__ import annotations

import argparse
import os
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession


def _jdbc_options() -> dict[str, str]:
    opts = {}
    if os.environ.get("METERLINE_JDBC_USER"):
        opts["user"] = os.environ["METERLINE_JDBC_USER"]
    if os.environ.get("METERLINE_JDBC_PASSWORD"):
        opts["password"] = os.environ["METERLINE_JDBC_PASSWORD"]
    return opts


def _reports() -> dict:
    """Reports the ``report`` subcommand can write, by name."""
    from meterline.plans import antenna_reports as ar
    from meterline.plans import customer_load as cl
    from meterline.plans import full_flow as ff
    from meterline.plans import hourly_job as hj
    from meterline.plans import live_reports as lr
    from meterline.plans import record_reports as rr
    from meterline.plans import usage_reports as ur

    functions = [
        ur.enrich_usage, ur.bytes_by_app_hourly, ur.bytes_by_antenna_hourly, ur.bytes_by_email_hourly,
        ur.quota_verdict_hourly, ur.quota_exceeders_hourly, ur.hourly_rollup_consistency,
        ur.archive_hour_scan, ur.archive_null_partition_rows, ur.hot_users_by_share,
        ur.quota_verdict_rolling_hourly, lr.stream_quota_verdict_rolling_hourly,
        ur.archive_files_per_hour,
        rr.decode_usage_messages, rr.undecodable_usage_messages, rr.record_lateness_by_hour,
        cl.user_id_conflicts_report, cl.user_metadata_load,
        ar.antenna_errors_by_model_hourly, ar.antenna_errors_by_model_hourly_exact,
        ar.antenna_status_percent_hourly, ar.antenna_status_hourly_job, ar.antenna_traffic_by_model_hourly,
        hj.compact_archive_history, hj.hourly_batch_job, hj.hourly_batch_backfill,
        lr.stream_enrich_usage, lr.stream_bytes_by_app_5min, lr.stream_bytes_by_antenna_1min,
        lr.stream_bytes_by_email_1min, lr.stream_quota_verdict_1min, lr.stream_quota_verdict_hourly,
        lr.stream_bytes_by_antenna_5min, lr.stream_bytes_by_email_5min, lr.stream_quota_exceeders_1min,
        lr.stream_usage_job, lr.archive_ingest_stream, lr.stream_batch_reconciliation,
        lr.stream_late_rows_dropped, ff.stream_to_hourly_rollups,
    ]
    return {f.__name__: f for f in functions}


def _add_users(parser: argparse.ArgumentParser) -> None:
    users = parser.add_mutually_exclusive_group(required=True)
    users.add_argument("--users", help="Parquet customer table")
    users.add_argument("--users-table", help="customer table of the database at --jdbc-url")


def _users(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """The customer table of the database, if that is asked for."""
    if not args.users_table:
        return None
    from meterline.sources.jdbc import read_jdbc

    return read_jdbc(spark, args.jdbc_url, args.users_table, _jdbc_options())


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="meterline")
    sub = parser.add_subparsers(dest="command", required=True)

    hourly = sub.add_parser("hourly", help="run the hourly job over archived hours")
    hourly.add_argument("--archive", required=True)
    _add_users(hourly)
    hourly.add_argument("--tables", required=True)
    hourly.add_argument("--history", required=True)
    hourly.add_argument("--hour", action="append", help="instant with any UTC offset; repeatable")
    hourly.add_argument("--all", action="store_true", help="every archived hour")
    hourly.add_argument("--files-per-hour", type=int, default=1)
    hourly.add_argument("--jdbc-url")

    load = sub.add_parser("load-users", help="load the customer table, one row per id")
    load.add_argument("--source", required=True)
    load.add_argument("--target")
    load.add_argument("--conflicts")
    load.add_argument("--jdbc-url")
    load.add_argument("--jdbc-table")

    antenna = sub.add_parser("antenna-hour", help="antenna errors and status shares per archived hour")
    antenna.add_argument("--status", required=True)
    antenna.add_argument("--antennas", required=True)
    antenna.add_argument("--tables", required=True)
    antenna.add_argument("--hour", action="append", help="instant with any UTC offset; repeatable")
    antenna.add_argument("--all", action="store_true", help="every archived hour")

    live = sub.add_parser("live", help="run the live job until stopped")
    live.add_argument("--root", required=True, help="folder of result tables, archive and checkpoints")
    _add_users(live)
    src = live.add_mutually_exclusive_group(required=True)
    src.add_argument("--kafka", help="bootstrap servers")
    src.add_argument("--records", help="folder of record files")
    live.add_argument("--topic", default="usage-events")
    live.add_argument("--max-offsets-per-trigger")
    live.add_argument("--trigger", default="1 minute")
    live.add_argument("--rocksdb", action="store_true")
    live.add_argument("--topic-fed", action="store_true", help="rollups read the topic, not the archive")
    live.add_argument("--once", action="store_true", help="process what is there, then stop")
    live.add_argument("--console", action="store_true", help="also print each closed window")
    live.add_argument("--hourly", action="store_true", help="instead of live rollups, run the hourly job as hours close")
    live.add_argument("--jdbc-url")

    report = sub.add_parser("report", help="write one report of a table folder to Parquet")
    report.add_argument("name")
    report.add_argument("--tables", required=True)
    report.add_argument("--out", required=True, help="folder to make; it must not exist yet")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"meterline-{args.command}").getOrCreate()

    if args.command == "hourly":
        from meterline.plans.hourly_job import run_hourly_batch
        from meterline.sources.archive import read_archive

        if not args.all and not args.hour:
            parser.error("give --hour or --all")
        run_hourly_batch(
            read_archive(spark, args.archive),
            _users(spark, args) or spark.read.parquet(args.users),
            args.tables,
            args.history,
            hours=None if args.all else args.hour,
            files_per_hour=args.files_per_hour,
            jdbc_url=args.jdbc_url,
            jdbc_options=_jdbc_options(),
        )
    elif args.command == "load-users":
        from meterline.plans.customer_load import load_users

        load_users(
            spark.read.parquet(args.source),
            target_path=args.target,
            conflicts_path=args.conflicts,
            jdbc_url=args.jdbc_url,
            jdbc_table=args.jdbc_table,
            jdbc_options=_jdbc_options(),
        )
    elif args.command == "antenna-hour":
        from meterline.plans.antenna_reports import run_antenna_status_hours

        if not args.all and not args.hour:
            parser.error("give --hour or --all")
        run_antenna_status_hours(
            spark.read.parquet(args.status),
            spark.read.parquet(args.antennas),
            args.tables,
            None if args.all else args.hour,
        )
    elif args.command == "live":
        from meterline.sources.messages import file_message_stream, kafka_message_stream
        from meterline.plans.full_flow import start_full_flow
        from meterline.sources.users import follow_users, read_live_users
        from meterline.streaming.live_job import ROCKSDB_STATE_STORE, start_live_job
        from meterline.streaming.runner import await_all

        if args.kafka:
            options = {}
            if args.max_offsets_per_trigger:
                options["maxOffsetsPerTrigger"] = args.max_offsets_per_trigger
            messages = kafka_message_stream(spark, args.kafka, args.topic, options)
        else:
            messages = file_message_stream(spark, args.records)
        database_users = _users(spark, args)
        users = database_users or read_live_users(spark, args.users)
        with nullcontext() if database_users else follow_users(spark, args.users):
            if args.hourly:
                await_all(start_full_flow(messages, users, args.root, args.trigger))
                return
            await_all(
                start_live_job(
                    messages,
                    users,
                    args.root,
                    available_now=args.once,
                    processing_time=None if args.once else args.trigger,
                    jdbc_url=args.jdbc_url,
                    jdbc_options=_jdbc_options(),
                    console=args.console,
                    state_store_provider=ROCKSDB_STATE_STORE if args.rocksdb else None,
                    archive_fed=not args.topic_fed,
                )
            )
    elif args.command == "report":
        reports = _reports()
        if args.name not in reports:
            parser.error(f"unknown report {args.name}; known: {', '.join(sorted(reports))}")
        reports[args.name](spark, args.tables).write.parquet(args.out)


if __name__ == "__main__":
    main()
