"""Command-line entry points: ``python -m keyline.cli <job> --input ... --output ...``.

Batch jobs read record-frame archives (Parquet) and write their tables below
``--output``. Streaming jobs read a folder of record-frame files (``--source``
with ``--glob``) and keep running until stopped unless ``--once`` is given, in
which case they process what is available and exit; their state lives in
``--checkpoint``.
"""

from __future__ import annotations

import argparse

from keyline.session import build_session


def _batch(args, spark) -> None:
    from keyline.plans import balances, colours, profiles, purchases, words

    job = args.job
    if job == "word-count":
        words.run_word_count(spark, args.input, args.output)
    elif job == "favourite-colour":
        colours.run_favourite_colour(spark, args.input, args.output)
    elif job == "bank-balance":
        balances.run_bank_balance(spark, args.input, args.output)
    elif job == "bank-balance-resume":
        balances.run_bank_balance_resume(spark, args.input, args.stored, args.output)
    elif job == "parse-transactions":
        balances.run_parse_transactions(spark, args.input, args.output)
    elif job == "publish-transactions":
        balances.run_publish_transactions(spark, args.input, args.output)
    elif job == "route-transactions":
        balances.run_route_transactions(spark, args.input, args.output)
    elif job == "deduplicate-log":
        balances.run_deduplicate_log_archive(spark, args.input, args.output)
    elif job == "compact-log":
        profiles.run_compact_log(spark, args.input, args.output)
    elif job == "publish-profile-snapshot":
        profiles.run_publish_profile_snapshot(spark, args.input, args.output)
    elif job == "enrich-purchases":
        purchases.run_enrich_purchases(spark, args.input, args.profiles, args.output, args.form)
    elif job == "daily-load":
        _daily_load(args, spark)
    else:
        raise SystemExit(f"unknown job {job}")


def _stream(args, spark) -> None:
    from keyline.sources.logs import read_log_stream
    from keyline.streaming import balances, colours, profiles, words
    from keyline.streaming.common import run

    if args.job == "live-topics":
        _live_topics(args, spark)
        return
    src = read_log_stream(spark, args.source, args.glob, args.max_files)
    once = args.once
    job = args.job
    if job == "word-count-stream":
        queries = [words.start_word_count_stream(src, args.output, args.checkpoint, once)]
    elif job == "bank-balance-stream":
        queries = balances.start_bank_balance_stream(src, args.output, args.checkpoint, once)
    elif job == "balance-updates-stream":
        queries = [balances.start_balance_updates_stream(src, args.output, args.checkpoint, once)]
    elif job == "favourite-colour-stream":
        queries = [colours.start_favourite_colour_stream(src, args.output, args.checkpoint, once)]
    elif job == "profile-table-stream":
        queries = [profiles.start_profile_table_stream(src, args.output, args.checkpoint, once)]
    elif job == "parse-transactions-stream":
        queries = [balances.start_parse_transactions_stream(src, args.output, args.checkpoint, once)]
    else:
        raise SystemExit(f"unknown job {job}")
    for q in queries:
        run(q)


def _live_topics(args, spark) -> None:
    from keyline.sources.topics import ArchiveTopic, KafkaTopic
    from keyline.streaming import applications
    from keyline.streaming.common import run

    if args.kafka:
        names = (*applications.INPUTS, *applications.TABLES, *applications.ENRICHED, applications.REJECTS)
        topics = {name: KafkaTopic(args.kafka, name) for name in names}
    else:
        inputs = {name: ArchiveTopic(f"{args.source}/{name}", args.glob, args.max_files) for name in applications.INPUTS}
        topics = applications.archive_topics(inputs, args.output)
    for query in applications.start_applications(spark, topics, args.checkpoint, args.once, tuple(args.only)):
        run(query)


def _daily_load(args, spark) -> None:
    from keyline.plans import loads
    from keyline.sources.logs import read_log

    print(loads.load_day(spark, args.table, args.day, read_log(spark, args.input), args.output))


BATCH_JOBS = ("word-count", "favourite-colour", "bank-balance", "bank-balance-resume", "parse-transactions",
              "publish-transactions", "route-transactions",
              "deduplicate-log", "compact-log", "publish-profile-snapshot", "enrich-purchases", "daily-load")
STREAM_JOBS = ("word-count-stream", "bank-balance-stream", "balance-updates-stream", "favourite-colour-stream",
               "profile-table-stream", "parse-transactions-stream", "live-topics")
APPLICATIONS = ("words", "colours", "balances", "enrichment", "rejects")


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="keyline")
    p.add_argument("job", choices=BATCH_JOBS + STREAM_JOBS)
    p.add_argument("--input", help="record-frame archive to read (batch jobs)")
    p.add_argument("--output", required=True, help="folder to write results to (daily-load: the stored tables)")
    p.add_argument("--table", choices=("words", "voters", "accounts", "profiles"), help="stored table (daily-load)")
    p.add_argument("--day", help="UTC date of the records in --input, as YYYY-MM-DD (daily-load)")
    p.add_argument("--kafka", help="bootstrap servers to use instead of archive folders (live-topics)")
    p.add_argument("--only", nargs="+", default=APPLICATIONS, choices=APPLICATIONS, help="applications to run (live-topics)")
    p.add_argument("--stored", help="stored balance log (bank-balance-resume)")
    p.add_argument("--profiles", help="profile changelog (enrich-purchases)")
    p.add_argument("--form", default="asof", choices=("asof", "lookup"), help="enrichment form")
    p.add_argument("--source", help="folder of record-frame files (streaming jobs)")
    p.add_argument("--glob", default="*.parquet", help="file name pattern inside --source")
    p.add_argument("--max-files", type=int, default=None, help="files per micro-batch")
    p.add_argument("--checkpoint", help="streaming checkpoint folder (shared storage)")
    p.add_argument("--once", action="store_true", help="process what is available, then stop")
    p.add_argument("--master", default=None)
    args = p.parse_args(argv)
    spark = build_session(args.master, f"keyline-{args.job}")
    if args.job in BATCH_JOBS:
        _batch(args, spark)
    else:
        _stream(args, spark)


if __name__ == "__main__":
    main()
