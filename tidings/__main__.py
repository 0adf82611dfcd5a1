"""Run a named job, or the reply service until it is stopped.

``python -m tidings JOB FOLDER [--out PATH] [--show N] [--master URL]``: ``FOLDER`` holds the input tables
(``<name>.parquet``). Without ``--out`` the first rows are printed; with it the whole result is written as Parquet.

``python -m tidings serve UPDATES HOME [--kafka SERVERS] [--token-variable NAME] [--master URL]``: ``UPDATES`` is the folder
in which Parquet files of bot updates arrive, ``HOME`` the folder in which the service keeps its tables and goes on after a
restart. Without a bot token in the environment variable it only rehearses and sends nothing. Ctrl-C or SIGTERM stops it.
"""

from __future__ import annotations

import argparse
import inspect
import os
import signal
import sys
from functools import partial

from tidings.plans import dashboard, discovery, index_reports, message_log, model, replies, streams
from tidings.operators.summarize import default_summarizer
from tidings.schemas import BOT_UPDATE_SCHEMA
from tidings.session import build_session
from tidings.sinks.replies import BotApiSender, DryRunSender
from tidings.sources.message_log import kafka_options
from tidings.sources.tables import stream_table
from tidings.streaming.service import ReplyService

PLAN_MODULES = (dashboard, discovery, index_reports, message_log, model, replies, streams)


def available_jobs() -> dict:
    """Every public function of the plan modules that takes ``(spark, base_dir)``."""
    jobs = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]:
                jobs[name] = fn
    return jobs


def serve(argv: list[str]) -> None:
    parser = argparse.ArgumentParser(prog="python -m tidings serve", description="Answer messages until stopped.")
    parser.add_argument("updates", help="folder in which Parquet files of bot updates arrive")
    parser.add_argument("home", help="folder of the service on shared storage")
    parser.add_argument("--kafka", help="bootstrap servers of the message topic; a folder under HOME is used without them")
    parser.add_argument("--token-variable", default="BOT_TOKEN", help="environment variable with the bot's token")
    parser.add_argument("--master", help="Spark master URL; omit to use the environment's")
    args = parser.parse_args(argv)
    token = os.environ.get(args.token_variable)
    spark = build_session("tidings-serve", master=args.master)
    service = ReplyService(
        stream_table(spark, args.updates, BOT_UPDATE_SCHEMA),
        args.home,
        default_summarizer(),
        partial(BotApiSender, token) if token else DryRunSender,
        kafka=kafka_options(args.kafka) if args.kafka else None,
    )
    signal.signal(signal.SIGTERM, signal.default_int_handler)
    try:
        service.run()
    except KeyboardInterrupt:
        print("stopping after the current round", file=sys.stderr)
    finally:
        service.stop()


def main(argv: list[str] | None = None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["serve"]:
        return serve(argv[1:])
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m tidings", description="Run a named tidings job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("folder", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result to this new folder as Parquet instead of printing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master URL; omit to use the environment's")
    args = parser.parse_args(argv)
    spark = build_session(f"tidings-{args.job}", master=args.master)
    result = jobs[args.job](spark, args.folder)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
