"""Command-line interface for the collector, the cleaning stream, history maintenance and reports."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from skyledger.jobs import all_jobs
from skyledger.operators.calls import RateLimit
from skyledger.plans.collection.sweep import PublishMode, run_collector
from skyledger.plans.history import maintenance
from skyledger.session import build_session
from skyledger.sources.catalog import read_catalog
from skyledger.sources.provider import HttpTransport
from skyledger.sources.topics import topic_at
from skyledger.streaming.archive import archive_table, start_archiving
from skyledger.streaming.cleaning import start_cleaning
from skyledger.streaming.run import StreamRun

_TOPIC_ARG_OPTIONS = {
    "type": topic_at,
    "required": True,
    "metavar": "TOPIC",
    "help": "kafka://SERVERS/NAME, jsonl:DIR or DIR",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    options = _build_parser().parse_args(argv)
    return options.handler(options) or 0


def _list_jobs(options: argparse.Namespace) -> None:
    """List the jobs available to `run`."""
    for name, job in sorted(all_jobs().items()):
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    """Run a job over a folder of input tables, and store or preview its result."""
    result = all_jobs()[options.job](_get_session(options), options.data)
    if options.output:
        result.write.save(options.output, format=options.format)
    else:
        result.show()


def _sweep(options: argparse.Namespace) -> int:
    """Call the provider once for every catalog entry and publish the envelopes."""
    catalog = read_catalog(
        _get_session(options), options.catalog, options.catalog_format
    )
    rate_limit = RateLimit(options.seconds_per_call, options.callers, options.timeout)
    transport = HttpTransport(options.key_variable)
    report = run_collector(
        catalog,
        options.endpoint,
        transport,
        options.staging,
        options.sink,
        options.mode,
        rate_limit,
        options.replies,
    )
    if report.failed_count:
        report.failed_calls.groupBy("failure", "status", "error").count().show(
            truncate=False
        )
    return 0 if report.published else 1


def _clean(options: argparse.Namespace) -> None:
    """Stream raw messages to cleaned messages."""
    query = start_cleaning(
        _get_session(options),
        options.source,
        options.sink,
        _build_stream_run(options),
        options.start,
    )
    query.awaitTermination()


def _archive(options: argparse.Namespace) -> None:
    """Stream cleaned messages into an append-only table."""
    start_archiving(
        _get_session(options),
        options.source,
        options.archive,
        _build_stream_run(options),
    ).awaitTermination()


def _compact(options: argparse.Namespace) -> None:
    """Compact an archive into a history table with one row per reading."""
    archive_df = archive_table(options.archive).read(_get_session(options))
    if archive_df.isEmpty():
        raise SystemExit(
            f"{options.archive} holds no archived observations, so the history is left as it is."
        )
    maintenance.write_compacted(archive_df, options.history)


def _merge(options: argparse.Namespace) -> None:
    """Upsert raw messages into a history table."""
    table = maintenance.history_table(options.history)
    maintenance.merge_messages(table, options.source.read(_get_session(options)))


def _backfill(options: argparse.Namespace) -> None:
    """Overwrite a date range in a history table by reprocessing raw messages."""
    table = maintenance.history_table(options.history)
    maintenance.backfill_dates(
        table, options.source.read(_get_session(options)), options.first, options.last
    )


def _list_obsolete(options: argparse.Namespace) -> None:
    """List the folders of a history table that have been replaced and can be removed."""
    for folder in maintenance.history_table(options.history).obsolete_folders(
        _get_session(options)
    ):
        print(folder)


def _get_session(options: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(
        f"skyledger-{options.command}", options.local_cores
    )


def _build_stream_run(options: argparse.Namespace) -> StreamRun:
    return StreamRun(options.checkpoint, options.until_drained, options.interval)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skyledger", description="Collect, clean and analyse weather observations."
    )
    parser.add_argument(
        "--local-cores", type=int, metavar="N", help="run on N cores of this machine"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, is_streaming: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        if is_streaming:
            subparser.add_argument(
                "--checkpoint",
                required=True,
                help="durable folder; give it again to resume",
            )
            subparser.add_argument(
                "--until-drained",
                action="store_true",
                help="stop at the end of the available input",
            )
            subparser.add_argument(
                "--interval",
                default=StreamRun.interval,
                help="time between micro-batches",
            )
        return subparser

    add_command("list", _list_jobs)

    run = add_command("run", _run_job)
    run.add_argument("job", choices=sorted(all_jobs()), metavar="JOB")
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument(
        "--output",
        help="new folder for the result; without it the first rows are shown",
    )
    run.add_argument("--format", default="parquet")

    sweep = add_command("sweep", _sweep)
    sweep.add_argument("--catalog", required=True, help="entries of name, lat and lon")
    sweep.add_argument("--catalog-format", default="parquet")
    sweep.add_argument(
        "--endpoint", required=True, help="URL of the provider's current conditions"
    )
    sweep.add_argument(
        "--key-variable",
        default=HttpTransport.key_variable,
        help="variable that holds the access key",
    )
    sweep.add_argument("--staging", required=True, help="new folder for the replies")
    sweep.add_argument(
        "--replies", help="table of stored replies to which the calls are appended"
    )
    sweep.add_argument("--sink", **_TOPIC_ARG_OPTIONS)
    sweep.add_argument(
        "--mode",
        type=PublishMode,
        choices=list(PublishMode),
        default=PublishMode.STRICT,
    )
    sweep.add_argument(
        "--seconds-per-call", type=float, default=RateLimit.seconds_per_call
    )
    sweep.add_argument(
        "--callers", type=int, help="parallel callers that share the rate"
    )
    sweep.add_argument("--timeout", type=float, default=RateLimit.timeout_s)

    clean = add_command("clean", _clean, is_streaming=True)
    clean.add_argument("--source", **_TOPIC_ARG_OPTIONS)
    clean.add_argument("--sink", **_TOPIC_ARG_OPTIONS)
    clean.add_argument(
        "--start",
        choices=["earliest", "latest"],
        default="latest",
        help="applies to a first start",
    )

    archive = add_command("archive", _archive, is_streaming=True)
    archive.add_argument("--source", **_TOPIC_ARG_OPTIONS)
    archive.add_argument("--archive", required=True)

    compact = add_command("compact", _compact)
    compact.add_argument("--archive", required=True)
    compact.add_argument("--history", required=True, help="table to create or replace")

    merge = add_command("merge", _merge)
    backfill = add_command("backfill", _backfill)
    for update_parser in (merge, backfill):
        update_parser.add_argument("--source", **_TOPIC_ARG_OPTIONS)
        update_parser.add_argument("--history", required=True)
    for flag in ("--first", "--last"):
        backfill.add_argument(
            flag, type=date.fromisoformat, required=True, metavar="DATE"
        )

    add_command("obsolete", _list_obsolete).add_argument("--history", required=True)
    return parser
