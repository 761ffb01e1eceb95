"""The command line: `python -m rackpulse <command>`, or `spark-submit rackpulse/__main__.py <command>`."""

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from rackpulse.catalog import discover_queries
from rackpulse.model import (
    CPU_MEM_GROUP,
    DISK,
    FEEDS,
    GROUPS,
    DEFAULT_LIMITS,
    NET,
    DEFAULT_WINDOW,
    Feed,
    Limits,
    SlidingWindow,
)
from rackpulse.plans.ingest.publishing import publish_source
from rackpulse.plans.reports import chains, cpu_mem, net_disk
from rackpulse.plans.reports.quarantine import quarantine_report_inputs
from rackpulse.plans.storage import history
from rackpulse.session import build_session
from rackpulse.sources.archive import SCHEMAS
from rackpulse.sources.csv_files import read_landed_csv, write_csv
from rackpulse.sources.tables import replace_table
from rackpulse.sources.topics import KafkaTopics, open_topics
from rackpulse.streaming import (
    adaptive_limits,
    closed_windows,
    final_alerts,
    landing,
    live_alerts,
    notifications,
    resent,
    resuming,
    sessions,
    status,
    unpaired,
)
from rackpulse.streaming.job import StreamJob

_GROUPS = {group.name: group for group in GROUPS}
_CHAINS = {"cpu-mem": chains.run_cpu_mem_chain, "net-disk": chains.run_net_disk_chain}
_LIMIT_OPTIONS = {
    "cpu_pct": "cpu_limit",
    "mem_pct": "mem_limit",
    "net_in": "net_limit",
    "disk_io": "disk_limit",
}
_WINDOW_OPTIONS = {"size": "window", "slide": "slide"}

# The rule options that each alert family heeds.
_RULE_OPTIONS = {
    "cpu-mem": ("cpu_limit", "mem_limit", "window", "slide"),
    "net-disk": ("net_limit", "disk_limit", "window", "slide"),
}


class _StreamSpec(NamedTuple):
    start: Callable[..., StreamingQuery]
    options: tuple[str, ...] = ()
    finish: Callable[..., None] | None = None


_STREAMS = {
    "cpu-mem-alerts": _StreamSpec(
        live_alerts.start_cpu_mem_alerts, _RULE_OPTIONS["cpu-mem"]
    ),
    "net-disk-alerts": _StreamSpec(
        live_alerts.start_net_disk_alerts, _RULE_OPTIONS["net-disk"]
    ),
    "final-cpu-mem-alerts": _StreamSpec(
        final_alerts.start_final_cpu_mem_alerts,
        _RULE_OPTIONS["cpu-mem"],
        final_alerts.finish_final_cpu_mem_alerts,
    ),
    "final-net-disk-alerts": _StreamSpec(
        final_alerts.start_final_net_disk_alerts,
        _RULE_OPTIONS["net-disk"],
        final_alerts.finish_final_net_disk_alerts,
    ),
    "closed-net-windows": _StreamSpec(
        closed_windows.start_closing_net_windows,
        ("window", "slide"),
        closed_windows.finish_closing_net_windows,
    ),
    "flood-notifications": _StreamSpec(
        notifications.start_flood_notifications, ("net_limit",)
    ),
    "adaptive-limits": _StreamSpec(
        adaptive_limits.start_adaptive_limits,
        finish=adaptive_limits.finish_adaptive_limits,
    ),
    "drop-resent": _StreamSpec(resent.start_dropping_resent),
    "latest-readings": _StreamSpec(status.start_latest_readings),
    "throughput": _StreamSpec(status.start_throughput),
    "sessions": _StreamSpec(sessions.start_sessions),
    "unpaired": _StreamSpec(unpaired.start_unpaired, finish=unpaired.finish_unpaired),
}


def _reject_unsupported_options(args: Namespace, heeded: Sequence[str]) -> None:
    for name in (*_LIMIT_OPTIONS.values(), *_WINDOW_OPTIONS.values()):
        if name not in heeded and getattr(args, name) is not None:
            raise SystemExit(f"this job has no use for --{name.replace('_', '-')}")


def _get_provided_options(args: Namespace, options: Mapping[str, str]) -> dict:
    return {
        field: value
        for field, name in options.items()
        if (value := getattr(args, name)) is not None
    }


def _build_limits(args: Namespace) -> Limits:
    return Limits(**_get_provided_options(args, _LIMIT_OPTIONS))


def _build_window(args: Namespace) -> SlidingWindow:
    return SlidingWindow(**_get_provided_options(args, _WINDOW_OPTIONS))


def _build_stream_job(spark: SparkSession, args: Namespace) -> StreamJob:
    return StreamJob(spark, args.output, args.progress, args.every)


def _await_query(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    except KeyboardInterrupt:
        query.stop()
        raise SystemExit("stopped") from None


def publish(spark: SparkSession, args: Namespace) -> None:
    """Send every row of the wide metrics file to the four topics."""
    topics = open_topics(args.topics)
    done = publish_source(
        spark,
        args.source,
        topics,
        args.quarantine,
        line_breaks_in_cells=args.line_breaks,
    )
    print(f"{done.rows_read} rows read, {done.quarantined} quarantined")


def land(spark: SparkSession, args: Namespace) -> None:
    """Consume one group's topics into headerless CSV."""
    _await_query(
        landing.start_landing(
            open_topics(args.topics, args.batch_limit),
            _build_stream_job(spark, args),
            _GROUPS[args.group],
        )
    )


def resume(spark: SparkSession, args: Namespace) -> None:
    """Deliver the messages that a stopped group had not consumed, given a Parquet table of its commits."""
    commits = spark.read.schema(SCHEMAS["offset_commits"]).parquet(args.commits)
    group = _GROUPS[args.group]
    topics = open_topics(args.topics, args.batch_limit)
    if args.partitions:
        if not isinstance(topics, KafkaTopics):
            raise SystemExit("only a broker has a use for --partitions")
        topics = replace(
            topics,
            starting_offsets=resuming.starting_offsets(commits, group, args.partitions),
        )
    _await_query(
        resuming.start_resuming(topics, _build_stream_job(spark, args), group, commits)
    )


def _run_quarantine(
    spark: SparkSession, args: Namespace, feeds: Sequence[Feed], strict: bool = False
) -> None:
    paths = {feed: getattr(args, feed.name) for feed in feeds}
    done = quarantine_report_inputs(
        spark, paths, args.quarantine, args.line_breaks, args.dated, strict
    )
    for name, used in done.used.items():
        print(f"{name}: {used} rows used, {done.skipped[name]} skipped")


def check_inputs(spark: SparkSession, args: Namespace) -> None:
    """Count and quarantine the landed rows that the two reports skip."""
    _run_quarantine(spark, args, FEEDS, args.strict)


def load_history(spark: SparkSession, args: Namespace) -> None:
    """Add days of a stored message log to a history of dated readings. After a stop, run it again."""
    history.load_history(
        spark.read.schema(SCHEMAS["topic_messages"]).parquet(args.log),
        args.history,
        args.dates,
    )


def cpu_mem_report(spark: SparkSession, args: Namespace) -> None:
    """Write the CPU and memory report from landed CSV."""
    _reject_unsupported_options(args, _RULE_OPTIONS["cpu-mem"])
    paths = (args.cpu, args.mem, args.report)
    cpu_mem.write_cpu_mem_report(
        spark,
        *paths,
        _build_limits(args),
        _build_window(args),
        args.line_breaks,
        args.dated,
    )
    if args.quarantine:
        _run_quarantine(spark, args, CPU_MEM_GROUP.feeds)


def net_disk_report(spark: SparkSession, args: Namespace) -> None:
    """Write the full network and disk report from landed CSV."""
    _reject_unsupported_options(args, _RULE_OPTIONS["net-disk"])
    paths = (args.net, args.disk, args.report, args.quarantine)
    done = net_disk.write_net_disk_report(
        spark, *paths, _build_limits(args), _build_window(args), args.line_breaks
    )
    print(f"{done.quarantined} rows quarantined")


def net_disk_file(spark: SparkSession, args: Namespace) -> None:
    """Write the first rows of the network and disk report as one CSV file."""
    _reject_unsupported_options(args, _RULE_OPTIONS["net-disk"])
    net, disk = read_landed_csv(
        spark, {NET: args.net, DISK: args.disk}, line_breaks_in_cells=args.line_breaks
    )
    done = net_disk.write_capped_report(
        net, disk, args.file, args.rows, _build_limits(args), _build_window(args)
    )
    print(
        f"{min(args.rows, done.rows_before_cap)} of {done.rows_before_cap} rows written"
    )


def chain(spark: SparkSession, args: Namespace) -> None:
    """Publish, land and report in one go. Run it again with the same work folder after a stop."""
    _reject_unsupported_options(args, _RULE_OPTIONS[args.kind])
    _CHAINS[args.kind](
        spark,
        args.source,
        args.work,
        args.report,
        _build_limits(args),
        _build_window(args),
        args.line_breaks,
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run one of the streaming jobs on the topics."""
    (start, options, finish), job = _STREAMS[args.job], _build_stream_job(spark, args)
    _reject_unsupported_options(args, options)
    if args.end_of_log and (args.every or not finish):
        raise SystemExit(
            "--end-of-log is for a job that holds rows back, and that catches up and ends"
        )
    settings = {"limits": _build_limits(args), "window": _build_window(args)}
    accepted = {
        name: value
        for name, value in settings.items()
        if name in inspect.signature(start).parameters
    }
    if not (args.end_of_log and job.is_finished()):
        _await_query(start(open_topics(args.topics, args.batch_limit), job, **accepted))
    if args.end_of_log:
        finish(job, **accepted)


def watch(spark: SparkSession, args: Namespace) -> None:
    """Fold newly landed CSV files into per-minute statistics."""
    _await_query(
        status.start_landed_statistics(
            args.landed, _build_stream_job(spark, args), args.line_breaks
        )
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a query on an archive folder, and store its result or show its first rows."""
    result = discover_queries()[args.name](spark, args.archive)
    if args.parquet:
        replace_table(result, args.parquet)
    elif args.csv:
        write_csv(result, args.csv, header=True)
    else:
        result.show(truncate=40)


def _add_rule_options(parser: ArgumentParser) -> None:
    for field, name in _LIMIT_OPTIONS.items():
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=float,
            help=f"default: {getattr(DEFAULT_LIMITS, field)}",
        )
    for field, name in _WINDOW_OPTIONS.items():
        parser.add_argument(
            f"--{name}",
            type=int,
            help=f"in seconds (default: {getattr(DEFAULT_WINDOW, field)})",
        )


def _add_batch_limit(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--batch-limit",
        type=int,
        help="messages (Kafka) or bytes (folder) to take at a time",
    )


def _add_csv_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--line-breaks",
        action="store_true",
        help="cells may hold line breaks; files are read whole",
    )


def _add_stream_options(parser: ArgumentParser) -> None:
    parser.add_argument("--output", required=True)
    parser.add_argument(
        "--progress", required=True, help="where the job records how far it has come"
    )
    parser.add_argument(
        "--every",
        help='keep running at an interval such as "5 seconds" (default: catch up and end)',
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="rackpulse", epilog="--topics takes a shared folder or kafka://host:port."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, paths: Sequence[str], *option_groups: Callable, **details
    ) -> ArgumentParser:
        own = commands.add_parser(
            run.__name__.replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
            **details,
        )
        own.set_defaults(run=run)
        for name in paths:
            own.add_argument(f"--{name}", required=True)
        for add_options in option_groups:
            add_options(own)
        return own

    report_options = (_add_rule_options, _add_csv_options)
    command(publish, ["source", "topics", "quarantine"], _add_csv_options)
    subscriber_options = (_add_stream_options, _add_batch_limit)
    command(land, ["topics"], *subscriber_options).add_argument(
        "group", choices=_GROUPS
    )
    take_over = command(resume, ["topics", "commits"], *subscriber_options)
    take_over.add_argument("group", choices=_GROUPS)
    take_over.add_argument(
        "--partitions",
        type=int,
        help="per Kafka topic; lets the broker skip what was consumed",
    )
    first_report = command(cpu_mem_report, ["cpu", "mem", "report"], *report_options)
    first_report.add_argument(
        "--quarantine", help="where to list the rows that the report skips"
    )
    check = command(
        check_inputs, [*(feed.name for feed in FEEDS), "quarantine"], _add_csv_options
    )
    check.add_argument(
        "--strict", action="store_true", help="fail on a bad network or disk time"
    )
    for own in (first_report, check):
        own.add_argument(
            "--dated",
            action="store_true",
            help="CPU and memory times may have dates and fractions",
        )
    command(load_history, ["log", "history"]).add_argument(
        "--dates",
        nargs="+",
        type=date.fromisoformat,
        help="the log's days to load, in UTC (default: all)",
    )
    command(net_disk_report, ["net", "disk", "report", "quarantine"], *report_options)
    command(net_disk_file, ["net", "disk", "file"], *report_options).add_argument(
        "--rows", type=int, default=net_disk.ROW_CAP, help="default: %(default)s"
    )
    command(chain, ["source", "work", "report"], *report_options).add_argument(
        "kind", choices=_CHAINS
    )
    live = command(stream, ["topics"], *subscriber_options, _add_rule_options)
    live.add_argument("job", choices=_STREAMS)
    live.add_argument(
        "--end-of-log",
        action="store_true",
        help="no more messages will come; write what is held back",
    )
    command(watch, ["landed"], _add_stream_options, _add_csv_options)

    queries = discover_queries()
    listing = "\n".join(
        f"  {name}\n      {function.__doc__}"
        for name, function in sorted(queries.items())
    )
    ask = command(
        query,
        ["archive"],
        epilog=f"queries:\n{listing}",
        formatter_class=RawDescriptionHelpFormatter,
    )
    ask.add_argument("name", choices=sorted(queries), metavar="name")
    target = ask.add_mutually_exclusive_group()
    target.add_argument("--parquet", metavar="FOLDER")
    target.add_argument("--csv", metavar="FOLDER")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rackpulse").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
