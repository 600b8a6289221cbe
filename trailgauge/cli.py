"""Command-line interface: ``python -m trailgauge COMMAND ...``.

Invalid arguments print the usage and exit with status 2 before Spark starts. A job whose input or output fails
validation exits with status 1.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from trailgauge.functions.clock import checked_date
from trailgauge.functions.slots import DEFAULT_SLOTS, TimeSlots
from trailgauge.functions.traffic import DEFAULT_RULES, TrafficRules
from trailgauge.jobs import erasure, learning, movement, network, stores, web
from trailgauge.operators.web.clients import signature_rules
from trailgauge.plans import catalog
from trailgauge.session import get_session, setting
from trailgauge.sources import lines
from trailgauge.sources.access_log import parse_requests
from trailgauge.sources.datasets import (
    SOURCE_CONF_KEY,
    read_agent_rules,
    read_cell_sites,
)
from trailgauge.sources.signals import parse_signals, read_signal_lines
from trailgauge.sources.visits import read_visits
from trailgauge.storage.files import require_absent
from trailgauge.storage.tables import publish_table
from trailgauge.storage.versioned import VersionedTable
from trailgauge.streaming import movement as movement_streams
from trailgauge.streaming import network as network_streams
from trailgauge.streaming import runner
from trailgauge.streaming import web as web_streams

STREAM_JOBS = {
    "web-figures": web_streams.hourly_figures,
    "referrers": web_streams.referrer_counts,
    "web-sessions": web_streams.visitor_sessions,
    "signal-load": network_streams.load_signals,
    "dwell-time": network_streams.dwell_time,
    "last-cells": network_streams.last_cells,
    "cell-load": network_streams.cell_load,
    "movement-model": movement_streams.movement_model,
    "visit-scoring": movement_streams.score_visits,
}


def _as_argparse_type(convert: Callable[[str], Any]) -> Callable[[str], Any]:
    """Wrap ``convert`` so that argparse shows its ``ValueError`` message."""

    def parse(text: str) -> Any:
        try:
            return convert(text)
        except ValueError as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    return parse


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ValueError(f"expected NAME=VALUE, not {text!r}")
    return name, value


ARGUMENTS: dict[str, dict[str, Any]] = {
    "logs": {"help": "folder of access logs"},
    "signals": {"help": "folder of POS and NET files"},
    "visits": {"help": "visit file, or a folder of them"},
    "sites": {"help": "register of cells (Parquet)"},
    "signatures": {"help": "signature list that classifies user agents (Parquet)"},
    "signal_table": {"help": "table that load-signals has filled"},
    "dwell_store": {"help": "store that merge-dwell keeps"},
    "model_store": {"help": "store that merge-model keeps"},
    "imsi": {"nargs": "+", "help": "the subscribers to erase"},
    "input": {"help": "folder of text files"},
    "archive": {"help": "line archive (Parquet)"},
    "data": {"help": "folder of line archives and lookup tables"},
    "table": {"help": "table within a job's store, such as STORE/dwell"},
    "trained": {"help": "folder that the matching learn command has filled"},
    "output": {"help": "folder to create"},
    "store": {"help": "folder that this job keeps between runs"},
    "date": {"type": _as_argparse_type(checked_date), "help": "yyyy-MM-dd"},
    "split": {
        "type": _as_argparse_type(checked_date),
        "help": "first date that is held out from training",
    },
    "timepoints": {
        "type": _as_argparse_type(TimeSlots),
        "help": "hours at which slots end, such as 09-17-24",
    },
    "delivery": {
        "type": int,
        "help": "number of this delivery; use the same one to repeat it",
    },
    "job": {"choices": STREAM_JOBS},
    "name": {
        "choices": catalog.list_queries(),
        "metavar": "name",
        "help": "one of the queries that 'list' shows",
    },
    "--timepoints": {
        "type": _as_argparse_type(TimeSlots),
        "default": DEFAULT_SLOTS,
        "help": "hours at which slots end",
    },
    "--robots": {
        "type": lambda pattern: TrafficRules(robot_pattern=pattern or None),
        "default": DEFAULT_RULES,
        "help": "regular expression for robots' user agents; empty to count robots too",
    },
    "--signatures": {
        "help": "signature list (Parquet) that decides who is a robot, in place of --robots"
    },
    "--source": {
        "choices": ["lines", "loaded"],
        "default": "lines",
        "help": "read the archives or the loaded tables",
    },
    "--conf": {
        "type": _as_argparse_type(_setting),
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a Spark setting, such as spark.checkpoint.dir; may be repeated",
    },
    "--legacy-trim": {
        "action": "store_true",
        "help": "cut each referrer's last character, as older reports did",
    },
    "--top": {"type": int, "default": 3, "help": "next places to keep per place"},
    "--output": {"help": "write Parquet here instead of printing"},
    "--zone": {
        "default": "UTC",
        "help": "time zone of the clock that the lines are timed on",
    },
    "--prefix": {
        "nargs": "+",
        "default": [""],
        "help": "starts of file names to keep apart, such as POS NET",
    },
    "--model": {"help": "stored movement model, for visit-scoring"},
    "--version": {
        "type": int,
        "help": "the delivery or batch to read as of; default: the latest",
    },
    "--once": {
        "action": "store_true",
        "help": "stop when the files that have arrived are done",
    },
    "--every": {
        "type": int,
        "default": 60,
        "metavar": "SECONDS",
        "help": "time between looks for new files",
    },
    "--batch-bytes": {
        "type": int,
        "default": 2**38,
        "help": "most input per batch; a backlog takes several",
    },
    "--batches": {"type": int, "default": 3, "help": "parts to cut the archive into"},
    "--set": {
        "type": _as_argparse_type(_setting),
        "nargs": "+",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "parameters",
    },
}

Handler = Callable[[SparkSession, argparse.Namespace], object]
COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def command(*arguments: str) -> Callable[[Handler], Handler]:
    """Register a function as a subcommand named after it. Its docstring is used as the help text."""

    def register(handler: Handler) -> Handler:
        COMMANDS[handler.__name__.replace("_", "-")] = handler, arguments
        return handler

    return register


ROBOT_OPTIONS = ("--robots", "--signatures")
STREAM_OPTIONS = ("--timepoints", "--model", *ROBOT_OPTIONS)


def _load_traffic_rules(spark: SparkSession, args: argparse.Namespace) -> TrafficRules:
    return (
        signature_rules(read_agent_rules(spark, args.signatures))
        if args.signatures
        else args.robots
    )


def _read_requests(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return parse_requests(lines.read_text_lines(spark, args.logs), args.rules)


@command("logs", "output", *ROBOT_OPTIONS)
def page_views(spark, args):
    """Count the page views."""
    web.run_page_views(spark, args.logs, args.output, args.rules)


@command("logs", "output", *ROBOT_OPTIONS)
def unique_ips(spark, args):
    """Count the distinct client IP addresses."""
    web.run_unique_ips(spark, args.logs, args.output, args.rules)


@command("logs", "output")
def bytes_served(spark, args):
    """Sum the response bytes."""
    web.run_bytes_served(spark, args.logs, args.output)


@command("logs", "output", "--legacy-trim")
def referrers(spark, args):
    """Count the requests per referring host."""
    web.run_referrers(spark, args.logs, args.output, legacy_trim=args.legacy_trim)


@command("logs", "output", *ROBOT_OPTIONS, "--legacy-trim")
def web_report(spark, args):
    """Write all four web reports from one pass over the logs."""
    web.run_web_report(spark, args.logs, args.output, args.rules, args.legacy_trim)


@command("logs", "output", "signatures")
def signature_figures(spark, args):
    """Count the page views, unique IPs and robot requests, using a signature list to identify robots."""
    web.run_audience_metrics(spark, args.logs, args.output, args.rules)


@command("signals", "output", "date", "timepoints")
def dwell_time(spark, args):
    """Compute one date's minutes per subscriber, cell and slot, and print the counts of skipped lines.

    LINESKIP       lines with too few fields
    OUTOFTIMESKIP  lines of another date, or from after the last timepoint
    TIMESKIP       lines of that date whose time cannot be read
    USERSKIP       subscribers skipped as a whole; always 0
    """
    result = network.run_dwell_time(
        spark, args.signals, args.output, args.date, args.timepoints
    )
    for reason, count in result.rejected.items():
        print(f"{reason}={count}")


@command("visits", "--top", "--output")
def next_locations(spark, args):
    """Find the most likely next locations for each location."""
    top_locations = movement.run_next_locations(spark, args.visits, args.top).drop(
        "cnt"
    )
    if args.output:
        publish_table(top_locations, args.output)
        return
    for row in top_locations.orderBy(
        "loc", top_locations.probability.desc(), "next_loc"
    ).toLocalIterator():
        print(f"({row.loc},{row.next_loc},{row.probability})")


@command("signals", "store", "--timepoints")
def dwell_backfill(spark, args):
    """Backfill dwell time for all dates, partitioned by day."""
    network.backfill_dwell_time(
        read_signal_lines(spark, args.signals), args.store, args.timepoints
    )


@command("signals", "sites", "output", "--timepoints")
def export_visits(spark, args):
    """Convert signalling records to visit files, and print the number of visits quarantined as unserializable."""
    sites = read_cell_sites(spark, args.sites)
    result = network.export_visits(
        read_signal_lines(spark, args.signals), sites, args.output, args.timepoints
    )
    print(f"QUARANTINED={result.quarantined}")


@command("signals", "sites", "store", "--timepoints", "--top")
def signals_to_next_locations(spark, args):
    """Compute dwell time, visits and next locations in one resumable pipeline."""
    sites = read_cell_sites(spark, args.sites)
    movement.run_signals_to_next_locations(
        spark, args.signals, sites, args.store, args.timepoints, args.top
    )


@command("logs", "store", "delivery", *ROBOT_OPTIONS)
def load_requests(spark, args):
    """Load access logs into a table partitioned by day, quarantining invalid lines."""
    web.load_requests(
        lines.read_text_lines(spark, args.logs), args.store, args.delivery, args.rules
    )


@command("signals", "store", "delivery", "--timepoints")
def load_signals(spark, args):
    """Load signalling records into a table partitioned by day, quarantining invalid lines."""
    network.load_signals(
        read_signal_lines(spark, args.signals),
        args.store,
        args.delivery,
        args.timepoints,
    )


@command("logs", "store", "delivery", *ROBOT_OPTIONS)
def estimate_unique_ips(spark, args):
    """Add a delivery of logs to the stored IP sketches and print the estimates per day, week and overall."""
    estimates = web.estimate_unique_ips(
        _read_requests(spark, args), args.store, args.delivery
    )
    for row in estimates.orderBy("grain", "period").toLocalIterator():
        print(*row, sep="\t")


@command("logs", "store", "delivery", *ROBOT_OPTIONS)
def merge_web_figures(spark, args):
    """Merge a delivery of logs into the stored daily metrics."""
    stores.WebFigureStore(spark, args.store, rules=args.rules).apply(
        args.delivery, _read_requests(spark, args)
    )


@command("signals", "store", "delivery", "--timepoints")
def merge_dwell(spark, args):
    """Merge a delivery of signalling records into the stored dwell table."""
    signals = parse_signals(read_signal_lines(spark, args.signals), args.timepoints)
    stores.DwellStore(spark, args.store, args.timepoints).apply(args.delivery, signals)


@command("visits", "store", "delivery")
def merge_model(spark, args):
    """Merge a delivery of visits into the stored movement model."""
    stores.MovementModelStore(spark, args.store).apply(
        args.delivery, read_visits(spark, args.visits)
    )


@command("table", "output", "--version")
def export(spark, args):
    """Export a versioned table maintained by a merge or streaming job to plain Parquet."""
    publish_table(
        VersionedTable.open(spark, args.table).read(args.version), args.output
    )


@command("table")
def superseded(spark, args):
    """List the directories of a versioned table that only older versions reference, for a retention job to remove."""
    for directory in VersionedTable.open(spark, args.table).superseded():
        print(f"{args.table}/{directory}")


@command("signal_table", "dwell_store", "model_store", "output", "imsi")
def erase(spark, args):
    """Erase subscribers from the stored signals, dwell times, visits and movement model, and report what changed."""
    dwell_store = stores.DwellStore(spark, args.dwell_store)
    model_store = stores.MovementModelStore(spark, args.model_store)
    erasure.erase_subscribers(
        args.imsi, args.signal_table, dwell_store, model_store, args.output
    )


@command("visits", "output", "split")
def learn_next_location(spark, args):
    """Train and evaluate the personalized next-location model."""
    learning.learn_next_location(
        read_visits(spark, args.visits), args.output, args.split
    )


@command("visits", "trained", "output")
def score_next_location(spark, args):
    """Predict the next location for each visit using a trained model."""
    publish_table(
        learning.score_next_location(read_visits(spark, args.visits), args.trained),
        args.output,
    )


@command("logs", "output", "split", *ROBOT_OPTIONS)
def learn_robots(spark, args):
    """Train the robot classifier and score the holdout days."""
    learning.learn_robots(_read_requests(spark, args), args.output, args.split)


@command("logs", "trained", "output", *ROBOT_OPTIONS)
def score_robots(spark, args):
    """Score the IP addresses in new logs using a trained robot classifier."""
    publish_table(
        learning.score_robots(_read_requests(spark, args), args.trained), args.output
    )


@command("signals", "output")
def learn_segments(spark, args):
    """Cluster the subscribers by their hourly activity profiles."""
    learning.learn_segments(
        parse_signals(read_signal_lines(spark, args.signals)), args.output
    )


@command("visits", "output", "split")
def learn_forecast(spark, args):
    """Forecast a week of daily visits per location."""
    learning.learn_visit_forecast(
        read_visits(spark, args.visits), args.output, args.split
    )


@command("visits", "output", "split")
def learn_recommendations(spark, args):
    """Recommend new locations that each subscriber is likely to visit."""
    learning.learn_recommendations(
        read_visits(spark, args.visits), args.output, args.split
    )


@command("visits", "output")
def learn_embeddings(spark, args):
    """Train an embedding for each location."""
    learning.learn_embeddings(read_visits(spark, args.visits), args.output)


@command("visits", "sites", "output")
def learn_zones(spark, args):
    """Cluster the locations into mobility zones."""
    learning.learn_zones(
        read_visits(spark, args.visits), read_cell_sites(spark, args.sites), args.output
    )


def _build_stream_job(args: argparse.Namespace) -> runner.StreamJob:
    job = STREAM_JOBS[args.job]
    options = {"slots": args.timepoints, "model_path": args.model, "rules": args.rules}
    job_kwargs = {
        name: value
        for name, value in options.items()
        if name in inspect.signature(job).parameters
    }
    if None in job_kwargs.values():
        raise ValueError(f"{args.job} needs --model")
    return partial(job, **job_kwargs)


@command(
    "job",
    "input",
    "store",
    "--once",
    "--every",
    "--batch-bytes",
    "--zone",
    *STREAM_OPTIONS,
)
def stream(spark, args):
    """Run a streaming job on the files that land in a directory, oldest first."""
    line_stream = lines.stream_text_lines(
        spark, args.input, args.zone, maxBytesPerTrigger=str(args.batch_bytes)
    )
    writer = _build_stream_job(args)(line_stream, args.store)
    if args.once:
        runner.run_available_now(writer)
    else:
        writer.trigger(
            processingTime=f"{args.every} seconds"
        ).start().awaitTermination()


@command("job", "archive", "output", "--batches", *STREAM_OPTIONS)
def replay(spark, args):
    """Rebuild a streaming job's tables from an archive."""
    runner.replay(
        _build_stream_job(args),
        lines.read_archive(spark, args.archive),
        args.output,
        args.batches,
    )


@command("input", "archive", "--zone")
def archive(spark, args):
    """Pack a directory of text files into a new line archive."""
    lines.write_archive(
        lines.read_text_lines(spark, args.input, args.zone), args.archive
    )


@command("archive", "output", "--prefix")
def restore(spark, args):
    """Unpack a line archive into text files."""
    lines.restore_text_files(
        lines.read_archive(spark, args.archive), args.output, args.prefix
    )


@command("name", "data", "output", "--set", "--source")
def query(spark, args):
    """Run a predefined query on a data directory and write its result as Parquet."""
    query_fn = catalog.list_queries()[args.name]
    params = dict(args.set)
    allowed_params = [
        name
        for name, param in inspect.signature(query_fn).parameters.items()
        if isinstance(param.default, str)
    ]
    if not params.keys() <= set(allowed_params):
        raise ValueError(
            f"the parameters of {args.name} are: {', '.join(allowed_params) or 'none'}"
        )
    with setting(spark, SOURCE_CONF_KEY, args.source):
        publish_table(query_fn(spark, args.data, **params), args.output)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="trailgauge", description="Web-traffic and movement analytics on Spark."
    )
    parser.add_argument(
        "--ui",
        action="store_true",
        help="serve Spark's web page while the command runs",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, arguments) in COMMANDS.items():
        doc = inspect.getdoc(handler)
        formatter = argparse.RawDescriptionHelpFormatter
        subparser = subparsers.add_parser(
            name,
            help=doc.partition("\n")[0],
            description=doc,
            formatter_class=formatter,
        )
        for argument in (*arguments, "--conf"):
            subparser.add_argument(argument, **ARGUMENTS[argument])
    subparsers.add_parser("list", help="Show the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query_fn in catalog.list_queries().items():
            print(f"{name:30}{query_fn.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("trailgauge").setLevel(logging.INFO)
    handler, _ = COMMANDS[args.command]
    spark = get_session(
        f"trailgauge {args.command}",
        {"spark.ui.enabled": str(args.ui).lower(), **dict(args.conf)},
    )
    try:
        if getattr(args, "output", None):
            require_absent(spark, args.output)
        if "signatures" in args:
            args.rules = _load_traffic_rules(spark, args)
        handler(spark, args)
    except (AnalysisException, FileExistsError, ValueError) as error:
        if (
            isinstance(error, AnalysisException)
            and error.getCondition() != "PATH_NOT_FOUND"
        ):
            raise
        print(f"trailgauge {args.command}: {error}", file=sys.stderr)
        return 1
    return 0
