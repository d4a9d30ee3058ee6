"""Argument parsing for the ``bidtrail`` CLI. The command handlers are in ``commands``."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from bidtrail import __version__, commands, site
from bidtrail.functions.parsing import MAX_SALE_ID
from bidtrail.session import build_session
from bidtrail.sources.store import DEFAULT_SCHEMA
from bidtrail.streaming.runner import DEFAULT_INTERVAL_SECONDS


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("bidtrail").setLevel(
        logging.ERROR if args.quiet else logging.INFO
    )
    # Tables must persist across processes, which Spark's default in-memory catalog doesn't support.
    overrides = {"spark.sql.catalogImplementation": "hive", **dict(args.conf)}
    return (
        args.command(spark or build_session(f"bidtrail {args.name}", overrides), args)
        or 0
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "bidtrail", description="Sale listings and bid histories."
    )
    parser.add_argument("--version", action="version", version=__version__)
    parser.add_argument("-q", "--quiet", action="store_true", help="log errors only")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="KEY=VALUE",
        help="for Spark",
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *arg_groups: Callable) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for add_group in (_add_store_arguments, *arg_groups):
            add_group(subparser.add_argument)
        return subparser.add_argument

    add = add_command("adopt", commands.adopt)
    add(
        "--input",
        required=True,
        metavar="FOLDER",
        help="holds stored_sales, lots and lot_prices",
    )
    add(
        "--copy",
        action="store_true",
        help="copy all rows now, so the export isn't needed again",
    )

    cycle_arg_groups = (
        _add_page_arguments,
        _add_selection_arguments,
        _add_schedule_arguments,
    )
    add = add_command(
        "crawl", commands.crawl_site, *cycle_arg_groups, _add_fetch_arguments
    )
    add(
        "--all-details",
        action="store_true",
        help="also fetch the details of complete lots",
    )

    add = add_command(
        "sync", commands.sync, *cycle_arg_groups, _add_maintenance_arguments
    )
    add(
        "--checkpoint",
        metavar="FOLDER",
        help="where progress is kept; needed without --once",
    )
    add(
        "--feed",
        action="store_true",
        help="record each run's rows for publish --changes",
    )
    add("--absorb-late", action="store_true", help="let a stream work late pages in")
    add(
        "--max-files",
        type=_make_int_parser(1),
        metavar="N",
        help="per batch; implies --absorb-late",
    )
    add(
        "--max-bytes",
        type=_make_int_parser(1),
        metavar="N",
        help="per batch, in place of --max-files",
    )

    add_command(
        "serve",
        commands.serve,
        *cycle_arg_groups,
        _add_fetch_arguments,
        _add_saved_pages_argument,
        _add_maintenance_arguments,
    )
    add = add_command(
        "fetch-sales",
        commands.fetch_sales,
        _add_fetch_arguments,
        _add_saved_pages_argument,
    )
    add("--aid", type=_parse_sale_id, action="append", required=True, metavar="ID")
    add(
        "--json", required=True, metavar="FOLDER", help="a new folder for the documents"
    )
    add("--base-url", default=site.BASE_URL, metavar="URL")

    add_command("sales", commands.list_sales, _add_page_arguments, _add_json_argument)
    add = add_command(
        "lots", commands.list_lots, _add_page_arguments, _add_json_argument
    )
    add("--aid", type=_parse_sale_id, metavar="ID", help="only this sale")

    add = add_command("apply", commands.apply_input)
    add("job", choices=commands.INPUT_JOBS)
    add(
        "--input",
        required=True,
        metavar="FOLDER",
        help="holds the job's <table>.parquet",
    )

    add = add_command("stream", commands.run_stream)
    add("job", choices=commands.STREAMS)
    add(
        "--input",
        required=True,
        metavar="FOLDER",
        help="holds the job's <table>.parquet/",
    )
    add("--checkpoint", required=True, metavar="FOLDER", help="where progress is kept")
    add("--once", action="store_true", help="stop when the input is used up")
    add("--interval-seconds", type=_make_int_parser(1), metavar="N")
    add("--max-lateness", metavar="INTERVAL", help="release older state, e.g. '3 days'")

    add = add_command("report", commands.run_report)
    add(
        "job",
        choices=commands.REPORTS,
        metavar="REPORT",
        help=", ".join(commands.REPORTS),
    )
    add(
        "--input",
        metavar="FOLDER",
        help="holds any landed <table>.parquet that the report reads",
    )
    add(
        "--output",
        metavar="FOLDER",
        help="write Parquet to this new folder instead of showing",
    )
    add(
        "--moment",
        type=datetime.fromisoformat,
        help="UTC time, for reports that take one",
    )
    add(
        "--cutoff",
        type=datetime.fromisoformat,
        help="UTC time up to which a model learns",
    )
    add("--terms", nargs="+", metavar="WORD", help="what to search for")
    add(
        "--at-step",
        type=_make_int_parser(0),
        metavar="N",
        help="read the tables as of this logged step",
    )

    add_command("refresh-view", commands.refresh_view)
    add_command("compact", commands.compact)
    add_command("merge-split-lots", commands.merge_split_lots)
    add = add_command("vacuum", commands.vacuum)
    add(
        "--grace-seconds",
        type=_make_int_parser(0),
        metavar="N",
        help="default: one hour",
    )
    add = add_command("seal", commands.seal)
    add(
        "--before",
        type=datetime.fromisoformat,
        required=True,
        help="UTC time of fetching",
    )
    add = add_command("purge", commands.purge)
    add("--aid", type=_parse_sale_id, action="append", required=True, metavar="ID")

    add = add_command("publish", commands.publish_tables, _add_database_arguments)
    add(
        "--changes",
        action="store_true",
        help="send only the changes recorded since sync --feed",
    )
    add_command("replicate", commands.replicate_store, _add_database_arguments)
    add = add_command(
        "verify-replica", commands.verify_replica, _add_database_arguments
    )
    add("--mend", action="store_true", help="also put right what differs")
    return parser


def _add_maintenance_arguments(add: Callable) -> None:
    add(
        "--seal-after-hours",
        type=_make_int_parser(1),
        metavar="N",
        help="make older runs final",
    )
    add(
        "--replica-url",
        metavar="URL",
        help="send each batch's changes to this JDBC address",
    )
    add("--replica-driver-class", metavar="CLASS")
    add(
        "--replica-options",
        type=_parse_json_object,
        default={},
        metavar="JSON",
        help="JDBC properties",
    )
    add("--replica-catalog", metavar="NAME")
    add("--replica-schema", default=DEFAULT_SCHEMA, metavar="NAME")


def _add_database_arguments(add: Callable) -> None:
    add("--url", required=True, help="JDBC address")
    add("--driver-class", required=True, metavar="CLASS")
    add(
        "--options",
        type=_parse_json_object,
        default={},
        metavar="JSON",
        help="JDBC properties",
    )
    add("--target-catalog", metavar="NAME")
    add("--target-schema", default=DEFAULT_SCHEMA, metavar="NAME")
    add("--connections", type=_make_int_parser(1), default=8, help="per table")


def _add_store_arguments(add: Callable) -> None:
    add("--catalog", metavar="NAME", help="Spark catalog of the store")
    add("--schema", default=DEFAULT_SCHEMA, metavar="NAME", help="default: %(default)s")
    add("--location", metavar="FOLDER", help="where a new store keeps its files")


def _add_page_arguments(add: Callable) -> None:
    add("--pages", required=True, metavar="FOLDER", help="where pages land")
    add("--base-url", default=site.BASE_URL, metavar="URL")


def _add_selection_arguments(add: Callable) -> None:
    add(
        "--aid",
        type=_parse_sale_id,
        action="append",
        default=[],
        metavar="ID",
        help="only these sales",
    )
    add(
        "--max-sales",
        type=_make_int_parser(0),
        metavar="N",
        help="at most this many sales per run",
    )


def _add_schedule_arguments(add: Callable) -> None:
    add("--once", action="store_true", help="run once and exit")
    add(
        "--interval-seconds",
        type=_make_int_parser(1),
        default=DEFAULT_INTERVAL_SECONDS,
        metavar="N",
    )


def _add_fetch_arguments(add: Callable) -> None:
    add("--crawler-id", type=_make_int_parser(0), default=0)
    add(
        "--page-size",
        type=_make_int_parser(1, site.MAX_PAGE_SIZE),
        default=site.DEFAULT_PAGE_SIZE,
    )
    add("--connections", type=_make_int_parser(1), default=8, help="requests at a time")


def _add_saved_pages_argument(add: Callable) -> None:
    add(
        "--copies",
        metavar="FOLDER",
        help="read its site_pages.parquet instead of the site",
    )


def _add_json_argument(add: Callable) -> None:
    add(
        "--json",
        metavar="FOLDER",
        help="write JSON documents to this new folder, and no table",
    )


def _make_int_parser(
    min_value: int, max_value: float = float("inf")
) -> Callable[[str], int]:
    def number(text: str) -> int:
        if not min_value <= int(text) <= max_value:
            raise argparse.ArgumentTypeError(
                f"{text} is not between {min_value} and {max_value}"
            )
        return int(text)

    return number


def _parse_sale_id(text: str) -> str:
    return str(_make_int_parser(0, MAX_SALE_ID)(text))


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _parse_json_object(text: str) -> dict[str, str]:
    try:
        return {
            k: v if isinstance(v, str) else json.dumps(v)
            for k, v in json.loads(text).items()
        }
    except (ValueError, AttributeError):
        # The input may contain a password, so leave it out of the error message.
        raise argparse.ArgumentTypeError("expected a JSON object") from None
