"""Vehicle GPS ingestion and trip analytics on Spark."""

import argparse
import difflib
import inspect
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from odograph.config import Config, ConfigError
from odograph.jobs.archive import PointArchive
from odograph.jobs.device_client import DeviceClient
from odograph.jobs.erasure import FleetStores, erase_devices
from odograph.jobs.spool import Spool
from odograph.operators.trip_lines import TRIP_LINES_VIEW, publish_trip_lines
from odograph.plans import catalog
from odograph.schemas import GPS_REPORTS
from odograph.session import build_session
from odograph.sources.loads import LoadTable
from odograph.sources.tables import read_table, register_tables
from odograph.streaming.client import LiveClient
from odograph.streaming.ingest import IngestJob
from odograph.streaming.running import RunConfig


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("odograph").setLevel(logging.INFO)
    try:
        options.command(options)
    except (ConfigError, AnalysisException) as error:
        parser.exit(1, f"{parser.prog}: error: {error}\n")


def _list_queries(options: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in catalog.queries().items():
        print(f"{name:26} {inspect.getdoc(query).splitlines()[0]}")


def _run_query(options: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of tables."""
    _write_or_show(
        catalog.queries()[options.name](_create_session(options), options.data_dir),
        options,
    )


def _sql(options: argparse.Namespace) -> None:
    """Run Spark SQL over a folder of tables and the view trip_lines."""
    spark = _create_session(options)
    if (
        "trip_points" in register_tables(spark, options.data_dir)
        and TRIP_LINES_VIEW in options.statement.lower()
    ):
        publish_trip_lines(spark.table("trip_points"))
    _write_or_show(spark.sql(options.statement), options)


def _run_client(options: argparse.Namespace) -> None:
    """Clean the table gps_reports, end trips at standstills, spool the points and publish them."""
    config = Config.load(options.config)
    spark = _create_session(options)
    settings = config.client() or read_table(spark, options.data_dir, "device_configs")
    client = DeviceClient(spark, options.folder, config.broker(spark), settings)
    print(
        f"sent {client.run(read_table(spark, options.data_dir, 'gps_reports'))} messages"
    )


def _run_streaming_client(options: argparse.Namespace) -> None:
    """Run the client on the Parquet files of reports that arrive in an inbox, publishing only at home."""
    config = Config.load(options.config)
    spark = _create_session(options)
    settings = config.client() or read_table(spark, options.data_dir, "device_configs")
    client = LiveClient(
        spark, options.folder, config.broker(spark), settings, verbose=options.verbose
    )
    reports = LoadTable(spark, options.inbox, GPS_REPORTS).read_stream(
        options.files_per_batch
    )
    RunConfig(f"{options.folder}/progress", options.every).into_sink(
        reports, client.process
    )


def _drain_spool(options: argparse.Namespace) -> None:
    """Send the spool in a folder for the devices that the table device_configs shows at home."""
    config = Config.load(options.config)
    spark = _create_session(options)
    device_configs = read_table(spark, options.data_dir, "device_configs")
    _write_or_show(
        Spool(spark, options.folder).drain(device_configs, config.broker(spark)),
        options,
    )


def _ingest_points(options: argparse.Namespace) -> None:
    """Stream the point topic into the point table."""
    config = Config.load(options.config)
    spark = _create_session(options)
    IngestJob(spark, config.ingest(spark)).run()


def _archive_points(options: argparse.Namespace) -> None:
    """Copy the new rows of a database's point table into daily folders."""
    settings = Config.load(options.config).archive()
    PointArchive(_create_session(options), settings).run()


def _run_erasure(options: argparse.Namespace) -> None:
    """Erase the devices in the table erasure_requests from a folder's points, spool, trips and days."""
    spark = _create_session(options)
    requests = read_table(spark, options.data_dir, "erasure_requests")
    if superseded_paths := erase_devices(
        FleetStores.at(spark, options.folder), requests
    ):
        print(
            "To complete the erasure, delete these superseded folders:",
            *superseded_paths,
            sep="\n",
        )


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(options.master, dict(options.conf))


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=60)


def _validate_query_name(name: str) -> str:
    if name not in catalog.queries():
        suggestions = difflib.get_close_matches(name, catalog.queries(), cutoff=0)
        raise argparse.ArgumentTypeError(
            f"there is no query {name!r}; the closest are {', '.join(suggestions)}"
        )
    return name


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    arg_specs = {
        "name": {"type": _validate_query_name, "help": "see the command list"},
        "data_dir": {"help": "the folder that holds <table>.parquet"},
        "statement": {"help": "a Spark SQL query"},
        "config": {"help": "a TOML file of settings"},
        "folder": {"help": "where the job keeps its tables"},
        "inbox": {"help": "the folder in which reports arrive, each device's in order"},
        "--every": {
            "help": "keep running, with a batch at this interval, such as '1 second'"
        },
        "--files-per-batch": {
            "type": int,
            "help": "read at most this many files in one batch",
        },
        "--verbose": {"action": "store_true", "help": "print every point"},
        "--output": {
            "help": "write the result to this new Parquet folder instead of showing its start"
        },
    }
    commands = {
        "list": (_list_queries, []),
        "query": (_run_query, ["name", "data_dir", "--output"]),
        "sql": (_sql, ["data_dir", "statement", "--output"]),
        "client": (_run_client, ["config", "data_dir", "folder"]),
        "live": (
            _run_streaming_client,
            [
                "config",
                "data_dir",
                "inbox",
                "folder",
                "--every",
                "--files-per-batch",
                "--verbose",
            ],
        ),
        "drain": (_drain_spool, ["config", "data_dir", "folder", "--output"]),
        "ingest": (_ingest_points, ["config"]),
        "archive": (_archive_points, ["config"]),
        "erase": (_run_erasure, ["data_dir", "folder"]),
    }
    parser = argparse.ArgumentParser(prog="odograph", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives it"
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting as NAME=VALUE",
    )
    subparsers = parser.add_subparsers(required=True)
    for name, (handler, arg_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **arg_specs[arg_name])
    return parser
