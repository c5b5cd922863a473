"""The command line: one subcommand per job, for a scheduler or a person to call."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from smogmill import adhoc
from smogmill.operators import ingest
from smogmill.plans import compact, derive, export, land, load, rebuild, revise
from smogmill.quality import feed
from smogmill.queries import catalog
from smogmill.serving import Dashboard
from smogmill.session import get_session
from smogmill.sources import inputs, landing
from smogmill.sources.scratch import checkpoint_rows
from smogmill.sources.warehouse import Warehouse
from smogmill.streaming import cities, files, stations

FILE_STREAMS = {"raw": files.ingest_raw, "all-layers": files.keep_all_layers}
TABLE_STREAMS = {
    "station-scores": (stations.keep_station_scores, inputs.POLLUTANT_READINGS),
    "station-board": (stations.keep_station_board, inputs.STATION_HOURS),
    "episodes": (stations.keep_episodes, inputs.STATION_HOURS),
    "city-hours": (cities.keep_city_hours, inputs.STATION_HOURS),
    "sliding-pm": (cities.keep_sliding_pm, inputs.STATION_HOURS),
}

_PATH_ARGUMENT_HELP = {
    "data_dir": "folder with the input tables, each named <table>.parquet",
    "landing": "root folder of the landed files",
    "warehouse": "root folder of the stored tables",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("smogmill").setLevel(logging.INFO)
    return arguments.run(arguments) or 0


def _land(arguments: argparse.Namespace) -> None:
    """Write the successful replies in poll_responses to the landing area."""
    polls = inputs.POLL_RESPONSES.read(
        _get_or_create_session(arguments), arguments.data_dir
    )
    land.land_polls(polls, arguments.landing)


def _files(arguments: argparse.Namespace) -> None:
    """List the files in the landing area; with --unpack, also the size of their content."""
    found = landing.list_files(
        _get_or_create_session(arguments), arguments.landing, arguments.name
    )
    listed = (
        ingest.build_inventory(landing.with_body(found))
        if arguments.unpack
        else found.drop("root")
    )
    _write_or_show(checkpoint_rows(listed).orderBy("file_name"), arguments)


def _arrivals(arguments: argparse.Namespace) -> None:
    """Show per landing folder how completely and promptly the hourly files arrived."""
    found = landing.list_files(_get_or_create_session(arguments), arguments.landing)
    _write_or_show(feed.summarize_arrivals(found).orderBy("folder"), arguments)


def _rebuild(arguments: argparse.Namespace) -> None:
    """Replace all tables by what the landed files give."""
    rebuild.rebuild(
        _get_or_create_session(arguments), arguments.landing, arguments.warehouse
    )


def _load(arguments: argparse.Namespace) -> int:
    """Append new files to the raw table; exits with 1 if an invalid file aborted its folder."""
    report = load.load_landing(
        _warehouse(arguments), arguments.landing, abort_folder=True
    )
    return 1 if report.n_invalid else 0


def _refresh(arguments: argparse.Namespace) -> None:
    """Bring the derived tables up to date with the raw table."""
    derive.refresh(_open_warehouse(arguments))


def _catch_up(arguments: argparse.Namespace) -> None:
    """Load all new valid files and refresh the derived tables."""
    rebuild.load_incremental(
        _warehouse(arguments), arguments.landing, verify=arguments.verify
    )


def _compact(arguments: argparse.Namespace) -> None:
    """Merge the small files that loads have left in the raw table."""
    compact.compact_raw(_open_warehouse(arguments))


def _adopt(arguments: argparse.Namespace) -> None:
    """Build a warehouse on an existing table instead of on landed files."""
    warehouse = _warehouse(arguments)
    if arguments.table == inputs.RAW_SNAPSHOTS.name:
        rebuild.import_raw(
            warehouse, inputs.RAW_SNAPSHOTS.read(warehouse.spark, arguments.data_dir)
        )
    else:
        hours = inputs.STATION_HOURS.read(warehouse.spark, arguments.data_dir)
        revise.import_station_hours(warehouse, hours)
    derive.build(warehouse)


def _revise(arguments: argparse.Namespace) -> None:
    """Merge snapshot_revisions into adopted station hours and refresh the derived tables."""
    warehouse = _open_warehouse(arguments)
    deliveries = inputs.SNAPSHOT_REVISIONS.read(warehouse.spark, arguments.data_dir)
    revise.merge_revisions(warehouse, deliveries)
    derive.refresh(warehouse)


def _stream(arguments: argparse.Namespace) -> None:
    """Run a streaming job, until it has caught up or, with --every, until it is stopped."""
    warehouse = _warehouse(arguments)
    if arguments.job in FILE_STREAMS:
        job = FILE_STREAMS[arguments.job]
        stream = landing.stream_files(warehouse.spark, arguments.source)
    else:
        job, table = TABLE_STREAMS[arguments.job]
        stream = table.stream(warehouse.spark, arguments.source)
    job(stream, warehouse, arguments.every).awaitTermination()


def _trend(arguments: argparse.Namespace) -> None:
    """Show one station's values and index through one day."""
    selection = (arguments.state, arguments.city, arguments.station, arguments.date)
    _write_or_show(Dashboard(_open_warehouse(arguments)).trend(*selection), arguments)


def _map(arguments: argparse.Namespace) -> None:
    """Show every station of the newest snapshot with its index and colour."""
    _write_or_show(Dashboard(_open_warehouse(arguments)).latest_map(), arguments)


def _sql(arguments: argparse.Namespace) -> None:
    """Run Spark SQL over the stored tables, with the scoring rules as functions."""
    warehouse = _open_warehouse(arguments)
    adhoc.register_functions(warehouse.spark)
    adhoc.register_tables(warehouse)
    _write_or_show(warehouse.spark.sql(arguments.statement), arguments)


def _export(arguments: argparse.Namespace) -> None:
    """Write the facts with both dimensions to a new folder, sorted by place and time."""
    export.export_sorted(derive.read_star(_open_warehouse(arguments)), arguments.folder)


def _queries(_arguments: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in catalog.all_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _query(arguments: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of input tables."""
    query = catalog.all_queries()[arguments.name]
    _write_or_show(
        query(_get_or_create_session(arguments), arguments.data_dir), arguments
    )


def _get_or_create_session(arguments: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or get_session(arguments.master)


def _warehouse(arguments: argparse.Namespace) -> Warehouse:
    return Warehouse(_get_or_create_session(arguments), arguments.warehouse)


def _open_warehouse(arguments: argparse.Namespace) -> Warehouse:
    return Warehouse.existing(_get_or_create_session(arguments), arguments.warehouse)


def _write_or_show(rows: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        rows.write.mode("errorifexists").parquet(arguments.output)
    else:
        rows.show(arguments.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="smogmill", description="An air-quality warehouse."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable, *places: str, returns_rows: bool = False
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for place in places:
            command.add_argument(place, help=_PATH_ARGUMENT_HELP[place])
        if returns_rows:
            command.add_argument(
                "--output", help="write all rows as Parquet to this new folder"
            )
            command.add_argument(
                "--show", type=int, default=30, help="rows to print otherwise"
            )
        return command

    add(_land, "data_dir", "landing")
    listing = add(_files, "landing", returns_rows=True)
    listing.add_argument(
        "--name", default="*", help="only files whose own name fits this pattern"
    )
    listing.add_argument(
        "--unpack", action="store_true", help="open and measure every file"
    )
    add(_arrivals, "landing", returns_rows=True)
    add(_rebuild, "landing", "warehouse")
    add(_load, "landing", "warehouse")
    add(_refresh, "warehouse")
    catch_up = add(_catch_up, "landing", "warehouse")
    catch_up.add_argument(
        "--verify", action="store_true", help="compare old files' digests too"
    )
    add(_compact, "warehouse")
    adopt = add(_adopt, "data_dir", "warehouse")
    adopt.add_argument(
        "table", choices=[inputs.RAW_SNAPSHOTS.name, inputs.STATION_HOURS.name]
    )
    add(_revise, "data_dir", "warehouse")

    stream = add(_stream)
    stream.add_argument("job", choices=[*FILE_STREAMS, *TABLE_STREAMS])
    stream.add_argument(
        "source", help="the landing root for raw and all-layers, else the data_dir"
    )
    stream.add_argument("warehouse", help=_PATH_ARGUMENT_HELP["warehouse"])
    stream.add_argument("--every", metavar="INTERVAL", help="for example '30 minutes'")

    trend = add(_trend, "warehouse", returns_rows=True)
    for name in ("state", "city", "station"):
        trend.add_argument(name)
    trend.add_argument("date", type=date.fromisoformat, help="as 2024-03-01")
    add(_map, "warehouse", returns_rows=True)
    add(_sql, "warehouse", returns_rows=True).add_argument("statement")
    add(_export, "warehouse").add_argument("folder")

    add(_queries)
    query = add(_query, returns_rows=True)
    query.add_argument("name", choices=catalog.all_queries(), metavar="name")
    query.add_argument("data_dir", help=_PATH_ARGUMENT_HELP["data_dir"])
    return parser
