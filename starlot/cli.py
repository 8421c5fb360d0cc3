"""Command-line interface to load, export or inspect a warehouse, or run a built-in job."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starlot.plans import discover_jobs
from starlot.schemas import BRONZE_SALES_SCHEMA
from starlot.session import build_session
from starlot.sources.csv_files import read_lines, stream_lines
from starlot.sources.database import Database
from starlot.sources.folders import MAX_BATCH_BYTES
from starlot.streaming.inbox import run_streams, watch_folder
from starlot.streaming.landing import append_bad_lines, append_good_lines
from starlot.streaming.merging import merge_each_delivery
from starlot.warehouse.accumulating import AccumulatingWarehouse
from starlot.warehouse.batch import LoadStep, Warehouse
from starlot.warehouse.consolidated import ConsolidatedWarehouse
from starlot.warehouse.export import export_star
from starlot.warehouse.live import LiveWarehouse
from starlot.warehouse.silver import SalesCleanser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in `argv`, defaulting to the process's command-line arguments."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("starlot").setLevel(logging.INFO)
    arguments.action(arguments)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starlot", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, action: Callable[[Namespace], None]) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    load = add_command("load", _load)
    _add_warehouse_options(load)
    _add_source_options(load, split_by="sale_ref")
    load.add_argument(
        "--incremental", action="store_true", help="for every load but the first"
    )
    load.add_argument(
        "--stop-after", choices=[step.value for step in LoadStep], default="marks"
    )
    load.add_argument(
        "--is-delivery", action="store_true", help="take rows behind the marks too"
    )
    load.add_argument(
        "--cleanse",
        nargs=2,
        metavar=("BRANCHES", "DEALERS"),
        help="cleanse the sales, and enrich them from this master data in Parquet",
    )

    load_days = add_command("load-days", _load_days)
    _add_warehouse_options(load_days)
    _add_source_options(load_days, split_by="Day")

    load_csv = add_command("load-csv", _load_csv)
    _add_warehouse_options(load_csv)
    load_csv.add_argument(
        "--files", required=True, metavar="PATH", help="file, folder or glob"
    )
    load_csv.add_argument(
        "--delivery", required=True, help="its name; repeat it to repeat a load"
    )

    add = add_command("add", _add)
    _add_warehouse_options(add)
    _add_source_options(add, split_by="Day")
    add.add_argument(
        "--delivery", required=True, help="its name; a name is added only once"
    )

    add_csv = add_command("add-csv", _add_csv)
    _add_warehouse_options(add_csv)
    add_csv.add_argument(
        "--files", required=True, metavar="PATH", help="file, folder or glob"
    )

    consolidate = add_command("consolidate", _consolidate)
    _add_warehouse_options(consolidate)
    _add_source_options(consolidate, split_by="sale_ref")
    consolidate.add_argument(
        "--feed", required=True, metavar="PATH", help="messages in Parquet"
    )

    merge = add_command("merge", _merge)
    merge.add_argument("--warehouse", required=True, metavar="FOLDER")
    _add_source_options(merge, split_by="sale_ref")
    merge.add_argument(
        "--lookback-days", type=float, default=0, help="margin for late rows"
    )

    follow = add_command("follow", _stream_parquet)
    follow.add_argument("--max-batch-bytes", type=int, default=MAX_BATCH_BYTES)
    for subparser in (follow, add_command("follow-csv", _stream_csv)):
        subparser.add_argument("--warehouse", required=True, metavar="FOLDER")
        subparser.add_argument(
            "--inbox", required=True, metavar="FOLDER", help="where files arrive"
        )
        subparser.add_argument(
            "--every", metavar="INTERVAL", help="like '5 minutes'; default: once"
        )

    export = add_command("export", _export)
    status = add_command("status", _print_status)
    for subparser in (export, status):
        _add_warehouse_options(subparser)
        subparser.add_argument(
            "--live", action="store_true", help="the tables of merge and follow"
        )
    export.add_argument("--namespace", required=True, help="for the exported tables")
    export.add_argument(
        "--to", required=True, metavar="FOLDER", help="where they are stored"
    )
    export.add_argument(
        "--format", default="parquet", help="such as parquet, orc or delta"
    )

    add_command("jobs", _list_jobs)

    run = add_command("run", _run_job)
    run.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run.add_argument("--data", required=True, metavar="FOLDER")
    run.add_argument(
        "--out", metavar="FOLDER", help="new folder for the result; default: show it"
    )
    return parser


def _add_warehouse_options(parser: ArgumentParser) -> None:
    parser.add_argument("--warehouse", required=True, metavar="FOLDER")
    parser.add_argument(
        "--prefix", default="", help="put before the namespaces silver and gold"
    )


def _add_source_options(parser: ArgumentParser, split_by: str) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--parquet", metavar="PATH", help="sales rows in Parquet")
    source_group.add_argument(
        "--table", help="sales table in the catalog, or in the --database"
    )
    parser.add_argument(
        "--database", metavar="FILE", help="JSON file with a JDBC url and options"
    )
    parser.add_argument(
        "--split-by", default=split_by, help="integer column to divide a read by"
    )
    parser.add_argument(
        "--connections", type=int, default=8, help="to the database, at most"
    )


def _load(arguments: Namespace) -> None:
    """Load new source rows through all layers, rebuilding silver."""
    master_data = [
        _get_session().read.parquet(path) for path in arguments.cleanse or []
    ]
    _open_warehouse(arguments).load(
        _source(arguments),
        incremental=arguments.incremental,
        cleansing=SalesCleanser(*master_data) if master_data else None,
        is_delivery=arguments.is_delivery,
        stop_after=LoadStep(arguments.stop_after),
    )


def _load_days(arguments: Namespace) -> None:
    """Load new days into the star schema from a source without sale ids or timestamps."""
    print(
        json.dumps(_open_warehouse(arguments).load_days(_source(arguments))._asdict())
    )


def _load_csv(arguments: Namespace) -> None:
    """Load one delivery of CSV files into the star schema."""
    _open_warehouse(arguments).load_lines(
        read_lines(_get_session(), arguments.files), arguments.delivery
    )


def _add(arguments: Namespace) -> None:
    """Add a table of new sales to the star schema's totals."""
    warehouse = AccumulatingWarehouse(
        _get_session(), arguments.warehouse, arguments.prefix
    )
    warehouse.add_sales(_source(arguments), arguments.delivery)


def _add_csv(arguments: Namespace) -> None:
    """Add sales from unprocessed CSV files to the star schema's totals."""
    warehouse = AccumulatingWarehouse(
        _get_session(), arguments.warehouse, arguments.prefix
    )
    warehouse.add_files(read_lines(_get_session(), arguments.files))


def _consolidate(arguments: Namespace) -> None:
    """Rebuild a consolidated star schema from source sales and the partner feed."""
    warehouse = ConsolidatedWarehouse(
        _get_session(), arguments.warehouse, arguments.prefix
    )
    warehouse.load(_source(arguments), _get_session().read.parquet(arguments.feed))


def _merge(arguments: Namespace) -> None:
    """Merge new source rows into the live tables without a rebuild."""
    _open_live_warehouse(arguments).load(
        _source(arguments), timedelta(days=arguments.lookback_days)
    )


def _stream_parquet(arguments: Namespace) -> None:
    """Stream incoming Parquet files and merge them into the live tables."""
    sales = watch_folder(
        _get_session(), arguments.inbox, BRONZE_SALES_SCHEMA, arguments.max_batch_bytes
    )
    merge = _open_live_warehouse(arguments).merge
    checkpoint = f"{arguments.warehouse}/checkpoints/live"
    run_streams(arguments.every, merge_each_delivery(sales, merge, checkpoint))


def _stream_csv(arguments: Namespace) -> None:
    """Append incoming CSV files to silver and quarantine malformed lines."""
    lines = stream_lines(_get_session(), arguments.inbox)
    root = arguments.warehouse
    run_streams(
        arguments.every,
        append_good_lines(
            lines, f"{root}/silver/lines", f"{root}/checkpoints/good_lines"
        ),
        append_bad_lines(
            lines, f"{root}/quarantine/lines", f"{root}/checkpoints/bad_lines"
        ),
    )


def _export(arguments: Namespace) -> None:
    """Export the star schema to catalog tables in another format."""
    warehouse = (
        _open_live_warehouse(arguments)
        if arguments.live
        else _open_warehouse(arguments)
    )
    export_star(warehouse.read(), arguments.namespace, arguments.to, arguments.format)


def _print_status(arguments: Namespace) -> None:
    """Print each table's version and superseded directories as JSON lines."""
    warehouse = (
        _open_live_warehouse(arguments)
        if arguments.live
        else _open_warehouse(arguments)
    )
    for table in warehouse.tables:
        if (version := table.version()).number:
            status = {
                "table": table.location,
                "version": version.number,
                "notes": version.notes,
            }
            print(json.dumps({**status, "superseded": table.superseded_folders()}))


def _list_jobs(_arguments: Namespace) -> None:
    """List the built-in jobs."""
    for name, job in discover_jobs().items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(arguments: Namespace) -> None:
    """Run a built-in job on a directory of input tables."""
    result = discover_jobs()[arguments.job](_get_session(), arguments.data)
    if arguments.out:
        result.write.parquet(arguments.out)
    else:
        result.show()


def _source(arguments: Namespace) -> DataFrame:
    spark = _get_session()
    if arguments.parquet:
        return spark.read.parquet(arguments.parquet)
    if arguments.database:
        database = Database(
            **json.loads(Path(arguments.database).read_text(encoding="utf-8"))
        )
        return database.read(
            spark, arguments.table, arguments.split_by, arguments.connections
        )
    return spark.table(arguments.table)


def _open_warehouse(arguments: Namespace) -> Warehouse:
    return Warehouse(_get_session(), arguments.warehouse, arguments.prefix)


def _open_live_warehouse(arguments: Namespace) -> LiveWarehouse:
    return LiveWarehouse(_get_session(), arguments.warehouse)


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()
