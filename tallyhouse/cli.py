"""The command line. Cluster settings come from ``spark-submit`` or Spark's defaults file."""

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import TallyhouseError
from tallyhouse.named_queries import get_named_queries
from tallyhouse.plans.append import append_staged
from tallyhouse.plans.corrections import append_keyed_facts, merge_corrections
from tallyhouse.plans.database import publish_warehouse
from tallyhouse.plans.load import RECORDS_PER_FILE, Load
from tallyhouse.plans.reporting import reporting_tables
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import build_session
from tallyhouse.sources.filesystem import is_within_folder
from tallyhouse.sources.jdbc import Database
from tallyhouse.sources.workspace import discarding_steps, materialize
from tallyhouse.streaming.ingest import DeliveryStream
from tallyhouse.streaming.runner import run

log = logging.getLogger(__name__)

CREDENTIAL_VARIABLES = {
    "user": "TALLYHOUSE_DB_USER",
    "password": "TALLYHOUSE_DB_PASSWORD",
}
PATH_HELP = {
    "source": "folder of delivered CSV files",
    "landed": "Parquet table of text answers",
    "staged": "Parquet table of typed answers",
    "pending": "Parquet table of fact rows with their ids",
    "root": "folder that holds the layers and the warehouse",
    "data": "folder of the dataset's Parquet tables",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a job refused its input."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.run(args)
    except TallyhouseError as error:
        log.error("%s", error)
        return 1
    return 0


def _load(args: Namespace) -> None:
    """Turn delivered CSV files into the 13 warehouse tables."""
    print(_build_full_load(args).from_deliveries(args.source))


def _rebuild(args: Namespace) -> None:
    """Replace the warehouse from landed text rows."""
    landed = _read_input(
        args.landed, args.root, "staging", "quarantine", "persons", "warehouse"
    )
    print(_build_full_load(args).from_landed(landed))


def _refresh(args: Namespace) -> None:
    """Replace the warehouse from staged rows."""
    print(
        _build_full_load(args).from_staged(
            _read_input(args.staged, args.root, "persons", "warehouse")
        )
    )


def _append(args: Namespace) -> None:
    """Add a staged batch to the star schema."""
    added = append_staged(
        _open_warehouse(args), _get_spark().read.parquet(args.staged), args.batch
    )
    print(f"{added} facts added")


def _insert(args: Namespace) -> None:
    """Add fact rows that bring their own ids: all of them or, on any broken key, none."""
    append_keyed_facts(_open_warehouse(args), _get_spark().read.parquet(args.pending))


def _correct(args: Namespace) -> None:
    """Merge corrected and new fact rows into the star schema by id."""
    pending = _read_input(args.pending, args.root, "quarantine", "warehouse")
    rejects = f"{args.root}/quarantine/corrections"
    with discarding_steps(_get_spark()):
        merge_corrections(_open_warehouse(args), pending, rejects).groupBy(
            "outcome"
        ).count().show()


def _marts(args: Namespace) -> None:
    """Bring the enriched table and the marts up to date with the star schema."""
    warehouse = _open_warehouse(args)
    with discarding_steps(_get_spark()):
        warehouse.replace(reporting_tables(materialize(warehouse.persons())))


def _register(args: Namespace) -> None:
    """Enter the warehouse tables into a database of Spark's catalog."""
    _open_warehouse(args).register(args.database)


def _publish(args: Namespace) -> None:
    """Replace the 13 tables in a relational database with those of the warehouse."""
    with discarding_steps(_get_spark()):
        publish_warehouse(
            _build_database(args), materialize(_open_warehouse(args).persons())
        )


def _watch(args: Namespace) -> None:
    """Clean and stage delivered CSV files as they arrive."""
    job = DeliveryStream(_get_spark(), args.source, f"{args.root}/arrivals")
    run(_get_spark(), lambda: job.start(args.every))


def _query(args: Namespace) -> None:
    """Run a named query on a dataset folder."""
    with discarding_steps(_get_spark()):
        result = get_named_queries()[args.name](_get_spark(), args.data)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(truncate=40)


def _list(_: Namespace) -> None:
    """List the named queries."""
    for name, query in get_named_queries().items():
        print(f"{name}: {query.__doc__}")


def _get_spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session("tallyhouse")


def _read_input(path: str, root: str, *replaced: str) -> DataFrame:
    """Read a table, unless it lies in one of the layers that the command is about to replace."""
    for layer in replaced:
        if is_within_folder(_get_spark(), path, f"{root}/{layer}"):
            raise TallyhouseError(
                f"{path} cannot be the input, since {layer} gets replaced"
            )
    return _get_spark().read.parquet(path)


def _build_full_load(args: Namespace) -> Load:
    rules = (args.strict, args.zero_income_as_missing, args.records_per_file)
    return Load(
        _get_spark(),
        args.root,
        *rules,
        database=_build_database(args) if args.jdbc_url else None,
    )


def _build_database(args: Namespace) -> Database:
    chosen = {
        name: os.environ.get(variable)
        for name, variable in CREDENTIAL_VARIABLES.items()
    }
    chosen["driver"] = args.jdbc_class
    properties = {name: value for name, value in chosen.items() if value is not None}
    return Database(_get_spark(), args.jdbc_url, properties, args.connections)


def _open_warehouse(args: Namespace) -> Warehouse:
    return Warehouse.open(_get_spark(), f"{args.root}/warehouse")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("tallyhouse")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable[[Namespace], None], *paths: str) -> ArgumentParser:
        name = action.__name__.removeprefix("_")
        sub = commands.add_parser(name, help=action.__doc__, description=action.__doc__)
        sub.set_defaults(run=action)
        for path in paths:
            sub.add_argument(f"--{path}", required=True, help=PATH_HELP[path])
        return sub

    def add_database(sub: ArgumentParser, required: bool) -> None:
        sub.add_argument(
            "--jdbc-url", required=required, help="database to get the 13 tables"
        )
        sub.add_argument(
            "--jdbc-class", help="JDBC class, if its jar is given with --jars"
        )
        sub.add_argument("--connections", type=int, default=Database.connections)

    load = command(_load, "source", "root")
    load.add_argument(
        "--records-per-file", type=int, help="most records in a landed file"
    )
    for full in (
        load,
        command(_rebuild, "landed", "root"),
        command(_refresh, "staged", "root"),
    ):
        full.set_defaults(records_per_file=RECORDS_PER_FILE)
        full.add_argument("--strict", action="store_true", help="fail on any bad row")
        full.add_argument("--zero-income-as-missing", action="store_true")
        add_database(full, required=False)
    append = command(_append, "staged", "root")
    append.add_argument(
        "--batch", help="name by which a second submission is recognized"
    )
    command(_insert, "pending", "root")
    command(_correct, "pending", "root")
    command(_marts, "root")
    command(_register, "root").add_argument("--database", required=True)
    add_database(command(_publish, "root"), required=True)
    watch = command(_watch, "source", "root")
    watch.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    query = command(_query, "data")
    query.add_argument("name", choices=get_named_queries(), metavar="name")
    query.add_argument(
        "--output", help="new folder for the result, instead of showing it"
    )
    command(_list)
    return parser
