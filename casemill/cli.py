"""The command line: ``python -m casemill COMMAND``, or ``spark-submit casemill/__main__.py COMMAND``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from casemill import catalog, files
from casemill.plans import (
    archive,
    batches,
    cloud_run,
    erasure,
    key_gate,
    landed,
    local_load,
    local_run,
    merges,
    runs,
    summary,
)
from casemill.reports import cloud, local
from casemill.session import build_session
from casemill.sources.documents import read_landed_files
from casemill.sources.formats import write_rows
from casemill.sources.jdbc import append_new_rows, export_warehouse
from casemill.sources.store import Store
from casemill.sources.tables import (
    WAREHOUSE_TABLES,
    Feed,
    Lookups,
    Warehouse,
    read_table,
)

RUNNERS = {"local": local_run.run, "cloud": cloud_run.run}
FILE_TRANSFORMS = {"local": landed.transform_local, "cloud": landed.transform_cloud}


class UsageError(ValueError):
    """The arguments don't go together."""


def _resolve_as_of(args: argparse.Namespace) -> datetime:
    return args.as_of or files.utc_now()


def _write_or_show(rows: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        print(
            f"{write_rows(rows, args.save, args.save_format)['rows']} rows written to {args.save}"
        )
    else:
        rows.show(args.show, truncate=40)


def _run_and_report(rules: str, options: runs.RunOptions) -> int:
    try:
        record = RUNNERS[rules](build_session(), options)
    except cloud_run.RunFailed as failure:
        record = failure.record
    print(files.to_json(record))
    return int(record["status"] == runs.FAILED)


def _store_for_loading(args: argparse.Namespace) -> Store:
    store = Store(build_session(), args.store)
    local_load.add_missing_tables(
        store, Lookups.given_or_standard(store.spark, args.data)
    )
    return store


def run(args: argparse.Namespace) -> int:
    """Run extract, transform and load, or one of them."""
    try:
        options = runs.RunOptions(
            output=args.output,
            store=args.store,
            phases=runs.MODES[args.mode],
            data_dir=args.data,
            mock_records=args.records,
            extract_path=args.input_file,
            customers_path=args.customers_file,
            complaints_path=args.complaints_file,
            extract_format=args.format,
            keep_store=args.keep_store,
            strict_dates=args.strict_dates,
            as_of=_resolve_as_of(args),
            seed=args.seed,
        )
    except ValueError as error:
        raise UsageError(error) from error
    return _run_and_report(args.rules, options)


def resume(args: argparse.Namespace) -> int:
    """Take up a failed run at the phase that failed."""
    return _run_and_report(
        args.rules, runs.RunOptions.to_resume(build_session(), args.error_record)
    )


def transform_files(args: argparse.Namespace) -> None:
    """Transform landed JSON documents, each on its own."""
    _write_or_show(
        FILE_TRANSFORMS[args.rules](
            read_landed_files(build_session(), args.input),
            args.output,
            _resolve_as_of(args),
        ),
        args,
    )


def copy_store(args: argparse.Namespace) -> None:
    """Start a store from a folder's warehouse tables, or from the current tables of another store."""
    spark = build_session()
    source = Store(spark, args.data)
    if not source.version:
        Warehouse.from_folder(spark, args.data).copy(*WAREHOUSE_TABLES, root=args.store)
        return
    successor = source.successor(args.store)
    for table in source:
        successor.replace(table, source.read(table))
    successor.publish(action="copy")


def catch_up(args: argparse.Namespace) -> None:
    """Load the daily extracts that the store has no record of yet."""
    store = _store_for_loading(args)
    _write_or_show(
        batches.catch_up(
            store,
            Feed.from_folder(store.spark, args.data),
            _resolve_as_of(args),
            args.until,
        ),
        args,
    )


def retry_dropped(args: argparse.Namespace) -> None:
    """Load the complaints that catch-up dropped and whose customer has arrived since."""
    _write_or_show(
        batches.retry_dropped(Store(build_session(), args.store), _resolve_as_of(args)),
        args,
    )


def admit_uploads(args: argparse.Namespace) -> None:
    """Save the records of the CSV uploads that repeat no key, and error records for the others."""
    store = Store.new(build_session(), args.output)
    _write_or_show(
        key_gate.load_pairs_with_unique_keys(
            store, read_table(store.spark, args.data, "csv_uploads")
        ),
        args,
    )


def load_uploads(args: argparse.Namespace) -> None:
    """Load the CSV uploads that the store has no record of yet."""
    store = _store_for_loading(args)
    _write_or_show(
        batches.load_uploads(
            store,
            read_table(store.spark, args.data, "csv_uploads"),
            _resolve_as_of(args),
        ),
        args,
    )


def merge(args: argparse.Namespace) -> None:
    """Update the store's demographics and complaint statuses from the feed."""
    store = Store(build_session(), args.store)
    print(
        files.to_json(
            merges.merge_feed(
                store, Feed.from_folder(store.spark, args.data), _resolve_as_of(args)
            )
        )
    )


def refresh_summary(args: argparse.Namespace) -> None:
    """Save the daily summary in the store, or redo only the days touched since a given time."""
    store = Store(build_session(), args.store)
    if args.since and summary.SUMMARY_TABLE in store:
        print(
            f"{len(summary.refresh(store, Warehouse(store.read), args.since))} days refreshed"
        )
    else:
        summary.save(store, Warehouse(store.read))


def archive_finished(args: argparse.Namespace) -> None:
    """Move long-finished complaints and their entries to the store's monthly archive."""
    print(
        files.to_json(
            archive.archive_finished(Store(build_session(), args.store), args.before)
        )
    )


def erase(args: argparse.Namespace) -> None:
    """Write the store anew without the personal details of the customers who asked for that."""
    store = Store(build_session(), args.store)
    successor = erasure.erase(
        store, read_table(store.spark, args.data, "erasure_requests"), args.into
    )
    print(files.to_json(successor.note | {"still_holds_the_details": store.root}))


def sql(args: argparse.Namespace) -> None:
    """Run SQL on the five tables and the views complaint_analytics and complaint_summary."""
    spark = build_session()
    warehouse = Warehouse.from_folder(spark, args.store)
    warehouse.publish_tables()
    if args.rules == "local":
        local.publish_views(warehouse)
    else:
        cloud.publish_views(warehouse, _resolve_as_of(args))
    _write_or_show(spark.sql(args.statement), args)


def export(args: argparse.Namespace) -> None:
    """Copy the five tables into a relational database, or add the rows that an earlier export lacks."""
    spark = build_session()
    properties = files.read_json(spark, args.properties) if args.properties else {}
    warehouse = Warehouse.from_folder(spark, args.store)
    if args.append:
        print(
            files.to_json(append_new_rows(warehouse, args.url, properties, args.prefix))
        )
    else:
        export_warehouse(warehouse, args.url, properties, args.prefix)


def query(args: argparse.Namespace) -> None:
    """Run a named query."""
    function = catalog.get_all_queries()[args.name]
    given = {
        name: value
        for name, value in (("as_of", args.as_of), ("root", args.root))
        if value
    }
    if unused := given.keys() - inspect.signature(function).parameters.keys():
        raise UsageError(f"{args.name} has no use for {', '.join(sorted(unused))}")
    _write_or_show(function(build_session(), args.data, **given), args)


def list_queries(args: argparse.Namespace) -> None:
    """List the named queries."""
    for package in catalog.PACKAGES:
        print(package)
        for name, function in catalog.get_package_queries(package).items():
            print(f"  {name:31}{inspect.getdoc(function).splitlines()[0]}")


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands; each is named after the function that carries it out."""
    parser = argparse.ArgumentParser(
        prog="casemill", description="Spark jobs for customer complaint data."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    shared = {
        "rules": {"choices": list(RUNNERS), "help": "the rule set"},
        "--data": {"required": True, "help": "folder of input tables"},
        "--store": {"required": True, "help": "root folder of the warehouse"},
        "--output": {
            "required": True,
            "help": "folder for the files that the run makes",
        },
        "--as-of": {
            "type": datetime.fromisoformat,
            "help": "the time to treat as now, in UTC",
        },
    }

    def command(
        action: Callable, *arguments: str, gives_rows: bool = False
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.replace("_", "-"),
            help=action.__doc__,
            description=action.__doc__,
        )
        added.set_defaults(action=action)
        for name in arguments:
            added.add_argument(name, **shared[name])
        if gives_rows:
            added.add_argument(
                "--show", type=int, default=20, help="how many result rows to print"
            )
            added.add_argument(
                "--save", help="write the whole result to this new folder instead"
            )
            added.add_argument(
                "--save-format", choices=["parquet", "csv", "json"], default="parquet"
            )
        return added

    option = command(run, "rules", "--output", "--as-of").add_argument
    option("--mode", choices=list(runs.MODES), default="full")
    option("--store", help="root folder of the warehouse")
    option("--data", help="folder with the raw tables to extract")
    option("--records", type=int, help="invent this many complaints instead")
    option("--seed", type=int, default=0, help="seed of the invented records")
    option("--format", default="json", help="format of the extract: json or csv")
    option("--input-file", help="extract folder or JSON document, for --mode transform")
    option("--customers-file", help="transformed customers, for --mode load")
    option("--complaints-file", help="transformed complaints, for --mode load")
    option(
        "--keep-store",
        action="store_true",
        help="local rules: add to the warehouse instead of emptying it",
    )
    option(
        "--strict-dates",
        action="store_true",
        help="cloud rules: fail on any unreadable date",
    )

    command(resume, "rules").add_argument(
        "error_record", help="the error.json that the failed run saved"
    )
    option = command(
        transform_files, "rules", "--output", "--as-of", gives_rows=True
    ).add_argument
    option(
        "--input",
        required=True,
        help="folder of JSON documents, or a Parquet table of them",
    )
    command(copy_store, "--data", "--store")
    option = command(
        catch_up, "--data", "--store", "--as-of", gives_rows=True
    ).add_argument
    option(
        "--until",
        type=datetime.fromisoformat,
        help="leave extracts after this time for later",
    )
    command(retry_dropped, "--store", "--as-of", gives_rows=True)
    command(admit_uploads, "--data", "--output", gives_rows=True)
    command(load_uploads, "--data", "--store", "--as-of", gives_rows=True)
    command(merge, "--data", "--store", "--as-of")
    command(refresh_summary, "--store").add_argument(
        "--since", type=datetime.fromisoformat
    )
    option = command(archive_finished, "--store").add_argument
    option(
        "--before",
        required=True,
        type=datetime.fromisoformat,
        help="archive what has been quiet since before this",
    )
    command(erase, "--data", "--store").add_argument(
        "--into", required=True, help="root of the new store"
    )
    command(sql, "rules", "--store", "--as-of", gives_rows=True).add_argument(
        "statement"
    )

    option = command(export, "--store").add_argument
    option("--url", required=True, help="JDBC URL")
    option(
        "--properties",
        help="JSON file with connection properties such as user and password",
    )
    option("--prefix", default="", help="put before each table's name")
    option(
        "--append",
        action="store_true",
        help="insert only the rows that the existing tables lack",
    )

    option = command(query, "--data", "--as-of", gives_rows=True).add_argument
    option(
        "name",
        choices=list(catalog.get_all_queries()),
        metavar="NAME",
        help="see list-queries",
    )
    option(
        "--root",
        help="streams: folder in which to keep, and from which to resume, the job",
    )
    command(list_queries)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Carry out one command and return the exit code."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("casemill").setLevel(logging.INFO)
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        return args.action(args) or 0
    except UsageError as error:
        parser.error(str(error))
