"""Clean, reconcile and audit the separately exported tables of a shop."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame

from tallyloom import plans
from tallyloom.errors import TallyloomError
from tallyloom.plans.jobs.imports import import_delivery, import_exports
from tallyloom.plans.jobs.reconcile_csv import reconcile_csv_folder
from tallyloom.plans.synthetic.sample import generate_sample_exports
from tallyloom.session import build_session
from tallyloom.sources.catalog import SOURCES
from tallyloom.sources.csv_files import write_csv_exports
from tallyloom.storage.publish import publish
from tallyloom.streaming.alerts import PaidAfterCancelStream
from tallyloom.streaming.intake import CleaningStream, ExportIntakeStream
from tallyloom.streaming.job import Landing
from tallyloom.streaming.reconciliation import (
    MonthlyVolumeStream,
    ReconciledOrdersStream,
)
from tallyloom.streaming.updates import LatestOrdersStream, UpdateMonitorStream

logger = logging.getLogger("tallyloom")

FOLDER_JOBS = {
    "import-exports": import_exports,
    "import-delivery": import_delivery,
}

STREAM_JOBS = {
    **{f"clean_{spec.name}": partial(CleaningStream, spec=spec) for spec in SOURCES},
    "export_intake": ExportIntakeStream,
    "latest_orders": LatestOrdersStream,
    "update_monitor": UpdateMonitorStream,
    "paid_after_cancel": PaidAfterCancelStream,
}
MULTI_TABLE_STREAM_JOBS = {
    "reconciled_orders": ReconciledOrdersStream,
    "monthly_volume": MonthlyVolumeStream,
}


def find_queries() -> dict[str, Callable[..., DataFrame]]:
    """Discover the public `(spark, folder) -> DataFrame` functions in `tallyloom.plans`."""
    queries = {}
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        functions = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        for name, function in functions:
            if function.__module__ == module.name and _is_query(function):
                queries[name] = function
    return queries


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name for name, arg in signature.parameters.items() if arg.default is arg.empty
    ]
    is_public = not function.__name__.startswith("_")
    return (
        is_public
        and required == ["spark", "folder"]
        and signature.return_annotation is DataFrame
    )


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _run_folder_job(job: Callable, options: argparse.Namespace) -> None:
    job(build_session(), options.input, options.output)


def _reconcile(options: argparse.Namespace) -> None:
    reconcile_csv_folder(
        build_session(), options.input, options.output, options.infer_types
    )


def _write_sample(options: argparse.Namespace) -> None:
    """Write five CSV exports of synthetic shop data with data quality issues."""
    write_csv_exports(
        generate_sample_exports(build_session(), options.orders), options.output
    )


def _list_queries(_: argparse.Namespace) -> None:
    """List the available queries and their descriptions."""
    by_topic = groupby(
        find_queries().values(), lambda query: query.__module__.rpartition(".")[0]
    )
    for package, queries in by_topic:
        print(_get_doc_summary(importlib.import_module(package)))
        for query in queries:
            print(f"  {query.__name__:30}{_get_doc_summary(query)}")


def _run_query(options: argparse.Namespace) -> None:
    """Run a query on a folder of input tables, optionally write the result, and show a preview."""
    query = partial(find_queries()[options.name], build_session(), options.input)
    parameters = inspect.signature(query).parameters
    if options.strict:
        if "strict" not in parameters:
            raise TallyloomError(f"the query {options.name} has no strict mode")
        query = partial(query, strict=True)
    if "output" in parameters:
        result = query(output=options.output)
    elif options.output:
        result = publish(query(), f"{options.output}/{options.name}.parquet")
    else:
        result = query()
    result.show()


def _run_stream(options: argparse.Namespace) -> None:
    """Incrementally update a table from a landing folder, resuming from the last checkpoint."""
    if options.name in STREAM_JOBS:
        job = STREAM_JOBS[options.name](build_session(), options.output)
    elif options.tables:
        job = MULTI_TABLE_STREAM_JOBS[options.name](
            build_session(), options.output, options.tables
        )
    else:
        raise TallyloomError(f"the stream {options.name} needs --tables")
    landing_zone = Landing(options.input, options.files_per_batch, options.partitions)
    job.start(landing_zone, options.every).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, doc_source: Callable, *folder_flags: str
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name,
            help=_get_doc_summary(doc_source),
            description=_get_doc_summary(doc_source),
        )
        command.set_defaults(run=handler)
        for flag in folder_flags:
            command.add_argument(flag, required=True, metavar="FOLDER")
        return command

    reconcile = add_command(
        "reconcile", _reconcile, reconcile_csv_folder, "--input", "--output"
    )
    reconcile.add_argument(
        "--infer-types", action="store_true", help="of undeclared columns"
    )

    for name, job in FOLDER_JOBS.items():
        add_command(name, partial(_run_folder_job, job), job, "--input", "--output")

    sample = add_command("sample", _write_sample, _write_sample, "--output")
    sample.add_argument(
        "--orders", type=int, default=10_000, help="default: %(default)s"
    )

    add_command("list", _list_queries, _list_queries)

    query = add_command("query", _run_query, _run_query, "--input")
    query.add_argument(
        "name", choices=find_queries(), metavar="NAME", help="see the command list"
    )
    query.add_argument("--output", metavar="FOLDER")
    query.add_argument(
        "--strict", action="store_true", help="make a check fail, not just report"
    )

    stream = add_command("stream", _run_stream, _run_stream, "--input", "--output")
    stream.add_argument("name", choices=[*STREAM_JOBS, *MULTI_TABLE_STREAM_JOBS])
    stream.add_argument(
        "--tables", metavar="FOLDER", help="the input tables that do not stream"
    )
    stream.add_argument("--files-per-batch", type=int, metavar="N")
    stream.add_argument(
        "--partitions", type=int, metavar="N", help="fixed at the first start"
    )
    stream.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. '5 minutes'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on a data or configuration error."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    try:
        options.run(options)
    except TallyloomError as error:
        logger.error("%s", error)
        return 1
    return 0
