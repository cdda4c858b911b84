"""Command-line interface. Each job is a subcommand whose options are derived from its function signature."""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from gaugeflow.jobs import (
    archive,
    catalog,
    crawl,
    dataset,
    deliveries,
    full_run,
    merging,
    models,
    readings,
    release_changes,
    repairs,
)
from gaugeflow.plans.registry import get_named_queries
from gaugeflow.session import build_session, build_local_session
from gaugeflow.sources.releases import Release, open_release
from gaugeflow.sources.tables import InputError
from gaugeflow.streaming import pages as page_streams
from gaugeflow.streaming import readings as reading_streams


def query(
    spark: SparkSession, name: str, data_dir: str, output_path: str | None = None
) -> None:
    """Run a named query on a directory of tables, and write the result as Parquet or print its first rows."""
    queries = get_named_queries()
    if name not in queries:
        raise InputError(
            f"There is no query {name}. Choose from: {', '.join(sorted(queries))}"
        )
    result_df = queries[name](spark, data_dir)
    if output_path is None:
        result_df.show(truncate=40)
    else:
        result_df.write.parquet(output_path)


def show(spark: SparkSession, folder: str, table: str | None = None) -> Release | None:
    """Print the first rows of a published table, or list the tables in a job's output folder."""
    release = open_release(spark, folder)
    if table is None:
        return release
    if table not in release.schemas:
        raise InputError(
            f"{folder} has no table {table}. Choose from: {', '.join(sorted(release.schemas))}"
        )
    release.read(table).show(truncate=40)
    return None


_COMMANDS = (
    full_run.build_dataset_from_pages,
    crawl.build_catalog,
    crawl.build_discharge,
    crawl.reject_pages,
    dataset.build_dataset,
    dataset.build_dataset_from_files,
    dataset.extend_dataset,
    release_changes.compare_releases,
    merging.merge_datasets,
    dataset.number_stations,
    dataset.prepare_region_layer,
    dataset.export_with_sentinels,
    archive.load_catalog_files,
    archive.load_series_files,
    archive.audit_catalog_files,
    archive.find_damaged_files,
    archive.find_pending_work,
    archive.export_archive,
    archive.unpack_archive,
    archive.take_stock,
    deliveries.extract_wanted_series,
    deliveries.publish_quality_flags,
    repairs.redo_damaged_files,
    repairs.repair_catalog,
    catalog.refresh_catalog,
    catalog.deny_duplicates,
    readings.validate_readings,
    readings.upsert_readings,
    readings.merge_crawled_series,
    models.estimate_ungauged_flow,
    models.fill_series_gaps,
    models.forecast_discharge,
    models.homogenize_series,
    page_streams.stream_catalog,
    page_streams.stream_discharge_pages,
    page_streams.stream_fetch_health,
    reading_streams.stream_series_files,
    reading_streams.stream_station_status,
    query,
    show,
)


def _moment(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(function).parameters.items()
        if name != "spark"
    ]


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add one option per parameter, expanding dataclass parameters into one option per field."""
    for parameter in _get_cli_parameters(function):
        arg_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
        flag = "--" + parameter.name.replace("_", "-")
        converters = {date: date.fromisoformat, datetime: _moment}
        if dataclasses.is_dataclass(arg_type):
            _add_options(parser, arg_type)
        elif arg_type is bool:
            parser.add_argument(flag, action="store_true")
        elif typing.get_origin(parameter.annotation) is Sequence:
            parser.add_argument(
                flag,
                type=arg_type,
                nargs="+",
                default=(),
                required=parameter.default is parameter.empty,
            )
        elif parameter.default is parameter.empty:
            parser.add_argument(
                flag, type=converters.get(arg_type, arg_type), required=True
            )
        else:
            default = parameter.default
            parser.add_argument(
                flag,
                type=converters.get(arg_type, arg_type),
                default=default,
                help=f"default: {default}",
            )


def _build_arguments(function: Callable, args: argparse.Namespace) -> dict[str, object]:
    def resolve_argument(parameter: inspect.Parameter) -> object:
        arg_type = parameter.annotation
        return (
            arg_type(**_build_arguments(arg_type, args))
            if dataclasses.is_dataclass(arg_type)
            else vars(args)[parameter.name]
        )

    return {
        parameter.name: resolve_argument(parameter)
        for parameter in _get_cli_parameters(function)
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "gaugeflow", description="Build and maintain a river discharge dataset."
    )
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine, with this many cores"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function in _COMMANDS:
        doc = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            function.__name__.replace("_", "-"),
            help=doc.split("\n")[0],
            description=doc,
        )
        subparser.set_defaults(function=function)
        _add_options(subparser, function)
    return parser


def _print_result(result: object) -> None:
    if isinstance(result, Release):
        print(f"release {result.number}")
        for table in sorted(result.schemas):
            print(f"{table}\t{result.path(table)}")
    elif isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None:
        print(f"{result} written")


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        job_kwargs = _build_arguments(args.function, args)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("gaugeflow").setLevel(logging.INFO)
    spark = (
        build_session()
        if args.local_cores is None
        else build_local_session(args.local_cores)
    )
    try:
        _print_result(args.function(spark, **job_kwargs))
    except (InputError, FileExistsError) as error:
        parser.exit(1, f"gaugeflow: {error}\n")
