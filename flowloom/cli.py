"""Command-line interface to build, publish and inspect datasets, or run a built-in job."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from flowloom.operators.pools import build_pools
from flowloom.plans.dataset import build_dataset
from flowloom.plans.inspection import inspect_store
from flowloom.plans.publishing import publish_capture
from flowloom.queries import (
    addresses,
    day_files,
    enrichment,
    features,
    feeds,
    models,
    profiles,
    store,
    streams,
)
from flowloom.session import build_session
from flowloom.settings import Settings, load_settings
from flowloom.sources.day_store import DayStore
from flowloom.sources.deliveries import CsvSource, plain_file_reader
from flowloom.sources.feed_files import read_feed_files
from flowloom.sources.versions import SnapshotTable

_JOB_MODULES = (
    day_files,
    store,
    feeds,
    enrichment,
    features,
    profiles,
    addresses,
    streams,
    models,
)


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of :mod:`flowloom.queries`, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _create_csv_source(spark: SparkSession, settings: Settings) -> CsvSource:
    return CsvSource(
        settings.catalog,
        plain_file_reader(spark, settings.day_files),
        DayStore(spark, f"{settings.output}/quarantine"),
        infer_types=settings.infer_types,
        drop_repeated_headers=settings.drop_repeated_headers,
    )


def _build(options: argparse.Namespace) -> None:
    settings = load_settings(options.settings)
    spark = build_session()
    write_features = (
        settings.write_features if options.features is None else options.features
    )
    dataset = build_dataset(
        options.days or settings.days,
        _create_csv_source(spark, settings),
        read_feed_files(spark, settings.feeds, settings.static_addresses),
        DayStore(spark, f"{settings.output}/store", settings.store_format),
        force=options.force,
        sample_size=settings.sample_size if options.sample is None else options.sample,
        feature_table=(
            SnapshotTable(spark, f"{settings.output}/features")
            if write_features
            else None
        ),
        leave_out=settings.leave_out,
        keep_text=settings.keep_text,
        seed=settings.seed,
        days_per_commit=settings.days_per_commit,
    )
    print(json.dumps(dataset.summary(), indent=2))


def _publish(options: argparse.Namespace) -> None:
    settings = load_settings(options.settings)
    spark = build_session()
    pools = build_pools(
        read_feed_files(spark, settings.feeds, settings.static_addresses)
    )
    days = options.days or settings.days
    source = _create_csv_source(spark, settings)
    day_sizes = publish_capture(days, source, pools, options.folder, seed=settings.seed)
    print(json.dumps(day_sizes, indent=2))


def _inspect(options: argparse.Namespace) -> None:
    print(json.dumps(inspect_store(DayStore(build_session(), options.store)), indent=2))


def _query(options: argparse.Namespace) -> None:
    job = discover_jobs()[options.name]
    job_kwargs = {"output_dir": options.save_in} if options.save_in else {}
    if job_kwargs and "output_dir" not in inspect.signature(job).parameters:
        raise ValueError(
            f"{options.name} saves nothing besides its result; use --output"
        )
    result_df = job(build_session(), options.data_dir, **job_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def _list(options: argparse.Namespace) -> None:
    summaries = {
        name: job.__doc__.splitlines()[0] for name, job in discover_jobs().items()
    }
    print(
        "".join(f"{name:31}{summary}\n" for name, summary in summaries.items()), end=""
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="flowloom")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    build_cmd = subparsers.add_parser(
        "build", help="enrich days, store them and make the features"
    )
    build_cmd.add_argument("settings", help="a TOML file of paths, days and feeds")
    build_cmd.add_argument(
        "--days", nargs="+", help="the days to build, if not the configured ones"
    )
    build_cmd.add_argument(
        "--force", action="store_true", help="recompute days already stored"
    )
    build_cmd.add_argument(
        "--sample", type=int, help="the most feature rows to keep; 0 keeps all"
    )
    build_cmd.add_argument(
        "--features",
        action=argparse.BooleanOptionalAction,
        help="write the feature table",
    )
    build_cmd.set_defaults(run=_build)

    publish_cmd = subparsers.add_parser(
        "publish", help="write enriched days under their own CSV headers"
    )
    publish_cmd.add_argument("settings", help="a TOML file of paths, days and feeds")
    publish_cmd.add_argument("folder", help="a new folder for the CSV files")
    publish_cmd.add_argument(
        "--days", nargs="+", help="the days, if not the configured ones"
    )
    publish_cmd.set_defaults(run=_publish)

    inspect_cmd = subparsers.add_parser(
        "inspect", help="show a store's days, labels and some of its flows"
    )
    inspect_cmd.add_argument(
        "store", help="the folder of a day store, such as <output>/store"
    )
    inspect_cmd.set_defaults(run=_inspect)

    query_cmd = subparsers.add_parser(
        "query", help="run a ready-made job on a folder of tables"
    )
    query_cmd.add_argument(
        "name", choices=discover_jobs(), metavar="name", help="see 'list'"
    )
    query_cmd.add_argument("data_dir", help="the folder of the Parquet tables")
    query_cmd.add_argument(
        "--output", help="a new folder for the result; by default it is shown"
    )
    query_cmd.add_argument(
        "--save-in", help="a folder for the stores and models that the job saves"
    )
    query_cmd.set_defaults(run=_query)

    subparsers.add_parser("list", help="describe the ready-made jobs").set_defaults(
        run=_list
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("flowloom").setLevel(logging.INFO)
    try:
        options.run(options)
    except (ValueError, FileNotFoundError) as error:
        parser.exit(2, f"flowloom: {error}\n")
