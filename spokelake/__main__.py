"""Run the bike-share product, or any one job, from the command line."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spokelake.bikeshare import ALL_FEEDS, PRODUCT_FEEDS, STATION_FEED, open_lake
from spokelake.jobs import discover_jobs
from spokelake.plans.ingest.file_import import import_raw_zone
from spokelake.plans.ingest.inspection import inventory, preview
from spokelake.plans.ingest.large_deliveries import ingest_large_documents
from spokelake.plans.ingest.product import compute_control_totals, run_product
from spokelake.sinks.lake import TABLES
from spokelake.sources.file_catalog import FileCatalog
from spokelake.sources.files import RawFiles
from spokelake.tables.table import Table
from spokelake.tables.vacuum import garbage
from spokelake.workspace import scratch_scope

MAX_DISPLAY_ROWS = 100


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spokelake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_lake_command(name: str, help_text: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.add_argument("root", help="the lake, as a path or a URI")
        return subparser

    publish_parser = add_lake_command(
        "publish", "ingest the raw files of a lake: trips, then stations"
    )
    publish_parser.add_argument(
        "--database", help="also register the datasets as tables here"
    )
    add_lake_command(
        "preview", "show good and bad records of the raw files, and write nothing"
    )
    add_lake_command("inventory", "count the files and bytes in a lake")
    add_lake_command(
        "catalog",
        "refresh the stored list of a lake's files, and show what has changed",
    )
    add_lake_command(
        "publish-large", "ingest station documents that are too large for one task each"
    )
    garbage_parser = add_lake_command(
        "garbage", "print the paths that a table no longer needs"
    )
    garbage_parser.add_argument("table")
    import_parser = add_lake_command(
        "import", "turn the raw files of a lake into tables for the jobs"
    )
    import_parser.add_argument("target", help="the folder for the tables")

    subparsers.add_parser("jobs", help="list the jobs")
    run_parser = subparsers.add_parser(
        "run", help="run one job on a folder of input tables"
    )
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument("source", help="the folder of the input tables")
    run_parser.add_argument("--root", help="the lake to write to, for jobs that write")
    run_parser.add_argument(
        "--output", help="store the result as Parquet here instead of showing it"
    )
    return parser


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=120)


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return

    spark = SparkSession.builder.appName("spokelake").getOrCreate()
    with scratch_scope(spark):
        _run_command(spark, parser, args)


def _run_command(
    spark: SparkSession, parser: argparse.ArgumentParser, args: argparse.Namespace
) -> None:
    if args.command == "run":
        job = discover_jobs()[args.job]
        if args.root and "root" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} writes no datasets and takes no --root")
        result = job(spark, args.source, **({"root": args.root} if args.root else {}))
        if args.output:
            result.write.parquet(args.output)
        else:
            _show(result)
        return

    lake = open_lake(spark, args.root, getattr(args, "database", None))
    raw_files = RawFiles(lake)
    if args.command == "publish":
        _show(
            compute_control_totals(lake, run_product(raw_files, lake)).orderBy("path")
        )
    elif args.command == "preview":
        for feed in PRODUCT_FEEDS:
            _show(
                preview(
                    feed.records(
                        raw_files.deliveries(feed), raw_files.schema(feed.schema_name)
                    )
                )
            )
    elif args.command == "inventory":
        _show(inventory(spark, args.root))
    elif args.command == "catalog":
        _show(FileCatalog(spark, args.root).refresh().filter("change != 'same'"))
    elif args.command == "publish-large":
        ingested_df = ingest_large_documents(
            raw_files, lake, STATION_FEED
        ).read_with_zone()
        _show(ingested_df.groupBy("load_period", "zone").count())
    elif args.command == "garbage":
        for path in garbage(Table.open(spark, lake.folder(TABLES, args.table))):
            print(path)
    else:
        import_raw_zone(raw_files, ALL_FEEDS, args.target)


if __name__ == "__main__":
    main()
