"""Command-line interface. Exits with status 1 if a load or SQL statement is rejected."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from importlib import import_module

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from askhouse.model import POST_UPDATES
from askhouse.operators.keys import KeyViolationError
from askhouse.operators.profiling import exact_profile
from askhouse.operators.suggestions import suggest
from askhouse.plans.daily import LEDGER_TABLE, load_pending_days, find_late_updates
from askhouse.plans.deliveries import load_deliveries
from askhouse.plans.export import export_site
from askhouse.plans.loading import LoadBlocked, load_dump
from askhouse.plans.reports import rank_tags_in_dump, register_site_views
from askhouse.plans.suites import DEFAULT_MINIMUM_ROWS, MinimumRows
from askhouse.session import start_session
from askhouse.sources.jdbc import Database
from askhouse.sources.staging import StagingArea
from askhouse.sources.xml_tables import describe_fields, stage_xml
from askhouse.warehouse import TableNotFound, Warehouse

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result = arguments.command(start_session(), arguments)
    except (LoadBlocked, KeyViolationError, TableNotFound, AnalysisException) as error:
        print(error, file=sys.stderr)
        return 1
    if result is not None and arguments.output:
        result.write.parquet(arguments.output)
    elif result is not None and result.columns:
        result.show(arguments.rows, truncate=False)
    return 0


def _load_dump(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Parse, stage and validate a dump, and publish it if every check passes."""
    load_dump(
        arguments.dump,
        StagingArea(spark, arguments.staging),
        Warehouse(spark, arguments.warehouse),
        MinimumRows(*arguments.minimum_rows),
        resume=arguments.resume,
        foreign_keys=arguments.foreign_keys,
        free_layout=arguments.free_layout,
    ).raise_if_blocked()
    print(f"Published posts, tags and posts_tags in {arguments.warehouse}.")


def _load_deliveries(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Upsert a folder of XML deliveries into the warehouse."""
    load_deliveries(Warehouse(spark, arguments.warehouse), arguments.folder)


def _updates(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Validate and merge the days of a Parquet feed that are not yet in the load ledger."""
    warehouse = Warehouse(spark, arguments.warehouse)
    feed_df = spark.read.schema(POST_UPDATES.schema).parquet(arguments.feed)
    load_pending_days(warehouse, feed_df, arguments.through)
    return warehouse.table(LEDGER_TABLE).orderBy("load_day", ascending=False)


def _list_days_with_late_updates(
    spark: SparkSession, arguments: argparse.Namespace
) -> DataFrame:
    """List the already loaded days that have late-arriving updates in the feed."""
    feed_df = spark.read.schema(POST_UPDATES.schema).parquet(arguments.feed)
    days_df = find_late_updates(
        Warehouse(spark, arguments.warehouse), feed_df, arguments.since
    )
    return days_df.orderBy("load_day", ascending=False)


def _run_sql(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run a query or statement on the warehouse."""
    if arguments.dump_names:
        register_site_views(spark, arguments.warehouse, prefix="dump_", dump_names=True)
    return Warehouse(spark, arguments.warehouse).execute(arguments.statement)


def _stage_xml(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Stage arbitrary XML files as a typed table and describe its fields."""
    staging = StagingArea(spark, arguments.staging)
    return describe_fields(
        stage_xml(arguments.folder, arguments.row_tag, staging, arguments.name)
    )


def _export_warehouse(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Publish the warehouse's tables and keys to a database over JDBC."""
    export_site(Warehouse(spark, arguments.warehouse), Database(spark, arguments.url))


def _rank_tags(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Rank the tags of a dump without loading it."""
    return rank_tags_in_dump(spark, arguments.dump)


def _profile_table(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Profile the columns of a Parquet table."""
    return exact_profile(spark.read.parquet(arguments.table))


def _suggest_constraints(
    spark: SparkSession, arguments: argparse.Namespace
) -> DataFrame:
    """Suggest constraints for a Parquet table."""
    suggestions_df = suggest(spark.read.parquet(arguments.table))
    return suggestions_df.orderBy("column_name", "rule").select("code")


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run a job such as plans.users.user_cohorts on a folder of staged tables."""
    module, _, function = arguments.job.rpartition(".")
    return getattr(import_module(f"{__package__}.{module}"), function)(
        spark, arguments.data_dir
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="askhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *positionals: str, has_output: bool = True
    ):
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for positional in positionals:
            subparser.add_argument(positional)
        if has_output:
            subparser.add_argument(
                "--rows", type=int, default=100, help="how many rows to show"
            )
            subparser.add_argument(
                "--output", help="write all rows to this new Parquet folder"
            )
        return subparser

    load = add_command(
        "load", _load_dump, "dump", "staging", "warehouse", has_output=False
    )
    load.add_argument(
        "--minimum-rows",
        type=int,
        nargs=3,
        default=DEFAULT_MINIMUM_ROWS,
        metavar=("POSTS", "TAGS", "LINKS"),
        help="the sizes below which the dump is refused",
    )
    load.add_argument(
        "--resume", action="store_true", help="keep what a stopped run has staged"
    )
    load.add_argument(
        "--foreign-keys", action="store_true", help="refuse rows without a parent"
    )
    load.add_argument(
        "--free-layout", action="store_true", help="allow records across lines"
    )
    add_command("xml", _stage_xml, "folder", "row_tag", "staging", "name")
    add_command("deliveries", _load_deliveries, "folder", "warehouse", has_output=False)
    updates = add_command("updates", _updates, "feed", "warehouse")
    updates.add_argument(
        "--through",
        type=date.fromisoformat,
        default=date.today() - timedelta(days=1),
        help="the last day whose updates have all arrived (default: yesterday)",
    )
    missed = add_command("missed", _list_days_with_late_updates, "feed", "warehouse")
    missed.add_argument(
        "--since", type=date.fromisoformat, help="the first day to look at"
    )
    sql = add_command("sql", _run_sql, "warehouse", "statement")
    sql.add_argument(
        "--dump-names",
        action="store_true",
        help="add the views dump_posts, dump_tags and dump_posts_tags, with columns like TagName",
    )
    add_command("export", _export_warehouse, "warehouse", "url", has_output=False)
    add_command("top-tags", _rank_tags, "dump")
    add_command("profile", _profile_table, "table")
    add_command("suggest", _suggest_constraints, "table")
    add_command("run", _run_job, "job", "data_dir")
    return parser
