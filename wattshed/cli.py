"""Command-line interface to list and run named queries, extract PostgreSQL tables and compact stored tables."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wattshed.functions.times import to_utc
from wattshed.jobs.bootstrap import RAW_TABLES, extract_table
from wattshed.jobs.compaction import TARGET_FILE_BYTES, compact
from wattshed.plans.catalog import SUBJECTS, Query, get_all_queries, get_subject_queries
from wattshed.session import get_spark
from wattshed.sources.folders import get_run_scratch_folder
from wattshed.sources.jdbc import Database
from wattshed.sources.store import Store

RAW_TABLES_BY_NAME = {table.name: table for table in RAW_TABLES}


def moment(text: str) -> datetime:
    """Parse an ISO-8601 timestamp or "now". Timestamps without an offset are treated as UTC."""
    return datetime.now(UTC) if text == "now" else to_utc(datetime.fromisoformat(text))


def optional_moment(text: str) -> datetime | None:
    return None if text == "never" else moment(text)


# Option parsers by query parameter annotation. Apart from bool flags, other types are only available from Python.
OPTION_TYPES = {
    str: str,
    str | None: str,
    int: int,
    datetime: moment,
    datetime | None: optional_moment,
}
# Defaults for timestamp options. Any others have no sensible default and are required.
TIMESTAMP_OPTION_DEFAULTS = {"as_of": "now", "backfill_until": "never"}


def _get_query_options(query: Query) -> list[inspect.Parameter]:
    keyword_params = (
        p
        for p in inspect.signature(query).parameters.values()
        if p.kind is p.KEYWORD_ONLY
    )
    return [
        param for param in keyword_params if param.annotation in (bool, *OPTION_TYPES)
    ]


def _add_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    flag = "--" + option.name.replace("_", "-")
    parse = OPTION_TYPES.get(option.annotation)
    is_timestamp = parse in (moment, optional_moment)
    if option.annotation is bool:
        parser.add_argument(flag, action="store_true")
    elif is_timestamp and option.name not in TIMESTAMP_OPTION_DEFAULTS:
        parser.add_argument(flag, type=parse, required=True)
    else:
        default = TIMESTAMP_OPTION_DEFAULTS.get(option.name, option.default)
        parser.add_argument(
            flag, type=parse, default=default, help="default: %(default)s"
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wattshed", description="Power-grid analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the named queries")

    query_subparsers = subparsers.add_parser(
        "run", help="run a named query"
    ).add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in get_all_queries().items():
        query_parser = query_subparsers.add_parser(name, description=query.__doc__)
        query_parser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
        query_parser.add_argument(
            "--output",
            help="a new folder for the result as Parquet; otherwise its top is shown",
        )
        for option in _get_query_options(query):
            _add_option(query_parser, option)

    extract_parser = subparsers.add_parser(
        "extract", help="copy a raw table out of the database named by POSTGRES_*"
    )
    extract_parser.add_argument("table", choices=RAW_TABLES_BY_NAME)
    extract_parser.add_argument("--store", required=True, help="the store's location")
    extract_parser.add_argument(
        "--slices", type=int, default=8, help="the number of connections"
    )
    extract_parser.set_defaults(output=None)

    compact_parser = subparsers.add_parser(
        "compact", help="merge the small files of a raw table's finished days"
    )
    compact_parser.add_argument(
        "table",
        choices=[
            name for name, table in RAW_TABLES_BY_NAME.items() if table.time_column
        ],
    )
    compact_parser.add_argument("--store", required=True, help="the store's location")
    compact_parser.add_argument(
        "--as-of", type=moment, default="now", help="default: %(default)s"
    )
    compact_parser.add_argument(
        "--target-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="default: %(default)s",
    )
    compact_parser.set_defaults(output=None)
    return parser


def _format_listing() -> str:
    lines = []
    for subject in SUBJECTS:
        lines += [
            subject,
            *(
                f"  {name:30}{query.__doc__}"
                for name, query in get_subject_queries(subject).items()
            ),
        ]
    return "\n".join(lines)


def _run_selected_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.command == "extract":
        store = Store(spark, args.store)
        table = RAW_TABLES_BY_NAME[args.table]
        return extract_table(
            store, table, Database.from_environment(), slices=args.slices
        )
    if args.command == "compact":
        store = Store(spark, args.store)
        table = RAW_TABLES_BY_NAME[args.table]
        return compact(store, table, args.as_of, args.target_bytes)
    query = get_all_queries()[args.query]
    options = {
        option.name: getattr(args, option.name) for option in _get_query_options(query)
    }
    return query(spark, args.data, **options)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        print(_format_listing())
        return
    spark = get_spark()
    with get_run_scratch_folder(spark):
        result_df = _run_selected_query(spark, args)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show(truncate=40)
