"""The command line: list and run jobs, ingest the extracts, refresh everything from them, or start a stream."""

import argparse
import ast
import inspect
import logging
import tomllib
from collections.abc import Sequence
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fieldtally.ingest.load import ingest_extracts
from fieldtally.ingest.revisions import derive_changes
from fieldtally.ingest.summaries import summarize_staged
from fieldtally.plans import ingest, models, quality, reports, staging, warehouse
from fieldtally.refresh import refresh
from fieldtally.rules import REPORT_YEARS, CleaningRules, QuotaPlan
from fieldtally.session import build_session
from fieldtally.sources.extracts import (
    FILE_PATTERNS,
    ExtractLayout,
    extracts_in_folder,
    superseded_extracts,
)
from fieldtally.sources.jdbc import Database
from fieldtally.sources.scratch import scratch_scope
from fieldtally.sources.store import Store
from fieldtally.streaming import loading, monitoring
from fieldtally.streaming.feed import Feed
from fieldtally.tables import CHANGING_TABLES, DIM_COMPANY, DIM_GEOGRAPHY
from fieldtally.warehouse.facts import SurgeonMatch


def _get_public_functions(*modules) -> dict:
    return {
        name: func
        for module in modules
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = _get_public_functions(ingest, staging, warehouse, quality, reports, models)
STREAMS = _get_public_functions(loading, monitoring)


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:<32}{inspect.getdoc(job).splitlines()[0]}")
        return
    if args.command == "run" and _needs_target(args) != bool(args.target):
        parser.error(f"{args.job} {'takes no' if args.target else 'needs a'} --target")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("fieldtally").setLevel(logging.INFO)
    with scratch_scope():
        args.handler(build_session(args.master), args)


def _needs_target(args: argparse.Namespace) -> bool:
    return "target" in inspect.signature(
        JOBS[args.job]
    ).parameters and "jdbc_url" not in dict(args.set)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    target_kwargs = {"target": args.target} if args.target else {}
    _write_or_show(
        JOBS[args.job](spark, args.data, **target_kwargs, **_parse_options(args)), args
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    extracts = extracts_in_folder(
        spark, args.extracts, tuple(args.years), _build_extract_layout(args)
    )
    jdbc_options = (
        tomllib.loads(args.jdbc_options.read_text(encoding="utf-8"))
        if args.jdbc_options
        else {}
    )
    database = args.jdbc_url and Database(spark, args.jdbc_url, jdbc_options)
    staged_df = ingest_extracts(
        extracts,
        Store(spark, args.target, args.catalog),
        database=database,
        **_parse_options(args),
    )
    _write_or_show(summarize_staged(staged_df), args)


def _revisions(spark: SparkSession, args: argparse.Namespace) -> None:
    new_extracts = extracts_in_folder(
        spark, args.extracts, tuple(args.years), _build_extract_layout(args)
    )
    old_extracts = superseded_extracts(spark, args.extracts, new_extracts)
    _write_or_show(
        derive_changes(
            new_extracts,
            old_extracts,
            Store(spark, args.target),
            **_parse_options(args),
        ),
        args,
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    leaderboard_df = refresh(
        args.extracts,
        tuple(args.years),
        Store(spark, args.target, args.catalog),
        layout=_build_extract_layout(args),
        match=(
            SurgeonMatch.ALL_ATTRIBUTES
            if args.one_row_per_payment
            else SurgeonMatch.NAME_AND_STATE
        ),
        **_load_dimensions(spark, args.dimensions, refresh),
        **_parse_options(args),
    )
    _write_or_show(leaderboard_df, args)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    start_stream = STREAMS[args.stream]
    feed = Feed(args.inbox, args.files_per_batch, args.every)
    dimensions = _load_dimensions(spark, args.dimensions or args.target, start_stream)
    start_stream(
        feed, Store(spark, args.target), **dimensions, **_parse_options(args)
    ).awaitTermination()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    for table in CHANGING_TABLES:
        Store(spark, args.target).compact(table)


def _build_extract_layout(args: argparse.Namespace) -> ExtractLayout:
    return ExtractLayout(
        tuple(args.file_pattern or FILE_PATTERNS), tuple(args.header), args.multiline
    )


def _load_dimensions(
    spark: SparkSession, folder: str | None, func
) -> dict[str, DataFrame]:
    """Load from ``folder`` the static dimension tables that ``func`` accepts as parameters."""
    accepted_params = inspect.signature(func).parameters if folder else ()
    tables = {"companies": DIM_COMPANY, "geography": DIM_GEOGRAPHY}
    return {
        name: Store(spark, folder).read(table)
        for name, table in tables.items()
        if name in accepted_params
    }


def _parse_options(args: argparse.Namespace) -> dict[str, object]:
    options = {name: _parse_literal(value) for name, value in args.set}
    if args.rules:
        options["rules"] = CleaningRules.from_toml(
            args.rules.read_text(encoding="utf-8")
        )
    if args.quota_growth is not None:
        options["plan"] = QuotaPlan(growth=args.quota_growth)
    return options


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _parse_literal(text: str) -> object:
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="Spark master, such as local[*]; by default spark-submit's"
    )
    common_parser.add_argument("--rules", type=Path, help="TOML file of cleaning rules")
    common_parser.add_argument(
        "--quota-growth",
        type=Decimal,
        help="yearly growth that quotas expect, such as 0.08",
    )
    common_parser.add_argument(
        "--set",
        type=_pair,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option, such as year=2022",
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing it",
    )
    output_parser.add_argument(
        "--rows", type=int, default=30, help="how many rows to show"
    )

    parser = argparse.ArgumentParser(prog="fieldtally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run_parser = subparsers.add_parser(
        "run",
        parents=[common_parser, output_parser],
        help="run one job on a folder of tables",
    )
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument("--data", required=True, help="folder of input tables")
    run_parser.add_argument(
        "--target", help="folder for the tables that the job stores, if it stores any"
    )
    run_parser.set_defaults(handler=_run)

    extract_parser = argparse.ArgumentParser(
        add_help=False, parents=[common_parser, output_parser]
    )
    extract_parser.add_argument(
        "--extracts", required=True, help="folder of yearly CSV files"
    )
    extract_parser.add_argument(
        "--target", required=True, help="folder of the warehouse"
    )
    extract_parser.add_argument(
        "--years", type=int, nargs=2, default=REPORT_YEARS, metavar=("FIRST", "LAST")
    )
    extract_parser.add_argument(
        "--catalog", help="also enter the tables in this catalog, such as spark_catalog"
    )
    extract_parser.add_argument(
        "--file-pattern",
        action="append",
        help="a name with {year} in it; repeat, preferred one first",
    )
    extract_parser.add_argument(
        "--header",
        type=_pair,
        action="append",
        default=[],
        metavar="COLUMN=HEADER",
        help="another header for a column",
    )
    extract_parser.add_argument(
        "--multiline", action="store_true", help="quoted fields may hold line breaks"
    )

    ingest_parser = subparsers.add_parser(
        "ingest",
        parents=[extract_parser],
        help="load the CSV extracts into the staging table",
    )
    ingest_parser.add_argument(
        "--jdbc-url",
        help="load the staging table of this database instead of the target's",
    )
    ingest_parser.add_argument(
        "--jdbc-options",
        type=Path,
        help="TOML file of its options, such as user and password",
    )
    ingest_parser.set_defaults(handler=_ingest)

    revisions_parser = subparsers.add_parser(
        "revisions",
        parents=[extract_parser],
        help="find what republished extracts change",
    )
    revisions_parser.set_defaults(handler=_revisions)

    refresh_parser = subparsers.add_parser(
        "refresh",
        parents=[extract_parser],
        help="rebuild everything from the CSV extracts",
    )
    refresh_parser.add_argument(
        "--dimensions",
        help="folder with dim_company and dim_geography; by default the built-in seeds",
    )
    refresh_parser.add_argument(
        "--one-row-per-payment",
        action="store_true",
        help="match surgeons on all six attributes",
    )
    refresh_parser.set_defaults(handler=_refresh)

    stream_parser = subparsers.add_parser(
        "stream", parents=[common_parser], help="process files as they arrive"
    )
    stream_parser.add_argument("stream", choices=STREAMS)
    stream_parser.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    stream_parser.add_argument(
        "--target", required=True, help="folder of the tables to keep current"
    )
    stream_parser.add_argument(
        "--dimensions",
        help="folder with dim_company and dim_geography; by default the target",
    )
    stream_parser.add_argument(
        "--every", help="keep running at this interval; by default catch up and stop"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, default=Feed.files_per_batch
    )
    stream_parser.set_defaults(handler=_stream)

    compact_parser = subparsers.add_parser(
        "compact",
        parents=[common_parser],
        help="fold merged and streamed changes into plain files",
    )
    compact_parser.add_argument("--target", required=True, help="folder of the tables")
    compact_parser.set_defaults(handler=_compact)
    return parser
