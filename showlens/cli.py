"""Build, validate and analyze a catalog of episode ratings."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showlens.operators.checks import ValidationError, enforce_checks
from showlens.operators.reports import build_report_entries, render_report_text
from showlens.plans.build import TABLES
from showlens.plans.series_run import ROW_COUNT_COLUMNS, run_series, get_warehouse
from showlens.plans.validation import check_catalog, enforce_validation_log
from showlens.queries.index import all_queries
from showlens.queries.quality import validation_log
from showlens.session import build_session
from showlens.sources.catalog import ParquetSource
from showlens.sources.exports import export_table, read_export
from showlens.sources.schemas import SCHEMAS

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code, which is 1 if the data fails validation."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("showlens").setLevel(
        logging.WARNING if options.quiet else logging.INFO
    )
    try:
        options.command(options)
    except ValidationError as exc:
        log.error("stopped: %s", exc)
        return 1
    return 0


def _run_pipeline(options: argparse.Namespace) -> None:
    """Take series from the five dump files to validated tables, findings and exports."""
    spark = build_session()
    summary = run_series(
        spark,
        options.dumps,
        _requests(spark, options),
        options.output,
        rebuild=options.rebuild,
        strict=options.strict,
    )
    totals = [F.sum(name).alias(name) for name in ROW_COUNT_COLUMNS]
    summary.groupBy("status").agg(F.count("*").alias("series"), *totals).orderBy(
        "status"
    ).show()


def _print_report(options: argparse.Namespace) -> None:
    """Print one series' whole report from the output of a run."""
    spark = build_session()
    series_filter = F.col("series_id") == options.series_id
    findings, facts = (
        read_export(spark, options.output, name) for name in ("findings", "facts")
    )
    entries = build_report_entries(
        findings.filter(series_filter), facts.filter(series_filter)
    )
    for row in render_report_text(entries).toLocalIterator():
        print(row.text)


def _run_sql(options: argparse.Namespace) -> None:
    """Run a Spark SQL statement over the warehouse tables of a run."""
    spark = build_session()
    warehouse = get_warehouse(spark, options.output)
    for name in TABLES:
        warehouse.table(name).read().createOrReplaceTempView(name)
    spark.sql(options.statement).show(options.rows, truncate=False)


def _run_checks(options: argparse.Namespace) -> None:
    """Run every hard check over a folder of tables, and fail if one of them does."""
    spark = build_session()
    if options.per_series or options.output:
        enforce_validation_log(validation_log(spark, options.data, options.output))
    else:
        enforce_checks(check_catalog(ParquetSource(spark, options.data)))


def _query(options: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of tables."""
    query = all_queries()[options.name]
    store_kwargs = {"store": options.store} if options.store else {}
    if store_kwargs and "store" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{options.name} stores no tables; use --output to keep its result"
        )
    result = query(build_session(), options.data, **store_kwargs)
    if options.output:
        result = export_table(result, options.output, options.name)
    result.show(options.rows)


def _list_queries(options: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in all_queries().items():
        print(f"{name:26} {query.__doc__.splitlines()[0]}")


def _requests(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    if options.requests:
        return spark.read.schema(SCHEMAS["series_requests"]).parquet(options.requests)
    if options.series:
        start_years = F.create_map(*map(F.lit, chain(*dict(options.series).items())))
        return spark.tvf.explode(start_years).toDF("tconst", "startyear")
    return None


def _parse_series_request(text: str) -> tuple[str, int]:
    series_id, _, year = text.partition(":")
    if not year.isdecimal():
        raise argparse.ArgumentTypeError(f"expected ID:YEAR, got {text!r}")
    return series_id, int(year)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="showlens", description=__doc__)
    parser.add_argument(
        "--quiet", action="store_true", help="log only warnings and errors"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    run = add_command("run", _run_pipeline)
    run.add_argument("--dumps", required=True, help="folder of the five .tsv.gz dumps")
    run.add_argument(
        "--output", required=True, help="folder for the warehouse and the exports"
    )
    selection_group = run.add_mutually_exclusive_group()
    selection_group.add_argument(
        "--series",
        nargs="+",
        type=_parse_series_request,
        metavar="ID:YEAR",
        help="default: the whole catalog",
    )
    selection_group.add_argument(
        "--requests", help="Parquet table of tconst and startyear"
    )
    run.add_argument(
        "--rebuild", action="store_true", help="replace finished tables too"
    )
    run.add_argument(
        "--strict", action="store_true", help="publish nothing if any series fails"
    )

    report = add_command("report", _print_report)
    sql = add_command("sql", _run_sql)
    report.add_argument("series_id")
    sql.add_argument("statement")
    sql.add_argument("--rows", type=int, default=200, help="how many rows to show")
    for command_parser in (report, sql):
        command_parser.add_argument(
            "--output", required=True, help="the run's output folder"
        )

    check = add_command("check", _run_checks)
    check.add_argument("--data", required=True, help="folder of the Parquet tables")
    check.add_argument(
        "--per-series", action="store_true", help="name the series that fail"
    )
    check.add_argument(
        "--output", help="check per series, and keep the whole log in this folder"
    )

    query = add_command("query", _query)
    query.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="see the list command"
    )
    query.add_argument("--data", required=True, help="folder of the Parquet tables")
    query.add_argument(
        "--store", help="folder in which the query keeps its tables between runs"
    )
    query.add_argument(
        "--output", help="folder to export the result to, as NAME.parquet"
    )
    query.add_argument("--rows", type=int, default=20, help="how many rows to show")

    add_command("list", _list_queries)
    return parser
