"""The command line. It exits with status 1 if any requested day failed, so that a scheduler can retry or alert."""

import argparse
import inspect
import json
import logging
import textwrap
from collections.abc import Sequence
from dataclasses import fields
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from towerlake.analytics import extras
from towerlake.errors import LoadError
from towerlake.functions.naming import parse_run_date
from towerlake.plans import compaction, gate, recovery
from towerlake.plans.daily_load import DailyLoad, LoadResult, days_between
from towerlake.queries.catalog import discover_queries
from towerlake.session import build_session
from towerlake.settings import Settings
from towerlake.sources.lake import Lake
from towerlake.sources.landing import Landing
from towerlake.sources.load_log import Stage
from towerlake.sources.versions import RETENTION_PERIOD
from towerlake.streaming.files import FileLoader, watch_folder

logger = logging.getLogger(__name__)

# How many rows of a result are printed. Use --output for all of them.
_MAX_DISPLAY_ROWS = 100
_TABLES = (
    "bronze",
    "silver",
    "gold_hourly",
    "gold_daily",
    "quarantine",
    "quality_reports",
    "load_checks",
)


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command, in the given session or a new one, and return the exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("towerlake").setLevel(logging.INFO)
    try:
        options.command(spark or build_session(options.master), options)
    except LoadError as error:
        logger.error("%s", error, exc_info=error.__cause__)
        return 1
    return 0


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load these days from their files, replacing what the lake holds for them."""
    _report_load_results(
        _build_daily_load(spark, options).run(
            Landing.from_folder(spark, options.source, options.dates), options.dates
        )
    )


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the days of a range that are not loaded yet."""
    landing = Landing.from_folder(
        spark, options.source, days_between(options.first, options.last)
    )
    _report_load_results(
        _build_daily_load(spark, options).backfill(landing, options.first, options.last)
    )


def _resume(spark: SparkSession, options: argparse.Namespace) -> None:
    """Finish every load that stopped, from the stage at which it did."""
    load = _build_daily_load(spark, options)
    landing = (
        Landing.from_folder(spark, options.source, load.unfinished())
        if options.source
        else None
    )
    _report_load_results(load.resume(landing))


def _reprocess(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild silver and gold from bronze, for example under new signal bounds."""
    _report_load_results(
        _build_daily_load(spark, options).reprocess(options.dates or None)
    )


def _recover(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring back the quarantined readings that failed only on their notation."""
    for day in recovery.recover_quarantined_rows(
        Lake(spark, options.lake), options.dates or None, _build_settings(options)
    ):
        print(json.dumps({"date": str(day), "recovered": True}))


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the small files of bronze."""
    for day in compaction.compact(
        Lake(spark, options.lake).bronze, options.dates or None
    ):
        print(json.dumps({"date": str(day), "compacted": True}))


def _gate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Check these days' files without loading them."""
    landing = Landing.from_folder(spark, options.source, options.dates)
    result = gate.run_quality_gate(
        Lake(spark, options.lake), landing, options.dates, _build_settings(options)
    )
    _show(result.verdicts.orderBy("processing_date"))
    result.raise_for_failures()


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load each daily file as it lands."""
    loader = FileLoader.for_folder(_build_daily_load(spark, options), options.source)
    loader.start(watch_folder(spark, options.source), options.every).awaitTermination()


def _status(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show how the loads of the latest days ended, and how many rows they wrote."""
    _show(
        Lake(spark, options.lake)
        .log.outcomes()
        .orderBy("processing_date", ascending=False)
    )


def _paths(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the folders of a table's current files, for other programs that read Parquet."""
    for path in getattr(Lake(spark, options.lake), options.table).paths(
        options.dates or None
    ):
        print(path)


def _unused(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the paths of superseded and half-written data, which can be deleted."""
    for path in Lake(spark, options.lake).unused(timedelta(hours=options.grace_hours)):
        print(path)


def _breakdown(spark: SparkSession, options: argparse.Namespace) -> None:
    """Break traffic and signal down by one of the files' extra columns."""
    _write_or_show(
        extras.breakdown_by_extra_column(
            Lake(spark, options.lake).silver, options.column, options.dates or None
        ),
        options,
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query on a lake or a folder of extracts."""
    _write_or_show(discover_queries()[options.name](spark, options.data), options)


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result)


def _build_settings(options: argparse.Namespace) -> Settings:
    return Settings(
        **{field.name: getattr(options, field.name) for field in fields(Settings)}
    )


def _build_daily_load(spark: SparkSession, options: argparse.Namespace) -> DailyLoad:
    return DailyLoad(Lake(spark, options.lake), _build_settings(options))


def _show(result: DataFrame) -> None:
    result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _report_load_results(result: LoadResult) -> None:
    """Print one JSON line per day, then fail if any day did."""
    counts = {stage.label: result.row_counts(stage) for stage in Stage}
    failures = result.failures
    warnings = result.warnings
    for day in sorted({*result.loaded, *failures}):
        line = {
            "date": str(day),
            "rows": {label: rows[day] for label, rows in counts.items() if day in rows},
        }
        if day in warnings:
            line["warnings"] = warnings[day]
        if day in failures:
            line["failed"] = str(failures[day])
        print(json.dumps(line))
    result.raise_for_failures()


def _wrap_and_indent(text: str) -> str:
    return textwrap.indent(textwrap.fill(" ".join(text.split()), 100), " " * 6)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="towerlake", description="Load and analyse daily cell-tower readings."
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    commands = parser.add_subparsers(required=True)

    lake = argparse.ArgumentParser(add_help=False)
    lake.add_argument("--lake", required=True, help="root folder of the tables")
    job = argparse.ArgumentParser(add_help=False, parents=[lake])
    for field in fields(Settings):
        job.add_argument(
            f"--{field.name.replace('_', '-')}", type=field.type, default=field.default
        )
    job_with_source = argparse.ArgumentParser(add_help=False, parents=[job])
    job_with_source.add_argument(
        "--source", required=True, help="folder of the daily CSV files"
    )
    result = argparse.ArgumentParser(add_help=False)
    result.add_argument(
        "--output",
        help="new folder for the whole result as Parquet; without it, some rows are shown",
    )

    def add(
        command, *parents: argparse.ArgumentParser, **details
    ) -> argparse.ArgumentParser:
        about = inspect.getdoc(command)
        added = commands.add_parser(
            command.__name__[1:],
            parents=parents,
            help=about,
            description=about,
            **details,
        )
        added.set_defaults(command=command)
        return added

    day = {"type": parse_run_date, "help": "YYYY-MM-DD or YYYYMMDD"}
    add(_run, job_with_source).add_argument("dates", nargs="+", **day)
    backfill = add(_backfill, job_with_source)
    backfill.add_argument("first", **day)
    backfill.add_argument("last", **day)
    add(_resume, job).add_argument(
        "--source", help="folder of the daily CSV files, in case one must be read again"
    )
    add(_reprocess, job).add_argument("dates", nargs="*", **day)
    add(_recover, job).add_argument("dates", nargs="*", **day)
    add(_compact, lake).add_argument("dates", nargs="*", **day)
    add(_gate, job_with_source).add_argument("dates", nargs="+", **day)
    watch = add(_watch, job_with_source)
    watch.add_argument(
        "--every", help='such as "1 minute"; without it, load what is there and stop'
    )
    add(_status, lake)
    paths = add(_paths, lake)
    paths.add_argument("table", choices=_TABLES)
    paths.add_argument("dates", nargs="*", **day)
    add(_unused, lake).add_argument(
        "--grace-hours",
        type=float,
        default=RETENTION_PERIOD / timedelta(hours=1),
        help="longer than any read or write takes",
    )
    breakdown = add(_breakdown, lake, result)
    breakdown.add_argument("column", help="its exact name in the headers")
    breakdown.add_argument("dates", nargs="*", **day)

    queries = discover_queries()
    listing = "\n".join(
        f"  {name}\n{_wrap_and_indent(inspect.getdoc(query))}"
        for name, query in queries.items()
    )
    query = add(
        _query,
        result,
        epilog=f"queries:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument("name", choices=queries, metavar="name")
    query.add_argument(
        "--data", required=True, help="root of a lake, or a folder of Parquet extracts"
    )
    return parser
