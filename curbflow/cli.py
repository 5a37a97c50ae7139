"""Build, validate and query the bronze, silver and gold layers of trip records."""

import argparse
import inspect
import json
import logging
import os
import time
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from curbflow.layouts import CAB_TYPES, FOR_HIRE, METERED, SOURCE_FILE_KEY
from curbflow.months import ALL_MONTHS, file_months
from curbflow.operators.frames import union_all
from curbflow.periods import Period
from curbflow.plans.bronze import (
    NoInput,
    bronze_rows,
    chosen_months,
    ingest_new_files,
    load_readable,
)
from curbflow.plans.cleaning import type_trips
from curbflow.plans.gold import ROLLUPS
from curbflow.plans.inputs import read_raw_trips
from curbflow.plans.refresh import apply_reissues, refresh
from curbflow.plans.relational import refresh_database
from curbflow.quality import checks, source_files
from curbflow.quality.queries import layer_reconciliation
from curbflow.registry import discover_queries
from curbflow.scratch import checkpoint
from curbflow.sources.catalog import register_tables
from curbflow.sources.database import Database
from curbflow.sources.landing import (
    file_listing,
    find_files,
    read_files,
    mark_corrupt_files,
)
from curbflow.sources.warehouse import Warehouse
from curbflow.sources.zones import read_zone_lookup
from curbflow.streaming import closed_hours, layers, monitors
from curbflow.streaming.feeds import read_bronze_streams, run_available_now
from curbflow.tables import CLEAN_TRIPS, LAYER_TABLES

PASSWORD_ENV_VAR = "CURBFLOW_DB_PASSWORD"
MAX_DISPLAY_ROWS = 50

# Have Spark delete checkpoint files once they are no longer referenced.
SESSION_SETTINGS = {"spark.cleaner.referenceTracking.cleanCheckpoints": "true"}


def _borough_demand_job(
    feeds: Sequence[DataFrame], warehouse: Warehouse
) -> DataStreamWriter:
    return monitors.borough_demand_job(
        feeds, warehouse, read_zone_lookup(warehouse.spark, str(warehouse.root))
    )


# Target table name -> (input cab types, streaming job factory).
STREAM_JOBS = {
    "clean_trips": (CAB_TYPES, layers.silver_job),
    **{
        rollup.table.name: (rollup.cab_types, partial(layers.gold_job, rollup=rollup))
        for rollup in ROLLUPS
    },
    "closed_hours": (METERED, closed_hours.closed_hours_job),
    "borough_demand": (CAB_TYPES, _borough_demand_job),
    "base_spells": (FOR_HIRE, monitors.base_activity_job),
    "sender_rejects": (CAB_TYPES, monitors.reject_monitor_job),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command on the active or a new Spark session, and return the exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            param_names = ", ".join(_get_query_defaults(query))
            print(
                f"{name}: {inspect.getdoc(query).splitlines()[0]}"
                + (f" [{param_names}]" if param_names else "")
            )
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("curbflow").setLevel(logging.INFO)
    builder = SparkSession.builder.appName("curbflow").config(map=SESSION_SETTINGS)
    try:
        return (
            options.run(
                SparkSession.getActiveSession() or builder.getOrCreate(), options
            )
            or 0
        )
    except NoInput as error:
        raise SystemExit(str(error)) from error


def _inspect(spark: SparkSession, options: argparse.Namespace) -> None:
    """Report missing or unreadable monthly files, gaps in date coverage, and schema drift."""
    files = mark_corrupt_files(
        spark, find_files(spark, options.landing, file_months(options.years))
    )
    listing = file_listing(spark, files)
    typed_trips = type_trips(bronze_rows(read_files(spark, files)))
    gaps = source_files.file_coverage(typed_trips, listing, options.years).filter(
        "empty_days > 0"
    )
    for report in map(checkpoint, (gaps, source_files.detect_schema_drift(listing))):
        report.orderBy(*SOURCE_FILE_KEY).show(report.count(), truncate=False)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite bronze, rebuild silver and upsert gold; resume the previous run if it failed."""
    warehouse = Warehouse(spark, options.warehouse)
    _load_source(
        spark,
        options,
        lambda raw: refresh(warehouse, raw, options.years, options.months),
    )


def _reload(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load new or reissued files into bronze and silver, keep all other data, and update the affected gold rows."""
    warehouse = Warehouse(spark, options.warehouse)
    months = file_months(options.years, options.months)
    _load_source(
        spark,
        options,
        lambda raw: apply_reissues(warehouse, chosen_months(raw, months)),
    )


def _refresh_database(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the three layers in a relational database."""
    properties = {
        "user": options.user,
        "password": os.environ.get(PASSWORD_ENV_VAR),
        "driver": options.jdbc_class,
    }
    database = Database(
        spark, options.url, {name: value for name, value in properties.items() if value}
    )
    _load_source(
        spark,
        options,
        lambda raw: refresh_database(database, raw, options.years, options.months),
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest newly landed files into bronze, then stream them to the selected tables."""
    warehouse = Warehouse(spark, options.warehouse)
    while True:
        ingest_new_files(warehouse, options.landing)
        for table in options.tables:
            cab_types, make_job = STREAM_JOBS[table]
            run_available_now(
                make_job(read_bronze_streams(warehouse, cab_types), warehouse)
            )
        if options.every is None:
            return
        time.sleep(60 * options.every)


def _audit(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run data quality checks on the stored layers; fail on invalid silver rows or gold primary key violations."""
    warehouse = Warehouse(spark, options.warehouse)
    gold_tables = [rollup.table for rollup in ROLLUPS]
    rule_checks = checkpoint(checks.audit(warehouse[CLEAN_TRIPS].read()))
    key_checks = checkpoint(
        union_all(
            checks.primary_key_check(spec.name, warehouse[spec].read(), spec.key)
            for spec in gold_tables
        )
    )
    for report in (
        rule_checks,
        key_checks,
        layer_reconciliation(spark, options.warehouse),
    ):
        report.show(truncate=False)
    # Duplicate trips across files are expected, as are gold rows for months that are no longer in silver.
    failures = union_all(
        [rule_checks.filter("check_name <> 'duplicate_keys'"), key_checks]
    ).filter("NOT passed")
    if failures.isEmpty():
        return 0
    print(
        f"To list the silver rows at fault: curbflow query silver_violations {options.warehouse}"
    )
    return 1


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run Spark SQL on the stored layers, such as silver.clean_trips or gold.hourly_fare_profile."""
    register_tables(Warehouse(spark, options.warehouse), LAYER_TABLES)
    _write_or_show(spark.sql(options.statement), options)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query on a warehouse or on a folder of source tables."""
    query = discover_queries()[options.name]
    defaults = _get_query_defaults(query)
    if unknown := [name for name, _ in options.set if name not in defaults]:
        raise SystemExit(
            f"{options.name} has no setting {unknown[0]}; see the list command."
        )
    params = {
        name: _parse_param_value(defaults[name], text) for name, text in options.set
    }
    _write_or_show(query(spark, options.folder, **params), options)


def _get_query_defaults(query: Callable[..., DataFrame]) -> dict[str, object]:
    """Return a query's parameter defaults by name, excluding the session and folder parameters."""
    return {
        parameter.name: parameter.default
        for parameter in list(inspect.signature(query).parameters.values())[2:]
    }


def _parse_param_value(default: object, text: str) -> object:
    if isinstance(default, Period):
        return Period(*map(date.fromisoformat, text.split("/")))
    if isinstance(default, date):
        return date.fromisoformat(text)
    return text if default is None else json.loads(text)


def _load_source(
    spark: SparkSession,
    options: argparse.Namespace,
    load: Callable[[DataFrame], object],
) -> None:
    if options.tables:
        load(read_raw_trips(spark, options.tables, options.cab_types))
    else:
        months = file_months(options.years, options.months)
        load_readable(
            spark, find_files(spark, options.landing, months, options.cab_types), load
        )


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="folder that holds the layers"
    )

    landing_parser = argparse.ArgumentParser(add_help=False)
    landing_parser.add_argument(
        "--landing", required=True, help="folder of monthly files"
    )

    load_parser = argparse.ArgumentParser(add_help=False)
    source_group = load_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--tables", help="folder of source tables")
    source_group.add_argument("--landing", help="folder of monthly files")
    load_parser.add_argument("--years", type=int, nargs="+", required=True)
    load_parser.add_argument(
        "--months", type=int, nargs="+", default=ALL_MONTHS, help="default: all twelve"
    )
    load_parser.add_argument(
        "--cab-types",
        nargs="+",
        choices=CAB_TYPES,
        default=CAB_TYPES,
        help="default: all three",
    )

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output",
        help="new folder for the whole result as Parquet; default: print the first rows",
    )

    parser = argparse.ArgumentParser(prog="curbflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("inspect", _inspect, landing_parser).add_argument(
        "--years", type=int, nargs="+", required=True
    )
    add_command("refresh", _refresh, load_parser, warehouse_parser)
    add_command("reload", _reload, load_parser, warehouse_parser)
    database_parser = add_command("refresh-database", _refresh_database, load_parser)
    database_parser.add_argument("--url", required=True, help="JDBC address")
    database_parser.add_argument(
        "--user", help=f"the password is read from ${PASSWORD_ENV_VAR}"
    )
    database_parser.add_argument(
        "--jdbc-class", help="class name of the database's JDBC library"
    )
    stream_parser = add_command("stream", _stream, landing_parser, warehouse_parser)
    stream_parser.add_argument("tables", nargs="+", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--every",
        type=float,
        metavar="MINUTES",
        help="look again this often; default: stop when done",
    )
    add_command("audit", _audit, warehouse_parser)
    add_command("sql", _sql, warehouse_parser, output_parser).add_argument("statement")
    query_parser = add_command("query", _query, output_parser)
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see the list command"
    )
    query_parser.add_argument("folder", help="a warehouse or a folder of source tables")
    query_parser.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("SETTING", "VALUE"),
        help="such as: day 2023-08-01, period 2023-01-01/2023-12-31, years '[2023, 2024]'",
    )
    subparsers.add_parser("list", help="List the named queries and their settings.")
    return parser
