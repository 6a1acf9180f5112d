"""Commands for running against a live warehouse, with every setting on the command line.

::

    python -m tablescope warehouse-report --metastore-url jdbc:mysql://db/hive --metastore-names upper \\
        --properties db.json --database ods_member --stored /warehouse/text_table_rows --archive /warehouse/report_runs --hive
    python -m tablescope gate --table score_rows=1000 --table word_lines=3 --folder /data --interval 3 --timeout 600
    python -m tablescope load-people /landing/people /warehouse/people /warehouse/people_ledger --format orc
    python -m tablescope fill-rate-change /warehouse/report_runs

A properties file is a JSON object with what the database connection needs, such as ``user``,
``password`` and ``driver``, so that no password stands on a command line.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import DataFrame, SparkSession

from tablescope.plans import warehouse
from tablescope.plans.gate import wait_for_tables
from tablescope.plans.metastore import METASTORE_KEYS, Metastore
from tablescope.plans.people import read_people_text
from tablescope.plans.people_loads import load_new_files, rejected_people_files
from tablescope.sources.jdbc import JdbcTables
from tablescope.sources.tables import CatalogTables, FolderTables


def _properties(path: str | None) -> dict[str, str]:
    if path is None:
        return {}
    with open(path, encoding="utf-8") as file:
        return json.load(file)


def warehouse_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fill rates of all databases, from the metastore's database and the session catalog."""
    tables = JdbcTables(spark, args.metastore_url, _properties(args.properties), METASTORE_KEYS, quote=args.quote, upper=args.metastore_names == "upper")
    own = {database: CatalogTables(spark, database) for database in args.database}
    rows = warehouse.warehouse_fill_rates(Metastore.from_source(tables), spark.read.format(args.format).load(args.stored), own)
    return warehouse.run_warehouse_report(rows, args.archive, args.report_table)


def _least(text: str) -> tuple[str, int]:
    name, _, least = text.partition("=")
    return name, int(least or 1)


def gate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Wait until every table has enough rows; fail, naming the short ones, when time is up."""
    if args.jdbc_url:
        source = JdbcTables(spark, args.jdbc_url, _properties(args.properties))
    elif args.folder:
        source = FolderTables(spark, args.folder, args.format)
    else:
        source = CatalogTables(spark)
    return wait_for_tables(spark, source, dict(args.table), args.interval, args.timeout)


def load_people(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add the new files of a landing folder to the people folder; print the rejected ones."""
    log = load_new_files(read_people_text(spark, args.source), args.target, args.ledger, args.format)
    rejected_people_files(spark, args.ledger).show(args.show, truncate=False)
    return log


def fill_rate_change(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """What the last run of each database changed against the run before."""
    return warehouse.fill_rate_change(spark.read.parquet(args.archive)).where("status <> 'same'")


def parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--hive", action="store_true", help="use the Hive catalog that the session is configured for")
    common.add_argument("--show", type=int, default=20, help="rows of the result to print")
    out = argparse.ArgumentParser(prog="tablescope")
    commands = out.add_subparsers(required=True)

    def command(name: str, run) -> argparse.ArgumentParser:
        added = commands.add_parser(name, help=run.__doc__, parents=[common])
        added.set_defaults(run=run)
        return added

    report = command("warehouse-report", warehouse_report)
    report.add_argument("--metastore-url", required=True, help="JDBC address of the metastore's database")
    report.add_argument("--metastore-names", choices=("lower", "upper"), default="lower", help="how that database writes table and column names")
    report.add_argument("--quote", default='"', help="what it quotes names with")
    report.add_argument("--properties", help="JSON file with connection properties")
    report.add_argument("--database", action="append", default=[], help="database whose tables are in the catalog (repeatable)")
    report.add_argument("--stored", required=True, help="folder with the rows of all other tables (tbl_id, fields)")
    report.add_argument("--format", default="parquet", help="format of that folder")
    report.add_argument("--archive", required=True, help="Parquet folder that collects the counts of all runs")
    report.add_argument("--report-table", default=warehouse.REPORT_TABLE)

    hold = command("gate", gate)
    hold.add_argument("--table", action="append", required=True, type=_least, metavar="NAME=ROWS", help="table and its least row count (repeatable)")
    hold.add_argument("--interval", type=float, default=3.0, help="seconds between counts")
    hold.add_argument("--timeout", type=float, default=600.0, help="seconds after which the gate fails")
    hold.add_argument("--folder", help="folder with the tables; without it and --jdbc-url the catalog is asked")
    hold.add_argument("--format", default="parquet", help="format of the tables in the folder")
    hold.add_argument("--jdbc-url", help="database with the tables")
    hold.add_argument("--properties", help="JSON file with connection properties")

    people = command("load-people", load_people)
    people.add_argument("source", help="folder of 'name age' text files")
    people.add_argument("target", help="folder that all loads add to")
    people.add_argument("ledger", help="folder that records every file taken up")
    people.add_argument("--format", choices=("orc", "parquet"), default="orc")

    change = command("fill-rate-change", fill_rate_change)
    change.add_argument("archive", help="Parquet folder that warehouse-report writes to")
    return out


COMMANDS = ("warehouse-report", "gate", "load-people", "fill-rate-change")


def main(argv: list[str]) -> int:
    args = parser().parse_args(argv)
    builder = SparkSession.builder.appName(f"tablescope-{argv[0]}")
    spark = (builder.enableHiveSupport() if args.hive else builder).getOrCreate()
    args.run(spark, args).show(args.show, truncate=False)
    return 0
