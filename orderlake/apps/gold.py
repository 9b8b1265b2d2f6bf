"""Refresh the gold tables from stored silver tables.

    spark-submit orderlake/apps/gold.py --silver SILVER --gold GOLD --database jdbc:postgresql://...

Each KPI replaces a Parquet folder under ``--gold`` and then the database table of its name.
The user and password come from the environment: DATABASE_USER and DATABASE_PASSWORD.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession

from orderlake.plans.gold import refresh_from_stored_silver
from orderlake.session import build_session
from orderlake.sources.sinks import Database


def arguments(args: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--silver", required=True)
    parser.add_argument("--gold", required=True)
    parser.add_argument("--database", required=True, help="JDBC address")
    parser.add_argument("--driver", help="JDBC driver class")
    return parser.parse_args(args)


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    login = {"user": os.environ.get("DATABASE_USER"), "password": os.environ.get("DATABASE_PASSWORD")}
    db = Database(options.database, options.driver, {k: v for k, v in login.items() if v},
                  stores_nan=not options.database.startswith("jdbc:derby:"))
    refresh_from_stored_silver(spark, options.silver, options.gold, db)


if __name__ == "__main__":
    run(build_session("orderlake-gold"), arguments())
