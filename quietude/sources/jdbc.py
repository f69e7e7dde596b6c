"""Reading canonical tables from an operator database over JDBC.

The connection comes from the environment (URL, user, password), never from code or plans.
Large tables are read in parallel by splitting a numeric column into ranges.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession

from quietude.sources.tables import CANONICAL_TABLES

URL_ENV, USER_ENV, PASSWORD_ENV = "QUIETUDE_DB_URL", "QUIETUDE_DB_USER", "QUIETUDE_DB_PASSWORD"

ROWS_PER_RANGE = 2_000_000
# top-ups are split by arrival, because one reseller's number may hold a large part of them
RANGE_COLUMNS = {"subscribers": "sub_id", "usage_monthly": "sub_id", "recharges": "received_at", "contacts": "sub_id",
                 "campaigns": "sub_id"}


def connection_from_environment() -> dict | None:
    url = os.environ.get(URL_ENV)
    if not url:
        return None
    conn = {"url": url}
    if os.environ.get(USER_ENV):
        conn["user"] = os.environ[USER_ENV]
    if os.environ.get(PASSWORD_ENV):
        conn["password"] = os.environ[PASSWORD_ENV]
    return conn


def read_jdbc(spark: SparkSession, conn: dict, table: str | None = None, query: str | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int = 8, fetch_size: int = 10000) -> DataFrame:
    """One table or one query; with a partition column the read is split into parallel ranges."""
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    reader = spark.read.format("jdbc").option("fetchsize", fetch_size)
    for k, v in conn.items():
        reader = reader.option(k, v)
    if table is not None:
        reader = reader.option("dbtable", table)
        if partition_column is not None:
            reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                      .option("upperBound", upper).option("numPartitions", partitions))
    else:
        reader = reader.option("query", query)
    return reader.load()


def read_in_ranges(spark: SparkSession, conn: dict, table: str, column: str, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """A whole table, read by as many connections as its row count asks for, each with a range of the column's values."""
    ends = read_jdbc(spark, conn, query=f"SELECT min({column}) AS low, max({column}) AS high, count(*) AS n FROM {table}").first()
    low, high, rows = ends
    if rows <= rows_per_range or low is None or low == high:
        return read_jdbc(spark, conn, table=table)
    return read_jdbc(spark, conn, table=table, partition_column=column, lower=low, upper=high,
                     partitions=math.ceil(rows / rows_per_range))


def load_from_database(spark: SparkSession, conn: dict, sources: dict[str, dict] | None = None) -> dict[str, DataFrame]:
    """Read several tables: sources maps a canonical name to read_jdbc keyword arguments.

    By default the canonical tables are read under their own names, those that grow with the base in parallel.
    """
    if sources is not None:
        return {name: read_jdbc(spark, conn, **spec) for name, spec in sources.items()}
    return {name: read_in_ranges(spark, conn, name, RANGE_COLUMNS[name]) if name in RANGE_COLUMNS else
            read_jdbc(spark, conn, table=name) for name in CANONICAL_TABLES}
