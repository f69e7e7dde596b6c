"""Ingest jobs: operator extracts and databases into the canonical tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quietude.functions.hashing import key_from_environment, pseudonymizer
from quietude.operators import contract as K
from quietude.plans.quality import ContractError, gate_tables
from quietude.session import work_dir
from quietude.sources import extract as X
from quietude.sources import jdbc as J
from quietude.sources import wide as W
from quietude.sources.tables import CANONICAL_TABLES, load_tables, move, read_table, table_path


def wide_usage_to_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Canonical subscriber-month usage rows from the wide four-month extract (active months only)."""
    return W.monthly_usage(read_table(spark, source_dir, "wide_usage"))


def wide_subscribers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Canonical subscriber rows from the wide extract."""
    return W.subscribers(read_table(spark, source_dir, "wide_usage"))


def wide_recharges_to_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top-up events expanded from the wide extract's monthly recharge totals."""
    return W.recharge_events(read_table(spark, source_dir, "wide_usage"))


def adapter_silence_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Adapter self-check: share of numbers active in a month with no usage the next month."""
    return W.silence_share(W.monthly_usage(read_table(spark, source_dir, "wide_usage")))


def ingest_subscriber_job(spark: SparkSession, raw: DataFrame, output_dir: str, strict: bool = True,
                          key: bytes | None = None) -> DataFrame:
    """Parse a text subscriber extract, validate it, write the canonical table and the cast-failure
    and contract reports; stop before writing the table when strict and the contract has errors."""
    rows, failures = X.canonical_subscribers(spark, raw, key=key)
    staged = f"{output_dir}/staged_subscribers"
    rows.write.mode("overwrite").parquet(staged)
    rows = spark.read.parquet(staged)
    failures.write.mode("overwrite").parquet(f"{output_dir}/cast_failures")
    issues = K.all_issues(spark, {"subscribers": rows}, only=["subscribers"])
    issues.write.mode("overwrite").parquet(f"{output_dir}/issues")
    errors = spark.read.parquet(f"{output_dir}/issues").filter(F.col("severity") == K.ERROR).count()
    if strict and errors:
        raise ContractError(f"subscriber extract failed the contract with {errors} error finding(s)")
    rows.write.mode("overwrite").parquet(f"{output_dir}/subscribers")
    return spark.read.parquet(f"{output_dir}/subscribers")


def ingest_subscriber_extract(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                              strict: bool = False) -> DataFrame:
    """Canonical subscriber rows from the text subscriber extract (ids pseudonymised)."""
    raw = read_table(spark, source_dir, "subscriber_extract")
    raw = raw.select(*[F.col(c).cast("string").alias(c) for c in raw.columns])
    return ingest_subscriber_job(spark, raw, output_dir or work_dir(spark, "ingest"), strict=strict)


def ingest_from_database(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Row counts and time ranges of the canonical tables as read from the operator database named
    in the environment and written to output_dir; without a configured database the Parquet folder is the source."""
    conn = J.connection_from_environment()
    if conn is None:
        return K.table_stats(spark, load_tables(spark, source_dir, CANONICAL_TABLES))
    out = output_dir or work_dir(spark, "database")
    for name, rows in J.load_from_database(spark, conn).items():
        K.conform(rows, name)[0].write.mode("overwrite").parquet(table_path(out, name))
    return K.table_stats(spark, load_tables(spark, out, CANONICAL_TABLES))


def load_operator_tables(spark: SparkSession, extracts: dict[str, DataFrame], mappings: dict[str, X.TableMapping],
                         output_dir: str, strict: bool = True, key: bytes | None = None) -> DataFrame:
    """Load all tables of an operator together and write them as canonical tables to `output_dir`/tables.

    extracts holds a text table or a database table for each canonical name; an optional table may be
    left out. Numbers get the same pseudonym in every table, values that cannot be cast become null and are
    counted, and the whole set goes through the data contract. In strict mode errors stop the job before
    the tables get their final place. Returns a row per table: rows, distinct subscribers, cast
    failures, and findings by severity.
    """
    hasher = pseudonymizer(spark, key or key_from_environment(spark))
    staged, counts, failed = f"{output_dir}/staged", [], []
    for name, raw in extracts.items():
        rows, failures = X.canonical_table(raw, name, mappings[name], hasher)
        rows.write.parquet(table_path(staged, name))
        written = spark.read.parquet(table_path(staged, name))
        ids = F.count_distinct("sub_id") if "sub_id" in rows.columns else F.lit(None).cast("long")
        counts.append(written.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"), ids.alias("subscribers")))
        failed.append(failures)
    report = f"{output_dir}/load_report"
    failures = reduce(DataFrame.unionByName, failed).groupBy("table_name").agg(F.sum("failures").alias("cast_failures"))
    reduce(DataFrame.unionByName, counts).join(failures, "table_name", "left").fillna(0, ["cast_failures"]).write.parquet(report)
    issues = gate_tables(spark, load_tables(spark, staged, CANONICAL_TABLES), output_dir, strict=strict)
    move(spark, staged, f"{output_dir}/tables")
    found = issues.groupBy("table_name").agg(*[F.count_if(F.col("severity") == s).alias(f"{s}s") for s in (K.ERROR, K.WARNING)])
    return spark.read.parquet(report).join(found, "table_name", "left").select(
        "table_name", "row_count", "subscribers", "cast_failures", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("errors", "warnings")])
