"""The validate job and the individual data-contract queries, plus integrity checks on usage."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quietude.operators import contract as K
from quietude.operators import integrity as I
from quietude.session import work_dir
from quietude.sources.tables import CANONICAL_TABLES, load_tables, read_table


class ContractError(RuntimeError):
    """Raised in strict mode when the contract finds errors."""


def _tables(spark, source_dir):
    return load_tables(spark, source_dir, CANONICAL_TABLES)


def contract_presence_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing tables and columns, empty tables and nulls in required fields."""
    return K.presence_and_nulls(spark, _tables(spark, source_dir))


def contract_range_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values outside their numeric range, error above 0.1 % of the table's rows."""
    return K.range_checks(spark, _tables(spark, source_dir))


def contract_domain_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coded values outside their allowed sets, with up to five examples."""
    return K.domain_checks(spark, _tables(spark, source_dir))


def contract_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surplus rows per declared key of the keyed tables."""
    return K.duplicate_keys(spark, _tables(spark, source_dir))


def contract_month_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing calendar months and usage volume jumps."""
    return K.month_checks(spark, _tables(spark, source_dir))


def contract_orphan_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids in usage, recharges, contacts and campaigns without a subscriber row."""
    return K.orphan_ids(spark, _tables(spark, source_dir))


def contract_table_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and first/last time value per table present."""
    return K.table_stats(spark, _tables(spark, source_dir))


def gate_tables(spark: SparkSession, tables: dict[str, DataFrame], output_dir: str, strict: bool = True,
                only=None) -> DataFrame:
    """Run every check, write the issues and the table stats, and fail in strict mode on errors.

    Returns the written issues with `passed` on every row.
    """
    issues_path, stats_path = f"{output_dir}/issues", f"{output_dir}/table_stats"
    with ThreadPoolExecutor(1) as beside:
        stats = beside.submit(lambda: K.table_stats(spark, tables, only).write.mode("overwrite").parquet(stats_path))
        K.all_issues(spark, tables, only).write.mode("overwrite").parquet(issues_path)
        stats.result()
    written = spark.read.parquet(issues_path)
    errors = written.filter(F.col("severity") == K.ERROR).count()
    passed = errors == 0
    if strict and not passed:
        raise ContractError(f"data contract failed with {errors} error finding(s); see {issues_path}")
    return written.withColumn("passed", F.lit(passed))


def contract_gate(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                  strict: bool = False) -> DataFrame:
    """The validate job: all findings in one issues table with pass/fail."""
    out = output_dir or work_dir(spark, "contract")
    return gate_tables(spark, _tables(spark, source_dir), out, strict=strict)


def events_without_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top-ups that fall in a month where the subscriber has no usage row."""
    return I.events_without_usage(read_table(spark, source_dir, "recharges"),
                                  read_table(spark, source_dir, "usage_monthly"))


def non_contiguous_subscribers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscribers whose active months do not form one unbroken run."""
    return I.non_contiguous(read_table(spark, source_dir, "usage_monthly"))


def monthly_base_movement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: active base, new, returning and gone-silent subscribers."""
    return I.base_movement(read_table(spark, source_dir, "usage_monthly"))


def trajectory_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue trajectory class per subscriber over the observed span."""
    return I.trajectory_classes(read_table(spark, source_dir, "usage_monthly"))


def usage_quantiles_approx(spark: SparkSession, source_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of voice minutes, data volume and revenue per usage month."""
    return I.monthly_deciles(read_table(spark, source_dir, "usage_monthly"), accuracy=accuracy)
