"""Helpers that several corpus operators use: settled tables, running positions and connected components."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quietude.session import work_dir

ROWS_PER_BUCKET = 50_000
BROADCAST_ROWS = 400_000
ROWS_AT_ONCE = 500


def settle(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a table into the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs a reread, not a recomputation, and sampled or
    ordered results stay as they are.
    """
    path = f"{work_dir(spark, name)}/rows"
    # zstd frees its buffers with each file; the default codec's stay until the collector runs
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def lookup(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """A narrow settled table, marked for broadcast if it has at most that many rows; a larger one is joined by a shuffle."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def parts(batches, rows: int = ROWS_AT_ONCE):
    """Cut Arrow batches of texts into smaller ones, so that a Python worker holds few texts at a time."""
    for batch in batches:
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)


def bucket_bits(rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """How many leading hash bits split that many rows into buckets of a bounded size."""
    return max(6, math.ceil(math.log2(max(1, rows) / rows_per_bucket)) if rows > rows_per_bucket else 6)


def leading(hashed: Column, bits: int) -> Column:
    """The first bits of a 64-bit hash as a number from 0."""
    return F.shiftrightunsigned(hashed, 64 - bits)


def running(df: DataFrame, keys: Sequence[str], buckets: Sequence[str], order: Sequence[str | Column],
            value: str | None = None) -> DataFrame:
    """Add `rank` (0, 1, ... within the keys) and, with a value column, `before`, the sum over earlier rows.

    Rows are ordered by the bucket columns, then by `order`. Only the rows of one bucket meet in a
    task, so a key that holds a third of the table is numbered by many tasks; the totals of the
    buckets are added afterwards. Keys and buckets must not be null.
    """
    local = Window.partitionBy(*keys, *buckets).orderBy(*order)
    totals = [F.count(F.lit(1)).alias("_rows")] + ([F.sum(value).alias("_sum")] if value else [])
    earlier = (Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))).orderBy(*buckets).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = df.groupBy(*keys, *buckets).agg(*totals).select(
        *keys, *buckets, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
        *([F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum_before")] if value else []))
    out = df.withColumn("rank", F.row_number().over(local) - 1)
    if value:
        out = out.withColumn("before", F.coalesce(F.sum(value).over(local.rowsBetween(Window.unboundedPreceding, -1)),
                                                  F.lit(0)))
    out = out.join(offsets, [*keys, *buckets]).withColumn("rank", F.col("rank") + F.col("_rows_before"))
    if value:
        out = out.withColumn("before", F.col("before") + F.col("_sum_before"))
    return out.drop("_rows_before", "_sum_before")


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): one row (node, root) per linked node, root being its smallest node.

    Alternates two contractions until nothing changes: every node hands its larger neighbours to
    its smallest one, then its smaller ones. Links stay distributed; only a count and a checksum
    reach the driver. The number of passes grows with the logarithm of the longest chain.
    """
    edges = settle(spark, links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    seen = None
    while True:
        checksum = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if checksum == seen or not checksum[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        seen = checksum
        both = edges.select("a", "b").union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        far = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # a node that is the smallest of its surroundings keeps its links; all others pass them on
        far = far.distinct()
        low = far.groupBy("a").agg(F.min("b").alias("low"))
        near = far.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = settle(spark, near.union(low.select("a", "low")).distinct(), "links")
