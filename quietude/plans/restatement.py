"""Correcting processed months after late top-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quietude.functions.calendar import add_months
from quietude.operators import restatement as R
from quietude.operators.labels import latest_month
from quietude.session import work_dir
from quietude.sources.months import read_months, replace_months
from quietude.sources.tables import read_table

HORIZON = 2


def restate_late_topups(spark: SparkSession, source_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """Per usage month: late top-ups, and the subscribers whose features or label they change after the month was processed.

    With the folder of a stored snapshot table (see `snapshots.snapshot_job`), its affected rows are corrected too. Only months
    with such rows are replaced, so a second run writes nothing.
    """
    usage, recharges = read_table(spark, source_dir, "usage_monthly"), read_table(spark, source_dir, "recharges")
    last, out = latest_month(usage), work_dir(spark, "restatement")
    months = [r[0] for r in usage.where("month IS NOT NULL").select("month").distinct().collect()]

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    late = written(R.late_topups(usage, recharges), "late")
    restated = written(R.features_then_and_now(late, recharges, months).where("restated"), "restated")
    labels = written(R.changed_labels(usage, recharges, last, HORIZON), "labels")
    if snapshot_dir:
        correct_snapshots(spark, snapshot_dir, restated, labels)

    month = "snapshot_month"
    counts = (R.active_pairs(usage).groupBy(month).agg(F.count(F.lit(1)).alias("subscribers"))
              .join(late.groupBy(month).agg(F.sum("late_topups").alias("late_topups")), month, "left")
              .join(restated.groupBy(month).agg(F.count(F.lit(1)).alias("restated")), month, "left")
              .join(labels.groupBy(month).agg(F.count(F.lit(1)).alias("labels_changed")), month, "left"))
    zero = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("late_topups", "restated", "labels_changed")}
    return counts.select(F.col(month).alias("month"), "subscribers", zero["late_topups"].alias("late_topups"), zero["restated"].alias("restated"),
                         F.when(F.col(month) <= F.lit(add_months(last, -HORIZON)), zero["labels_changed"]).alias("labels_changed"))


def correct_snapshots(spark: SparkSession, snapshot_dir: str, restated: DataFrame, labels: DataFrame) -> list:
    """Correct stored snapshot rows and return the months that were replaced."""
    rows = R.corrected(read_months(spark, snapshot_dir), restated, labels)
    months = [r[0] for r in rows.where("_changed").select("snapshot_month").distinct().collect()]
    if months:
        replace_months(rows.where(F.col("snapshot_month").isin(months)).drop("_changed"), snapshot_dir, by="snapshot_month")
    return sorted(months)
