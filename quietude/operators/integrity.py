"""Integrity and behaviour views over usage and top-ups: gaps, base movement, trajectories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quietude.functions.calendar import month_index, month_of

# Metrics with monthly deciles.
DECILE_METRICS = ("voice_min", "data_mb", "revenue")
# Trajectory thresholds relative to the base revenue (median of the first five active-span months).
LEAVE_KEEP, DIP_BELOW, RETURN_ABOVE = 0.5, 0.3, 0.7
BASE_MONTHS = 5


def events_without_usage(recharges: DataFrame, usage: DataFrame) -> DataFrame:
    """(sub_id, month) with top-ups but no usage row; recharges = distinct rows, amount = their sum."""
    per_month = (recharges.dropDuplicates()
                 .groupBy("sub_id", month_of(F.col("ts")).alias("month"))
                 .agg(F.count(F.lit(1)).alias("recharges"), F.sum("amount").alias("amount")))
    active = usage.select("sub_id", "month").distinct()
    return per_month.join(active, ["sub_id", "month"], "left_anti")


def non_contiguous(usage: DataFrame) -> DataFrame:
    """Subscribers whose usage months leave holes between the first and the last."""
    per_sub = usage.groupBy("sub_id").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        F.countDistinct("month").alias("active_months"))
    span = month_index(F.col("last_month")) - month_index(F.col("first_month")) + 1
    return (per_sub.withColumn("missing_months", (span - F.col("active_months")).cast("int"))
            .filter(F.col("missing_months") > 0)
            .select("sub_id", "first_month", "last_month", F.col("active_months").cast("int"), "missing_months"))


def base_movement(usage: DataFrame) -> DataFrame:
    """Per calendar month of the span: active, new, returning and lost subscribers."""
    months = usage.select("sub_id", "month").distinct()
    # per subscriber the rows are at most the number of calendar months, so this window stays small
    w = Window.partitionBy("sub_id").orderBy("month")
    idx = month_index(F.col("month"))
    flagged = (months.withColumn("_prev", F.lag(idx).over(w)).withColumn("_next", F.lead(idx).over(w))
               .withColumn("_i", idx))
    span = months.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    last_i = month_index(F.col("hi"))
    counts = flagged.groupBy("month").agg(
        F.count(F.lit(1)).alias("active"),
        F.count_if(F.col("_prev").isNull()).alias("new"),
        F.count_if(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("_i") - 1)).alias("returning"))
    lost = (flagged.filter(F.col("_next").isNull() | (F.col("_next") != F.col("_i") + 1))
            .groupBy(F.add_months("month", 1).alias("month")).agg(F.count(F.lit(1)).alias("lost")))
    calendar = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return (calendar.join(counts, "month", "left").join(lost, "month", "left")
            .select("month",
                    F.coalesce("active", F.lit(0)).cast("long").alias("active"),
                    F.coalesce("new", F.lit(0)).cast("long").alias("new"),
                    F.coalesce("returning", F.lit(0)).cast("long").alias("returning"),
                    F.coalesce("lost", F.lit(0)).cast("long").alias("lost")))


def _median_sorted(arr, k):
    return (F.element_at(arr, F.floor((k + 1) / 2).cast("int"))
            + F.element_at(arr, (F.floor(k / 2) + 1).cast("int"))) / 2.0


def trajectory_classes(usage: DataFrame) -> DataFrame:
    """Classify each subscriber's monthly revenue path: leaves_abruptly, winds_down, dips_and_returns, steady."""
    rows = usage.dropDuplicates()
    span = rows.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    lo_i, hi_i = span.select(month_index(F.col("lo")).alias("lo_i"), month_index(F.col("hi")).alias("hi_i")).first()
    length = hi_i - lo_i + 1
    per_month = (rows.groupBy("sub_id", (month_index(F.col("month")) - F.lit(lo_i)).alias("i"))
                 .agg(F.sum("revenue").alias("r")))
    # one short array per subscriber: its length is the calendar span, not the data volume
    per_sub = per_month.groupBy("sub_id").agg(
        F.map_from_entries(F.collect_list(F.struct("i", "r"))).alias("_m"),
        F.min("i").alias("f"), F.max("i").alias("l"), F.count(F.lit(1)).alias("active_months"))
    r = F.transform(F.sequence(F.lit(0), F.lit(length - 1)),
                    lambda i: F.coalesce(F.col("_m")[i], F.lit(0.0)))
    per_sub = per_sub.withColumn("rev", r)
    k = F.least(F.lit(BASE_MONTHS), F.lit(length) - F.col("f"))
    first = F.array_sort(F.slice("rev", F.col("f") + 1, k))
    per_sub = per_sub.withColumn("base_revenue", _median_sorted(first, k))
    b = F.col("base_revenue")

    def at(idx):
        return F.element_at("rev", idx + 1)

    dips = F.exists(F.sequence(F.col("f") + 1, F.greatest(F.col("f") + 1, F.lit(length - 1))),
                    lambda i: (i <= length - 1) & (at(i) < DIP_BELOW * b)
                    & F.exists(F.sequence(i + 1, F.greatest(i + 1, F.lit(length - 1))),
                               lambda j: (j <= length - 1) & (at(j) >= RETURN_ABOVE * b)))
    ended = F.col("l") < length - 1
    cls = (F.when(ended & (at(F.col("l")) >= LEAVE_KEEP * b), F.lit("leaves_abruptly"))
           .when(ended, F.lit("winds_down"))
           .when(dips, F.lit("dips_and_returns"))
           .otherwise(F.lit("steady")))
    return per_sub.select("sub_id", "base_revenue", F.col("active_months").cast("int"), cls.alias("trajectory"))


def monthly_deciles(usage: DataFrame, metrics=DECILE_METRICS, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles (real data values, rank error about 1/accuracy) per month and metric."""
    present = [m for m in metrics if m in usage.columns]
    long = usage.select("month", *[F.col(m).cast("double") for m in present]).unpivot(
        ["month"], present, "metric", "value").filter(F.col("value").isNotNull())
    qs = F.array(*[F.lit(i / 10) for i in range(1, 10)])
    agg = long.groupBy("month", "metric").agg(F.percentile_approx("value", qs, accuracy).alias("_q"))
    return agg.select("month", "metric", F.posexplode("_q").alias("_pos", "value")).select(
        "month", "metric", (F.col("_pos") + 1).cast("int").alias("tenth"), "value")
