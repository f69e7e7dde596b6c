"""What top-ups that arrive late change in months that were already processed.

A month's features are first computed three days after it ends, its labels three days after their horizon ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quietude.functions.calendar import month_of
from quietude.operators import features as fx
from quietude.operators.snapshot import KEYS, differs

GRACE_DAYS = 3
NOW, THEN = "now", "then"


def processed_at(month: Column, months_later: int = 1) -> Column:
    """When the data up to the month before month + months_later is first processed."""
    return F.add_months(month, months_later).cast("timestamp_ntz") + F.expr(f"INTERVAL {GRACE_DAYS} DAYS")


def active_pairs(usage: DataFrame) -> DataFrame:
    """(sub_id, snapshot_month) with a usage row in the month."""
    return usage.where("sub_id IS NOT NULL AND month IS NOT NULL").select("sub_id", F.col("month").alias("snapshot_month")).distinct()


def late_topups(usage: DataFrame, recharges: DataFrame) -> DataFrame:
    """Number of late top-ups per active subscriber and month; pairs without any are left out."""
    last = F.add_months(month_of(F.col("received_at") - F.expr(f"INTERVAL {GRACE_DAYS} DAYS")), -1)
    first = month_of(F.col("ts"))
    return (recharges.distinct().where(last >= first)
            .select("sub_id", "received_at", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("snapshot_month"))
            .where(F.col("received_at") > processed_at(F.col("snapshot_month")))
            .groupBy(KEYS).agg(F.count(F.lit(1)).alias("late_topups")).join(active_pairs(usage), KEYS))


def features_then_and_now(pairs: DataFrame, recharges: DataFrame, months: list) -> DataFrame:
    """Top-up features of (sub_id, snapshot_month) pairs from what was known when the month was processed, and from all top-ups.

    Returns the keys, the structs `then` and `now`, and whether they differ by more than rounding.
    """
    # every pair has its own knowledge, so it counts as a subscriber of its own
    name = F.concat_ws("@", F.col("sub_id").cast("string"), F.col("snapshot_month").cast("string"))
    named = pairs.select("sub_id", "snapshot_month", name.alias("pair"))
    known = recharges.join(named, "sub_id").where(month_of(F.col("ts")) <= F.col("snapshot_month"))
    in_time = F.coalesce(F.col("received_at") <= processed_at(F.col("snapshot_month")), F.lit(True))

    def features(rows: DataFrame, label: str) -> DataFrame:
        found = fx.recharge_features(named.select(F.col("pair").alias("sub_id"), F.col("snapshot_month").alias("month")),
                                     rows.select(F.col("pair").alias("sub_id"), "ts", "amount", "channel", "received_at"), months)
        values = [c for c in found.columns if c not in KEYS]
        return found.select(F.col("sub_id").alias("pair"), F.struct(*values).alias(label))

    both = named.join(features(known.where(in_time), THEN), "pair").join(features(known, NOW), "pair").drop("pair")
    return both.withColumn("restated", _any_differs(both, THEN, NOW))


def _any_differs(df: DataFrame, a: str, b: str) -> Column:
    changed = F.lit(False)
    for field in df.schema[b].dataType.fields:
        changed = changed | differs(F.col(a)[field.name], F.col(b)[field.name], field.dataType.simpleString(), 1e-9)
    return changed


def changed_labels(usage: DataFrame, recharges: DataFrame, last_month, horizon: int = 2) -> DataFrame:
    """Pairs labelled silent at first, whose only signs of life are top-ups that arrived after the label was made."""
    always = F.lit("0001-01-01").cast("timestamp_ntz")
    signs = usage.select("sub_id", "month", always.alias("known")).unionByName(recharges.select(
        "sub_id", month_of(F.col("ts")).alias("month"), F.coalesce("received_at", always).alias("known")))
    first = signs.groupBy("sub_id", "month").agg(F.min("known").alias("known"))
    return (first.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
            .select("sub_id", F.expr("add_months(month, -k)").alias("snapshot_month"), "known")
            .groupBy(KEYS).agg(F.min("known").alias("known"))
            .where((F.col("known") > processed_at(F.col("snapshot_month"), horizon + 1))
                   & (F.add_months("snapshot_month", horizon) <= F.lit(last_month)))
            .select(KEYS).join(active_pairs(usage), KEYS))


def corrected(stored: DataFrame, restated: DataFrame, labels: DataFrame) -> DataFrame:
    """Stored snapshot rows with today's top-up features and labels; `_changed` marks those that were different."""
    values = [f.name for f in restated.schema[NOW].dataType.fields if f.name in stored.columns]
    rows = (stored.join(restated.select(*KEYS, NOW), KEYS, "left")
            .join(labels.select(*KEYS, F.lit(True).alias("_alive")), KEYS, "left"))
    types, changed = dict(stored.dtypes), F.lit(False)
    for c in values:
        changed = changed | F.col(NOW).isNotNull() & differs(F.col(c), F.col(NOW)[c], types[c], 1e-9)
    relabelled = F.coalesce(F.col("_alive") & (F.col("churn") == 1), F.lit(False))
    new = {c: F.when(F.col(NOW).isNotNull(), F.col(NOW)[c]).otherwise(F.col(c)).alias(c) for c in values}
    new["churn"] = F.when(relabelled, F.lit(0)).otherwise(F.col("churn")).cast(types["churn"]).alias("churn")
    return rows.select(*[new.get(c, F.col(c)) for c in stored.columns], (changed | relabelled).alias("_changed"))
