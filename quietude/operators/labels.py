"""The observed-silence label.

A subscriber active (has a usage row) in cutoff month T is labelled 1 when it shows no
qualifying event in months T+1..T+h: no usage row, and/or no top-up with a timestamp in
that closed range of instants. All cutoffs of a list are labelled in one pass: each event
month m is expanded to the h cutoffs m-1..m-h it keeps alive.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quietude.functions.calendar import add_months, as_month, month_end_instant, month_of

EVENT_KINDS = ("usage", "recharge")


def latest_month(usage: DataFrame, column: str = "month") -> dt.date:
    """The latest month present (a one-value aggregate)."""
    value = usage.agg(F.max(column)).first()[0]
    if value is None:
        raise ValueError("usage_monthly has no rows")
    return value


def labellable_cutoffs(usage: DataFrame, horizon: int = 2) -> list[dt.date]:
    """Every usage month T with T + horizon not after the latest usage month, ascending."""
    last = latest_month(usage)
    limit = add_months(last, -horizon)
    months = [r[0] for r in usage.filter(F.col("month") <= F.lit(limit))
              .select("month").distinct().orderBy("month").collect()]
    return months


def default_cutoff(usage: DataFrame, horizon: int = 2) -> dt.date:
    """The latest cutoff that can be labelled with the given horizon."""
    return add_months(latest_month(usage), -horizon)


def assert_labellable(usage: DataFrame, cutoffs: Sequence[dt.date], horizon: int) -> None:
    last = latest_month(usage)
    late = [c for c in cutoffs if add_months(as_month(c), horizon) > last]
    if late:
        raise ValueError(f"cannot label {late[0]:%Y-%m}: horizon ends after the latest usage month {last:%Y-%m}")


def active_base(usage: DataFrame, cutoffs: Sequence[dt.date]) -> DataFrame:
    """Distinct (sub_id, snapshot_month) with a usage row in the cutoff month."""
    months = [as_month(c) for c in cutoffs]
    return (usage.filter(F.col("month").isin(months))
            .select("sub_id", F.col("month").alias("snapshot_month"))
            .distinct())


def _alive(usage: DataFrame, recharges: DataFrame | None, cutoffs: list[dt.date], horizon: int,
           events: Sequence[str]) -> DataFrame:
    first, last = add_months(min(cutoffs), 1), add_months(max(cutoffs), horizon)
    parts = []
    if "usage" in events:
        parts.append(usage.filter(F.col("month").between(F.lit(first), F.lit(last)))
                     .select("sub_id", "month"))
    if "recharge" in events and recharges is not None:
        start = dt.datetime(first.year, first.month, 1)
        parts.append(recharges.filter(F.col("ts").between(F.lit(start), F.lit(month_end_instant(last))))
                     .select("sub_id", month_of(F.col("ts")).alias("month")))
    ev = parts[0]
    for p in parts[1:]:
        ev = ev.unionByName(p)
    # collapse repeats before expanding: partial aggregation absorbs heavy subscribers
    ev = ev.distinct()
    kept = (ev.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
            .select("sub_id", F.expr("add_months(month, -k)").alias("snapshot_month"))
            .filter(F.col("snapshot_month").isin(cutoffs)))
    return kept.distinct().withColumn("_alive", F.lit(True))


def silence_labels(usage: DataFrame, recharges: DataFrame | None, cutoffs: Sequence, horizon: int = 2,
                   events: Sequence[str] = EVENT_KINDS) -> DataFrame:
    """(sub_id, snapshot_month, churn) for every subscriber active in each cutoff month.

    Raises when a cutoff cannot be labelled yet or no event kind is chosen.
    """
    events = tuple(events)
    if not events or any(e not in EVENT_KINDS for e in events):
        raise ValueError(f"qualifying events must be a non-empty subset of {EVENT_KINDS}")
    if "recharge" in events and recharges is None and events == ("recharge",):
        raise ValueError("recharge events requested but the recharges table is absent")
    months = sorted({as_month(c) for c in cutoffs})
    assert_labellable(usage, months, horizon)
    base = active_base(usage, months)
    alive = _alive(usage, recharges, months, horizon, events)
    return (base.join(alive, ["sub_id", "snapshot_month"], "left")
            .select("sub_id", "snapshot_month",
                    F.when(F.col("_alive"), F.lit(0)).otherwise(F.lit(1)).cast("int").alias("churn")))


def churn_rate_by_division(labels: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Silence rate per (snapshot_month, division); division as stored, null without a profile."""
    profile = subscribers.select("sub_id", "division")
    return (labels.join(profile, "sub_id", "left")
            .groupBy("snapshot_month", "division")
            .agg(F.count(F.lit(1)).alias("active"), F.sum("churn").cast("long").alias("churners"))
            .withColumn("churn_rate", F.col("churners") / F.col("active")))


def churn_rate_by_tenure(labels: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Silence rate per (snapshot_month, tenure band); 'unknown' without an activation month."""
    from quietude.operators.decisions import tenure_band

    rows = labels.join(subscribers.select("sub_id", "activation_month"), "sub_id", "left")
    rows = rows.withColumn("tenure_band", tenure_band(F.col("activation_month"), F.col("snapshot_month")))
    return (rows.groupBy("snapshot_month", "tenure_band")
            .agg(F.count(F.lit(1)).alias("active"), F.sum("churn").cast("long").alias("churners"))
            .withColumn("churn_rate", F.col("churners") / F.col("active")))
