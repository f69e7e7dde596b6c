"""Adapter for another operator's wide monthly extract: one row per number with four
month-suffixed column groups. Reshapes it into the canonical usage, subscriber and top-up
tables with one unpivot (stack) each, never one pass per month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quietude.functions.calendar import add_months, as_month
from quietude.functions.frames import small_frame

FIRST_MONTH = dt.date(2024, 3, 1)
PERIODS = 4
DATA_END = dt.date(2024, 6, 30)
LAST_CHANNEL, UNDATED_CHANNEL = "last_of_month", "undated"


def _z(name: str):
    return F.coalesce(F.col(name), F.lit(0))


def _periods(wide: DataFrame, fields: dict, first_month=FIRST_MONTH, periods: int = PERIODS) -> DataFrame:
    """One row per (number, period) with the named per-period expressions (callables of k)."""
    first = as_month(first_month)
    structs = []
    for k in range(1, periods + 1):
        structs.append(F.struct(F.lit(add_months(first, k - 1)).alias("month"),
                                *[fn(k).alias(name) for name, fn in fields.items()]))
    return wide.select(F.col("mobile_number").alias("sub_id"), F.inline(F.array(*structs)))


def monthly_usage(wide: DataFrame, first_month=FIRST_MONTH, periods: int = PERIODS) -> DataFrame:
    """Canonical usage rows of the active months (voice or data above zero); nulls count as 0."""
    fields = {
        "voice_min": lambda k: (_z(f"total_og_mou_{k}") + _z(f"total_ic_mou_{k}")).cast("double"),
        "_onnet": lambda k: _z(f"onnet_mou_{k}").cast("double"),
        "data_mb": lambda k: (_z(f"vol_2g_mb_{k}") + _z(f"vol_3g_mb_{k}")).cast("double"),
        "data_pack_cnt": lambda k: (_z(f"monthly_2g_{k}") + _z(f"sachet_2g_{k}") + _z(f"monthly_3g_{k}")
                                    + _z(f"sachet_3g_{k}")).cast("int"),
        "revenue": lambda k: F.greatest(_z(f"arpu_{k}").cast("double"), F.lit(0.0)),
    }
    rows = _periods(wide, fields, first_month, periods)
    return (rows.filter((F.col("voice_min") > 0) | (F.col("data_mb") > 0))
            .select("sub_id", "month", "voice_min", F.least("_onnet", "voice_min").alias("onnet_min"),
                    "data_mb", "data_pack_cnt", "revenue"))


def subscribers(wide: DataFrame, data_end=DATA_END) -> DataFrame:
    """Canonical profile rows: activation month from days on network, division from the circle."""
    end = F.lit(data_end)
    return wide.select(
        F.col("mobile_number").alias("sub_id"),
        F.trunc(F.date_sub(end, F.col("aon")), "month").alias("activation_month"),
        F.concat(F.lit("circle_"), F.col("circle_id").cast("string")).alias("division"),
        F.lit("prepaid").alias("plan_type"))


def recharge_events(wide: DataFrame, first_month=FIRST_MONTH, periods: int = PERIODS) -> DataFrame:
    """Monthly recharge totals as events: one dated last top-up plus equal undated ones at month start."""
    fields = {
        "num": lambda k: _z(f"total_rech_num_{k}").cast("long"),
        "amt": lambda k: _z(f"total_rech_amt_{k}").cast("double"),
        "last_amt": lambda k: _z(f"last_day_rch_amt_{k}").cast("double"),
        "last_date": lambda k: F.try_to_date(F.col(f"date_of_last_rech_{k}"), "M/d/yyyy"),
    }
    rows = _periods(wide, fields, first_month, periods).filter((F.col("num") > 0) & (F.col("amt") > 0))
    dated = rows.filter(F.col("last_date").isNotNull() & (F.col("last_amt") > 0)).select(
        "sub_id", (F.col("last_date").cast("timestamp_ntz") + F.expr("INTERVAL 12 HOURS")).alias("ts"),
        F.col("last_amt").alias("amount"), F.lit(LAST_CHANNEL).alias("channel"))
    rest = rows.withColumns({
        "n_rest": F.greatest(F.col("num") - F.when(F.col("last_amt") > 0, F.lit(1)).otherwise(F.lit(0)), F.lit(0)),
        "amt_rest": F.greatest(F.col("amt") - F.col("last_amt"), F.lit(0.0))})
    undated = (rest.filter((F.col("n_rest") > 0) & (F.col("amt_rest") > 0))
               .withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("n_rest").cast("int"))))
               .select("sub_id", F.col("month").cast("timestamp_ntz").alias("ts"),
                       (F.col("amt_rest") / F.col("n_rest")).alias("amount"), F.lit(UNDATED_CHANNEL).alias("channel")))
    return dated.unionByName(undated)


def silence_share(usage: DataFrame, first_month=FIRST_MONTH, periods: int = PERIODS) -> DataFrame:
    """For each period with a following period: active numbers and those with no usage the next month."""
    first = as_month(first_month)
    calendar = small_frame(usage.sparkSession, [(add_months(first, k),) for k in range(periods - 1)], "month date")
    active = usage.select("sub_id", "month").distinct()
    nxt = active.select("sub_id", F.add_months("month", -1).alias("month"), F.lit(True).alias("_next"))
    per = (active.join(nxt, ["sub_id", "month"], "left")
           .groupBy("month").agg(F.count(F.lit(1)).alias("active"), F.count_if(F.col("_next").isNull()).alias("silent")))
    return (calendar.join(per, "month", "left")
            .select("month", F.coalesce("active", F.lit(0)).cast("long").alias("active"),
                    F.coalesce("silent", F.lit(0)).cast("long").alias("silent"))
            .withColumn("share", F.when(F.col("active") > 0, F.col("silent") / F.col("active"))))
