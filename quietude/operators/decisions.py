"""Scoring decisions: risk bands, ranks, targets, holdout arms and the run summaries built on them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quietude.functions.calendar import month_index
from quietude.functions.rowwise import band
from quietude.operators.economics import STANDARD, Economics
from quietude.operators.metrics import exact_quantiles
from quietude.operators.ordered import ordered_scan

RUN = ["snapshot_month", "model_version"]
# Risk bands from the most to the least urgent, with the share of the base each one takes.
BAND_SHARES = (("critical", 0.05), ("high", 0.10), ("medium", 0.15))
HOLDOUT_SHARE = 0.10
HOLDOUT_SALT = "retention-holdout"
# Tenure bands: upper bounds in months and labels.
TENURE_EDGES = (3, 12, 36)
TENURE_LABELS = ("0-2 months", "3-11 months", "1-3 years", "3+ years")


def distinct_scores(archive: DataFrame) -> DataFrame:
    """Stored scores with identical rows counted once."""
    return archive.dropDuplicates()


def band_quantiles(shares=BAND_SHARES) -> list[tuple[str, float]]:
    out, acc = [], 0.0
    for name, share in shares:
        acc += share
        out.append((name, round(1.0 - acc, 10)))
    return out


def band_thresholds(scores: DataFrame, shares=BAND_SHARES) -> DataFrame:
    """Score thresholds per band: quantile of the probability at 1 - cumulative share (linear interpolation)."""
    qs = band_quantiles(shares)
    rows = scores.filter(F.col("churn_probability").isNotNull()).withColumn("_g", F.lit(1))
    quant = exact_quantiles(rows, ["_g"], "churn_probability", [q for _, q in qs], "sub_id")
    names = F.array(*[F.lit(n) for n, _ in qs])
    levels = F.array(*[F.lit(q) for _, q in qs])
    return quant.select(F.element_at(names, F.col("q_index") + 1).alias("band"),
                        F.element_at(levels, F.col("q_index") + 1).alias("quantile"),
                        F.col("quantile").alias("threshold"))


def thresholds_dict(thresholds: DataFrame) -> dict[str, float]:
    """Band thresholds as driver-side constants (one value per band)."""
    return {r["band"]: r["threshold"] for r in thresholds.collect()}


def risk_band(p: Column, thresholds: dict[str, float]) -> Column:
    out = F.lit("low")
    for name, _ in reversed(BAND_SHARES):
        out = F.when(p >= F.lit(thresholds[name]), F.lit(name)).otherwise(out)
    return F.when(p.isNotNull(), out)


def risk_rank(scores: DataFrame) -> DataFrame:
    """Gap-free ordinal rank per run by probability descending, then sub_id ascending."""
    rows = scores.filter(F.col("churn_probability").isNotNull()).select(*RUN, "sub_id", "churn_probability")
    ranked = ordered_scan(rows, RUN, [("churn_probability", False), ("sub_id", True)])
    return ranked.select("sub_id", *RUN, F.col("pos").cast("int").alias("risk_rank"))


def holdout_flag(sub_id: Column, month: Column, share: float = HOLDOUT_SHARE, salt: str = HOLDOUT_SALT) -> Column:
    """Pseudo-random holdout choice that depends only on (sub_id, month, salt)."""
    bucket = F.pmod(F.xxhash64(sub_id, F.date_format(month, "yyyy-MM"), F.lit(salt)), F.lit(10000))
    return bucket < F.lit(int(round(share * 10000)))


def campaign_targets(scores: DataFrame, econ: Economics = STANDARD, share: float = HOLDOUT_SHARE,
                     salt: str = HOLDOUT_SALT) -> DataFrame:
    """Targets: positive expected value and not a sleeping dog (uplift <= 0); arms for targets."""
    rows = scores.filter(F.col("churn_probability").isNotNull())
    net = econ.expected_net(F.col("churn_probability"), F.col("arpu_3m"))
    sleeping = F.coalesce(F.col("uplift") <= 0, F.lit(False))
    rows = rows.withColumns({"expected_net": net, "sleeping_dog": sleeping})
    rows = rows.withColumn("target", (F.col("expected_net") > 0) & ~F.col("sleeping_dog"))
    arm = F.when(F.col("target"), F.when(holdout_flag(F.col("sub_id"), F.col("snapshot_month"), share, salt),
                                          F.lit("holdout")).otherwise(F.lit("treatment")))
    return rows.withColumn("arm", arm)


def tenure_band(activation: Column, month: Column, unknown: str | None = "unknown") -> Column:
    tenure = month_index(month) - month_index(activation)
    return band(tenure, list(TENURE_EDGES), list(TENURE_LABELS), missing=unknown)


def run_summary(targets: DataFrame, thresholds: dict[str, float]) -> DataFrame:
    """Per run and risk band: subs and mean probability, with run-level target figures repeated."""
    rows = targets.withColumn("risk_band", risk_band(F.col("churn_probability"), thresholds))
    bands = rows.groupBy(*RUN, "risk_band").agg(F.count(F.lit(1)).alias("subs"),
                                                F.avg(F.col("churn_probability").cast("double")).alias("avg_p"))
    runs = rows.groupBy(*RUN).agg(
        F.count(F.when(F.col("target"), F.lit(1))).alias("targets"),
        F.coalesce(F.sum(F.when(F.col("target"), F.col("expected_net"))), F.lit(0.0)).alias("expected_net_targets"),
        F.count(F.when((F.col("expected_net") > 0) & F.col("sleeping_dog"), F.lit(1))).alias("blocked"))
    return bands.join(runs, RUN, "inner").select(*RUN, "risk_band", "subs", "avg_p", "targets",
                                                 "expected_net_targets", "blocked")


def kpis(targets: DataFrame, t_critical: float, econ: Economics = STANDARD) -> DataFrame:
    p = F.col("churn_probability").cast("double")
    return targets.groupBy(*RUN).agg(
        F.count(F.lit(1)).alias("base"),
        F.count(F.when(F.col("churn_probability") >= F.lit(t_critical), F.lit(1))).alias("critical"),
        F.sum(p * F.col("arpu_3m") * F.lit(float(econ.clv_months))).alias("value_at_risk"),
        F.count(F.when(F.col("target"), F.lit(1))).alias("targets"),
        F.coalesce(F.sum(F.when(F.col("target"), F.col("expected_net"))), F.lit(0.0)).alias("net_value"))


def risk_by_division(targets: DataFrame, econ: Economics = STANDARD) -> DataFrame:
    p = F.col("churn_probability").cast("double")
    return targets.groupBy(*RUN, "division").agg(
        F.count(F.lit(1)).alias("subs"), F.avg(p).alias("mean_p"),
        F.sum(p * F.col("arpu_3m") * F.lit(float(econ.clv_months))).alias("value_at_risk"),
        F.count(F.when(F.col("target"), F.lit(1))).alias("targets"))


def risk_by_tenure(scores: DataFrame, subscribers: DataFrame) -> DataFrame:
    rows = (scores.filter(F.col("churn_probability").isNotNull())
            .join(subscribers.select("sub_id", "activation_month"), "sub_id", "left"))
    rows = rows.withColumn("tenure_band", tenure_band(F.col("activation_month"), F.col("snapshot_month")))
    return rows.groupBy(*RUN, "tenure_band").agg(F.count(F.lit(1)).alias("subs"),
                                                 F.avg(F.col("churn_probability").cast("double")).alias("mean_p"))


def default_run(scores: DataFrame) -> tuple[dt.date, str]:
    """The latest scoring month and, within it, the greatest model version."""
    row = scores.groupBy().agg(F.max(F.struct("snapshot_month", "model_version")).alias("r")).first()["r"]
    return row["snapshot_month"], row["model_version"]


def run_filter(scores: DataFrame, month, version: str) -> DataFrame:
    return scores.filter((F.col("snapshot_month") == F.lit(month)) & (F.col("model_version") == F.lit(version)))


def versions(scores: DataFrame) -> Sequence:
    return scores.select(*RUN).distinct()
