"""Assembly of the wide point-in-time snapshot: one row per subscriber active at a cutoff."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quietude.functions.calendar import add_months, as_month, month_end_instant
from quietude.operators import features as fx
from quietude.operators.labels import EVENT_KINDS, active_base, latest_month, silence_labels

KEYS = ["sub_id", "snapshot_month"]
# Profile columns carried into the snapshot, in order; boolean flags become 1/0/null.
PROFILE_COLUMNS = ("division", "urban", "gender", "age", "plan_type", "handset", "dual_sim", "app_user", "mfs_user")
FLAG_COLUMNS = ("urban", "dual_sim", "app_user", "mfs_user")
# Categorical snapshot features (encoded for models, bucketed by level for drift).
CATEGORICAL_FEATURES = ("division", "gender", "plan_type", "handset", "top_rival")


def _profile(subscribers: DataFrame) -> DataFrame:
    cols = [F.col("sub_id")]
    for c in PROFILE_COLUMNS:
        if c not in subscribers.columns:
            continue
        cols.append(F.col(c).cast("int").alias(c) if c in FLAG_COLUMNS else F.col(c))
    return subscribers.select(*cols)


def build_snapshots(tables: dict[str, DataFrame], cutoffs: Sequence, lookback: int = 3, horizon: int = 2,
                    with_label: bool = True, label_events: Sequence[str] = EVENT_KINDS) -> DataFrame:
    """Snapshot rows for every cutoff of the list, in one plan.

    churn is the silence label when the cutoff can be labelled, else null. Features of an
    absent optional table (contacts, network_market, rival-minute columns) are left out.
    """
    usage = tables["usage_monthly"]
    subscribers = tables.get("subscribers")
    recharges = tables.get("recharges")
    months = sorted({as_month(c) for c in cutoffs})
    snap = active_base(usage, months)

    if with_label:
        last = latest_month(usage)
        labellable = [m for m in months if add_months(m, horizon) <= last]
        if labellable:
            labels = silence_labels(usage, recharges, labellable, horizon, label_events)
            snap = snap.join(labels, KEYS, "left")
    if "churn" not in snap.columns:
        snap = snap.withColumn("churn", F.lit(None).cast("int"))

    if subscribers is not None:
        snap = snap.join(_profile(subscribers), "sub_id", "left")

    agg = fx.usage_aggregates(usage, months, lookback)
    rival = fx.has_rival_columns(usage)
    lb = fx.usage_lookback_from(agg, usage.columns, subscribers, lookback,
                                keep=fx.rival_aggregate_columns(lookback) if rival else ())
    lb_cols = [c for c in lb.columns if not c.startswith("_") and not c.startswith("rival_share_m")]
    usage_feats = lb.select(*lb_cols, *fx.trend_columns(lb.columns, lookback),
                            *(fx.rival_columns(lookback) if rival else []))
    snap = snap.join(usage_feats, KEYS, "left")

    if recharges is not None:
        snap = snap.join(fx.recharge_features(usage, recharges, months), KEYS, "left")
    if "contacts" in tables:
        snap = snap.join(fx.contact_contagion(usage, tables["contacts"], months), KEYS, "left")
    if "network_market" in tables and "division" in snap.columns:
        snap = snap.join(fx.market_context(tables["network_market"], months, lookback),
                         ["division", "snapshot_month"], "left")
    head = ["sub_id", "snapshot_month", "churn"] + [c for c in PROFILE_COLUMNS if c in snap.columns]
    rest = [c for c in snap.columns if c not in head]
    return snap.select(*head, *rest)


def truncate_after(tables: dict[str, DataFrame], cutoff) -> dict[str, DataFrame]:
    """The tables as they were at the end of the cutoff month (for leakage audits)."""
    month = as_month(cutoff)
    out = dict(tables)
    out["usage_monthly"] = tables["usage_monthly"].filter(F.col("month") <= F.lit(month))
    if "recharges" in tables:
        out["recharges"] = tables["recharges"].filter(F.col("ts") <= F.lit(month_end_instant(month)))
    if "network_market" in tables:
        out["network_market"] = tables["network_market"].filter(F.col("month") <= F.lit(month))
    return out


def differs(a, b, dtype: str, tol: float):
    """Whether two columns differ, floating-point values by more than a relative tolerance."""
    if dtype in ("double", "float"):
        close = F.abs(a - b) <= F.lit(tol) * F.greatest(F.lit(1.0), F.abs(a), F.abs(b))
        return ~(a.eqNullSafe(b) | close)
    return ~a.eqNullSafe(b)


def leakage_audit(tables: dict[str, DataFrame], cutoff, lookback: int = 3, tol: float = 1e-9) -> DataFrame:
    """Rows that differ between the unlabelled snapshot on full and on truncated data.

    Rows are matched on sub_id (the snapshot key); floating-point values equal up to a relative
    1e-9 (summation order) count as equal. A differing subscriber yields one row per side.
    """
    full = build_snapshots(tables, [cutoff], lookback, with_label=False).drop("churn")
    cut = build_snapshots(truncate_after(tables, cutoff), [cutoff], lookback, with_label=False).drop("churn")
    cols = [c for c in full.columns if c != "sub_id"]
    types = dict(full.dtypes)
    a = full.select("sub_id", *[F.col(c).alias(f"a__{c}") for c in cols], F.lit(True).alias("_a"))
    b = cut.select("sub_id", *[F.col(c).alias(f"b__{c}") for c in cols if c in cut.columns], F.lit(True).alias("_b"))
    both = a.join(b, "sub_id", "full_outer")
    diff = F.lit(False)
    for c in cols:
        other = F.col(f"b__{c}") if c in cut.columns else F.lit(None)
        diff = diff | differs(F.col(f"a__{c}"), other, types[c], tol)
    both = both.withColumn("_diff", F.col("_a").isNull() | F.col("_b").isNull() | diff)
    bad = both.filter("_diff")
    return (bad.filter(F.col("_a")).select(F.lit("full_only").alias("side"), "sub_id")
            .unionByName(bad.filter(F.col("_b")).select(F.lit("truncated_only").alias("side"), "sub_id")))
