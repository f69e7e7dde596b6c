"""Exact ranking and probability metrics per group (scoring run), at scale.

Rank-based metrics order rows by (score descending, sub_id ascending). Metrics that only
depend on thresholds (ROC-AUC with ties, average precision, KS, curve points) first collapse
rows to one per distinct score; positions and running sums come from ordered_scan, so no
group is ever sorted inside a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quietude.functions.frames import per_group
from quietude.operators.ordered import ordered_scan

TOP_SHARES = (5, 10, 20)


def score_counts(df: DataFrame, by: Sequence[str], score: str = "p", label: str = "y") -> DataFrame:
    """One row per (group, distinct score): positives `hit` and negatives `miss` at that score, their
    running totals from the top (`cum_hit`, `cum_miss`) and the group totals (`_npos`, `_nneg`)."""
    by = list(by)
    dist = (df.groupBy(*by, F.col(score).alias("score"))
            .agg(F.sum(F.col(label)).cast("long").alias("hit"),
                 F.sum(1 - F.col(label)).cast("long").alias("miss")))
    scanned = ordered_scan(dist, by, [("score", False)], sums=["hit", "miss"])
    # running totals only grow, so their maxima are the group totals (no second pass over the input)
    totals = per_group(scanned.groupBy(*by).agg(F.max("cum_hit").alias("_npos"), F.max("cum_miss").alias("_nneg")))
    return scanned.join(totals, by, "inner")


def _threshold_terms(sc: DataFrame, by: list[str]) -> DataFrame:
    hit, miss, cum_hit, cum_miss = F.col("hit"), F.col("miss"), F.col("cum_hit"), F.col("cum_miss")
    p = F.col("score").cast("double")
    q = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return sc.select(
        *by, "_npos", "_nneg",
        (hit * (F.col("_nneg") - cum_miss + miss / 2.0)).alias("_auc"),
        F.try_divide(hit * cum_hit, F.col("_npos") * (cum_hit + cum_miss)).alias("_ap"),
        (F.try_divide(cum_hit, F.col("_npos")) - F.try_divide(cum_miss, F.col("_nneg"))).alias("_ks"),
        (hit * (p - 1) * (p - 1) + miss * p * p).alias("_sq"),
        (-(hit * F.log(q) + miss * F.log(1 - q))).alias("_ll"))


def _threshold_agg(terms: DataFrame, by: list[str]) -> DataFrame:
    both = (F.col("_npos") > 0) & (F.col("_nneg") > 0)
    agg = terms.groupBy(*by).agg(F.first("_npos").alias("_npos"), F.first("_nneg").alias("_nneg"),
                                 F.sum("_auc").alias("_auc"), F.sum("_ap").alias("_ap"), F.max("_ks").alias("_ks"),
                                 F.sum("_sq").alias("_sq"), F.sum("_ll").alias("_ll"))
    n = F.col("_npos") + F.col("_nneg")
    return agg.select(*by, n.alias("n"), (F.col("_npos") / n).alias("churn_rate"),
                      F.when(both, F.col("_auc") / (F.col("_npos") * F.col("_nneg"))).alias("roc_auc"),
                      F.when(both, F.col("_ap")).alias("pr_auc"),
                      F.when(both, F.col("_ks")).alias("ks"),
                      (F.col("_sq") / n).alias("brier"), (F.col("_ll") / n).alias("log_loss"))


def threshold_metrics(df: DataFrame, by: Sequence[str], score: str = "p", label: str = "y") -> DataFrame:
    """ROC-AUC (ties count one half), average precision and KS per group; null without both classes."""
    by = list(by)
    return _threshold_agg(_threshold_terms(score_counts(df, by, score, label), by), by).select(
        *by, "roc_auc", "pr_auc", "ks")


def classification_metrics(df: DataFrame, by: Sequence[str], score: str = "p", label: str = "y") -> DataFrame:
    """All threshold and probability metrics from one pass: rows collapse to distinct scores first,
    and Brier and log-loss are sums over those (positives and negatives at each score)."""
    by = list(by)
    out = _threshold_agg(_threshold_terms(score_counts(df, by, score, label), by), by)
    return out.select(*by, "n", "churn_rate", "roc_auc", "pr_auc", "ks", "brier", "log_loss")


def ranked(df: DataFrame, by: Sequence[str], score: str = "p", label: str = "y",
           tie: str = "sub_id", extra_sums: Sequence[str] = ()) -> DataFrame:
    """Rows with their position in (score desc, tie asc) order and running positives."""
    return ordered_scan(df, list(by), [(score, False), (tie, True)], sums=[label, *extra_sums])


def scanned_sizes(scanned: DataFrame, by: Sequence[str], label: str = "y") -> DataFrame:
    """Group sizes and positives read off a ranked scan (its last position and running total)."""
    return per_group(scanned.groupBy(*by).agg(F.max("pos").alias("n"), F.max(f"cum_{label}").cast("long").alias("_npos")))


def top_share_metrics(df: DataFrame, by: Sequence[str], shares: Sequence[int] = TOP_SHARES,
                      score: str = "p", label: str = "y", tie: str = "sub_id") -> DataFrame:
    """Precision, capture and lift in the top s % (k = max(1, half-even round of s * n))."""
    by = list(by)
    scanned = ranked(df, by, score, label, tie)
    sizes = scanned_sizes(scanned, by, label)
    ks = (sizes.withColumn("share_pct", F.explode(F.array(*[F.lit(int(s)) for s in shares])))
          .withColumn("k", F.greatest(F.lit(1), F.bround(F.col("n") * F.col("share_pct") / 100.0, 0).cast("long"))))
    rows = scanned.select(*by, F.col("pos").alias("k"), F.col(f"cum_{label}").alias("hits"))
    out = ks.join(rows, [*by, "k"], "left")
    precision = F.col("hits") / F.col("k")
    return out.select(*by, F.col("share_pct").cast("int"), "k",
                      precision.alias("precision"),
                      (F.col("hits") / F.greatest(F.col("_npos"), F.lit(1))).alias("capture"),
                      F.when(F.col("_npos") > 0, precision * F.col("n") / F.col("_npos")).alias("lift"))


def gains_table(df: DataFrame, by: Sequence[str], bins: int = 10, score: str = "p", label: str = "y",
                tie: str = "sub_id") -> DataFrame:
    """Decile = floor(i * bins / n) + 1 on the 0-based position i; per decile size, churners, lift, capture."""
    by = list(by)
    scanned = ranked(df, by, score, label, tie)
    rows = scanned.join(scanned_sizes(scanned, by, label), by, "inner")
    rows = rows.withColumn("decile", (F.floor((F.col("pos") - 1) * bins / F.col("n")) + 1).cast("int"))
    agg = rows.groupBy(*by, "decile").agg(
        F.count(F.lit(1)).alias("subscribers"), F.sum(label).cast("long").alias("churners"),
        F.avg(F.col(score).cast("double")).alias("avg_score"),
        F.first("n").alias("n"), F.first("_npos").alias("_npos"))
    # at most `bins` rows per group: a small window
    w = Window.partitionBy(*by).orderBy("decile").rowsBetween(Window.unboundedPreceding, 0)
    has = F.col("_npos") > 0
    return agg.select(*by, "decile", "subscribers", "churners", "avg_score",
                      (F.col("churners") / F.col("subscribers")).alias("churn_rate"),
                      F.when(has, (F.col("churners") / F.col("subscribers")) / (F.col("_npos") / F.col("n"))).alias("lift"),
                      F.when(has, F.sum("churners").over(w) / F.col("_npos")).alias("cum_capture"))


def curve_points(df: DataFrame, by: Sequence[str], score: str = "p", label: str = "y") -> DataFrame:
    """ROC and precision-recall points, one per distinct score used as threshold."""
    by = list(by)
    sc = score_counts(df, by, score, label)
    tpr = F.when(F.col("_npos") > 0, F.col("cum_hit") / F.col("_npos"))
    return sc.select(*by, F.col("score").alias("threshold"),
                     F.col("cum_hit").alias("tp"), F.col("cum_miss").alias("fp"),
                     tpr.alias("tpr"),
                     F.when(F.col("_nneg") > 0, F.col("cum_miss") / F.col("_nneg")).alias("fpr"),
                     (F.col("cum_hit") / (F.col("cum_hit") + F.col("cum_miss"))).alias("precision"),
                     tpr.alias("recall"))


def cumulative_gains(df: DataFrame, by: Sequence[str], points: int = 1000, score: str = "p", label: str = "y",
                     tie: str = "sub_id") -> DataFrame:
    """Share of positives reached after contacting m_j = floor(j * n / (points - 1)) rows, j = 0..points-1."""
    by = list(by)
    scanned = ranked(df, by, score, label, tie)
    sizes = scanned_sizes(scanned, by, label).filter(F.col("_npos") > 0)
    last = points - 1
    grid = (sizes.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(last))))
            .withColumn("m", F.floor(F.col("point") * F.col("n") / F.lit(last)).cast("long")))
    rows = scanned.select(*by, F.col("pos").alias("m"), F.col(f"cum_{label}").alias("c"))
    out = grid.join(rows, [*by, "m"], "left")
    return out.select(*by, F.col("point").cast("int"),
                      (F.col("m") / F.col("n")).alias("contacted_share"),
                      (F.coalesce(F.col("c"), F.lit(0)) / F.col("_npos")).alias("captured_share"))


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str, qs: Sequence[float],
                    tie: str | None = None) -> DataFrame:
    """Quantiles by linear interpolation between order statistics (numpy's default), per group.

    Returns (group..., q_index, quantile). Rows first collapse to (group, distinct value, count)
    with map-side combining, so ties and heavy values cost nothing; an ordered scan over the
    distinct values gives each one its rank interval, and the few needed ranks are matched to
    those intervals. No group is collected into one task and no value map is built. `tie` is
    accepted for compatibility and not needed: equal values are interchangeable.
    """
    by = list(by)
    counts = (df.filter(F.col(value).isNotNull())
              .groupBy(*by, F.col(value).cast("double").alias("_v")).agg(F.count(F.lit(1)).alias("_c")))
    scanned = ordered_scan(counts, by, [("_v", True)], sums=["_c"])
    ranges = scanned.select(*by, "_v", (F.col("cum__c") - F.col("_c") + 1).alias("_from"), F.col("cum__c").alias("_to"))
    sizes = per_group(scanned.groupBy(*by).agg(F.max("cum__c").alias("_n")))
    grid = (sizes.withColumn("_qi", F.explode(F.sequence(F.lit(0), F.lit(len(qs) - 1))))
            .withColumn("_q", F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_qi") + 1))
            .withColumn("_h", (F.col("_n") - 1) * F.col("_q"))
            .withColumn("_lo", F.floor("_h").cast("long") + 1)
            .withColumn("_hi", F.least(F.ceil("_h").cast("long") + 1, F.col("_n")))
            .withColumn("_frac", F.col("_h") - F.floor("_h")))
    needed = (grid.select(*by, "_qi", F.col("_lo").alias("_rank")).unionByName(
        grid.select(*by, "_qi", F.col("_hi").alias("_rank"))).distinct())
    n, r = needed.alias("n"), ranges.alias("r")
    cond = [F.col(f"n.{b}").eqNullSafe(F.col(f"r.{b}")) for b in by] + [
        F.col("n._rank") >= F.col("r._from"), F.col("n._rank") <= F.col("r._to")]
    located = n.join(r, cond, "inner").select(*[F.col(f"n.{b}").alias(b) for b in by], F.col("n._qi").alias("_qi"),
                                              F.col("n._rank").alias("_rank"), F.col("r._v").alias("_v"))
    lo = located.withColumnRenamed("_rank", "_lo").withColumnRenamed("_v", "_vlo")
    hi = located.withColumnRenamed("_rank", "_hi").withColumnRenamed("_v", "_vhi")
    out = grid.join(lo, [*by, "_qi", "_lo"], "left").join(hi, [*by, "_qi", "_hi"], "left")
    return out.select(*by, F.col("_qi").alias("q_index"),
                      (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac")).alias("quantile"))


def calibration_bins(df: DataFrame, by: Sequence[str], bins: int = 20, score: str = "p", label: str = "y",
                     tie: str = "sub_id") -> DataFrame:
    """Equal-frequency bins on the score: edges at j / bins (repeats merged), right-closed bins."""
    by = list(by)
    qs = [j / bins for j in range(bins + 1)]
    edges = (exact_quantiles(df, by, score, qs, tie)
             .groupBy(*by).agg(F.array_sort(F.array_distinct(F.collect_list("quantile"))).alias("_edges")))
    rows = df.join(per_group(edges), by, "inner")
    p = F.col(score).cast("double")
    below = F.size(F.filter(F.col("_edges"), lambda e: e < p))
    rows = rows.withColumn("bin", F.greatest(F.lit(1), below).cast("int"))
    agg = rows.groupBy(*by, "bin").agg(
        F.first("_edges").alias("_edges"), F.count(F.lit(1)).alias("n"),
        F.avg(p).alias("mean_predicted"), F.avg(F.col(label).cast("double")).alias("observed"))
    return agg.select(*by, "bin",
                      F.try_element_at("_edges", F.col("bin")).alias("lower"),
                      F.coalesce(F.try_element_at("_edges", F.col("bin") + 1), F.try_element_at("_edges", F.col("bin"))).alias("upper"),
                      "n", "mean_predicted", "observed")
