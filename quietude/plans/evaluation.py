"""Quality of stored model runs on matured labels: metrics, curves, segments, backtests.

A stored run is a (snapshot_month, model_version) of the score archive. A month can be
evaluated once its two-month horizon is observed in usage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quietude.functions.calendar import add_months
from quietude.operators import metrics as M
from quietude.operators.registry import TOLERANCE
from quietude.operators.decisions import RUN, distinct_scores, tenure_band
from quietude.operators.economics import STANDARD, Economics
from quietude.operators.features import recency_only
from quietude.operators.labels import latest_month, silence_labels
from quietude.sources.tables import read_table

HORIZON = 2
# Profile dimensions of the segment review, in output order.
SEGMENT_DIMENSIONS = ("division", "urban", "gender", "plan_type", "handset", "tenure")
SEGMENT_MIN_ROWS = 500
# Review thresholds: absolute calibration gap, within-segment AUC, reach relative to overall.
FLAG_GAP, FLAG_AUC, FLAG_REACH = 0.02, 0.75, 0.5


def labelled_from(archive: DataFrame, usage: DataFrame, recharges: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Scores of every labellable month joined to their silence labels."""
    scores = distinct_scores(archive).filter(F.col("churn_probability").isNotNull())
    last = latest_month(usage)
    months = sorted(r[0] for r in scores.select("snapshot_month").distinct().collect()
                    if add_months(r[0], horizon) <= last)
    if not months:
        return scores.select("sub_id", "snapshot_month", "model_version",
                             F.col("churn_probability").alias("p"), F.lit(None).cast("int").alias("y"),
                             F.col("arpu_3m").alias("arpu"), "division").limit(0)
    labels = silence_labels(usage, recharges, months, horizon)
    return (scores.filter(F.col("snapshot_month").isin(months))
            .join(labels, ["sub_id", "snapshot_month"], "inner")
            .select("sub_id", "snapshot_month", "model_version", F.col("churn_probability").alias("p"),
                    F.col("churn").alias("y"), F.col("arpu_3m").alias("arpu"), "division"))


def labelled_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored scores of every labellable month and version with their matured silence label."""
    return labelled_from(read_table(spark, source_dir, "score_archive"),
                         read_table(spark, source_dir, "usage_monthly"),
                         read_table(spark, source_dir, "recharges"))


def classification_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """ROC-AUC, average precision, KS, Brier and log-loss of each stored run."""
    return M.classification_metrics(labelled_scores(spark, source_dir), RUN)


def top_share_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Precision, capture and lift in the top 5, 10 and 20 % of each stored run."""
    return M.top_share_metrics(labelled_scores(spark, source_dir), RUN)


def gains_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten-decile gains table of each stored run."""
    return M.gains_table(labelled_scores(spark, source_dir), RUN)


def roc_pr_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """ROC and precision-recall points of each stored run, one per distinct score."""
    return M.curve_points(labelled_scores(spark, source_dir), RUN)


def cumulative_gains_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of churners reached against share contacted at 1,000 points, per stored run."""
    return M.cumulative_gains(labelled_scores(spark, source_dir), RUN)


def calibration_bins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean prediction against observed churn in up to 20 equal-frequency bins per stored run."""
    return M.calibration_bins(labelled_scores(spark, source_dir), RUN)


def compare_scorers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model scores against the recency rule on the same labelled rows."""
    usage = read_table(spark, source_dir, "usage_monthly")
    recharges = read_table(spark, source_dir, "recharges")
    lab = labelled_from(read_table(spark, source_dir, "score_archive"), usage, recharges)
    months = [r[0] for r in lab.select("snapshot_month").distinct().collect()]
    rule = recency_only(usage, recharges, months).select(
        "sub_id", "snapshot_month", F.coalesce(F.col("days_since_recharge"), F.lit(999.0)).alias("rule"))
    rows = lab.join(rule, ["sub_id", "snapshot_month"], "left")
    long = (rows.select(*RUN, "sub_id", "y", F.col("p").cast("double").alias("model"), F.col("rule").alias("recency_rule"))
            .unpivot([*RUN, "sub_id", "y"], ["model", "recency_rule"], "scorer", "score"))
    by = [*RUN, "scorer"]
    thr = M.threshold_metrics(long, by, "score")
    top = (M.top_share_metrics(long, by, shares=(10,), score="score")
           .select(*by, F.col("capture").alias("capture_top10"), F.col("lift").alias("lift_top10")))
    return thr.join(top, by, "inner").select(*by, "roc_auc", "pr_auc", "ks", "capture_top10", "lift_top10")


def segment_report_from(lab: DataFrame, subscribers: DataFrame, econ: Economics = STANDARD,
                        min_rows: int = SEGMENT_MIN_ROWS) -> DataFrame:
    """Per run, profile dimension and segment: size, churn, calibration, AUC, contact rate, reach."""
    prof = subscribers.select("sub_id", "urban", "gender", "plan_type", "handset", "activation_month")
    rows = lab.join(prof, "sub_id", "left").withColumn(
        "selected", (econ.expected_net(F.col("p"), F.col("arpu")) > 0).cast("int"))
    seg = {
        "division": F.col("division"),
        "urban": F.when(F.col("urban"), F.lit("urban")).when(~F.col("urban"), F.lit("rural")),
        "gender": F.col("gender"),
        "plan_type": F.col("plan_type"),
        "handset": F.col("handset"),
        "tenure": tenure_band(F.col("activation_month"), F.col("snapshot_month"), unknown=None),
    }
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), seg[d].cast("string").alias("segment"))
                      for d in SEGMENT_DIMENSIONS])
    long = (rows.select(*RUN, "sub_id", "p", "y", "selected", F.explode(pairs).alias("ds"))
            .select(*RUN, "sub_id", "p", "y", "selected", "ds.dimension", "ds.segment")
            .filter(F.col("segment").isNotNull()))
    by = [*RUN, "dimension", "segment"]
    stats = long.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("y").cast("double")).alias("churn_rate"),
        F.avg(F.col("p").cast("double")).alias("mean_predicted"),
        F.avg(F.col("selected").cast("double")).alias("contact_rate"),
        F.sum("y").alias("_pos"), F.sum(F.col("y") * F.col("selected")).alias("_reached"))
    stats = stats.filter(F.col("n") >= min_rows)
    auc = M.threshold_metrics(long.join(stats.select(*by), by, "left_semi"), by).select(*by, "roc_auc")
    return stats.join(auc, by, "left").select(
        *by, "n", "churn_rate", "mean_predicted",
        (F.col("mean_predicted") - F.col("churn_rate")).alias("calibration_gap"), "roc_auc", "contact_rate",
        F.when(F.col("_pos") > 0, F.col("_reached") / F.col("_pos")).alias("reach"))


def segment_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segment review of each stored run over six profile dimensions."""
    return segment_report_from(labelled_scores(spark, source_dir), read_table(spark, source_dir, "subscribers"))


def segment_flags(spark: SparkSession, source_dir: str, econ: Economics = STANDARD) -> DataFrame:
    """Segments breaching the calibration, AUC or reach thresholds, with the reasons."""
    lab = labelled_scores(spark, source_dir)
    report = segment_report_from(lab, read_table(spark, source_dir, "subscribers"), econ)
    overall = (lab.withColumn("_sel", (econ.expected_net(F.col("p"), F.col("arpu")) > 0).cast("int"))
               .groupBy(*RUN).agg(F.sum("y").alias("_pos"), F.sum(F.col("y") * F.col("_sel")).alias("_reached"))
               .select(*RUN, F.when(F.col("_pos") > 0, F.col("_reached") / F.col("_pos")).otherwise(F.lit(0.0))
                       .alias("overall_reach")))
    rows = report.join(overall, RUN, "left")
    reasons = F.array_compact(F.array(
        F.when(F.abs(F.col("calibration_gap")) > FLAG_GAP, F.lit("calibration")),
        F.when(F.col("roc_auc").isNotNull() & (F.col("roc_auc") < FLAG_AUC), F.lit("auc")),
        F.when(F.col("reach").isNotNull() & (F.col("overall_reach") > 0)
               & (F.col("reach") < FLAG_REACH * F.col("overall_reach")), F.lit("reach"))))
    return (rows.select(*RUN, "dimension", "segment", reasons.alias("reasons"))
            .filter(F.size("reasons") > 0))


def champion_challenger_same_rows(spark: SparkSession, source_dir: str, tolerance: float = TOLERANCE) -> DataFrame:
    """Compare model versions that scored the same month, on the subscribers that both scored.

    One row per month and ordered pair of versions; the challenger is accepted if it loses at most the
    tolerance in PR-AUC and in capture at 10 %.
    """
    rows = labelled_scores(spark, source_dir).select("snapshot_month", "sub_id", "model_version", "p", "y")
    # one row per subscriber with all versions of the month, instead of a join of the table with itself
    scored = rows.groupBy("snapshot_month", "sub_id").agg(
        F.max("y").alias("y"), F.collect_list(F.struct("model_version", "p")).alias("scores")).where("size(scores) > 1")
    pairs = scored.withColumn("one", F.explode("scores")).withColumn("two", F.explode("scores")).where(
        "one.model_version <> two.model_version").select(
        "snapshot_month", "sub_id", "y", F.col("one.model_version").alias("incumbent"),
        F.col("two.model_version").alias("challenger"), F.col("one.p").alias("p"))
    by = ["snapshot_month", "incumbent", "challenger"]
    # every pair occurs in both directions, so the challenger's figures are those of the mirrored pair
    figures = M.threshold_metrics(pairs, by).select(*by, "pr_auc").join(
        M.top_share_metrics(pairs, by, shares=(10,)).select(*by, "capture"), by)
    sizes = pairs.groupBy(*by).agg(F.count(F.lit(1)).alias("subscribers"))
    old = figures.select(*by, F.col("pr_auc").alias("incumbent_pr_auc"), F.col("capture").alias("incumbent_capture"))
    new = figures.select("snapshot_month", F.col("incumbent").alias("challenger"), F.col("challenger").alias("incumbent"),
                         F.col("pr_auc").alias("challenger_pr_auc"), F.col("capture").alias("challenger_capture"))
    kept = (F.col("challenger_pr_auc") >= F.col("incumbent_pr_auc") - tolerance) & (
        F.col("challenger_capture") >= F.col("incumbent_capture") - tolerance)
    decision = F.when(F.col("incumbent_pr_auc").isNotNull() & F.col("challenger_pr_auc").isNotNull(),
                      F.when(kept, "accept").otherwise("reject"))
    return sizes.join(old, by).join(new, by).select(
        *by, "subscribers", "incumbent_pr_auc", "challenger_pr_auc", "incumbent_capture", "challenger_capture",
        decision.alias("decision"))
