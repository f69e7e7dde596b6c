"""Campaign economics and scoring decisions over the score archive.

Queries about one scoring run default to the latest run: the greatest snapshot month and,
within it, the greatest model version. Band thresholds default to those of that run.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quietude.operators import decisions as D
from quietude.operators.economics import STANDARD, Economics, budget_capped, campaign_summary as _summary
from quietude.operators.economics import profit_curve as _profit_curve, what_if, with_expected_net
from quietude.operators.ordered import ordered_scan
from quietude.plans.evaluation import labelled_scores
from quietude.plans.uplift import HORIZON, campaign_frame
from quietude.session import work_dir
from quietude.sources.months import replace_months
from quietude.sources.tables import read_table

DEFAULT_BUDGET = 5000.0
UPLIFT_BUDGET = 200.0  # per scoring run


def _scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.distinct_scores(read_table(spark, source_dir, "score_archive"))


def _run(scores: DataFrame, month, version):
    if month is None or version is None:
        m, v = D.default_run(scores)
        month, version = month or m, version or v
    return month, version


def _thresholds(scores: DataFrame, thresholds: dict | None) -> dict:
    if thresholds:
        return thresholds
    month, version = D.default_run(scores)
    return D.thresholds_dict(D.band_thresholds(D.run_filter(scores, month, version)))


def expected_net_value(spark: SparkSession, source_dir: str, econ: Economics = STANDARD) -> DataFrame:
    """Expected net value of contacting each scored subscriber with the retention offer."""
    scores = _scores(spark, source_dir)
    return scores.select("sub_id", *D.RUN,
                         econ.value_if_saved(F.col("arpu_3m")).alias("value_if_saved"),
                         econ.expected_net(F.col("churn_probability"), F.col("arpu_3m")).alias("expected_net"))


def _labelled_econ(spark, source_dir, econ):
    return with_expected_net(labelled_scores(spark, source_dir), econ)


def profit_curve(spark: SparkSession, source_dir: str, econ: Economics = STANDARD) -> DataFrame:
    """Realised profit of contacting the top k by expected net value, every k, per stored run."""
    return _profit_curve(_labelled_econ(spark, source_dir, econ), D.RUN, econ)


def campaign_summary(spark: SparkSession, source_dir: str, econ: Economics = STANDARD) -> DataFrame:
    """Policy targeting against the best size, random targeting of the same size and a blanket campaign."""
    return _summary(_labelled_econ(spark, source_dir, econ), D.RUN, econ)


def budget_capped_list(spark: SparkSession, source_dir: str, month=None, version=None,
                       budget: float = DEFAULT_BUDGET, econ: Economics = STANDARD) -> DataFrame:
    """The most valuable profitable subscribers of a run that the budget pays for."""
    scores = _scores(spark, source_dir)
    month, version = _run(scores, month, version)
    run = D.run_filter(scores, month, version).filter(F.col("churn_probability").isNotNull())
    cands = run.select("sub_id", econ.expected_net(F.col("churn_probability"), F.col("arpu_3m")).alias("expected_net"))
    return budget_capped(cands, budget, econ)


def what_if_campaign(spark: SparkSession, source_dir: str, month=None, version=None,
                     offer_cost: float = STANDARD.offer_cost, save_rate: float = STANDARD.save_rate,
                     divisions: Sequence[str] = ()) -> DataFrame:
    """Campaign KPIs of a run under changed offer cost and save rate, optionally for some divisions."""
    scores = _scores(spark, source_dir)
    month, version = _run(scores, month, version)
    run = D.run_filter(scores, month, version).filter(F.col("churn_probability").isNotNull())
    return what_if(run, STANDARD.with_changes(offer_cost=offer_cost, save_rate=save_rate), divisions)


def risk_band_thresholds(spark: SparkSession, source_dir: str, month=None, version=None) -> DataFrame:
    """Thresholds that put the top 5, 15 and 30 % of a validation run into critical, high and medium."""
    scores = _scores(spark, source_dir)
    month, version = _run(scores, month, version)
    return D.band_thresholds(D.run_filter(scores, month, version))


def risk_bands(spark: SparkSession, source_dir: str, thresholds: dict | None = None) -> DataFrame:
    """Risk band of every stored score from frozen thresholds."""
    scores = _scores(spark, source_dir)
    t = _thresholds(scores, thresholds)
    return scores.select("sub_id", *D.RUN, D.risk_band(F.col("churn_probability"), t).alias("risk_band"))


def risk_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ordinal risk rank within each scoring run, highest probability first."""
    return D.risk_rank(_scores(spark, source_dir))


def campaign_targets(spark: SparkSession, source_dir: str, econ: Economics = STANDARD) -> DataFrame:
    """Targeting decision and treatment/holdout arm for every stored score."""
    t = D.campaign_targets(_scores(spark, source_dir), econ)
    return t.select("sub_id", *D.RUN, "expected_net", "sleeping_dog", "target", "arm")


def scoring_run_summary(spark: SparkSession, source_dir: str, thresholds: dict | None = None) -> DataFrame:
    """Per run and band: size and mean probability, with the run's targets, value and guard blocks."""
    scores = _scores(spark, source_dir)
    return D.run_summary(D.campaign_targets(scores), _thresholds(scores, thresholds))


def kpi_strip(spark: SparkSession, source_dir: str, thresholds: dict | None = None) -> DataFrame:
    """Headline figures per scoring run."""
    scores = _scores(spark, source_dir)
    t = _thresholds(scores, thresholds)
    return D.kpis(D.campaign_targets(scores), t["critical"])


def risk_by_division(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run and division: subscribers, mean probability, value at risk and targets."""
    return D.risk_by_division(D.campaign_targets(_scores(spark, source_dir)))


def risk_by_tenure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean churn probability and size per tenure band of each scoring run."""
    return D.risk_by_tenure(_scores(spark, source_dir), read_table(spark, source_dir, "subscribers"))


def score_lookup(spark: SparkSession, source_dir: str, sub_id: int | None = None) -> DataFrame:
    """Every stored score of one subscriber, newest first (default: the smallest stored id)."""
    scores = _scores(spark, source_dir)
    if sub_id is None:
        sub_id = scores.agg(F.min("sub_id")).first()[0]
    return (scores.filter(F.col("sub_id") == F.lit(sub_id))
            .select(*D.RUN, "churn_probability", "uplift", "arpu_3m", "scored_at")
            .orderBy(F.col("snapshot_month").desc(), F.col("model_version")))


def latest_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of the most recent scoring month, one row per subscriber and model version."""
    scores = _scores(spark, source_dir)
    latest = scores.agg(F.max("snapshot_month")).first()[0]
    return (scores.filter(F.col("snapshot_month") == F.lit(latest))
            .select("sub_id", "model_version", "churn_probability", "uplift", "arpu_3m", "division"))


def campaign_rows(targets: DataFrame) -> DataFrame:
    """The lines of the campaign file, ordered by the exact expected value and then rounded."""
    return targets.orderBy(F.col("expected_net").desc(), F.col("sub_id")).select(
        "sub_id", "division", F.round(F.col("churn_probability").cast("double"), 4).alias("churn_probability"),
        F.round("arpu_3m", 4).alias("arpu_3m"), F.round("expected_net", 4).alias("expected_net"),
        F.round(F.col("uplift").cast("double"), 4).alias("uplift"), "arm")


def export_campaign(targets: DataFrame, path: str) -> None:
    """Write the campaign list as one CSV file with header, most valuable first, figures rounded after sorting.

    The sort and the CSV encoding run in parallel into ordered part files; the parts are then
    concatenated in order into the single file by streaming bytes (headers after the first
    part skipped), so no task or process holds the list in memory.
    """
    parts_dir = path + ".parts"
    (campaign_rows(targets)
     .write.mode("overwrite").option("header", True).csv(parts_dir))
    _concat_parts(targets.sparkSession, parts_dir, path)


def _concat_parts(spark: SparkSession, parts_dir: str, target: str) -> None:
    """Concatenate ordered CSV part files into one file inside the JVM (Hadoop streams)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path
    fs = hpath(parts_dir).getFileSystem(conf)
    statuses = [s for s in fs.listStatus(hpath(parts_dir)) if s.getPath().getName().startswith("part-")]
    statuses.sort(key=lambda s: s.getPath().getName())
    out = fs.create(hpath(target), True)
    try:
        for i, st in enumerate(statuses):
            stream = fs.open(st.getPath())
            try:
                if i > 0:  # skip the repeated header line
                    b = stream.read()
                    while b not in (-1, 10):
                        b = stream.read()
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, out, 1 << 16, False)
            finally:
                stream.close()
    finally:
        out.close()


def export_campaign_list(spark: SparkSession, source_dir: str, month=None, version=None,
                         output_dir: str | None = None, econ: Economics = STANDARD) -> DataFrame:
    """The monthly campaign file of a scoring run: targets, most valuable first, rounded figures.

    Replaces the month in the stored scores and writes the campaign CSV into output_dir
    (default: a fresh folder in the shared checkpoint location) and returns the list.
    """
    scores = _scores(spark, source_dir)
    month, version = _run(scores, month, version)
    run = D.run_filter(scores, month, version)
    targets = D.campaign_targets(run, econ).filter(F.col("target"))
    folder = output_dir or work_dir(spark, "campaign")
    replace_months(D.campaign_targets(run, econ), os.path.join(folder, "scores"), by="snapshot_month")
    export_campaign(targets, os.path.join(folder, f"campaign_{month:%Y-%m}.csv"))
    return campaign_rows(targets)


def uplift_targets(spark: SparkSession, source_dir: str, budget: float = UPLIFT_BUDGET,
                   econ: Economics = STANDARD) -> DataFrame:
    """Campaign candidates of every scoring run by churn risk times value, and which of them the budget pays for.

    Candidates have a positive expected value and no uplift of zero or less; without an uplift model all pass.
    """
    p, value = F.col("churn_probability").cast("double"), F.lit(econ.margin) * F.col("arpu_3m") * F.lit(float(econ.clv_months))
    rows = _scores(spark, source_dir).where("churn_probability IS NOT NULL AND (uplift IS NULL OR uplift > 0)").select(
        *D.RUN, "sub_id", (p * value).alias("guarded_value"), econ.expected_net(p, F.col("arpu_3m")).alias("expected_net"),
        (F.col("uplift").cast("double") * value - F.lit(econ.cost)).alias("uplift_net")).where("expected_net > 0")
    ranked = ordered_scan(rows, D.RUN, [("guarded_value", False), ("sub_id", True)])
    return ranked.select(*D.RUN, "sub_id", F.col("pos").alias("position"), "guarded_value", "expected_net", "uplift_net",
                         (F.col("pos") <= int(budget // econ.cost)).alias("funded"))


def calibrated_campaign_plan(spark: SparkSession, source_dir: str, econ: Economics = STANDARD, horizon: int = HORIZON) -> DataFrame:
    """Targets and expected value of each scoring run under the assumed save rate and under the measured one.

    The measured rate pools every randomised campaign whose outcome was known by the scoring month, so
    later data never changes an earlier plan. Without churn in the holdout arm there is none.
    """
    arm = lambda t, value: F.sum(F.when(F.col("t") == t, value))
    outcomes = campaign_frame(spark, source_dir).groupBy("campaign_month").agg(
        F.count(F.lit(1)).alias("rows"), *[arm(t, F.lit(1)).alias(f"n{t}") for t in (0, 1)],
        *[arm(t, F.col("y")).alias(f"y{t}") for t in (0, 1)])
    scores = _scores(spark, source_dir).where("churn_probability IS NOT NULL")
    # one row per campaign month, and then one per scoring month
    known = scores.select("snapshot_month").distinct().join(
        F.broadcast(outcomes), F.add_months("campaign_month", horizon) <= F.col("snapshot_month"), "left").groupBy(
        "snapshot_month").agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("evidence_rows"),
                              *[F.sum(c).alias(c) for c in ("n0", "n1", "y0", "y1")])
    held, treated = F.try_divide("y0", "n0"), F.try_divide("y1", "n1")
    known = known.select("snapshot_month", "evidence_rows", F.try_divide(held - treated, held).alias("save_rate"))

    p, worth = F.col("churn_probability").cast("double"), F.col("arpu_3m") * F.lit(econ.margin * econ.clv_months)
    rows = scores.join(F.broadcast(known), "snapshot_month").withColumns({
        "assumed": econ.expected_net(F.col("churn_probability"), F.col("arpu_3m")),
        "measured": p * F.col("save_rate") * worth - F.lit(econ.cost), "awake": ~F.coalesce(F.col("uplift") <= 0, F.lit(False))})
    chosen = lambda net: F.col("awake") & (F.col(net) > 0)
    has_rate = F.col("save_rate").isNotNull()
    total = lambda net: F.coalesce(F.sum(F.when(chosen(net), F.col(net))), F.lit(0.0))
    return rows.groupBy(*D.RUN, "evidence_rows", "save_rate").agg(
        F.count_if(chosen("assumed")).alias("planned_targets"), total("assumed").alias("planned_net"),
        F.count_if(chosen("measured")).alias("calibrated_targets"), total("measured").alias("calibrated_net")).select(
        *D.RUN, "evidence_rows", "save_rate", "planned_targets", "planned_net",
        F.when(has_rate, F.col("calibrated_targets")).alias("calibrated_targets"),
        F.when(has_rate, F.col("calibrated_net")).alias("calibrated_net"))
