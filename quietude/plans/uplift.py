"""Randomised retention campaigns: outcome frames, campaign choice, uplift evaluation and measured effect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quietude.functions.calendar import add_months
from quietude.functions.frames import small_frame
from quietude.operators import uplift as U
from quietude.operators.decisions import RUN
from quietude.operators.economics import STANDARD
from quietude.operators.labels import latest_month, silence_labels
from quietude.plans.evaluation import labelled_from
from quietude.sources.tables import read_table

HORIZON = 2


def labellable_campaign_months(campaigns: DataFrame, usage: DataFrame, horizon: int = HORIZON) -> list:
    last = latest_month(usage)
    months = [r[0] for r in campaigns.select("campaign_month").distinct().collect()]
    return sorted(m for m in months if m is not None and add_months(m, horizon) <= last)


def campaign_frame_from(campaigns: DataFrame, usage: DataFrame, recharges: DataFrame,
                        horizon: int = HORIZON) -> DataFrame:
    """Enrolled subscribers active in each labellable campaign month, with arm and matured label."""
    months = labellable_campaign_months(campaigns, usage, horizon)
    enrolled = campaigns.dropDuplicates().filter(F.col("campaign_month").isin(months))
    if not months:
        return enrolled.select("campaign_month", "sub_id", F.lit(0).alias("t"), F.lit(0).alias("y"), "offer").limit(0)
    labels = silence_labels(usage, recharges, months, horizon).withColumnRenamed("snapshot_month", "campaign_month")
    return enrolled.join(labels, ["campaign_month", "sub_id"], "inner").select(
        "campaign_month", "sub_id", F.col("treatment").cast("int").alias("t"), F.col("churn").alias("y"), "offer")


def campaign_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """Randomised campaign outcomes: enrolled and active subscribers with arm and silence label."""
    return campaign_frame_from(read_table(spark, source_dir, "campaigns"),
                               read_table(spark, source_dir, "usage_monthly"),
                               read_table(spark, source_dir, "recharges"))


def choose_campaigns(campaigns: DataFrame, usage: DataFrame, horizon: int = HORIZON) -> list[tuple]:
    months = labellable_campaign_months(campaigns, usage, horizon)
    if len(months) < 2:
        raise ValueError(f"uplift needs at least two labellable campaigns, found {len(months)}")
    return [(m, "test" if m == months[-1] else "train") for m in months]


def campaign_choice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which labellable campaigns train the uplift model ('train') and which one tests it ('test')."""
    rows = choose_campaigns(read_table(spark, source_dir, "campaigns"), read_table(spark, source_dir, "usage_monthly"))
    return small_frame(spark, rows, "campaign_month date, role string")


def uplift_frame_from(frame: DataFrame, archive: DataFrame) -> DataFrame:
    scores = (archive.dropDuplicates()
              .filter(F.col("churn_probability").isNotNull() & F.col("uplift").isNotNull())
              .select("sub_id", F.col("snapshot_month").alias("campaign_month"), "model_version",
                      F.col("churn_probability").alias("p"), F.col("uplift").alias("u"), "arpu_3m"))
    return U.with_rankings(frame.join(scores, ["campaign_month", "sub_id"], "inner"))


def uplift_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign outcomes with the stored risk and uplift scores and the six rankings compared."""
    return uplift_frame_from(campaign_frame(spark, source_dir), read_table(spark, source_dir, "score_archive"))


def qini_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Qini curve of each ranking on each campaign at 200 sampled sizes plus the origin."""
    return U.qini_curve(uplift_frame(spark, source_dir))


def qini_coefficient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Area between each ranking's Qini curve and random targeting, per 1,000 subscribers."""
    frame = uplift_frame(spark, source_dir)
    return U.qini_coefficient(U.qini_curve(frame), frame)


def uplift_value_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Realised incremental net value of treating the top k by each value ranking."""
    return U.value_curve(uplift_frame(spark, source_dir), STANDARD.cost)


def uplift_best_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best realised incremental net value of each value ranking and the share of the campaign that
    reaches it: how far down each ranking a retention budget should go."""
    return U.best_value(U.value_curve(uplift_frame(spark, source_dir), STANDARD.cost))


def prevented_per_thousand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churners prevented per 1,000 treated in the top 10 % and 30 % of each ranking."""
    return U.prevented_at(uplift_frame(spark, source_dir))


def uplift_ranking_evaluation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per campaign: effect, treated and sleeping-dog shares, and each ranking's Qini and prevented figures."""
    return U.ranking_evaluation(uplift_frame(spark, source_dir))


def campaign_effect_from(labelled: DataFrame, campaigns: DataFrame) -> DataFrame:
    enrolled = (campaigns.dropDuplicates()
                .select("sub_id", F.col("campaign_month").alias("snapshot_month"), "treatment"))
    rows = labelled.join(enrolled, ["sub_id", "snapshot_month"], "inner")
    y = F.col("y").cast("double")
    agg = rows.groupBy(*RUN).agg(
        F.count_if(F.col("treatment")).alias("treated"), F.count_if(~F.col("treatment")).alias("holdout"),
        F.avg(F.when(F.col("treatment"), y)).alias("treated_churn"),
        F.avg(F.when(~F.col("treatment"), y)).alias("holdout_churn"))
    agg = agg.filter((F.col("treated") > 0) & (F.col("holdout") > 0))
    pt, ph = F.col("treated_churn"), F.col("holdout_churn")
    effect = ph - pt
    se = F.sqrt(pt * (1 - pt) / F.col("treated") + ph * (1 - ph) / F.col("holdout"))
    return agg.select(*RUN, F.col("treated").cast("long"), F.col("holdout").cast("long"), "treated_churn",
                      "holdout_churn", (effect * 1000.0).alias("prevented_per_1000"),
                      ((effect - 1.96 * se) * 1000.0).alias("ci_low"), ((effect + 1.96 * se) * 1000.0).alias("ci_high"),
                      F.when(ph != 0, effect / ph).alias("save_rate"))


def campaign_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measured effect of executed campaigns: arm churn, prevented per 1,000 with 95 % interval, save rate."""
    usage = read_table(spark, source_dir, "usage_monthly")
    recharges = read_table(spark, source_dir, "recharges")
    lab = labelled_from(read_table(spark, source_dir, "score_archive"), usage, recharges)
    return campaign_effect_from(lab, read_table(spark, source_dir, "campaigns"))
