"""Churn job for an operator that delivers one wide extract: convert, validate, train and predict."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quietude.functions.calendar import add_months
from quietude.operators import metrics as M
from quietude.operators import modeling as ML
from quietude.operators.boosting import grow_boosted
from quietude.operators.snapshot import build_snapshots
from quietude.plans.quality import gate_tables
from quietude.session import work_dir
from quietude.sources import wide as W
from quietude.sources.tables import read_table, table_path

LOOKBACK = 2
STOP_SHARE = 0.2  # of the training subscribers, kept apart to end the growth of trees
# one training month: small leaves and shallow trees
ONE_MONTH = ML.BoostParams(min_rows_per_leaf=20, max_depth=4)
KEYS = ["sub_id", "snapshot_month"]


def canonical_tables(spark: SparkSession, wide: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write the extract as canonical tables and read them back; a number that is listed twice keeps one profile."""
    profile = W.subscribers(wide)
    rest = [c for c in profile.columns if c != "sub_id"]
    found = {"subscribers": profile.groupBy("sub_id").agg(F.max(F.struct(rest)).alias("p")).select("sub_id", "p.*"),
             "usage_monthly": W.monthly_usage(wide),
             # the extract does not say when a record landed
             "recharges": W.recharge_events(wide).withColumn("received_at", F.col("ts"))}
    for name, rows in found.items():
        rows.write.parquet(table_path(output_dir, name))
    return {name: spark.read.parquet(table_path(output_dir, name)) for name in found}


def next_month_silence(usage: DataFrame) -> DataFrame:
    """churn = 1 for each subscriber and month with usage that no usage follows in the next month, else 0."""
    active = usage.select("sub_id", F.col("month").alias("snapshot_month")).distinct()
    following = active.select("sub_id", F.add_months("snapshot_month", -1).alias("snapshot_month"), F.lit(0).alias("_stays"))
    return active.join(following, KEYS, "left").select(*KEYS, F.coalesce("_stays", F.lit(1)).alias("churn"))


def second_operator_churn(spark: SparkSession, source_dir: str, output_dir: str | None = None, strict: bool = False,
                          params: ML.BoostParams = ONE_MONTH) -> DataFrame:
    """Probability that a subscriber of the second operator is silent in the month after each of the last two months.

    The extract spans four months. The model learns from the second one, is tested on the third, whose
    outcome is known, and scores the fourth. Top-ups do not break the silence. Writes the canonical tables, the
    contract's findings, the snapshots, the model and its test metrics to output_dir.
    """
    out = output_dir or work_dir(spark, "second_operator")
    tables = canonical_tables(spark, read_table(spark, source_dir, "wide_usage"), f"{out}/tables")
    gate_tables(spark, tables, f"{out}/contract", strict=strict, only=list(tables))

    learn, test, score = (add_months(W.FIRST_MONTH, k) for k in (1, 2, 3))
    build_snapshots(tables, [learn, test, score], LOOKBACK, with_label=False).drop("churn").join(
        next_month_silence(tables["usage_monthly"]), KEYS).write.parquet(f"{out}/snapshots")
    snaps = spark.read.parquet(f"{out}/snapshots")
    month = F.col("snapshot_month")
    train = snaps.where(month == F.lit(learn))
    side = ML.entity_side(F.col("sub_id"), STOP_SHARE)
    fit = train.where(side == "fit")
    spec = ML.feature_spec(fit, ML.fit_encoder(fit))
    model = grow_boosted(fit, train.where(side == "holdout"), spec, params=params).model
    model.write().save(f"{out}/boosted")

    split = F.when(month == F.lit(test), "test").otherwise("score")
    ML.predict(model, snaps.where(month > F.lit(learn)), spec).select(
        *KEYS, split.alias("split"), F.when(split == "test", F.col("churn")).alias("churn"), "p").write.parquet(f"{out}/scores")
    scores = spark.read.parquet(f"{out}/scores")
    M.threshold_metrics(scores.where("split = 'test'").withColumnRenamed("churn", "y"), ["snapshot_month"]).write.parquet(
        f"{out}/test_metrics")
    return scores
