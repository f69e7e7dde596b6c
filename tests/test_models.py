"""Laws of the trained models: determinism, better-than-chance ranking, exact attributions,
entity-level holdout, frozen encoder and request scoring."""

import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quietude.operators import boosting as B
from quietude.operators import metrics as M
from quietude.operators import modeling as ML
from quietude.plans import models as P


@pytest.fixture(scope="module")
def ctx(spark, sf_mid):
    return P.context(spark, sf_mid)


def test_boosted_beats_chance_and_the_rule(spark, sf_mid, ctx):
    test = ctx.snapshots.filter(F.col("split") == "test")
    p = ML.predict(ctx.gbt, test, ctx.spec).select("sub_id", F.col("churn").alias("y"), "p",
                                                  F.coalesce("days_since_recharge", F.lit(999.0)).alias("rule"))
    long = p.unpivot(["sub_id", "y"], ["p", "rule"], "scorer", "score")
    auc = {r["scorer"]: r["roc_auc"] for r in M.threshold_metrics(long, ["scorer"], "score").collect()}
    assert auc["p"] > 0.5 and auc["p"] > auc["rule"]
    logit = ML.predict_logistic(P.logistic_baseline(spark, sf_mid), test, ctx.spec).select(F.col("churn").alias("y"), "p")
    assert M.threshold_metrics(logit.withColumn("g", F.lit(1)), ["g"]).first()["roc_auc"] > 0.5


def test_growth_ends_after_the_patience():
    assert B.best_round([5, 4, 3, 3, 4, 2], 3) == (6, False)
    assert B.best_round([5, 4, 3, 3, 4, 4, 2], 3) == (3, True)
    assert B.best_round([1], 3) == (1, False)


def test_saved_rounds_show_where_the_growth_ended(spark, ctx):
    saved = json.loads(spark.read.text(f"{ctx.folder}/training.json", wholetext=True).first()[0])
    losses, best = saved["validation_log_loss"], saved["best_round"]
    assert ctx.gbt.getNumTrees == best + 1 and len(losses) >= best + ctx.params.patience
    assert losses[best - 1] <= min(losses) + 1e-4
    valid = ML.predict(ctx.gbt, ctx.snapshots.filter(F.col("split") == "valid"), ctx.spec)
    loss = valid.agg(F.avg(-F.log(F.when(F.col("churn") == 1, F.col("p")).otherwise(1 - F.col("p"))))).first()[0]
    assert loss == pytest.approx(losses[best - 1], rel=1e-6)


def test_rare_churn_does_not_make_the_loss_explode(spark):
    """Made-up rows: one subscriber in fifty goes silent, nearly always one with a high x."""
    rows = spark.range(6000).select(
        F.col("id").alias("sub_id"), F.lit("2026-01-01").cast("date").alias("snapshot_month"), (F.col("id") % 97).cast("double").alias("x"),
        ((F.col("id") % 97 >= 95) | (F.col("id") % 1999 == 0)).cast("int").alias("churn"))
    grown = B.grow_boosted(rows.where("sub_id < 4000"), rows.where("sub_id >= 4000"), ML.FeatureSpec(["x"], []),
                           params=ML.BoostParams(patience=10, min_rows_per_leaf=40))
    assert max(grown.losses) <= grown.losses[0] and grown.best > 10


def test_trees_take_one_pass_a_level(spark):
    """Made-up rows, an eleventh with the wrong outcome. Five trees of depth 3 grow in three passes; one more adds them to the rows. The rest is done once."""
    rows = spark.range(4000).select(
        F.col("id").alias("sub_id"), F.lit("2026-01-01").cast("date").alias("snapshot_month"), (F.col("id") % 89).cast("double").alias("x"),
        (F.col("id") % 7).cast("double").alias("z"), (((F.col("id") % 89 > 60) & (F.col("id") % 7 > 2)) != (F.col("id") % 11 == 0)).cast("int").alias("churn"))
    context = spark.sparkContext
    context.setJobGroup("grown", "trees")
    try:
        grown = B.grow_boosted(rows.where("sub_id < 3000"), rows.where("sub_id >= 3000"), ML.FeatureSpec(["x", "z"], []),
                               params=ML.BoostParams(patience=10, max_depth=3, min_rows_per_leaf=40))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert len(context.statusTracker().getJobIdsForGroup("grown")) <= 4 * len(grown.losses) / 5 + 10
    p = ML.predict(grown.model, rows, ML.FeatureSpec(["x", "z"], []))
    assert p.where("(p > 0.5) != (x > 60 AND z > 2)").isEmpty()


def test_borders_leave_room_beside_frequent_values():
    """Made-up values: most are the mark for a missing number, a third of the rest is zero."""
    values = np.concatenate([np.full(900, ML.MISSING_SENTINEL), np.zeros(50), np.arange(1, 101)])
    cuts = B.borders(values, 16)
    assert len(cuts) >= 12 and (np.diff(cuts) > 0).all()
    assert ML.MISSING_SENTINEL < cuts[0] < 0 < cuts[1] < 20
    assert list(B.borders(np.array([3.0, 1.0, 1.0, 2.0]), 16)) == [1.5, 2.5]


def test_uplift_is_learned_in_few_passes(spark):
    """Made-up campaign: the offer keeps subscribers with a high x, who else go silent, and changes nothing for the others."""
    x, t = F.col("sub_id") % 89, F.col("sub_id") % 2
    rows = spark.range(4000).select(F.col("id").alias("sub_id")).select(
        F.lit("2026-01-01").cast("date").alias("campaign_month"), "sub_id", x.cast("double").alias("x"), t.cast("int").alias("t"),
        ((x > 60) & (t == 0) | (F.col("sub_id") % 17 == 0)).cast("int").alias("y"))
    spec, context = ML.FeatureSpec(["x"], []), spark.sparkContext

    def jobs_so_far() -> int:
        spark.range(1).foreach(lambda row: None)
        return max(context.statusTracker().getJobIdsForGroup(None))

    before = jobs_so_far()
    models = P.fit_x_learner(rows, spec, 5)
    assert jobs_so_far() - before <= 4 * 36  # four models of 20 trees: six passes for five trees, and the preparation
    found = P.predict_x_learner(models, rows, spec).join(rows, P.CAMPAIGN_KEYS).groupBy((F.col("x") > 60).alias("high")).agg(F.avg("uplift"))
    uplift = dict(found.collect())
    assert uplift[True] > 0.7 and abs(uplift[False]) < 0.1
    again = P.predict_x_learner(P.fit_x_learner(rows.repartition(3), spec, 5), rows, spec)
    assert again.exceptAll(P.predict_x_learner(models, rows, spec)).isEmpty()


def test_same_seed_same_model(ctx):
    parts = [ctx.snapshots.filter(F.col("split") == split) for split in ("train", "valid")]
    params = ML.BoostParams(patience=5, min_rows_per_leaf=400, max_depth=2, seed=3)
    a, b = (B.grow_boosted(*(rows.repartition(n) for rows in parts), ctx.spec, params=params) for n in (3, 5))
    assert a.losses == b.losses
    scored = [ML.predict(g.model, parts[1], ctx.spec).select("sub_id", "p") for g in (a, b)]
    assert scored[0].exceptAll(scored[1]).isEmpty()


def test_attributions_add_up_to_log_odds(spark, ctx):
    rows = ctx.snapshots.filter(F.col("split") == "test").limit(200)
    keys = ["sub_id", "snapshot_month"]
    matrix = ML.tree_matrix(rows, ctx.spec)
    wide = ML.attributions(spark, ctx.gbt_path, matrix, keys, ctx.spec.names)
    p = ML.predict(ctx.gbt, rows, ctx.spec).select(*keys, "p")
    for r in wide.join(p, keys).collect():
        logit = sum(r["contrib"]) + r["bias"]
        assert abs(1 / (1 + math.exp(-logit)) - r["p"]) < 1e-6


def test_entity_holdout_keeps_subscribers_whole(spark, sf_mid):
    sides = P.entity_holdout_split(spark, sf_mid)
    per_sub = sides.groupBy("sub_id").agg(F.countDistinct("side").alias("k"),
                                          F.max(F.col("side") == "holdout").alias("h"))
    assert per_sub.filter(F.col("k") > 1).count() == 0
    n = per_sub.count()
    share = per_sub.filter("h").count() / n
    assert abs(share - 0.1) <= 3 * math.sqrt(0.09 / n)


def test_encoder_levels_sorted_and_unseen_missing(spark, ctx):
    for feature, levels in ctx.spec.levels.items():
        assert levels == sorted(levels)
    df = spark.createDataFrame([("never-seen-division",)], "division string")
    spec = ML.FeatureSpec([], ["division"], ctx.spec.levels)
    assert ML.encode_categoricals(df, spec).first()["division__code"] is None


def test_request_scoring_laws(spark, sf_mid, ctx):
    scored = P.score_feature_rows(spark, sf_mid)
    rows = scored.join(spark.read.parquet(f"{sf_mid}/score_requests.parquet").select("request_id", "received_at", "body"),
                       ["request_id", "received_at"]).collect()
    assert all(0 < r["p"] < 1 for r in rows)
    by_body = {}
    for r in rows:
        by_body.setdefault(r["body"], set()).add(round(r["p"], 12))
    assert all(len(v) == 1 for v in by_body.values())
