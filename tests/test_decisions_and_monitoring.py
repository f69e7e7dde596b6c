"""Economics, decisions, drift and registry on small inputs with known answers."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from quietude.operators import decisions as D
from quietude.operators import metrics as M
from quietude.operators import registry as R
from quietude.operators.economics import STANDARD, campaign_summary, profit_curve, with_expected_net

RUN = ["snapshot_month", "model_version"]


def _scores(spark, rows):
    return spark.createDataFrame(rows, "sub_id long, snapshot_month date, model_version string, p double, y int, "
                                       "arpu double")


def test_breakeven_and_perfect_targeting(spark):
    econ = STANDARD
    # arpu at which a certain churner exactly pays for the contact
    arpu = econ.cost / (econ.save_rate * econ.margin * econ.clv_months)
    row = spark.range(1).select(econ.expected_net(F.lit(1.0), F.lit(arpu)).alias("v")).first()["v"]
    assert abs(row) < 1e-9
    month = dt.date(2026, 1, 1)
    rows = [(i, month, "m", 0.9 if i < 10 else 0.1, 1 if i < 10 else 0, 100.0) for i in range(100)]
    df = with_expected_net(_scores(spark, rows), econ)
    s = campaign_summary(df, RUN, econ).first()
    assert s["policy_targets"] == 10 and s["policy_churners_reached"] == 10
    assert s["best_k"] == 10 and s["best_profit"] > s["random_profit_same_k"]
    curve = {r["k"]: r["profit"] for r in profit_curve(df, RUN, econ).collect()}
    assert curve[0] == 0.0 and len(curve) == 101


def test_perfect_scores_metrics(spark):
    month = dt.date(2026, 1, 1)
    rows = [(i, month, "m", 1.0 - i / 1000, 1 if i < 100 else 0, 1.0) for i in range(1000)]
    df = _scores(spark, rows)
    m = M.classification_metrics(df, RUN).first()
    assert m["roc_auc"] == pytest.approx(1.0) and m["pr_auc"] == pytest.approx(1.0) and m["ks"] == pytest.approx(1.0)
    top = {r["share_pct"]: r for r in M.top_share_metrics(df, RUN).collect()}
    assert top[10]["capture"] == pytest.approx(1.0) and top[10]["lift"] == pytest.approx(10.0)
    assert M.gains_table(df, RUN).count() == 10


def test_half_even_k_and_deciles_are_not_tiles(spark):
    month = dt.date(2026, 1, 1)
    rows = [(i, month, "m", 0.5, i % 2, 1.0) for i in range(50)]                 # all scores tied
    top = {r["share_pct"]: r["k"] for r in M.top_share_metrics(_scores(spark, rows), RUN).collect()}
    assert top[5] == 2                                                           # 2.5 rounds half to even
    rows = [(i, month, "m", 1.0 - i / 100, 0, 1.0) for i in range(23)]
    sizes = [r["subscribers"] for r in M.gains_table(_scores(spark, rows), RUN).orderBy("decile").collect()]
    expected = [sum(1 for i in range(23) if i * 10 // 23 == d) for d in range(10)]
    assert sizes == expected and sizes != [3, 3, 3, 2, 2, 2, 2, 2, 2, 2]       # not equal-count tiles


def test_holdout_share_and_determinism(spark):
    month = dt.date(2026, 1, 1)
    rows = [(i, month, "m", 0.9, 0.1, 400.0, "X") for i in range(20000)]
    scores = spark.createDataFrame(rows, "sub_id long, snapshot_month date, model_version string, "
                                         "churn_probability double, uplift double, arpu_3m double, division string")
    t = D.campaign_targets(scores)
    arms = {r["arm"]: r["n"] for r in t.groupBy("arm").agg(F.count(F.lit(1)).alias("n")).collect()}
    share = arms["holdout"] / 20000
    assert abs(share - 0.1) <= 3 * math.sqrt(0.09 / 20000)
    again = D.campaign_targets(scores.orderBy(F.rand(5)).repartition(7))
    assert t.select("sub_id", "arm").exceptAll(again.select("sub_id", "arm")).count() == 0


def test_registry_states_and_gate(spark):
    t = dt.datetime
    events = spark.createDataFrame([
        ("v1", t(2026, 1, 1), "challenger", 0.50, 0.70), ("v1", t(2026, 1, 2), "champion", 0.50, 0.70),
        ("v2", t(2026, 2, 1), "challenger", 0.52, 0.71), ("v2", t(2026, 2, 2), "champion", 0.52, 0.71),
        ("v1", t(2026, 2, 2), "retired", 0.50, 0.70), ("v3", t(2026, 3, 1), "challenger", 0.516, 0.706),
        ("v4", t(2026, 3, 5), "challenger", 0.40, 0.60),
    ], R.EVENT_SCHEMA)
    c = R.champion(events)
    assert c["champion"] == "v2" and c["previous"] == "v1"
    assert R.gate(events, "v3")["decision"] == "accept"                        # within the 0.005 tolerance
    assert R.gate(events, "v4")["decision"] == "reject"
    assert [r["version_id"] for r in R.removable(events, 1).collect()] == ["v3", "v1"]
