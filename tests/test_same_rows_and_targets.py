"""Version comparison, backtest and uplift targets against plain recomputation."""

import numpy as np
import pytest

from quietude.plans import campaigns, evaluation


def _average_precision(p, y):
    hits = total = 0
    value, scores = 0.0, np.array(p)
    for score in sorted(set(p), reverse=True):
        at = np.array(y)[scores == score]
        hits, total = hits + at.sum(), total + len(at)
        value += at.sum() * hits / total
    return value / sum(y)


def test_versions_are_compared_on_common_subscribers(spark, sf_mid):
    rows = evaluation.labelled_scores(spark, sf_mid).select("snapshot_month", "model_version", "sub_id", "p", "y").toPandas()
    got = {(r["snapshot_month"], r["incumbent"], r["challenger"]): r for r in
           evaluation.champion_challenger_same_rows(spark, sf_mid).collect()}
    expected = {}
    for month, part in rows.groupby("snapshot_month"):
        for one in part["model_version"].unique():
            for two in part["model_version"].unique():
                both = part[part["model_version"] == one].merge(part[part["model_version"] == two], on="sub_id")
                if one != two and len(both):
                    expected[month, one, two] = (len(both), _average_precision(both["p_x"], both["y_x"]),
                                                 _average_precision(both["p_y"], both["y_y"]))
    assert expected and set(got) == set(expected)
    for key, (size, old, new) in expected.items():
        assert got[key]["subscribers"] == size
        assert (got[key]["incumbent_pr_auc"], got[key]["challenger_pr_auc"]) == (pytest.approx(old), pytest.approx(new))
        kept = new >= old - 0.005 and got[key]["challenger_capture"] >= got[key]["incumbent_capture"] - 0.005
        assert got[key]["decision"] == ("accept" if kept else "reject")


def test_uplift_targets_spend_no_more_than_the_budget(spark, sf_mid):
    rows = campaigns.uplift_targets(spark, sf_mid, budget=100.0).toPandas()
    scores = spark.read.parquet(f"{sf_mid}/score_archive.parquet").distinct().where("churn_probability IS NOT NULL").toPandas()
    value = 0.55 * scores["arpu_3m"] * 6
    net = scores["churn_probability"].astype(float) * 0.15 * value - 11
    assert len(rows) == ((net > 0) & ~(scores["uplift"] <= 0)).sum()
    for _, run in rows.groupby(["snapshot_month", "model_version"]):
        run = run.sort_values(["guarded_value", "sub_id"], ascending=[False, True])
        assert list(run["position"]) == list(range(1, len(run) + 1)) and run["funded"].sum() == min(9, len(run))
        assert run["funded"].head(9).all()
