"""The scoring job, its registry and the campaign per driver, held against the rules that they promise."""

import pytest
from pyspark.sql import functions as F
from quietude.operators import registry as R
from quietude.operators.economics import STANDARD
from quietude.operators.labels import latest_month
from quietude.plans import models as P

BANDS = ["low", "medium", "high", "critical"]


@pytest.fixture(scope="module")
def scored(spark, sf_mid):
    return P.score_monthly_base(spark, sf_mid).toPandas().sort_values("risk_rank").reset_index(drop=True)


def test_one_complete_row_per_active_subscriber(spark, sf_mid, scored):
    usage = spark.read.parquet(f"{sf_mid}/usage_monthly.parquet")
    month = latest_month(usage)
    active = {r[0] for r in usage.where(F.col("month") == F.lit(month)).select("sub_id").distinct().collect()}
    assert set(scored["sub_id"]) == active and len(scored) == len(active)
    people = spark.read.parquet(f"{sf_mid}/subscribers.parquet").toPandas().set_index("sub_id")
    known = scored[scored["sub_id"].isin(people.index)]
    for column in ("division", "plan_type", "handset"):
        assert known[column].fillna("-").tolist() == people.loc[known["sub_id"], column].fillna("-").tolist()
    assert scored["churn_probability"].between(0, 1).all() and scored["uplift"].dropna().between(-1, 1).all()


def test_ranks_bands_and_reasons_follow_the_probability(scored):
    assert scored["risk_rank"].tolist() == list(range(1, len(scored) + 1))
    expected = scored.sort_values(["churn_probability", "sub_id"], ascending=[False, True])["sub_id"].tolist()
    assert scored["sub_id"].tolist() == expected
    levels = scored["risk_band"].map(BANDS.index).tolist()
    assert levels == sorted(levels, reverse=True)
    actioned = (scored["risk_band"] == "critical") | (scored["expected_net"] > 0)
    assert actioned.any() and not actioned.all()
    assert scored.loc[actioned, ["primary_driver", "recommended_action"]].notna().all().all()
    assert scored.loc[~actioned, ["reason_1", "reason_2", "primary_driver", "recommended_action"]].isna().all().all()
    assert scored.groupby("primary_driver")["recommended_action"].nunique().eq(1).all()
    assert (scored["target"] == ((scored["expected_net"] > 0) & ~scored["sleeping_dog"])).all()


def test_campaign_per_driver_adds_up_and_grows_with_better_terms(spark, sf_mid, scored):
    targets = scored[scored["target"]]
    whole = {r["primary_driver"]: r for r in P.campaign_by_driver(spark, sf_mid).collect()}
    assert {d: r["targets"] for d, r in whole.items()} == targets["primary_driver"].value_counts().to_dict()
    assert sum(r["held_out"] for r in whole.values()) == (targets["arm"] == "holdout").sum()
    assert sum(r["expected_net_total"] for r in whole.values()) == pytest.approx(targets["expected_net"].sum())
    one = next(iter(whole))
    only = P.campaign_by_driver(spark, sf_mid, drivers=[one]).collect()
    assert [(r["primary_driver"], r["targets"], r["held_out"]) for r in only] == [(one, whole[one]["targets"], whole[one]["held_out"])]
    cheaper = {r["primary_driver"]: r for r in P.campaign_by_driver(
        spark, sf_mid, STANDARD.with_changes(offer_cost=2.0, save_rate=0.3)).collect()}
    assert None not in cheaper and sum(r["targets"] for r in cheaper.values()) > len(targets)
    assert all(cheaper[d]["targets"] >= r["targets"] for d, r in whole.items())


def test_registry_keeps_its_champion_until_a_better_version_comes(spark, sf_mid, tmp_path):
    registry = str(tmp_path)
    version = P.register_version(spark, sf_mid, registry)
    assert P.register_version(spark, sf_mid, registry) == version
    events = P.registry_events(spark, registry)
    assert [(r["version_id"], r["status"]) for r in events.collect()] == [(version, R.CHAMPION)]
    loaded, ctx = P.load_scorer(spark, registry, version), P.context(spark, sf_mid)
    rows = P.scoring_base(spark, sf_mid)
    again = P.ML.predict(loaded.model, rows, loaded.spec).select("sub_id", "p")
    assert again.exceptAll(P.ML.predict(ctx.gbt, rows, ctx.spec).select("sub_id", "p")).isEmpty()
    assert R.no_worse((0.5, 0.4), (0.504, 0.4)) and not R.no_worse((0.5, 0.39), (0.5, 0.4))
