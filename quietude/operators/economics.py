"""Campaign economics: expected net value of a contact, realised profit curves, budgets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quietude.operators.ordered import ordered_scan


@dataclass(frozen=True)
class Economics:
    """Retention-offer economics; the defaults are the standard campaign parameters."""

    contact_cost: float = 2.0
    offer_cost: float = 15.0
    offer_redeem_rate: float = 0.6
    save_rate: float = 0.15
    margin: float = 0.55
    clv_months: int = 6

    @property
    def cost(self) -> float:
        """Cost of one contact: the call plus the expected cost of the redeemed offer."""
        return self.contact_cost + self.offer_redeem_rate * self.offer_cost

    def value_if_saved(self, arpu: Column) -> Column:
        return F.lit(self.save_rate * self.margin) * arpu * F.lit(float(self.clv_months))

    def expected_net(self, p: Column, arpu: Column) -> Column:
        return p.cast("double") * self.value_if_saved(arpu) - F.lit(self.cost)

    def with_changes(self, **changes) -> "Economics":
        return replace(self, **changes)


STANDARD = Economics()


def with_expected_net(df: DataFrame, econ: Economics = STANDARD, p: str = "p", arpu: str = "arpu") -> DataFrame:
    return df.withColumns({"value_if_saved": econ.value_if_saved(F.col(arpu)),
                           "expected_net": econ.expected_net(F.col(p), F.col(arpu))})


def profit_curve(df: DataFrame, by: Sequence[str], econ: Economics = STANDARD) -> DataFrame:
    """Realised profit of contacting the top k by expected net value, for k = 0..n, per group.

    Expects columns y, value_if_saved, expected_net, sub_id.
    """
    by = list(by)
    gains = df.withColumn("_gain", F.col("y") * F.col("value_if_saved") - F.lit(econ.cost))
    scanned = ordered_scan(gains.select(*by, "sub_id", "expected_net", "_gain"), by,
                           [("expected_net", False), ("sub_id", True)], sums=["_gain"])
    curve = scanned.select(*by, F.col("pos").alias("k"), F.col("cum__gain").alias("profit"))
    zero = df.select(*by).distinct().select(*by, F.lit(0).cast("long").alias("k"), F.lit(0.0).alias("profit"))
    return curve.unionByName(zero)


def campaign_summary(df: DataFrame, by: Sequence[str], econ: Economics = STANDARD) -> DataFrame:
    """Targeting by expected value against the best size, random targeting and a blanket campaign."""
    by = list(by)
    curve = profit_curve(df, by, econ)
    per = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("base_size"),
        F.count(F.when(F.col("expected_net") > 0, F.lit(1))).alias("policy_targets"),
        F.sum(F.when(F.col("expected_net") > 0, F.col("y"))).cast("long").alias("_reached"),
        F.avg(F.col("y") * F.col("value_if_saved") - F.lit(econ.cost)).alias("_per_contact"))
    best = curve.groupBy(*by).agg(F.max(F.struct(F.col("profit"), (-F.col("k")).alias("negk"))).alias("_b"))
    at_policy = curve.withColumnRenamed("k", "policy_targets").withColumnRenamed("profit", "policy_profit")
    out = per.join(best, by, "inner").join(at_policy, [*by, "policy_targets"], "left")
    return out.select(
        *by, "base_size", "policy_targets",
        (F.col("policy_targets") / F.col("base_size")).alias("policy_target_share"),
        "policy_profit",
        F.coalesce(F.col("_reached"), F.lit(0)).cast("long").alias("policy_churners_reached"),
        (-F.col("_b.negk")).cast("long").alias("best_k"),
        F.col("_b.profit").alias("best_profit"),
        (F.col("_per_contact") * F.col("policy_targets")).alias("random_profit_same_k"),
        (F.col("_per_contact") * F.col("base_size")).alias("blanket_profit"))


def budget_capped(candidates: DataFrame, budget: float, econ: Economics = STANDARD) -> DataFrame:
    """The floor(budget / cost) best subscribers with positive expected value, with 1-based position."""
    keep = int(budget // econ.cost) if econ.cost > 0 else 0
    pos = ordered_scan(candidates.filter(F.col("expected_net") > 0).select("sub_id", "expected_net"), [],
                       [("expected_net", False), ("sub_id", True)])
    return pos.filter(F.col("pos") <= keep).select("sub_id", F.col("pos").alias("position"), "expected_net")


def what_if(scores: DataFrame, econ: Economics, divisions: Sequence[str] = ()) -> DataFrame:
    """KPIs of a campaign under changed economics: scored, targets, total cost and expected net."""
    rows = scores
    if divisions:
        rows = rows.filter(F.col("division").isin(list(divisions)))
    net = econ.expected_net(F.col("churn_probability"), F.col("arpu_3m"))
    rows = rows.withColumn("_net", net)
    return rows.agg(
        F.count(F.lit(1)).alias("scored"),
        F.count(F.when(F.col("_net") > 0, F.lit(1))).alias("targets"),
        (F.count(F.when(F.col("_net") > 0, F.lit(1))) * F.lit(econ.cost)).alias("total_cost"),
        F.coalesce(F.sum(F.when(F.col("_net") > 0, F.col("_net"))), F.lit(0.0)).alias("expected_net_total"))
