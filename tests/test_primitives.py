"""The ordered scan against a brute-force pandas computation, and invariance under repartitioning."""

import random

import pandas as pd

from quietude.operators import metrics
from quietude.operators.ordered import ordered_scan


def _brute(rows):
    pdf = pd.DataFrame(rows, columns=["g", "s", "id", "y", "v"])
    pdf["gk"] = pdf.g.fillna("~")
    pdf["sk"] = pdf.s.fillna(-1.0)
    pdf = pdf.sort_values(["gk", "sk", "id"], ascending=[True, False, True])
    pdf["pos"] = pdf.groupby("gk").cumcount() + 1
    pdf["cum_y"] = pdf.groupby("gk").y.cumsum()
    pdf["cum_v"] = pdf.groupby("gk").v.cumsum()
    pdf["prev_id"] = pdf.groupby("gk").id.shift(1)
    return pdf


def _rows(seed):
    rnd = random.Random(seed)
    rows = []
    # one heavy group holding most rows with many tied scores, a small group, a null group key,
    # and ids near the 64-bit limit
    for g, n in (("hot", 3000), ("small", 17), (None, 40)):
        for i in range(n):
            s = rnd.choice([0.1, 0.2, 0.3, None]) if g == "hot" else rnd.random()
            rows.append((g, s, 9_000_000_000_000_000_000 - i * 7919, rnd.randint(0, 1), rnd.random()))
    rnd.shuffle(rows)
    return rows


def test_matches_brute_force_across_partitionings(spark):
    rows = _rows(3)
    df = spark.createDataFrame(rows, "g string, s double, id long, y int, v double")
    expected = _brute(rows)
    for parts in (1, 3, 11):
        got = ordered_scan(df.repartition(5), ["g"], [("s", False), ("id", True)], sums=["y", "v"], lags=["id"],
                           partitions=parts).toPandas()
        got["gk"] = got.g.fillna("~")
        m = got.merge(expected, on=["gk", "id"], suffixes=("", "_b"))
        assert len(m) == len(expected) == len(got)
        assert (m.pos == m.pos_b).all() and (m.cum_y == m.cum_y_b).all()
        assert ((m.cum_v - m.cum_v_b).abs() < 1e-9).all()
        assert (m.prev_id.fillna(-1) == m.prev_id_b.fillna(-1)).all()


def test_global_order_without_groups(spark):
    df = spark.createDataFrame([(i, float(i % 7)) for i in range(500)], "id long, s double")
    got = ordered_scan(df, [], [("s", True), ("id", True)], sums=["s"], partitions=6).toPandas()
    exp = df.toPandas().sort_values(["s", "id"]).reset_index(drop=True)
    got = got.sort_values("pos").reset_index(drop=True)
    assert (got.id == exp.id).all() and (got.pos == range(1, 501)).all()
    assert abs(got.cum_s.iloc[-1] - exp.s.sum()) < 1e-9


def test_plans_do_not_grow_with_partitions_nor_shuffle_whole_runs(spark):
    # made-up scores of one run; a low limit for broadcasts stands in for a large table
    rows = spark.range(20_000).selectExpr("id AS sub_id", "'run' AS g", "pmod(xxhash64(id), 5000) / 5000 AS p", "int(id % 7 = 0) AS y")
    text = lambda df: df._jdf.queryExecution().analyzed().toString()
    few, many = (ordered_scan(rows, ["g"], [("p", False), ("sub_id", True)], sums=["y"], partitions=n) for n in (4, 64))
    assert many.count() == 20_000 and abs(len(text(many)) - len(text(few))) < 200
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        for found in (metrics.gains_table(rows, ["g"]), metrics.calibration_bins(rows, ["g"]), metrics.classification_metrics(rows, ["g"])):
            assert "SortMergeJoin" not in found._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
