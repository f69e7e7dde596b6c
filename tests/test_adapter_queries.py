"""Wide-extract adapter and text-extract ingestion."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quietude.functions.hashing import digest64
from quietude.sources import extract as X
from quietude.sources import wide as W

CASES = [("wide_usage_to_monthly", ["sub_id", "month"]), ("adapter_silence_share", ["month"]),
         ("wide_subscribers", ["sub_id"])]


def test_recharge_expansion_preserves_totals_when_consistent(spark, sf_mid):
    wide = spark.read.parquet(f"{sf_mid}/wide_usage.parquet")
    events = W.recharge_events(wide)
    got = {(r["sub_id"], r["m"]): (r["n"], r["amt"]) for r in events.groupBy(
        "sub_id", F.date_format("ts", "yyyy-MM").alias("m"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt")).collect()}
    checked = 0
    for r in wide.collect():
        for k in range(1, 5):
            num, amt = r[f"total_rech_num_{k}"] or 0, r[f"total_rech_amt_{k}"] or 0
            last, date = r[f"last_day_rch_amt_{k}"] or 0, r[f"date_of_last_rech_{k}"]
            month = f"2024-{k + 2:02d}"
            valid = date is not None and date.startswith(f"{k + 2}/")
            if num > 0 and amt > 0 and valid and 0 < last <= amt and ((num > 1 and last < amt) or (num == 1 and last == amt)):
                n, total = got[(r["mobile_number"], month)]
                assert n == num and abs(total - amt) < 1e-6
                checked += 1
    assert checked > 0


def test_undated_rows_repeat_with_equal_amounts(spark):
    cols = {"mobile_number": 7, "circle_id": 1, "aon": 100}
    for k in range(1, 5):
        cols.update({f"total_rech_num_{k}": 0, f"total_rech_amt_{k}": 0, f"last_day_rch_amt_{k}": 0,
                     f"date_of_last_rech_{k}": None})
    cols.update({"total_rech_num_2": 4, "total_rech_amt_2": 100, "last_day_rch_amt_2": 40,
                 "date_of_last_rech_2": "4/20/2024"})
    schema = ", ".join(f"{c} {'string' if c.startswith('date_') else 'bigint'}" for c in cols)
    df = spark.createDataFrame([tuple(cols.values())], schema)
    rows = sorted((r["ts"], r["amount"], r["channel"]) for r in W.recharge_events(df).collect())
    assert rows[-1] == (dt.datetime(2024, 4, 20, 12), 40.0, "last_of_month")
    assert rows[:3] == [(dt.datetime(2024, 4, 1), 20.0, "undated")] * 3


def test_subscriber_extract_parsing(spark):
    # made-up extract rows in the operator's text layout
    rows = [("01234567890", "2024-03", "North Vale", "Yes", "F", "31", "HYB", "5G", "?", "0", ""),
            ("01234567890", "202403", "Elsewhere", "false", "M", "31.5", "CORP", "3G", "TRUE", "n", "Y"),
            (None, "2024/03", "South-Down", "", "", "NA", "PRE", "2G", "1", "no", "yes"),
            ("1234567890", "2024-03-15", "south-down", "1", "F", "-3", " PRE", "4G", "FALSE", "y", "maybe")]
    schema = ", ".join(f"{c} string" for c in X.SUBSCRIBER_EXTRACT.rename)
    raw = spark.createDataFrame(rows, schema)
    key = b"made-up test key"
    out, failures = X.canonical_subscribers(spark, raw, key=key)
    got = out.collect()
    assert got[0]["sub_id"] == digest64("01234567890", key) == got[1]["sub_id"]
    assert got[2]["sub_id"] is None and got[3]["sub_id"] != got[0]["sub_id"]
    assert [r["activation_month"] for r in got] == [dt.date(2024, 3, 1), None, None, dt.date(2024, 3, 1)]
    assert [r["division"] for r in got] == ["Northvale", "Elsewhere", "Southdown", "south-down"]
    assert [r["plan_type"] for r in got] == ["postpaid", "CORP", "prepaid", " PRE"]
    assert [r["handset"] for r in got] == ["smartphone_4g", "smartphone_3g", "feature_phone", "smartphone_4g"]
    assert [r["age"] for r in got] == [31, None, None, -3]
    assert [r["urban"] for r in got] == [True, False, None, True]
    assert [r["dual_sim"] for r in got] == [None, True, True, False]
    assert [r["mfs_user"] for r in got] == [None, True, True, None]
    assert [r["gender"] for r in got] == ["F", "M", None, "F"]
    fails = {r["column_name"]: r["failures"] for r in failures.collect()}
    assert fails["age"] == 2 and fails["activation_month"] == 2 and fails["mfs_user"] == 1
