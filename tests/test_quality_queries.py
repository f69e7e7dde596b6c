"""Contract and integrity queries against independent DuckDB statements, plus injected faults."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quietude.operators import contract as K
from quietude.plans import quality as Q
from quietude.plans import sql_text
from tests.oracle import assert_matches, duck

CASES = [
    ("contract_range_checks", ["table_name", "column_name"]),
    ("contract_duplicate_keys", ["table_name"]),
    ("contract_orphan_ids", ["table_name", "column_name"]),
    ("contract_table_stats", ["table_name"]),
    ("contract_month_checks", ["table_name", "check", "month"]),
    ("events_without_usage", ["sub_id", "month"]),
    ("non_contiguous_subscribers", ["sub_id"]),
    ("monthly_base_movement", ["month"]),
]


@pytest.mark.parametrize("name,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_mid, name, key):
    got = getattr(Q, name)(spark, sf_mid)
    assert_matches(got, duck(sf_mid, sql_text(name)), key)


def _tables(spark, path):
    from quietude.sources.tables import CANONICAL_TABLES, load_tables
    return load_tables(spark, path, CANONICAL_TABLES)


def _findings(df):
    return {(r["table_name"], r["check"], r["severity"]) for r in df.collect()}


def test_injected_faults_are_reported(spark, sf_small):
    tables = _tables(spark, sf_small)
    usage = tables["usage_monthly"]
    # copies of usage rows, negative minutes for many rows, an unknown plan code for every row
    tables["usage_monthly"] = usage.unionByName(usage.limit(50)).withColumn(
        "voice_min", F.when(F.col("sub_id") % 3 == 0, F.lit(-5.0)).otherwise(F.col("voice_min")))
    tables["subscribers"] = tables["subscribers"].withColumn("plan_type", F.lit("corporate"))
    tables["recharges"] = tables["recharges"].drop("channel")
    tables["contacts"] = tables["contacts"].withColumn("contact_id", F.col("contact_id") + F.lit(7))
    found = _findings(K.all_issues(spark, tables))
    assert ("usage_monthly", "duplicate_key", "error") in found
    assert ("usage_monthly", "out_of_range", "error") in found
    assert ("subscribers", "unknown_value", "error") in found
    assert ("recharges", "missing_column", "error") in found  # channel may hold nulls but must exist
    assert ("contacts", "orphan_ids", "error") in found


def test_missing_required_column_and_optional_tables(spark, sf_small):
    tables = _tables(spark, sf_small)
    tables["recharges"] = tables["recharges"].drop("amount")
    for name in ("contacts", "campaigns", "network_market"):
        tables.pop(name)
    found = _findings(K.presence_and_nulls(spark, tables))
    assert ("recharges", "missing_column", "error") in found
    assert ("contacts", "missing_table", "warning") in found
    assert ("network_market", "missing_table", "warning") in found


def test_empty_and_null_findings(spark):
    schema = "sub_id long, month date, voice_min double, onnet_min double, data_mb double, revenue double"
    usage = spark.createDataFrame([(1, dt.date(2026, 1, 1), None, 1.0, 1.0, 1.0),
                                   (None, dt.date(2026, 1, 1), 2.0, 1.0, 1.0, 1.0)], schema)
    subs = spark.createDataFrame([], "sub_id long, activation_month date, division string, plan_type string")
    out = {(r["table_name"], r["column_name"], r["check"]): r["count"]
           for r in K.presence_and_nulls(spark, {"usage_monthly": usage, "subscribers": subs},
                                         only=["usage_monthly", "subscribers"]).collect()}
    assert out[("usage_monthly", "voice_min", "null")] == 1
    assert out[("usage_monthly", "sub_id", "null")] == 1
    assert out[("subscribers", None, "empty")] == 0
    assert ("subscribers", "sub_id", "null") not in out


def test_domain_samples_are_distinct_and_capped(spark, sf_small):
    tables = _tables(spark, sf_small)
    tables["subscribers"] = tables["subscribers"].withColumn(
        "handset", F.concat(F.lit("model_"), (F.col("sub_id") % 9).cast("string")))
    rows = [r for r in K.domain_checks(spark, tables).collect() if r["column_name"] == "handset"]
    assert len(rows) == 1 and len(rows[0]["samples"]) == 5 and len(set(rows[0]["samples"])) == 5


def test_conform_casts_text_and_counts_failures(spark):
    # made-up text rows of a usage extract
    raw = spark.createDataFrame([("1", "2026-01", "12.5", "x"), ("2", "2026-01-01", "abc", "3"), (None, "bad", "", "4")],
                                "sub_id string, month string, voice_min string, sms_cnt string")
    out, failures = K.conform(raw, "usage_monthly")
    assert dict(out.dtypes) == {"sub_id": "bigint", "month": "date", "voice_min": "double", "sms_cnt": "smallint"}
    rows = out.collect()
    assert rows[0]["month"] == dt.date(2026, 1, 1) and rows[1]["month"] == dt.date(2026, 1, 1)
    assert rows[0]["voice_min"] == 12.5 and rows[1]["voice_min"] is None and rows[0]["sms_cnt"] is None
    fails = {r["column_name"]: r["failures"] for r in failures.collect()}
    assert fails == {"sub_id": 0, "month": 1, "voice_min": 2, "sms_cnt": 1}
