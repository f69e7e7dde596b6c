"""Loading an operator's tables together, and splitting database reads, on made-up rows."""

import pytest
from pyspark.sql import functions as F

from quietude.plans import adapters
from quietude.plans.quality import ContractError
from quietude.sources import jdbc
from quietude.sources.extract import TableMapping
from quietude.sources.tables import load_tables


def _extracts(spark):
    # made-up numbers and codes
    people = spark.createDataFrame([("0171", "2025-01", "N", "A", "33"), ("171", "2025-02", "N", "B", "n/a")],
                                   "NUMBER string, SINCE string, REGION string, PLAN string, AGE string")
    calls = spark.createDataFrame([("0171", "171", "2.5"), ("171", "0171", "much"), ("171", None, "1")],
                                  "`A.NUMBER` string, B string, MIN string")
    return {"subscribers": people, "contacts": calls}, {
        "subscribers": TableMapping({"NUMBER": "sub_id", "SINCE": "activation_month", "REGION": "division", "PLAN": "plan_type",
                                     "AGE": "age", "ABSENT": "urban"}, {"plan_type": {"A": "prepaid", "B": "postpaid"}}),
        "contacts": TableMapping({"A.NUMBER": "sub_id", "B": "contact_id", "MIN": "minutes"})}


def test_tables_share_pseudonyms_and_count_failures(spark, tmp_path):
    report = {r["table_name"]: r for r in adapters.load_operator_tables(
        spark, *_extracts(spark), str(tmp_path), strict=False, key=b"made up").collect()}
    assert [report[t]["cast_failures"] for t in ("subscribers", "contacts")] == [1, 1]
    tables = load_tables(spark, f"{tmp_path}/tables")
    people = {r["plan_type"]: r for r in tables["subscribers"].collect()}
    assert set(people) == {"prepaid", "postpaid"} and (people["prepaid"]["age"], people["postpaid"]["age"]) == (33, None)
    first, second = people["prepaid"]["sub_id"], people["postpaid"]["sub_id"]
    assert first != second
    assert {(r["sub_id"], r["contact_id"], r["minutes"]) for r in tables["contacts"].collect()} == {
        (first, second, 2.5), (second, first, None), (second, None, 1.0)}


def test_strict_loading_stops_before_publishing(spark, tmp_path):
    with pytest.raises(ContractError):
        adapters.load_operator_tables(spark, *_extracts(spark), str(tmp_path), strict=True)
    assert not (tmp_path / "tables").exists() and (tmp_path / "issues").exists()


def test_large_database_tables_are_read_in_ranges(spark, monkeypatch):
    asked = []

    def read(spark, conn, table=None, query=None, **options):
        asked.append((table, options))
        return spark.range(1).select(F.lit(5).alias("low"), F.lit(905).alias("high"), F.lit(4_500_000).alias("n"))

    monkeypatch.setattr(jdbc, "read_jdbc", read)
    jdbc.load_from_database(spark, {"url": "made up"})
    split = {table: options for table, options in asked if table}
    assert split["recharges"] == dict(partition_column="received_at", lower=5, upper=905, partitions=3)
    assert split["network_market"] == {}
