"""Registry decisions, drift of empty features, request bodies and monthly writes, on made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from quietude.operators import registry
from quietude.sources.tables import load_tables, write_partitioned

AT = dt.datetime(2026, 1, 1)


def _registry(spark, folder, rows):
    spark.createDataFrame(rows, registry.EVENT_SCHEMA).write.parquet(f"{folder}/model_events.parquet")
    return str(folder)


def test_months_written_in_turn_stay(spark, tmp_path):
    for month in ("2026-01-01", "2026-02-01", "2026-02-01"):
        write_partitioned(spark.sql(f"SELECT 1 AS v, DATE '{month}' AS month"), str(tmp_path / "t"), by="month")
    assert spark.read.parquet(str(tmp_path / "t")).count() == 2


def test_absent_tables_are_absent_under_any_path(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "contacts.parquet"))
    for folder in (str(tmp_path), f"file://{tmp_path}"):
        assert list(load_tables(spark, folder)) == ["contacts"]
