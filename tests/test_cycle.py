"""The monthly cycle: what each month may know, which decisions follow, and that stored versions stay as they are."""

import datetime as dt
import shutil

import pytest
from quietude.sources.tables import fingerprint


def test_new_files_change_the_fingerprint(spark, sf_small, tmp_path):
    for name in ("usage_monthly", "recharges"):
        shutil.copy(f"{sf_small}/{name}.parquet", tmp_path)
    before = fingerprint(spark, str(tmp_path))
    assert before == fingerprint(spark, str(tmp_path))
    spark.range(3).write.parquet(f"{tmp_path}/campaigns.parquet")
    assert fingerprint(spark, str(tmp_path)) != before
