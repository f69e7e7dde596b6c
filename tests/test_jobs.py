"""Jobs that write: the campaign file, the validate job in strict mode, and stored-run targeting."""

import csv
import glob
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quietude.plans import adapters as A
from quietude.plans import campaigns as C
from quietude.plans import quality as Q


def test_campaign_file_is_one_ordered_csv(spark, sf_mid):
    out = tempfile.mkdtemp(prefix="campaign-")
    rows = C.export_campaign_list(spark, sf_mid, output_dir=out).collect()
    files = glob.glob(os.path.join(out, "campaign_*.csv"))
    assert len(files) == 1
    with open(files[0]) as fh:
        data = list(csv.reader(fh))
    assert data[0] == ["sub_id", "division", "churn_probability", "arpu_3m", "expected_net", "uplift", "arm"]
    assert len(data) - 1 == len(rows)
    nets = [float(r[4]) for r in data[1:]]
    assert nets == sorted(nets, reverse=True)
    assert os.path.isdir(os.path.join(out, "scores"))


def test_holdout_share_per_run(spark, sf_mid):
    t = C.campaign_targets(spark, sf_mid).filter(F.col("target"))
    for r in t.groupBy("snapshot_month", "model_version").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("arm") == "holdout").alias("h")).collect():
        assert abs(r["h"] / r["n"] - 0.1) <= 3 * math.sqrt(0.09 / r["n"])


def test_strict_gate_fails_on_errors(spark, sf_mid):
    # the test tables carry duplicate keys, which are errors
    with pytest.raises(Q.ContractError):
        Q.contract_gate(spark, sf_mid, output_dir=tempfile.mkdtemp(prefix="gate-"), strict=True)
    issues = Q.contract_gate(spark, sf_mid, output_dir=tempfile.mkdtemp(prefix="gate-"), strict=False)
    assert issues.select("passed").distinct().collect()[0]["passed"] is False


def test_ingest_job_writes_canonical_table(spark, sf_small):
    out = tempfile.mkdtemp(prefix="ingest-")
    rows = A.ingest_subscriber_extract(spark, sf_small, output_dir=out)
    raw = spark.read.parquet(os.path.join(sf_small, "subscriber_extract.parquet"))
    assert rows.count() == raw.count()
    assert os.path.isdir(os.path.join(out, "cast_failures")) and os.path.isdir(os.path.join(out, "issues"))
