"""The churn job of the operator with the wide extract."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from quietude.plans import second_operator as S


@pytest.fixture(scope="module")
def runs(spark, sf_mid, tmp_path_factory):
    """Scores of the extract, and of the same one in another row order without its last month."""
    few = replace(S.ONE_MONTH, max_iter=8)
    wide = spark.read.parquet(f"{sf_mid}/wide_usage.parquet")
    last = [c for c in wide.columns if c.endswith("_4")]
    cut = str(tmp_path_factory.mktemp("wide"))
    wide.withColumns({c: F.lit(None).cast(wide.schema[c].dataType) for c in last}).orderBy(
        F.xxhash64("mobile_number")).repartition(3).write.parquet(f"{cut}/wide_usage.parquet")
    return [S.second_operator_churn(spark, folder, str(tmp_path_factory.mktemp("out")) + "/job", params=few).toPandas()
            for folder in (str(sf_mid), cut)]


def test_scores_know_nothing_of_later_months_or_row_order(runs):
    full, cut = (r[r["split"] == "test"].set_index("sub_id")["p"].sort_index() for r in runs)
    assert list(full.index) == list(cut.index)
    assert (full - cut).abs().max() < 1e-9
    assert set(runs[1]["split"]) == {"test"}
