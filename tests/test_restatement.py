"""Late top-ups: what they change in processed months, against features built from what was known, and the correction of stored rows."""

import datetime as dt

import pytest
from quietude.plans.restatement import restate_late_topups

MONTHS = [dt.date(2026, 2, 1), dt.date(2026, 4, 1)]


def rounded(df):
    return {(r["sub_id"], r["snapshot_month"]): tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()}


@pytest.fixture
def made_up(spark, tmp_path):
    """Made-up subscribers: 1 is silent but for a top-up that arrives in June, 2 has one in time, 3 has none, 4 has null times."""
    day, month = (lambda m, d: dt.datetime(2026, m, d)), (lambda m: dt.date(2026, m, 1))
    spark.createDataFrame([(s, month(1)) for s in (1, 2, 3, 4, None)] + [(9, month(m)) for m in range(1, 7)],
                          "sub_id long, month date").write.parquet(str(tmp_path / "usage_monthly.parquet"))
    rows = [(1, day(2, 5), day(6, 1)), (2, day(2, 5), day(4, 4)), (4, None, day(6, 1)), (4, day(2, 5), None), (None, day(1, 5), day(6, 1))]
    spark.createDataFrame([(s, ts, 5.0, "app", at) for s, ts, at in rows + rows[:1]],
                          "sub_id long, ts timestamp_ntz, amount double, channel string, received_at timestamp_ntz").write.parquet(
        str(tmp_path / "recharges.parquet"))
    return str(tmp_path)


def test_labels_change_only_for_top_ups_after_the_label(spark, made_up):
    got = {r["month"].month: tuple(r)[1:] for r in restate_late_topups(spark, made_up).collect()}
    assert got[1] == (5, 0, 0, 1)
    assert got[2] == (1, 0, 0, 0) and got[6] == (1, 0, 0, None)
