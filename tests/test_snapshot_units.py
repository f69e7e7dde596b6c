"""Hand-made micro tables with known answers for the label and the snapshot features."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from quietude.operators.labels import silence_labels
from quietude.operators.snapshot import build_snapshots, leakage_audit

D = dt.date
T = dt.datetime
USAGE = ("sub_id long, month date, voice_min double, onnet_min double, rival_a_min double, rival_b_min double, "
         "rival_c_min double, data_mb double, sms_cnt short, data_pack_cnt short, revenue double, days_active short, "
         "last_active_day short, emergency_loan_cnt short, complaint_cnt short, drop_call_rate double, "
         "data_speed_mbps double")
RECH = "sub_id long, ts timestamp_ntz, amount double, channel string, received_at timestamp_ntz"
SUBS = ("sub_id long, activation_month date, division string, urban boolean, gender string, age int, plan_type string, "
        "handset string, dual_sim boolean, app_user boolean, mfs_user boolean")
MONTHS = [D(2026, m, 1) for m in range(1, 7)]
CUT = D(2026, 3, 1)


def u(sub, month, voice=100.0, rev=10.0, rivals=(1.0, 2.0, 3.0), last_day=28, days=20):
    return (sub, month, voice, voice / 2, *rivals, 50.0, 3, 1, rev, days, last_day, 0, 0, 0.01, 2.0)


@pytest.fixture(scope="module")
def micro(spark):
    usage = []
    usage += [u(1, m) for m in MONTHS]                              # A: active every month
    usage += [u(2, m) for m in MONTHS[:3]]                          # B: stops at the cutoff
    usage += [u(3, m) for m in MONTHS[:3]]                          # C: stops, but tops up in the horizon
    usage += [u(4, m) for m in MONTHS[:1]]                          # D: stopped before the cutoff
    usage += [u(5, D(2026, 3, 1), rivals=(0.0, 0.0, 0.0), last_day=10)]   # E: new in the cutoff month
    usage += [u(6, D(2026, 2, 1), rivals=(5.0, 5.0, 1.0)), u(6, D(2026, 3, 1), rivals=(5.0, 5.0, 1.0))]
    usage += [u(6, D(2026, 3, 1), rivals=(5.0, 5.0, 1.0))]          # F: an identical copy counts once
    subs = [(1, D(2020, 1, 1), "North", True, "F", 30, "prepaid", "smartphone_4g", False, True, False),
            (2, D(2025, 6, 1), "North", None, None, None, "prepaid", None, None, None, None),
            (3, D(2025, 6, 1), "South", True, "M", 40, "prepaid", "feature_phone", True, False, True),
            (5, D(2026, 3, 1), "Nowhere", False, "M", 22, "prepaid", "smartphone_3g", False, False, False),
            (6, D(2026, 2, 1), "South", False, "F", 35, "prepaid", "smartphone_3g", True, True, True)]
    end = T(2026, 3, 31, 23, 59, 59, 999999)
    rech = [
        (1, T(2026, 3, 20, 10, 0), 50.0, "mfs", T(2026, 3, 20, 10, 5)),
        (1, T(2026, 3, 20, 10, 30), 10.0, None, T(2026, 3, 20, 10, 31)),       # two top-ups within an hour
        (1, T(2026, 2, 1, 0, 0), 20.0, "app", T(2026, 2, 1, 0, 1)),
        (1, end - dt.timedelta(days=90), 99.0, "app", end),                    # exactly on the 90-day bound: out
        (1, T(2026, 4, 5), 30.0, "mfs", T(2026, 4, 5)),                         # after the cutoff: ignored
        (3, T(2026, 5, 2, 8, 0), 10.0, "retailer", T(2026, 5, 2, 8, 0)),       # C: inside the horizon
        (2, T(2025, 12, 10, 6, 0), 5.0, "card", T(2025, 12, 10, 6, 0)),        # B: only an old top-up
    ]
    market = [("North", m, 0.02, False, m == D(2026, 3, 1)) for m in MONTHS] + \
             [("South", m, 0.03, m == D(2026, 3, 1), False) for m in MONTHS[:2]]
    contacts = [(1, 2, 10.0), (1, 4, 30.0), (1, 99, 5.0), (2, 1, 1.0)]
    return {
        "usage_monthly": spark.createDataFrame(usage, USAGE),
        "subscribers": spark.createDataFrame(subs, SUBS),
        "recharges": spark.createDataFrame(rech, RECH),
        "network_market": spark.createDataFrame(
            market, "division string, month date, avg_drop_call_rate double, network_outage boolean, "
                    "competitor_promo boolean"),
        "contacts": spark.createDataFrame(contacts, "sub_id long, contact_id long, minutes double"),
    }


def by_id(df):
    return {r["sub_id"]: r for r in df.collect()}


def test_silence_label(micro):
    labels = by_id(silence_labels(micro["usage_monthly"], micro["recharges"], [CUT], 2))
    assert set(labels) == {1, 2, 3, 5, 6}
    assert labels[1]["churn"] == 0 and labels[2]["churn"] == 1 and labels[3]["churn"] == 0
    usage_only = by_id(silence_labels(micro["usage_monthly"], micro["recharges"], [CUT], 2, events=("usage",)))
    assert usage_only[3]["churn"] == 1


def test_label_refuses_unobserved_horizon(micro):
    with pytest.raises(ValueError):
        silence_labels(micro["usage_monthly"], micro["recharges"], [D(2026, 5, 1)], 2)
    with pytest.raises(ValueError):
        silence_labels(micro["usage_monthly"], micro["recharges"], [CUT], 2, events=())


def test_snapshot_degrades_without_optional_tables(micro):
    full = build_snapshots(micro, [CUT])
    trimmed = build_snapshots({k: v for k, v in micro.items() if k not in ("contacts", "network_market")}, [CUT])
    assert "contacts_n" in full.columns and "contacts_n" not in trimmed.columns
    assert "div_drop_rate_m0" not in trimmed.columns
    rows = by_id(full)
    assert rows[5]["div_drop_rate_m0"] is None                          # division without a market feed
    assert rows[1]["urban"] == 1 and rows[2]["urban"] is None


def test_multi_cutoff_equals_single_cutoffs(micro):
    both = build_snapshots(micro, [D(2026, 2, 1), CUT])
    for cut in (D(2026, 2, 1), CUT):
        one = build_snapshots(micro, [cut])
        part = both.filter(F.col("snapshot_month") == F.lit(cut))
        assert one.exceptAll(part).count() == 0 and part.exceptAll(one).count() == 0


def test_leakage_audit_is_empty(micro):
    assert leakage_audit(micro, CUT).count() == 0
