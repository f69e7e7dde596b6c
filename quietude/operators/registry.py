"""The model registry as an append-only event table (version_id, event_at, status, metrics).

The current state of a version is the status of its latest event; promotions, rejections,
retirements and rollbacks are new events, never updates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quietude.functions.frames import small_frame

CHAMPION, CHALLENGER, RETIRED, REJECTED = "champion", "challenger", "retired", "rejected"
TOLERANCE = 0.005
EVENT_SCHEMA = "version_id string, event_at timestamp_ntz, status string, pr_auc double, capture_top10 double"


def version_states(events: DataFrame) -> DataFrame:
    """Per version: first registration, current state (latest event), distinct events, ever champion."""
    ev = events.dropDuplicates()
    return ev.groupBy("version_id").agg(
        F.min("event_at").alias("registered_at"),
        F.max(F.struct("event_at", "status")).getField("status").alias("state"),
        F.count(F.lit(1)).alias("events"),
        F.bool_or(F.col("status") == CHAMPION).alias("was_champion"))


def champion(events: DataFrame) -> dict:
    """The current champion, since when, and the version a rollback would restore (driver-side scalars)."""
    ev = events.dropDuplicates()
    states = version_states(ev)
    champ_events = ev.filter(F.col("status") == CHAMPION)
    current = (champ_events.join(states.filter(F.col("state") == CHAMPION), "version_id", "left_semi")
               .groupBy().agg(F.max(F.struct("event_at", "version_id")).alias("c")).first()["c"])
    if current is None:
        return {"champion": None, "champion_since": None, "previous": None}
    since, version = current["event_at"], current["version_id"]
    prev = (champ_events.filter((F.col("event_at") < F.lit(since)) & (F.col("version_id") != F.lit(version)))
            .groupBy().agg(F.max(F.struct("event_at", "version_id")).alias("p")).first()["p"])
    return {"champion": version, "champion_since": since, "previous": prev["version_id"] if prev else None}


def version_metrics(events: DataFrame) -> DataFrame:
    """pr_auc and capture_top10 of each version from its latest event with both present."""
    ev = events.dropDuplicates().filter(F.col("pr_auc").isNotNull() & F.col("capture_top10").isNotNull())
    return ev.groupBy("version_id").agg(
        F.max(F.struct("event_at", "pr_auc", "capture_top10")).alias("m")).select(
        "version_id", F.col("m.pr_auc").alias("pr_auc"), F.col("m.capture_top10").alias("capture_top10"))


def no_worse(new: tuple[float, float], old: tuple[float, float], tolerance: float = TOLERANCE) -> bool:
    """Whether neither PR-AUC nor capture at 10 % falls by more than the tolerance."""
    return all(n >= o - tolerance for n, o in zip(new, old))


def gate(events: DataFrame, challenger: str, tolerance: float = TOLERANCE) -> dict:
    """Accept a challenger unless it loses more than the tolerance in PR-AUC or capture at 10 %."""
    champ = champion(events)["champion"]
    if champ == challenger:
        champ = None
    metrics = {r["version_id"]: (r["pr_auc"], r["capture_top10"]) for r in
               version_metrics(events).filter(F.col("version_id").isin([v for v in (challenger, champ) if v]))
               .collect()}
    if champ is None:
        decision = "accept"
    elif challenger not in metrics or champ not in metrics:
        decision = "reject"  # nothing shows that the challenger is no worse
    else:
        decision = "accept" if no_worse(metrics[challenger], metrics[champ], tolerance) else "reject"
    return {"challenger": challenger, "champion": champ, "decision": decision}


def decision_events(spark: SparkSession, events: DataFrame, decision: dict, at: dt.datetime | None = None) -> DataFrame:
    """Events recording a gate decision: the challenger becomes champion (the old one retires) or is rejected."""
    at = at or dt.datetime.now().replace(microsecond=0)
    metrics = {r["version_id"]: (r["pr_auc"], r["capture_top10"])
               for r in version_metrics(events).filter(F.col("version_id") == decision["challenger"]).collect()}
    pr, cap = metrics.get(decision["challenger"], (None, None))
    rows = []
    if decision["decision"] == "accept":
        rows.append((decision["challenger"], at, CHAMPION, pr, cap))
        if decision["champion"]:
            old = {r["version_id"]: (r["pr_auc"], r["capture_top10"]) for r in
                   version_metrics(events).filter(F.col("version_id") == decision["champion"]).collect()}
            opr, ocap = old.get(decision["champion"], (None, None))
            rows.append((decision["champion"], at, RETIRED, opr, ocap))
    else:
        rows.append((decision["challenger"], at, REJECTED, pr, cap))
    return small_frame(spark, rows, EVENT_SCHEMA)


def removable(events: DataFrame, keep: int) -> DataFrame:
    """Non-champion versions beyond the newest `keep`, newest first (report only)."""
    states = version_states(events).filter(F.col("state") != CHAMPION)
    # one row per version: the registry is small by nature, a plain window suffices
    w = Window.orderBy(F.col("registered_at").desc(), F.col("version_id").desc())
    return (states.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") > keep)
            .select("version_id", "registered_at", "state"))
