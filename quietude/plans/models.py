"""Training and scoring jobs of the churn model, and the queries over their artefacts.

The training context (stacked snapshots of the rolling windows, the split, the encoder and the
fitted models) is kept as written tables and saved models in the shared checkpoint location, so later
queries reuse it instead of refitting, until a file of the source folder changes.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quietude.functions.calendar import rolling_windows
from quietude.functions.frames import small_frame
from quietude.functions.parsing import json_fields
from quietude.operators import boosting as B
from quietude.operators import drift as DR
from quietude.operators import metrics as M
from quietude.operators import modeling as ML
from quietude.operators import registry as R
from quietude.operators.decisions import band_quantiles, campaign_targets, risk_band, risk_rank
from quietude.operators.economics import STANDARD, Economics
from quietude.operators.labels import latest_month
from quietude.operators.snapshot import build_snapshots
from quietude.operators.uplift import qini_coefficient, qini_curve, with_rankings
from quietude.plans.uplift import campaign_frame_from, choose_campaigns, labellable_campaign_months
from quietude.session import work_dir
from quietude.sources.months import read_months, replace_months
from quietude.sources.tables import CANONICAL_TABLES, fingerprint, load_tables, path_exists

N_TRAIN, HORIZON = 5, 2
HOLDOUT_SHARE = 0.1
TOP_FEATURES = 25
UPLIFT_MEMBERS = 5
UPLIFT_SEED = 11
KEYS = ["sub_id", "snapshot_month"]
CAMPAIGN_KEYS = ["campaign_month", "sub_id"]
ARMS = ("treated", "control")
# Driver families: ordered (prefix, family) rules; the first matching prefix wins.
FAMILY_RULES = (
    ("rch_", "recharge"), ("days_since_recharge", "recharge"),
    ("rival_", "competition"), ("top_rival", "competition"), ("competitor_", "competition"),
    ("drop_call_rate", "network"), ("data_speed", "network"), ("div_", "network"), ("complaint_", "network"),
    ("contacts_", "social"),
    ("revenue_", "usage"), ("voice_min_", "usage"), ("onnet_", "usage"), ("data_mb", "usage"),
    ("sms_", "usage"), ("days_active", "usage"), ("data_pack", "usage"), ("months_active", "usage"),
    ("days_since_last_activity", "usage"), ("emergency_loan", "usage"),
)
DEFAULT_FAMILY = "profile"
# Families that describe the drift towards silence rather than its cause.
SYMPTOM_FAMILIES = ("usage", "recharge")
PRIMARY_MIN_SCORE = 0.05
SCORED_COLUMNS = ["sub_id", "snapshot_month", "division", "plan_type", "handset", "tenure_months", "arpu_3m", "churn_probability",
                  "risk_band", "risk_rank", "reason_1", "reason_2", "primary_driver", "recommended_action", "expected_net",
                  "uplift", "sleeping_dog", "target", "arm", "model_version"]
# Recommended action per primary driver family.
ACTIONS = {
    "competition": "match rival offer with on-net bonus minutes",
    "network": "apologise and credit data for service issues",
    "social": "group or family bundle for the contact circle",
    "usage": "personalised usage bundle",
    "recharge": "recharge reminder with bonus on next top-up",
    "profile": "standard retention call",
}


@dataclass
class Prepared:
    """The training table of the rolling windows with its frozen categorical levels and features."""

    folder: str
    tables: dict[str, DataFrame]
    windows: dict
    snapshots: DataFrame
    spec: ML.FeatureSpec
    encoder: DataFrame


@dataclass
class TrainingContext(Prepared):
    gbt: GBTClassificationModel
    gbt_path: str
    params: ML.BoostParams
    data: str  # changes with any value of the training table


@dataclass
class Scorer:
    """A registered model version with everything that scoring needs."""

    version: str
    model: GBTClassificationModel
    path: str
    spec: ML.FeatureSpec
    thresholds: dict[str, float]
    uplift: tuple[GBTRegressionModel, GBTRegressionModel] | None
    drift_reference: DataFrame


@dataclass
class Decision:
    """A new version measured beside the standing champion on the same rows, and which of them stands afterwards."""

    challenger: str
    measured: tuple[float, float]  # average precision and capture at 10 %
    previous: str | None
    previous_measured: tuple[float, float]
    accepted: bool

    @property
    def champion(self) -> str:
        return self.challenger if self.accepted else self.previous


_PREPARED: dict[tuple, Prepared] = {}
_CONTEXTS: dict[tuple, TrainingContext] = {}
_UPLIFT: dict[tuple, DataFrame] = {}
_LIVE: dict[tuple, DataFrame] = {}
_LOGISTIC: dict[tuple, object] = {}
_SCORED: dict[tuple, tuple[DataFrame, Scorer]] = {}


def _key(spark: SparkSession, source_dir: str, *extra) -> tuple:
    return (spark.sparkContext.applicationId, source_dir, fingerprint(spark, source_dir), *extra)


def prepare(tables: dict[str, DataFrame], windows: dict, folder: str, exclude: tuple = ()) -> Prepared:
    """Write the snapshots of the windows' months, tag the split, and freeze the levels of the training rows."""
    spark = tables["usage_monthly"].sparkSession
    cuts = [*windows["train"], windows["valid"], windows["test"]]
    build_snapshots(tables, cuts).write.partitionBy("snapshot_month").parquet(f"{folder}/snapshots")
    snaps = ML.tag_split(spark.read.parquet(f"{folder}/snapshots"), windows)
    train = snaps.filter(F.col("split") == "train")
    ML.fit_encoder(train.filter(ML.entity_side(F.col("sub_id"), HOLDOUT_SHARE) == "fit")).write.parquet(f"{folder}/encoder")
    encoder = spark.read.parquet(f"{folder}/encoder")
    return Prepared(folder, tables, windows, snaps, ML.feature_spec(train, encoder, exclude), encoder)


def fit_churn_model(ready: Prepared, params: ML.BoostParams = ML.BoostParams()) -> TrainingContext:
    """Grow the boosted model until the validation month stops improving; saves it with its features and its rounds."""
    spark, folder, snaps, spec = ready.snapshots.sparkSession, ready.folder, ready.snapshots, ready.spec
    grown = B.grow_boosted(snaps.filter(F.col("split") == "train"), snaps.filter(F.col("split") == "valid"), spec, params=params)
    grown.model.write().save(f"{folder}/boosted")
    with open_text(spark, f"{folder}/feature_spec.json") as write:
        write(spec.to_json())
    with open_text(spark, f"{folder}/training.json") as write:
        write(json.dumps({"best_round": grown.best, "validation_log_loss": grown.losses}))
    data = snaps.agg(F.sum(F.xxhash64(*sorted(snaps.columns)).cast("decimal(38,0)"))).first()[0]
    return TrainingContext(**vars(ready), gbt=grown.model, gbt_path=f"{folder}/boosted", params=params, data=str(data))


def prepared(spark: SparkSession, source_dir: str, exclude: tuple = ()) -> Prepared:
    """Snapshots and split for the rolling windows as of the latest month, and the encoder of the training rows."""
    key = _key(spark, source_dir, exclude)
    if key not in _PREPARED:
        tables = load_tables(spark, source_dir, CANONICAL_TABLES)
        windows = rolling_windows(latest_month(tables["usage_monthly"]), N_TRAIN, HORIZON)
        _PREPARED[key] = prepare(tables, windows, work_dir(spark, "training"), exclude)
    return _PREPARED[key]


def context(spark: SparkSession, source_dir: str, exclude: tuple = (), params: ML.BoostParams = ML.BoostParams()
            ) -> TrainingContext:
    """The prepared training table with the boosted model fitted on it."""
    key = _key(spark, source_dir, exclude, params)
    if key not in _CONTEXTS:
        _CONTEXTS[key] = fit_churn_model(prepared(spark, source_dir, exclude), params)
    return _CONTEXTS[key]


def logistic_baseline(spark: SparkSession, source_dir: str):
    """The logistic regression on the training rows, fitted once for the same data."""
    key = _key(spark, source_dir)
    if key not in _LOGISTIC:
        ready = prepared(spark, source_dir)
        _LOGISTIC[key], _ = ML.fit_logistic(ready.snapshots.filter(F.col("split") == "train"), ready.spec, seed=ML.BoostParams().seed)
        _LOGISTIC[key].write().save(f"{ready.folder}/logistic")
    return _LOGISTIC[key]


def _side_by_side(*jobs):
    """Results of jobs that do not need each other; boosting small tables leaves most of a cluster idle."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [started.result() for started in [pool.submit(job) for job in jobs]]


class open_text:
    """Write a small text artefact through the Hadoop file system of the session."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def __enter__(self):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        self.out = fs.create(p, True)
        return lambda text: self.out.write(bytearray(text.encode("utf-8")))

    def __exit__(self, *exc):
        self.out.close()
        return False


# ----------------------------------------------------------------------------- splits and encoder


def time_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stacked snapshots of the seven rolling-window cutoffs tagged train, valid or test."""
    return prepared(spark, source_dir).snapshots.select("sub_id", "snapshot_month", "split", "churn")


def entity_holdout_split(spark: SparkSession, source_dir: str, share: float = HOLDOUT_SHARE,
                         salt: str = ML.HOLDOUT_SALT) -> DataFrame:
    """Training rows sent wholly to 'fit' or 'holdout' by subscriber."""
    rows = time_split(spark, source_dir).filter(F.col("split") == "train")
    return rows.select("sub_id", "snapshot_month", ML.entity_side(F.col("sub_id"), share, salt).alias("side"))


def category_encoder(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frozen levels and codes of the categorical features, from the 'fit' training rows."""
    return prepared(spark, source_dir).encoder


def usable_feature_columns(spark: SparkSession, source_dir: str, exclude: tuple = ()) -> DataFrame:
    """Snapshot features usable for training: not excluded and not wholly null in training rows."""
    usable = ML.usable_features(prepared(spark, source_dir).snapshots.filter(F.col("split") == "train"), exclude)
    return small_frame(spark, usable, "feature string, kind string")


# ----------------------------------------------------------------------------- models


def _test_rows(ctx: Prepared) -> DataFrame:
    return ctx.snapshots.filter(F.col("split") == "test")


def train_boosted_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Boosted-tree churn probabilities for the test rows."""
    ctx = context(spark, source_dir)
    return ML.predict(ctx.gbt, _test_rows(ctx), ctx.spec).select("sub_id", "snapshot_month", "p")


def train_logistic_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logistic-regression baseline probabilities for the test rows."""
    ready = prepared(spark, source_dir)
    return ML.predict_logistic(logistic_baseline(spark, source_dir), _test_rows(ready), ready.spec).select("sub_id", "snapshot_month", "p")


def feature_importance_top(spark: SparkSession, source_dir: str, k: int = TOP_FEATURES) -> DataFrame:
    """The k features with the largest total split gain (normalised importance) in the boosted model."""
    ctx = context(spark, source_dir)
    imp = ctx.gbt.featureImportances.toArray()
    ranked = sorted(zip(ctx.spec.names, imp.tolist()), key=lambda t: (-t[1], t[0]))[:k]
    return small_frame(spark, [(i + 1, f, float(v)) for i, (f, v) in enumerate(ranked)],
                                 "rank int, feature string, importance double")


def scorer_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Boosted, logistic and recency-rule metrics on the same test rows."""
    ctx = context(spark, source_dir)
    test = _test_rows(ctx)
    boosted = ML.predict(ctx.gbt, test, ctx.spec).select("sub_id", "churn", F.col("p").alias("boosted"))
    logit = ML.predict_logistic(logistic_baseline(spark, source_dir), test, ctx.spec).select("sub_id", F.col("p").alias("logistic"))
    rule = test.select("sub_id", F.coalesce(F.col("days_since_recharge"), F.lit(999.0)).alias("recency_rule"))
    rows = boosted.join(logit, "sub_id").join(rule, "sub_id").withColumnRenamed("churn", "y")
    long = rows.unpivot(["sub_id", "y"], ["boosted", "logistic", "recency_rule"], "scorer", "score")
    thr = M.threshold_metrics(long, ["scorer"], "score")
    top = M.top_share_metrics(long, ["scorer"], shares=(5, 10), score="score")
    top = top.groupBy("scorer").agg(
        F.max(F.when(F.col("share_pct") == 5, F.col("precision"))).alias("precision_top5"),
        F.max(F.when(F.col("share_pct") == 10, F.col("capture"))).alias("capture_top10"),
        F.max(F.when(F.col("share_pct") == 10, F.col("lift"))).alias("lift_top10"))
    return thr.join(top, "scorer")


def validation_thresholds(ctx: TrainingContext) -> dict[str, float]:
    """Band thresholds from the boosted scores of the validation month."""
    from quietude.operators.metrics import exact_quantiles

    valid = ML.predict(ctx.gbt, ctx.snapshots.filter(F.col("split") == "valid"), ctx.spec)
    qs = band_quantiles()
    rows = exact_quantiles(valid.withColumn("_g", F.lit(1)), ["_g"], "p", [q for _, q in qs], "sub_id").collect()
    by_index = {r["q_index"]: r["quantile"] for r in rows}
    return {name: float(by_index[i]) for i, (name, _) in enumerate(qs)}


def version_id(ctx: TrainingContext) -> str:
    digest = hashlib.sha1((ctx.spec.to_json() + str(ctx.windows) + str(ctx.params) + ctx.data).encode()).hexdigest()[:8]
    return f"churn-{ctx.windows['score']:%Y%m}-{digest}"


def model_version_record(spark: SparkSession, source_dir: str, comparison: DataFrame | None = None) -> DataFrame:
    """Registry record of the training run: version, windows, row counts, test metrics, data quality.

    comparison: the run's `scorer_comparison`, if it is at hand.
    """
    from quietude.operators.contract import ERROR, all_issues

    ctx = context(spark, source_dir)
    counts = {r["split"]: r["n"] for r in ctx.snapshots.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    m = {r["scorer"]: r for r in (comparison or scorer_comparison(spark, source_dir)).collect()}["boosted"]
    errors = all_issues(spark, load_tables(spark, source_dir, CANONICAL_TABLES)).filter(
        F.col("severity") == ERROR).count()
    w = ctx.windows
    row = (version_id(ctx), dt.datetime.now().replace(microsecond=0), w["score"], min(w["train"]), max(w["train"]),
           w["valid"], w["test"], int(counts.get("train", 0)), int(counts.get("valid", 0)), int(counts.get("test", 0)),
           m["roc_auc"], m["pr_auc"], m["capture_top10"], int(ctx.gbt.getNumTrees) - 1, "passed" if errors == 0 else "failed",
           int(errors))
    return small_frame(spark, [row], "version_id string, trained_at timestamp_ntz, as_of date, train_from date, "
                                        "train_to date, valid_month date, test_month date, train_rows bigint, "
                                        "valid_rows bigint, test_rows bigint, roc_auc double, pr_auc double, "
                                        "capture_top10 double, trees int, data_quality string, dq_errors int")


def registry_events(spark: SparkSession, registry: str) -> DataFrame:
    """The history of a registry folder; empty before its first event."""
    path = f"{registry}/events"
    return (spark.read.schema(R.EVENT_SCHEMA).parquet(path) if path_exists(spark, path) else
            small_frame(spark, [], R.EVENT_SCHEMA))


def load_scorer(spark: SparkSession, registry: str, version: str) -> Scorer:
    """All parts of a registered version; fails when one is missing."""
    home = f"{registry}/models/{version}"
    saved = json.loads(spark.read.text(f"{home}/scorer.json", wholetext=True).first()[0])
    uplift = tuple(GBTRegressionModel.load(f"{home}/uplift_{arm}") for arm in ARMS) if saved["uplift"] else None
    return Scorer(version, GBTClassificationModel.load(f"{home}/boosted"), f"{home}/boosted",
                  ML.FeatureSpec.from_json(saved["features"]), saved["thresholds"], uplift,
                  spark.read.parquet(f"{home}/drift_reference"))


def _rank_metrics(scored: DataFrame) -> tuple[float, float]:
    """(average precision, capture at 10 %) of scored rows with churn and p."""
    rows = scored.select("sub_id", F.col("churn").alias("y"), "p", F.lit(1).alias("g"))
    top = M.top_share_metrics(rows, ["g"], shares=(10,)).first()
    return M.threshold_metrics(rows, ["g"]).first()["pr_auc"], top["capture"]


def save_version(ctx: TrainingContext, registry: str, seed: int = UPLIFT_SEED) -> str:
    """Save a trained model under its version id with band thresholds, uplift model and drift reference; returns the id.

    The uplift model is evaluated on the newest labelled campaign after a fit on the earlier ones, then fitted on all;
    with fewer than two campaigns there is none. The drift reference is the test month. scorer.json comes last, so a version without it is incomplete.
    """
    spark, version = ctx.snapshots.sparkSession, version_id(ctx)
    home = f"{registry}/models/{version}"
    if path_exists(spark, f"{home}/scorer.json"):
        return version
    ctx.gbt.write().overwrite().save(f"{home}/boosted")

    def fit_uplift() -> bool:
        campaigns = uplift_rows(ctx.tables)
        if campaigns:
            train, test = campaigns
            spec = _uplift_spec(ctx.spec, train)
            models, final = _side_by_side(*[partial(fit_x_learner, rows, spec, seed) for rows in (train, train.unionByName(test))])
            found = test.select(*CAMPAIGN_KEYS, "t", "y").join(predict_x_learner(models, test, spec), CAMPAIGN_KEYS)
            uplift_qini(found).write.mode("overwrite").parquet(f"{home}/uplift_metrics")
            for arm, model in zip(ARMS, final):
                model.write().overwrite().save(f"{home}/uplift_{arm}")
        return bool(campaigns)

    uplift, thresholds, _ = _side_by_side(
        fit_uplift, partial(validation_thresholds, ctx),
        lambda: DR.reference(_test_rows(ctx).drop("split")).write.mode("overwrite").parquet(f"{home}/drift_reference"))
    with open_text(spark, f"{home}/scorer.json") as write:
        write(json.dumps({"features": ctx.spec.to_json(), "thresholds": thresholds, "uplift": uplift}))
    return version


def decide(ctx: TrainingContext, registry: str) -> Decision:
    """Save the trained model and decide whether it replaces the champion, both measured on the same test rows.

    The decision is appended to the registry's history, which the next run reads; training the standing champion
    once more changes nothing.
    """
    spark, events = ctx.snapshots.sparkSession, registry_events(ctx.snapshots.sparkSession, registry)
    old, version = R.champion(events)["champion"], save_version(ctx, registry)
    new = _rank_metrics(ML.predict(ctx.gbt, _test_rows(ctx), ctx.spec))
    if old == version:
        return Decision(version, new, old, new, True)
    accepted, before = True, (None, None)
    if old:
        standing = load_scorer(spark, registry, old)
        before = _rank_metrics(ML.predict(standing.model, _test_rows(ctx), standing.spec))
        accepted = R.no_worse(new, before)
    last = events.agg(F.max("event_at")).first()[0]
    at = max(dt.datetime.now().replace(microsecond=0), (last or dt.datetime.min) + dt.timedelta(seconds=1))
    rows = [(version, at, R.CHAMPION if accepted else R.REJECTED, *new)]
    if old and accepted:
        rows.append((old, at, R.RETIRED, *before))
    small_frame(spark, rows, R.EVENT_SCHEMA).write.mode("append").parquet(f"{registry}/events")
    return Decision(version, new, old, before, accepted)


def register_version(spark: SparkSession, source_dir: str, registry: str) -> str:
    """Train on this data, let the registry decide about the new version, and return the champion."""
    return decide(context(spark, source_dir), registry).champion


def train_churn_model(spark: SparkSession, source_dir: str, registry_dir: str | None = None) -> DataFrame:
    """The training job: returns the scorer comparison on the test month.

    Writes the model, band thresholds, scorer metrics and the segment review of the test month, then registers the
    version with its uplift model and decides on its promotion (default registry: a folder beside the model).
    """
    from quietude.plans.evaluation import segment_report_from

    prepared(spark, source_dir)
    ctx, _ = _side_by_side(partial(context, spark, source_dir), partial(logistic_baseline, spark, source_dir))

    def compare() -> DataFrame:
        scorer_comparison(spark, source_dir).write.mode("overwrite").parquet(f"{ctx.folder}/metrics")
        comparison = spark.read.parquet(f"{ctx.folder}/metrics")
        model_version_record(spark, source_dir, comparison).write.mode("append").parquet(f"{ctx.folder}/model_versions")
        return comparison

    def review() -> None:
        small_frame(spark, list(validation_thresholds(ctx).items()), "band string, threshold double").write.mode(
            "overwrite").parquet(f"{ctx.folder}/thresholds")
        test = ML.predict(ctx.gbt, _test_rows(ctx), ctx.spec).select(
            "sub_id", "snapshot_month", F.lit(version_id(ctx)).alias("model_version"), "p",
            F.col("churn").alias("y"), F.col("revenue_avg3m").alias("arpu"), "division")
        subs = load_tables(spark, source_dir, ("subscribers",))["subscribers"]
        segment_report_from(test, subs).write.mode("overwrite").parquet(f"{ctx.folder}/segments")

    return _side_by_side(compare, review, partial(register_version, spark, source_dir, registry_dir or f"{ctx.folder}/registry"))[0]


# ----------------------------------------------------------------------------- explanations


def family_of(feature: str) -> str:
    for prefix, family in FAMILY_RULES:
        if feature.startswith(prefix):
            return family
    return DEFAULT_FAMILY


def scoring_base(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unlabelled snapshot of the live base at the latest usage month, written once per application."""
    key = _key(spark, source_dir)
    if key not in _LIVE:
        tables = load_tables(spark, source_dir, CANONICAL_TABLES)
        path = f"{work_dir(spark, 'live_base')}/rows"
        build_snapshots(tables, [latest_month(tables["usage_monthly"])], with_label=False).write.parquet(path)
        _LIVE[key] = spark.read.parquet(path)
    return _LIVE[key]


def feature_attributions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-feature contributions to each scored subscriber's churn log-odds (bias removed)."""
    ctx = context(spark, source_dir)
    rows = ML.tree_matrix(scoring_base(spark, source_dir), ctx.spec)
    return ML.long_attributions(ML.attributions(spark, ctx.gbt_path, rows, KEYS, ctx.spec.names), KEYS, ctx.spec.names)


def ranked_families(spark: SparkSession, model_path: str, spec: ML.FeatureSpec, rows: DataFrame) -> DataFrame:
    """The driver families of each snapshot row in one array, the one that raises the risk most first.

    A family's score is the sum of its features' attributions, taken within the row, so nothing is shuffled.
    """
    wide = ML.attributions(spark, model_path, ML.tree_matrix(rows, spec), KEYS, spec.names)
    members = {family: [i for i, name in enumerate(spec.names) if family_of(name) == family] for family in ACTIONS}
    # ascending order of (-score, place) is descending order of the score with ties in the order of ACTIONS
    scored = [F.struct((-sum((F.col("contrib")[i] for i in places), F.lit(0.0))).alias("lowers"), F.lit(place).alias("place"),
                       F.lit(family).alias("family")) for place, (family, places) in enumerate(members.items())]
    return wide.select(*KEYS, F.transform(F.array_sort(F.array(*scored)), lambda f: F.struct(
        f["family"].alias("family"), (-f["lowers"]).alias("score"))).alias("families"))


def primary_driver() -> Column:
    """The best family that is no symptom and scores above the minimum, else the best of all."""
    causes = F.filter("families", lambda f: ~f["family"].isin(*SYMPTOM_FAMILIES) & (f["score"] > PRIMARY_MIN_SCORE))
    return F.coalesce(F.get(causes, F.lit(0)), F.get("families", F.lit(0)))["family"]


def action_of(driver: Column) -> Column:
    return F.create_map(*[F.lit(x) for pair in ACTIONS.items() for x in pair])[driver]


def _live_families(spark: SparkSession, source_dir: str, rows: DataFrame | None = None) -> DataFrame:
    ctx = context(spark, source_dir)
    return ranked_families(spark, ctx.gbt_path, ctx.spec, scoring_base(spark, source_dir) if rows is None else rows)


def driver_families(spark: SparkSession, source_dir: str, k: int = 2) -> DataFrame:
    """Each subscriber's top two risk-raising driver families (family score above zero)."""
    raising = F.slice(F.filter("families", lambda f: f["score"] > 0), 1, k)
    return _live_families(spark, source_dir).select(*KEYS, F.posexplode(raising).alias("place", "f")).select(
        *KEYS, (F.col("place") + 1).alias("reason_rank"), "f.family", "f.score")


def primary_driver_actions(spark: SparkSession, source_dir: str) -> DataFrame:
    """For targeted subscribers: root-cause family (best non-symptom above 0.05, else the top family)
    and its recommended action."""
    ctx = context(spark, source_dir)
    base = scoring_base(spark, source_dir)
    # explain only the targeted rows: the filter runs before the Python attribution stage
    targeted = ML.predict(ctx.gbt, base, ctx.spec).where(STANDARD.expected_net(F.col("p"), F.col("revenue_avg3m")) > 0)
    return _live_families(spark, source_dir, targeted.drop("p")).select(*KEYS, primary_driver().alias("primary_driver")).withColumn(
        "action", action_of(F.col("primary_driver")))


def family_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean absolute family score over scored subscribers, per driver family."""
    return (_live_families(spark, source_dir).select(F.inline("families")).groupBy("family")
            .agg(F.avg(F.abs("score")).alias("importance")).orderBy(F.col("importance").desc()))


# ----------------------------------------------------------------------------- uplift


def uplift_rows(tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame] | None:
    """Snapshot features at the labellable campaign months joined to their outcomes, for training and for the test.

    None when fewer than two campaigns can be labelled.
    """
    if "campaigns" not in tables or len(labellable_campaign_months(tables["campaigns"], tables["usage_monthly"])) < 2:
        return None
    spark = tables["campaigns"].sparkSession
    roles = dict(choose_campaigns(tables["campaigns"], tables["usage_monthly"]))
    frame = campaign_frame_from(tables["campaigns"], tables["usage_monthly"], tables["recharges"])
    snaps = build_snapshots(tables, list(roles), with_label=False).drop("churn").withColumnRenamed("snapshot_month", "campaign_month")
    path = f"{work_dir(spark, 'uplift')}/rows"
    frame.join(snaps, CAMPAIGN_KEYS).write.parquet(path)
    rows, newest = spark.read.parquet(path), F.col("campaign_month") == F.lit(max(roles))
    return rows.where(~newest), rows.where(newest)


def _uplift_params(rows: int, seed: int) -> ML.BoostParams:
    return ML.BoostParams(max_iter=20, min_rows_per_leaf=max(5, rows // 20), seed=seed)


@contextmanager
def _arms(train: DataFrame):
    """The treated and the control rows with their numbers, kept in memory while models are fitted on them."""
    rows = train.persist()
    try:
        sizes = {r["t"]: r["count"] for r in rows.groupBy("t").count().collect()}
        yield [(rows.filter(F.col("t") == t), sizes.get(t, 0)) for t in (1, 0)]
    finally:
        rows.unpersist()


def _arm_models(arms, spec: ML.FeatureSpec, seed: int):
    """The churn models of the treated and of the control rows."""
    return _side_by_side(*[partial(B.fit_boosted, rows, spec, label="y", params=_uplift_params(n, seed), keys=CAMPAIGN_KEYS) for rows, n in arms])


def _uplift_spec(spec: ML.FeatureSpec, train: DataFrame) -> ML.FeatureSpec:
    return ML.FeatureSpec([c for c in spec.numeric if c in train.columns],
                          [c for c in spec.categorical if c in train.columns], spec.levels)


def _campaigns_and_spec(spark: SparkSession, source_dir: str):
    found = uplift_rows(load_tables(spark, source_dir, CANONICAL_TABLES))
    if not found:
        raise ValueError("uplift needs at least two labellable campaigns")
    return *found, _uplift_spec(prepared(spark, source_dir).spec, found[0])


def t_learner_uplift(spark: SparkSession, source_dir: str, seed: int = UPLIFT_SEED) -> DataFrame:
    """Churn model per arm on the training campaigns; uplift = control minus treated probability."""
    train, test, spec = _campaigns_and_spec(spark, source_dir)
    with _arms(train) as arms:
        m1, m0 = _arm_models(arms, spec, seed)
    p0 = ML.predict(m0, test, spec, "p_control").select("campaign_month", "sub_id", "p_control")
    p1 = ML.predict(m1, test, spec, "p_treated").select("campaign_month", "sub_id", "p_treated")
    return p0.join(p1, ["campaign_month", "sub_id"]).withColumn("uplift", F.col("p_control") - F.col("p_treated"))


def _effect_models(arms, spec: ML.FeatureSpec, seed: int):
    m1, m0 = _arm_models(arms, spec, seed)
    (treated, nt), (control, nc) = arms
    d1 = ML.predict(m0, treated, spec, "_mu0").withColumn("_d", F.col("_mu0") - F.col("y"))
    d0 = ML.predict(m1, control, spec, "_mu1").withColumn("_d", F.col("y") - F.col("_mu1"))
    return _side_by_side(*[partial(B.fit_boosted, rows, spec, label="_d", params=_uplift_params(n, seed), regression=True, keys=CAMPAIGN_KEYS)
                           for rows, n in ((d1, nt), (d0, nc))])


def fit_x_learner(train: DataFrame, spec: ML.FeatureSpec, seed: int):
    """Stage-one arm classifiers, imputed individual effects, and one effect regressor per arm."""
    with _arms(train) as arms:
        return _effect_models(arms, spec, seed)


def predict_x_learner(models, rows: DataFrame, spec: ML.FeatureSpec, keys=("campaign_month", "sub_id")) -> DataFrame:
    """uplift = half of each arm's effect regressor, clipped to [-1, 1]."""
    r1, r0 = models
    keys = list(keys)
    t1 = ML.predict(r1, rows, spec, "_tau1").select(*keys, "_tau1")
    t0 = ML.predict(r0, rows, spec, "_tau0").select(*keys, "_tau0")
    uplift = F.least(F.greatest(0.5 * F.col("_tau1") + 0.5 * F.col("_tau0"), F.lit(-1.0)), F.lit(1.0))
    return t1.join(t0, keys).select(*keys, uplift.alias("uplift"))


def x_learner_uplift(spark: SparkSession, source_dir: str, seed: int = UPLIFT_SEED) -> DataFrame:
    """Cross-fitted uplift: imputed effects regressed per arm and blended at propensity one half."""
    train, test, spec = _campaigns_and_spec(spark, source_dir)
    return predict_x_learner(fit_x_learner(train, spec, seed), test, spec)


def uplift_seed_ensemble(spark: SparkSession, source_dir: str, seed: int = UPLIFT_SEED,
                         members: int = UPLIFT_MEMBERS) -> DataFrame:
    """Mean of X-learner uplift over `members` seeds (fitted concurrently)."""
    key = _key(spark, source_dir, "ensemble", seed, members)
    if key in _UPLIFT:
        return _UPLIFT[key]
    train, test, spec = _campaigns_and_spec(spark, source_dir)
    with _arms(train) as arms:
        models = _side_by_side(*[partial(_effect_models, arms, spec, s) for s in range(seed, seed + members)])
    fits = [predict_x_learner(pair, test, spec) for pair in models]
    out = fits[0].withColumnRenamed("uplift", "u0")
    for i, f in enumerate(fits[1:], start=1):
        out = out.join(f.withColumnRenamed("uplift", f"u{i}"), ["campaign_month", "sub_id"])
    mean = sum((F.col(f"u{i}") for i in range(members)), F.lit(0.0)) / members
    folder = work_dir(spark, "uplift_ensemble")
    (out.select("campaign_month", "sub_id", mean.alias("uplift"), F.lit(members).alias("members"))
     .write.mode("overwrite").parquet(folder))
    _UPLIFT[key] = spark.read.parquet(folder)
    return _UPLIFT[key]


def uplift_qini(frame: DataFrame) -> DataFrame:
    """Qini of ranking a campaign's rows (t, y, uplift) by uplift, against ranking them by sub_id."""
    f = frame.select("campaign_month", F.lit("learner").alias("model_version"), "sub_id", "t", "y",
                     F.lit(0.5).alias("p"), F.col("uplift").alias("u"), F.lit(1.0).alias("arpu_3m"))
    ranked = with_rankings(f).withColumn("risk", -F.col("sub_id").cast("double"))
    return qini_coefficient(qini_curve(ranked), ranked).where("ranking IN ('uplift', 'risk')").withColumn(
        "ranking", F.when(F.col("ranking") == "risk", "sub_id").otherwise(F.col("ranking")))


# ----------------------------------------------------------------------------- scoring


def score_month(scorer: Scorer, base: DataFrame, out: str) -> DataFrame:
    """Score one month's base with a saved version, fitting nothing; writes scores, campaign file and drift report of the month.

    Reasons and actions are for the critical band and for positive expected value. Earlier months' scores stay.
    """
    from quietude.plans.campaigns import export_campaign

    spark, version, month = base.sparkSession, scorer.version, base.first()["snapshot_month"]
    rows = ML.predict(scorer.model, base, scorer.spec).select(
        *KEYS, "division", "plan_type", "handset", "tenure_months", F.col("revenue_avg3m").alias("arpu_3m"), F.col("p").cast("float").alias("churn_probability"),
        F.lit(version).alias("model_version"))
    # without an uplift model nobody is a sleeping dog
    rows = rows.join(predict_x_learner(scorer.uplift, base, scorer.spec, KEYS), KEYS, "left") if scorer.uplift else rows.withColumn(
        "uplift", F.lit(None).cast("double"))
    decided = campaign_targets(rows.withColumn("risk_band", risk_band(F.col("churn_probability"), scorer.thresholds)))
    path = f"{work_dir(spark, 'decided')}/rows"
    decided.write.parquet(path)
    decided = spark.read.parquet(path)

    # filtered before the Python stage of the attributions
    actioned = decided.where((F.col("risk_band") == "critical") | (F.col("expected_net") > 0)).select(KEYS)
    raising = F.filter("families", lambda f: f["score"] > 0)
    reasons = ranked_families(spark, scorer.path, scorer.spec, base.join(actioned, KEYS, "left_semi")).select(
        *KEYS, *[F.get(raising, F.lit(i))["family"].alias(f"reason_{i + 1}") for i in range(2)],
        primary_driver().alias("primary_driver")).withColumn("recommended_action", action_of(F.col("primary_driver")))
    ranks = risk_rank(decided).select("sub_id", F.col("risk_rank").cast("long").alias("risk_rank"))
    full = decided.join(ranks, "sub_id").join(reasons, KEYS, "left").select(SCORED_COLUMNS)
    replace_months(full, f"{out}/scores", by="snapshot_month")
    # the folder may hold earlier months
    result = read_months(spark, f"{out}/scores").filter(F.col("snapshot_month") == F.lit(month)).select(SCORED_COLUMNS)
    export_campaign(result.filter(F.col("target")), f"{out}/campaign_{month:%Y-%m}.csv")
    DR.drift_since(scorer.drift_reference, base).write.mode("overwrite").parquet(f"{out}/drift_{month:%Y-%m}")
    return result


def _scored(spark: SparkSession, source_dir: str, output_dir: str | None = None, registry_dir: str | None = None
            ) -> tuple[DataFrame, Scorer]:
    """The latest month's scores and the version that made them."""
    key = _key(spark, source_dir, output_dir, registry_dir)
    if key not in _SCORED:
        scorer = champion_scorer(spark, source_dir, registry_dir or work_dir(spark, "registry"))
        _SCORED[key] = score_month(scorer, scoring_base(spark, source_dir), output_dir or work_dir(spark, "scoring")), scorer
    return _SCORED[key]


def champion_scorer(spark: SparkSession, source_dir: str, registry: str) -> Scorer:
    """The registry's champion; an empty registry first gets the model trained on this data."""
    version = R.champion(registry_events(spark, registry))["champion"] or register_version(spark, source_dir, registry)
    return load_scorer(spark, registry, version)


def score_monthly_base(spark: SparkSession, source_dir: str, output_dir: str | None = None, registry_dir: str | None = None) -> DataFrame:
    """The scoring job: every subscriber active in the latest usage month, with profile, risk, rank, reasons,
    recommended action, value, uplift guard and campaign arm.

    The registry's champion scores with what was saved with it; an empty registry first gets the model trained
    on this data. Writes the files of `score_month` and returns the month's scores.
    """
    return _scored(spark, source_dir, output_dir, registry_dir)[0]


def campaign_by_driver(spark: SparkSession, source_dir: str, econ: Economics = STANDARD, divisions: Sequence[str] = (),
                       drivers: Sequence[str] = ()) -> DataFrame:
    """Size, cost and expected value of the campaign per root-cause driver, under the given economics.

    divisions and drivers limit the campaign; empty means all. Subscribers whom only these economics bring
    in have no stored driver yet and are explained here.
    """
    scored, scorer = _scored(spark, source_dir)
    targets = campaign_targets(scored.drop("expected_net", "sleeping_dog", "target", "arm"), econ).where("target")
    if divisions:
        targets = targets.where(F.col("division").isin(*divisions))
    new = scoring_base(spark, source_dir).join(targets.where("primary_driver IS NULL").select(KEYS), KEYS, "left_semi")
    explained = ranked_families(spark, scorer.path, scorer.spec, new).select(*KEYS, primary_driver().alias("_driver"))
    driver = F.coalesce("primary_driver", "_driver")
    rows = targets.join(explained, KEYS, "left").withColumns({"primary_driver": driver, "recommended_action": action_of(driver)})
    if drivers:
        rows = rows.where(F.col("primary_driver").isin(*drivers))
    return rows.groupBy("primary_driver", "recommended_action").agg(
        F.count(F.lit(1)).alias("targets"), F.count_if(F.col("arm") == "holdout").alias("held_out"),
        (F.count(F.lit(1)) * F.lit(econ.cost)).alias("total_cost"), F.sum("expected_net").alias("expected_net_total"))


def parse_request_features(requests: DataFrame, spec: ML.FeatureSpec) -> DataFrame:
    """Feature columns from JSON request bodies: numbers given as text are parsed, anything else
    unparseable is missing, unknown keys are ignored and malformed JSON is an empty object."""
    fields = F.col("_fields")
    cols = {c: fields.getItem(c).try_cast("double") for c in spec.numeric} | {c: fields.getItem(c) for c in spec.categorical}
    return requests.withColumn("_fields", json_fields(F.col("body"))).withColumns(cols).drop("_fields")


def score_feature_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Boosted-model probability for every scoring request, from the partial features it sends."""
    from quietude.sources.tables import read_table

    ctx = context(spark, source_dir)
    requests = read_table(spark, source_dir, "score_requests")
    rows = parse_request_features(requests, ctx.spec)
    return ML.predict(ctx.gbt, rows, ctx.spec).select("request_id", "received_at", "p")
