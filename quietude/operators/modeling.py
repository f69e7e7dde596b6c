"""Spark ML pieces of the churn model: splits, frozen categorical levels, the feature matrix,
boosted trees and the logistic baseline, and exact per-feature attributions of tree margins.

Missing numbers stay missing to the trees through a sentinel far below every real value (Spark
trees reject NaN); the logistic baseline imputes training medians instead. Categorical levels are
frozen from training rows, and an unseen or missing level is a level of its own.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from quietude.operators.snapshot import CATEGORICAL_FEATURES
from quietude.session import ship_package

NOT_FEATURES = ("sub_id", "snapshot_month", "churn")
MISSING_SENTINEL = -1.0e9
HOLDOUT_SALT = "entity-holdout"


@dataclass(frozen=True)
class BoostParams:
    """Boosted-tree settings: trees where no validation rows end the growth, rounds without improvement that end it
    elsewhere, learning rate, depth, leaf size, row and feature sampling."""

    max_iter: int = 100
    patience: int = 50
    step_size: float = 0.1
    max_depth: int = 6
    min_rows_per_leaf: int = 200
    subsample: float = 0.8
    feature_fraction: float = 0.8
    max_bins: int = 32
    seed: int = 7


@dataclass
class FeatureSpec:
    numeric: list[str]
    categorical: list[str]
    levels: dict[str, list[str]] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return self.numeric + self.categorical

    def to_json(self) -> str:
        return json.dumps({"numeric": self.numeric, "categorical": self.categorical, "levels": self.levels})

    @staticmethod
    def from_json(text: str) -> "FeatureSpec":
        d = json.loads(text)
        return FeatureSpec(d["numeric"], d["categorical"], d["levels"])


def tag_split(snaps: DataFrame, windows: dict) -> DataFrame:
    """split = train / valid / test by snapshot month."""
    m = F.col("snapshot_month")
    return snaps.withColumn("split", F.when(m.isin(list(windows["train"])), F.lit("train"))
                            .when(m == F.lit(windows["valid"]), F.lit("valid"))
                            .when(m == F.lit(windows["test"]), F.lit("test")))


def entity_side(sub_id, share: float = 0.1, salt: str = HOLDOUT_SALT):
    """'holdout' or 'fit' from a keyed hash of the subscriber only, so all its rows go together."""
    bucket = F.pmod(F.xxhash64(sub_id, F.lit(salt)), F.lit(1_000_000))
    return F.when(bucket < F.lit(int(round(share * 1_000_000))), F.lit("holdout")).otherwise(F.lit("fit"))


def fit_encoder(rows: DataFrame, categorical: Sequence[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """(feature, level, code): distinct non-null training values per categorical, code-point order."""
    cats = [c for c in categorical if c in rows.columns]
    long = (rows.select(*[F.col(c).cast("string").alias(c) for c in cats])
            .unpivot([], cats, "feature", "level").filter(F.col("level").isNotNull()).distinct())
    # one row per (feature, level): the window is as small as the number of levels
    w = Window.partitionBy("feature").orderBy("level")
    return long.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def encoder_levels(encoder: DataFrame) -> dict[str, list[str]]:
    levels: dict[str, list[str]] = {}
    for r in encoder.orderBy("feature", "code").collect():
        levels.setdefault(r["feature"], []).append(r["level"])
    return levels


def usable_features(train: DataFrame, exclude: Sequence[str] = ()) -> list[tuple[str, str]]:
    """Snapshot columns (minus keys, label and exclusions) with at least one non-null training value."""
    cands = [c for c in train.columns if c not in NOT_FEATURES and c not in set(exclude) and c != "split"
             and c != "side"]
    counts = train.agg(*[F.count(F.col(c)).alias(c) for c in cands]).first().asDict()
    return [(c, "categorical" if c in CATEGORICAL_FEATURES else "numeric") for c in cands if counts[c] > 0]


def feature_spec(train: DataFrame, encoder: DataFrame, exclude: Sequence[str] = ()) -> FeatureSpec:
    usable = usable_features(train, exclude)
    return FeatureSpec([c for c, k in usable if k == "numeric"], [c for c, k in usable if k == "categorical"],
                       encoder_levels(encoder))


def encode_categoricals(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """code of each categorical (null for missing or unseen levels) as `<name>__code`."""
    cols = {}
    for c in spec.categorical:
        levels = spec.levels.get(c, [])
        if not levels:
            cols[f"{c}__code"] = F.lit(None).cast("double")
            continue
        table = F.create_map(*[x for i, lv in enumerate(levels) for x in (F.lit(lv), F.lit(float(i)))])
        value = F.col(c).cast("string") if c in df.columns else F.lit(None).cast("string")
        cols[f"{c}__code"] = F.try_element_at(table, value)
    return df.withColumns(cols) if cols else df


def tree_columns(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Inputs of trees as `<name>__x`: missing and NaN become the sentinel, categoricals their codes."""
    enc = encode_categoricals(df, spec)
    filled = {}
    for c in spec.numeric:
        v = F.col(c).cast("double") if c in df.columns else F.lit(None).cast("double")
        filled[f"{c}__x"] = F.when(v.isNull() | F.isnan(v), F.lit(MISSING_SENTINEL)).otherwise(v)
    for c in spec.categorical:
        filled[f"{c}__x"] = F.coalesce(F.col(f"{c}__code"), F.lit(MISSING_SENTINEL))
    return enc.withColumns(filled)


def tree_matrix(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """The inputs of trees as a `features` vector."""
    return VectorAssembler(inputCols=[f"{c}__x" for c in spec.names], outputCol="features").transform(tree_columns(df, spec))


def predict(model, df: DataFrame, spec: FeatureSpec, out: str = "p") -> DataFrame:
    """Probability of the positive class (classifier) or the prediction (regressor) as a double."""
    scored = model.transform(tree_matrix(df, spec))
    if "probability" in scored.columns:
        value = vector_to_array("probability")[1]
    else:
        value = F.col("prediction")
    keep = [c for c in df.columns]
    return scored.select(*keep, value.cast("double").alias(out))


def fit_logistic(train: DataFrame, spec: FeatureSpec, label: str = "churn", max_rows: int = 300_000,
                 seed: int = 7, reg: float | None = None) -> tuple[PipelineModel, int]:
    """Median imputation, standardisation and one-hot categoricals (unseen level kept) feeding a
    logistic regression, fitted on at most max_rows rows drawn by a seeded hash."""
    n = train.count()
    rows = train
    if n > max_rows:
        keep = int(1_000_000 * max_rows / n * 0.999)
        rows = (train.filter(F.pmod(F.xxhash64("sub_id", "snapshot_month", F.lit(seed)), F.lit(1_000_000)) < keep)
                .limit(max_rows))
    prepared = _logistic_inputs(rows, spec).withColumn("_label", F.col(label).cast("double"))
    used = prepared.count()
    num_in = [f"{c}__n" for c in spec.numeric]
    stages = []
    if num_in:
        stages += [Imputer(inputCols=num_in, outputCols=[f"{c}__i" for c in spec.numeric], strategy="median"),
                   VectorAssembler(inputCols=[f"{c}__i" for c in spec.numeric], outputCol="_num"),
                   StandardScaler(inputCol="_num", outputCol="_num_s", withMean=True, withStd=True)]
    cat_in = [f"{c}__k" for c in spec.categorical]
    if cat_in:
        stages.append(OneHotEncoder(inputCols=cat_in, outputCols=[f"{c}__oh" for c in spec.categorical],
                                    dropLast=False, handleInvalid="keep"))
    assembled = (["_num_s"] if num_in else []) + [f"{c}__oh" for c in spec.categorical]
    stages.append(VectorAssembler(inputCols=assembled, outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="_label", maxIter=200,
                                     regParam=reg if reg is not None else 1.0 / max(used, 1), elasticNetParam=0.0))
    return Pipeline(stages=stages).fit(prepared), used


def _logistic_inputs(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    enc = encode_categoricals(df, spec)
    cols = {}
    for c in spec.numeric:
        v = F.col(c).cast("double") if c in df.columns else F.lit(None).cast("double")
        cols[f"{c}__n"] = F.when(~F.isnan(v), v)
    for c in spec.categorical:
        cols[f"{c}__k"] = F.coalesce(F.col(f"{c}__code"), F.lit(float(len(spec.levels.get(c, [])))))
    return enc.withColumns(cols)


def predict_logistic(model: PipelineModel, df: DataFrame, spec: FeatureSpec) -> DataFrame:
    scored = model.transform(_logistic_inputs(df, spec))
    return scored.select(*df.columns, vector_to_array("probability")[1].alias("p"))


# ---------------------------------------------------------------- tree attributions


def tree_arrays(spark: SparkSession, model_path: str) -> list[dict]:
    """Node arrays of every tree of a saved boosted model (bounded by the model, not the data)."""
    nodes = spark.read.parquet(f"{model_path}/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.leftChild", "nodeData.rightChild",
        "nodeData.split.featureIndex", "nodeData.split.leftCategoriesOrThreshold").toPandas()
    # tree metadata rows are (tree id, params json, tree weight)
    weights = spark.read.parquet(f"{model_path}/treesMetadata").toDF("treeID", "metadata", "weights").toPandas()
    weight = dict(zip(weights["treeID"], weights["weights"]))
    trees = []
    for tid, g in nodes.groupby("treeID"):
        g = g.sort_values("id")
        size = int(g["id"].max()) + 1
        value = np.zeros(size)
        left = -np.ones(size, dtype=np.int64)
        right = -np.ones(size, dtype=np.int64)
        feat = -np.ones(size, dtype=np.int64)
        thr = np.zeros(size)
        for r in g.itertuples(index=False):
            value[r.id] = r.prediction
            left[r.id], right[r.id] = r.leftChild, r.rightChild
            if r.leftChild >= 0:
                feat[r.id] = r.featureIndex
                thr[r.id] = r.leftCategoriesOrThreshold[0]
        children = set(g["leftChild"].tolist()) | set(g["rightChild"].tolist())
        root = int(min(set(g["id"].tolist()) - children))
        trees.append({"w": float(weight[tid]), "value": value, "left": left, "right": right, "feat": feat,
                      "thr": thr, "root": root})
    return trees


def _contributions(trees: list[dict], X: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Path attributions: each split on a feature credits it with the change of the node value."""
    n, d = X.shape
    contrib = np.zeros((n, d))
    bias = np.zeros(n)
    rows = np.arange(n)
    for t in trees:
        node = np.full(n, t["root"], dtype=np.int64)
        bias += t["w"] * t["value"][t["root"]]
        active = t["left"][node] >= 0
        while active.any():
            r = rows[active]
            nd = node[r]
            f = t["feat"][nd]
            go_left = X[r, f] <= t["thr"][nd]
            child = np.where(go_left, t["left"][nd], t["right"][nd])
            contrib[r, f] += t["w"] * (t["value"][child] - t["value"][nd])  # every row is in r once
            node[r] = child
            active = t["left"][node] >= 0
    return contrib * scale, bias * scale


def attributions(spark: SparkSession, model_path: str, matrix: DataFrame, keys: Sequence[str],
                 names: Sequence[str], scale: float = 2.0) -> DataFrame:
    """Per-row feature contributions to the log-odds (`contrib` array in feature order) and the bias.

    For Spark's logistic boosted trees the log-odds are twice the summed tree margins, so the
    default scale is 2; contributions plus bias add up to the model's log-odds exactly.
    """
    ship_package(spark)
    trees = tree_arrays(spark, model_path)
    bc = spark.sparkContext.broadcast(trees)
    keys = list(keys)
    schema = T.StructType([matrix.schema[k] for k in keys] + [
        T.StructField("contrib", T.ArrayType(T.DoubleType())), T.StructField("bias", T.DoubleType())])
    arr = matrix.select(*keys, vector_to_array("features").alias("_x"))

    def run(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            X = np.vstack(pdf["_x"].to_numpy())
            c, b = _contributions(bc.value, X, scale)
            out = pdf[keys].copy()
            out["contrib"] = list(c)
            out["bias"] = b
            yield out

    return arr.mapInPandas(run, schema)


def long_attributions(wide: DataFrame, keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    """One row per (row keys, feature) with its contribution."""
    zipped = F.arrays_zip(F.array(*[F.lit(n) for n in names]).alias("feature"), F.col("contrib").alias("value"))
    return (wide.select(*keys, F.explode(zipped).alias("z"))
            .select(*keys, F.col("z.feature").alias("feature"), F.col("z.value").alias("contribution")))
