"""The data contract of the six canonical tables and the checks that enforce it.

What a table must look like is data: its column types, and rules named `table.column`. Every check
returns an issues table with table_name, column_name, check, severity and count. Missing tables
and columns are read off the schemas; everything else is counted by Spark, once per table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from quietude.functions.frames import small_frame

ERROR, WARNING = "error", "warning"
TOLERANCE = 0.001  # share of a table's rows above which a value finding is an error
VOLUME_JUMP = 0.25

TYPES = {
    "subscribers": dict(sub_id="bigint", activation_month="date", division="string", urban="boolean", gender="string",
                        age="int", plan_type="string", handset="string", dual_sim="boolean", app_user="boolean",
                        mfs_user="boolean"),
    "usage_monthly": dict(sub_id="bigint", month="date", voice_min="double", onnet_min="double", rival_a_min="double",
                          rival_b_min="double", rival_c_min="double", data_mb="double", sms_cnt="smallint",
                          data_pack_cnt="smallint", revenue="double", days_active="smallint",
                          last_active_day="smallint", emergency_loan_cnt="smallint", complaint_cnt="smallint",
                          drop_call_rate="double", data_speed_mbps="double"),
    "recharges": dict(sub_id="bigint", ts="timestamp_ntz", amount="double", channel="string",
                      received_at="timestamp_ntz"),
    "network_market": dict(division="string", month="date", avg_drop_call_rate="double", network_outage="boolean",
                           competitor_promo="boolean"),
    "contacts": dict(sub_id="bigint", contact_id="bigint", minutes="double"),
    "campaigns": dict(campaign_month="date", sub_id="bigint", treatment="boolean", offer="string"),
}
MAY_BE_ABSENT = set("""network_market contacts campaigns usage_monthly.rival_a_min usage_monthly.rival_b_min
    usage_monthly.rival_c_min usage_monthly.sms_cnt usage_monthly.data_pack_cnt usage_monthly.days_active
    usage_monthly.last_active_day usage_monthly.emergency_loan_cnt usage_monthly.complaint_cnt
    usage_monthly.drop_call_rate usage_monthly.data_speed_mbps""".split())
MAY_BE_NULL = set("""subscribers.urban subscribers.gender subscribers.age subscribers.handset subscribers.dual_sim
    subscribers.app_user subscribers.mfs_user usage_monthly.drop_call_rate usage_monthly.data_speed_mbps
    recharges.channel campaigns.offer""".split())
# a value is out of range where the condition holds
OUT_OF_RANGE = {
    "subscribers": {"age": "age NOT BETWEEN 10 AND 100"},
    "usage_monthly": {c: f"{c} < 0" for c in (
        "voice_min onnet_min rival_a_min rival_b_min rival_c_min data_mb sms_cnt data_pack_cnt revenue "
        "emergency_loan_cnt complaint_cnt data_speed_mbps").split()} | {
        "days_active": "days_active NOT BETWEEN 1 AND 31", "last_active_day": "last_active_day NOT BETWEEN 1 AND 31",
        "drop_call_rate": "drop_call_rate NOT BETWEEN 0 AND 1"},
    "recharges": {"amount": "amount < 0.01"},
    "network_market": {"avg_drop_call_rate": "avg_drop_call_rate NOT BETWEEN 0 AND 1"},
    "contacts": {"minutes": "minutes < 0"},
}
CODES = {"subscribers": {"gender": ["M", "F"], "plan_type": ["prepaid", "postpaid"],
                         "handset": ["feature_phone", "smartphone_3g", "smartphone_4g"]}}
KEYS = {"subscribers": ["sub_id"], "usage_monthly": ["sub_id", "month"], "network_market": ["division", "month"],
        "contacts": ["sub_id", "contact_id"], "campaigns": ["campaign_month", "sub_id"]}
TIME_COLUMNS = {"usage_monthly": "month", "recharges": "ts", "network_market": "month"}
# id columns looked up in subscribers, in report order
ORPHAN_PAIRS = (("usage_monthly", "sub_id"), ("recharges", "sub_id"), ("contacts", "sub_id"),
                ("contacts", "contact_id"), ("campaigns", "sub_id"))

ISSUE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
    T.StructField("check", T.StringType()), T.StructField("severity", T.StringType()),
    T.StructField("count", T.LongType())])
DOMAIN_SCHEMA = T.StructType([*ISSUE_SCHEMA, T.StructField("samples", T.ArrayType(T.StringType()))])
MONTH_SCHEMA = T.StructType([*ISSUE_SCHEMA, T.StructField("month", T.DateType())])
ORPHAN_SCHEMA = T.StructType([*ISSUE_SCHEMA, T.StructField("share", T.DoubleType())])
STATS_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType()),
                             T.StructField("first", T.StringType()), T.StructField("last", T.StringType())])


def _severity(name: str) -> str:
    return WARNING if name in MAY_BE_ABSENT else ERROR


def _together(spark: SparkSession, frames: list[DataFrame], schema: T.StructType) -> DataFrame:
    return reduce(DataFrame.unionByName, frames) if frames else small_frame(spark, [], schema)


def _present(tables: dict[str, DataFrame], only=None) -> dict[str, DataFrame]:
    return {name: tables[name] for name in TYPES if name in tables and (only is None or name in only)}


def absent_parts(spark: SparkSession, tables: dict[str, DataFrame], only=None) -> DataFrame:
    """Tables that are not there, and columns that tables lack; a table without rows is not asked for its columns."""
    rows = [(name, None, "missing_table", _severity(name), None) for name in TYPES
            if name not in tables and (only is None or name in only)]
    for name, df in _present(tables, only).items():
        lacking = [c for c in TYPES[name] if c not in df.columns]
        if lacking and not df.isEmpty():
            rows += [(name, c, "missing_column", _severity(f"{name}.{c}"), None) for c in lacking]
    return small_frame(spark, rows, ISSUE_SCHEMA)


def value_findings(name: str, df: DataFrame, checks: set[str], tol: float = TOLERANCE) -> DataFrame:
    """Count a table's bad values in one pass: checks are among empty, null, out_of_range and unknown_value."""
    counted: list[tuple[str, str, Column]] = []
    if "null" in checks:
        counted += [("null", c, F.col(c).isNull()) for c in TYPES[name] if f"{name}.{c}" not in MAY_BE_NULL]
    if "out_of_range" in checks:
        counted += [("out_of_range", c, F.expr(bad)) for c, bad in OUT_OF_RANGE.get(name, {}).items()]
    if "unknown_value" in checks:
        counted += [("unknown_value", c, ~F.col(c).isin(codes)) for c, codes in CODES.get(name, {}).items()]
    counted = [(check, c, bad) for check, c, bad in counted if c in df.columns]
    totals = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(bad).alias(f"{check} {c}") for check, c, bad in counted])
    found = [F.struct(F.lit(c).alias("column_name"), F.lit(check).alias("check"), F.lit(None if check != "null" else ERROR)
                      .cast("string").alias("fixed"), F.col(f"{check} {c}").alias("count")) for check, c, _ in counted]
    if "empty" in checks:
        # one finding where there is no row, none otherwise
        found.append(F.struct(F.lit(None).cast("string").alias("column_name"), F.lit("empty").alias("check"),
                              F.lit(_severity(name)).alias("fixed"), F.when(F.col("_rows") == 0, F.lit(0)).alias("count")))
    if not found:
        return small_frame(df.sparkSession, [], ISSUE_SCHEMA)
    often = F.when(F.col("f.count") / F.col("_rows") > tol, ERROR).otherwise(WARNING)
    return totals.select("_rows", F.explode(F.array(*found)).alias("f")).where("f.count > 0 OR f.check = 'empty' AND "
                                                                              "f.count = 0").select(
        F.lit(name).alias("table_name"), "f.column_name", "f.check", F.coalesce("f.fixed", often).alias("severity"),
        F.col("f.count").cast("long").alias("count"))


def _values(spark, tables, only, checks, tol=TOLERANCE) -> DataFrame:
    return _together(spark, [value_findings(name, df, checks, tol) for name, df in _present(tables, only).items()], ISSUE_SCHEMA)


def presence_and_nulls(spark: SparkSession, tables: dict[str, DataFrame], only=None) -> DataFrame:
    """Missing tables, missing columns, empty tables and nulls in columns that must be filled."""
    return absent_parts(spark, tables, only).unionByName(_values(spark, tables, only, {"empty", "null"}))


def range_checks(spark: SparkSession, tables: dict[str, DataFrame], only=None, tol: float = TOLERANCE) -> DataFrame:
    """Values outside their numeric bounds per column (nulls never are)."""
    return _values(spark, tables, only, {"out_of_range"}, tol)


def domain_checks(spark: SparkSession, tables: dict[str, DataFrame], only=None, tol: float = TOLERANCE,
                  samples: int = 5) -> DataFrame:
    """Values outside the allowed codes per column, with up to `samples` distinct examples."""
    frames = []
    for name, df in _present(tables, only).items():
        columns = {c: codes for c, codes in CODES.get(name, {}).items() if c in df.columns}
        if columns:
            # a distributed top-k per column, never a full collect
            examples = reduce(DataFrame.union, [
                df.where(~F.col(c).isin(codes)).select(F.lit(c).alias("column_name"), F.col(c).alias("v")).distinct()
                .orderBy("v").limit(samples) for c, codes in columns.items()])
            frames.append(value_findings(name, df, {"unknown_value"}, tol).join(examples.groupBy("column_name").agg(
                F.array_sort(F.collect_list("v")).alias("samples")), "column_name", "left").select(DOMAIN_SCHEMA.names))
    return _together(spark, frames, DOMAIN_SCHEMA)


def duplicate_keys(spark: SparkSession, tables: dict[str, DataFrame], only=None) -> DataFrame:
    """Rows minus distinct key values per keyed table (nulls in keys equal each other)."""
    frames = []
    for name, df in _present(tables, only).items():
        if name in KEYS and set(KEYS[name]) <= set(df.columns):
            surplus = df.groupBy(*KEYS[name]).count().agg(F.sum(F.col("count") - 1).alias("count")).where("count > 0")
            frames.append(surplus.select(
                F.lit(name).alias("table_name"), F.lit(",".join(KEYS[name])).alias("column_name"),
                F.lit("duplicate_key").alias("check"), F.lit(ERROR).alias("severity"), "count"))
    return _together(spark, frames, ISSUE_SCHEMA)


def month_checks(spark: SparkSession, tables: dict[str, DataFrame], only=None, jump: float = VOLUME_JUMP) -> DataFrame:
    """Calendar months missing inside the observed range, and jumps of the usage row count between present months.

    Both are read off the rows per month: a month is compared with the one present before it.
    """
    frames = []
    for name, df in _present(tables, only).items():
        if TIME_COLUMNS.get(name) != "month" or "month" not in df.columns:
            continue
        months = df.where("month IS NOT NULL").groupBy("month").count()
        before = Window.partitionBy(F.lit(name)).orderBy("month")  # one row per month
        steps = months.select("month", "count", F.lag("count").over(before).alias("was"), F.lag("month").over(before).alias(
            "since"), F.count(F.lit(1)).over(Window.partitionBy(F.lit(name))).alias("months"))
        finding = lambda check, month: (F.lit(name).alias("table_name"), F.lit("month").alias("column_name"), F.lit(
            check).alias("check"), F.lit(WARNING).alias("severity"), F.col("count").cast("long").alias("count"), month)
        skipped = F.round(F.months_between("month", "since")) - 1
        frames.append(steps.agg(F.sum(skipped).alias("count")).where("count > 0").select(
            *finding("month_gap", F.lit(None).cast("date").alias("month"))))
        if name == "usage_monthly":
            frames.append(steps.where((F.col("months") >= 3) & (F.abs(F.col("count") / F.col("was") - 1) > jump)).select(
                *finding("volume_jump", F.col("month"))))
    return _together(spark, frames, MONTH_SCHEMA)


def orphan_ids(spark: SparkSession, tables: dict[str, DataFrame], tol: float = TOLERANCE) -> DataFrame:
    """Distinct ids without a subscriber row (a null id counts as one orphan value).

    The id columns of all pairs are checked in one pass: one distinct, one join, one aggregate."""
    subs = tables.get("subscribers")
    if subs is None:
        return small_frame(spark, [], ORPHAN_SCHEMA)
    parts = []
    for name, col in ORPHAN_PAIRS:
        df = tables.get(name)
        if df is None or col not in df.columns:
            continue
        parts.append(df.select(F.lit(name).alias("table_name"), F.lit(col).alias("column_name"),
                               F.col(col).cast("long").alias("_id")))
    if not parts:
        return small_frame(spark, [], ORPHAN_SCHEMA)
    ids = parts[0]
    for p in parts[1:]:
        ids = ids.unionByName(p)
    parents = subs.select(F.col("sub_id").cast("long").alias("_id")).distinct().withColumn("_known", F.lit(True))
    stats = (ids.distinct().join(parents, "_id", "left")
             .groupBy("table_name", "column_name")
             .agg(F.count(F.lit(1)).alias("_distinct"), F.count_if(F.col("_known").isNull()).alias("count")))
    return stats.filter(F.col("count") > 0).select(
        "table_name", "column_name", F.lit("orphan_ids").alias("check"),
        F.when(F.col("count") / F.col("_distinct") > tol, F.lit(ERROR)).otherwise(F.lit(WARNING)).alias("severity"),
        F.col("count").cast("long").alias("count"), (F.col("count") / F.col("_distinct")).alias("share"))


def table_stats(spark: SparkSession, tables: dict[str, DataFrame], only=None) -> DataFrame:
    """Row count and first and last value of the time column (as text) per table present."""
    frames = []
    for name, df in _present(tables, only).items():
        time = F.col(TIME_COLUMNS[name]) if TIME_COLUMNS.get(name) in df.columns else F.lit(None)
        frames.append(df.agg(F.count(F.lit(1)).alias("rows"), F.min(time).cast("string").alias("first"), F.max(time).cast(
            "string").alias("last")).select(F.lit(name).alias("table_name"), "rows", "first", "last"))
    return _together(spark, frames, STATS_SCHEMA)


def all_issues(spark: SparkSession, tables: dict[str, DataFrame], only=None) -> DataFrame:
    """Every finding of every check in one issues table; month is null where a check has none."""
    parts = [absent_parts(spark, tables, only),
             _values(spark, tables, only, {"empty", "null", "out_of_range", "unknown_value"}),
             duplicate_keys(spark, tables, only), month_checks(spark, tables, only)]
    if only is None or "subscribers" in only:
        parts.append(orphan_ids(spark, _present(tables, only)).drop("share"))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).select(MONTH_SCHEMA.names)


def _tolerant_cast(c, target: str):
    from quietude.functions.parsing import parse_flag

    text = F.trim(c.cast("string"))
    if target == "boolean":
        return parse_flag(text)
    if target == "date":
        return F.coalesce(F.try_to_date(text, "yyyy-MM-dd"), F.try_to_date(text, "yyyy-MM"))
    if target.startswith("timestamp"):
        return text.try_cast(target)
    return text.try_cast(target)


def conform(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Cast each present column to its canonical type, tolerating bad values (they become null).

    Returns the conformed table and, per column, the values that failed to cast (non-null before,
    null after), counted in one aggregate pass. Columns already of the canonical type pass through.
    """
    types = TYPES[table]
    present = [c for c in df.columns if c in types]
    casts = {}
    for c in present:
        current = dict(df.dtypes)[c]
        casts[c] = F.col(c) if current == types[c] else _tolerant_cast(F.col(c), types[c])
    out = df.select(*[casts[c].alias(c) if c in casts else F.col(c) for c in df.columns])
    checks = [F.count_if(F.col(c).isNotNull() & casts[c].isNull()).alias(c) for c in present
              if dict(df.dtypes)[c] != types[c]]
    if checks:
        failures = df.agg(*checks).unpivot([], [c for c in present if dict(df.dtypes)[c] != types[c]],
                                           "column_name", "failures")
    else:
        failures = small_frame(df.sparkSession, [], "column_name string, failures bigint")
    return out, failures.select(F.lit(table).alias("table_name"), "column_name", F.col("failures").cast("long"))
