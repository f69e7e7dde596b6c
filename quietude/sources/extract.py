"""Loading operator extracts that arrive as text: rename foreign headers, recode codes, parse
flags and numbers, pseudonymise numbers, and report how many values failed to parse."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quietude.functions.hashing import key_from_environment, pseudonymizer
from quietude.functions.parsing import empty_as_null, parse_flag, parse_month, parse_whole_number, recode
from quietude.operators.contract import conform

ID_COLUMNS = ("sub_id", "contact_id")


@dataclass(frozen=True)
class ExtractMapping:
    """How one operator's subscriber extract maps onto the canonical subscribers table."""

    rename: dict[str, str]
    recodes: dict[str, dict[str, str]] = field(default_factory=dict)
    id_columns: tuple[str, ...] = ("sub_id",)
    flag_columns: tuple[str, ...] = ("urban", "dual_sim", "app_user", "mfs_user")
    month_columns: tuple[str, ...] = ("activation_month",)
    int_columns: tuple[str, ...] = ("age",)


# The subscriber extract of the operator feed: header names and code values as delivered.
SUBSCRIBER_EXTRACT = ExtractMapping(
    rename={"SUBSCRIBER_NO": "sub_id", "ACT_MONTH": "activation_month", "REGION_NAME": "division",
            "URBAN_FLAG": "urban", "SEX": "gender", "AGE_YRS": "age", "PLAN_CODE": "plan_type",
            "DEVICE_GEN": "handset", "MULTI_SIM": "dual_sim", "APP_FLAG": "app_user", "WALLET_FLAG": "mfs_user"},
    recodes={
        "division": {"North Vale": "Northvale", "South-Down": "Southdown"},
        "plan_type": {"PRE": "prepaid", "POST": "postpaid", "HYB": "postpaid"},
        "handset": {"2G": "feature_phone", "3G": "smartphone_3g", "4G": "smartphone_4g", "5G": "smartphone_4g"},
    },
)
SUBSCRIBER_COLUMNS = ("sub_id", "activation_month", "division", "urban", "gender", "age", "plan_type", "handset",
                      "dual_sim", "app_user", "mfs_user")


@dataclass(frozen=True)
class TableMapping:
    """How one table of an operator maps onto its canonical table: foreign header to column, and codes per column."""

    rename: dict[str, str]
    recodes: dict[str, dict[str, str]] = field(default_factory=dict)


def read_text_table(spark: SparkSession, path: str, fmt: str = "csv", **options: str) -> DataFrame:
    """Read an extract with every column as text (no numeric inference, so leading zeros survive)."""
    if fmt == "csv":
        return spark.read.options(header=True, inferSchema=False, **options).csv(path)
    df = spark.read.format(fmt).load(path)
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def canonical_table(raw: DataFrame, table: str, mapping: TableMapping, hasher) -> tuple[DataFrame, DataFrame]:
    """(canonical rows, cast failures per column) of one extract; columns that the mapping leaves out are dropped.

    Phone numbers go through `hasher`; sharing it between tables gives equal numbers equal ids everywhere.
    """
    columns = {dst: F.col(f"`{src}`").cast("string") for src, dst in mapping.rename.items() if src in raw.columns}
    for name, value in columns.items():
        columns[name] = hasher(value) if name in ID_COLUMNS else recode(value, mapping.recodes.get(name, {}))
    return conform(raw.select(*[value.alias(name) for name, value in columns.items()]), table)


def canonical_subscribers(spark: SparkSession, raw: DataFrame, mapping: ExtractMapping = SUBSCRIBER_EXTRACT,
                          key: bytes | None = None) -> tuple[DataFrame, DataFrame]:
    """(canonical subscriber rows, cast failures per column). One output row per extract row."""
    present = {src: dst for src, dst in mapping.rename.items() if src in raw.columns}
    text = raw.select(*[empty_as_null(F.col(src).cast("string")).alias(dst) for src, dst in present.items()])
    hasher = pseudonymizer(spark, key or key_from_environment(spark))
    parsed = {}
    for c in text.columns:
        col = F.col(c)
        if c in mapping.recodes:
            col = recode(col, mapping.recodes[c])
        if c in mapping.id_columns:
            col = hasher(col)
        elif c in mapping.flag_columns:
            col = parse_flag(col)
        elif c in mapping.month_columns:
            col = parse_month(col)
        elif c in mapping.int_columns:
            col = parse_whole_number(col)
        parsed[c] = col
    out = text.select(*[F.col(c).alias(f"_raw_{c}") for c in text.columns],
                      *[v.alias(c) for c, v in parsed.items()])
    checked = [c for c in text.columns if c in (*mapping.flag_columns, *mapping.month_columns, *mapping.int_columns)]
    failures = out.agg(*[F.count_if(F.col(f"_raw_{c}").isNotNull() & F.col(c).isNull()).alias(c) for c in checked])
    failures = failures.unpivot([], checked, "column_name", "failures") if checked else failures
    rows = out.select(*[c for c in SUBSCRIBER_COLUMNS if c in parsed])
    return rows, failures
