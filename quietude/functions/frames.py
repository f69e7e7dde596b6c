"""Small DataFrames from values that the driver holds: calendars, one-row reports, offsets per partition,
and tables with a row per group that are joined to all rows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

FEW_ROWS = 100_000


def _schema(schema) -> T.StructType:
    if isinstance(schema, T.StructType):
        return schema
    return T._parse_datatype_string(schema)


def _literal(value, dtype: T.DataType) -> Column:
    if value is None:
        return F.lit(None).cast(dtype)
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)) and isinstance(value, dt.datetime):
        return F.lit(value.isoformat(sep=" ")).cast(dtype)
    if isinstance(dtype, T.DateType) and isinstance(value, dt.date):
        return F.lit(value.isoformat()).cast(dtype)
    if isinstance(dtype, T.ArrayType):
        return F.array(*[_literal(v, dtype.elementType) for v in value]).cast(dtype)
    return F.lit(value).cast(dtype)


def small_frame(spark: SparkSession, rows: Sequence[Sequence], schema) -> DataFrame:
    """A DataFrame of literal rows (keep it to bounded sizes: the rows live in the plan)."""
    st = _schema(schema)
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in st.fields])
    structs = [F.struct(*[_literal(v, f.dataType).alias(f.name) for v, f in zip(row, st.fields)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs))).select(
        *[F.col(f.name).cast(f.dataType) for f in st.fields])


def data_frame(spark: SparkSession, rows: Sequence[Sequence], schema) -> DataFrame:
    """A DataFrame of driver rows kept as data, for more rows than a plan should spell out."""
    st = _schema(schema)
    columns = [pa.array([row[i] for row in rows], f.type) for i, f in enumerate(to_arrow_schema(st))]
    return spark.createDataFrame(pa.Table.from_arrays(columns, names=st.names), st)


def per_group(df: DataFrame, most: int = FEW_ROWS) -> DataFrame:
    """A table with a row per group, ready to be joined to all rows of the groups.

    Up to `most` rows it becomes a table of known size, which Spark broadcasts, so that a group with a
    large part of all rows stays spread. More groups than that are small ones, and a shuffle suits them.
    """
    rows = df.limit(most + 1).collect()
    return df if len(rows) > most else data_frame(df.sparkSession, rows, df.schema)
