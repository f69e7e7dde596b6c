"""Ordered scans without a single-task window.

A Spark window with no PARTITION BY (or one partitioned by a key that holds a third of
the rows) sends every row of that group through one task. Ranking metrics, profit and
Qini curves and inter-event gaps all need "position in order", "running sum so far" and
"previous value" within a group that can be as large as a whole scoring run, so they use
this primitive instead:

1. range-partition rows on (group keys, order keys) and sort each partition: Spark samples
   the keys, so a large group is spread over many partitions and a tie on the score is
   split by the unique tie-breaker;
2. one vectorised pass per partition (mapInPandas) computes local positions, running sums
   and previous values, and emits a two-row summary of the partition's first and last group;
3. the result is checkpointed, so positions and summaries come from the same partitioning
   even if an executor is lost and work is recomputed;
4. the summaries (two rows per partition, so bounded by the partition count) become
   per-partition offsets that are broadcast back and added to the first group of each
   partition.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quietude.functions.frames import data_frame
from quietude.session import checkpoint_dir, ship_package

ROW, FIRST_SUMMARY, LAST_SUMMARY = 0, 1, 2

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.BooleanType)


def _same_key(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
    """Row-wise equality of two key frames of equal length, with null equal to null."""
    eq = np.ones(len(a), dtype=bool)
    for col in a.columns:
        x, y = a[col].to_numpy(dtype=object), b[col].to_numpy(dtype=object)
        xn, yn = pd.isna(x), pd.isna(y)
        eq &= (xn & yn) | (~xn & ~yn & (x == y))
    return eq


def _same_as_previous(keys: pd.DataFrame) -> np.ndarray:
    """For each row, whether its key equals the previous row's (False for the first row)."""
    n = len(keys)
    out = np.zeros(n, dtype=bool)
    if n > 1:
        out[1:] = _same_key(keys.iloc[1:].reset_index(drop=True), keys.iloc[:-1].reset_index(drop=True))
    return out


def _local_pass(by, sums, integral, lags, pid_col):
    """The per-partition pass; returns a function for mapInPandas."""

    def run(batches):
        carry = None  # (key frame of one row, lpos, running sums, last lag values)
        first_row, first_done, last_row = None, False, None
        for pdf in batches:
            if len(pdf) == 0:
                continue
            n = len(pdf)
            out = pdf.reset_index(drop=True).copy()
            keys = out[list(by)] if by else pd.DataFrame(index=range(n))
            if by:
                new_group = ~_same_as_previous(keys)
                if carry is None:
                    new_group[0] = True
                else:
                    new_group[0] = not bool(_same_key(keys.iloc[[0]].reset_index(drop=True), carry[0])[0])
            else:
                new_group = np.zeros(n, dtype=bool)
                new_group[0] = carry is None
            gid = np.cumsum(new_group)
            continues = carry is not None and not new_group[0]
            head = gid == gid[0]
            lpos = pd.Series(np.ones(n, dtype=np.int64)).groupby(gid).cumsum().to_numpy()
            if continues:
                lpos[head] += carry[1]
            out["_lpos"] = lpos
            for i, c in enumerate(sums):
                vals = pd.to_numeric(out[c], errors="coerce").fillna(0)
                vals = vals.astype(np.int64 if integral[i] else np.float64)
                cum = vals.groupby(gid).cumsum().to_numpy()
                if continues:
                    cum[head] += carry[2][i]
                out[f"_lcum_{c}"] = cum
            for i, c in enumerate(lags):
                prev = out[c].groupby(gid).shift(1).astype(object)
                prev = prev.where(pd.notna(prev), None)
                if continues:
                    prev.iloc[0] = carry[3][i]
                out[f"_lprev_{c}"] = prev
            out["_kind"] = ROW
            if not first_done:
                if carry is not None and not continues:
                    first_done = True
                else:
                    first_row = out.iloc[[int(np.nonzero(head)[0][-1])]].copy()
                    if not head.all():
                        first_done = True
            last = n - 1
            carry = (keys.iloc[[last]].reset_index(drop=True) if by else pd.DataFrame(index=[0]),
                     int(lpos[last]),
                     [out[f"_lcum_{c}"].iloc[last] for c in sums],
                     [out[c].iloc[last] for c in lags])
            last_row = out.iloc[[last]].copy()
            yield out
        if last_row is None:
            return
        first_row["_kind"] = FIRST_SUMMARY
        last_row["_kind"] = LAST_SUMMARY
        yield pd.concat([first_row, last_row], ignore_index=True)

    return run


def _sort_columns(by, order):
    cols = [F.col(b).asc_nulls_first() for b in by]
    for c, ascending in order:
        cols.append(F.col(c).asc_nulls_first() if ascending else F.col(c).desc_nulls_last())
    return cols


def ordered_scan(df: DataFrame, by: Sequence[str], order: Sequence[tuple[str, bool]],
                 sums: Sequence[str] = (), lags: Sequence[str] = (),
                 partitions: int | None = None) -> DataFrame:
    """Position, running sums and previous values within each group, in the given order.

    by: group columns; order: (column, ascending) pairs that must make a total order within a
    group (end with a unique tie-breaker). Adds `pos` (1-based), `cum_<c>` for each column in
    sums (inclusive running sum, nulls as 0) and `prev_<c>` for each column in lags (null on
    the first row of a group).
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    by, order, sums, lags = list(by), list(order), list(sums), list(lags)
    taken = {"pos", *[f"cum_{c}" for c in sums], *[f"prev_{c}" for c in lags]} & set(df.columns)
    if taken:
        raise ValueError(f"input already has output column(s) {sorted(taken)}")
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = _sort_columns(by, order)
    pid_col = "_pid"
    staged = (df.repartitionByRange(n, *sort_cols)
              .sortWithinPartitions(*sort_cols)
              .withColumn(pid_col, F.spark_partition_id()))
    fields = list(staged.schema.fields) + [T.StructField("_lpos", T.LongType())]
    types = {f.name: f.dataType for f in df.schema.fields}
    for c in sums:
        integral = isinstance(types[c], _INTEGRAL)
        fields.append(T.StructField(f"_lcum_{c}", T.LongType() if integral else T.DoubleType()))
    for c in lags:
        fields.append(T.StructField(f"_lprev_{c}", types[c]))
    fields.append(T.StructField("_kind", T.IntegerType()))
    schema = T.StructType(fields)
    integral = [isinstance(types[c], _INTEGRAL) for c in sums]
    local = staged.mapInPandas(_local_pass(by, sums, integral, lags, pid_col), schema).checkpoint(eager=True)

    summary_rows = (local.filter(F.col("_kind") != ROW)
                    .select(pid_col, "_kind", "_lpos", *by, *[f"_lcum_{c}" for c in sums], *lags)
                    .collect())
    offsets = _partition_offsets(summary_rows, by, sums, lags, pid_col)
    rows = local.filter(F.col("_kind") == ROW).drop("_kind")
    off_fields = [T.StructField(pid_col, T.IntegerType())]
    off_fields += [T.StructField(f"_okey_{b}", types[b]) for b in by]
    off_fields += [T.StructField("_ocnt", T.LongType())]
    off_fields += [T.StructField(f"_ocum_{c}", schema[f"_lcum_{c}"].dataType) for c in sums]
    off_fields += [T.StructField(f"_oprev_{c}", types[c]) for c in lags]
    off_df = data_frame(spark, offsets, T.StructType(off_fields))
    # One row per partition at most: its size is bounded by the partition count.
    joined = rows.join(F.broadcast(off_df), pid_col, "left")
    same = F.lit(True)
    for b in by:
        same = same & F.col(b).eqNullSafe(F.col(f"_okey_{b}"))
    hit = F.col("_ocnt").isNotNull() & same
    out = joined.withColumn("pos", F.col("_lpos") + F.when(hit, F.col("_ocnt")).otherwise(F.lit(0)))
    for c in sums:
        out = out.withColumn(f"cum_{c}", F.col(f"_lcum_{c}") + F.when(hit, F.col(f"_ocum_{c}")).otherwise(F.lit(0)))
    for c in lags:
        out = out.withColumn(f"prev_{c}", F.when((F.col("_lpos") == 1) & hit, F.col(f"_oprev_{c}"))
                             .otherwise(F.col(f"_lprev_{c}")))
    drop = [pid_col, "_lpos"] + [f"_okey_{b}" for b in by] + ["_ocnt"]
    drop += [f"_lcum_{c}" for c in sums] + [f"_ocum_{c}" for c in sums]
    drop += [f"_lprev_{c}" for c in lags] + [f"_oprev_{c}" for c in lags]
    return out.drop(*drop)


def _partition_offsets(summary_rows, by, sums, lags, pid_col):
    """Offsets for the first group of each partition from the partitions before it."""
    per_pid: dict[int, dict[int, object]] = {}
    for r in summary_rows:
        per_pid.setdefault(r[pid_col], {})[r["_kind"]] = r
    result = []
    run_key, run_cnt, run_sums, run_last = None, 0, [0] * len(sums), [None] * len(lags)
    have_run = False
    for pid in sorted(per_pid):
        first, last = per_pid[pid][FIRST_SUMMARY], per_pid[pid][LAST_SUMMARY]
        fkey = tuple(first[b] for b in by)
        lkey = tuple(last[b] for b in by)
        continues = have_run and fkey == run_key
        if continues:
            result.append(tuple([pid, *fkey, run_cnt, *run_sums, *run_last]))
        whole = fkey == lkey
        if whole and continues:
            run_cnt += last["_lpos"]
            run_sums = [run_sums[i] + last[f"_lcum_{c}"] for i, c in enumerate(sums)]
            run_last = [last[c] for c in lags]
        else:
            run_key, run_cnt = lkey, last["_lpos"]
            run_sums = [last[f"_lcum_{c}"] for c in sums]
            run_last = [last[c] for c in lags]
            have_run = True
    return result
