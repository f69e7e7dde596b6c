"""Audit how text filters overlap: what each removes at every step of every order in which they could run."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quietude.llm.shared import settle

SPACES = r"[\x20\x09-\x0D]+"


def first_rank(prefix: Sequence[int], filters: int) -> int:
    """Lexicographic rank of the first order that begins with these filters (its Lehmer code, read as a number)."""
    return sum((f - sum(earlier < f for earlier in prefix[:i])) * factorial(filters - 1 - i) for i, f in enumerate(prefix))


def removal_edges(filters: int) -> list[tuple[int, int, int, int]]:
    """Difference arrays of the step at which a row goes: (mask, step, rank, change).

    A row whose failures are the bits of `mask` goes at step s in all orders that begin with s - 1 filters
    it passes and one it fails. Each such beginning covers one interval of ranks: +1 where it starts, -1 after its end.
    """
    edges = Counter()
    for mask in range(1, 1 << filters):
        fails = [f for f in range(filters) if mask >> f & 1]
        passes = [f for f in range(filters) if not mask >> f & 1]
        for step in range(1, len(passes) + 2):
            for before in permutations(passes, step - 1):
                for fail in fails:
                    rank = first_rank((*before, fail), filters)
                    edges[mask, step, rank] += 1
                    edges[mask, step, rank + factorial(filters - step)] -= 1
    return [(*place, change) for place, change in edges.items() if change]


def filter_interactions(spark: SparkSession, rows: DataFrame, failures: Mapping[str, Column], part: Column,
                        lost: Mapping[str, Column]) -> DataFrame:
    """What every filter removes in every order of all filters, per part of the table.

    failures: a one-letter name and a condition for each filter, up to seven; null counts as passed. lost: name and
    condition of further counts over the removed rows. Rows are counted once per part and mask of failures; all
    orders follow from these counts, so the work after the first aggregation does not grow with the table.

    Returns part, filter_order, step, kept, removed, redundant (fails this filter but went earlier), unique_fails
    (fails this filter alone), one column for each of `lost`, and shapley (removed by the step's filter at any step,
    summed over all orders). A null part is reported as the empty string; an empty table gives no rows.
    """
    names = sorted(failures)
    n, orders = len(names), factorial(len(names))
    failing = [F.coalesce(failures[name], F.lit(False)).cast("int") for name in names]
    mask = sum((bit * (1 << i) for i, bit in enumerate(failing)), F.lit(0))
    counts = settle(spark, rows.groupBy(F.coalesce(part, F.lit("")).alias("part"), mask.alias("mask")).agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(c).alias(name) for name, c in lost.items()]), "masks")

    changes = F.broadcast(spark.createDataFrame(removal_edges(n), "mask int, step int, rank int, change int"))
    sums = ["rows", *lost]
    edges = counts.join(changes, "mask").select("part", "step", "rank", *[(F.col(c) * F.col("change")).alias(c) for c in sums])
    place = F.explode(F.sequence(F.lit(0), F.lit(n * orders - 1)))
    nothing = counts.select("part").distinct().select("part", place.alias("place")).select(
        "part", (F.col("place") % n + 1).alias("step"), F.floor(F.col("place") / n).cast("int").alias("rank"),
        *[F.lit(0).cast("long").alias(c) for c in sums])
    along = Window.partitionBy("part", "step").orderBy("rank")
    steps = edges.where(F.col("rank") < orders).unionByName(nothing).groupBy("part", "step", "rank").agg(
        *[F.sum(c).alias(c) for c in sums]).select("part", "step", "rank", *[F.sum(c).over(along).alias(c) for c in sums])

    named = F.broadcast(spark.createDataFrame([(i, "".join(order)) for i, order in enumerate(permutations(names))],
                                              "rank int, filter_order string"))
    filters = F.array(*[F.struct(F.lit(name).alias("filter"), F.lit(1 << i).alias("bit")) for i, name in enumerate(names)])
    alone = counts.withColumn("f", F.explode(filters)).groupBy("part", "f.filter").agg(
        F.sum("rows").alias("all_rows"),
        F.sum(F.when(F.col("mask").bitwiseAND(F.col("f.bit")) > 0, F.col("rows")).otherwise(0)).alias("fails"),
        F.sum(F.when(F.col("mask") == F.col("f.bit"), F.col("rows")).otherwise(0)).alias("unique_fails"))
    so_far = Window.partitionBy("part", "rank").orderBy("step")
    return steps.join(named, "rank").withColumn("filter", F.expr("substring(filter_order, step, 1)")).join(
        alone, ["part", "filter"]).select(
        "part", "filter_order", "step", (F.col("all_rows") - F.sum("rows").over(so_far)).alias("kept"),
        F.col("rows").alias("removed"), (F.col("fails") - F.col("rows")).alias("redundant"), "unique_fails",
        *lost, F.sum("rows").over(Window.partitionBy("part", "filter")).alias("shapley"))


def text_failures(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Judge whole texts by five rules: doc_id, source and the flags short, repetitive, shouting, symbols and copy.

    short: under 50 words; repetitive: under 65 % of the words differ; shouting: over 5 % of the characters are
    A to Z; symbols: holds any of # $ % & * |; copy: a row with a smaller id has the same text. Words are runs of
    anything but white space. A null text counts as an empty one; a row without an id is no copy and makes none.
    Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, SPACES), lambda word: word != "")
    judged = docs.select("doc_id", "source", text.alias("text"), words.alias("words")).select(
        "doc_id", "source", F.unhex(F.sha2("text", 256)).alias("digest"), (F.size("words") < 50).alias("short"),
        (100 * F.size(F.array_distinct("words")) < 65 * F.size("words")).alias("repetitive"),
        (100 * F.length(F.regexp_replace("text", "[^A-Z]+", "")) > 5 * F.length("text")).alias("shouting"),
        F.col("text").rlike("[#$%&*|]").alias("symbols"))
    judged = settle(spark, judged, "judged")
    known = judged.where("doc_id IS NOT NULL")
    first = known.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    return known.join(first, ["doc_id", "digest"], "left").withColumn("copy", F.col("first").isNull()).drop(
        "first", "digest").unionByName(judged.where("doc_id IS NULL").withColumn("copy", F.lit(False)).drop("digest"))


def audit_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Interactions of the five text rules per source; A to E are short, repetitive, shouting, symbols and copy.

    good_lost and toxic_lost count removed documents that a label calls good or toxic; of several labels of an
    id, one is enough. Columns and odd input as in `filter_interactions` and `text_failures`.
    """
    known = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    judged = text_failures(spark, docs)
    failures = dict(zip("ABCDE", map(F.col, ("short", "repetitive", "shouting", "symbols", "copy"))))
    return filter_interactions(spark, judged.join(known, "doc_id", "left"), failures, F.col("source"),
                               {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})
