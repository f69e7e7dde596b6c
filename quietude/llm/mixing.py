"""Mix sources to target weights with a low-discrepancy schedule. DataFrame functions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quietude.llm.shared import bucket_bits, leading, running, settle

GOLDEN = 0.6180339887498949  # fractional part of the golden ratio
MAX_REPEATS = 3
MAX_BLOCK_WORDS = 1024
MIN_BLOCKS = 4096  # of a source's size and target, so that rounding to whole blocks stays small for every source
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, total: int, repeats: int = MAX_REPEATS) -> DataFrame:
    """Add `target`, the words each source shall give, to a table of (source, source_size).

    Sources weigh 1, 2, 3, 1, ... by code point, null last, and share `total`. None gives more than
    `repeats` times its size; what it cannot give is shared by the others by weight. With sources in
    ascending order of cap per weight, a source is capped exactly if its cap is below its share of
    what the ones before it leave. There is one row per source, so single windows are fine.
    """
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("source").isNull(), "source")
    weighed = sources.withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1).withColumn(
        "cap", F.col("source_size") * repeats)
    rising = Window.partitionBy(F.lit(0)).orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    after = rising.rowsBetween(0, Window.unboundedFollowing)
    level = (F.lit(total) - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum("weight").over(after)
    levels = weighed.withColumn("level", level)
    free = F.min(F.when(F.col("cap") >= F.col("weight") * F.col("level"), F.struct(
        F.col("cap") / F.col("weight"), "level"))).over(Window.partitionBy(F.lit(0)))["level"]
    return levels.withColumn("target", F.when(
        F.col("cap") < F.col("weight") * F.col("level"), F.col("cap").cast("double")).otherwise(
        F.col("weight") * free)).drop("cap", "level")


def with_blocks(sources: DataFrame) -> DataFrame:
    """Cut each source into blocks of its own length: adds `block`, `blocks`, `longer` and `slots`.

    Blocks have `block` words and the first `longer` ones a word more, so together they are the source.
    A large source has blocks of MAX_BLOCK_WORDS; a smaller size or target still makes MIN_BLOCKS of them, or
    one per word. `slots` blocks give the target.
    """
    block = F.greatest(F.lit(1), F.least(F.lit(MAX_BLOCK_WORDS), F.floor(
        F.least(F.col("source_size"), F.col("target")) / MIN_BLOCKS))).cast("long")
    return sources.withColumn("block", block).withColumn("blocks", F.expr("source_size div block")).withColumn(
        "longer", F.expr("source_size - blocks * block")).withColumn(
        "slots", F.when(F.col("source_size") > 0, F.col("target") * F.col("blocks") / F.col("source_size")).otherwise(0.0))


def mix_schedule(spark: SparkSession, sources: DataFrame) -> DataFrame:
    """The mix as an endless-looking sequence of blocks: one row (slot, source_no, turn, block_no) per slot.

    Slot k takes the golden-ratio point frac(k * 0.618...) and looks it up in the cumulative slots of the
    sources, so every stretch of the sequence holds the sources in nearly their target shares. The
    slots of a source are ranked, and its n-th slot reads its n-th block, beginning anew after the last.
    sources needs source_no, blocks and slots.
    """
    total = sources.agg(F.coalesce(F.sum("slots"), F.lit(0.0))).first()[0]
    below = Window.partitionBy(F.lit(0)).orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    spans = sources.select("source_no", "blocks", F.coalesce(F.sum("slots").over(below), F.lit(0.0)).alias("low"),
                           "slots").withColumn("high", F.col("low") + F.col("slots"))
    # the point is looked up in cells of equal width: each span lists the cells it touches
    cells = 4096
    width = max(1.0, total) / cells
    spans = spans.where("slots > 0").withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("low") / width), F.floor(F.col("high") / width))))
    point = F.col("slot") * F.lit(GOLDEN)
    points = spark.range(round(total)).withColumnRenamed("id", "slot").withColumn(
        "point", (point - F.floor(point)) * total).withColumn("cell", F.floor(F.col("point") / width))
    chosen = points.join(spans, "cell").where("point >= low and point < high").withColumn(
        "part", F.floor(F.col("slot") / 65536))
    ranked = running(chosen.select("slot", "source_no", "blocks", "part"), ["source_no"], ["part"], ["slot"])
    return ranked.where(F.col("rank") < F.col("blocks") * MAX_REPEATS).select(
        "slot", "source_no", F.expr("rank div blocks").alias("turn"), (F.col("rank") % F.col("blocks")).alias("block_no"))


def mixed_sources(spark: SparkSession, docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Mix all documents to their sources' target weights and tell how many words each one gives.

    The words of a source, its documents shuffled by a hash of their ids (or texts, without an id), form one
    stream that is cut into blocks; the schedule reads blocks in order, and a document gives the words it has in the
    blocks read, once per reading.

    Returns doc_id, source, size, source_size, target and taken. A null or empty text has size 0 and
    gives nothing; null is a source of its own; repeated rows count as separate documents; an empty
    table gives an empty result. Other columns are ignored, but for those named in `carry`, which are
    returned as they are.
    """
    kept = [f"_{c}" for c in carry]
    facts = settle(spark, docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.coalesce(F.col("doc_id"), F.xxhash64("text")), F.lit("mix")).alias("h"),
        *[F.col(c).alias(k) for c, k in zip(carry, kept)]), "mix-facts")
    rows, total = facts.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("source").isNull(), "source")
    sources = settle(spark, with_blocks(source_targets(facts.groupBy("source").agg(F.sum("size").alias("source_size")), total))
                     .withColumn("source_no", F.row_number().over(order)), "mix-sources")
    # the last slot of a source tells how often its stream is read as a whole and how far once more
    last = settle(spark, mix_schedule(spark, sources).groupBy("source_no").agg(
        F.max(F.struct("turn", "block_no")).alias("last")), "mix-last")
    reach = (F.col("last.block_no") + 1) * F.col("block") + F.least(F.col("last.block_no") + 1, F.col("longer"))
    read = sources.join(last, "source_no", "left").select(
        "source", "source_no", "source_size", "target", F.coalesce("last.turn", F.lit(0)).alias("turns"),
        F.coalesce(reach, F.lit(0)).alias("reach"))

    known = facts.join(read, facts["source"].eqNullSafe(read["source"])).drop(read["source"])
    stream = running(known.withColumn("part", leading(F.col("h"), bucket_bits(rows))), ["source_no"], ["part"],
                     ["h", "doc_id", "size", *kept], "size")
    once_more = F.greatest(F.lit(0), F.least("size", F.col("reach") - F.col("before")))
    return stream.select("doc_id", "source", "size", "source_size", "target", (
        F.col("turns") * F.col("size") + once_more).cast("long").alias("taken"), *[F.col(k).alias(c) for c, k in zip(carry, kept)])
