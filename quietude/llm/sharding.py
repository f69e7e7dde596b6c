"""Balanced label propagation: put documents into shards of equal row counts, keeping linked documents together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quietude.llm.shared import bucket_bits, leading, running, settle

BLOCK_FILL = 0.9  # share of a shard that one block of a very large group may take
ROUNDS = 8


def balanced_shards(spark: SparkSession, docs: DataFrame, shards: int = 40, rounds: int = ROUNDS) -> DataFrame:
    """Assign every row to one of `shards` shards whose row counts differ by at most one.

    docs needs doc_id and text; documents with equal texts are linked. Every linked document starts
    in a shard drawn from its id. In each round the members of a group vote for the shard where most
    of them are among those with enough free seats; the groups that fit into that shard's quota,
    larger ones first, move there, the others vote again. A group that no shard can hold is cut into
    blocks of nearly a shard each. Documents without links, and groups that never found room, take
    the seats left over, so the counts always come out even.

    Only text hashes travel between tasks, and only one number per shard reaches the driver.

    Returns doc_id, size (UTF-8 bytes plus 16), text_crc32, shard and slot (0, 1, ... in the shard).
    A null text counts as an empty one; rows with null or repeated ids are placed like any other; an
    empty table gives an empty result. Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    facts = settle(spark, docs.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("g1"), F.xxhash64(F.lit(1), text).alias("g2"),
        F.xxhash64(F.coalesce(F.col("doc_id"), F.lit(-1)), F.lit("seat")).alias("h")), "shard-facts")
    rows = facts.count()
    bits = bucket_bits(rows)
    seats = [rows // shards + (s < rows % shards) for s in range(shards)]
    block_rows = max(1, int(BLOCK_FILL * (rows // shards)))

    groups = facts.groupBy("g1", "g2").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    linked = facts.join(groups, ["g1", "g2"]).withColumn(
        "block", F.pmod(F.xxhash64("h", F.lit("block")), F.ceil(F.col("n") / block_rows)).cast("int")).withColumn(
        "shard", F.pmod("h", F.lit(shards)).cast("int")).drop("n")
    votes = linked.groupBy("g1", "g2", "block", "shard").agg(F.count(F.lit(1)).alias("votes"))
    waiting = settle(spark, votes.groupBy("g1", "g2", "block").agg(
        F.sum("votes").alias("n"), F.collect_list(F.struct("votes", "shard")).alias("ballots")).withColumn(
        "unit", F.xxhash64("g1", "g2", "block")), "shard-votes")

    free, homes = list(seats), []
    for turn in range(rounds):
        moved = settle(spark, _move(waiting, free, turn, bits), f"shard-round{turn}")
        taken = {r["home"]: r["n"] for r in moved.groupBy("home").agg(F.sum("n").alias("n")).collect()}
        homes.append(moved.where("home is not null").select("g1", "g2", "block", "home"))
        free = [f - taken.get(s, 0) for s, f in enumerate(free)]
        waiting = moved.where("home is null").drop("home")
        if None not in taken or len(taken) == 1:  # all have moved, or none could
            break
    placed_units = homes[0]
    for more in homes[1:]:
        placed_units = placed_units.union(more)

    members = linked.drop("shard").join(placed_units, ["g1", "g2", "block"], "left")
    settled = settle(spark, members.withColumnRenamed("home", "shard").withColumn("bucket", leading(F.col("h"), bits)),
                     "shard-members")
    order = ["h", "doc_id", "g1", "g2"]
    placed = running(settled.where("shard is not null"), ["shard"], ["bucket"], order).withColumnRenamed("rank", "slot")
    # groups without a home come first and stay in one piece as far as the free seats allow
    homeless = settled.where("shard is null").withColumn("late", F.lit(0)).withColumn(
        "bucket", leading(F.xxhash64("g1", "g2", "block"), bits))
    single = facts.join(groups, ["g1", "g2"], "left_anti").withColumn("late", F.lit(1)).withColumn(
        "bucket", leading(F.col("h"), bits))
    columns = ["doc_id", "size", "text_crc32", "g1", "g2", "h", "late", "bucket"]
    rest = running(homeless.select(columns).union(single.select(columns)), [], ["late", "bucket"],
                   ["g1", "g2", "h", "doc_id"])
    filled = _fill(rest, seats, free)
    columns = ["doc_id", "size", "text_crc32", "shard", "slot"]
    return placed.select(columns).union(filled.select(columns))


def _move(waiting: DataFrame, free: list[int], turn: int, bits: int) -> DataFrame:
    """One round: each waiting group picks a shard by its members' votes; home is set where the quota allows it."""
    room = F.array(*[F.lit(f).cast("long") for f in free])
    fits = F.filter("ballots", lambda b: F.get(room, b["shard"]) >= F.col("n"))
    best = F.array_max(F.transform(fits, lambda b: F.struct(
        b["votes"].alias("votes"), F.xxhash64(F.col("unit"), b["shard"], F.lit(turn)).alias("tie"),
        b["shard"].alias("shard"))))["shard"]
    open_shards = F.filter(F.array(*[F.lit(s) for s in range(len(free))]), lambda s: F.get(room, s) >= F.col("n"))
    other = F.get(open_shards, F.pmod(F.xxhash64("unit", F.lit(turn)), F.greatest(F.size(open_shards), F.lit(1))).cast("int"))
    wish = waiting.withColumn("wish", F.coalesce(best, other, F.lit(-1)))
    # larger groups first: the number of leading zero bits of the size comes before the hash
    ranked = running(wish.withColumn("small", (-F.floor(F.log2("n"))).cast("int")).withColumn(
        "part", leading(F.col("unit"), bits)), ["wish"], ["small", "part"], ["unit", "g1", "g2", "block"], "n")
    quota = F.get(room, F.greatest("wish", F.lit(0)))
    return ranked.withColumn("home", F.when((F.col("wish") >= 0) & (F.col("before") + F.col("n") <= quota),
                                            F.col("wish"))).drop("wish", "small", "part", "rank", "before")


def _fill(rest: DataFrame, seats: list[int], free: list[int]) -> DataFrame:
    """Deal ranked rows into the free seats, shard after shard."""
    starts, total = [], 0
    for f in free:
        starts.append(total)
        total += f
    start = F.array(*[F.lit(s).cast("long") for s in starts])
    shard = F.array_max(F.filter(F.array(*[F.lit(s) for s, f in enumerate(free) if f] or [F.lit(0)]),
                                 lambda s: F.get(start, s) <= F.col("rank")))
    used = F.array(*[F.lit(s - f).cast("long") for s, f in zip(seats, free)])
    return rest.withColumn("shard", shard).withColumn(
        "slot", F.get(used, F.col("shard")) + F.col("rank") - F.get(start, F.col("shard")))
