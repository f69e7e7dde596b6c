"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quietude.llm import language, mixing, packing, quality, simhash
from quietude.llm.shared import lookup, settle

COLUMNS = ("text", "lang", "source", "n_chars")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those unlike every language that the labels name."""
    return language.identify_languages(spark, docs, carry=COLUMNS, judge=True).where("known").select("doc_id", *COLUMNS)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier takes for bad ones."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    return quality.quality_scores(spark, docs, labels, carry=COLUMNS).where("predicted = 1").select("doc_id", *COLUMNS)


def with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Give each row a key of its own, `row`, as ids may be missing or repeated; written, so that keys stay as they are."""
    return settle(spark, docs.select("doc_id", *COLUMNS, F.monotonically_increasing_id().alias("row")), "keyed")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id, or any if none has an id."""
    keyed = with_row_keys(spark, docs)
    place = F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"), "row")
    groups = simhash.near_duplicates(spark, keyed.select(place.alias("doc_id"), "text"))
    copies = lookup(settle(spark, groups.where("doc_id.row <> component_id.row").select("doc_id.row"), "copies"))
    return keyed.join(copies, "row", "left_anti").select("doc_id", *COLUMNS)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source gives about its target share of words.

    A document of which the mix takes a part of a reading is given that reading with the part as chance,
    drawn from its id and text.
    """
    keyed = with_row_keys(spark, docs)
    chance = F.pmod(F.xxhash64("doc_id", "text", F.lit("reading")), F.lit(1_000_000)) / 1_000_000
    readings = mixing.mixed_sources(spark, keyed.withColumn("chance", chance), carry=["row", "chance"]).where(
        "taken > 0").select("row", F.floor(F.col("taken") / F.col("size") + F.col("chance")).cast("int").alias("times"))
    some = lookup(settle(spark, readings.where("times > 0"), "readings"))
    return keyed.join(some, "row").withColumn(
        "reading", F.explode(F.sequence(F.lit(1), "times"))).select("doc_id", *COLUMNS)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mix into sequences of 2,048 tokens."""
    return packing.pack(spark, docs)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near-duplicates", without_near_duplicates),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = settle(spark, stage(spark, docs, sf_dir), name)
    return docs
