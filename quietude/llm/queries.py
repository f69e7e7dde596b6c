"""The corpus operators applied to whole tables: each query takes (spark, folder) and returns its full result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quietude.llm import (audit, extraction, language, licenses, mixing, packing, quality, sharding, simhash, spotsigs,
                          vectors, window_fit)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _fold(folds: int, held_out: int) -> Column:
    """Whether a document's id falls into the fold that is kept from training."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == held_out


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of equal row counts, equal texts together."""
    placed = sharding.balanced_shards(spark, _table(spark, folder, "documents"), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(spark, _table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    mixed = mixing.mixed_sources(spark, _table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extraction.extract_pages(spark, _table(spark, folder, "pages"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a third of the ids is kept from training."""
    return quality.quality_scores(spark, _table(spark, folder, "documents"), _table(spark, folder, "labels"), _fold(3, 1))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, compared with an edited copy's and the next document's."""
    return spotsigs.fingerprint_documents(spark, _table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2,048 tokens."""
    return packing.pack(spark, _table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is kept from training."""
    return language.identify_languages(spark, _table(spark, folder, "documents"), _fold(4, 2))


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and notices in every document."""
    return licenses.scan_licenses(spark, _table(spark, folder, "documents"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every embedding."""
    return vectors.linked_vectors(spark, _table(spark, folder, "embeddings"))


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove at each step of all their orders, per source."""
    return audit.audit_documents(spark, _table(spark, folder, "documents"), _table(spark, folder, "labels"))


def filled_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in sequences that need no padding."""
    return window_fit.fill_windows(spark, _table(spark, folder, "documents"))
