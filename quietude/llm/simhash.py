"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked through BK-trees."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quietude.llm.shared import components, parts, settle
from quietude.session import ship_package

SEED = 42
TREE_ROWS = 4096  # fingerprints per chunk of a tree
WORDS_AT_ONCE = 200_000


def simhash(text: str | None, shingle: int = 3) -> int:
    """The fingerprint of one text as a signed 64-bit integer.

    Words are runs without ASCII white space after lower-casing A-Z. Each shingle, repeats included,
    votes with the bits of its XXH64; a bit is set if more than half of the shingles have it. Fewer
    words than a shingle count as one shingle; no word gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        words, shingle = [b" ".join(words)], 1
    votes, n = np.zeros(64, np.int64), len(words) - shingle + 1
    for first in range(0, n, WORDS_AT_ONCE):
        part = words[first:min(first + WORDS_AT_ONCE, n) + shingle - 1]
        joined, ends = b" ".join(part), list(accumulate(map(len, part), lambda a, b: a + b + 1))
        starts = [0, *[e + 1 for e in ends[:-1]]]
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], SEED) for s, e in zip(starts, ends[shingle - 1:])],
                          np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view(np.int64)[0])


def fingerprints(spark: SparkSession, docs: DataFrame, shingle: int = 3) -> DataFrame:
    """One row (doc_id, fingerprint) per document, from its whole text."""
    ship_package(spark)

    def run(batches):
        for batch in parts(batches):
            codes = [simhash(t, shingle) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.int64())], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def tree_links(codes: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Join a set of fingerprints with itself through a BK-tree; return links that connect all that are within the radius.

    A node's children hold the fingerprints at one Hamming distance each. A query at distance d from
    a node can only have partners in children from d - radius to d + radius; only those are followed,
    for all queries of a node at once. Links within a component that are already connected are left out.
    """
    codes = np.unique(codes.astype(np.uint64))
    root = np.arange(len(codes))
    links = []
    stack = [(root.copy(), root.copy())]
    while stack:
        members, queries = stack.pop()
        pivot, rest = members[0], members[1:]
        away = np.bitwise_count(codes[queries] ^ codes[pivot]).astype(np.int16)
        near = queries[away <= radius]
        for other in near[np.unique(root[near], return_index=True)[1]]:
            a, b = root[other], root[pivot]
            if a != b:
                links.append((int(codes[other].view(np.int64)), int(codes[pivot].view(np.int64))))
                root[root == max(a, b)] = min(a, b)
        if len(rest):
            keys = np.bitwise_count(codes[rest] ^ codes[pivot]).astype(np.int16)
            for key in np.unique(keys):
                follow = queries[np.abs(away - key) <= radius]
                if len(follow):
                    stack.append((rest[keys == key], follow))
    return links


def _masks(radius: int) -> list[int]:
    """Bit masks such that two codes within the radius agree on all bits of at least one mask.

    The bits fall into radius + 2 bands; so many differing bits leave two bands untouched.
    """
    bands = [sum(1 << b for b in range(64) if b * (radius + 2) // 64 == i) for i in range(radius + 2)]
    masks = [a | b for i, a in enumerate(bands) for b in bands[i + 1:]]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def linked_fingerprints(spark: SparkSession, codes: DataFrame, radius: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within the radius, found by a forest of BK-trees.

    Each fingerprint goes to one tree per mask, so every pair within the radius meets in a tree. The
    trees grow with the data and are therefore dealt out by a shuffle, not broadcast. A tree with more
    than TREE_ROWS fingerprints is cut into chunks, and every two chunks meet in one task, so memory
    stays bounded and no pair is lost.
    """
    ship_package(spark)
    masks = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("value"))
                      for i, m in enumerate(_masks(radius))])
    keyed = codes.select("fingerprint", F.explode(masks).alias("k")).select("fingerprint", "k.mask", "k.value")
    trees = keyed.groupBy("mask", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    chunks = F.ceil(F.col("n") / TREE_ROWS).cast("int")
    chunk = F.pmod(F.xxhash64("fingerprint", F.lit("chunk")), F.col("chunks")).cast("int")
    partners = F.when(F.col("chunks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("chunks") - 1), lambda c: c != F.col("chunk")))
    dealt = (keyed.join(trees, ["mask", "value"]).withColumn("chunks", chunks).withColumn("chunk", chunk)
             .withColumn("partner", F.explode(partners))
             .groupBy("mask", "value", F.least("chunk", "partner").alias("i"), F.greatest("chunk", "partner").alias("j"))
             .agg(F.collect_list("fingerprint").alias("codes")))

    def run(batches):
        for batch in batches:
            links = [x for codes in batch.column(0) for x in tree_links(codes.values.to_numpy().view(np.uint64), radius)]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    return dealt.select("codes").mapInArrow(run, "a long, b long")


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Fingerprint every document and join the fingerprints that differ in at most `radius` bits.

    Returns one row per document: doc_id, fingerprint (signed 64-bit) and component_id, the smallest
    doc_id that links can reach, itself included. Null and empty texts have fingerprint 0 and are linked
    like any other; repeated rows stay repeated; an empty table gives an empty result. Other columns
    are ignored.
    """
    marked = settle(spark, fingerprints(spark, docs, shingle), "simhash")
    codes = settle(spark, marked.select("fingerprint").distinct(), "simhash-codes")
    roots = components(spark, linked_fingerprints(spark, codes, radius))
    per_code = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    lowest = per_code.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = per_code.join(lowest, "root").select("fingerprint", "component_id")
    return marked.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
