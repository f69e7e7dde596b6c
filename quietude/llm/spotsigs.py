"""Document fingerprints from SpotSigs: chains of content words that follow common words."""

from __future__ import annotations

import base64
import re
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quietude.session import ship_package

# very common words of English, German, French and Spanish, after which a chain starts
ANCHORS = frozenset("""a an and are as at be by for from in is it of on or that the this to was with
das dem den der des die ein eine im ist mit nicht und von zu
au avec dans de des du en est et la le les par pour que qui sur un une
al con del el en es las lo los no para por se su una y""".split())
CHAIN = 2  # content words in a chain
WORD = re.compile(r"[^\W_]+")
ROWS_PER_BLOCK = 2000
MOST_BLOCKS = 10_000


def spot_signatures(text: str, chain: int = CHAIN) -> np.ndarray:
    """The set of signatures of a text, as sorted unsigned 32-bit hashes.

    Each common word, with the next `chain` content words after it, is a signature. A text without such
    a place takes every content word as a starting point, and one without words its characters, so
    that different texts still differ. An empty text has no signature.
    """
    content, spots = [], []
    for word in WORD.findall(text.lower()):
        if word in ANCHORS:
            spots.append((len(content), word))
        else:
            content.append(word)
    chains = [f"{word} {' '.join(content[i:i + chain])}" for i, word in spots if i + chain <= len(content)]
    if not chains and (content or spots):
        words = content or [word for _, word in spots]
        chains = [" ".join(words[i:i + chain]) for i in range(max(1, len(words) - chain + 1))]
    elif not chains and text:
        chains = [text]
    return np.array(sorted({xxhash.xxh32_intdigest(c) for c in map(
        lambda c: c.encode("utf-8", "surrogatepass"), chains)}), np.uint32)


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two signature sets; 0 without looking further if it must be below `least`.

    The smaller set's share of the larger one bounds the similarity. Two empty sets are alike.
    """
    small, large = sorted((len(a), len(b)))
    if not large:
        return 1.0
    if not small or small < least * large:
        return 0.0
    found = np.searchsorted(b, a)
    common = int((b[np.minimum(found, len(b) - 1)] == a).sum())
    value = common / (small + large - common)
    return value if value >= least else 0.0


def encode(signatures: np.ndarray) -> str:
    """A signature set as text."""
    return base64.b64encode(signatures.astype("<u4").tobytes()).decode()


def decode(fingerprint: str) -> np.ndarray:
    """The signature set of an encoded fingerprint."""
    return np.frombuffer(base64.b64decode(fingerprint), "<u4")


def with_successor(spark: SparkSession, docs: DataFrame, rows_per_block: int = ROWS_PER_BLOCK):
    """Sort documents by descending doc_id into blocks, each followed by the first document of the next block.

    Returns rows (block, extra, doc_id, text), sorted within partitions; extra marks the added document.
    Block limits are ids that occur, so the first document of a block is known without a second
    shuffle. After the last document comes the first. Null ids come last, and equal ids in order of their texts.
    """
    stats = docs.agg(F.count(F.lit(1)), F.max("doc_id")).first()
    blocks = min(MOST_BLOCKS, max(1, -(-stats[0] // rows_per_block)))
    found = docs.agg(F.percentile_approx("doc_id", [i / blocks for i in range(1, blocks)] or [0.5], 20 * blocks)).first()[0]
    heads = np.array(sorted({*(found or []), stats[1]} - {None}) if stats[1] is not None else [], np.int64)
    n = len(heads)

    def deal(batches):
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            known = ids.fill_null(0).to_numpy(zero_copy_only=False)
            # block 0 holds the largest ids; a document with the id of a head also ends the block before
            up = np.searchsorted(heads, known, "left")
            block = np.where(ids.is_null().to_numpy(zero_copy_only=False), max(0, n - 1), n - 1 - up).astype(np.int32)
            head = np.flatnonzero(~ids.is_null().to_numpy(zero_copy_only=False) & (heads[np.minimum(up, n - 1)] == known)
                                  if n else np.zeros(len(known), bool))
            rows = np.concatenate([np.arange(len(known)), head])
            blocks_of = np.concatenate([block, (block[head] - 1) % max(1, n)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                pa.array(blocks_of), pa.array(np.arange(len(rows)) >= len(known)), ids.take(pa.array(rows)),
                texts.take(pa.array(rows))], ["block", "extra", "doc_id", "text"])

    dealt = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        deal, "block int, extra boolean, doc_id long, text string")
    return dealt.repartition(max(1, n), "block").sortWithinPartitions(
        "block", "extra", F.col("doc_id").desc_nulls_last(), "text")


def fingerprint_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Fingerprint every whole text and an edited copy of it, and compare fingerprints.

    The edited copy has the last half of its characters replaced by as many (or all) of the first
    characters of the next document by descending doc_id; after the last document comes the first.
    The texts are shuffled once and streamed in order, so a task holds two texts at a time.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next, the
    likeness of the fingerprint to the edited copy's and to the next document's. A null text counts
    as an empty one; rows with null ids come last; of equal ids, the text decides the order; a lone document
    follows itself; an empty table gives an empty result. Other columns are ignored.
    """
    import hashlib

    ship_package(spark)
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def rows(batches):
        for batch in batches:
            yield from zip(*(batch.column(i).to_pylist() for i in range(4)))

    def compare(doc_id, text, own, following, after):
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        marks = spot_signatures(edited)
        return (doc_id, len(text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), encode(own),
                encode(marks), likeness(own, marks), likeness(own, after))

    def results(batches):
        for _, block in groupby(rows(batches), key=lambda r: r[0]):
            before = None
            for _, extra, doc_id, text in block:
                marks = spot_signatures(text)
                if before:
                    yield compare(*before, text, marks)
                if extra:
                    break
                before = (doc_id, text, marks)
            else:
                if before:  # only where no id is known
                    yield compare(*before, before[1], before[2])

    def run(batches):
        out, size = [], 0
        for row in results(batches):
            out.append(row)
            size += len(row[3]) + len(row[4])
            if size > 4_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)
                out, size = [], 0
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    return with_successor(spark, docs).mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")
