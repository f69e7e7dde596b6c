"""Fill training windows without padding: short combinations of lengths, fitted by non-negative least squares."""

from __future__ import annotations

import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quietude.llm.packing import WordTokens
from quietude.llm.shared import bucket_bits, leading, lookup, parts, running, settle
from quietude.session import ship_package

WINDOW = 2048
END_ID = 1
FIT_ROUNDS = 100


@lru_cache(1)
def _tokens(path: str) -> WordTokens:
    return WordTokens(path)


def token_pieces(spark: SparkSession, docs: DataFrame, tokenizer: str, window: int = WINDOW) -> DataFrame:
    """Tokenise whole texts, add the end id and cut off full windows.

    Returns doc_id, row (a key for each input row), start, length, ids_crc32, doc_tokens and, for pieces shorter than
    a window, ids (little-endian unsigned 32-bit integers).
    """
    ship_package(spark)
    end = END_ID.to_bytes(4, "little")

    def run(batches):
        known = _tokens(tokenizer)
        for batch in parts(batches):
            rows = []
            for doc_id, row, text in zip(*(column.to_pylist() for column in batch.columns)):
                ids = known.ids(text or "") + end
                for at in range(0, len(ids), 4 * window):
                    piece = ids[at:at + 4 * window]
                    rows.append((doc_id, row, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4,
                                 piece if len(piece) < 4 * window else None))
            names = ["doc_id", "row", "start", "length", "ids_crc32", "doc_tokens", "ids"]
            kinds = [batch.schema.field(0).type, *[pa.int64()] * 5, pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip([*zip(*rows)] or [()] * 7, kinds)], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text").mapInArrow(
        run, f"doc_id {kind}, row long, start long, length long, ids_crc32 long, doc_tokens long, ids binary")


def combinations(sizes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """All ways to fill a window exactly with repeats of one or two lengths or with three different ones.

    Returns two arrays of three rows, one column per combination: the lengths (0: unused) and how often each occurs.
    """
    there = np.zeros(window + 1, bool)
    there[sizes] = True
    found = []
    for a in sizes:
        smaller = sizes[sizes < a]
        for times in range(1, window // a + 1):
            rest = window - times * a
            if not rest:
                found.append(np.array([[a, 0, 0, times, 0, 0]]))
                continue
            b = smaller[(smaller <= rest) & (rest % smaller == 0)]
            found.append(np.column_stack([np.full_like(b, a), b, 0 * b, np.full_like(b, times), rest // b, 0 * b]))
        c = window - a - smaller
        b = smaller[(c > 0) & (c < smaller) & there[np.maximum(c, 0)]]
        found.append(np.column_stack([np.full_like(b, a), b, window - a - b, *[np.ones_like(b)] * 3]))
    table = np.concatenate([np.zeros((0, 6), np.int64), *found]).astype(np.int64).T
    return table[:3], table[3:]


def fit_repeats(counts: np.ndarray, sizes: np.ndarray, times: np.ndarray, rounds: int = FIT_ROUNDS) -> np.ndarray:
    """How often to use each combination so that their lengths add up to the counts.

    Non-negative least squares by multiplicative updates, which never leave the positive side. Each length's
    error is weighted by one over its count, so that rare lengths are met as well as common ones.
    """
    weight = np.where(counts > 0, 1 / np.maximum(counts, 1), 0)
    weight[0] = 0

    def asked(by_length):
        return sum(t * by_length[s] for s, t in zip(sizes, times))

    repeats = np.ones(sizes.shape[1])
    goal = asked(weight * counts)
    for _ in range(rounds):
        covered = sum(np.bincount(s, t * repeats, len(counts)) for s, t in zip(sizes, times))
        repeats *= goal / np.maximum(asked(weight * covered), 1e-300)
    return repeats


def window_plan(histogram: dict[int, int], window: int = WINDOW) -> tuple[np.ndarray, int, np.ndarray]:
    """Turn the fitted repeats into whole windows.

    Returns the ranges of the plan, the number of planned windows, and how many pieces of each length have no place.
    A range is (length, first rank, first window, pieces a window, offset): the pieces of that length from that rank
    on fill consecutive windows, so many in each, from that offset on. The work depends on the window, not on the number of pieces.
    """
    left = np.zeros(window + 1, np.int64)
    for length, n in histogram.items():
        left[length] = n
    ranges, used, full = [], np.zeros(window + 1, np.int64), int(left[window])
    if full:
        ranges.append((window, 0, 0, 1, 0))
        left[window] = 0
    sizes, times = combinations(np.flatnonzero(left), window)
    repeats, windows = fit_repeats(left.astype(float), sizes, times), full
    for i in np.argsort(-repeats, kind="stable"):
        members = [(int(s), int(t)) for s, t in zip(sizes[:, i], times[:, i]) if t]
        n = min(max(1, round(repeats[i])), *(int(left[s]) // t for s, t in members))
        offset = 0
        for s, t in members if n else ():
            ranges.append((s, int(used[s]), windows, t, offset))
            used[s] += n * t
            left[s] -= n * t
            offset += s * t
        windows += n
    return np.array(sorted(ranges), np.int64).reshape(-1, 5), windows, left


def _planned(pieces: DataFrame, ranges: np.ndarray, left: np.ndarray, histogram: dict[int, int]) -> DataFrame:
    """Add sequence_id and offset to ranked pieces; both are null for those without a place in the plan."""
    keys = ranges[:, 0] << 50 | ranges[:, 1]
    planned = np.zeros(len(left), np.int64)
    for length, n in histogram.items():
        planned[length] = n - left[length]

    def run(batches):
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            homeless = rank >= planned[length]
            _, first, sequence, times, offset = ranges[np.maximum(np.searchsorted(keys, length << 50 | rank, "right") - 1, 0)].T \
                if len(ranges) else np.ones((5, len(rank)), np.int64)
            at = rank - first
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sequence + at // times, mask=homeless), pa.array(offset + at % times * length, mask=homeless)],
                [*batch.schema.names, "sequence_id", "offset"])

    columns = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return pieces.mapInArrow(run, f"{columns}, sequence_id long, offset long")


def fill_windows(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW) -> DataFrame:
    """Place the tokens of all documents in sequences that need no padding: full windows and a few powers of two.

    Documents are cut where a full window ends. The rest of each keeps its place in a fitted combination of lengths
    if there is one; what rounding leaves over is laid end to end and cut at the windows' ends, the last window into powers of
    two. The driver sees only the counts per length. tokenizer is the file of a lower-casing word BPE, by default
    word_bpe_49k.json in TOKENIZER_DIR.

    Returns one row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id and offset. A null text counts as
    an empty one, which still has its end id; repeated rows are placed as often as they occur; an empty table
    gives an empty result. Other columns are ignored.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    cut = settle(spark, token_pieces(spark, docs, tokenizer, window), "pieces")
    histogram = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}
    ranges, windows, left = window_plan(histogram, window)
    hashed = cut.drop("ids").withColumn("part", leading(F.xxhash64("row", "start"), bucket_bits(sum(histogram.values()))))
    ranked = running(hashed, ["length"], ["part"], ["row", "start"])
    placed = settle(spark, _planned(ranked, ranges, left, histogram), "placed")

    total = int((left * np.arange(window + 1)).sum())
    full, tail = total // window * window, total % window
    ends = [full]  # of the last, shorter sequences
    for bit in reversed(range(window.bit_length())):
        if tail >> bit & 1:
            ends.append(ends[-1] + (1 << bit))
    loose = running(placed.where("sequence_id IS NULL").drop("rank"), [], ["part"], ["row", "start"], "length")
    lasts = F.array(*[F.lit(end).cast("long") for end in ends])
    until = F.col("before") + F.col("length")
    next_end = (F.floor(F.col("before") / window) + 1) * window
    cuts = F.array_sort(F.array_distinct(F.filter(F.concat(F.array(next_end), lasts),
                                                  lambda end: (end > F.col("before")) & (end < until))))
    loose = settle(spark, loose.withColumn("cuts", cuts), "loose")
    split = lookup(loose.where("size(cuts) > 0").select("row", F.col("start"), F.lit(True).alias("is_cut")))
    ids = cut.select("row", "start", "ids").join(split, ["row", "start"]).drop("is_cut")
    whole = loose.where("size(cuts) = 0").select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "before")
    span = F.explode(F.arrays_zip(F.concat(F.array("before"), "cuts").alias("since"),
                                  F.concat("cuts", F.array(until)).alias("until")))
    parted = loose.where("size(cuts) > 0").join(ids, ["row", "start"]).withColumn("span", span).select(
        "doc_id", "start", "doc_tokens", "ids", "before", (F.col("span.since") - F.col("before")).alias("skip"),
        (F.col("span.until") - F.col("span.since")).alias("length")).select(
        "doc_id", (F.col("start") + F.col("skip")).alias("start"), "length",
        F.crc32(F.expr("substring(ids, int(4 * skip + 1), int(4 * length))")).alias("ids_crc32"), "doc_tokens",
        (F.col("before") + F.col("skip")).alias("before"))
    last = F.array_max(F.filter(lasts, lambda end: end <= F.col("before")))
    in_full = F.col("before") < full
    laid = whole.unionByName(parted).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (windows + F.when(in_full, F.floor(F.col("before") / window)).otherwise(
            full // window + F.array_position(lasts, last) - 1)).cast("long").alias("sequence_id"),
        F.when(in_full, F.col("before") % window).otherwise(F.col("before") - last).cast("long").alias("offset"))
    return placed.where("sequence_id IS NOT NULL").select(*laid.columns).unionByName(laid)
