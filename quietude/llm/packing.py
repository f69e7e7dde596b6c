"""Pack tokenised documents into as few fixed-length sequences as possible through a configuration linear program."""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quietude.llm.shared import bucket_bits, leading, parts, running, settle
from quietude.session import ship_package

SEQUENCE_TOKENS = 2048
END_ID = b"\0\0\0\0"
ROUNDS = 4
RATES = (0.0, 0.1)  # of the price update; the shorter plan counts
CACHED_CHUNKS = 300_000
# texts whose lower-casing or splitting depends on neighbours: combining marks, sigma, dotted I, separators
DELICATE = re.compile("[̀-ͯ҃-҉᪰-᫿᷀-᷿⃐-⃿︠-︯Σİ\x1c-\x1f]")


class WordTokens:
    """Token ids of whole texts for a lower-casing word BPE, remembered by white-space-separated chunk.

    Such a tokenizer never looks across white space, so a text's ids are those of its chunks. The
    vocabulary's own split pattern cuts a chunk into words for the BPE model. Texts for which this
    may not hold go through the tokenizer as a whole; strings that spell special tokens are ordinary text.
    """

    def __init__(self, path: str):
        import json

        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.whole = Tokenizer.from_file(path)
        self.whole.encode_special_tokens = True
        self.model = self.whole.model
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.chunks: dict[str, bytes] = {}
        # byte-level vocabularies write the bytes that do not print as letters from 256 on
        printing = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in set(printing)]
        self.letters = {b: b for b in printing} | {b: 256 + i for i, b in enumerate(others)}

    def _chunk(self, chunk: str) -> bytes:
        if chunk.isalpha():
            words = (chunk,)
        elif chunk[-1] in ".,;:!?" and chunk[:-1].isalpha():
            words = (chunk[:-1], chunk[-1])
        else:
            words = self.pattern.findall(chunk)
        return array("I", [t.id for word in words for t in self.model.tokenize(
            word if word.isascii() else word.encode().decode("latin-1").translate(self.letters))]).tobytes()

    def ids(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if not text.isascii() and (DELICATE.search(text) or not unicodedata.is_normalized("NFC", text)) \
                or text.isascii() and DELICATE.search(text):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        known, out = self.chunks, []
        for chunk in text.lower().split():
            ids = known.get(chunk)
            if ids is None:
                ids = self._chunk(chunk)
                if len(known) < CACHED_CHUNKS:  # frequent ones come early
                    known[chunk] = ids
            out.append(ids)
        return b"".join(out)


@lru_cache(1)
def _tokens(path: str) -> WordTokens:
    return WordTokens(path)


def pieces(spark: SparkSession, docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise whole texts, add the end id 0 and cut what is longer than a sequence.

    Returns doc_id, piece, start, length and ids_crc32 (of the piece's little-endian 32-bit ids).
    """
    ship_package(spark)

    def run(batches):
        known = _tokens(tokenizer)
        for batch in parts(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = known.ids(text or "") + END_ID
                rows += [(doc_id, i, at // 4, len(part) // 4, zlib.crc32(part)) for i, at in enumerate(
                    range(0, len(ids), 4 * length)) if (part := ids[at:at + 4 * length])]
            columns = [*zip(*rows)] or [()] * 5
            kinds = [batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def _knapsack(price: np.ndarray, room: int) -> np.ndarray:
    """best[c]: the largest sum of prices of pieces that fit into c tokens."""
    best = np.zeros(room + 1)
    for c in range(1, room + 1):
        best[c] = max(best[c - 1], (price[1:c + 1] + best[c - 1::-1][:c]).max())
    return best


def packing_plan(histogram: dict[int, int], length: int = SEQUENCE_TOKENS) -> pd.DataFrame:
    """Choose fillings (configurations) of a sequence and how often to use each, from counts per piece length.

    The linear program covers every length's count with as few fillings as possible. It has too many
    fillings to list, so each round prices the lengths, finds the best filling for every largest
    piece by a knapsack table, and uses it for that round's share of the pieces, rounded down to whole
    sequences. A length's price is its share of a sequence times a weight, and lengths that lag behind get a higher
    weight by a multiplicative update. The last round uses up all that is left. Where short pieces abound,
    fixed prices already fill every sequence, so both rates are tried and the shorter plan is taken. The work depends on the number of lengths, not of pieces.

    Returns rows (length, first_rank, last_rank, sequence_id, offset): the pieces of that length with ranks
    first to last go to consecutive sequences from sequence_id on, each at that offset.
    """
    counts = np.zeros(length + 1, np.int64)
    for size, n in histogram.items():
        counts[size] = n
    plan, _ = min((_plan(counts, length, rate) for rate in RATES), key=lambda found: found[1])
    return pd.DataFrame(plan, columns=["length", "first_rank", "last_rank", "sequence_id", "offset"])


def _plan(left: np.ndarray, length: int, rate: float) -> tuple[list[tuple[int, ...]], int]:
    """The plan's rows and its number of sequences, for one rate of the price update."""
    left, rounds = left.copy(), ROUNDS
    start, next_rank, sequence, plan = left.copy(), np.zeros(length + 1, np.int64), 0, []
    weight = np.ones(length + 1)
    sizes = np.arange(length + 1)
    while left.any():
        share = 1 / max(1, rounds)
        rounds -= 1
        price = np.where(left > 0, weight * sizes / length, -np.inf)
        best = _knapsack(price, length)
        for largest in np.flatnonzero(left)[::-1]:
            while left[largest]:
                filling, free, spare = [largest], length - largest, left.copy()
                spare[largest] -= 1
                while free:
                    gain = np.where(spare[1:free + 1] > 0, price[1:free + 1] + best[free - 1::-1][:free], -np.inf)
                    # among equally good ones the longest
                    pick = free - int(np.argmax(gain[::-1] >= gain.max() - 1e-12))
                    if gain[pick - 1] == -np.inf:
                        break
                    filling.append(pick)
                    spare[pick] -= 1
                    free -= pick
                used = np.bincount(filling, minlength=length + 1)
                there = np.flatnonzero(used)
                times = int((left[there] // used[there]).min() * share)
                if not times:
                    break
                offset = 0
                for size in filling:
                    plan.append((int(size), int(next_rank[size]), int(next_rank[size]) + times - 1, sequence, offset))
                    next_rank[size] += times
                    offset += int(size)
                sequence += times
                left -= used * times
                if share < 1:
                    break
        behind = left / np.maximum(start, 1)
        weight *= np.exp(rate * (behind - left.sum() / max(1, start.sum())))
    return plan, sequence


def pack(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None,
         length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents into sequences of at most `length` tokens.

    tokenizer is the file of a lower-casing word BPE; by default word_bpe_49k.json in TOKENIZER_DIR. The
    driver sees only the counts per piece length. Pieces are ranked within their length and find their
    place in the plan by rank.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset. A null text
    counts as an empty one, which still has its end id; repeated rows are packed as often as they occur;
    an empty table gives an empty result. Other columns are ignored.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    cut = settle(spark, pieces(spark, docs, tokenizer, length), "pieces")
    histogram = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}
    plan = packing_plan(histogram, length)
    places = F.broadcast(spark.createDataFrame(
        plan.astype("int64"), "length long, first_rank long, last_rank long, first_sequence long, offset long")
        if len(plan) else spark.createDataFrame([], "length long, first_rank long, last_rank long, "
                                                    "first_sequence long, offset long"))
    hashed = cut.withColumn("part", leading(F.xxhash64("doc_id", "piece", "ids_crc32"), bucket_bits(sum(histogram.values()))))
    ranked = running(hashed, ["length"], ["part"], ["doc_id", "piece", "ids_crc32"])
    return ranked.join(places, (ranked["length"] == places["length"]) & (F.col("rank") >= F.col("first_rank"))
                       & (F.col("rank") <= F.col("last_rank"))).select(
        "doc_id", "piece", "start", ranked["length"], "ids_crc32",
        (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset")
