"""Text quality from compression: which of two dictionaries, of good or of bad text, shortens a text more."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quietude.llm.shared import parts
from quietude.session import ship_package

TRAINING_DOCS = 4000  # labelled documents per class at most
DICTIONARY_DOCS = 500  # of them, for the dictionaries
PASSAGE_CHARS = 220  # that each of these gives to its dictionary
DICTIONARY_BYTES = 110_000
CHUNK_BYTES = (1024, 256)  # of the text and of its shape
FRAME_BYTES = 9  # what every compressed chunk has beside its content
LEVEL = 3
SHORT_BYTES = 40
RIDGE = 0.01


@lru_cache(1)
def _shapes() -> np.ndarray:
    table = np.full(0x110000, ord("~"), np.uint8)
    table[:128] = np.arange(128)
    for c in range(0x110000):
        letter = chr(c)
        if letter.isalpha():
            table[c] = ord("A") if letter.isupper() else ord("a")
        elif letter.isdigit():
            table[c] = ord("0")
    return table


def views(text: str) -> tuple[bytes, bytes]:
    """The text as bytes, and its shape: letters become A or a, digits 0, other characters stay.

    The shape shows layout, capitals, symbols and repeated words alike in every language.
    """
    data = text.encode("utf-8", "surrogatepass")
    return data, _shapes()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")].tobytes()


class CompressionScore:
    """Pairs of dictionaries, for texts and for shapes, and a calibration of their size differences."""

    def __init__(self, pairs: list[tuple[bytes, bytes]]):
        self.pairs, self.weights, self._coders = pairs, np.zeros(1 + 4 * len(pairs)), None

    def __getstate__(self):
        return self.pairs, self.weights

    def __setstate__(self, state):
        self.pairs, self.weights = state
        self._coders = None

    def _sizes(self, data: bytes, chunk: int, coders) -> list[int]:
        return [sum(len(c.compress(data[i:i + chunk])) - FRAME_BYTES for i in range(0, len(data), chunk)) for c in coders]

    def differences(self, text: str) -> np.ndarray:
        """What the calibration weighs: for each view the normalised difference of the compressed sizes.

        It is (size with the bad dictionary - size with the good one) / their sum, over all chunks, drawn
        towards 0 for short texts. Its square and the compressed share of the text, which is tiny for
        endless repetition, go with it.
        """
        if self._coders is None:
            self._coders = [[zstandard.ZstdCompressor(
                level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                write_content_size=False, write_dict_id=False) for d in pair] for pair in self.pairs]
        out = [1.0]
        for data, chunk, coders in zip(views(text), CHUNK_BYTES, self._coders):
            good, bad = self._sizes(data, chunk, coders)
            x = (bad - good) / (good + bad + SHORT_BYTES)
            share = np.log((good + bad + SHORT_BYTES) / (2 * len(data) + SHORT_BYTES))
            out += [x, x * abs(x), share, share * share]
        return np.array(out)

    def score(self, text: str) -> float:
        """The probability that the text is good; 0 if it has nothing but white space."""
        if not text or text.isspace():
            return 0.0
        return float(1 / (1 + np.exp(-np.clip(self.weights @ self.differences(text), -30, 30))))


def dictionaries(good: list[str], bad: list[str]) -> CompressionScore:
    """A model that can compare sizes but has no calibration yet, from passages of good and of bad texts."""
    return CompressionScore([tuple(b"\n".join(views(t)[view] for t in texts)[-DICTIONARY_BYTES:] for texts in (good, bad))
                             for view in (0, 1)])


def calibrate(model: CompressionScore, x: np.ndarray, y: np.ndarray, odds: float) -> None:
    """Set the model's weights by logistic regression of labels on size differences; odds: good texts for each bad one in the corpus."""
    given = max(y.sum(), 1) / max(1, len(y) - y.sum())
    weight = np.where(y == 1, odds / given, 1.0)
    scale = np.maximum(np.abs(x).max(0), 1e-9)
    z, w = x / scale, np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        slope = (z * (weight * p * (1 - p))[:, None]).T @ z + RIDGE * np.eye(len(w))
        w += np.linalg.solve(slope, z.T @ (weight * (y - p)) - RIDGE * w)
    model.weights = w / scale


def train(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> CompressionScore:
    """Fit on a sample of the labelled documents in `docs`: at most about `training_docs` per class.

    labels needs doc_id and quality (0 or 1); other values are left out. A third of the sample, `DICTIONARY_DOCS` per
    class at most, gives one passage each to the dictionaries, from any place of the text. The whole texts of the
    rest are compressed in Spark tasks, and their size differences calibrate the score. The sample is drawn by a
    hash of the id, so reruns agree.
    """
    known = labels.where("quality in (0, 1)").select("doc_id", "quality").join(docs.select("doc_id"), "doc_id", "left_semi")
    sizes = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}

    def share(most):
        return F.when(F.col("quality") == 1, min(1.0, most / max(1, sizes.get(1, 0)))).otherwise(min(1.0, most / max(1, sizes.get(0, 0))))

    draw = lambda name: F.pmod(F.xxhash64("doc_id", F.lit(name)), F.lit(1_000_000)) / 1_000_000
    in_sample = share(training_docs)
    picked = known.where(draw("quality") < in_sample).withColumn(
        "teaches", draw("dictionary") < F.least(F.lit(1 / 3), share(DICTIONARY_DOCS) / in_sample))
    rows = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    passage = F.expr(f"substring(text, 1 + int(pmod(xxhash64(doc_id, 'place'), greatest(1, length(text) - {PASSAGE_CHARS} + 1))), {PASSAGE_CHARS})")
    passages = rows.where("teaches").select("quality", passage.alias("text"), F.xxhash64("doc_id", F.lit("order")).alias("h")).collect()
    passages.sort(key=lambda r: (r["h"], r["text"]))
    model = dictionaries(*([r["text"] for r in passages if r["quality"] == label] for label in (1, 0)))

    def compare(batches):
        for batch in parts(batches):
            found = [model.differences(t).tolist() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int32()), pa.array(found, pa.list_(pa.float64()))], ["quality", "x"])

    compared = rows.where("not teaches").select("quality", "text").mapInArrow(compare, "quality int, x array<double>").collect()
    if compared:
        compared.sort()  # sums of floats depend on their order
        calibrate(model, np.array([r["x"] for r in compared]), np.array([float(r["quality"]) for r in compared]),
                  max(sizes.get(1, 0), 1) / max(sizes.get(0, 0), 1))
    return model


def quality_scores(spark: SparkSession, docs: DataFrame, labels: DataFrame, held_out: Column | None = None,
                   training_docs: int = TRAINING_DOCS, carry: Sequence[str] = ()) -> DataFrame:
    """Score every whole text: near 1 for good, near 0 for bad text.

    held_out marks documents whose labels must not be learnt from; by default none is.

    Returns doc_id, held_out, score and predicted (1 from a score of 0.5). Null and empty texts
    score 0; repeated rows are scored alike; without any label every other score is 0.5; an empty table gives an
    empty result. Other columns are ignored, but for those named in `carry`, which are
    returned as they are.
    """
    ship_package(spark)
    held_out = F.lit(False) if held_out is None else held_out
    marked = docs.withColumn("_held_out", F.coalesce(held_out, F.lit(False)))
    model = train(marked.where("not _held_out"), labels, training_docs)

    schema = T.StructType([docs.schema["doc_id"], T.StructField("held_out", T.BooleanType()), T.StructField(
        "score", T.DoubleType()), T.StructField("predicted", T.IntegerType()), *[docs.schema[c] for c in carry]])

    def run(batches):
        for batch in parts(batches):
            scores = np.array([model.score(t or "") for t in batch.column(2).to_pylist()], float)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(scores),
                                              pa.array((scores >= 0.5).astype(np.int32)), *batch.columns[3:]],
                                             schema.names)

    return marked.select("doc_id", "_held_out", F.col("text"), *[F.col(c).alias(f"_{c}") for c in carry]).mapInArrow(
        run, schema)
