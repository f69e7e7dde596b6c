"""Language identification with hyperdimensional letter n-gram profiles."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quietude.llm.shared import parts
from quietude.session import ship_package

DIMENSIONS = 1024
CLASSES = 64  # letters a-z, 37 classes for all other letters by code point, and 0 for what stands between words
TRAINING_DOCS = 20_000  # labelled documents per language at most
UNKNOWN = "und"
CODES_AT_ONCE = 500_000
VARIETIES = 19  # classes of texts by the binary logarithm of how many different trigrams they have
LEAST_TEXTS = 20  # from which a class's usual likeness is learnt
DEVIATIONS = 4  # below the mean, from which a likeness is too low for the language


@lru_cache(1)
def _letter_classes() -> np.ndarray:
    table = np.zeros(0x110000, np.int32)
    letters = np.array([c for c in range(0x110000) if chr(c).isalpha()])
    table[letters] = 27 + letters % (CLASSES - 27)
    table[97:123] = np.arange(1, 27)
    return table


@lru_cache(1)
def _letter_vectors() -> np.ndarray:
    """A random vector of +1 and -1 per letter class, the same in every process; one copy per place in a trigram."""
    base = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (CLASSES, DIMENSIONS))
    return np.stack([np.roll(base, 2, axis=1), np.roll(base, 1, axis=1), base])


def _trigrams(text: str) -> np.ndarray:
    codes = _letter_classes()[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")]
    codes = np.concatenate([[0], codes, [0]])
    codes = codes[np.append(True, (codes[1:] > 0) | (codes[:-1] > 0))]
    return (codes[:-2] * CLASSES + codes[1:-1]) * CLASSES + codes[2:] if codes.any() else codes[:0]


def profiles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """One row per text: the sum (bundle) of its trigrams' vectors, each the product (binding) of its shifted letters.

    The second array tells how many different trigrams each text has.
    """
    grams = [_trigrams(t) for t in texts]
    place = np.zeros(CLASSES ** 3, np.int32)
    flat = np.concatenate(grams) if grams else np.zeros(0, np.int32)
    place[flat] = 1
    used = np.flatnonzero(place)
    place[used] = np.arange(len(used))
    owner = np.repeat(np.arange(len(texts)), [len(g) for g in grams])
    counts = np.bincount(owner * max(1, len(used)) + place[flat], minlength=len(texts) * max(1, len(used)))
    first, second, third = _letter_vectors()
    bound = first[used // CLASSES ** 2] * second[used // CLASSES % CLASSES] * third[used % CLASSES]
    counts = counts.reshape(len(texts), -1)[:, :len(used)]
    return counts.astype(np.float32) @ bound.astype(np.float32), np.count_nonzero(counts, axis=1)


def _groups(texts: list[str]):
    """Consecutive texts of a bounded total length; a longer one stands alone."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if i > first and size + len(text) > CODES_AT_ONCE:
            yield first, texts[first:i]
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield first, texts[first:]


def _labelled_sample(docs: DataFrame, training_docs: int) -> DataFrame:
    """Rows (lang, text): about `training_docs` labelled documents of each language, or all it has.

    Drawn by a hash of id and text, so reruns agree and rows without an id are drawn one by one.
    """
    labelled = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    shares = labelled.groupBy("lang").agg((F.lit(training_docs) / F.count(F.lit(1))).alias("share"))
    drawn = F.pmod(F.xxhash64("doc_id", "text", F.lit("lang")), F.lit(1_000_000_000)) < F.col("share") * 1_000_000_000
    return labelled.join(F.broadcast(shares), "lang").where(drawn).select("lang", "text")


def language_prototypes(spark: SparkSession, docs: DataFrame, training_docs: int = TRAINING_DOCS) -> dict[str, np.ndarray]:
    """The mean direction of each language's profiles, from at most about `training_docs` documents of each.

    docs needs doc_id, text and lang; rows without text or lang are left out.
    """
    ship_package(spark)

    def sums(batches):
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, texts = (batch.column(i).to_pylist() for i in (0, 1))
            for first, group in _groups(texts):
                found, _ = profiles(group)
                found /= np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)
                for lang in set(langs[first:first + len(group)]):
                    own = [i for i in range(len(group)) if langs[first + i] == lang]
                    total[lang] = total.get(lang, 0) + found[own].sum(0, dtype=np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array(
            [v.tolist() for v in total.values()], pa.list_(pa.float64()))], ["lang", "profile"])

    def merge(table: pa.Table) -> pa.Table:
        summed = np.sum([np.array(v) for v in table["profile"].to_pylist()], axis=0)
        return pa.table({"lang": table["lang"][:1], "profile": pa.array([summed.tolist()], pa.list_(pa.float64()))})

    kind = "lang string, profile array<double>"
    merged = _labelled_sample(docs, training_docs).mapInArrow(sums, kind).groupBy("lang").applyInArrow(merge, kind)
    found = {r["lang"]: np.array(r["profile"]) for r in merged.collect()}
    return {k: v / np.linalg.norm(v) for k, v in sorted(found.items()) if np.linalg.norm(v) > 0}


def least_likeness(docs: DataFrame, prototypes: dict[str, np.ndarray], training_docs: int = TRAINING_DOCS) -> np.ndarray:
    """How near a text must come to its language's prototype to be taken for that language.

    One row per prototype and one column per variety of texts, as few different trigrams resemble a
    language less. A level lies DEVIATIONS standard deviations below the mean cosine of the labelled
    documents, and at half of it at most, as lists and the like lie far below the many plain texts; where a language has too few of them, those of all languages count, and then the level of less varied texts.
    """
    names = list(prototypes)
    directions = np.array(list(prototypes.values())).reshape(-1, DIMENSIONS)

    def sums(batches):
        total = np.zeros((len(names), VARIETIES, 3))
        for batch in batches:
            langs, texts = (batch.column(i).to_pylist() for i in (0, 1))
            for first, group in _groups(texts):
                found, different = profiles(group)
                for i in np.flatnonzero(different):
                    if langs[first + i] in prototypes:
                        own = names.index(langs[first + i])
                        near = found[i] @ directions[own] / max(np.linalg.norm(found[i]), 1e-9)
                        total[own, int(np.log2(different[i]))] += 1, near, near * near
        own, variety = np.nonzero(total[:, :, 0])
        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(variety), *map(pa.array, total[own, variety].T.copy())],
                                         ["own", "variety", "n", "near", "squares"])

    total = np.zeros((len(names), VARIETIES, 3))
    for r in _labelled_sample(docs, training_docs).mapInArrow(
            sums, "own long, variety long, n double, near double, squares double").groupBy("own", "variety").agg(
            F.sum("n"), F.sum("near"), F.sum("squares")).collect():
        total[r[0], r[1]] = r[2:]
    levels = np.full((len(names), VARIETIES), -1.0)
    for own in range(len(names)):
        for variety in range(VARIETIES):
            n, near, squares = next((t for t in (total[own, variety], total[:, variety].sum(0)) if t[0] >= LEAST_TEXTS), (0, 0, 0))
            if n:
                usual, spread = near / n, np.sqrt(max(0.0, squares / n - (near / n) ** 2))
                levels[own, variety] = min(usual / 2, usual - DEVIATIONS * spread)
            elif variety:
                levels[own, variety] = levels[own, variety - 1]
    return levels


def identify_languages(spark: SparkSession, docs: DataFrame, held_out: Column | None = None,
                       training_docs: int = TRAINING_DOCS, carry: Sequence[str] = (), judge: bool = False) -> DataFrame:
    """Predict the language of every whole text.

    The profile of a text is compared with each language's prototype by cosine, after the mean of the
    prototypes, which all languages share, is taken off both. held_out marks rows that must not be
    learnt from; by default none is. Labels are only read for the prototypes.

    Returns doc_id, held_out, lang_pred and score (0 to 1, the cosine brought to that range). Texts that
    are null or have no letter, and all texts if no label was given, get `und` with score 0; repeated
    rows are scored alike; an empty table gives an empty result. Other columns are ignored,
    but for those named in `carry`, which are returned as they are.

    The score only compares the known languages with each other. With `judge`, a last column `known` tells whether
    the text is as near to the predicted language as labelled texts are; it is false for `und`.
    """
    held_out = F.lit(False) if held_out is None else held_out
    marked = docs.withColumn("_held_out", F.coalesce(held_out, F.lit(False)))
    prototypes = language_prototypes(spark, marked.where("not _held_out"), training_docs)
    names = list(prototypes)
    directions = np.array(list(prototypes.values())).reshape(-1, DIMENSIONS)
    levels = least_likeness(marked.where("not _held_out"), prototypes, training_docs) if judge and names else None
    shared = np.mean(list(prototypes.values()), axis=0) if len(names) > 1 else np.zeros(DIMENSIONS)
    centred = np.array([p - shared for p in prototypes.values()]).reshape(-1, DIMENSIONS)
    centred /= np.maximum(np.linalg.norm(centred, axis=1, keepdims=True), 1e-9)

    schema = T.StructType([docs.schema["doc_id"], T.StructField("held_out", T.BooleanType()), T.StructField(
        "lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), *[docs.schema[c] for c in carry],
        *([T.StructField("known", T.BooleanType())] if judge else [])])

    def predict(batches):
        for batch in parts(batches):
            texts = [t or "" for t in batch.column(2).to_pylist()]
            langs, scores, known = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
            for first, group in _groups(texts) if names else ():
                found, different = profiles(group)
                norms = np.linalg.norm(found, axis=1, keepdims=True)
                away = found / np.maximum(norms, 1e-9) - shared
                cosine = away @ centred.T / np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-9)
                for i in np.flatnonzero(norms[:, 0] > 0):
                    best = int(cosine[i].argmax())
                    langs[first + i], scores[first + i] = names[best], min(1.0, max(0.0, (1 + cosine[i, best]) / 2))
                    if judge:
                        known[first + i] = found[i] @ directions[best] / norms[i, 0] >= levels[best, int(np.log2(different[i]))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(langs, pa.string()),
                                              pa.array(scores), *batch.columns[3:], *([pa.array(known)] if judge else [])],
                                             schema.names)

    return marked.select("doc_id", "_held_out", F.col("text"), *[F.col(c).alias(f"_{c}") for c in carry]).mapInArrow(
        predict, schema)
