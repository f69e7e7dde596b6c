"""Keyed pseudonymisation of identifiers and stable hash buckets.

Ids are replaced by a keyed BLAKE2b-64 digest read as a signed 64-bit integer: the same text
gives the same id in every table, null stays null, and without the key the mapping cannot be
recomputed. The key travels to the workers in a broadcast variable, so it never appears in
query plans, explain output or event logs.
"""

from __future__ import annotations

import hashlib
import os
import secrets

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quietude.session import ship_package

KEY_ENV = "QUIETUDE_PSEUDONYM_KEY"
_SESSION_KEYS: dict[str, bytes] = {}


def key_from_environment(spark: SparkSession) -> bytes:
    """The pseudonymisation key from the environment; without one, a random key for this
    application (ids then agree across tables of one run but not across runs)."""
    text = os.environ.get(KEY_ENV)
    if text:
        return text.encode("utf-8")
    app = spark.sparkContext.applicationId
    if app not in _SESSION_KEYS:
        _SESSION_KEYS[app] = secrets.token_bytes(32)
    return _SESSION_KEYS[app]


def digest64(text: str, key: bytes) -> int:
    raw = hashlib.blake2b(text.encode("utf-8"), digest_size=8, key=key).digest()
    return int.from_bytes(raw, "big", signed=True)


def pseudonymizer(spark: SparkSession, key: bytes):
    """A vectorised UDF mapping id text to keyed 64-bit ids; the key is broadcast, not captured."""
    ship_package(spark)
    key_bc = spark.sparkContext.broadcast(key)

    @F.pandas_udf(T.LongType())
    def pseudonymize(ids: pd.Series) -> pd.Series:
        k = key_bc.value
        # hash each distinct value of the batch once
        uniq = {v: digest64(v, k) for v in ids.dropna().unique()}
        return pd.Series(pd.array([None if v is None or v != v else uniq[v] for v in ids], dtype="Int64"),
                         index=ids.index)

    return pseudonymize
