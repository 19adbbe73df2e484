"""Pseudonyms for box ids, so that analysts outside can follow a box without knowing which one it is."""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_KEY_BYTES = 16


def pseudonym(value: Column, key: bytes) -> Column:
    """Keyed hash (HMAC-SHA-256) of a text, in hex; NULL for NULL.

    Without the key, trying all ids leads nowhere. As an argument of a SQL function the key would stand in query plans
    and event logs, so it travels inside the function that the tasks run.
    """
    if len(key) < MIN_KEY_BYTES:
        raise ValueError(f"the key needs {MIN_KEY_BYTES} bytes or more")

    @F.arrow_udf("string")
    def pseudonym_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            distinct = batch.dictionary_encode()  # each id once per batch
            names = [None if v is None else hmac.new(key, v.encode("utf-8"), hashlib.sha256).hexdigest()
                     for v in distinct.dictionary.to_pylist()]
            yield pa.array(names, pa.string()).take(distinct.indices)

    return pseudonym_of(value)


def pseudonymised(table: DataFrame, key: bytes, column: str = "user_id", name: str = "viewer_id") -> DataFrame:
    """table with its box ids replaced by pseudonyms, under a new name and in the same place."""
    return table.select(*[pseudonym(F.col(c), key).alias(name) if c == column else F.col(c) for c in table.columns])
