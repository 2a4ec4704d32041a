"""Small text helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = bytes.maketrans(ASCII_UPPER.encode(), ASCII_UPPER.lower().encode())


def lower_ascii(column: Column) -> Column:
    """Lower-case A to Z only, whatever the locale."""
    return F.translate(column, ASCII_UPPER, ASCII_UPPER.lower())


def doc_order(column: str = "doc_id") -> Column:
    """A document id that sorts and joins: rows without an id share the last place."""
    return F.coalesce(F.col(column).cast("bigint"), F.lit(2**63 - 1))


def limit_batches(spark: SparkSession, size: int = 4 << 20) -> None:
    """Lower the session's limit on the bytes that Python workers get at a time, if it is higher.

    A worker holds a batch several times over: as read, as strings or arrays, and
    as its results. Spark reads the setting when a plan runs, so it stays lowered
    for the tables that operators return.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    if not before.rstrip("bB").isdigit() or int(before.rstrip("bB")) > size:
        spark.conf.set(setting, str(size))


def slices(texts: list[str], max_chars: int = 2_000_000) -> Iterator[slice]:
    """Cut a batch of texts into runs of about `max_chars`, so that a batch of long texts needs no more memory."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= max_chars:
            yield slice(start, i + 1)
            start, held = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
