"""Hashed word shingles of whole texts."""

from __future__ import annotations

import numpy as np

from fleetlife.llm.textops import LOWER, mix64

WIDTH = 5
BYTE_VALUES = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
BASE = np.uint64(0xD6E8FEB86659FD93)


def base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(BASE), -1, 2**64))
    return tuple(np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n - 1, x, np.uint64))]) for x in (BASE, inverse))


POWERS = base_powers(1 << 16)


def running_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which `runs_between` hashes any run of 64-bit values."""
    global POWERS
    if len(values) >= len(POWERS[0]):
        POWERS = base_powers(2 * len(values))
    return np.append(np.uint64(0), np.cumsum(values * POWERS[0][: len(values)], dtype=np.uint64))


def runs_between(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each run of values from its start up to its end; equal runs have equal hashes wherever they stand."""
    return mix64((sums[ends] - sums[starts]) * POWERS[1][starts])


def shingle_hashes(text: str | None, width: int = WIDTH) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a text's runs of `width` words.

    Words are lower-cased (A to Z) and parted by ASCII white space. A text with
    fewer words has one shingle of all of them, a text without words none.
    """
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    sums = running_sums(BYTE_VALUES[np.frombuffer(b" ".join(words), np.uint8)])
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    width = min(width, len(words))
    return np.unique(runs_between(sums, starts[: len(starts) - width + 1], ends[width - 1 :]))
