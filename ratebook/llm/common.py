"""Reading the corpus tables and small array helpers shared by the text operators."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def read(spark: SparkSession, location: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all runs [start, start + length), one run after the other."""
    lengths = lengths.astype(np.int64)
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    first = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts.astype(np.int64) - first, lengths)


def text_blocks(texts, limit: int = 1 << 20):
    """Split a column of texts into runs of about ``limit`` characters, as (first row, texts).

    Array work over a run then needs memory in proportion to the limit or to
    one text, whichever is larger, and not to the Arrow batch.
    """
    start, size, held = 0, 0, []
    for row, text in enumerate(texts):
        held.append(text)
        size += len(text)
        if size >= limit:
            yield start, held
            start, size, held = row + 1, 0, []
    if held:
        yield start, held


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x5851F42D4C957F2D
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


@lru_cache(maxsize=4)
def _power_table(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def _powers(base: int, count: int) -> np.ndarray:
    """At least ``count`` powers of ``base``, from a table that is kept."""
    return _power_table(base, 1 << max(21, count.bit_length()))[:count]


def joined_bytes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes with a space behind each, and where each text starts."""
    coded = [t.encode() for t in texts]
    sizes = np.fromiter(map(len, coded), np.int64, len(coded)) + 1
    return np.frombuffer(b" ".join([*coded, b""]), np.uint8), np.cumsum(sizes) - sizes


def byte_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which span_hashes gets the hash of any span of the bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans; equal spans have equal hashes wherever they lie.

    The value of a span is the difference of two running sums, moved back by its position.
    """
    return mix((sums[ends] - sums[begins]) * _powers(_BASE_INVERSE, len(sums))[begins])


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word between ASCII white space, and the words of each text."""
    space = _SPACE[data]
    edge = np.flatnonzero(np.diff(space, prepend=True, append=True))
    begins, ends = edge[::2], edge[1::2]
    hashes = span_hashes(byte_sums(data), begins, ends)
    counts = np.diff(np.searchsorted(begins, np.append(starts, len(data))))
    return hashes, counts
