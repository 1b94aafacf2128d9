"""Words of whole text columns as numpy arrays, and written intermediate tables.

A word is a run of bytes other than space and the ASCII controls 9 to 13, so it never
depends on a locale. Each word is named by a 64-bit polynomial hash that is computed for
a whole slice of texts at once; equal words have equal hashes in every process.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlint.sources.exports import workers_can_import_package
from ledgerlint.sources.warehouse import shared_root

# The separators of words as a regular-expression class, for Spark SQL.
SEPARATORS = r"[\x20\x09-\x0D]+"

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """Words of a run of texts, in order; text i owns words bounds[i] to bounds[i + 1]."""

    ids: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every input bit changes about half of the output."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """The powers 0 to n - 1 of a base modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        out = np.full(max(n, SLICE_BYTES * 2), base, dtype=np.uint64)
        out[0] = 1
        have = _powers[base] = np.cumprod(out, dtype=np.uint64)
    return have[:n]


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch so that the texts of each part hold about ``limit`` bytes; one longer text stands alone."""
    ends = np.cumsum(text_lengths(batch.column(column)))
    first = 0
    while first < batch.num_rows:
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(first, last - first)
        first = last


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 bounds of its texts; null counts as empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    bounds = np.frombuffer(offsets, dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or len(bounds) < 2:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]]
    return raw, bounds - bounds[0]


def text_lengths(texts: pa.Array) -> np.ndarray:
    return np.diff(text_buffer(texts)[1])


def hashed_words(texts: pa.Array, lower: bool = False, also_between: bytes = b"") -> Words:
    """Every word of every text; ``lower`` turns A-Z to a-z first, and the ASCII characters of
    ``also_between`` separate words too."""
    raw, bounds = text_buffer(texts)
    between = _SPACE.copy()
    between[list(also_between)] = True
    n = len(raw)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = ~between[raw]
    is_start = inside[1:-1] & ~inside[:-2]
    is_end = inside[1:-1] & ~inside[2:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < n)]  # a word never runs on into the next text
    is_start[edges] = inside[1:-1][edges]
    is_end[edges - 1] = inside[1:-1][edges - 1]
    starts = np.flatnonzero(is_start)
    ends = np.flatnonzero(is_end) + 1
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[_LOWER[raw] if lower else raw] * powers(_BASE, n), out=sums[1:])
    ids = mix((sums[ends] - sums[starts]) * powers(_INVERSE, n + 1)[starts] + (ends - starts).astype(np.uint64))
    return Words(ids, np.searchsorted(starts, bounds), starts, ends)


def runs_hash(ids: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive ids, by the position where it starts."""
    n = len(ids) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    sums = np.zeros(len(ids) + 1, dtype=np.uint64)
    np.cumsum(ids * powers(_BASE, len(ids)), out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * powers(_INVERSE, n))


def scratch_path(df_or_spark, name: str) -> str:
    """A fresh folder below the folder that the whole cluster shares."""
    spark = getattr(df_or_spark, "sparkSession", df_or_spark)
    workers_can_import_package(spark)
    return f"{shared_root(spark)}/ledgerlint-llm/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Writes a table to the shared folder and reads it back, which cuts its lineage: a lost
    executor then costs a read, not the work before it."""
    path = scratch_path(df, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
