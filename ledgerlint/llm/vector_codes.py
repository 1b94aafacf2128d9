"""Short codes for embedding vectors: each part of a vector is named by its nearest codebook entry.

Vectors are cut into equal parts, and every part position has a small codebook that is fitted in a few
rounds of assigning and averaging. All arithmetic is on integers, so results don't depend on how rows are
spread over tasks. The nearest entry is found by equal-average search: entries are sorted by the sum of
their components and tried outward from the part's own sum. Since the squared distance is at least the
squared gap between the sums over the number of components, the search ends once that bound is strictly
greater than the best distance.

Each round is one pass over the vectors. Tasks send one sum per codebook component, so what is shuffled
and collected depends on the codebooks' size alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.llm.text import written
from ledgerlint.sources.exports import workers_can_import_package
from ledgerlint.sources.tables import read_table

PARTS = 8
ENTRIES = 16
ROUNDS = 6

# Components are counted in steps of 1/4096.
STEPS = 4096

# Sums of one part's components stay below this, so that squared gaps fit 64 bits.
LARGEST_SUM = 1 << 30

_NO_GAP = 3 << 30  # farther than any entry
_FARTHEST = 1 << 62


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of each part's nearest entry, the lower one of equally near ones, and the squared distance."""
    width = parts.shape[1]
    sums = entries.sum(axis=1)
    order = np.argsort(sums, kind="stable")
    sums = sums[order]
    own = parts.sum(axis=1)
    above = np.searchsorted(sums, own)
    below = above - 1
    best = np.full(len(parts), _FARTHEST // width)
    index = np.full(len(parts), len(entries))
    rows = np.arange(len(parts))
    while len(rows):
        low, high = below[rows], above[rows]
        down = np.where(low >= 0, own[rows] - sums[np.maximum(low, 0)], _NO_GAP)
        up = np.where(high < len(sums), sums[np.minimum(high, len(sums) - 1)] - own[rows], _NO_GAP)
        near = np.minimum(down, up)
        open_ = (near < _NO_GAP) & (near * near <= width * best[rows])
        rows, low, high, upward = rows[open_], low[open_], high[open_], (up < down)[open_]
        tried = order[np.where(upward, high, low)]
        distance = np.square(parts[rows] - entries[tried]).sum(axis=1)
        better = (distance < best[rows]) | ((distance == best[rows]) & (tried < index[rows]))
        best[rows[better]] = distance[better]
        index[rows[better]] = tried[better]
        above[rows[upward]] += 1
        below[rows[~upward]] -= 1
    return index, best


def _steps(vectors: pa.Array, parts: int) -> np.ndarray:
    """The integer components of equally long vectors, as (vector, part, position)."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    width = len(values) // max(len(vectors) * parts, 1)
    scaled = np.floor(values * STEPS)
    if len(scaled) and np.abs(scaled).max() * width >= LARGEST_SUM:
        raise ValueError(f"a vector component is too large to be coded (limit {LARGEST_SUM / STEPS / width})")
    return scaled.astype(np.int64).reshape(len(vectors), parts, width)


def _partial_sums(codebooks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per task: how many parts each entry is nearest to, and their sum by component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = codebooks.shape
        counts = np.zeros((parts, entries), np.int64)
        sums = np.zeros((parts, entries, width), np.int64)
        for batch in batches:
            steps = _steps(batch.column("vector"), parts)
            for p in range(parts):
                index, _ = nearest(steps[:, p], codebooks[p])
                counts[p] += np.bincount(index, minlength=entries)
                np.add.at(sums[p], index, steps[:, p])
        used = np.repeat(counts.ravel(), width)
        places = np.flatnonzero(used)
        yield pa.RecordBatch.from_arrays(
            [pa.array(places), pa.array(used[places]), pa.array(sums.ravel()[places])], ["place", "n", "total"]
        )

    return run


def _coded(codebooks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = _steps(batch.column("vector"), len(codebooks))
            found = [nearest(steps[:, p], codebooks[p]) for p in range(len(codebooks))]
            digits = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            error = sum(distance for _, distance in found)
            codes = [row.tobytes().hex() for row in digits]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(codes, pa.string()), pa.array(error, pa.int64())], ["id", "label", "code", "error"]
            )

    return run


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str, label_column: str) -> DataFrame:
    """id, label and vector of the rows whose vector holds only finite numbers."""
    rows = vectors.select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.col(vector_column).cast("array<double>").alias("vector")
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.filter(finite & (F.size("vector") > 0))


def compress_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    *,
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
) -> tuple[DataFrame, np.ndarray]:
    """The code of every vector (id, label, code, error) and the codebooks (part, entry, position).

    A code has two hex digits for each part; ``error`` is the squared distance to the coded vector, in
    steps. Codebooks start from the vectors with the smallest ids; at most 256 entries. Vectors that are
    null or empty or hold a null or non-finite component have no code. All others must have one length,
    a multiple of ``parts``. Repeated rows all count. A table without vectors gives no rows and codebooks
    without entries. Other columns are not read.
    """
    workers_can_import_package(vectors.sparkSession)
    usable = usable_vectors(vectors, id_column, vector_column, label_column)
    first = usable.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).select("vector").collect()
    lengths = {len(row["vector"]) for row in first} or {parts}
    if len(lengths) > 1 or min(lengths) % parts:
        raise ValueError(f"vectors must have one length, a multiple of {parts}; found {sorted(lengths)}")
    length = min(lengths)
    usable = usable.withColumn(
        "vector", F.when(F.size("vector") == length, F.col("vector")).otherwise(F.raise_error(F.lit(f"a vector has not {length} components")))
    )
    start = _steps(pa.array([row["vector"] for row in first], pa.list_(pa.float64())), parts)
    codebooks = np.ascontiguousarray(start.transpose(1, 0, 2)).reshape(parts, len(first), length // parts)
    if first:
        for _ in range(rounds):
            sums = usable.select("vector").mapInArrow(_partial_sums(codebooks), "place long, n long, total long")
            new = codebooks.copy().reshape(-1)
            for place, n, total in sums.groupBy("place").agg(F.sum("n"), F.sum("total")).collect():
                new[place] = total // n
            codebooks = new.reshape(codebooks.shape)
    label_type = usable.schema["label"].dataType.simpleString()
    id_type = usable.schema["id"].dataType.simpleString()
    return usable.mapInArrow(_coded(codebooks), f"id {id_type}, label {label_type}, code string, error long"), codebooks


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal text, comma-joined by part, entry and position."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The code and error of every embedding, with the summed error of its label."""
    coded, codebooks = compress_vectors(read_table(spark, sf_dir, "embeddings"))
    coded = written(coded, "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label")), "left").select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256")
    )
