"""Packing documents into fixed-length training sequences by length patterns.

Sequences are planned on the histogram of piece lengths, which has as many bins as a sequence has
tokens, however large the corpus. Patterns of up to three lengths that fill a sequence exactly get
repeat counts by non-negative least squares; the counts are rounded, and what is left is packed
best fit first. The plan is a list of rank intervals per length, so each piece finds its place from
its length and its rank among pieces of that length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlint.llm.text import slices, written
from ledgerlint.llm.tokens import encoder, tokenizer_file
from ledgerlint.sources.exports import workers_can_import_package
from ledgerlint.sources.tables import read_table

SEQUENCE_TOKENS = 1024

# Shares of the fitted repeat counts that are tried; the plan with the fewest sequences wins.
PARTS = (1.0, 0.75, 0.5, 0.25)

_RANKS = 1 << 44


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The ids of every document with ``end_id`` appended, cut only where they exceed ``capacity``.

    One row per piece: doc_id, piece, start (ids of the document before it), length and ids
    (little-endian unsigned 32-bit); all pieces of a document but the first are full. ``task`` and
    ``nth`` number the pieces of each length. A null text is empty and gives the end id alone; an
    empty table gives no rows. Other columns are not read. The table is written, not recomputed.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for some in slices(batch):
                texts = some["text"].fill_null("")
                out = []
                for doc, ids in zip(some["doc_id"].to_pylist(), encoder(tokenizer).encode(texts), strict=True):
                    ids += end
                    start, stop = 0, (len(ids) // 4 - 1) % capacity + 1
                    for piece in range((len(ids) // 4 - 1) // capacity + 1):
                        n = stop - start
                        out.append((doc, piece, start, n, ids[4 * start : 4 * stop], task, seen[n]))
                        seen[n] += 1
                        start, stop = stop, stop + capacity
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64())
                names = ("doc_id", "piece", "start", "length", "ids", "task", "nth")
                columns = [pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names)

    workers_can_import_package(documents.sparkSession)
    layout = "doc_id bigint, piece int, start bigint, length bigint, ids binary, task int, nth bigint"
    return written(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, layout), "pieces")


def _patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """All ways to fill a sequence exactly with two or three of the lengths; 0 means none."""
    has = np.zeros(capacity + 1, dtype=bool)
    has[lengths] = True
    has[0] = True
    a, b = np.meshgrid(lengths, np.append(lengths, 0), indexing="ij")
    c = capacity - a - b
    found = (a >= b) & (b >= c) & (c >= 0) & has[np.maximum(c, 0)] & (b > 0)
    return np.stack([a[found], b[found], c[found]], axis=1)


def _repeat_counts(patterns: np.ndarray, demand: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative least squares by accelerated projected gradients: how often to use each pattern
    so that together they hold each length as often as it occurs."""
    x = momentum = np.zeros(len(patterns))
    per_length = np.bincount(patterns.ravel(), minlength=len(demand))[1:]
    rate, t = 1 / (3 * max(1, per_length.max(initial=1))), 1.0
    for _ in range(steps):
        held = np.bincount(patterns.ravel(), np.repeat(momentum, 3), minlength=len(demand))
        error = held - demand
        error[0] = 0
        new = np.maximum(0, momentum - rate * error[patterns].sum(axis=1))
        t, last = (1 + (1 + 4 * t * t) ** 0.5) / 2, t
        momentum, x = new + (last - 1) / t * (new - x), new
    return x


def plan_sequences(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """How to pack pieces of the given lengths: (lengths in one sequence, number of such sequences)."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in histogram.items():
        left[length] = n
    full = [((capacity,), int(left[capacity]))]
    left[capacity] = 0
    patterns = _patterns(np.flatnonzero(left), capacity)
    counts = _repeat_counts(patterns, left.astype(float))
    # Where long pieces are many, patterns spend the short ones too freely; then a part of them is better.
    plans = [_rounded(patterns, np.rint(part * counts).astype(np.int64), left.copy()) for part in PARTS]
    return [(lengths, n) for lengths, n in full + min(plans, key=lambda plan: sum(n for _, n in plan)) if n]


def _rounded(patterns: np.ndarray, counts: np.ndarray, left: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Uses whole numbers of each pattern, as far as there are pieces, and packs the rest best fit first."""
    plan = []
    for i in np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]:
        lengths = Counter(int(x) for x in patterns[i] if x)
        n = min(int(counts[i]), *(int(left[x]) // k for x, k in lengths.items()))
        if n > 0:
            plan.append((tuple(lengths.elements()), n))
            for x, k in lengths.items():
                left[x] -= n * k
    return plan + _best_fit(left, len(left) - 1)


def _best_fit(left: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Longest first, each into the fullest open sequence with room, many equal ones at a time."""
    room: list[list[tuple[tuple[int, ...], int]]] = [[] for _ in range(capacity + 1)]
    for length in range(capacity, 0, -1):
        n, space = int(left[length]), length
        while n:
            while space <= capacity and not room[space]:
                space += 1
            if space > capacity:  # new sequences, each as full of this length as it gets
                each = min(n, capacity // length)
                lengths, use = (length,) * each, n // each
                n -= use * each
                room[capacity - each * length].append((lengths, use))
                space = length
                continue
            lengths, have = room[space].pop()
            use = min(n, have)
            if have > use:
                room[space].append((lengths, have - use))
            room[space - length].append((lengths + (length,), use))
            n -= use
    return [x for some in room for x in some]


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` (tokens before the piece in its sequence).

    ``pieces`` needs length, task and nth as ``token_pieces`` gives them; its other columns are kept.
    """
    counts = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    used, rows, sequence = Counter(), [], 0
    for lengths, n in plan_sequences(histogram, capacity):
        offset = 0
        for length in lengths:
            rows.append((length * _RANKS + used[length], sequence, offset))
            used[length] += n
            offset += length
        sequence += n
    firsts, sequences, offsets = np.array(sorted(rows) or [(0, 0, 0)], dtype=np.int64).T

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        key = length.to_numpy() * _RANKS + rank.to_numpy()
        i = np.searchsorted(firsts, key, side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[i] + key - firsts[i], "offset": offsets[i]})

    placed = pieces.join(ranks, ["task", "length"]).withColumn("at", place("length", F.col("nth") + F.col("before")))
    return placed.select(*(c for c in pieces.columns if c not in ("task", "nth")), "at.sequence_id", "at.offset")


def packed_sequences(documents: DataFrame, tokenizer: str, end_id: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The token pieces of all documents with their ids and their places in sequences."""
    return place_pieces(token_pieces(documents, tokenizer, end_id, capacity), capacity)


def sequence_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    documents = read_table(spark, sf_dir, "documents")
    pieces = token_pieces(documents, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    checked = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return place_pieces(checked).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
