"""Removing passages that another document already holds, from the suffix tree of all texts.

Every word starts a suffix. A repeated passage of ``length`` words is an inner node at that depth of
the suffixes' tree, and the node's smallest document is the one that keeps it. The tree is cut by
prefixes and only grows where texts repeat: first at the depth of a short run of words that every
passage must hold, its rarest by hash; only suffixes below a run that two documents share are followed
down to the full depth. Nodes are grouped by a hash of their path, so a passage that a third of all
documents hold is combined before it moves, and no node needs a task's memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.llm.text import Words, hashed_words, mix, runs_hash, slices, written
from ledgerlint.sources.exports import workers_can_import_package
from ledgerlint.sources.tables import read_table

PASSAGE_WORDS = 50

_RUN = 8


def _passage_runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where passages start, the document of each, and the run of words that leads to it."""
    lowest, width = runs_hash(words.ids, _RUN), 1
    need = length - _RUN + 1
    while width < need:  # minima of ever wider stretches
        step = min(width, need - width)
        lowest = np.minimum(lowest[:-step], lowest[step:]) if len(lowest) > step else lowest[:0]
        width += step
    doc = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    starts = np.flatnonzero(doc[: len(lowest)] == doc[length - 1 :]) if len(lowest) else np.zeros(0, np.int64)
    return starts, doc[starts], lowest[starts].view(np.int64)


def _lists(values: np.ndarray, owner: np.ndarray, n: int) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32()), pa.array(values))


def _kept(text: str, covered: np.ndarray | None = None) -> tuple[int, str, str]:
    words = text.encode().split()
    if covered is not None:
        words = [w for w, gone in zip(words, covered, strict=True) if not gone]
    kept = b" ".join(words)
    return len(words), hashlib.sha256(kept).hexdigest(), kept.decode()


def remove_repeats(documents: DataFrame, length: int = PASSAGE_WORDS) -> DataFrame:
    """For each document what is left once passages of ``length`` words that start in a document with
    a smaller doc_id are taken out.

    Returns doc_id, n_words, n_removed, kept_sha256 and ``kept``, the words that stay, joined by one
    space; ``kept`` is null where nothing was removed. Passages are found in the texts as given. A null
    text has no words; rows without a doc_id stay whole and take nothing from others. Only doc_id and
    text are read.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch):
                words = hashed_words(some["text"])
                whole = [_kept(t)[:2] for t in some["text"].to_pylist()]
                _, doc, runs = _passage_runs(words, length)
                new = np.append(True, (runs[1:] != runs[:-1]) | (doc[1:] != doc[:-1]))[: len(runs)]
                columns = [some["doc_id"], pa.array([n for n, _ in whole], pa.int64()), pa.array([h for _, h in whole])]
                yield pa.RecordBatch.from_arrays(
                    [*columns, _lists(runs[new], doc[new], len(whole))], ["doc_id", "n_words", "content", "runs"]
                )

    workers_can_import_package(texts.sparkSession)
    rows = written(texts.mapInArrow(measured, "doc_id bigint, n_words bigint, content string, runs array<bigint>"), "runs")
    first = written(rows.filter("doc_id is not null").groupBy("content").agg(F.min("doc_id").alias("doc_id")), "first-copies")
    own_runs = rows.join(first, ["content", "doc_id"]).select("doc_id", "content", F.explode(F.array_distinct("runs")).alias("run"))
    own_runs = written(own_runs, "own-runs")
    shared = own_runs.groupBy("run").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high")
    followed = own_runs.join(shared.select("run"), "run").groupBy("doc_id", "content").agg(F.collect_set("run").alias("runs"))
    same_text = F.sha2(F.array_join(F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""), " "), 256) == F.col("content")
    candidates = written(texts.join(followed, "doc_id").filter(same_text), "repeating-texts")

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch):
                words = hashed_words(some["text"])
                starts, doc, runs = _passage_runs(words, length)
                known = some["runs"].flatten().to_numpy()
                known_doc = np.repeat(np.arange(some.num_rows), some["runs"].value_lengths().to_numpy())
                name = lambda r, d: mix(r.view(np.uint64)) + d.astype(np.uint64)
                follow = np.isin(name(runs, doc), name(known, known_doc))
                starts, doc = starts[follow], doc[follow]
                place = pa.array(starts - words.bounds[doc])
                paths = pa.array(runs_hash(words.ids, length)[starts].view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [paths, some["doc_id"].take(pa.array(doc)), some["content"].take(pa.array(doc)), place],
                    ["path", "doc_id", "content", "start"],
                )

    suffixes = candidates.mapInArrow(nodes, "path bigint, doc_id bigint, content string, start bigint")
    suffixes = suffixes.select("path", "doc_id", F.xxhash64("content").alias("content"), "start")
    deep = suffixes.groupBy("path").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high")
    gone = suffixes.join(deep.select("path", "low"), "path").filter("low < doc_id")
    gone = gone.groupBy("doc_id", F.col("content").alias("hash")).agg(F.collect_list("start").alias("starts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, starts in zip(batch["text"].to_pylist(), batch["starts"], strict=True):
                edges = np.zeros(len(text.encode().split()) + 1, dtype=np.int64)
                at = starts.values.to_numpy()
                np.add.at(edges, at, 1)
                np.add.at(edges, at + length, -1)
                out.append(_kept(text, np.cumsum(edges[:-1]) > 0))
            left = [pa.array([x[i] for x in out], k) for i, k in enumerate((pa.int64(), pa.string(), pa.string()))]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["content"], *left], ["doc_id", "content", "n_kept", "kept_sha256", "kept"]
            )

    touched = candidates.withColumn("hash", F.xxhash64("content")).join(gone, ["doc_id", "hash"])
    touched = touched.select("doc_id", "content", "text", "starts").mapInArrow(
        cut, "doc_id bigint, content string, n_kept bigint, kept_sha256 string, kept string"
    )
    copies = rows.drop("runs").join(first.withColumnRenamed("doc_id", "first"), "content", "left")
    copy = (F.col("first") < F.col("doc_id")) & (F.col("n_words") >= length)
    all_rows = copies.join(touched.distinct(), ["doc_id", "content"], "left")
    empty = hashlib.sha256(b"").hexdigest()
    return all_rows.select(
        "doc_id",
        "n_words",
        F.when(copy, F.col("n_words")).otherwise(F.coalesce(F.col("n_words") - F.col("n_kept"), F.lit(0))).alias("n_removed"),
        F.when(copy, F.lit(empty)).otherwise(F.coalesce("kept_sha256", "content")).alias("kept_sha256"),
        F.when(copy, F.lit("")).otherwise(F.col("kept")).alias("kept"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document how many words repeat a passage of an earlier one, and a digest of the rest."""
    found = remove_repeats(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256")
