"""Language-model scores by context-tree weighting over bytes, beside a word-frequency baseline.

A byte is eight yes-or-no decisions. For each decision a tree of contexts, the bytes before it, keeps
how often it went either way; every node's Krichevsky-Trofimov estimate is mixed with what its longer
contexts say, weighted by how well each would have coded the training text. The tree is never in one
place: contexts that end in the same three bytes form a subtree, and tasks sum up whole subtrees. What
lies above these is summed up decision by decision, and the mixture is then carried back down to them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.llm.text import hashed_words, slices, written
from ledgerlint.sources.exports import workers_can_import_package
from ledgerlint.sources.tables import read_table

DEPTH = 5

# Bytes that the contexts of a subtree share. There are at most 2**24 subtrees, so what lies above them
# stays bounded for each decision, however large the corpus is.
SHARED_BYTES = 3

# Contexts with their next byte that a task sums up at once, on average.
TASK_CONTEXTS = 1 << 19

GROUP_BYTES = 16 << 20


def _log_gamma(x: np.ndarray) -> np.ndarray:
    shift = np.log(x) + np.log(x + 1) + np.log(x + 2) + np.log(x + 3) + np.log(x + 4) + np.log(x + 5)
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) - shift


def decisions(keys: np.ndarray, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The eight decisions of each key's last byte: an order of the keys, their nodes in it, and which way they went.

    A node is named by the bits decided before and the context, latest byte first, so that the node of a
    context without its oldest byte is the name without its last byte.
    """
    symbols, context = keys & np.uint64(255), np.zeros(len(keys), np.uint64)
    for i in range(1, depth + 1):
        context = (context << np.uint64(8)) | ((keys >> np.uint64(8 * i)) & np.uint64(255))
    for bit in range(8):
        nodes = ((np.uint64(1 << bit) | (symbols >> np.uint64(8 - bit))) << np.uint64(8 * depth)) | context
        order = np.argsort(nodes)
        yield order, nodes[order], ((symbols[order] >> np.uint64(7 - bit)) & np.uint64(1)).astype(bool)


def climb(nodes: np.ndarray, sums: list[np.ndarray], levels: int, deepest: bool) -> tuple[np.ndarray, list[np.ndarray], list]:
    """Sums sorted nodes up to contexts that are shorter by a byte on each level.

    ``sums``: how often a node's decision went to 0 and to 1, and the log of the probability that the node
    gives to all of them. With ``deepest`` the first level has the full contexts. Returns the nodes of the
    last level with their sums, and for ``descend`` each level's places, own weights and estimates.
    """
    passed = []
    for level in range(levels):
        longest = deepest and level == 0
        nodes = nodes if longest else nodes >> np.uint64(8)
        new = np.append(True, nodes[1:] != nodes[:-1])
        first = np.flatnonzero(new)
        nodes, (n0, n1, below) = nodes[first], (np.add.reduceat(x, first) for x in sums)
        estimate = _log_gamma(n0 + 0.5) + _log_gamma(n1 + 0.5) - _log_gamma(n0 + n1 + 1) - math.log(math.pi)
        both = estimate if longest else np.logaddexp(estimate, below) - math.log(2)
        own = np.ones(len(nodes)) if longest else np.exp(estimate - math.log(2) - both)
        passed.append((np.cumsum(new) - 1, own, (n1 + 0.5) / (n0 + n1 + 1)))
        sums = [n0, n1, both]
    return nodes, sums, passed


def descend(passed: list, so_far: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Carries the chance of a 1, and the weight left to longer contexts, from the last level of ``climb`` to its first nodes."""
    for where, own, chance in reversed(passed):
        so_far, rest = (so_far + rest * own * chance)[where], (rest * (1 - own))[where]
    return so_far, rest


def byte_logs(contexts: DataFrame, depth: int) -> DataFrame:
    """log10 of the probability of each key's last byte after its others, by a tree of all keys.

    ``contexts`` has each key once, as made by ``context_keys``, and its count ``n`` in the training text.
    Keys with a count of 0 teach nothing. Returns key and log.
    """
    shared = min(SHARED_BYTES, depth)
    tasks = max(1, math.ceil(contexts.count() / TASK_CONTEXTS))
    ending = F.shiftright("key", 8).bitwiseAND(F.lit((1 << (8 * shared)) - 1))
    dealt = contexts.select(F.pmod(F.xxhash64(ending), F.lit(tasks)).alias("task"), "key", F.col("n").cast("double").alias("n"))

    def subtrees(table: pa.Table) -> Iterator[tuple]:
        keys, n = table["key"].to_numpy().view(np.uint64), table["n"].to_numpy()
        for order, nodes, went in decisions(keys, depth):
            sums = [np.where(went, 0, n[order]), np.where(went, n[order], 0), np.zeros(len(n))]
            yield order, went, *climb(nodes, sums, depth - shared + 1, deepest=True)

    def summed(table: pa.Table) -> pa.Table:
        found = [(nodes, *sums) for _, _, nodes, sums, _ in subtrees(table)]
        nodes, n0, n1, log = (np.concatenate(x) for x in zip(*found, strict=True))
        task = np.full(len(nodes), table["task"][0].as_py())
        decided = (nodes >> np.uint64(8 * shared)).view(np.int64)
        return pa.table({"task": task, "decided": decided, "node": nodes.view(np.int64), "n0": n0, "n1": n1, "log": log})

    def mixed(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        roots, _, passed = climb(table["node"].to_numpy().view(np.uint64), [table[c].to_numpy() for c in ("n0", "n1", "log")], shared, deepest=False)
        so_far, rest = descend(passed, np.zeros(len(roots)), np.ones(len(roots)))
        return pa.table({"task": table["task"], "node": table["node"], "so_far": so_far, "rest": rest})

    def finished(table: pa.Table, above: pa.Table) -> pa.Table:
        above = above.sort_by("node")
        known, so_far, rest = (above[c].to_numpy() for c in ("node", "so_far", "rest"))
        logs = np.zeros(table.num_rows)
        for order, went, nodes, _, passed in subtrees(table):
            at = np.searchsorted(known, nodes.view(np.int64))
            chance, _ = descend(passed, so_far[at], rest[at])
            logs[order] += np.log10(np.where(went, chance, 1 - chance))
        return pa.table({"key": table["key"], "log": logs.astype(np.float32)})

    layout = "task bigint, decided bigint, node bigint, n0 double, n1 double, log double"
    above = dealt.groupBy("task").applyInArrow(summed, layout)
    above = above.groupBy("decided").applyInArrow(mixed, "task bigint, node bigint, so_far double, rest double")
    return dealt.groupBy("task").cogroup(above.groupBy("task")).applyInArrow(finished, "key bigint, log float")


def context_keys(texts: list[str], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the plain texts with the ``depth`` bytes before it, and the bounds of the texts.

    The plain text has A-Z in lower case, one space between words and a new line at its end.
    """
    pad = b"\n" * depth
    plain = [pad + b" ".join(t.encode().lower().split()) + b"\n" for t in texts]
    raw = np.frombuffer(b"".join(plain), dtype=np.uint8)
    lengths = np.array([len(p) for p in plain])
    keys = np.zeros(max(0, len(raw) - depth), dtype=np.uint64)
    for i in range(depth + 1):
        keys = (keys << np.uint64(8)) | raw[i : len(raw) - depth + i]
    inside = np.ones(len(keys), dtype=bool)
    ends = np.cumsum(lengths)[:-1]
    inside[(ends[:, None] - np.arange(1, depth + 1)).ravel()] = False  # keys that run into the next text
    return keys[inside], np.append(0, np.cumsum(lengths - depth))


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, where = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(where, np.concatenate(counts), len(found)).astype(np.int64)


def score_documents(documents: DataFrame, held_out: str, depth: int = DEPTH) -> DataFrame:
    """Scores every document by a model of those whose ``held_out`` is false.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens met in training),
    train_tokens, base_score (add-one word frequencies) and score (context tree), both as log10 of the
    text's probability. Null and empty texts are one end. Only doc_id, text and ``held_out`` are
    read; a null ``held_out`` counts as false. With no training text each byte costs eight bits.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, math.ceil(size / GROUP_BYTES))
    texts = documents.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col(held_out), F.lit(False)).alias("held_out"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).alias("part"),
    ).repartition("part")

    def counted(table: pa.Table) -> pa.Table:
        words, word_counts, keys, key_counts = [np.zeros(0, np.uint64)], [np.zeros(0)], [np.zeros(0, np.uint64)], [np.zeros(0)]
        for batch in table.to_batches():
            for some in slices(batch):
                found, use = hashed_words(some["text"], lower=True), ~some["held_out"].to_numpy(zero_copy_only=False)
                weight = np.repeat(use, np.diff(found.bounds)).astype(float)
                ids, where = np.unique(found.ids, return_inverse=True)
                words.append(ids)
                word_counts.append(np.bincount(where, weight, len(ids)))
                found, bounds = context_keys(some["text"].to_pylist(), depth)
                ids, where = np.unique(found, return_inverse=True)
                keys.append(ids)
                key_counts.append(np.bincount(where, np.repeat(use, np.diff(bounds)).astype(float), len(ids)))
        words, word_counts = _summed(words, word_counts)
        keys, key_counts = _summed(keys, key_counts)
        part = np.full(len(words) + len(keys), table["part"][0].as_py())
        is_word = np.arange(len(part)) < len(words)
        return pa.table(
            {
                "part": part,
                "is_word": is_word,
                "key": np.concatenate([words, keys]).view(np.int64),
                "n": np.concatenate([word_counts, key_counts]),
            }
        )

    workers_can_import_package(texts.sparkSession)
    counts = written(texts.groupBy("part").applyInArrow(counted, "part bigint, is_word boolean, key bigint, n bigint"), "counts")
    totals = written(counts.filter("is_word").groupBy("key").agg(F.sum("n").alias("n")), "words")
    n_words, distinct = totals.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    ends = texts.filter("not held_out").count()
    n_tokens, distinct = n_words + ends, distinct + (ends > 0)

    contexts = written(counts.filter("not is_word").groupBy("key").agg(F.sum("n").alias("n")), "contexts")
    logs = written(byte_logs(contexts, depth), "byte-logs")

    def scored(table: pa.Table, known: pa.Table) -> pa.Table:
        tables = []
        for is_word in (True, False):
            some = known.filter(pc.equal(known["is_word"], is_word))
            order = np.argsort(some["key"].to_numpy().view(np.uint64))
            tables.append((some["key"].to_numpy().view(np.uint64)[order], some["value"].to_numpy()[order]))
        (keys, seen), (contexts, logs) = tables
        norm = math.log10(n_tokens + distinct + 1)
        out = []
        for batch in table.to_batches():
            for some in slices(batch):
                found = hashed_words(some["text"], lower=True)
                count = seen[np.searchsorted(keys, found.ids)] if len(keys) else np.zeros(0)
                sums = lambda x, b: np.diff(np.append(0.0, np.cumsum(x, dtype=float))[b])
                found_contexts, bounds = context_keys(some["text"].to_pylist(), depth)
                ids, where = np.unique(found_contexts, return_inverse=True)
                out.append(
                    pa.table(
                        {
                            "doc_id": some["doc_id"],
                            "held_out": some["held_out"],
                            "n_tokens": np.diff(found.bounds) + 1,
                            "n_known": (sums(count > 0, found.bounds) + (ends > 0)).astype(np.int64),
                            "train_tokens": np.full(some.num_rows, n_tokens),
                            "base_score": sums(np.log10(count + 1) - norm, found.bounds) + math.log10(ends + 1) - norm,
                            "score": sums(logs[np.searchsorted(contexts, ids)][where], bounds),
                        }
                    )
                )
        return pa.concat_tables(out) if out else pa.table({k: pa.array([], t) for k, t in _SCORES.items()})

    values = totals.select(F.lit(True).alias("is_word"), "key", F.col("n").alias("value"))
    values = values.unionByName(logs.select(F.lit(False).alias("is_word"), "key", F.col("log").cast("double").alias("value")))
    known = counts.select("part", "is_word", "key").join(values, ["is_word", "key"])
    layout = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return texts.groupBy("part").cogroup(known.groupBy("part")).applyInArrow(scored, layout)


_SCORES = {
    "doc_id": pa.int64(),
    "held_out": pa.bool_(),
    "n_tokens": pa.int64(),
    "n_known": pa.int64(),
    "train_tokens": pa.int64(),
    "base_score": pa.float64(),
    "score": pa.float64(),
}


def held_out_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Both scores of every document; a seventh of the documents, by a checksum of the id, is held out."""
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % 7
    return score_documents(read_table(spark, sf_dir, "documents").withColumn("held_out", fold == 2), "held_out")
