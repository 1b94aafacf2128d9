"""How quality filters interact: what each removes, alone and after others, in every order.

Each document gets a mask of the filters that it fails, and counters of documents by mask answer every
question about any order. Four filters look at the text alone. The fifth removes a text that a document
with a smaller id also has, which a stream can't know when it reads the document: a smaller id may still
come. Files are therefore read in micro-batches, and a keyed state holds the smallest id of every text.
When a smaller one arrives, the mask counted earlier is taken back and the right one added. Counters only
ever add up, so the stream appends changes, and a stopped run goes on from its checkpoint.

Texts are held in groups by hash, because a Python call for each single text would cost more than the
work. Before the shuffle each task adds up equal texts, so a text that fills a third of the corpus reaches
its group as a few rows.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.llm.text import SEPARATORS, scratch_path
from ledgerlint.sources.exports import workers_can_import_package
from ledgerlint.sources.tables import read_table, table_path

# The filters, and the conditions on which a document fails them:
#   A  under 100 words
#   B  under 80 distinct words for every 100 words
#   C  over 10 capital letters A-Z for every 100 characters
#   D  holds one of the symbols #$%&*|
#   E  a document with a smaller id has the same text
FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")

# Micro-batches that the files are spread over.
BATCHES = 4

# Documents whose texts share one state; about 60 bytes each.
TEXTS_IN_GROUP = 50_000

_GROUP = ["part", "good", "toxic", "mask"]
_TEXT = ["text_hash", "text_check"]
_CHANGES = "part string, good boolean, toxic boolean, mask int, n long"
_ROWS = f"state_group int, text_hash long, text_check int, doc_id long, {_CHANGES}, n_first long"


def marked_documents(documents: DataFrame) -> DataFrame:
    """text_hash, text_check, doc_id, part and mask of the failed filters A to D of each document."""
    whole = documents.select(F.coalesce("text", F.lit("")).alias("text"), F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"))
    split = whole.withColumn("words", F.array_remove(F.split("text", SEPARATORS), ""))
    counted = split.withColumn("counts", F.struct(F.size("words").alias("all"), F.size(F.array_distinct("words")).alias("different")))
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    fails = [
        F.col("counts.all") < 100,
        100 * F.col("counts.different") < 80 * F.col("counts.all"),
        100 * capitals > 10 * F.length("text"),
        F.col("text").rlike("[#$%&*|]"),
    ]
    mask = sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(fails)), F.lit(0))
    return counted.select(F.xxhash64("text").alias("text_hash"), F.hash("text").alias("text_check"), "doc_id", "part", mask.alias("mask"))


def with_labels(marked: DataFrame, labels: DataFrame) -> DataFrame:
    """Adds good and toxic; a document counts as such if any of its labels says 1."""
    known = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    return marked.join(known, F.col("doc_id") == F.col("labelled"), "left").select(
        *marked.columns, *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic"))
    )


def _summed(rows: pd.DataFrame, keys: list[str], values: list[str]) -> pd.DataFrame:
    return rows.groupby(keys, dropna=False, as_index=False, sort=False)[values].sum()


def _equal_texts_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the documents of equal text and labels; only those with the smallest id keep it."""
    for batch in batches:
        rows = batch.to_pandas()
        first = rows["doc_id"] == rows.groupby(_TEXT, dropna=False)["doc_id"].transform("min")
        rows["n"], rows["n_first"] = 1, first.astype("int64")
        rows["doc_id"] = rows.groupby(_TEXT, dropna=False)["doc_id"].transform("min")
        keys = ["state_group", *_TEXT, "doc_id", *_GROUP]
        yield pa.RecordBatch.from_pandas(_summed(rows, keys, ["n", "n_first"])[_columns(_ROWS)], schema=_arrow(_ROWS), preserve_index=False)


def _columns(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def _arrow(schema: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, schema.split(", "))])


_FIRST = [*_TEXT, "doc_id", *_GROUP, "n_first"]


def _changes(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Updates the smallest id of each text of a group and yields what that changes in the counters."""
    new = pd.concat(list(batches), ignore_index=True)
    before = pd.DataFrame(columns=_FIRST).astype(new[_FIRST].dtypes)
    if state.exists:
        with pa.ipc.open_stream(bytes(state.get[0])) as stored:
            before = stored.read_pandas()
    both = pd.concat([before, new[new["n_first"] > 0][_FIRST]], ignore_index=True)
    both = both[both["doc_id"] == both.groupby(_TEXT)["doc_id"].transform("min")]
    after = _summed(both, _FIRST[:-1], ["n_first"])
    table = pa.Table.from_pandas(after, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as out:
        out.write_table(table)
    state.update((sink.getvalue().to_pybytes(),))

    # Every document first counts as a repeat; those with the smallest id are then moved to their own mask.
    moves = [new[[*_GROUP, "n"]].assign(mask=new["mask"] | REPEATED)]
    for rows, sign in ((after, 1), (before, -1)):
        moved = rows[[*_GROUP, "n_first"]].rename(columns={"n_first": "n"})
        moves += [moved.assign(n=sign * moved["n"]), moved.assign(n=-sign * moved["n"], mask=moved["mask"] | REPEATED)]
    changed = _summed(pd.concat(moves, ignore_index=True), _GROUP, ["n"])
    yield changed[changed["n"] != 0]


def count_masks(documents: str, labels: DataFrame, folder: str, groups: int, batches: int = BATCHES) -> DataFrame:
    """Documents by part (their ``lang``), labels and mask of failed filters: part, good, toxic, mask, n.

    ``documents`` is the path of a Parquet table with doc_id, text and lang; ``labels`` has doc_id, quality
    and toxic. ``folder`` keeps the stream's checkpoint and counters; a run with the folder of a stopped one
    goes on from there, and needs the same number of ``groups`` that texts are held in. Null texts are empty
    and a null lang is ''. A document without an id repeats no other. Rows that repeat the smallest id of a
    text all count as its first. An empty table gives no rows; other columns are not read.
    """
    spark = labels.sparkSession
    workers_can_import_package(spark)
    table = spark.read.parquet(documents)
    # A pattern as path, because a stream reads single files only by one. No file is too old to be read.
    at = documents.rstrip("/")
    arriving = (
        spark.readStream.schema(table.select("doc_id", "text", "lang").schema)
        .options(maxFilesPerTrigger=max(1, math.ceil(len(table.inputFiles()) / batches)), maxFileAge="36500d")
        .parquet(f"{at[:-1]}[{at[-1]}]")
    )
    marked = with_labels(marked_documents(arriving.filter("doc_id IS NOT NULL")), labels)
    changes = (
        marked.withColumn("state_group", F.pmod("text_hash", F.lit(groups)).cast("int"))
        .select("state_group", *_TEXT, "doc_id", *_GROUP)
        .mapInArrow(_equal_texts_once, _ROWS)
        .groupBy("state_group")
        .applyInPandasWithState(_changes, _CHANGES, "texts binary", "append", "NoTimeout")
    )
    stream = (
        changes.writeStream.format("parquet")
        .option("path", f"{folder}/changes")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    stream.awaitTermination()
    unnamed = with_labels(marked_documents(table.filter("doc_id IS NULL")), labels).select(*_GROUP, F.lit(1).cast("long").alias("n"))
    counted = spark.read.schema(_CHANGES).parquet(f"{folder}/changes").unionByName(unnamed)
    return counted.groupBy(*_GROUP).agg(F.sum("n").alias("n")).filter("n <> 0")


def every_order(masks: DataFrame) -> DataFrame:
    """What each filter does at each step of each order, by part, from the documents counted by mask.

    kept: left after this step; removed: taken out here; redundant: failing this filter but removed
    earlier; unique_fails: failing this filter only; good_lost and toxic_lost: good and toxic ones among
    the removed; shapley: what this filter removes, summed over all orders.
    """
    steps = [
        (order, i + 1, 1 << FILTERS.index(name), sum(1 << FILTERS.index(x) for x in order[:i]))
        for order in map("".join, itertools.permutations(FILTERS))
        for i, name in enumerate(order)
    ]
    listed = F.from_json(
        F.lit("[" + ",".join(f'{{"o":"{o}","s":{s},"f":{f},"b":{b}}}' for o, s, f, b in steps) + "]"), "array<struct<o:string,s:int,f:int,b:int>>"
    )
    rows = masks.select("*", F.explode(listed).alias("at"))
    rows = rows.select("part", "good", "toxic", "mask", "n", "at.*")
    fails, earlier = F.col("mask").bitwiseAND(F.col("f")) != 0, F.col("mask").bitwiseAND(F.col("b")) != 0
    count = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    removed = fails & ~earlier
    report = rows.groupBy("part", F.col("o").alias("filter_order"), F.col("s").alias("step"), F.col("f")).agg(
        count(~fails & ~earlier).alias("kept"),
        count(removed).alias("removed"),
        count(fails & earlier).alias("redundant"),
        count(F.col("mask") == F.col("f")).alias("unique_fails"),
        count(removed & F.col("good")).alias("good_lost"),
        count(removed & F.col("toxic")).alias("toxic_lost"),
    )
    shares = report.groupBy("part", "f").agg(F.sum("removed").alias("shapley"))
    return report.join(shares, ["part", "f"]).drop("f")


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The effect of five quality filters on all documents, in every order."""
    folder = scratch_path(spark, "filter-audit")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = max(partitions, math.ceil(read_table(spark, sf_dir, "documents").count() / TEXTS_IN_GROUP))
    masks = count_masks(table_path(sf_dir, "documents"), read_table(spark, sf_dir, "labels"), folder, groups)
    return every_order(masks)
