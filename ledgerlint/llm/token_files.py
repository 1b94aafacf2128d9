"""Corpora of token ids in binary files: documents in ascending key order, ids packed by Simple-8b.

The files are a Parquet folder, so Spark's commit protocol guards every write. Each row holds the
packed ids of consecutive documents, their keys and lengths, the index of each block's first word,
and the number of ids before it in its part; parts follow each other in key order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlint.llm import simple8b
from ledgerlint.llm.text import scratch_path, slices
from ledgerlint.llm.tokens import encoder, tokenizer_file
from ledgerlint.sources.exports import workers_can_import_package
from ledgerlint.sources.tables import read_table

_LAYOUT = (
    "part int, ids_before bigint, keys array<bigint>, lengths array<bigint>, "
    "n_ids bigint, words binary, escapes binary, offsets binary"
)


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id") -> None:
    """Encodes ``text`` of every document, appends ``end_id`` to each and writes the ids to ``path``.

    A null text is empty. Rows with a null key come first; rows that share a key keep all their ids
    and stand together in no set order. Only the key and the text are read. An empty table makes an
    empty folder that reads back as no rows.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for some in slices(batch):
                ids = [x + end for x in encoder(tokenizer).encode(some["text"].fill_null(""))]
                out = simple8b.encode(np.frombuffer(b"".join(ids), dtype="<u4"))
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": pa.array([part], pa.int32()),
                        "ids_before": pa.array([before]),
                        "keys": pa.array([some["key"].to_pylist()], pa.list_(pa.int64())),
                        "lengths": pa.array([[len(x) // 4 for x in ids]], pa.list_(pa.int64())),
                        "n_ids": pa.array([out.n]),
                        "words": [out.words.tobytes()],
                        "escapes": [out.escapes.tobytes()],
                        "offsets": [out.offsets.tobytes()],
                    }
                )
                before += out.n

    workers_can_import_package(documents.sparkSession)
    rows = documents.select(F.col(key).cast("long").alias("key"), "text", F.monotonically_increasing_id().alias("row"))
    in_order = rows.repartitionByRange("key", "row").sortWithinPartitions("key", "row")
    in_order.select("key", "text").mapInArrow(packed, _LAYOUT).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: its key, the ids before it in the whole corpus, and its ids as
    little-endian unsigned 32-bit integers."""
    workers_can_import_package(spark)
    files = spark.read.schema(_LAYOUT).parquet(path)
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per part
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                words, escapes = (np.frombuffer(row[k], np.uint64) for k in ("words", "escapes"))
                offsets = np.frombuffer(row["offsets"], np.int32)
                data = simple8b.decode(simple8b.Packed(words, escapes, offsets, row["n_ids"])).astype("<u4").tobytes()
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_pydict(
                    {
                        "key": pa.array(row["keys"], pa.int64()),
                        "start": pa.array(starts + row["ids_before"] + row["part_start"]),
                        "ids": [data[4 * a : 4 * b] for a, b in zip(starts, ends, strict=True)],
                    }
                )

    return files.join(F.broadcast(parts), "part").mapInArrow(unpacked, "key bigint, start bigint, ids binary")


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes ``documents`` as token files and reads them back: where each document's ids lie in
    the corpus, how many they are, and their checksum, to verify a copy of the files against."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, sf_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, path).select(
        F.col("key").alias("doc_id"),
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
