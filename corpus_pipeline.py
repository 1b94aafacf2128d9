"""From raw documents to packed training sequences, in five written stages.

Each stage is a function of (spark, docs, sf_dir) and works on all that the one before it kept. All but
the last return documents with the columns they came with, whatever their names. ``sf_dir`` is the folder
of the tables ``documents``, ``labels`` and ``benchmark``. Rows are judged by their own text: those with a
null or repeated doc_id like any other. Null and empty texts pass every stage, texts of any length are read
whole, and an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerlint.llm.decontamination import without_benchmark_text
from ledgerlint.llm.kneser_ney import classify
from ledgerlint.llm.ngram_join import one_of_each_group
from ledgerlint.llm.packing import packed_sequences
from ledgerlint.llm.secret_scan import redact_secrets
from ledgerlint.llm.text import written
from ledgerlint.llm.tokens import tokenizer_file
from ledgerlint.sources.tables import read_table

# Columns that stages read; all others only pass through.
READ = ("doc_id", "text", "lang", "n_chars")


def _passing_others(stage: Callable[[DataFrame], DataFrame], docs: DataFrame) -> DataFrame:
    """Runs a stage while all columns that it does not read have neutral names, which clash with nothing."""
    names = [c if c in READ else f"passed_{i}" for i, c in enumerate(docs.columns)]
    return stage(docs.toDF(*names)).select(*names).toDF(*docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects: junk and insults."""
    return _passing_others(lambda d: classify(d, read_table(spark, sf_dir, "labels")).filter("kept"), docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document, that of the smallest doc_id, of each group whose sets of five-word runs agree by 80 percent."""
    return _passing_others(lambda d: one_of_each_group(d, percent=80, n=5), docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that repeat a benchmark question."""
    return _passing_others(lambda d: without_benchmark_text(d, read_table(spark, sf_dir, "benchmark")), docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps every document and masks the secrets in its text."""
    return _passing_others(redact_secrets, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents in pieces, each with its place in a training sequence."""
    return packed_sequences(docs, tokenizer_file("byte_bpe_50k.json"), end_id=2)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near copies", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each result is written to the shared folder and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
