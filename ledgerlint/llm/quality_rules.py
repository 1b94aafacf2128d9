"""Quality rules: repetition and length rules, then distance from a language's usual statistics.

For every document two histograms are compared with those of its language by Jensen-Shannon
distance: classes of characters, and the language's most common words. Short documents have noisy
histograms and are only held to the rules that suit their length. Everything is a built-in function.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.llm.text import SEPARATORS, written
from ledgerlint.sources.tables import read_table


class Limits(NamedTuple):
    """What a document may be. Distances lie between 0 and 1."""

    least_words: int = 10
    most_repeated_percent: int = 20
    character_distance: float = 0.3
    word_distance: float = 0.275
    words_for_characters: int = 20
    words_for_words: int = 150


# Common words of each language that are counted one by one.
COMMON_WORDS = 24

# What to take out of a text to leave upper case, digits, ASCII punctuation, and the rest beyond
# ASCII. All other characters form a fifth class.
CHARACTER_CLASSES = ("[^A-Z]+", "[^0-9]+", r"[^!-/:-@\[-`{-~]+", r"[\x00-\x7F]+")


def text_measures(documents: DataFrame) -> DataFrame:
    """Adds the measures of the rules to the documents' doc_id, lang and text.

    A null text has no words. ``n_repeat_words`` is found by sorting the hashes of a text's windows,
    so a text of any length costs n log n.
    """
    text = F.coalesce("text", F.lit(""))
    steps = documents.select(
        "doc_id",
        "lang",
        text.alias("text"),
        F.array_remove(F.split(text, SEPARATORS), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    steps = steps.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    window = lambda i: F.xxhash64(*(F.get("hashes", i + k) for k in range(5)))
    none = F.array().cast("array<bigint>")
    steps = steps.withColumn(
        "windows",
        F.when(F.size("hashes") >= 5, F.transform(F.sequence(F.lit(0), F.size("hashes") - 5), window)).otherwise(none),
    )
    numbered = F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    some = F.size(F.array_distinct("windows")) < F.size("windows")
    steps = steps.withColumn("ordered", F.when(some, F.sort_array(numbered)))
    near = lambda i: F.get("ordered", i)["h"]
    twice = F.filter("ordered", lambda x, i: x["h"].eqNullSafe(near(i - 1)) | x["h"].eqNullSafe(near(i + 1)))
    steps = steps.withColumn("repeats", F.when(some, F.sort_array(F.transform(twice, lambda x: x["i"]))))
    new_words = F.transform("repeats", lambda p, i: F.least(F.lit(5), F.coalesce(F.get("repeats", i + 1) - p, F.lit(5))))
    total = F.aggregate(new_words, F.lit(0), lambda a, x: a + x)
    classes = [F.length(F.regexp_replace("text", c, "")) for c in CHARACTER_CLASSES]
    return steps.select(
        "doc_id",
        "lang",
        "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(total, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.length("text").alias("n_chars"),
        F.array(*classes).alias("characters"),
    )


def common_words(documents: DataFrame, words: int = COMMON_WORDS) -> DataFrame:
    """The most common words of each language, found by a mergeable sketch."""
    each = documents.filter("lang is not null").select("lang", F.explode_outer(F.array_remove(F.split("text", SEPARATORS), "")).alias("word"))
    top = each.groupBy("lang").agg(F.expr(f"approx_top_k(word, {words}, 4096)").alias("top"))
    return top.select("lang", F.sort_array(F.transform("top", lambda x: x["item"])).alias("common"))


def _shares(counts: str, total: Column) -> Column:
    return F.transform(counts, lambda x: x / F.greatest(total, F.lit(1)))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2) of two histograms given as shares."""
    part = lambda a, m: F.when(a > 0, a * F.log2(a / m)).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: part(a, (a + b) / 2) + part(b, (a + b) / 2))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda s, x: s + x) / 2))


def judge_quality(documents: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """One row per document: the measures, both distances, ``base_failed`` and ``kept``.

    ``documents`` needs doc_id, lang and text. The references are the mean histograms over all
    documents of a language that pass the base rules. A distance is null, and not held against the
    document, where the text is too short for it or its language is null or has no reference.
    """
    common = written(common_words(documents), "common-words")  # once written, its size decides how it is joined
    measured = text_measures(documents).join(common, "lang", "left")
    n = F.size("words")
    measured = measured.withColumn("found", F.transform("common", lambda w: n - F.size(F.array_remove("words", w))))
    other = n - F.aggregate("found", F.lit(0), lambda a, x: a + x)
    measured = measured.select(
        *(c for c in measured.columns if c not in ("words", "common", "characters", "found", "n_chars")),
        _shares("characters", F.col("n_chars")).alias("characters"),
        F.concat(_shares("found", n), F.array(other / F.greatest(n, F.lit(1)))).alias("common"),
        ((n < limits.least_words) | (100 * F.col("n_repeat_words") > limits.most_repeated_percent * n)).alias("base_failed"),
    )
    measured = written(measured, "quality")
    mean = lambda c, size: F.array(*(F.avg(F.get(c, F.lit(i))) for i in range(size)))
    usual = measured.filter(~F.col("base_failed") & F.col("common").isNotNull()).groupBy("lang")
    usual = usual.agg(
        mean("characters", len(CHARACTER_CLASSES)).alias("usual_characters"),
        mean("common", COMMON_WORDS + 1).alias("usual_common"),
    )
    judged = measured.join(written(usual, "usual-shares"), "lang", "left")
    size = F.size("common")
    rest = lambda c: F.concat(c, F.array(1 - F.aggregate(c, F.lit(0.0), lambda a, x: a + x)))
    by_characters = jensen_shannon(rest("characters"), rest("usual_characters"))
    by_words = jensen_shannon(F.col("common"), F.slice("usual_common", 1, size))
    judged = judged.select(
        *(c for c in measured.columns if c not in ("characters", "common")),
        F.when(F.col("n_words") >= limits.words_for_characters, by_characters).alias("character_distance"),
        F.when(F.col("n_words") >= limits.words_for_words, by_words).alias("word_distance"),
    )
    far = lambda c: F.coalesce(F.col(c) > getattr(limits, c), F.lit(False))
    return judged.withColumn("kept", ~(F.col("base_failed") | far("character_distance") | far("word_distance")))


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality measures and the verdict for every document."""
    return judge_quality(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "character_distance", "word_distance",
    )
