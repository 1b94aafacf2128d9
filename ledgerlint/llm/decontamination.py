"""Benchmark questions inside documents, also with other numbers, names or units.

Words become a template: numbers, names and units turn into typed placeholders, a name of several words into
one, and all other words lose case and outer punctuation. The windows of three template words that start at
any word of a document meet those of the questions in one hash join. Where a question has placeholders, one
value must always stand for the same other value along an alignment. Windows at nearby alignments are then
added up, so a word put in or left out hides nothing. Everything is a built-in function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.llm.text import SEPARATORS
from ledgerlint.sources.tables import read_table

WINDOW = 3

# Share of a question's words that a document must repeat; shorter questions must be repeated whole.
AGREEMENT = 0.8
SHORT_QUESTION = 8

# So many words repeated in a row show a copy of any question.
LONG_RUN = 13

# Windows of questions that are sent to every task; more are joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000

# Units of measure that may follow a number.
UNITS = "mm cm m km in ft yd mi mg g kg lb oz ml l gal s sec min h hr hours minutes seconds days years % $ € £ usd eur dollars cents mph kmh".split()

NUMBER, NAME, UNIT = 1, 2, 3


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def template(documents: DataFrame) -> DataFrame:
    """Adds ``tokens``, one for each word of ``text``: its template code, a hash of the word, and its place.

    Codes 1 to 3 stand for a number, a name or a unit; a plain word's code is its hash. A name is a
    capitalised word that does not begin a sentence; further words of a name are left out.
    """

    def token(w: Column, i: Column) -> Column:
        before = F.get("words", i - 1)
        plain = F.btrim(F.lower(w), F.lit(".,;:!?\"'()[]"))
        is_name = w.rlike("^[A-Z]") & (i > 0) & ~before.rlike("[.!?:|]$")
        is_unit = plain.isin(UNITS) & before.rlike("^[^A-Za-z]*[0-9]")
        code = (
            F.when(w.rlike("^[^A-Za-z]*[0-9]"), F.lit(NUMBER).cast("long"))
            .when(F.coalesce(is_name, F.lit(False)), F.lit(NAME).cast("long"))
            .when((F.length(plain) <= 7) & F.coalesce(is_unit, F.lit(False)), F.lit(UNIT).cast("long"))
        )
        return F.struct(code.alias("slot"), F.xxhash64(plain).alias("word"), i.alias("place"))

    rows = documents.withColumn("words", _words("text")).withColumn("tokens", F.transform("words", token))
    goes_on = lambda t, i: (t["slot"] == NAME) & (F.get("tokens", i - 1)["slot"] == NAME)
    return rows.withColumn("tokens", F.filter("tokens", lambda t, i: ~F.coalesce(goes_on(t, i), F.lit(False)))).drop("words", "text")


def _windows(rows: DataFrame, at: str, words: str) -> DataFrame:
    """A row per window with a plain word: its hash, where it starts, and the words at its placeholders."""
    last = F.size("tokens") - WINDOW
    # explode_outer, because for explode Spark repeats the work on each text in a filter before it
    rows = rows.withColumn(at, F.explode_outer(F.when(last >= 0, F.sequence(F.lit(0), last)))).where(F.col(at).isNotNull())
    own = [F.get("tokens", F.col(at) + k) for k in range(WINDOW)]
    rows = rows.where(F.coalesce(*(F.when(t["slot"].isNull(), True) for t in own)))
    return rows.select(
        *(c for c in rows.columns if c != "tokens"),
        F.xxhash64(*(F.coalesce(t["slot"], t["word"]) for t in own)).alias("window"),
        own[0]["place"].alias(f"{at}_word"),
        F.struct(*(F.when(t["slot"].isNotNull(), t["word"]).alias(f"w{k}") for k, t in enumerate(own))).alias(words),
    )


def _longest_run(starts: str) -> Column:
    """Words covered by the longest run of consecutive windows: in it, start minus rank stays the same."""
    ranks = F.transform(F.array_sort(starts), lambda a, i: a - i)
    return F.array_max(F.transform(F.array_distinct(ranks), lambda r: F.size(F.filter(ranks, lambda x: x == r)))) + WINDOW - 1


def leaked_texts(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The questions that each distinct ``text`` repeats, a row for each pair.

    Texts are named by two hashes, text_hash and text_check. See ``find_benchmark_text`` for the rest.
    """
    items = template(benchmark.select("item_id", "text")).withColumn("n", F.size("tokens"))
    asked = _windows(items, "at", "asked").drop("at_word")
    if asked.count() <= BROADCAST_WINDOWS:
        asked = F.broadcast(asked)
    named = documents.select(*(h.alias(n) for n, h in text_hashes("text").items()), "text")
    met = _windows(template(named), "found", "given").join(asked, "window")
    text = ["text_hash", "text_check", "item_id", "n"]
    slots = F.array(*(F.struct(F.col(f"asked.w{k}").alias("asked"), F.col(f"given.w{k}").alias("given")) for k in range(WINDOW)))
    aligned = met.groupBy(*text, (F.col("found") - F.col("at")).alias("shift")).agg(
        F.collect_set("at").alias("starts"), F.collect_set(slots).alias("slots"), F.min("found_word").alias("start_word")
    )
    aligned = aligned.withColumn("slots", F.array_distinct(F.filter(F.flatten("slots"), lambda s: s["asked"].isNotNull())))
    aligned = aligned.where(F.size(F.array_distinct("slots.asked")) == F.size("slots"))
    # Two rows of overlapping stretches, so alignments at most half a question apart share one.
    width = F.greatest(F.col("n"), F.lit(SHORT_QUESTION))
    stretches = F.array(F.floor(F.col("shift") / width) * 2, F.floor(F.col("shift") / width + 0.5) * 2 + 1)
    near = aligned.select(
        *text,
        "start_word",
        F.explode(stretches).alias("stretch"),
        F.flatten(F.transform("starts", lambda a: F.sequence(a, a + WINDOW - 1))).alias("covered"),
        _longest_run("starts").alias("run"),
        F.size(F.filter("slots", lambda s: s["asked"] != s["given"])).alias("changed_slots"),
    )
    places = near.groupBy(*text, "stretch").agg(
        (F.size(F.array_distinct(F.flatten(F.collect_list("covered")))) / F.col("n")).alias("agreement"),
        F.max("run").alias("run"),
        F.min("start_word").alias("start_word"),
        F.sum("changed_slots").alias("changed_slots"),
    )
    needed = F.when(F.col("n") <= SHORT_QUESTION, 1.0).otherwise(AGREEMENT)
    copies = places.where((F.col("agreement") >= needed) | (F.col("run") >= LONG_RUN))
    best = F.max(F.struct("agreement", (-F.col("changed_slots")).alias("unchanged"), (-F.col("start_word")).alias("first")))
    return copies.groupBy(*text[:3]).agg(best.alias("best")).select(
        *text[:3],
        (-F.col("best.first")).alias("start_word"),
        "best.agreement",
        (-F.col("best.unchanged")).alias("changed_slots"),
    )


def text_hashes(text: str | Column) -> dict[str, Column]:
    """The two hashes that name a text here."""
    return {"text_hash": F.xxhash64(text), "text_check": F.hash(text)}


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The questions (item_id, text) that documents (doc_id, text) repeat, a row for each pair.

    Returns doc_id, item_id, start_word, agreement (share of the question's words found together) and
    changed_slots (placeholders with another value than in the question). A question is repeated if 80 percent
    of its words are, all of a question of up to eight words, or any 13 words in a row. Null and empty texts
    and empty tables repeat nothing; questions of fewer than three words, or of placeholders only, are not
    looked for. Rows with one doc_id, or none, each count by their own text. Other columns are not read.
    """
    leaks = leaked_texts(documents, benchmark)
    named = documents.select("doc_id", *(h.alias(n) for n, h in text_hashes("text").items()))
    return named.join(leaks, ["text_hash", "text_check"]).drop("text_hash", "text_check")


def without_benchmark_text(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, whose text repeats no question; null texts stay."""
    leaks = leaked_texts(documents, benchmark).select("text_hash", "text_check").distinct()
    same = [leaks[name] == h for name, h in text_hashes(documents["text"]).items()]
    return documents.join(leaks, same, "left_anti")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark question that a document repeats."""
    return find_benchmark_text(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
