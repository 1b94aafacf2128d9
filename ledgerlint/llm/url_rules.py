"""Allow and block rules for URLs, matched by hashed expressions.

A rule such as ``example.org/news/`` fits URLs of that host and its subdomains whose path starts with the
rule's path. Each URL is expanded into expressions: a suffix of its host with a prefix of its path, for
every pair of lengths that some rule has. A URL thus never needs more expressions than there are kinds of
rules. Expressions and rules meet in an equi-join on the first bytes of their digests; full digests then
confirm a match, and the longest fitting rule decides. Everything is a built-in function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"

# Rules for the crawled pages: verdict and rule.
PAGE_RULES = [
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
]

# Hex digits of a digest that the join compares.
SHORT = 8

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: str | Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case; empty if there is no ``://``."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), _UPPER, _LOWER)


def url_path(url: str | Column) -> Column:
    """The path with its leading slash, without query and fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _labels(host: str) -> Column:
    return F.size(F.split(host, r"\."))


def _hashed(rules: DataFrame) -> DataFrame:
    """Each distinct rule with its verdict, lengths and digest; a rule both allowed and blocked blocks."""
    split = F.split("rule", "/", 2)
    rules = rules.filter("rule <> ''").select(
        F.translate(split[0], _UPPER, _LOWER).alias("rule_host"),
        F.coalesce(F.concat(F.lit("/"), F.get(split, F.lit(1))), F.lit("")).alias("rule_path"),
        "verdict",
    )
    rules = rules.groupBy("rule_host", "rule_path").agg(F.max("verdict").alias("verdict"))
    text = F.concat("rule_host", "rule_path")
    return rules.select(
        text.alias("rule"),
        "verdict",
        _labels("rule_host").alias("labels"),
        F.length("rule_path").alias("path_length"),
        F.sha2(text, 256).alias("rule_digest"),
        F.substring(F.sha2(text, 256), 1, SHORT).alias("short"),
    )


def url_verdicts(urls: DataFrame, rules: DataFrame, url_column: str = "url") -> DataFrame:
    """url, rule and verdict for each distinct URL that a rule (rule, verdict) fits.

    ``verdict`` is ``allow`` or ``block``. The longest rule wins; of equally long ones, a blocking rule,
    then the greatest text. Null and empty rules are ignored. Null and empty URLs, and those without
    ``://``, fit no rule and are not listed; nor is anything if either table is empty. Repeated rows change
    nothing, and other columns are not read. The driver receives the distinct pairs of a rule's number of
    host labels and length of path, never rules or URLs.
    """
    rules = _hashed(rules)
    shapes = rules.select("labels", "path_length").distinct().collect()
    parts = urls.select(F.col(url_column).alias("url")).distinct().select("url", url_host("url").alias("host"), url_path("url").alias("path"))
    parts = parts.filter("host <> ''").withColumn("labels", _labels("host")).withColumn("path_length", F.length("path"))
    fitting = [
        F.when(
            (F.col("labels") >= s["labels"]) & (F.col("path_length") >= s["path_length"]),
            F.concat(F.substring_index("host", ".", -s["labels"]), F.substring("path", 1, s["path_length"])),
        )
        for s in shapes
    ]
    expressions = F.array_compact(F.array(*fitting)) if fitting else F.array().cast("array<string>")
    digests = parts.select("url", F.explode(expressions).alias("expression")).select("url", F.sha2("expression", 256).alias("digest"))
    met = digests.withColumn("short", F.substring("digest", 1, SHORT)).join(rules, "short").filter("digest = rule_digest")
    rank = F.struct(F.length("rule").alias("length"), F.col("verdict").alias("verdict"), F.col("rule").alias("rule"))
    return met.groupBy("url").agg(F.max(rank).alias("best")).select("url", "best.rule", "best.verdict")


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The host, path, deciding rule and verdict of every page; pages that no rule fits are allowed."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(PAGE_RULES, "verdict string, rule string")
    return pages.join(url_verdicts(pages, rules), "url", "left").select(
        "page_id",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        "rule",
        F.coalesce("verdict", F.lit(ALLOW)).alias("verdict"),
    )
