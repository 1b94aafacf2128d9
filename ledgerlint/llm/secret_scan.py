"""Secret scans by a trigram index.

Each rule is a regular expression. From its fixed strings follows a Boolean trigram query that every
matching text must meet. The index keeps one bit per document and trigram, in the document's own row:
bit i of all rows is the posting list of trigram i, and postings are intersected by bit operations
where the rows lie, without moving them. Only candidates run the expression; a rule without a fixed
string of three characters scans every text.
"""

from __future__ import annotations

import re
from functools import reduce
from itertools import product
from re import _constants as op
from re import _parser as parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.sources.tables import read_table


class Rule(NamedTuple):
    """``minimum`` characters are required of group 1, or of the match if there is no group."""

    kind: str
    pattern: str
    minimum: int


# The first three are the base kinds, in the order that breaks ties of position.
RULES = (
    Rule("assign", r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}", 16),
    Rule("hex", r"[0-9a-f]{32,}", 32),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]+(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?", 40),
    Rule("repository_token", r"gh[pousr]_[A-Za-z0-9]{36,}", 40),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}", 15),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 30),
)
BASE_KINDS = ("assign", "access", "hex")

_MOST_STRINGS = 16

# A span as the scans return it; ``rank`` is the place of its kind among the rules.
_SPANS = "array<struct<start: int, rank: int, end: int, kind: string>>"


def _strings(node) -> list[str] | None:
    """All texts that a part of an expression can match, if they are few."""
    kind, value = node
    if kind is op.LITERAL:
        return [chr(value)]
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return [chr(v) for _, v in value]
    if kind is op.SUBPATTERN:
        return _joined(value[-1])
    if kind is op.BRANCH:
        found = [_joined(x) for x in value[1]]
        return None if None in found else [s for some in found for s in some]
    if kind is op.MAX_REPEAT and value[1] == 1:
        inner = _joined(value[2])
        return None if inner is None else [*inner, *([""] if value[0] == 0 else [])]
    return None


def _joined(nodes) -> list[str] | None:
    found = [_strings(x) for x in nodes]
    if None in found or reduce(lambda n, x: n * len(x), found, 1) > _MOST_STRINGS:
        return None
    return ["".join(x) for x in product(*found)]


def trigram_query(pattern: str) -> list[list[list[str]]]:
    """What every match must hold: all of the clauses, in each one of the choices, in that every trigram.

    Trigrams are in lower case. No clause means that the expression gives no mandatory trigram.
    """
    clauses, run = [], [""]
    for node in [*parser.parse(pattern), None]:
        found = _strings(node) if node else None
        if found and len(run) * len(found) <= _MOST_STRINGS:
            run = [a + b for a in run for b in found]
            continue
        if min(map(len, run)) >= 3:
            clauses.append([sorted({s[i : i + 3].lower() for i in range(len(s) - 2)}) for s in run])
        run = found or [""]
    return clauses


def trigram_index(text: Column, rules: tuple[Rule, ...] = RULES) -> tuple[Column, dict[str, int]]:
    """One bit per trigram that the rules need, and the bit of each; a text holds it if its bit is set."""
    needed = sorted({t for r in rules for clause in trigram_query(r.pattern) for choice in clause for t in choice})
    bits = {t: i for i, t in enumerate(needed)}
    holds = (F.when(F.contains(F.lower(text), F.lit(t)), F.lit("1")).otherwise(F.lit("0")) for t in needed)
    return F.concat(F.lit(""), *holds), bits


def _candidate(index: Column, bits: dict[str, int], rule: Rule) -> Column:
    has = lambda t: F.substring(index, bits[t] + 1, 1) == "1"
    every = lambda xs: reduce(lambda a, b: a & b, xs, F.lit(True))
    some = lambda xs: reduce(lambda a, b: a | b, xs)
    return every(some([every(map(has, choice)) for choice in clause]) for clause in trigram_query(rule.pattern))


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """Where the rule matches, in code points: the texts between matches give the positions."""
    pattern = F.lit(rule.pattern)
    group = re.compile(rule.pattern).groups
    found = F.arrays_zip(F.split(text, rule.pattern).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"))

    def step(done: Column, x: Column) -> Column:
        start = done["end"] + F.length(x["gap"]).cast("int")
        end = start + F.coalesce(F.length(x["match"]), F.lit(0)).cast("int")
        secret = F.regexp_extract(x["match"], rule.pattern, group) if group else x["match"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        more = F.when(F.length(secret) >= rule.minimum, F.array(span)).otherwise(F.array().cast(_SPANS))
        return F.struct(end.alias("end"), F.concat(done["spans"], more).alias("spans"))

    none = F.array().cast(_SPANS)
    first = F.struct(F.lit(0).alias("end"), none.alias("spans"))
    return F.when(text.rlike(rule.pattern), F.aggregate(found, first, step, lambda x: x["spans"])).otherwise(none)


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Adds ``secret_spans``: start, end (exclusive) and kind of every match, in order of position.

    Matches of one kind never overlap; those of different kinds may. A null or empty text has none.
    A column of that name is replaced, all others stay as they are.
    """
    text = F.coalesce("text", F.lit(""))
    index, bits = trigram_index(text, rules)
    kept = [f"`{c}`" for c in documents.columns if c.lower() not in ("secret_spans", "trigram_bits")]
    indexed = documents.select(*kept, index.alias("trigram_bits"))
    none = F.array().cast(_SPANS)
    found = [
        F.when(_candidate(F.col("trigram_bits"), bits, r), _spans(text, r, i)).otherwise(none)
        for i, r in enumerate(rules)
    ]
    return indexed.select(*kept, F.sort_array(F.concat(*found)).alias("secret_spans"))


def redact_secrets(documents: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """The documents with each secret in ``text`` replaced by a mark; overlapping matches get one.
    ``n_chars``, where there is one, follows the new text. Texts without secrets stay as they are."""

    def step(done: Column, x: Column) -> Column:
        gap = F.substring(F.col("text"), done["end"] + 1, x["start"] - done["end"])
        new = F.when(x["start"] >= done["end"], F.concat(done["out"], gap, F.lit(mark))).otherwise(done["out"])
        return F.struct(F.greatest(done["end"], x["end"]).alias("end"), new.alias("out"))

    first = F.struct(F.lit(0).alias("end"), F.lit("").alias("out"))
    rest = lambda x: F.concat(x["out"], F.substring(F.col("text"), x["end"] + 1, F.length("text")))
    clean = F.when(F.size("secret_spans") > 0, F.aggregate("secret_spans", first, step, rest)).otherwise(F.col("text"))
    out = find_secrets(documents).withColumn("text", clean).select(*(f"`{c}`" for c in documents.columns))
    if "n_chars" not in documents.columns:
        return out
    return out.withColumn("n_chars", F.coalesce(F.length("text").cast(documents.schema["n_chars"].dataType), "n_chars"))


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: how many of each base kind, their places, and a digest to compare runs by."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    spans = F.col("secret_spans")
    listed = lambda xs: F.array_join(F.transform(xs, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    base = F.filter(spans, lambda x: x["rank"] < len(BASE_KINDS))
    count = lambda kind: F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(documents).select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(spans).alias("spans")
    )
