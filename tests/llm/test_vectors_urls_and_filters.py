"""Vector codes, URL rules and the filter audit against plain recomputation, on small tables with odd rows."""

from __future__ import annotations

import itertools
import re
from collections import Counter
from fractions import Fraction
from math import floor, isfinite

import numpy as np
import pytest

from ledgerlint.llm import filter_audit, url_rules, vector_codes
from ledgerlint.llm.text import scratch_path

VECTORS = "vec_id long, embedding array<float>, label int, code string, error string"


# -- vector codes ---------------------------------------------------------------------------


def plain_codes(rows, parts, entries, rounds):
    """Codes, errors and codebooks by trying every entry, in exact integers."""
    kept = [(i, [floor(Fraction(x) * 4096) for x in v]) for i, v, *_ in rows if v and all(x is not None and isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    cut = lambda v, p: tuple(v[p * width : (p + 1) * width])
    first = sorted(kept, key=lambda r: r[0])[:entries]
    books = [[cut(v, p) for _, v in first] for p in range(parts)]
    near = lambda v, book: min((sum((a - b) ** 2 for a, b in zip(v, e)), k) for k, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            given = {}
            for _, v in kept:
                given.setdefault(near(cut(v, p), book)[1], []).append(cut(v, p))
            books[p] = [tuple(sum(c) // len(given[k]) for c in zip(*given[k])) if k in given else e for k, e in enumerate(book)]
    found = {i: [near(cut(v, p), books[p]) for p in range(parts)] for i, v in kept}
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, books


def test_vector_codes_equal_a_full_search(spark):
    draw = np.random.RandomState(5)
    rows = [(i, draw.choice([-0.3, -0.1, 0.0, 0.2, 0.7], 16).astype("float32").tolist(), i % 3 or None, "x", "y") for i in range(200, 0, -1)]
    rows += [(300 + i, rows[0][1], 1, None, None) for i in range(100)]  # many copies
    rows += [(-1, None, 1, "", ""), (-2, [None] * 16, 1, "", ""), (-3, [float("nan")] * 16, 1, "", ""), (-4, [float("inf")] * 16, 1, "", ""), (-5, [], 1, "", "")]
    coded, books = vector_codes.compress_vectors(spark.createDataFrame(rows, VECTORS).repartition(3), parts=4, entries=7, rounds=3)
    codes, expected = plain_codes(rows, 4, 7, 3)
    assert {r["id"]: (r["code"], r["error"]) for r in coded.collect()} == codes
    assert books.tolist() == [[list(e) for e in book] for book in expected]


def test_nearest_entry_takes_the_lower_of_equal_ones():
    draw = np.random.RandomState(1)
    for width, entries in ((1, 1), (3, 16), (8, 5)):
        parts, book = draw.randint(-4, 5, (500, width)), draw.randint(-4, 5, (entries, width))
        distances = np.square(parts[:, None] - book[None]).sum(axis=2)
        index, best = vector_codes.nearest(parts, book)
        assert (index == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()


def test_vectors_that_cannot_be_coded(spark):
    coded, books = vector_codes.compress_vectors(spark.createDataFrame([(1, None, 1, "", "")], VECTORS))
    assert coded.count() == 0 and books.size == 0
    with pytest.raises(ValueError, match="one length"):
        vector_codes.compress_vectors(spark.createDataFrame([(1, [0.5] * 8, 1, "", ""), (2, [0.5] * 16, 1, "", "")], VECTORS))


def test_embedding_codes_sum_errors_by_label(spark, small_dir):
    found = vector_codes.embedding_codes(spark, small_dir).collect()
    rows = spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()
    codes, books = plain_codes([(r["vec_id"], r["embedding"]) for r in rows], 8, 16, 6)
    labels, total = {r["vec_id"]: r["label"] for r in rows}, Counter()
    for i, (_, error) in codes.items():
        total[labels[i]] += error
    digest = vector_codes.codebooks_digest(np.array(books))
    assert {tuple(r) for r in found} == {(i, c, e, total[labels[i]], digest) for i, (c, e) in codes.items()}


# -- URL rules ------------------------------------------------------------------------------


def plain_verdict(url, rules):
    if not url or "://" not in url:
        return None
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = []
    for verdict, rule in rules:
        site, slash, rest = rule.partition("/")
        if (host == site or host.endswith("." + site)) and path.startswith(slash + rest):
            fitting.append((len(rule), verdict, rule))
    return max(fitting, default=None)


def test_url_rules_equal_a_search_of_all_rules(spark):
    rules = [*url_rules.PAGE_RULES, ("block", "a.b.org/x"), ("allow", "b.org/x"), ("block", "b.org/x"), ("allow", "net"), ("block", "é.com/ü")]
    hosts = ["org", "b.org", "A.B.org", "xa.b.org", "example.org", "www.Example.ORG", "notexample.org", "example.org.", "org:80", "é.com", "x.net", "", "com"]
    paths = ["", "/", "/x", "/xy?x=/", "/es/", "/es", "/en/1", "/en/12#a", "/fr/a/b", "/de/?q", "?x", "#/x", "//", "/ü", "/" + "long/" * 5000]
    urls = [f"{scheme}://{h}{p}" for h in hosts for p in paths for scheme in ("http", "x\ny")]
    urls += [None, "", "www.example.org/es/", "http:/example.org/es/", "http://a://b.org/x", urls[40]]
    table = spark.createDataFrame([(u, "a", "b", "c") for u in urls], "url string, rule string, host string, short string")
    found = {r["url"]: (r["rule"], r["verdict"]) for r in url_rules.url_verdicts(table, spark.createDataFrame(rules, "verdict string, rule string")).collect()}
    expected = {u: plain_verdict(u, rules) for u in urls}
    assert found == {u: (best[2], best[1]) for u, best in expected.items() if best}


def test_url_rules_with_empty_tables(spark):
    some = spark.createDataFrame([("http://a.org/",)], "url string")
    none = spark.createDataFrame([(None, None), ("", "block")], "rule string, verdict string")
    assert url_rules.url_verdicts(some, none).count() == 0
    assert url_rules.url_verdicts(some.limit(0), spark.createDataFrame(url_rules.PAGE_RULES, "verdict string, rule string")).count() == 0


def test_page_verdicts_keep_every_page(spark, small_dir):
    pages = spark.read.parquet(f"{small_dir}/pages.parquet").select("page_id", "url").collect()
    best = {r["page_id"]: plain_verdict(r["url"], url_rules.PAGE_RULES) for r in pages}
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_rules.page_verdicts(spark, small_dir).collect()}
    assert found == {i: (b[2], b[1]) if b else (None, "allow") for i, b in best.items()}


# -- filter audit ---------------------------------------------------------------------------


def plain_masks(rows, labels):
    """Documents by part, labels and mask, by comparing with all other documents."""
    smallest = {}
    for i, text, _ in rows:
        if i is not None:
            smallest[text or ""] = min(i, smallest.get(text or "", i))
    found = Counter()
    for i, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = [
            len(words) < 100,
            100 * len(set(words)) < 80 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            bool(re.search(r"[#$%&*|]", text)),
            i is not None and smallest[text] < i,
        ]
        good, toxic = (any(n == i is not None and label[k] == 1 for n, *label in labels) for k in (0, 1))
        found[lang or "", good, toxic, sum(1 << k for k, failed in enumerate(fails) if failed)] += 1
    return found


def test_smaller_ids_take_back_earlier_masks(spark):
    unlike = " ".join(f"w{i}" for i in range(120))
    texts = [None, "", "A", "a b a", unlike, unlike + " #", unlike.upper(), "x " * 150, "é" * 9, "y " * 30_000]
    rows = [(90 - i, texts[i * 7 % len(texts)], "en" if i % 3 else ["fr", None][i % 2]) for i in range(90)]
    rows += [(None, "A", "en"), (None, unlike, None), (4, "A", "en"), (4, "A", "fr"), rows[-1], rows[-1], (2**60 + 1, "A", "en"), (2**60, "rare", "en")]
    labels = [(5, 1, 0), (6, 0, 1), (7, 1, 1), (7, None, None), (None, 1, 1), (2, 1, 0)]
    folder = scratch_path(spark, "filter-audit-test")
    for k in range(6):  # one file each, greatest ids first
        some = [(*r, "x", 1) for r in rows[k * 17 : k * 17 + 17]]
        spark.createDataFrame(some, "doc_id long, text string, lang string, part string, mask int").coalesce(1).write.mode("append").parquet(f"{folder}/documents")
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    masks = filter_audit.count_masks(f"{folder}/documents", table, f"{folder}/run", groups=3, batches=5)
    expected = plain_masks(rows, labels)
    assert Counter({tuple(r)[:4]: r["n"] for r in masks.collect()}) == expected
    spark.createDataFrame([(1, "rare", "en", "x", 1)], "doc_id long, text string, lang string, part string, mask int").write.mode("append").parquet(f"{folder}/documents")
    later = filter_audit.count_masks(f"{folder}/documents", table, f"{folder}/run", groups=3, batches=5)
    assert Counter({tuple(r)[:4]: r["n"] for r in later.collect()}) == plain_masks([*rows, (1, "rare", "en")], labels)


def test_orders_equal_filtering_one_by_one(spark):
    masks = {("en", False, True, 0b00101): 3, ("en", True, False, 0b10001): 2, ("en", True, False, 0): 4, ("", False, False, 0b11111): 5, ("", True, True, 2): 1}
    rows = spark.createDataFrame([(*k, n) for k, n in masks.items()], "part string, good boolean, toxic boolean, mask int, n long")
    expected, shapley = {}, Counter()
    for part, order in itertools.product({"en", ""}, itertools.permutations("ABCDE")):
        left = {k: n for k, n in masks.items() if k[0] == part}
        for step, name in enumerate(order, 1):
            fails = {k: n for k, n in masks.items() if k[0] == part and k[3] >> "ABCDE".index(name) & 1}
            out = {k: n for k, n in left.items() if k in fails}
            left = {k: n for k, n in left.items() if k not in fails}
            alone = sum(n for k, n in fails.items() if k[3] == 1 << "ABCDE".index(name))
            of = lambda i: sum(n for k, n in out.items() if k[i])
            expected[part, "".join(order), step] = [sum(left.values()), sum(out.values()), sum(fails.values()) - sum(out.values()), alone, of(1), of(2)]
            shapley[part, name] += sum(out.values())
    found = {(r["part"], r["filter_order"], r["step"]): list(r)[3:] for r in filter_audit.every_order(rows).collect()}
    assert found == {k: [*v, shapley[k[0], k[1][k[2] - 1]]] for k, v in expected.items()}


def test_filter_interactions_of_the_documents(spark, small_dir):
    read = lambda name, *columns: [tuple(r) for r in spark.read.parquet(f"{small_dir}/{name}.parquet").select(*columns).collect()]
    masks = plain_masks(read("documents", "doc_id", "text", "lang"), read("labels", "doc_id", "quality", "toxic"))
    found = filter_audit.filter_interactions(spark, small_dir).filter("filter_order = 'EDCBA' AND step = 1").collect()
    assert {r["part"]: r["removed"] for r in found} == {p: sum(n for k, n in masks.items() if k[0] == p and k[3] & 16) for p in {k[0] for k in masks}}


def test_filter_audit_of_an_empty_table(spark):
    folder = scratch_path(spark, "filter-audit-test")
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{folder}/documents")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.every_order(filter_audit.count_masks(f"{folder}/documents", labels, f"{folder}/run", groups=3)).count() == 0
