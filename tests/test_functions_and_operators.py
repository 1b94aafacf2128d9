"""Column functions and generic operators on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlint.functions.timestamps import is_valid_wall_clock, local_midnight_utc, localize, parse_date, seconds_between
from ledgerlint.operators import align, checks, dedupe
from ledgerlint.sources.tables import LookupKeyError, checked_lookup


def test_local_time_text(spark):
    rows = [
        ("2024-03-01 10:00:00", dt.datetime(2024, 3, 1, 2, 0)),
        ("  2024-03-01 10:00:00 ", dt.datetime(2024, 3, 1, 2, 0)),  # padded
        ("2024-03-10 02:30:00", dt.datetime(2024, 3, 9, 18, 30)),  # a wall time some zones skip
        ("2024-02-30 10:00:00", None),
        ("2024-03-01 24:00:00", None),
        ("2024-03-01T10:00:00Z", None),
        ("2024-03-01 10:00:00.5", None),
        ("2024/03/01 10:00:00", None),
        ("N/A", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "s string")
    got = [r["t"] for r in df.select(localize("s").alias("t")).collect()]
    assert got == [r[1] for r in rows]
    valid = [r["v"] for r in df.select(is_valid_wall_clock("s").alias("v")).collect()]
    assert valid == [r[1] is not None for r in rows]


def test_dates_and_midnight(spark):
    df = spark.createDataFrame([("2024-03-01",), ("2024-02-30",), ("01-03-2024",), (" 2024-03-01",), (None,)], "s string")
    got = df.select(parse_date("s").alias("d"), local_midnight_utc("s").alias("m")).collect()
    assert got[0]["d"] == dt.date(2024, 3, 1) and got[0]["m"] == dt.datetime(2024, 2, 29, 16, 0)
    assert all(r["d"] is None and r["m"] is None for r in got[1:])


def test_lag_is_independent_of_session_zone(spark):
    # Instants around both daylight-saving changes of the session's zone.
    pairs = [
        ("2024-03-10 07:30:00", "2024-03-10 05:30:00", 7200),
        ("2024-11-03 06:30:00", "2024-11-03 04:30:00", 7200),
        ("2024-01-01 00:00:00", "2024-01-02 00:00:01", -86401),
    ]
    df = spark.createDataFrame(pairs, "a string, b string, want bigint").select(
        F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"), "want"
    )
    for r in df.select(seconds_between(F.col("a"), F.col("b")).alias("s"), "want").collect():
        assert r["s"] == r["want"]


ROWS = "k string, t string, p string, v string"


def test_latest_per_key_order_and_null_keys(spark):
    # Made-up rows: ties, NULL ordering values and NULL keys.
    df = spark.createDataFrame(
        [
            ("a", "2024-01-02", "x", "1"),
            ("a", "2024-01-02", "y", "2"),  # ties on t, wins on p
            ("a", None, "z", "3"),
            ("b", None, "x", "4"),
            (None, "2024-01-01", "x", "5"),
            (None, "2024-01-03", "x", "6"),
        ],
        ROWS,
    )
    out = {r["k"]: r for r in dedupe.latest_per_key(df, "k", ["t", "p"], carry=["v"], count_as="rows").collect()}
    assert out["a"]["v"] == "2" and out["a"]["rows"] == 3
    assert out["b"]["v"] == "4"
    assert out[None]["v"] == "6" and out[None]["rows"] == 2
    nulls_first = {r["k"]: r["v"] for r in dedupe.latest_per_key(df, "k", ["t", "p"], carry=["v"], leading_nulls_first=True).collect()}
    assert nulls_first["a"] == "3"


def test_latest_per_key_ignores_input_order(spark):
    rows = [("a", f"2024-01-{d:02d}", str(d % 3), str(d)) for d in range(1, 29)]
    one = spark.createDataFrame(rows, ROWS)
    two = spark.createDataFrame(list(reversed(rows)), ROWS).repartition(7)
    f = lambda df: dedupe.latest_per_key(df, "k", ["t", "p"], carry=["v"], count_as="rows").collect()
    assert f(one) == f(two)


def test_hot_key_is_combined_before_the_shuffle(spark):
    # One key holds most rows; the partial aggregate keeps its shuffle to one row per partition.
    rows = [("hot", f"2024-01-01 {i % 24:02d}:00:00", "x", str(i)) for i in range(3000)] + [
        (f"k{i}", "2024-01-01 00:00:00", "x", str(i)) for i in range(100)
    ]
    df = spark.createDataFrame(rows, ROWS).repartition(6)
    out = dedupe.latest_per_key(df, "k", ["t"], carry=["v"], count_as="rows")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan
    hot = [r for r in out.collect() if r["k"] == "hot"][0]
    assert hot["rows"] == 3000 and hot["t"] == "2024-01-01 23:00:00"


def test_flag_duplicates_keeps_every_row(spark):
    df = spark.createDataFrame([("a", "1"), ("a", "1"), ("b", "2"), (None, "3"), (None, "4")], "k string, id string")
    out = Counter((r["k"], r["id"], r["is_duplicated"]) for r in dedupe.flag_duplicates(df, "k").collect())
    assert out == Counter({("a", "1", True): 2, ("b", "2", False): 1, (None, "3", False): 1, (None, "4", False): 1})


def test_existence_and_missing_keys(spark):
    left = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (" c",)], "k string")
    right = spark.createDataFrame([("b",), ("c",), (None,)], "k2 string")
    got = {tuple(r) for r in align.check_existence(left, right, "k", "k2", missing_from_right="R", missing_from_left="L").collect()}
    assert got == {("R", "a"), ("R", " c"), ("L", "c")}
    assert {r[0] for r in align.missing_keys(left, right, "k", "k2").collect()} == {"a", " c"}


def test_one_to_many_alignment_is_a_full_join(spark):
    one = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, x int")
    many = spark.createDataFrame([("a", 10), ("a", 11), ("c", 12), (None, 13)], "mk string, y int")
    got = Counter(tuple(r) for r in align.align_one_to_many(one, many, "k", "mk").select("k", "x", "mk", "y").collect())
    want = Counter(tuple(r) for r in one.join(many, one["k"] == many["mk"], "full").select("k", "x", "mk", "y").collect())
    assert got == want


def test_check_suite_counts(spark):
    df = spark.createDataFrame(
        [("U1", "a"), ("U1", "b"), ("U123456", "z"), (None, "a"), ("U2", None)], "id string, s string"
    )
    suite = [
        checks.Check("id", "not_null"),
        checks.Check("id", "unique"),
        checks.Check("s", "accepted_values", values=("a", "b")),
        checks.Check("id", "length_between", lo=0, hi=5),
    ]
    got = {(r["column_name"], r["check_name"]): (r["failures"], r["passed"]) for r in checks.run_checks(df, "t", suite).collect()}
    assert got == {
        ("id", "not_null"): (1, False),
        ("id", "unique"): (1, False),
        ("s", "accepted_values"): (1, False),
        ("id", "length_between"): (1, False),
    }


def test_lookup_with_repeated_key_is_rejected(spark):
    good = spark.createDataFrame([("a", "A"), ("b", "B")], "k string, v string")
    checked_lookup(good, "k")
    bad = spark.createDataFrame([("a", "A"), ("a", "B")], "k string, v string")
    with pytest.raises(LookupKeyError):
        checked_lookup(bad, "k")


def test_large_lookup_is_not_broadcast(spark):
    df = spark.range(50).selectExpr("cast(id as string) as k")
    assert "ResolvedHint" not in checked_lookup(df, "k", max_rows=10)._jdf.queryExecution().analyzed().toString()
    assert "ResolvedHint" in checked_lookup(df, "k", max_rows=100)._jdf.queryExecution().analyzed().toString()


def test_single_checks_return_violations(spark):
    df = spark.createDataFrame([("a", "x"), ("bb", None), ("ccc", "x"), (None, "y")], "s string, t string")
    assert [r["s"] for r in checks.check_not_null(df, "t").collect()] == ["bb"]
    assert {r["s"] for r in checks.check_length_between(df, "s", 1, 2).collect()} == {"ccc"}
    outside = {(r["t"], r["count"]) for r in checks.check_accepted_values(df, "t", ["x"]).collect()}
    assert outside == {("y", 1)}
    assert {(r["t"], r["count"]) for r in checks.check_unique(df, "t").collect()} == {("x", 2)}


def test_hot_keys_keep_all_rows(spark):
    # One key holds most rows (made up).
    many = spark.createDataFrame([("hot", i) for i in range(200)] + [("k1", 1), ("k2", 2), (None, 3)], "k string, v int")
    one = spark.createDataFrame([("hot", "H"), ("k1", "A"), ("k3", "C")], "ok string, w string")
    flagged = dedupe.flag_duplicates(many, "k")
    assert Counter((r["k"], r["is_duplicated"]) for r in flagged.collect()) == Counter(
        {("hot", True): 200, ("k1", False): 1, ("k2", False): 1, (None, False): 1}
    )
    got = Counter(tuple(r) for r in align.align_one_to_many(one, many, "ok", "k").collect())
    want = Counter(tuple(r) for r in many.join(one, many["k"] == one["ok"], "full").select(*many.columns, *one.columns).collect())
    assert got == want
