"""Properties that must hold for any input."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlint.operators.dedupe import latest_per_key
from ledgerlint.plans.models import SubscriptionModels

KEYS = st.sampled_from(["a", "b", "c", None])
TEXT = st.one_of(st.none(), st.sampled_from(["", " ", "2024-01-01", "2024-01-02", "x", "Z", "é"]))
ROWS = st.lists(st.tuples(KEYS, TEXT, TEXT, TEXT), min_size=1, max_size=25)


def _desc_nulls_last(values):
    # Descending with NULLs last, as a sortable key: present values first, larger first.
    return tuple((v is not None, v.encode() if v is not None else b"") for v in values)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_latest_per_key_matches_a_sort(spark, rows):
    df = spark.createDataFrame(rows, "k string, a string, b string, c string")
    got = {r["k"]: (r["a"], r["b"], r["c"], r["n"]) for r in latest_per_key(df, "k", ["a", "b"], carry=["c"], count_as="n").collect()}
    want = {}
    for k in {r[0] for r in rows}:
        group = [r for r in rows if r[0] == k]
        best = max(group, key=lambda r: _desc_nulls_last(r[1:]))
        want[k] = (best[1], best[2], best[3], len(group))
    assert got == want


def test_invariants_on_real_tables(spark, odd_dir):
    m = SubscriptionModels(spark, odd_dir)
    rec = m.reconciled
    keyed = rec.where(F.col("user_id").isNotNull())
    assert keyed.count() == keyed.select("user_id").distinct().count()
    assert rec.where(F.col("missing_in_internal") & F.col("missing_in_billing")).count() == 0
    pairs = Counter((r["user_id"], r["dq_issue"]) for r in m.issues.collect())
    assert max(pairs.values()) == 1
