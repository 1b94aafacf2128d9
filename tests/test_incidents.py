"""Outages, split subscriptions, uncovered charges, subscriber movement and subtotals."""

from __future__ import annotations

from fractions import Fraction
from math import comb

import pytest

from ledgerlint import vocab
from ledgerlint.jobs import history, incidents
from ledgerlint.jobs import reconciliation as rec
from ledgerlint.operators.bursts import chance_of_as_many

from oracle import compare

CASES = {
    "link_split_subscriptions": (incidents.link_split_subscriptions, incidents.LINK_SPLIT_SUBSCRIPTIONS_SQL),
    "charges_without_active_plan": (history.charges_without_active_plan, history.CHARGES_WITHOUT_ACTIVE_PLAN_SQL),
    "monthly_subscriber_movement": (history.monthly_subscriber_movement, history.MONTHLY_SUBSCRIBER_MOVEMENT_SQL),
    "issue_subtotals": (rec.issue_subtotals, rec.ISSUE_SUBTOTALS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, odd_dir, name):
    job, sql = CASES[name]
    found = job(spark, odd_dir)
    ok, message = compare(found, odd_dir, sql)
    assert ok, message


@pytest.fixture
def source(spark, tmp_path):
    """A folder of raw tables with the given internal and billing rows, made up for the test."""
    lookups = {"plan_mapping": [("Trial", "TRIAL")], "status_mapping": [("active", "ACTIVE"), ("canceled", "CANCELED")]}

    def write(internal, billing):
        for name, rows, columns in (
            (vocab.INTERNAL, internal, vocab.INTERNAL_COLUMNS),
            (vocab.BILLING, billing, vocab.BILLING_COLUMNS),
            *((n, rows, [c.split()[0] for c in vocab.LOOKUP_COLUMNS[n].split(", ")]) for n, rows in lookups.items()),
        ):
            spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def test_chance_is_the_exact_binomial_tail():
    for n, k, p in ((20, 9, 0.1), (300, 40, 0.05), (5, 5, 0.25), (1000, 31, 0.01)):
        q = Fraction(p)
        exact = float(sum(comb(n, i) * q**i * (1 - q) ** (n - i) for i in range(k, n + 1)))
        assert chance_of_as_many(n, k, p) == pytest.approx(exact, rel=1e-9)
    assert chance_of_as_many(10, 0, 0.0) == chance_of_as_many(10, 10, 1.0) == chance_of_as_many(10, 1, 0.1) == 1


def test_a_planted_outage_is_found(spark, source):
    internal, billing = [], []
    for day in range(1, 29):
        for i in range(50):
            user, date = f"U{day * 100 + i}", f"2024-02-{day:02}"
            internal.append((user, "TRIAL", "active", date, None, f"{date} 09:00:00"))
            if i % 25 and not (day == 17 and i < 30):
                billing.append((user, "Trial", "active", f"{date} 23:30:00", None, None))
    internal += [("X", None, None, "2024-02-30", None, None), (None, None, None, "2024-02-01", None, None), internal[0]]
    found = {(r["system"], r["day"].day): (r["users"], r["missing_users"], r["outage"]) for r in incidents.outage_days(spark, source(internal, billing)).collect()}
    assert found == {
        **{("billing", d): (50, 30 if d == 17 else 2, d == 17) for d in range(1, 29)},
        **{("internal", d): (20 if d == 17 else 48, 0, False) for d in range(1, 29)},
    }


def test_ids_one_typing_error_apart_are_linked(spark, source):
    time = "2024-03-01 10:00:00"
    internal = [(i, "TRIAL", "active", "2024-03-01", None, t) for i, t in [
        ("AB12", time), ("x", time), (" é9 ", time), ("FAR", "2024-03-01 12:00:01"), ("ON", "2024-03-01 12:00:00"), ("AAB", time), ("", time), ("BCDE", time), ("NOTIME", None)
    ]]
    billing = [(i, "Trial", "active", time, None, None) for i in ("BA12", "ab1", "AB123", "AB1X", "AB21", "CB13", "Y", "É9", "FARM", "ONE", "ABA", " ", "ABCD", "NOTIMEX")]
    found = {(r["internal_id"], r["billing_id"]): r["lag_seconds"] for r in incidents.link_split_subscriptions(spark, source(internal, billing)).collect()}
    assert found == {
        **{("AB12", b): 0 for b in ("BA12", "ab1", "AB123", "AB1X", "AB21")},
        ("x", "Y"): 0,
        (" é9 ", "É9"): 0,
        ("ON", "ONE"): 7200,
        ("AAB", "ABA"): 0,
    }


def test_charges_are_excused_by_a_nearby_active_state(spark, source):
    internal = [
        ("a", "TRIAL", "canceled", None, None, "2024-03-01 10:00:00"),
        ("a", "TRIAL", "active", None, None, "2024-03-01 14:00:00"),
        ("a", "TRIAL", "canceled", None, None, "2024-03-01 15:00:00"),
        ("a", "TRIAL", "unknown", None, None, "2024-03-02 10:00:00"),
    ]
    paid = ["09:59:59", "10:00:00", "11:59:59", "12:00:00", "14:30:00", "16:59:59", "17:00:00", "17:00:00"]
    billing = [("a", None, None, f"2024-03-01 {t}", None, None) for t in paid] + [("a", None, None, "2024-03-02 11:00:00", None, None)]
    found = history.charges_without_active_plan(spark, source(internal, billing)).collect()
    assert sorted(r["paid_at"].strftime("%H:%M:%S") for r in found) == ["02:00:00", "03:59:59", "09:00:00"]
