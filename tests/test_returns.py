"""Returned units against a unit-by-unit queue, and recommendations by either join."""

import datetime as dt
import random
from collections import Counter, deque

import pytest

from basketlens.operators import companions, returns
from basketlens.plans import landed_reports
from tests.support import assert_same_rows

LINES = "InvoiceNo string, StockCode string, Quantity int, invoice_time timestamp, CustomerID string"


def one_by_one(lines) -> Counter:
    """Every unit goes through a queue of its own."""
    queues, matched = {}, Counter()
    for r in sorted((r for r in lines if r.CustomerID and r.Quantity), key=lambda r: (r.invoice_time, r.Quantity < 0, r.InvoiceNo)):
        held = queues.setdefault((r.CustomerID, r.StockCode), deque())
        if r.Quantity > 0:
            held.extend([r.InvoiceNo] * r.Quantity)
            continue
        for _ in range(-r.Quantity):
            matched[r.CustomerID, r.StockCode, r.InvoiceNo, held.popleft() if held else None] += 1
    return matched


def as_counter(matches) -> Counter:
    rows = matches.collect()
    found = Counter({(r.CustomerID, r.StockCode, r.return_invoice, r.purchase_invoice): r.units for r in rows})
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("block", [1, 7, 10_000])
def test_units_match_as_in_a_queue(spark, monkeypatch, block):
    monkeypatch.setattr(returns, "BLOCK_UNITS", block)
    rng = random.Random(5)
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [
        (str(rng.randrange(60)), rng.choice("ab"), rng.randint(-9, 9), start + dt.timedelta(hours=6 * rng.randrange(40)), rng.choice(["1", "2", "2", "2", "", None]))
        for _ in range(600)
    ]
    lines = spark.createDataFrame(rows, LINES)
    expected = one_by_one(lines.collect())
    assert any(key[3] is None for key in expected) and as_counter(returns.match_returns(lines)) == expected


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_returns_of_the_curated_history(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = one_by_one(landed_reports.curate_history(spark, folder).collect())
    assert expected and as_counter(landed_reports.match_returns(spark, folder)) == expected


def test_no_lines_give_no_matches(spark):
    assert returns.match_returns(spark.createDataFrame([], LINES)).count() == 0


def test_a_large_catalogue_is_joined_by_a_shuffle(spark, sf001, monkeypatch):
    monkeypatch.setattr(companions, "BROADCAST_PAIRS", 0)
    monkeypatch.setattr(companions, "OWNED_PER_TASK", 100)
    assert_same_rows(landed_reports.recommend_to_customers(spark, sf001), landed_reports.RECOMMEND_TO_CUSTOMERS_SQL, sf001)


def test_parts_of_the_pairs_give_each_customer_the_best_of_all(spark, monkeypatch):
    monkeypatch.setattr(companions, "BROADCAST_PAIRS", 0)
    monkeypatch.setattr(companions, "PAIRS_PER_TASK", 300)
    monkeypatch.setattr(companions, "OWNED_PER_TASK", 100)
    rng = random.Random(3)
    rows = [(str(rng.randrange(150)), f"p{min(rng.randrange(60), rng.randrange(60))}", 1, None, str(rng.randrange(40))) for _ in range(600)]
    held, owned = {}, {}
    for invoice, code, _, _, customer in rows:
        held.setdefault(code, set()).add(invoice)
        owned.setdefault(customer, set()).add(code)
    expected = set()
    for customer, own in owned.items():
        fits = {code: sum(len(held[code] & held[o]) for o in own) / (len(held[code]) + 10) for code in held.keys() - own}
        best = sorted((-fit, code) for code, fit in fits.items() if fit)[:5]
        expected |= {(customer, rank, code, -fit) for rank, (fit, code) in enumerate(best, 1)}
    got = companions.recommend_to_customers(spark.createDataFrame(rows, LINES)).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
