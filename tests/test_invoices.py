"""The mirrored invoices against a plain reading of all messages."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from basketlens.plans import streaming_jobs
from basketlens.schemas import MESSAGE_WITH_HEADERS
from basketlens.session import fresh_folder
from basketlens.streaming import invoices


def text_of(value):
    return value if value is None or isinstance(value, str) else json.dumps(value, separators=(",", ":"))


def usable(message):
    """(key, version, state) of a message, or None for one that breaks the rules."""
    versions = [h.value for h in message.headers or [] if h.key == "version"]
    digits = bytes(versions[-1]).decode("utf-8", "replace") if versions and versions[-1] is not None else ""
    if message.key is None or not (digits.isascii() and digits.isdigit()) or int(digits) >= 2**63:
        return None
    key = bytes(message.key).decode()
    if message.value is None:
        return key, int(digits), None
    try:
        state = json.loads(bytes(message.value))
    except ValueError:
        return None
    lines = state.get("Lines") if isinstance(state, dict) else None
    return (key, int(digits), state) if isinstance(lines, list) and all(isinstance(x, dict) for x in lines) else None


def by_hand(messages):
    """Lines of every current invoice, and the number of messages that can't be used."""
    best, bad = {}, 0
    for m in messages:
        if (found := usable(m)) is None:
            bad += 1
            continue
        key, version, state = found
        order = (version, -m.timestamp.timestamp(), -m.partition, -m.offset)
        if key not in best or order > best[key][0]:
            best[key] = (order, version, state)
    rows = []
    for key, (_, version, state) in best.items():
        for i, line in enumerate(state["Lines"] if state else [], 1):
            quantity, price = line.get("Quantity"), line.get("UnitPrice")
            quantity = quantity if type(quantity) is int and abs(quantity) < 2**31 else None
            price = float(price) if type(price) in (int, float) else None
            rows.append((key, i, version, *(text_of(state.get(c)) for c in ("InvoiceDate", "CustomerID", "Country")), text_of(line.get("StockCode")), quantity, price))
    return sorted(rows, key=repr), bad


def found(lines):
    return sorted(map(tuple, lines.collect()), key=repr)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_mirror_equals_a_plain_reading(spark, request, which):
    folder = request.getfixturevalue(which)
    expected, _ = by_hand(spark.read.parquet(f"{folder}/invoice_changes.parquet").collect())
    assert expected and found(streaming_jobs.mirror_invoices(spark, folder)) == expected


def test_order_copies_and_restarts_change_nothing(spark, odd, monkeypatch):
    monkeypatch.setattr(invoices, "MERGED_EVERY", 2)
    messages = spark.read.schema(MESSAGE_WITH_HEADERS).parquet(f"{odd}/invoice_changes.parquet")
    expected, bad = by_hand(messages.collect())
    work = fresh_folder(spark, "test-mirror")
    part = F.pmod(F.xxhash64("partition", "offset"), F.lit(3))

    def arrive(rows):
        rows.coalesce(1).write.mode("append").parquet(f"{work}/source")
        stream = spark.readStream.schema(MESSAGE_WITH_HEADERS).option("maxFilesPerTrigger", 1).parquet(f"{work}/source")
        invoices.start_mirror(stream, f"{work}/mirror", f"{work}/checkpoint", trigger=None).awaitTermination()

    for number in (2, 0, 1):
        arrive(messages.where(part == number))
    assert found(invoices.read_lines(spark, f"{work}/mirror")) == expected
    assert invoices.read_quarantine(spark, f"{work}/mirror").where("reason IS NOT NULL").count() == bad
    arrive(messages.where((part == 2) & F.col("key").isNotNull()))  # delivered again
    assert found(invoices.read_lines(spark, f"{work}/mirror")) == expected


def test_messages_that_break_the_rules_change_nothing(spark):
    # Messages made up for the test.
    at = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    good = '{"Country": "Norway", "Lines": [{"StockCode": "a", "Quantity": "many", "UnitPrice": 1.5}, {}]}'
    cases = [
        ("1", good, [("version", "2")], None),
        ("1", None, [("version", "1")], None),
        ("2", good, [("version", "x"), ("version", "3")], None),
        ("3", '{"Lines": []}', [("version", "1")], None),
        (None, good, [("version", "9")], "no key"),
        ("1", good, [("version", "3"), ("version", None)], "no valid version"),
        ("1", good, [("Version", "3")], "no valid version"),
        ("1", good, [("version", "99999999999999999999")], "no valid version"),
        ("1", good, None, "no valid version"),
        ("1", "", [("version", "3")], "not a JSON object"),
        ("1", "[]", [("version", "3")], "not a JSON object"),
        ("1", '{"lines": []}', [("version", "3")], "no list of lines"),
        ("1", '{"Lines": {"StockCode": "a"}}', [("version", "3")], "no list of lines"),
        ("1", '{"Lines": [{"StockCode": "a"}, 7]}', [("version", "3")], "no list of lines"),
        ("1", '{"Lines": [{"StockCode": "a"}, null]}', [("version", "3")], "no list of lines"),
        ("1", '{"Lines": [[{"StockCode": "a"}]]}', [("version", "3")], "no list of lines"),
        ("1", '{"Lines": ["{}"]}', [("version", "3")], "no list of lines"),
        ("1", '{"Lines": [""]}', [("version", "3")], "no list of lines"),
    ]

    def raw(text):
        return None if text is None else text.encode()

    rows = [(raw(k), raw(v), "t", 0, i, at, 0, h and [(name, raw(x)) for name, x in h]) for i, (k, v, h, _) in enumerate(cases)]
    judged = invoices.judged(spark.createDataFrame(rows, MESSAGE_WITH_HEADERS))
    assert [r.reason for r in judged.orderBy("offset").collect()] == [c[3] for c in cases]
    state = {r.InvoiceNo: r for r in invoices.newest(judged.where("reason IS NULL").select("change.*")).collect()}
    assert {k: r.version for k, r in state.items()} == {"1": 2, "2": 3, "3": 1}
    assert [tuple(line) for line in state["1"].state.Lines] == [("a", None, 1.5), (None, None, None)]
