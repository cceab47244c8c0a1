"""Item list parsing, order dates and prices on hand-written cells, odd ones included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.dates import parse_order_date
from ledgerline.functions.payload import with_payload
from ledgerline.functions.prices import parse_price, price_is_bad
from ledgerline.settings import prepare_session

# (cell, gate, status, reason, items)
PAYLOADS = [
    ('[{"ProductID": 1, "Quantity": 2}]', False, "items", None, [(1, 2)]),
    ("[{'ProductID': 1, 'Quantity': 2}]", False, "items", None, [(1, 2)]),
    ('[{"ProductID":1,"ProductID":2}]', False, "items", None, [(2, 0)]),
    (' [ {"Quantity": 2.9} ] ', False, "items", None, [(None, 2)]),
    ('[{"Quantity": -2.9}]', False, "items", None, [(None, -2)]),
    ('[{"Quantity": "3"}]', False, "items", None, [(None, 3)]),
    ('[{"Quantity": true}, {"Quantity": false}]', False, "items", None, [(None, 1), (None, 0)]),
    ('[{"ProductID": "7"}]', False, "items", None, [(7, 0)]),
    ('[{"productid": 3, "Quantity": 1}]', False, "items", None, [(None, 1)]),
    ('[{"ProductID": 5, "Quantity": 1}, {"ProductID": 5, "Quantity": 1}]', False, "items", None, [(5, 1), (5, 1)]),
    ('[\n  {"ProductID": 5, "Quantity": 5}\n]', False, "items", None, [(5, 5)]),
    ("[]", False, "none", "empty", None),
    ("[ ]", False, "none", "empty", None),
    ("{}", False, "none", "empty", None),
    ('""', False, "none", "empty", None),
    ('[{"a":1}]]', False, "none", "unreadable", None),
    ('[{"ProductID": 1}] x', False, "none", "unreadable", None),
    ('[{"ProductID": 9, "Quantity": 9}, {"Pr', False, "none", "unreadable", None),
    ("ProductID=4;Quantity=2", False, "none", "unreadable", None),
    ('[{"ProductID": 01, "Quantity": 1}]', False, "none", "unreadable", None),
    ("[{'ProductName': 'Chef Anton's', 'ProductID': 1}]", False, "none", "unreadable", None),
    (None, True, "gate", None, None),
    ("", True, "gate", None, None),
    ("   ", True, "gate", None, None),
    ("N/A", True, "gate", None, None),
    ("null", True, "gate", None, None),
    ("NaN", True, "gate", None, None),
    ('"x"', True, "gate", None, None),
    ("5", True, "gate", None, None),
    ("true", True, "gate", None, None),
    ('{"ProductID": 1}', True, "gate", None, None),
    ("[1]", True, "gate", None, None),
    ("[null]", True, "gate", None, None),
    ('[{"Quantity": null}]', True, "gate", None, None),
    ('[{"Quantity": "2.9"}]', True, "gate", None, None),
    ('[{"Quantity": [1]}]', True, "gate", None, None),
    ('[{"ProductID": 7.5}]', True, "gate", None, None),
    ('[{"ProductID": "abc"}]', True, "gate", None, None),
    ('[{"ProductID": null}]', True, "gate", None, None),
    ('[{"ProductID": 1, "Quantity": 99999999999999999999}]', True, "gate", None, None),
    ('[{"Quantity": "99999999999999999999"}]', True, "gate", None, None),
    ('[{"ProductID": 99999999999999999999}]', True, "gate", None, None),
    ('[{"ProductID": 1, "Quantity": 1000000000000000000}]', False, "items", None, [(1, 10**18)]),
]


def test_payload_cases(spark):
    prepare_session(spark)
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(PAYLOADS)], "i int, products string")
    got = {r.i: r for r in with_payload(df).select("i", "payload.*").collect()}
    for i, (cell, gate, status, reason, items) in enumerate(PAYLOADS):
        r = got[i]
        assert (r.gate, r.status, r.reason) == (gate, status, reason), cell
        assert (None if r["items"] is None else [tuple(x) for x in r["items"]]) == items, cell


DATES = [
    ("2024-02-29", dt.datetime(2024, 2, 29)),
    ("2023-12-31 23:59:59", dt.datetime(2023, 12, 31, 23, 59, 59)),
    (" 2024-01-01T10:11:12.123456 ", dt.datetime(2024, 1, 1, 10, 11, 12, 123456)),
    ("2024-02-30", None),
    ("2024-01-01 10:11:12.1234567", None),
    ("2024-01-01 24:00:00", None),
    ("31/12/2023", None),
    ("n/a", None),
    ("", None),
    (None, None),
]


def test_order_dates(spark):
    df = spark.createDataFrame([(i, d[0]) for i, d in enumerate(DATES)], "i int, t string")
    got = {r.i: r.ts for r in df.select("i", parse_order_date(F.col("t")).alias("ts")).collect()}
    assert [got[i] for i in range(len(DATES))] == [d[1] for d in DATES]


PRICES = [
    ("18.5", 18.5, False), ("18.50", 18.5, False), (" 18 ", 18.0, False), ("-1e2", -100.0, False),
    ("NA", None, False), ("N/A", None, False), ("null", None, False), ("NaN", None, False),
    (None, None, False), ("", None, False), ("12,50", None, True), ("free", None, True),
]


def test_prices(spark):
    df = spark.createDataFrame([(i, p[0]) for i, p in enumerate(PRICES)], "i int, p string")
    rows = df.select("i", parse_price(F.col("p")).alias("v"), price_is_bad(F.col("p")).alias("b")).collect()
    got = {r.i: (r.v, r.b) for r in rows}
    assert [got[i] for i in range(len(PRICES))] == [(p[1], p[2]) for p in PRICES]


@pytest.mark.parametrize("n", [300, 100_000])
def test_long_item_lists(spark, n):
    items = ", ".join('{"ProductID": %d, "Quantity": 2}' % i for i in range(n))
    df = spark.createDataFrame([(1, f"[{items}]"), (2, f"[{items}] x"), (3, f"[{items}")], "i int, products string")
    got = {r.i: r for r in with_payload(df).select("i", "payload.status", "payload.n_items").collect()}
    assert (got[1].status, got[1].n_items) == ("items", n)
    assert got[2].status == got[3].status == "none"


def test_counting_items_extracts_none(spark):
    """Item counts alone must not cost the extraction of every product and quantity."""
    # Lists made up for the test.
    texts = ["[]", "[{'ProductID': 1, 'Quantity': 2}]", '[{"ProductID":1,"Quantity":2}, {"ProductID":3,"Quantity":4}]', '[{"ProductID": 5}]']
    parsed = with_payload(spark.createDataFrame([(t,) for t in texts], "products string")).select("products", "payload.n_items")
    assert {r["products"]: r["n_items"] for r in parsed.collect()} == dict(zip(texts, [0, 1, 2, 1]))
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_extract_all" not in plan and "translate(" not in plan


def test_items_of_plain_lists_are_read_by_compiled_code(spark):
    rows = spark.createDataFrame([('[{"ProductID": -0, "Quantity": 999999999999999999}]',)], "products string")
    items = with_payload(rows).select("payload.items")
    assert [tuple(item) for item in items.first()["items"]] == [(0, 999999999999999999)]
    assert "zip_with" not in items._jdf.queryExecution().optimizedPlan().toString()
