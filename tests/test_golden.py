"""End to end on a small hand-made landing folder: CSV -> bronze -> silver -> gold -> sinks."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerline.errors import LoadCheckError
from ledgerline.plans.daily import run_daily
from ledgerline.sources import publish

# Made-up orders and price lists for the test.
ORDERS_CSV = '''CustomerID,EmployeeID,OrderDate,ShipperID,products
10,1,2023-12-31 09:00:00,1,"[{""ProductID"": 1, ""Quantity"": 2}, {""ProductID"": 2, ""Quantity"": 4}]"
11,2,2023-12-31 17:30:00,2,"[{'ProductID': 1, 'Quantity': 1}]"
10,1,2024-01-01 00:00:00,1,"[{""ProductID"": 99, ""Quantity"": 5}, {""ProductID"": 3, ""Quantity"": 2.9}]"
12,3,2024-01-15 00:00:00,3,[]
13,3,2024-01-15 00:00:00,3,not json
11,2,2024-02-29 00:00:00,2,"[{""ProductID"": 2}, {""Quantity"": 7}, {""ProductID"": 4, ""Quantity"": ""3""}]"
12,1,2024-02-29 00:00:00,1,"[{""ProductID"": 1, ""Quantity"": 3}, {""ProductID"": 1, ""Quantity"": -1}]"
'''

PRODUCTS_CSV = '''ProductID,ProductName,SuppliersID,CategoryID,Unit,Price
1,Rye loaf,1,1,1 kg,2.5
2,"Tea, green",1,2,20 bags,10.25
3,Käse,2,3,500 g,
4,,2,3,1 jar,4.0
5,Unsold jam,3,3,1 jar,7.0
'''

DAY = dt.date(2024, 3, 1)
INSTANT = dt.datetime(2024, 3, 1, 6, 0, tzinfo=dt.timezone.utc)

EXPECTED_LINES = [
    (1, dt.datetime(2023, 12, 31, 9), 10, 1, "Rye loaf", 2, 2.5, 5.0),
    (1, dt.datetime(2023, 12, 31, 9), 10, 2, "Tea, green", 4, 10.25, 41.0),
    (2, dt.datetime(2023, 12, 31, 17, 30), 11, 1, "Rye loaf", 1, 2.5, 2.5),
    (3, dt.datetime(2024, 1, 1), 10, 99, "", 5, 0.0, 0.0),
    (3, dt.datetime(2024, 1, 1), 10, 3, "Käse", 2, 0.0, 0.0),
    (6, dt.datetime(2024, 2, 29), 11, 2, "Tea, green", 0, 10.25, 0.0),
    (6, dt.datetime(2024, 2, 29), 11, None, "", 7, 0.0, 0.0),
    (6, dt.datetime(2024, 2, 29), 11, 4, "", 3, 4.0, 12.0),
    (7, dt.datetime(2024, 2, 29), 12, 1, "Rye loaf", 3, 2.5, 7.5),
    (7, dt.datetime(2024, 2, 29), 12, 1, "Rye loaf", -1, 2.5, -2.5),
]

EXPECTED_MARTS = {
    "sales_per_order": [
        (1, dt.date(2023, 12, 31), 46.0, 6), (2, dt.date(2023, 12, 31), 2.5, 1),
        (3, dt.date(2024, 1, 1), 0.0, 7), (6, dt.date(2024, 2, 29), 12.0, 10),
        (7, dt.date(2024, 2, 29), 5.0, 2),
    ],
    "sales_by_day": [
        (dt.date(2023, 12, 31), 48.5, 7), (dt.date(2024, 1, 1), 0.0, 7), (dt.date(2024, 2, 29), 17.0, 12),
    ],
    "sales_by_month": [(2023, 12, 48.5, 7), (2024, 1, 0.0, 7), (2024, 2, 17.0, 12)],
    "sales_by_year": [(2023, 48.5, 7), (2024, 17.0, 19)],
    "sales_by_product": [
        (1, "Rye loaf", 12.5, 5), (2, "Tea, green", 41.0, 4), (3, "Käse", 0.0, 2),
        (4, "", 12.0, 3), (99, "", 0.0, 5), (None, "", 0.0, 7),
    ],
}


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def _landing(spark, orders_text=ORDERS_CSV, products_text=PRODUCTS_CSV, day=DAY):
    root = tempfile.mkdtemp(prefix="landing-")
    files = []
    for feed, text, name in (("orders", orders_text, "orders-1.csv"), ("products", products_text, "products-1.csv")):
        if text is None:
            continue
        rel = f"landing/{feed}/{day}/{name}"
        os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
        with open(os.path.join(root, rel), "w", encoding="utf-8") as fh:
            fh.write(text)
        header = text.split("\n", 1)[0] if text else None
        files.append((rel, feed, day, dt.datetime(2024, 3, 1, 1, 0), header))
    manifest = spark.createDataFrame(
        files, "file_name string, feed string, load_date date, arrived_at timestamp, header string"
    )
    return root, manifest


def test_one_call_runs_a_day_from_two_paths(spark):
    root, _ = _landing(spark)
    out = tempfile.mkdtemp(prefix="daily-")
    orders, prices = f"{root}/landing/orders", f"{root}/landing/products/{DAY}/products-1.csv"
    written = run_daily(spark, orders, prices, out, INSTANT, database="daily_marts")
    assert {(w.layer, w.name): w.rows for w in written}[("silver", "order_lines")] == 10
    for name, expected in EXPECTED_MARTS.items():
        assert _sorted(spark.read.parquet(publish.parquet_copy_path(out, name)).collect()) == _sorted(expected), name
    quiet = tempfile.mkdtemp(prefix="daily-")
    run_daily(spark, orders, None, quiet, INSTANT, publish=False)
    assert os.listdir(quiet) == ["lake"]
    with pytest.raises(LoadCheckError, match="no orders file"):
        run_daily(spark, f"{root}/nothing", prices, quiet, INSTANT)


def test_copies_are_compared_with_a_tolerance(spark):
    mart = spark.createDataFrame([(1, "a", 100.0), (2, None, 5.0)], "id bigint, name string, revenue double")
    off = lambda factor: mart.withColumn("revenue", F.col("revenue") * factor)
    assert publish.same_rows(off(1 + 1e-12), mart) and not publish.same_rows(off(1 + 1e-6), mart)
    assert not publish.same_rows(mart.union(mart.limit(1)), mart) and not publish.same_rows(mart.limit(1), mart)
    blank = mart.fillna("")
    assert publish.same_rows(blank, mart, blank_is_null=True) and not publish.same_rows(blank, mart)
