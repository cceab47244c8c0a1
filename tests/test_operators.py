"""Numbering, sampling and ranking checked against brute force on small built inputs."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from ledgerline.operators.marts import sampled_sales_by_month, sales_by_month, top_products_by_revenue
from ledgerline.operators.numbering import assign_order_ids, rank_within


def _brute_ids(rows):
    by_load = {}
    for load, name, pos in rows:
        by_load.setdefault(load, []).append((name, pos))
    out = {}
    for load, items in by_load.items():
        for i, (name, pos) in enumerate(sorted(items), start=1):
            out[(name, pos)] = i
    return out


def test_order_ids_follow_file_order(spark):
    d1, d2 = dt.date(2025, 1, 7), dt.date(2025, 1, 8)
    rows = []
    for name, n in (("b/orders-2.csv", 40), ("a/orders-1.csv", 25), ("a/orders-10.csv", 7)):
        rows += [(d1, name, i) for i in range(1, n + 1)]
    rows += [(d2, "a/orders-1.csv", i) for i in range(1, 31)]
    # A file whose positions have gaps takes the exact ranking path.
    rows += [(d2, "z/orders-3.csv", p) for p in (3, 9, 10, 27, 100, 101)]
    random.Random(7).shuffle(rows)
    df = spark.createDataFrame(rows, "load_date date, file_name string, row_no bigint").repartition(5)
    got = {(r.file_name, r.row_no): r.OrderID for r in assign_order_ids(df).collect()}
    want = _brute_ids(rows)
    assert got == want


def test_rank_within_one_huge_group(spark):
    values = list(range(0, 3000, 3))
    random.Random(3).shuffle(values)
    df = spark.createDataFrame([("hot", v) for v in values] + [("cold", 5)], "g string, v bigint")
    got = {(r.g, r.v): r.rk for r in rank_within(df, ["g"], "v", "rk").collect()}
    assert got[("cold", 5)] == 1
    assert [got[("hot", v)] for v in sorted(values)] == list(range(1, len(values) + 1))


def _lines(spark, n_orders=4000, seed=11):
    rnd = random.Random(seed)
    rows = []
    for oid in range(1, n_orders + 1):
        ts = dt.datetime(2024, rnd.randint(1, 12), rnd.randint(1, 28), rnd.randint(0, 23))
        for _ in range(rnd.randint(1, 4)):
            q = rnd.randint(-2, 20)
            price = rnd.choice([0.0, 1.25, 2.5, 10.99, 33.3])
            pid = rnd.choice([1, 2, 3, None])
            rows.append((oid, ts, pid, f"p{pid}" if pid else "", q, q * price))
    return spark.createDataFrame(
        rows,
        "OrderID bigint, OrderDate timestamp_ntz, ProductID bigint, ProductName string, Quantity bigint, Revenue double",
    )


def test_sampled_months_within_bound_and_repeatable(spark):
    lines = _lines(spark)
    f = 0.2
    exact = {(r.year, r.month): (r.revenue, r.quantity) for r in sales_by_month(lines).collect()}
    per_order = lines.groupBy("OrderID", F.month("OrderDate").alias("m")).agg(
        F.sum("Revenue").alias("r"), F.sum("Quantity").alias("q")
    ).collect()
    sq_r, sq_q = {}, {}
    for r in per_order:
        sq_r[r.m] = sq_r.get(r.m, 0.0) + r.r ** 2
        sq_q[r.m] = sq_q.get(r.m, 0.0) + r.q ** 2
    est = sampled_sales_by_month(lines, f, seed=5).collect()
    assert est == sampled_sales_by_month(lines, f, seed=5).collect()
    assert len(est) >= 10
    for r in est:
        rev, qty = exact[(r.year, r.month)]
        assert abs(r.revenue - rev) <= 10 * math.sqrt((1 - f) / f * sq_r[r.month]) + 1e-6
        assert abs(r.quantity - qty) <= 10 * math.sqrt((1 - f) / f * sq_q[r.month]) + 1e-6
        assert r.sampled_orders > 0


def test_top_products_ties(spark):
    rows = [(3, "c", 10.0, 1), (None, "", 10.0, 2), (1, "b", 10.0, 3), (1, "a", 10.0, 4), (2, "x", 50.0, 5), (9, "z", 1.0, 6)]
    df = spark.createDataFrame(rows, "ProductID bigint, ProductName string, revenue double, quantity bigint")
    got = [tuple(r) for r in top_products_by_revenue(df, 5).collect()]
    assert got == [
        (1, 2, "x", 50.0, 5), (2, 1, "a", 10.0, 4), (3, 1, "b", 10.0, 3), (4, 3, "c", 10.0, 1), (5, None, "", 10.0, 2)
    ]


def test_reconciliation_flags_a_wrong_mart(spark):
    from ledgerline.operators.audits import mart_reconciliation
    from ledgerline.operators.marts import build_marts

    lines = _lines(spark, n_orders=300)
    marts = build_marts(lines)
    assert all(r.ok for r in mart_reconciliation(lines, marts).collect())
    marts["sales_by_month"] = marts["sales_by_month"].withColumn(
        "quantity", F.when(F.col("month") == 3, F.col("quantity") + 1).otherwise(F.col("quantity"))
    )
    bad = {r.check: r for r in mart_reconciliation(lines, marts).collect()}
    assert not bad["total_sales_by_month"].ok and bad["total_sales_by_month"].quantity_gap == 1
    assert not bad["day_to_month"].ok and not bad["month_to_year"].ok
    assert bad["order_to_day"].ok and bad["total_sales_by_day"].ok


def test_orders_without_lines_reasons(spark):
    from ledgerline.operators.audits import orders_without_lines, read_item_lists
    from ledgerline.settings import prepare_session

    prepare_session(spark)
    rows = [
        (1, "f", 1, "[]"), (2, "f", 2, "{}"), (3, "f", 3, '""'), (4, "f", 4, '[{"ProductID": 1}] x'),
        (5, "f", 5, "not json"), (6, "f", 6, '[{"ProductID": 1, "Quantity": 2}]'),
    ]
    df = spark.createDataFrame(rows, "OrderID bigint, file_name string, row_no bigint, products string")
    got = {r.OrderID: r.reason for r in orders_without_lines(read_item_lists(df)).collect()}
    assert got == {1: "empty", 2: "empty", 3: "empty", 4: "unreadable", 5: "unreadable"}


def test_broadcast_only_within_limits(spark):
    from ledgerline.operators.sizing import broadcast_if_small, measured_size

    df = spark.createDataFrame([(i, "x" * 10) for i in range(100)], "id bigint, name string")
    assert measured_size(df) == (100, 100 * 10 + 100 * 8)
    small = broadcast_if_small(df, row_limit=1000)
    big_rows = broadcast_if_small(df, row_limit=50)
    big_bytes = broadcast_if_small(df, row_limit=1000, byte_limit=500)

    def hinted(d):
        return "ResolvedHint" in d._jdf.queryExecution().analyzed().toString()

    assert hinted(small) and not hinted(big_rows) and not hinted(big_bytes)


def test_row_differences_count_repeats_and_take_close_doubles_as_equal(spark):
    from ledgerline.operators.audits import row_differences

    schema = "day string, id bigint, x double"
    expected = [("a", 1, 1.0), ("a", 1, 1.0), ("a", None, None), ("b", 1, 2.0), ("c", 1, 1.0)]
    actual = [("a", 1, 1.0 + 1e-12), ("a", None, None), ("b", 1, 2.1), ("b", 1, 2.0), ("d", 2, None)]
    got = row_differences(spark.createDataFrame(expected, schema), spark.createDataFrame(actual, schema), "day")
    assert sorted(map(tuple, got.collect())) == [("a", 2, 1, 0), ("b", 2, 0, 1), ("c", 0, 1, 0), ("d", 1, 0, 1)]
