"""Orders followed from load to load, and reports on them, against brute force."""

import datetime as dt
import json
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from ledgerline import queries
from ledgerline.operators import order_changes, summaries

DAYS = [dt.date(2025, 1, d) for d in (7, 8, 9)]
ORDERS = "file_name string, row_no long, load_date date, CustomerID long, EmployeeID long, OrderDate string, ShipperID long, products string, OrderID long"
PRICES = "file_name string, load_date date, ProductID long, ProductName string, SuppliersID long, CategoryID long, Unit string, Price string"
FILES = "file_name string, feed string, load_date date, arrived_at timestamp, header string"
PRICE_HEADER = "ProductID,ProductName,SuppliersID,CategoryID,Unit,Price"


def items(*pairs):
    """An item list; items without a product lack its key."""
    return json.dumps([{"Quantity": q} if p is None else {"ProductID": p, "Quantity": q} for p, q in pairs])


@pytest.fixture
def landing(spark, tmp_path_factory):
    """Makes a folder of landing tables from the loads' orders and price lists by day."""

    def make(orders, prices):
        folder = str(tmp_path_factory.mktemp("landing"))
        order_rows = [(f"orders-{d}", n, d, *o, None) for d, load in orders.items() for n, o in enumerate(load, 1)]
        price_rows = [(f"products-{d}", d, *p) for d, load in prices.items() for p in load]
        files = [(f"orders-{d}", "orders", d, None, "CustomerID,EmployeeID,OrderDate,ShipperID,products") for d in orders]
        files += [(f"products-{d}", "products", d, None, PRICE_HEADER) for d in prices]
        for name, rows, schema in (("order_rows", order_rows, ORDERS), ("price_rows", price_rows, PRICES), ("landing_files", files, FILES)):
            spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
        return folder

    return make


def _greedy_pairs(old, new):
    """Vanished and new orders paired one by one, the likest first."""
    left = {**{("old", k): n for k, n in old.items()}, **{("new", k): n for k, n in new.items()}}
    ids = lambda text: {i["ProductID"] for i in json.loads(text)}
    pairs = []
    for a in old:
        for b in new:
            if a[:4] == b[:4] and ids(a[4]) | ids(b[4]):
                likeness = len(ids(a[4]) & ids(b[4])) / len(ids(a[4]) | ids(b[4]))
                if likeness >= 0.5:
                    pairs.append((-likeness, a[4], b[4], a, b))
    made = {}
    for minus, _, _, a, b in sorted(pairs, key=lambda p: p[:3]):
        copies = min(left["old", a], left["new", b])
        if copies:
            left["old", a] -= copies
            left["new", b] -= copies
            made[a[:4], a[4], b[4]] = (copies, -minus)
    return made


def test_edited_orders_are_paired_greedily(spark):
    rng = random.Random(1)

    def order():
        chosen = rng.sample(range(1, 7), rng.randint(0, 4))
        return rng.choice([7, None]), 1, "2024-05-01", rng.choice([1, 2]), items(*[(p, rng.randint(1, 3)) for p in chosen])

    loads = {day: Counter(order() for _ in range(150)) for day in DAYS[1:]}
    rows = [("f", n, day, *o, None) for day, load in loads.items() for n, o in enumerate(load.elements())]
    rows += [("f", 999, DAYS[1], 7, 1, "2024-05-01", 1, "N/A", None), ("f", 999, DAYS[2], 7, 1, "2024-05-01", 1, None, None)]
    got = order_changes.edited_orders(spark.createDataFrame(rows, ORDERS), *DAYS[1:]).collect()
    want = _greedy_pairs(loads[DAYS[1]] - loads[DAYS[2]], loads[DAYS[2]] - loads[DAYS[1]])
    assert len(want) > 40 and {(tuple(r)[:4], r.old_products, r.new_products): (r.copies, r.likeness) for r in got} == want
    for r in got:
        before, after = ({i["ProductID"]: i["Quantity"] for i in json.loads(t)} for t in (r.old_products, r.new_products))
        changed = [(p, before.get(p, 0), after.get(p, 0)) for p in sorted({*before, *after}) if before.get(p, 0) != after.get(p, 0)]
        assert [tuple(c) for c in r.changes] == changed


def test_orders_keep_the_price_of_the_day_they_appeared(spark, landing):
    a, b = (1, 1, "2024-01-01", 1, items((1, 2))), (None, 1, "2024-01-02", 1, items((1, 3), (2, 1), (None, 5)))
    edited = (*a[:4], items((1, 4)))
    orders = {DAYS[0]: [a], DAYS[1]: [a, b, b], DAYS[2]: [edited, b]}
    prices = {DAYS[0]: [(1, None, 1, 1, "", "10")], DAYS[1]: [(1, "x", 1, 1, "", "20"), (2, "y", 1, 1, "", "NA")], DAYS[2]: [(1, "x", 1, 1, "", "a lot")]}
    rows = lambda folder, day: sorted(queries.price_at_first_sight(spark, folder, day).drop("OrderID").collect(), key=repr)
    folder = landing(orders, prices)
    first, second = DAYS[:2]
    of_b = [(1, 3, second, second, 20.0, 60.0), (2, 1, second, second, 0.0, 0.0), (None, 5, second, second, 0.0, 0.0)]
    assert rows(folder, second) == sorted([(1, 2, first, first, 10.0, 20.0), *of_b, *of_b], key=repr)
    assert rows(folder, DAYS[2]) == sorted([(1, 4, DAYS[2], second, 20.0, 80.0), *of_b], key=repr)
    earlier = landing({d: orders[d] for d in DAYS[:2]}, {d: prices[d] for d in DAYS[:2]})
    assert rows(earlier, second) == rows(folder, second)  # later loads change nothing


def _full_marts(orders, prices):
    """Marts of one load, line by line; faulty orders are left out."""
    sums = defaultdict(lambda: [0.0, 0])
    for _, _, date, _, text in orders:
        if date == "n/a" or text == "N/A":
            continue
        day = dt.date.fromisoformat(date)
        for item in json.loads(text):
            p, q = item.get("ProductID"), item["Quantity"]
            for name, price in [(r[1] or "", float(r[5])) for r in prices if r[0] == p] or [("", 0.0)]:
                for key in (("sales_by_day", day, None, None, None, None), ("sales_by_month", None, day.year, day.month, None, None), ("sales_by_year", None, day.year, None, None, None), ("sales_by_product", None, None, None, p, name)):
                    sums[key][0] += q * price
                    sums[key][1] += q
    return {k: (round(r, 4), q) for k, (r, q) in sums.items()}


def test_updated_marts_equal_a_full_rebuild(spark, landing):
    rng = random.Random(2)
    order = lambda: (1, 1, f"202{rng.randint(2, 4)}-0{rng.randint(1, 9)}-01", 1, items(*[(rng.choice([1, 2, 3, 9, None]), rng.randint(-1, 5)) for _ in range(rng.randint(0, 3))]))
    first = [order() for _ in range(60)] + [(1, 1, "2020-01-01", 1, items((5, 1))), (1, 1, "2020-02-01", 1, items((3, 0)))]
    second = first[5:60] + [first[61]] + [order() for _ in range(5)] + [(1, 1, "n/a", 1, items((1, 9))), (1, 1, "2024-01-01", 1, "N/A")]
    third = second[3:] + [second[10]] * 2
    prices = {DAYS[1]: [(1, "one", 1, 1, "", "1.25"), (2, "two", 1, 1, "", "3"), (2, "two again", 1, 1, "", "4")], DAYS[2]: [(1, "one", 1, 1, "", "1.5"), (2, "two", 1, 1, "", "3"), (3, None, 1, 1, "", "7.1")]}
    folder = landing(dict(zip(DAYS, (first, second, third))), prices)
    got = {tuple(r)[:6]: (round(r.revenue, 4), r.quantity) for r in queries.incremental_marts(spark, folder).collect()}
    assert got == _full_marts(third, prices[DAYS[2]])
    assert got["sales_by_year", None, 2020, None, None, None] == (0.0, 0)  # has a line, though its sums are 0


def test_quantiles_of_any_period_are_within_the_error(spark):
    rng = random.Random(3)
    first = dt.date(2024, 1, 30)
    rows = [(first + dt.timedelta(days=rng.randrange(40)), float(rng.choice([0, -5, rng.lognormvariate(4, 2)]))) for _ in range(30_000)]
    daily = summaries.daily_order_values(spark.createDataFrame(rows, "order_date date, Revenue double"))
    periods = [(first, first), (first, first + dt.timedelta(days=60)), (dt.date(2024, 2, 10), dt.date(2024, 2, 20)), (dt.date(2020, 1, 1), dt.date(2020, 1, 2))]
    got = summaries.order_value_quantiles(daily, spark.createDataFrame(periods, "first_date date, last_date date")).collect()
    assert len(got) == 3
    for r in got:
        values = [v for day, v in rows if r.first_date <= day <= r.last_date]
        assert r.orders == len(values)
        for share, v in ((0.5, r.median), (0.95, r.p95)):
            assert sum(x < v for x in values) <= (share + 0.01) * len(values) and sum(x <= v for x in values) >= (share - 0.01) * len(values)


def test_customers_gained_and_lost_are_within_the_error(spark):
    rng = random.Random(4)
    first = dt.date(2024, 3, 1)
    rows = [(first + dt.timedelta(days=rng.randrange(60)), rng.randrange(50_000)) for _ in range(80_000)]
    daily = summaries.daily_customers(spark.createDataFrame(rows, "date date, CustomerID long"))
    day = lambda n: first + dt.timedelta(days=n)
    pairs = [(day(0), day(29), day(30), day(59)), (day(10), day(40), day(0), day(20)), (day(-9), day(-5), day(0), day(5)), (day(0), day(5), day(90), day(95))]
    got = summaries.active_customers(daily, spark.createDataFrame(pairs, "a_first date, a_last date, b_first date, b_last date")).collect()
    assert len(got) == 4
    for r in got:
        a, b = ({c for d, c in rows if low <= d <= high} for low, high in ((r.a_first, r.a_last), (r.b_first, r.b_last)))
        for found, exact in ((r.active, b), (r.gained, b - a), (r.lost, a - b)):
            assert abs(found - len(exact)) <= 0.05 * len(a | b)


def test_updated_marts_equal_those_of_the_newest_load(spark):
    folder = data_dir("sf0.01")
    updated = queries.incremental_marts(spark, folder)
    for name in ("sales_by_day", "sales_by_product"):
        want = getattr(queries, name)(spark, folder)
        got = updated.where(F.col("mart") == name).select(*want.columns)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
