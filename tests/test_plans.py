"""Plan shape: no Python workers, no single-task windows over order lines, pruned reads,
and results that do not depend on the number of shuffle partitions."""

import datetime as dt
import tempfile

from compare import data_dir, spark_rows
from ledgerline import queries as q
from ledgerline.operators import lines as line_ops
from ledgerline.sources.landing_tables import read_landing_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_plan_stays_in_the_jvm(spark):
    plan = _plan(q.silver_build(spark, data_dir("sf0.01")))
    lines_plan = _plan(q.explode_order_lines(spark, data_dir("sf0.01")))
    for text in (plan, lines_plan):
        assert "EvalPython" not in text and "PythonUDF" not in text
    assert "Window" not in lines_plan


def test_order_ids_need_no_window_over_lines(spark):
    plan = _plan(q.assign_order_ids(spark, data_dir("sf0.01")))
    assert "Window" not in plan
    assert "BroadcastHashJoin" in plan


def test_landing_scan_is_pruned(spark):
    t = read_landing_tables(spark, data_dir("sf0.01"))
    orders = line_ops.orders_snapshot(t.order_rows.where("load_date = DATE'2025-01-09'"))
    plan = _plan(line_ops.parse_order_items(orders, line_ops.LINE_KEYS))
    assert "PushedFilters: [IsNotNull(load_date), EqualTo(load_date" in plan
    assert "products" in plan and "ShipperID" not in plan and "EmployeeID" not in plan
    month_plan = _plan(q.sales_by_month(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<OrderDate:timestamp_ntz,items:" in month_plan


def test_marts_do_not_depend_on_partition_count(spark):
    folder = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = [spark_rows(q.sales_by_day(spark, folder)), spark_rows(q.sales_by_product(spark, folder))]
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = [spark_rows(q.sales_by_day(spark, folder)), spark_rows(q.sales_by_product(spark, folder))]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many
    ids = sorted(r.OrderID for r in q.assign_order_ids(spark, folder).where("load_date = '2025-01-09'").collect())
    assert ids == list(range(1, len(ids) + 1))
