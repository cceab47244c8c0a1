"""Ready-made jobs on the landing tables, against brute-force versions of themselves."""

import math

import pytest
from pyspark.sql import functions as F

from compare import data_dir, spark_rows
from ledgerline import queries as q
from ledgerline.errors import LoadCheckError, PayloadGateError
from ledgerline.plans import defaults
from ledgerline.operators import marts
from ledgerline.sources.landing_tables import read_landing_tables


def test_backfill_equals_each_day_on_its_own(spark):
    folder = data_dir("sf0.01")
    t = read_landing_tables(spark, folder)
    backfill = spark_rows(q.backfill_sales_by_month(spark, folder))
    report = q.load_validation_report(spark, folder).where("feed = 'orders'").collect()
    passing = sorted({r.load_date for r in report} - {r.load_date for r in report if not r.ok})
    assert passing
    expected = []
    for day in passing:
        lines = q.silver_lines(t, day, defaults.default_price_day(t, day))
        expected += [(day, *r) for r in marts.sales_by_month(lines).collect()]
    assert backfill == spark_rows(spark.createDataFrame(expected, "d date, y bigint, m bigint, r double, qn bigint"))


def test_sampled_months_on_the_tables(spark):
    folder = data_dir("sf0.01")
    f = 0.1
    t = read_landing_tables(spark, folder)
    lines = q.silver_lines(t)
    exact = {(r.year, r.month): r for r in marts.sales_by_month(lines).collect()}
    per_order = lines.groupBy("OrderID", F.year("OrderDate").alias("y"), F.month("OrderDate").alias("m")).agg(
        F.sum("Revenue").alias("r"), F.sum("Quantity").alias("qn")
    )
    squares = {
        (r.y, r.m): (r.rr, r.qq)
        for r in per_order.groupBy("y", "m").agg(F.sum(F.col("r") ** 2).alias("rr"), F.sum(F.col("qn") ** 2).alias("qq")).collect()
    }
    estimate = q.sampled_sales_by_month(spark, folder, fraction=f, seed=7).collect()
    assert estimate
    for r in estimate:
        e = exact[(r.year, r.month)]
        rr, qq = squares[(r.year, r.month)]
        assert abs(r.revenue - e.revenue) <= 10 * math.sqrt((1 - f) / f * rr) + 1e-6
        assert abs(r.quantity - e.quantity) <= 10 * math.sqrt((1 - f) / f * qq) + 1e-6


@pytest.mark.parametrize("job,error", [
    (q.sales_by_month, LoadCheckError),
    (q.order_day, LoadCheckError),
    (q.explode_order_lines, PayloadGateError),
    (q.item_quantity, PayloadGateError),
])
def test_bad_loads_are_refused(spark, job, error):
    with pytest.raises(error):
        job(spark, data_dir("odd"))


def test_row_counts_agree_with_the_jobs(spark):
    folder = data_dir("sf0.01")
    counts = {r.stage: r.rows for r in q.row_counts(spark, folder).collect()}
    assert counts["lines_written"] == q.silver_build(spark, folder).count()
    assert counts["lines_exploded"] == q.explode_order_lines(spark, folder).count()
    assert counts["sales_by_month"] == q.sales_by_month(spark, folder).count()
    assert counts["orders_loaded"] == q.assign_order_ids(spark, folder).where("load_date = DATE'2025-01-09'").count()
