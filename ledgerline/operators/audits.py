"""Audits and comparisons that make the feeds' dirt visible.

All of them are aggregates or joins with map-side pre-aggregation: rows are reduced
to one row per key before any join or comparison, so a key holding a large share of
the rows costs one partial aggregate, never a hot task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.payload import with_payload
from ledgerline.functions.prices import parse_price
from ledgerline.operators.checks import _header_columns, lines_per_file
from ledgerline.operators.marts import revenue_sum
from ledgerline.operators.sizing import broadcast_if_small, in_even_parts


def landing_file_audit(landing_files: DataFrame, order_rows: DataFrame, price_rows: DataFrame) -> DataFrame:
    """Every landed file: columns of its header, data line count, empty, late.

    Late means it arrived at or after the midnight (UTC) that ends its load day.
    """
    per_file = lines_per_file(order_rows, price_rows).groupBy("file_name").agg(
        F.sum("data_rows").alias("data_rows")
    )
    joined = landing_files.join(per_file, "file_name", "left")
    load_end_micros = (F.unix_date("load_date").cast("bigint") + 1) * F.lit(86_400_000_000)
    data_rows = F.coalesce(F.col("data_rows"), F.lit(0)).cast("bigint")
    return joined.select(
        "file_name",
        "feed",
        "load_date",
        _header_columns(F.col("header")).alias("columns"),
        data_rows.alias("data_rows"),
        (data_rows == 0).alias("empty"),
        (F.unix_micros("arrived_at") >= load_end_micros).alias("late"),
    )


def duplicate_price_rows(price_rows: DataFrame) -> DataFrame:
    """Product ids listed more than once in a price load (null ids count as one id)."""
    price = parse_price(F.col("Price"))
    variant = F.struct("ProductName", "Price", "SuppliersID", "CategoryID", "Unit")
    grouped = price_rows.groupBy("load_date", "ProductID").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(variant).alias("variants"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
    )
    return grouped.where(F.col("copies") >= 2).select(
        "load_date", "ProductID", F.col("copies").cast("bigint"), F.col("variants").cast("bigint"),
        "min_price", "max_price",
    )


def _price_lists(price_rows: DataFrame, day: dt.date) -> DataFrame:
    rows = price_rows.where((F.col("load_date") == F.lit(day)) & F.col("ProductID").isNotNull())
    return rows.groupBy("ProductID").agg(
        F.array_sort(F.collect_set(parse_price(F.col("Price")))).alias("prices")
    )


def price_changes(price_rows: DataFrame, old_day: dt.date, new_day: dt.date) -> DataFrame:
    """Products added, removed or repriced between two price loads.

    A product's prices in a load are its distinct non-null parsed prices, ascending;
    name changes alone do not count.
    """
    old = _price_lists(price_rows, old_day).withColumnRenamed("prices", "old")
    new = _price_lists(price_rows, new_day).withColumnRenamed("prices", "new")
    both = old.join(new, "ProductID", "full_outer")
    empty = F.array().cast("array<double>")
    status = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(F.col("old") != F.col("new"), "changed")
    )
    return both.select(
        "ProductID",
        status.alias("status"),
        F.coalesce(F.col("old"), empty).alias("old_prices"),
        F.coalesce(F.col("new"), empty).alias("new_prices"),
    ).where(F.col("status").isNotNull())


CONTENT_COLUMNS = ["CustomerID", "EmployeeID", "OrderDate", "ShipperID", "products"]


def snapshot_order_changes(order_rows: DataFrame, day_a: dt.date, day_b: dt.date) -> DataFrame:
    """Order contents whose number of lines differs between two full snapshots.

    Positions and OrderIDs shift between snapshots, so orders are compared by content
    (nulls equal), each snapshot taken as a multiset.  One aggregate over both days.
    """
    rows = order_rows.where(F.col("load_date").isin(day_a, day_b))
    counts = in_even_parts(rows, *CONTENT_COLUMNS).groupBy(*CONTENT_COLUMNS).agg(
        F.count_if(F.col("load_date") == F.lit(day_a)).cast("bigint").alias("count_a"),
        F.count_if(F.col("load_date") == F.lit(day_b)).cast("bigint").alias("count_b"),
    )
    return counts.where(F.col("count_a") != F.col("count_b"))


def unmatched_product_lines(lines: DataFrame, products: DataFrame | None) -> DataFrame:
    """Ordered product ids with no price row: lines, distinct orders and quantity.

    Null ids never match and form one row.  Without a price list every id is unmatched.
    """
    if products is None:
        missing = lines
    else:
        ids = products.where(F.col("ProductID").isNotNull()).select("ProductID").distinct()
        missing = lines.join(broadcast_if_small(ids), "ProductID", "left_anti")
    return missing.groupBy("ProductID").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_distinct("OrderID").cast("bigint").alias("orders"),
        F.sum("Quantity").cast("bigint").alias("quantity"),
    )


def read_item_lists(orders: DataFrame) -> DataFrame:
    """Per order: whether its item list fails the payload gate (``gate``) and, if it gives no
    items, why (``reason``), with its text.  Store it before filtering: Spark would copy the
    parser into the filter."""
    parsed = with_payload(orders.select("OrderID", "file_name", "row_no", "products"))
    without = F.col("payload.status") == "none"
    return parsed.select(
        "OrderID", "file_name", "row_no", F.when(without, F.col("products")).alias("products"),
        F.when(without, F.col("payload.reason")).alias("reason"), F.col("payload.gate").alias("gate"),
    )


def orders_without_lines(item_lists: DataFrame) -> DataFrame:
    """Orders that get an OrderID but no order line, with the reason ('empty' or 'unreadable')."""
    return item_lists.where(F.col("reason").isNotNull()).drop("gate").select("OrderID", "file_name", "row_no", "products", "reason")


def _within(a: F.Column, b: F.Column) -> F.Column:
    """Whether two revenues differ by at most 1e-9 of the second."""
    return F.abs(a - b) <= F.lit(1e-9) * F.abs(b)


def row_differences(expected: DataFrame, actual: DataFrame, by: str) -> DataFrame:
    """How the rows of two tables with the same columns differ, for each value of ``by``.

    ``rows`` counts those of ``actual``, ``missing`` those that only ``expected`` has and
    ``extra`` those that only ``actual`` has.  Repeated rows count each time, nulls are equal,
    and so are doubles within 1e-9 of each other.
    """
    doubles = [f.name for f in expected.schema.fields if f.dataType.simpleString() == "double"]
    keys = [c for c in expected.columns if c not in doubles]
    rows = expected.withColumn("_actual", F.lit(0)).unionByName(actual.withColumn("_actual", F.lit(1)))
    in_order = Window.partitionBy(*keys).orderBy(*doubles, "_actual")
    apart = F.lit(False)
    for c in doubles:
        before = F.lag(c).over(in_order)
        apart |= ~(F.col(c).eqNullSafe(before) | F.coalesce(_within(F.col(c), before), F.lit(False)))
    rows = rows.withColumn("_apart", apart.cast("int")).withColumn("_alike", F.sum("_apart").over(in_order))
    gap = F.sum("_actual") - F.sum(1 - F.col("_actual"))
    alike = rows.groupBy(*keys, "_alike").agg(F.sum("_actual").alias("_rows"), gap.alias("_gap"))
    return alike.groupBy(by).agg(
        F.sum("_rows").alias("rows"),
        F.sum(F.greatest(-F.col("_gap"), F.lit(0))).alias("missing"),
        F.sum(F.greatest(F.col("_gap"), F.lit(0))).alias("extra"),
    )


def _gap_row(check: str, quantity_gap: F.Column, revenue_gap: F.Column, within: F.Column) -> list:
    return [
        F.lit(check).alias("check"),
        quantity_gap.alias("quantity_gap"),
        revenue_gap.alias("revenue_gap"),
        within.alias("_within"),
    ]


def mart_reconciliation(lines: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    """Checks that the marts agree with the lines and with each other.

    Rows: total_<mart> for each mart, day_to_month, month_to_year, order_to_day.
    ok when the quantity gap is 0 and every revenue is within 1e-9 of the one it is compared
    with, month by month, year by year and day by day.
    """
    totals_row = lines.agg(
        revenue_sum().cast("double").alias("r"), F.sum("Quantity").cast("bigint").alias("q")
    ).first()
    line_revenue = float(totals_row["r"] or 0.0)
    line_quantity = int(totals_row["q"] or 0)
    checks = []
    for name, mart in marts.items():
        rev, qty = ("Revenue", "Quantity") if name == "sales_per_order" else ("revenue", "quantity")
        totals = mart.agg(
            F.sum(F.col(rev).cast("decimal(38,6)")).cast("double").alias("mr"),
            F.sum(qty).cast("bigint").alias("mq"),
        )
        checks.append(
            totals.select(
                *_gap_row(
                    f"total_{name}",
                    F.abs(F.coalesce(F.col("mq"), F.lit(0)) - F.lit(line_quantity)),
                    F.abs(F.coalesce(F.col("mr"), F.lit(0.0)) - F.lit(line_revenue)),
                    _within(F.coalesce(F.col("mr"), F.lit(0.0)), F.lit(line_revenue)),
                )
            )
        )

    def compare(check: str, detail: DataFrame, summary: DataFrame, keys: list[str],
                d_rev: str, d_qty: str, s_rev: str, s_qty: str) -> DataFrame:
        rolled = detail.groupBy(*keys).agg(
            F.sum(F.col(d_rev).cast("decimal(38,6)")).alias("dr"), F.sum(d_qty).alias("dq")
        )
        joined = rolled.join(
            summary.select(*keys, F.col(s_rev).alias("sr"), F.col(s_qty).alias("sq")), keys, "full_outer"
        )
        revenue, summary_revenue = F.coalesce(F.col("dr").cast("double"), F.lit(0.0)), F.coalesce("sr", F.lit(0.0))
        return joined.agg(
            *_gap_row(
                check,
                F.coalesce(F.max(F.abs(F.coalesce(F.col("dq"), F.lit(0)) - F.coalesce(F.col("sq"), F.lit(0)))), F.lit(0)),
                F.coalesce(F.max(F.abs(revenue - summary_revenue)), F.lit(0.0)),
                F.coalesce(F.bool_and(_within(revenue, summary_revenue)), F.lit(True)),
            )
        )

    day = marts["sales_by_day"].withColumns(
        {"year": F.year("date").cast("bigint"), "month": F.month("date").cast("bigint")}
    )
    checks.append(compare("day_to_month", day, marts["sales_by_month"], ["year", "month"],
                          "revenue", "quantity", "revenue", "quantity"))
    checks.append(compare("month_to_year", marts["sales_by_month"], marts["sales_by_year"], ["year"],
                          "revenue", "quantity", "revenue", "quantity"))
    orders = marts["sales_per_order"].withColumnRenamed("order_date", "date")
    checks.append(compare("order_to_day", orders, marts["sales_by_day"], ["date"],
                          "Revenue", "Quantity", "revenue", "quantity"))
    report = checks[0]
    for c in checks[1:]:
        report = report.unionByName(c)
    return report.select(
        "check",
        ((F.col("quantity_gap") == 0) & F.col("_within")).alias("ok"),
        F.col("quantity_gap").cast("bigint"),
        F.col("revenue_gap").cast("double"),
    )
