"""Order lines: from an orders snapshot to one priced row per item.

The silver plan is a single narrow pipeline per orders partition -- parse the item
list, ``explode`` it natively, join the price list -- so the only exchange is the
join, and that one becomes a broadcast when the price list passes a size check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import parse_order_date
from ledgerline.functions.payload import with_payload
from ledgerline.functions.prices import clean_product_name, default_name, default_price, parse_price
from ledgerline.operators.numbering import assign_order_ids
from ledgerline.operators.sizing import broadcast_if_small
from ledgerline.schemas import ORDER_LINE_COLUMNS

def orders_snapshot(landed_orders: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Landed order lines of one load -> the stored snapshot shape.

    Input needs load_date, file_name, row_no and the order columns (OrderDate as text).
    OrderDate is parsed, OrderID is the file-order number within the load (any
    OrderID column of the files is replaced).  ``keep`` names extra input columns
    to carry along (e.g. file_name, row_no).
    """
    numbered = assign_order_ids(landed_orders)
    return numbered.select(
        F.col("CustomerID").cast("bigint").alias("CustomerID"),
        F.col("EmployeeID").cast("bigint").alias("EmployeeID"),
        parse_order_date(F.col("OrderDate")).alias("OrderDate"),
        F.col("ShipperID").cast("bigint").alias("ShipperID"),
        F.col("products"),
        F.col("OrderID"),
        *keep,
    )


def products_snapshot(landed_prices: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Price lines of one load -> ProductID, ProductName (missing tokens as null), Price, and ``keep``."""
    return landed_prices.select(
        F.col("ProductID").cast("bigint").alias("ProductID"),
        clean_product_name(F.col("ProductName")).alias("ProductName"),
        parse_price(F.col("Price")).alias("Price"),
        *keep,
    )


def products_snapshot_with_day(landed_prices: DataFrame) -> DataFrame:
    """Price lines of several loads -> price_day, ProductID, ProductName, Price."""
    return landed_prices.select(
        F.col("load_date").alias("price_day"),
        F.col("ProductID").cast("bigint").alias("ProductID"),
        clean_product_name(F.col("ProductName")).alias("ProductName"),
        parse_price(F.col("Price")).alias("Price"),
    )


def parse_order_items(orders: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``gate`` (the item list fails the payload gate) and ``items``
    (``array<struct<ProductID, Quantity>>``, null when there are no items)."""
    parsed = with_payload(orders.select(*keep, "products"))
    return parsed.select(*keep, F.col("payload.gate").alias("gate"), F.col("payload.items").alias("items"))


def explode_parsed(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per element of ``items``: ``keep`` columns, item_no, ProductID, Quantity.

    The outer form keeps Spark from inferring a size(items) > 0 filter and pushing it
    below the parse, which would evaluate the parse once more per row; orders without
    items are dropped right after instead.
    """
    return parsed.select(
        *keep, F.posexplode_outer(F.col("items")).alias("_pos", "_item")
    ).where(F.col("_pos").isNotNull()).select(
        *keep,
        (F.col("_pos") + 1).cast("bigint").alias("item_no"),
        F.col("_item.ProductID").alias("ProductID"),
        F.col("_item.Quantity").alias("Quantity"),
    )


def explode_items(orders: DataFrame, keep: list[str]) -> DataFrame:
    """One row per item of each order: ``keep`` columns, item_no, ProductID, Quantity.

    Orders without items give no row; repeated products stay separate rows.
    """
    return explode_parsed(parse_order_items(orders, keep), keep)


def explode_order_lines(orders: DataFrame) -> DataFrame:
    """OrderID, OrderDate, CustomerID, ProductID, Quantity per item."""
    return explode_items(orders, ["OrderID", "OrderDate", "CustomerID"]).drop("item_no")


def project_lines(orders: DataFrame) -> DataFrame:
    """OrderID, item_no, OrderDate, CustomerID per item (clerk, shipper, stamps dropped)."""
    return explode_items(orders, ["OrderID", "OrderDate", "CustomerID"]).select(
        "OrderID", "item_no", "OrderDate", "CustomerID"
    )


def enrich_lines(lines: DataFrame, products: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Left outer equi-join of lines to price rows on ProductID.

    Unknown and null ProductIDs keep one row with null name and price; a product listed
    k times gives k rows per line.  The price list is broadcast only after a row-count
    check; a larger list is joined by shuffle with adaptive skew splitting.  ``keep`` names
    further columns of the price rows to add.
    """
    prices = broadcast_if_small(
        products.select(
            F.col("ProductID").alias("_pid"), "ProductName", F.col("Price").cast("double").alias("Price"), *keep
        )
    )
    return lines.join(prices, lines["ProductID"] == prices["_pid"], "left").drop("_pid")


def enrich_lines_by_day(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Like ``enrich_lines`` for lines of several loads: each line carries the
    ``price_day`` it is priced with, and matches price rows of that day only."""
    prices = broadcast_if_small(
        products.select(
            F.col("price_day").alias("_pday"), F.col("ProductID").alias("_pid"),
            "ProductName", F.col("Price").cast("double").alias("Price"),
        )
    )
    cond = (lines["price_day"] == prices["_pday"]) & (lines["ProductID"] == prices["_pid"])
    return lines.join(prices, cond, "left").drop("_pday", "_pid")


def default_product_fields(lines: DataFrame) -> DataFrame:
    """Null ProductName -> '' and null Price -> 0.0 (as double)."""
    return lines.withColumns(
        {"ProductName": default_name(F.col("ProductName")), "Price": default_price(F.col("Price"))}
    )


def line_revenue(lines: DataFrame) -> DataFrame:
    """Revenue = Quantity x Price, as double; no discount, tax or rounding."""
    return lines.withColumn("Revenue", (F.col("Quantity") * F.col("Price")).cast("double"))


def lines_without_prices(lines: DataFrame) -> DataFrame:
    """Order lines when no price list exists: name '', price and revenue 0.0."""
    return lines.withColumns(
        {
            "ProductName": F.lit(""),
            "Price": F.lit(0.0).cast("double"),
            "Revenue": F.lit(0.0).cast("double"),
        }
    ).select(*ORDER_LINE_COLUMNS)


LINE_KEYS = ["OrderID", "OrderDate", "CustomerID"]


def build_order_lines(orders: DataFrame, products: DataFrame | None) -> DataFrame:
    """The silver table: one priced row per item of every order."""
    return price_lines(explode_order_lines(orders), products)


def build_order_lines_from_parsed(parsed: DataFrame, products: DataFrame | None) -> DataFrame:
    """The silver table from orders already parsed by ``parse_order_items(.., LINE_KEYS)``."""
    return price_lines(explode_parsed(parsed, LINE_KEYS).drop("item_no"), products)


def price_lines(lines: DataFrame, products: DataFrame | None) -> DataFrame:
    """Exploded lines -> priced silver lines (unpriced when there is no price list)."""
    if products is None:
        return lines_without_prices(lines)
    priced = line_revenue(default_product_fields(enrich_lines(lines, products)))
    return priced.select(*ORDER_LINE_COLUMNS)


def price_lines_by_day(
    lines: DataFrame, pricing: list[tuple[dt.date, dt.date | None]], price_rows: DataFrame
) -> DataFrame:
    """Lines of several loads, each priced with the price load that ``pricing`` gives for its
    ``load_date``; loads with none are unpriced, and those that ``pricing`` lacks are left out."""
    days = lines.sparkSession.createDataFrame(pricing, "load_date date, price_day date")
    lines = lines.join(F.broadcast(days), "load_date")
    used = sorted({price_day for _, price_day in pricing if price_day is not None})
    if used:
        prices = products_snapshot_with_day(price_rows.where(F.col("load_date").isin(used)))
        lines = enrich_lines_by_day(lines, prices)
    else:
        lines = lines.withColumns({"ProductName": F.lit(None).cast("string"), "Price": F.lit(None).cast("double")})
    return line_revenue(default_product_fields(lines)).drop("price_day")
