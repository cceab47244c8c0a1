"""Sales marts that are brought up to date from what changed since the load before.

A store has a folder for each load day with

- ``sold``: lines and quantity per order date and product, without prices,
- ``prices``: the price list that the marts rest on, a row for each product and name,
- a table for each mart, with exact sums and the number of lines behind each row.

Revenue is a sum of quantity times price.  So the marts change by the orders that came or went,
priced with the new list, and by the products whose prices or names changed, for what had been
sold of them.  Neither looks at unchanged orders again.  Each load starts from the folder of the
one before, so repeating it changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import order_day, parse_order_date
from ledgerline.functions.prices import default_name, default_price
from ledgerline.operators.audits import CONTENT_COLUMNS, snapshot_order_changes
from ledgerline.operators.lines import explode_parsed, parse_order_items
from ledgerline.operators.marts import REVENUE_SUM_TYPE
from ledgerline.operators.sizing import broadcast_if_small, in_even_parts

SUMS = ["lines", "quantity", "revenue"]
#: Each mart's key columns, as SQL over the changed lines' sums.
MART_KEYS = {
    "sales_by_day": {"date": "date"},
    "sales_by_month": {"year": "bigint(year(date))", "month": "bigint(month(date))"},
    "sales_by_year": {"year": "bigint(year(date))"},
    "sales_by_product": {"ProductID": "ProductID", "ProductName": "ProductName"},
}
PRICE_LIST = "ProductID bigint, ProductName string, listed bigint, price decimal(18,6)"


def order_changes(order_rows: DataFrame, before: dt.date | None, day: dt.date) -> DataFrame:
    """Order contents of ``day`` that are more or fewer than at ``before``, and by how many (``more``)."""
    if before is None:
        rows = in_even_parts(order_rows.where(F.col("load_date") == F.lit(day)), *CONTENT_COLUMNS)
        return rows.groupBy(*CONTENT_COLUMNS).agg(F.count(F.lit(1)).alias("more"))
    return snapshot_order_changes(order_rows, before, day).withColumn("more", F.col("count_b") - F.col("count_a"))


def sold_by_day_and_product(changes: DataFrame) -> DataFrame:
    """Lines and quantity that ``changes`` add per order date and product; faulty orders have no lines."""
    dated = changes.withColumn("date", order_day(parse_order_date(F.col("OrderDate")))).where("date is not null")
    lines = explode_parsed(parse_order_items(dated, ["date", "more"]), ["date", "more"])
    return lines.groupBy("date", "ProductID").agg(F.sum("more").alias("lines"), F.sum(F.col("more") * F.col("Quantity")).alias("quantity"))


def price_list(products: DataFrame | None, spark: SparkSession) -> DataFrame:
    """How often each product stands in the list under each name, and the sum of those prices."""
    if products is None:
        return spark.createDataFrame([], PRICE_LIST)
    return products.where("ProductID is not null").groupBy("ProductID", default_name(F.col("ProductName")).alias("ProductName")).agg(
        F.count(F.lit(1)).alias("listed"), F.sum(default_price(F.col("Price")).cast("decimal(18,6)")).cast("decimal(18,6)").alias("price")
    )


def priced(sold: DataFrame, prices: DataFrame, sign: int = 1) -> DataFrame:
    """Lines, quantity and revenue of what was sold, under one price list; unlisted products are free and nameless."""
    joined = sold.join(broadcast_if_small(prices), "ProductID", "left")
    times = F.coalesce("listed", F.lit(1)) * sign
    return joined.select(
        "date", "ProductID", F.coalesce("ProductName", F.lit("")).alias("ProductName"), (F.col("lines") * times).alias("lines"),
        (F.col("quantity") * times).alias("quantity"), (F.col("quantity") * sign * F.coalesce("price", F.lit(0))).cast(REVENUE_SUM_TYPE).alias("revenue"),
    )


def _summed(rows: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
    """One row for each key, without those that have no lines left."""
    return rows.groupBy(*keys).agg(*[F.sum(c).cast(rows.schema[c].dataType).alias(c) for c in sums]).where("lines > 0")


def update_marts(order_rows: DataFrame, products: DataFrame | None, store: str, before: dt.date | None, day: dt.date) -> None:
    """Store the marts of the orders load ``day`` from those of the load ``before`` (none: from nothing)."""
    spark = order_rows.sparkSession
    folder, old = f"{store}/{day}", f"{store}/{before}"
    write = lambda rows, name: rows.write.mode("overwrite").parquet(f"{folder}/{name}")
    read = lambda name: spark.read.parquet(f"{folder}/{name}")

    write(sold_by_day_and_product(order_changes(order_rows, before, day)), "sold_changes")
    write(price_list(products, spark), "prices")
    changes = priced(read("sold_changes"), read("prices"))
    sold = read("sold_changes")
    if before is not None:
        old_sold, old_prices = spark.read.parquet(f"{old}/sold"), spark.read.parquet(f"{old}/prices")
        new_prices = read("prices")
        repriced = old_prices.exceptAll(new_prices).union(new_prices.exceptAll(old_prices)).select("ProductID").distinct()
        concerned = old_sold.join(broadcast_if_small(repriced), "ProductID", "left_semi")
        changes = changes.union(priced(concerned, new_prices)).union(priced(concerned, old_prices, -1))
        sold = sold.unionByName(old_sold)
    write(_summed(in_even_parts(sold, "date", "ProductID"), ["date", "ProductID"], SUMS[:2]), "sold")
    write(changes.groupBy("date", "ProductID", "ProductName").agg(*[F.sum(c).cast(changes.schema[c].dataType).alias(c) for c in SUMS]), "changes")
    for name, keys in MART_KEYS.items():
        rows = read("changes").select(*[F.expr(column).alias(key) for key, column in keys.items()], *SUMS)
        if before is not None:
            rows = rows.unionByName(spark.read.parquet(f"{old}/{name}"))
        write(_summed(rows, list(keys), SUMS), name)


def stored_marts(spark: SparkSession, store: str, day: dt.date) -> DataFrame:
    """All marts of a load day in one table; columns that a mart lacks are null."""
    columns = {"date": "date", "year": "bigint", "month": "bigint", "ProductID": "bigint", "ProductName": "string"}
    marts = None
    for name, keys in MART_KEYS.items():
        own = [F.col(c) if c in keys else F.lit(None).cast(kind).alias(c) for c, kind in columns.items()]
        rows = spark.read.parquet(f"{store}/{day}/{name}").select(F.lit(name).alias("mart"), *own, F.col("revenue").cast("double").alias("revenue"), "quantity")
        marts = rows if marts is None else marts.union(rows)
    return marts
