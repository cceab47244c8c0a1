"""The five sales marts and the reports built on them.

Revenue totals are summed as ``decimal(38, 6)`` and returned as double.  Line revenues
are products of whole quantities and short decimal prices, so rounding each line to
six decimals keeps its exact value, and a decimal sum does not depend on the order in
which partitions are added: totals are identical for any partitioning, and months
rolled up from days equal months summed from lines exactly.

Every mart is a hash aggregate with map-side partial aggregation: only one row per
group and partition crosses the shuffle, so a hot day or product costs no more than
a cold one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import order_day, order_month, order_year

REVENUE_SUM_TYPE = "decimal(38,6)"


def revenue_sum(col: str = "Revenue") -> Column:
    return F.sum(F.col(col).cast(REVENUE_SUM_TYPE))


def _finish(revenue: Column, quantity: Column, names: tuple[str, str]) -> list[Column]:
    return [revenue.cast("double").alias(names[0]), quantity.cast("bigint").alias(names[1])]


def sales_per_order(lines: DataFrame) -> DataFrame:
    """OrderID, order_date, Revenue, Quantity per order (grouped on ID and full timestamp)."""
    agg = lines.groupBy("OrderID", "OrderDate").agg(
        revenue_sum().alias("_r"), F.sum("Quantity").alias("_q")
    )
    return agg.select(
        "OrderID", order_day(F.col("OrderDate")).alias("order_date"),
        *_finish(F.col("_r"), F.col("_q"), ("Revenue", "Quantity")),
    )


def daily_sums(lines: DataFrame) -> DataFrame:
    """date, decimal revenue sum, quantity sum: the exact base of the calendar marts."""
    return lines.groupBy(order_day(F.col("OrderDate")).alias("date")).agg(
        revenue_sum().alias("_r"), F.sum("Quantity").alias("_q")
    )


def sales_by_day(lines: DataFrame) -> DataFrame:
    return daily_sums(lines).select("date", *_finish(F.col("_r"), F.col("_q"), ("revenue", "quantity")))


def sales_by_month(lines: DataFrame) -> DataFrame:
    ts = F.col("OrderDate")
    agg = lines.groupBy(order_year(ts).alias("year"), order_month(ts).alias("month")).agg(
        revenue_sum().alias("_r"), F.sum("Quantity").alias("_q")
    )
    return agg.select("year", "month", *_finish(F.col("_r"), F.col("_q"), ("revenue", "quantity")))


def sales_by_year(lines: DataFrame) -> DataFrame:
    agg = lines.groupBy(order_year(F.col("OrderDate")).alias("year")).agg(
        revenue_sum().alias("_r"), F.sum("Quantity").alias("_q")
    )
    return agg.select("year", *_finish(F.col("_r"), F.col("_q"), ("revenue", "quantity")))


def sales_by_product(lines: DataFrame) -> DataFrame:
    """Per (ProductID, ProductName) exactly as on the lines; null IDs form one group."""
    agg = lines.groupBy("ProductID", "ProductName").agg(
        revenue_sum().alias("_r"), F.sum("Quantity").alias("_q")
    )
    return agg.select(
        "ProductID", "ProductName", *_finish(F.col("_r"), F.col("_q"), ("revenue", "quantity"))
    )


def rollup_from_days(days: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(by day, by month, by year) from ``daily_sums``; exact because sums are decimal."""
    by_day = days.select("date", *_finish(F.col("_r"), F.col("_q"), ("revenue", "quantity")))
    months = days.groupBy(
        F.year("date").cast("bigint").alias("year"), F.month("date").cast("bigint").alias("month")
    ).agg(F.sum("_r").alias("_r"), F.sum("_q").alias("_q"))
    by_month = months.select("year", "month", *_finish(F.col("_r"), F.col("_q"), ("revenue", "quantity")))
    years = days.groupBy(F.year("date").cast("bigint").alias("year")).agg(
        F.sum("_r").alias("_r"), F.sum("_q").alias("_q")
    )
    by_year = years.select("year", *_finish(F.col("_r"), F.col("_q"), ("revenue", "quantity")))
    return by_day, by_month, by_year


def build_marts(lines: DataFrame, days: DataFrame | None = None) -> dict[str, DataFrame]:
    """All five marts.  Pass ``days`` (a small, materialised ``daily_sums``) to derive
    the day, month and year marts from it instead of scanning the lines three times."""
    if days is None:
        by_day, by_month, by_year = sales_by_day(lines), sales_by_month(lines), sales_by_year(lines)
    else:
        by_day, by_month, by_year = rollup_from_days(days)
    return {
        "sales_per_order": sales_per_order(lines),
        "sales_by_day": by_day,
        "sales_by_month": by_month,
        "sales_by_year": by_year,
        "sales_by_product": sales_by_product(lines),
    }


def top_products_by_revenue(by_product: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the greatest revenue, ranked 1..k.

    Ties: ProductID ascending with nulls last, then ProductName in code-point order.
    ``orderBy().limit(k)`` plans a distributed top-k (each partition keeps k rows), so
    only k rows per partition reach the final merge.
    """
    order = [
        F.col("revenue").desc(),
        F.col("ProductID").asc_nulls_last(),
        F.col("ProductName").asc_nulls_last(),
    ]
    top = by_product.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "ProductID", "ProductName", "revenue", "quantity"
    )


def sample_orders(rows: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Rows of a seeded sample of whole orders: those whose OrderID hashes below ``fraction``."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    buckets = 1 << 30
    u = F.pmod(F.xxhash64(F.col("OrderID"), F.lit(seed)), F.lit(buckets)) / F.lit(float(buckets))
    return rows.where(u < F.lit(fraction))


def sampled_sales_by_month(lines: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Monthly revenue and quantity estimated from a Bernoulli sample of whole orders.

    An order is kept when a seeded hash of its OrderID falls below ``fraction``, so
    all of its lines are kept together, the sample needs no shuffle, and the same seed
    gives the same sample.  Sums of kept orders are divided by ``fraction``
    (Horvitz-Thompson), an unbiased estimate of the full totals.  Lines of orders that
    ``sample_orders`` took before, with the same seed, all stay.
    """
    kept = sample_orders(lines, fraction, seed)
    per_order = kept.groupBy("OrderID", "OrderDate").agg(
        revenue_sum().alias("_r"), F.sum("Quantity").alias("_q")
    )
    ts = F.col("OrderDate")
    months = per_order.groupBy(order_year(ts).alias("year"), order_month(ts).alias("month")).agg(
        F.sum("_r").alias("_r"), F.sum("_q").alias("_q"), F.count(F.lit(1)).alias("sampled_orders")
    )
    return months.select(
        "year",
        "month",
        (F.col("_r").cast("double") / F.lit(fraction)).alias("revenue"),
        (F.col("_q").cast("double") / F.lit(fraction)).alias("quantity"),
        F.col("sampled_orders").cast("bigint"),
    )
