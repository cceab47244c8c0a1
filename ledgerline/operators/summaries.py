"""Daily summaries that answer questions about any period without reading orders again.

Each order day has one small sketch.  The sketches of a period's days are merged, so periods
may overlap and be asked for later.  Memory and storage grow with the number of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of the quantile sketches; ranks are off by about 0.3 percent.
QUANTILE_SIZE = 1600
#: Entries of a set sketch, as a power of two; sizes are off by about 0.8 percent.
SET_ENTRIES_LOG2 = 14


def daily_order_values(per_order: DataFrame) -> DataFrame:
    """Number of orders per date and a sketch of their revenue."""
    return per_order.groupBy(F.col("order_date").alias("date")).agg(F.count(F.lit(1)).alias("orders"), F.kll_sketch_agg_double("Revenue", QUANTILE_SIZE).alias("revenues"))


def _days_of(periods: DataFrame, first: str, last: str) -> DataFrame:
    """One row for each day of each period, so that summaries join by date."""
    return periods.select(first, last).distinct().withColumn("date", F.explode(F.sequence(first, last)))


def order_value_quantiles(daily: DataFrame, periods: DataFrame) -> DataFrame:
    """Orders, median and 95% value of every period (``first_date`` to ``last_date``) that has orders."""
    merged = _days_of(periods, "first_date", "last_date").join(daily, "date").groupBy("first_date", "last_date").agg(
        F.sum("orders").alias("orders"), F.kll_merge_agg_double("revenues", QUANTILE_SIZE).alias("revenues")
    )
    value = lambda share: F.kll_sketch_get_quantile_double("revenues", F.lit(share))
    return merged.select("first_date", "last_date", "orders", value(0.5).alias("median"), value(0.95).alias("p95"))


def daily_customers(orders: DataFrame) -> DataFrame:
    """A sketch of the set of customers per order date; ``orders`` has date and CustomerID."""
    return orders.groupBy("date").agg(F.theta_sketch_agg("CustomerID", SET_ENTRIES_LOG2).alias("customers"))


def active_customers(daily: DataFrame, pairs: DataFrame) -> DataFrame:
    """Customers active in period b, gained since period a, and lost since then.

    ``pairs`` has a_first, a_last, b_first and b_last.
    """
    def of_period(side: str) -> DataFrame:
        ends = [f"{side}_first", f"{side}_last"]
        return _days_of(pairs, *ends).join(daily, "date").groupBy(*ends).agg(F.theta_union_agg("customers", SET_ENTRIES_LOG2).alias(side))

    both = pairs.join(of_period("a"), ["a_first", "a_last"], "left").join(of_period("b"), ["b_first", "b_last"], "left")

    def only_in(side: str, other: str):
        apart = F.when(F.col(other).isNull(), F.col(side)).otherwise(F.theta_difference(side, other))
        return F.when(F.col(side).isNull(), 0).otherwise(F.theta_sketch_estimate(apart)).cast("bigint")

    active = F.coalesce(F.theta_sketch_estimate("b"), F.lit(0)).cast("bigint")
    return both.select("a_first", "a_last", "b_first", "b_last", active.alias("active"), only_in("b", "a").alias("gained"), only_in("a", "b").alias("lost"))


def months_of(dates: DataFrame) -> DataFrame:
    """First and last day of every calendar month that has one of the dates."""
    month = F.trunc("date", "month")
    return dates.select(month.alias("first_date"), F.last_day("date").alias("last_date")).distinct()


def years_of(dates: DataFrame) -> DataFrame:
    """First and last day of every calendar year that has one of the dates."""
    return dates.select(F.make_date(F.year("date"), F.lit(1), F.lit(1)).alias("first_date"), F.make_date(F.year("date"), F.lit(12), F.lit(31)).alias("last_date")).distinct()
