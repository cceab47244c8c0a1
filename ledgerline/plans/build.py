"""Silver and gold builds from the stored layers, and the daily end-to-end run."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.errors import LoadCheckError, MissingLayerError, PayloadGateError
from ledgerline.functions.stamps import ingestion_day
from ledgerline.operators.lines import LINE_KEYS, build_order_lines_from_parsed, parse_order_items
from ledgerline.operators.marts import build_marts, daily_sums
from ledgerline.plans.ingest import StoredLoad, bronze_ingest
from ledgerline.plans.loads import FeedLoad
from ledgerline.schemas import MART_MEASURES
from ledgerline.settings import prepare_session, scratch_dir, shared_dir
from ledgerline.sources import snapshots
from ledgerline.sources.lake import Lake, read_order_lines, write_marts, write_order_lines
from ledgerline.sources.landing_tables import spread


@dataclass(frozen=True)
class Written:
    layer: str
    name: str
    rows: int


def resolve_snapshots(
    spark: SparkSession, lake: Lake, orders_day: dt.date | None, price_day: dt.date | None
) -> tuple[dt.date, DataFrame, DataFrame | None]:
    """The orders snapshot (latest by default) and the price snapshot to use with it:
    the requested day, else the latest stored day not after the orders day, else none."""
    day = orders_day or snapshots.latest_snapshot_day(spark, lake.bronze_orders)
    orders = snapshots.read_snapshot(spark, lake.bronze_orders, day)
    if price_day is not None:
        return day, orders, snapshots.read_snapshot(spark, lake.bronze_products, price_day)
    try:
        latest = snapshots.latest_snapshot_day(spark, lake.bronze_products, not_after=day)
    except MissingLayerError:
        return day, orders, None
    return day, orders, snapshots.read_snapshot(spark, lake.bronze_products, latest)


def stage_parsed_orders(
    orders: DataFrame, stage: str | None = None, keep: list[str] = LINE_KEYS
) -> DataFrame:
    """Parse every order's item list once and stage the result as Parquet.

    The staged table (order keys, ``gate``, ``items``) serves both the load gates and
    the expansion into lines, so the item lists are never parsed twice.
    """
    spark = orders.sparkSession
    stage = stage or scratch_dir(spark, "parsed-orders")
    parse_order_items(orders, keep).write.mode("overwrite").parquet(stage)
    return spark.read.parquet(stage)


def gate_parsed_orders(parsed: DataFrame, day: dt.date, check_dates: bool = True) -> None:
    """Raise when staged orders hold invalid dates or item lists failing the gate."""
    dates = F.count_if(F.col("OrderDate").isNull()) if check_dates else F.lit(0)
    row = parsed.agg(dates.alias("dates"), F.count_if(F.col("gate")).alias("gate")).first()
    if check_dates and row["dates"]:
        raise LoadCheckError(f"orders load {day} has {row['dates']} invalid OrderDate values")
    if row["gate"]:
        raise PayloadGateError(f"orders load {day} has {row['gate']} item lists that cannot be expanded")


def silver_lines(orders: DataFrame, products: DataFrame | None, day: dt.date) -> DataFrame:
    """Gate the orders snapshot, then expand and price its lines (one parse in all)."""
    parsed = stage_parsed_orders(orders)
    gate_parsed_orders(parsed, day)
    prices = None
    if products is not None:
        prices = products.select("ProductID", "ProductName", "Price")
    return build_order_lines_from_parsed(parsed, prices)


def silver_build(
    spark: SparkSession, lake: Lake, orders_day: dt.date | None = None, price_day: dt.date | None = None
) -> int:
    """Expand the chosen orders snapshot into priced lines and replace silver.

    Returns the number of lines written.  A failing payload gate raises before any write.
    """
    prepare_session(spark)
    day, orders, products = resolve_snapshots(spark, lake, orders_day, price_day)
    lines = silver_lines(spread(orders), products, day)
    return write_order_lines(lines, lake.order_lines)


def mart_totals(mart: DataFrame, name: str) -> tuple[int, float, int]:
    revenue, quantity = MART_MEASURES[name]
    row = mart.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col(revenue).cast("decimal(38,6)")).cast("double").alias("revenue"),
        F.sum(quantity).cast("bigint").alias("quantity"),
    ).first()
    return int(row["rows"]), float(row["revenue"] or 0.0), int(row["quantity"] or 0)


def gold_build(spark: SparkSession, lake: Lake) -> dict[str, tuple[int, float, int]]:
    """Rebuild the five marts from stored silver; returns rows, revenue, quantity per mart.

    The day-level sums are materialised once (they have one row per calendar day) and
    the month and year marts are rolled up from them, so silver is scanned three times
    (days, orders, products) instead of five.
    """
    lines = read_order_lines(spark, lake.order_lines)
    shared_dir(spark)
    days = daily_sums(lines).checkpoint(eager=True)
    return write_marts(build_marts(lines, days), lake)


def reprocess_snapshot(
    spark: SparkSession, lake: Lake, orders_day: dt.date, price_day: dt.date
) -> DataFrame:
    """Rebuild silver and gold from the given stored days; returns the monthly mart."""
    if orders_day is None or price_day is None:
        raise ValueError("both an orders day and a price day are required")
    silver_build(spark, lake, orders_day, price_day)
    gold_build(spark, lake)
    return spark.read.parquet(lake.mart("sales_by_month"))


def full_refresh(
    spark: SparkSession,
    orders: FeedLoad | None,
    prices: FeedLoad | None,
    lake: Lake,
    instant: dt.datetime,
    publish: "callable | None" = None,
    require_products: bool = False,
) -> list[Written]:
    """The daily run: bronze for both feeds, silver, gold, then ``publish(lake)``.

    Checks of both feeds run before anything is written.  A failing payload gate stops
    the run after bronze and before silver.  Silver prices the day's orders with the
    latest stored price snapshot not after the run's day.
    """
    prepare_session(spark)
    stored: list[StoredLoad] = bronze_ingest(orders, prices, lake, instant, require_products)
    written = [Written("bronze", s.feed, s.rows) for s in stored]
    day = ingestion_day(instant)
    written.append(Written("silver", "order_lines", silver_build(spark, lake, orders_day=day)))
    for name, (rows, _, _) in gold_build(spark, lake).items():
        written.append(Written("gold", name, rows))
    if publish is not None:
        publish(lake)
    return written


def written_frame(spark: SparkSession, written: list[Written]) -> DataFrame:
    return spark.createDataFrame(
        [(w.layer, w.name, w.rows) for w in written], "layer string, name string, rows bigint"
    )


def totals_frame(spark: SparkSession, totals: dict[str, tuple[int, float, int]]) -> DataFrame:
    return spark.createDataFrame(
        [(name, r, rev, q) for name, (r, rev, q) in totals.items()],
        "mart string, rows bigint, revenue double, quantity bigint",
    )
