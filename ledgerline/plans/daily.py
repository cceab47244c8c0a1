"""The daily run in one call: CSV files in, published sales marts out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from ledgerline.errors import LoadCheckError
from ledgerline.functions.stamps import ingestion_day
from ledgerline.plans.build import Written, full_refresh
from ledgerline.plans.loads import csv_load
from ledgerline.settings import prepare_session
from ledgerline.sources.lake import Lake
from ledgerline.sources.publish import ensure_database, publish_marts


def run_daily(
    spark: SparkSession,
    orders_path: str,
    products_path: str | None,
    output: str,
    instant: dt.datetime | None = None,
    publish: bool = True,
    database: str = "sales",
) -> list[Written]:
    """Check and store the day's orders and price files, rebuild order lines and marts, publish them.

    Each path is a CSV file or a folder of them; without price files the lines are unpriced
    or take the latest stored prices.  Layers go to ``output``/lake, the Parquet and CSV
    copies to ``output``, the SQL tables to ``database``.  The snapshots are stored under the
    UTC date of ``instant`` (default: now); repeating a run with it changes nothing.
    """
    prepare_session(spark)
    instant = instant or dt.datetime.now(dt.timezone.utc)
    day = ingestion_day(instant)
    orders = csv_load(spark, orders_path, "orders", day)
    if orders is None:
        raise LoadCheckError(f"no orders file at {orders_path}")
    prices = csv_load(spark, products_path, "products", day) if products_path else None

    def publish_copies(lake: Lake) -> None:
        ensure_database(spark, database, f"{output}/tables")
        publish_marts(spark, lake, output, database)

    return full_refresh(spark, orders, prices, Lake(f"{output}/lake"), instant, publish_copies if publish else None)
