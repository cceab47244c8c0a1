"""Default load days over the landing tables.

The orders day defaults to the newest orders load.  The price day defaults to the
newest price load not after the orders day that passes its load checks (has data
lines, carries the required columns, has no unreadable price); with none, the run
is unpriced.  Each resolution is a small aggregate whose result has one row per load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.errors import LoadCheckError
from ledgerline.operators.checks import (
    check_not_empty,
    check_price_values,
    check_required_columns,
    orders_load_failures,
)
from ledgerline.sources.landing_tables import LandingTables


def default_orders_day(tables: LandingTables) -> dt.date:
    day = tables.order_rows.agg(F.max("load_date")).first()[0]
    if day is None:
        raise LoadCheckError("no orders load has landed")
    return day


def latest_order_days(tables: LandingTables, n: int = 2) -> list[dt.date]:
    """The ``n`` newest orders load days, oldest first."""
    days = [r[0] for r in tables.order_rows.select("load_date").distinct().orderBy(F.desc("load_date")).limit(n).collect()]
    return sorted(days)


def latest_price_days(tables: LandingTables, n: int = 2) -> list[dt.date]:
    days = [r[0] for r in tables.price_rows.select("load_date").distinct().orderBy(F.desc("load_date")).limit(n).collect()]
    return sorted(days)


def valid_price_days(tables: LandingTables) -> list[dt.date]:
    """Price load days (from the manifest) whose load passes every price check, ascending."""
    not_empty = check_not_empty(tables.order_rows.limit(0), tables.price_rows, tables.landing_files).where(
        (F.col("feed") == "products") & F.col("ok")
    ).select("load_date")
    columns_ok = check_required_columns(tables.landing_files).where(F.col("ok")).select("load_date")
    bad_prices = check_price_values(tables.price_rows).where(~F.col("ok")).select("load_date")
    good = not_empty.join(columns_ok, "load_date").join(bad_prices, "load_date", "left_anti")
    return sorted(r[0] for r in good.collect())


def default_price_day(tables: LandingTables, orders_day: dt.date) -> dt.date | None:
    days = [d for d in valid_price_days(tables) if d <= orders_day]
    return days[-1] if days else None


def require_dates(tables: LandingTables, day: dt.date) -> None:
    rows = tables.order_rows.where(F.col("load_date") == F.lit(day))
    counts = orders_load_failures(rows, with_payloads=False)
    if counts["order_dates"]:
        raise LoadCheckError(f"orders load {day} has {counts['order_dates']} invalid OrderDate values")
