"""Load checks: find bad loads before anything of them is written.

Every check is an aggregate with map-side partial aggregation; row-level work is a
column expression, so each check is one pass over the pruned columns it needs.
Checks that relate table rows to landed files first reduce the rows to one count per
file and only then join the (small) manifest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.errors import LoadCheckError, PayloadGateError
from ledgerline.functions.dates import order_date_is_bad
from ledgerline.functions.payload import with_payload
from ledgerline.functions.prices import price_is_bad
from ledgerline.schemas import REQUIRED_PRICE_COLUMNS

def _header_columns(header: F.Column) -> F.Column:
    """The header line split on commas; an empty list for a missing header."""
    return F.when(header.isNull(), F.array().cast("array<string>")).otherwise(F.split(header, ",", -1))


def lines_per_file(order_rows: DataFrame, price_rows: DataFrame) -> DataFrame:
    """(feed, file_name, data_rows) for every file that has table rows."""
    orders = order_rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("data_rows"))
    prices = price_rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("data_rows"))
    return orders.withColumn("feed", F.lit("orders")).unionByName(
        prices.withColumn("feed", F.lit("products"))
    )


def check_not_empty(order_rows: DataFrame, price_rows: DataFrame, landing_files: DataFrame) -> DataFrame:
    """One row per feed and load day of the manifest: data_rows and ok = data_rows > 0."""
    per_file = lines_per_file(order_rows, price_rows)
    files = landing_files.select("file_name", "feed", "load_date")
    joined = files.join(per_file, ["feed", "file_name"], "left")
    return (
        joined.groupBy("feed", "load_date")
        .agg(F.coalesce(F.sum("data_rows"), F.lit(0)).cast("bigint").alias("data_rows"))
        .withColumn("ok", F.col("data_rows") > 0)
    )


def check_order_dates(order_rows: DataFrame) -> DataFrame:
    """One row per orders load day with lines: bad_dates and ok = bad_dates = 0."""
    return (
        order_rows.groupBy("load_date")
        .agg(F.count_if(order_date_is_bad(F.col("OrderDate"))).cast("bigint").alias("bad_dates"))
        .withColumn("ok", F.col("bad_dates") == 0)
    )


def check_item_payloads(order_rows: DataFrame) -> DataFrame:
    """One row per orders load day with lines: failures of the payload gate and ok."""
    parsed = with_payload(order_rows.select("load_date", "products"))
    return (
        parsed.groupBy("load_date")
        .agg(F.count_if(F.col("payload.gate")).cast("bigint").alias("failures"))
        .withColumn("ok", F.col("failures") == 0)
    )


def order_file_facts(order_rows: DataFrame) -> DataFrame:
    """Per orders file and load day: lines, invalid order dates, item lists failing the gate."""
    parsed = with_payload(order_rows.select("load_date", "file_name", "OrderDate", "products"))
    return parsed.groupBy("load_date", "file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(order_date_is_bad(F.col("OrderDate"))).alias("bad_dates"),
        F.count_if(F.col("payload.gate")).alias("payload_failures"),
    )


def check_required_columns(landing_files: DataFrame) -> DataFrame:
    """One row per price load day: required columns absent from any of its files, in order."""
    files = landing_files.where(F.col("feed") == "products").select(
        "load_date", _header_columns(F.col("header")).alias("cols")
    )
    flags = [
        F.max(F.when(F.array_contains("cols", name), 0).otherwise(1)).alias(f"_miss_{i}")
        for i, name in enumerate(REQUIRED_PRICE_COLUMNS)
    ]
    per_load = files.groupBy("load_date").agg(*flags)
    missing = F.filter(
        F.array(
            *[
                F.when(F.col(f"_miss_{i}") == 1, F.lit(name))
                for i, name in enumerate(REQUIRED_PRICE_COLUMNS)
            ]
        ),
        lambda x: x.isNotNull(),
    )
    return per_load.select(
        "load_date", missing.alias("missing"), (F.size(missing) == 0).alias("ok")
    )


def check_price_values(price_rows: DataFrame) -> DataFrame:
    """One row per price load day with lines: rows whose price text is not a number."""
    return (
        price_rows.groupBy("load_date")
        .agg(F.count_if(price_is_bad(F.col("Price"))).cast("bigint").alias("bad_prices"))
        .withColumn("ok", F.col("bad_prices") == 0)
    )


def load_validation_report(
    order_rows: DataFrame, price_rows: DataFrame, landing_files: DataFrame
) -> DataFrame:
    """Every load check of both feeds for every load day of the manifest, in one table.

    Columns: feed, load_date, check, failures, ok.  Checks other than not_empty report
    0 for a load without data lines.
    """
    # Per-file facts feed the line counts, the date check and the payload gate; Spark
    # prunes each branch to the one column it reads, so each column is scanned and each
    # text is parsed once.
    facts = order_file_facts(order_rows)
    per_file = facts.select("file_name", F.col("lines").alias("data_rows"), F.lit("orders").alias("feed"))
    prices_per_file = price_rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("data_rows"))
    per_file = per_file.unionByName(prices_per_file.withColumn("feed", F.lit("products")))
    lines = (
        landing_files.select("file_name", "feed", "load_date")
        .join(per_file, ["feed", "file_name"], "left")
        .groupBy("feed", "load_date")
        .agg(F.coalesce(F.sum("data_rows"), F.lit(0)).cast("bigint").alias("data_rows"))
        .withColumn("ok", F.col("data_rows") > 0)
    )
    per_load_facts = facts.groupBy("load_date").agg(
        F.sum("bad_dates").alias("bad_dates"), F.sum("payload_failures").alias("failures")
    )
    loads = lines.select("feed", "load_date", "data_rows")
    not_empty = lines.select(
        "feed", "load_date", F.lit("not_empty").alias("check"),
        F.when(F.col("ok"), 0).otherwise(1).cast("bigint").alias("failures"),
    )
    order_loads = loads.where(F.col("feed") == "orders")
    price_loads = loads.where(F.col("feed") == "products")

    def per_load(loads_of_feed: DataFrame, counts: DataFrame, name: str, col: str) -> DataFrame:
        joined = loads_of_feed.join(counts.select("load_date", col), "load_date", "left")
        failures = F.when(F.col("data_rows") == 0, F.lit(0)).otherwise(F.coalesce(F.col(col), F.lit(0)))
        return joined.select(
            "feed", "load_date", F.lit(name).alias("check"), failures.cast("bigint").alias("failures")
        )

    dates = per_load(order_loads, per_load_facts, "order_dates", "bad_dates")
    payloads = per_load(order_loads, per_load_facts, "item_payloads", "failures")
    required = per_load(
        price_loads,
        check_required_columns(landing_files).select(
            "load_date", F.size("missing").alias("n_missing")
        ),
        "required_columns",
        "n_missing",
    )
    prices = per_load(price_loads, check_price_values(price_rows), "price_values", "bad_prices")
    report = not_empty.unionByName(dates).unionByName(payloads).unionByName(required).unionByName(prices)
    return report.withColumn("ok", F.col("failures") == 0)


# ---------------------------------------------------------------------------------------
# Gates for one load: raise before writing.


def orders_load_failures(rows_of_day: DataFrame, with_payloads: bool) -> dict[str, int]:
    """Counts of the orders checks for the lines of one load, in a single pass."""
    df = rows_of_day
    aggs = [
        F.count(F.lit(1)).alias("data_rows"),
        F.count_if(order_date_is_bad(F.col("OrderDate"))).alias("order_dates"),
    ]
    if with_payloads:
        df = with_payload(df.select("OrderDate", "products"))
        aggs.append(F.count_if(F.col("payload.gate")).alias("item_payloads"))
    row = df.agg(*aggs).first()
    return {k: int(row[k] or 0) for k in row.asDict()}


def require_orders_load(rows_of_day: DataFrame, load_day: dt.date, with_payloads: bool = False) -> int:
    """Raise when an orders load is empty or has invalid dates (or, optionally, bad
    item lists).  Returns the number of data lines."""
    counts = orders_load_failures(rows_of_day, with_payloads)
    if counts["data_rows"] == 0:
        raise LoadCheckError(f"orders load {load_day} has no data lines")
    if counts["order_dates"]:
        raise LoadCheckError(
            f"orders load {load_day} has {counts['order_dates']} invalid OrderDate values"
        )
    if with_payloads and counts["item_payloads"]:
        raise PayloadGateError(
            f"orders load {load_day} has {counts['item_payloads']} item lists that cannot be expanded"
        )
    return counts["data_rows"]


def require_readable(item_lists: DataFrame, load_day: dt.date) -> None:
    """Raise when any row is marked as failing the payload gate (``gate``)."""
    failures = item_lists.agg(F.count_if("gate")).first()[0]
    if failures:
        raise PayloadGateError(
            f"orders load {load_day} has {failures} item lists that cannot be expanded"
        )


def require_item_payloads(orders: DataFrame, load_day: dt.date) -> None:
    """Raise when any item list of an orders load fails the payload gate."""
    require_readable(with_payload(orders.select("products")).select("payload.gate"), load_day)


def price_load_failures(rows_of_day: DataFrame, headers: list[str | None]) -> dict:
    """Counts of the price checks for one load: lines, missing columns, bad prices."""
    missing = [
        name
        for name in REQUIRED_PRICE_COLUMNS
        if any(h is None or name not in h.split(",") for h in headers)
    ]
    row = rows_of_day.agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.count_if(price_is_bad(F.col("Price"))).alias("price_values"),
    ).first()
    return {
        "data_rows": int(row["data_rows"] or 0),
        "missing": missing,
        "price_values": int(row["price_values"] or 0),
    }


def require_price_load(rows_of_day: DataFrame, headers: list[str | None], load_day: dt.date) -> int:
    """Raise when a price load is empty, lacks required columns or has bad prices."""
    counts = price_load_failures(rows_of_day, headers)
    if counts["data_rows"] == 0:
        raise LoadCheckError(f"price load {load_day} has no data lines")
    if counts["missing"]:
        raise LoadCheckError(
            f"price load {load_day} is missing required columns: {', '.join(counts['missing'])}"
        )
    if counts["price_values"]:
        raise LoadCheckError(
            f"price load {load_day} has {counts['price_values']} prices that are not numbers"
        )
    return counts["data_rows"]
