"""Ready-made jobs over a folder of landing tables.

Each function takes ``(spark, folder)``, where ``folder`` holds ``order_rows``,
``price_rows`` and ``landing_files`` as Parquet, and returns a DataFrame.  Jobs that
store layers (bronze, silver, gold, serving copies) write them to a fresh folder under
the cluster's shared checkpoint folder and return what they stored, read back.

Defaults follow the daily run: the orders day is the newest orders load, the price
day the newest valid price load not after it.  Jobs that expand item lists refuse an
orders load that fails the payload gate; jobs that read order dates refuse a load
with invalid dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.errors import LoadCheckError, MissingLayerError, PayloadGateError
from ledgerline.functions import dates as date_fns
from ledgerline.functions.payload import normalize_quotes as normalize_quotes_expr
from ledgerline.functions.payload import with_payload
from ledgerline.functions.prices import parse_price as parse_price_expr
from ledgerline.functions.prices import price_is_bad
from ledgerline.operators import audits, checks, lines as line_ops, marts as mart_ops, order_changes, summaries
from ledgerline.operators.numbering import assign_order_ids as number_orders
from ledgerline.plans import build, defaults, mart_updates
from ledgerline.schemas import BRONZE_ORDERS, BRONZE_PRODUCTS, MART_NAMES, ORDER_LINE_COLUMNS
from ledgerline.settings import prepare_session, scratch_dir
from ledgerline.sources import publish as sinks
from ledgerline.sources.landing_tables import LandingTables, read_landing_tables
from ledgerline.sources.lake import Lake, read_order_lines, scan_order_lines as scan_view
from ledgerline.sources.lake import write_order_lines as store_order_lines


def _open(spark: SparkSession, folder: str) -> LandingTables:
    prepare_session(spark)
    return read_landing_tables(spark, folder)


def _rows_of(tables: LandingTables, day: dt.date) -> DataFrame:
    return tables.order_rows.where(F.col("load_date") == F.lit(day))


def _orders(tables: LandingTables, day: dt.date, keep: tuple[str, ...] = ()) -> DataFrame:
    """The orders snapshot of one load (OrderIDs assigned, OrderDate parsed)."""
    return line_ops.orders_snapshot(_rows_of(tables, day), keep=keep)


def _products(tables: LandingTables, day: dt.date | None) -> DataFrame | None:
    if day is None:
        return None
    rows = tables.price_rows.where(F.col("load_date") == F.lit(day))
    return line_ops.products_snapshot(rows)


def _days(tables: LandingTables, day: dt.date | None, price_day: dt.date | None | str) -> tuple[dt.date, dt.date | None]:
    d = day or defaults.default_orders_day(tables)
    p = defaults.default_price_day(tables, d) if price_day == "default" else price_day
    return d, p


def silver_lines(
    tables: LandingTables, day: dt.date | None = None, price_day: dt.date | None | str = "default"
) -> DataFrame:
    """Silver order lines for orders day ``day`` priced with ``price_day`` (gated)."""
    d, p = _days(tables, day, price_day)
    return build.silver_lines(_orders(tables, d), _products(tables, p), d)


def _exploded(tables: LandingTables, day: dt.date | None) -> tuple[dt.date, DataFrame]:
    """Exploded lines of one load, parsed once: gate checked on the staged parse."""
    d = day or defaults.default_orders_day(tables)
    parsed = build.stage_parsed_orders(_orders(tables, d))
    build.gate_parsed_orders(parsed, d, check_dates=False)
    return d, line_ops.explode_parsed(parsed, line_ops.LINE_KEYS).drop("item_no")


# ---------------------------------------------------------------------------------------
# Load checks


def check_not_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and load day: number of data lines; a load without any fails."""
    t = _open(spark, folder)
    return checks.check_not_empty(t.order_rows, t.price_rows, t.landing_files)


def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per price load: required columns missing from any of its files, in order."""
    return checks.check_required_columns(_open(spark, folder).landing_files)


def check_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Per orders load: lines whose OrderDate is blank or not a real date."""
    return checks.check_order_dates(_open(spark, folder).order_rows)


def check_item_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Per orders load: lines whose item list must stop the silver build."""
    return checks.check_item_payloads(_open(spark, folder).order_rows)


def load_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every check of both feeds for every load day, with offending counts."""
    t = _open(spark, folder)
    return checks.load_validation_report(t.order_rows, t.price_rows, t.landing_files)


def landing_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed file: header columns, data lines, empty and late flags."""
    t = _open(spark, folder)
    return audits.landing_file_audit(t.landing_files, t.order_rows, t.price_rows)


# ---------------------------------------------------------------------------------------
# Column functions applied to every landed line


def parse_price(spark: SparkSession, folder: str) -> DataFrame:
    """Every price line: raw price text, its number, and whether the text is bad."""
    t = _open(spark, folder)
    return t.price_rows.select(
        "file_name", "load_date", "ProductID",
        F.col("Price").alias("price_text"),
        parse_price_expr(F.col("Price")).alias("price"),
        price_is_bad(F.col("Price")).alias("bad"),
    )


def parse_order_date(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line: raw OrderDate text and its zoneless timestamp (null if invalid)."""
    t = _open(spark, folder)
    return t.order_rows.select(
        "file_name", "row_no", "load_date", "OrderDate",
        date_fns.parse_order_date(F.col("OrderDate")).alias("order_ts"),
    )


def normalize_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line's item list text with single quotes turned into double quotes."""
    t = _open(spark, folder)
    return t.order_rows.select(
        "file_name", "row_no", normalize_quotes_expr(F.col("products")).alias("products_text")
    )


def parse_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line: whether its item list gives items, none, or fails the gate."""
    t = _open(spark, folder)
    parsed = with_payload(t.order_rows.select("file_name", "row_no", "products"))
    return parsed.select("file_name", "row_no", "payload.status", "payload.n_items")


def project_products(spark: SparkSession, folder: str, price_day: dt.date | None = None) -> DataFrame:
    """ProductID, ProductName and Price (as a number) of one price load."""
    t = _open(spark, folder)
    p = price_day or t.price_rows.agg(F.max("load_date")).first()[0]
    return _products(t, p)


# ---------------------------------------------------------------------------------------
# Numbering and item lists


def assign_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    """OrderID 1..N in file order within every orders load."""
    t = _open(spark, folder)
    rows = t.order_rows.select("load_date", "file_name", "row_no")
    return number_orders(rows).select("load_date", "file_name", "row_no", "OrderID")


def _line_items(t: LandingTables, day: dt.date | None) -> DataFrame:
    """Items of every line of one orders load, keyed by file and position (gated)."""
    d = day or defaults.default_orders_day(t)
    keep = ["file_name", "row_no"]
    parsed = build.stage_parsed_orders(_rows_of(t, d), keep=keep)
    build.gate_parsed_orders(parsed, d, check_dates=False)
    return line_ops.explode_parsed(parsed, keep)


def item_product_id(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """ProductID of every item of every line of one orders load."""
    items = _line_items(_open(spark, folder), day)
    return items.select("file_name", "row_no", "item_no", "ProductID")


def item_quantity(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """Quantity of every item of every line of one orders load."""
    items = _line_items(_open(spark, folder), day)
    return items.select("file_name", "row_no", "item_no", "Quantity")


def explode_order_lines(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """One row per item of every order of one load."""
    return _exploded(_open(spark, folder), day)[1]


def project_lines(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """Order ID, date and customer repeated on every item of the order."""
    t = _open(spark, folder)
    d = day or defaults.default_orders_day(t)
    parsed = build.stage_parsed_orders(_orders(t, d))
    build.gate_parsed_orders(parsed, d, check_dates=False)
    items = line_ops.explode_parsed(parsed, line_ops.LINE_KEYS)
    return items.select("OrderID", "item_no", "OrderDate", "CustomerID")


def lines_without_prices(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """Order lines of one load with no price list: empty names, zero prices and revenue."""
    return line_ops.lines_without_prices(_exploded(_open(spark, folder), day)[1])


def orders_without_lines(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """Orders that receive an OrderID but give no line, with the reason."""
    t = _open(spark, folder)
    d = day or defaults.default_orders_day(t)
    read = audits.read_item_lists(_orders(t, d, keep=("file_name", "row_no")))
    path = scratch_dir(spark, "item-lists")
    read.write.parquet(path)
    stored = spark.read.parquet(path)
    checks.require_readable(stored, d)
    return audits.orders_without_lines(stored)


def order_day(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """Calendar date of every order of one load."""
    t = _open(spark, folder)
    d = day or defaults.default_orders_day(t)
    defaults.require_dates(t, d)
    return _orders(t, d).select("OrderID", date_fns.order_day(F.col("OrderDate")).alias("order_day"))


def order_year_month(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """Calendar year and month of every order of one load."""
    t = _open(spark, folder)
    d = day or defaults.default_orders_day(t)
    defaults.require_dates(t, d)
    ts = F.col("OrderDate")
    return _orders(t, d).select(
        "OrderID", date_fns.order_year(ts).alias("year"), date_fns.order_month(ts).alias("month")
    )


# ---------------------------------------------------------------------------------------
# Pricing


def enrich_lines(spark: SparkSession, folder: str, day: dt.date | None = None,
                 price_day: dt.date | None | str = "default") -> DataFrame:
    """Order lines left-joined to the price rows of the price day (nothing defaulted)."""
    t = _open(spark, folder)
    d, p = _days(t, day, price_day)
    _, exploded = _exploded(t, d)
    products = _products(t, p)
    if products is None:
        joined = exploded.withColumns(
            {"ProductName": F.lit(None).cast("string"), "Price": F.lit(None).cast("double")}
        )
    else:
        joined = line_ops.enrich_lines(exploded, products)
    return joined.select("OrderID", "ProductID", "Quantity", "ProductName", "Price")


def default_product_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched lines with missing names as '' and missing prices as 0.0."""
    return line_ops.default_product_fields(enrich_lines(spark, folder))


def line_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched, defaulted lines with Revenue = Quantity x Price."""
    lines = line_ops.line_revenue(default_product_fields(spark, folder))
    return lines.select("OrderID", "ProductID", "Quantity", "Price", "Revenue")


def unmatched_product_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered product ids without a price row, with lines, orders and quantity."""
    t = _open(spark, folder)
    d, p = _days(t, None, "default")
    _, exploded = _exploded(t, d)
    return audits.unmatched_product_lines(exploded, _products(t, p))


def duplicate_price_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Product ids listed more than once in a price load."""
    return audits.duplicate_price_rows(_open(spark, folder).price_rows)


def price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Products added, removed or repriced between the two newest price loads."""
    t = _open(spark, folder)
    days = defaults.latest_price_days(t, 2)
    if len(days) < 2:
        raise MissingLayerError("two price loads are needed to compare")
    return audits.price_changes(t.price_rows, days[0], days[1])


def snapshot_order_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Order contents whose count differs between the two newest orders snapshots."""
    t = _open(spark, folder)
    days = defaults.latest_order_days(t, 2)
    if len(days) < 2:
        raise MissingLayerError("two orders loads are needed to compare")
    return audits.snapshot_order_changes(t.order_rows, days[0], days[1])


# ---------------------------------------------------------------------------------------
# Marts


def sales_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and quantity per order, with its calendar date."""
    return mart_ops.sales_per_order(silver_lines(_open(spark, folder)))


def sales_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and quantity per calendar day of the order date."""
    return mart_ops.sales_by_day(silver_lines(_open(spark, folder)))


def sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and quantity per calendar year and month of the order date."""
    return mart_ops.sales_by_month(silver_lines(_open(spark, folder)))


def sales_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and quantity per calendar year of the order date."""
    return mart_ops.sales_by_year(silver_lines(_open(spark, folder)))


def sales_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and quantity per product id and name as they appear on the lines."""
    return mart_ops.sales_by_product(silver_lines(_open(spark, folder)))


def top_products_by_revenue(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k products with the greatest revenue."""
    return mart_ops.top_products_by_revenue(sales_by_product(spark, folder), k)


def sampled_sales_by_month(spark: SparkSession, folder: str, fraction: float = 0.1,
                           seed: int = 42) -> DataFrame:
    """Monthly totals estimated from a seeded sample of whole orders.

    The checks look at every order of the load, but only sampled ones are expanded and priced.
    """
    t = _open(spark, folder)
    d, p = _days(t, None, "default")
    checks.require_orders_load(_rows_of(t, d), d, with_payloads=True)
    sampled = mart_ops.sample_orders(_orders(t, d), fraction, seed)
    lines = line_ops.build_order_lines(sampled, _products(t, p))
    return mart_ops.sampled_sales_by_month(lines, fraction, seed)


def mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Checks that the five marts agree with the lines and with each other.

    Silver is stored once and the marts are built from the stored lines, so the item
    lists are parsed a single time for all checks.
    """
    lake = _silver_stored(spark, _open(spark, folder), "reconciliation")
    lines = read_order_lines(spark, lake.order_lines)
    days = mart_ops.daily_sums(lines).checkpoint(eager=True)
    return audits.mart_reconciliation(lines, mart_ops.build_marts(lines, days))


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows loaded, expanded and written by one daily run, per stage."""
    t = _open(spark, folder)
    d, p = _days(t, None, "default")
    parsed = build.stage_parsed_orders(_orders(t, d))
    build.gate_parsed_orders(parsed, d)
    items = F.when(F.col("items").isNotNull(), F.size("items")).otherwise(0)
    loaded = parsed.agg(F.count(F.lit(1)).alias("orders"), F.sum(items).alias("lines")).first()
    lake = _lake(spark, "row-counts")
    written = store_order_lines(line_ops.build_order_lines_from_parsed(parsed, _products(t, p)), lake.order_lines)
    counts = [
        ("orders_loaded", loaded["orders"]),
        ("products_loaded", 0 if p is None else t.price_rows.where(F.col("load_date") == F.lit(p)).count()),
        ("lines_exploded", loaded["lines"]),
        ("lines_written", written),
    ]
    counts += [(name, rows) for name, (rows, _, _) in build.gold_build(spark, lake).items()]
    return spark.createDataFrame(counts, "stage string, rows bigint")


def backfill_sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly mart of every orders load day that passes its checks, each priced with
    its own default price day, computed in one plan and tagged with the load day.

    All loads are numbered and parsed once into a staged table; the date and payload
    gates per load come from that table, and the passing loads are expanded from it.
    """
    t = _open(spark, folder)
    keys = ["load_date", "OrderID", "OrderDate", "CustomerID"]
    numbered = line_ops.orders_snapshot(t.order_rows, keep=("load_date",))
    parsed = build.stage_parsed_orders(numbered, keep=keys)
    gates = parsed.groupBy("load_date").agg(
        F.count_if(F.col("OrderDate").isNull()).alias("dates"), F.count_if(F.col("gate")).alias("gate")
    ).collect()
    with_lines = {
        r["load_date"]
        for r in checks.check_not_empty(t.order_rows, t.price_rows, t.landing_files)
        .where((F.col("feed") == "orders") & F.col("ok")).select("load_date").collect()
    }
    good = sorted(r["load_date"] for r in gates if r["dates"] == 0 and r["gate"] == 0 and r["load_date"] in with_lines)
    if not good:
        return spark.createDataFrame(
            [], "load_date date, year bigint, month bigint, revenue double, quantity bigint"
        )
    valid_prices = defaults.valid_price_days(t)
    pricing = [(d, max((p for p in valid_prices if p <= d), default=None)) for d in good]
    exploded = line_ops.explode_parsed(parsed.where(F.col("load_date").isin(good)), keys)
    lines = line_ops.price_lines_by_day(exploded, pricing, t.price_rows)
    ts = F.col("OrderDate")
    agg = lines.groupBy(
        "load_date", date_fns.order_year(ts).alias("year"), date_fns.order_month(ts).alias("month")
    ).agg(mart_ops.revenue_sum().alias("_r"), F.sum("Quantity").alias("_q"))
    return agg.select(
        "load_date", "year", "month",
        F.col("_r").cast("double").alias("revenue"), F.col("_q").cast("bigint").alias("quantity"),
    )


# ---------------------------------------------------------------------------------------
# Reports on customers, products and data quality


def _dated_customers(tables: LandingTables, day: dt.date | None) -> DataFrame:
    """CustomerID and calendar date of the orders of one load that have both."""
    rows = _rows_of(tables, day or defaults.default_orders_day(tables))
    date = date_fns.order_day(date_fns.parse_order_date(F.col("OrderDate"))).alias("date")
    return rows.select("CustomerID", date).where("CustomerID is not null and date is not null")


def order_value_quantiles(spark: SparkSession, folder: str, periods: DataFrame | None = None) -> DataFrame:
    """Median and 95% order value per period (default: months and years), from stored daily summaries."""
    path = f"{scratch_dir(spark, 'order-values')}/daily"
    summaries.daily_order_values(sales_per_order(spark, folder)).write.parquet(path)
    daily = spark.read.parquet(path)
    return summaries.order_value_quantiles(daily, periods or summaries.months_of(daily).union(summaries.years_of(daily)))


def active_customers_any_period(spark: SparkSession, folder: str, pairs: DataFrame | None = None) -> DataFrame:
    """Customers gained and lost between two periods (default: neighbouring months), from stored daily summaries."""
    path = f"{scratch_dir(spark, 'active-customers')}/daily"
    summaries.daily_customers(_dated_customers(_open(spark, folder), None)).write.parquet(path)
    daily = spark.read.parquet(path)
    if pairs is None:
        before = F.date_add("first_date", -1)
        pairs = summaries.months_of(daily).select(
            F.trunc(before, "month").alias("a_first"), before.alias("a_last"), F.col("first_date").alias("b_first"), F.col("last_date").alias("b_last")
        )
    return summaries.active_customers(daily, pairs)


# ---------------------------------------------------------------------------------------
# Changes from load to load


def edited_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that vanished between the two newest loads and the new ones that they became."""
    t = _open(spark, folder)
    days = defaults.latest_order_days(t, 2)
    if len(days) < 2:
        raise MissingLayerError("two orders loads are needed to compare")
    return order_changes.edited_orders(t.order_rows, *days)


def price_at_first_sight(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """Order lines of one load at the prices that were current when each order first appeared."""
    t = _open(spark, folder)
    d = day or defaults.default_orders_day(t)
    orders = number_orders(_rows_of(t, d)).select("OrderID", *audits.CONTENT_COLUMNS)
    parsed = build.stage_parsed_orders(order_changes.with_first_day(orders, t.order_rows, d), keep=["OrderID", "first_seen"])
    build.gate_parsed_orders(parsed, d, check_dates=False)
    price_days = [r["load_date"] for r in checks.check_price_values(t.price_rows).where("ok").select("load_date").collect()]
    products = line_ops.products_snapshot_with_day(t.price_rows.where(F.col("load_date").isin(price_days)))
    return order_changes.price_at_first_sight(parsed, products, price_days)


def incremental_marts(spark: SparkSession, folder: str) -> DataFrame:
    """The marts of the newest orders load, updated load by load from what changed."""
    t = _open(spark, folder)
    store = scratch_dir(spark, "incremental-marts")
    priced = defaults.valid_price_days(t)
    before = None
    for day in [r[0] for r in t.order_rows.select("load_date").distinct().orderBy("load_date").collect()]:
        price_day = max((p for p in priced if p <= day), default=None)
        mart_updates.update_marts(t.order_rows, _products(t, price_day), store, before, day)
        before = day
    if before is None:
        raise LoadCheckError("no orders load has landed")
    return mart_updates.stored_marts(spark, store, before)


# ---------------------------------------------------------------------------------------
# Stored layers


def _lake(spark: SparkSession, purpose: str) -> Lake:
    return Lake(scratch_dir(spark, purpose))


def _silver_stored(spark: SparkSession, t: LandingTables, purpose: str) -> Lake:
    lake = _lake(spark, purpose)
    store_order_lines(silver_lines(t), lake.order_lines)
    return lake


def silver_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build priced order lines for the default days and replace silver; returns silver."""
    t = _open(spark, folder)
    lake = _silver_stored(spark, t, "silver-build")
    return read_order_lines(spark, lake.order_lines)


def write_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the silver lines twice in a row; the second write replaces the first."""
    t = _open(spark, folder)
    lake = _lake(spark, "write-order-lines")
    lines = silver_lines(t)
    store_order_lines(lines, lake.order_lines)
    store_order_lines(lines, lake.order_lines)
    return read_order_lines(spark, lake.order_lines).select(*ORDER_LINE_COLUMNS)


def scan_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stored silver exposed as the view ``order_lines``."""
    lake = _silver_stored(spark, _open(spark, folder), "scan-order-lines")
    return scan_view(spark, lake.order_lines)


def gold_build(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the five marts from stored silver; rows and totals per mart."""
    lake = _silver_stored(spark, _open(spark, folder), "gold-build")
    return build.totals_frame(spark, build.gold_build(spark, lake))


def write_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Store the five marts under a gold base location and read them back."""
    t = _open(spark, folder)
    lake = Lake(scratch_dir(spark, "write-marts"), gold_base=scratch_dir(spark, "gold-base"))
    store_order_lines(silver_lines(t), lake.order_lines)
    build.gold_build(spark, lake)
    # Read back from the gold base, as a dashboard would.
    totals = {n: build.mart_totals(spark.read.parquet(lake.mart(n)), n) for n in MART_NAMES}
    return build.totals_frame(spark, totals)


def _gold_stored(spark: SparkSession, folder: str, purpose: str) -> Lake:
    lake = _silver_stored(spark, _open(spark, folder), purpose)
    build.gold_build(spark, lake)
    return lake


def _serving(spark: SparkSession, lake: Lake) -> tuple[str, str]:
    out = f"{lake.root}/output"
    database = "marts_" + lake.root.rstrip("/").rsplit("-", 1)[-1]
    sinks.ensure_database(spark, database, f"{out}/tables")
    return out, database


def _copy_totals(spark: SparkSession, copies: dict[str, DataFrame]) -> DataFrame:
    return build.totals_frame(spark, {n: build.mart_totals(df, n) for n, df in copies.items()})


def publish_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Copy each stored mart to ``<out>/parquet/<mart>``; totals read back."""
    lake = _gold_stored(spark, folder, "publish-parquet")
    out, _ = _serving(spark, lake)
    copies = {}
    for name, mart in sinks.existing_marts(spark, lake).items():
        copies[name] = spark.read.parquet(sinks.publish_parquet(mart, out, name))
    return _copy_totals(spark, copies)


def publish_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write each stored mart as headed CSV under ``<out>/csv/<mart>``; totals read back."""
    lake = _gold_stored(spark, folder, "publish-csv")
    out, _ = _serving(spark, lake)
    copies = {}
    for name, mart in sinks.existing_marts(spark, lake).items():
        copies[name] = sinks.read_csv_copy(spark, sinks.publish_csv(mart, out, name), mart)
    return _copy_totals(spark, copies)


def publish_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Replace one SQL table per stored mart; totals read back, keyed by table name."""
    lake = _gold_stored(spark, folder, "publish-tables")
    _, database = _serving(spark, lake)
    copies = {}
    for name, mart in sinks.existing_marts(spark, lake).items():
        copies[name] = spark.table(sinks.publish_table(spark, mart, database, name))
    totals = {n: build.mart_totals(df, n) for n, df in copies.items()}
    return build.totals_frame(spark, {sinks.table_name(n): v for n, v in totals.items()})


def publish_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every stored mart as Parquet, CSV and a SQL table; rows read back per copy."""
    lake = _gold_stored(spark, folder, "publish-marts")
    out, database = _serving(spark, lake)
    written = sinks.publish_marts(spark, lake, out, database)
    return spark.createDataFrame(written, "mart string, sink string, rows bigint")


def verify_published_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Publish, read every copy back and compare it with its gold mart."""
    lake = _gold_stored(spark, folder, "verify-copies")
    out, database = _serving(spark, lake)
    sinks.publish_marts(spark, lake, out, database)
    result = sinks.verify_published_copies(spark, lake, out, database)
    return spark.createDataFrame(result, "mart string, sink string, rows bigint, equal boolean")


# ---------------------------------------------------------------------------------------
# Bronze store


def snapshots_schema(feed: str):
    return BRONZE_ORDERS if feed == "orders" else BRONZE_PRODUCTS
