"""What happened to orders from one full copy of the feed to the next.

Orders have no number that lasts from load to load, so they are followed by their content.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.prices import default_price
from ledgerline.operators.audits import CONTENT_COLUMNS, snapshot_order_changes
from ledgerline.operators.lines import enrich_lines_by_day, explode_parsed, line_revenue, parse_order_items
from ledgerline.operators.sizing import in_even_parts
from ledgerline.settings import shared_dir

#: What an edited order keeps; only its items change.
SHARED_COLUMNS = ["CustomerID", "EmployeeID", "OrderDate", "ShipperID"]
#: Share of their products that an order and its edited form have in common at least.
LEAST_LIKENESS = 0.5


def edited_orders(order_rows: DataFrame, old_day: dt.date, new_day: dt.date) -> DataFrame:
    """Vanished orders paired with the new ones that they probably became, and the changed quantities.

    Both must agree in ``SHARED_COLUMNS`` and have at least half of their products in common.
    The likest pairs are made first, ties by old and new text, and each order is used once.

    A pair that is the best one left for both of its orders is part of that result whatever
    else is paired, so all such pairs are made at once, in every block of orders, and the rest
    is looked at again.  Most orders are settled in the first round.
    """
    shared_dir(order_rows.sparkSession)
    changes = snapshot_order_changes(order_rows, old_day, new_day)
    moved = changes.withColumn("copies", F.col("count_b") - F.col("count_a"))
    parsed = parse_order_items(moved.withColumn("text", F.col("products")), [*SHARED_COLUMNS, "text", "copies"])
    ids = F.array_sort(F.array_distinct(F.filter(F.col("items")["ProductID"], lambda p: p.isNotNull())))
    orders = parsed.select(F.monotonically_increasing_id().alias("order"), *SHARED_COLUMNS, "text", "copies", "items", ids.alias("ids")).checkpoint()

    def side(name: str, vanished: bool) -> DataFrame:
        """One row for each product of the vanished or the new orders."""
        own = orders.where(F.col("copies") < 0 if vanished else F.col("copies") > 0)
        return own.select(*SHARED_COLUMNS, F.col("order").alias(name), F.abs("copies").alias(f"{name}_left"), F.col("text").alias(f"{name}_products"), F.size("ids").alias(f"{name}_size"), F.explode("ids").alias("product"))

    old, new = side("old", True), side("new", False)
    same = [old[c].eqNullSafe(new[c]) for c in SHARED_COLUMNS] + [old["product"] == new["product"]]
    columns = [f"{s}{c}" for s in ("old", "new") for c in ("", "_left", "_products", "_size")]
    common = old.join(new, same).groupBy(*columns).agg(F.count(F.lit(1)).alias("both"))
    likeness = F.col("both") / (F.col("old_size") + F.col("new_size") - F.col("both"))
    open_pairs = common.withColumn("likeness", likeness).where(F.col("likeness") >= LEAST_LIKENESS).drop("both", "old_size", "new_size").checkpoint()

    made = None
    best = [F.desc("likeness"), "old_products", "new_products"]
    while made is None or not open_pairs.isEmpty():
        place = {f"{s}_place": F.row_number().over(Window.partitionBy(s).orderBy(*best)) for s in ("old", "new")}
        taken = open_pairs.withColumns(place).where("old_place = 1 and new_place = 1").select("old", "new", "likeness", F.least("old_left", "new_left").alias("copies")).checkpoint()
        made = taken if made is None else made.union(taken)
        for s in ("old", "new"):
            used = taken.select(s, F.col("copies").alias("used"))
            open_pairs = open_pairs.join(used, s, "left").withColumn(f"{s}_left", F.col(f"{s}_left") - F.coalesce("used", F.lit(0))).drop("used")
        open_pairs = open_pairs.where("old_left > 0 and new_left > 0").checkpoint()

    before = orders.select(F.col("order").alias("old"), *SHARED_COLUMNS, F.col("text").alias("old_products"), F.col("items").alias("old_items"))
    after = orders.select(F.col("order").alias("new"), F.col("text").alias("new_products"), F.col("items").alias("new_items"), "ids")

    def quantity(items: str, product) -> F.Column:
        own = F.filter(F.col(items), lambda i: i["ProductID"] == product)
        return F.aggregate(own, F.lit(0).cast("bigint"), lambda total, i: total + i["Quantity"])

    products = F.array_sort(F.array_union(F.filter(F.col("old_items")["ProductID"], lambda p: p.isNotNull()), "ids"))
    sums = F.transform(products, lambda p: F.struct(p.alias("ProductID"), quantity("old_items", p).alias("old_quantity"), quantity("new_items", p).alias("new_quantity")))
    changed = F.filter(sums, lambda s: s["old_quantity"] != s["new_quantity"])
    return made.join(before, "old").join(after, "new").select(*SHARED_COLUMNS, "old_products", "new_products", "copies", "likeness", changed.alias("changes"))


def with_first_day(orders: DataFrame, order_rows: DataFrame, day: dt.date) -> DataFrame:
    """``orders`` with ``first_seen``: the first load, up to ``day``, that has an order of the same content."""
    landed = in_even_parts(order_rows.where(F.col("load_date") <= F.lit(day)), *CONTENT_COLUMNS)
    seen = landed.groupBy(*CONTENT_COLUMNS).agg(F.min("load_date").alias("first_seen"))
    seen = seen.select(*[F.col(c).alias(f"seen_{c}") for c in CONTENT_COLUMNS], "first_seen")
    same = [F.col(c).eqNullSafe(F.col(f"seen_{c}")) for c in CONTENT_COLUMNS]
    return orders.join(seen, same).drop(*[f"seen_{c}" for c in CONTENT_COLUMNS])


def price_at_first_sight(parsed: DataFrame, products: DataFrame, price_days: list[dt.date]) -> DataFrame:
    """Order lines priced with the newest price list of the day on which their order was first seen.

    ``parsed`` has OrderID, first_seen and items; ``products`` the price rows of all
    ``price_days`` with their ``price_day``.  Later price lists never change a line.
    """
    lines = explode_parsed(parsed, ["OrderID", "first_seen"])
    lists = F.array(*[F.lit(d) for d in sorted(price_days)]).cast("array<date>")
    current = F.array_max(F.filter(lists, lambda d: d <= F.col("first_seen")))
    priced = enrich_lines_by_day(lines.withColumn("price_day", current), products)
    return line_revenue(priced.withColumn("Price", default_price(F.col("Price")))).select(
        "OrderID", "ProductID", "Quantity", "first_seen", F.col("price_day").alias("price_date"), "Price", "Revenue"
    )
