"""Schemas of the landed feeds and of every stored layer (bronze, silver, gold)."""

from pyspark.sql import types as T

# Columns an orders file may carry, in their usual header order, with their types.
ORDER_FEED_COLUMNS = [
    ("CustomerID", T.LongType()),
    ("EmployeeID", T.LongType()),
    ("OrderDate", T.StringType()),
    ("ShipperID", T.LongType()),
    ("products", T.StringType()),
    ("OrderID", T.LongType()),
]

# Columns a price list file may carry, in their usual header order, with their types.
PRICE_FEED_COLUMNS = [
    ("ProductID", T.LongType()),
    ("ProductName", T.StringType()),
    ("SuppliersID", T.LongType()),
    ("CategoryID", T.LongType()),
    ("Unit", T.StringType()),
    ("Price", T.StringType()),
]

# Columns a price load must carry, in the order error messages name them.
REQUIRED_PRICE_COLUMNS = ["ProductID", "ProductName", "Price"]

BRONZE_ORDERS = T.StructType(
    [
        T.StructField("CustomerID", T.LongType()),
        T.StructField("EmployeeID", T.LongType()),
        T.StructField("OrderDate", T.TimestampNTZType()),
        T.StructField("ShipperID", T.LongType()),
        T.StructField("products", T.StringType()),
        T.StructField("OrderID", T.LongType()),
        T.StructField("ingestion_ts", T.StringType()),
        T.StructField("ingestion_date", T.DateType()),
    ]
)

BRONZE_PRODUCTS = T.StructType(
    [
        T.StructField("ProductID", T.LongType()),
        T.StructField("ProductName", T.StringType()),
        T.StructField("Price", T.DoubleType()),
        T.StructField("ingestion_ts", T.StringType()),
        T.StructField("ingestion_date", T.DateType()),
    ]
)

ORDER_LINES = T.StructType(
    [
        T.StructField("OrderID", T.LongType()),
        T.StructField("OrderDate", T.TimestampNTZType()),
        T.StructField("CustomerID", T.LongType()),
        T.StructField("ProductID", T.LongType()),
        T.StructField("ProductName", T.StringType()),
        T.StructField("Quantity", T.LongType()),
        T.StructField("Price", T.DoubleType()),
        T.StructField("Revenue", T.DoubleType()),
    ]
)

ORDER_LINE_COLUMNS = [f.name for f in ORDER_LINES.fields]

MART_NAMES = [
    "sales_per_order",
    "sales_by_day",
    "sales_by_month",
    "sales_by_year",
    "sales_by_product",
]

# Name of each mart's revenue and quantity columns (only sales_per_order capitalises).
MART_MEASURES = {
    "sales_per_order": ("Revenue", "Quantity"),
    "sales_by_day": ("revenue", "quantity"),
    "sales_by_month": ("revenue", "quantity"),
    "sales_by_year": ("revenue", "quantity"),
    "sales_by_product": ("revenue", "quantity"),
}
