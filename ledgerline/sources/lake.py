"""Where each layer lives under a lake root, and the silver and gold readers and writers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.errors import MissingLayerError
from ledgerline.schemas import MART_MEASURES, MART_NAMES, ORDER_LINE_COLUMNS


@dataclass(frozen=True)
class Lake:
    """Layer locations under one root; ``gold`` may be moved on its own."""

    root: str
    gold_base: str | None = None

    @property
    def bronze_orders(self) -> str:
        return f"{self.root}/bronze/orders"

    @property
    def bronze_products(self) -> str:
        return f"{self.root}/bronze/products"

    @property
    def order_lines(self) -> str:
        return f"{self.root}/silver/order_lines"

    @property
    def gold(self) -> str:
        return self.gold_base or f"{self.root}/gold"

    def mart(self, name: str) -> str:
        return f"{self.gold}/{name}"


def write_order_lines(lines: DataFrame, path: str) -> int:
    """Replace the silver table with ``lines`` (an empty set still stores the schema).

    Returns the number of lines written, observed during the write itself.
    """
    seen = Observation("order_lines")
    lines.select(*ORDER_LINE_COLUMNS).observe(seen, F.count(F.lit(1)).alias("rows")).write.mode(
        "overwrite"
    ).parquet(path)
    return int(seen.get.get("rows", 0) or 0)


def read_order_lines(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        raise MissingLayerError(f"silver order_lines not found: {path}") from err


def scan_order_lines(spark: SparkSession, path: str, view: str = "order_lines") -> DataFrame:
    """Expose stored silver as the temporary view ``view``; missing silver is an error."""
    lines = read_order_lines(spark, path)
    lines.createOrReplaceTempView(view)
    return spark.table(view)


def write_marts(marts: dict[str, DataFrame], lake: Lake) -> dict[str, tuple[int, float, int]]:
    """Store each mart under the gold base by its name, replacing earlier versions.

    Returns rows, revenue total and quantity total per mart, observed during the writes.
    """
    written = {}
    for name in MART_NAMES:
        if name not in marts:
            continue
        revenue, quantity = MART_MEASURES[name]
        seen = Observation(name)
        marts[name].observe(
            seen,
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.col(revenue).cast("decimal(38,6)")).cast("double").alias("revenue"),
            F.sum(quantity).cast("bigint").alias("quantity"),
        ).write.mode("overwrite").parquet(lake.mart(name))
        m = seen.get
        written[name] = (int(m.get("rows") or 0), float(m.get("revenue") or 0.0), int(m.get("quantity") or 0))
    return written


def read_mart(spark: SparkSession, lake: Lake, name: str) -> DataFrame | None:
    """A stored mart, or None when it does not exist; one that can't be read is an error."""
    try:
        return spark.read.parquet(lake.mart(name))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
