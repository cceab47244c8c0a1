"""The landing area held as three tables instead of raw CSV files.

``order_rows`` and ``price_rows`` hold one row per data line of a landed file, with
the file's name (and, for orders, the line's position), so they carry exactly what
the CSV files carry.  ``landing_files`` is the manifest: one row per landed file with
its feed, load day, arrival instant and header line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


#: Inputs with more splits than these are never shuffled only to spread them.
FEW_SPLITS = 8


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it has few input splits.

    Large inputs already have one split per file block and are left alone; a small
    single-file table would otherwise be parsed by one or two tasks.  ``df`` must be a
    plain scan: counting the partitions of a plan with joins would run them.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(target, FEW_SPLITS + 1):
        return df.repartition(target)
    return df


@dataclass(frozen=True)
class LandingTables:
    order_rows: DataFrame
    price_rows: DataFrame
    landing_files: DataFrame


def read_landing_tables(spark: SparkSession, folder: str) -> LandingTables:
    """Read the three landing tables stored as Parquet under ``folder``."""
    base = folder.rstrip("/")
    return LandingTables(
        order_rows=spread(spark.read.parquet(f"{base}/order_rows.parquet")),
        price_rows=spark.read.parquet(f"{base}/price_rows.parquet"),
        landing_files=spark.read.parquet(f"{base}/landing_files.parquet"),
    )
