"""Serving copies of the gold marts for dashboards: Parquet, headed CSV and SQL tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.schemas import MART_NAMES
from ledgerline.sources.lake import Lake, read_mart

# CSV options that keep every value intact: doubled-quote escaping and no trimming.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def table_name(mart: str) -> str:
    """SQL table name of a mart: dashes become underscores."""
    return mart.replace("-", "_")


def parquet_copy_path(out: str, mart: str) -> str:
    return f"{out}/parquet/{mart}"


def csv_copy_path(out: str, mart: str) -> str:
    return f"{out}/csv/{mart}"


def existing_marts(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    """Stored marts by name; missing marts are skipped."""
    marts = {}
    for name in MART_NAMES:
        mart = read_mart(spark, lake, name)
        if mart is not None:
            marts[name] = mart
    return marts


def publish_parquet(mart: DataFrame, out: str, name: str) -> str:
    path = parquet_copy_path(out, name)
    mart.write.mode("overwrite").parquet(path)
    return path


def publish_csv(mart: DataFrame, out: str, name: str) -> str:
    path = csv_copy_path(out, name)
    mart.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def publish_table(spark: SparkSession, mart: DataFrame, database: str, name: str) -> str:
    """Drop and rewrite the mart's table (never appended)."""
    qualified = f"`{database}`.`{table_name(name)}`"
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    mart.write.mode("overwrite").saveAsTable(qualified)
    return qualified


def publish_jdbc_table(mart: DataFrame, url: str, name: str, properties: dict | None = None) -> str:
    """Drop and rewrite the mart's table in a JDBC database (never appended)."""
    table = table_name(name)
    mart.write.mode("overwrite").option("truncate", "false").jdbc(url, table, properties=properties or {})
    return table


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def read_csv_copy(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """A CSV copy read back with the mart's column types; empty or null names become ''."""
    schema = like.schema
    text = spark.read.options(**CSV_READ_OPTIONS).schema(
        ", ".join(f"`{f.name}` string" for f in schema.fields)
    ).csv(path)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if f.dataType.simpleString() == "string":
            cols.append(F.coalesce(c, F.lit("")).alias(f.name))
        else:
            cols.append(c.cast(f.dataType).alias(f.name))
    return text.select(*cols)


def publish_marts(
    spark: SparkSession, lake: Lake, out: str, database: str, sinks: tuple[str, ...] = ("parquet", "csv", "table")
) -> list[tuple[str, str, int]]:
    """Publish every existing mart to the chosen sinks; returns (mart, sink, rows read back)."""
    written = []
    for name, mart in existing_marts(spark, lake).items():
        if "parquet" in sinks:
            path = publish_parquet(mart, out, name)
            written.append((name, "parquet", spark.read.parquet(path).count()))
        if "csv" in sinks:
            path = publish_csv(mart, out, name)
            written.append((name, "csv", read_csv_copy(spark, path, mart).count()))
        if "table" in sinks:
            qualified = publish_table(spark, mart, database, name)
            written.append((name, "table", spark.table(qualified).count()))
    return written


#: Relative difference up to which two doubles count as equal.
TOLERANCE = 1e-9


def same_rows(copy: DataFrame, mart: DataFrame, blank_is_null: bool = False) -> bool:
    """True when both hold the same multiset of rows, columns matched by name.

    Doubles may differ by ``TOLERANCE``; ``blank_is_null`` takes null texts as empty ones.
    """
    doubles = [f.name for f in mart.schema.fields if f.dataType.simpleString() == "double"]
    texts = [f.name for f in mart.schema.fields if f.dataType.simpleString() == "string"]
    keys = [c for c in mart.columns if c not in doubles]

    def side(df: DataFrame, is_copy: bool) -> DataFrame:
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in mart.schema.fields]
        rows = df.select(*cols, F.lit(is_copy).alias("_copy"))
        return rows.fillna("", texts) if blank_is_null and texts else rows

    # Rows are brought together by their exact columns, a mart's key among them.
    rows = side(copy, True).unionByName(side(mart, False)).groupBy(*keys).agg(*[
        F.array_sort(F.collect_list(F.when(of, F.struct(F.lit(0).alias("row"), *doubles)))).alias(name)
        for name, of in (("a", F.col("_copy")), ("b", ~F.col("_copy")))
    ])

    def close(x, y):
        within = F.lit(True)
        for c in doubles:
            within &= x[c].eqNullSafe(y[c]) | F.coalesce(F.abs(x[c] - y[c]) <= TOLERANCE * F.greatest(F.abs(x[c]), F.abs(y[c])), F.lit(False))
        return within

    pairs = F.zip_with("a", "b", close)
    return rows.where((F.size("a") != F.size("b")) | ~F.forall(pairs, lambda equal: F.coalesce(equal, F.lit(False)))).isEmpty()


def verify_published_copies(
    spark: SparkSession, lake: Lake, out: str, database: str
) -> list[tuple[str, str, int, bool]]:
    """Read every serving copy back and compare it with its gold mart."""
    result = []
    for name, mart in existing_marts(spark, lake).items():
        copies = {
            "parquet": spark.read.parquet(parquet_copy_path(out, name)),
            "csv": read_csv_copy(spark, csv_copy_path(out, name), mart),
            "table": spark.table(f"`{database}`.`{table_name(name)}`"),
        }
        for sink, copy in copies.items():
            result.append((name, sink, copy.count(), same_rows(copy, mart, blank_is_null=sink == "csv")))
    return result
