"""File-order numbering of order lines: OrderID 1..N per load day.

Within a load, lines are ranked by file path (byte order), then by position in the
file.  A global ``row_number()`` window would pull a whole load through one task, so
the rank is built from small per-file facts instead:

1. One aggregate row per file: line count, smallest and greatest position.
2. A running sum of line counts over the files of each load gives every file its
   offset (a window over the small per-file table only).
3. A file whose positions are exactly 1..count (the normal case) needs nothing more:
   ``OrderID = offset + position``.  The offsets are joined back, broadcast when the
   per-file table (one row per file) passes a size check, else by shuffle join.
4. Files with gaps in their positions are ranked exactly by range-partitioning their
   lines on (file, position), which splits even a huge file evenly, then adding
   per-partition counts (see ``rank_within``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.sizing import broadcast_if_small
from ledgerline.settings import shared_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def file_offsets(rows: DataFrame, load_col: str, file_col: str, pos_col: str) -> DataFrame:
    """Per file: load, line count, offset of its first line within the load, density flag."""
    files = rows.groupBy(load_col, file_col).agg(
        F.count(F.lit(1)).alias("_lines"),
        F.min(pos_col).alias("_first"),
        F.max(pos_col).alias("_last"),
    )
    before = Window.partitionBy(load_col).orderBy(file_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return files.select(
        load_col,
        file_col,
        "_lines",
        F.coalesce(F.sum("_lines").over(before), F.lit(0)).cast("bigint").alias("_offset"),
        ((F.col("_first") == 1) & (F.col("_last") == F.col("_lines"))).alias("_dense"),
    )


def rank_within(df: DataFrame, group_cols: list[str], order_col: str, out: str) -> DataFrame:
    """Exact 1-based rank of ``order_col`` within each group, for unique (group, order) pairs.

    Range partitioning balances the work even when one group holds most rows; the
    indexed rows are checkpointed so a retried task cannot renumber them.
    """
    n = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    ordered = df.repartitionByRange(n, *group_cols, order_col).sortWithinPartitions(
        *group_cols, order_col
    )
    indexed = ordered.withColumn("_mid", F.monotonically_increasing_id())
    indexed = indexed.withColumn("_part", F.shiftright("_mid", _POSITION_BITS))
    shared_dir(df.sparkSession)
    indexed = indexed.checkpoint(eager=True)
    parts = indexed.groupBy("_part", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_start")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    parts = parts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    ranked = indexed.join(broadcast_if_small(parts), ["_part", *group_cols])
    return ranked.withColumn(
        out, (F.col("_before") + F.col("_mid") - F.col("_start") + 1).cast("bigint")
    ).drop("_mid", "_part", "_n", "_start", "_before")


def assign_order_ids(
    rows: DataFrame,
    load_col: str = "load_date",
    file_col: str = "file_name",
    pos_col: str = "row_no",
    out: str = "OrderID",
) -> DataFrame:
    """Replace ``out`` with the 1-based file-order rank of each line within its load.

    ``(file_col, pos_col)`` must identify a line.  Lines with equal content keep
    separate IDs; files without lines take none.
    """
    shared_dir(rows.sparkSession)
    # One small row per file, fixed once so both uses below see the same offsets.
    offsets = file_offsets(rows, load_col, file_col, pos_col).checkpoint(eager=True)
    sparse_files = offsets.where(~F.col("_dense")).count()
    body = rows.drop(out) if out in rows.columns else rows
    lookup = broadcast_if_small(offsets.select(load_col, file_col, "_offset", "_dense"))
    joined = body.join(lookup, [load_col, file_col])
    dense_ids = (F.col("_offset") + F.col(pos_col)).cast("bigint")
    if not sparse_files:
        return joined.withColumn(out, dense_ids).drop("_offset", "_dense")
    dense_part = joined.where(F.col("_dense")).withColumn(out, dense_ids)
    sparse_part = rank_within(
        joined.where(~F.col("_dense")), [file_col], pos_col, "_in_file"
    ).withColumn(out, (F.col("_offset") + F.col("_in_file")).cast("bigint")).drop("_in_file")
    return dense_part.drop("_offset", "_dense").unionByName(sparse_part.drop("_offset", "_dense"))
