"""Mix sources to target weights by hash thresholds.

Each source gets a budget of words.  Documents stand in the order of a hash, and those
below their source's threshold are taken.  The threshold is found without sorting: words
are summed by source and hash digit, the bucket in which the budget ends is found, and only
that bucket is summed again by the next digit.  What comes before the bucket is taken
whole, so thresholds of smaller budgets lie inside those of larger ones.

A source whose budget exceeds its words takes all its documents, and the rest of the
budget comes from a second pass over them.

Defined results: a null or blank text has no words and is never taken; a null source is a
source of its own and comes last; documents that share an id (or have none) can't be told
apart by their hash and share what is left of the budget in proportion to their words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import WORD, fixed, word_count
from ledgerline.operators.sizing import broadcast_if_small

#: Bits of a hash digit (a histogram has 2**DIGIT_BITS buckets a source) and digits of a hash.
DIGIT_BITS = 12
DIGITS = 5


def sized(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Id, source, number of words and place in the hash order of every document."""
    return docs.select(F.col(key).alias("id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), _place(key).alias("place"))


def _place(*of: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*of), 64 - DIGIT_BITS * DIGITS)


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Words to take from each source.

    ``weights`` go to the sources in order of name, again and again.  All targets together
    are ``share`` times all words; none exceeds ``most`` times its source's words, and what
    is cut off goes to the other sources by weight.  The windows hold one row a source.
    """
    everything = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("turn") % len(weights) + 1).cast("int"))
    sources = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("turn", turn).withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    )
    # Sources reach their limit in order of limit / weight.  The first one that stays below its
    # limit, when those before it stand at theirs, gives the words for a weight of 1.
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "turn")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weights_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    fits = F.col("level") * F.col("weight") <= F.col("limit")
    whole = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        sources.withColumn("level", left / weights_left)
        .withColumn("level", F.first(F.when(fits, F.col("level")), ignorenulls=True).over(whole))
        .select("source", "source_size", F.coalesce(F.least(F.col("level") * F.col("weight"), "limit"), "limit").cast("double").alias("target"))
    )


def source_budgets(sizes: DataFrame, weights: list[float], share: float = 1.0, most: float = 1.0) -> DataFrame:
    """A row per source: its target, whole passes over its documents, and where the last, partial pass ends.

    That pass takes the documents before ``low`` whole; those from ``low`` to ``high``
    have ``bucket_size`` words, of which it takes ``left``.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.floor("target") / F.col("source_size"))).otherwise(0)
    budgets = fixed(
        source_targets(sizes, weights, share, most)
        .withColumn("passes", whole.cast("long"))
        .withColumn("left", (F.floor("target") - F.col("passes") * F.col("source_size")).cast("long"))
        .withColumn("low", F.lit(0).cast("long"))
        .withColumn("high", F.lit(1 << DIGIT_BITS * DIGITS).cast("long"))
        .withColumn("bucket_size", F.col("source_size"))
    )
    for digit in range(1, DIGITS + 1):
        width = 1 << DIGIT_BITS * (DIGITS - digit)
        buckets = (
            with_budgets(sizes, budgets.select("source", "low", "high"))
            .where((F.col("size") > 0) & F.col("place").between(F.col("low"), F.col("high") - 1))
            .groupBy("source", (F.col("place") - F.col("place") % width).alias("bucket"))
            .agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("documents"))
        )
        up_to = Window.partitionBy("source").orderBy("bucket")
        ends = (
            buckets.withColumn("up_to", F.sum("words").over(up_to))
            .join(budgets.select(F.col("source").alias("of"), "left"), F.col("source").eqNullSafe(F.col("of")))
            .where((F.col("up_to") > F.col("left")) & (F.col("up_to") - F.col("words") <= F.col("left")))
            .select("of", "bucket", "documents", "words", (F.col("left") - F.col("up_to") + F.col("words")).alias("rest"))
        )
        budgets = fixed(
            budgets.drop("documents").join(ends, F.col("source").eqNullSafe(F.col("of")), "left").select(
                "source", "source_size", "target", "passes",
                F.coalesce("rest", "left").alias("left"),
                F.coalesce("bucket", "low").alias("low"),
                F.coalesce(F.col("bucket") + width, "high").alias("high"),
                F.coalesce("words", "bucket_size").alias("bucket_size"),
                F.coalesce("documents", F.lit(0)).alias("documents"),
            )
        )
        if (budgets.agg(F.max("documents")).first()[0] or 0) <= 1:
            break
    return budgets


def with_budgets(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """``rows`` with the columns of their source's budget."""
    budgets = budgets.withColumnRenamed("source", "budget_of")
    return rows.join(broadcast_if_small(budgets), F.col("source").eqNullSafe(F.col("budget_of"))).drop("budget_of")


def words_taken() -> Column:
    """Words that the mix takes of a document, over rows of ``with_budgets(sized(...), ...)``."""
    last_pass = (
        F.when(F.col("place") < F.col("low"), F.col("size"))
        .when(F.col("place") < F.col("high"), F.floor(F.col("left") * F.col("size") / F.col("bucket_size")))
        .otherwise(0)
    )
    return F.when(F.col("size") > 0, F.col("passes") * F.col("size") + last_pass).otherwise(0).cast("long")


def mix_sizes(docs: DataFrame, weights: list[float], share: float = 1.0, most: float = 1.0, *, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """For every document its words, its source's words and target, and the words that the mix takes of it."""
    sizes = fixed(sized(docs, key, text, source))
    return with_budgets(sizes, source_budgets(sizes, weights, share, most)).select(F.col("id").alias(key), "size", "source_size", "target", words_taken().alias("taken"))


def mix_documents(docs: DataFrame, weights: list[float], share: float = 1.0, most: float = 1.0, *, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The documents of the mix: a row for each time that one is taken.

    Documents are whole: the one in which a budget ends is taken if at least half of it fits.
    Their order depends on the text too, so that rows without an id of their own stand apart.
    """
    row = F.struct(*[F.col(c) for c in docs.columns]).alias("row")
    own = [F.col(source).alias("source"), word_count(F.col(text)).alias("size"), _place(key, text).alias("place")]
    budgets = source_budgets(fixed(docs.select(*own)), weights, share, most)
    times = F.round(words_taken() / F.col("size")).cast("int")
    taken = with_budgets(docs.select(row, *own).where("size > 0"), budgets).select("row", times.alias("times")).where("times > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")
