"""What each quality filter removes, for every order in which the filters can be applied.

Documents that fail the same filters form a cell.  However many documents there are, a part
of the corpus has at most ``2**n`` cells for ``n`` filters, and everything else follows from
their sums.  A walk through all sets of filters in Gray code order turns one filter on or off
at a time.  Each cell counts the active filters that it fails, and the running sums change
only by cells whose count leaves or reaches zero.  The sums of what survives each set are
kept; a step of any order is the difference of two of them.

Defined results: a null text counts as empty; a null part is the empty string; a document
without labels is neither good nor toxic, and one with several is what any of them says.  Of
equal texts the smallest id is the first (a null id comes last), and exactly one row is.
An empty table has no parts and gives no rows.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import WORD

#: Filters of ``text_failures``; that of repeated texts comes after them.
TEXT_FILTERS = 4
#: What is summed for each cell: all documents, those of good quality, toxic ones.
SUMS = ["documents", "good", "toxic"]
STEPS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def text_failures(text: Column, words: Column) -> list[Column]:
    """Whether a text is short, repeats itself, shouts, or holds symbols of markup and code."""
    n_words = F.size(words)
    return [
        n_words < 200,
        100 * F.size(F.array_distinct(words)) < 50 * n_words,
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text),
        text.rlike("[#$%&*|]"),
    ]


def failure_cells(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """Sums per part and set of failed filters: those of ``text_failures``, then repeating an earlier document.

    ``failed`` has bit ``i`` set if the filter ``i`` fails.  ``labels`` has ``key``, quality and toxic.
    """
    texts = docs.select(F.col(key).alias("id"), F.coalesce(F.col(part), F.lit("")).alias("part"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = texts.withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    failed = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures(F.col("text"), F.col("words")))), F.lit(0))
    judged = texts.select("id", "part", failed.alias("failed"), F.unhex(F.sha2("text", 256)).alias("digest"))
    known = labels.groupBy(F.col(key).alias("id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    labelled = judged.join(known, "id", "left").withColumns({c: F.coalesce(c, F.lit(False)) for c in ("good", "toxic")})
    # Copies are summed before they move, so the most frequent text costs one row a task.
    kinds = labelled.groupBy("digest", "part", "failed", "good", "toxic").agg(
        F.min(F.struct(F.col("id").isNull(), "id")).alias("first"), F.count(F.lit(1)).alias("n")
    )
    of_text = Window.partitionBy("digest").orderBy("first", "part", "good", "toxic")
    repeats = 1 << TEXT_FILTERS
    first = F.when(F.row_number().over(of_text) == 1, 1).otherwise(0)
    split = F.array(F.struct("failed", F.col("is_first").alias("n")), F.struct((F.col("failed") + repeats).alias("failed"), (F.col("n") - F.col("is_first")).alias("n")))
    return (
        kinds.withColumn("is_first", first).select("part", "good", "toxic", F.inline(split)).where("n > 0").groupBy("part", "failed")
        .agg(F.sum("n").alias("documents"), *[F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c) for c in ("good", "toxic")])
    )


def survivors(failed: np.ndarray, sums: np.ndarray, n_filters: int) -> np.ndarray:
    """Sums over the cells that pass each set of filters; the set is the row number, a bit a filter."""
    left = np.empty((1 << n_filters, sums.shape[1]), dtype=np.int64)
    left[0] = running = sums.sum(axis=0)
    failures = np.zeros(len(failed), dtype=np.int64)  # active filters that each cell fails
    active = 0
    for step in range(1, 1 << n_filters):
        toggled = step & -step  # the bit in which this Gray code differs from the last
        active ^= toggled
        concerned = (failed & toggled) > 0
        if active & toggled:
            running = running - sums[concerned & (failures == 0)].sum(axis=0)
            failures[concerned] += 1
        else:
            failures[concerned] -= 1
            running = running + sums[concerned & (failures == 0)].sum(axis=0)
        left[active] = running
    return left


def audit_orders(cells: DataFrame, filters: str) -> DataFrame:
    """A row for each part, order of ``filters`` (a letter each, bit 0 first) and step.

    ``kept`` and ``removed`` count documents after and at the step; ``redundant`` those that
    fail its filter but were removed before; ``unique_fails`` those that fail no other one;
    ``good_lost`` and ``toxic_lost`` are parts of ``removed``; ``shapley`` is the sum of what
    the filter removes over all orders.
    """
    n = len(filters)
    orders = list(permutations(range(n)))

    def audit(part: pd.DataFrame) -> pd.DataFrame:
        left = survivors(part["failed"].to_numpy(np.int64), part[SUMS].to_numpy(np.int64), n)
        every, rows = (1 << n) - 1, []
        total = [0] * n
        for order in orders:
            active = 0
            for step, f in enumerate(order, 1):
                removed = left[active] - left[active | 1 << f]
                active |= 1 << f
                fails = left[0, 0] - left[1 << f, 0]
                alone = left[every ^ 1 << f, 0] - left[every, 0]
                rows.append(("".join(filters[i] for i in order), step, left[active, 0], removed[0], fails - removed[0], alone, removed[1], removed[2], f))
                total[f] += removed[0]
        table = pd.DataFrame(rows, columns=["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "filter"])
        table["shapley"] = np.array(total)[table.pop("filter")]
        table.insert(0, "part", part["part"].iloc[0])
        return table

    return cells.groupBy("part").applyInPandas(audit, STEPS)
