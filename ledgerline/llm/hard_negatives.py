"""Hard negatives for contrastive training, by exact threshold joins.

An anchor's positives are the rows of its label that score highest with it.  The hard
negatives of such a pair are the highest-scoring rows of other labels within a window of the
positive's score: close enough to teach something, but not so close that they may be positives
themselves.  Scores are inner products of vectors scaled to whole numbers.

Rows stream through the tasks, and each task joins them to an inverted index of the anchors:

- dimensions are posted in bands, the weakest first, and the index omits an anchor's leading
  bands as long as their norm and the greatest norm of a row can't reach the anchor's threshold;
- partial scores are summed band by band over the anchors posted there;
- pairs that can't reach the threshold with the norms of what was omitted are dropped, and
  the others are completed;
- thresholds start high and are lowered until every window is full or reaches its lower end.
  What a full window holds is the threshold for all later rows.

Anchors are taken in waves of bounded size, so a task holds one wave and a block of rows,
and sends on at most as many rows as fit into the windows.

Defined results: rows without an id or a label, and vectors that are null, empty or hold a null
or non-finite number, take no part; shorter vectors end in zeros.  Rows that share an anchor's
id are never its partners; of several anchors with one id, the least (label, then vector) counts.
Scores beyond 2**53 are rounded to double precision and kept within 64 bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.settings import scratch_dir

#: Anchors that go through the rows together, and anchors and rows that are joined at once.
WAVE_ANCHORS = 8192
BLOCK_ANCHORS = 512
BLOCK_ROWS = 4096
#: Dimensions of a band.
BAND = 4
#: How far thresholds go down from a window's upper to its lower end, try by try.
LOWERING = (1 / 32, 1 / 8, 1 / 3, 1.0)


class Items(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def part(self, which) -> "Items":
        return Items(self.ids[which], self.labels[which], self.vectors[which])


def scaled_vectors(column: pa.Array, scale: float, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Which rows are complete, and all rows as whole numbers with ``width`` dimensions."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.asarray(pc.fill_null(pc.list_value_length(column), 0), dtype=np.int64)
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # nulls become NaN
    row = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    finite = np.isfinite(values)
    complete = (sizes > 0) & (np.bincount(row[~finite], minlength=len(sizes)) == 0)
    width = int(sizes.max(initial=0)) if width is None else width
    vectors = np.zeros((len(sizes), width))
    used = finite & (at < width)
    vectors[row[used], at[used]] = np.floor(scale * values[used])
    return complete, vectors


class AnchorIndex:
    """Bands of anchors' dimensions, without those that ``thresholds`` make needless."""

    def __init__(self, vectors: np.ndarray, thresholds: np.ndarray, largest_norm: float) -> None:
        self.thresholds = thresholds
        self.starts = np.arange(0, vectors.shape[1], BAND)
        self.norms = band_norms(vectors)
        # Bands are omitted from the front, and never all of them unless no row can reach the threshold.
        self.omitted = (self.norms[:, 1:] * largest_norm < thresholds[:, None]).sum(axis=1)
        self.lists = []
        for n, start in enumerate(self.starts):
            posted = np.flatnonzero(self.omitted <= n)
            self.lists.append((posted, vectors[posted, start : start + BAND]))
        covered = np.arange(vectors.shape[1])[None, :] < (self.omitted * BAND)[:, None]
        self.rest = np.where(covered, vectors, 0.0)

    def join(self, rows: np.ndarray, norms: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchor, row and score of all ``wanted`` pairs that reach the anchor's threshold."""
        partial = np.zeros((len(self.thresholds), len(rows)))
        for (posted, values), start in zip(self.lists, self.starts):
            if len(posted) == len(partial):
                partial += values @ rows[:, start : start + BAND].T
            elif len(posted):
                partial[posted] += values @ rows[:, start : start + BAND].T
        bound = self.norms[np.arange(len(partial)), self.omitted][:, None] * norms[:, self.omitted].T
        anchor, row = np.nonzero(wanted & (partial + bound >= self.thresholds[:, None]))
        score = partial[anchor, row]
        for at in range(0, len(anchor), 1 << 16):
            part = slice(at, at + (1 << 16))
            score[part] += np.einsum("ij,ij->i", self.rest[anchor[part]], rows[row[part]])
        reached = score >= self.thresholds[anchor]
        return anchor[reached], row[reached], score[reached]


def band_norms(vectors: np.ndarray) -> np.ndarray:
    """Norm of the first 0, 1, 2, ... bands of each vector, rounded up a little."""
    starts = np.arange(0, vectors.shape[1], BAND)
    energy = np.add.reduceat(vectors**2, starts, axis=1) if len(starts) else np.zeros((len(vectors), 0))
    return np.concatenate([np.zeros((len(vectors), 1)), np.sqrt(np.cumsum(energy, axis=1)) * (1 + 1e-9)], axis=1)


class Windows:
    """The best rows found so far in each window ``low`` to ``high`` of scores, for each anchor.

    ``low`` and ``high`` have a row for each anchor and a column for each window.
    """

    def __init__(self, anchors: Items, low: np.ndarray, high: np.ndarray, size: int, same_label: bool) -> None:
        self.anchors, self.low, self.high, self.size, self.same_label = anchors, low, high, size, same_label
        self.norms = band_norms(anchors.vectors)[:, -1]
        self.scores = np.full((*low.shape, size), -np.inf)
        self.ids = np.zeros((*low.shape, size), dtype=np.int64)

    def add(self, rows: Items) -> None:
        norms = band_norms(rows.vectors)
        reach = self.norms[:, None] * norms[:, -1].max()
        for at in range(0, len(self.low), BLOCK_ANCHORS):
            block = np.arange(at, min(at + BLOCK_ANCHORS, len(self.low)))
            self._add(rows, norms, block, np.minimum(self.high[block], reach[block]), np.maximum(self.low[block], -reach[block]))

    def _add(self, rows: Items, norms: np.ndarray, block: np.ndarray, top: np.ndarray, bottom: np.ndarray) -> None:
        """Join the anchors of ``block`` to ``rows``, with scores from ``bottom`` to ``top`` in their windows."""
        worst = self.scores[block, :, -1]  # minus infinity until a window is full
        bottom = np.maximum(bottom, worst)
        possible = bottom <= top
        for share in LOWERING:
            # A full window needs nothing below what it holds, so its first threshold is its last.
            level = np.where(np.isfinite(worst), bottom, top - share * (top - bottom))
            level = np.where(possible, level, np.inf)
            asked = np.flatnonzero(np.isfinite(level).any(axis=1))
            if not len(asked):
                return
            anchors = self.anchors.part(block[asked])
            index = AnchorIndex(anchors.vectors, level[asked].min(axis=1), norms[:, -1].max())
            wanted = ((anchors.labels[:, None] == rows.labels) == self.same_label) & (anchors.ids[:, None] != rows.ids)
            anchor, row, score = index.join(rows.vectors, norms, wanted)
            for w in range(level.shape[1]):
                open_ = possible[asked, w]
                fits = open_[anchor] & (score <= top[asked, w][anchor]) & (score >= level[asked, w][anchor])
                found = np.bincount(anchor[fits], minlength=len(asked)) + (self.scores[block[asked], w] >= level[asked, w][:, None]).sum(axis=1)
                done = open_ & ((found >= self.size) | (level[asked, w] <= bottom[asked, w]))
                fits &= done[anchor]
                self._keep(block[asked[anchor[fits]]], w, score[fits], rows.ids[row[fits]])
                possible[asked[done], w] = False

    def _keep(self, anchor: np.ndarray, window: int, score: np.ndarray, ids: np.ndarray) -> None:
        """Merge newly found rows into the best ones of one window."""
        if not len(anchor):
            return
        touched = np.unique(anchor)
        anchor = np.concatenate([np.repeat(touched, self.size), anchor])
        score = np.concatenate([self.scores[touched, window].ravel(), score])
        ids = np.concatenate([self.ids[touched, window].ravel(), ids])
        order = np.lexsort((ids, -score, anchor))
        anchor, score, ids = anchor[order], score[order], ids[order]
        rank = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
        best = rank < self.size
        self.scores[anchor[best], window, rank[best]] = score[best]
        self.ids[anchor[best], window, rank[best]] = ids[best]

    def found(self) -> pa.RecordBatch:
        """Anchor (its place), window, id and score of everything held."""
        anchor, window, rank = np.nonzero(np.isfinite(self.scores))
        scores = self.scores[anchor, window, rank]
        whole = np.clip(scores, -(2.0**63), 2.0**63 - 1024).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(window), pa.array(self.ids[anchor, window, rank]), pa.array(whole)], names=["anchor", "window", "id", "score"])


def _search(items: DataFrame, scale: float, anchors: Items, low: np.ndarray, high: np.ndarray, size: int, same_label: bool) -> DataFrame:
    """The ``size`` best rows of every window: anchor (place), window, id, score, rank."""

    weakest_first = np.argsort((anchors.vectors**2).sum(axis=0), kind="stable")
    anchors = anchors._replace(vectors=anchors.vectors[:, weakest_first])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(anchors, low, high, size, same_label)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                rows = _items(batch.slice(at, BLOCK_ROWS), scale, anchors.vectors.shape[1])
                if len(rows.ids):
                    windows.add(rows._replace(vectors=rows.vectors[:, weakest_first]))
        yield windows.found()

    best = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return items.mapInArrow(join, "anchor long, window long, id long, score long").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= size)


def _items(table: pa.RecordBatch | pa.Table, scale: float, width: int | None = None) -> Items:
    complete, vectors = scaled_vectors(table.column(2), scale, width)
    return Items(*(table.column(i).to_numpy(zero_copy_only=False) if isinstance(table, pa.RecordBatch) else table.column(i).to_numpy() for i in (0, 1)), vectors).part(complete)


def mine_hard_negatives(
    items: DataFrame, anchor: Column, *, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90), scale: float = 256.0,
    key: str = "vec_id", label: str = "label", vector: str = "embedding",
) -> DataFrame:
    """Hard negatives of every row for which ``anchor`` is true.

    For each anchor and each of its first ``positives`` partners of the same label, the first
    ``negatives`` rows of other labels that score from ``window[0]`` to ``window[1]`` percent of
    the positive's score.  Columns: anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score.  Ids and labels are whole numbers; ties go to the smaller id.
    """
    spark = items.sparkSession
    rows = items.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"), anchor.alias("is_anchor")
    )
    asked = rows.where("is_anchor")
    rows = rows.drop("is_anchor")
    waves = math.ceil(asked.count() / WAVE_ANCHORS * 1.25) or 1
    folder = scratch_dir(spark, "hard-negatives")
    for wave in range(waves):
        of_wave = asked.where(F.pmod(F.xxhash64("id"), F.lit(waves)) == wave)
        complete = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & (F.size("vector") > 0)
        one_each = of_wave.where(complete).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("least")).select("id", "least.*")
        anchors = _items(one_each.orderBy("id").toArrow(), scale)
        _mine(rows, anchors, positives, negatives, window, scale).write.parquet(f"{folder}/{wave}")
    return spark.read.parquet(*[f"{folder}/{wave}" for wave in range(waves)])


def _mine(rows: DataFrame, anchors: Items, positives: int, negatives: int, window: tuple[int, int], scale: float) -> DataFrame:
    spark, n = rows.sparkSession, len(anchors.ids)
    everything = np.full((n, 1), np.inf)
    near = _search(rows, scale, anchors, -everything, everything, positives, True).toArrow()
    place, rank = near["anchor"].to_numpy(), near["rank"].to_numpy() - 1
    scores, ids = np.zeros((n, positives), dtype=np.int64), np.zeros((n, positives), dtype=np.int64)
    scores[place, rank], ids[place, rank] = near["score"].to_numpy(), near["id"].to_numpy()
    # Whole scores from least to most percent of the positive's; none where there is no positive.
    share = lambda percent: scores // 100 * percent + scores % 100 * percent / 100
    low, high = np.full((n, positives), np.inf), np.full((n, positives), -np.inf)
    low[place, rank], high[place, rank] = np.ceil(share(window[0]))[place, rank], np.floor(share(window[1]))[place, rank]
    found = _search(rows, scale, anchors, low, high, negatives, False)
    pairs = pa.table({
        "anchor": place, "window": rank.astype(np.int64), "anchor_id": anchors.ids[place], "positive_id": ids[place, rank], "positive_score": scores[place, rank],
    })
    return found.join(F.broadcast(spark.createDataFrame(pairs)), ["anchor", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
