"""Near-duplicate documents by MinHash signatures, joined coordinate by coordinate.

1. A document is the set of its word shingles.  Equal sets form a class, and only one
   document of each class goes on, so copies cost nothing from here.
2. Every class is posted under each coordinate of its signature and that coordinate's
   value.  Lists with one member can't hold a pair and are skipped, and so are classes
   that are left with fewer coordinates than a pair must share.
3. Of the rest, a class stays in its shortest lists only: so many that two classes which
   agree in enough coordinates still meet in one of them (prefix filter).
4. Each list names a hub, its member with the most shared coordinates.  Members are
   compared with the hub on their full shingle sets.  That links most groups of near
   copies without looking at their pairs.
5. Members that are still apart from their list's hub are compared with the whole list,
   block by block inside tasks, which give back links between groups only.

No list is cut or skipped for its length.  The cost of step 5 grows with the number of
texts that are alike but below the threshold, times the length of the lists they are in.

Defined results: texts without words (or null) have no shingles and stay alone; texts
shorter than a shingle are one shingle; rows that repeat an id count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.components import components
from ledgerline.llm.tables import first_of_each, fixed, with_row_key, without_rows
from ledgerline.llm.words import bound_arrow_batches, mix, sequence_hashes, text_blocks, word_table
from ledgerline.operators.sizing import broadcast_if_small

SHINGLE_WORDS = 5
#: Percent of their common shingles that two near duplicates share at least.
LIKENESS = 80
COORDINATES = 64
#: A pair at the threshold misses the match threshold about once in a million (standard deviations).
MARGIN = 5.0
#: Members of a list that one task compares with others of it at a time.
BLOCK_MEMBERS = 1024

_MULTIPLIERS = np.random.default_rng(17).integers(1, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def match_threshold(likeness: int) -> int:
    """Coordinates in which the signatures of a pair with ``likeness`` percent agree at least."""
    p = likeness / 100
    return max(1, int(COORDINATES * p - MARGIN * (COORDINATES * p * (1 - p)) ** 0.5))


def _shingle_sets(batch: pa.RecordBatch, text: str, size: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, sorted."""
    for _, data, offsets in text_blocks(batch, text):
        words = word_table(data, offsets)
        runs = sequence_hashes(words.hashes, size)
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            yield np.unique(runs[a : b - size + 1]) if b - a >= size else sequence_hashes(words.hashes[a:b], b - a) if b > a else np.empty(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """For each of several random orders of all shingles, the first one of the set (32 bits of it)."""
    least = [(shingles[i : i + 2048, None] * _MULTIPLIERS).min(axis=0) for i in range(0, len(shingles), 2048)]
    return (np.min(least, axis=0) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def signatures(docs: DataFrame, size: int, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``n_shingles``, two hashes of the whole set, and the signature (null without shingles)."""
    schema = T.StructType(
        [T.StructField("id", docs.schema[key].dataType), T.StructField("n_shingles", T.LongType()), T.StructField("set_a", T.LongType()), T.StructField("set_b", T.LongType()), T.StructField("signature", T.ArrayType(T.IntegerType()))]
    )

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, set_a, set_b, signed = [], [], [], []
            for shingles in _shingle_sets(batch, text, size):
                sizes.append(len(shingles))
                set_a.append(int(shingles.sum(dtype=np.uint64).view(np.int64)))
                set_b.append(int(mix(shingles + np.uint64(1)).sum(dtype=np.uint64).view(np.int64)))
                signed.append(signature(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(set_a, pa.int64()), pa.array(set_b, pa.int64()), pa.array(signed, pa.list_(pa.int32()))], names=schema.names)

    return docs.select(key, text).mapInArrow(sign, schema)


def _sets(docs: DataFrame, ids: DataFrame, size: int, key: str, text: str) -> DataFrame:
    """The full shingle sets of the documents in ``ids``."""
    schema = T.StructType([T.StructField("id", docs.schema[key].dataType), T.StructField("shingles", T.ArrayType(T.LongType()))])

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.view(np.int64) for s in _shingle_sets(batch, text, size)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], names=schema.names)

    wanted = docs.select(F.col(key).alias("id"), text).join(broadcast_if_small(ids), "id", "left_semi")
    return wanted.mapInArrow(shingle, schema)


def shared_lists(classes: DataFrame, matches: int) -> DataFrame:
    """``list``, ``id``, ``shared``: each class in its shortest lists, so that any two that agree in ``matches`` coordinates meet."""
    posted = classes.select("id", F.posexplode("signature").alias("at", "value")).select("id", (F.shiftleft(F.col("at").cast("long"), 32) + F.col("value")).alias("list"))
    lists = posted.groupBy("list").agg(F.count(F.lit(1)).alias("length")).where("length > 1")
    own = posted.join(lists, "list").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("length", "list"))).alias("lists"))
    shared = F.size("lists")
    kept = own.where(shared >= matches).select("id", shared.alias("shared"), F.explode(F.slice("lists", F.lit(1), shared - matches + 1)["list"]).alias("list"))
    return kept.select("list", "id", "shared")


def _alike(likeness: int):
    """Whether two shingle sets are near duplicates, as a column over ``x`` and ``y``."""
    both = F.size(F.array_intersect("x", "y"))
    return 100 * both >= likeness * (F.size("x") + F.size("y") - both)


def _hub_links(lists: DataFrame, hubs: DataFrame, sets: DataFrame, likeness: int) -> DataFrame:
    pairs = lists.join(hubs, "list").where("id <> hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
    return (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
        .where(_alike(likeness)).select("a", "b")
    )


def _links_in_block(likeness: int):
    """Links of members that are apart from their hub to others of the list, one for each group they reach."""

    def link(block: pa.Table) -> pa.Table:
        apart = block.column("apart").to_numpy(zero_copy_only=False)
        ids, group = block.column("id"), block.column("component").to_numpy()
        sets = block.column("shingles").combine_chunks()
        values, ends = sets.flatten().to_numpy(), np.concatenate([[0], np.cumsum(pc.list_value_length(sets).to_numpy())])
        members = np.flatnonzero(~apart)  # all of one block of the list; the others are those to link
        size = np.diff(ends)
        owner = np.repeat(np.arange(len(size)), size)
        listed = ~apart[owner]
        order = np.argsort(values[listed], kind="stable")
        shingles, owners = values[listed][order], owner[listed][order]
        a, b = [], []
        for i in np.flatnonzero(apart).tolist():
            own = values[ends[i] : ends[i + 1]]
            low, high = np.searchsorted(shingles, own), np.searchsorted(shingles, own, side="right")
            n = high - low
            if 100 * np.count_nonzero(n) < likeness * size[i]:
                continue  # too many of its shingles stand in no other text here
            at = np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)
            both = np.bincount(owners[at], minlength=len(size))[members]
            near = members[(100 * both >= likeness * (size[i] + size[members] - both)) & (group[members] != group[i])]
            for j in near[np.unique(group[near], return_index=True)[1]].tolist():
                a.append(i)
                b.append(j)
        return pa.table({"a": ids.take(pa.array(a, pa.int64())), "b": ids.take(pa.array(b, pa.int64()))})

    return link


def _other_links(lists: DataFrame, hubs: DataFrame, groups: DataFrame, sets: DataFrame, likeness: int) -> DataFrame:
    """Links between members of one list that the hubs haven't brought together."""
    group_of = groups.select("id", "component")
    members = lists.join(group_of, "id", "left").withColumn("component", F.coalesce("component", "id"))
    hub_group = hubs.where("length > 2").join(group_of.withColumnRenamed("id", "hub"), "hub", "left").select("list", "hub", "length", F.coalesce("component", "hub").alias("main"))
    members = members.join(hub_group, "list").where("id <> hub").withColumn("apart", F.col("component") != F.col("main"))
    open_lists = members.where("apart").groupBy("list").agg(F.count(F.lit(1)).alias("n_apart"))
    members = members.join(open_lists, "list").drop("main", "hub", "shared")
    # Both sides are dealt into blocks by hash; each block of one meets each block of the other.
    blocks, apart_blocks = (F.ceil(F.col(c) / BLOCK_MEMBERS).cast("int") for c in ("length", "n_apart"))
    all_of = lambda n: F.sequence(F.lit(0), n - 1)
    own = lambda n: F.pmod(F.hash("id"), n)
    rows = members.select("list", "id", "component", F.lit(False).alias("apart"), own(blocks).alias("i"), F.explode(all_of(apart_blocks)).alias("j")).union(
        members.where("apart").select("list", "id", "component", "apart", F.explode(all_of(blocks)).alias("i"), own(apart_blocks).alias("j"))
    )
    kind = sets.schema["id"].dataType.simpleString()
    return rows.join(sets, "id").groupBy("list", "i", "j").applyInArrow(_links_in_block(likeness), f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, likeness: int = LIKENESS) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    Two documents are linked if they share at least ``likeness`` percent of their shingles
    of ``shingle_words`` words; groups are what links connect.  Returns ``key``,
    ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept`` (that document).
    """
    bound_arrow_batches(docs.sparkSession)
    same_set = ["set_a", "set_b", "n_shingles"]
    signed = fixed(signatures(docs, shingle_words, key=key, text=text))
    first = F.min(F.when(F.col("id").isNotNull(), F.struct("id", "signature"))).alias("first")
    classes = fixed(signed.where("n_shingles > 0").groupBy(*same_set).agg(first).select(*same_set, "first.id", "first.signature"))
    lists = fixed(shared_lists(classes.where("id is not null"), match_threshold(likeness)))
    hubs = lists.groupBy("list").agg(F.max_by("id", F.struct("shared", F.xxhash64("id"))).alias("hub"), F.count(F.lit(1)).alias("length")).where("length > 1")
    hubs = fixed(hubs, compact=True)
    sets = fixed(_sets(docs, fixed(lists.join(hubs, "list", "left_semi").select("id").distinct()), shingle_words, key, text).dropDuplicates(["id"]))
    links = fixed(_hub_links(lists, hubs, sets, likeness))
    groups = components(links)
    others = fixed(_other_links(lists, hubs, groups, sets, likeness))
    if not others.isEmpty():
        groups = components(links.union(others))
    groups = fixed(groups, compact=True)
    of_class = classes.join(groups, "id", "left").select(*same_set, F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "id")
    return signed.join(of_class, same_set, "left").select(
        F.col("id").alias(key), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, likeness: int = LIKENESS) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, also where ids are missing or repeated."""
    rows, row_key = with_row_key(docs, key, text)
    groups = near_duplicates(rows, key=row_key, text=text, shingle_words=shingle_words, likeness=likeness)
    return first_of_each(without_rows(rows, fixed(groups.where("not kept").select(row_key)), row_key), row_key)
