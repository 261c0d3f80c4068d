"""Exact Jaccard join of documents on their word shingles, grouped around pivots.

Jaccard distance is a metric, so documents near the same pivot need no
comparison among themselves to be known as connected.  The join works in steps:

1. Documents with equal shingle sets are one class.
2. Each class is sent to the regions of its smallest shingle hashes.  They are so
   many that two similar sets surely meet in several regions.
3. In each region the smallest class is the pivot, and the others are compared
   with it.  Classes linked through pivots form groups.
4. What the pivots leave open are pairs of different groups.  In each region only
   the members outside its main group are compared with the rest.  Documents that
   share widespread passages are joined again by what else they contain, first with
   further pivots, one drawn anew for each region, until few groups are left open.
5. Links from both rounds are followed to connected components.

No pair within the limit is missed, and no group is ever compared all with all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.storage import batches_of, saved, table
from eventide.llm.words import SMALL_SLICE, slices, split_words

WORDS = 5
#: Sets are linked if 100 * intersection >= PERCENT * union.
PERCENT = 80
#: Shingles whose region has more members than this count as common.
COMMON = 64
#: Bits of the map that tells widespread shingles; one for every eight of them is set at most.
BITS = 1 << 24
#: Slots whose parity marks a set; more tell longer texts apart.
SLOTS = 1024
#: Pairs of whole sets that a task compares at once; its memory follows them.
PAIRS = 500


def required(n: int | Column) -> int | Column:
    """In how many regions a set of ``n`` shingles surely meets any set it is linked with."""
    some, most = n / 10 + 3, (PERCENT * n + 99) / 100
    if isinstance(n, Column):
        return F.least(F.floor(some), F.floor(most))
    return int(min(some, most))


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's shingles; none for null and for texts without words."""
    offsets, codes, words = split_words(pc.ascii_lower(texts))
    named = np.array([bool(w) for w in words], bool)[codes] if words else np.empty(0, bool)
    codes, offsets = codes[named], np.concatenate([[0], np.cumsum(named)])[offsets]
    hashed = pd.util.hash_array(np.array(words, object), categorize=False)[codes] if words else np.empty(0, np.uint64)
    n = np.diff(offsets)
    many = np.where(n > 0, np.maximum(n - WORDS + 1, 1), 0)
    ends = np.cumsum(many)
    first = np.arange(int(many.sum())) + np.repeat(offsets[:-1] - (ends - many), many)
    stop = np.repeat(offsets[1:], many)
    padded = np.concatenate([hashed, np.zeros(WORDS, np.uint64)])
    code = np.zeros(len(first), np.uint64)
    for k in range(WORDS):
        code = code * np.uint64(0x9E3779B97F4A7C15) + np.where(first + k < stop, padded[first + k] | np.uint64(1), 0).astype(np.uint64)
        code ^= code >> np.uint64(29)
    code = code * np.uint64(0xBF58476D1CE4E5B9)
    code ^= code >> np.uint64(32)
    return [np.unique(code[a:b]) for a, b in zip((ends - many).tolist(), ends.tolist())]


def marks(shingles: np.ndarray) -> np.ndarray:
    """Whether the number of shingles in each of ``SLOTS`` slots is odd, as bits of longs.

    Each shingle that only one of two sets has changes one bit, so the marks of two
    sets never differ in more bits than the sets in shingles.
    """
    odd = np.bincount((shingles % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def alike(marks_a: Column, marks_b: Column, n: Column) -> Column:
    """Whether the marks of two sets with ``n`` shingles in all leave it open that they are linked; true without marks."""
    # Linked sets differ in at most this share of their shingles: (100 - PERCENT) / (100 + PERCENT).
    unlike = sum((F.bit_count(marks_a[i].bitwiseXOR(marks_b[i])) for i in range(SLOTS // 64)), F.lit(0))
    return F.coalesce((100 + PERCENT) * unlike <= (100 - PERCENT) * n, F.lit(True))


@dataclass
class Sets:
    """One set for each class: ``marks`` has class, n, marks and row; ``members`` the set (its hashes' upper halves) of each row."""

    marks: DataFrame
    members: DataFrame


def class_of(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def classes(docs: DataFrame) -> DataFrame:
    """Each document's class, set size, regions, set and marks: doc_id, class (null without words), n, regions, set, marks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=SMALL_SLICE):
            sets = shingle_sets(batch.column("text"))
            names = [class_of(s) if len(s) else None for s in sets]
            least = [s[: len(s) - (PERCENT * len(s) + 99) // 100 + required(len(s))].view(np.int64) for s in sets]
            bounds = np.concatenate([[0], np.cumsum([len(x) for x in least])]).astype(np.int32)
            halves = [np.unique((s >> np.uint64(32)).astype(np.uint32)).tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                                              pa.ListArray.from_arrays(bounds, np.concatenate(least)), pa.array(halves, pa.binary()),
                                              pa.array([marks(s) for s in sets], pa.list_(pa.int64()))],
                                             names=["doc_id", "class", "n", "regions", "set", "marks"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, class long, n long, regions array<bigint>, set binary, marks array<bigint>")


def shared_regions(members: DataFrame) -> DataFrame:
    """Of ``members`` (region, class, n), those whose region has several classes, with its pivot, the smallest class.

    Rows come sorted by region, so one look at the neighbouring rows settles it;
    however large a region is, a task holds a batch of rows at a time.
    """
    names = ["region", "class", "n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, before, pivot = np.empty((0, 3), np.int64), None, 0
        for batch in chain(batches, [None]):  # at the end, the row held back is looked at
            new = held[:0] if batch is None else np.column_stack([batch.column(c).to_numpy() for c in names])
            rows = np.vstack([held, new])
            rows = rows[np.concatenate([[True], (rows[1:, :2] != rows[:-1, :2]).any(axis=1)])[: len(rows)]]
            rows, held = (rows, held[:0]) if batch is None else (rows[:-1], rows[-1:])
            if not len(rows):
                continue
            region = rows[:, 0]
            starts = np.concatenate([[region[0] != before], region[1:] != region[:-1]])
            ends = np.concatenate([region[1:] != region[:-1], [not len(held) or region[-1] != held[0, 0]]])
            first = np.maximum.accumulate(np.where(starts, np.arange(len(rows)), -1))
            pivots = np.where(first >= 0, rows[np.maximum(first, 0), 1], pivot)
            before, pivot = region[-1], pivots[-1]
            kept = ~(starts & ends)
            yield pa.RecordBatch.from_arrays([*(pa.array(rows[kept, i]) for i in range(3)), pa.array(pivots[kept])], names=[*names, "pivot"])

    ordered = members.repartition("region").sortWithinPartitions("region", "class")
    return ordered.mapInArrow(run, "region long, class long, n long, pivot long")


def linked(pairs: DataFrame, sets: Sets) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough.  Only pairs that their marks don't rule out fetch their sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b")):
                a, b = (np.frombuffer(x.as_buffer(), np.uint32) for x in (a, b))
                both = len(a) + len(b) - len(np.union1d(a, b))
                kept.append(100 * both >= PERCENT * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    side = lambda name: sets.marks.select(F.col("class").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in ("n", "marks", "row")))
    members = lambda name: sets.members.select(F.col("row").alias(f"row_{name}"), F.col("set").alias(f"set_{name}"))
    open_pairs = alike(F.col("marks_a"), F.col("marks_b"), F.col("n_a") + F.col("n_b"))
    near = saved(pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b").where(open_pairs).select("a", "b", "row_a", "row_b"), "near")
    both = near.join(members("a"), "row_a").join(members("b"), "row_b").select("a", "b", "set_a", "set_b")
    with batches_of(pairs.sparkSession, PAIRS):
        return saved(both.mapInArrow(run, "a long, b long"), "links")


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b) can reach: node, root.

    Every round takes the smallest root among a node's neighbours and then that
    root's own root, so long chains shrink quickly.
    """
    edges = saved(links.union(links.select("b", "a")).distinct(), "links")
    roots = saved(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("root")), "roots")
    while True:
        near = edges.join(roots, edges["b"] == roots["node"]).groupBy("a").agg(F.min("root").alias("near"))
        hop = roots.select(F.col("node").alias("at"), F.col("root").alias("hop"))
        nearer = roots.join(near, roots["node"] == near["a"]).select("node", F.col("root").alias("old"), F.least("root", "near").alias("next"))
        moved = saved(nearer.join(hop, F.col("next") == F.col("at")).select("node", F.least("next", "hop").alias("root"), (F.least("next", "hop") != F.col("old")).alias("moved")), "roots")
        roots = moved.select("node", "root")
        if moved.where("moved").isEmpty():
            return roots


def join(docs: DataFrame) -> DataFrame:
    """The connected components of similar documents: doc_id, n_shingles, component_id.

    ``component_id`` is the smallest ``doc_id`` reachable over links.  Null texts
    and texts without words have no shingles and stand alone; texts of fewer than
    five words are one shingle.  Rows that repeat a text are in one component;
    rows that repeat an id are returned each.  Other columns are ignored.
    """
    known = saved(classes(docs).withColumn("row", F.monotonically_increasing_id()), "classes")
    members = known.where("class is not null").select(F.explode("regions").alias("region"), "class", "n")
    shared = saved(shared_regions(members), "regions")

    # One row for each class that shares a region.
    first = known.select("class", "row").join(shared.select("class").distinct(), "class").groupBy("class").agg(F.min("row").alias("row"))
    sets = Sets(saved(known.select("class", "n", "marks", "row").join(first.select("row"), "row"), "marks"), known.select("row", "set"))

    met = shared.where("class != pivot").groupBy(F.col("class").alias("a"), F.col("pivot").alias("b")).agg(F.count("*").alias("times"), F.first("n").alias("n"))
    to_pivots = linked(met.where(2 * F.col("times") >= required(F.col("n"))), sets)
    group = components(to_pivots)
    grouped = shared.join(group, shared["class"] == group["node"], "left").select("region", "class", "n", F.coalesce("root", "class").alias("group"))
    links = to_pivots.union(open_links(saved(grouped, "groups"), sets))

    roots = components(links)
    placed = known.select("doc_id", "class", "n").join(roots, known["class"] == roots["node"], "left").withColumn("root", F.coalesce("root", "class"))
    names = placed.where("root is not null").groupBy(F.col("root").alias("r")).agg(F.min("doc_id").alias("first"))
    return placed.join(names, F.col("root") == F.col("r"), "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("first", "doc_id").alias("component_id"))


def keep_one(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest ``doc_id``; all columns stay.

    Rows that repeat an id stay or go together, and rows without an id stay.
    """
    gone = join(docs).where("component_id != doc_id").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def enough(rest: Column, n: Column, other: Column) -> Column:
    """Whether sets of ``n`` and ``other`` shingles can be linked if at most ``rest`` are shared."""
    return (100 + PERCENT) * rest >= PERCENT * (n + other)


def open_share(rows: DataFrame) -> float:
    """How many pairs :func:`across_groups` would look at, for each of ``rows``."""
    sizes = rows.groupBy("region", "group").agg(F.count("*").cast("double").alias("many")).groupBy("region").agg(F.sum("many").alias("all"), F.max("many").alias("main"))
    return sizes.agg(F.sum((F.col("all") - F.col("main")) * F.col("all")) / F.sum("all")).first()[0] or 0.0


def regrouped(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """``rows`` with each ``group`` replaced by its root, where it has one."""
    joined = rows.join(roots, rows["group"] == roots["node"], "left")
    return joined.withColumn("group", F.coalesce("root", "group")).select(rows.columns)


def pivot_links(rows: DataFrame, sets: Sets, turn: int) -> DataFrame:
    """Links (a, b) between each region's pivot and its members of other groups.

    The pivot is drawn by a hash of region, class and ``turn``.  A class therefore
    meets a different pivot in each of its regions, and in a large group of loosely
    similar texts it is soon linked with one of them.
    """
    pivots = rows.groupBy("region").agg(F.min_by(F.struct("class", "n", "group", "rest"), F.xxhash64("region", "class", F.lit(turn))).alias("pivot"))
    met = rows.join(pivots, "region").where((F.col("group") != F.col("pivot.group")) & enough(F.least("rest", "pivot.rest"), F.col("n"), F.col("pivot.n")))
    return linked(met.select(F.least("class", "pivot.class").alias("a"), F.greatest("class", "pivot.class").alias("b")).distinct(), sets)


def across_groups(rows: DataFrame) -> DataFrame:
    """Pairs (a, b) of classes of different groups that meet in a region: how often, and how often linked ones must.

    ``rows`` has region, class, n, group, ``rest``: how many shingles the class has
    from this one on, and ``marks`` (may be null).  In each region only members
    outside its largest group are paired with the others, and only where the rest of
    both can be enough for a link and their marks don't rule it out.
    """
    by_group = rows.groupBy("region", "group").agg(F.count("*").alias("many"), F.min("n").alias("least"))
    mixed = by_group.groupBy("region").agg(F.max_by("group", F.struct("many", "group")).alias("main"), F.min("least").alias("least"), F.count("*").alias("groups")).where("groups > 1")
    hopeful = enough(F.col("rest"), F.col("n"), F.greatest("least", PERCENT * F.col("n") / 100))
    rows = saved(rows.join(mixed, "region").where(hopeful).select("region", "class", "n", "group", "rest", "marks", (F.col("group") != F.col("main")).alias("outside")), "open")
    x, y = rows.where("outside").alias("x"), rows.alias("y")
    once = ~F.col("y.outside") | (F.col("x.class") < F.col("y.class"))
    size = enough(F.least("x.rest", "y.rest"), F.col("x.n"), F.col("y.n"))
    met = x.join(y, (F.col("x.region") == F.col("y.region")) & (F.col("x.group") != F.col("y.group")) & once & size & alike(F.col("x.marks"), F.col("y.marks"), F.col("x.n") + F.col("y.n")))
    a, b = F.least("x.class", "y.class").alias("a"), F.greatest("x.class", "y.class").alias("b")
    return met.groupBy(a, b).agg(F.count("*").alias("times"), F.min(F.least(required(F.col("x.n")), required(F.col("y.n")))).alias("need"))


def widespread(sizes: DataFrame) -> np.ndarray:
    """A map of ``BITS`` bits, as longs, with those of the most widespread shingles set.

    ``sizes`` has region and members.  The more shingles are common, the more
    members it takes to count as widespread, so the map has the same size and use
    for every table.
    """
    power = F.floor(F.log2("members")).cast("int")
    powers = sizes.groupBy(power.alias("power")).count().orderBy(F.desc("power")).collect()
    many = np.cumsum([r["count"] for r in powers])
    least = powers[max(int((many <= BITS // 8).sum()) - 1, 0)]["power"] if powers else 0
    slot = F.shiftrightunsigned("region", 32).bitwiseAND(F.lit(BITS - 1))
    bit = F.expr("shiftleft(1L, cast(slot % 64 as int))")
    words = sizes.where(power >= least).select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / 64).alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    found = np.zeros(BITS // 64, np.int64)
    found[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return found


def reordered(heavy: DataFrame, last: np.ndarray) -> DataFrame:
    """New regions for ``heavy`` (class, n, group, set), with the shingles in the map ``last`` put last: region, class, n, group, rest.

    The order is the same for all sets, so the first shingle that two linked sets
    share lies early in both, and one meeting is enough.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            regions, places = [], []
            for n, members in zip(batch.column("n").to_pylist(), batch.column("set")):
                shingles = np.frombuffer(members.as_buffer(), np.uint32).astype(np.int64)
                slot = shingles & (BITS - 1)
                late = last[slot >> 6] >> (slot & 63) & 1
                regions.append(shingles[np.lexsort((shingles, late))][: n - (PERCENT * n + 99) // 100 + 1])
                places.append(n - np.arange(len(regions[-1])))
            rows = np.repeat(np.arange(len(regions)), [len(x) for x in regions])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(regions)), *(batch.column(c).take(pa.array(rows)) for c in ("class", "n", "group")),
                                              pa.array(np.concatenate(places))], names=["region", "class", "n", "group", "rest"])

    return heavy.select("class", "n", "group", "set").mapInArrow(run, "region long, class long, n long, group long, rest long")


def open_links(grouped: DataFrame, sets: Sets) -> DataFrame:
    """Links (a, b) between different groups, enough to connect all that belong together.

    Regions with over ``COMMON`` members come from widespread passages.  Pairs that
    also meet elsewhere are found there.  Classes with so many common regions that
    they could be linked through these alone get new regions, in which common
    shingles come last, and are joined again.  There, further pivots merge groups as
    long as each turn halves the pairs left to compare.
    """
    sizes = grouped.groupBy("region").agg(F.count("*").alias("members")).where(F.col("members") > COMMON)
    rows = grouped.join(sizes.select("region", F.lit(True).alias("common")), "region", "left")
    common = saved(rows.where("common").groupBy("class", "n", "group").agg(F.collect_list("region").alias("regions")), "common")
    side = lambda name: common.select(F.col("class").alias(name), F.col("regions").alias(f"regions_{name}"))
    also = F.coalesce(F.size(F.array_intersect("regions_a", "regions_b")), F.lit(0))

    heavy = common.where(F.size("regions") >= required(F.ceil(PERCENT * F.col("n") / 100))).select("class", "n", "group")
    heavy = saved(heavy.join(sets.marks.select("class", "row"), "class"), "heavy")
    again = saved(reordered(heavy.join(sets.members, "row"), widespread(sizes)), "again")
    links, before = [], float("inf")
    while 1 < (share := open_share(again)) <= before / 2:
        found = pivot_links(again, sets, len(links))
        roots = components(found.union(again.select("class", "group").distinct()))
        again, rows = saved(regrouped(again, roots), "again"), regrouped(rows, roots)
        links, before = [*links, found], share

    elsewhere = across_groups(rows.where("common is null").withColumns({"rest": F.col("n"), "marks": F.lit(None).cast("array<bigint>")})).join(side("a"), "a", "left").join(side("b"), "b", "left")
    elsewhere = elsewhere.where(F.col("times") + F.when(F.col("regions_a").isNotNull() & F.col("regions_b").isNotNull(), also).otherwise(0) >= F.col("need"))
    pairs = elsewhere.select("a", "b").union(across_groups(again.join(sets.marks.select("class", "marks"), "class")).select("a", "b")).distinct()
    return reduce(DataFrame.union, links, linked(pairs, sets))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of near-duplicates over the whole ``documents`` table."""
    return join(table(spark, folder, "documents"))
