"""A manifest of a dataset as a tree of hashes, and proofs that rows belong to it.

Every document is a leaf.  Per source, the leaves stand by ``doc_id`` and every
16 neighbours are hashed into a node until one is left, the subroot; those of
all sources, by source, lead to the root in the same way.  The root thus names
the exact content, and a document can be checked with the hashes beside its
path alone.

No step sorts the documents.  Their ids are merged into bitmaps of 64 ids, and
a directory of bit counts over them gives each id's rank, which says where its
hash belongs: the node is the rank divided by 16, the slot the remainder.  All
groups are bounded by these numbers, however many documents a source has.

A missing ``doc_id`` or ``source`` is a value of its own, before all others.
Of rows that agree in both, the one with the least hash is the leaf; the others
take its place in the proof, so only exact copies of it pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.storage import saved

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT_BITS = 4
#: Bits of a rank directory's step: at most 1024 counts are summed in one group.
STEP_BITS = 10
NO_ID = -(1 << 63)


@dataclass
class Manifest:
    """``entries`` hold each leaf with its place, ``levels`` the slots of each node above, ``sources`` the hashes beside each subroot."""

    entries: DataFrame
    levels: list[DataFrame]
    sources: DataFrame
    root: str


def leaves(docs: DataFrame) -> DataFrame:
    """The hash of each document over all its fields, with the keys that find its place."""
    fields = [F.col(c).cast("string") for c in FIELDS]
    content = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in fields]
    doc_id = F.col("doc_id").cast("long")
    return docs.select("doc_id", F.sha2(F.concat(*content), 256).alias("leaf"),
                       F.coalesce(F.concat(F.lit("="), fields[1]), F.lit("")).alias("part"),
                       F.coalesce(F.shiftright(doc_id, 6), F.lit(NO_ID)).alias("word"),
                       F.coalesce(doc_id.bitwiseAND(63), F.lit(0)).cast("int").alias("bit"))


def ranked_words(ids: DataFrame) -> DataFrame:
    """Each source's ids as bitmaps (part, word, bits) with ``start``, the number of ids in earlier ones."""
    words = saved(ids.groupBy("part", "word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")), "merkle-bitmaps")
    low, high = words.agg(F.min("word"), F.max("word")).first()
    counts = [words.withColumn("n", F.bit_count("bits").cast("long"))]
    while low is not None and high - low >= 1 << STEP_BITS:
        low, high = low >> STEP_BITS, high >> STEP_BITS
        counts.append(counts[-1].groupBy("part", F.shiftright("word", STEP_BITS).alias("word")).agg(F.sum("n").alias("n")))
    above = None
    for count in reversed(counts):
        group = ["part"] if above is None else ["part", "parent"]
        earlier = Window.partitionBy(*group).orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
        count = count.withColumn("parent", F.shiftright("word", STEP_BITS))
        count = count.withColumn("start", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        if above is not None:
            base = above.select("part", F.col("word").alias("parent"), F.col("start").alias("base"))
            count = count.join(base, ["part", "parent"]).withColumn("start", F.col("start") + F.col("base"))
        above = count
    return above.select("part", "word", "bits", "n", "start")


def numbered(parts: DataFrame) -> DataFrame:
    """Add each part's ``place`` among all, in order: ranges are sorted apart, then moved by the sizes of earlier ones."""
    spread = saved(parts.repartitionByRange("part").sortWithinPartitions("part").withColumn("id", F.monotonically_increasing_id()),
                   "merkle-sources").withColumn("task", F.shiftright("id", 33))
    sizes = spread.groupBy("task").count()
    starts = sizes.select("task", (F.sum("count").over(Window.orderBy("task")) - F.col("count")).alias("start"))
    place = F.col("start") + F.col("id").bitwiseAND((1 << 33) - 1)
    return spread.join(F.broadcast(starts), "task").withColumn("place", place).drop("task", "id", "start")


def grow(nodes: DataFrame, width: int) -> tuple[list[DataFrame], DataFrame]:
    """Hash ``nodes`` (part, place, hash, width: how many the part has) up to one for each part.

    Returns the slots of the nodes of each level, lowest first, and the tops.
    A part with one node left passes it on unchanged.
    """
    levels = []
    while width > 1 or not levels:
        family = F.shiftright("place", FANOUT_BITS).alias("place")
        slot = F.col("place").bitwiseAND((1 << FANOUT_BITS) - 1)
        slots = F.map_from_entries(F.collect_list(F.struct(slot, "hash")))
        filled = F.filter(F.transform(F.array(*map(F.lit, range(1 << FANOUT_BITS))), lambda i: slots_at(i)), F.isnotnull)
        level = nodes.groupBy("part", family, "width").agg(slots.alias("by_slot"))
        levels.append(saved(level.select("part", "place", "width", filled.alias("slots")), "merkle-level"))
        nodes = levels[-1].select(
            "part", "place", F.when(F.col("width") == 1, F.col("slots")[0]).otherwise(F.sha2(F.array_join("slots", ""), 256)).alias("hash"),
            F.shiftright(F.col("width") + (1 << FANOUT_BITS) - 1, FANOUT_BITS).alias("width"))
        width = -(-width >> FANOUT_BITS)
    return levels, nodes


def slots_at(slot: Column) -> Column:
    return F.try_element_at("by_slot", slot.cast("long"))


def beside(slot: Column, path: Column) -> Column:
    """``path`` with the hashes left and right of ``slot`` in front; unchanged for a part's only node."""
    left = F.array_join(F.slice("slots", F.lit(1), slot), "")
    right = F.array_join(F.slice("slots", slot + 2, F.lit(1 << FANOUT_BITS)), "")
    return F.when(F.col("width") == 1, path).otherwise(F.concat(F.array(F.struct(left.alias("left"), right.alias("right"))), path))


def paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """From the ``path`` above each part's top to that of every node under ``levels``."""
    for level in reversed(levels):
        nodes = level.join(tops, ["part", "place"]).select("*", F.posexplode("slots").alias("slot", "hash"))
        tops = nodes.select("part", (F.shiftleft("place", FANOUT_BITS) + F.col("slot")).alias("place"), "subroot",
                            beside(F.col("slot"), F.col("path")).alias("path"))
    return tops


def build(docs: DataFrame) -> Manifest:
    """The manifest of ``docs`` (doc_id, source, lang, n_chars, text); other columns don't count."""
    words = saved(ranked_words(leaves(docs)), "merkle-ranks")
    parts = words.groupBy("part").agg(F.sum("n").alias("width"))
    widest, n_parts = parts.agg(F.max("width"), F.count("*")).first()
    rank = F.col("start") + F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(F.expr("shiftleft(-1L, bit)"))))
    once = leaves(docs).repartition("part", "word").groupBy("part", "word", "bit").agg(F.min("leaf").alias("hash"))
    entries = saved(once.join(words, ["part", "word"]).join(parts, "part")
                    .select("part", "word", "bit", "hash", rank.alias("place"), "width"), "merkle-entries")
    levels, subroots = grow(entries.select("part", "place", "hash", "width"), widest or 0)

    sources = saved(numbered(subroots.select("part", F.col("hash").alias("subroot"))), "merkle-subroots")
    whole = sources.select(F.lit("").alias("part"), "place", F.col("subroot").alias("hash"), F.lit(n_parts).alias("width"))
    upper, top = grow(whole, n_parts)
    root = top.first()
    no_path = F.array().cast("array<struct<left:string,right:string>>")
    above = paths(upper, top.select("part", "place", F.lit("").alias("subroot"), no_path.alias("path"))).drop("part", "subroot")
    sources = sources.join(above, "place").select("part", F.lit(0).cast("long").alias("place"), "subroot", "path")
    return Manifest(entries, levels, sources, root["hash"] if root else "")


def check(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Prove each row of ``docs`` against ``manifest``.

    Returns its doc_id; the leaf that the manifest has at its place, with its
    subroot, the root and ``path``, the hashes left and right of the way up;
    ``folded_root``, what the row's own hash gives on that way; and whether
    that is the root.  For ids that the manifest lacks all but the root are
    null and the row isn't verified.
    """
    found = leaves(docs).withColumnRenamed("leaf", "own")
    placed = found.join(manifest.entries, ["part", "word", "bit"], "left")
    families = (manifest.levels[0].join(paths(manifest.levels[1:], manifest.sources), ["part", "place"])
                .select("part", F.col("place").alias("family"), "slots", "subroot", F.col("path").alias("above")))
    rows = placed.withColumn("family", F.shiftright("place", FANOUT_BITS)).join(families, ["part", "family"], "left")
    slot = F.col("place").bitwiseAND((1 << FANOUT_BITS) - 1).cast("int")
    folded = F.aggregate("path", F.col("own"), lambda below, at: F.sha2(F.concat(at["left"], below, at["right"]), 256))
    return (rows.select("doc_id", F.col("hash").alias("leaf"), "subroot", F.lit(manifest.root).alias("root"), "own",
                        beside(slot, F.col("above")).alias("path"))
            .withColumn("folded_root", folded).drop("own")
            .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))))


def proof_digest(path: str = "path") -> Column:
    """The SHA-256 of a path's hashes from the leaf's neighbours up."""
    return F.sha2(F.array_join(F.transform(path, lambda at: F.concat(at["left"], at["right"])), ""), 256)
