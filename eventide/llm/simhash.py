"""SimHash fingerprints of documents, and the search for those that differ in few bits.

Each word's 128-bit hash votes on every bit of its document's fingerprint, with
a weight that grows with the word's length, since long words say more about a
text than articles do.  Documents with mostly the same words get mostly the same
bits.  All of it is made of Spark's own functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.storage import saved, table

BITS = 128
#: The lowest bit of each half of a long: sums of hashes masked by it count two bits at once.
PAIR = (1 << 32) + 1
HALF = (1 << 32) - 1
#: The weight of a word is the square of its length, up to this length.
LONGEST = 16


def fingerprints(texts: DataFrame, key: str, text: str) -> DataFrame:
    """A fingerprint for each ``key``: key, fingerprint (32 hexadecimal digits), high, low (its halves).

    Texts without words, null ones included, get all zeros.  Rows that repeat a
    key are taken as one text; repeating a row whole changes nothing.  Weights
    are exact up to 16 million words a key.
    """
    words = texts.select(key, F.explode(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+")).alias("word"))
    weight = F.pow(F.least(F.length("word"), F.lit(LONGEST)), 2).cast("long")
    hashed = words.select(key, F.coalesce(weight, F.lit(0)).alias("w"), F.xxhash64("word").alias("h1"), F.xxhash64("word", F.lit(1)).alias("h0"))
    votes = hashed.groupBy(key).agg(F.sum("w").alias("w"), *[
        F.sum(F.shiftrightunsigned(h, k).bitwiseAND(F.lit(PAIR)) * F.col("w")).alias(f"{h}_{k}") for h in ("h1", "h0") for k in range(32)])

    def half(h: str) -> Column:
        bits = [F.when(2 * part > F.col("w"), F.lit(1 << place if place < 63 else -(1 << 63))).otherwise(F.lit(0))
                for k in range(32)
                for place, part in ((k, F.col(f"{h}_{k}").bitwiseAND(F.lit(HALF))), (k + 32, F.shiftrightunsigned(f"{h}_{k}", 32)))]
        return reduce(Column.bitwiseOR, bits)

    halves = votes.select(key, half("h1").alias("high"), half("h0").alias("low"))
    digits = F.concat(*[F.lpad(F.lower(F.hex(c)), 16, "0") for c in ("high", "low")])
    return halves.select(key, digits.alias("fingerprint"), "high", "low")


def distance(a: str, b: str) -> Column:
    """In how many bits the fingerprints of the aliases ``a`` and ``b`` differ."""
    return sum((F.bit_count(F.col(f"{a}.{h}").bitwiseXOR(F.col(f"{b}.{h}"))) for h in ("high", "low")), F.lit(0))


def within(queries: DataFrame, prints: DataFrame, key: str, radius: int = 3) -> DataFrame:
    """All fingerprints at most ``radius`` bits away from each query: query, ``key``, distance.

    The bits are cut into ``radius + 1`` blocks.  Two fingerprints that differ in
    at most ``radius`` bits agree in a whole block, so a table of all fingerprints
    for each block, found by that block's value, misses none.  A pair that agrees
    in several blocks is taken from the first.  Both inputs come from
    :func:`fingerprints`; equal fingerprints are compared once.
    """
    size = BITS // (radius + 1)
    digits = [F.substring("fingerprint", 1 + i * size // 4, size // 4 if i < radius else BITS) for i in range(radius + 1)]

    def tables(df: DataFrame) -> DataFrame:
        return df.select("fingerprint", "high", "low").distinct().withColumn("blocks", F.array(*digits)).select("*", F.posexplode("blocks").alias("block", "value"))

    q, p = tables(queries).alias("q"), tables(prints).alias("p")
    first = F.array_position(F.zip_with("q.blocks", "p.blocks", lambda x, y: x == y), True) - 1
    near = (q.join(p, (F.col("q.block") == F.col("p.block")) & (F.col("q.value") == F.col("p.value")) & (distance("q", "p") <= radius) & (first == F.col("q.block")))
            .select(F.col("q.fingerprint").alias("query_print"), F.col("p.fingerprint").alias("fingerprint"), distance("q", "p").alias("distance")))
    asked = queries.select(F.col(key).alias("query"), F.col("fingerprint").alias("query_print"))
    return asked.join(near, "query_print").join(prints.select(key, "fingerprint"), "fingerprint").select("query", key, "distance")


def with_next(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document beside the one with the next lower ``key``; after the lowest comes the highest.

    Adds ``next_key`` and ``next_text``.  Documents are dealt into ranges of keys
    with about as many rows each, in which the next row is looked up.  The first
    row of a range is also sent to the range before it, whose last row needs it.
    """
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.select(F.percentile_approx(key, [i / ranges for i in range(1, ranges)], 20 * ranges)).first()[0] or []
    cuts = F.array(*map(F.lit, sorted(set(cuts)))).cast("array<long>")
    placed = docs.withColumn("range", F.size(F.filter(cuts, lambda c: c <= F.col(key))))
    heads = {r["range"]: r["head"] for r in placed.groupBy("range").agg(F.max(key).alias("head")).collect()}
    order = sorted(heads)
    before = {r: order[(i + 1) % len(order)] for i, r in enumerate(order)}
    if not order:
        return docs.select("*", F.col(key).alias("next_key"), F.col(text).alias("next_text"))
    head, target = (F.element_at(F.array(*[F.lit(of.get(r)).cast("long") for r in range(order[-1] + 1)]), F.col("range") + 1) for of in (heads, before))
    sent = placed.withColumn("to", F.explode(F.when(F.col(key).eqNullSafe(head), F.array(F.struct(F.col("range").cast("long").alias("range"), F.lit(False).alias("guest")), F.struct(target.alias("range"), F.lit(True).alias("guest"))))
                                             .otherwise(F.array(F.struct(F.col("range").cast("long").alias("range"), F.lit(False).alias("guest"))))))
    w = Window.partitionBy("to.range").orderBy("to.guest", F.desc(key), text)
    return (sent.select(*docs.columns, "to", F.lead(key).over(w).alias("next_key"), F.lead(text).over(w).alias("next_text"))
            .where(~F.col("to.guest")).drop("to"))


def edit_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How like its old fingerprint a document's new one stays when its second half is replaced.

    Each text of ``documents`` has the last half of its characters replaced by
    the beginning of the next document's, in descending ``doc_id``.  Returns both
    fingerprints and the share of equal bits between them, and between the
    document's and the next one's.
    """
    docs = table(spark, folder, "documents").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.expr("left(text, length(text) - cast(floor(length(text) / 2) as int))"), F.substring("next_text", F.lit(1), half))
    pairs = with_next(docs).select("doc_id", "next_key", "text", edited.alias("edited"))
    both = pairs.select("doc_id", "next_key", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                        F.explode(F.array(F.struct(F.lit(False).alias("is_edited"), F.col("text").alias("text")), F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text")))).alias("side"))
    keyed = both.select(F.struct("doc_id", "next_key", "n_chars", "edited_sha256", "side.is_edited").alias("key"), "side.text")
    prints = saved(fingerprints(keyed, "key", "text").select("key.*", "fingerprint", "high", "low"), "fingerprints")
    own, new = prints.where(~F.col("is_edited")), prints.where("is_edited").select("doc_id", "fingerprint", "high", "low")
    a, b, c = own.alias("a"), new.alias("b"), own.select(F.col("doc_id").alias("next_id"), "high", "low").alias("c")
    joined = a.join(b, F.col("a.doc_id") == F.col("b.doc_id")).join(c, F.col("a.next_key") == F.col("c.next_id"))
    return joined.select("a.doc_id", "n_chars", "edited_sha256", F.col("a.fingerprint").alias("fingerprint"), F.col("b.fingerprint").alias("edited_fingerprint"),
                         (1 - distance("a", "b") / BITS).alias("near_edited"), (1 - distance("a", "c") / BITS).alias("near_next"))
