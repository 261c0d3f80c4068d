"""Finds credentials in documents and tells live-looking ones from copied examples.

A sample key from a manual turns up in many projects of many people; a real one
stays with its owner.  The scan therefore counts, over the whole corpus, in
how many repositories and with how many owners each found value occurs.  Spark
functions alone do the work, from the scan of the texts to the verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.storage import saved, table

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: In order: name, pattern, group with the credential, fewest characters of that group.
BASE_KINDS = [("assign", ASSIGN, 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]{24,}", 0, 24)]
#: Long mixed strings that no named pattern covers.  They count as credentials only if they look random and few owners have them.
OTHER = ("other", r"(?<![A-Za-z0-9+/_=.@-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9A-Z+/_-]*[a-z])(?=[0-9a-z+/_-]*[A-Z])[A-Za-z0-9+/_-]{20,}", 0, 20)
#: Words inside a value, as in paths and identifiers: letters of one case, with a vowel.
WORD = "[A-Z]?(?=[a-z]{0,9}[aeiouy])[a-z]{3,}|(?=[A-Z]{0,9}[AEIOUY])[A-Z]{4,}"
#: What is left without the words falls into runs of one kind; a random value has at least so many for each character.
RUN, RUNS = "[A-Z]?[a-z]+|[A-Z]+|[0-9]+", 0.3
#: A value that more owners or repositories have counts as a widely copied example.
MOST_OWNERS = 3
MOST_REPOSITORIES = 6


def matches(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """The leftmost non-overlapping matches: array of (start, end, kind, value), in code points, end exclusive.

    Splitting by the pattern gives the stretches between matches; their lengths
    and those of the matches add up to the places.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    steps = F.zip_with(F.transform(F.split(text, pattern, -1), F.length), F.arrays_zip(found.alias("whole"), value.alias("value")),
                       lambda gap, m: F.struct(gap.alias("gap"), m["whole"].alias("whole"), m["value"].alias("value")))
    empty = F.array().cast("array<struct<start:int,end:int,kind:string,value:string>>")
    placed = F.aggregate(
        F.filter(steps, lambda s: s["whole"].isNotNull()),
        F.struct(F.lit(0).alias("at"), empty.alias("spans")),
        lambda acc, s: F.struct(
            (acc["at"] + s["gap"] + F.length(s["whole"])).alias("at"),
            F.when(F.length(s["value"]) >= least, F.concat(acc["spans"], F.array(F.struct(
                (acc["at"] + s["gap"]).alias("start"), (acc["at"] + s["gap"] + F.length(s["whole"])).alias("end"),
                F.lit(kind).alias("kind"), s["value"].alias("value"))))).otherwise(acc["spans"]).alias("spans")),
        lambda acc: acc["spans"])
    return F.when(text.rlike(pattern), placed).otherwise(empty)


def looks_random(value: Column) -> Column:
    """Whether the kinds of characters in ``value`` change too often for a path or an identifier."""
    return F.regexp_count(F.regexp_replace(value, WORD, " "), F.lit(RUN)) >= RUNS * F.length(value)


def ownership(found: DataFrame, owner: str, repository: str) -> DataFrame:
    """Per credential hash, the number of distinct owners and repositories.

    Equal triples are merged before any count, so a value copied a million times
    within a few repositories costs a few rows.
    """
    places = found.groupBy("secret", F.col(owner).alias("o"), F.col(repository).alias("r")).agg(F.lit(1).alias("one"))
    owners = places.groupBy("secret", "o").agg(F.count("r").alias("r"))
    return owners.groupBy("secret").agg(F.count("o").alias("owners"), F.sum("r").alias("repositories"))


def scan(docs: DataFrame, owner: str = "source", repository: str = "lang") -> DataFrame:
    """Every credential of every document, with its corpus-wide ownership.

    ``docs`` has ``doc_id``, ``text``, an ``owner`` and a ``repository`` column
    (a repository is told apart within its owner).  Returns a row per span:
    doc_id, start, end, kind, secret (SHA-256 of the value), owners,
    repositories, live.  ``live`` marks values that few owners and few
    repositories have.  Spans of kind ``other`` are returned only where they look
    random and are live.

    Null and empty texts have no spans; a null owner or repository counts for
    none; rows with equal ids are scanned each; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    spans = F.concat(*[matches(text, *kind) for kind in BASE_KINDS], F.filter(matches(text, *OTHER), lambda s: looks_random(s["value"])))
    own = docs.select(F.col("doc_id").cast("long"), F.col(owner).alias("owner"), F.when(F.col(owner).isNotNull(), F.struct(F.col(owner), F.col(repository))).alias("repository"), spans.alias("spans"))
    found = saved(own.where(F.size("spans") > 0).select("doc_id", "owner", "repository", F.inline("spans"))
                  .select("doc_id", "owner", "repository", "start", "end", "kind", F.sha2("value", 256).alias("secret")), "secrets")
    counted = found.join(ownership(found, "owner", "repository"), "secret")
    live = (F.col("owners") <= MOST_OWNERS) & (F.col("repositories") <= MOST_REPOSITORIES)
    return (counted.select("doc_id", "start", "end", "kind", "secret", "owners", "repositories", live.alias("live"))
            .where((F.col("kind") != OTHER[0]) | F.col("live")))


def by_document(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """A row per document: spans of each kind, how many are live, and all spans written as kind:start:end."""
    order = F.create_map(*[x for i, k in enumerate([*BASE_KINDS, OTHER]) for x in (F.lit(k[0]), F.lit(i))])
    entry = F.struct("start", order[F.col("kind")].alias("order"), F.concat_ws(":", "kind", "start", "end").alias("span"))
    lists = spans.groupBy("doc_id").agg(
        *[F.count(F.when(F.col("kind") == k[0], 1)).alias(f"n_{k[0]}") for k in BASE_KINDS],
        F.count(F.when(F.col("live"), 1)).alias("n_live"), F.array_sort(F.collect_set(entry)).alias("all"))
    joined = docs.select(F.col("doc_id").cast("long")).join(lists, "doc_id", "left")
    written = lambda entries: F.array_join(F.transform(entries, lambda e: e["span"]), ",")
    entries = F.coalesce("all", F.array().cast("array<struct<start:int,order:int,span:string>>"))
    base = F.filter(entries, lambda e: e["order"] < len(BASE_KINDS))
    return joined.select("doc_id", *[F.coalesce(f"n_{k[0]}", F.lit(0)).alias(f"n_{k[0]}") for k in BASE_KINDS],
                         F.sha2(written(base), 256).alias("base_sha256"), written(entries).alias("spans"),
                         F.coalesce("n_live", F.lit(0)).alias("n_live"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Scan the whole ``documents`` table; its sources are the owners, and each language of a source a repository."""
    docs = table(spark, folder, "documents")
    return by_document(docs, scan(docs))


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with every live credential replaced by ``[SECRET]``; examples stay, as do all columns.

    Overlapping spans are replaced together.  Documents without spans keep their text.
    """
    lists = spans.where("live").groupBy(F.col("doc_id").alias("_spans_of")).agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("_cuts"))
    cut = F.aggregate(
        "_cuts", F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
        lambda acc, s: F.struct(
            F.when(s["start"] >= acc["at"], F.concat(acc["out"], F.substring(F.col("text"), acc["at"] + 1, s["start"] - acc["at"]), F.lit("[SECRET]")))
            .otherwise(acc["out"]).alias("out"), F.greatest(acc["at"], s["end"]).alias("at")),
        lambda acc: F.concat(acc["out"], F.substring(F.col("text"), acc["at"] + 1, F.length("text"))))
    joined = docs.join(lists, docs["doc_id"] == lists["_spans_of"], "left")
    return joined.withColumn("text", F.when(F.col("_cuts").isNotNull(), cut).otherwise(F.col("text"))).select(docs.columns)
