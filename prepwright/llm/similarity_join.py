"""Exact Jaccard join of documents on word shingles, with adaptive multi-match prefixes.

Put the shingles of all sets in one order.  Two sets of which one holds at least the overlap that similarity demands
share l shingles among their first ones, if these first ones (the prefix) are l - 1 longer than is needed for one.  A
longer prefix meets more sets but asks for more shared shingles, so fewer pairs have to be compared in full.

1. A first pass orders shingles by their hash.  A document that shares too few shingles of its prefix with any other
   text has no partner and leaves, so most texts never send out their whole sets.
2. For the others shingles are counted and put in order, rare ones first.  Each document takes the prefix length for
   which the estimated cost of candidates, found from these counts, is least.
3. Similar documents meet at the first shingle that they share.  Enough of both sets must follow it, so the common
   shingles at their ends bring no pairs together.  There documents first meet one centre each: the text whose shingles
   most others hold, usually the original of a family of copies.  The join then pairs only documents of different
   families, counts the matches in their prefixes and compares those in full that have enough.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prepwright.llm.common import load, stored
from prepwright.llm.near_duplicates import connected_components
from prepwright.llm.shingles import shingle_set
from prepwright.session import cut_lineage

WIDTH = 4
PERCENT = 85
#: In the first pass a set of n shingles must share n // FIRST_SHARE + 1 of its prefix.
FIRST_SHARE = 20
#: Cost of comparing one shingle of a candidate in full, where finding one candidate in a prefix costs 1.
COMPARE_COST = 0.2
#: Up to so many documents with partners (about 50 bytes each) are sent to every task that reads texts.  Beyond that,
#: texts are shuffled to meet them.
BROADCAST_ROWS = 500_000
#: Rounds in which documents meet centres.  The join finds every link that they leave; they only keep families out of it.
CENTRE_ROUNDS = 2


def _least_overlap(size: Column | str) -> Column:
    """Shingles of a set that any similar set must hold."""
    return F.ceil(F.col(size) * PERCENT / 100) if isinstance(size, str) else F.ceil(size * PERCENT / 100)


def _alike(shared: Column, a: str, b: str) -> Column:
    """Whether sets of sizes a and b with so many shared shingles are similar, or can be if ``shared`` is a bound."""
    return (100 + PERCENT) * shared >= PERCENT * (F.col(a) + F.col(b))


def _sketched(docs: DataFrame) -> DataFrame:
    """Per document: set size, digest of the set, a key of the text, and the first pass's prefix."""

    @F.pandas_udf("n_shingles long, digest binary, prefix array<long>")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = shingle_set(text, WIDTH)
            n = len(found)
            if n:
                least = -(-n * PERCENT // 100)
                first = n - least + n // FIRST_SHARE + 1
                rows.append((n, hashlib.blake2b(found.tobytes(), digest_size=16).digest(), found[:first].view(np.int64)))
            else:
                rows.append((0, None, None))
        return pd.DataFrame(rows, columns=["n_shingles", "digest", "prefix"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), sketch.asNondeterministic()("text").alias("s")).select(
        "doc_id", "text_key", "s.*")


def _shared(rows: DataFrame) -> DataFrame:
    """Rows (node, shingle) of shingles that several nodes hold, with the number of these holders.

    Rows are shuffled once, not for a count and again for a join.  A set holds a shingle once, so even one that stands in
    every set is a small part of all rows; the sort behind the window spills to disk.
    """
    return rows.withColumn("holders", F.count("*").over(Window.partitionBy("shingle"))).where("holders > 1")


def _with_partners(classes: DataFrame) -> DataFrame:
    """Classes whose prefix in hash order shares enough shingles with other classes."""
    rows = classes.select("node", "n_shingles", F.explode("prefix").alias("shingle"))
    counts = _shared(rows).groupBy("node", "n_shingles").agg(F.count("*").alias("matches"))
    # The partner may be smaller and have a shorter prefix, which asks for fewer matches.
    return counts.where(F.col("matches") > F.floor(_least_overlap("n_shingles") / FIRST_SHARE)).select("node")


def _prefixes(sets: DataFrame) -> DataFrame:
    """Prefix rows of each set (node, size, set): node, shingle, size, rest (its shingles from this one on), matches (how
    many shared ones its prefix length asks for) and central (how many sets hold a shingle of it, on average)."""
    rows = sets.select("node", "size", F.explode("set").alias("shingle"))
    own = Window.partitionBy("node")
    order = own.orderBy("holders", "shingle")
    least = _least_overlap("size")
    # Shingles that no other set holds come first in the order; they are counted, not kept.
    ranked = (_shared(rows).withColumn("common", F.count("*").over(own)).where(F.col("common") >= least)
              .withColumn("central", F.sum("holders").over(own) / F.col("size"))
              .withColumn("place", F.col("size") - F.col("common") + F.row_number().over(order))
              .withColumn("found", F.sum(F.col("holders") - 1).over(order.rowsBetween(Window.unboundedPreceding, 0))))
    matches = F.col("place") - (F.col("size") - least)
    cost = F.col("found") * (1 + COMPARE_COST * F.col("size") / matches)
    best = F.min(F.when(matches >= 1, F.struct(cost.alias("cost"), matches.alias("matches")))).over(own)
    return (ranked.withColumn("matches", best["matches"])
            .where(F.col("place") <= F.col("size") - least + F.col("matches"))
            .select("node", "shingle", "size", (F.col("size") - F.col("place") + 1).alias("rest"), "matches", "central"))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) with enough matches in their prefixes and similar whole sets."""
    a, b = (sets.select(F.col("node").alias(x), *[F.col(c).alias(f"{c}_{x}") for c in ("size", "set", "prefix", "matches")]) for x in "ab")
    shared = lambda c: F.size(F.array_intersect(f"{c}_a", f"{c}_b"))
    return pairs.join(a, "a").join(b, "b").where(
        (shared("prefix") >= F.least("matches_a", "matches_b")) & _alike(shared("set"), "size_a", "size_b")).select("a", "b")


def _meeting_rows(prefixes: DataFrame, labels: DataFrame) -> DataFrame:
    """Prefix rows at which documents of two families (label) can share their first shingle.

    ``main`` is the shingle's largest family, ``centre`` the most central document of it.
    """
    rows = prefixes.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    families = rows.select("node", "label").distinct().groupBy("label").agg(F.count("*").alias("members"))
    smallest = rows.groupBy("shingle").agg(F.min("size").alias("smallest"), F.min("label").alias("low"), F.max("label").alias("high"))
    rows = (rows.join(smallest.where("low < high").drop("low", "high"), "shingle")
            .where(_alike(F.col("rest"), "size", "smallest")).drop("smallest").join(families, "label"))
    main = rows.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high"),
                                       F.max(F.struct("members", "central", "node", "label")).alias("main")).where("low < high")
    main = main.select("shingle", F.col("main.label").alias("main"), F.col("main.node").alias("centre"))
    return cut_lineage(rows.select("node", "shingle", "size", "rest", "label").join(main, "shingle"))


def _nearest_centres(rows: DataFrame) -> DataFrame:
    """One pair (a, b) for each node outside the main families of its shingles: the centre that it meets most often."""
    met = rows.where("label <> main").groupBy("node", "centre").agg(F.count("*").alias("times"))
    best = met.groupBy("node").agg(F.max(F.struct("times", "centre")).alias("best"))
    return best.select(F.col("best.centre").alias("a"), F.col("node").alias("b"))


def _candidates(rows: DataFrame) -> DataFrame:
    """Pairs (a, b) of nodes of different families that share a shingle with enough of both sets behind it."""
    columns = ["node", "label", "size", "rest"]
    outside = rows.where("label <> main").select("shingle", *[F.col(c).alias(f"{c}_a") for c in columns])
    every = rows.select("shingle", "main", *[F.col(c).alias(f"{c}_b") for c in columns])
    return outside.join(every, "shingle").where(
        (F.col("label_a") != F.col("label_b")) & ((F.col("label_b") == F.col("main")) | (F.col("node_a") < F.col("node_b")))
        & _alike(F.least("rest_a", "rest_b"), "size_a", "size_b")
    ).select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()


def _links(sets: DataFrame) -> DataFrame:
    """Links (a, b) that join all sets which are similar, directly or over others."""
    prefixes = stored(_prefixes(sets), "prefixes")
    own = prefixes.groupBy("node").agg(F.collect_list("shingle").alias("prefix"), F.first("matches").alias("matches"))
    sets = stored(sets.join(own, "node"), "sets")
    links = sets.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    rows = _meeting_rows(prefixes, links.toDF("node", "label"))
    for _ in range(CENTRE_ROUNDS):
        links = stored(links.union(_confirmed(_nearest_centres(rows), sets)), "links")
        rows = _meeting_rows(prefixes, connected_components(links).withColumnRenamed("doc_id", "node"))
    return stored(links.union(_confirmed(_candidates(rows), sets)), "links")


def similarity_groups(docs: DataFrame) -> DataFrame:
    """Join documents (doc_id, text) that share at least 85% of their distinct four-word shingles.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased; a shorter text is one shingle.
    Returns per row doc_id, n_shingles and component_id, the smallest doc_id reachable over links.  Null and blank
    texts have no shingles and link with nothing.  Repeated rows link with each other like any equal texts.
    """
    sketches = stored(_sketched(docs), "sketches")
    holder = F.struct("doc_id", "text_key")
    classes = sketches.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("class_id"), F.min(holder).alias("holder"), F.first("n_shingles").alias("n_shingles"),
        F.first("prefix").alias("prefix"))
    classes = stored(classes.withColumn("node", F.monotonically_increasing_id()), "classes")

    @F.pandas_udf("array<long>")
    def shingles(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(t, WIDTH).view(np.int64) for t in texts], dtype=object)

    held = cut_lineage(classes.join(_with_partners(classes), "node", "left_semi").select("node", "n_shingles", "holder.*"))
    if held.count() <= BROADCAST_ROWS:
        held = F.broadcast(held)
    texts = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_key"), "text")
    texts = (held.join(texts, (F.col("id").eqNullSafe(held["doc_id"])) & (texts["text_key"] == held["text_key"]))
             .select("node", F.col("n_shingles").alias("size"), "text").dropDuplicates(["node"]))
    sets = stored(texts.select("node", "size", shingles.asNondeterministic()("text").alias("set")), "candidates")

    labels = connected_components(_links(sets)).select(F.col("doc_id").alias("node"), "label")
    grouped = classes.select("node", "digest", "class_id").join(labels, "node", "left")
    smallest = grouped.where("label IS NOT NULL").groupBy("label").agg(F.min("class_id").alias("component_id"))
    grouped = grouped.join(smallest, "label", "left").select("digest", F.coalesce("component_id", "class_id").alias("component_id"))
    return sketches.select("doc_id", "n_shingles", "digest").join(grouped, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def similarity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Group of similar documents of every document."""
    return similarity_groups(load(spark, folder, "documents"))
