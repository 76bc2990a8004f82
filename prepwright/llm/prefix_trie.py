"""Build the trie of all conversation prefixes by van Emde Boas recursion.

Conversations that start with the same turns share a node for each of these turns.  Every step cuts all pieces of
conversations at half their depth and names each cut by the prefix that it ends.  What stands above a cut belongs to an
upper trie, what stands below it to a forest under that name, and equal pieces merge before both are cut again.  All
pieces of a step are handled together, so a conversation of n turns takes log2(n) steps.  Totals go the other way: each
step grafts the sums of a forest on to the nodes above its cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepwright.session import cut_lineage, ship_package

ROOT = b""
#: Ids that are joined to one text before the texts of a node meet.
JOINED_IDS = 10_000
_PATHS = "conv_id long, turns array<struct<name:binary,words:long>>"
_WORDS = r"[^\x20\x09-\x0D]+"


def _paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per conversation: the name of every prefix, a digest of its turns, and the words of the turn that ends it."""
    conv, names, done = None, [], []
    for batch in batches:
        for new, key, words in zip(batch["conv_id"], batch["key"], batch["words"]):
            if new != conv:
                if names:
                    done.append((conv, names))
                conv, names = new, []
            before = names[-1]["name"] if names else ROOT
            names.append({"name": hashlib.blake2b(before + key, digest_size=16).digest(), "words": words})
        yield pd.DataFrame(done, columns=["conv_id", "turns"])
        done = []
    if names:
        yield pd.DataFrame([(conv, names)], columns=["conv_id", "turns"])


def _joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Join runs of sorted ids of a name to one text each."""
    for batch in batches:
        out = []
        for name, rows in groupby(zip(batch["name"], batch["conv_id"]), key=lambda r: r[0]):
            ids = [i for _, i in rows]
            out += [(name, ids[k], ",".join(map(str, ids[k: k + JOINED_IDS]))) for k in range(0, len(ids), JOINED_IDS)]
        yield pd.DataFrame(out, columns=["name", "first", "ids"])


def _hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of the comma-joined texts of each name, read in order."""
    last, digest = None, None
    for batch in batches:
        done = []
        for name, ids in zip(batch["name"], batch["ids"]):
            if name == last:
                digest.update(b"," + ids.encode())
                continue
            if digest:
                done.append((last, digest.hexdigest()))
            last, digest = name, hashlib.sha256(ids.encode())
        yield pd.DataFrame(done, columns=["name", "ends_sha256"])
    if digest:
        yield pd.DataFrame([(last, digest.hexdigest())], columns=["name", "ends_sha256"])


def _last(turns: Column) -> Column:
    return F.element_at(turns, -1)["name"]


def _merged(pieces: DataFrame) -> DataFrame:
    """Equal pieces under one root become one, with all their conversations."""
    return pieces.groupBy(_last(F.col("turns")).alias("name")).agg(
        F.first("root").alias("root"), F.first("depth").alias("depth"), F.first("turns").alias("turns"),
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.max("goes_on").alias("goes_on"))


def _cut(pieces: DataFrame, half: int) -> DataFrame:
    """Cut pieces after ``half`` turns: the upper part keeps its root, the lower part hangs below the name of the cut."""
    longer = F.size("turns") > half
    upper = F.struct("root", "depth", F.slice("turns", 1, half).alias("turns"), longer.alias("goes_on"))
    lower = F.struct(F.col("turns")[half - 1]["name"].alias("root"), (F.col("depth") + half).alias("depth"),
                     F.slice("turns", half + 1, F.greatest(F.size("turns") - half, F.lit(0))).alias("turns"),
                     F.lit(False).alias("goes_on"))
    parts = F.explode(F.when(longer, F.array(upper, lower)).otherwise(F.array(upper)))
    return _merged(pieces.select("conv_id", "n_convs", parts.alias("part")).select("conv_id", "n_convs", "part.*"))


def _grafted(totals: DataFrame, cuts: DataFrame, half: int) -> DataFrame:
    """Add the totals of each forest to the ``half`` nodes above it, its cut included."""
    forests = (totals.where((F.col("depth") - 1) % (2 * half) == half).groupBy(F.col("parent").alias("name"))
               .agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))
    above = (cuts.select("name", "turns").join(forests, "name")
             .select(F.explode("turns.name").alias("name"), "n_leaves", "saved_tokens"))
    added = above.groupBy("name").agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
    return totals.join(added, "name", "left").select(
        "name", "parent", "depth", (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns of the conversations (conv_id, turn, role, text).

    Turns are taken in order of turn, nulls first, then role and text; null roles and texts count as empty, repeated
    rows as repeated turns.  ``conversations`` (conv_id) names conversations that may have no turns; they are members
    of the root alone.  Rows without conv_id belong to no conversation and are left out.

    Returns conv_id (smallest member of the node), depth (turns, 0 at the root), parent_conv_id, n_convs, n_children,
    n_leaves and saved_tokens (over the node and all below it: childless nodes, and the words that need not be read
    again because conversations share them) and ends_sha256 (of the ids of the conversations that end here).  Without
    conversations the result is empty.  A conversation's digests, about 100 bytes a turn, are held in memory at once.
    """
    ship_package(turns.sparkSession)
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", role.alias("role"), text.alias("text"))
    key = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary")))
    sorted_rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    paths = sorted_rows.select("conv_id", key.alias("key"), F.regexp_count("text", F.lit(_WORDS)).cast("long").alias("words"))
    paths = cut_lineage(paths.mapInPandas(_paths, _PATHS))
    ends = paths.select("conv_id", _last(F.col("turns")).alias("name"))
    if conversations is not None:
        without = conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL").distinct().join(paths, "conv_id", "left_anti")
        ends = ends.union(without.select("conv_id", F.lit(ROOT).alias("name")))
    ends = cut_lineage(ends)

    longest = paths.agg(F.max(F.size("turns"))).first()[0] or 1
    pieces = _merged(paths.select("conv_id", "turns", F.lit(ROOT).alias("root"), F.lit(0).alias("depth"),
                                  F.lit(1).alias("n_convs"), F.lit(False).alias("goes_on")))
    halves = [1 << k for k in reversed(range((longest - 1).bit_length()))]
    cuts = {}
    for half in halves:
        pieces = cut_lineage(_cut(pieces, half))
        cuts[half] = pieces.where("goes_on")
    nodes = pieces.select("name", F.col("root").alias("parent"), (F.col("depth") + 1).alias("depth"), "conv_id", "n_convs",
                          F.col("turns")[0]["words"].alias("words"))
    top = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    nodes = nodes.union(top.select(F.lit(ROOT), F.lit(None).cast("binary"), F.lit(0), "conv_id", "n_convs", F.lit(0).cast("long")))
    children = nodes.groupBy(F.col("parent").alias("name")).agg(F.count("*").alias("n_children"))
    nodes = cut_lineage(nodes.join(children, "name", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))

    totals = nodes.select("name", "parent", "depth", F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("n_leaves"),
                          ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    for half in reversed(halves):
        totals = cut_lineage(_grafted(totals, cuts[half], half))
    sums = totals.where("depth = 1").agg(F.sum("n_leaves").alias("all_leaves"), F.sum("saved_tokens").alias("all_saved"))
    totals = totals.crossJoin(F.broadcast(sums)).select(  # sums is one row
        "name", F.when(F.col("depth") == 0, F.coalesce("all_leaves", "n_leaves")).otherwise(F.col("n_leaves")).alias("n_leaves"),
        F.when(F.col("depth") == 0, F.coalesce("all_saved", "saved_tokens")).otherwise(F.col("saved_tokens")).alias("saved_tokens"))

    digests = (ends.repartitionByRange("name", "conv_id").sortWithinPartitions("name", "conv_id")
               .mapInPandas(_joined, "name binary, first long, ids string")
               .repartition("name").sortWithinPartitions("name", "first").mapInPandas(_hashed, "name binary, ends_sha256 string"))
    parents = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(parents, "parent", "left").join(totals, "name").join(digests, "name", "left")
            .select("conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256")))
