"""Group near-duplicate documents by one-permutation MinHash and star-shaped candidate edges.

Texts with equal shingle sets collapse to one representative.  Each representative falls into 32
banded buckets.  In a bucket only edges to one centre are tested, so a bucket of n texts costs n - 1
comparisons, not n squared.  The centre is the text whose buckets are fullest, usually the original
of a family of copies.  Every edge is confirmed on the full shingle sets.  A second round finds the
links between texts that the first left apart although they share a bucket.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prepwright.llm.common import load, stored
from prepwright.llm.shingles import band_keys, shingle_set, signature, similar
from prepwright.session import cut_lineage

PERCENT = 75


def _document() -> Column:
    """Key of a document: rows with the same doc_id and text are one document, other texts under that doc_id are others."""
    return F.xxhash64("doc_id", "text").alias("document")


def _sketched(docs: DataFrame) -> DataFrame:
    """Set size, digest of the whole set and bucket keys of each document."""

    @F.pandas_udf("n_shingles long, digest binary, bands array<long>")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            shingles = shingle_set(text)
            if len(shingles):
                rows.append((len(shingles), hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(),
                             band_keys(signature(shingles))))
            else:
                rows.append((0, None, None))
        return pd.DataFrame(rows, columns=["n_shingles", "digest", "bands"])

    return docs.select("doc_id", "document", sketch.asNondeterministic()("text").alias("s")).select("doc_id", "document", "s.*")


def _confirmed(edges: DataFrame, texts: DataFrame) -> DataFrame:
    """Edges (a, b) whose full shingle sets are similar enough."""

    @F.pandas_udf("boolean")
    def alike(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for centres, others in batches:
            last, found, out = None, None, []
            for centre, other in zip(centres, others):
                if centre != last:
                    last, found = centre, shingle_set(centre)
                out.append(similar(found, shingle_set(other), PERCENT))
            yield pd.Series(out, dtype=bool)

    pairs = (edges.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
             .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a"))
    return pairs.select("a", "b", alike.asNondeterministic()("text_a", "text_b").alias("alike")).where("alike").drop("alike")


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable over links (a, b), for every id that has one: doc_id, label.

    Labels spread to neighbours and then jump to their label's own label, so the number of rounds grows with the
    logarithm of a chain's length.  Each round ends in a written table, whose size is known: estimates that multiply
    from round to round would soon take longer to work out than the labels.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("doc_id")).agg(F.min("b").alias("near"))
                    .select("doc_id", F.least("doc_id", "near").alias("label")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("doc_id", "b"), "b")
                .groupBy(F.col("a").alias("doc_id")).agg(F.min("label").alias("near")))
        spread = labels.join(near, "doc_id").select("doc_id", "label", F.least("label", "near").alias("lower"))
        jump = labels.select(F.col("doc_id").alias("lower"), F.col("label").alias("jump"))
        found = stored(spread.join(jump, "lower", "left")
                       .select("doc_id", F.least("lower", "jump").alias("label"), F.col("label").alias("old")), "labels")
        if found.where("label < old").isEmpty():
            return found.select("doc_id", "label")
        labels = found.select("doc_id", "label")


def _open_documents(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents (doc_id, label) of the buckets that still hold more than one component."""
    placed = members.join(labels, "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id"))
    spread = placed.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    return placed.join(spread.select("key"), "key").select("doc_id", "label").distinct()


def _rare_shingle_pairs(open_docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Every pair of documents (doc_id, label) that can be similar and has different labels, by prefix filtering.

    Put the shingles of all sets in one order, rare ones first.  Two sets that are similar enough then share a shingle
    among the first quarter of each, with enough shingles after it for the overlap they need.  A passage that many
    documents hold comes last, so it makes no pairs by itself.
    """

    @F.pandas_udf("array<long>")
    def shingles(found: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(t).view("int64") for t in found], dtype=object)

    sets = texts.join(open_docs, "doc_id").select("doc_id", "label", shingles.asNondeterministic()("text").alias("set"))
    rows = stored(sets.select("doc_id", "label", F.size("set").alias("size"), F.explode("set").alias("shingle")), "shingles")
    owners = rows.groupBy("shingle").agg(F.count("*").alias("owners"), F.min("label").alias("low"),
                                         F.max("label").alias("high")).where("owners > 1")
    own = Window.partitionBy("doc_id")
    # Shingles of a single document come first in the order but find no partner, so they are only counted.
    place = F.col("size") - F.count("*").over(own) + F.row_number().over(own.orderBy("owners", "shingle"))
    first = F.col("size") - F.ceil(F.col("size") * PERCENT / 100) + 1
    prefix = (rows.join(owners, "shingle").withColumn("place", place).where(F.col("place") <= first)
              .where("low < high").select("shingle", "doc_id", "label", (F.col("size") - F.col("place") + 1).alias("rest"), "size"))
    # Documents of a shingle's largest component only meet those outside it, so a family of copies makes no pairs by itself.
    main = (prefix.groupBy("shingle", "label").agg(F.count("*").alias("n")).groupBy("shingle")
            .agg(F.max(F.struct("n", "label"))["label"].alias("main"), F.count("*").alias("labels")).where("labels > 1").drop("labels"))
    prefix = cut_lineage(prefix.join(main, "shingle"))
    left, right = prefix.where("label <> main").alias("l"), prefix.alias("r")
    needed = F.col("l.size") + F.col("r.size")
    once = (F.col("r.label") == F.col("r.main")) | (F.col("l.doc_id") < F.col("r.doc_id"))
    return left.join(right, "shingle").where(
        once & (F.col("l.label") != F.col("r.label")) & ((100 + PERCENT) * F.least("l.rest", "r.rest") >= PERCENT * needed)
    ).select(F.least("l.doc_id", "r.doc_id").alias("a"), F.greatest("l.doc_id", "r.doc_id").alias("b")).distinct()


def _first(doc_id: str, document: str) -> Column:
    """The document with the smallest doc_id; those without one come last."""
    return F.min(F.struct(F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("doc_id"), F.col(document).alias("document")))


def _grouped(docs: DataFrame) -> DataFrame:
    """The columns of near_duplicate_groups and the document key of every row."""
    docs = docs.select("doc_id", "text", _document())
    sketches = stored(_sketched(docs), "sketches")
    classes = cut_lineage(sketches.where("n_shingles > 0").groupBy("digest").agg(
        _first("doc_id", "document").alias("first"), F.count("*").alias("copies"))
        .select("digest", "copies", F.col("first.doc_id").alias("class_id"), F.col("first.document").alias("node")))

    # Links are between document keys, which stand in the column doc_id until the groups are known.
    single = sketches.join(classes.select(F.col("node").alias("document")), "document", "left_semi")
    banded = single.dropDuplicates(["document"]).select(F.col("document").alias("doc_id"), F.explode("bands").alias("key"))
    shared = banded.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = cut_lineage(banded.join(shared, "key"))
    weights = members.groupBy("doc_id").agg(F.sum("n").alias("weight"))
    members = cut_lineage(members.join(weights, "doc_id"))
    centres = cut_lineage(members.groupBy("key").agg(
        F.max_by("doc_id", F.struct("weight", "doc_id")).alias("centre")))
    edges = (members.join(centres, "key").where("doc_id <> centre")
             .select(F.col("centre").alias("a"), F.col("doc_id").alias("b")).distinct())

    texts = stored(docs.select(F.col("document").alias("doc_id"), "text").join(weights.select("doc_id"), "doc_id", "left_semi")
                   .dropDuplicates(["doc_id"]), "candidates")
    links = cut_lineage(_confirmed(edges, texts))
    labels = connected_components(links)
    more = cut_lineage(_confirmed(_rare_shingle_pairs(_open_documents(members, labels), texts), texts))
    if not more.isEmpty():
        labels = connected_components(links.union(more))

    linked = classes.join(labels.withColumnRenamed("doc_id", "node"), "node").select("node", "class_id", "label")
    firsts = linked.groupBy("label").agg(_first("class_id", "node").alias("first"))
    linked = linked.join(firsts, "label").select("node", "first")
    found = sketches.select("doc_id", "document", "n_shingles", "digest").join(
        classes.where("copies > 1").select("digest", "class_id", "node"), "digest", "left")
    found = found.withColumn("class_id", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("class_id")))
    found = found.withColumn("node", F.coalesce("node", "document")).join(linked, "node", "left")
    component = F.when(F.col("first").isNull(), F.col("class_id")).otherwise(F.col("first.doc_id"))
    return found.select("doc_id", "document", "n_shingles", component.alias("component_id"),
                        (F.col("document") == F.coalesce("first.document", "node")).alias("kept"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group documents (doc_id, text) that share at least 75% of their distinct five-word shingles.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over links) and kept (whether that is
    the row's own doc_id).  Null and blank texts have no shingles and stay alone.  Rows that repeat a doc_id and its
    text are one document and share one fate; different texts under one doc_id are different documents.
    """
    return _grouped(docs).drop("document").withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group, with its columns unchanged: one with the smallest doc_id."""
    found = cut_lineage(_grouped(docs).where("n_shingles > 0").groupBy("document", "kept").agg(F.count("*").alias("copies"))
                        .where("NOT kept OR copies > 1"))
    rows = docs.select(F.struct("*").alias("row"), _document())
    left = rows.join(found, "document", "left_anti")
    repeated = found.where("kept")
    if not repeated.isEmpty():
        left = left.union(rows.join(repeated, "document", "left_semi").dropDuplicates(["document"]))
    return left.select("row.*")


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(load(spark, folder, "documents"))
