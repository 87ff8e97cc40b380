"""A Merkle manifest of a dataset: one root digest vouches for every row, and short proofs for single rows.

Rows are leaves. The leaves of each part (for example a language) are ordered by id; runs of
FANOUT neighbours are hashed into a parent until one subroot is left, and the subroots are
hashed up to the root in the same way. Each parent is kept as a record from its digest to its
children's digests, one table for each height.

Proofs are found from the root downwards: a node's record is looked up by digest, each child
is one more digit of its leaves' ranks, and the children that were not taken are noted. Read
from the leaf upwards these notes are the proof. All leaves below a node share its lookup, so
a descent for all leaves reads each record once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventkeel.llm.tables import stored
from eventkeel.operators.ordering import position_within_groups

FANOUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the parts' UTF-8 bytes, one after another."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(values: list[Column]) -> Column:
    """A row's leaf digest: each value as its byte count, a colon and the value, ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts])


@dataclass(frozen=True)
class Manifest:
    """Stored tables of one dataset's hash tree.

    ``leaves``: ``id``, ``leaf``, carried columns, ``tree`` (number of the part) and ``rank`` in it.
    ``parts``: ``part``, ``tree``, ``subroot`` and ``height``. ``part_records`` and ``top_records``:
    for each height from 1, a table from ``digest`` to ``children``. ``root`` is null without rows.
    """

    leaves: DataFrame
    parts: DataFrame
    part_records: list[DataFrame]
    top_records: list[DataFrame]
    root: str | None


def _grow(nodes: DataFrame, largest: int) -> tuple[DataFrame, list[DataFrame]]:
    """Hash each tree's nodes (``tree``, ``place``, ``size``, ``digest``) up to one; returns the tops and the records by height."""
    tops = nodes.where("size = 1").select("tree", "digest", F.lit(0).alias("height"))
    records = []
    while largest > 1:
        run = F.array_sort(F.collect_list(F.struct("place", "digest")))
        parents = nodes.where("size > 1").groupBy(
            "tree", F.floor(F.col("place") / FANOUT).alias("place"), F.ceil(F.col("size") / FANOUT).alias("size")
        ).agg(run["digest"].alias("children"))
        nodes = stored(parents.withColumn("digest", digest(F.array_join("children", ""))), "manifest-records")
        records.append(nodes.select("digest", "children"))
        tops = tops.union(nodes.where("size = 1").select("tree", "digest", F.lit(len(records)).alias("height")))
        largest = -(-largest // FANOUT)
    return tops, records


def build_manifest(docs: DataFrame, id_col: str = "doc_id", part_col: str = "lang", fields: tuple[str, ...] = FIELDS,
                   carry: dict[str, Column] | None = None) -> Manifest:
    """Hash the rows of ``docs`` into a manifest.

    ``fields`` enter a row's digest in this order; other columns are not read. A null part is a
    part of its own and comes first. Rows that repeat an id, or have none, are leaves of their
    own, ordered by digest. Texts of any length count whole. ``carry`` names small extra columns
    to keep with the leaves. An empty table gives no leaves and no root.
    """
    spark, extra = docs.sparkSession, carry or {}
    leaves = stored(docs.select(
        F.col(id_col).alias("id"), F.col(part_col).cast("string").alias("part"), row_digest([F.col(f) for f in fields]).alias("leaf"),
        *[column.alias(name) for name, column in extra.items()]), "manifest-leaves")
    sizes = leaves.groupBy("part").agg(F.count(F.lit(1)).alias("size")).withColumn("all", F.lit(0))
    parts = stored(position_within_groups(spark, sizes, ["all"], [F.col("part")], "tree").drop("all"), "manifest-parts")
    count, largest = parts.agg(F.count(F.lit(1)), F.max("size")).first()

    ranked = position_within_groups(spark, leaves, ["part"], [F.col("id"), F.col("leaf")], "rank")
    tree_of = parts.select(F.col("part").alias("_part"), "tree", "size")
    leaves = stored(ranked.join(tree_of, F.col("part").eqNullSafe(F.col("_part"))).select(
        "id", "leaf", *extra, "tree", (F.col("rank") - 1).alias("rank"), "size"), "manifest-leaves")

    tops, part_records = _grow(leaves.select("tree", F.col("rank").alias("place"), "size", F.col("leaf").alias("digest")), largest or 0)
    parts = stored(parts.join(tops.withColumnRenamed("digest", "subroot"), "tree").select("part", "tree", "subroot", "height"), "manifest-parts")
    subroots = parts.select(F.lit(0).alias("tree"), (F.col("tree") - 1).alias("place"), F.lit(count).cast("bigint").alias("size"), F.col("subroot").alias("digest"))
    top, top_records = _grow(subroots, count)
    found = top.first()
    return Manifest(leaves.drop("size"), parts, part_records, top_records, found["digest"] if found else None)


def _siblings(place: Column) -> Column:
    """The run's children before and after the one at ``place``, as concatenated digests."""
    return F.struct(F.array_join(F.slice("children", F.lit(1), place), "").alias("left"),
                    F.array_join(F.slice("children", place + 2, F.lit(FANOUT)), "").alias("right"))


def _descend(nodes: DataFrame, records: DataFrame) -> DataFrame:
    """From nodes (``place``, ``digest``, ``path``, others) to their children, with the siblings of each added to its path."""
    others = [c for c in nodes.columns if c not in ("place", "digest", "path")]
    opened = nodes.join(records.dropDuplicates(["digest"]), "digest")
    digits = opened.select(*others, "place", "path", "children", F.posexplode("children").alias("digit", "child"))
    return digits.select(*others, (F.col("place") * FANOUT + F.col("digit")).alias("place"), F.col("child").alias("digest"),
                         F.concat("path", F.array(_siblings(F.col("digit")))).alias("path"))


def prove(manifest: Manifest) -> DataFrame:
    """The proof of every leaf: the leaves' columns, ``subroot`` and ``path``.

    ``path`` lists, from the leaf's own run up to the root's, the digests to its left and right.
    """
    spark = manifest.leaves.sparkSession
    empty = "array<struct<left:string,right:string>>"
    nodes = spark.createDataFrame([(0, manifest.root)] if manifest.root else [], "place bigint, digest string").withColumn("path", F.array().cast(empty))
    for records in reversed(manifest.top_records):
        nodes = _descend(nodes, records)
    trees = manifest.parts.select("tree", "subroot", "height").join(
        nodes.select((F.col("place") + 1).alias("tree"), "path"), "tree")
    start = stored(trees.select("tree", "subroot", "height", F.lit(0).cast("bigint").alias("place"), F.col("subroot").alias("digest"), "path"), "manifest-paths")

    def roots(height: int) -> DataFrame:
        return start.where(F.col("height") == height).drop("height")

    at = None
    for height in range(len(manifest.part_records), 0, -1):
        at = roots(height) if at is None else at.unionByName(roots(height))
        if height > 1:
            at = stored(_descend(at, manifest.part_records[height - 1]), "manifest-paths")
    leaves = manifest.leaves
    # A part of one row is its own subroot: nothing to descend.
    alone = leaves.join(roots(0).select("tree", "subroot", "path"), "tree").select(*leaves.columns, "subroot", F.reverse("path").alias("path"))
    if at is None:
        return alone
    runs = at.join(manifest.part_records[0].dropDuplicates(["digest"]), "digest").select("tree", "subroot", F.col("place").alias("run"), "path", "children")
    digit = (F.col("rank") % FANOUT).cast("int")
    below = leaves.withColumn("run", F.floor(F.col("rank") / FANOUT)).join(runs, ["tree", "run"])
    return below.select(*leaves.columns, "subroot", F.reverse(F.concat("path", F.array(_siblings(digit)))).alias("path")).union(alone)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf digest and its proof; it equals the manifest's root only for the true leaf."""
    return F.aggregate(path, leaf, lambda node, level: digest(level["left"], node, level["right"]))


def path_digest(path: Column) -> Column:
    """One digest of all sibling digests of a proof."""
    return digest(F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), ""))
