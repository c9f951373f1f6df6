"""A Merkle manifest: one digest that vouches for a whole dataset, and a proof for each row.

Rows are leaves of one tree per group; the trees' roots are the leaves of a last tree. Every
node is labelled with the interval of leaf ranks it covers, so nodes find each other by
intervals alone: eight neighbours share a bucket of the next level, a node's ancestor is the
one whose interval contains its own, and its siblings cover what is left of that interval.
Whoever holds the root can check a row with the row's own digest and its siblings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxtally.operators.feed import number_rows
from voxtally.sources.storage import materialize

FANOUT = 8


def record_digest(*values: Column) -> Column:
    """SHA-256 of a record: each value as ``<UTF-8 bytes>:<value>``, null as ``-``."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


def fold_proof(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf's digest leads to with the siblings of :func:`dataset_manifest`."""
    return F.aggregate(siblings, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def proof_digest(siblings: Column) -> Column:
    """SHA-256 of all siblings' digests, from the leaf's own run up to the root's."""
    return F.sha2(F.array_join(F.transform(siblings, lambda run: F.concat(run["before"], run["after"])), ""), 256)


def _digests(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda node: node["digest"]), "")


def _siblings(nodes: Column, low: Column, high: Column) -> Column:
    """The digests of a run's nodes on either side of the interval from ``low`` to ``high``."""
    before = F.filter(nodes, lambda node: node["high"] <= low)
    after = F.filter(nodes, lambda node: node["low"] >= high)
    return F.array(F.struct(_digests(before).alias("before"), _digests(after).alias("after")))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The runs of every level, lowest first, from leaves with ``tree``, its size ``n``, ``low``, ``high``, ``digest``.

    A run holds up to ``FANOUT`` neighbours; its digest is that of the node above them. A
    tree ends at the level where one run covers all its leaves; a lone leaf is its own root.
    """
    largest = leaves.agg(F.max("n")).first()[0] or 0
    levels, nodes, span = [], leaves, 1
    while not levels or span < largest:
        above = nodes.where(F.col("n") > span) if levels else nodes
        span *= FANOUT
        members = F.struct("low", "high", "digest", *[name for name in ("row",) if name in above.columns])
        runs = above.groupBy("tree", "n", F.expr(f"low div {span}").alias("bucket")).agg(F.array_sort(F.collect_list(members)).alias("nodes"))
        digest = F.when(F.col("n") == 1, F.col("nodes")[0]["digest"]).otherwise(F.sha2(_digests(F.col("nodes")), 256))
        runs = runs.select("tree", "n", F.col("nodes")[0]["low"].alias("low"), F.element_at("nodes", -1)["high"].alias("high"), digest.alias("digest"), "nodes")
        levels.append(materialize(runs, "manifest-level"))
        nodes = levels[-1].select("tree", "n", "low", "high", "digest")
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The root of each tree: the node whose interval holds all leaves."""
    found = [runs.where("high - low = n").select("tree", "digest") for runs in levels]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def _proofs(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Every leaf's row with its siblings up to the last root.

    ``tops`` holds for each ``tree`` the columns ``siblings`` (of its root), ``subroot`` and
    ``root``. From the top down, each run joins the one run whose interval contains it; a key
    has ``FANOUT`` rows at most, however large a tree is.
    """
    parents = None
    for number in range(len(levels), 0, -1):
        runs = levels[number - 1]
        paths = runs.where("high - low = n").join(tops, "tree").select("tree", "n", "low", "high", "nodes", "siblings", "subroot", "root")
        if parents is not None:
            bucket = F.expr(f"low div {FANOUT ** (number + 1)}").alias("bucket")
            x = runs.where("high - low < n").withColumn("bucket", bucket).alias("x")
            y = parents.withColumn("bucket", bucket).alias("y")
            inner = x.join(y, F.expr("x.tree = y.tree AND x.bucket = y.bucket AND y.low <= x.low AND x.high <= y.high"))
            own = _siblings(F.col("y.nodes"), F.col("x.low"), F.col("x.high"))
            paths = paths.unionByName(inner.select("x.tree", "x.n", "x.low", "x.high", "x.nodes", F.concat(own, "y.siblings").alias("siblings"), "y.subroot", "y.root"))
        parents = paths
    leaves = parents.select("n", "nodes", F.explode("nodes").alias("node"), "siblings", "subroot", "root")
    own = _siblings(F.col("nodes"), F.col("node.low"), F.col("node.high"))
    siblings = F.when(F.col("n") == 1, F.col("siblings")).otherwise(F.concat(own, "siblings"))
    return leaves.select("node.row", F.col("node.digest").alias("leaf"), siblings.alias("siblings"), "subroot", "root")


def dataset_manifest(
    rows: DataFrame, id_column: str = "doc_id", group_column: str = "lang", value_columns: Sequence[str] | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Give every row its digest, its group's root, the dataset's root and the proof between them.

    ``value_columns`` (all by default, ``keep`` aside) go into a row's digest in their order.
    Returns the id column, the ``keep`` columns, ``leaf``, ``siblings`` (per level the digests
    ``before`` and ``after`` the row's own node), ``subroot`` and ``root``; a ``keep`` column
    of such a name comes back twice.

    Nulls count as values: null ids come first in their group, and rows without a group form
    the first group. Repeated rows are leaves of their own with equal digests. Texts of any
    length are hashed whole, in one pass, and never shuffled. An empty table has no rows.
    """
    values = [name for name in rows.columns if name not in keep] if value_columns is None else value_columns
    held = F.struct(F.col(id_column).alias("id"), *[F.col(name).alias(f"kept_{i}") for i, name in enumerate(keep)])
    records = rows.select(F.col(group_column).alias("group"), held.alias("row"), record_digest(*[F.col(name) for name in values]).alias("digest"))
    ranked = number_rows(materialize(records.select("group", "row.id", "digest", "row"), "manifest-records"), "group", "id", "digest")
    ranked = materialize(ranked, "manifest-ranks")

    # a tree is named by the place of its first leaf, so trees are in the order of their groups
    trees = ranked.groupBy("group").agg(F.min("seq").alias("tree"), F.count("*").alias("n"))
    trees = materialize(trees, "manifest-trees").withColumnRenamed("group", "tree_group")
    leaves = ranked.join(trees, F.col("group").eqNullSafe(F.col("tree_group")))
    levels = _levels(leaves.select("tree", "n", F.expr("seq - tree").alias("low"), F.expr("seq - tree + 1").alias("high"), "digest", "row"))

    tops = materialize(_tops(levels), "manifest-subroots")
    order = number_rows(tops.select("tree", "digest"), "tree")
    one_tree = order.select(F.lit(0).cast("bigint").alias("tree"), F.lit(tops.count()).cast("bigint").alias("n"), F.expr("seq - 1").alias("low"), F.col("seq").alias("high"), "digest", F.col("tree").alias("row"))
    upper = _levels(one_tree)
    none = F.array().cast("array<struct<before:string,after:string>>")
    summit = _tops(upper).select("tree", none.alias("siblings"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    above = _proofs(upper, summit).select(F.col("row").alias("tree"), "siblings", F.col("leaf").alias("subroot"), "root")

    found = _proofs(levels, materialize(above, "manifest-tops"))
    kept = [F.col(f"row.kept_{i}").alias(name) for i, name in enumerate(keep)]
    return found.select(F.col("row.id").alias(id_column), *kept, "leaf", "siblings", "subroot", "root")
