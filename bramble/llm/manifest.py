"""A Merkle manifest of a dataset: one root digest, and a proof for every row that it belongs to the dataset.

A row's leaf is the digest of its columns.  Per group, such as a source, the
leaves in key order are hashed in runs of ``FANOUT`` until one node is left, the
group's subroot; the subroots in group order are hashed likewise to the root.

Each level of the trees is one aggregation.  It spreads the children of a parent
into a column per slot: all columns joined are what the parent hashes, and all
columns but a child's own are that child's siblings.  A row's proof is its
siblings on every level up to the root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bramble.operators.ranking import global_row_number
from bramble.session import stored

FANOUT = 16
_SLOTS = [f"slot_{i}" for i in range(FANOUT)]


def leaf_digest(*values: Column) -> Column:
    """SHA-256 in hex of the values in order: ``-`` for null, else the UTF-8 byte count, a colon and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The parents on each level above ``nodes``, and the ``digest`` that is left of each ``tree``.

    ``nodes`` has ``tree``, ``place`` (from 0), ``digest`` and ``n``, the nodes
    of the tree on this level.  Parents have the same columns and their slots.
    """
    levels, roots = [], []
    while True:
        roots.append(nodes.where("n = 1").select("tree", "digest"))
        open_ = nodes.where("n > 1")
        if open_.isEmpty():
            return levels, reduce(DataFrame.unionByName, roots)
        slots = [F.max(F.when(F.col("place") % FANOUT == i, F.col("digest"))).alias(name) for i, name in enumerate(_SLOTS)]
        parents = open_.groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place")).agg(
            F.ceil(F.first("n") / FANOUT).alias("n"), *slots)
        nodes = stored(parents.withColumn("digest", F.sha2(F.concat_ws("", *_SLOTS), 256)), "manifest-level")
        levels.append(nodes)


def descend(nodes: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``nodes`` with the other columns of ``tops`` (one row per ``tree``) and ``path`` grown by their siblings.

    ``path`` lists, from the node up, the joined digests ``before`` and
    ``after`` it in its run.
    """
    extra = [c for c in tops.columns if c not in ("tree", "path")]
    below = None
    for children in (*reversed(levels), nodes):
        found = children.where("n = 1").join(tops, "tree")
        if below is not None:
            slot = F.col("place") % FANOUT
            siblings = F.struct(*(F.concat_ws("", *(F.when(side(i), F.col(f"above.{name}")) for i, name in enumerate(_SLOTS))).alias(part)
                                  for part, side in (("before", lambda i: slot > i), ("after", lambda i: slot < i))))
            above = below.select("tree", F.col("place").alias("parent"), F.struct(*_SLOTS, "path", *extra).alias("above"))
            inner = children.where("n > 1").withColumn("parent", F.floor(F.col("place") / FANOUT)).join(above, ["tree", "parent"])
            found = found.select(*children.columns, *extra, "path").unionByName(inner.select(
                *children.columns, *(f"above.{c}" for c in extra), F.concat(F.array(siblings), "above.path").alias("path")))
        below = found
    return below


def prove(rows: DataFrame, group: str, key: str, leaf: str) -> DataFrame:
    """``rows`` with the ``subroot`` of their group, the ``root`` of all, and the ``path`` between their ``leaf`` and the root.

    Leaves are in the order of ``key``, then of ``leaf``, and groups in the
    order of ``group``, null first in both; repeated rows are leaves of their
    own.  Columns named like a result are replaced.  Without rows there is no
    root and the result is empty.
    """
    keep = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    leaves = rows.select(F.struct(*keep).alias("kept"), F.col(group).alias("group"), F.col(key).alias("key"), F.col(leaf).alias("digest"))
    numbered = global_row_number(leaves, ["group", "key", "digest"], "number", 0)
    groups = numbered.groupBy("group").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("n"))
    trees = stored(global_row_number(groups, ["first"], "tree", 0), "manifest-groups")
    nodes = stored(numbered.join(trees, numbered["group"].eqNullSafe(trees["group"])).select(
        "tree", (F.col("number") - F.col("first")).alias("place"), "digest", "n", "kept"), "manifest-leaves")

    levels, subroots = grow(nodes.drop("kept"))
    upper = stored(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), "digest",
                                   F.lit(trees.count()).alias("n")), "manifest-subroots")
    upper_levels, root = grow(upper)
    top = root.select("tree", F.col("digest").alias("root"), F.array().cast("array<struct<before: string, after: string>>").alias("path"))
    tops = stored(descend(upper, upper_levels, top).select(
        F.col("place").alias("tree"), F.col("digest").alias("subroot"), "root", "path"), "manifest-tops")
    return descend(nodes, levels, tops).select(*(F.col("kept")[c].alias(c) for c in keep), "subroot", "root", "path")


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings give: that of the dataset only if the leaf is unchanged."""
    return F.aggregate(path, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 in hex of all siblings, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.concat(run["before"], run["after"])), ""), 256)
