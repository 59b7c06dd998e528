"""Merkle manifest of a dataset: one digest for the whole, and a proof for every row.

Rows are leaves, ranked within their group.  Every node carries the interval of
leaf ranks that it covers: a leaf ``[r, r + 1)``, a parent the union of up to
``FANOUT`` neighbours.  Two nodes are parent and child when they share the
parent level's bucket and the child's interval lies in the parent's, so an
equality join per level attaches ancestors.  What is left of a parent's interval
without the child's are the child's siblings, the digests its proof needs.

No step holds more than one run of siblings or orders a group in one task: ranks
come from a range-partitioned sort and the sizes of its partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.workspace import cut_lineage

#: Neighbouring nodes that one parent covers.
FANOUT = 8
_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*texts: Column) -> Column:
    """Lowercase hex SHA-256 of the texts, one after another."""
    return F.sha2(F.concat(*texts).cast("binary"), 256)


def framed(value: Column) -> Column:
    """A value as text that no other value can imitate: its length in bytes, ``:`` and itself; ``-`` for null."""
    text = value.cast("string")
    return F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))


def _ranked(leaves: DataFrame) -> DataFrame:
    """Leaves with their interval of ranks (``lo``, ``hi``) in their tree and the tree's size ``n``.

    ``leaves`` is a stored table, as ranging it reads it twice.  A sorted row's
    place names its partition and its position there.
    """
    order = ["tree", "key", "digest"]
    placed = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = cut_lineage(placed.withColumn("place", F.monotonically_increasing_id()).withColumn("part", F.shiftright("place", 33)))
    sizes = placed.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    before = F.sum("size").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("size").over(tree).alias("n"))
    ranked = placed.join(offsets, ["tree", "part"]).withColumn("lo", F.col("place") + F.col("shift"))
    return ranked.select("tree", "lo", (F.col("lo") + 1).alias("hi"), "digest", "n", "row")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """For each level above the leaves, its nodes with their ``children``; in the last, each tree has one node.

    A tree that already came down to one node hands it on unchanged.
    """
    nodes, width, levels = _ranked(leaves), 1, []
    while True:
        width *= FANOUT
        fields = ["lo", "hi", "digest"] + (["row"] if not levels else [])
        runs = nodes.groupBy("tree", F.floor(F.col("lo") / width).alias("bucket"), "n").agg(
            F.array_sort(F.collect_list(F.struct(*fields)), lambda a, b: (a.lo - b.lo).cast("int")).alias("children")
        )
        joined = F.concat_ws("", F.transform("children", lambda c: c.digest))
        level = cut_lineage(
            runs.select(
                "tree",
                "bucket",
                F.element_at("children", 1).lo.alias("lo"),
                F.element_at("children", -1).hi.alias("hi"),
                F.when(F.col("n") == 1, F.element_at("children", 1).digest).otherwise(digest(joined)).alias("digest"),
                "n",
                "children",
            )
        )
        levels.append(level)
        nodes = level.select("tree", "lo", "hi", "digest", F.ceil(F.col("n") / FANOUT).alias("n"))
        if nodes.where("n > 1").isEmpty():
            return levels


def _descend(tops: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """The leaves below ``tops``, each with the steps of its ``path`` up to the root.

    ``tops`` has ``tree``, ``lo``, ``hi``, ``path`` and what its leaves inherit in ``above``.
    """
    nodes = tops
    for k in range(len(levels), 0, -1):
        level = levels[k - 1].select("tree", "bucket", "n", "children", F.col("lo").alias("from"), F.col("hi").alias("to"))
        nodes = nodes.withColumn("bucket", F.floor(F.col("lo") / FANOUT**k))
        inside = level.join(nodes, ["tree", "bucket"]).where("from >= lo and to <= hi")
        inside = inside.select("tree", "n", "children", "path", "above", F.explode("children").alias("own"))

        def siblings(test) -> Column:
            return F.concat_ws("", F.transform(F.filter("children", test), lambda c: c.digest))

        own = F.col("own")
        step = F.struct(siblings(lambda c: c.hi <= own.lo).alias("left"), siblings(lambda c: c.lo >= own.hi).alias("right"))
        path = F.when(F.col("n") == 1, F.col("path")).otherwise(F.concat(F.array(step), "path"))
        nodes = inside.select("tree", own.lo.alias("lo"), own.hi.alias("hi"), path.alias("path"), "above", *([own.row.alias("row")] if k == 1 else []))
    return nodes


def merkle_proofs(rows: DataFrame, group: str, key: str, leaf: str) -> DataFrame:
    """Every row with ``subroot``, ``root`` and the ``path`` that leads from its digest in ``leaf`` to the root.

    Leaves of a group ascend by ``key`` (nulls first, ties by digest).  Every
    ``FANOUT`` neighbours are hashed into a parent until one node is left, the
    group's ``subroot``; a lone leaf is one itself.  Subroots, ordered by group
    (null first, then by bytes), are hashed in the same way into ``root``.
    ``path`` lists, from the leaf upwards, the digests ``left`` and ``right`` of
    the node on the way.  An empty table has no rows and no root.
    """
    tree = F.coalesce(F.concat(F.lit("1"), F.col(group).cast("string")), F.lit("0"))
    leaves = cut_lineage(rows.select(tree.alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("digest"), F.struct("*").alias("row")))
    lower = _levels(leaves)
    tops = lower[-1].select("tree", "lo", "hi", "digest")
    upper = _levels(
        cut_lineage(tops.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", F.struct("tree", "lo", "hi", "digest").alias("row")))
    )
    steps = F.array().cast("array<struct<left:string,right:string>>")
    root = upper[-1].select("tree", "lo", "hi", steps.alias("path"), F.struct("digest").alias("above"))
    groups = _descend(root, upper).select(
        "row.tree", "row.lo", "row.hi", "path", F.struct(F.col("row.digest").alias("subroot"), F.col("above.digest").alias("root")).alias("above")
    )
    return _descend(groups, lower).select("row.*", "above.subroot", "above.root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to along a path."""
    return F.aggregate(path, leaf, lambda node, step: digest(step.left, node, step.right))


def verify_documents(docs: DataFrame, found_text: Column) -> DataFrame:
    """Manifest of ``docs``, and whether each document would still pass with the text in ``found_text``.

    Leaves cover ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``; groups
    are languages.  ``proof_sha256`` is the digest of all siblings on the way up,
    ``folded_root`` what the document as found leads to with them, and
    ``verified`` says whether that is the root.
    """
    leaves = docs.select(
        "doc_id",
        "lang",
        digest(*(framed(F.col(c)) for c in _FIELDS)).alias("leaf"),
        digest(*(framed(found_text if c == "text" else F.col(c)) for c in _FIELDS)).alias("found"),
    )
    proofs = merkle_proofs(leaves, "lang", "doc_id", "leaf")
    siblings = F.concat_ws("", F.transform("path", lambda step: F.concat(step.left, step.right)))
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", digest(siblings).alias("proof_sha256"), folded(F.col("found"), F.col("path")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
