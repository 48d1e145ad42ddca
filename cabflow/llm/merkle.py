"""A manifest of documents as a Merkle tree, with an inclusion proof for each document.

Every document is a leaf: a digest of all its columns. The leaves of a language
form a tree in the order of their ``doc_id``, each node digesting up to eight
nodes below it, and the roots of the languages form one more tree above. Who
keeps only the root can tell from a document and its proof whether the document
is the one the manifest was made of.

The trees grow level by level, one aggregation each over an eighth of the rows.
Proofs come from pointer jumping: every node starts with the siblings beside it
and points to the node above. A self-join then appends to each node what the
node it points to holds, and takes over that node's pointer. This doubles the
distance each time, so a few joins bring every node to the root. The up to
eight leaves of a run share all that lies above them, so they travel as one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.texts import numbered, stored

RUN = 8
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def _no_siblings() -> Column:
    return F.array().cast("array<struct<before:binary,after:binary>>")


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def _digest(*parts: Column) -> Column:
    return F.unhex(F.sha2(F.concat(*parts), 256))


def leaf(columns: dict[str, Column] | None = None) -> Column:
    """Digest of one document: for each column ``-`` if null, else its length in bytes, ``:`` and its value.

    ``columns`` puts other expressions in the place of some of :data:`LEAF_COLUMNS`.
    """
    values = [(columns or {}).get(c, F.col(c)).cast("string") for c in LEAF_COLUMNS]
    return _digest(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values))


def folded(digest: Column, siblings: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(
        siblings, digest, lambda below, level: _digest(_hex(level["before"]), _hex(below), _hex(level["after"]))
    )


def _runs(nodes: DataFrame, tree: Column, level: Column, *more: Column) -> DataFrame:
    """The level above: up to eight neighbours become one node that keeps them as ``children``.

    A node on its own in its tree is already the root, and stays as it is.
    """
    child = F.struct("place", "digest", *more)
    runs = nodes.groupBy(tree.alias("tree"), F.floor(F.col("place") / RUN).alias("above")).agg(
        F.array_sort(F.collect_list(child)).alias("children"), F.first("size").alias("below")
    )
    joined = F.array_join(F.transform("children", lambda c: _hex(c["digest"])), "")
    return runs.select(
        F.struct("tree", level.alias("level"), F.col("above").alias("place")).alias("node"),
        "tree", F.col("above").alias("place"), F.ceil(F.col("below") / RUN).alias("size"),
        F.when(F.col("below") == 1, F.col("children")[0]["digest"]).otherwise(_digest(joined)).alias("digest"),
        "below", "children",
    )


def _grown(nodes: DataFrame, level: int, name: str) -> list[DataFrame]:
    """All levels above ``nodes`` until every tree has one node."""
    levels = []
    while not (waiting := nodes.where("size > 1")).isEmpty():
        level += 1
        nodes = stored(_runs(waiting, F.col("tree"), F.lit(level), F.col("node")), f"{name}-{level}")
        levels.append(nodes)
    return levels


def _siblings(children: Column, at: Column) -> Column:
    """Digests before and after one of the children of a run."""
    digests = F.transform(children, lambda c: c["digest"])

    def joined(part: Column) -> Column:
        return F.aggregate(part, F.lit(b""), lambda a, b: F.concat(a, b))

    return F.struct(
        joined(F.slice(digests, 1, at)).alias("before"), joined(F.slice(digests, at + 2, RUN)).alias("after")
    )


def _paths(levels: list[DataFrame], height: int) -> DataFrame:
    """(node, path): the siblings from every node up to the root, by pointer jumping."""
    held = [
        level.select(F.col("node").alias("up"), "children", F.posexplode("children").alias("at", "child")).select(
            F.col("child.node").alias("node"), "up", F.array(_siblings(F.col("children"), F.col("at"))).alias("path")
        )
        for level in levels
    ]
    nodes = stored(reduce(DataFrame.unionByName, held), "manifest-siblings")
    reach = 1
    while reach < height:
        further = nodes.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("path").alias("rest"))
        nodes = stored(
            nodes.join(further, "up", "left").select(
                "node", F.col("next").alias("up"), F.concat("path", F.coalesce("rest", _no_siblings())).alias("path")
            ),
            f"manifest-paths-{2 * reach}",
        )
        reach *= 2
    return nodes.select("node", "path")


def manifest(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """(doc_id, leaf, subroot, root, siblings, received): digests are binary, one row per document.

    ``siblings`` lists the digests before and after the path of the document
    for each level, from its own run up to the root; :func:`folded` leads from
    the leaf to the root. ``received`` is the digest of the document as it came
    back from elsewhere (an expression over ``docs``, by default its own leaf).
    Nulls count as values of their own, a null language comes first, and rows
    that repeat are leaves of their own. Further columns are ignored. An empty
    table gives an empty manifest.
    """
    own = leaf()
    digests = docs.select("lang", "doc_id", own.alias("digest"), (own if received is None else received).alias("received"))
    leaves = numbered(stored(digests, "manifest-digests"), ["lang", "doc_id", "digest"], "manifest-leaves", "place")
    first = leaves.groupBy("lang").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
    trees = numbered(first, ["first"], "manifest-trees", "tree")
    count = trees.count()
    in_trees = leaves.withColumnRenamed("lang", "own_lang").join(trees, F.col("own_lang").eqNullSafe(F.col("lang")))
    places = in_trees.withColumn("place", F.col("place") - F.col("first"))
    runs = stored(
        _runs(places, F.col("tree"), F.lit(1), F.col("doc_id"), F.col("received")), "manifest-runs"
    )
    lower = _grown(runs, 1, "manifest-level")
    tops = [level.where("size = 1") for level in [runs, *lower]]
    kept = ["node", F.col("tree").alias("place"), "digest"]
    subroots = reduce(DataFrame.unionByName, [top.select(*kept) for top in tops])
    upper = _grown(
        subroots.withColumns({"tree": F.lit(-1).cast("bigint"), "size": F.lit(count).cast("bigint")}), 0, "manifest-top"
    )
    path, root = _no_siblings(), F.col("subroot")
    proved = runs.join(subroots.select(F.col("place").alias("tree"), F.col("digest").alias("subroot")), "tree")
    if lower or upper:
        proved = proved.join(_paths([*lower, *upper], len(lower) + len(upper)), "node", "left")
        path = F.coalesce("path", _no_siblings())
    if upper:
        root = F.lit(upper[-1].first()["digest"])
    alone = F.col("below") == 1
    each = proved.select("*", path.alias("above"), F.posexplode("children").alias("at", "doc"))
    beside = F.when(alone, _no_siblings()).otherwise(F.array(_siblings(F.col("children"), F.col("at"))))
    return each.select(
        "doc.doc_id", F.col("doc.digest").alias("leaf"), "subroot", root.alias("root"),
        F.concat(beside, "above").alias("siblings"), "doc.received",
    )


def verified(proofs: DataFrame) -> DataFrame:
    """Which documents are still what the manifest says, with all digests as hexadecimal text.

    ``folded_root`` is the root that the received document and its proof lead to.
    """
    siblings = F.array_join(F.transform("siblings", lambda s: _hex(F.concat(s["before"], s["after"]))), "")
    root = folded(F.col("received"), F.col("siblings"))
    return proofs.select(
        "doc_id", *(_hex(F.col(c)).alias(c) for c in ("leaf", "subroot", "root")),
        F.sha2(siblings, 256).alias("proof_sha256"), _hex(root).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
