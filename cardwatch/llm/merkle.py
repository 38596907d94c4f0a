"""A Merkle manifest of a dataset, with a proof for every row.

Rows become leaves, and every eight neighbours of one group (a language,
say) become a node, until one is left; the groups' last nodes are joined
likewise into the root.  Whoever holds the root can check a single row with
the digests of its siblings on the way up.

Those siblings are gathered by pointer jumping: every node first holds those
beside it and points to its parent.  Joining the nodes with themselves puts
the segment of the node pointed to behind each one's own and doubles the
distance of its pointer, so a tree of any size takes a few joins.  Leaves
travel in their lowest node until its path is whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.storing import stored

FANOUT = 8
#: Most nodes sent to every executor; they are counted before.
BROADCAST_NODES = 4096
_TOP = "top"
_STEP = "array<struct<before:string,after:string>>"


def digest(*values: Column) -> Column:
    """Lower-case hex SHA-256 of texts one after another."""
    return F.sha2(F.concat(*values), 256)


def row_digest(*columns: str) -> Column:
    """Digest of a row's values: each as its byte count, a colon and its text, ``-`` for NULL."""
    texts = [F.col(f"`{c}`").cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(proof, leaf, lambda below, step: digest(step["before"], below, step["after"]))


def _numbered(rows: DataFrame, tree: str, *order: Column | str) -> DataFrame:
    """``rows`` with ``pos``, their place from 0 in each ``tree``, and ``n``, the tree's number of rows.

    The rows are sorted across partitions and stored with their place in
    their partition; adding the sizes of the partitions before gives the
    place in the tree, so no task sees a whole tree.
    """
    keys = [F.col(tree), *order]
    laid = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id()), "manifest")
    laid = laid.withColumn("_part", F.shiftright("_at", 33))
    earlier = Window.partitionBy(tree).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (laid.groupBy(tree, "_part").agg(F.count(F.lit(1)).alias("_size"), F.min("_at").alias("_first"))
                 .withColumn("_before", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
                 .withColumn("n", F.sum("_size").over(Window.partitionBy(tree))).drop("_size"))
    return (laid.join(sizes, [tree, "_part"]).withColumn("pos", F.col("_before") + F.col("_at") - F.col("_first"))
                .drop("_at", "_part", "_first", "_before"))


def _runs(nodes: DataFrame, level: int, fanout: int, *kept: str) -> DataFrame:
    """Every ``fanout`` neighbours of a tree as one node with its ``children``; a lone node keeps its digest."""
    up = F.struct(F.col("tree"), F.lit(level).alias("level"), F.floor(F.col("pos") / fanout).alias("pos"))
    runs = nodes.groupBy(up.alias("node"), F.ceil(F.col("n") / fanout).alias("n"), (F.col("n") == 1).alias("lone")) \
        .agg(F.sort_array(F.collect_list(F.struct("pos", "digest", *kept))).alias("children"))
    joined = digest(F.array_join("children.digest", ""))
    return runs.withColumn("digest", F.when(F.col("lone"), F.col("children")[0]["digest"]).otherwise(joined))


def _beside(children: Column, child: Column) -> Column:
    """The digests before and after a child."""
    def side(chosen) -> Column:
        return F.array_join(F.transform(F.filter(children, chosen), lambda c: c["digest"]), "")
    return F.struct(side(lambda c: c["pos"] < child["pos"]).alias("before"), side(lambda c: c["pos"] > child["pos"]).alias("after"))


def _climb(nodes: DataFrame, level: int, most: int, fanout: int) -> tuple[list[DataFrame], list[DataFrame], int]:
    """Joins ``nodes`` (``node``, ``tree``, ``pos``, ``n``, ``digest``) until each tree has one left.

    Returns the links from nodes to their parents, the last nodes of the
    trees, and the level reached; ``most`` is the size of the largest tree.
    """
    nodes = nodes.select("node", "tree", "pos", "n", "digest")
    links, last = [], [nodes.where("n = 1")]
    while most > 1:
        level, most = level + 1, -(-most // fanout)
        runs = stored(_runs(nodes.where("n > 1"), level, fanout, "node"), "manifest")
        child = runs.select(F.col("node").alias("up"), "children", F.explode("children").alias("child"))
        links.append(child.select("child.node", "up", F.array(_beside(F.col("children"), F.col("child"))).alias("path"),
                                  F.when(F.col("child.node.tree") != F.col("up.tree"), F.col("child.digest")).alias("subroot")))
        nodes = runs.select("node", "node.tree", "node.pos", "n", "digest")
        last.append(nodes.where("n = 1"))
    return links, last, level


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def _jump(links: DataFrame, depth: int) -> DataFrame:
    """``links`` with every path extended to the root, which lies at most ``depth`` steps up."""
    reach = 1
    while reach < depth:
        # A pointer that spans ``reach`` steps leads to a node above that level.
        above = links.where(F.col("node.level") > reach).select(
            F.col("node").alias("_node"), F.col("up").alias("_up"), F.col("path").alias("_path"), F.col("subroot").alias("_subroot"))
        if above.count() <= BROADCAST_NODES:
            above = F.broadcast(above)
        links = stored(links.join(above, F.col("up") == F.col("_node"), "left").select(
            "node", F.col("_up").alias("up"), F.concat("path", F.coalesce("_path", F.array().cast(_STEP))).alias("path"),
            F.coalesce("subroot", "_subroot").alias("subroot")), "manifest")
        reach *= 2
    return links


def prove(rows: DataFrame, group_col: str, order_cols: list[str], leaf_col: str = "leaf", fanout: int = FANOUT) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof`` of the tree over their leaves.

    Each group's leaves ascend by ``order_cols``, then by themselves, so
    repeated rows have a place each; groups ascend by name, NULL first.
    ``proof`` lists, from the leaf up, the digests before and after the node
    on each level, joined to texts.  An empty table gives no rows.  Existing
    columns of these names are replaced.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group_col}`").cast("string")), F.lit(""))
    given = rows.select(tree.alias("tree"), F.col(f"`{leaf_col}`").alias("digest"), F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"))
    leaves = _numbered(stored(given, "manifest"), "tree", *[F.col("row")[c] for c in order_cols], "digest")
    lowest = stored(_runs(leaves, 1, fanout, "row"), "manifest")
    nodes = lowest.select("node", "node.tree", "node.pos", "n", "digest")
    most = nodes.agg(F.max("n")).first()[0]
    if most is None:
        return rows.select(*[F.col(f"`{c}`") for c in kept], F.lit("").alias("subroot"), F.lit("").alias("root"), F.array().cast(_STEP).alias("proof"))

    links, subroots, level = _climb(nodes, 1, most, fanout)
    groups = _numbered(_union(subroots).select("node", "digest", F.lit(_TOP).alias("tree"), F.col("tree").alias("name")), "tree", "name")
    top_links, roots, depth = _climb(groups, level, groups.count(), fanout)
    root = _union(roots).first()["digest"]
    links = links + top_links

    whole = F.col("children")
    own = F.array(_beside(whole, F.col("child")))
    if links:
        paths = _jump(stored(_union(links), "manifest"), depth - 1).where("node.level = 1").select("node", "path", "subroot")
        lowest = lowest.join(paths, "node", "left")
    else:
        lowest = lowest.withColumn("path", F.lit(None).cast(_STEP)).withColumn("subroot", F.lit(None).cast("string"))
    above = F.coalesce("path", F.array().cast(_STEP))
    return lowest.select("*", F.explode("children").alias("child")).select(
        "child.row.*", F.coalesce("subroot", F.lit(root)).alias("subroot"), F.lit(root).alias("root"),
        F.when(F.col("lone"), above).otherwise(F.concat(own, above)).alias("proof"))


def audit(manifest: DataFrame, present: DataFrame, columns: list[str], id_col: str = "doc_id", group_col: str = "lang") -> DataFrame:
    """Every row of ``manifest`` with its proof, and whether the row of that id in ``present`` is still the same.

    Returns the id, ``leaf`` (the digest of ``columns``), ``subroot``,
    ``root``, ``proof``, ``folded_root``, which follows from the present row
    and the proof, and ``verified``, whether it equals the root.  Both are
    NULL and false for a row that is gone or has no id.  If an id repeats in
    ``present``, the row with the lowest digest stands for it.
    """
    now = present.where(F.col(f"`{id_col}`").isNotNull()).groupBy(F.col(f"`{id_col}`").alias("id")).agg(F.min(row_digest(*columns)).alias("now"))
    leaves = manifest.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{group_col}`").alias("group"), row_digest(*columns).alias("leaf"))
    proved = prove(leaves.join(now, "id", "left"), "group", ["id"]).withColumn("folded_root", F.when(F.col("now").isNotNull(), folded_root(F.col("now"), F.col("proof"))))
    return proved.select(F.col("id").alias(id_col), "leaf", "subroot", "root", "proof", "folded_root",
                         F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))
