"""A Merkle tree over a table: one root digest, and for every row a proof that it is in it.

Each group of rows (by default, each language) is a tree of its own, with the
rows as leaves in the order of their ids; the roots of the groups are in turn
the leaves of the last tree.  A node is the SHA-256 of up to 8 consecutive
nodes below it, written as concatenated hex text.

Rows are numbered inside their group and dealt into aligned blocks of 512,
which hold whole runs of 8 on three levels.  A block keeps each level as one
string of digests, 64 characters each: parents hash fixed-width pieces of it, and
what stands to the left and right of a node in its run are its siblings.  The
roots of the blocks are dealt into blocks again, so no task ever holds more
than one block, however large a group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ticketlake.operators.numbering import number_rows
from ticketlake.session import shared_folder

#: Nodes hashed together.
RUN = 8
#: Levels of a block, which so begins with RUN ** BLOCK_LEVELS nodes.
BLOCK_LEVELS = 3
BLOCK = RUN ** BLOCK_LEVELS
_WIDTH = 64
_SIBLINGS = "array<struct<before: string, after: string>>"


def row_digest(*columns: Column) -> Column:
    """The SHA-256 of a row: each value as its length in bytes, a colon and its text; ``-`` for null."""
    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(written, columns)), 256)


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that ``leaf`` and its proof lead to; a changed leaf leads elsewhere."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def proof_digest(siblings: Column) -> Column:
    """The SHA-256 of all siblings of a proof, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def _numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` (``tree, id, node`` and more) with their ``place`` in the tree, from 0, and its size ``n``."""
    return number_rows(leaves, "tree", ["id", "node"]).withColumnRenamed("group_size", "n")


def _parents(level: Column) -> Column:
    """The next level: the digest of each run of ``level``."""
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / (RUN * _WIDTH)).cast("int"))
    data = level.cast("binary")
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(data, i * (RUN * _WIDTH) + 1, F.lit(RUN * _WIDTH)), 256)), "")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of ``nodes`` (``tree, n, place, node, row``) with their ``levels`` and ``top`` node.

    A tree of one block is finished in it, with as many levels as it needs.
    """
    found = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.first("n").alias("n"), F.array_sort(F.collect_list(F.struct("place", "node", "row"))).alias("nodes"))
    found = found.withColumn("level0", F.array_join("nodes.node", ""))
    for i in range(BLOCK_LEVELS):
        done = F.col("n") <= RUN ** i
        found = found.withColumn(f"level{i + 1}", F.when(~done, _parents(F.col(f"level{i}"))))
    levels = [f"level{i}" for i in range(BLOCK_LEVELS + 1)]
    return (found.withColumn("top", F.coalesce(*reversed(levels)))
            .withColumn("levels", F.array_compact(F.array(*levels))).drop(*levels))


def _tree_blocks(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of the leaves, blocks of the tops of these, and so on up to the roots."""
    found = []
    while True:
        found.append(_blocks(nodes).checkpoint())
        if not found[-1].where(F.col("n") > BLOCK).take(1):
            return found
        nodes = found[-1].select("tree", F.ceil(F.col("n") / BLOCK).alias("n"), F.col("block").alias("place"),
                                 F.col("top").alias("node"), F.lit(None).cast("string").alias("row"))


def _siblings(levels: Column, at: Column) -> Column:
    """What stands before and after the node ``at`` (inside its block) and each node over it, in their runs."""
    def one(level: Column, height: Column) -> Column:
        node = F.shiftright(at, 0)
        for i in range(1, BLOCK_LEVELS):
            node = F.when(height == i, F.floor(at / RUN ** i).cast("int")).otherwise(node)
        place = F.pmod(node, F.lit(RUN))
        data = level.cast("binary")
        before = F.substring(data, (node - place) * _WIDTH + 1, place * _WIDTH)
        after = F.substring(data, (node + 1) * _WIDTH + 1, (RUN - 1 - place) * _WIDTH)
        return F.struct(before.cast("string").alias("before"), after.cast("string").alias("after"))
    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), one)


def _proofs(blocks: list[DataFrame], above: DataFrame) -> DataFrame:
    """``tree, place, node, row, siblings, known`` for every leaf.

    ``above`` has a row for each tree: what follows its root in every proof, and ``known``, facts to pass on.
    """
    for level in reversed(blocks):
        upper = above.select(F.col("tree").alias("of"), F.col("place").alias("block"), F.col("siblings").alias("upper"), "known")
        joined = level.join(upper, level["tree"].eqNullSafe(upper["of"]) & (level["block"] == upper["block"]))
        proved = F.transform("nodes", lambda node, i: F.struct(
            node["place"].alias("place"), node["node"].alias("node"), node["row"].alias("row"),
            F.concat(_siblings(F.col("levels"), i), F.col("upper")).alias("siblings")))
        above = joined.select("tree", "known", F.explode(proved).alias("leaf")).select("tree", "known", "leaf.*")
    return above


def prove_rows(leaves: DataFrame, tree_col: str = "lang", id_col: str = "doc_id", leaf_col: str = "leaf",
               keep: tuple[str, ...] = ()) -> DataFrame:
    """``id, leaf, subroot, root, siblings`` and the columns ``keep`` for every row of ``leaves``.

    ``leaf_col`` holds the row's digest (see ``row_digest``).  ``subroot`` is the root of the row's tree and
    ``root`` that of the whole table.  ``siblings`` is the proof: ``fold(leaf, siblings)`` gives the root.

    Trees are ordered by ``tree_col``, null first, and leaves by id, null first; rows that share an id are ordered
    by their digest, so the root depends on the rows alone and not on how they are stored.  A table without
    rows gives none.  Other columns are ignored.
    """
    shared_folder(leaves.sparkSession)
    row = F.struct(F.col(id_col).alias("id"), *[F.col(c).alias(f"kept{i}") for i, c in enumerate(keep)])
    rows = leaves.select(F.col(tree_col).alias("tree"), F.col(id_col).alias("id"), F.col(leaf_col).alias("node"), row.alias("row"))
    inner = _tree_blocks(_numbered(rows))
    subroots = inner[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("id"), F.col("top").alias("node"),
                                F.struct(F.col("tree").alias("of")).alias("row"))
    outer = _tree_blocks(_numbered(subroots))
    root = outer[-1].select("tree", F.lit(0).cast("long").alias("place"), F.array().cast(_SIBLINGS).alias("siblings"),
                            F.col("top").alias("known"))
    groups = _proofs(outer, root).select(F.col("row.of").alias("tree"), F.lit(0).cast("long").alias("place"), "siblings",
                                         F.struct(F.col("node").alias("subroot"), F.col("known").alias("root")).alias("known"))
    return _proofs(inner, groups).select(
        F.col("row.id").alias(id_col), F.col("node").alias(leaf_col), "known.subroot", "known.root", "siblings",
        *[F.col(f"row.kept{i}").alias(c) for i, c in enumerate(keep)])
