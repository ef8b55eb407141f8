"""A Merkle manifest of a dataset: one digest that vouches for every row, and proofs for single rows.

The rows of a group are the leaves of a tree in which every eight neighbours are
hashed into one node; the groups' roots form a last tree. Trees are cut into
blocks of 4,096 neighbours. A first pass reduces every block to its top node, and
the same is done with the tops until one is left. On the way back, each block
meets the nodes outside it that its proofs need: one task reduces the block,
joins the proofs and folds them. No task holds more than a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.sequence import place_in_order, running_total
from .frames import read_table, stored

FANOUT, BLOCK_LEVELS = 8, 4
BLOCK = FANOUT**BLOCK_LEVELS
RECORD = ("doc_id", "source", "lang", "n_chars", "text")
# Stands for the node itself among its neighbours.
SELF = "*"
OUTER = "tree string, block long, above array<string>, subroot string, root string"


def record_digest(*values: Column) -> Column:
    """SHA-256 of a record. Every value is preceded by its length in bytes, and null is told from empty text."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def reduced(nodes: list[str], size: int) -> list[list[str]]:
    """All levels over a block's nodes, of a tree with ``size`` nodes beside each other.

    Blocks of a larger tree climb equally high, even where a single node is left.
    """
    levels, left = [nodes], min(size, BLOCK)
    while left > 1:
        nodes = [digest("".join(nodes[i : i + FANOUT])) for i in range(0, len(nodes), FANOUT)]
        levels.append(nodes)
        left = -(-left // FANOUT)
    return levels


def neighbours(levels: list[list[str]], i: int) -> Iterator[str]:
    """The nodes hashed together with node ``i`` and those above it, level by level, with SELF in its own place."""
    for nodes in levels[:-1]:
        first = i // FANOUT * FANOUT
        yield "".join(nodes[first:i]) + SELF + "".join(nodes[i + 1 : first + FANOUT])
        i //= FANOUT


def folded(node: str, above: list[str]) -> str:
    """The root that a node leads to."""
    for level in above:
        node = digest(level.replace(SELF, node))
    return node


def _top(rows: pd.DataFrame) -> pd.DataFrame:
    rows, size = rows.sort_values("pos"), int(rows["size"].iloc[0])
    top = reduced(rows["node"].tolist(), size)[-1][0]
    return pd.DataFrame({"tree": rows["tree"].iloc[:1], "pos": rows["block"].iloc[:1], "node": top, "size": -(-size // BLOCK)})


def _blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.expr(f"pos div {BLOCK}"))


def _climbed(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """The nodes and, from level to level, the top nodes of their blocks, up to one for each tree."""
    levels = [nodes]
    while largest > 1:
        tops = _blocks(levels[-1].select("tree", "pos", "node", "size")).groupBy("tree", "block").applyInPandas(_top, "tree string, pos long, node string, size long")
        levels.append(stored(tops, "tops"))
        largest = -(-largest // BLOCK)
    return levels


def _pass_down(rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """What each node of a block hands to the block below it."""
    rows = rows.sort_values("pos")
    levels = reduced(rows["node"].tolist(), int(rows["size"].iloc[0]))
    above = list(outer["above"].iloc[0])
    return pd.DataFrame({
        "tree": rows["tree"], "block": rows["pos"], "above": [[*neighbours(levels, i), *above] for i in range(len(rows))],
        "subroot": outer["subroot"].iloc[0], "root": outer["root"].iloc[0]})


def _finish(rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Proofs of a block's leaves, and the root that each claimed leaf leads to."""
    rows = rows.sort_values("pos")
    levels = reduced(rows["node"].tolist(), int(rows["size"].iloc[0]))
    above = list(outer["above"].iloc[0])
    proofs = [[*neighbours(levels, i), *above] for i in range(len(rows))]
    return pd.DataFrame({
        "doc_id": rows["doc_id"], "leaf": rows["node"], "subroot": outer["subroot"].iloc[0], "root": outer["root"].iloc[0],
        "proof": proofs, "folded_root": [folded(c, p) for c, p in zip(rows["claimed"], proofs, strict=True)]})


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Rows with their place in their tree and the number of its rows."""
    placed = place_in_order(rows.withColumn("_one", F.lit(1)), "tree", *order)
    numbered = running_total(placed, "tree", "_one", "_place").withColumn("pos", F.col("_place") - 1).drop("_one", "_place", "_part", "_pos")
    sizes = placed.groupBy("tree").agg(F.count(F.lit(1)).alias("size"))
    return numbered.join(sizes, "tree")


def manifest(leaves: DataFrame) -> DataFrame:
    """doc_id, leaf, subroot, root, proof and folded_root of every row of leaves (doc_id, part, leaf, claimed).

    Rows of one ``part`` form a tree in the order of doc_id (equal ones by leaf;
    null is a part, and a doc_id, that comes first), and the trees' roots one more,
    in bytewise order of the parts. ``proof`` holds, for each level up to the root,
    the nodes hashed together with the row's own, whose place is marked by ``*``.
    ``folded_root`` is where the digest ``claimed`` leads with that proof: it is the
    root only if the claim is the leaf. Repeated rows are leaves of their own.
    """
    trees = F.coalesce(F.concat(F.lit("="), "part"), F.lit(""))
    nodes = stored(_numbered(leaves.select("doc_id", trees.alias("tree"), F.col("leaf").alias("node"), "claimed"), "doc_id", "node"), "leaves")
    levels = _climbed(nodes, nodes.agg(F.max("size")).first()[0] or 0)

    # The parts' roots, in order, are the nodes of one more tree.
    subroots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("part"), "node")
    subroots = stored(_numbered(subroots, "part"), "subroots")
    upper = _climbed(subroots, subroots.agg(F.max("size")).first()[0] or 0)
    none = F.array().cast("array<string>")
    outer = upper[-1].select("tree", F.lit(0).cast("long").alias("block"), none.alias("above"), F.lit(None).cast("string").alias("subroot"), F.col("node").alias("root"))
    for level in reversed(upper[:-1]):
        outer = _met(level, outer, _pass_down, OUTER)
    outer = subroots.join(outer.withColumnRenamed("block", "pos").drop("tree", "subroot"), "pos").select(
        F.col("part").alias("tree"), F.lit(0).cast("long").alias("block"), "above", F.col("node").alias("subroot"), "root")

    for level in reversed(levels[1:-1]):
        outer = _met(level, outer, _pass_down, OUTER)
    return _met(levels[0], outer, _finish, "doc_id long, leaf string, subroot string, root string, proof array<string>, folded_root string")


def _met(nodes: DataFrame, outer: DataFrame, finish, schema: str) -> DataFrame:
    """Every block of nodes together with what lies above it."""
    return _blocks(nodes).groupBy("tree", "block").cogroup(outer.groupBy("tree", "block")).applyInPandas(finish, schema)


def verified_documents(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of all documents, checked against copies of which every third has its capitals lower-cased."""
    documents = read_table(spark, root, "documents")
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = F.when(tampered, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    leaves = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").alias("part"), record_digest(*map(F.col, RECORD)).alias("leaf"),
        record_digest(*map(F.col, RECORD[:-1]), text).alias("claimed"))
    return manifest(leaves).select(
        "doc_id", "leaf", "subroot", "root",
        F.sha2(F.translate(F.array_join("proof", ""), SELF, "").cast("binary"), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
