"""The Merkle manifest against one built node by node."""

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from souk.llm import manifest


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """The root, and each leaf's neighbours from level to level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            run = nodes[i // 8 * 8 : i // 8 * 8 + 8]
            proofs[leaf] += [n for j, n in enumerate(run) if j != i % 8]
        nodes, at = [_hash(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)], [i // 8 for i in at]
    return nodes[0], proofs


def _leaf(row):
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


# Made-up rows: one language needs more than one block, one has a single row, and values are missing.
ROWS = [(3 * i, "hub", "en", i, f"Text {i} É") for i in range(4200)] + [(3 * i + 1, None, None, None, None) for i in range(9)] + [
    (2, "", "é", 0, ""), (5, "hub", "de", 1, "A"), (8, "hub", "de", 1, "a"), (11, "hub", "", 1, "Ab")]


@pytest.mark.parametrize("rows", [ROWS, ROWS[:1], []], ids=["blocks", "one row", "no row"])
def test_manifest_equals_one_built_node_by_node(spark, scratch, rows):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    spark.createDataFrame(rows, schema).withColumn("root", F.lit(1)).repartition(5).write.parquet(f"{scratch}/documents.parquet")
    parts = {}
    for row in sorted(rows):
        parts.setdefault(row[2], []).append(row)
    order = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = {p: _tree([_leaf(r) for r in parts[p]]) for p in order}
    root, upper = _tree([trees[p][0] for p in order]) if rows else (None, [])
    expected = {}
    for part, above in zip(order, upper, strict=True):
        for row, proof in zip(parts[part], trees[part][1], strict=True):
            changed = zlib.crc32(str(row[0]).encode()) % 3 == 0 and row[4] and row[4] != row[4].replace("T", "t").replace("A", "a")
            expected[row[0]] = (_leaf(row), trees[part][0], root, _hash(*proof, *above), not changed)
    got = {r["doc_id"]: r for r in manifest.verified_documents(spark, scratch).collect()}
    assert {i: (r["leaf"], r["subroot"], r["root"], r["proof_sha256"], r["verified"]) for i, r in got.items()} == expected
    assert all((r["folded_root"] == r["root"]) == r["verified"] for r in got.values())


def test_repeated_rows_are_leaves_of_their_own(spark):
    leaves = spark.createDataFrame([(1, None, _hash("a"), _hash("a"))] * 3 + [(None, None, _hash("b"), _hash("c"))], "doc_id long, part string, leaf string, claimed string")
    rows = manifest.manifest(leaves).collect()
    assert {r["root"] for r in rows} == {_hash(_hash("b"), *[_hash("a")] * 3)}
    assert [r["folded_root"] == r["root"] for r in sorted(rows, key=lambda r: r["doc_id"] or 0)] == [False, True, True, True]
