"""The manifest against a plain computation of the same trees."""

import hashlib

import pytest
from pyspark.sql import functions as F

from barwise.llm import manifest


def h(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(*values):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def grow(nodes):
    """Top digest, and for each node the digests beside its way, left and right of it."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place // 16 * 16:place // 16 * 16 + 16]
            paths[i].append(("".join(run[:place % 16]), "".join(run[place % 16 + 1:])))
        nodes, at = [h(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)], [place // 16 for place in at]
    return nodes[0], paths


def plain_proofs(rows):
    """``(doc_id, leaf, subroot, root, path)`` of rows (doc_id, source, text)."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        leaves = sorted(((r[0] is not None, r[0] or 0, leaf(*r)) for r in rows if r[1] == source))
        trees.append((leaves, *grow([x[2] for x in leaves])))
    root, above = grow([t[1] for t in trees])
    return sorted(((i if known else None, digest, top, root, path + over)
                   for (leaves, top, paths), over in zip(trees, above, strict=True)
                   for (known, i, digest), path in zip(leaves, paths, strict=True)), key=str)


def proofs(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumns(
        {"leaf": F.lit("extra"), "position": F.lit(1)}).repartition(3)
    built = manifest.build_manifest(docs, manifest.row_digest(
        F.col("doc_id"), F.col("source"), F.col("text")))
    return built.proofs()


LARGE = [(i * i - 5000 if i % 3 else i << 40, "large", f"text {i}") for i in range(700)]
ODD = [(None, "odd", "a"), (None, "odd", "b"), (7, "odd", "copy"), (7, "odd", "copy"), (7, "odd", "other"), (7, None, None),
       (-(1 << 63) + 1, "odd", ""), ((1 << 63) - 1, "odd", "é" * 50_000), (1, "", "lone"), (0, "é", "x"), (0, "z", "x"), (63, "odd", "x")]


@pytest.mark.parametrize("rows", [LARGE + ODD, ODD[:1], LARGE[:17], [(i, f"s{i}", None) for i in range(40)]])
def test_equals_a_plain_computation(spark, rows):
    found = proofs(spark, rows).withColumn("again", manifest.folded(F.col("leaf"), F.col("path"))).collect()
    assert all(r.again == r.root for r in found)
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, [tuple(p) for p in r.path]) for r in found), key=str) == plain_proofs(rows)


def test_an_altered_row_does_not_lead_to_the_root(spark):
    found = proofs(spark, LARGE[:300]).select(manifest.folded(F.sha2("leaf", 256), F.col("path")).alias("other"), "root").collect()
    assert all(r.other != r.root for r in found)


def test_empty_table(spark):
    assert proofs(spark, []).count() == 0
