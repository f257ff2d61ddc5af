"""Merkle manifest of a data set: one digest that vouches for every row and its place.

Each group of rows has a tree of its own, whose leaves stand in ascending order of id; the
groups' top digests are the leaves of one more tree. A leaf's place is looked up, not
sorted for: the ids of a group form a bitmap of 64-bit words, stored only where a bit is
set, and a directory counts the bits before each word. Rows then fill slots of their
parent node, level by level. A row is proved by the digests beside its way to the top.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.tables import kept

FAN_OUT = 16
WORD_BITS = 6
#: Each level of the directory counts the rows of up to 2^16 entries of the level below.
DIRECTORY_BITS = 16
SMALLEST = -(1 << 63)


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values in turn: ``-`` for null, else length in UTF-8 bytes, ``:`` and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def _directory(words: DataFrame, by: list[str]) -> DataFrame:
    """For each word, how many rows of its group stand before it and how many there are."""
    levels = [words.select(*by, "word", "rows")]
    for _ in range((63 - WORD_BITS) // DIRECTORY_BITS):
        levels.append(levels[-1].groupBy(*by, F.shiftright("word", DIRECTORY_BITS).alias("word")).agg(
            F.sum("rows").alias("rows")))
    top, *lower = reversed(levels)
    group = Window.partitionBy(*by)
    found = top.select(*by, "word", (F.sum("rows").over(group.orderBy("word")) - F.col("rows")).alias("before"),
                       F.sum("rows").over(group).alias("size"))
    for level in lower:
        block = Window.partitionBy(*by, "block").orderBy("word")
        inside = level.withColumn("block", F.shiftright("word", DIRECTORY_BITS)).withColumn(
            "inside", F.sum("rows").over(block) - F.col("rows"))
        found = inside.join(found.withColumnRenamed("word", "block"), [*by, "block"]).select(
            *by, "word", (F.col("before") + F.col("inside")).alias("before"), "size")
    return found


def ranked(rows: DataFrame, by: list[str], key: str) -> DataFrame:
    """Add each row's place in its group: ``before`` rows have a smaller key, ``same`` an equal one, ``size`` any.

    ``key`` is a long. Groups of any size are spread over tasks by their words.
    """
    bit = F.col(key).bitwiseAND(F.lit(63)).cast("int")
    word = F.shiftright(key, WORD_BITS)
    ids = rows.groupBy(*by, key).agg(F.count("*").alias("n"))
    words = kept(ids.groupBy(*by, word.alias("word")).agg(
        F.expr(f"bit_or(shiftleft(1L, int({key} & 63)))").alias("bits"), F.sum("n").alias("rows"),
        F.collect_list(F.when(F.col("n") > 1, F.struct(F.col(key).alias("id"), F.col("n")))).alias("repeated")), "id-bitmaps")
    index = words.drop("rows").join(_directory(words, by), [*by, "word"])
    smaller = F.bitwise_not(F.expr("shiftleft(-1L, bit)"))
    copies = F.aggregate(F.filter("repeated", lambda x: x["id"] < F.col(key)), F.lit(0).cast("long"), lambda n, x: n + x["n"] - 1)
    own = F.filter("repeated", lambda x: x["id"] == F.col(key))
    return rows.withColumns({"word": word, "bit": bit}).join(index, [*by, "word"]).select(
        *rows.columns, (F.col("before") + F.bit_count(F.col("bits").bitwiseAND(smaller)) + copies).alias("before"),
        F.coalesce(F.get(own, F.lit(0))["n"], F.lit(1)).alias("same"), "size")


def _placed(leaves: DataFrame) -> DataFrame:
    """Leaves with their ``position`` in their tree and its ``size``; equal ids go by digest, equal digests anyhow."""
    tied, by, placed = leaves.withColumns({"position": F.lit(0).cast("long"), "tree_size": F.lit(None).cast("long")}), ["tree"], None
    for key in ("id", "digest_key", "row"):
        rows = kept(ranked(tied, by, key).select(
            *leaves.columns, (F.col("position") + F.col("before")).alias("position"),
            F.coalesce("tree_size", "size").alias("tree_size"), "same"), "placed-leaves")
        settled = rows.filter("same = 1")
        placed = placed.unionByName(settled) if placed else settled
        tied, by = rows.filter("same > 1").drop("same"), [*by, key]
        if tied.isEmpty():
            break
    return placed.select("tree", "position", F.col("tree_size").alias("size"), "digest", "payload")


def _numbered(rows: DataFrame, by: str) -> DataFrame:
    """Add each row's ``position`` in ascending order of ``by`` (null first), counted from 0, and the ``size`` of all."""
    ordered = kept(rows.repartitionByRange(by).sortWithinPartitions(by).withColumn("at", F.monotonically_increasing_id()),
                   "ordered-groups")
    part = F.shiftright("at", 33)
    parts = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n"))  # one row for each task that wrote
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"),
                          F.sum("n").over(Window.partitionBy()).alias("size"))
    return ordered.withColumn("part", part).join(F.broadcast(before), "part").select(
        *rows.columns, (F.col("before") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))).alias("position"), "size")


def _grown(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Levels of nodes over ``nodes(tree, position, size, digest, payload)``, lowest first, and the top ones.

    A node holds the slots of up to 16 nodes below it. One that stands alone in its tree
    passes its digest on as it is.
    """
    levels, largest = [], nodes.agg(F.max("size")).first()[0] or 0
    while not levels or largest > 1:
        slot = F.struct((F.col("position") % FAN_OUT).cast("int").alias("key"), F.struct("digest", "payload").alias("value"))
        filled = F.map_from_entries(F.collect_list(slot))
        runs = nodes.groupBy("tree", F.expr(f"position div {FAN_OUT}").alias("run"), "size").agg(filled.alias("filled"))
        slots = F.filter(F.transform(F.sequence(F.lit(0), F.lit(FAN_OUT - 1)), lambda i: F.col("filled")[i]),
                         lambda x: x.isNotNull())
        levels.append(kept(runs.select("tree", "run", "size", slots.alias("slots")), "manifest-nodes"))
        digests = F.col("slots.digest")
        nodes = levels[-1].select(
            "tree", F.col("run").alias("position"), F.expr(f"(size + {FAN_OUT - 1}) div {FAN_OUT}").alias("size"),
            F.when(F.col("size") == 1, digests[0]).otherwise(F.sha2(F.array_join(digests, ""), 256)).alias("digest"),
            F.lit(None).cast("string").alias("payload"))
        largest = -(-largest // FAN_OUT)
    return levels, nodes


def _descended(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Carry ``tops(tree, position, path, ...)`` down to the lowest nodes, adding the digests beside the way."""
    for runs in reversed(levels):
        others = [c for c in tops.columns if c not in ("tree", "position", "path")]
        below = runs.join(tops.withColumnRenamed("position", "run"), ["tree", "run"]).select(
            "tree", "run", "size", "path", *others, F.col("slots.digest").alias("digests"), F.posexplode("slots").alias("at", "slot"))
        beside = F.struct(F.array_join(F.slice("digests", F.lit(1), F.col("at")), "").alias("left"),
                          F.array_join(F.slice("digests", F.col("at") + 2, F.lit(FAN_OUT)), "").alias("right"))
        tops = below.select(
            "tree", (F.col("run") * FAN_OUT + F.col("at")).alias("position"), *others,
            F.when(F.col("size") == 1, F.col("path")).otherwise(F.concat(F.array(beside), "path")).alias("path"),
            *([F.col("slot.digest").alias("digest"), F.col("slot.payload").alias("payload")] if runs is levels[0] else []))
    return tops


@dataclass
class Manifest:
    """Nodes of the groups' trees and of the tree over them, and ``root(digest)``: one row, or none without rows."""

    levels: list[DataFrame]
    group_levels: list[DataFrame]
    root: DataFrame

    def proofs(self) -> DataFrame:
        """Every row's columns as given, its ``leaf``, ``subroot`` and ``root``, and the ``path`` that proves it.

        ``path`` holds, from the leaf upwards, the digests left and right of the way to the root.
        """
        step = "array<struct<left:string,right:string>>"
        top = self.root.select("tree", "position", F.array().cast(step).alias("path"), F.col("digest").alias("root"))
        groups = _descended(self.group_levels, top).select(
            F.col("payload").alias("tree"), F.lit(0).cast("long").alias("position"), "path", "root",
            F.col("digest").alias("subroot"))
        return _descended(self.levels, groups).select(
            "payload.*", F.col("digest").alias("leaf"), "subroot", "root", "path")


def build_manifest(rows: DataFrame, digest: Column, group: str = "source", row_id: str = "doc_id",
                   carried: tuple[str, ...] = ()) -> Manifest:
    """Build the manifest of ``rows``; ``digest`` is the leaf of a row.

    ``group`` may be null, which comes first; groups are ordered by their UTF-8 bytes.
    ``row_id`` is an integer; null counts as the smallest. Rows of one group and id stand
    in order of their digests, each with a leaf of its own, so copies stay. ``carried``
    names further columns that ``proofs`` is to return. An empty table has no root.
    """
    leaves = kept(rows.select(
        F.struct(F.col(group).alias("of")).alias("tree"), F.coalesce(F.col(row_id).cast("long"), F.lit(SMALLEST)).alias("id"),
        digest.alias("digest"), F.struct(row_id, *carried).alias("payload"), F.monotonically_increasing_id().alias("row"),
    ).withColumn("digest_key", F.conv(F.substring("digest", 1, 15), 16, 10).cast("long")), "leaves")
    levels, tops = _grown(_placed(leaves))
    subroots = _numbered(tops.select("tree", "digest"), "tree").select(
        F.lit(0).alias("tree"), "position", "size", "digest", F.col("tree").alias("payload"))
    return Manifest(levels, *_grown(subroots))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the digests beside its way lead to."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def siblings_digest(path: Column) -> Column:
    """SHA-256 of all digests of a path, from the leaf upwards and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)
