"""Near-duplicate documents by 64-bit SimHash fingerprints and multi-index hashing.

A fingerprint is split into two 32-bit segments. Every distinct fingerprint is entered
in a table under itself and under each word one flipped bit away, first within the one
segment, then within the other: the balls of radius 1 of both segments. Two fingerprints
that differ in at most two bits always share an entry, whichever segments the bits lie
in, and complete distances are verified before a link counts. An entry can hold no more
than 65 fingerprints, so a cluster of any size costs work in proportion to its members
and never all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.components import connected_components
from barwise.llm.tables import kept

SHINGLE_SEED = 42
SEGMENT_BITS = 32


def fingerprint(data: bytes, shingle_words: int) -> int:
    """SimHash of one text: the majority of each bit over its word shingles.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased. A text
    with fewer words than a shingle is one shingle; a text without words gives 0.
    """
    words = data.lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n)), strict=False))
    hashes = np.array([xxhash.xxh64_intdigest(s, SHINGLE_SEED) for s in shingles], dtype=">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 255 * 256):  # sums of 255 bits fit one byte
        part = hashes[at:at + 255 * 256]
        bits = np.zeros((-(-len(part) // 255) * 255, 64), np.uint8)
        bits[:len(part)] = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (a signed long) of every row of ``docs(doc_id, text)``.

    A null text has no words, hence fingerprint 0. Rows are neither merged nor dropped.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t or b"", shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(values.view(np.int64))], names=["doc_id", "fingerprint"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        run, f"doc_id {id_type}, fingerprint long")


def links(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints at most ``max_bits`` bits apart.

    ``distinct(fingerprint)`` holds each fingerprint once. Within a table entry, every
    fingerprint is linked to one of them only, which connects the same groups as all
    pairs would. ``max_bits`` may be 0 (no links), 1 or 2.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    signed = [(1 << i) - (1 << 64 if i == 63 else 0) for i in range(64)]
    segments = [signed[:SEGMENT_BITS], signed[SEGMENT_BITS:]]
    balls = F.array(F.lit(0).cast("long"), *(F.lit(flip).cast("long") for s in segments for flip in s))
    entries = (
        distinct.select("fingerprint", F.explode(balls).alias("flip"))
        .groupBy(F.expr("fingerprint ^ flip").alias("entry"))
        .agg(F.bit_or("flip").alias("flips"), F.max(F.expr("flip = 0")).alias("itself")))
    shared = entries.filter(F.expr("bit_count(flips) + int(itself) > 1")).withColumn(
        "near", F.filter(balls, lambda flip: F.when(flip == 0, F.col("itself")).otherwise(
            flip.bitwiseAND(F.col("flips")) != 0)))
    members = F.transform("near", lambda flip: flip.bitwiseXOR(F.col("entry")))
    # Within one bit, only the entry's own fingerprint is surely close to all the others.
    hub = F.array_min("members") if max_bits == 2 else F.when(F.col("itself"), F.col("entry"))
    return (
        shared.select("entry", "itself", members.alias("members"))
        .select(hub.alias("a"), F.explode("members").alias("b"))
        .filter("a <> b").filter(F.expr(f"bit_count(a ^ b) <= {max_bits}")).distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are chained by links of at most ``max_bits`` bits.

    Returns one row per row of ``docs``: ``doc_id, fingerprint`` (16 hex digits) and
    ``component_id``, the smallest doc_id of the group. Copies share a fingerprint and
    so a group; rows with a null doc_id belong to groups but never name one.
    """
    prints = kept(fingerprints(docs, shingle_words), "fingerprints")
    first = kept(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    group = connected_components(links(first.select("fingerprint"), max_bits))
    grouped = first.join(group.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    # Written out, so that the join below meets two plain tables: a fingerprint that a
    # third of all documents share is then split over tasks at run time.
    named = kept(grouped.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint-groups")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Of each group the one row with the smallest doc_id, and all rows without a doc_id.

    Of rows that share a doc_id, one stays for each group that it is the smallest of.
    """
    rows = kept(docs.withColumn("row_key", F.monotonically_increasing_id()), "numbered-documents")
    named = rows.select(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "row_key")).alias("doc_id"), "text")
    groups = near_duplicate_groups(named, shingle_words, max_bits)
    return rows.join(groups.filter("doc_id <> component_id").select("doc_id.row_key"), "row_key", "left_anti").select(
        *docs.columns)
