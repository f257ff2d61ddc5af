"""Remove long passages that repeat anywhere in a corpus, by suffix arrays.

A byte goes if it lies in a string of ``length`` bytes that also starts somewhere else. A
suffix array of the whole corpus would bring equal strings together; this module sorts
only suffixes that can have an equal elsewhere:

1. Every window of ``length`` bytes is filed under its anchor, the short gram of smallest
   hash in it. Equal windows have equal anchors. Windows in a row with the same anchor form
   a passage, about half a window long plus one window.
2. Passages that occur more than once are repeats as a whole. An anchor with one passage
   has nothing else to offer.
3. Where different passages share an anchor, one of each is cut out of its document, and
   a suffix array of them finds the windows they have in common.
4. An anchor shared by very many different passages, as at the edges of a popular quote, is
   spread out instead: pieces of its passages, and windows where pieces differ, are counted
   by their hashes, over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.tables import kept

GRAM = 32
WINDOWS_AT_ONCE = 1 << 15
#: Bytes of passages that go into one suffix array.
ARRAY_BYTES = 1 << 19
#: Different passages of one anchor that may meet in one task.
CROWD = 1000
#: Windows in a piece of a passage that is spread out.
PIECE = 16
SEPARATOR = b"\xff"  # never part of UTF-8

_FACTOR = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def _powers(factor: int, n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.concatenate([[np.uint64(1)], np.cumprod(np.full(n - 1, factor, np.uint64))]).astype(np.uint64)


_LETTERS = np.random.default_rng(17).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


class RollingHash:
    """64-bit hashes of any parts of a text from one pass over it."""

    _up = _down = np.zeros(0, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(data) >= len(RollingHash._up):
            RollingHash._up, RollingHash._down = (_powers(f, 2 * len(data) + 1) for f in (_FACTOR, _INVERSE))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(_LETTERS[data] * self._up[:len(data)])])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        at = self._down[start]
        value = (self.sums[end] - self.sums[start]) * at
        value ^= value >> np.uint64(29)
        value *= np.uint64(0xBF58476D1CE4E5B9)
        return value ^ value >> np.uint64(32)


def passages(data: bytes, length: int) -> list[np.ndarray]:
    """Runs of windows with one anchor: anchor hash, passage hash, first window, number of windows."""
    found: list[list[np.ndarray]] = [[], [], [], []]
    text, grams = np.frombuffer(data, np.uint8), length - GRAM + 1
    for at in range(0, len(text) - length + 1, WINDOWS_AT_ONCE):
        part = text[at:at + WINDOWS_AT_ONCE + length - 1]
        hashes = RollingHash(part)
        gram = hashes.of(slice(0, len(part) - GRAM + 1), slice(GRAM, len(part) + 1))
        least, span = gram & ~np.uint64(0xFFFF) | np.arange(len(gram), dtype=np.uint64), 1
        while 2 * span <= grams:  # the smallest of each window of grams, doubling the window
            least, span = np.minimum(least[:-span], least[span:]), 2 * span
        windows = len(part) - length + 1
        least = np.minimum(least[:windows], least[grams - span:grams - span + windows])
        anchors = (least & np.uint64(0xFFFF)).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(np.diff(anchors)) + 1])
        after = np.append(first[1:], windows)
        for column, values in zip(found, (gram[anchors[first]], hashes.of(first, after + length - 1), first + at,
                                          after - first), strict=True):
            column.append(values)
    return [np.concatenate(c).astype(np.int64, copy=False) if c else np.zeros(0, np.int64) for c in found]


def suffix_array(data: bytes, depth: int) -> np.ndarray:
    """Starts of all suffixes in the order of their first ``depth`` bytes, or more.

    Two-stage sorting: only suffixes smaller than their successor are sorted directly. One
    scan over the buckets of first bytes then puts every other suffix into place, right
    after its successor has been met. The suffixes of a bucket are handled together.
    """
    text, n = np.frombuffer(data, np.uint8), len(data)
    if not n:
        return np.zeros(0, np.int64)
    turns = np.flatnonzero(np.append(text[:-1] != text[1:], True))  # where a run of equal bytes ends
    turn = turns[np.searchsorted(turns, np.arange(n))]
    smaller = np.append(text, 0)[turn] < np.append(text, 0)[np.minimum(turn + 1, n)]
    smaller[turn == n - 1] = False
    direct = np.array(sorted(np.flatnonzero(smaller).tolist(), key=lambda i: data[i:i + depth]), np.int64)
    ends = np.cumsum(np.bincount(text, minlength=256))
    heads = ends - np.bincount(text, minlength=256)
    order, filled = np.zeros(n, np.int64), heads.copy()
    sorted_ones = {int(c): direct[text[direct] == c] for c in np.unique(text[direct])}

    def place(successors: np.ndarray) -> None:
        before = successors[successors > 0] - 1
        before = before[~smaller[before]]
        letters = text[before]
        for c in np.unique(letters):
            own = before[letters == c]
            order[filled[c]:filled[c] + len(own)] = own
            filled[c] += len(own)

    place(np.array([n]))
    for c in np.unique(text):
        met = heads[c]
        while met < filled[c]:  # runs of one byte put suffixes into the bucket being scanned
            new, met = order[met:filled[c]].copy(), filled[c]
            place(new)
        if c in sorted_ones:
            order[ends[c] - len(sorted_ones[c]):ends[c]] = sorted_ones[c]
            place(sorted_ones[c])
    return order


def repeated_windows(data: bytes, length: int) -> np.ndarray:
    """For each start, whether the ``length`` bytes there also start elsewhere in ``data``.

    Equal strings are neighbours in the suffix array, so the common prefixes of neighbours
    tell; they are compared eight bytes at a time as long as they agree.
    """
    repeated = np.zeros(len(data), bool)
    order = suffix_array(data, length)
    order = order[order <= len(data) - length]
    words = np.ndarray(max(0, len(data) - 7), "<u8", data, strides=(1,))
    a, b = order[:-1], order[1:]
    for step in [*range(0, length - 8, 8), length - 8]:
        same = words[a + step] == words[b + step]
        a, b = a[same], b[same]
    repeated[a] = repeated[b] = True
    return repeated


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


SPAN = "doc_id {0}, text_hash long, start long, windows long"


def _same_document(a: str, b: str) -> Column:
    return F.col(f"{a}.doc_id").eqNullSafe(F.col(f"{b}.doc_id")) & (F.col(f"{a}.text_hash") == F.col(f"{b}.text_hash"))


def _common_windows(cut: DataFrame, length: int, schema: str) -> DataFrame:
    """Windows that the passages ``cut(anchor, doc_id, text_hash, start, windows, bytes)`` of an anchor share."""
    def compare(rows: list[dict]) -> list[dict]:
        repeated = repeated_windows(SEPARATOR.join(r["bytes"] for r in rows), length)
        found, at = [], 0
        for r in rows:
            for a, b in zip(*_runs(repeated[at:at + r["windows"]]), strict=True):
                found.append({"doc_id": r["doc_id"], "text_hash": r["text_hash"], "start": r["start"] + int(a), "windows": int(b - a)})
            at += len(r["bytes"]) + 1
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, fields = [], 0, None
        for batch in batches:
            fields = pa.schema([batch.schema.field("doc_id"), *((n, pa.int64()) for n in ("text_hash", "start", "windows"))])
            for at in range(0, len(batch), 256):
                for row in batch.slice(at, 256).to_pylist():
                    if size > ARRAY_BYTES and row["anchor"] != waiting[-1]["anchor"]:
                        yield pa.RecordBatch.from_pylist(compare(waiting), fields)
                        waiting, size = [], 0
                    waiting.append(row)
                    size += len(row["bytes"])
        if waiting:
            yield pa.RecordBatch.from_pylist(compare(waiting), fields)

    return cut.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, schema)


def _pieces(anchor: int, data: bytes, windows: int, length: int) -> list[dict]:
    """Cut a passage into pieces of ``PIECE`` windows, at places counted from its anchor.

    Equal windows lie in pieces of the same number and ``core``, the bytes that all
    windows of a piece have in common.
    """
    text = RollingHash(np.frombuffer(data, np.uint8))
    grams = text.of(slice(0, len(data) - GRAM + 1), slice(GRAM, len(data) + 1)).view(np.int64)
    at = int(np.flatnonzero(grams == anchor)[0])
    number = (at - np.arange(windows)) // PIECE
    first = np.concatenate([[0], np.flatnonzero(np.diff(number)) + 1])
    after = np.append(first[1:], windows)
    last = at - PIECE * number[first]
    cores = text.of(last, last - PIECE + 1 + length).view(np.int64)
    wholes = text.of(first, after + length - 1).view(np.int64)
    hashes = text.of(slice(0, windows), slice(length, length + windows)).view(np.int64)
    return [{"piece": int(number[i]), "core": int(c), "whole": int(w), "offset": int(i), "hashes": hashes[i:j]}
            for i, j, c, w in zip(first, after, cores, wholes, strict=True)]


def _crowded_windows(cut: DataFrame, length: int, schema: str) -> DataFrame:
    """The same for anchors with many passages, spread over all tasks.

    Passages are cut into pieces, and the steps for passages are taken again: pieces that
    occur more than once are repeats as a whole, those whose core occurs nowhere else are
    done with, and only the windows of the rest, at the edges of a quote, are counted.
    """
    id_type = schema.split(",")[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = pa.schema([("anchor", pa.int64()), batch.schema.field("doc_id"), *(
                (n, pa.int64()) for n in ("text_hash", "start", "windows", "piece", "core", "whole")),
                ("hashes", pa.list_(pa.int64()))])
            for at in range(0, len(batch), 256):
                yield pa.RecordBatch.from_pylist([
                    {"anchor": r["anchor"], "doc_id": r["doc_id"], "text_hash": r["text_hash"], "start": r["start"] + p["offset"],
                     "windows": len(p["hashes"]), **p}
                    for r in batch.slice(at, 256).to_pylist() for p in _pieces(r["anchor"], r["bytes"], r["windows"], length)], fields)

    place, kind = ["anchor", "piece", "core"], ["anchor", "piece", "core", "whole"]
    pieces = kept(cut.mapInArrow(
        run, f"anchor long, {id_type}, text_hash long, start long, windows long, piece long, core long, whole long, "
             "hashes array<long>"), "crowded-pieces")
    different = kept(
        pieces.groupBy(*kind).agg(F.count("*").alias("copies"), F.min(F.struct("text_hash", "start", "doc_id", "hashes")).alias("one")),
        "different-pieces")
    whole = pieces.join(different.filter("copies > 1").select(*kind), kind).select("doc_id", "text_hash", "start", "windows")
    doubtful = different.groupBy(*place).agg(F.count("*").alias("variants")).filter("variants > 1").drop("variants")
    windows = different.join(doubtful, place).select("anchor", "copies", "one.doc_id", "one.text_hash", "one.start",
                                                     F.posexplode("one.hashes").alias("offset", "window"))
    often = windows.groupBy("anchor", "window").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    return whole.union(windows.filter("copies = 1").join(often, ["anchor", "window"]).select(
        "doc_id", "text_hash", F.col("start") + F.col("offset"), F.lit(1).cast("long")))


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """Windows of ``docs(doc_id, text_hash, data)`` that start elsewhere too: ``doc_id, text_hash, start, windows``."""
    schema = SPAN.format(docs.schema["doc_id"].dataType.simpleString())

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                found = [passages(data, length) for data in part.column(2).to_pylist()]
                rows = pa.array(np.repeat(np.arange(len(part)), [len(f[0]) for f in found]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(rows), part.column(1).take(rows), *(pa.array(np.concatenate(c)) for c in zip(*found, strict=True))],
                    names=["doc_id", "text_hash", "anchor", "passage", "start", "windows"])

    all_passages = kept(docs.filter(F.length("data") >= length).select("doc_id", "text_hash", "data").mapInArrow(
        find, schema.replace("start", "anchor long, passage long, start")), "passages")
    different = kept(
        all_passages.groupBy("anchor", "passage").agg(
            F.count("*").alias("copies"), F.min(F.struct("text_hash", "start", "windows", "doc_id")).alias("one")),
        "different-passages")
    whole = all_passages.join(different.filter("copies > 1").select("anchor", "passage"), ["anchor", "passage"]).select(
        "doc_id", "text_hash", "start", "windows")
    shared = different.groupBy("anchor").agg(F.count("*").alias("variants")).filter("variants > 1")
    places = (
        different.join(shared, "anchor").select("anchor", "variants", "one.*")
        .groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("anchor", "variants", "start", "windows")).alias("places")))
    cut = kept(
        docs.alias("d").join(places.alias("p"), _same_document("d", "p"))
        .select("d.doc_id", "d.text_hash", "data", F.explode("places").alias("place")).select(
            "place.*", "doc_id", "text_hash",
            F.substring(F.col("data"), F.col("place.start").cast("int") + 1, F.col("place.windows").cast("int") + length - 1).alias("bytes")),
        "shared-passages")
    return (whole.union(_common_windows(cut.filter(F.col("variants") <= CROWD), length, schema))
            .union(_crowded_windows(cut.filter(F.col("variants") > CROWD), length, schema)))


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Cut every repeated string of ``length`` bytes out of the texts of ``docs(doc_id, text)``.

    Texts are their UTF-8 bytes, a null text none. Strings count as they stand in the
    input, within one text or across texts, but never across the end of a text; equal
    rows are each other's copies. Returns a row per row of ``docs``: ``doc_id, n_bytes,
    n_removed, spans`` (start and end of each removed run) and ``kept``, the bytes left.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    data = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("data")).withColumn(
        "text_hash", F.xxhash64("data"))
    spans = (
        repeated_spans(data, length).groupBy("doc_id", "text_hash")
        .agg(F.sort_array(F.collect_set(F.struct("start", "windows"))).alias("found")))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                cuts, rest = [], []
                for text, found in zip(part.column(1).to_pylist(), part.column(2).to_pylist(), strict=True):
                    runs: list[list[int]] = []
                    for place in found or ():
                        start, end = place["start"], place["start"] + place["windows"] + length - 1
                        if runs and start <= runs[-1][1]:
                            runs[-1][1] = max(runs[-1][1], end)
                        else:
                            runs.append([start, end])
                    edges = [0, *(x for r in runs for x in r), len(text)]
                    rest.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                    cuts.append([{"start": a, "end": b} for a, b in runs])
                sizes = np.array([len(t) for t in part.column(1).to_pylist()], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes), pa.array(sizes - np.array([len(r) for r in rest], np.int64)),
                     pa.array(cuts, span), pa.array(rest, pa.binary())],
                    names=["doc_id", "n_bytes", "n_removed", "spans", "kept"])

    return data.alias("d").join(spans.alias("s"), _same_document("d", "s"), "left").select("d.doc_id", "data", "found").mapInArrow(
        run, f"doc_id {id_type}, n_bytes long, n_removed long, spans array<struct<start:long,end:long>>, kept binary")

