"""Find benchmark passages in documents, edited ones included.

Texts are compared as sequences of words. A window of a document the size of a benchmark
item is embedded by a random walk that turns edit distance into Hamming distance (the
CGK embedding); bits sampled from embeddings with independent walks form the tables of a
locality-sensitive hash, as many as a stated recall needs. Windows that meet an item in a
table are verified by their exact edit distance.

Only some windows need embedding: an item with at most k edits keeps one of any k + 1
disjoint pieces intact, so a window without an intact piece of the item can be left out
without loss. One pass of an Aho-Corasick automaton over the text finds the pieces.
"""

from __future__ import annotations

import math
import random
import re
import zlib
from collections.abc import Iterator
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = re.compile(r"\w+")
SAMPLED = 2
MAX_TABLES = 128
EMBEDDED_AT_ONCE = 256


def words_of(text: str | None) -> list[str]:
    return WORDS.findall((text or "").lower())


class WalkTables:
    """Bits sampled from CGK embeddings, one independent walk per table."""

    def __init__(self, tables: int, seed: int = 11):
        draw = np.random.default_rng(seed)
        self.factors = draw.integers(1, 1 << 62, (1 << 12, tables), np.uint64) * np.uint64(2) + np.uint64(1)
        self.places = draw.random((tables, SAMPLED))

    def signatures(self, sequences: list[list[str]], sizes: list[int]) -> np.ndarray:
        """One number per sequence and table; ``sizes`` gives the length of the item aimed at.

        In step j the walk emits the symbol it stands on and moves on if a random bit,
        fixed for the step and symbol, says so. Two walks that fall out of step at an edit
        soon meet again.
        """
        n, tables, longest = len(sequences), len(self.places), max(sizes)
        symbols = np.zeros((n, longest + 1), np.uint64)
        for row, words in zip(symbols, sequences, strict=True):
            part = words[:longest]
            row[:len(part)] = [zlib.crc32(w.encode()) + 1 for w in part]
        rows, at = np.arange(n)[:, None], np.zeros((n, tables), np.int64)
        # A walk takes two steps a symbol on average, so 2 * size steps pass the whole item.
        wanted = (self.places[None] * 2 * np.array(sizes)[:, None, None]).astype(np.int64)
        result = np.zeros((n, tables), np.uint64)
        for step in range(2 * longest):
            symbol = symbols[rows, at]
            for k in range(SAMPLED):
                here = wanted[:, :, k] == step
                result[here] += symbol[here] * np.uint64(2 * k + 0x9E3779B97F4A7C15 - k)
            mixed = (symbol + np.uint64(1)) * self.factors[step % len(self.factors)]
            at = np.minimum(at + (mixed >> np.uint64(63)).astype(np.int64), longest)
        return result


def _edited(words: list[str], edits: int, draw: random.Random) -> list[str]:
    words = list(words)
    for i in range(edits):
        at = draw.randrange(len(words) + 1)
        kind = draw.randrange(3)
        words[at:at + (kind != 0)] = [f"edit{i}"] if kind != 1 else []
    return words


def tables_for(items: list[list[str]], max_share: float, recall: float) -> int:
    """How many tables find the share ``recall`` of items that have as many edits as allowed.

    Measured on randomly edited items; each pair meets in a table with a probability of
    its own, which the walks of ``MAX_TABLES`` tables estimate.
    """
    draw = random.Random(5)
    sample = draw.sample(items, min(len(items), 150))
    edited = [_edited(x, int(max_share * len(x)), draw) for x in sample]
    trial, sizes = WalkTables(MAX_TABLES, seed=3), [len(x) for x in sample]
    met = (trial.signatures(sample, sizes) == trial.signatures(edited, sizes)).mean(axis=1)
    for tables in range(4, MAX_TABLES):
        if (1 - (1 - met) ** tables).mean() >= recall:
            return tables
    return MAX_TABLES


def best_match(item: list[str], words: list[str]) -> int:
    """Fewest word edits that turn ``item`` into some part of ``words``."""
    row = [0] * (len(words) + 1)
    for i, word in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, other in enumerate(words, 1):
            last, row[j] = row[j], min(last + (word != other), row[j] + 1, row[j - 1] + 1)
    return min(row)


class BenchmarkIndex:
    """Finds items in documents with up to ``max_share`` of their words edited."""

    def __init__(self, items: list[tuple[object, list[str]]], max_share: float, tables: int):
        self.items = items
        self.edits = [int(max_share * len(words)) for _, words in items]
        self.pieces = ahocorasick.Automaton()
        places: dict[str, list[tuple[int, int]]] = {}
        for i, (_, words) in enumerate(items):
            cuts = [round(k * len(words) / (self.edits[i] + 1)) for k in range(self.edits[i] + 2)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                places.setdefault(f" {' '.join(words[a:b])} ", []).append((i, a))
        for piece, where in places.items():
            self.pieces.add_word(piece, (len(piece), where))
        self.pieces.make_automaton()
        self.tables = WalkTables(tables)
        self.signed = np.concatenate([
            self.tables.signatures([w for _, w in part], [len(w) for _, w in part])
            for part in (items[a:a + EMBEDDED_AT_ONCE] for a in range(0, len(items), EMBEDDED_AT_ONCE))])

    def find(self, text: str | None) -> list[tuple[object, int, int]]:
        """Items in ``text``: (item id, first word of the window, word edits), one each."""
        words = words_of(text)
        joined = f" {' '.join(words)} "
        hits = list(self.pieces.iter(joined))
        if not hits:
            return []
        number = dict(zip(accumulate((len(w) + 1 for w in words), initial=0), range(len(words) + 1), strict=False))
        windows = sorted({(i, number[end - length + 1] - offset) for end, (length, where) in hits for i, offset in where})
        found: dict[int, tuple[int, int]] = {}
        doubtful = []
        for i, start in windows:
            item = self.items[i][1]
            if start >= 0 and words[start:start + len(item)] == item:
                found.setdefault(i, (0, start))
            else:
                doubtful.append((i, max(0, start)))
        doubtful = [(i, start) for i, start in doubtful if i not in found]
        for a in range(0, len(doubtful), EMBEDDED_AT_ONCE):
            part = doubtful[a:a + EMBEDDED_AT_ONCE]
            sizes = [len(self.items[i][1]) for i, _ in part]
            signed = self.tables.signatures([words[s:s + n] for (_, s), n in zip(part, sizes, strict=True)], sizes)
            met = (signed == self.signed[[i for i, _ in part]]).any(axis=1)
            for (i, start), n in ((x, n) for x, n, m in zip(part, sizes, met, strict=True) if m):
                edits = best_match(self.items[i][1], words[max(0, start - self.edits[i]):start + n + self.edits[i]])
                if edits <= self.edits[i]:
                    found[i] = min(found.get(i, (edits, start)), (edits, start))
        return [(self.items[i][0], start, edits) for i, (edits, start) in sorted(found.items())]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, max_share: float = 0.2, min_words: int = 5,
                      recall: float = 0.99, block_chars: int = 20_000_000) -> DataFrame:
    """Every benchmark item that a document contains with few edits.

    ``docs(doc_id, text)``, ``benchmark(item_id, text)``. Returns ``doc_id, item_id,
    first_word, edits``, one row per document row and item. Up to ``max_share`` of an
    item's words may be inserted, deleted or replaced. Items of fewer than ``min_words``
    words, null ones included, occur in any text and are no evidence; equal items count
    each. The benchmark goes to all tasks in blocks of ``block_chars`` characters, one
    pass over the documents for each, so that no task ever holds more of it.
    """
    usable = benchmark.select("item_id", "text").filter("text is not null")
    chars = usable.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(1.2 * chars / block_chars))
    types = {c: t for c, t in docs.dtypes + benchmark.dtypes if c in ("doc_id", "item_id")}
    schema = f"doc_id {types['doc_id']}, item_id {types['item_id']}, first_word long, edits int"
    found = docs.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        rows = usable.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text")
        items = [(r["item_id"], w) for r in rows.collect() if len(w := words_of(r["text"])) >= min_words]
        if items:
            found = found.union(_matches(docs, items, max_share, recall, schema))
    return found


def _matches(docs: DataFrame, items: list, max_share: float, recall: float, schema: str) -> DataFrame:
    tables = tables_for([w for _, w in items], max_share, recall)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = BenchmarkIndex(items, max_share, tables)
        for batch in batches:
            rows = [(d, *match) for d, text in enumerate(batch.column(1).to_pylist()) for match in index.find(text)]
            docs_, item_ids, starts, edits = zip(*rows, strict=True) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(docs_, pa.int64())), pa.array(item_ids, id_type),
                 pa.array(starts, pa.int64()), pa.array(edits, pa.int32())],
                names=["doc_id", "item_id", "first_word", "edits"])

    id_type = pa.string() if "item_id string" in schema else pa.int64() if "item_id bigint" in schema else pa.int32()
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item; see ``benchmark_matches``.

    Each row is judged by its own text, whatever its id.
    """
    text = F.sha2("text", 256)
    hit = benchmark_matches(docs.select(text.alias("doc_id"), "text"), benchmark, **settings).select("doc_id").distinct()
    return docs.join(hit, text == hit["doc_id"], "left_anti")
