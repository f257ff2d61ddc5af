"""Byte-level BPE token ids of texts of any length, and back.

A long text is cut into overlapping chunks, and each chunk is split into pre-tokens on its
own. The first boundary that two neighbours agree on in their overlap is where the one
hands over to the other, as from there on they split alike. The pieces between these places
are encoded in parallel and joined. Texts of one chunk are encoded where they are. Decoding
joins the bytes of the tokens.
"""

from __future__ import annotations

import re
from array import array
from base64 import b64decode
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.tables import kept

#: Splits a text into pre-tokens; belongs to the public byte-level vocabularies of 50,256 tokens.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 32_768
OVERLAP = 1024
#: The last characters of a chunk may split otherwise once more text follows.
UNSURE = 16
ENCODED_AT_ONCE = 256


@dataclass(frozen=True)
class ByteTokenizer:
    """``ranks`` is the content of a rank file: a token in base 64 and its id on each line.

    Beyond white space, ``pattern`` must not look ahead further than its own match.
    """

    ranks: bytes
    pattern: str = SPLIT_PATTERN


def read_tokenizer(path: str, pattern: str = SPLIT_PATTERN) -> ByteTokenizer:
    with open(path, "rb") as file:
        return ByteTokenizer(file.read(), pattern)


@cache
def _encoding(tokenizer: ByteTokenizer) -> tiktoken.Encoding:
    ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, tokenizer.ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=tokenizer.pattern, mergeable_ranks=ranks, special_tokens={})


@cache
def disputed_characters(pattern: str) -> frozenset[str]:
    """Characters that the encoder and the ``regex`` module, by their Unicode versions, put into different classes."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single, found = {bytes([i]): i for i in range(256)}, set()
    for kind in set(re.findall(r"\\[pP]\{\w+\}|\\[sSdDwW]", pattern)):
        encoder = tiktoken.Encoding("class", pat_str=kind, mergeable_ranks=single, special_tokens={})
        found |= set(encoder.decode(encoder.encode_ordinary(every))) ^ set(regex.findall(kind, every))
    return frozenset(found)


def boundaries(text: str, pattern: str) -> np.ndarray:
    """Ends of the pre-tokens that don't end in white space: there a text may be cut and encoded in parts."""
    return np.array([m.end() for m in regex.finditer(pattern, text) if not text[m.end() - 1].isspace()], np.int64)


def _encode(text: str, encoding: tiktoken.Encoding) -> bytes:
    return np.array(array("I", encoding.encode_ordinary(text)), "<u4").tobytes()


def _whole_texts(docs: DataFrame, tokenizer: ByteTokenizer, id_type: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), ENCODED_AT_ONCE):
                part = batch.slice(at, ENCODED_AT_ONCE)
                ids = [_encode((t or b"").decode(errors="replace"), encoding) for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.mapInArrow(run, f"doc_id {id_type}, ids binary")


def _chunks(docs: DataFrame, tokenizer: ByteTokenizer, chunk: int, overlap: int, id_type: str) -> DataFrame:
    """``row, doc_id, at, text``; a text with disputed characters stays whole."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        disputed = disputed_characters(tokenizer.pattern)
        for batch in batches:
            for k in range(len(batch)):
                text = batch.column(2)[k].as_py().decode(errors="replace")
                starts = range(0, len(text), chunk) if disputed.isdisjoint(text) else [0]
                parts = [text] if len(starts) == 1 else [text[s:s + chunk + overlap] for s in starts]
                row, doc_id = (pa.array([batch.column(c)[k].as_py()] * len(parts), batch.column(c).type) for c in (0, 1))
                yield pa.RecordBatch.from_arrays([row, doc_id, pa.array(range(len(parts)), pa.int32()), pa.array(parts)],
                                                 names=["row", "doc_id", "at", "text"])

    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        run, f"row long, doc_id {id_type}, at int, text string")


def _handovers(chunks: DataFrame, pattern: str, chunk: int, overlap: int) -> DataFrame:
    """Where each chunk's piece starts and ends in it; ``apart`` is false from the first pair that never agrees."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [boundaries(t, pattern) for t in batch.column(2).to_pylist()]
            sure = [f[f < chunk + overlap - UNSURE] for f in found]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array([f[f < overlap].tolist() for f in sure], pa.list_(pa.int64())),
                 pa.array([(f[f >= chunk] - chunk).tolist() for f in sure], pa.list_(pa.int64()))],
                names=["row", "at", "first", "last"])

    edges = chunks.select("row", "at", "text").mapInArrow(run, "row long, at int, first array<long>, last array<long>")
    text = Window.partitionBy("row").orderBy("at")  # the chunks of one text
    agreed = edges.select("row", "at", F.lead("at").over(text).isNull().alias("is_last"), F.array_min(
        F.array_intersect("last", F.lead("first").over(text))).alias("next"))
    known = agreed.withColumn("apart", F.min(F.col("is_last") | F.col("next").isNotNull()).over(text))
    return known.select(
        "row", "at", F.when(F.lag("apart").over(text), F.lag("next").over(text)).otherwise(0).alias("start"),
        (F.col("next") + chunk).alias("end"), "apart")


def _long_texts(docs: DataFrame, tokenizer: ByteTokenizer, chunk: int, overlap: int, id_type: str) -> DataFrame:
    chunks = kept(_chunks(docs, tokenizer, chunk, overlap, id_type).repartition("row", "at"), "text-chunks")
    pieces = chunks.join(_handovers(chunks, tokenizer.pattern, chunk, overlap), ["row", "at"]).select(
        "row", "doc_id", "at", "apart", F.expr(
            f"substring(text, start + 1, coalesce(if(apart, end, {chunk}), length(text)) - start)").cast("binary").alias("text"))

    def encode_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(tokenizer)
        for batch in batches:
            texts, apart = batch.column(4).to_pylist(), batch.column(3).to_pylist()
            done = [_encode(t.decode(), encoding) if alone else t for t, alone in zip(texts, apart, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(done, pa.binary())], names=batch.schema.names)

    def join(pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by("at")
        ids, rest = [], []
        for alone, data in zip(pieces["apart"].to_pylist(), pieces["text"].to_pylist(), strict=True):
            (ids if alone else rest).append(data)
        ids.append(_encode(b"".join(rest).decode(), _encoding(tokenizer)))
        return pa.table([pieces["doc_id"][:1], pa.array([b"".join(ids)], pa.binary())], names=["doc_id", "ids"])

    encoded = pieces.mapInArrow(encode_apart, pieces.schema)
    return encoded.groupBy("row").applyInArrow(join, f"doc_id {id_type}, ids binary")


def encode(docs: DataFrame, tokenizer: ByteTokenizer, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Token ids of every text of ``docs(doc_id, text)``, without special tokens: ``doc_id, n_tokens, ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. Each row gives one row, repeated
    ones too; a null or empty text has no ids. Bytes that are not UTF-8 are read as U+FFFD.
    Texts of more than ``chunk`` bytes are encoded in parallel; what follows a pre-token
    longer than ``overlap`` is encoded in one piece.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    is_long = F.coalesce(F.octet_length("text") > chunk, F.lit(False))
    encoded = _whole_texts(rows.filter(~is_long), tokenizer, id_type).unionByName(
        _long_texts(rows.filter(is_long), tokenizer, chunk, overlap, id_type))
    return encoded.select("doc_id", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"), "ids")


def decode(encoded: DataFrame, tokenizer: ByteTokenizer) -> DataFrame:
    """Add ``bytes``, what the ids of ``encoded(doc_id, n_tokens, ids)`` stand for; null for null ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), ENCODED_AT_ONCE):
                part = batch.slice(at, ENCODED_AT_ONCE)
                found = [None if ids is None else encoding.decode_bytes(np.frombuffer(ids, "<u4").tolist())
                         for ids in part.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.binary())], names=[*part.schema.names, "bytes"])

    rows = encoded.select("doc_id", "n_tokens", "ids")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids binary, bytes binary")
