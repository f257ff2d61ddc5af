"""Token ids of documents in Arrow files of equal-length sequences.

A data set is a folder of shards. A shard is one Arrow file whose record batches hold two
fixed-size-list columns, ``input_ids`` and ``mask``: the ids of its documents one after
the other, cut into sequences of equal length, the last one padded and masked out. Any
sequence of a memory-mapped shard is a view of the file, found by arithmetic. A second,
small Arrow file lists where each document of the shard starts. Shards and the documents
in them stand in ascending order of doc_id.
"""

from __future__ import annotations

import os
import uuid
from array import array
from collections.abc import Iterator
from functools import cache
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

BATCH_SEQUENCES = 256
#: Words whose ids a worker keeps; beyond that it starts afresh.
CACHED_WORDS = 1_000_000
TEXTS_AT_ONCE = 128
INDEX_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


def sequence_schema(length: int, id_type: np.dtype) -> pa.Schema:
    return pa.schema([("input_ids", pa.list_(pa.from_numpy_dtype(id_type), length)),
                      ("mask", pa.list_(pa.uint8(), length))])


class WordEncoder:
    """Encodes texts word by word, which gives the ids of the whole text.

    Holds for tokenizers whose tokens never span ASCII white space and that drop it.
    Most words of a corpus repeat, so each is encoded once and then looked up.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[bytes, bytes] = {}
        self.id_type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each UTF-8 text as integers of ``id_type``."""
        words, known = [text.split() for text in texts], self.known
        new = set().union(*words).difference(known)
        if len(known) + len(new) > CACHED_WORDS:
            known.clear()
            new = set().union(*words)
        coded = self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
        kind = self.id_type.char
        known.update(zip(new, [array(kind, code.ids).tobytes() for code in coded], strict=True))
        return [b"".join(map(known.__getitem__, w)) for w in words]


@cache
def _encoder(tokenizer_json: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each core has a task of its own
    return WordEncoder(tokenizer_json)


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(folder).scheme:
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(), folder


class ShardWriter:
    """Writes one shard; documents come in order, their ids in any portions."""

    def __init__(self, folder: str, name: str, length: int, id_type: np.dtype):
        store, root = _file_system(folder)
        store.create_dir(root, recursive=True)
        self.length, self.id_type, self.schema = length, id_type, sequence_schema(length, id_type)
        self.sinks = [store.open_output_stream(f"{root}/{name}.{kind}") for kind in ("tokens", "docs")]
        self.tokens = ipc.new_file(self.sinks[0], self.schema)
        self.docs = ipc.new_file(self.sinks[1], INDEX_SCHEMA)
        self.waiting, self.n_tokens, self.n_docs = b"", 0, 0

    def add(self, doc_ids: pa.Array, ids: list[bytes]) -> None:
        sizes = np.array([len(x) for x in ids], np.int64) // self.id_type.itemsize
        starts = self.n_tokens + np.cumsum(sizes) - sizes
        self.docs.write_batch(pa.record_batch([doc_ids.cast(pa.int64()), starts, sizes], schema=INDEX_SCHEMA))
        self.n_tokens += int(sizes.sum())
        self.n_docs += len(ids)
        self.waiting = b"".join([self.waiting, *ids])
        full = self.id_type.itemsize * self.length * BATCH_SEQUENCES
        cut = len(self.waiting) // full * full
        for at in range(0, cut, full):
            self._write(self.waiting[at:at + full])
        self.waiting = self.waiting[cut:]

    def _write(self, data: bytes) -> None:
        found = np.frombuffer(data, self.id_type)
        places = -(-len(found) // self.length) * self.length
        ids, mask = np.zeros(places, self.id_type), np.zeros(places, np.uint8)
        ids[:len(found)], mask[:len(found)] = found, 1
        self.tokens.write_batch(pa.record_batch(
            [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, mask)], schema=self.schema))

    def close(self) -> None:
        if self.waiting:
            self._write(self.waiting)
        for part in (self.tokens, self.docs, *self.sinks):
            part.close()


class Shard:
    """Random access to the sequences of a shard and to its documents.

    A shard in a local folder is mapped into memory, so that sequences are views of it.
    """

    def __init__(self, folder: str, name: str):
        store, root = _file_system(folder)
        read = pa.memory_map if isinstance(store, fs.LocalFileSystem) else store.open_input_file
        self.tokens, self.docs = (ipc.open_file(read(f"{root}/{name}.{kind}")) for kind in ("tokens", "docs"))
        self.length = self.tokens.schema.field("input_ids").type.list_size
        self._at, self._ids = -1, np.zeros(0, np.uint32)

    def sequence(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of sequence ``i``, without a copy."""
        batch, row = self.tokens.get_batch(i // BATCH_SEQUENCES), i % BATCH_SEQUENCES
        part = slice(row * self.length, (row + 1) * self.length)
        return tuple(batch.column(c).values.to_numpy()[part] for c in (0, 1))

    def ids(self, start: int, end: int) -> bytes:
        """The ids from ``start`` up to ``end`` of the shard, as little-endian unsigned 32-bit integers."""
        found, size = [], self.length * BATCH_SEQUENCES
        for k in range(start // size, -(-end // size)):
            if k != self._at:
                self._at, self._ids = k, self.tokens.get_batch(k).column(0).values.to_numpy()
            found.append(self._ids[max(0, start - k * size):end - k * size].astype("<u4").tobytes())
        return b"".join(found)


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int,
                      sequence_length: int = 1024) -> DataFrame:
    """Encode every text of ``docs(doc_id, text)`` and write it with ``end_id`` after it.

    A null or empty text is ``end_id`` alone; a null doc_id comes first; copies of a row
    are written as often as they occur. Each task writes files of its own name, and only
    those of tasks that succeeded enter the list of shards, which is stored with them in
    ``<folder>/shards`` and returned: ``shard, name, n_docs, n_tokens``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer = _encoder(tokenizer_json), None
        end, shard = np.array([end_id], encoder.id_type).tobytes(), TaskContext.get().partitionId()
        for batch in batches:
            if writer is None:
                name = f"{shard:06d}-{uuid.uuid4().hex}"
                writer = ShardWriter(folder, name, sequence_length, encoder.id_type)
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                ids = encoder.encode([t or b"" for t in part.column(1).to_pylist()])
                writer.add(part.column(0), [x + end for x in ids])
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pydict(
                {"shard": [shard], "name": [name], "n_docs": [writer.n_docs], "n_tokens": [writer.n_tokens]})

    ordered = docs.select("doc_id", F.col("text").cast("binary").alias("text")).repartitionByRange(
        "doc_id").sortWithinPartitions("doc_id")
    shards = ordered.mapInArrow(run, "shard long, name string, n_docs long, n_tokens long")
    shards.write.parquet(f"{folder}/shards")
    return docs.sparkSession.read.schema(shards.schema).parquet(f"{folder}/shards")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a data set: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it; ``ids`` holds the document's own
    as little-endian unsigned 32-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                shard = Shard(folder, name)
                for k in range(shard.docs.num_record_batches):
                    doc_ids, starts, sizes = shard.docs.get_batch(k).columns
                    ids = [shard.ids(a, a + n) for a, n in zip(starts.to_pylist(), sizes.to_pylist(), strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [doc_ids, pa.array(starts.to_numpy() + first), sizes, pa.array(ids, pa.binary())],
                        names=["doc_id", "start", "n_tokens", "ids"])

    shards = spark.read.schema("shard long, name string, n_docs long, n_tokens long").parquet(f"{folder}/shards")
    before = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")  # one row per file
    return shards.select("name", before.alias("first")).repartition(max(1, shards.count())).mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids binary")
