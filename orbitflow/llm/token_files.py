"""Token ids on disk: documents in ascending id order, each compressed alone.

A folder holds token files, the dictionary that all of them share, and a
manifest with one row per token file. A token file is

* each document's ids, little-endian, as one zstandard frame that uses the
  dictionary, back to back;
* an index in Arrow's stream format: doc_id, n_tokens, offset and size of the
  frame;
* a fixed trailer: index offset and id width (unsigned 64-bit integers), the
  dictionary's SHA-256, and the bytes ``TOKZIDX1``.

A short document is read with three small reads, without its neighbours.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitflow.llm.tokens import encoder, read_definition

TRAILER = "<QQ32s8s"
MAGIC = b"TOKZIDX1"
INDEX = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("offset", pa.int64()), ("size", pa.int64())])
MANIFEST = "file string, first_id long, documents long, n_tokens long"

# The dictionary is trained on about this many documents, chosen by the hash of
# their ids, none of which is longer than this many bytes.
SAMPLE_DOCUMENTS = 2000
SAMPLE_TEXT_BYTES = 1 << 18
DICTIONARY_BYTES = 112_640


def train_dictionary(docs: DataFrame, definition: str, width: int) -> bytes:
    """A dictionary for serialised id arrays, from a bounded sample.

    Too little text to train on gives the sample's own ids as dictionary, and
    no text an empty one.
    """
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, docs.count()))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)) + 1
    rows = docs.where(chosen & (F.octet_length("text") <= SAMPLE_TEXT_BYTES)).select("text").limit(2 * SAMPLE_DOCUMENTS)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(definition)
        for batch in batches:
            ids = [_narrow(words.encode(text.as_py()), width) for text in batch.column(0).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary())], ["ids"])

    samples = [bytes(r.ids) for r in rows.mapInArrow(encode, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _narrow(ids: bytes, width: int) -> bytes:
    return np.frombuffer(ids, "<u4").astype(f"<u{width}").tobytes()


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int | None = 2) -> DataFrame:
    """Encodes every text of ``docs`` and writes it to the new ``folder``, which
    driver and executors must share. Returns the manifest.

    A null or empty text is ``end_id`` alone. Rows with equal or null ids are
    all written, null ids first. A retried task writes a file of its own, and
    the manifest names those of the tasks that counted.
    """
    spark = docs.sparkSession
    definition = read_definition(tokenizer)
    largest = max(encoder(definition).tokenizer.get_vocab_size() - 1, end_id or 0)
    width = 2 if largest < 1 << 16 else 4
    dictionary = train_dictionary(docs, definition, width)
    digest = hashlib.sha256(dictionary).digest()
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    with store.open_output_stream(f"{root}/{digest.hex()}.dictionary") as out:
        out.write(dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, out, at, index = f"{uuid.uuid4().hex}.tokens", None, 0, []
        shared = _dictionary(dictionary)
        if shared:
            shared.precompute_compress(level=3)  # once, not for every document
        press = zstandard.ZstdCompressor(level=3, dict_data=shared, write_checksum=True)
        words = encoder(definition)
        for batch in batches:
            out = out or store.open_output_stream(f"{root}/{name}")
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), strict=True):
                ids = words.encode(text.as_py()) + end
                frame = press.compress(_narrow(ids, width))
                out.write(frame)
                index.append((doc_id, len(ids) // 4, at, len(frame)))
                at += len(frame)
        if out:
            table = pa.table([pa.array(c, pa.int64()) for c in zip(*index, strict=True)] or [[]] * 4, schema=INDEX)
            buffer = pa.BufferOutputStream()
            with pa.ipc.new_stream(buffer, INDEX) as stream:
                stream.write_table(table)
            with out:
                out.write(buffer.getvalue())
                out.write(struct.pack(TRAILER, at, width, digest, MAGIC))
            if index:
                row = [[name], [index[0][0]], [len(index)], [sum(i[1] for i in index)]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, t) for v, t in zip(row, (pa.string(), *[pa.int64()] * 3), strict=True)],
                    ["file", "first_id", "documents", "n_tokens"],
                )

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


class TokenFile:
    """One open token file."""

    def __init__(self, folder: str, name: str) -> None:
        store, root = fs.FileSystem.from_uri(folder)
        self.file = store.open_input_file(f"{root}/{name}")
        size, end = self.file.size(), struct.calcsize(TRAILER)
        at, self.width, digest, magic = struct.unpack(TRAILER, self.file.read_at(end, size - end))
        if magic != MAGIC:
            raise ValueError(f"{name} is not a token file")
        with store.open_input_stream(f"{root}/{digest.hex()}.dictionary") as source:
            dictionary = source.read()
        if hashlib.sha256(dictionary).digest() != digest:
            raise ValueError(f"the dictionary of {name} has changed")
        self.index = pa.ipc.open_stream(self.file.read_at(size - end - at, at)).read_all()
        self.press = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary))

    def ids(self, row: int) -> np.ndarray:
        """The ids of the document in this row of the index."""
        frame = self.file.read_at(self.index["size"][row].as_py(), self.index["offset"][row].as_py())
        return np.frombuffer(self.press.decompress(frame), f"<u{self.width}").astype("<u4")


def read_document(spark: SparkSession, folder: str, doc_id: int) -> np.ndarray:
    """The ids of one document, from the only file that can hold it."""
    files = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").where(F.col("first_id") <= doc_id)
    last = files.orderBy(F.desc("first_id")).first()
    if last:
        file = TokenFile(folder, last.file)
        rows = np.flatnonzero(file.index["doc_id"].to_numpy() == doc_id)
        if len(rows):
            return file.ids(int(rows[0]))
    raise KeyError(doc_id)


def read_token_files(spark: SparkSession, folder: str, keep_ids: bool = True) -> DataFrame:
    """Every document of a folder: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens``, ``ids_crc32`` and, unless left out, ``ids``."""
    files = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").collect()
    starts, total = [], 0
    for row in sorted(files, key=lambda r: (r.first_id is not None, r.first_id)):
        starts.append((row.file, total))
        total += row.n_tokens
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (", ids array<int>" if keep_ids else "")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                file = TokenFile(folder, name)
                for at in range(0, len(file.index), 1000):
                    part = file.index.slice(at, 1000)
                    ids = [file.ids(at + k) for k in range(len(part))]
                    sizes = part["n_tokens"].to_numpy()
                    starts = start + np.cumsum(sizes) - sizes
                    start += int(sizes.sum())
                    columns = [part["doc_id"].combine_chunks(), starts, sizes, [zlib.crc32(x) for x in ids]]
                    if keep_ids:
                        columns.append(pa.array([x.view("<i4") for x in ids], pa.list_(pa.int32())))
                    arrays = [c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns]
                    yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "start", "n_tokens", "ids_crc32", "ids"][: len(arrays)])

    listed = spark.createDataFrame(starts, "file string, start long")
    return listed.repartition(max(1, len(starts))).mapInArrow(read, schema)
