"""Token ids of a corpus in binary files, and reading them back.

A file holds the ids of many documents in one array of little-endian unsigned integers,
of 16 bits if all ids of the file fit, else of 32. Where each document ends, and which id it has, are two sorted lists of
numbers, kept as Elias-Fano codes: about two bits a document plus the logarithm of the
mean gap, with direct access to any entry, instead of 64-bit tables.

Layout: ``TOKF``, a header of 9 unsigned 64-bit numbers (documents, tokens, bytes per token, documents
without id, smallest id, and for ends and ids the largest value and the low bits), the
token ids, then low and high bits of the ends, then low and high bits of the ids.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.word_encoder import WordEncoder
from marketlake.sources.tables import arrow_uri, materialize, writer_uri

_MAGIC = b"TOKF"
_HEADER = "<4s9Q"
_BATCH_CHARS = 1 << 20


class EliasFano:
    """A sorted list of non-negative integers below 2^63 in near-minimal space."""

    BLOCK = 64  # bytes of high bits for each entry of the select directory

    def __init__(self, count: int, largest: int, low_bits: int, low: bytes, high: bytes):
        self.count, self.largest, self.low_bits = count, largest, low_bits
        self.low, self.high = np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8)
        ones = np.bitwise_count(self.high).astype(np.int64)
        self.before = np.concatenate([[0], np.cumsum(np.add.reduceat(ones, np.arange(0, len(ones), self.BLOCK)))]) if len(ones) else np.zeros(1, np.int64)

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        count, largest = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (largest // count).bit_length() - 1) if count else 0
        places = (values[:, None] >> np.arange(low_bits)) & 1
        bits = np.zeros(cls.high_bits(count, largest, low_bits), np.uint8)
        bits[(values >> low_bits) + np.arange(count)] = 1
        return cls(count, largest, low_bits, np.packbits(places.astype(np.uint8)).tobytes(), np.packbits(bits).tobytes())

    @staticmethod
    def high_bits(count: int, largest: int, low_bits: int) -> int:
        return (largest >> low_bits) + count if count else 0

    @classmethod
    def read(cls, data: memoryview, count: int, largest: int, low_bits: int) -> tuple[EliasFano, memoryview]:
        """The list that ``data`` starts with, and what follows it."""
        low = -(-count * low_bits // 8)
        high = -(-cls.high_bits(count, largest, low_bits) // 8)
        return cls(count, largest, low_bits, data[:low], data[low:low + high]), data[low + high:]

    def __getitem__(self, i: int) -> int:
        """Entry ``i``, from one block of high bits and the entry's own low bits."""
        block = int(np.searchsorted(self.before, i, side="right")) - 1
        ones = np.flatnonzero(np.unpackbits(self.high[block * self.BLOCK:(block + 1) * self.BLOCK]))
        value = block * self.BLOCK * 8 + int(ones[i - self.before[block]]) - i
        first = i * self.low_bits
        bits = np.unpackbits(self.low[first // 8:-(-(first + self.low_bits) // 8)])[first % 8:first % 8 + self.low_bits]
        return (value << self.low_bits) + int(sum(int(b) << k for k, b in enumerate(bits)))

    def decode(self) -> np.ndarray:
        places = np.unpackbits(self.low, count=self.count * self.low_bits).reshape(self.count, self.low_bits)
        low = (places.astype(np.int64) << np.arange(self.low_bits)).sum(axis=1, dtype=np.int64)
        return ((np.flatnonzero(np.unpackbits(self.high)) - np.arange(self.count)) << self.low_bits) + low

    def __bytes__(self) -> bytes:
        return self.low.tobytes() + self.high.tobytes()


def pack(doc_ids: list[int | None], documents: list[np.ndarray]) -> bytes:
    """One file: documents in ascending id order, those without an id first."""
    known = np.array([d for d in doc_ids if d is not None], np.int64)
    base = int(known[0]) if len(known) else 0
    ends = EliasFano.encode(np.cumsum([len(d) for d in documents]))
    ids = EliasFano.encode(known - base)
    tokens = np.concatenate([*documents, np.empty(0, "<u4")])
    width = 2 if tokens.max(initial=0) < 1 << 16 else 4
    tokens = tokens.astype(f"<u{width}")
    head = struct.pack(_HEADER, _MAGIC, len(documents), len(tokens), width, len(documents) - len(known), base % 2**64,
                        ends.largest, ends.low_bits, ids.largest, ids.low_bits)
    return head + tokens.tobytes() + bytes(ends) + bytes(ids)


def unpack(data: bytes) -> tuple[list[int | None], EliasFano, np.ndarray]:
    """Ids, ends and token ids of a file made by :func:`pack`."""
    magic, count, tokens, width, unknown, base, end_largest, end_bits, id_largest, id_bits = struct.unpack_from(_HEADER, data)
    if magic != _MAGIC:
        raise ValueError("not a token file")
    rest = memoryview(data)[struct.calcsize(_HEADER):]
    ids = np.frombuffer(rest[:width * tokens], f"<u{width}")
    ends, rest = EliasFano.read(rest[width * tokens:], count, end_largest, end_bits)
    known, _ = EliasFano.read(rest, count - unknown, id_largest, id_bits)
    base -= 2**64 if base >= 2**63 else 0
    return [None] * unknown + [base + int(x) for x in known.decode()], ends, ids


def _write(folder: str, tokenizer_file: str, end_id: int, file_tokens: int):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from pyarrow import fs

        encoder, end = WordEncoder(tokenizer_file), struct.pack("<I", end_id)
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        part, files = TaskContext.get().partitionId(), 0
        doc_ids, documents, size = [], [], 0

        def close() -> pd.DataFrame:
            # The file appears under its name only when it is whole, so a task can be repeated at any time.
            name = f"part-{part:06d}-{files:05d}.tokens"
            hidden = f"{root}/.{name}.{uuid.uuid4().hex}"
            with store.open_output_stream(hidden) as out:
                out.write(pack(doc_ids, documents))
            store.move(hidden, f"{root}/{name}")
            return pd.DataFrame({"file": [name], "documents": [len(documents)], "tokens": [size]})

        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            lengths = np.cumsum([len(t) for t in texts])
            cuts = [0, *(np.flatnonzero(np.diff(lengths // _BATCH_CHARS)) + 1).tolist(), len(texts)]
            ids = batch["id"].astype("object").where(batch["id"].notna(), None).tolist()
            for i, j in zip(cuts, cuts[1:]):
                for doc_id, encoded in zip(ids[i:j], encoder.encode(texts[i:j])):
                    documents.append(np.frombuffer(encoded + end, "<u4"))
                    doc_ids.append(doc_id if doc_id is None else int(doc_id))
                    size += len(documents[-1])
                    if size >= file_tokens:
                        yield close()
                        files, doc_ids, documents, size = files + 1, [], [], 0
        if documents:
            yield close()

    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_column: str = "doc_id",
                      text_column: str = "text", file_tokens: int = 1 << 24) -> DataFrame:
    """Encodes whole texts and writes them in ascending id order; returns ``file, documents, tokens``.

    ``tokenizer_file`` is a JSON file of the tokenizers library that every executor can
    open. Special tokens are not added and their strings in a text are ordinary text.
    ``end_id`` closes every document. NULL texts are empty; documents with a NULL id come
    first; repeated rows are all kept. File names sort in corpus order. A file holds
    about ``file_tokens`` ids. Other columns are ignored.
    """
    ordered = (
        docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
        .repartitionByRange("id").sortWithinPartitions("id", "text")
    )
    uri = writer_uri(docs.sparkSession, folder)
    return materialize(ordered.mapInPandas(_write(uri, tokenizer_file, end_id, file_tokens),
                                           "file string, documents long, tokens long"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in a folder of token files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it. The checksum covers the
    document's ids as little-endian unsigned 32-bit integers.
    """

    def headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        for batch in batches:
            sizes = []
            for uri in batch["uri"]:
                store, path = fs.FileSystem.from_uri(uri)
                with store.open_input_file(path) as file:
                    sizes.append(struct.unpack(_HEADER, file.read(struct.calcsize(_HEADER)))[2])
            yield batch.assign(tokens=sizes)

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        for batch in batches:
            for uri, start in zip(batch["uri"], batch["start"]):
                store, path = fs.FileSystem.from_uri(uri)
                with store.open_input_file(path) as file:
                    doc_ids, ends, tokens = unpack(file.read())
                ends = ends.decode()
                starts = np.concatenate([[0], ends])[:-1]
                yield pd.DataFrame({
                    "doc_id": pd.array(doc_ids, "Int64"), "start": start + starts, "n_tokens": ends - starts,
                    "ids_crc32": [zlib.crc32(tokens[i:j].astype("<u4")) for i, j in zip(starts, ends)],
                })

    names = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.tokens").load(folder).select("path").collect()
    )  # one short row per file
    uris = sorted(arrow_uri(r.path) for r in names)
    if not uris:
        return spark.createDataFrame([], "doc_id long, start long, n_tokens long, ids_crc32 long")
    tasks = min(len(uris), 10_000)
    sizes = dict(spark.createDataFrame([(u,) for u in uris], "uri string").repartition(tasks)
                 .mapInPandas(headers, "uri string, tokens long").collect())
    starts = np.concatenate([[0], np.cumsum([sizes[u] for u in uris])]).tolist()
    files = spark.createDataFrame(list(zip(uris, starts)), "uri string, start long").repartition(tasks)
    return files.mapInPandas(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
