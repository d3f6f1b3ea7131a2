"""Write a corpus as token ids, with compact document boundaries, and read it back.

A token file is a row of a Parquet folder, so Spark's committer makes writes safe to retry on
any file system. Each row holds the concatenated ids of a run of documents and the boundaries
between them as an Elias-Fano code: about two bits for each document plus the low bits of its
offset, instead of a table of 64-bit offsets.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from parcelytics.llm.encoders import ByteLevelEncoder
from parcelytics.llm.shared import read, texts
from parcelytics.sources.store import new_run_dir

FILE_COLUMNS = (
    "part int, before_ids long, before_docs long, doc_ids array<long>, n_docs int, n_ids int, id_bytes int, "
    "low_width int, low binary, high binary, samples binary, ids binary"
)
SAMPLE_EVERY = 64
IDS_PER_FILE = 4_000_000


class EliasFano:
    """An ascending sequence of offsets in near-minimal space, with direct access to each."""

    def __init__(self, n: int, low_width: int, low: bytes, high: bytes, samples: bytes):
        self.n, self.low_width, self.low, self.high, self.samples = n, low_width, low, high, samples

    @classmethod
    def of(cls, offsets: np.ndarray) -> EliasFano:
        offsets = np.asarray(offsets, dtype=np.uint64)
        n = len(offsets)
        width = max(0, int(int(offsets[-1]) // n).bit_length() - 1) if n else 0
        bits = (offsets[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
        ones = (offsets >> np.uint64(width)).astype(np.int64) + np.arange(n)
        unary = np.zeros(int(ones[-1]) + 1 if n else 0, dtype=np.uint8)
        unary[ones] = 1
        return cls(n, width, np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes(),
                   np.packbits(unary, bitorder="little").tobytes(), ones[::SAMPLE_EVERY].astype("<u4").tobytes())

    def _lows(self, first: int, count: int) -> np.ndarray:
        start = first * self.low_width
        chunk = np.frombuffer(self.low, np.uint8)[start // 8:(start + count * self.low_width + 7) // 8]
        bits = np.unpackbits(chunk, bitorder="little")[start % 8:][:count * self.low_width]
        return bits.reshape(count, self.low_width).astype(np.int64) @ (1 << np.arange(self.low_width, dtype=np.int64))

    def select(self, i: int) -> int:
        """The i-th offset, from the nearest sampled bit on."""
        at = int(np.frombuffer(self.samples, "<u4")[i // SAMPLE_EVERY])
        rest, byte = i % SAMPLE_EVERY, at // 8
        skipped = int(self.high[byte] & ((1 << at % 8) - 1)).bit_count()
        rest += skipped
        while (ones := self.high[byte].bit_count()) <= rest:
            rest -= ones
            byte += 1
        place = [b for b in range(8) if self.high[byte] >> b & 1][rest]
        return (byte * 8 + place - i << self.low_width) + int(self._lows(i, 1)[0])

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))[:self.n]
        return (ones - np.arange(self.n) << self.low_width) + self._lows(0, self.n)


_ENCODERS: dict[tuple[str, int], ByteLevelEncoder] = {}


#: Words, and ids of a file, that frugal tasks keep in memory.
FEW_WORDS, FEW_IDS = 150_000, 1_000_000


def write_tokens(documents: DataFrame, tokenizer: str, folder: str, end_id: int = 0, frugal: bool = False) -> None:
    """Encode whole texts in ascending ``doc_id`` order into token files in ``folder``.

    ``tokenizer`` is the path of a byte-level BPE file of the tokenizers library that every
    executor can read. A null text counts as empty; every document, empty ones too, ends with
    ``end_id``. Rows without an id come first, and rows that share one stand side by side, in the
    order of their texts. Other columns are ignored. With ``frugal``, tasks write shorter files, remember
    fewer words and leave none behind, which takes longer but spares the memory that other stages of a job need.
    """
    from tokenizers import Tokenizer

    size = 2 if Tokenizer.from_file(tokenizer).get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else 4

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = (tokenizer, size)
        encoder = _ENCODERS.get(key) or _ENCODERS.setdefault(key, ByteLevelEncoder(*key))
        if frugal:
            encoder.memory = FEW_WORDS
        end = end_id.to_bytes(size, "little")
        part, before_ids, before_docs = TaskContext.get().partitionId(), 0, 0
        ids, doc_ids, lengths, held = [], [], [], 0
        most = FEW_IDS if frugal else IDS_PER_FILE

        def file() -> pa.RecordBatch:
            ends = EliasFano.of(np.cumsum(lengths))
            row = (part, before_ids, before_docs, doc_ids, len(doc_ids), held, size, ends.low_width, ends.low, ends.high,
                   ends.samples, b"".join(ids))
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, ARROW_TYPES, strict=True)], names=NAMES)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = encoder.encode((text.as_py() or b"").decode("utf-8", "replace")) + end
                ids.append(found)
                doc_ids.append(doc_id)
                lengths.append(len(found) // size)
                held += lengths[-1]
                if held >= most:
                    yield file()
                    before_ids, before_docs = before_ids + held, before_docs + len(doc_ids)
                    ids, doc_ids, lengths, held = [], [], [], 0
        if doc_ids:
            yield file()
        if frugal:
            encoder.forget()

    ordered = texts(documents, F.col("doc_id").cast("long").alias("doc_id")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, FILE_COLUMNS).write.parquet(folder)


NAMES = [c.split()[0] for c in FILE_COLUMNS.split(", ")]
ARROW_TYPES = [{"int": pa.int32(), "long": pa.int64(), "array<long>": pa.list_(pa.int64()), "binary": pa.binary()}[c.split()[1]]
               for c in FILE_COLUMNS.split(", ")]


def read_tokens(spark: SparkSession, folder: str, with_ids: bool = False) -> DataFrame:
    """Read token files back: one row for each document, in the order written.

    Returns doc_id, start (ids of all documents before it), n_tokens (end id included) and
    ids_crc32 (crc32 over the ids as little-endian 32-bit integers); with ``with_ids`` also the ids.
    """
    files = spark.read.schema(FILE_COLUMNS).parquet(folder)
    # One row for each writing task.
    totals = files.groupBy("part").agg(F.sum(F.col("n_ids").cast("long")).alias("total"))
    bases = totals.select("part", (F.sum("total").over(W.orderBy("part")) - F.col("total")).alias("base"))
    result = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                n, base = row["n_docs"].as_py(), row["base"].as_py() + row["before_ids"].as_py()
                ends = EliasFano(n, row["low_width"].as_py(), *(row[c].as_py() for c in ("low", "high", "samples"))).all()
                starts = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(row["ids"].as_buffer(), f"<u{row['id_bytes'].as_py()}")
                crcs = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(starts, ends, strict=True)]
                out = [row["doc_ids"].values, pa.array(starts + base), pa.array(ends - starts), pa.array(crcs, pa.int64())]
                if with_ids:
                    out.append(pa.ListArray.from_arrays(np.append(starts, ends[-1]).astype(np.int32), pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(out, names=[c.split()[0] for c in result.split(", ")])

    return files.join(F.broadcast(bases), "part").mapInArrow(decode, result)


def tokenized_corpus(documents: DataFrame, tokenizer: str | None = None, frugal: bool = False) -> DataFrame:
    """Write ``documents`` as token files in the shared folder and describe each from the files."""
    spark = documents.sparkSession
    folder = f"{new_run_dir(spark, 'tokens')}/files"
    write_tokens(documents, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), folder, frugal=frugal)
    return read_tokens(spark, folder)


def token_output(spark: SparkSession, folder: str) -> DataFrame:
    """Token offsets, lengths and checksums of all ``documents``, read back from the files written."""
    return tokenized_corpus(read(spark, folder, "documents"))
