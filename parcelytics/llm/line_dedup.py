"""Drop lines that many documents share, such as menus, notices and licence texts.

The shared lines are kept in a sharded index: a minimal perfect hash gives each line its place in
two compact arrays, one of fingerprints and one of document counts. Lines look themselves up in
the arrays of their shard; a line that is not indexed meets another's fingerprint and is told apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelytics.llm.shared import read, stored, texts

#: Lines in the arrays of a shard, and lines that look themselves up in one task.
SHARD_LINES = 1_000_000
TASK_LINES = 1_000_000


class PerfectHash:
    """Numbers n distinct 64-bit keys from 0 to n - 1 in a few bits each.

    Every level is a bit array; keys that meet no other there get that bit, the rest move on to
    the next level. A key's number is the count of bits set before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        before = np.cumsum([0, *(int(np.bitwise_count(x).sum()) for x in levels)])
        self.ranks = [n + np.concatenate([[0], np.cumsum(np.bitwise_count(x), dtype=np.int64)]) for n, x in zip(before, levels, strict=False)]

    @staticmethod
    def _slot(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
        mixed = (keys ^ np.uint64(level * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(0x94D049BB133111EB)
        return ((mixed ^ mixed >> np.uint64(29)) % np.uint64(bits)).astype(np.int64)

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            bits = max(64, -(-len(keys) * 2 // 8) * 8)
            slot = cls._slot(keys, len(levels), bits)
            alone = np.bincount(slot, minlength=bits) == 1
            levels.append(np.packbits(alone, bitorder="little"))
            keys = keys[~alone[slot]]
        return cls(levels)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; for a key that was not indexed, some number or -1."""
        found = np.full(len(keys), -1, np.int64)
        rest = np.arange(len(keys))
        for level, (bits, rank) in enumerate(zip(self.levels, self.ranks, strict=True)):
            slot = self._slot(keys[rest], level, len(bits) * 8)
            byte, bit = bits[slot >> 3], (slot & 7).astype(np.uint8)
            hit = (byte >> bit & 1).astype(bool)
            below = np.bitwise_count(byte & ((1 << bit) - 1).astype(np.uint8))
            found[rest[hit]] = (rank[slot >> 3] + below)[hit]
            rest = rest[~hit]
        return found


def line_key(line: bytes) -> bytes:
    """What makes two lines the same: ASCII white space around them and the case of A-Z do not count."""
    return line.strip().lower()


def _hash(key: bytes) -> bytes:
    return xxhash.xxh3_128_digest(key)


def _halves(hashes: pa.ChunkedArray) -> np.ndarray:
    """128-bit hashes as rows of two numbers: the place in the index follows the first, the fingerprint is the second."""
    return np.frombuffer(b"".join(hashes.to_pylist()), "<u8").reshape(-1, 2)


def shared_line_index(lines: DataFrame, at_least: int) -> tuple[DataFrame, int]:
    """The index of all lines in at least that many documents: a row for each shard, and the number of shards."""
    counted = stored(lines.groupBy("line").agg(F.count("*").alias("n")).where(F.col("n") >= at_least), "shared_lines")
    shards = max(1, -(-counted.count() // SHARD_LINES))

    def build(table: pa.Table) -> pa.Table:
        halves = _halves(table["line"])
        perfect = PerfectHash.of(halves[:, 0])
        place = perfect.places(halves[:, 0])
        prints, counts = np.empty(len(place), "<u8"), np.empty(len(place), "<u4")
        prints[place], counts[place] = halves[:, 1], np.minimum(table["n"].to_numpy(), (1 << 32) - 1)
        return pa.table({"shard": table["shard"][:1], "levels": pa.array([[x.tobytes() for x in perfect.levels]], pa.list_(pa.binary())),
                         "prints": pa.array([prints.tobytes()], pa.binary()), "counts": pa.array([counts.tobytes()], pa.binary())})

    of_shard = F.pmod(F.xxhash64("line"), F.lit(shards)).cast("int").alias("shard")
    index = counted.select(of_shard, "line", "n").groupBy("shard").applyInArrow(build, "shard int, levels array<binary>, prints binary, counts binary")
    return stored(index, "line_index"), shards


def drop_shared_lines(documents: DataFrame, at_least: int = 10) -> DataFrame:
    """(doc_id, n_lines, n_dropped, text): texts without the lines found in ``at_least`` documents.

    A null or empty text is one empty line. Empty and blank lines always stay. Rows with the same
    id count as one document when lines are counted, and so do all rows without an id. Other
    columns are ignored.
    """
    docs = texts(documents, F.col("doc_id").cast("long").alias("doc_id"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for at, text in enumerate(batch.column("text").to_pylist()):
                keys = {key for line in (text or b"").split(b"\n") if (key := line_key(line))}
                found += map(_hash, keys)
                ids += [at] * len(keys)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(ids, pa.int64())), pa.array(found, pa.binary())], names=["doc_id", "line"])

    lines = stored(docs.mapInArrow(split, "doc_id long, line binary"), "lines")
    repeated = docs.groupBy("doc_id").count().where("count > 1").limit(1).count()
    index, shards = shared_line_index(lines.distinct() if repeated else lines, at_least)
    # A shard that many lines ask for is copied, and the askers are dealt out by document.
    copies = max(1, -(-lines.count() // (TASK_LINES * shards)))
    asking = lines.select("*", F.pmod(F.xxhash64("line"), F.lit(shards)).cast("int").alias("shard"), F.pmod(F.xxhash64("doc_id"), F.lit(copies)).cast("int").alias("copy"))
    arrays = index.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))

    def probe(asking: pa.Table, arrays: pa.Table) -> pa.Table:
        if not (len(asking) and len(arrays)):
            return asking.select(["doc_id", "line"]).slice(0, 0)
        row = {name: arrays[name][0].as_py() for name in ("levels", "prints")}
        halves, prints = _halves(asking["line"]), np.frombuffer(row["prints"], "<u8")
        place = PerfectHash([np.frombuffer(x, np.uint8) for x in row["levels"]]).places(halves[:, 0])
        known = (place >= 0) & (prints[place] == halves[:, 1])
        return asking.select(["doc_id", "line"]).filter(pa.array(known))

    hits = asking.groupBy("shard", "copy").cogroup(arrays.groupBy("shard", "copy")).applyInArrow(probe, "doc_id long, line binary")
    dropped = stored(hits.groupBy("doc_id").agg(F.collect_set("line").alias("drop")), "dropped_lines").withColumnRenamed("doc_id", "of")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, gone, kept = [], [], []
            for text, drop in zip(batch.column("text").to_pylist(), batch.column("drop").to_pylist(), strict=True):
                lines = (text or b"").split(b"\n")
                out = set(drop or ())
                stay = [line for line in lines if _hash(line_key(line)) not in out] if out else lines
                lengths.append(len(lines))
                gone.append(len(lines) - len(stay))
                kept.append(b"\n".join(stay))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.binary())],
                                             names=["doc_id", "n_lines", "n_dropped", "text"])

    # Merged at every size: a broadcast would save small corpora the shuffle of their texts, but its memory follows the corpus.
    joined = docs.join(dropped.hint("merge"), F.col("doc_id").eqNullSafe(F.col("of")), "left").select("doc_id", "text", "drop")
    return joined.mapInArrow(remove, "doc_id long, n_lines long, n_dropped long, text binary").withColumn("text", F.col("text").cast("string"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from every document because ten or more documents hold them, and a checksum of what stays."""
    return drop_shared_lines(read(spark, folder, "documents")).select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
